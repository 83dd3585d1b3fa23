"""Routing configs: JSON files that list the stores, their prefixes and their recipients.

``configs`` has the columns ``config_name`` and ``body``, as returned by ``read_routing_files``.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_values,
    schema_of_variant,
    sha2,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfwatch.errors import RoutingConfigError
from shelfwatch.routing.routes import flatten_routes
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Schema of a routing config file. Each top-level key maps to an array of stores.
CONFIG_SCHEMA = """
    map<string, array<struct<
        name: string,
        process: boolean,
        vendorname4plprefix: array<map<string, string>>,
        distributionList: struct<to: string, cc: string, from_replyTo: string, emailbody: string>
    >>>
"""

ROUTES = Table(
    "routes",
    "config_name string, store_name string, route_idx int, enabled boolean, "
    "vendor_label string, prefix string",
)
REJECTED = Table("rejected", "config_name string, problem string")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_configs(configs: DataFrame) -> DataFrame:
    """Parse each config into a ``stores`` array, or report its first validation error.

    ``problem`` is bad_json, repeated_key, bad_shape, bad_flag or repeated_store, or null if valid.
    Schema-based parsing alone would hide these errors: it coerces a quoted boolean to null and a
    number to a string.
    """
    body = col("body")
    root = try_parse_json(body)
    entries = flatten(transform(_values(root), _as_variant_array))
    stores = transform(
        flatten(map_values(from_json(body, CONFIG_SCHEMA))), _to_store_struct
    )
    has_valid_structure = (
        _has_variant_type(root, "OBJECT")
        & forall(_values(root), lambda group: _has_variant_type(group, "ARRAY"))
        & forall(entries, _is_valid_store)
    )
    has_valid_flags = forall(
        entries,
        lambda store: _has_variant_type(
            _get_variant_field(store, "process"), "BOOLEAN"
        ),
    )
    store_names = stores["store_name"]
    validation_error = (
        when(~_is_single_json_value(body), "bad_json")
        # Well-formed JSON only fails to parse as a variant when an object has duplicate keys.
        .when(root.isNull(), "repeated_key")
        .when(~has_valid_structure, "bad_shape")
        .when(~has_valid_flags, "bad_flag")
        .when(size(array_distinct(store_names)) < size(store_names), "repeated_store")
    )
    return configs.withColumn("problem", validation_error).select(
        "config_name", "problem", when(col("problem").isNull(), stores).alias("stores")
    )


def check_configs(configs: DataFrame) -> DataFrame:
    """Return each config's validation error, or its store and route counts if it is valid."""
    arrays = {
        "store_count": col("stores"),
        "enabled_count": F.filter("stores", lambda store: store["enabled"]),
        "route_count": flatten("stores.routes"),
    }
    counts = (
        array_size(array).cast("long").alias(name) for name, array in arrays.items()
    )
    return parse_configs(configs).select("config_name", "problem", *counts)


def explode_config_stores(parsed_configs: DataFrame) -> DataFrame:
    """Explode valid configs to one row per store, with ``config_name`` and ``STORES`` columns."""
    return parsed_configs.select("config_name", inline("stores"))


def load_routes(configs: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``routes`` of valid configs, recording invalid ones in ``rejected``."""
    parsed_configs = materialize(parse_configs(configs))
    rejected = parsed_configs.where(col("problem").isNotNull())
    dataset = Dataset(configs.sparkSession, output_dir)
    dataset.replace(
        {
            ROUTES: flatten_routes(explode_config_stores(parsed_configs)),
            REJECTED: rejected,
        }
    )
    for config_name, validation_error in dataset.read(REJECTED).toLocalIterator():
        log.warning("rejected routing config %s: %s", config_name, validation_error)
    return dataset.read(ROUTES)


def require_stores(configs: DataFrame, config_name: str) -> DataFrame:
    """Return a config's stores, or raise ``RoutingConfigError`` if it is missing or invalid."""
    parsed_configs, metrics = materialize_with_metrics(
        parse_configs(configs.where(col("config_name") == config_name)),
        count("*").alias("configs"),
        F.max("problem").alias("problem"),
    )
    if not metrics.configs:
        raise RoutingConfigError(f"there is no routing config named {config_name!r}")
    if metrics.problem:
        raise RoutingConfigError(
            f"routing config {config_name!r} is invalid: {metrics.problem}"
        )
    return explode_config_stores(parsed_configs).drop("config_name")


def _is_single_json_value(text: Column) -> Column:
    # Spark's parsers ignore anything after the first value. To detect trailing content, wrap the
    # text in an array, append a sentinel it cannot contain, and check that the sentinel is second.
    sentinel = sha2(text, 256)
    elements = from_json(
        format_string('[%s,"%s"]', text, sentinel), "array<string>", _STRICT_JSON
    )
    return get(elements, 1).eqNullSafe(sentinel)


def _has_variant_type(value: Column, type_name: str) -> Column:
    return coalesce(schema_of_variant(value).startswith(type_name), lit(False))


def _get_variant_field(value: Column, name: str) -> Column:
    return try_variant_get(value, f"$.{name}", "variant")


def _as_variant_array(array: Column) -> Column:
    return try_variant_get(array, "$", "array<variant>")


def _values(mapping: Column) -> Column:
    return map_values(try_variant_get(mapping, "$", "map<string, variant>"))


def _is_valid_store(store: Column) -> Column:
    def is_string_map(mapping: Column) -> Column:
        return _has_variant_type(mapping, "OBJECT") & forall(
            _values(mapping), lambda value: _has_variant_type(value, "STRING")
        )

    routes = _get_variant_field(store, "vendorname4plprefix")
    return (
        _has_variant_type(_get_variant_field(store, "name"), "STRING")
        & _has_variant_type(_get_variant_field(store, "distributionList"), "OBJECT")
        & _has_variant_type(routes, "ARRAY")
        & forall(_as_variant_array(routes), is_string_map)
    )


def _to_store_struct(entry: Column) -> Column:
    routes = flatten(transform(entry["vendorname4plprefix"], map_entries))
    mail_config = entry["distributionList"]
    return struct(
        entry["name"].alias("store_name"),
        entry["process"].alias("enabled"),
        routes.cast("array<struct<vendor_label: string, prefix: string>>").alias(
            "routes"
        ),
        mail_config["to"].alias("mail_to"),
        mail_config["cc"].alias("mail_cc"),
        mail_config["from_replyTo"].alias("from_reply_to"),
        mail_config["emailbody"].alias("body_html"),
    )
