import json
import random
from collections import Counter
from datetime import date

import pytest

from shelfwatch.errors import RoutingConfigError
from shelfwatch.labels.report import change_report
from shelfwatch.routing import configs, coverage, delivery, queries
from shelfwatch.schemas import ROUTING_CONFIGS
from shelfwatch.sources.folders import read_routing_files
from shelfwatch.storage.datasets import Dataset
from tests import plain
from tests.builders import config, make_store_config, make_feed_rows, feed_row, store
from tests.compare import assert_same_rows

VALID_STORE = make_store_config("Depot", "V001", "V000")


def store_without_key(key):
    return {name: value for name, value in VALID_STORE.items() if name != key}


# Config body -> expected error code. All but the first three are intentionally invalid.
VALIDATION_CASES = {
    "{}": None,
    '{"stores": []}': None,
    config(VALID_STORE | {"note": [1, {"a": None}]}, make_store_config("depot")): None,
    "": "bad_json",
    config(VALID_STORE)[:-5]: "bad_json",
    "{} {}": "bad_json",
    '{},"x"] y': "bad_json",
    "{'stores': []}": "bad_json",
    '{"stores": [NaN]}': "bad_json",
    '{"a": [], "a": [': "bad_json",
    '{"a": [], "a": []}': "repeated_key",
    '[{"deep": {"a": 1, "\\u0061": 1}}]': "repeated_key",
    "null": "bad_shape",
    json.dumps([VALID_STORE]): "bad_shape",
    json.dumps({"stores": VALID_STORE}): "bad_shape",
    '{"stores": null}': "bad_shape",
    '{"stores": [null]}': "bad_shape",
    config(VALID_STORE | {"name": 7}): "bad_shape",
    config(store_without_key("distributionList")): "bad_shape",
    config(VALID_STORE | {"vendorname4plprefix": {"a": "V000"}}): "bad_shape",
    config(
        VALID_STORE | {"vendorname4plprefix": [{"a": 1000}], "process": "no"}
    ): "bad_shape",
    config(VALID_STORE | {"process": "false"}, VALID_STORE): "bad_flag",
    config(VALID_STORE | {"process": 1}): "bad_flag",
    config(store_without_key("process")): "bad_flag",
    json.dumps({"east": [VALID_STORE], "west": [VALID_STORE]}): "repeated_store",
}


def assert_validation_matches_reference(result, parsed_configs):
    def summarize_config(stores):
        if isinstance(stores, str):
            return stores, None, None, None
        enabled_count = sum(entry["process"] for entry in stores)
        return (
            None,
            len(stores),
            enabled_count,
            sum(len(entry["routes"]) for entry in stores),
        )

    assert_same_rows(
        result,
        [(name, *summarize_config(stores)) for name, stores in parsed_configs.items()],
    )


def test_validation_reports_first_error(spark):
    configs_df = spark.createDataFrame(
        [(body, body) for body in VALIDATION_CASES], ROUTING_CONFIGS
    )
    errors_df = configs.check_configs(configs_df).select("config_name", "problem")
    assert dict(errors_df.collect()) == VALIDATION_CASES


def test_fuzzed_config_validation_matches_python_reference(spark):
    rng = random.Random(0)
    valid_json = json.dumps(
        {"a": [VALID_STORE], "b": [make_store_config("Depo", "V2")]}
    )
    fragments = [
        *'{}[]",:\\\n\t 0-.eat',
        "",
        "",
        "null",
        "true",
        '"Vendor 1"',
        "/**/",
        "\x00",
    ]
    bodies = set()
    for _ in range(4_000):
        start = rng.randrange(len(valid_json) + 1)
        bodies.add(
            valid_json[:start]
            + rng.choice(fragments)
            + valid_json[start + rng.randrange(7) :]
        )
    configs_df = spark.createDataFrame(
        [(body, body) for body in bodies], ROUTING_CONFIGS
    )
    parsed_configs = {body: plain.parse_config(body) for body in bodies}
    assert_validation_matches_reference(
        configs.check_configs(configs_df), parsed_configs
    )


def test_sample_config_validation_matches_python_reference(spark, sample_dir):
    result = queries.routing_config_check(spark, sample_dir)
    assert_validation_matches_reference(result, plain.configs(sample_dir))


def test_loads_routes_in_document_order_and_records_rejected_configs(spark, tmp_path):
    routes = [{"Zed": "V002", "Abe": "V001"}, {}, {"Zed": "V002"}]
    disabled_store = VALID_STORE | {"process": False, "vendorname4plprefix": routes}
    config_dir = tmp_path / "configs"
    config_dir.mkdir()
    (config_dir / "new é.json").write_text(
        json.dumps({"a": [disabled_store], "b": [make_store_config("None")]})
    )
    (config_dir / "empty.json").write_text("")
    (config_dir / "list.json").write_text("[]")
    (config_dir / "notes.txt").write_text("not a config")

    routes_df = configs.load_routes(
        read_routing_files(spark, str(config_dir)), str(tmp_path / "out")
    )
    entries = enumerate([("Zed", "V002"), ("Abe", "V001"), ("Zed", "V002")])
    assert_same_rows(
        routes_df,
        [("new é", "Depot", index, False, *entry) for index, entry in entries],
    )
    rejected_df = Dataset(spark, str(tmp_path / "out")).read(configs.REJECTED)
    assert_same_rows(rejected_df, [("empty", "bad_json"), ("list", "bad_shape")])


@pytest.mark.parametrize(
    ("name", "message"), [("gone", "no routing config"), ("bad", "bad_json")]
)
def test_require_stores_rejects_missing_or_invalid_config(make_tables, name, message):
    with pytest.raises(RoutingConfigError, match=message):
        configs.require_stores(
            make_tables(routing_configs=[("bad", "{")]).routing_configs, name
        )


def test_config_diff_counts_routes_of_enabled_stores(make_tables):
    old_config = config(
        make_store_config("A", "V000", "V001", "V002"), make_store_config("B", "V000")
    )
    new_config = config(
        make_store_config("A", "V002", "V000", "V000", "V003"),
        make_store_config("B", "V000", process=False),
    )
    tables = make_tables(
        feed=make_feed_rows(
            feed_row("V0001"), feed_row("V0001"), feed_row("V0011"), feed_row("v0001")
        ),
        routing_configs=[
            ("old", old_config),
            ("new", new_config),
            ("broken", new_config[:-1]),
        ],
    )
    expected = [
        ("A", "V000", 1, 2, "recounted", 2),
        ("A", "V001", 1, 0, "removed", -1),
        ("A", "V003", 0, 1, "added", 0),
        ("B", "V000", 1, 0, "removed", -2),
    ]
    feed_df = tables.feed
    configs_df = tables.routing_configs
    assert_same_rows(
        coverage.diff_routing_configs(feed_df, configs_df, "old", "new"), expected
    )
    assert coverage.diff_routing_configs(
        feed_df, configs_df, "absent", "broken"
    ).isEmpty()


def test_sample_config_diff_matches_python_reference(spark, sample_dir):
    routes = plain.flatten_config_routes(plain.configs(sample_dir))
    old_counts, new_counts = (
        Counter(
            (store_name, prefix)
            for config_name, store_name, _, enabled, _, prefix in routes
            if enabled and config_name == version
        )
        for version in ("previous", "active")
    )
    feed = plain.table(sample_dir, "vendor_feed")
    rows_per_prefix = Counter((row["item_number"] or "")[:4] for row in feed)
    expected = [
        (
            *key,
            old_counts[key],
            new_counts[key],
            (new_counts[key] - old_counts[key]) * rows_per_prefix[key[1]],
        )
        for key in old_counts | new_counts
        if old_counts[key] != new_counts[key]
    ]
    assert_same_rows(
        queries.routing_config_diff(spark, sample_dir).drop("change"), expected
    )


def test_publish_overwrites_previous_run(spark, make_tables, tmp_path):
    def publish(*item_numbers):
        tables = make_tables(
            feed=make_feed_rows(*map(feed_row, item_numbers)),
            stores=[store("A & B Dépôt", "V000"), store("Yard", "V001")],
        )
        report_df = change_report(
            tables.feed, tables.history, tables.catalog, date(2024, 1, 29)
        )
        delivery.publish_store_report(report_df, tables.stores, str(tmp_path))
        return delivery.read_store_report(spark, str(tmp_path)).select(
            "store_name", "item_number"
        )

    assert_same_rows(
        publish("V0001", "V0011"), [("A & B Dépôt", "V0001"), ("Yard", "V0011")]
    )
    assert_same_rows(publish("V0002"), [("A & B Dépôt", "V0002")])
    assert publish().isEmpty()
