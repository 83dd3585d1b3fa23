"""Resolve manufacturer name variants and misspellings to one canonical name.

Spellings that differ only in case, accents, punctuation or a legal suffix share a normalized name
(``form``). Different manufacturers can have near-identical names, so a normalized name is treated
as a misspelling of a more frequent one only with supporting evidence: either the two share part
numbers, or the name is rare and is missing a single letter. No all-pairs comparison is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from shelfwatch.functions.text import folded, is_blank
from shelfwatch.operators.graphs import follow_links
from shelfwatch.operators.joins import lookup_join
from shelfwatch.storage.scratch import materialize

# Legal entity suffixes stripped from the end of a name.
LEGAL_SUFFIXES = (
    "ag co company corp corporation gmbh inc incorporated limited llc ltd plc".split()
)

# Lowercase accented letters and their ASCII equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"


def normalize_manufacturer_name(name: Column | str) -> Column:
    """Normalize a name to lowercase letters and digits, stripping accents and legal suffixes."""
    unaccented = translate(lower(name), _ACCENTED + ".", _UNACCENTED)
    cleaned = trim(regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", " "))
    normalized = regexp_replace(
        cleaned, rf"(?: (?:{'|'.join(LEGAL_SUFFIXES)}))+\z| ", ""
    )
    return coalesce(nullif(normalized, lit("")), folded(name))


def resolve_manufacturer_names(
    feed: DataFrame,
    max_edits: int = 2,
    max_freq_ratio: float = 0.1,
    min_length: int = 6,
) -> DataFrame:
    """Map every non-blank ``mfr_name`` to its manufacturer's most frequent spelling.

    ``resolution`` gives the match type: 'canonical', 'restyled' or 'misspelt'. A normalized name
    shorter than ``min_length`` is never treated as a misspelling, since a one-letter difference
    between short names usually indicates a different manufacturer.
    """
    listings = materialize(
        feed.where(~is_blank("mfr_name"))
        .groupBy("mfr_name", folded("part_number").alias("part"))
        .agg(count("*").alias("feed_rows"))
        .withColumn("form", normalize_manufacturer_name("mfr_name"))
    )
    spellings = listings.groupBy("form", "mfr_name").agg(
        F.sum("feed_rows").alias("feed_rows")
    )
    top_spelling = min_by(trim("mfr_name"), struct(-col("feed_rows"), "mfr_name"))
    normalized_names = materialize(
        spellings.groupBy("form").agg(
            F.sum("feed_rows").alias("weight"), top_spelling.alias("resolved_name")
        )
    )

    name_counts = normalized_names.select("form", "weight")
    candidates = _match_by_shared_parts(
        listings, name_counts, max_edits, min_length
    ).unionByName(_match_by_single_deletion(name_counts, max_freq_ratio, min_length))
    best_match = F.max(struct("shared_parts", "target"))["target"]["form"]
    links = candidates.groupBy(col("form").alias("node")).agg(
        best_match.alias("target")
    )
    roots = follow_links(links).select(col("node").alias("form"), "root")

    resolution = (
        when(col("root").isNotNull(), "misspelt")
        .when(col("mfr_name") != col("resolved_name"), "restyled")
        .otherwise("canonical")
    )
    return (
        spellings.join(roots, "form", "left")
        .withColumn("form", coalesce("root", "form"))
        .join(normalized_names, "form")
        .select(
            "mfr_name", "resolved_name", resolution.alias("resolution"), "feed_rows"
        )
    )


def _match_by_shared_parts(
    listings: DataFrame, name_counts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Match names to the most frequent name sharing a part number, if within ``max_edits``."""
    eligible = listings.where(col("part").rlike(r"\d") & (length("form") >= min_length))
    with_counts = lookup_join(eligible.select("form", "part"), name_counts, ["form"])
    top_names = with_counts.groupBy("part").agg(
        F.max(struct("weight", "form")).alias("target")
    )
    return (
        lookup_join(eligible.select("form", "part"), top_names, ["part"])
        .where(levenshtein("form", "target.form", max_edits) > 0)
        .groupBy("form", "target")
        .agg(count("*").alias("shared_parts"))
    )


def _match_by_single_deletion(
    name_counts: DataFrame, max_freq_ratio: float, min_length: int
) -> DataFrame:
    """Match rare names that equal a much more frequent name with one letter deleted."""
    position = col("position")
    name_hash = xxhash64("form")
    # A name has one deletion variant per letter, so shuffle only their hashes.
    deletion_variants = (
        name_counts.where(
            (length("form") > min_length) & (col("weight") * max_freq_ratio >= 1)
        )
        .withColumn("target_id", name_hash)
        .withColumn("position", explode(sequence(lit(1), length("form"))))
        .where(col("form").substr(position, lit(1)).rlike(r"\p{L}"))
        .select(
            "target_id",
            xxhash64(overlay("form", lit(""), position, 1)).alias("form_id"),
        )
    )
    targets = name_counts.select(
        name_hash.alias("target_id"), struct("weight", "form").alias("target")
    )
    return (
        name_counts.withColumn("form_id", name_hash)
        .join(deletion_variants, "form_id")
        .join(targets, "target_id")
        .where(col("weight") <= col("target.weight") * max_freq_ratio)
        .where(levenshtein("form", "target.form", 1) == 1)
        .select("form", "target", lit(0).alias("shared_parts"))
    )
