import random
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr

from shelfwatch.feed.workbooks import feed_rows, read_vendor_sheets
from shelfwatch.matching import headers, makers, names, queries
from shelfwatch.schemas import FEED_COLUMNS, FEED_HEADERS
from shelfwatch.sources.tables import Tables
from tests import plain
from tests.builders import make_feed_rows, feed_row, workbook
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_names_match_brute_force_jaccard(
    make_tables, any_scale, monkeypatch, threshold
):
    monkeypatch.setattr(names, "_BUNDLE_ITEMS", 3)
    rng = random.Random(0)
    vocabulary = [f"w{index}" for index in range(70)]
    token_sets = [{"same", "name"}] * 8
    for size in (1, 3, 4, 5, 8, 9, 10, 12, 14, 15, 16, 20, 40):
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(14):
            sampled_tokens = rng.sample(
                base_tokens, max(size - rng.randrange(2 + size // 4), 1)
            )
            token_sets.append(
                {*sampled_tokens, *rng.sample(vocabulary, rng.randrange(3))}
            )
    items = {
        f"v{index:04}": (rng.choice("AAAB"), tokens)
        for index, tokens in enumerate(token_sets)
    }

    expected = [
        (key_a, key_b, len(tokens_a & tokens_b) / len(tokens_a | tokens_b))
        for (key_a, (mfr_a, tokens_a)), (key_b, (mfr_b, tokens_b)) in combinations(
            items.items(), 2
        )
        if mfr_a == mfr_b
        and len(tokens_a & tokens_b) / len(tokens_a | tokens_b) >= threshold
    ]
    rows = [
        feed_row(key, mfr_name=item[0], item_name=", ".join(item[1]))
        for key, item in items.items()
    ]
    feed_df = make_tables(feed=make_feed_rows(*rows)).feed
    assert_same_rows(names.similar_item_names(feed_df, threshold), expected)


def test_manufacturer_names_merge_only_with_evidence(make_tables, any_scale):
    # Spelling -> (row count, part number, expected resolved name, expected match type).
    spellings = {
        "Forgeron Geräte": (40, "F-1", "Forgeron Geräte", "canonical"),
        "FORGERON GERATE, Inc. ": (3, "F-2", "Forgeron Geräte", "restyled"),
        "Forgreon Geräte": (12, "f-1", "Forgeron Geräte", "misspelt"),
        "Forgron Geräte": (1, None, "Forgeron Geräte", "misspelt"),
        "Forgreon Gerte": (1, None, "Forgeron Geräte", "misspelt"),
        "Fergeron Geräte": (2, "X-9", "Fergeron Geräte", "canonical"),
        "Millstone": (2, "F-1", "Millstone", "canonical"),
        "Milstone": (2, "M-2", "Milstone", "canonical"),
        "Inc.": (1, None, "Inc.", "canonical"),
        "?": (1, None, "?", "canonical"),
    }
    rows = [feed_row("V0001", mfr_name=name) for name in (None, " ")]
    for name, (count, part_number, _, _) in spellings.items():
        rows += [feed_row("V0001", mfr_name=name, part_number=part_number)] * count
    result = makers.resolve_manufacturer_names(
        make_tables(feed=make_feed_rows(*rows)).feed
    )
    assert_same_rows(
        result, [(name, *case[2:], case[0]) for name, case in spellings.items()]
    )


def test_corrects_manufacturer_typos_injected_into_sample_feed(spark, large_sample_dir):
    def resolve_names(df):
        return dict(
            makers.resolve_manufacturer_names(df)
            .select("mfr_name", "resolved_name")
            .collect()
        )

    # Corrupt the manufacturer name in about 1 in 30 rows, using one of three mutations.
    noisy_name = expr("""
        CASE pmod(xxhash64(source_file, source_row), 90)
            WHEN 0 THEN overlay(mfr_name, '', 3, 1)
            WHEN 1 THEN overlay(mfr_name, 'q', 7, 1)
            WHEN 2 THEN upper(mfr_name) || ' LTD.'
            ELSE mfr_name END
    """)
    feed_df = Tables(spark, large_sample_dir).feed.where("trim(mfr_name) != ''")
    baseline = resolve_names(feed_df)
    result = resolve_names(feed_df.withColumn("mfr_name", noisy_name))
    typo_pairs = (
        feed_df.select("mfr_name", noisy_name)
        .where(noisy_name != col("mfr_name"))
        .collect()
    )
    assert (
        mean(result[typo] == baseline[original] for original, typo in typo_pairs)
        >= 0.95
    )
    assert len({result[name] for name in baseline.values()}) == len(
        set(baseline.values())
    )


def test_maps_renamed_headers_by_name_or_cell_values(spark, sample_dir, any_scale):
    rows = plain.select_columns(
        plain.table(sample_dir, "vendor_feed")[::100], FEED_COLUMNS
    )
    header_aliases = {
        "Item Number": "Article",
        "Item Name": "Description",
        "Mfr Name": "Hersteller",
        "UOM": "uom ",
        "SIN": "Column K",
        "Sell Price": "Unit Price",
        "Cost Price": "Our cost",
    }
    renamed_headers = [
        header_aliases.get(header, header) for header in FEED_HEADERS
    ] + ["Remarks"]
    files = [
        (
            "renamed",
            workbook(
                *((*row, "call us first") for row in rows), headers=renamed_headers
            ),
        ),
        ("just an extra", workbook(*rows, headers=[*FEED_HEADERS, "Price"])),
        ("unrelated", workbook(("V0001", "yes"), headers=["Item Number", "In stock"])),
        ("text", b"not a workbook"),
    ]
    result = headers.suggest_header_mappings(
        read_vendor_sheets(
            spark.createDataFrame(files, "file_name string, content binary")
        ),
        Tables(spark, sample_dir).feed,
    )
    expected = [("renamed", alias, header) for header, alias in header_aliases.items()]
    assert_same_rows(result.select("file_name", "header", "suggested_header"), expected)


def test_recovers_all_rows_from_workbook_with_renamed_headers(spark, sample_dir):
    rows = plain.select_columns(
        plain.table(sample_dir, "vendor_feed")[::200], FEED_COLUMNS
    ) + [(), (7, None)]

    def make_files_df(**contents):
        return spark.createDataFrame(
            list(contents.items()), "file_name string, content binary"
        )

    original = workbook(*rows)
    renamed = workbook(
        *rows, headers=["Item #", "Supplier", "Description", *FEED_HEADERS[3:]]
    )
    input_df = make_files_df(renamed=renamed, intact=original, text=b"not a workbook")
    recovered_df = headers.recover_renamed_columns(
        input_df, Tables(spark, sample_dir).feed
    )
    assert_same_rows(
        recovered_df,
        collect_rows(feed_rows(read_vendor_sheets(make_files_df(renamed=original)))),
    )


def test_maps_all_renamed_sample_headers(spark, large_sample_dir):
    alias_to_header = {
        "Item #": "Item Number",
        "Description": "Item Name",
        "MFR NAME": "Mfr Name",
        "Manufacturer": "Mfr Name",
        "Unit": "UOM",
        "UOM ": "UOM",
        "Vendor SKU": "Vendor Part Number",
        "Unit Price": "Sell Price",
    }
    expected = [
        (name, header, alias_to_header[header])
        for name, content in plain.load_folder_files(large_sample_dir).items()
        if isinstance(sheet := plain.read_sheet(content), dict)
        for header in sheet[1].values()
        if header in alias_to_header
    ]
    result = queries.header_mapping_suggestions(spark, large_sample_dir)
    assert_same_rows(result.select("file_name", "header", "suggested_header"), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.manufacturer_name_resolution,
        queries.header_mapping_suggestions,
        queries.recovered_workbook_rows,
    ],
)
def test_empty_tables_return_no_matches(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
