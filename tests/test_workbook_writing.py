from dataclasses import replace
from datetime import date, datetime
from xml.dom import minidom
from zipfile import ZipFile

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from shelfwatch.errors import InputError
from shelfwatch.sinks import workbooks
from tests import plain
from tests.compare import assert_same_rows, collect_rows

SHEET_SCHEMA = (
    StructType().add("text", "string").add("price", "double").add("day", "date")
)
LAYOUT = workbooks.SheetLayout("Report", SHEET_SCHEMA)
ROW_SCHEMA = "workbook string, row_no long, text string, price double, day date"

EDGE_CASE_TEXTS = [
    " 007 ",
    '<a> & "b" ]]>',
    "a\r\nb\t",
    "\x00\x1f",
    "_x0041_x0042_",
    "_x0041\x01",
]
EDGE_CASE_TEXTS += ["=1+1", "</row><row ", "工業用 😀", "x" * 200_000]


def round_trip(df, output_dir, layout=LAYOUT):
    workbooks.write_workbooks(df, str(output_dir), layout)
    manifest = workbooks.build_workbook_manifest(df, str(output_dir), layout)
    return workbooks.read_workbooks(manifest, layout).select(df.columns)


def numbered(spark, num_rows):
    return spark.range(1, num_rows + 1).select(
        lit("a.xlsx").alias("workbook"),
        col("id").alias("row_no"),
        concat(lit("row "), "id").alias("text"),
        (col("id") / 7).alias("price"),
        lit(None).cast("date").alias("day"),
    )


@given(
    st.lists(
        st.tuples(
            st.text(min_size=1),
            st.none() | st.floats(allow_nan=False, allow_infinity=False),
            st.none() | st.dates(date(1900, 3, 1)),
        )
    )
)
@example([(text, 1e-7, date(2024, 1, 26)) for text in EDGE_CASE_TEXTS])
def test_round_trip_preserves_exact_values(spark, tmp_path, values):
    records = [("a.xlsx", row_no, *row) for row_no, row in enumerate(values, 1)]
    assert (
        sorted(
            collect_rows(
                round_trip(spark.createDataFrame(records, ROW_SCHEMA), tmp_path)
            )
        )
        == records
    )


def test_cell_types_are_recognized_by_independent_reader(spark, tmp_path):
    records = [
        ("a.xlsx", 1, "007", 2.5, date(2024, 1, 26)),
        ("a.xlsx", 2, None, 3.0, None),
    ]
    workbooks.write_workbooks(
        spark.createDataFrame(records, ROW_SCHEMA), str(tmp_path), LAYOUT
    )
    assert plain.read_sheet((tmp_path / "a.xlsx").read_bytes(), "Report") == {
        1: {"A": "007", "B": 2.5, "C": date(2024, 1, 26)},
        2: {"B": 3.0},
    }


def test_timestamps_are_written_with_datetime_format(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, 26, 18),
        datetime(2999, 12, 31, 23, 59, 59, 999_000),
    ]
    records = [
        ("a.xlsx", row_no, timestamp) for row_no, timestamp in enumerate(timestamps, 1)
    ]
    df = spark.createDataFrame(
        records, "workbook string, row_no long, time timestamp_ntz"
    )
    layout = workbooks.SheetLayout("Report", df.select("time").schema)
    assert_same_rows(round_trip(df, tmp_path, layout), records)
    with ZipFile(tmp_path / "a.xlsx") as archive:
        assert b'<c r="A1" s="2"><v>45317.75</v>' in archive.read(
            "xl/worksheets/sheet1.xml"
        )
        assert b'formatCode="mm-dd-yyyy hh:mm:ss"' in archive.read("xl/styles.xml")


def test_multi_segment_sheet_produces_valid_archive(spark, tmp_path):
    df = numbered(spark, 30_000)
    assert_same_rows(round_trip(df, tmp_path), collect_rows(df))
    with ZipFile(tmp_path / "a.xlsx") as archive:
        assert archive.testzip() is None
        xml_parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    row_elements = xml_parts["xl/worksheets/sheet1.xml"].getElementsByTagName("row")
    assert [int(element.getAttribute("r")) for element in row_elements] == list(
        range(1, 30_001)
    )
    assert 'formatCode="mm-dd-yyyy"' in xml_parts["xl/styles.xml"].toxml()


@pytest.mark.parametrize(
    ("headers", "sizes"), [((), [4, 4, 1]), (("T", "P", "D"), [4, 4, 4])]
)
def test_rows_are_split_across_sheets_at_max_rows(spark, tmp_path, headers, sizes):
    df = numbered(spark, 9)
    layout = replace(LAYOUT, headers=headers, max_rows=4)
    assert_same_rows(round_trip(df, tmp_path, layout), collect_rows(df))
    content = (tmp_path / "a.xlsx").read_bytes()
    sheets = [
        plain.read_sheet(content, name) for name in ("Report", "Report_2", "Report_3")
    ]
    assert [len(sheet) for sheet in sheets] == sizes
    assert [sheet[1]["A"] == "T" for sheet in sheets] == [bool(headers)] * 3
    assert plain.read_sheet(content, "Report_4") == "no_sheet"


def test_write_prevents_path_traversal_and_overwrites_existing_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "A & B Dépôt.xlsx").write_bytes(b"stale")
    file_names = ["A & B Dépôt.xlsx", "../up.xlsx", "a/b.xlsx", "a%2Fb.xlsx"]
    df = spark.createDataFrame(
        [(name, 1, name, None, None) for name in file_names], ROW_SCHEMA
    )
    assert_same_rows(round_trip(df, output_dir), collect_rows(df))
    assert list(tmp_path.iterdir()) == [output_dir] and len(
        list(output_dir.iterdir())
    ) == len(file_names)


def test_reading_corrupt_workbook_raises(spark, tmp_path):
    result_df = round_trip(numbered(spark, 3), tmp_path)
    (tmp_path / "a.xlsx").write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="a.xlsx: not_workbook"):
        result_df.collect()


@pytest.mark.parametrize(
    "change",
    [
        {"name": "Add/Change"},
        {"name": ""},
        {"columns": StructType().add("a", "binary")},
    ],
)
def test_invalid_sheet_layout_is_rejected(change):
    with pytest.raises(InputError, match="a sheet cannot"):
        replace(LAYOUT, **change)
