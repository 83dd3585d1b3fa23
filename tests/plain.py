"""Unoptimized pure-Python reference implementations of jobs that cannot be expressed in SQL."""

import base64
import io
import json
import re
from collections import defaultdict
from datetime import date, timedelta
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from shelfwatch.schemas import FEED_COLUMNS, FEED_HEADERS, REPORT_COLUMNS


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def select_columns(rows: list[dict], columns) -> list[tuple]:
    return [tuple(row.get(name) for name in columns) for row in rows]


def read_sheet(
    content: bytes, sheet_name: str = "Vendor_data"
) -> dict[int, dict] | str:
    """Return cell values by row number and column letter, or an error code (standard layout only)."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return "not_workbook"

    def find_elements(part, tag):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def map_attributes(part, tag, key_attr, value_attr):
        return {
            el.getAttribute(key_attr): el.getAttribute(value_attr)
            for el in find_elements(part, tag)
        }

    def get_text(element, tag):
        matches = element.getElementsByTagName(tag)
        return "".join(node.data for el in matches for node in el.childNodes)

    sheet_ids = map_attributes("workbook.xml", "sheet", "name", "r:id")
    if sheet_name not in sheet_ids:
        return "no_sheet"
    part = map_attributes("_rels/workbook.xml.rels", "Relationship", "Id", "Target")[
        sheet_ids[sheet_name]
    ]
    shared_strings = [
        get_text(el, "t") for el in find_elements("sharedStrings.xml", "si")
    ]
    (styles,) = find_elements("styles.xml", "cellXfs")
    format_ids = [style.getAttribute("numFmtId") for style in styles.childNodes]

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "inlineStr"):
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else get_text(cell, "t")
            ) or None
        if cell_type == "e" or not raw_value:
            return None
        if format_ids[int(cell.getAttribute("s") or 0)] in ("14", "164"):
            return date(1899, 12, 30) + timedelta(float(raw_value))
        return float(raw_value)

    rows = defaultdict(dict)
    for cell in find_elements(part, "c"):
        column, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        if parse_cell(cell) is not None:
            rows[int(row_number)][column] = parse_cell(cell)
    return dict(rows)


def _coerce_cell_value(value, is_price: bool):
    if is_price and isinstance(value, str):
        return float(value) if re.fullmatch(r"-?\d+(\.\d+)?", value) else None
    if isinstance(value, date):
        return value.strftime("%m-%d-%Y")
    return (
        repr(value).removesuffix(".0")
        if isinstance(value, float) and not is_price
        else value
    )


def parse_feed(files: dict[str, bytes]) -> list[dict]:
    feed = []
    for file_name, content in files.items():
        sheet = read_sheet(content)
        if isinstance(sheet, str) or "Item Number" not in sheet.get(1, {}).values():
            continue
        column_by_header = {
            header: column for column, header in reversed(sheet.pop(1).items())
        }
        for row_number, cells in sheet.items():
            row = {
                name: _coerce_cell_value(
                    cells.get(column_by_header.get(header)), name.endswith("_price")
                )
                for name, header in zip(FEED_COLUMNS, FEED_HEADERS)
            }
            if any(value is not None for value in row.values()):
                prefix = row["item_number"] and row["item_number"][:4]
                feed.append(
                    dict(
                        row, source_file=file_name, source_row=row_number, prefix=prefix
                    )
                )
    return feed


def load_folder_files(data_dir: str) -> dict[str, bytes]:
    return {
        row["file_name"]: row["content"] for row in table(data_dir, "workbook_files")
    }


def load_latest_attachments(data_dir: str, since: date) -> dict[str, tuple[str, bytes]]:
    """Return the message ID and content of the latest decodable attachment per file name."""
    payloads = {
        (row["message_id"], row["attachment_id"]): row["data"]
        for row in table(data_dir, "mail_attachments")
    }
    messages = table(data_dir, "mail_messages")
    files = {}
    for message in sorted(
        messages, key=lambda msg: (msg["received_at"], msg["message_id"])
    ):
        subject = (message["subject"] or "").lower()
        if message["received_at"].date() < since or "item updates" not in subject:
            continue
        for part in message["mime_parts"] or []:
            payload = payloads.get((message["message_id"], part["attachment_id"])) or ""
            if part["filename"] and re.fullmatch(r"[\w-]+=*", payload):
                content = base64.urlsafe_b64decode(payload + "==")
                files[part["filename"]] = message["message_id"], content
    return files


def report(feed: list[dict], data_dir: str, status_date: date) -> list[dict]:
    def normalize(text):
        return (text or "").rstrip(" ").lower()

    actions = defaultdict(list)
    catalog_dates = defaultdict(list)
    for row in table(data_dir, "item_history"):
        if row["process_date"]:
            item_number = (row["proj_code"] or "") + (row["item_no"] or "")
            actions[normalize(item_number)].append(
                (row["process_date"], normalize(row["action"]))
            )
    for row in table(data_dir, "item_catalog"):
        catalog_dates[normalize(row["part_no"])].append(normalize(row["catalog_date"]))

    def classify_item(item_number):
        if not re.match("V00[0-7]", item_number or ""):
            return [None]
        history = actions[normalize(item_number)]
        latest_actions = [
            action for timestamp, action in history if timestamp == max(history)[0]
        ]
        return [
            "Delete" if action == "d" else "Change" if catalog_date else "Add"
            for action in latest_actions or [None]
            for catalog_date in catalog_dates[normalize(item_number)] or [None]
        ]

    labels = {
        item_number: classify_item(item_number)
        for item_number in {row["item_number"] for row in feed}
    }
    return [
        row | {"status": status, "status_date": status_date}
        for row in feed
        for status in labels[row["item_number"]]
    ]


def parse_config(body: str) -> list[dict] | str:
    """Parse a routing config into stores with ``routes`` pairs, or return the first error code."""
    duplicate_key_flags = []

    def to_dict(pairs):
        duplicate_key_flags.append(len(dict(pairs)) < len(pairs))
        return dict(pairs)

    def all_instances_of(expected_type, values):
        return all(isinstance(value, expected_type) for value in values)

    def is_valid_store(store):
        routes = store.get("vendorname4plprefix")
        return (
            isinstance(store.get("name"), str)
            and isinstance(store.get("distributionList"), dict)
            and isinstance(routes, list)
            and all(
                isinstance(route, dict) and all_instances_of(str, route.values())
                for route in routes
            )
        )

    try:
        root = json.loads(body, object_pairs_hook=to_dict, parse_constant=int)
    except ValueError:
        return "bad_json"
    if any(duplicate_key_flags):
        return "repeated_key"
    if not (isinstance(root, dict) and all_instances_of(list, root.values())):
        return "bad_shape"
    stores = [store for group in root.values() for store in group]
    if not (all_instances_of(dict, stores) and all(map(is_valid_store, stores))):
        return "bad_shape"
    if not all_instances_of(bool, (store.get("process") for store in stores)):
        return "bad_flag"
    if len({store["name"] for store in stores}) < len(stores):
        return "repeated_store"
    return [
        store
        | {
            "routes": [
                pair for route in store["vendorname4plprefix"] for pair in route.items()
            ]
        }
        for store in stores
    ]


def configs(data_dir: str) -> dict[str, list[dict] | str]:
    rows = table(data_dir, "routing_configs")
    return {row["config_name"]: parse_config(row["body"]) for row in rows}


def flatten_config_routes(parsed_configs: dict[str, list[dict] | str]) -> list[tuple]:
    return [
        (config_name, store["name"], index, store["process"], *route)
        for config_name, stores in parsed_configs.items()
        if not isinstance(stores, str)
        for store in stores
        for index, route in enumerate(store["routes"])
    ]


def store_reports(rows: list[dict], stores: list[dict]) -> dict[str, list[tuple]]:
    """Return the report rows for each enabled store, in workbook order."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["source_file"], row["source_row"], row["status"] or ""),
    )
    return {
        store["name"]: select_columns(
            [
                row
                for _, prefix in store["routes"]
                for row in sorted_rows
                if row["prefix"] == prefix
            ],
            REPORT_COLUMNS,
        )
        for store in stores
        if store["process"]
    }


def build_daily_reports(
    data_dir: str, status_date: date, config_name: str
) -> dict[str, list[tuple]]:
    files = {
        name: content
        for name, (_, content) in load_latest_attachments(data_dir, status_date).items()
    }
    rows = report(parse_feed(files), data_dir, status_date)
    return store_reports(rows, configs(data_dir)[config_name])
