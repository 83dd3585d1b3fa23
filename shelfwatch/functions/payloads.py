"""Validate and decode mail payloads (base64url, with or without padding)."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, replace, sha2, unbase64, when


def payload_outcome(data: Column) -> Column:
    """Return 'empty', 'invalid' or 'ok'. Check before decoding: Spark skips invalid characters."""
    remainder = octet_length(data) % 4
    has_valid_length = when(data.endswith("="), remainder == 0).otherwise(
        remainder != 1
    )
    return (
        when(data.isNull() | (data == ""), "empty")
        .when(has_valid_length & data.rlike(r"\A[\w-]++={0,2}\z"), "ok")
        .otherwise("invalid")
    )


def decode_payload(data: Column) -> Column:
    """Decode a payload to bytes. Assumes its ``payload_outcome`` is 'ok'."""
    standard_base64 = replace(replace(data, lit("-"), lit("+")), lit("_"), lit("/"))
    return unbase64(standard_base64)


def fingerprint(content: Column | str) -> list[Column]:
    """Return the ``size_bytes`` and ``sha256`` columns for a file's content."""
    return [
        octet_length(content).cast("long").alias("size_bytes"),
        sha2(content, 256).alias("sha256"),
    ]
