"""Zip archives whose entries consist of independently compressed segments.

Deflate streams that end on a full flush can be concatenated, so segments are compressed in parallel
across the cluster and simply copied into the archive. Each entry's comment indexes its segments,
which lets parallel readers decompress only the ones they need. The result is a standard zip file.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import BinaryIO, NamedTuple, Self
from zipfile import ZIP_DEFLATED, BadZipFile, ZipInfo

# Struct formats for the zip and ZIP64 records.
_LOCAL_HEADER = "<4s5H3I2H"
_DIRECTORY_ENTRY = "<4s6H3I5H2I"
_END = "<4s4H2IH"
_WIDE_END = "<4sQ2H2I4Q"
_WIDE_END_LOCATOR = "<4sIQI"

_PLAIN_VERSION, _WIDE_VERSION = 20, 45
_FIRST_OF_1980 = 0x21
# Sizes and offsets at or above this threshold use ZIP64. The 32-bit field then holds a sentinel.
_WIDE_FROM, _SEE_WIDE = 1 << 31, 0xFFFFFFFF

# The CRC-32 polynomial in reversed bit order.
_POLYNOMIAL = 0xEDB88320


class Segment(NamedTuple):
    """Compressed bytes, with the CRC-32 and size of the uncompressed data."""

    data: bytes
    crc: int
    size: int

    @classmethod
    def of(cls, raw: bytes, last: bool = False) -> Self:
        compressor = zlib.compressobj(level=2, wbits=-zlib.MAX_WBITS)
        data = compressor.compress(raw) + compressor.flush(
            zlib.Z_FINISH if last else zlib.Z_FULL_FLUSH
        )
        return cls(data, zlib.crc32(raw), len(raw))


def write_archive(
    stream: BinaryIO, entries: Iterable[tuple[str, list[Segment]]]
) -> None:
    """Write a zip archive. Each entry needs an ASCII name and a final ``last=True`` segment."""
    directory = []
    for name, segments in entries:
        filename = name.encode("ascii")
        offset = stream.tell()
        crc = 0
        for segment in segments:
            crc = _shift_crc(crc, segment.size) ^ segment.crc
        size = sum(s.size for s in segments)
        compressed_size = sum(len(s.data) for s in segments)
        version, extra = _PLAIN_VERSION, b""
        if max(size, compressed_size, offset) >= _WIDE_FROM:
            version = _WIDE_VERSION
            extra = struct.pack("<2H3Q", 1, 24, size, compressed_size, offset)
            size = compressed_size = offset = _SEE_WIDE
        common_fields = (
            version,
            0,
            ZIP_DEFLATED,
            0,
            _FIRST_OF_1980,
            crc,
            compressed_size,
            size,
        )
        common_fields += len(filename), len(extra)
        stream.write(
            struct.pack(_LOCAL_HEADER, b"PK\3\4", *common_fields) + filename + extra
        )
        for segment in segments:
            stream.write(segment.data)
        comment = " ".join(f"{len(s.data)}:{s.crc}" for s in segments).encode()
        fields = b"PK\1\2", version, *common_fields, len(comment), 0, 0, 0, offset
        directory.append(
            struct.pack(_DIRECTORY_ENTRY, *fields) + filename + extra + comment
        )

    start = stream.tell()
    count = len(directory)
    size = sum(map(len, directory))
    stream.write(b"".join(directory))
    if start >= _WIDE_FROM:
        header = (
            b"PK\6\6",
            struct.calcsize(_WIDE_END) - 12,
            _WIDE_VERSION,
            _WIDE_VERSION,
        )
        stream.write(struct.pack(_WIDE_END, *header, 0, 0, count, count, size, start))
        stream.write(struct.pack(_WIDE_END_LOCATOR, b"PK\6\7", 0, start + size, 1))
        start = _SEE_WIDE
    stream.write(struct.pack(_END, b"PK\5\6", 0, 0, count, count, size, start, 0))


def read_stripe(
    file: BinaryIO, entry: ZipInfo, stripe_index: int, num_stripes: int
) -> Iterator[bytes]:
    """Decompress an entry's first and last segments and every ``num_stripes``-th one in between."""
    sizes, crcs = zip(*(map(int, token.split(b":")) for token in entry.comment.split()))
    header_size = (
        struct.calcsize(_LOCAL_HEADER) + len(entry.filename) + len(entry.extra)
    )
    first, *middle, last = zip(
        accumulate(sizes, initial=entry.header_offset + header_size), sizes, crcs
    )
    for offset, size, crc in (first, *middle[stripe_index::num_stripes], last):
        file.seek(offset)
        raw = zlib.decompressobj(-zlib.MAX_WBITS).decompress(file.read(size))
        if zlib.crc32(raw) != crc:
            raise BadZipFile(f"wrong checksum at byte {offset}")
        yield raw


def _shift_crc(crc: int, num_bytes: int) -> int:
    """Shift a CRC so it can be XORed with that of the next ``num_bytes`` (CRC-32 is linear)."""
    factor = 1 << (31 - 8)
    while num_bytes:
        if num_bytes & 1:
            crc = _gf2_multiply(crc, factor)
        factor = _gf2_multiply(factor, factor)
        num_bytes = num_bytes >> 1
    return crc


def _gf2_multiply(left: int, right: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ _POLYNOMIAL * (right & 1)
    return product
