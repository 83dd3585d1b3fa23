"""Sequence packing: concatenate document tokens and split them into fixed-length sequences.

The first pass tokenizes and materializes each document with its offset within its partition. A
prefix sum over the per-partition token totals converts those to global offsets in the token stream.
The second pass splits the materialized documents at sequence boundaries. Because the offsets are
stored with the rows, a retried task stays consistent with the others.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwatch.llm import texts as T
from shelfwatch.llm.tokens import (
    ID_TYPE,
    WORD_SLICE_BYTES,
    broadcast_tokenizer,
    make_text_encoder,
)
from shelfwatch.storage.scratch import materialize

_TOKENIZED_SCHEMA = (
    "doc_id long, part int, part_offset long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    end_id: int = 0,
    order: Sequence[str | Column] = (),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split documents at training sequence boundaries, and return one row per piece.

    A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers, with the checksum ``ids_crc32``. ``end_id`` is appended to every
    document, so a null or empty text yields only that id. Every row is packed, including
    duplicates, and all sequences but the last are full.

    Documents are sorted by ``order``, which costs one shuffle, or else packed in input order.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs at least one token")
    spark = docs.sparkSession
    tokenize = partial(_tokenize, broadcast_tokenizer(spark, tokenizer_path), end_id)
    tokenized = materialize(
        _sort_documents(docs, order).mapInArrow(tokenize, _TOKENIZED_SCHEMA)
    )
    totals = dict(tokenized.groupBy("part").agg(F.sum("doc_tokens")).collect())
    part_starts = T.sizes_to_bounds(
        [totals.get(part, 0) for part in range(max(totals, default=0))]
    )
    split = partial(
        _split_into_pieces, spark.sparkContext.broadcast(part_starts), sequence_length
    )
    return tokenized.mapInArrow(split, _PIECES_SCHEMA).withColumn(
        "ids_crc32", crc32("ids")
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Group pieces into one row per ``sequence_id``, with ``ids``, ``n_tokens`` and ``boundaries``.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece.ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad(ids, lit(sequence_length * ID_TYPE.itemsize), padding)
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _sort_documents(docs: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    columns = col("doc_id").cast("long"), T.clean_text().alias("text")
    if not order:
        return docs.select(*columns)
    keyed_docs = docs.select(*columns, struct(*order, xxhash64("text")).alias("place"))
    # Break ties by input partition so a long run of duplicates can span several range partitions.
    return (
        keyed_docs.withColumn("origin", spark_partition_id())
        .repartitionByRange("place", "origin")
        .sortWithinPartitions("place")
        .select("doc_id", "text")
    )


def _tokenize(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode, part_total = None, 0
    for batch in batches:
        encode = encode or make_text_encoder(tokenizer.value)
        for row_slice in T.iter_text_slices(batch["text"], WORD_SLICE_BYTES):
            data, byte_bounds = T.flatten_bytes(encode(batch["text"][row_slice]))
            text_bounds = byte_bounds // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), text_bounds[1:], end_id)
            bounds = text_bounds + np.arange(len(text_bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "part": np.full(
                        len(bounds) - 1, TaskContext.get().partitionId(), np.int32
                    ),
                    "part_offset": part_total + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": T.unflatten_bytes(ids, bounds * ID_TYPE.itemsize).cast(
                        pa.binary()
                    ),
                }
            )
            part_total += len(ids)


def _split_into_pieces(
    part_starts: Broadcast, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_tokens = batch["doc_tokens"].to_numpy()
        doc_starts = (
            part_starts.value[batch["part"].to_numpy()]
            + batch["part_offset"].to_numpy()
        )
        doc_ends = doc_starts + doc_tokens
        piece_counts = (
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        sequence_ids = T.concat_ranges(doc_starts // sequence_length, piece_counts)
        piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
        lengths = (
            np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        ids = T.unflatten_bytes(
            T.flatten_bytes(batch["ids"])[0],
            T.sizes_to_bounds(lengths) * ID_TYPE.itemsize,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": piece_starts - doc_starts[doc_idx],
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "ids": ids.cast(pa.binary()),
            }
        )
