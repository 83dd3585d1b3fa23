import struct
import zlib
from itertools import groupby

from shelfwatch.llm import queries
from shelfwatch.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read, encode_token_ids


def unpack_token_ids(packed_ids):
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def sort_and_validate_pieces(pieces, sequence_length):
    """Collect and sort the pieces, asserting that they fill the sequences contiguously."""
    pieces = sorted(pieces.collect(), key=lambda row: (row.sequence_id, row.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


def test_every_sample_document_is_packed_exactly_once(spark, sample_dir):
    texts = dict(read(sample_dir)[["doc_id", "text"]].values)
    pieces = sort_and_validate_pieces(queries.packed_pieces(spark, sample_dir), 1024)
    for doc_id, doc_pieces in groupby(pieces, lambda row: row.doc_id):
        token_ids = [*encode_token_ids(texts.pop(doc_id)), 0]
        doc_offset = 0
        for piece in doc_pieces:
            piece_tokens = token_ids[doc_offset : doc_offset + piece.length]
            assert (piece.start, piece.doc_tokens) == (doc_offset, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)
            )
            doc_offset += piece.length
        assert doc_offset == len(token_ids)
    assert not texts


def test_edge_case_rows_round_trip_across_partitions(odd_docs, no_docs):
    restored = []
    for piece in sort_and_validate_pieces(
        pack_documents(odd_docs.repartition(9, "lang", "doc_id"), 64), 64
    ):
        if piece.start == 0:
            restored.append((piece.doc_id, []))
        restored[-1][1].extend(unpack_token_ids(piece.ids))
    expected = [
        (doc_id, [*encode_token_ids(text), 0]) for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert sorted(restored, key=repr) == sorted(expected, key=repr)
    assert pack_documents(no_docs).isEmpty()


def test_preserves_order_and_pads_only_last_sequence(spark, at_scale):
    texts = ["a b c d e f g h i", None, "j k l m n o p"]
    docs = documents(spark, texts).repartition(3)
    token_ids = [
        token_id for text in texts for token_id in (*encode_token_ids(text), 50256)
    ]

    def collect_sequences(sequence_length):
        pieces = pack_documents(docs, sequence_length, end_id=50256, order=["doc_id"])
        return (
            assemble_sequences(pieces, sequence_length, pad_id=7)
            .orderBy("sequence_id")
            .collect()
        )

    rows = collect_sequences(8)
    assert [unpack_token_ids(row.ids) for row in rows] == [
        token_ids[:8],
        token_ids[8:16],
        token_ids[16:] + [7] * 5,
    ]
    assert rows[1].boundaries == [(0, 2, 0, 8), (2, 1, 1, 0), (3, 5, 2, 0)]
    assert (
        unpack_token_ids(collect_sequences(15)[-1].ids) == token_ids[15:]
        and len(token_ids[15:]) == 4
    )
