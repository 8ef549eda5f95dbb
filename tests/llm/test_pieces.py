import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.piece_lattice import Lattice, Vocabulary
from tallyloom.llm.pieces import decode_documents, encode_and_check, load_vocabulary
from tests.compare import collect_rows, table
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def bpe():
    return load_vocabulary()


@pytest.fixture(scope="module")
def unigram():
    """Build a unigram model over "a" and "b" from a manually serialised protobuf message."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    scores = {
        "▁": -3.1,
        "a": -2.3,
        "b": -2.7,
        "ab": -3.2,
        "ba": -3.7,
        "▁a": -4.3,
        "abb": -4.9,
        "baab": -5.3,
    }
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    byte_fallback_spec = encode_field(2, b"\x98\x02\x01")
    keep_whitespace_spec = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    return Vocabulary(b"".join(pieces) + byte_fallback_spec + keep_whitespace_spec)


def assert_encoding_matches_reference(df, rows, vocabulary, **options):
    reference_ids = [
        None if text is None else vocabulary.processor.encode(text) for _, text in rows
    ]
    expected = [
        (doc_id, None, None, None) if ids is None else (doc_id, len(ids), ids, True)
        for (doc_id, _), ids in zip(rows, reference_ids)
    ]
    assert sort_rows(
        collect_rows(encode_and_check(df, vocabulary, **options))
    ) == sort_rows(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text(" a=-t\n\rhe", max_size=200), min_size=1, max_size=4)
)
def test_lattice_best_paths_match_bpe_encoding(bpe, texts):
    assert Lattice(bpe).encode(
        bpe.normalize(pa.array(texts))
    ).to_pylist() == bpe.processor.encode(texts)


def test_encoding_handles_cache_eviction_and_unknown_characters(bpe, monkeypatch):
    monkeypatch.setattr("tallyloom.llm.piece_lattice.CACHE_ENTRIES", 50)
    texts = [
        generate_text(1, 200, "cc"),
        "a🙂b 🙂🙂ing \0the 日本語のテキスト",
        "=" * 64,
    ]
    assert Lattice(bpe).encode(
        bpe.normalize(pa.array(texts))
    ).to_pylist() == bpe.processor.encode(texts)


def test_handles_chunk_boundaries_inside_tokens_and_unbroken_runs(spark, bpe):
    rng = random.Random(0)
    texts = [
        generate_text(1, 300, "cc"),
        "日本語のテキスト🙂" * 30,
        "international" * 40,
        *(" " * n for n in (33, 48, 301)),
    ]
    texts += [char * n for char in "a=-" for n in (255, 256, 257)]
    texts += [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("ab", "ert", "   a", "=-", "\0é\n")
    ]
    rows = list(enumerate(texts))
    assert_encoding_matches_reference(documents(spark, rows), rows, bpe, chunk_chars=32)


def test_unigram_encoding_is_optimal_across_chunks(spark, unigram):
    def score(ids):
        return sum(map(unigram.processor.get_score, ids))

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("ab", "aabb ü")
        for n in (7, 60, 333)
    ] + ["ba" * 90]
    encoded_df = encode_and_check(
        documents(spark, list(enumerate(texts))), unigram, chunk_chars=8
    )
    for doc_id, _, ids, round_trip_ok in collect_rows(encoded_df):
        assert round_trip_ok and score(ids) == pytest.approx(
            score(unigram.processor.encode(texts[doc_id]))
        )


def test_handles_edge_case_rows(spark, bpe):
    long_text = generate_text(1, 60_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "<s> <0x41>"),
        (None, "a"),
        (5, long_text),
        (5, long_text),
        (None, long_text[::-1]),
    ]
    assert_encoding_matches_reference(
        add_conflicting_columns(documents(spark, rows)), rows, bpe
    )
    assert_encoding_matches_reference(documents(spark, []), [], bpe)


def test_decodes_arbitrary_token_ids(spark, bpe):
    rows = [([1, 264, 0, 2, 200, 264],), ([],), (None,), ([264, None, -5, 10**6],)]
    decoded_df = decode_documents(table(spark, "token_ids array<int>", rows), bpe)
    assert [text for _, text in collect_rows(decoded_df)] == [
        bpe.processor.decode(rows[0][0]),
        "",
        None,
        "a" + " ⁇ " * 3,
    ]
