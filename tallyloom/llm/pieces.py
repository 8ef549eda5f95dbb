"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A document longer than one chunk is split at fixed offsets, which may fall inside a piece. Each chunk
yields a max-plus transfer matrix between the pieces that could cross its two boundaries. Multiplying
the matrices, which is associative, determines the piece at every boundary, and each chunk is then
backtraced independently. A shorter document is a single chunk with known boundaries and needs no shuffle.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallyloom.llm.arrays import run_offsets, strings
from tallyloom.llm.frames import map_groups, settled, with_arrow_columns
from tallyloom.llm.piece_lattice import Lattice, Vocabulary, boundary_states
from tallyloom.session import get_parallelism
from tallyloom.staging import stage

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 15

_CHUNKS_SCHEMA = "chunks array<struct<text string, first int, end int>>"
_TRANSFER_SCHEMA = "matrix array<array<double>>, entries array<int>, exits array<int>"


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model file, defaulting to `DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory."""
    return Vocabulary(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, matching SentencePiece's output for the full text.

    Null text yields null ids and empty text yields an empty array. Rows are encoded independently,
    even if their ids are null or duplicated. ``text_hash`` is Spark's ``xxhash64`` of the text, so
    decoded output can be verified without the original.
    """
    lattice = Lattice(vocabulary)
    small_df, large_df = _split_by_size(documents, vocabulary, chunk_chars)
    return _encode_unchunked(small_df, lattice, vocabulary.normalize).unionByName(
        _encode_in_chunks(large_df, lattice, chunk_chars)
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``. A null array yields null text.

    Control ids decode to nothing, null and unknown ids to the model's unknown symbol, and invalid
    UTF-8 bytes to U+FFFD. As in SentencePiece, a literal U+2581 decodes to a space.
    """
    return with_arrow_columns(
        encoded_df,
        lambda ids: {"text": vocabulary.decode(ids)},
        "text string",
        "token_ids",
    )


def encode_and_check(
    documents: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode each document and check that its tokens decode back to the original text.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``. The last three are null for null text.
    """
    lattice = Lattice(vocabulary)
    small_df, large_df = _split_by_size(documents, vocabulary, chunk_chars)

    # Encode and decode in one call, since a second call would need a second Python worker per task.
    def encode_and_verify(texts: pa.Array) -> dict:
        ids = _encode_texts(lattice, vocabulary.normalize, texts)
        return {"token_ids": ids, "round_trip": pc.equal(vocabulary.decode(ids), texts)}

    decoded_df = decode_documents(
        _encode_in_chunks(large_df, lattice, chunk_chars), vocabulary
    )
    checked_df = with_arrow_columns(
        small_df, encode_and_verify, "token_ids array<int>, round_trip boolean", "text"
    ).unionByName(
        decoded_df.withColumn("round_trip", xxhash64("text") == col("text_hash"))
    )
    return checked_df.selectExpr(
        "doc_id", "bigint(array_size(token_ids)) AS n_tokens", "token_ids", "round_trip"
    )


def _split_by_size(
    documents: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that fit in a single chunk and those that need chunking."""
    if chunk_chars < 2 * vocabulary.longest:
        raise ValueError(
            f"A chunk must hold two pieces: {2 * vocabulary.longest} characters."
        )
    hashed_df = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    is_large = coalesce(octet_length("text") > chunk_chars, lit(False))
    return hashed_df.filter(~is_large), hashed_df.filter(is_large)


@settled
def _encode_in_chunks(rows: DataFrame, lattice: Lattice, chunk_chars: int) -> DataFrame:
    n_partitions = get_parallelism(rows.sparkSession)
    split_df = with_arrow_columns(
        rows,
        partial(_split_into_chunks, lattice.vocabulary, chunk_chars),
        _CHUNKS_SCHEMA,
        "text",
    )
    numbered_df = split_df.select(
        "doc_id", "text_hash", "chunks", monotonically_increasing_id().alias("row")
    )
    chunks = numbered_df.select(
        "row", "doc_id", "text_hash", posexplode("chunks").alias("chunk", "part")
    )
    # Materialize before any shuffle so that row ids stay stable across task retries.
    chunks = stage(
        chunks.select("row", "chunk", "doc_id", "text_hash", "part.*")
    ).repartition(n_partitions, "row", "chunk")
    transfers = with_arrow_columns(
        chunks,
        partial(_compute_transfer_matrices, lattice),
        _TRANSFER_SCHEMA,
        "text",
        "first",
        "end",
    )
    transfers = transfers.select(
        "row", "chunk", "matrix", "entries", "exits"
    ).repartition("row")
    spans = stage(
        map_groups(
            transfers, "row", _scan, "row bigint, chunk int, start int, stop int"
        )
    )
    span_text = expr("substring(text, start + 1, stop - start)")
    encoded_df = _encode_unchunked(
        chunks.join(spans, ["row", "chunk"]).withColumn("text", span_text),
        lattice,
        strings,
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "token_ids")))
    merged_df = encoded_df.groupBy("row", "doc_id", "text_hash").agg(
        flatten(sorted_chunks["token_ids"]).alias("token_ids")
    )
    return merged_df.drop("row")


def _encode_unchunked(
    rows: DataFrame, lattice: Lattice, normalize: Callable[[pa.Array], list[str]]
) -> DataFrame:
    def encode(texts: pa.Array) -> dict:
        return {"token_ids": _encode_texts(lattice, normalize, texts)}

    return with_arrow_columns(rows, encode, "token_ids array<int>", "text").drop("text")


def _encode_texts(
    lattice: Lattice, normalize: Callable[[pa.Array], list[str]], texts: pa.Array
) -> pa.ListArray:
    ids = lattice.encode(normalize(texts))
    return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())


def _split_into_chunks(
    vocabulary: Vocabulary, chunk_chars: int, texts: pa.Array
) -> dict:
    """Split each text into chunks, with one maximum piece length of context on each side.

    ``first`` and ``end`` are the chunk's offsets within its context-padded ``text``.
    """

    def iter_chunks(text: str) -> Iterator[dict]:
        n_chunks = max(round(len(text) / chunk_chars), 1)
        for start, end in pairwise(
            [*range(0, n_chunks * chunk_chars, chunk_chars), len(text)]
        ):
            offset = max(start - vocabulary.longest, 0)
            yield {
                "text": text[offset : end + vocabulary.longest],
                "first": start - offset,
                "end": end - offset,
            }

    return {"chunks": [list(iter_chunks(text)) for text in vocabulary.normalize(texts)]}


def _compute_transfer_matrices(
    lattice: Lattice, texts: pa.Array, firsts: pa.Array, ends: pa.Array
) -> dict:
    """Return each chunk's transfer matrix and the end offsets of the edges of its entry and exit states."""
    chunks = list(zip(strings(texts), firsts.to_pylist(), ends.to_pylist()))
    return {
        "matrix": [lattice.transfer_matrix(*chunk) for chunk in chunks],
        "entries": [
            [stop for _, stop in lattice.states(text, start)]
            for text, start, _ in chunks
        ],
        "exits": [
            [stop for _, stop in lattice.states(text, end)] for text, _, end in chunks
        ],
    }


def _scan(transfers: pa.Table) -> Iterator[dict]:
    """Yield, for each chunk, the text span covered by the best-path pieces that start in that chunk."""
    transfers = transfers.sort_by([("row", "ascending"), ("chunk", "ascending")])
    for start, end in pairwise(run_offsets(transfers["row"].to_numpy())):
        chunks = transfers[start:end].to_pydict()
        states = boundary_states([np.array(matrix) for matrix in chunks["matrix"]])
        yield {
            "row": chunks["row"],
            "chunk": chunks["chunk"],
            "start": [stops[state] for stops, state in zip(chunks["entries"], states)],
            "stop": [stops[state] for stops, state in zip(chunks["exits"], states[1:])],
        }
