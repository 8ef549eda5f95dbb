"""Detection and redaction of personal data (PII).

Regular expressions detect email addresses, IP addresses, card and phone numbers. A conditional random
field (CRF) over word shapes detects entities that depend on both format and context, such as names, street
addresses, birth dates and credentials. It learns its entity kinds from a small labelled dataset.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from tallyloom.llm.arrays import split_by_size, run_offsets, strings
from tallyloom.llm.crf import LinearChainCRF, fit_crf
from tallyloom.llm.frames import unique_column_name, with_arrow_columns
from tallyloom.llm.personal_patterns import pattern_spans
from tallyloom.llm.word_shapes import tokenize

Span = tuple[str, int, int]

CHARS_AT_ONCE = 1 << 18
CONTEXT_CHARS = 1 << 12

_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint>>"


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with BIO labels: ``2n + 1`` begins a span of ``kinds[n]`` and ``2n + 2`` continues it."""

    kinds: tuple[str, ...]
    chain: LinearChainCRF

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans in order. Long texts are tagged in chunks with `CONTEXT_CHARS` on both sides."""
        chunks = [
            (i, pos)
            for i, text in enumerate(texts)
            for pos in range(0, len(text), CHARS_AT_ONCE)
        ]
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for first, end in split_by_size(
            [min(len(texts[i]) - pos, CHARS_AT_ONCE) for i, pos in chunks],
            CHARS_AT_ONCE,
        ):
            batch = [
                (i, pos, max(pos - CONTEXT_CHARS, 0)) for i, pos in chunks[first:end]
            ]
            windows = [
                texts[i][offset : pos + CHARS_AT_ONCE + CONTEXT_CHARS]
                for i, pos, offset in batch
            ]
            for (i, pos, offset), spans in zip(batch, self._spans_of_pieces(windows)):
                absolute_spans = (
                    (kind, offset + start, offset + stop) for kind, start, stop in spans
                )
                spans_by_text[i] += [
                    span
                    for span in absolute_spans
                    if pos <= span[1] < pos + CHARS_AT_ONCE
                ]
        return spans_by_text

    def _spans_of_pieces(self, texts: Sequence[str]) -> list[list[Span]]:
        tokens = tokenize(texts)
        labels = self.chain.decode(tokens.slots, tokens.offsets)
        kind_ids = (labels - 1) // 2
        boundaries = np.unique(
            np.concatenate(
                [run_offsets(kind_ids), np.flatnonzero(labels % 2), tokens.offsets]
            )
        )
        is_tagged = labels[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_tagged]
        ends = boundaries[1:][is_tagged]
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for i, start, end in zip(
            np.searchsorted(tokens.offsets, starts, side="right") - 1, starts, ends
        ):
            spans_by_text[i].append(
                (
                    self.kinds[kind_ids[start]],
                    int(tokens.starts[start]),
                    int(tokens.ends[end - 1]),
                )
            )
        return spans_by_text


def fit_tagger(examples: DataFrame, max_examples: int = 20_000) -> Tagger:
    """Train a tagger on ``text`` and its labelled ``spans`` (``kind``, ``start`` and ``end`` in code points).

    Training uses a deterministic sample of at most ``max_examples`` rows. Null texts and incomplete spans
    are skipped. If there are no labelled spans, the tagger detects nothing.
    """
    valid_df = examples.select("text", "spans").dropna(subset="text")
    sample = valid_df.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    tokens = tokenize(strings(sample["text"]))
    spans = [
        (row, span["kind"], span["start"], span["end"])
        for row, row_spans in enumerate(sample["spans"].to_pylist())
        for span in row_spans or []
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({kind for _, kind, _, _ in spans}))
    labels = np.zeros(len(tokens.starts), np.int64)
    for row, kind, start, end in spans:
        row_slice = slice(*tokens.offsets[row : row + 2])
        span_tokens = np.flatnonzero(
            (tokens.starts[row_slice] < end) & (tokens.ends[row_slice] > start)
        )
        labels[row_slice][span_tokens] = (
            2 * kinds.index(kind) + 1 + (span_tokens > span_tokens[:1])
        )
    return Tagger(
        kinds, fit_crf(tokens.slots, tokens.offsets, labels, 2 * len(kinds) + 1)
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pattern_spans`` and ``tagged_spans`` columns, omitting tagged spans contained in a pattern span.

    Both list ``kind``, ``start`` and ``end`` (code points, exclusive), ordered by kind and then by start.
    Each row's result depends only on its own full text; a null text has no spans.
    """
    schema = f"pattern_spans {_SPANS_SCHEMA}, tagged_spans {_SPANS_SCHEMA}"
    return with_arrow_columns(
        documents, partial(_find_spans_batch, tagger), schema, "text"
    )


def redact_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that `find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without spans are unchanged.
    """
    redacted_col = unique_column_name(documents, "changed")

    def redact_batch(texts: pa.Array) -> dict:
        detections = _detect_spans(tagger, strings(texts))
        redacted = [
            _redact_text(text, matched + tagged) if matched or tagged else None
            for text, matched, tagged in detections
        ]
        return {redacted_col: pa.array(redacted, pa.string())}

    redacted_df = with_arrow_columns(
        documents, redact_batch, f"{redacted_col} string", "text"
    )
    return redacted_df.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _detect_spans(
    tagger: Tagger, texts: list[str]
) -> list[tuple[str, list[Span], list[Span]]]:
    detections = zip(texts, map(pattern_spans, texts), tagger.spans(texts))
    return [
        (text, matched, _filter_uncovered_spans(tagged, matched))
        for text, matched, tagged in detections
    ]


def _filter_uncovered_spans(spans: list[Span], covering: list[Span]) -> list[Span]:
    covering = sorted(covering, key=lambda span: span[1])
    starts = [start for _, start, _ in covering]
    max_ends = [0, *accumulate((end for _, _, end in covering), max)]
    return sorted(
        span for span in spans if max_ends[bisect_right(starts, span[1])] < span[2]
    )


def _find_spans_batch(tagger: Tagger, texts: pa.Array) -> dict:
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    _, matched, tagged = zip(*_detect_spans(tagger, strings(texts)))
    return {
        "pattern_spans": pa.array(matched, spans_type),
        "tagged_spans": pa.array(tagged, spans_type),
    }


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
