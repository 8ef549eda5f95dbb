"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit of the code has a logistic classifier on hashed character
n-grams that separates the languages into two groups. A text is assigned the codeword with the lowest
loss over the classifier margins, with each bit weighted by its accuracy on that language
(loss-weighted decoding: Escalera, Pujol and Radeva, 2010). A text that is almost as close to a second
codeword is ambiguous.

The classifiers can only choose among the training languages, so each snippet of a text is also scored
against the n-gram frequency profile of its best-fitting language. The text is *unfamiliar* (out of
distribution) if its snippets fit far worse on average than held-out ones, as with junk or unseen languages.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    xxhash64,
)

from tallyloom.llm.arrays import (
    SPACE,
    split_by_size,
    to_code_points,
    expand_runs,
    map_characters,
    strings,
)
from tallyloom.llm.frames import unique_column_name, with_arrow_columns
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.windows import first_rows
from tallyloom.staging import stage

UNDETERMINED = "und"
MIN_MARGIN = 0.1

MAX_NGRAM_LENGTH = 4
SNIPPET_CHARS = 64
SLOT_BITS = 16
CHARS_AT_ONCE = 1 << 16

# Every Nth snippet is held out of the frequency profile. A language needs a minimum holdout size to reject any text.
HOLDOUT_INTERVAL = 5
MIN_HOLDOUT_SIZE = 20

# Reject a fit that is below the median by both this many standard deviations and this fraction of the gap to noise.
MAX_DEVIATIONS = 3
MAX_FIT_DROP = 0.3


class Prediction(NamedTuple):
    """Per-text results: language index, score, margin over the runner-up, and whether the text is in distribution."""

    numbers: np.ndarray
    scores: np.ndarray
    leads: np.ndarray
    is_familiar: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``code`` (values 1 and -1) and ``reliability`` have one row per language; ``weights`` has one row per bit.
    ``profiles`` has one row per language with ``has_profile`` set. Texts assigned to the other languages
    are never flagged as unfamiliar.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    has_profile: np.ndarray
    profiles: np.ndarray

    def predict(self, texts: Sequence[str]) -> Prediction:
        """Predict each text's language. A text with no features gets index -1 and zero scores, and is unfamiliar."""
        if not self.languages:
            return Prediction(
                np.full(len(texts), -1),
                *np.zeros((2, len(texts))),
                np.zeros(len(texts), bool),
            )
        logits, fit_scores, lengths = _compute_text_scores(
            self.weights, self.profiles, texts
        )
        # Scale longer texts down to a per-snippet average, so mixed-language text stays ambiguous at any length.
        margins = logits * (SNIPPET_CHARS / np.maximum(lengths, SNIPPET_CHARS))[:, None]
        losses = sum(
            np.logaddexp(0, -margins[:, [bit]] * self.code[:, bit])
            * self.reliability[:, bit]
            for bit in range(len(self.weights))
        )
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        scores = odds / odds.sum(axis=1, keepdims=True) * (lengths > 0)[:, None]
        second_scores, top_scores = np.sort(np.pad(scores, [(0, 0), (1, 0)]))[:, -2:].T
        lang_indices = losses.argmin(axis=1)
        # The mean fit has higher variance for texts shorter than a snippet, so their threshold is looser.
        is_within_limit = fit_scores >= -np.sqrt(
            np.maximum(lengths, SNIPPET_CHARS) * lengths
        )
        is_familiar = (lengths > 0) & (
            is_within_limit | ~self.has_profile[lang_indices]
        )
        return Prediction(
            np.where(lengths > 0, lang_indices, -1),
            top_scores,
            top_scores - second_scores,
            is_familiar,
        )


def fit_language_model(
    labelled_df: DataFrame, max_snippets: int = 32_000
) -> LanguageModel:
    """Train a model on the rows whose ``lang`` is not null and whose ``text`` contains a letter.

    Full texts are split into snippets, and the model is fitted on a deterministic sample of at most
    ``max_snippets``, with an equal quota per language. If there are no such rows, or no ``lang`` column,
    the model has no languages.
    """
    if "lang" not in map(str.lower, labelled_df.columns):
        return _fit_model([], [])
    valid_df = labelled_df.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    snippet_array = regexp_extract_all(
        "text", lit(rf"(?s)\p{{L}}.{{0,{SNIPPET_CHARS - 1}}}"), 0
    )
    snippets_df = valid_df.select(
        "lang", explode(snippet_array).alias("text")
    ).withColumn("draw", xxhash64("text"))
    counts_df = stage(
        snippets_df.groupBy("lang").agg(
            approx_count_distinct("draw").alias("n_distinct")
        )
    )
    lang_quota = max(max_snippets // max(counts_df.count(), 1), 1)
    # Sample by content hash so that duplicates count once. Oversample by 50% before trimming to the quota.
    is_sampled = (col("draw") / 2.0**64 + 0.5) * col(
        "n_distinct"
    ) <= 1.5 * lang_quota + 16
    sampled_df = (
        lookup_join(snippets_df, counts_df, ["lang"], col("draw"))
        .filter(is_sampled)
        .distinct()
    )
    sample = (
        first_rows(sampled_df, ["lang"], ["draw", "text"], lang_quota)
        .select("lang", "text")
        .toArrow()
    )
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    return _fit_model(strings(sample["text"]), strings(sample["lang"]))


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, min_lead: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the ``ambiguous`` and ``unfamiliar`` flags.

    A text is ambiguous if its margin over the runner-up is below ``min_lead``. Ties go to the language
    that sorts first. Each row is classified independently on its full text. Texts that are null or have
    no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    schema = "lang_pred string, score double, ambiguous boolean, unfamiliar boolean"
    return with_arrow_columns(
        documents_df, partial(_identify_batch, model, min_lead), schema, "text"
    )


def drop_unidentified(
    documents_df: DataFrame, model: LanguageModel, min_lead: float = MIN_MARGIN
) -> DataFrame:
    """Drop ambiguous and unfamiliar rows. If the model has no languages, drop only texts without letters."""
    if not model.languages:
        return documents_df.filter(col("text").rlike(r"\p{L}"))
    flag_col = unique_column_name(documents_df, "is_clear")

    def flag_identified(texts: pa.Array) -> dict:
        prediction = model.predict(strings(texts))
        return {flag_col: (prediction.leads >= min_lead) & prediction.is_familiar}

    return (
        with_arrow_columns(documents_df, flag_identified, f"{flag_col} boolean", "text")
        .filter(col(flag_col))
        .drop(flag_col)
    )


def build_output_code(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to five languages, else the best random code by minimum Hamming distance."""
    if n_languages <= 5:
        splits = np.arange(1, max(2 ** max(n_languages - 1, 0), 2))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.repeat(
        2 * (np.arange(n_languages)[:, None] % 2) - 1,
        math.ceil(6 * math.log2(n_languages)),
        axis=1,
    )
    candidate_codes = [rng.permuted(balanced_code, axis=0) for _ in range(200)]
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _identify_batch(model: LanguageModel, min_lead: float, texts: pa.Array) -> dict:
    lang_indices, scores, margins, is_familiar = model.predict(strings(texts))
    lang_names = pa.array([UNDETERMINED, *model.languages]).take(lang_indices + 1)
    return {
        "lang_pred": lang_names,
        "score": scores,
        "ambiguous": margins < min_lead,
        "unfamiliar": ~is_familiar,
    }


def _ngram_slots(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of the n-grams ending at each character (one row per n-gram length) and the text offsets.

    Texts are normalised to lower-case words, each followed by a single space.
    """
    code_points, offsets = to_code_points([text + " " for text in texts])
    code_points = map_characters(
        code_points, lambda char: ord(char.lower()[0]) if char.isalpha() else SPACE
    )
    keep_indices = np.flatnonzero(
        (code_points != SPACE) | (np.roll(code_points, 1) != SPACE)
    )
    code_points = code_points[keep_indices]
    offsets = np.searchsorted(keep_indices, offsets)
    text_starts = offsets[offsets < len(code_points)]
    slots = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint16)
    hashes = np.zeros(len(code_points), np.uint32)
    for length in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points) * 0x9E3779B1
        slots[length] = hashes >> (32 - SLOT_BITS)
        code_points = np.roll(code_points, 1)
        code_points[text_starts] = SPACE
    return slots, offsets


def _sum_weights(
    weights: np.ndarray, slots: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, len(weights)))
    for slot_row in slots:
        slot_row = slot_row.astype(np.intp)
        for bit, bit_weights in enumerate(weights):
            sums[non_empty, bit] += np.add.reduceat(
                bit_weights.take(slot_row), offsets[non_empty]
            )
    return sums


def _compute_text_scores(
    weights: np.ndarray, profiles: np.ndarray, texts: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return each text's logits per bit, sum of best fit scores per snippet, and length. Long texts are chunked."""
    chunk_size = CHARS_AT_ONCE
    text_indices, chunk_positions = expand_runs(
        np.array([math.ceil(len(text) / chunk_size) for text in texts], np.int64)
    )
    chunks = [
        texts[text_idx][pos * chunk_size : (pos + 1) * chunk_size]
        for text_idx, pos in zip(text_indices, chunk_positions)
    ]
    logits = np.zeros((len(texts), len(weights)))
    lengths = np.zeros(len(texts), np.int64)
    fit_scores = np.zeros(len(texts))
    for start, end in split_by_size([len(chunk) for chunk in chunks], chunk_size):
        slots, offsets = _ngram_slots(chunks[start:end])
        np.add.at(
            logits, text_indices[start:end], _sum_weights(weights, slots, offsets)
        )
        chunk_indices, snippet_positions = expand_runs(
            -(-np.diff(offsets) // SNIPPET_CHARS)
        )
        snippet_scores = _sum_weights(
            profiles,
            slots[-1:],
            np.append(
                offsets[chunk_indices] + SNIPPET_CHARS * snippet_positions, offsets[-1]
            ),
        )
        np.add.at(
            fit_scores,
            text_indices[start + chunk_indices],
            snippet_scores.max(axis=1, initial=-np.inf),
        )
        np.add.at(lengths, text_indices[start:end], np.diff(offsets))
    return logits, fit_scores, lengths


def _fit_model(snippets: list[str], labels: list[str]) -> LanguageModel:
    languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
    code = build_output_code(len(languages))
    weights = np.zeros((code.shape[1], 1 << SLOT_BITS), np.float32)
    if len(languages) > 1:
        _run_adagrad(weights, snippets, label_ids, code)
    is_correct = (
        _compute_text_scores(weights, weights[:0], snippets)[0] * code[label_ids] > 0
    )
    n_correct = np.ones(code.shape)
    np.add.at(n_correct, label_ids, is_correct)
    # Scale so that two codewords differing in half their bits are separated by one classifier's margin.
    reliability = 2 * n_correct / n_correct.sum(axis=1, keepdims=True)
    has_profile = np.bincount(label_ids) >= HOLDOUT_INTERVAL * MIN_HOLDOUT_SIZE
    profiles = [
        _build_profile([snippets[idx] for idx in np.flatnonzero(label_ids == label_id)])
        for label_id in np.flatnonzero(has_profile)
    ]
    return LanguageModel(
        tuple(languages),
        code,
        weights,
        reliability,
        has_profile,
        np.array(profiles, np.float32),
    )


def _build_profile(snippets: list[str]) -> np.ndarray:
    """Return the log frequencies of a language's longest n-grams.

    They are scaled to average 0 for the median snippet and -1 at the rejection threshold. The threshold
    is derived from quartiles so that outliers in the labelled texts do not loosen it.
    """
    slots, offsets = _ngram_slots(snippets)
    lengths = np.diff(offsets)
    is_held_out = np.arange(len(snippets)) % HOLDOUT_INTERVAL == 0
    log_counts = np.log(
        np.bincount(
            slots[-1, np.repeat(~is_held_out, lengths)], minlength=1 << SLOT_BITS
        )
        + 0.5
    )
    snippet_means = _sum_weights(log_counts[None], slots[-1:], offsets)[
        :, 0
    ] / np.maximum(lengths, 1)
    q1, median, q3 = np.quantile(snippet_means[is_held_out], [0.25, 0.5, 0.75])
    robust_std = (q3 - q1) / (2 * NormalDist().inv_cdf(0.75))
    return (log_counts - median) / max(
        MAX_DEVIATIONS * robust_std, MAX_FIT_DROP * abs(median - log_counts.mean())
    )


def _run_adagrad(
    weights: np.ndarray,
    snippets: list[str],
    label_ids: np.ndarray,
    code: np.ndarray,
    batch_size: int = 256,
) -> None:
    """Fit every bit's ``weights`` in place with AdaGrad, sampling languages and snippet lengths uniformly."""
    rng = np.random.default_rng(0)
    sq_grads = np.ones_like(weights)
    sample_probs = 1 / (len(code) * np.bincount(label_ids)[label_ids])
    for _ in range(max(len(snippets) // batch_size, 30)):
        batch = rng.choice(len(snippets), batch_size, p=sample_probs)
        lengths = rng.integers(4, SNIPPET_CHARS + 1, batch_size)
        slots, offsets = _ngram_slots(
            [snippets[idx][:length] for idx, length in zip(batch, lengths)]
        )
        snippet_indices = expand_runs(np.diff(offsets))[0]
        targets = code[label_ids[batch]]
        residuals = targets * np.exp(
            -np.logaddexp(0, targets * _sum_weights(weights, slots, offsets))
        )
        for bit, bit_weights in enumerate(weights):
            gradient = np.bincount(
                slots.ravel(),
                np.tile(residuals[snippet_indices, bit], MAX_NGRAM_LENGTH),
                len(bit_weights),
            )
            sq_grads[bit] += gradient**2
            bit_weights += 0.1 * gradient / np.sqrt(sq_grads[bit])
