"""Vectorized tokenization and word-shape feature extraction for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_code_points,
    hash_spans,
    map_characters,
    find_true_runs,
)
from tallyloom.llm.crf import SLOT_BITS
from tallyloom.llm.word_classes import WORD_CLASSES

# These characters do not split a token when they appear between two alphanumeric characters.
CONNECTORS = b".-_/@+'"

# Leading digits of years and of recent Unix timestamps, respectively.
_TIMESTAMP_PREFIXES = (b"19", b"20"), (b"15", b"16", b"17", b"18")

_UPPER, _LOWER, _DIGIT, _OTHER = b"Aa0~"
_LENGTH_CLASSES = np.array([1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 20, 32])


class Tokens(NamedTuple):
    """Token spans in code points, relative to each text. The tokens of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split texts into runs of letters, digits and `CONNECTORS`, and hash each token's features into slots.

    A token's features are its short shape (``Aa`` for a capitalised word, ``0-0`` for two numbers
    joined by a hyphen), its character types and length, the surrounding punctuation, its lowercase
    form and its word class. They also include the same features of neighbouring tokens in the same
    text, and whether an adjacent token is the same word.
    """
    code_points, text_bounds = to_code_points([f"\n{text}\n" for text in texts])
    char_shapes = map_characters(code_points, _char_shape, np.uint8)
    char_types = (
        (char_shapes == _UPPER) * np.uint8(1)
        | (char_shapes == _LOWER) * np.uint8(2)
        | (char_shapes == _DIGIT) * np.uint8(4)
    )
    is_alnum = char_types > 0
    is_connector = np.isin(np.arange(256), list(CONNECTORS)).take(char_shapes)
    starts, ends = find_true_runs(
        is_alnum | (is_connector & np.roll(is_alnum, 1) & np.roll(is_alnum, -1))
    )
    offsets = np.searchsorted(starts, text_bounds)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    has_tokens = np.diff(offsets) > 0

    def get_neighbour(values: np.ndarray, distance: int) -> np.ndarray:
        for _ in range(abs(distance)):
            values = np.roll(values, 1 if distance < 0 else -1)
            values[(offsets[:-1] if distance < 0 else offsets[1:] - 1)[has_tokens]] = 0
        return values

    word = _hash_lowercase_tokens(code_points, starts, ends)
    shape, left_gap, right_gap = _hash_short_shapes(
        char_shapes, starts, ends, text_bounds, text_idx
    )
    length_class = np.searchsorted(_LENGTH_CLASSES, ends - starts, side="right")
    char_profile = (
        np.bitwise_or.reduceat(char_types, starts) + 8 * length_class
    ).astype(np.uint64)
    previous_word = get_neighbour(word, -1)
    next_word = get_neighbour(word, 1)
    prefix = code_points[starts] << 8 | code_points[starts + 1]
    word_class = _lookup_word_classes(word)
    for i, prefixes in enumerate(_TIMESTAMP_PREFIXES):
        word_class = np.where(
            np.isin(prefix, list(map(int.from_bytes, prefixes))),
            char_profile << 8 | i,
            word_class,
        )
    token_type = (word_class << 32) ^ shape
    type_with_gap = (word_class << 32) ^ shape ^ (left_gap >> 1)
    previous_types = [get_neighbour(token_type, -n) for n in (1, 2, 3)]
    next_types_with_gap = [get_neighbour(type_with_gap, n) for n in (1, 2, 3)]
    features = [
        [token_type],
        [previous_types[0], type_with_gap],
        [token_type, next_types_with_gap[0]],
        [previous_types[0], type_with_gap, next_types_with_gap[0]],
        [*previous_types[:2], type_with_gap],
        [token_type, *next_types_with_gap[:2]],
        [*previous_types, token_type],
        [token_type, *next_types_with_gap],
        [char_profile],
        [shape, char_profile],
        [word],
        [left_gap, shape],
        [shape, right_gap],
        [get_neighbour(shape, -1), left_gap, shape],
        [shape, right_gap, get_neighbour(shape, 1)],
        [get_neighbour(char_profile, -1), char_profile, get_neighbour(char_profile, 1)],
        [previous_word, left_gap],
        [previous_word, left_gap, shape],
        [get_neighbour(word, -2), previous_word, shape],
        [get_neighbour(word, -2), get_neighbour(shape, -1), shape],
        [shape, right_gap, next_word],
        [shape, get_neighbour(word, 2)],
        [get_neighbour(shape, distance) for distance in range(-2, 3)],
        [(word == previous_word) | (word == next_word)],
    ]
    slots = np.stack(
        [_hash_feature_slots(i, parts) for i, parts in enumerate(features)]
    )
    return Tokens(
        starts - text_bounds[text_idx] - 1,
        ends - text_bounds[text_idx] - 1,
        offsets,
        slots,
    )


def _hash_lowercase_tokens(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return hash_spans(
        map_characters(code_points, lambda char: ord(char.lower()[0]) % 251, np.uint8),
        starts,
        ends,
    )


def _lookup_word_classes(word_hashes: np.ndarray) -> np.ndarray:
    """Return the 1-based index of each word's class in `WORD_CLASSES`, or 0 if the word is not listed."""
    words, class_ids = zip(
        *(
            (word, class_id)
            for class_id, class_words in enumerate(WORD_CLASSES.values(), 1)
            for word in class_words
        )
    )
    code_points, offsets = to_code_points(words)
    indices = pc.index_in(
        word_hashes,
        pa.array(_hash_lowercase_tokens(code_points, offsets[:-1], offsets[1:])),
    ).fill_null(-1)
    return np.array([*class_ids, 0], np.uint64)[indices.to_numpy()]


def _char_shape(char: str) -> int:
    if char.isalnum():
        return _DIGIT if char.isdigit() else _UPPER if char.isupper() else _LOWER
    if char.isspace():
        return ord("\n" if char in "\r\n" else " ")
    return ord(char) if char.isascii() else _OTHER


def _hash_short_shapes(
    char_shapes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    text_bounds: np.ndarray,
    text_idx: np.ndarray,
):
    """Hash each token's shape and the gaps to its left and right, collapsing runs of the same symbol."""
    is_run_start = char_shapes != np.roll(char_shapes, 1)
    is_run_start[text_bounds[:-1]] = True
    short_shapes = char_shapes[is_run_start]
    run_idx = np.cumsum(is_run_start, dtype=np.int32) - 1
    shape_start = run_idx[starts]
    shape_end = run_idx[ends]
    gap_start = np.maximum(
        np.append(0, shape_end[:-1])[: len(shape_end)], run_idx[text_bounds[text_idx]]
    )
    gap_end = np.minimum(
        np.append(shape_start[1:], len(short_shapes))[: len(shape_end)],
        run_idx[text_bounds[text_idx + 1] - 1] + 1,
    )
    return (
        hash_spans(short_shapes, shape_start, np.minimum(shape_end, shape_start + 8)),
        hash_spans(short_shapes, np.maximum(gap_start, shape_start - 3), shape_start),
        hash_spans(short_shapes, shape_end, np.minimum(gap_end, shape_end + 2)),
    )


def _hash_feature_slots(feature_idx: int, parts: list[np.ndarray]) -> np.ndarray:
    hashes = np.uint64((feature_idx + 1) * GOLDEN_GAMMA % (1 << 64))
    for part in parts:
        hashes = (hashes ^ part) * GOLDEN_GAMMA
    return (hashes >> (64 - SLOT_BITS)).astype(np.uint16)
