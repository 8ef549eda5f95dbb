"""An index of benchmark passages, with approximate matching against a batch of texts.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - (k + 1) q of its q-grams with the text, all on k + 1 adjacent diagonals. Shared q-grams
are counted in every such band, and the bands that reach the threshold are verified by banded alignment.
The filter therefore has no false negatives.

Passages overlap, so q-grams are indexed by *segment*, a group of consecutive passages. Hits are counted
per segment first, and only those in bands that reach the threshold are recounted per passage.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import (
    split_by_size,
    to_code_points,
    expand_runs,
    map_characters,
    counts_to_offsets,
)

CHARS_AT_ONCE = 1 << 19
HITS_AT_ONCE = 1 << 17
ALIGNMENT_BATCH_SIZE = 1 << 13
PASSAGES_PER_SEGMENT = 8

_MAX_SLOT_BITS = 24
_LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class MatchConfig:
    """Contamination criteria: a passage of an item matches with at most ``edit_rate`` edits per character.

    Passages have ``passage_chars`` alphanumeric characters, about thirteen words, and start every ``stride``.
    A shorter item is a single passage. The edit budget is capped so that at least one q-gram stays
    intact; lower ``q`` to allow more edits. An item shorter than ``q`` is treated as a single q-gram.
    It must match exactly, and not as part of a longer word.
    """

    passage_chars: int = 64
    stride: int = 16
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not (
            1 <= self.q <= self.passage_chars <= 512
            and 1 <= self.stride <= self.passage_chars
        ):
            raise ValueError(
                "A passage must hold a q-gram and a stride, and have at most 512 characters."
            )

    def budgets(self, lengths: np.ndarray | int) -> np.ndarray:
        allowed_edits = np.floor(self.edit_rate * lengths + 1e-9).astype(np.int64)
        return np.minimum(allowed_edits, np.maximum(lengths // self.q - 1, 0))

    def thresholds(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams for each passage length, by the q-gram lemma."""
        return lengths + 1 - (self.budgets(lengths) + 1) * np.minimum(lengths, self.q)

    @property
    def max_edits(self) -> int:
        return int(self.budgets(self.passage_chars))

    @property
    def reach(self) -> int:
        """A strict upper bound on the number of characters an alignment reads."""
        return self.passage_chars + 2 * self.max_edits + 1

    @property
    def place_bits(self) -> int:
        """The number of bits needed to store an offset within a segment."""
        return (
            self.passage_chars + (PASSAGES_PER_SEGMENT - 1) * self.stride - 1
        ).bit_length()


@dataclass(frozen=True)
class PassageIndex:
    """An inverted q-gram index over the passages of benchmark items. Uses about ten bytes per character.

    ``items``, ``starts`` and ``lengths`` describe each passage in ``letters``, and ``segments`` holds
    each segment's first passage. A posting packs a segment index and an offset within that segment.
    """

    tolerance: MatchConfig
    letters: np.ndarray
    passages_per_item: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    segments: np.ndarray
    gram_sizes: np.ndarray
    slot_offsets: np.ndarray
    is_slot_used: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], tolerance: MatchConfig) -> "PassageIndex":
        letters, sizes = _pack_normalized_texts(texts)
        max_starts = np.maximum(sizes - tolerance.passage_chars, 0)
        passages_per_item = (-(-max_starts // tolerance.stride) + 1) * (sizes > 0)
        items, rank = expand_runs(passages_per_item)
        starts = counts_to_offsets(sizes)[items] + np.minimum(
            rank * tolerance.stride, max_starts[items]
        )
        lengths = np.minimum(sizes[items], tolerance.passage_chars)
        segments = np.append(
            np.flatnonzero(rank % PASSAGES_PER_SEGMENT == 0), len(items)
        )
        spans = starts[segments[:-1]], (starts + lengths)[segments[1:] - 1]
        passages = (
            values.astype(np.int32) for values in (items, starts, lengths, segments)
        )
        return cls(
            tolerance,
            letters,
            passages_per_item,
            *passages,
            *_build_postings(letters, *spans, tolerance),
        )

    def arrays(self) -> dict[str, np.ndarray]:
        """Return all fields except ``tolerance``, as arrays that can be unpickled without this package."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, np.ndarray)
        }

    def search(self, texts: Sequence[str]) -> Iterator[dict[str, np.ndarray]]:
        """Yield the text, item and passage indices, span and edit count of every match. May include duplicates.

        Long texts are searched in overlapping chunks to keep memory usage bounded.
        """
        overlap = re.compile(rf"(?:[\W_]*+\w){{0,{self.tolerance.reach}}}")
        text_ids, rank = expand_runs(
            np.array([len(text) // CHARS_AT_ONCE + 1 for text in texts])
        )
        offsets = rank * CHARS_AT_ONCE
        chunks = [
            (i, lo, overlap.match(texts[i], lo + CHARS_AT_ONCE).end())
            for i, lo in zip(text_ids, offsets)
        ]
        for first, end in split_by_size(
            [hi - lo for _, lo, hi in chunks], CHARS_AT_ONCE
        ):
            chunk, passage, start, stop, edits = self._occurrences(
                [texts[i][lo:hi] for i, lo, hi in chunks[first:end]]
            )
            offset = offsets[first + chunk]
            location = {
                "text": text_ids[first + chunk],
                "start": offset + start,
                "end": offset + stop,
            }
            yield location | {
                "item": self.items[passage],
                "passage": passage,
                "edits": edits,
            }

    def _occurrences(self, texts: list[str]) -> np.ndarray:
        chars = _normalize_texts(texts, self.tolerance.reach)
        matches = [np.empty((4, 0), np.int64)]
        for gram_size in self.gram_sizes:
            for bands in self._dense_bands(chars.values, gram_size):
                for first in range(0, len(bands), ALIGNMENT_BATCH_SIZE):
                    matches.append(
                        self._align(
                            chars.values, bands[first : first + ALIGNMENT_BATCH_SIZE]
                        )
                    )
        passage, start, end, edits = np.hstack(matches)
        text_id = np.searchsorted(chars.starts, end - 1, side="right") - 1
        start = np.maximum(start, chars.starts[text_id])
        end = np.minimum(end, chars.starts[text_id] + chars.lengths[text_id])
        is_valid = (self.lengths[passage] >= self.tolerance.q) | ~(
            chars.is_in_word(start) | chars.is_in_word(end)
        )
        return np.stack(
            [text_id, passage, chars.origins[start], chars.origins[end - 1] + 1, edits]
        )[:, is_valid]

    def _dense_bands(self, values: np.ndarray, gram_size: int) -> Iterator[np.ndarray]:
        """Yield the bands that reach the q-gram threshold, packed as ``passage << 32 | lowest_diagonal``."""
        slots = _qgram_slots(values, gram_size, len(self.is_slot_used))
        place_bits = self.tolerance.place_bits
        positions = np.flatnonzero(
            self.is_slot_used.take(slots) & (values[: len(slots)] > 0)
        )
        posting_starts = self.slot_offsets[slots[positions]]
        counts = self.slot_offsets[slots[positions] + 1] - posting_starts
        # Each hit is packed from high to low bits as: segment, diagonal, offset within the segment.
        n_places = 1 << place_bits
        diagonal_bits = (len(values) + 2 * (1 << place_bits)).bit_length()
        for first, end in split_by_size(counts, HITS_AT_ONCE):
            batch = slice(
                first,
                np.searchsorted(positions, positions[end - 1] + self.tolerance.reach),
            )
            gram_idx, rank = expand_runs(counts[batch])
            postings = self.postings[posting_starts[batch][gram_idx] + rank].astype(
                np.int64
            )
            place = postings & (n_places - 1)
            bands = postings >> place_bits << diagonal_bits | (
                positions[batch][gram_idx] - place + n_places
            )
            hits = np.sort(bands << place_bits | place)
            bands = hits >> place_bits
            ends = self._dense_ends(bands, self.segments[bands >> diagonal_bits])
            bands, place = np.divmod(
                hits[np.maximum.accumulate(ends) > np.arange(len(ends))], n_places
            )
            segment, diagonal = np.divmod(bands, 1 << diagonal_bits)
            bands = self._by_passage(
                segment, place, diagonal - n_places + place, gram_size
            )
            yield np.unique(bands[self._dense_ends(bands, bands >> 32) > 0])

    def _by_passage(
        self,
        segment: np.ndarray,
        place: np.ndarray,
        position: np.ndarray,
        gram_size: int,
    ) -> np.ndarray:
        """Expand segment hits into sorted, packed (passage, diagonal) keys, one per passage containing the q-gram."""
        hit, rank = expand_runs(self.segments[segment + 1] - self.segments[segment])
        first_passage = self.segments[segment][hit]
        passage = first_passage + rank
        offset = place[hit] - (self.starts[passage] - self.starts[first_passage])
        return np.sort(
            ((passage << 32) + position[hit] - offset)[
                (offset >= 0) & (offset + gram_size <= self.lengths[passage])
            ]
        )

    def _dense_ends(self, bands: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """For each sorted hit, return the exclusive end index at which its band reaches the threshold, or 0 if none."""
        sizes = np.arange(self.tolerance.passage_chars + 1)
        lengths = self.lengths[passages]
        ends = np.arange(len(bands)) + self.tolerance.thresholds(sizes)[lengths]
        is_within_band = (
            bands.take(ends - 1, mode="clip") - bands
            <= self.tolerance.budgets(sizes)[lengths]
        )
        return ends * (is_within_band & (ends <= len(bands)))

    def _align(self, values: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Run banded alignment and return the passage, start, end and edit count of matches within the edit budget.

        The computation is vectorized across bands, one passage character at a time. Each DP cell stores
        its edit count times the band width, plus the lane (diagonal in the band) where its alignment began.
        """
        passage = bands >> 32
        window_start = (bands & _LOW_32_MASK) - self.tolerance.max_edits
        band_width = 2 * self.tolerance.max_edits + 1
        lengths = self.lengths[passage]
        passage_chars = self.letters.take(
            self.starts[passage] + np.arange(lengths.max())[:, None], mode="clip"
        )
        window = values[
            window_start + np.arange(len(passage_chars) + band_width - 1)[:, None]
        ]
        row = np.repeat(
            np.arange(band_width, dtype=np.int32)[:, None], len(bands), axis=1
        )
        final_row = np.empty_like(row)
        for i, char in enumerate(passage_chars):
            prev_row = row
            row = row + np.int32(band_width) * (window[i : i + band_width] != char)
            np.minimum(row[:-1], prev_row[1:] + band_width, out=row[:-1])
            for lane in range(1, band_width):
                np.minimum(row[lane], row[lane - 1] + band_width, out=row[lane])
            final_row[:, lengths == i + 1] = row[:, lengths == i + 1]
        edits, start_lane = np.divmod(final_row.min(axis=0), band_width)
        matches = np.stack(
            [
                passage,
                window_start + start_lane,
                window_start + lengths + final_row.argmin(axis=0),
                edits,
            ]
        )
        return matches[:, edits <= self.tolerance.budgets(lengths)]


class _NormalizedTexts(NamedTuple):
    """The case-folded alphanumeric characters of a batch of texts, with zero padding around each text."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    origins: np.ndarray

    def is_in_word(self, boundaries: np.ndarray) -> np.ndarray:
        """Check if each boundary lies between two digits or cased letters that are adjacent in the original text."""
        is_word_char = map_characters(
            self.values[np.append(boundaries - 1, boundaries)],
            lambda c: c.isdigit() or c.islower(),
            bool,
        )
        return is_word_char.reshape(2, -1).all(axis=0) & (
            self.origins[boundaries] - self.origins[boundaries - 1] <= 1
        )


def _normalize_texts(texts: Sequence[str], gap: int) -> _NormalizedTexts:
    """Case-fold the texts, drop non-alphanumeric characters and pad each text with ``gap`` zeros.

    ``origins`` maps each value to its position in the original text. A character that case-folds to two counts twice.
    """
    code_points, offsets = to_code_points(texts)
    counts = map_characters(
        code_points, lambda char: len(char.casefold()) * char.isalnum(), np.uint8
    )
    alnum_indices = np.repeat(np.arange(len(code_points), dtype=np.int32), counts)
    bounds = np.searchsorted(alnum_indices, offsets)
    pad_indices = np.repeat(bounds, gap)
    lengths = np.diff(bounds)
    values = map_characters(
        code_points[alnum_indices], lambda char: ord(char.casefold()[0])
    )
    origins = alnum_indices - np.repeat(offsets[:-1].astype(np.int32), lengths)
    starts = bounds[:-1] + gap * np.arange(1, len(bounds))
    return _NormalizedTexts(
        np.insert(values, pad_indices, 0),
        starts,
        lengths,
        np.insert(origins, pad_indices, 0),
    )


def _pack_normalized_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalized texts in the smallest dtype that fits, and the length of each."""
    values = [np.empty(0, np.uint8)]
    sizes = [np.empty(0, np.int64)]
    for first, end in split_by_size([len(text) for text in texts], CHARS_AT_ONCE):
        normalized = _normalize_texts(texts[first:end], gap=0)
        values.append(
            normalized.values.astype(
                np.min_scalar_type(normalized.values.max(initial=0))
            )
        )
        sizes.append(normalized.lengths)
    return np.concatenate(values), np.concatenate(sizes)


def _build_postings(
    letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, tolerance: MatchConfig
) -> tuple:
    """Index the segments of ``letters``, returning the q-gram sizes, slot offsets, slot occupancy mask and postings."""
    gram_sizes = np.minimum(ends - starts, tolerance.q)
    counts = ends - starts - gram_sizes + 1
    n_slots = 1 << min(int(counts.sum()).bit_length() + 5, _MAX_SLOT_BITS)
    offsets = counts_to_offsets(counts)
    posting_bits = 63 - _MAX_SLOT_BITS
    entries = np.empty(offsets[-1], np.int64)
    slot_offsets = np.zeros(n_slots + 1, np.int32)
    for first, end in split_by_size(counts, CHARS_AT_ONCE):
        segment, place = expand_runs(counts[first:end])
        values = letters[starts[first] : ends[end - 1]]
        slots = np.empty(len(segment), np.int64)
        for size in np.unique(gram_sizes[first:end]):
            mask = gram_sizes[first + segment] == size
            slots[mask] = _qgram_slots(values, size, n_slots)[
                (starts[first + segment] - starts[first] + place)[mask]
            ]
        entries[offsets[first] : offsets[end]] = (
            slots << posting_bits | (first + segment) << tolerance.place_bits | place
        )
        np.add.at(slot_offsets, slots + 1, np.int32(1))
    entries.sort()
    entries &= (1 << posting_bits) - 1
    postings = entries.astype(np.min_scalar_type(entries.max(initial=0)))
    is_slot_used = slot_offsets[1:] > 0
    return (
        np.unique(gram_sizes),
        np.cumsum(slot_offsets, out=slot_offsets),
        is_slot_used,
        postings,
    )


def _qgram_slots(values: np.ndarray, size: int, n_slots: int) -> np.ndarray:
    """Hash the q-gram at each position to a table slot. Collisions only add extra candidates."""
    hashes = np.zeros(len(values) - size + 1, np.uint32)
    for shift in range(size):
        hashes += values[shift : shift + len(hashes)]
        hashes *= 0x9E3779B1
    return hashes >> (33 - n_slots.bit_length())
