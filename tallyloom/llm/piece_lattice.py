"""SentencePiece segmentation as the best (Viterbi) path through a lattice, in the max-plus semiring.

Every vocabulary piece that matches at a position is an edge. In a unigram model, the edge weight is the
piece's score. A BPE model has no such scores, but a sequence of pieces is its encoding if and only if
the merge rules leave every adjacent pair unchanged. A BPE edge therefore has weight 0 after a compatible
piece and minus infinity otherwise, so the best path is the BPE encoding.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.arrays import (
    to_binary_array,
    to_code_points,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    strings,
    value_sizes,
)

# Just under the size at which a dict doubles its hash table.
CACHE_ENTRIES = 340_000
MAX_CACHED_RUN_LENGTH = 64

# SentencePiece conventions: the whitespace marker, the decoded text of an unknown id, and the penalty
# for an unknown character relative to the lowest-scoring piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_PAIR_SLOTS = 1 << 20


class Vocabulary:
    """A unigram or BPE model with byte fallback and without user-defined symbols."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.ids = {}
        self.scores = {}
        self.byte_ids = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece, packed_id = processor.id_to_piece(piece_id), piece_id.to_bytes(
                4, "little"
            )
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = packed_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                if not processor.is_unused(piece_id):
                    self.ids[piece], self.scores[piece] = (
                        packed_id,
                        processor.get_score(piece_id),
                    )
        if len(self.byte_ids) != 256:
            raise ValueError(
                "The model must have byte fallback, or it could not spell every text."
            )
        self.pieces = {packed_id: piece for piece, packed_id in self.ids.items()}
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.is_unigram = _supports_nbest(processor)
        probe = (
            "  "
            + "".join(
                chr(point) for point in range(0x10000) if not 0xD800 <= point < 0xE000
            )
            + " e\u0301  "
        )
        self.only_marks_spaces = processor.normalize(probe) == _mark_spaces(probe)
        self.longest = max(map(len, self.ids))
        self.unknown_weight = (
            min(self.scores.values()) - UNKNOWN_PENALTY if self.is_unigram else 0.0
        )
        self.weights = self._edge_weights()
        self.joinable = np.zeros(_PAIR_SLOTS, bool)
        code_points, offsets = to_code_points(list(self.ids))
        self.joinable[np.delete(_pair_slots(code_points), offsets[1:-1] - 1)] = True

    def normalize(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalization, which replaces spaces with `SPACE_MARK`."""
        return list(
            map(
                _mark_spaces if self.only_marks_spaces else self.processor.normalize,
                strings(texts),
            )
        )

    def packed_ids(self, piece: str) -> bytes:
        """Return the packed 32-bit id of a piece, or the byte fallback ids of an unknown character."""
        return self.ids.get(piece) or b"".join(
            self.byte_ids[byte] for byte in piece.encode()
        )

    def last_piece(self, text: str, packed_ids: bytes) -> str:
        """Return the last piece of an encoded text, or its last character if that is unknown."""
        return self.pieces.get(packed_ids[-4:]) or text[-1:]

    def breaks(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of breaks, including both ends: positions that no piece can span, so every path visits them."""
        is_break = np.ones(len(code_points) + 1, bool)
        is_break[1:-1] = ~self.joinable[_pair_slots(code_points)]
        return is_break

    def edges_into(self, text: str, end: int) -> list[tuple[str, float]]:
        """Return the (piece, weight) edges ending at ``end``, longest first. A single character is always an edge."""
        get_weight, start = self.weights.get, end - 2
        edges = [(text[end - 1], get_weight(text[end - 1], self.unknown_weight))]
        while (
            start >= 0 and (weight := get_weight(piece := text[start:end])) is not None
        ):
            if weight > -math.inf:
                edges.append((piece, weight))
            start -= 1
        return edges[::-1]

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.processor.unk_id()
        )
        data, token_offsets = flatten_bytes(self.surfaces.take(ids))
        texts = strings(
            to_binary_array(
                token_offsets[counts_to_offsets(value_sizes(token_ids))], data
            )
        )
        dummy_prefix = (
            " " if self.processor.normalize("a").startswith(SPACE_MARK) else ""
        )
        texts = pa.array(
            [text.removeprefix(dummy_prefix) for text in texts], pa.string()
        )
        return pc.if_else(token_ids.is_valid(), texts, None)

    def _edge_weights(self) -> dict[str, float]:
        """Map each piece to its weight. Other suffixes of pieces map to -inf, so `edges_into` knows when to stop."""
        suffixes = {
            piece[-size:]: -math.inf
            for piece in self.ids
            for size in range(2, len(piece))
        }
        return suffixes | (
            self.scores if self.is_unigram else dict.fromkeys(self.ids, 0.0)
        )


class _BoundedCache(dict):
    """A memoization cache that is cleared whenever it reaches `CACHE_ENTRIES` entries."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Lattice:
    """Best-path search for one vocabulary. Paths through short runs are cached and reused for longer ones."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._may_follow, self._short_paths = _BoundedCache(
            self._stay_apart
        ), _BoundedCache(self._short_path)

    def __reduce__(self):
        return Lattice, (self.vocabulary,)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode normalized texts as token ids. Each distinct run between two breaks is encoded only once."""
        code_points, offsets = to_code_points(texts)
        is_break = self.vocabulary.breaks(code_points)
        is_break[offsets] = True
        breaks = np.flatnonzero(is_break)
        utf8 = np.frombuffer("".join(texts).encode() + b" ", np.uint8)
        runs = (
            to_binary_array(np.flatnonzero(utf8 & 0xC0 != 0x80)[breaks], utf8)
            .view(pa.large_string())
            .dictionary_encode()
        )
        encoded_runs = [
            (
                self._short_paths[run]
                if len(run) <= MAX_CACHED_RUN_LENGTH
                else self._backtrace(run)
            )
            for run in runs.dictionary.to_numpy(zero_copy_only=False)
        ]
        data, run_offsets = flatten_bytes(
            pa.array(encoded_runs, pa.large_binary()).take(runs.indices)
        )
        return to_list_array(
            run_offsets[np.searchsorted(breaks, offsets)] // 4, data.view("<i4")
        )

    def states(self, text: str, boundary: int) -> list[tuple[int, int]]:
        """Return the edges that end at or cross ``boundary``, or a single empty edge at either end of the text."""
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        ends = range(boundary, min(boundary + self.vocabulary.longest, len(text) + 1))
        edges = [
            (end - len(piece), end)
            for end in ends
            for piece, _ in self.vocabulary.edges_into(text, end)
        ]
        return sorted(edge for edge in edges if edge[0] < boundary)

    def transfer_matrix(self, text: str, start: int, end: int) -> list[list[float]]:
        """Return the best path weight from each of the `states` at ``start`` to each at ``end``, up to a constant.

        The text between two breaks adds the same weight to every entry, so it is skipped.
        """
        exits = self.states(text, end)
        margin = self.vocabulary.longest
        breaks = np.flatnonzero(self.vocabulary.breaks(to_code_points([text])[0]))
        breaks = breaks[(breaks >= start + margin) & (breaks <= end - margin)].tolist()
        if not breaks:
            return [
                self._weights(text, entry, exits) for entry in self.states(text, start)
            ]
        entry_weights = [
            self._weights(text, entry, [(breaks[0],) * 2])[0]
            for entry in self.states(text, start)
        ]
        return np.add.outer(
            entry_weights, self._weights(text, (breaks[-1],) * 2, exits)
        ).tolist()

    def _weights(
        self, text: str, entry: tuple[int, int], exits: list[tuple[int, int]]
    ) -> list[float]:
        """For each edge in ``exits``, return the best weight of a path that starts after ``entry`` and ends with it."""
        offset = entry[1]
        best_weights, last_pieces = self._forward(
            text[offset : exits[-1][0]], text[slice(*entry)]
        )
        weights = []
        for start, end in exits:
            piece = text[start:end]
            weight = (
                self.vocabulary.weights.get(piece, self.vocabulary.unknown_weight)
                if piece
                else 0.0
            )
            is_allowed = (
                not piece or self._may_follow[last_pieces[start - offset], piece]
            )
            weights.append(
                best_weights[start - offset] + weight if is_allowed else -math.inf
            )
        return weights

    def _forward(
        self, text: str, prev_piece: str = ""
    ) -> tuple[list[float], list[str]]:
        """Run the Viterbi forward pass, returning the weight and last piece of the best path to each position."""
        best_weights = [0.0] + [-math.inf] * len(text)
        last_pieces = [prev_piece] + [""] * len(text)
        for end in range(1, len(text) + 1):
            for piece, weight in self.vocabulary.edges_into(text, end):
                start = end - len(piece)
                if (
                    best_weights[start] + weight > best_weights[end]
                    and self._may_follow[last_pieces[start], piece]
                ):
                    best_weights[end], last_pieces[end] = (
                        best_weights[start] + weight,
                        piece,
                    )
        return best_weights, last_pieces

    def _backtrace(self, text: str) -> bytes:
        last_pieces = self._forward(text)[1]
        pos = len(text)
        ids = []
        while pos:
            ids.append(self.vocabulary.packed_ids(last_pieces[pos]))
            pos -= len(last_pieces[pos])
        return b"".join(reversed(ids))

    def _short_path(self, text: str) -> bytes:
        """Encode a short run like `_backtrace`. For BPE, extend a cached prefix with the only valid final edge."""
        vocabulary = self.vocabulary
        if text and not vocabulary.is_unigram:
            for piece, _ in vocabulary.edges_into(text, len(text)):
                ids = self._short_paths[prefix := text[: -len(piece)]]
                if self._may_follow[vocabulary.last_piece(prefix, ids), piece]:
                    return ids + vocabulary.packed_ids(piece)
        return self._backtrace(text)

    def _stay_apart(self, pieces: tuple[str, str]) -> bool:
        """Return whether applying the BPE merge rules to the characters of two pieces yields the same two pieces."""
        if self.vocabulary.is_unigram:
            return True
        left, right = pieces
        get_score = self.vocabulary.scores.get
        neg_inf = -math.inf
        symbols = list(left + right)
        scores = [get_score(a + b, neg_inf) for a, b in pairwise(symbols)]
        while scores and (best_score := max(scores)) > neg_inf:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], neg_inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], neg_inf)
        return symbols == ([left, right] if left else [right])


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state before each transfer matrix and after the last. Both ends have a single state.

    Adjacent matrices are multiplied pairwise in a tree reduction. The downward pass then recovers each
    pair's middle state from its entry and exit states.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[0::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = boundary_states(products + matrices[2 * len(pairs) :])
    states = [0]
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [int(np.argmax(left[entry_state] + right[:, exit_state])), exit_state]
    return states + outer_states[len(pairs) + 1 :]


def _mark_spaces(text: str) -> str:
    return text and SPACE_MARK + text.replace(" ", SPACE_MARK)


def _pair_slots(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * 1021 + code_points[1:]) % _PAIR_SLOTS


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Check for n-best encoding support. Only unigram models have it, so this identifies the model type."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True
