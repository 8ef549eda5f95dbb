"""Count transducers: minimal acyclic automata that map symbol sequences to occurrence counts.

Each path represents an n-gram, and the weight of its last arc is that n-gram's count. N-grams with a
common prefix share arcs, and equivalent states (those with the same outgoing paths and weights) are
merged. Every operation is vectorised over all arcs at a given depth.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    to_binary_array,
    expand_runs,
    flatten_bytes,
    hash_spans,
    counts_to_offsets,
    run_offsets,
)

# Padding label for the paths of shorter n-grams. Any other label n refers to symbol n - 1.
END = 0


def hash_symbols(symbols: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(symbols)
    return hash_spans(data, offsets[:-1], offsets[1:])


def build_symbol_table(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and each input word's label. Words are compared by bytes and sorted by hash."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    order = np.argsort(hash_symbols(encoded.dictionary))
    labels = np.empty(len(order), np.int32)
    labels[order] = np.arange(1, len(order) + 1)
    return encoded.dictionary.take(order), labels[encoded.indices.to_numpy()]


class Ngrams(NamedTuple):
    """N-grams and their counts. ``paths`` is a label matrix with one row per depth and one column per n-gram."""

    symbols: pa.Array
    paths: np.ndarray
    counts: np.ndarray

    def summed(self) -> tuple["Ngrams", np.ndarray]:
        """Return the sorted distinct n-grams with their total counts, and each input n-gram's index in that result."""
        base = len(self.symbols) + 1
        keys = np.zeros(len(self.counts), np.int64)
        for labels in self.paths:
            if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * base + labels
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        representatives = np.empty(len(distinct_keys), np.int64)
        counts = np.zeros(len(distinct_keys), np.int64)
        representatives[inverse] = np.arange(len(inverse))
        np.add.at(counts, inverse, self.counts)
        return (
            Ngrams(self.symbols, self.paths.take(representatives, axis=1), counts),
            inverse,
        )

    def split(self, group_ids: np.ndarray) -> Iterator[tuple[int, "Ngrams"]]:
        """Yield each distinct group ID with its n-grams, preserving their order within the group."""
        order = np.argsort(group_ids, kind="stable")
        for start, end in pairwise(run_offsets(group_ids[order])):
            indices = order[start:end]
            yield int(group_ids[indices[0]]), Ngrams(
                self.symbols, self.paths.take(indices, axis=1), self.counts[indices]
            )


class Layer(NamedTuple):
    """The out-degrees of the states at one depth, and their outgoing arcs sorted by state and then by label."""

    degrees: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each outgoing arc of ``states``, return its source's index in ``states`` and the arc's index."""
        source_indices, arc_offsets = expand_runs(self.degrees[states])
        return (
            source_indices,
            counts_to_offsets(self.degrees)[states][source_indices] + arc_offsets,
        )


class _TrieLevel(NamedTuple):
    """The sorted arcs at one depth of a trie. Each source is the index of the parent arc in the previous level."""

    sources: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class CountTransducer:
    """A layered automaton. Paths start at state 0 of the first layer, and each arc targets a state in the next layer."""

    symbols: pa.Array
    layers: Sequence[Layer]

    @classmethod
    def of_sorted(cls, ngrams: Ngrams) -> "CountTransducer":
        """Build from sorted n-grams. Each reuses the prefix it shares with the previous one and adds arcs for its suffix."""
        paths = ngrams.paths
        states = np.zeros(len(ngrams.counts), np.int64)
        has_branched = np.arange(len(states)) == 0
        trie = []
        for labels, next_labels in zip(paths, [*paths[1:], np.full_like(states, END)]):
            has_branched[1:] |= labels[1:] != labels[:-1]
            adds_arc = has_branched & (labels != END)
            new_arcs = np.flatnonzero(adds_arc)
            trie.append(
                _TrieLevel(
                    states[new_arcs],
                    labels[new_arcs],
                    ngrams.counts[new_arcs] * (next_labels[new_arcs] == END),
                )
            )
            states = np.cumsum(adds_arc) - 1
        return cls(ngrams.symbols, _minimize(trie))

    @classmethod
    def union(
        cls, parts: Sequence["CountTransducer"], min_count: int = 1
    ) -> "CountTransducer":
        """Merge transducers, summing counts and dropping n-grams whose total is below ``min_count``.

        Uses the subset construction: each new state is the set of input states reached by one prefix.
        """
        symbols, new_labels = build_symbol_table(
            pa.concat_arrays([part.symbols for part in parts])
        )
        base = len(symbols) + 1
        symbol_offsets = counts_to_offsets([len(part.symbols) for part in parts])
        part_ids, trie = np.arange(len(parts)), []
        states = subsets = np.zeros_like(part_ids)
        for layers in zip(*(part.layers for part in parts)):
            combined = Layer(*map(np.concatenate, zip(*layers)))
            source_indices, arcs = combined.arcs_of(
                counts_to_offsets([len(layer.degrees) for layer in layers])[part_ids]
                + states
            )
            part_ids = part_ids[source_indices]
            states = combined.targets[arcs]
            labels = new_labels[symbol_offsets[part_ids] + combined.labels[arcs] - 1]
            keys, subsets = np.unique(
                subsets[source_indices] * base + labels, return_inverse=True
            )
            weights = np.zeros(len(keys), np.int64)
            np.add.at(weights, subsets, combined.weights[arcs].astype(np.int64))
            trie.append(
                _TrieLevel(*np.divmod(keys, base), weights * (weights >= min_count))
            )
        return cls(symbols, _minimize(trie))

    def compose(self, other: "CountTransducer") -> "CountTransducer":
        """Intersect with ``other``, multiplying the weights of shared n-grams. The result uses this symbol table."""
        label_map = np.append(
            END,
            pc.index_in(self.symbols, other.symbols).fill_null(END - 1).to_numpy() + 1,
        )
        base, trie = len(other.symbols) + 1, []
        left_states = right_states = np.zeros(1, np.int64)
        for left, right in zip(self.layers, other.layers, strict=True):
            pair_ids, arcs = left.arcs_of(left_states)
            lookup_keys = (
                right_states[pair_ids].astype(np.int64) * base
                + label_map[left.labels[arcs]]
            )
            right_keys = expand_runs(right.degrees)[0] * base + right.labels
            matches = np.searchsorted(right_keys, lookup_keys)
            is_match = np.append(right_keys, -1)[matches] == lookup_keys
            pair_ids = pair_ids[is_match]
            arcs = arcs[is_match]
            matches = matches[is_match]
            weights = left.weights[arcs].astype(np.int64) * right.weights[matches]
            trie.append(_TrieLevel(pair_ids, left.labels[arcs], weights))
            left_states = left.targets[arcs]
            right_states = right.targets[matches]
        return CountTransducer(self.symbols, _minimize(trie))

    def ngrams(self) -> Ngrams:
        """Return all n-grams with a positive count, shortest first."""
        states = np.zeros(1, np.int64)
        prefixes = np.full((len(self.layers), 1), END, np.int32)
        paths, counts = [], []
        for depth, layer in enumerate(self.layers):
            source_indices, arcs = layer.arcs_of(states)
            states = layer.targets[arcs]
            prefixes = prefixes.take(source_indices, axis=1)
            weights = layer.weights[arcs]
            prefixes[depth] = layer.labels[arcs]
            paths.append(prefixes[:, weights > 0])
            counts.append(weights[weights > 0])
        return Ngrams(
            self.symbols, np.hstack(paths), np.concatenate(counts, dtype=np.int64)
        )

    def to_bytes(self) -> bytes:
        """Serialise as a header of array shapes followed by the downcast, compressed arrays. Unused symbols are dropped."""
        used_labels, inverse = np.unique(
            np.concatenate([layer.labels for layer in self.layers]), return_inverse=True
        )
        relabelled = np.split(
            inverse + 1,
            counts_to_offsets([len(layer.labels) for layer in self.layers])[1:-1],
        )
        layers = (
            layer._replace(labels=labels)
            for layer, labels in zip(self.layers, relabelled)
        )
        data, offsets = flatten_bytes(self.symbols.take(used_labels - 1))
        arrays = [
            _downcast(array)
            for array in (data.view(np.int8), np.diff(offsets), *chain(*layers))
        ]
        header = np.array(
            [len(arrays), *chain(*((len(array), array.itemsize) for array in arrays))],
            np.uint32,
        )
        return header.tobytes() + pa.compress(
            b"".join(array.tobytes() for array in arrays), "zstd", asbytes=True
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CountTransducer":
        n_arrays = int(np.frombuffer(serialized, np.uint32, 1)[0])
        header = np.frombuffer(serialized, np.uint32, 1 + 2 * n_arrays)
        lengths, widths = header[1:].reshape(-1, 2).T.astype(np.int64)
        offsets = counts_to_offsets(lengths * widths)
        raw = pa.decompress(
            serialized[header.nbytes :], offsets[-1], "zstd", asbytes=True
        )
        data, sizes, *arrays = (
            np.frombuffer(raw, f"i{width}", length, offset)
            for width, length, offset in zip(widths, lengths, offsets)
        )
        layers = [Layer(*fields) for fields in batched(arrays, len(Layer._fields))]
        return cls(to_binary_array(counts_to_offsets(sizes), data), layers)


def _minimize(trie: Sequence[_TrieLevel]) -> list[Layer]:
    """Minimise a trie bottom-up, pruning arcs that lead to no count and merging equivalent states."""
    layers: list[Layer] = []
    targets = np.zeros(len(trie[-1].labels), np.int64)
    has_children = False
    for level, n_states in reversed(
        list(zip(trie, [1, *(len(parent_level.labels) for parent_level in trie)]))
    ):
        live_arcs = np.flatnonzero((level.weights > 0) | has_children)
        sources = level.sources[live_arcs]
        arcs = np.column_stack(
            [level.labels[live_arcs], level.weights[live_arcs], targets[live_arcs]]
        )
        degrees = np.bincount(sources, minlength=n_states)
        targets = (
            to_binary_array(arcs.shape[1] * counts_to_offsets(degrees), arcs.ravel())
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_new_state = np.diff(np.maximum.accumulate(targets), prepend=-1) > 0
        layers.insert(
            0,
            Layer(
                degrees[is_new_state], *arcs.compress(is_new_state[sources], axis=0).T
            ),
        )
        has_children = degrees > 0
    return layers


def _downcast(array: np.ndarray) -> np.ndarray:
    """Cast to the smallest signed integer type that can hold the array's maximum."""
    return array.astype(np.min_scalar_type(-int(array.max(initial=0)) - 1))
