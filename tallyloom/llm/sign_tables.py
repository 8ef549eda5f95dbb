"""Locality-sensitive hashing (LSH) with signed random projections (Charikar, 2002).

A random hyperplane separates two vectors with probability equal to their angle divided by pi. A vector's
*signature* has one sign bit per hyperplane, and each hash table uses its own subset of those bits as the
key. Since the signature determines every key, any task can tell in which table two vectors first collide.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import transform, xxhash64

from tallyloom.functions.columns import typed_literal

SIGNATURE_WORDS = 4
N_PLANES = 64 * SIGNATURE_WORDS
MIN_KEY_BITS = 8


@dataclass(frozen=True)
class Closeness:
    """LSH settings. ``min_cosine`` is the similarity threshold and ``miss_chance`` the maximum false negative rate at it.

    The key length is chosen so that a bucket holds about ``bucket_size`` unrelated vectors, and the number
    of tables follows from that length. Larger buckets need fewer tables but more signature comparisons.
    """

    min_cosine: float = 0.9
    miss_chance: float = 1e-3
    bucket_size: int = 64

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "The cosine and the chance of a miss must lie between 0 and 1."
            )


@dataclass(frozen=True)
class SignTables:
    """LSH tables. ``masks`` selects each table's key bits and ``max_flips`` is the maximum Hamming distance of a candidate pair."""

    planes: np.ndarray
    masks: np.ndarray
    max_flips: int

    @classmethod
    def sized_for(
        cls, config: Closeness, n_vectors: int, n_dimensions: int
    ) -> "SignTables":
        """Size the tables for a dataset, allocating 90% of the false negative budget to the tables and 10% to ``max_flips``."""
        key_bits = max(
            math.ceil(math.log2(max(n_vectors, 1) / config.bucket_size)), MIN_KEY_BITS
        )
        flip_prob = math.acos(config.min_cosine) / math.pi
        hamming_distances = range(N_PLANES + 1)
        distance_probs = np.array(
            [
                math.comb(N_PLANES, n)
                * flip_prob**n
                * (1 - flip_prob) ** (N_PLANES - n)
                for n in hamming_distances
            ]
        )
        miss_probs = 1 - np.array(
            [
                math.comb(N_PLANES - n, key_bits) / math.comb(N_PLANES, key_bits)
                for n in hamming_distances
            ]
        )
        n_tables = next(
            n
            for n in count(1)
            if distance_probs @ miss_probs**n <= 0.9 * config.miss_chance
        )
        max_flips = int(
            np.searchsorted(np.cumsum(distance_probs), 1 - 0.1 * config.miss_chance)
        )

        rng = np.random.default_rng(N_PLANES)
        mask_bits = rng.permuted(
            np.tile(np.arange(N_PLANES) < key_bits, (n_tables, 1)), axis=1
        )
        return cls(
            rng.standard_normal((n_dimensions, N_PLANES)),
            _pack_bits(mask_bits),
            max_flips,
        )

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's signature as a row of `SIGNATURE_WORDS` 64-bit integers."""
        return _pack_bits(vectors @ self.planes >= 0)

    def buckets(self, signature: Column) -> Column:
        """Return an array with the vector's bucket key for each table."""

        def bucket_key(mask: Column, table_idx: Column) -> Column:
            return xxhash64(
                table_idx,
                *(signature[i].bitwiseAND(mask[i]) for i in range(SIGNATURE_WORDS))
            )

        return transform(
            typed_literal(self.masks.tolist(), "array<array<bigint>>"), bucket_key
        )

    def new_candidates(
        self, signatures: np.ndarray, table_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of the given bucket members that are within ``max_flips`` and collide in no earlier table."""
        hamming_distances = np.zeros((len(signatures), len(signatures)), np.uint16)
        for word in signatures.view(np.uint64).T:
            hamming_distances += np.bitwise_count(word[:, None] ^ word)
        left, right = np.nonzero(hamming_distances <= self.max_flips)
        left, right = left[left < right], right[left < right]
        for mask in self.masks[:table_idx]:
            if not len(left):
                break
            keys_differ = ((signatures[left] ^ signatures[right]) & mask).any(axis=1)
            left = left[keys_differ]
            right = right[keys_differ]
        return left, right


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)
