"""Weighted shingles, their ProbMinHash signatures (Ertl, TKDE 2020) and their exact probability Jaccard similarity.

Probability Jaccard (Moulton and Jiang, ICDM 2018) equals the usual Jaccard similarity if no shingle repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadlake.llm.batches import (
    lengths_to_offsets,
    segment_positions,
    get_byte_buffer,
    run_starts,
    splitmix64,
)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MAX_ARRIVALS_PER_BATCH = 64
_COLUMNS_PER_BATCH = 1024
_BOUND_SLACK, _ROUNDING = 1e-3, 1e-9


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every lowercased word and the word count of each text."""
    data, offsets = get_byte_buffer(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " " * 8)
    )
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_chunks = (lengths + 7) // 8
    word_idx, chunk_idx = segment_positions(n_chunks)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        starts[word_idx] + 8 * chunk_idx
    ]
    chunks <<= (8 * np.maximum(8 * (chunk_idx + 1) - lengths[word_idx], 0)).astype(
        np.uint64
    )
    hashes = np.add.reduceat(
        splitmix64(chunks + _STRIDE * chunk_idx.astype(np.uint64)),
        lengths_to_offsets(n_chunks)[:-1],
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles of a batch of texts, sorted by text index (``owners``) and then by hash.

    ``masses`` holds the normalized shingle weights, which sum to 1 for each text.
    """

    owners: np.ndarray
    hashes: np.ndarray
    masses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Shingle texts, weighting a shingle that occurs n times by 1 + ln n so that repeated phrases do not dominate.

        Words are case-insensitive, and ASCII punctuation separates them. A text with fewer than ``width``
        words produces one shingle, and a text without words produces none.
        """
        word_hashes, n_words = _word_hashes(texts)
        padded = np.insert(word_hashes, np.repeat(np.cumsum(n_words), width), 0)
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            rolling_hashes *= _STRIDE
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        starts = lengths_to_offsets(n_words + width).tolist()
        hashes = np.concatenate(
            [
                np.sort(rolling_hashes[i : i + n])
                for i, n in zip(starts, n_shingles, strict=False)
            ]
        )
        text_idx = np.repeat(np.arange(len(texts)), n_shingles)
        unique_idx = run_starts(text_idx, hashes)
        text_idx = text_idx[unique_idx]
        weights = 1 + np.log(np.diff(unique_idx, append=len(hashes)))
        masses = weights / np.bincount(text_idx, weights)[text_idx]
        return cls(
            text_idx,
            hashes[unique_idx],
            masses,
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute each text's ProbMinHash signature: the hash of the earliest-arriving shingle in each register.

        Each shingle generates a Poisson process with its mass as the rate, and each arrival goes to a random register.
        Sampling stops once a shingle passes its text's largest register minimum, as it can no longer update a register.
        """
        min_times = np.full(len(self) * n_registers, np.inf)
        register_hashes = np.zeros(len(min_times), np.uint64)
        active = np.arange(len(self.hashes))
        last_times = np.zeros(len(self.hashes))
        n_drawn = 0
        while len(active):
            n_new = min(max(n_drawn, 1), _MAX_ARRIVALS_PER_BATCH)
            hashes = self.hashes[active]
            text_idx = self.owners[active]
            bits = splitmix64(
                hashes
                + _STRIDE
                * np.arange(n_drawn, n_drawn + n_new, dtype=np.uint64)[:, None]
            )
            bits32 = bits.view(np.uint32)
            interarrival_times = -np.log((bits32[:, ::2] + 0.5) / 2**32)
            times = (
                last_times + np.cumsum(interarrival_times, axis=0) / self.masses[active]
            )
            registers = text_idx * n_registers + bits32[:, 1::2] % n_registers
            np.minimum.at(min_times, registers.ravel(), times.ravel())
            is_min = times == min_times[registers]
            register_hashes[registers[is_min]] = np.broadcast_to(hashes, is_min.shape)[
                is_min
            ]
            can_update = (
                times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[text_idx]
            )
            active = active[can_update]
            last_times = times[-1][can_update]
            n_drawn = n_drawn + n_new
        return register_hashes.reshape(-1, n_registers)

    def buckets(self, n_bands: int, band_registers: int) -> pa.Array:
        """Return one LSH bucket key per signature band for each text. Texts without words get an empty list."""
        bands = self.signatures(n_bands * band_registers).reshape(
            len(self), n_bands, band_registers
        )
        has_words = np.diff(self.bounds) > 0
        keys = np.arange(n_bands, dtype=np.uint64)
        for register in range(band_registers):
            keys = splitmix64(keys * _STRIDE + bands[has_words, :, register])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_words * n_bands), keys.ravel().view(np.int64)
        )

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Compute the exact probability Jaccard similarity of the texts at the given indices."""
        left, right = (
            slice(self.bounds[i], self.bounds[i + 1]) for i in (left_idx, right_idx)
        )
        _, in_left, in_right = np.intersect1d(
            self.hashes[left], self.hashes[right], True, return_indices=True
        )
        p = self.masses[left][in_left]
        q = self.masses[right][in_right]
        order = np.argsort(p / q)
        p, q = p[order], q[order]
        p_suffix = 1 - (np.cumsum(p) - p)
        q_prefix = 1 - q.sum() + (np.cumsum(q) - q)
        return float(np.sum(1 / (p_suffix / p + q_prefix / q)))

    def _shared_masses(self) -> np.ndarray:
        """Return a matrix whose off-diagonal entry (i, j) is text i's total mass on shingles shared with text j."""
        order = np.argsort(self.hashes)
        starts = run_starts(self.hashes[order])
        doc_freqs = np.diff(starts, append=len(order))
        starts = starts[doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        order_by_text = np.argsort(order[starts])
        shared = np.zeros((len(self), len(self)), np.float32)
        for batch_start in range(0, len(starts), _COLUMNS_PER_BATCH):
            batch = order_by_text[batch_start : batch_start + _COLUMNS_PER_BATCH]
            columns, positions = segment_positions(doc_freqs[batch])
            entries = order[starts[batch][columns] + positions]
            text_idx, rows = np.unique(self.owners[entries], return_inverse=True)
            masses = np.zeros((len(text_idx), len(batch)), np.float32)
            masses[rows, columns] = self.masses[entries]
            shared[np.ix_(text_idx, text_idx)] += masses @ np.sign(masses).T
        return shared

    def links(
        self, components: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges of the similarity graph, treating the given ``components`` as already connected.

        With shared masses a and b, similarity is at most 1 / (1/a + 1/b - 1). This bound prunes most pairs up front.
        """
        shared = self._shared_masses()
        components = components.copy()
        product = shared * shared.T
        upper_bounds = product / np.maximum(
            shared + shared.T - product, np.float32(_ROUNDING)
        )
        for i in range(1, len(self)):
            is_candidate = upper_bounds[i, :i] > threshold - _BOUND_SLACK
            candidates = np.flatnonzero(
                is_candidate & (components[:i] != components[i])
            )
            candidates = candidates[np.argsort(-upper_bounds[i, candidates])]
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if self.similarity(i, j) > threshold - _ROUNDING:
                    yield i, j
                    components[components == components[i]] = components[j]
                    candidates = candidates[components[candidates] != components[i]]
