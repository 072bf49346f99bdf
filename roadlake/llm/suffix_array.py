"""Task-local repeated substring detection: split texts into anchored segments and scan their suffix array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from roadlake.llm.batches import segment_positions, get_byte_buffer, run_starts

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHE_BLOCK_BYTES = 1 << 15
_MAX_WINDOWS = 256
_SUFFIXES_PER_BATCH = 4096
_START_SENTINEL = 256


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes using prefix doubling. ``width`` must be at least 8."""
    hashes = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for offset in range(0, len(hashes), _CACHE_BLOCK_BYTES):
        block = data[offset : offset + _CACHE_BLOCK_BYTES + width - 1]
        block_hashes = np.ndarray(len(block) - 7, "<u8", block, strides=1) * _MULTIPLIER
        current_width = 8
        while current_width < width:
            step = min(current_width, width - current_width)
            combined = block_hashes[:-step] >> np.uint64(29)
            combined ^= block_hashes[:-step]
            combined *= _MULTIPLIER
            combined += block_hashes[step:]
            block_hashes = combined
            current_width = current_width + step
        hashes[offset : offset + len(block_hashes)] = block_hashes
    return hashes


def _window_anchors(data: np.ndarray, width: int, anchor_bytes: int) -> np.ndarray:
    """Return the minimizer of each ``width``-byte window: the smallest hash of its ``anchor_bytes``-byte substrings."""
    anchors = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for offset in range(0, len(anchors), _CACHE_BLOCK_BYTES):
        minimizers = window_hashes(
            data[offset : offset + _CACHE_BLOCK_BYTES + width - 1], anchor_bytes
        )
        current_width = anchor_bytes
        while current_width < width:
            step = min(current_width - anchor_bytes + 1, width - current_width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            current_width = current_width + step
        anchors[offset : offset + len(minimizers)] = minimizers
    return anchors


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split texts into overlapping runs of windows sharing an anchor. Return text indices, starts, ends and anchors.

    An anchor depends only on the window's bytes, so identical windows fall in segments with the same anchor.
    """
    anchors = _window_anchors(data, width, anchor_bytes)
    run_offsets = np.union1d(run_starts(anchors), offsets[offsets < len(anchors)])
    text_ids = np.searchsorted(offsets, run_offsets, "right") - 1
    run_ends = np.minimum(
        np.append(run_offsets[1:], len(anchors)), offsets[text_ids + 1] - width + 1
    )
    run_ids, chunk_ids = segment_positions(
        np.maximum(-(-(run_ends - run_offsets) // _MAX_WINDOWS), 0)
    )
    starts = run_offsets[run_ids] + chunk_ids * _MAX_WINDOWS
    return (
        text_ids[run_ids],
        starts,
        np.minimum(starts + _MAX_WINDOWS, run_ends[run_ids]) + width - 1,
        anchors[starts],
    )


def may_have_repeated_window(segment: bytes, width: int) -> bool:
    """Check whether a window may occur twice in the segment. Allows false positives but no false negatives.

    When all windows overlap, a repeat implies that their shared bytes occur again at a later offset.
    """
    last_start = len(segment) - width
    return (
        last_start >= width
        or segment.find(segment[last_start:width], last_start + 1) >= 0
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping and adjacent spans within each group. Later groups must lie at higher offsets."""
    order = np.argsort(starts, kind="stable")
    group_ids = group_ids[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (starts[1:] > max_ends[:-1]) | (group_ids[1:] != group_ids[:-1])
    return group_ids[is_first], starts[is_first], max_ends[np.roll(is_first, -1)]


class EnhancedSuffixArray:
    """Suffix array over segments, with each suffix's preceding byte and longest common prefix (LCP) with the next.

    The array is sparse: a suffix is omitted if all suffixes sharing its first ``min_bytes`` have the same preceding
    byte, since no maximal repeat can start there. A segment that represents multiple copies is inserted twice.
    """

    def __init__(self, segments: pa.Array, copy_counts: np.ndarray, min_bytes: int):
        self.data, self.bounds = get_byte_buffer(segments)
        segment_ids, positions = segment_positions(np.diff(self.bounds) - min_bytes + 1)
        starts = self.bounds[segment_ids] + positions
        prev_bytes = np.where(
            positions == 0, np.int16(_START_SENTINEL), self.data[starts - 1]
        )
        entry_counts = np.minimum(copy_counts, 2)[segment_ids]
        candidates = self._may_begin_repeat(
            window_hashes(self.data, min_bytes)[starts], prev_bytes, entry_counts
        )

        ends = self.bounds[segment_ids[candidates] + 1]
        order, lcp = self._sort(starts[candidates], ends)
        candidates, lengths = candidates[order], (ends - starts[candidates])[order]
        self.owners, self.starts, self._before = (
            np.repeat(arr[candidates], entry_counts[candidates])
            for arr in (segment_ids, starts, prev_bytes)
        )
        self._common = np.repeat(lengths, entry_counts[candidates])
        self._common[np.cumsum(entry_counts[candidates]) - 1] = np.where(
            lcp < min_bytes, 0, lcp
        )

    @staticmethod
    def _may_begin_repeat(
        hashes: np.ndarray, prev_bytes: np.ndarray, entry_counts: np.ndarray
    ) -> np.ndarray:
        """Return indices of suffixes that may start a maximal repeat. Hash collisions only add false positives."""
        order = np.argsort(hashes)
        group_starts = run_starts(hashes[order])
        prev_bytes = prev_bytes[order]
        min_prev = np.minimum.reduceat(prev_bytes, group_starts)
        max_prev = np.maximum.reduceat(prev_bytes, group_starts)
        is_left_diverse = (min_prev != max_prev) | (max_prev == _START_SENTINEL)
        is_repeated = np.add.reduceat(entry_counts[order], group_starts) > 1
        return order[
            np.repeat(
                is_left_diverse & is_repeated, np.diff(group_starts, append=len(order))
            )
        ]

    def _sort(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of the suffixes and each sorted suffix's LCP length with the next."""
        text = self.data.tobytes()
        suffixes = [
            text[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        lengths = (ends - starts)[order]
        lcp = np.zeros(len(order), np.int64)
        for offset in range(0, len(order) - 1, _SUFFIXES_PER_BATCH):
            batch = slice(offset, offset + _SUFFIXES_PER_BATCH + 1)
            rows = np.array(
                [suffixes[i] for i in order[batch]], f"S{lengths[batch].max() + 1}"
            )[:, None].view(np.uint8)
            mismatches = rows[1:] != rows[:-1]
            mismatches[:, -1] = True
            lcp[offset : offset + len(mismatches)] = mismatches.argmax(axis=1)
        return np.array(order, np.int64), np.minimum(
            lcp, np.minimum(lengths, np.roll(lengths, -1))
        )

    def maximal_repeats(self) -> Iterator[tuple[slice, int]]:
        """Yield each maximal repeat as the suffix array slice containing all its occurrences, and its length.

        Traverses the LCP interval tree bottom-up with a stack (Abouelhoda, Kurtz and Ohlebusch, 2004).
        Every interval is right-maximal; it is a maximal repeat if its preceding bytes also differ.
        """
        prev_differs = (self._before[1:] != self._before[:-1]) | (
            self._before[1:] == _START_SENTINEL
        )
        n_changes = [0, *np.cumsum(prev_differs).tolist()]
        open_intervals = [(0, 0)]
        for right, lcp in enumerate(self._common.tolist()):
            left = right
            while open_intervals[-1][0] > lcp:
                length, left = open_intervals.pop()
                if n_changes[right] > n_changes[left]:
                    yield slice(left, right + 1), length
            if open_intervals[-1][0] < lcp:
                open_intervals.append((lcp, left))

    def covered(self) -> tuple[np.ndarray, ...]:
        """Return the merged spans of all maximal repeats as segment indices and segment-relative starts and ends."""
        max_lengths = np.zeros(len(self.starts), np.int64)
        for occurrences, length in reversed(list(self.maximal_repeats())):
            max_lengths[occurrences] = length
        has_repeat = max_lengths > 0
        segment_ids, starts, ends = merge_spans(
            self.owners[has_repeat],
            self.starts[has_repeat],
            (self.starts + max_lengths)[has_repeat],
        )
        return (
            segment_ids,
            starts - self.bounds[segment_ids],
            ends - self.bounds[segment_ids],
        )
