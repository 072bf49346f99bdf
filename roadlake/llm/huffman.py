"""A canonical, length-limited Huffman code whose blocks can be decoded independently."""

import numpy as np

BLOCK_TOKENS = 256
# A code must fit in the decoder's four-byte window, whichever bit of the first byte it starts at.
MAX_SUPPORTED_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused symbols get length 0."""
    used_symbols = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_SUPPORTED_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_symbols)} symbols in at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[used_symbols].astype(np.int64)
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical code built from code lengths. Codes are assigned in (length, symbol) order and written MSB first."""

    def __init__(self, lengths: list[int]):
        self._lengths = np.array(lengths, np.uint8)
        self._width = int(self._lengths.max(initial=1))
        used_symbols = np.flatnonzero(self._lengths)
        used_symbols = used_symbols[
            np.argsort(self._lengths[used_symbols], kind="stable")
        ]
        n_slots = 1 << (self._width - self._lengths[used_symbols].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[used_symbols] = (np.cumsum(n_slots) - n_slots).astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        # The decode table maps each bit pattern to its leading symbol, with the code length in the low five bits.
        entries = (used_symbols << 5 | self._lengths[used_symbols]).astype(np.uint32)
        self._table = np.resize(np.repeat(entries, n_slots), 1 << self._width)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more symbols and return the bitstream and the starting bit offset of each block."""
        lengths = self._lengths[symbols]
        if not lengths.all():
            raise ValueError("a symbol has no code")
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        shifted = self._left_aligned[symbols] >> (bit_offsets & np.uint64(31))
        # Pack codes by the 32-bit word they start in; the low 32 bits carry over into the next word.
        word_offsets = np.arange(0, int(bit_offsets[-1]) + 1, 32, dtype=np.uint64)
        packed = np.bitwise_or.reduceat(
            shifted, np.searchsorted(bit_offsets, word_offsets)
        )
        words = np.zeros(len(packed) + 1, np.uint32)
        words[:-1] = packed >> np.uint64(32)
        words[1:] |= packed.astype(np.uint32)
        n_bytes = (int(bit_offsets[-1]) + int(lengths[-1]) + 7) // 8
        return words.astype(">u4").tobytes()[:n_bytes], bit_offsets[
            ::BLOCK_TOKENS
        ].astype(np.int64)

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the symbols in ``[start, stop)``. Only overlapping blocks are decoded, vectorized across blocks."""
        first_block = start // BLOCK_TOKENS
        bit_offsets = block_offsets[first_block : -(-stop // BLOCK_TOKENS)].astype(
            np.int64
        )
        padded = stream + bytes(4 * BLOCK_TOKENS + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        symbols = np.empty((BLOCK_TOKENS, len(bit_offsets)), np.uint32)
        for row in symbols:
            lookahead = windows[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            entries = self._table[lookahead >> (32 - self._width)]
            row[:] = entries >> 5
            bit_offsets += entries & 31
        return symbols.T.ravel()[
            start - first_block * BLOCK_TOKENS : stop - first_block * BLOCK_TOKENS
        ]
