"""An FM-index that each task builds over its shard, with vectorized search for thousands of patterns at once.

The index stores neither the texts nor their suffix array. It holds the Burrows-Wheeler transform in a compressed
wavelet tree, plus the longest common prefix (LCP) array and the text id of each suffix, each in the narrowest
integer type (Ferragina and Manzini, 2000; matching statistics after Ohlebusch, Gog and Kügel, 2010).
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np

from viatica.llm.ragged import lengths_to_offsets, lengths_to_row_ids, find_runs

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A Huffman-coded symbol sequence, stored as one bit vector per level with no pointers.

    This is the Huffman-shaped wavelet matrix of Claude, Navarro and Ordóñez (2015). Lower symbols get shorter
    codes, so codes can be derived from the node count per level without a code table. Results are correct for any
    symbol numbering. Numbering by descending frequency uses less than one bit per symbol above the sequence's entropy.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        leaf_counts = np.bincount(huffman_lengths(counts))[:-1].tolist()
        internal_counts = accumulate(
            leaf_counts[1:], lambda parents, leaves: 2 * parents - leaves, initial=1
        )
        # Per level: the cumulative number of leaves (completed codes) and the number of internal nodes.
        self._shape = list(zip(accumulate(leaf_counts), internal_counts))

        self._levels = []
        order = np.arange(len(symbols))
        offsets = lengths_to_offsets(counts)
        for (num_leaves, _), code_bits in zip(self._shape, self._code_bits(symbols)):
            start = int(offsets[num_leaves])
            active = order[start:]
            bits = code_bits[active]
            words = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append(
                (start, words, ones_before, len(symbols) - int(ones_before[-1]))
            )
            order[start:] = np.concatenate([active[~bits], active[bits]])

    @property
    def nbytes(self) -> int:
        """The size in bytes of the bit vectors and their rank counts, which add 50% overhead."""
        return sum(
            words.nbytes + ones_before.nbytes
            for _, words, ones_before, _ in self._levels
        )

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position (LF mapping).

        Each level stably partitions its zeros before its ones. Codes that end at that level sort first, in symbol
        order, and the next level starts after them. The last level leaves everything sorted, so no count table is needed.
        """
        for bits, (start, words, ones_before, ones_start) in zip(
            self._code_bits(symbols), self._levels
        ):
            offset = np.maximum(positions - start, 0)
            word_idx = offset >> 6
            rank = ones_before.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & _LOW_BIT_MASKS.take(offset & 63)
            )
            positions = positions - rank
            positions += bits * (ones_start + rank - positions)
        return positions

    def _code_bits(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return each symbol's code bit per level, computed from leaf to root. Bits past the end of a code are 0."""
        nodes, bits = symbols.astype(np.int32), []
        for num_leaves, num_internal in reversed(self._shape):
            bits.append(nodes >= num_leaves + num_internal)
            nodes -= bits[-1] * np.int32(num_internal)
        return bits[::-1]


class RangeMinTree:
    """A segment tree for finding the next value below a bound. A sentinel after the last value is below every bound."""

    def __init__(self, values: np.ndarray):
        self._leaves = width = 1 << len(values).bit_length()
        self._nodes = np.full(2 * width, -1, np.min_scalar_type(-1 - int(values.max())))
        self._nodes[width : width + len(values)] = values
        while width > 1:
            children = self._nodes[width : 2 * width]
            width = width // 2
            self._nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def next_below(self, positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each position whose value is below the corresponding bound."""
        nodes = positions + self._leaves
        active = np.flatnonzero(self._nodes[nodes] >= bounds)
        while len(active):
            next_nodes = nodes[active] + 1
            nodes[active] = subtree_roots = next_nodes >> np.bitwise_count(
                (next_nodes - 1) & ~next_nodes
            )
            active = active[self._nodes[subtree_roots] >= bounds[active]]
        active = np.flatnonzero(nodes < self._leaves)
        while len(active):
            left = 2 * nodes[active]
            nodes[active] = left + (self._nodes[left] >= bounds[active])
            active = active[left < self._leaves]
        return nodes - self._leaves


class FMIndex:
    """An FM-index over one or more texts, given as a ragged array of non-negative symbols. Text ids start at 0.

    The index is smallest when symbols are numbered by descending frequency.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        # Give each text a unique terminator so common prefixes never cross text boundaries.
        num_texts = len(lengths)
        corpus = np.insert(
            symbols.astype(np.int32) + num_texts,
            np.cumsum(lengths),
            np.arange(num_texts),
        )
        suffixes, lcp = _build_suffix_array(corpus)
        self._rows = len(corpus)
        self._alphabet = int(symbols.max(initial=-1)) + 1
        self._transform = WaveletTree(
            np.maximum(corpus[suffixes - 1] - num_texts + 1, 0)
        )
        self._text_numbers = RangeMinTree(lengths_to_row_ids(lengths + 1)[suffixes])
        self._shared = np.pad(lcp, 1).astype(np.min_scalar_type(int(lengths.max())))
        self._shared_forwards, self._shared_backwards = RangeMinTree(
            self._shared
        ), RangeMinTree(self._shared[::-1])

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in the index starting at each position of each pattern.

        A pattern only matches texts whose id is less than its entry in ``before``. All patterns are searched backward,
        one symbol per step. When a match cannot be extended to the left, it is shortened on the right.
        """
        offsets = lengths_to_offsets(lengths)
        statistics = np.zeros(len(symbols), np.int64)
        zeros = np.zeros(len(lengths), np.int64)
        state = np.array(
            [offsets[:-1], offsets[1:] - 1, before, zeros, zeros + self._rows, zeros]
        )
        while (state := state.compress(state[1] >= state[0], axis=1)).size:
            _, position, limit, low, high, match_length = state
            symbol = symbols[position].astype(np.int64)
            new_low, new_high = self._transform.sorted_position(
                symbol + 1, np.array([low, high])
            )
            extends = (new_low < new_high) & (symbol < self._alphabet)
            extends[extends] = (
                self._text_numbers.next_below(new_low[extends], limit[extends])
                < new_high[extends]
            )
            shortens = ~extends & (match_length > 0)

            low[extends], high[extends] = new_low[extends], new_high[extends]
            match_length += extends
            statistics[position] = match_length
            low[shortens], high[shortens], match_length[shortens] = self._shortened(
                low[shortens], high[shortens]
            )
            position -= ~shortens
        return statistics

    def _shortened(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval: the row range and length of its longest prefix with more rows."""
        length = np.maximum(self._shared[low], self._shared[high]).astype(np.int64)
        bound = np.maximum(length, 1)
        low = self._rows - self._shared_backwards.next_below(self._rows - low, bound)
        high = self._shared_forwards.next_below(high, bound)
        return (
            np.where(length > 0, low, 0),
            np.where(length > 0, high, self._rows),
            length,
        )


def huffman_lengths(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's Huffman code length. Each step pairs all trees no heavier than the lightest two combined."""
    weights = counts
    tree_ids = np.arange(len(counts))
    lengths = np.zeros(len(counts), np.uint8)
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        tree_ids = np.argsort(order)[tree_ids]
        num_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        lengths += tree_ids < 2 * num_pairs
        tree_ids = np.maximum(tree_ids // 2, tree_ids - num_pairs)
        weights = np.r_[
            weights[: 2 * num_pairs : 2] + weights[1 : 2 * num_pairs : 2],
            weights[2 * num_pairs :],
        ]
    return lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with the LCP length of each pair of adjacent suffixes."""
    ranks = [text]
    while True:
        span = 1 << (len(ranks) - 1)
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-span] |= ranks[-1][span:]
        suffixes = np.argsort(rank_pairs)
        run_lengths = find_runs(rank_pairs[suffixes])[1]
        if len(run_lengths) == len(text):
            break
        ranks.append(np.empty_like(text))
        ranks[-1][suffixes] = lengths_to_row_ids(run_lengths)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]).astype(
            np.int64
        ) << level
    return suffixes, lcp
