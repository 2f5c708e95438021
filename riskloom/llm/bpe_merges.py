"""Vectorized byte-pair encoding of words using speculation and verification.

A token sequence is a word's encoding if and only if every adjacent pair is compatible, meaning that encoding just its
bytes yields the same two tokens (Berglund and van der Merwe, 2023). Greedy longest matching proposes a sequence, all
adjacent pairs are verified in one batch, and only words with an incompatible pair fall back to iterative merging.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from riskloom.llm.words import group_start_mask, sizes_to_offsets, ranges

NO_RANK = (1 << 31) - 1
LONG_WORD_BYTES = 128


class Merges:
    """The merge rules of a byte-level vocabulary. Words are passed as a flat ``data`` buffer with ``offsets``."""

    def __init__(self, ids: dict[bytes, int], rules: Sequence[tuple[bytes, bytes]]):
        self._size = max(ids.values()) + 1
        self._byte_ids = np.array([ids[bytes([value])] for value in range(256)])
        triples = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in rules],
            np.int64,
        )
        self._left, self._right, self._merged = np.ascontiguousarray(
            triples.reshape(-1, 3).T
        )
        self._pairs = pd.Index(self._left * self._size + self._right)
        ranks = np.arange(len(rules))
        self._made_at = np.full(self._size, -1)
        self._made_at[self._merged] = ranks
        max_input_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if np.any(self._made_at[self._merged] != ranks) or np.any(
            max_input_ranks >= ranks
        ):
            raise ValueError(
                "Each token must be made by one merge, from tokens that earlier merges make."
            )

        # A token can appear in an encoding only if its own bytes merge into it, so the trie excludes all others.
        tokens = list(ids)
        offsets = sizes_to_offsets(np.array([len(token) for token in tokens]))
        word_ids, _ = self.merge_exactly(
            np.frombuffer(b"".join(tokens), np.uint8), offsets, np.arange(len(tokens))
        )
        reachable = {
            tokens[index] for index in np.flatnonzero(np.bincount(word_ids) == 1)
        }
        prefixes = sorted(
            {token[:end] for token in reachable for end in range(len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._node_ids = np.array(
            [ids[prefix] if prefix in reachable else -1 for prefix in prefixes]
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words into parallel arrays of word indices and token ids, sorted by word index."""
        word_ids, tokens = self.speculate(data, offsets)
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_ids[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True
        fallback_word_ids, fallback_tokens = self.merge_exactly(
            data, offsets, np.flatnonzero(failed)
        )
        passed = ~failed[word_ids]
        word_ids = np.append(word_ids[passed], fallback_word_ids)
        tokens = np.append(tokens[passed], fallback_tokens)
        order = np.argsort(word_ids, kind="stable")
        return word_ids[order], tokens[order]

    def speculate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match, returning the same format as ``encode``."""
        word_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        word_ends = offsets[1:][word_ids]
        tokens = np.empty(len(data), np.int64)
        token_ends = np.empty(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._trie.get_indexer(nodes * 256 + data[starts + depth]) + 1
            depth += 1
            matches = np.flatnonzero(self._node_ids[nodes] >= 0)
            tokens[starts[matches]], token_ends[starts[matches]] = (
                self._node_ids[nodes[matches]],
                starts[matches] + depth,
            )
            active = np.flatnonzero((nodes > 0) & (starts + depth < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]

        selected = np.zeros(len(data), bool)
        starts = offsets[:-1]
        while len(starts):
            selected[starts] = True
            starts = token_ends[starts][token_ends[starts] < word_ends[starts]]
        return word_ids[selected], tokens[selected]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of tokens can be adjacent in a valid encoding.

        Merges next to the token boundary are undone in reverse order. A pair is incompatible if, at any point, a merge
        across the boundary would have preceded the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limits = np.full(len(left), NO_RANK)
        while len(pair_idx):
            crosses_boundary = self._ranks(left, right) < rank_limits
            is_compatible[pair_idx[crosses_boundary]] = False
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            active = np.flatnonzero(~crosses_boundary & (last_rank >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            # Merges of equal rank are applied left to right, so on a tie the right token was merged last.
            undo_right = self._made_at[right] == last_rank
            left = np.where(undo_right, left, self._right[last_rank])
            right = np.where(undo_right, self._left[last_rank], right)
            rank_limits = last_rank + undo_right
        return is_compatible

    def merge_exactly(
        self, data: np.ndarray, offsets: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in rank order to the given words. Return word indices and token ids, grouped by word."""
        sizes = np.diff(offsets)[word_ids]
        is_short = sizes <= LONG_WORD_BYTES
        symbols = self._byte_ids[
            data[ranges(offsets[word_ids[is_short]], sizes[is_short])]
        ]
        results = self._merge_together(
            np.repeat(word_ids[is_short], sizes[is_short]), symbols
        )
        for word_id in word_ids[~is_short]:
            tokens = self._merge_long(
                self._byte_ids[data[offsets[word_id] : offsets[word_id + 1]]]
            )
            results.append((np.full(len(tokens), word_id), tokens))
        return np.concatenate([indices for indices, _ in results]), np.concatenate(
            [tokens for _, tokens in results]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left * self._size + right) & NO_RANK

    def _merge_together(
        self, word_ids: np.ndarray, symbols: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode a batch of words, applying one merge per word in each iteration."""
        finished = [(word_ids[:0], symbols[:0])]
        while len(symbols):
            word_starts = np.flatnonzero(group_start_mask(word_ids))
            ranks = self._ranks(symbols, np.roll(symbols, -1))
            ranks[word_starts - 1] = NO_RANK
            min_ranks, positions = np.divmod(
                np.minimum.reduceat((ranks << 32) + np.arange(len(ranks)), word_starts),
                1 << 32,
            )
            can_merge = min_ranks < NO_RANK
            active = np.repeat(can_merge, np.diff(word_starts, append=len(symbols)))
            finished.append((word_ids[~active], symbols[~active]))
            symbols[positions[can_merge]], active[positions[can_merge] + 1] = (
                self._merged[min_ranks[can_merge]],
                False,
            )
            word_ids = word_ids[active]
            symbols = symbols[active]
        return finished

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Encode one word using a heap over a linked list, which scales to long words."""
        ranks = self._ranks(symbols[:-1], symbols[1:])
        heap = np.sort(
            ((ranks << 32) + np.arange(len(ranks)))[ranks < NO_RANK]
        ).tolist()
        tokens = [*symbols.tolist(), -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens)))
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            right_pos = next_pos[pos]
            if (
                tokens[pos] != self._left[rank]
                or tokens[right_pos] != self._right[rank]
            ):
                continue
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair_key = tokens[first] * self._size + tokens[second]
                if min(tokens[first], tokens[second]) >= 0 and pair_key in self._pairs:
                    heapq.heappush(heap, (self._pairs.get_loc(pair_key) << 32) + first)
        return np.array([token for token in tokens if token >= 0])
