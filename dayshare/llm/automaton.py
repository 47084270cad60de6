"""Deterministic finite automaton (DFA) for a BPE merge list (Berglund, Martens and van der Merwe, 2024).

Its arcs are labelled with tokens, and it accepts exactly the token sequences that BPE produces.
Exactly one segmentation of a word into tokens is therefore a path from the start state: its BPE encoding.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from dayshare.llm.arrays import sizes_to_offsets

START = 0

# Encoding is vectorized across words, one byte per step. The few words longer than this are faster in a scalar loop.
_LONG_WORD_THRESHOLD = 256


@dataclass(frozen=True)
class TokenAutomaton:
    """Transition tables for the DFA and for a byte matcher that finds the tokens ending at each position in a word.

    All arcs labelled with a token lead to the same state, ``targets[token]``. States have most arcs, so only the
    missing ones are stored: ``gaps`` holds their range boundaries, encoded as ``state * vocab_size + columns[token]``.

    The matcher is a token trie with Aho-Corasick failure links in ``fallbacks``. The edge ``node * 256 + byte``
    leads to the node whose id is that edge's index in ``edges``. To list the tokens ending at a node,
    start from ``longest[node]`` and follow the ``shorter`` links.
    """

    sizes: np.ndarray
    targets: np.ndarray
    columns: np.ndarray
    gaps: np.ndarray
    edges: np.ndarray
    fallbacks: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray

    @classmethod
    def compile(
        cls, vocab: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> "TokenAutomaton":
        """Compile merges given in priority order. Every byte needs an id, and every merge must create a new token."""
        known_tokens = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must join earlier tokens into a new one"
                )
            known_tokens.add(left + right)
        if missing := known_tokens - vocab.keys():
            raise ValueError(f"the vocabulary has no id for {min(missing)!r}")
        sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        sizes[list(vocab.values())] = list(map(len, vocab))
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        *arc_tables, unreachable = _apply_gadgets(len(sizes), merge_ids)
        return cls(
            sizes,
            *arc_tables,
            *_build_matcher(
                {
                    token: vocab[token]
                    for token in known_tokens
                    if vocab[token] not in unreachable
                }
            ),
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words. Return a flat array of token ids and each word's offset into it.

        Each prefix of a word has exactly one path. Its last token is the one that ends at that position
        and has an arc from the state reached by the preceding prefix.
        """
        last_token = np.zeros(len(data), np.int64)
        is_token_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > _LONG_WORD_THRESHOLD
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            self._walk_one(
                data[start:end].tobytes(),
                last_token[start:end].data,
                is_token_end[start:end].data,
            )
        self._walk_all(data, starts[~is_long], ends[~is_long], last_token, is_token_end)
        return last_token[is_token_end], sizes_to_offsets(is_token_end)[offsets]

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Check whether each state has an outgoing arc for the corresponding token."""
        flat_indices = (states * len(self.sizes) + self.columns[tokens]).astype(
            self.gaps.dtype
        )
        return np.searchsorted(self.gaps, flat_indices, side="right") % 2 == 0

    def _walk_all(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_token: np.ndarray,
        is_token_end: np.ndarray,
    ):
        """Record the ``last_token`` of every prefix, then backtrack from each word's end to set ``is_token_end``."""
        pos = starts
        active_ends = ends
        nodes = np.zeros(len(starts), np.int64)
        prefix_len = 0
        while (is_active := pos < active_ends).any():
            pos = pos[is_active]
            active_ends = active_ends[is_active]
            prefix_len = prefix_len + 1
            nodes = self._follow(nodes[is_active], data[pos])
            pending_pos, tokens = pos, self.longest[nodes]
            while len(pending_pos):
                last_token[pending_pos], sizes = tokens, self.sizes[tokens]
                # The start state has every arc, so a token that spans the whole prefix needs no check.
                rejected = sizes < prefix_len
                rejected[rejected] = ~self.has_arc(
                    self.targets[last_token[(pending_pos - sizes)[rejected]]],
                    tokens[rejected],
                )
                pending_pos = pending_pos[rejected]
                tokens = self.shorter[tokens[rejected]]
            pos = pos + 1
        while (is_active := starts < ends).any():
            starts, ends = starts[is_active], ends[is_active]
            is_token_end[ends - 1] = True
            ends = ends - self.sizes[last_token[ends - 1]]

    def _follow(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        next_nodes = np.empty_like(nodes)
        pending = np.arange(len(nodes))
        while len(pending):
            edge_keys = nodes << 8 | data[pending]
            next_nodes[pending] = edge_indices = (
                np.searchsorted(self.edges, edge_keys, side="right") - 1
            )
            unmatched = self.edges[edge_indices] != edge_keys
            pending = pending[unmatched]
            nodes = self.fallbacks[nodes[unmatched]]
        return next_nodes

    def _walk_one(
        self, word: bytes, last_token: memoryview, is_token_end: memoryview
    ) -> None:
        sizes, targets, columns, gaps = map(
            memoryview, (self.sizes, self.targets, self.columns, self.gaps)
        )
        edges, fallbacks, longest, shorter = map(
            memoryview, (self.edges, self.fallbacks, self.longest, self.shorter)
        )
        node = 0
        for pos, byte in enumerate(word):
            while (
                edges[edge_index := bisect_right(edges, node << 8 | byte) - 1]
                != node << 8 | byte
            ):
                node = fallbacks[node]
            node, token = edge_index, longest[edge_index]
            while (prev_pos := pos - sizes[token]) >= 0:
                if (
                    bisect_right(
                        gaps,
                        targets[last_token[prev_pos]] * len(sizes) + columns[token],
                    )
                    % 2
                    == 0
                ):
                    break
                token = shorter[token]
            last_token[pos] = token
        pos = len(word) - 1
        while pos >= 0:
            is_token_end[pos] = True
            pos -= sizes[last_token[pos]]


def _apply_gadgets(
    vocab_size: int, merges: list[tuple[int, int, int]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, set]:
    """Build the DFA from a single state with a self-loop per byte by applying each merge's gadget in order.

    For the merge of u and v, every path u, v gets a direct arc labelled uv. All arcs u are then redirected
    to a new copy of their target state without the arc v (and without uv, if u equals v).

    A state without v never gets the later merged arcs that start with v either. Columns are ordered
    so that those directly follow v, which means each gadget adds only one range to a state's gaps.
    """
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    columns = [0] * vocab_size
    ends = [0] * vocab_size
    next_column = 0
    for token in sorted(set(range(vocab_size)) - {merged for _, _, merged in merges}):
        columns[token] = next_column
        next_column = ends[token] = next_column + subtree_sizes[token]

    gaps_by_token = [()] * vocab_size
    unreachable = set()
    for left, right, merged in merges:
        gaps, low, high = gaps_by_token[left], columns[right], ends[right]
        ends[merged] = ends[left]
        columns[merged] = ends[left] = ends[left] - subtree_sizes[merged]
        if left in unreachable or right in unreachable or bisect_right(gaps, low) % 2:
            unreachable.add(merged)
            continue
        gaps_by_token[merged] = gaps_by_token[right]
        low_index = bisect_left(gaps, low)
        high_index = bisect_right(gaps, high)
        gaps_by_token[left] = (
            gaps[:low_index]
            + (low, high)[low_index % 2 : 2 - high_index % 2]
            + gaps[high_index:]
        )

    states = {(): START}
    targets = np.array([states.setdefault(gaps, len(states)) for gaps in gaps_by_token])
    index_dtype = np.min_scalar_type(len(states) * vocab_size)
    row_offsets = np.repeat(
        (np.arange(len(states)) * vocab_size).astype(index_dtype),
        list(map(len, states)),
    )
    return (
        targets,
        np.array(columns),
        row_offsets + np.fromiter(chain.from_iterable(states), index_dtype),
        unreachable,
    )


def _build_matcher(vocab: Mapping[bytes, int]) -> tuple[np.ndarray, ...]:
    prefixes = {token[:size] for token in vocab for size in range(len(token) + 1)}
    nodes = {
        prefix: node
        for node, prefix in enumerate(
            sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        )
    }
    edges = [-1]
    fallbacks = [0]
    longest = [-1]
    shorter = np.full(max(vocab.values()) + 1, -1)
    for prefix in list(nodes)[1:]:
        edges.append(nodes[prefix[:-1]] << 8 | prefix[-1])
        fallbacks.append(
            next(
                nodes[prefix[start:]]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in nodes
            )
        )
        longest.append(vocab.get(prefix, longest[fallbacks[-1]]))
        if prefix in vocab:
            shorter[vocab[prefix]] = longest[fallbacks[-1]]
    return np.array(edges), np.array(fallbacks), np.array(longest), shorter
