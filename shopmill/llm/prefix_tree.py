"""A trie of sorted sets for batched set similarity search.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
All probes traverse the trie together. A probe is pruned from a subtree as soon as its current
overlap plus the maximum possible remaining overlap cannot reach the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from shopmill.llm.arrays import lengths_to_offsets, run_offsets

# Limits the size of the token-by-probe membership matrix.
_MAX_CELLS = 2**25


@dataclass
class _Node:
    """An edge and its subtree, with the subtree's longest remaining path and minimum set size."""

    label: np.ndarray
    longest_rest: int
    smallest: int
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie of ascending token arrays.

    `sizes` may count additional tokens that are known to be unique to each set.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        tokens = np.sort(np.concatenate(sets))
        self._alphabet = tokens[run_offsets(tokens)[:-1]]
        self._sizes = sizes
        self._root = _build_trie(
            [np.searchsorted(self._alphabet, tokens) for tokens in sets], sizes
        )

    def matches(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(set index, probe indices, overlaps)` where Jaccard similarity is >= `threshold`."""
        batch_size = max(_MAX_CELLS // len(self._alphabet), 1)
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_id, probe_ids, overlaps in self._traverse(
                probes[batch], sizes[batch], threshold
            ):
                yield set_id, probe_ids + start, overlaps

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        alphabet = self._alphabet
        alphabet_size = len(self._alphabet)
        tokens = np.concatenate(probes)
        probe_ids = np.repeat(np.arange(len(probes)), [len(probe) for probe in probes])
        ranks = np.minimum(np.searchsorted(alphabet, tokens), alphabet_size - 1)
        in_alphabet = alphabet[ranks] == tokens
        probe_ids = probe_ids[in_alphabet]
        ranks = ranks[in_alphabet]
        membership = np.zeros((alphabet_size, len(probes)), np.uint8)
        membership[ranks, probe_ids] = 1
        token_keys = probe_ids * alphabet_size + ranks
        ends = lengths_to_offsets(np.bincount(probe_ids, minlength=len(probes)))[1:]
        numerator, denominator = threshold.as_integer_ratio()

        def meets_threshold(
            overlap: np.ndarray, combined_sizes: np.ndarray
        ) -> np.ndarray:
            return denominator * overlap >= numerator * (combined_sizes - overlap)

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.label):
                overlap = (
                    overlap + membership[node.label].sum(axis=0, dtype=np.int32)[active]
                )
                cursors = np.searchsorted(
                    token_keys, active * alphabet_size + node.label[-1], "right"
                )
                max_overlap = overlap + np.minimum(
                    ends[active] - cursors, node.longest_rest
                )
                is_candidate = meets_threshold(
                    max_overlap, sizes[active] + node.smallest
                )
                active, overlap = active[is_candidate], overlap[is_candidate]
            if not len(active):
                continue
            for set_id in node.ending:
                is_match = meets_threshold(overlap, sizes[active] + self._sizes[set_id])
                if is_match.any():
                    yield set_id, active[is_match], overlap[is_match]
            stack += [(child, active, overlap) for child in node.children]


def _build_trie(paths: list[np.ndarray], sizes: np.ndarray) -> _Node:
    """Build a trie by sorting the paths and splitting each range at its shortest common prefix."""
    order = sorted(
        range(len(paths)), key=lambda index: paths[index].astype(">u4").tobytes()
    )
    lengths = np.array([len(paths[index]) for index in order])
    sizes = sizes[order]
    lcp = np.array(
        [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)],
        np.int64,
    )
    roots: list[_Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        split_depth = int(lcp[low : high - 1].min(initial=lengths[low]))
        label = paths[order[low]][depth:split_depth]
        node = _Node(
            label, lengths[low:high].max() - split_depth, sizes[low:high].min()
        )
        siblings.append(node)
        splits = low + 1 + np.flatnonzero(lcp[low : high - 1] == split_depth)
        for start, end in pairwise([low, *splits.tolist(), high]):
            if lengths[start] == split_depth:
                node.ending.append(order[start])
            else:
                stack.append((node.children, start, end, split_depth))
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    differences = np.flatnonzero(left[:length] != right[:length])
    return differences[0] if len(differences) else length
