"""Sharded subtrees for rare contexts, the part of the suffix tree that grows with the corpus.

A token's *tail* is the part of its context beyond the longest common (frequent) context. Tails are
partitioned by their shortest rare context, so each shard holds complete subtrees and frequent words
do not cause skew.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from ordertrail.llm.contexts import (
    NO_TOKEN,
    CountedChunk,
    SmoothingStats,
    ContextTree,
    assign_shards,
    stable_argsort,
)
from ordertrail.llm.packing import pack, unpack
from ordertrail.llm.words import extend_hashes, sum_runs

# Rows and columns are transposed in batches that fit in the CPU cache.
_TAILS_PER_BATCH = 2**13


class Tails(NamedTuple):
    """The `tokens` that followed common `nodes`, with a mask marking the `training` tokens.

    A tail's `path` has one value per depth from the root. Up to its node's depth, this is the
    token's count after the context of that length. Deeper entries are the context's older tokens.
    """

    nodes: np.ndarray
    tokens: np.ndarray
    training: np.ndarray
    path: np.ndarray

    @classmethod
    def received(
        cls, values: np.ndarray, smoothing: SmoothingStats, max_depth: int
    ) -> "Tails":
        """Decode tails from the `ChunkTails.requests` output of any number of chunks."""
        columns = np.empty((max_depth + 3, len(values) // (max_depth + 3)), np.int64)
        rows = values.reshape(-1, len(columns))
        for batch in _batch_slices(len(rows)):
            columns[:, batch] = rows[batch].T
        tokens, path = columns[1] >> 1, columns[2:]
        path[0] += smoothing.if_common(tokens)
        return cls(columns[0], tokens, columns[1] & 1 > 0, path)

    def older(
        self, rows: np.ndarray, step: int, tree: ContextTree
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into `rows` and tokens for tails with a token `step` beyond their node."""
        flat_indices = ((tree.depth + step) * len(self.nodes))[self.nodes[rows]] + rows
        tokens = self.path.take(flat_indices, mode="clip")
        active = np.flatnonzero((flat_indices < self.path.size) & (tokens != NO_TOKEN))
        return active, tokens[active]


class ChunkTails:
    """A chunk's tails that are assigned to the shards in `wave`, sorted by `shard`.

    A tail is truncated where its context would include an n-gram known to be below `min_count`.
    """

    def __init__(
        self,
        chunk: CountedChunk,
        tree: ContextTree,
        min_count: int,
        shards: int,
        wave: range,
    ):
        depth_dtype = np.min_scalar_type(2 * len(chunk.counts))
        self._chunk = chunk
        depth = tree.depth.astype(depth_dtype)[chunk.nodes]
        max_lengths = _reach(chunk, depth, min_count)
        shard_keys = chunk.tokens.take(
            np.arange(-1, len(depth) - 1) - depth, mode="wrap"
        )
        shard_keys += extend_hashes(tree.context, 0)[chunk.nodes]
        shard_ids = assign_shards(shard_keys, shards)
        selected = np.flatnonzero(
            (max_lengths > depth) & (shard_ids >= wave.start) & (shard_ids < wave.stop)
        )
        self._order = stable_argsort(shard_ids[selected])
        self._rising = selected
        self._depth = depth[selected]
        self._reach = max_lengths[selected]
        self.positions = selected[self._order]
        self.shard = shard_ids[self.positions]

    def requests(self, tree: ContextTree) -> np.ndarray:
        """Encode tails as rows of small integers, omitting the common-token counts shards have."""
        chunk = self._chunk
        is_training = np.repeat(chunk.training > 0, chunk.lengths)
        rows = np.empty((len(self._order), len(chunk.counts) + 2), np.int64)
        for batch in _batch_slices(len(rows)):
            positions = self._rising[batch]
            columns = rows[batch].T
            tokens = chunk.tokens[positions]
            columns[0], columns[1] = (
                chunk.nodes[positions],
                tokens << 1 | is_training[positions],
            )
            columns[2] = chunk.counts[0][positions] * (tokens >= len(tree.context))
            for depth, counts in enumerate(chunk.counts[1:], start=1):
                older_tokens = chunk.tokens.take(positions - depth, mode="wrap")
                older_tokens *= (depth > self._depth[batch]) & (
                    depth <= self._reach[batch]
                )
                columns[depth + 2] = counts[positions] + older_tokens
        return rows.take(self._order, axis=0)


def _batch_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _TAILS_PER_BATCH)
        for start in range(0, size, _TAILS_PER_BATCH)
    ]


def _reach(chunk: CountedChunk, depth: np.ndarray, min_count: int) -> np.ndarray:
    """Return the length of each token's longest context that could occur `min_count` times."""
    max_depth = len(chunk.counts) - 1
    # A (context, token) pair has the same count as the context it forms for the next token.
    frequent_lengths = sum(
        (counts >= min_count).astype(depth.dtype) for counts in chunk.counts
    )
    upper_bounds = np.maximum(
        frequent_lengths, (frequent_lengths > depth).astype(depth.dtype) * max_depth
    )
    upper_bounds[np.cumsum(chunk.lengths) - 1] = 1
    max_lengths = np.full_like(depth, max_depth)
    for lag in range(max_depth):
        max_lengths = np.minimum(max_lengths, np.roll(upper_bounds, lag + 1) + lag)
    return max_lengths


class Subtrees:
    """One shard's retained contexts and next-token counts, decoded from a block built by `grow`."""

    def __init__(self, block: list[bytes] | None, tree: ContextTree):
        self._tree, self._levels = tree, []
        arrays = map(unpack, block or [])
        contexts = tree.context
        for child_counts, older_tokens, distinct, tokens, counts in zip(*[arrays] * 5):
            contexts = extend_hashes(np.repeat(contexts, child_counts), older_tokens)
            pairs = extend_hashes(np.repeat(contexts, distinct), tokens)
            stats = sum_runs(counts, distinct), distinct, np.append(counts, 0)
            self._levels.append((pd.Index(contexts), pd.Index(pairs), *stats))

    def look_up(self, tails: Tails) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated lookup responses for the tails and their boundary offsets.

        Each response has three positive values per retained context of the tail (total count,
        distinct next tokens and pair count plus one), followed by a 0 terminator.
        """
        rows = np.arange(len(tails.nodes))
        contexts = self._tree.context[tails.nodes]
        sizes, fields = np.ones_like(rows), []
        for step, (context_index, pair_index, total, distinct, counts) in enumerate(
            self._levels, start=1
        ):
            active, older_tokens = tails.older(rows, step, self._tree)
            rows = rows[active]
            contexts = extend_hashes(contexts[active], older_tokens)
            nodes = context_index.get_indexer(contexts)
            matched = np.flatnonzero(nodes >= 0)
            rows = rows[matched]
            contexts = contexts[matched]
            nodes = nodes[matched]
            pair_counts = counts[
                pair_index.get_indexer(extend_hashes(contexts, tails.tokens[rows]))
            ]
            fields += [
                (rows, total[nodes]),
                (rows, distinct[nodes]),
                (rows, pair_counts + 1),
            ]
            sizes[rows] = len(fields) + 1
        bounds = np.cumulative_sum(sizes, include_initial=True)
        responses = np.zeros(bounds[-1], np.int64)
        for offset, (rows, values) in enumerate(fields):
            responses[bounds[rows] + offset] = values
        return responses, bounds


def refine_probabilities(
    probabilities: np.ndarray, positions: np.ndarray, responses: np.ndarray
) -> None:
    """Update the probabilities at `positions` in place with the deeper contexts from `look_up`."""
    offsets = np.append(0, np.flatnonzero(responses == 0) + 1)[:-1]
    while len(active := np.flatnonzero(responses[offsets] > 0)):
        positions = positions[active]
        offsets = offsets[active]
        smoothing = SmoothingStats(responses, responses[1:])
        counts = responses[offsets + 2] - 1
        probabilities[positions] = smoothing.at(
            offsets, counts, probabilities[positions]
        )
        offsets += 3


def grow(
    tails: Tails,
    tree: ContextTree,
    common: SmoothingStats,
    min_count: int,
    min_divergence: float,
) -> tuple[list[bytes], np.ndarray]:
    """Return a shard's serialized `Subtrees` block and the common nodes its subtrees attach to."""
    rows = np.flatnonzero(tails.training)
    parent_nodes = tails.nodes[rows]
    parent_probs = common.along(tree, tails.nodes, tails.path, left_out=1)[rows]
    contexts, levels = tree.context[parent_nodes], []
    for step in range(1, len(tails.path)):
        active, older_tokens = tails.older(rows, step, tree)
        contexts = extend_hashes(contexts[active], older_tokens)
        nodes, unique_contexts = pd.factorize(contexts)
        total = np.bincount(nodes)
        eligible = np.flatnonzero((total >= min_count)[nodes])
        active, contexts, nodes, older_tokens = (
            x[eligible] for x in (active, contexts, nodes, older_tokens)
        )
        rows, parent_probs, parent_nodes = (
            x[active] for x in (rows, parent_probs, parent_nodes)
        )

        tokens = tails.tokens[rows]
        pairs, unique_pairs = pd.factorize(extend_hashes(contexts, tokens))
        counts, (pair_nodes, next_tokens) = np.bincount(pairs), np.empty(
            (2, len(unique_pairs)), np.int64
        )
        parents, oldest_tokens = np.full((2, len(unique_contexts)), -1)
        pair_nodes[pairs], next_tokens[pairs] = nodes, tokens
        parents[nodes], oldest_tokens[nodes] = parent_nodes, older_tokens
        smoothing = SmoothingStats(
            total, np.bincount(pair_nodes, minlength=len(unique_contexts))
        )
        probabilities = smoothing.at(nodes, counts[pairs], parent_probs, left_out=1)
        gain = np.bincount(
            nodes, np.log(probabilities / parent_probs), len(unique_contexts)
        )
        retained = (parents >= 0) & (gain >= min_divergence * total)
        levels.append(
            _Level(retained, parents, oldest_tokens, pair_nodes, next_tokens, counts)
        )
        parent_probs, parent_nodes = probabilities, nodes

    required_parents = np.empty(0, np.int64)
    for level in reversed(levels):
        level.retained[required_parents] = True
        required_parents = level.parent[level.retained]
    return _pack_levels(levels, len(tree.context)), np.unique(required_parents)


class _Level(NamedTuple):
    """One subtree level's contexts and (context, token) pairs. `owner` maps pairs to contexts."""

    retained: np.ndarray
    parent: np.ndarray
    oldest: np.ndarray
    owner: np.ndarray
    follower: np.ndarray
    counts: np.ndarray


def _pack_levels(levels: list[_Level], size: int) -> list[bytes]:
    """Serialize the retained contexts in parent order, so that no hashes need to be stored."""
    block, positions = [], np.arange(size)
    for retained, parents, oldest_tokens, pair_nodes, next_tokens, counts in levels:
        nodes, child_counts = _group_by_owner(
            np.flatnonzero(retained), parents, positions, size
        )
        size = len(nodes)
        positions = np.empty_like(parents)
        positions[nodes] = np.arange(size)
        pairs, distinct = _group_by_owner(
            np.flatnonzero(retained[pair_nodes]), pair_nodes, positions, size
        )
        block += [
            child_counts,
            oldest_tokens[nodes],
            distinct,
            next_tokens[pairs],
            counts[pairs],
        ]
    return list(map(pack, block))


def _group_by_owner(
    members: np.ndarray, owners: np.ndarray, owner_positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members sorted by their owner's position, and the member count per position."""
    group_ids = owner_positions[owners[members]]
    return members[stable_argsort(group_ids)], np.bincount(group_ids, minlength=size)
