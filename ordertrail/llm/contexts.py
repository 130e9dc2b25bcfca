"""Array-backed data structures used by the tasks of the suffix-tree language model."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from ordertrail.llm.packing import pack, unpack
from ordertrail.llm.words import MULTIPLIER, extend_hashes, hash_words

# Words are never empty, so this hash can end every text. As a context it marks the start of a text.
END_TOKEN_HASH = hash_words([b""])[0]
ROOT = 0
NO_TOKEN = 0

_PSEUDOCOUNT = 0.1
_DISCOUNT = 0.9


class TokenChunk(NamedTuple):
    """Concatenated, dictionary-encoded texts: `codes` index the token hashes in `vocabulary`."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    training: np.ndarray

    @classmethod
    def unpacked(cls, block: list[bytes]) -> "TokenChunk":
        """Deserialize a chunk from arrays packed in field order."""
        return cls(*map(unpack, block))

    def training_part(self) -> "TokenChunk":
        """Return a chunk containing only the training texts."""
        is_training = self.training > 0
        codes = self.codes[np.repeat(is_training, self.lengths)]
        return TokenChunk(
            self.vocabulary,
            codes,
            self.lengths[is_training],
            self.training[is_training],
        )


class ContextHistory:
    """Context hashes for a chunk's tokens, extended backwards one token at a time.

    Contexts start at length 1 and contain only the vocabulary words selected by `usable_mask`.
    """

    def __init__(self, chunk: TokenChunk, usable_mask: np.ndarray):
        prev_codes = np.roll(chunk.codes, 1)
        self._before = chunk.vocabulary[prev_codes]
        follows_usable = usable_mask[prev_codes]
        self._goes_on = np.roll(follows_usable, 1) & (self._before != END_TOKEN_HASH)
        self._depth = 1
        self.positions = np.flatnonzero(follows_usable)
        self.contexts = self._before[self.positions]

    def keep(self, mask: np.ndarray) -> np.ndarray:
        """Filter the positions by `mask` and return the indices of those that remain."""
        indices = np.flatnonzero(mask)
        self.positions, self.contexts = self.positions[indices], self.contexts[indices]
        return indices

    def deepen(self) -> np.ndarray:
        """Extend each context by one preceding token and return the unextended contexts.

        Positions whose context has reached the start of a text or an unusable word are dropped.
        """
        self.keep(self._goes_on[self.positions - (self._depth - 1)])
        parent_contexts = self.contexts
        self.contexts = extend_hashes(
            parent_contexts, self._before[self.positions - self._depth]
        )
        self._depth += 1
        return parent_contexts


class ContextTree(NamedTuple):
    """Contexts by node id. A node's `parent` omits its oldest token; `branch` is its newest."""

    context: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    branch: np.ndarray
    retained: np.ndarray

    def walk(
        self, chunk: TokenChunk, unigram_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the positions whose context matches a node, and those nodes, per depth from 1.

        `unigram_nodes` is the result of `node_after` for the chunk's vocabulary.
        """
        context_index = pd.Index(self.context)
        history = ContextHistory(chunk, unigram_nodes >= 0)
        levels = [
            (history.positions, unigram_nodes[chunk.codes[history.positions - 1]])
        ]
        for _ in range(1, self.depth.max()):
            history.deepen()
            matches = context_index.get_indexer(history.contexts)
            nodes = matches[history.keep(matches >= 0)]
            levels.append((history.positions, nodes))
        return levels

    def node_after(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's single-token context node, retained or not, or -1 if it has none."""
        return pd.Index(self.context).get_indexer(tokens)

    def retained_at(self, depth: int) -> np.ndarray:
        """Return the retained node at `depth` on each node's path, or the root if there is none."""
        nodes = np.arange(len(self.context))
        for _ in range(depth, self.depth.max()):
            nodes = np.where(self.depth[nodes] > depth, self.parent[nodes], nodes)
        return np.where(
            (self.depth[nodes] == depth) & self.retained[nodes], nodes, ROOT
        )


class SmoothingStats(NamedTuple):
    """The `total` and `distinct` number of tokens observed after each node's context."""

    total: np.ndarray
    distinct: np.ndarray

    def at_root(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return additively smoothed unigram probabilities for the given token counts."""
        denominator = (
            self.total[ROOT] - left_out + _PSEUDOCOUNT * (self.distinct[ROOT] + 1)
        )
        return (counts - left_out + _PSEUDOCOUNT) / denominator

    def at(
        self,
        nodes: np.ndarray,
        counts: np.ndarray,
        parent_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return discounted token probabilities at `nodes`, interpolated with `parent_probs`."""
        total = self.total[nodes] - left_out
        distinct = self.distinct[nodes] - left_out * (counts == 1)
        mass = (
            np.maximum(counts - left_out - _DISCOUNT, 0)
            + _DISCOUNT * distinct * parent_probs
        )
        return np.divide(mass, total, out=parent_probs.copy(), where=total > 0)

    def along(
        self,
        tree: ContextTree,
        nodes: np.ndarray,
        counts: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return probabilities given each node's longest retained suffix, from per-depth counts."""
        probs = self.at_root(counts[0], left_out)
        for depth in range(1, tree.depth.max() + 1):
            ancestors = tree.retained_at(depth)
            idx = np.flatnonzero((ancestors != ROOT)[nodes])
            probs[idx] = self.at(
                ancestors[nodes[idx]], counts[depth][idx], probs[idx], left_out
            )
        return probs

    def if_common(self, tokens: np.ndarray) -> np.ndarray:
        """Return each common token's unigram count, equal to its node's total, or 0 for others."""
        return np.r_[0, self.total[1:], 0].astype(np.int64).take(tokens, mode="clip")


class Counts(NamedTuple):
    """Counts of each token after a node's context. Entries for the same token are contiguous.

    Common tokens are identified by node id, and all others by hash.
    """

    tokens: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpacked(cls, block: list[bytes] | None) -> "Counts":
        """Deserialize the output of `packed`. A missing block gives empty counts."""
        tokens, run_lengths, nodes, counts = (
            map(unpack, block) if block else np.empty((4, 0), np.int64)
        )
        return cls(np.repeat(tokens, run_lengths), nodes, counts)

    def packed(self) -> list[bytes]:
        """Serialize to a few bytes per entry, run-length encoding the tokens."""
        run_starts = np.flatnonzero(np.diff(self.tokens, prepend=-1))
        run_lengths = np.diff(run_starts, append=len(self.tokens))
        return list(
            map(pack, [self.tokens[run_starts], run_lengths, self.nodes, self.counts])
        )

    @classmethod
    def received(cls, requests: np.ndarray) -> "Counts":
        """Decode the output of `ChunkPairs.requests` from any number of chunks."""
        tokens, nodes, counts = requests.reshape(-1, 3).T
        run_starts = np.flatnonzero(tokens != NO_TOKEN)
        return cls(
            np.repeat(tokens[run_starts], np.diff(run_starts, append=len(tokens))),
            nodes,
            counts,
        )


class CountTable:
    """Totals of `partial_counts`, aggregated by (token, node) pair."""

    def __init__(self, partial_counts: Counts):
        run_starts = np.flatnonzero(np.diff(partial_counts.tokens, prepend=-1) != 0)
        codes, self._vocabulary = pd.factorize(partial_counts.tokens[run_starts])
        self._codes = np.repeat(
            codes, np.diff(run_starts, append=len(partial_counts.tokens))
        )
        self._parts = partial_counts
        self._bits = int(partial_counts.nodes.max(initial=0)).bit_length()
        self._entry, self._keys = _factorize(
            self._codes << self._bits | partial_counts.nodes
        )
        self._sums = np.bincount(self._entry, partial_counts.counts).astype(np.int64)

    def entries(self) -> Counts:
        """Return the pairs with a nonzero total."""
        nonzero = np.flatnonzero(self._sums > 0)
        codes = self._keys[nonzero] >> self._bits
        nodes = self._keys[nonzero] & (2**self._bits - 1)
        return Counts(self._vocabulary[codes], nodes, self._sums[nonzero])

    def answers(self, tree: ContextTree, shard_id: int, shards: int) -> np.ndarray:
        """Return a row per input entry: its pair's total and, for a seen rare root token, an id.

        Token ids are unique across shards. They are assigned in the order of `entries`, so a table
        that starts with those entries assigns the same ids.
        """
        counts, (tokens, nodes, _) = self._sums[self._entry], self._parts
        token_ids = np.full_like(counts, NO_TOKEN)
        num_nodes = len(tree.context)
        rare = np.flatnonzero((nodes == ROOT) & (tokens >= num_nodes) & (counts > 0))
        local_ids = np.cumsum(np.bincount(self._keys >> self._bits, self._sums) > 0) - 1
        token_ids[rare] = num_nodes + local_ids[self._codes[rare]] * shards + shard_id
        return np.column_stack([counts, token_ids])


class CountedChunk(NamedTuple):
    """Concatenated texts, with each token annotated with its counts in the common contexts.

    `tokens` are compact corpus-wide ids, and `nodes` are the longest matching common contexts.
    `counts` has one row per depth: how often the token followed its context of that length.
    """

    tokens: np.ndarray
    nodes: np.ndarray
    lengths: np.ndarray
    training: np.ndarray
    counts: list[np.ndarray]

    @classmethod
    def unpacked(
        cls, block: list[bytes], tree: ContextTree, smoothing: SmoothingStats
    ) -> "CountedChunk":
        """Deserialize the output of `packed`."""
        tokens, deep_nodes, lengths, training, *counts = map(unpack, block)
        counts[0] += smoothing.if_common(tokens)
        prev_tokens = np.roll(tokens, 1)
        nodes = deep_nodes + prev_tokens * (
            (deep_nodes == ROOT) & (prev_tokens < len(tree.context))
        )
        return cls(tokens, nodes, lengths, training, counts)

    def packed(self, tree: ContextTree) -> list[bytes]:
        """Serialize, omitting derivable values: common tokens' unigram counts and depth-1 nodes."""
        deep_nodes = self.nodes * (tree.depth > 1)[self.nodes]
        rare_counts = self.counts[0] * (self.tokens >= len(tree.context))
        arrays = [
            self.tokens,
            deep_nodes,
            self.lengths,
            self.training,
            rare_counts,
            *self.counts[1:],
        ]
        return list(map(pack, arrays))


class ChunkPairs:
    """The distinct (token, node) pairs along each token's context path, sorted by `shard`.

    All pairs of a rare token go to one shard. A token frequent enough to be a context is salted by
    branch, which still co-locates each pair with its non-root ancestors.
    """

    def __init__(self, chunk: TokenChunk, tree: ContextTree, shards: int):
        self._chunk = chunk
        self._numbers = tree.node_after(chunk.vocabulary)
        self._levels = tree.walk(chunk, self._numbers)
        vocab_codes = np.arange(len(chunk.vocabulary))
        node_bits = len(tree.context).bit_length()
        self._pairs = [chunk.codes]
        keys = [vocab_codes << node_bits]
        for positions, nodes in self._levels:
            pair_ids, unique_keys = _factorize(
                chunk.codes[positions] << node_bits | nodes
            )
            self._pairs.append(pair_ids + sum(map(len, keys)))
            keys.append(unique_keys)
        keys = np.concatenate(keys)
        codes = keys >> node_bits
        self._nodes = keys & (2**node_bits - 1)
        is_common = self._numbers >= 0
        self._tokens = np.where(is_common, self._numbers, chunk.vocabulary)[codes]
        salt = tree.branch[self._nodes] * is_common[codes]
        shard_ids = assign_shards(salt * MULTIPLIER + chunk.vocabulary[codes], shards)
        self._order = stable_argsort(shard_ids * len(vocab_codes) + codes)
        self.shard = shard_ids[self._order]

    def requests(self) -> np.ndarray:
        """Return a (token, node, training count) row per pair, zeroing consecutive token repeats."""
        is_training = np.repeat(self._chunk.training > 0, self._chunk.lengths)
        masks = [
            is_training,
            *[is_training[positions] for positions, _ in self._levels],
        ]
        training_pairs = np.concatenate(
            [pair_ids[mask] for pair_ids, mask in zip(self._pairs, masks)]
        )
        counts = np.bincount(training_pairs, minlength=len(self._order))
        tokens, nodes, counts = (
            x[self._order] for x in (self._tokens, self._nodes, counts)
        )
        is_run_start = (np.diff(tokens, prepend=-1) != 0) | (
            np.diff(self.shard, prepend=-1) != 0
        )
        return np.column_stack([tokens * is_run_start, nodes, counts])

    def counted(self, responses: np.ndarray, max_depth: int) -> CountedChunk:
        """Annotate the chunk with the `CountTable.answers` to its requests, ordered by shard."""
        totals, token_ids = np.empty((2, len(self._order)), np.int64)
        totals[self._order], token_ids[self._order] = responses.reshape(-1, 2).T
        _, codes, lengths, training = self._chunk
        deepest_nodes, *counts = np.zeros((max_depth + 2, len(codes)), np.int64)
        counts[0] = totals[codes]
        for (positions, nodes), pair_ids, depth_counts in zip(
            self._levels, self._pairs[1:], counts[1:]
        ):
            deepest_nodes[positions], depth_counts[positions] = nodes, totals[pair_ids]
        tokens = np.maximum(self._numbers, token_ids[: len(self._numbers)])[codes]
        return CountedChunk(tokens, deepest_nodes, lengths, training, counts)


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to a uniformly distributed shard id in `[0, shards)`."""
    mixed = (hashes * MULTIPLIER).view(np.uint64)
    mixed >>= 32
    mixed *= shards
    mixed >>= 32
    return mixed.view(np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative keys, preserving input order for ties."""
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    # Pack the index into the low bits, since sorting values is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    packed &= 2**index_bits - 1
    return packed


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index into the sorted unique keys, and those unique keys."""
    order = stable_argsort(keys)
    codes = np.empty_like(keys)
    sorted_keys = keys[order]
    is_run_start = np.diff(sorted_keys, prepend=-1) != 0
    codes[order] = np.cumsum(is_run_start) - 1
    return codes, sorted_keys[np.flatnonzero(is_run_start)]
