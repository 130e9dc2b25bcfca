"""Score texts with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. Tokens are
identified by 63-bit hashes. A bounded set of *common* contexts is replicated to every task. Their
next-token counts are sharded, as are all other contexts (see `tails`), so the tree scales with the
corpus. Scores do not depend on where a context is stored.

Each chunk sends two rounds of requests to the shards: first its (common context, token) pairs, then
its tails. During fitting, a shard trains on these requests and responds in the same pass, so the
training corpus can be scored without being sent to the shards again.

A context is *retained* if its next-token distribution diverges from its parent's, or if it is a
suffix of a longer context that does. Divergence is a leave-one-out estimate of the Kullback-Leibler
divergence, since the plug-in estimate is biased towards sparse contexts. Distributions are smoothed
by absolute discounting towards the parent; the root uses additive smoothing with a pseudocount of
0.1. Each token is scored using the longest retained suffix of the preceding text as its context.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ordertrail.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    iter_records,
    text_chunks,
)
from ordertrail.llm.contexts import (
    END_TOKEN_HASH,
    ROOT,
    ChunkPairs,
    CountedChunk,
    Counts,
    CountTable,
    ContextHistory,
    SmoothingStats,
    TokenChunk,
    ContextTree,
)
from ordertrail.llm.corpus import materialize_and_clean_shuffles, settled, document_text
from ordertrail.llm.packing import pack, pack_runs, unpack_runs
from ordertrail.llm.tails import ChunkTails, Subtrees, Tails, grow, refine_probabilities
from ordertrail.llm.words import hash_words, split_words
from ordertrail.operators.frames import create_empty_df, union_by_name

# Pairs are deduplicated within each chunk, so larger chunks mean smaller shuffles.
_CHUNK_BYTES = 4 * 2**20
_TOKENS_PER_SHARD = 400_000

# Tails are larger than the source text, so they are shuffled in waves, one range of shards each.
# Later waves are smaller because the results of earlier waves take up storage.
_WAVE_BOUNDARIES = (0, 0.45, 0.77, 1)
_SCORING_WAVES = 4

_BLOCK_FIELD = "block array<binary>"
_REQUEST_SCHEMA = "chunk long, shard int, entries int, message binary"
# A row with a null `chunk` holds the shard's fitted model block.
_RESPONSE_SCHEMA = (
    f"chunk long, shard int, message binary, forks array<long>, {_BLOCK_FIELD}"
)
_CONTEXT_COUNT_SCHEMA = "context long, up long, depth int, n long"
_SCORE_SCHEMA = """doc_id long, training boolean, n_tokens long, n_known long,
    base_score double, score double"""


class _ScoringInputs(NamedTuple):
    """Token `chunks`, their `counted` form and the responses to their tail requests (`answers`)."""

    chunks: DataFrame
    counted: DataFrame
    answers: DataFrame


class SuffixTreeModel(NamedTuple):
    """A fitted model. `counts` has one packed block per non-empty shard.

    `tree` holds the common contexts, and `subtrees` holds the rest, also as one block per shard.
    """

    tree: ContextTree
    smoothing: SmoothingStats
    counts: DataFrame
    shards: int
    max_depth: int
    min_count: int
    subtrees: DataFrame
    corpus: _ScoringInputs | None = None


def tokenize(docs: DataFrame, training: Column) -> DataFrame:
    """Tokenize documents into materialized chunks for `fit` and `score`.

    The model is trained on the rows where `training` is true, including duplicate rows.
    """
    is_training = coalesce(training, lit(False)).alias("training")
    input_df = docs.select(
        docs["doc_id"].cast("long"), document_text(docs), is_training
    )
    schema = f"doc_ids array<long>, n_tokens long, train_tokens long, {_BLOCK_FIELD}"
    chunks = map_batches(input_df, _tokenize_batches, schema)
    return materialize_and_clean_shuffles(
        chunks.withColumn("chunk", monotonically_increasing_id())
    )


def fit(
    chunks: DataFrame,
    max_depth: int = 4,
    min_count: int = 2,
    min_divergence: float = 0.01,
    common_share: float = 2e-5,
) -> SuffixTreeModel:
    """Fit a model on all training tokens. `min_divergence` is in nats per context occurrence.

    Every context seen at least `min_count` times is tested. The default is lossless, since a
    context seen once has no divergence. Contexts that precede at least `common_share` of the tokens
    are replicated to every task.
    """
    token_totals = chunks.agg(
        *[zeroifnull(F.sum(name)) for name in ("n_tokens", "train_tokens")]
    )
    n_tokens, train_tokens = token_totals.first()
    parallelism = chunks.sparkSession.sparkContext.defaultParallelism
    shards = max(
        len(_WAVE_BOUNDARIES) * parallelism, ceil(n_tokens / _TOKENS_PER_SHARD)
    )
    empty_blocks = create_empty_df(
        chunks.sparkSession, StructType.fromDDL(f"shard int, {_BLOCK_FIELD}")
    )

    tree = _find_common_contexts(chunks, max_depth, common_share, train_tokens)
    with settled(
        _query_pair_counts(chunks, tree, empty_blocks, shards, learns=True)
    ) as pair_responses:
        counted_chunks = _count_chunks(chunks, pair_responses, tree, shards, max_depth)
        counts = materialize_and_clean_shuffles(_select_model_blocks(pair_responses))

    n_nodes = len(tree.context)
    smoothing = SmoothingStats(
        *_sum_per_node(counts, _successor_counts, n_nodes, ["total", "distinct"])
    )
    compute_gains = partial(_leave_one_out_gains, tree=tree, smoothing=smoothing)
    (gain,) = _sum_per_node(counts, compute_gains, n_nodes, ["gain"])
    model = SuffixTreeModel(
        tree, smoothing, counts, shards, max_depth, min_count, empty_blocks
    )
    fit_subtrees = partial(grow, min_count=min_count, min_divergence=min_divergence)
    tail_responses = _query_tail_contexts(counted_chunks, model, fit_subtrees)
    has_subtree = np.zeros(n_nodes, bool)
    has_subtree[
        tail_responses.select(explode("forks")).distinct().toArrow()[0].to_numpy()
    ] = True
    retained = has_subtree | (smoothing.total >= min_count) & (
        gain >= min_divergence * smoothing.total
    )
    retained[ROOT] = True
    for _ in range(max_depth):
        retained[tree.parent[retained]] = True
    return model._replace(
        tree=tree._replace(retained=retained),
        subtrees=_select_model_blocks(tail_responses),
        corpus=_ScoringInputs(chunks, counted_chunks, tail_responses),
    )


def score(model: SuffixTreeModel, chunks: DataFrame) -> DataFrame:
    """Return one row per document with its log10 probability `score` and unigram `base_score`.

    The other columns are `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training) and
    the model's `train_tokens`. A null or empty text is scored as a single end token. Rows with null
    or duplicate ids are preserved. If there are no training tokens, both scores are 0.
    """
    _, counted_chunks, responses = (
        model.corpus
        if chunks is model.corpus.chunks
        else _prepare_scoring_inputs(model, chunks)
    )
    score_chunk = partial(
        _score_chunk,
        tree=model.tree,
        smoothing=model.smoothing,
        min_count=model.min_count,
        shards=model.shards,
    )
    wave_id = pmod(xxhash64("chunk"), _SCORING_WAVES)
    wave_filters = [wave_id == wave for wave in range(_SCORING_WAVES)]
    scores = union_by_name(
        materialize_and_clean_shuffles(
            _cogroup_with_responses(
                counted_chunks.where(in_wave),
                responses.where(in_wave),
                score_chunk,
                _SCORE_SCHEMA,
            )
        )
        for in_wave in wave_filters
    )
    return scores.withColumn(
        "train_tokens", lit(int(model.smoothing.total[ROOT])).cast("long")
    )


def _tokenize_batches(batches: Batches) -> Iterator[Columns]:
    for batch in text_chunks(batches, _CHUNK_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        chunk = TokenChunk(
            np.append(hash_words(words.vocabulary), END_TOKEN_HASH),
            np.insert(words.codes, np.cumsum(words.lengths), len(words.vocabulary)),
            words.lengths + 1,
            batch["training"].to_numpy(zero_copy_only=False).astype(np.int64),
        )
        yield {
            "doc_ids": [batch["doc_id"].to_pylist()],
            "n_tokens": [len(chunk.codes)],
            "train_tokens": [chunk.lengths @ chunk.training],
            "block": [list(map(pack, chunk))],
        }


def _find_common_contexts(
    chunks: DataFrame, max_depth: int, share: float, train_tokens: int
) -> ContextTree:
    """Build a tree that includes every context with a relative frequency of at least `share`.

    The tree has at most `2 / share` contexts per depth. Each chunk emits the contexts whose local
    frequency is at least `share / 2`. A context's omitted counts total less than `share / 2`
    globally, so the emitted counts of a common context sum to at least `share / 2`.
    """
    find_candidates = partial(
        _find_locally_frequent_contexts, max_depth=max_depth, share=share / 2
    )
    local_counts = map_batches(
        chunks.select("block"), find_candidates, _CONTEXT_COUNT_SCHEMA
    ).where(f"depth <= {max_depth}")
    totals = local_counts.groupBy("depth", "context", "up").agg(F.sum("n").alias("n"))
    common_contexts = totals.where(col("n") >= share / 2 * train_tokens).toArrow()
    # The most frequent contexts get the lowest node ids, which encode to the fewest bytes.
    common_contexts = common_contexts.sort_by(
        [("n", "descending"), ("context", "ascending")]
    )

    depth, context, parent_context, _ = (
        np.append(0, column.to_numpy()) for column in common_contexts.columns
    )
    parent = pd.Index(context).get_indexer(parent_context)
    branch = context
    for _ in range(max_depth):
        branch = np.where(depth > 1, branch[parent], context)
    return ContextTree(context, parent, depth, branch, np.ones(len(context), bool))


def _find_locally_frequent_contexts(
    batches: Batches, max_depth: int, share: float
) -> Iterator[Columns]:
    for row in iter_records(batches):
        chunk = TokenChunk.unpacked(row["block"]).training_part()
        min_support = share * len(chunk.codes)
        counts = np.bincount(chunk.codes)
        is_frequent = (counts >= min_support) & (counts > 0)
        word_ids = np.flatnonzero(is_frequent)
        history = ContextHistory(chunk, is_frequent)
        yield _context_count_columns(
            chunk.vocabulary[word_ids], np.zeros_like(word_ids), 1, counts[word_ids]
        )
        for depth in range(2, max_depth + 1):
            prev_contexts = history.deepen()
            codes, contexts = pd.factorize(history.contexts)
            counts = np.bincount(codes)
            parents = np.empty_like(contexts)
            parents[codes] = prev_contexts
            is_frequent = counts >= min_support
            history.keep(is_frequent[codes])
            yield _context_count_columns(
                contexts[is_frequent], parents[is_frequent], depth, counts[is_frequent]
            )


def _context_count_columns(
    contexts: np.ndarray, parents: np.ndarray, depth: int, counts: np.ndarray
) -> Columns:
    return {
        "context": contexts,
        "up": parents,
        "depth": np.full(len(counts), depth),
        "n": counts,
    }


def _prepare_scoring_inputs(
    model: SuffixTreeModel, chunks: DataFrame
) -> _ScoringInputs:
    tree, shards = model.tree, model.shards
    with settled(
        _query_pair_counts(chunks, tree, model.counts, shards, learns=False)
    ) as pair_responses:
        counted_chunks = _count_chunks(
            chunks, pair_responses, tree, shards, model.max_depth
        )
    return _ScoringInputs(
        chunks, counted_chunks, _query_tail_contexts(counted_chunks, model)
    )


def _query_pair_counts(
    chunks: DataFrame, tree: ContextTree, counts: DataFrame, shards: int, learns: bool
) -> DataFrame:
    """Query the shards for the global counts of each chunk's (common context, token) pairs.

    A chunk sends each distinct pair only once, even if it is a hot key.
    """

    def emit_requests(batches: Batches) -> Iterator[Columns]:
        for row in iter_records(batches):
            pairs = ChunkPairs(TokenChunk.unpacked(row["block"]), tree, shards)
            yield _build_requests(row["chunk"], pairs.shard, pairs.requests())

    def handle_requests(
        shard: int, model_blocks: pa.Table, messages: pa.Table
    ) -> Iterator[Columns]:
        chunk_ids, values, bounds = _unpack_requests(messages)
        stored_counts = Counts.unpacked(_first_block(model_blocks))
        pairs = Counts.received(values)
        pairs = pairs._replace(counts=pairs.counts * learns)
        table = CountTable(Counts(*map(np.concatenate, zip(stored_counts, pairs))))
        if learns:
            yield _build_model_block_row(shard, table.entries().packed())
        responses = table.answers(tree, shard, shards)[len(stored_counts.tokens) :]
        yield _build_responses(shard, chunk_ids, responses.ravel(), 2 * bounds)

    requests = map_batches(
        chunks.select("chunk", "block"), emit_requests, _REQUEST_SCHEMA
    )
    return map_cogroups(counts, requests, "shard", handle_requests, _RESPONSE_SCHEMA)


def _count_chunks(
    chunks: DataFrame,
    pair_responses: DataFrame,
    tree: ContextTree,
    shards: int,
    max_depth: int,
) -> DataFrame:
    """Return each `chunk` with its `doc_ids` and a packed `CountedChunk` as its `block`."""

    def attach_counts(texts: dict, answers: np.ndarray) -> Columns:
        pairs = ChunkPairs(TokenChunk.unpacked(texts["block"]), tree, shards)
        block = pairs.counted(answers, max_depth).packed(tree)
        return {
            "chunk": [texts["chunk"]],
            "doc_ids": [texts["doc_ids"]],
            "block": [block],
        }

    schema = f"chunk long, doc_ids array<long>, {_BLOCK_FIELD}"
    return materialize_and_clean_shuffles(
        _cogroup_with_responses(chunks, pair_responses, attach_counts, schema)
    )


def _query_tail_contexts(
    counted_chunks: DataFrame,
    model: SuffixTreeModel,
    fit_subtrees: Callable | None = None,
) -> DataFrame:
    """Query the shards for the retained contexts of each chunk's tails."""
    tree = model.tree
    smoothing = model.smoothing
    shards = model.shards
    max_depth = model.max_depth
    min_count = model.min_count

    def emit_requests(batches: Batches, wave: range) -> Iterator[Columns]:
        for row in iter_records(batches):
            chunk = CountedChunk.unpacked(row["block"], tree, smoothing)
            tails = ChunkTails(chunk, tree, min_count, shards, wave)
            yield _build_requests(row["chunk"], tails.shard, tails.requests(tree))

    def handle_requests(
        shard: int, model_blocks: pa.Table, messages: pa.Table
    ) -> Iterator[Columns]:
        chunk_ids, values, bounds = _unpack_requests(messages)
        tails = Tails.received(values, smoothing, max_depth)
        block = _first_block(model_blocks)
        if fit_subtrees:
            block, subtree_parents = fit_subtrees(tails, tree, smoothing)
            yield _build_model_block_row(shard, block, subtree_parents)
        responses, offsets = Subtrees(block, tree).look_up(tails)
        yield _build_responses(shard, chunk_ids, responses, offsets[bounds])

    def run_wave(wave: range) -> DataFrame:
        requests = map_batches(
            counted_chunks.drop("doc_ids"),
            partial(emit_requests, wave=wave),
            _REQUEST_SCHEMA,
        )
        wave_subtrees = model.subtrees.where(col("shard").between(wave[0], wave[-1]))
        return materialize_and_clean_shuffles(
            map_cogroups(
                wave_subtrees, requests, "shard", handle_requests, _RESPONSE_SCHEMA
            )
        )

    shard_bounds = [round(fraction * shards) for fraction in _WAVE_BOUNDARIES]
    return union_by_name(map(run_wave, map(range, shard_bounds, shard_bounds[1:])))


def _cogroup_with_responses(
    chunks: DataFrame, answers: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Call `func` with each chunk's row and its response values, ordered by shard."""

    def process_group(
        _chunk_id: int, chunk_rows: pa.Table, messages: pa.Table
    ) -> Iterator[Columns]:
        yield func(
            chunk_rows.to_pylist()[0], unpack_runs(messages.sort_by("shard")["message"])
        )

    messages = answers.where(isnotnull("chunk")).select("chunk", "shard", "message")
    return map_cogroups(
        chunks.select("chunk", "doc_ids", "block"),
        messages,
        "chunk",
        process_group,
        schema,
    )


def _build_requests(chunk_id: int, shard_ids: np.ndarray, rows: np.ndarray) -> Columns:
    """Pack integer rows into one request per shard. The rows must be sorted by shard."""
    bounds = np.append(
        np.flatnonzero(np.diff(shard_ids, prepend=-1) != 0), len(shard_ids)
    )
    return {
        "chunk": np.full(len(bounds) - 1, chunk_id),
        "shard": shard_ids[bounds[:-1]],
        "entries": np.diff(bounds),
        "message": pack_runs(rows.ravel(), bounds * rows.shape[1]),
    }


def _unpack_requests(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a shard's requests into chunk ids, concatenated values and per-chunk entry bounds."""
    sorted_messages = messages.sort_by("chunk")
    bounds = np.cumulative_sum(
        sorted_messages["entries"].to_numpy(), include_initial=True
    )
    return (
        sorted_messages["chunk"].to_numpy(),
        unpack_runs(sorted_messages["message"]),
        bounds,
    )


def _build_responses(
    shard: int, chunk_ids: np.ndarray, values: np.ndarray, bounds: np.ndarray
) -> Columns:
    key_columns = {"chunk": chunk_ids, "shard": np.full(len(chunk_ids), shard)}
    null_columns = dict.fromkeys(["forks", "block"], pa.nulls(len(chunk_ids)))
    return key_columns | {"message": pack_runs(values, bounds)} | null_columns


def _build_model_block_row(
    shard: int, block: list[bytes], subtree_parents: np.ndarray | None = None
) -> Columns:
    null_columns = dict.fromkeys(["chunk", "message"], pa.nulls(1))
    return {
        "shard": [shard],
        "forks": [subtree_parents],
        "block": [block],
    } | null_columns


def _select_model_blocks(answers: DataFrame) -> DataFrame:
    return answers.where(isnull("chunk")).select("shard", "block")


def _first_block(model_blocks: pa.Table) -> list[bytes] | None:
    return model_blocks["block"][0].as_py() if len(model_blocks) else None


def _sum_per_node(
    counts: DataFrame, compute_metrics, size: int, metric_names: list[str]
) -> np.ndarray:
    """Sum the per-entry values from `compute_metrics` by node, returning one row per metric."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros((len(metric_names), size))
        for row in iter_records(batches):
            nodes, *values = compute_metrics(Counts.unpacked(row["block"]))
            sums += [np.bincount(nodes, weights, size) for weights in values]
        nonzero_nodes = np.flatnonzero(sums.any(axis=0))
        yield {"node": nonzero_nodes} | dict(zip(metric_names, sums[:, nonzero_nodes]))

    schema = ", ".join(["node long", *[f"`{name}` double" for name in metric_names]])
    totals = (
        map_batches(counts, sum_partition, schema)
        .groupBy("node")
        .sum(*metric_names)
        .toArrow()
    )
    sums = np.zeros((len(metric_names), size))
    sums[:, totals["node"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return sums


def _successor_counts(entries: Counts) -> tuple[np.ndarray, ...]:
    return entries.nodes, entries.counts, np.ones(len(entries.nodes))


def _leave_one_out_gains(
    entries: Counts, tree: ContextTree, smoothing: SmoothingStats
) -> tuple[np.ndarray, ...]:
    """Return each pair's node and leave-one-out log-likelihood gain over the parent, in nats."""
    tokens, nodes, counts = entries
    token_keys = np.cumsum(np.diff(tokens, prepend=-1) != 0) << 32
    parent_indices = np.searchsorted(
        token_keys | nodes, token_keys | tree.parent[nodes]
    ).clip(max=len(nodes) - 1)
    # A frequent token's unigram count is in another shard, but equals its total as a context.
    unigram_counts = np.where(
        tokens < len(tree.context), smoothing.if_common(tokens), counts[parent_indices]
    )

    parent_probs = smoothing.at_root(unigram_counts, left_out=1)
    probs = parent_probs.copy()
    depths = tree.depth[nodes]
    for depth in range(1, tree.depth.max() + 1):
        indices = np.flatnonzero(depths == depth)
        if depth > 1:
            parent_probs[indices] = probs[parent_indices[indices]]
        probs[indices] = smoothing.at(
            nodes[indices], counts[indices], parent_probs[indices], left_out=1
        )
    return nodes, counts * np.log(probs / parent_probs)


def _score_chunk(
    texts: dict,
    answers: np.ndarray,
    tree: ContextTree,
    smoothing: SmoothingStats,
    min_count: int,
    shards: int,
) -> Columns:
    chunk = CountedChunk.unpacked(texts["block"], tree, smoothing)
    probs = smoothing.along(tree, chunk.nodes, chunk.counts)
    refine_probabilities(
        probs,
        ChunkTails(chunk, tree, min_count, shards, range(shards)).positions,
        answers,
    )

    unigram_counts = chunk.counts[0]
    unigram_probs = smoothing.at_root(unigram_counts)
    sum_per_doc = partial(
        np.add.reduceat, indices=np.cumsum(chunk.lengths) - chunk.lengths
    )
    return {
        "doc_id": texts["doc_ids"],
        "training": chunk.training > 0,
        "n_tokens": chunk.lengths,
        "n_known": sum_per_doc(unigram_counts > 0, dtype=np.int64),
        "base_score": sum_per_doc(np.log10(unigram_probs)),
        "score": sum_per_doc(np.log10(probs)),
    }
