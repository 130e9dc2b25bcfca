"""Exact top-k search by inner product: tiled matrix products, partial selection and tree merging.

Candidates are packed into shards and queries into blocks. A task multiplies one block by one shard
at a time and selects each query's top hits from that tile without sorting it. Each query's partial
results are then merged by tree aggregation with a bounded fan-in. Candidates are shuffled once,
while queries are replicated to every join bucket (the `lane` column).
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ordertrail.llm.batches import Batches, Columns, map_batches
from ordertrail.llm.corpus import materialize_and_clean_shuffles

_FAN_IN = 16
_TILE_COLUMNS = ["shard", "queries", "candidates"]
_MAX_EXACT_DOUBLE_INT = 2**53
_LONG_RANGE = (-(2**63) + 1, 2**63 - 1)


class _Tile(NamedTuple):
    """Vectors stored as matrix rows, sorted by ascending ID."""

    ids: np.ndarray
    matrix: np.ndarray


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 256,
    shard_rows: int = 4096,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. Ties are broken by the smaller ID. Rows with a null
    ID, a null vector, or a null or non-finite component are dropped. Duplicate IDs keep the
    lexicographically smallest vector. Shorter or empty vectors are zero-padded. If both inputs hold
    integers, scores are exact integers, clamped to the `long` range.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "long" if is_integral else "double"
    blocks, _ = _build_tiles(queries, element_type, block_rows)
    shards, num_branches = _build_tiles(candidates, element_type, shard_rows)

    num_buckets = min(
        num_branches, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1).cast("long")))
    left = blocks.toDF("block", "queries").withColumn("lane", all_buckets)
    right = shards.toDF("shard", "candidates").withColumn(
        "lane", col("shard") % num_buckets
    )
    left, right = (df.repartition(num_buckets, "lane") for df in (left, right))
    tiles = left.join(right.hint("merge"), "lane")

    # Fetch one extra hit so that k remain after removing a self-match.
    search = partial(_search_tiles, k=k + exclude_self)
    schema = f"query_id long, branch long, best array<struct<loss: {element_type}, vec_id: long>>"
    hit_lists = map_batches(tiles, search, schema)
    if exclude_self:
        non_self_hits = F.filter("best", lambda hit: hit.vec_id != col("query_id"))
        hit_lists = hit_lists.withColumn("best", non_self_hits)
    while True:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
        parent = floor(col("branch") / _FAN_IN).alias("branch")
        hit_lists = hit_lists.groupBy("query_id", parent).agg(merged)
        num_branches = ceil(num_branches / _FAN_IN)
        if num_branches == 1:
            break
    hits = hit_lists.select("query_id", posexplode("best").alias("place", "hit"))
    rank = (col("place") + 1).alias("rank")
    score = (0 - col("hit.loss")).alias("score")
    return hits.select("query_id", rank, "hit.vec_id", score)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def _build_tiles(
    vectors: DataFrame, element_type: str, tile_rows: int
) -> tuple[DataFrame, int]:
    """Hash valid vectors into tiles of about `tile_rows` rows; return the tiles and their count."""
    num_tiles = max(1, ceil(vectors.select("vec_id").count() / tile_rows))
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & is_finite(col("embedding"))
    ).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    grouped = valid_vectors.groupBy(
        pmod(xxhash64("vec_id"), lit(num_tiles)).alias("tile")
    )
    rows = sort_array(collect_set(struct("vec_id", "embedding")))
    return materialize_and_clean_shuffles(grouped.agg(rows.alias("rows"))), num_tiles


def _search_tiles(batches: Batches, k: int) -> Iterator[Columns]:
    """Yield each query's top `k` hits for each group of consecutive tiles with the same block.

    The group's first shard ID is used as its `branch`.
    """
    tiles = (
        tile
        for batch in batches
        for tile in zip(
            batch["block"].to_pylist(), *batch.select(_TILE_COLUMNS).columns
        )
    )
    for _, block_tiles in groupby(tiles, itemgetter(0)):
        _, branch, packed_queries, packed_shard = next(block_tiles)
        queries = _unpack_tile(packed_queries)
        losses, ids = _select_tile_top_k(queries, _unpack_tile(packed_shard), k)
        for *_, packed_shard in block_tiles:
            tile_losses, tile_vec_ids = _select_tile_top_k(
                queries, _unpack_tile(packed_shard), k
            )
            losses = np.hstack([losses, tile_losses])
            ids = np.hstack([ids, tile_vec_ids])
            order = np.lexsort((ids, losses))[:, :k]
            losses = np.take_along_axis(losses, order, 1)
            ids = np.take_along_axis(ids, order, 1)
        hits = pa.StructArray.from_arrays(
            [losses.ravel(), ids.ravel()], ["loss", "vec_id"]
        )
        yield {
            "query_id": queries.ids,
            "branch": np.full(len(ids), branch.as_py()),
            "best": pa.ListArray.from_arrays(
                np.arange(0, ids.size + 1, ids.shape[1]), hits
            ),
        }


def _unpack_tile(rows: pa.ListScalar) -> _Tile:
    ids, vectors = rows.values.flatten()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    unique_ids, first_indices = np.unique(ids.to_numpy(), return_index=True)
    return _Tile(unique_ids, matrix[first_indices])


def _select_tile_top_k(
    queries: _Tile, shard: _Tile, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negated scores and IDs of each query's top `k` hits, in no particular order."""
    losses = -_compute_inner_products(queries.matrix, shard.matrix)
    k = min(k, len(shard.ids))
    cutoff = np.partition(losses, k - 1, axis=1)[:, k - 1, None]
    better, tied = losses < cutoff, losses == cutoff
    max_ties = k - better.sum(axis=1, keepdims=True)
    rows, columns = np.nonzero(
        better | tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
    )
    return losses[rows, columns].reshape(-1, k), shard.ids[columns].reshape(-1, k)


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim]
    if left.dtype.kind == "f":
        return np.nan_to_num(left @ right.T, nan=-np.inf, copy=False)
    as_doubles = left.astype(np.float64), right.astype(np.float64)
    if (
        dim * np.prod([np.abs(matrix).max(initial=0) for matrix in as_doubles])
        < _MAX_EXACT_DOUBLE_INT
    ):
        return (as_doubles[0] @ as_doubles[1].T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(*_LONG_RANGE)
        .astype(np.int64)
    )
