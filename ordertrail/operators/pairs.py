"""Exact item co-occurrence counts that avoid generating pairs for the largest baskets.

Pair generation is quadratic in basket size. Two optimizations limit the cost without changing the
result:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in
  Data Cleaning", 2006). If two items share at least n baskets, the smallest of those is not among
  the n - 1 largest baskets of either. Each item is therefore excluded from pair generation in its
  top n - 1 large baskets by size, which are only checked afterwards to verify candidate pairs.
  The very largest baskets, in which every item is excluded, generate no pairs at all.
* Tiling. The remaining items of a large basket are hashed into tiles, and tile pairs are
  distributed across the cluster. No task processes more than two tiles at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from ordertrail.operators.frames import materialize, materialize_all, union_by_name
from ordertrail.operators.ranking import top_per_key

TILE_SIZE = 64

_MEMBERSHIP_KEY = ["basket", "item"]


class Baskets:
    """Basket-item memberships, built from non-null `basket` and `item` rows (duplicates allowed).

    A basket of up to `tile_size` rows is collected into one array. Larger ones keep a row per item.
    """

    def __init__(self, memberships: DataFrame, tile_size: int = TILE_SIZE):
        self._tile_size = tile_size
        self._big_sizes = materialize(
            _compute_basket_sizes(memberships).filter(col("size") > tile_size)
        )
        small_baskets = memberships.join(
            self._big_sizes, "basket", "left_anti"
        ).groupBy("basket")
        self._small, self._big = materialize_all(
            small_baskets.agg(collect_set("item").alias("items")).drop("basket"),
            memberships.join(self._big_sizes, "basket").distinct(),
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return union_by_name([self._small, self._big_sizes]).count()

    def item_counts(self) -> DataFrame:
        """Return each `item` with the `count` of baskets that contain it."""
        small_basket_items = self._small.select(explode("items").alias("item"))
        return union_by_name([small_basket_items, self._big]).groupBy("item").count()

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return item pairs `a` < `b` whose `shared` basket count is at least `min_support`."""
        pairs = _generate_pairs_within_tiles(self._small)
        if self._big_sizes.isEmpty():
            return _tally(pairs).filter(col("shared") >= min_support)

        flagged = _flag_largest_baskets(self._big, min_support - 1)
        partial_counts = _tally(
            union_by_name(
                [
                    pairs,
                    _generate_tiled_pairs(
                        flagged.filter(~col("sits_out")), self._tile_size
                    ),
                ]
            )
        )
        candidates = materialize(
            _prune_candidate_pairs(partial_counts, flagged, min_support)
        )
        return _tally(
            union_by_name([candidates, _find_missed_cooccurrences(candidates, flagged)])
        ).filter(col("shared") >= min_support)


def _compute_basket_sizes(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("basket").agg(F.count("*").alias("size"))


def _tally(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _as_pairs(rows: DataFrame) -> DataFrame:
    return rows.select(
        least("item", "other").alias("a"),
        greatest("item", "other").alias("b"),
        lit(1).alias("shared"),
    )


def _flag_largest_baskets(memberships: DataFrame, num_baskets: int) -> DataFrame:
    """Flag each item's `num_baskets` largest baskets for exclusion from pair generation."""
    largest = top_per_key(
        memberships, ["item"], [desc("size"), desc("basket")], num_baskets, "rank"
    )
    flagged = memberships.join(largest.drop("size"), _MEMBERSHIP_KEY, "left")
    return materialize(
        flagged.select(*_MEMBERSHIP_KEY, isnotnull("rank").alias("sits_out"))
    )


def _generate_pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.select("items", posexplode("items").alias("index", "item"))
    return _as_pairs(
        exploded.select("item", explode(F.slice("items", 1, "index")).alias("other"))
    )


def _generate_tiled_pairs(memberships: DataFrame, tile_size: int) -> DataFrame:
    tile_count = ceil(col("size") / tile_size).alias("tiles")
    tiles = (
        memberships.join(
            materialize(
                _compute_basket_sizes(memberships).select("basket", tile_count)
            ),
            "basket",
        )
        .groupBy("basket", "tiles", pmod(xxhash64("item"), "tiles").alias("tile"))
        .agg(collect_list("item").alias("items"))
    )
    # Replicate each tile to pair it once with every other tile in its basket.
    tile_pairs = (
        tiles.withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(col("partner") != col("tile"))
        .groupBy("basket", least("tile", "partner"), greatest("tile", "partner"))
        .agg(collect_list("items").alias("sides"))
    )
    cross_tile_pairs = tile_pairs.select(
        explode(get("sides", 0)).alias("item"), get("sides", 1).alias("others")
    ).select("item", explode("others").alias("other"))
    return union_by_name(
        [_generate_pairs_within_tiles(tiles), _as_pairs(cross_tile_pairs)]
    )


def _prune_candidate_pairs(
    partial_counts: DataFrame, flagged: DataFrame, min_support: int
) -> DataFrame:
    """Keep pairs that can still reach `min_support`, listing unchecked baskets in `unpaired`."""
    excluded_baskets = collect_list(when(col("sits_out"), col("basket")))
    excluded_by_item = materialize(flagged.groupBy("item").agg(excluded_baskets))
    # Null unless each item appears in at least one large basket.
    unchecked_baskets = array_union("sat_out_by_a", "sat_out_by_b").alias("unpaired")
    return (
        partial_counts.join(excluded_by_item.toDF("a", "sat_out_by_a"), "a", "left")
        .join(excluded_by_item.toDF("b", "sat_out_by_b"), "b", "left")
        .select("a", "b", "shared", unchecked_baskets)
        .filter(col("shared") + zeroifnull(array_size("unpaired")) >= min_support)
    )


def _find_missed_cooccurrences(candidates: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return one row per candidate pair and unchecked basket that contains both items."""
    memberships = flagged.select(_MEMBERSHIP_KEY)
    return (
        candidates.select("a", "b", explode("unpaired").alias("basket"))
        .join(memberships.toDF("basket", "a"), ["basket", "a"], "left_semi")
        .join(memberships.toDF("basket", "b"), ["basket", "b"], "left_semi")
        .select("a", "b", lit(1).alias("shared"))
    )
