"""Near-duplicate detection with SimHash (Charikar, 2002) and exact tiled comparison.

If two fingerprints are within Hamming distance `radius`, their popcounts differ by at most
`radius`, and the same bound holds for the summed popcount differences of their four quarters.
Distinct fingerprints are therefore tiled by their per-quarter popcounts. Tile pairs whose counts
are too far apart are pruned, which avoids about 96% of the work. The remaining pairs are compared
exhaustively with XOR and popcount.

The cost is quadratic in the number of fingerprints, so they are partitioned into buckets (the
`lane` column) of about `MAX_BUCKET_ROWS` rows, each tiled independently. When split into
`radius + 1` blocks of bits, two fingerprints within the radius match in at least one block. Each
block hashes to a bucket, so such a pair always shares a bucket and no edge is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ordertrail.llm.batches import (
    Batches,
    Columns,
    iter_numpy_views,
    map_batches,
    text_chunks,
    to_bytes,
)
from ordertrail.llm.corpus import (
    KEY_TYPE,
    keyed_rows,
    keyed_texts,
    materialize_and_clean_shuffles,
)
from ordertrail.operators.components import connected_components, label_components
from ordertrail.operators.frames import union_by_name
from ordertrail.operators.lookups import split_by_keys
from ordertrail.operators.ranking import first_per_key

SHINGLE_WORDS = 3
RADIUS = 3
TILE_ROWS = 1024
MAX_BUCKET_ROWS = 2**22

_SEED = 42
_QUARTER_BITS = 16
# A profile encodes the four popcounts as digits. The base leaves room to add offsets.
_PROFILE_BASE = 64
_SHINGLES_PER_BATCH = 2**15
_EDGES_PER_BATCH = 2**20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `radius`. A text
    without words has fingerprint 0 and is matched normally. Duplicate rows are preserved. Rows with
    a null id take part in matching, but `component_id` is null only if all ids in the group are.
    """
    members = _assign_duplicate_groups(docs, shingle_words, radius, tile_rows)
    return members.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group, the one with the smallest id."""
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, radius, TILE_ROWS)
        .groupBy("key", "first")
        .count()
    )
    duplicate_keys = materialize_and_clean_shuffles(
        key_counts.filter("key != first OR count > 1")
    )
    candidates, unaffected_rows = split_by_keys(
        keyed_rows(docs), duplicate_keys, ["key"]
    )
    canonical_rows = candidates.join(
        duplicate_keys.filter("key != first"), "key", "left_anti"
    )
    deduplicated = first_per_key(
        canonical_rows, ["key"], [to_json(col("row").dropFields("text"))]
    )
    return union_by_name([deduplicated, unaffected_rows]).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer: the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are hashed with XXH64 and
    every occurrence counts. A text with fewer than `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges `a`-`b` with the same connected components as all pairs within `radius` bits.

    `fingerprints` must hold distinct `fingerprint` values. Each task reduces its matching pairs to
    a spanning forest, so a dense group yields about as many edges as it has members.
    """
    tiles = materialize_and_clean_shuffles(
        _build_tiles(_assign_buckets(fingerprints, radius + 1, bucket_rows), tile_rows)
    )
    left_tiles = tiles.withColumn("step", explode(lit(_profile_offsets(radius)))).alias(
        "left"
    )
    is_candidate = col("left.profile") + col("step") == col("right.profile")
    is_candidate &= col("left.lane") == col("right.lane")
    is_ordered = (col("step") > 0) | (col("left.tile") <= col("right.tile"))
    pairs = left_tiles.join(
        tiles.alias("right").hint("merge"), is_candidate & is_ordered
    )
    pairs = pairs.select("left.prints", "right.prints").toDF("left", "right")
    return map_batches(pairs, partial(_compare_tiles, radius=radius), "a long, b long")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and its group's canonical document key (`first`)."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed_docs = materialize_and_clean_shuffles(
        map_batches(
            keyed_texts(docs), fingerprint_fn, f"key {KEY_TYPE}, fingerprint long"
        )
    )
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    fingerprints = materialize_and_clean_shuffles(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )

    edges = materialize_and_clean_shuffles(
        find_near_duplicate_edges(fingerprints, radius, tile_rows)
    )
    membership = materialize_and_clean_shuffles(
        connected_components(edges).toDF("fingerprint", "component")
    )
    components = membership.join(fingerprints, "fingerprint").groupBy("component")
    representatives = materialize_and_clean_shuffles(
        components.agg(F.min("rank").alias("top"))
    )
    canonical_keys = fingerprints.join(
        membership.join(representatives, "component"), "fingerprint", "left"
    ).select("fingerprint", coalesce("top.key", "rank.key").alias("first"))
    return hashed_docs.join(
        materialize_and_clean_shuffles(canonical_keys), "fingerprint"
    )


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in to_bytes(chunk["text"])
        ]
        yield {"key": chunk["key"], "fingerprint": fingerprints}


def _assign_buckets(
    fingerprints: DataFrame, num_blocks: int, bucket_rows: int
) -> DataFrame:
    """Emit each `fingerprint` once per distinct bucket (`lane`) that its bit blocks hash to."""
    num_buckets = 1 + fingerprints.count() * num_blocks // bucket_rows
    masks = [
        (np.int64(1) << np.arange(block, 64, num_blocks)).sum()
        for block in range(num_blocks)
    ]
    hashes = [xxhash64(col("fingerprint").bitwiseAND(int(mask))) for mask in masks]
    bucket_ids = array_distinct(
        array(*[pmod(block_hash, lit(num_buckets)) for block_hash in hashes])
    )
    return fingerprints.select("fingerprint", explode(bucket_ids).alias("lane"))


def _build_tiles(fingerprints: DataFrame, tile_rows: int) -> DataFrame:
    popcounts = [
        bit_count(
            shiftrightunsigned("fingerprint", shift).bitwiseAND(2**_QUARTER_BITS - 1)
        )
        for shift in range(0, 64, _QUARTER_BITS)
    ]
    profiled = fingerprints.withColumn("profile", _encode_profile(popcounts))
    sizes = profiled.groupBy("lane", "profile").count()
    tile = pmod(xxhash64("fingerprint"), ceil(col("count") / tile_rows)).alias("tile")
    by_tile = profiled.join(
        materialize_and_clean_shuffles(sizes), ["lane", "profile"]
    ).groupBy("lane", "profile", tile)
    return by_tile.agg(collect_list("fingerprint").alias("prints"))


def _encode_profile(digits):
    return sum(digit * _PROFILE_BASE**position for position, digit in enumerate(digits))


def _profile_offsets(radius: int) -> list[int]:
    """Return the non-negative offsets from a profile to those within `radius`, including itself."""
    max_delta = min(radius, _QUARTER_BITS)
    deltas = product(range(-max_delta, max_delta + 1), repeat=64 // _QUARTER_BITS)
    offsets = [
        _encode_profile(delta) for delta in deltas if sum(map(abs, delta)) <= radius
    ]
    return [offset for offset in offsets if offset >= 0]


def _compare_tiles(batches: Batches, radius: int) -> Iterator[Columns]:
    buffer, num_edges = [], 0
    for batch in batches:
        for pairs in _pairs_within_radius(batch, radius):
            buffer.append(pairs)
            num_edges += pairs.shape[1]
            if num_edges >= _EDGES_PER_BATCH:
                yield _spanning_forest(np.hstack(buffer))
                buffer, num_edges = [], 0
    if buffer:
        yield _spanning_forest(np.hstack(buffer))


def _pairs_within_radius(
    tile_pairs: pa.RecordBatch, radius: int
) -> Iterator[np.ndarray]:
    for left, right in zip(
        iter_numpy_views(tile_pairs["left"]), iter_numpy_views(tile_pairs["right"])
    ):
        # View as unsigned, since NumPy counts the bits of a signed number's absolute value.
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            yield np.stack([left[rows], right[columns]])


def _spanning_forest(pairs: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = nodes[label_components(*endpoints.reshape(2, -1), len(nodes))]
    return {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
