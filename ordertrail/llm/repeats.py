"""Exact substring deduplication with suffix arrays (the task of Lee et al., 2022).

A *window* is a substring of `window_bytes` bytes, or of `passage_words` words in a passage search.
A single corpus-wide index would need a shuffle for every column, so the windows are first
partitioned into small groups that keep equal windows together:

1. A window's *anchor* is its minimizer, the fixed-length substring with the lowest hash, so equal
   windows have equal anchors. Consecutive windows that share an anchor form a *segment*.
2. A segment with a unique anchor contains no repeats. Identical segments, matched by digest, are
   repeats in their entirety and are deduplicated before any text is shuffled.
3. If an anchor has several distinct segments, one task indexes them column by column (see `bwt`).
   A window is a repeat if its suffix shares a window-length prefix with an adjacent row.
4. Skewed anchors, with too many segments for one index, are repartitioned using longer anchors.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nvl2,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from ordertrail.folders import Folder, create_scratch_folder
from ordertrail.llm.batches import (
    Batches,
    Columns,
    arrow_filesystem,
    map_batches,
    iter_records,
    text_chunks,
    to_bytes,
)
from ordertrail.llm.bwt import build_index, suffix_array
from ordertrail.llm.corpus import (
    keyed_rows,
    keyed_texts,
    materialize_and_clean_shuffles,
    settled,
    left_join_findings,
)
from ordertrail.llm.units import (
    MULTIPLIER_INVERSE,
    ByteUnits,
    WordUnits,
    Windows,
    compute_powers,
)
from ordertrail.llm.words import MULTIPLIER
from ordertrail.operators.frames import compute_once, union_by_name
from ordertrail.operators.lookups import prefilter_by_keys

WINDOW_BYTES = 400
PASSAGE_WORDS = 51
SEGMENTS_PER_ANCHOR = 512

# Complete anchor groups are added to an index until it has at least this many strings.
_STRINGS_PER_INDEX = 2048

# Maximum windows per segment, and the factor by which that limit shrinks on each recursive pass.
_SEGMENT_WINDOWS = 128
_NARROWING = 16

# Anchors are computed in blocks that fit in the CPU cache.
_POSITION_BITS = 17

_SEGMENT_TYPE = "struct<anchor: long, digest: long>"


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` and remaining bytes (`kept`).

    A byte is removed if it is in a substring of `window_bytes` bytes that also occurs elsewhere, in
    the same or another document. All occurrences are removed, including those in duplicate rows.
    Spans are maximal runs, sorted, given as byte offsets `start` (zero-based) and `stop`
    (exclusive). Null text is treated as empty.

    If `passage_words` is set, an extra `passages` column lists the spans covered by repeated
    sequences of that many words. These are only reported and do not affect `kept`.
    """
    texts = _byte_texts(docs)
    spans = _spans_by_key(texts, ByteUnits, window_bytes, segments_per_anchor)
    passage_columns = []
    if passage_words:
        # Cap the segments so that their distinct words cannot exceed the index's alphabet size.
        max_segments = min(segments_per_anchor, SEGMENTS_PER_ANCHOR)
        passages = _spans_by_key(texts, WordUnits, passage_words, max_segments)
        spans = materialize_and_clean_shuffles(
            spans.join(passages.toDF("key", "passages"), "key", "full")
        )
        passage_columns = [coalesce("passages", array()).alias("passages")]
    return left_join_findings(texts, spans).select(
        "key.doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(_bytes_outside_spans(col("text")), "text").alias("kept"),
        *passage_columns,
    )


def drop_repeats(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, passage_words: int | None = None
) -> DataFrame:
    """Remove repeated spans from each document's `text`, updating `n_chars` if present.

    Partially removed characters are dropped entirely, as are documents reduced to whitespace.
    Documents without repeats are unchanged, including those with empty or null text.

    If `passage_words` is set, repeated sequences of that many words are also removed, regardless
    of their byte length or the ASCII whitespace between their words.
    """
    texts = _byte_texts(docs)
    spans = _spans_by_key(texts, ByteUnits, window_bytes, SEGMENTS_PER_ANCHOR)
    if passage_words:
        passages = _spans_by_key(texts, WordUnits, passage_words, SEGMENTS_PER_ANCHOR)
        spans = materialize_and_clean_shuffles(
            _merge_spans(spans.union(passages).select("key", inline("spans")))
        )
    remaining_text = _bytes_outside_spans(col("row.text"), whole_characters=True).cast(
        "string"
    )
    deduplicated = compute_once(
        left_join_findings(keyed_rows(docs), spans), "rest", remaining_text
    )
    updated_row = col("row").withField("text", col("rest"))
    if "n_chars" in docs.columns:
        n_chars = length("rest").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    retained_docs = deduplicated.filter(isnull("rest") | col("rest").rlike(r"\S"))
    return retained_docs.select(inline(array(nvl2("rest", updated_row, "row"))))


def _byte_texts(docs: DataFrame) -> DataFrame:
    return keyed_texts(docs).withColumn("text", col("text").cast("binary"))


def _bytes_outside_spans(text: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of `text` not covered by `spans`, or null if `spans` is null."""

    def remove_spans(data: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *[offset for span in spans for offset in span.values()], len(data)]
        pieces = [data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        if whole_characters:
            pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        return b"".join(pieces)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(to_bytes(texts), spans.to_pylist())
        return pa.array(
            [spans and remove_spans(data, spans) for data, spans in rows], pa.binary()
        )

    return remove_spans_udf(when(isnotnull("spans"), text), "spans")


def _spans_by_key(
    texts: DataFrame, unit_type: type, window_size: int, max_segments: int
) -> DataFrame:
    max_windows = min(_SEGMENT_WINDOWS, (window_size + 1) // 2)
    return _repeated_spans(
        texts, Windows(unit_type, window_size, max_windows), max_segments
    )


def _repeated_spans(texts: DataFrame, windows: Windows, max_segments: int) -> DataFrame:
    """Return the repeated `spans`, as byte offsets, for each `key` whose `text` has any."""
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(settled(df))

        return materialize_and_clean_shuffles(
            _merge_spans(_repeated_parts(texts, windows, max_segments, materialize))
        )


def _repeated_parts(
    texts: DataFrame, windows: Windows, max_segments: int, materialize: Callable
) -> DataFrame:
    """Return each segment's repeat as `key`, `start`, `stop`. `materialize` stores intermediates."""
    occurrences = _segments_with_shared_anchors(texts, windows, materialize)
    first_occurrence = F.min(struct("key", "offset", "size", "lead")).alias("place")
    segments = materialize(
        occurrences.groupBy("segment").agg(count("*").alias("copies"), first_occurrence)
    )
    by_anchor = segments.select("segment", "segment.anchor", "place.*")
    anchors = (
        by_anchor.groupBy("anchor")
        .agg(count("*").alias("variants"))
        .filter("variants > 1")
    )
    candidates = materialize(
        _with_segment_text(
            by_anchor.join(materialize(anchors), "anchor"), texts, materialize
        )
    )

    is_skewed = (col("variants") > max_segments) & lit(windows.reach > 1)
    matches = _search_indexes(candidates.filter(~is_skewed), windows)
    skewed_segments = candidates.filter(is_skewed).select(
        col("segment").alias("key"), "text"
    )
    if not skewed_segments.isEmpty():
        refined_windows = windows._replace(reach=max(1, windows.reach // _NARROWING))
        skewed_spans = _repeated_spans(skewed_segments, refined_windows, max_segments)
        matches = matches.union(skewed_spans.select("key", inline("spans")))

    # A match with null bounds covers the entire segment.
    all_matches = union_by_name(
        [matches, segments.filter("copies > 1").select("segment")]
    )
    return occurrences.join(materialize(all_matches), "segment").select(
        "key",
        (col("offset") + zeroifnull("start")).alias("start"),
        (col("offset") + coalesce("stop", "size")).alias("stop"),
    )


def _segments_with_shared_anchors(
    texts: DataFrame, windows: Windows, materialize: Callable
) -> DataFrame:
    """Locate each `segment` with a shared anchor: `key`, `offset`, `size`, anchor offset `lead`."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, offset int, size int, lead int, anchor long, digest long"
    with settled(
        map_batches(texts, partial(_split_into_segments, windows=windows), schema)
    ) as occurrences:
        shared_anchors = materialize(
            occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        candidates = materialize(
            occurrences.join(shared_anchors, "anchor", "left_semi")
        )
    return candidates.withColumn("segment", struct("anchor", "digest"))


def _with_segment_text(
    segments: DataFrame, texts: DataFrame, materialize: Callable
) -> DataFrame:
    """Add each segment's `text`, extracted from its source document by offset and size."""
    location = struct("segment", "variants", "offset", "size", "lead")
    locations = materialize(
        segments.groupBy("key").agg(collect_list(location).alias("cuts"))
    )
    source_texts = (
        prefilter_by_keys(texts, locations, ["key"])
        .join(locations, "key")
        .select("text", inline("cuts"))
    )
    text = substring("text", col("offset") + 1, col("size")).alias("text")
    return source_texts.select("segment", "variants", "lead", text).distinct()


def _search_indexes(segments: DataFrame, windows: Windows) -> DataFrame:
    spark = segments.sparkSession
    folder_uri = Folder(spark, create_scratch_folder(spark)).uri()
    # This stage is compute-heavy, so set the partition count explicitly rather than by data size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_anchor = segments.withColumn("anchor", col("segment.anchor")).repartition(
        num_partitions, "anchor"
    )
    search = partial(_search_batches, windows=windows, folder_uri=folder_uri)
    schema = f"segment {_SEGMENT_TYPE}, start int, stop int"
    return map_batches(by_anchor.sortWithinPartitions("anchor"), search, schema)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Sort each key's spans and merge those that are adjacent or overlapping."""
    grouped_spans = spans.groupBy("key").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    sorted_bounds = grouped_spans.select(
        "key",
        *[
            sort_array(f"spans.{field}").alias(f"{field}s")
            for field in ("start", "stop")
        ],
    )
    # With starts and stops both sorted, there is a gap wherever a start exceeds the previous stop.
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("stops", i - 1))
    )
    merged_stops = F.filter(
        "stops", lambda stop, i: ~(get("starts", i + 1) <= stop).eqNullSafe(True)
    )
    merged_spans = arrays_zip(merged_starts.alias("start"), merged_stops.alias("stop"))
    return sorted_bounds.select("key", merged_spans.alias("spans"))


def _split_into_segments(batches: Batches, windows: Windows) -> Iterator[Columns]:
    unit_type, window_size, max_windows = windows
    for chunk in text_chunks(batches):
        units = unit_type(to_bytes(chunk["text"]))
        bounds = units.bounds
        if bounds[-1] < window_size:
            continue
        run_starts, anchor_positions, anchors = _anchor_runs(
            units.values(), window_size, max_windows
        )

        # Split runs at the start of each document and after the start of its last window.
        limits = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
        splits = np.unique(np.concatenate([run_starts, bounds, limits]))
        rows = np.searchsorted(bounds, splits[:-1], "right") - 1
        in_bounds = splits[:-1] < limits[rows]
        rows = rows[in_bounds]
        starts = splits[:-1][in_bounds]
        stops = splits[1:][in_bounds] + window_size - 1
        runs = np.searchsorted(run_starts, starts, "right") - 1

        byte_starts, byte_stops = units.in_bytes(starts, stops)
        segment_bytes = map(
            units.data.__getitem__,
            map(slice, byte_starts.tolist(), byte_stops.tolist()),
        )
        yield {
            "key": chunk["key"].take(rows),
            "offset": byte_starts - units.origins[rows],
            "size": byte_stops - byte_starts,
            "lead": anchor_positions[runs] - starts,
            "anchor": anchors[runs],
            "digest": np.fromiter(
                map(xxh3_64_intdigest, segment_bytes), np.uint64
            ).view(np.int64),
        }


def _anchor_runs(data: np.ndarray, window_size: int, max_windows: int) -> np.ndarray:
    """Return the start, anchor position and anchor hash of each run of windows with one anchor."""
    anchor_length = window_size - max_windows + 1
    step = 2 ** (_POSITION_BITS - 1)
    powers, inverses = (
        compute_powers(base, step + window_size)
        for base in (MULTIPLIER, MULTIPLIER_INVERSE)
    )
    positions = np.arange(step + max_windows)
    runs = []
    for block_start in range(0, len(data) - window_size + 1, step):
        block = data[block_start : block_start + step + window_size - 1]
        prefix_sums = np.cumulative_sum(
            block * powers[: len(block)], include_initial=True
        )
        num_hashes = len(block) - anchor_length + 1
        hashes = (
            prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        ) * inverses[:num_hashes]
        # Pack the position into the low bits so the minimum identifies the leftmost lowest hash.
        sort_keys = (hashes * MULTIPLIER & -(2**_POSITION_BITS)) | positions[
            :num_hashes
        ]
        minima = _sliding_minimum(sort_keys, max_windows)
        run_starts = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
        anchor_positions = minima[run_starts] & (2**_POSITION_BITS - 1)
        runs.append(
            [
                block_start + run_starts,
                block_start + anchor_positions,
                hashes[anchor_positions],
            ]
        )
    runs = np.hstack(runs)
    return runs[:, np.diff(runs[1], prepend=-1) != 0]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values


def _search_batches(
    batches: Batches, windows: Windows, folder_uri: str
) -> Iterator[Columns]:
    filesystem = arrow_filesystem(folder_uri)
    buffer = []
    for _, segments in groupby(iter_records(batches), itemgetter("anchor")):
        buffer += segments
        if len(buffer) >= _STRINGS_PER_INDEX:
            yield _find_repeats_in_segments(buffer, windows, filesystem)
            buffer = []
    if buffer:
        yield _find_repeats_in_segments(buffer, windows, filesystem)


def _find_repeats_in_segments(
    segments: list[dict], windows: Windows, filesystem: FileSystem
) -> Columns:
    """Find each segment's repeated span. There is at most one, since all its windows overlap."""
    unit_type, window_size, max_windows = windows
    strings = unit_type.as_symbols(segments, window_size - max_windows + 1)
    index = build_index(strings, filesystem)
    segment_indices, starts = suffix_array(index, np.array(list(map(len, strings))))
    matches_previous = index.lcp >= max_windows
    is_repeat = matches_previous | np.roll(matches_previous, -1)

    first_start = np.full(len(segments), max_windows)
    last_start = np.full(len(segments), -1)
    np.minimum.at(first_start, segment_indices[is_repeat], starts[is_repeat])
    np.maximum.at(last_start, segment_indices[is_repeat], starts[is_repeat])
    matched = np.flatnonzero(last_start >= 0)
    segment_keys = pa.array([segment["segment"] for segment in segments]).take(matched)
    units = unit_type([segment["text"] for segment in segments])
    bounds = units.bounds[matched]
    base_offsets = units.origins[matched]
    byte_starts, byte_stops = units.in_bytes(
        bounds + first_start[matched], bounds + last_start[matched] + window_size
    )
    return {
        "segment": segment_keys,
        "start": byte_starts - base_offsets,
        "stop": byte_stops - base_offsets,
    }
