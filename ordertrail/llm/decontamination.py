"""Finding benchmark items in documents, even with their numbers, names and units exchanged.

Both sides become templates (see `templates`), and their windows are joined by hash. The windows
that align a document with an item at one offset form a passage. A passage counts if it is long
enough and its slots are consistent. A bit filter of fixed size keeps nearly all windows that match
no item out of the shuffle; a larger benchmark only lets more through to the join.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ordertrail.llm.batches import Batches, Columns, map_batches, text_chunks
from ordertrail.llm.corpus import (
    KEY_TYPE,
    document_key,
    keyed_texts,
    materialize_and_clean_shuffles,
    document_text,
    exclude_by_key,
)
from ordertrail.llm.templates import KIND_MASK, NAME, WORD, Templates, extract_templates
from ordertrail.llm.words import MULTIPLIER

WINDOW_TOKENS = 8
PASSAGE_TOKENS = 13
MIN_ITEM_TOKENS = 5

_FILTER_WORDS = 2**18
_FILTER_PROBES = 3

_DOCUMENT_WINDOW_SCHEMA = f"key {KEY_TYPE}, at int, hash long, found array<long>"
_ITEM_WINDOW_SCHEMA = f"""item {KEY_TYPE}, item_tokens int, item_at int, hash long, original array<long>,
    word int, bits long"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    passage_tokens: int = PASSAGE_TOKENS,
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the matching `item_ids`.

    `benchmark` has `item_id` and `text` columns. A passage must cover `passage_tokens` tokens of an
    item, or the whole item if it is shorter. Items shorter than `MIN_ITEM_TOKENS` are too generic
    and never match. `matched_tokens` is the length of the longest passage, and `reparameterised` is
    true if any passage has substituted slot values. Null and empty texts are never contaminated,
    and duplicate rows are preserved. An item with a null id flags a document but is omitted from
    `item_ids`.
    """
    matches = (
        _find_matching_passages(docs, benchmark, window_tokens, passage_tokens)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item.doc_id")).alias("item_ids"),
            F.max("covered").alias("covered"),
            bool_or("exchanged").alias("exchanged"),
        )
    )
    return (
        docs.select(document_key(docs))
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            isnotnull("covered").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("covered").alias("matched_tokens"),
            coalesce("exchanged", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    passage_tokens: int = PASSAGE_TOKENS,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags and return the rest unchanged."""
    return exclude_by_key(
        docs, _find_matching_passages(docs, benchmark, window_tokens, passage_tokens)
    )


def _find_matching_passages(
    docs: DataFrame, benchmark: DataFrame, width: int, passage_tokens: int
) -> DataFrame:
    """Return one row per passage in which a document (`key`) matches a benchmark `item`."""
    items = keyed_texts(
        benchmark.select(benchmark["item_id"].alias("doc_id"), document_text(benchmark))
    )
    raw_item_windows = map_batches(
        items, partial(_item_windows, width=width), _ITEM_WINDOW_SCHEMA
    )
    item_windows = materialize_and_clean_shuffles(raw_item_windows.distinct())

    widths = [
        row[0] for row in item_windows.select(size("original")).distinct().collect()
    ]
    find_candidates = partial(
        _document_windows, widths=widths, bit_filter=_build_bloom_filter(item_windows)
    )
    doc_windows = map_batches(
        keyed_texts(docs), find_candidates, _DOCUMENT_WINDOW_SCHEMA
    )

    aligned_tokens = doc_windows.join(item_windows.hint("shuffle_hash"), "hash").select(
        "key",
        "item",
        "item_tokens",
        (col("at") - col("item_at")).alias("offset"),
        "item_at",
        posexplode(arrays_zip("original", "found")).alias("step", "pair"),
    )
    kind = col("pair.original").bitwiseAND(KIND_MASK)
    old, new = (
        col(f"pair.{side}").bitwiseOR(KIND_MASK) for side in ("original", "found")
    )
    slot = struct(old.alias("old"), new.alias("new"), (kind == NAME).alias("is_name"))
    # Both collected sets are bounded by the item's length.
    passages = aligned_tokens.groupBy("key", "item", "item_tokens", "offset").agg(
        size(collect_set(col("item_at") + col("step"))).alias("covered"),
        collect_set(when(kind != WORD, slot)).alias("slots"),
    )
    meets_min_length = col("covered") >= least("item_tokens", lit(passage_tokens))
    has_substitutions = exists("slots", lambda slot: slot.old != slot.new).alias(
        "exchanged"
    )
    matches = passages.filter(
        meets_min_length & _has_consistent_substitutions(col("slots"))
    )
    return materialize_and_clean_shuffles(
        matches.select("key", "item", "covered", has_substitutions)
    )


def _has_consistent_substitutions(slots: Column) -> Column:
    """Check that each value has a single replacement and that distinct names stay distinct."""
    name_slots = F.filter(slots, lambda slot: slot.is_name)
    return (size(array_distinct(slots.old)) == size(slots)) & (
        size(array_distinct(name_slots.new)) == size(name_slots)
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the windows, collecting at most `_FILTER_WORDS` rows."""
    word_masks = (
        item_windows.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(_FILTER_WORDS, np.int64)
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter


def _bloom_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bit mask for each hash."""
    mixed_hashes = hashes * MULTIPLIER
    masks = np.zeros_like(hashes)
    for probe in range(_FILTER_PROBES):
        masks |= 1 << (mixed_hashes >> (20 + 6 * probe) & 63)
    return mixed_hashes >> 40 & (_FILTER_WORDS - 1), masks


def _item_windows(batches: Batches, width: int) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        items = extract_templates(chunk["text"])
        for window_size in range(min(MIN_ITEM_TOKENS, width), width + 1):
            for starts, hashes in items.windows(window_size):
                has_expected_size = (
                    np.minimum(items.lengths[items.text[starts]], width) == window_size
                )
                starts = starts[has_expected_size]
                hashes = hashes[has_expected_size]
                word_indices, masks = _bloom_positions(hashes)
                yield {
                    "item": chunk["key"].take(items.text[starts]),
                    "item_tokens": items.lengths[items.text[starts]],
                    "item_at": items.position[starts],
                    "hash": hashes,
                    "original": items.tokens_at(starts, window_size),
                    "word": word_indices,
                    "bits": masks,
                }


def _document_windows(
    batches: Batches, widths: Sequence[int], bit_filter: np.ndarray
) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        yield from _candidate_windows(
            chunk["key"], extract_templates(chunk["text"]), widths, bit_filter
        )


def _candidate_windows(
    keys: pa.Array, templates: Templates, widths: Sequence[int], bit_filter: np.ndarray
) -> Iterator[Columns]:
    for width in widths:
        for starts, hashes in templates.windows(width):
            word_indices, masks = _bloom_positions(hashes)
            is_candidate = bit_filter[word_indices] & masks == masks
            yield {
                "key": keys.take(templates.text[starts[is_candidate]]),
                "at": templates.position[starts[is_candidate]],
                "hash": hashes[is_candidate],
                "found": templates.tokens_at(starts[is_candidate], width),
            }
