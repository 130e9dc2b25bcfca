"""Exact token counts for documents of any length, computed by aligning overlapping chunks.

A tokenizer needs about 100 bytes of memory per byte of text and runs on a single core. Long
documents are therefore split into overlapping chunks, distributed across the cluster and encoded
with offsets. Adjacent chunks are merged at a stable boundary (see `encoders`) that both report,
far from either chunk's edge. By induction, the left chunk has the correct tokens up to that
boundary and the right chunk has the correct tokens after it. If an overlap has no such boundary,
the document is retried with larger overlaps until, in the worst case, it is a single chunk.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    explode,
    first,
    lag,
    lit,
    map_keys,
    max_by,
    octet_length,
    sequence,
    try_element_at,
    zeroifnull,
)

from ordertrail.llm.batches import Batches, Columns, map_batches, text_chunks, to_bytes
from ordertrail.llm.corpus import KEY_TYPE, keyed_texts, materialize_and_clean_shuffles
from ordertrail.llm.encoders import Encoded, Encoder, encoder_factory
from ordertrail.operators.frames import union_by_name

_OVERLAP_GROWTH_FACTOR = 8
_CHUNK_TO_OVERLAP_RATIO = 4
_BYTES_PER_CALL = 2**15

_CHUNK_METADATA_SCHEMA = f"key {KEY_TYPE}, n_bytes long, number int"
_BOUNDARY_MAP_TYPE = "map<long, int>"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 2**14,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 length) and `n_tokens` for each input row.

    The count matches encoding the full text without added special tokens. Null and empty texts
    count as 0, duplicate rows are preserved, and invalid UTF-8 is decoded as U+FFFD.
    `tokenizer_file` only needs to exist on the machine that submits the job.
    """
    new_encoder = encoder_factory(tokenizer_file)
    texts = keyed_texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    fits_one_chunk = col("n_bytes") <= chunk_chars
    count_unchunked = partial(_count_unchunked_tokens, new_encoder=new_encoder)
    schema = f"key {KEY_TYPE}, n_bytes long, n_tokens long"
    count_dfs = [map_batches(texts.filter(fits_one_chunk), count_unchunked, schema)]

    pending = long_texts = texts.filter(~fits_one_chunk)
    while True:
        chunk_chars = max(chunk_chars, _CHUNK_TO_OVERLAP_RATIO * overlap_chars)
        merged = materialize_and_clean_shuffles(
            _merge_chunk_counts(
                _tokenize_chunks(pending, new_encoder, chunk_chars, overlap_chars)
            )
        )
        copy_number = explode(sequence(lit(1), "copies"))
        count_dfs.append(merged.filter("aligned").withColumn("copy", copy_number))
        unaligned = merged.filter("NOT aligned")
        if unaligned.isEmpty():
            return union_by_name(count_dfs).select("key.doc_id", "n_bytes", "n_tokens")
        pending = long_texts.join(unaligned, "key", "left_semi")
        overlap_chars *= _OVERLAP_GROWTH_FACTOR


def _tokenize_chunks(
    texts: DataFrame, new_encoder: Callable[[], Encoder], size: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the stable boundaries in its `head` and `tail`."""
    split = partial(_split_into_chunks, size=size, overlap=overlap)
    encode = partial(
        _encode_chunk_batches, new_encoder=new_encoder, size=size, overlap=overlap
    )
    chunks = map_batches(texts, split, f"{_CHUNK_METADATA_SCHEMA}, text string").hint(
        "rebalance"
    )
    schema = f"{_CHUNK_METADATA_SCHEMA}, n_tokens long, head {_BOUNDARY_MAP_TYPE}, tail {_BOUNDARY_MAP_TYPE}"
    return map_batches(chunks, encode, schema)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each document's token count, number of `copies`, and whether all chunks `aligned`."""
    deduplicated = chunks.groupBy("key", "n_bytes", "number", "n_tokens").agg(
        F.count("*").alias("copies"),
        first("head").alias("head"),
        first("tail").alias("tail"),
    )
    chunk_window = Window.partitionBy("key").orderBy("number")
    overlaps = deduplicated.withColumn("left", lag("tail").over(chunk_window))
    boundary = array_min(array_intersect(map_keys("left"), map_keys("head")))
    # Before the shared boundary, count the left chunk's tokens instead of this chunk's.
    token_delta = try_element_at("left", boundary) - try_element_at("head", boundary)
    return overlaps.groupBy("key", "n_bytes", "copies").agg(
        (zeroifnull(F.sum(token_delta)) + max_by("n_tokens", "number")).alias(
            "n_tokens"
        ),
        (F.count(token_delta) == F.max("number")).alias("aligned"),
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_bytes(texts)]


def _count_unchunked_tokens(
    batches: Batches, new_encoder: Callable[[], Encoder]
) -> Iterator[Columns]:
    encoder = None
    for batch in text_chunks(batches):
        encoder = encoder or new_encoder()
        parts = text_chunks([batch], _BYTES_PER_CALL)
        counts = [
            count
            for part in parts
            for count in encoder.count(_decode_texts(part["text"]))
        ]
        yield {"key": batch["key"], "n_bytes": batch["n_bytes"], "n_tokens": counts}


def _split_into_chunks(batches: Batches, size: int, overlap: int) -> Iterator[Columns]:
    for batch in text_chunks(batches):
        chunks = [
            (
                row_index,
                chunk_index,
                text[max(0, start - overlap) : start + size + overlap],
            )
            for row_index, text in enumerate(_decode_texts(batch["text"]))
            for chunk_index, start in enumerate(range(0, len(text), size))
        ]
        row_indices, chunk_indices, texts = map(list, zip(*chunks))
        metadata = {name: batch[name].take(row_indices) for name in ("key", "n_bytes")}
        yield metadata | {"number": chunk_indices, "text": texts}


def _encode_chunk_batches(
    batches: Batches, new_encoder: Callable[[], Encoder], size: int, overlap: int
) -> Iterator[Columns]:
    encoder = None
    for batch in text_chunks(batches):
        encoder = encoder or new_encoder()
        radius = overlap - encoder.guard_chars
        results = {"n_tokens": [], "head": [], "tail": []}
        for chunk_index, text in zip(
            batch["number"].to_pylist(), batch["text"].to_pylist()
        ):
            encoded = encoder.encode(text, edge_chars=2 * overlap)
            offset = max(0, chunk_index * size - overlap)
            results["n_tokens"].append(encoded.n_tokens)
            results["head"].append(
                _find_stable_boundaries(encoded, offset, chunk_index * size, radius)
            )
            results["tail"].append(
                _find_stable_boundaries(
                    encoded, offset, (chunk_index + 1) * size, radius
                )
            )
        yield {name: batch[name] for name in ("key", "n_bytes", "number")} | results


def _find_stable_boundaries(
    encoded: Encoded, offset: int, split_point: int, radius: int
) -> dict[int, int]:
    """Return token indices at stable boundaries near `split_point`, keyed by position and ID."""
    return {
        (offset + start) << 32 | token_id: token_index
        for start, token_id, token_index in encoded.boundaries
        if abs(offset + start - split_point) <= radius
    }
