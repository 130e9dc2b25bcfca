"""Compact binary encodings of non-negative integer arrays, for per-token corpus data."""

import numpy as np
import pyarrow as pa
import zstandard

# Set in every byte of a value except the last.
_CONTINUATION_BIT = 128

# Runs are encoded and decoded in batches that fit in the CPU cache.
_BATCH_SIZE = 2**15


def pack(values: np.ndarray) -> bytes:
    """Split values into 7-bit planes, least significant first, and compress them.

    Each plane after the first includes only the values that have bits remaining.
    """
    # Short matches in this data are coincidental and cost more than the bytes they replace.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=8)
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    parts = [len(values).to_bytes(8)]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        plane = (
            values.astype(np.uint8) & (_CONTINUATION_BIT - 1)
            | has_more.view(np.uint8) << 7
        )
        parts += [
            compressor.compress(plane),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
        values = values[np.flatnonzero(has_more)] >> 7
    return b"".join([*parts, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` into 64-bit integers."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed[8:])
    return _from_byte_planes(np.frombuffer(data, np.uint8), int.from_bytes(packed[:8]))


def pack_runs(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each run of values between consecutive bounds as a byte string of varints.

    There is no per-run header or function call, so short runs cost no more per value.
    """
    encoded_batches = []
    offsets = np.zeros(len(bounds), np.int32)
    total_bytes = 0
    for start in range(0, len(values), _BATCH_SIZE):
        data, ends = _encode_varints(values[start : start + _BATCH_SIZE])
        batch_slice = slice(
            *np.searchsorted(bounds, [start, start + _BATCH_SIZE], "right")
        )
        offsets[batch_slice] = total_bytes + ends[bounds[batch_slice] - start - 1]
        encoded_batches.append(data)
        total_bytes += len(data)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(encoded_batches))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_runs(runs: pa.ChunkedArray) -> np.ndarray:
    """Decode all runs into a single concatenated array."""
    combined = runs.cast(pa.large_binary()).combine_chunks()
    if not len(combined):
        return np.empty(0, np.int64)
    _, offsets, data_buffer = combined.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    data = np.frombuffer(data_buffer, np.uint8)[start:stop]
    values = np.empty(np.count_nonzero(data < _CONTINUATION_BIT), np.int64)
    n_decoded = 0
    while len(data):
        ends = np.flatnonzero(data[:_BATCH_SIZE] < _CONTINUATION_BIT)
        batch, data = np.split(data, [ends[-1] + 1])
        values[n_decoded : n_decoded + len(ends)] = _decode_varints(batch, ends)
        n_decoded += len(ends)
    return values


def _from_byte_planes(planes: np.ndarray, size: int) -> np.ndarray:
    values = (planes[:size] & (_CONTINUATION_BIT - 1)).astype(np.int64)
    if len(pending := np.flatnonzero(planes[:size] >= _CONTINUATION_BIT)):
        values[pending] |= _from_byte_planes(planes[size:], len(pending)) << 7
    return values


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as big-endian varints, returning the bytes and each value's end offset."""
    byte_lengths = np.ones(len(values), np.int64)
    high_planes = []
    indices = np.arange(len(values))
    remaining_bits = values
    while len(pending := np.flatnonzero(remaining_bits >= _CONTINUATION_BIT)):
        indices = indices[pending]
        remaining_bits = remaining_bits[pending] >> 7
        high_planes.append((indices, remaining_bits))
        byte_lengths[indices] = len(high_planes) + 1
    ends = np.cumsum(byte_lengths)
    data = np.empty(ends[-1], np.uint8)
    data[ends - 1] = values.astype(np.uint8) & (_CONTINUATION_BIT - 1)
    for offset_from_end, (indices, remaining_bits) in enumerate(high_planes, start=2):
        data[ends[indices] - offset_from_end] = (
            remaining_bits.astype(np.uint8) | _CONTINUATION_BIT
        )
    return data, ends


def _decode_varints(data: np.ndarray, last_byte_offsets: np.ndarray) -> np.ndarray:
    values = data[last_byte_offsets].astype(np.int64)
    indices = np.arange(len(last_byte_offsets))
    offsets = last_byte_offsets - 1
    shift = 7
    while len(pending := np.flatnonzero(data[offsets] >= _CONTINUATION_BIT)):
        indices = indices[pending]
        offsets = offsets[pending]
        values[indices] |= (data[offsets] - _CONTINUATION_BIT).astype(np.int64) << shift
        offsets, shift = offsets - 1, shift + 7
    return values
