"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and LCP array.

Implements the algorithm of Bauer, Cox and Rosone ("Lightweight algorithms for constructing and
inverting the BWT of string collections", 2013), with the longest common prefix (LCP) extension of
Cox, Garofalo, Rosone and Sciortino (2016). Pass j inserts the length-j suffix of every string.
Suffixes are never compared directly: each row is derived from the row of the next shorter suffix by
counting symbols (LF mapping). Each pass streams the partial BWT from one file and writes the
extended BWT to another. Memory holds a few values per string and one file block.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow import fs

# Symbols are 16-bit integers from 1. This sentinel ends every string and never matches, even itself.
END_SYMBOL = 0

_BLOCK_ROWS = 2**16
_MAX_LCP = np.uint16(2**16 - 1)


class SuffixIndex(NamedTuple):
    """One row per suffix across all strings, in sorted order, with ties broken by string index.

    `bwt` is the symbol preceding the suffix and `lcp` is its LCP length with the previous row.
    """

    bwt: np.ndarray
    lcp: np.ndarray


class _Insertions(NamedTuple):
    """The suffixes inserted in one pass, sorted by `row`, and their LCP with each adjacent row."""

    string: np.ndarray
    row: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_index(
    strings: Sequence[np.ndarray],
    filesystem: fs.FileSystem,
    block_rows: int = _BLOCK_ROWS,
) -> SuffixIndex:
    """Build the BWT and LCP array for strings of fewer than 65,535 symbols each.

    Intermediate files in `filesystem` get a unique prefix per call, so a retried task starts from
    scratch. Each file is deleted once it has been read.
    """
    columns = _reversed_symbol_columns(strings)
    alphabet_size = int(columns.max(initial=END_SYMBOL)) + 1
    string_ids = np.arange(len(strings))
    zero_lcp = np.zeros(len(strings), np.uint16)
    insertions = _Insertions(string_ids, string_ids, zero_lcp, zero_lcp)
    size = 0

    run_id = uuid4().hex
    paths = [f"{run_id}-{i}" for i in range(len(columns) + 1)]
    filesystem.open_output_stream(paths[0]).close()
    for column, (in_path, out_path) in zip(columns, pairwise(paths)):
        size += len(insertions.row)
        symbols = column[insertions.string]
        with filesystem.open_input_stream(
            in_path
        ) as source, filesystem.open_output_stream(out_path) as target:
            blocks = _insert_suffixes(
                source, target, size, insertions, symbols, block_rows
            )
            insertions = _next_insertions(blocks, insertions, symbols, alphabet_size)
        filesystem.delete_file(in_path)
    with filesystem.open_input_stream(paths[-1]) as source:
        records = np.frombuffer(source.read(), np.uint32)
    filesystem.delete_file(paths[-1])
    return _as_block(records)


def suffix_array(
    index: SuffixIndex, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and suffix start offset for each row."""
    lf_mapping = np.empty(len(index.bwt), np.int64)
    lf_mapping[np.argsort(index.bwt, kind="stable")] = np.arange(len(lf_mapping))
    string_ids = np.empty_like(lf_mapping)
    offsets = np.empty_like(lf_mapping)
    active_ids = rows = np.arange(len(lengths))
    for step in range(lengths.max(initial=0) + 1):
        string_ids[rows], offsets[rows] = active_ids, lengths[active_ids] - step
        has_more = lengths[active_ids] > step
        active_ids = active_ids[has_more]
        rows = lf_mapping[rows[has_more]]
    return string_ids, offsets


def _reversed_symbol_columns(strings: Sequence[np.ndarray]) -> np.ndarray:
    columns = np.full(
        (max(map(len, strings), default=0) + 1, len(strings)), END_SYMBOL, np.uint16
    )
    for string_id, string in enumerate(strings):
        columns[: len(string), string_id] = string[::-1]
    return columns


def _as_block(records: np.ndarray) -> SuffixIndex:
    """View 32-bit file records as pairs of a BWT symbol and an LCP value."""
    return SuffixIndex(*records.view(np.uint16).reshape(-1, 2).T)


def _insert_suffixes(
    source: BinaryIO,
    target: BinaryIO,
    size: int,
    insertions: _Insertions,
    symbols: np.ndarray,
    block_rows: int,
) -> Iterator[tuple[int, SuffixIndex]]:
    """Merge `source` and the new rows into `target`, yielding `(start_row, block)` pairs."""
    for start in range(0, size, block_rows):
        stop = min(size, start + block_rows)
        in_block = slice(*np.searchsorted(insertions.row, [start, stop]))
        next_in_block = slice(*np.searchsorted(insertions.row, [start - 1, stop - 1]))
        rows = insertions.row[in_block] - start
        is_existing = np.ones(stop - start, bool)
        is_existing[rows] = False
        records = np.empty(stop - start, np.uint32)
        records[is_existing] = np.frombuffer(
            source.read(4 * (len(is_existing) - len(rows))), np.uint32
        )
        block = _as_block(records)
        block.bwt[rows] = symbols[in_block]
        block.lcp[insertions.row[next_in_block] + 1 - start] = insertions.below[
            next_in_block
        ]
        block.lcp[rows] = insertions.above[in_block]
        target.write(records)
        yield start, SuffixIndex(*map(np.ascontiguousarray, block))


def _next_insertions(
    blocks: Iterator[tuple[int, SuffixIndex]],
    insertions: _Insertions,
    symbols: np.ndarray,
    alphabet_size: int,
) -> _Insertions:
    """Compute the next pass's insertions by prepending each new suffix's BWT symbol to it.

    Suffixes that start with the same symbol are ordered by its occurrences in the BWT. The LCP of
    two adjacent ones is 1, for that symbol, plus the minimum LCP between their two source rows.
    """
    rank = np.zeros(len(symbols), np.int64)
    lcp_above, lcp_below = np.zeros((2, len(symbols)), np.uint16)
    # Per-symbol state: the running occurrence count, the minimum LCP since the last occurrence, and
    # the insertion index of that occurrence, if any.
    running_counts = np.zeros(alphabet_size, np.int64)
    min_lcp = np.zeros(alphabet_size, np.uint16)
    pending = np.full(alphabet_size, -1)

    for start, (bwt, lcp) in blocks:
        by_symbol = np.argsort(bwt, kind="stable")
        bounds = np.searchsorted(
            bwt, np.arange(alphabet_size, dtype=np.uint16), sorter=by_symbol
        )
        counts = np.diff(bounds, append=len(bwt))
        present = np.flatnonzero(counts)
        first_rows = by_symbol[bounds[present]]
        last_rows = by_symbol[(bounds + counts - 1)[present]]

        # LCP between each symbol's first occurrence in this block and its last in earlier blocks.
        cross_block_lcp = np.zeros(alphabet_size, np.uint16)
        prefix_min, _ = _min_lcp_around(lcp, first_rows)
        cross_block_lcp[present] = np.where(
            running_counts[present], np.minimum(min_lcp[present], prefix_min) + 1, 0
        )
        resolved = present[pending[present] >= 0]
        lcp_below[pending[resolved]] = cross_block_lcp[resolved]
        pending[present] = -1

        in_block = np.arange(
            *np.searchsorted(insertions.row, [start, start + len(bwt)])
        )
        rows = insertions.row[in_block] - start
        symbol = symbols[in_block]
        sorted_pos = _positions_in_permutation(by_symbol, rows)
        local_rank = sorted_pos - bounds[symbol]
        is_first = local_rank == 0
        is_last = local_rank == counts[symbol] - 1
        rank[in_block] = running_counts[symbol] + local_rank
        lcp_above[in_block[is_first]] = cross_block_lcp[symbol[is_first]]
        pending[symbol[is_last]] = in_block[is_last]
        prev_rows = by_symbol[sorted_pos[~is_first] - 1]
        next_rows = by_symbol[sorted_pos[~is_last] + 1]
        lcp_above[in_block[~is_first]] = (
            _min_lcp_between(lcp, prev_rows, rows[~is_first]) + 1
        )
        lcp_below[in_block[~is_last]] = (
            _min_lcp_between(lcp, rows[~is_last], next_rows) + 1
        )

        np.minimum(min_lcp, lcp.min(), out=min_lcp)
        _, min_lcp[present] = _min_lcp_around(lcp, last_rows)
        running_counts += counts

    new_rows = (
        (np.cumsum(running_counts) - running_counts)[symbols]
        + rank
        + np.count_nonzero(symbols)
    )
    active = np.argsort(symbols, kind="stable")[
        len(symbols) - np.count_nonzero(symbols) :
    ]
    return _Insertions(
        insertions.string[active],
        new_rows[active],
        lcp_above[active],
        lcp_below[active],
    )


def _positions_in_permutation(order: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the position of each row in the permutation `order`. `rows` must be ascending."""
    mask = np.zeros(len(order), bool)
    mask[rows] = True
    positions = np.flatnonzero(mask.take(order))
    return positions[np.argsort(order[positions])]


def _min_lcp_between(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows: the minimum of `lcp` over the range (start, end]."""
    # In descending order, the segments between consecutive pairs are empty.
    order = np.argsort(-start_rows)
    bounds = np.stack([start_rows[order], end_rows[order]], axis=1).ravel() + 1
    min_lcp = np.empty(len(start_rows), np.uint16)
    min_lcp[order] = _min_lcp_per_segment(lcp, bounds)[::2]
    return min_lcp


def _min_lcp_around(lcp: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum LCP up to and including each row, and the minimum after it."""
    bounds, inverse = np.unique(rows + 1, return_inverse=True)
    segment_min = _min_lcp_per_segment(lcp, np.append(0, bounds))
    suffix_min = np.minimum.accumulate(segment_min[::-1])[::-1]
    return np.minimum.accumulate(segment_min)[inverse], suffix_min[inverse + 1]


def _min_lcp_per_segment(lcp: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the minimum LCP from each start to the next. A start may be one past the last row."""
    return np.minimum.reduceat(np.append(lcp, _MAX_LCP), starts)
