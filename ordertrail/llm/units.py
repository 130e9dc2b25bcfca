"""Units for measuring the length of repeated substrings: bytes or words."""

from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from ordertrail.llm.words import MULTIPLIER, extend_hashes

MULTIPLIER_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64)).astype(np.int64)

_FIRST_ANCHOR_SYMBOL = 257


class ByteUnits:
    """A byte-level view of texts concatenated in `data`. Text i starts at unit `bounds[i]`."""

    def __init__(self, texts: list[bytes]):
        self.data = b"".join(texts)
        self.origins = self.bounds = np.cumsum([0, *map(len, texts)])

    def values(self) -> np.ndarray:
        """Return the integer value of each byte."""
        return np.frombuffer(self.data, np.uint8)

    def in_bytes(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to byte offsets in `data`."""
        return starts, stops

    @staticmethod
    def as_symbols(segments: list[dict], anchor_length: int) -> list[np.ndarray]:
        """Encode each byte as a symbol, collapsing the anchor, which is in every window, to one."""
        anchor_ids, sequences = {}, []
        for text, anchor_start in map(itemgetter("text", "lead"), segments):
            collapsed = text[: anchor_start + 1] + text[anchor_start + anchor_length :]
            symbols = np.frombuffer(collapsed, np.uint8) + np.uint16(1)
            anchor_id = anchor_ids.setdefault(
                text[anchor_start : anchor_start + anchor_length], len(anchor_ids)
            )
            symbols[anchor_start] = _FIRST_ANCHOR_SYMBOL + anchor_id
            sequences.append(symbols)
        return sequences


class WordUnits:
    """Like `ByteUnits`, for words split on ASCII whitespace. Whitespace differences are ignored."""

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join(texts)
        self.origins = np.cumsum([0, *[len(text) + 1 for text in texts]])
        data = np.frombuffer(self.data, np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self._starts, self._stops = word_boundaries.reshape(-1, 2).T
        self.bounds = np.searchsorted(self._starts, self.origins)

    def values(self) -> np.ndarray:
        """Return a position-independent hash of each word."""
        terms = compute_powers(MULTIPLIER, len(self.data))
        terms *= np.frombuffer(self.data, np.uint8) + np.uint16(1)
        prefix_sums = np.cumulative_sum(terms, include_initial=True)
        hashes = prefix_sums[self._stops] - prefix_sums[self._starts]
        hashes *= compute_powers(MULTIPLIER_INVERSE, len(self.data))[self._starts]
        return extend_hashes(hashes * MULTIPLIER, 0)

    def in_bytes(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to byte offsets in `data`."""
        return self._starts[starts], self._stops[stops - 1]

    @staticmethod
    def as_symbols(segments: list[dict], anchor_length: int) -> list[np.ndarray]:
        """Encode each word as an even symbol, collapsing the anchor to a single odd symbol.

        Only windows with the same anchor can match, so word IDs are reset for each anchor.
        """
        anchor_ids, sequences = {}, []
        for _, anchor_segments in groupby(segments, itemgetter("anchor")):
            word_ids = {}
            for text, anchor_start in map(itemgetter("text", "lead"), anchor_segments):
                words = text.split()
                anchor = b" ".join(words[anchor_start : anchor_start + anchor_length])
                del words[anchor_start : anchor_start + anchor_length]
                symbols = [
                    2 * word_ids.setdefault(word, len(word_ids) + 1) for word in words
                ]
                symbols.insert(
                    anchor_start, 2 * anchor_ids.setdefault(anchor, len(anchor_ids)) + 1
                )
                sequences.append(np.array(symbols, np.uint16))
        return sequences


class Windows(NamedTuple):
    """Sliding windows of `length` consecutive `units`, with at most `reach` windows per segment."""

    units: type[ByteUnits] | type[WordUnits]
    length: int
    reach: int


def compute_powers(base: np.int64, count: int) -> np.ndarray:
    """Return `base` raised to the powers 1 to `count`, modulo 2**64."""
    powers = np.full(count, base)
    return np.cumprod(powers, out=powers)
