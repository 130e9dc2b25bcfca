"""Dictionary-encoded word arrays, so that Python processes each distinct word only once."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ordertrail.llm.batches import positions_within, to_bytes

# An odd number with well-mixed bits: 2**64 divided by the golden ratio, as a signed integer.
MULTIPLIER = np.int64(-0x61C8864680B583EB)


class Words(NamedTuple):
    """Concatenated texts: `codes` index into `vocabulary`, and text i has `lengths[i]` codes."""

    vocabulary: Sequence
    codes: np.ndarray
    lengths: np.ndarray

    def split_further(self, split: Callable[[bytes], Sequence]) -> "Words":
        """Replace each word with the zero or more tokens that `split` returns for it."""
        tokens = []
        counts = np.empty(len(self.vocabulary), np.int32)
        for code, word_tokens in enumerate(map(split, self.vocabulary)):
            tokens += word_tokens
            counts[code] = len(word_tokens)
        offsets = (np.cumsum(counts) - counts)[self.codes]
        repeats = counts[self.codes]
        codes = np.repeat(offsets, repeats) + positions_within(repeats)
        return Words(tokens, codes, sum_runs(repeats, self.lengths))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words as bytes."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    lengths = sum_runs(non_empty, word_lists.value_lengths().to_numpy())
    return Words(to_bytes(encoded.dictionary), encoded.indices.to_numpy(), lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integer `values` over consecutive runs of the given `lengths`."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a non-negative 63-bit hash of each word."""
    return (np.fromiter(map(xxh3_64_intdigest, words), np.uint64) >> 1).view(np.int64)


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of its next word."""
    return (hashes ^ (hashes >> 29)) * MULTIPLIER + next_hashes
