"""A common interface to tokenizer libraries for counting tokens and finding safe splice points.

A token starts at a *stable boundary* if the tokenizer cannot merge across it, regardless of the
surrounding text. Tokens after such a boundary do not depend on the text before it.
"""

import os
import re
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, Protocol

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Maximum lookahead of split patterns and normalisers, in characters.
_LOOKAHEAD_CHARS = 8

# The byte-level pre-tokenizer always splits between a visible character and a following space.
_SPACE_AFTER_A_WORD = re.compile(r" (?<=[!-~\w] )")
_MAX_CACHED_CHARS = 4_000_000


class Boundary(NamedTuple):
    """A token at a stable boundary: its character offset, id and number of preceding tokens."""

    start: int
    token_id: int
    tokens_before: int


class Encoded(NamedTuple):
    """The token count and stable boundaries of a text."""

    n_tokens: int
    boundaries: list[Boundary]


class Encoder(Protocol):
    """A tokenizer that adds no special tokens and neither truncates nor pads."""

    # A boundary within this many characters of a split point may be an artefact of the split.
    guard_chars: int

    def count(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""

    def encode(self, text: str, edge_chars: int) -> Encoded:
        """Return the token count and at least the boundaries within `edge_chars` of either end."""


def encoder_factory(tokenizer_path: str) -> Callable[[], Encoder]:
    """Read a local `.json` or `.model` file and return an encoder factory usable on any machine."""
    path = Path(tokenizer_path)
    encoder_classes = {".json": _HuggingFaceEncoder, ".model": _SentencePieceEncoder}
    if path.suffix not in encoder_classes:
        raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
    return partial(encoder_classes[path.suffix], path.read_bytes())


class _HuggingFaceEncoder:
    """Encoder for `tokenizers`, which splits left to right and encodes pre-tokens independently."""

    def __init__(self, serialized_model: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(serialized_model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        max_added_length = max(
            (len(token.content) for token in added_tokens), default=0
        )
        self.guard_chars = max_added_length + _LOOKAHEAD_CHARS

        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._words_are_independent = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and self._tokenizer.normalizer is None
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )
        self._word_counts: dict[str, int] = {}
        self._remembered_chars = 0

    def count(self, texts: list[str]) -> list[int]:
        if not self._words_are_independent:
            return self._lengths(texts)
        word_lists = list(map(_SPACE_AFTER_A_WORD.split, texts))
        first_counts = self._lengths([words.pop(0) for words in word_lists])
        self._remember(set().union(*word_lists))
        return [
            sum(map(self._word_counts.get, rest), first)
            for first, rest in zip(first_counts, word_lists)
        ]

    def _remember(self, words: set[str]) -> None:
        """Cache the token counts of uncached words, encoding each with a leading space."""
        if self._remembered_chars > _MAX_CACHED_CHARS:
            self._word_counts, self._remembered_chars = {}, 0
        uncached = list(words.difference(self._word_counts))
        self._word_counts.update(
            zip(uncached, self._lengths([f" {word}" for word in uncached]))
        )
        self._remembered_chars += sum(map(len, uncached))

    def _lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def encode(self, text: str, edge_chars: int) -> Encoded:
        start, stop = self._inner_words(text, edge_chars)
        (n_inner_tokens,) = self.count([text[start:stop]])
        edge_encoding = self._tokenizer.encode(
            text[:start] + text[stop:], add_special_tokens=False
        )
        word_ids, boundaries = edge_encoding.word_ids, []
        for index, (token_id, (offset, _)) in enumerate(
            zip(edge_encoding.ids, edge_encoding.offsets)
        ):
            if index and word_ids[index] != word_ids[index - 1]:
                char_shift, token_shift = (
                    (stop - start, n_inner_tokens) if offset >= start else (0, 0)
                )
                boundaries.append(
                    Boundary(offset + char_shift, token_id, index + token_shift)
                )
        return Encoded(len(edge_encoding) + n_inner_tokens, boundaries)

    def _inner_words(self, text: str, edge_chars: int) -> tuple[int, int]:
        """Return an interior span, possibly empty, whose tokens can be counted without offsets."""
        limit = len(text) - edge_chars
        starts = edge_chars, max(edge_chars, limit - edge_chars)
        first, last = (
            _SPACE_AFTER_A_WORD.search(text, start, limit) for start in starts
        )
        return (
            (first.start(), last.start())
            if last and self._words_are_independent
            else (0, 0)
        )


class _SentencePieceEncoder:
    """Encoder for SentencePiece, which can only merge characters that are adjacent in a piece."""

    guard_chars = _LOOKAHEAD_CHARS

    def __init__(self, serialized_model: bytes):
        model = self._model = SentencePieceProcessor(model_proto=serialized_model)
        self._pieces = {
            piece_id: model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not (model.is_byte(piece_id) or model.is_unknown(piece_id))
        }
        self._neighbours = {
            piece[i : i + 2]
            for piece in self._pieces.values()
            for i in range(len(piece) - 1)
        }

    def count(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))

    def encode(self, text: str, edge_chars: int) -> Encoded:
        encoding = self._model.encode_as_offset_mapping(text)
        ids = encoding["ids"]
        offsets = encoding["offsets"]
        boundaries = [
            Boundary(offsets[index][0], ids[index], index)
            for index, (prev_piece, piece) in enumerate(
                pairwise(map(self._pieces.get, ids)), 1
            )
            if prev_piece
            and piece
            and prev_piece[-1] + piece[0] not in self._neighbours
        ]
        return Encoded(len(ids), boundaries)
