"""Normalize texts into templates, replacing numbers, units and names with typed placeholders.

"Tom runs 5 km" and "Anna runs twelve miles" both become "NAME runs NUMBER UNIT". Punctuation and
case are ignored. Any capitalised word may be a name, but a change of case must not prevent a match,
so every text has two variants: one treats capitalised words as names, and the other as literals.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordertrail.llm.batches import positions_within
from ordertrail.llm.words import extend_hashes, hash_words, split_words

# A token is the hash of its case-folded text, with its kind in the two lowest bits.
WORD, NAME, NUMBER, UNIT = range(4)
KIND_MASK = 3

# English words for numbers.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, speed, money and proportion. Each may take a plural s.
UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yd yard mile
    mg g kg milligram gram kilogram oz ounce lb pound ton tonne
    ml l milliliter millilitre liter litre cup pint quart gallon
    sec second min minute h hr hour day week month year
    mph kph
    $ € £ ¥ usd eur gbp cent dollar euro yen
    % percent ° degree""".split()
)

_TOKEN_PATTERN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[$€£¥%°]")
_SINGULARS = {f"{unit}s": unit for unit in UNITS}
_LISTED_KINDS = dict.fromkeys(NUMBER_WORDS, NUMBER) | dict.fromkeys(
    [*UNITS, *_SINGULARS], UNIT
)
_WINDOWS_PER_BATCH = 2**15


class Templates(NamedTuple):
    """The concatenated `tokens` of all texts, each with its `text` index and `position` in it."""

    tokens: np.ndarray
    text: np.ndarray
    position: np.ndarray
    lengths: np.ndarray

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each variant, the starts and hashes of windows at least half literal."""
        for batch_start in range(0, len(self.tokens) - width + 1, _WINDOWS_PER_BATCH):
            tokens = self.tokens[
                batch_start : batch_start + _WINDOWS_PER_BATCH + width - 1
            ]
            num_windows = len(tokens) - width + 1
            kinds = tokens & KIND_MASK
            in_single_text = (
                self.position[batch_start + width - 1 :][:num_windows] >= width - 1
            )
            for is_placeholder in (kinds >= NAME, kinds > NAME):
                normalized_tokens = np.where(is_placeholder, kinds, tokens | KIND_MASK)
                hashes = np.full(num_windows, width)
                placeholder_counts = np.zeros(num_windows, np.uint8)
                for offset in range(width):
                    hashes = extend_hashes(
                        hashes, normalized_tokens[offset : offset + num_windows]
                    )
                    placeholder_counts += is_placeholder[offset : offset + num_windows]
                starts = np.flatnonzero(
                    in_single_text & (placeholder_counts <= width // 2)
                )
                yield batch_start + starts, hashes[starts]

    def tokens_at(self, starts: np.ndarray, width: int) -> pa.ListArray:
        """Return the tokens of the windows at the given start offsets."""
        tokens = self.tokens[starts[:, None] + np.arange(width)].ravel()
        return pa.ListArray.from_arrays(np.arange(0, len(tokens) + 1, width), tokens)


def extract_templates(texts: pa.Array) -> Templates:
    """Tokenize the texts and tag each token as a word, name, number or unit."""
    words = split_words(texts).split_further(
        lambda word: _TOKEN_PATTERN.findall(word.decode(errors="replace"))
    )
    tokens = _typed_tokens(words.vocabulary)[words.codes]
    text_indices = np.repeat(np.arange(len(texts)), words.lengths)
    return Templates(
        tokens, text_indices, positions_within(words.lengths), words.lengths
    )


def _typed_tokens(vocabulary: Sequence[str]) -> np.ndarray:
    casefolded = list(map(str.casefold, vocabulary))
    first_chars = [token[0] for token in vocabulary]
    listed_kinds = np.fromiter(
        map(_LISTED_KINDS.get, casefolded, repeat(WORD)), np.int64
    )
    name_kinds = NAME * np.fromiter(map(str.isupper, first_chars), bool)
    number_kinds = NUMBER * np.fromiter(map(str.isdigit, first_chars), bool)
    hashes = hash_words(map(str.encode, map(_SINGULARS.get, casefolded, casefolded)))
    return hashes & ~KIND_MASK | np.maximum.reduce(
        [listed_kinds, name_kinds, number_kinds]
    )
