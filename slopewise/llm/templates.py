"""Normalize texts into templates that replace numbers, units and names with typed placeholders."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slopewise.llm.support.bit_filter import BloomFilter
from slopewise.llm.support.spans import (
    lengths_to_bounds,
    hash_spans,
    parent_indices,
    mix64,
    window_hashes,
)

#: Token kinds. All except ``LITERAL`` are placeholders.
LITERAL, NUMBER, UNIT, NAME = range(4)

#: English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

#: English units of length, mass, volume, time, speed, money and proportion. Currency signs, % and ° count too.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg milligram milligrams gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml milliliter milliliters liter liters litre litres cup cups pint pints quart quarts gallon gallons
    sec second seconds min minute minutes hr hrs hour hours day days week weeks month months year years
    mph kph knots
    cent cents dollar dollars usd euro euros eur yen rupee rupees peso pesos
    percent degree degrees celsius fahrenheit kelvin
"""

_GAP, _LETTER, _DIGIT, _SIGN, _IDEOGRAPH = range(5)


class Tokens(NamedTuple):
    """Tokens for a batch of texts: case-insensitive hashes, token kinds and per-text bounds."""

    words: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes, with each placeholder replaced by the hash of its kind."""
        return np.where(
            self.kinds != LITERAL, mix64(np.arange(NAME + 1))[self.kinds], self.words
        )

    def window_keys(self, width: int) -> np.ndarray:
        """Hash the template of the ``width``-token window starting at each token.

        A window that is mostly placeholders would match any table of numbers, so its original tokens are hashed
        instead. Its template is matched as part of a :meth:`widened` window.
        """
        prefix_counts = lengths_to_bounds(
            np.append(self.kinds != LITERAL, np.zeros(width, bool))
        )
        n_placeholders = (prefix_counts[width:] - prefix_counts[:-width])[
            : len(self.kinds)
        ]
        return np.where(
            2 * n_placeholders > width,
            window_hashes(self.words, width),
            window_hashes(self.template(), width),
        )

    def widened(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of mostly-placeholder windows, expanded to contain ``width / 2`` literals.

        Windows expand forward, then backward, up to the text boundaries. A window with no literals first expands to
        cover its entire run of placeholders. Texts with only numbers and units have no identifying words and produce
        no windows.
        """
        text_ids = parent_indices(self.bounds)
        is_literal = self.kinds == LITERAL
        min_literals = (width + 1) // 2
        starts = np.arange(len(text_ids))
        text_starts = self.bounds[text_ids]
        text_ends = self.bounds[text_ids + 1]
        ends = np.minimum(starts + width, text_ends)
        literals_before = lengths_to_bounds(is_literal)
        words_before = lengths_to_bounds(is_literal | (self.kinds == NAME))
        n_literals = literals_before[ends] - literals_before[starts]
        is_window = (ends - starts == width) | (starts == text_starts)
        should_widen = (
            is_window
            & (2 * n_literals < ends - starts)
            & (words_before[text_ends] > words_before[text_starts])
        )

        # Position of the n-th literal (1-based). Out-of-range lookups hit sentinels that lie outside all texts.
        positions = np.concatenate([[-1], np.flatnonzero(is_literal), [len(text_ids)]])
        ends = np.minimum(
            positions.take(literals_before[starts] + min_literals, mode="clip") + 1,
            text_ends,
        )
        starts = np.where(
            n_literals == 0, positions[literals_before[starts]] + 1, starts
        )
        starts = np.maximum(
            np.minimum(
                starts,
                positions.take(literals_before[ends] - min_literals + 1, mode="clip"),
            ),
            text_starts,
        )
        return tuple(np.unique([starts[should_widen], ends[should_widen]], axis=1))


class Canonicalizer:
    """Splits texts into words, numbers, symbols and ideographs, ignoring case, whitespace and punctuation.

    By default, capitalized words are treated as names. Given a benchmark's ``plain_words`` and ``names``, words from
    that benchmark keep their kind regardless of capitalization.
    """

    def __init__(
        self, plain_words: BloomFilter | None = None, names: BloomFilter | None = None
    ) -> None:
        self.plain_words, self.names = plain_words, names
        characters = [chr(code) for code in range(1 << 16)]
        self.classes = np.array(
            [_classify_character(character) for character in characters], np.uint8
        )
        self.folded = np.array(
            [ord(character.casefold()[0]) for character in characters], np.uint16
        )
        self.number_words = self.unit_words = np.zeros(0, np.uint64)
        self.number_words = self.tokens(pa.array([NUMBER_WORDS])).words
        self.unit_words = self.tokens(pa.array([UNIT_WORDS])).words

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenize the texts and classify each token."""
        normalized = (
            unicodedata.normalize("NFKC", text).replace("ß", "ss")
            for text in texts.to_pylist()
        )
        encoded = [f" {text} ".encode("utf-16-le") for text in normalized]
        codes = np.frombuffer(b"".join(encoded), "<u2")
        classes = self.classes.take(codes)
        folded = self.folded.take(codes)
        is_digit = classes == _DIGIT
        is_separator = (codes == ord(".")) | (codes == ord(","))
        classes[1:-1][is_digit[:-2] & is_separator[1:-1] & is_digit[2:]] = _DIGIT

        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] >= _SIGN)) + 1
        )
        token_indices = np.flatnonzero(classes[boundaries[:-1]] != _GAP)
        starts = boundaries[token_indices]
        ends = boundaries[token_indices + 1]
        words = hash_spans(folded.view(np.uint8), 2 * starts, 2 * ends)

        is_name = folded[starts] != codes[starts]
        first_class = classes[starts]
        if self.names is not None:
            is_name = (is_name | self.names.holds(words)) & ~self.plain_words.holds(
                words
            )
        is_number = (first_class == _DIGIT) | _is_in(words, self.number_words)
        is_unit = (first_class == _SIGN) | _is_in(words, self.unit_words)
        kinds = np.select(
            [is_number, is_unit, is_name], [NUMBER, UNIT, NAME], LITERAL
        ).astype(np.int8)
        return Tokens(
            words,
            kinds,
            np.searchsorted(
                starts, lengths_to_bounds([len(text) // 2 for text in encoded])
            ),
        )


def _is_in(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    return pc.is_in(words, pa.array(vocabulary)).to_numpy(zero_copy_only=False)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Sc" or character in "%°":
        return _SIGN
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _GAP)
