"""Convert texts to templates with typed placeholders for numbers, names, units and pronouns."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footwatch.llm.arrays import expand_ranges, hash_ranges, lookup_hashes
from footwatch.llm.batches import build_list_array
from footwatch.llm.tokens import (
    CodePoints,
    Tokens,
    folded_letter_or_digit,
    decode_texts,
)

FIXED, NUMBER, UNIT, PRONOUN, NAME = range(5)
# Bit mask for the slot type. The remaining bits of a slot value hold the word's hash.
TYPE_BITS = 7
# Windows with fewer fixed words are too generic as templates and must match word for word.
MIN_FIXED_WORDS = 3
# Longer runs of capitalized or number words are titles or lists and are split into several slots.
MAX_SLOT_WORDS = 4

# English words by slot type. FIXED words are never treated as names, even when capitalized.
LEXICON = {
    NUMBER: "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty "
    "ninety hundred thousand million billion dozen",
    UNIT: "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres "
    "centimeter centimeters inch inches foot feet ft yard yards mile miles mph mg g kg gram grams "
    "kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons ml l liter liters litre "
    "litres gallon gallons cup cups second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros yen rupee rupees percent degree "
    "degrees celsius fahrenheit",
    PRONOUN: "he she they him her them his hers their theirs himself herself themselves",
    FIXED: "a after an and are as at but by calculate can did do does each find for from how i if "
    "in is it of on so that the then there this to was we what when where which who why with you",
}

_DIGIT_BEFORE_UNIT = re.compile(rf"[0-9](?=(?i:{'|'.join(LEXICON[UNIT].split())})\b)")


class Template(NamedTuple):
    """Texts segmented into ``cells`` (word ranges), with the type of each cell."""

    cells: Tokens
    types: np.ndarray


class TemplateWindows(NamedTuple):
    """Sliding windows of ``width`` cells, each with its text index, first cell and template hash."""

    width: int
    template: Template
    owners: np.ndarray
    firsts: np.ndarray
    keys: np.ndarray

    def take(self, rows: np.ndarray) -> TemplateWindows:
        return TemplateWindows(
            self.width, self.template, *(column[rows] for column in self[2:])
        )

    def word_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word index of each window."""
        cells = self.template.cells
        return cells.starts[self.firsts], cells.ends[self.firsts + self.width - 1]

    def slots(self) -> pa.ListArray:
        """Return each window's slot values, from left to right."""
        rows, cell_indices = expand_ranges(
            self.firsts, np.full(len(self.firsts), self.width)
        )
        types = self.template.types[cell_indices]
        values = (
            self.template.cells.hashes[cell_indices] & ~np.uint64(TYPE_BITS) | types
        )
        is_slot = types != FIXED
        return build_list_array(
            values[is_slot].view(np.int64), rows[is_slot], len(self.firsts)
        )


class TemplateBatch:
    """A batch of texts tokenized without case or punctuation, with a slot type for each word.

    Names are detected by capitalization, which may differ between duplicates, so every text has
    two templates. In the *plain* template each word is a cell and names are fixed words. The
    *phrased* template also has name slots, and one slot can span "Mary Jane" or "twenty-five".
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words, is_numeric, is_capitalized, is_adjacent = _tokenize_with_flags(
            decode_texts(texts)
        )
        uncased_types = np.where(is_numeric, NUMBER, FIXED).astype(np.uint64)
        rows, lexicon_indices = lookup_hashes(self.words.hashes, _KNOWN_WORDS)
        uncased_types[rows], is_capitalized[rows] = _KNOWN_TYPES[lexicon_indices], False
        indices = np.arange(len(uncased_types))
        self._plain = Template(
            replace(self.words, starts=indices, ends=indices + 1), uncased_types
        )

        cased_types = np.where(is_capitalized, np.uint64(NAME), uncased_types)
        continues_phrase = (
            is_adjacent
            & (cased_types == np.roll(cased_types, 1))
            & (is_capitalized | (cased_types == NUMBER) & ~is_numeric)
        )
        is_cell_start = (
            indices - np.maximum.accumulate(indices * ~continues_phrase)
        ) % MAX_SLOT_WORDS == 0
        self._phrased = _phrased(self.words, cased_types, is_cell_start)

    def windows(self, width: int) -> Iterator[TemplateWindows]:
        """Yield the windows of both templates. Windows identical in both are emitted once."""
        yield self._keyed(self._plain, width, *self.words.windows(width))
        cells, types = self._phrased
        text_indices, starts = cells.windows(width)
        differs = (
            _count_in_windows(
                (types == NAME) | (cells.ends - cells.starts > 1), starts, width
            )
            > 0
        )
        yield self._keyed(self._phrased, width, text_indices[differs], starts[differs])

    def positions(self, windows: TemplateWindows) -> np.ndarray:
        """Return each window's offset in its text, counting a multi-word name or number as one."""
        cells = self._phrased.cells
        cell_indices = (
            np.searchsorted(cells.starts, windows.word_ranges()[0], "right") - 1
        )
        return cell_indices - cells.bounds[windows.owners]

    def wordings(self, windows: TemplateWindows) -> np.ndarray:
        """Return a hash of each window's literal words, including those in slots."""
        return hash_ranges(self.words.hashes, *windows.word_ranges()).view(np.int64)

    def _keyed(
        self,
        template: Template,
        width: int,
        text_indices: np.ndarray,
        starts: np.ndarray,
    ) -> TemplateWindows:
        is_fixed = template.types == FIXED
        pattern = np.where(is_fixed, template.cells.hashes, template.types)
        keys = hash_ranges(pattern, starts, starts + width).view(np.int64)
        windows = TemplateWindows(width, template, text_indices, starts, keys)
        generic_rows = np.flatnonzero(
            _count_in_windows(is_fixed, starts, width) < MIN_FIXED_WORDS
        )
        windows.keys[generic_rows] += self.wordings(windows.take(generic_rows))
        return windows


def _phrased(words: Tokens, types: np.ndarray, is_cell_start: np.ndarray) -> Template:
    """Build a template whose cells start at the words flagged in ``is_cell_start``.

    A name is keyed by its last word, since a title or the first word of a sentence may precede it.
    """
    starts = np.flatnonzero(is_cell_start)
    ends = np.flatnonzero(np.roll(is_cell_start, -1)) + 1
    values = words.hashes[ends - 1]
    types = types[starts]
    is_compound = (types == NUMBER) & (ends - starts > 1)
    values[is_compound] = hash_ranges(
        words.hashes, starts[is_compound], ends[is_compound]
    )
    return Template(
        Tokens(starts, ends, values, np.searchsorted(starts, words.bounds)), types
    )


def _count_in_windows(flags: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(flags)])
    return prefix_sums[starts + width] - prefix_sums[starts]


def _normalize_text(text: str) -> str:
    """Normalize equivalent Unicode characters and split units from numbers ("5km" to "5 km")."""
    return _DIGIT_BEFORE_UNIT.sub(
        r"\g<0> ", unicodedata.normalize("NFKC", text).replace("ß", "ss")
    )


def _tokenize_with_flags(
    texts: Sequence[str],
) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the words with three boolean masks.

    The masks flag words that start with a digit, words that start with a single uppercase letter,
    and words separated from the previous word by exactly one space or hyphen.
    """
    characters = CodePoints([_normalize_text(text) for text in texts])
    letters = characters.translate(folded_letter_or_digit, np.uint32)
    is_digit, is_upper = (
        characters.translate(predicate, bool)
        for predicate in (str.isdecimal, str.isupper)
    )
    is_number_separator = characters.translate(".,".__contains__, bool)
    is_number_separator &= np.roll(is_digit, 1) & np.roll(is_digit, -1)
    words = Tokens.of_runs(
        letters, (letters > 0) | is_number_separator, characters.offsets
    )
    is_adjacent = np.isin(characters.points[words.starts - 1], [ord(" "), ord("-")])
    is_adjacent &= words.starts - 1 == np.roll(words.ends, 1)
    return (
        words,
        is_digit[words.starts],
        is_upper[words.starts] & ~is_upper[words.starts + 1],
        is_adjacent,
    )


def _hash_lexicon() -> tuple[np.ndarray, np.ndarray]:
    words = _tokenize_with_flags(list(LEXICON.values()))[0]
    order = np.argsort(words.hashes)
    return words.hashes[order], np.repeat(list(LEXICON), words.counts)[order]


_KNOWN_WORDS, _KNOWN_TYPES = _hash_lexicon()
