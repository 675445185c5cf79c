"""Convert text batches to flat arrays of bytes, characters or words. Nulls are treated as empty."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footwatch.llm.arrays import expand_ranges, hash_ranges


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets that delimit each text."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(raw) + 1, raw.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode each text as UTF-8, substituting the replacement character for invalid bytes."""
    return [raw.decode("utf-8", "replace") for raw in to_byte_strings(texts)]


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of texts. Text ``i`` has the tokens ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_runs(
        cls, values: np.ndarray, token_mask: np.ndarray, offsets: np.ndarray
    ) -> Tokens:
        """Build tokens from the maximal runs of ``token_mask``, split at the text ``offsets``."""
        continues_token = np.zeros(len(values) + 1, bool)
        continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
        continues_token[offsets] = False
        starts = np.flatnonzero(token_mask & ~continues_token[:-1])
        ends = np.flatnonzero(token_mask & ~continues_token[1:]) + 1
        hashes = hash_ranges(values, starts, ends)
        return cls(starts, ends, hashes, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first token index of every ``width``-token n-gram in a text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(texts: pa.Array, lower_ascii: bool = False) -> Tokens:
    """Tokenize on ASCII whitespace, optionally lowercasing A to Z."""
    data, offsets = to_byte_buffer(texts)
    if lower_ascii:
        data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    token_mask = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return Tokens.of_runs(data, token_mask, offsets)


class CodePoints:
    """Concatenated code points of a batch of texts, with a newline after each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, np.uint32).astype(np.intp)
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def translate(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        table = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        table[self._alphabet] = [func(chr(code_point)) for code_point in self._alphabet]
        return table.take(self.points)


def folded_letter(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for anything else."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def folded_letter_or_digit(character: str) -> int:
    """Like :func:`folded_letter`, but digits are kept too."""
    return ord(character) if character.isdecimal() else folded_letter(character)
