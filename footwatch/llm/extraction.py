"""Extract the main text of web pages using line-block text density.

After markup is stripped, a page is a sequence of lines, with blank lines where the layout changes.
The character count over a sliding window of lines rises sharply where an article begins and drops
to zero where it ends. The text between a rise and the next drop forms a candidate segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, dropwhile, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length

from footwatch.llm.batches import apply_text_udf
from footwatch.llm.markup import Line, ElementContext, strip_markup
from footwatch.llm.tokens import decode_texts

_BLANK_LINE = Line("", 0, ElementContext())
# Minimum length, relative to the longest segment, that distinguishes an article body from a byline.
_MIN_LENGTH_RATIO = 0.25


@dataclass(frozen=True)
class LineBlockExtractor:
    """Configurable main-text extractor based on line-block density.

    A block is ``window`` consecutive lines. The density threshold is ``surge_chars`` characters,
    capped at the length of the page's densest block. A line whose fraction of link text exceeds
    ``max_link_share`` is treated as a menu entry.

    The main segment is the first sufficiently long one at or after the headline, because unmarked
    comments can be longer than the article. The fallback is the longest segment. Other segments are
    kept if they share its containers, or are in a sibling container and have at least ``min_share``
    of its length.
    """

    window: int = 3
    surge_chars: int = 80
    max_link_share: float = 0.7
    min_share: float = 0.5

    def main_text(self, html: str) -> str:
        """Return the article's lines in page order, joined by single spaces."""
        segments = list(
            self._stretches(self._lay_out(self._content(strip_markup(html))))
        )
        if not segments:
            return ""
        longest = max(segments, key=_total_chars)
        from_headline = list(
            dropwhile(lambda segment: not _has_headline(segment), segments)
        )
        min_main_chars = _MIN_LENGTH_RATIO * _total_chars(longest)
        main = next(
            (
                segment
                for segment in from_headline
                if _total_chars(segment) >= min_main_chars
            ),
            longest,
        )
        min_sibling_chars = self.min_share * _total_chars(main)
        selected = (
            s
            for s in segments
            if s in from_headline[:1]
            or _belongs_to_main_content(s, main, _total_chars(s) >= min_sibling_chars)
        )
        return " ".join(line.text for segment in selected for line in segment)

    def _content(self, lines: list[Line]) -> list[Line]:
        """Filter out boilerplate lines. If the page marks up exactly one article, keep only that."""
        candidates = [line for line in lines if not self._is_menu_entry(line)]
        candidates = [
            line for line in candidates if not line.place.buried
        ] or candidates
        candidates = [line for line in candidates if line.place.in_main] or candidates
        article_lines = [line for line in candidates if line.place.article]
        return (
            article_lines
            if len({line.place.article for line in article_lines}) == 1
            else candidates
        )

    def _is_menu_entry(self, line: Line) -> bool:
        is_title = line.place.in_content and line.place.heading
        return (
            line.link_chars > self.max_link_share * _count_visible_chars(line)
            and not is_title
        )

    def _lay_out(self, lines: list[Line]) -> list[Line]:
        """Insert ``window`` blank lines at both ends and between unrelated containers."""
        padding = [_BLANK_LINE] * self.window
        padded_lines: list[Line] = []
        for line in lines:
            if not padded_lines or not _are_adjacent(
                padded_lines[-1].place, line.place
            ):
                padded_lines += padding
            padded_lines.append(line)
        return padded_lines + padding

    def _stretches(self, padded_lines: list[Line]) -> Iterator[list[Line]]:
        """Yield each run of non-empty blocks that reaches the density threshold or has a headline."""
        prefix_sums = [0, *accumulate(len(line.text) for line in padded_lines)]
        block_lengths = [
            end - start for start, end in zip(prefix_sums, prefix_sums[self.window :])
        ]
        threshold = max(min(self.surge_chars, max(block_lengths)), 1)
        for _, run in groupby(
            range(len(block_lengths)), key=lambda i: block_lengths[i] > 0
        ):
            indices = list(run)
            lines = [padded_lines[i] for i in indices if padded_lines[i].text]
            if _has_headline(lines) or any(
                block_lengths[i] >= threshold for i in indices
            ):
                yield lines


def extract_main_text(
    pages: DataFrame, extractor: LineBlockExtractor = LineBlockExtractor()
) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and its length ``n_chars``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are removed. A page that is null or has no article gets an empty string. Rows are
    processed independently and without a shuffle, so duplicate rows are preserved. Existing
    ``text`` and ``n_chars`` columns are overwritten and all others are kept. Empty input gives
    empty output.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            [extractor.main_text(page) for page in decode_texts(html)], pa.string()
        )

    extracted = pages.withColumn(
        "text", apply_text_udf("html", extract_batch, pa.string())
    )
    return extracted.withColumn("n_chars", char_length("text").cast("long"))


def _total_chars(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _has_headline(lines: list[Line]) -> bool:
    return any(line.place.heading == "h1" for line in lines)


def _count_visible_chars(line: Line) -> int:
    """Return the line length, excluding separators such as bars and dots between menu links."""
    if not line.link_chars:
        return len(line.text)
    return (
        sum(
            len(word) + 1
            for word in line.text.split()
            if len(word) > 1 or word.isalnum()
        )
        - 1
    )


def _are_adjacent(previous: ElementContext, current: ElementContext) -> bool:
    """Check whether two lines share an article, or are in the same or directly nested containers."""
    if previous.article or current.article:
        return previous.article == current.article
    return (
        previous.box in (current.box, current.outer_box)
        or previous.outer_box == current.box
    )


def _belongs_to_main_content(
    segment: list[Line], main_segment: list[Line], is_long: bool
) -> bool:
    context = segment[0].place
    return any(
        _are_adjacent(boundary.place, context)
        or (is_long and boundary.place.outer_box == context.outer_box)
        for boundary in (main_segment[0], main_segment[-1])
    )
