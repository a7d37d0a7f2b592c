"""Extract the main text of web pages using line-based text density.

Once markup is stripped, text length summed over a sliding window of lines peaks in prose and drops
to zero in the gaps between layout regions. The main content starts at the first dense run after the
page title and ends at the gap after the last run that continues it. A block's class and id only
affect the weight of its text.
"""

from collections import defaultdict
from dataclasses import replace
from itertools import accumulate, groupby
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from refillbook.llm.html_lines import (
    ARTICLE,
    DOUBTED,
    HALF_DOUBTED,
    MAIN,
    UNMARKED,
    Box,
    Element,
    Line,
    split_identifier,
    extract_page_lines,
)
from refillbook.llm.ragged import as_list
from refillbook.llm.tasks import make_text_udf

# Outside an article, lines above this link density are treated as menu entries with zero length.
_MENU_LINK_SHARE = 0.6
# Score multipliers for selecting the main content, by a run's heading and by its semantic markup.
_HEADING_WEIGHTS = {"h1": 200, "h2": 10}
_MARK_WEIGHTS = {UNMARKED: 1, MAIN: 4, ARTICLE: 8}


class DensityThreshold(NamedTuple):
    """The sliding ``window`` size in lines, and the thresholds for a window to count as dense.

    A window's sum must reach ``share`` of the highest sum. After a title, reaching ``characters``
    is also enough, so that an article is not skipped in favour of a longer notice.
    """

    window: int = 3
    share: float = 0.5
    characters: int = 250


class LineRun(NamedTuple):
    """The ``lines`` between two gaps, and their highest window sum."""

    lines: range
    peak: float


def window_sums(lengths: list[int], window: int) -> list[int]:
    """Return the sliding-window sums of ``lengths``, including partial windows at both ends."""
    prefix_sums = list(accumulate([0] * window + lengths + [0] * (window - 1)))
    return [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window:])
    ]


def split_at_gaps(lengths: list[int], window: int) -> list[LineRun]:
    """Split lines, given by their lengths, into runs separated by windows with no text."""
    sums, runs = window_sums(lengths, window), []
    for has_text, group in groupby(range(len(sums)), lambda end: sums[end] > 0):
        if has_text:
            ends = list(group)
            runs.append(
                LineRun(
                    range(ends[0], ends[-1] - window + 2),
                    max(sums[end] for end in ends),
                )
            )
    return runs


def _length(line: Line) -> int:
    if line.at.mark == ARTICLE:
        return len(line.text)
    return (
        0
        if line.linked > _MENU_LINK_SHARE * len(line.text)
        else len(line.text) - line.linked
    )


def _is_title_candidate(title: Element, text: Element) -> bool:
    """Check whether a title can belong to a text, ruling out a site name in the page header."""
    is_scoped = title.container_tag in ("article", "main") and title.mark >= text.mark
    is_in_scope = not is_scoped or title.container == text.container
    return is_in_scope and (title.weight > DOUBTED or title.weight >= text.weight)


class _TextDensityProfile:
    """A page's lines, their weighted lengths, and the resulting runs."""

    def __init__(self, lines: list[Line], threshold: DensityThreshold):
        self.lines, self.surge = lines, threshold
        self.lengths = [
            ceil(_length(line) * line.at.weight) if line.text else 0 for line in lines
        ]
        is_menu = (
            bool(line.text and not length) for line, length in zip(lines, self.lengths)
        )
        self.menu_lines = list(accumulate(is_menu, initial=0))
        self.runs = split_at_gaps(self.lengths, threshold.window)

    def prose(self, run: LineRun, after_idx: int = -1) -> list[int]:
        """Return a run's non-empty body line indices after ``after_idx``, else all non-empty ones."""
        non_empty = [i for i in run.lines if self.lengths[i]]
        return [
            i for i in non_empty if i > after_idx and not self.lines[i].at.heading
        ] or non_empty

    def heart(self, run: LineRun, after_idx: int = -1) -> Element:
        """Return the element of the run's prose line with the most weighted non-link text."""
        lines = [self.lines[i] for i in self.prose(run, after_idx)]
        return max(
            lines, key=lambda line: (len(line.text) - line.linked) * line.at.weight
        ).at

    def title_of(self, run: LineRun, prev_title_idx: int) -> int:
        """Return the line index of a run's own title, else ``prev_title_idx`` if eligible, else -1.

        A leading h2 also counts as the run's title if a menu separates it from the previous title.
        """
        h1_indices = (
            i for i in run.lines if self.lengths[i] and self.lines[i].at.heading == "h1"
        )
        title_idx = next(h1_indices, prev_title_idx)
        start = run.lines[0]
        if title_idx < 0 or not _is_title_candidate(
            self.lines[title_idx].at, self.heart(run, title_idx)
        ):
            return -1
        follows_menu = self.menu_lines[title_idx] < self.menu_lines[start]
        return (
            start
            if follows_menu and self.lines[start].at.heading == "h2"
            else title_idx
        )

    def anchor(self) -> tuple[LineRun, int] | None:
        """Return the run most likely to be the main content, and its title's line index or -1.

        A title applies to the following runs up to the first dense one, since a byline or lead may
        come in between. Text in a suspected boilerplate box needs a title or a minimum length.
        """
        max_peak = max((run.peak for run in self.runs), default=0)
        best_score, best, pending_title_idx = 0, None, -1
        for run in self.runs:
            title_idx = self.title_of(run, pending_title_idx)
            prose_indices, main_element = self.prose(run, title_idx), self.heart(
                run, title_idx
            )
            prose_length = sum(self.lengths[i] for i in prose_indices)
            has_title = title_idx >= 0 and not main_element.heading
            heading = "h1" if has_title else self.lines[run.lines[0]].at.heading
            heading_weight = (
                1 if main_element.heading else _HEADING_WEIGHTS.get(heading, 1)
            )
            score = prose_length * _MARK_WEIGHTS[main_element.mark] * heading_weight
            is_eligible = (
                main_element.weight > DOUBTED
                or prose_length >= DOUBTED * self.surge.characters
            )
            if (has_title or is_eligible) and score > best_score:
                best_score, best = score, (run, title_idx)
            if title_idx >= 0 and main_element.weight > DOUBTED:
                # A single paragraph may be a long lead, so require twice as many characters.
                min_chars = self.surge.characters * (1 if len(prose_indices) > 1 else 2)
                is_dense = not main_element.heading and run.peak >= min(
                    self.surge.share * max_peak, min_chars
                )
                pending_title_idx = -1 if is_dense else title_idx
        return best

    def content(self, anchor: LineRun, title_idx: int) -> list[Line]:
        """Return the lines from the title to the gap after the last run that continues the anchor.

        Text continues the anchor if it is in the same semantic container or, if there is none, at
        the same DOM location or in another section of the same series. A run with the same layout
        also continues it, but must be dense if the anchor's element also holds the title. Lines
        inside a gap are included only if they share the anchor's DOM location.
        """
        main_element = self.heart(anchor, title_idx)
        locations = {self.lines[i].at.place for i in self.prose(anchor, title_idx)}

        def is_continuation(element: Element) -> bool:
            if main_element.container:
                return element.container == main_element.container
            return element.place in locations or (
                element.series == main_element.series
                and element.section != main_element.section
            )

        has_separate_title = (
            title_idx >= 0 and self.lines[title_idx].at.look != main_element.look
        )
        min_peak = 0 if has_separate_title else self.surge.share * anchor.peak
        content_indices = [title_idx] * (title_idx >= 0)
        for run in self.runs:
            if self.heart(run).look == main_element.look and run.peak >= min_peak:
                content_indices += [
                    i
                    for i in self.prose(run)
                    if self.lines[i].at.look == main_element.look
                ]
            content_indices += [
                i
                for i in run.lines
                if self.lengths[i] and is_continuation(self.lines[i].at)
            ]
        first, last = min(content_indices), max(*content_indices, anchor.lines[-1])
        preceding = (
            [i for i in range(first) if self.lengths[i]][-1:] if title_idx < 0 else []
        )
        if preceding and self.lines[preceding[0]].at.heading in _HEADING_WEIGHTS:
            first = preceding[0]
        indices_in_runs = {i for run in self.runs for i in run.lines}
        text_lines = [
            (i, self.lines[i]) for i in range(first, last + 1) if self.lines[i].text
        ]
        return [
            line
            for i, line in text_lines
            if i in indices_in_runs or line.at.place in locations
        ]


def _is_content_box(
    box: Box, lines: list[Line], peak: float, threshold: DensityThreshold
) -> bool:
    """Check whether a box inside the content is dense enough or is a section with a heading."""
    lengths = [len(line.text) - line.linked for line in lines]
    if lines and lines[0].at.heading and any(lengths[1:]):
        id_matches_heading = box.id_words and box.id_words == split_identifier(
            lines[0].text
        )
        if box.own_weight == HALF_DOUBTED or id_matches_heading:
            return True
    return (
        box.own_weight * max(window_sums([*lengths, 0], threshold.window))
        >= threshold.share * peak
    )


def _remove_boilerplate(
    lines: list[Line], main_element: Element, peak: float, threshold: DensityThreshold
) -> list[Line]:
    """Drop non-content boxes. Boxes enclosing ``main_element`` are kept regardless of class or id."""
    lines_by_box, is_content = defaultdict(list), {None: True}
    for line in lines:
        lines_by_box[line.at.box].append(line)

    def get_unclassified_boxes(box: Box | None) -> list[Box]:
        chain = []
        while box not in is_content:
            chain.append(box)
            box = box.outer
        return chain[::-1]

    is_content |= dict.fromkeys(get_unclassified_boxes(main_element.box), True)
    for line in lines:
        for box in get_unclassified_boxes(line.at.box):
            is_content[box] = is_content[box.outer] and _is_content_box(
                box, lines_by_box[box], peak, threshold
            )
    return [line for line in lines if is_content[line.at.box]]


def extract_page_text(
    html: str, threshold: DensityThreshold = DensityThreshold()
) -> str:
    """Extract the main text of a single page, with one line per block."""
    profile = _TextDensityProfile(extract_page_lines(html, threshold.window), threshold)
    if not (anchor := profile.anchor()):
        return ""
    run, title_idx = anchor
    main_element = profile.heart(run, title_idx)
    if title_idx >= 0:
        # Keep the title regardless of its enclosing box's class or id.
        line = profile.lines[title_idx]
        profile.lines[title_idx] = line._replace(at=replace(line.at, box=None))
    lines = _remove_boilerplate(
        profile.content(run, title_idx),
        main_element,
        run.peak / main_element.weight,
        threshold,
    )
    return "\n".join(line.text for line in lines)


def extract_main_text(
    pages: DataFrame, threshold: DensityThreshold = DensityThreshold()
) -> DataFrame:
    """Add a ``text`` column with the main content of each row's ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed
    blocks are joined with newlines. If several runs tie for the best score, the first is used.

    Null, empty and boilerplate-only pages produce an empty string. Pages of any length and nesting
    depth are processed in full, in linear time. Duplicate rows are preserved, an existing ``text``
    column is overwritten, and empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, threshold) for html in as_list(html_batch)],
            pa.string(),
        )

    return pages.withColumn(
        "text", make_text_udf(pages.sparkSession, extract_batch, "string")("html")
    )
