"""Main-content extraction from HTML pages, using the line-block distribution algorithm.

Stripping the markup yields a sequence of lines, with blank lines inserted between layout sections. Text density is
the sum of line lengths over a sliding window. It rises sharply where the article begins and drops to zero where it
ends.
"""

from collections.abc import Sequence
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hexcast.llm.frames import text_or_empty
from hexcast.llm.html_lines import Line, strip_markup

# Weights for characters outside the `article` or `main` element, and outside the section headed by the title. Each
# applies only if the page has such a section.
_UNMARKED_WEIGHT = 0.1
_UNTITLED_WEIGHT = 0.3


def extract_main_text(
    pages: DataFrame,
    *,
    window: int = 3,
    surge_chars: int = 80,
    min_share: float = 0.4,
    html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's article blocks in order, joined by two newlines. One pass, no shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. A region of nonzero text
    density qualifies as content if some window of `window` lines has at least `surge_chars` characters and the region
    has at least `min_share` of the largest region's text. The largest region, including ties, always qualifies. Null,
    empty and boilerplate-only pages yield an empty string. Malformed markup is parsed best-effort, in linear time.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    @arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        decoded = (source.as_py().decode(errors="replace") for source in sources)
        return pa.array(
            [main_text(html, window, surge_chars, min_share) for html in decoded],
            pa.string(),
        )

    return pages.withColumn("text", extract(text_or_empty(html_col).cast("binary")))


def main_text(html: str, window: int, surge_chars: int, min_share: float) -> str:
    """Return the text within a page's content bounds, excluding lines that are mostly links."""
    lines = strip_markup(html)
    positions, lengths = _weighted_line_lengths(lines, window)
    start, end = find_content_bounds(lengths, window, surge_chars, min_share)
    return "\n\n".join(
        line.text
        for position, line in zip(positions, lines)
        if lengths[position]
        and start - (window + 1 if line.is_title else 0) <= position < end
    )


def find_content_bounds(
    lengths: Sequence[float], window: int, surge_chars: int, min_share: float
) -> tuple[int, int]:
    """Return the start line of the first qualifying text region and the exclusive end line of the last."""
    prefix_sums = [0, *accumulate(lengths)]
    density = [
        sum(lengths[max(line + 1 - window, 0) : line + 1])
        for line in range(len(lengths))
    ]
    regions = [
        list(run)
        for has_text, run in groupby(range(len(density)), key=lambda i: density[i] > 0)
        if has_text
    ]
    if not regions:
        return 0, 0
    region_sizes = [
        prefix_sums[region[-1] + 1] - prefix_sums[region[0]] for region in regions
    ]
    max_size = max(region_sizes)
    content_regions = [
        region
        for region, size in zip(regions, region_sizes)
        if size == max_size
        or (
            size >= min_share * max_size
            and max(density[line] for line in region) >= surge_chars
        )
    ]
    return content_regions[0][0], content_regions[-1][-1] + 1


def _weighted_line_lengths(
    lines: list[Line], window: int
) -> tuple[list[int], list[float]]:
    """Return each line's position and the weighted length at each position, with `window` zeros after each section."""
    text_lines = [line for line in lines if line.own_chars]
    marked_sections = {line.section for line in text_lines if line.section.is_marked}
    titled_sections = {
        line.section
        for line, nxt in pairwise(text_lines)
        if line.is_title and nxt.section is line.section
    }
    positions, lengths = [], []
    for section, section_lines in groupby(lines, key=lambda line: line.section):
        weight = (
            _UNMARKED_WEIGHT
            if marked_sections and section not in marked_sections
            else 1
        )
        weight *= (
            _UNTITLED_WEIGHT
            if titled_sections and section not in titled_sections
            else 1
        )
        for line in section_lines:
            positions.append(len(lengths))
            lengths.append(line.own_chars * weight)
        lengths += [0] * window
    return positions, lengths
