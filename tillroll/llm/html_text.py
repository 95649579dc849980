"""Extract the main text of web pages using line-block text density.

A Python UDF strips the markup and returns an array of lines. Spark expressions then sum the line
lengths over a sliding window, counting links and lines from other layout containers as zero. The
sum rises sharply where the article starts and drops to zero where it ends. No shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.arrays import text_slices
from tillroll.llm.columns import let, sanitize_text
from tillroll.llm.html_lines import CONTAINER_TAGS, Element, Line, strip_markup

WINDOW_LINES = 3
# A window is dense if it has at least this fraction of the text in the page's densest window.
DENSITY_THRESHOLD_RATIO = 0.5
# Drop text outside the marked article if the article has a title or over this fraction of the text.
MIN_ARTICLE_RATIO = 0.25

_LINE_FIELDS = {
    "text": pa.string(),
    "length": pa.int64(),
    "container": pa.int32(),
    "tag": pa.string(),
}
_LINES_TYPE = pa.list_(pa.struct(_LINE_FIELDS))


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with each page's article text, one block per line, in page order.

    Character references are decoded and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. Passages tied for the highest density are
    all kept. Rows are processed independently and keep their other columns, so duplicate rows and
    empty tables need no special handling.
    """

    @F.arrow_udf(from_arrow_type(_LINES_TYPE))
    def parse_html(html: pa.Array) -> pa.Array:
        batches = (html[rows].to_pylist() for rows in text_slices(html))
        return pa.concat_arrays(
            [
                pa.array(map(_extract_content_lines, batch), _LINES_TYPE)
                for batch in batches
            ]
        )

    return pages.withColumn(
        text_col, let(parse_html(sanitize_text(html_col)), _extract_article)
    )


def _extract_article(lines: Column) -> Column:
    """Join the lines within the article bounds, skipping those in any zero-density window."""

    def is_in_empty_window(index: Column) -> Column:
        return (
            F.least(
                *(_window_sum(lines, index, -offset) for offset in range(WINDOW_LINES))
            )
            == 0
        )

    def filter_lines(bounds: Column) -> Column:
        return F.filter(
            lines, lambda _, i: i.between(bounds[0], bounds[1]) & ~is_in_empty_window(i)
        )

    return F.array_join(let(_find_article_bounds(lines), filter_lines)["text"], "\n")


def _find_article_bounds(lines: Column) -> Column:
    """Return the first and last line index of the containers that have a dense window.

    The range includes any headings directly before it. Bounds follow containers because a run of
    links can drop the density to zero in the middle of one.
    """
    max_density = F.array_max(F.transform(lines, lambda _, i: _window_sum(lines, i)))
    dense_lines = let(
        DENSITY_THRESHOLD_RATIO * max_density,
        lambda threshold: F.filter(
            lines, lambda _, i: _window_sum(lines, i) >= threshold
        ),
    )
    line_containers = F.transform(
        lines, lambda line: F.when(line["length"] > 0, line["container"])
    )

    def find_first_dense(containers: Column) -> Column:
        dense_containers = F.array_intersect(containers, dense_lines["container"])
        return (F.array_position(containers, F.get(dense_containers, 0)) - 1).cast(
            "int"
        )

    def index_after_non_heading(line: Column, index: Column) -> Column:
        return F.when(~line["tag"].isin("h1", "h2", "h3"), index + 1)

    start = F.array_max(
        F.transform(
            F.slice(lines, 1, find_first_dense(line_containers)),
            index_after_non_heading,
        )
    )
    return F.array(
        F.coalesce(start, F.lit(0)),
        F.size(lines) - 1 - find_first_dense(F.reverse(line_containers)),
    )


def _window_sum(lines: Column, index: Column, offset: int = 0) -> Column:
    """Sum line lengths in the window starting at ``index + offset``, within ``index``'s container."""
    window = (F.get(lines, index + offset + step) for step in range(WINDOW_LINES))
    container = lines[index]["container"]
    return sum(
        F.when(line["container"] == container, line["length"]).otherwise(0)
        for line in window
    )


def _extract_content_lines(page: str) -> list[tuple]:
    """Return the text, length, layout container id and tag of each non-boilerplate line."""
    lines, elements = strip_markup(page)
    root, *descendants = elements
    page_chars = sum(line.plain_chars for line in lines)
    containers: dict[Element, Element | None] = {root: root}
    for element in descendants:
        parent_container = containers[element.parent]
        if parent_container is None or (
            element.is_furniture and not _is_page_wrapper(element, root, page_chars)
        ):
            containers[element] = None
        else:
            containers[element] = (
                element
                if _is_layout_container(element, parent_container)
                else parent_container
            )

    content = _filter_to_marked_article(
        [line for line in lines if containers[line.element]], containers
    )
    element_ids = {element: index for index, element in enumerate(elements)}
    return [
        (
            line.text,
            _content_length(line),
            element_ids[containers[line.element]],
            line.element.tag,
        )
        for line in content
    ]


def _filter_to_marked_article(
    lines: list[Line], containers: dict[Element, Element | None]
) -> list[Line]:
    """Return the lines marked up as the article, or all lines if that markup is unreliable."""
    titles = [
        line for line in lines if line.element.tag == "h1" and line.element.in_article
    ]
    articles = {
        container
        for line in titles
        if (container := containers[line.element]).tag == "article"
    }
    article_lines = [line for line in lines if containers[line.element] in articles]
    if len(article_lines) <= len(titles):
        article_lines = [line for line in lines if line.element.in_article]
    if not titles and sum(
        map(_content_length, article_lines)
    ) <= MIN_ARTICLE_RATIO * sum(map(_content_length, lines)):
        return lines
    preceding = lines[: lines.index(article_lines[0])]
    return [
        line for line in preceding[-1:] if line.element.tag == "h1" and not titles
    ] + article_lines


def _is_page_wrapper(element: Element, root: Element, page_chars: int) -> bool:
    """Return whether an element flagged as boilerplate actually wraps the main content.

    Some pages put everything inside a form, or name their wrapper after its sidebar.
    """
    has_content = element.has_title and element.lines > 1 and element.chars > root.chars
    is_likely_wrapper = (
        element.tag == "form" or element.has_article or 2 * element.chars > page_chars
    )
    return (
        has_content
        and is_likely_wrapper
        and (element.tag == "form" or element.tag in CONTAINER_TAGS)
    )


def _is_layout_container(element: Element, parent_container: Element) -> bool:
    """Return whether an element starts a new layout container. Subsections of an article don't."""
    if element.tag == "article":
        return True
    in_article = parent_container.tag == "article" or (
        element.tag == "section" and parent_container.has_own_title
    )
    return element.tag in CONTAINER_TAGS and element.lines > 1 and not in_article


def _content_length(line: Line) -> int:
    """Return a line's non-link length, or 0 if it is mostly links. Titles count in full."""
    if line.element.tag == "h1":
        return len(line.text)
    return line.plain_chars if 3 * line.plain_chars >= len(line.text) else 0
