"""Human-readable Markdown reports, written alongside the tables they summarize."""

from collections.abc import Iterator
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession

from siftmill.sources.files import write_text

LINES_PER_WRITE = 1000


def _format_cell(value: object) -> str:
    if value is None:
        return ""
    text = f"{value:.4f}" if isinstance(value, float) else str(value)
    return " ".join(text.replace("|", r"\|").split())


def markdown_lines(df: DataFrame) -> Iterator[str]:
    """Render all rows of ``df`` as the lines of a Markdown table, fetching one partition at a time."""
    body = (map(_format_cell, row) for row in df.toLocalIterator())
    return (
        f"| {' | '.join(cells)} |"
        for cells in chain([df.columns, ["---"] * len(df.columns)], body)
    )


def write_report(
    spark: SparkSession, path: str, title: str, sections: dict[str, DataFrame | str]
) -> None:
    """Write a report with one section per heading, each containing a table or text."""

    def render_lines() -> Iterator[str]:
        yield f"# {title}"
        for heading, body in sections.items():
            yield f"\n## {heading}\n"
            yield from [body] if isinstance(body, str) else markdown_lines(body)

    write_text(
        spark,
        path,
        ("\n".join(chunk) + "\n" for chunk in batched(render_lines(), LINES_PER_WRITE)),
    )
