"""Text ranking reports: one block per ranking, in window order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlines.operators.rankings import ranking_report


def write_reports(reports: DataFrame, path: str, order: tuple[str, ...] = ("window_end",)) -> None:
    """Write report blocks as UTF-8 text part files, blocks in ``order``.

    Each block already ends with a blank line; the text writer adds the final
    newline, so the block is written without its last character. An existing
    folder is left alone and gives an error.
    """
    body = F.expr("substring(report, 1, length(report) - 1)")
    (reports.orderBy(*order).select(body.alias("value"))
     .write.option("encoding", "UTF-8").text(path))


def write_ranking_report(rankings: DataFrame, path: str, key: str = "obj",
                         by: tuple[str, ...] = ("window_end",)) -> None:
    """Write a text block per non-empty ranking, blocks in window order."""
    write_reports(ranking_report(rankings, by, key), path, by)
