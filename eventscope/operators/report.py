"""Printable ranking reports, one text block per window.

The block layout is a fixed console format: a rule of 36 '=', a time line, one
line per rank and a closing rule followed by a blank line. The labels are kept
verbatim, in Chinese, because downstream readers of the report parse them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.timefmt import java_timestamp_text

# Fixed report text: the rule line, the time label "时间：" (time, with a
# full-width colon), and the per-rank labels "商品ID=" (item ID) and "浏览量="
# (view count).
RULE = "=" * 36
TIME_LABEL = "时间："
KEY_LABEL = "商品ID="
COUNT_LABEL = "浏览量="


def ranking_report(
    ranked: DataFrame,
    key: str,
    count_col: str,
    shown_time: Column | None = None,
) -> DataFrame:
    """One ``(window_end, report)`` row per window of a ranked top-N table.

    ``ranked`` holds ``window_end, rank, key, count_col`` with a handful of ranks
    per window. ``shown_time`` is the instant printed on the time line (default:
    the window end), rendered like ``java.sql.Timestamp.toString`` in UTC.
    """
    shown = shown_time if shown_time is not None else F.col("window_end")
    per_window = ranked.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct("rank", key, count_col))).alias("rows")
    )
    rank_lines = F.transform(
        "rows",
        lambda r: F.concat(
            F.lit("No"),
            r["rank"].cast("string"),
            F.lit(":  " + KEY_LABEL),
            r[key].cast("string"),
            F.lit("  " + COUNT_LABEL),
            r[count_col].cast("string"),
            F.lit("\n"),
        ),
    )
    report = F.concat(
        F.lit(RULE + "\n" + TIME_LABEL),
        java_timestamp_text(shown),
        F.lit("\n"),
        F.array_join(rank_lines, ""),
        F.lit(RULE + "\n\n"),
    )
    return per_window.select("window_end", report.alias("report"))
