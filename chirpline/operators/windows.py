"""Event-time windows over publish time, the lateness rule, and per-window top-N.

Windows are ``[start, start + length)`` aligned to the epoch.  A message counts in a
window only when it was received no later than the window's end plus the allowed
delay; this is the same rule a watermark applies in the streaming jobs, stated on
the consumer's clock so batch and stream agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def minutes(n: int | float) -> str:
    return f"{int(round(n * 60))} seconds"


def assign_windows(df: DataFrame, time_col: str, length_min: float, slide_min: float | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for every window holding ``time_col``.

    A row falls into length/slide windows when slide <= length.  When the slide is
    longer than the window, windows start every ``slide`` minutes and rows after
    ``start + length`` fall in no window and are dropped.
    """
    slide_min = slide_min or length_min
    if slide_min <= length_min:
        if slide_min == length_min:
            w = F.window(time_col, minutes(length_min))
        else:
            w = F.window(time_col, minutes(length_min), minutes(slide_min))
        return df.withColumn("_w", w).select(
            "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
        ).drop("_w")
    tumbling = df.withColumn("_w", F.window(time_col, minutes(slide_min)))
    end = F.col("_w.start") + F.expr(f"INTERVAL {int(round(length_min * 60))} SECONDS")
    return (
        tumbling.where(F.col(time_col) < end)
        .select("*", F.col("_w.start").alias("window_start"), end.alias("window_end"))
        .drop("_w")
    )


def on_time(received_col: str = "received_at", delay_seconds: int = 0) -> Column:
    """True when the message arrived no later than its window's end plus the delay."""
    deadline = F.col("window_end") + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return F.col(received_col) <= deadline


def count_in_windows(occurrences: DataFrame, length_min: float, slide_min: float | None = None,
                     delay_seconds: int = 0, key: str = "hashtag") -> DataFrame:
    """Occurrences per window and key, counting only on-time messages.

    Where windows overlap, occurrences are counted once per slide, together with how many of
    its windows they missed, and these few counts are added up into the windows.
    """
    length, slide = int(round(length_min * 60)), int(round((slide_min or length_min) * 60))
    if slide >= length or length % slide:
        windowed = assign_windows(occurrences, "publish_time", length_min, slide_min)
        return windowed.where(on_time(delay_seconds=delay_seconds)).groupBy("window_start", "window_end", key).agg(F.count(F.lit(1)).alias("count"))
    seconds = lambda n: F.make_dt_interval(secs=F.lit(slide) * n)
    pane_end = F.col("pane.end")
    late = F.unix_micros("received_at") - F.unix_micros(pane_end) - F.lit(int(delay_seconds) * 1_000_000)
    # A slide lies in length / slide windows; the first one ends with the slide itself.
    missed = F.greatest(F.lit(0), F.ceil(late / F.lit(slide * 1_000_000))).alias("missed")
    panes = (
        occurrences.select(key, "received_at", F.window("publish_time", f"{slide} seconds").alias("pane")).select(key, "pane", missed)
        .where(F.col("missed") < length // slide).groupBy("pane", "missed", key).agg(F.count(F.lit(1)).alias("n"))
    )
    ends = panes.select(key, "n", "pane", F.explode(F.sequence("missed", F.lit(length // slide - 1).cast("long"))).alias("later"))
    end = pane_end + seconds(F.col("later"))
    return (
        ends.select(key, "n", end.alias("window_end")).groupBy("window_end", key).agg(F.sum("n").alias("count"))
        .select((F.col("window_end") - F.expr(f"INTERVAL {length} SECONDS")).alias("window_start"), "window_end", key, "count")
    )


def top_n_per_window(counts: DataFrame, n: int = 10, key: str = "hashtag") -> DataFrame:
    """Keep at most ``n`` keys with the highest counts per window; ties broken by key.

    ``row_number() <= n`` plans as a WindowGroupLimit before and after the exchange,
    so each task forwards at most n rows per window.
    """
    order = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col(key).asc())
    return counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")


def stamp_hashtag_counts(top: DataFrame) -> DataFrame:
    """Result rows: hashtag, count, and the window's last millisecond as timestamp."""
    last_ms = F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")
    return top.select("hashtag", F.col("count").cast("bigint").alias("count"), last_ms.alias("timestamp"))


def format_hashtag_counts(top: DataFrame) -> DataFrame:
    """``top`` with text lines ``hashtag,count,time``; time is the window's last millisecond, seconds precision, UTC."""
    last_ms = F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")
    text_time = F.date_format(last_ms, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return top.withColumn("line", F.concat_ws(",", F.col("hashtag"), F.col("count").cast("string"), text_time))


def window_label(prefix: str = "part") -> Column:
    """Folder label of a window, dated so labels never repeat across days."""
    fmt = "yyyyMMdd'T'HHmmss'Z'"
    return F.concat(
        F.lit(prefix + "-"), F.date_format("window_start", fmt), F.lit("-"), F.date_format("window_end", fmt)
    )
