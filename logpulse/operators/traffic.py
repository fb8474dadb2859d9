"""Content-page traffic: filters, day projection, daily counts and rankings.

The batch ranking groups by the *whole request line* and by the day of
month *as written* in the log, so HTTP/1.0 and HTTP/1.1 hits of a page are
separate rows and the same day of different months is one group.  The
URL rewrite, used by the streaming jobs, replaces the request line by the
bare URL so the versions merge.

Aggregations are plain ``groupBy``/``agg``: Spark combines map-side
(partial aggregation) before the shuffle, which also absorbs hot pages.
Top-k uses ``orderBy(...).limit(k)`` (planned as a per-partition top-k and
a single small merge) and per-group top-k uses ``row_number() <= k``,
which Spark plans with a partial group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.requests import (CONTENT_EXTENSIONS, is_content_request, is_content_url,
                                         matched_request_url, request_url)
from logpulse.functions.times import written_day_of_month


def get_request_prefilter(request_col: str = "request"):
    """Conditions every content request meets, in a form Spark pushes into the scan.

    The full-line regex decides; these only let the Parquet reader skip
    row groups and rows that cannot be GET requests.
    """
    request = F.col(request_col)
    return request.isNotNull() & request.startswith("GET ")


def content_filter(df: DataFrame, extensions=CONTENT_EXTENSIONS, request_col: str = "request") -> DataFrame:
    """GET requests for content pages; the request line stays whole.

    One regex evaluation per row decides (see ``content_request_pattern``).
    """
    return df.where(get_request_prefilter(request_col) & is_content_request(request_col, extensions))


def content_urls(df: DataFrame, extensions=CONTENT_EXTENSIONS, request_col: str = "request") -> DataFrame:
    """Content-page GET requests with the request line replaced by its URL."""
    return content_filter(df, extensions, request_col).withColumn(request_col, matched_request_url(request_col))


def record_count(df: DataFrame) -> DataFrame:
    """One row: the number of records, before any cast, validation or filter."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def flatten_record(df: DataFrame, col: str = "record") -> DataFrame:
    """Expand a struct column into top-level columns."""
    return df.select(f"{col}.*")


def batch_preview(df: DataFrame, order_col: str, n: int = 10, batch_col: str = "batch_id") -> DataFrame:
    """The first ``n`` rows of every batch by ``order_col``, ranked 1..n (table form of a batch print)."""
    return top_per_group(df, batch_col, n, [F.col(order_col).asc()])


def with_day_of_month(df: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    return df.withColumn("dayOfMonth", written_day_of_month(timestamp_col))


def day_projection(df: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Every record reduced to (dayOfMonth, request)."""
    return df.select(written_day_of_month(timestamp_col).alias("dayOfMonth"), "request")


def request_classification(df: DataFrame, request_col: str = "request") -> DataFrame:
    """Per distinct request line: its URL, five-character extension and content flag."""
    from logpulse.functions.requests import url_extension
    lines = df.select(request_col).distinct()
    url = request_url(request_col)
    return lines.select(
        F.col(request_col).alias("request"),
        url.alias("url"),
        url_extension(url).alias("extension"),
        is_content_url(url).alias("is_content"),
    )


def daily_request_counts(df: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Rows per (dayOfMonth, request) counting non-null requests, so null lines count 0."""
    return (day_projection(df, timestamp_col)
            .groupBy("dayOfMonth", "request")
            .agg(F.count("request").alias("count")))


def daily_content_counts(df: DataFrame, extensions=CONTENT_EXTENSIONS,
                         timestamp_col: str = "timestamp") -> DataFrame:
    """Content-page hits per (dayOfMonth, whole request line)."""
    return daily_request_counts(content_filter(df, extensions), timestamp_col)


def daily_content_url_counts(df: DataFrame, extensions=CONTENT_EXTENSIONS,
                             timestamp_col: str = "timestamp") -> DataFrame:
    """Content-page hits per (dayOfMonth, bare URL): HTTP versions of a page merge."""
    return (content_urls(df, extensions)
            .select(written_day_of_month(timestamp_col).alias("dayOfMonth"), F.col("request").alias("url"))
            .groupBy("dayOfMonth", "url")
            .agg(F.count(F.lit(1)).alias("count")))


def ranking_order(count_col: str = "count", *tie_break: str):
    """Count descending, then the tie-break columns ascending with nulls first."""
    return [F.col(count_col).desc()] + [F.col(c).asc_nulls_first() for c in tie_break]


def order_by_count(df: DataFrame, tie_break=("dayOfMonth", "request")) -> DataFrame:
    """Global sort by count, largest first; ties broken so the order is total."""
    return df.orderBy(*ranking_order("count", *tie_break))


def top_by_count(df: DataFrame, n: int = 20, tie_break=("dayOfMonth", "request")) -> DataFrame:
    """The first ``n`` rows by count (a top-k, not a full sort)."""
    return order_by_count(df, tie_break).limit(n)


def top_per_group(df: DataFrame, group_col: str, n: int, order, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order``.

    ``row_number() <= n`` lets Spark insert a partial per-partition group
    limit ahead of the shuffle, so a hot group never ships all its rows.
    """
    w = Window.partitionBy(group_col).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def per_day_top_content_pages(counts: DataFrame, n: int = 10) -> DataFrame:
    """Ranks 1..n of request lines within each day, by count then request."""
    ranked = top_per_group(counts.where(F.col("dayOfMonth").isNotNull()), "dayOfMonth", n,
                           [F.col("count").desc(), F.col("request").asc()])
    return ranked.select("dayOfMonth", "rank", "request", "count")
