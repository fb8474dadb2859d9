"""Visits: what each client host requested without a longer break.

All of a host's requests in one slot of the clock as long as the greatest break belong to
one visit.  Requests are shuffled once, by host and slot, which spreads a busy host over the
clock, and are folded into slots there.  What is then sorted per host is one row per slot.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.once import computed_once
from logpulse.functions.requests import is_content_request, matched_request_url
from logpulse.functions.times import event_time

GAP_MINUTES = 30


def visitor(host: str = "host"):
    """Column: the host, the same for all spellings that differ in the case of ASCII letters only."""
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def visitor_requests(logs: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``host, event_time, log_id, page, slot``: each request once, with the URL if it asks for a content page.

    Requests without a host or a readable time are left out.  Records with the same ``log_id`` are copies,
    so they meet in the partition of their host and slot, and grouping by both needs no other shuffle.
    """
    page = F.when(is_content_request("request"), matched_request_url("request"))
    rows = computed_once(logs, ["log_id"], {"host": visitor(), "event_time": event_time("timestamp"), "page": page})
    slot = F.floor(F.unix_micros("event_time") / F.lit(gap_minutes * 60_000_000))
    return (rows.where("host IS NOT NULL AND event_time IS NOT NULL")
            .select("host", "event_time", "log_id", "page", slot.alias("slot"))
            .repartition("host", "slot").dropDuplicates(["host", "slot", "event_time", "log_id"]))


def _slots(requests: DataFrame, gap_minutes: int) -> DataFrame:
    """One row per host and slot, with the number of the host's visit it belongs to."""
    view = F.when(F.col("page").isNotNull(), F.struct("event_time", "log_id", "page"))
    slots = requests.groupBy("host", "slot").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count(F.lit(1)).alias("requests"),
        F.count("page").alias("content_pages"), F.min(view)["page"].alias("entry_page"), F.max(view)["page"].alias("exit_page"))
    earlier = Window.partitionBy("host").orderBy("start")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(earlier))
    return (slots.withColumn("begins", F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("int"))
            .withColumn("visit", F.sum("begins").over(earlier)))


def visitor_sessions(logs: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: its time, requests, content pages, and the first and last of them.

    A visit goes on as long as each request comes at most ``gap_minutes`` after the one before.
    """
    viewed = F.when(F.col("content_pages") > 0, F.col("start"))
    return (_slots(visitor_requests(logs, gap_minutes), gap_minutes).groupBy("host", "visit")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("requests").alias("requests"),
                 F.sum("content_pages").alias("content_pages"),
                 F.min_by("entry_page", viewed).alias("entry_page"), F.max_by("exit_page", viewed).alias("exit_page"))
            .drop("visit"))


def page_flow(logs: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """How often each content page leads to each other one within a visit, or to none (null).

    ``share`` is the part of the page's views that ``next_page`` follows.
    """
    requests = visitor_requests(logs, gap_minutes)
    within = Window.partitionBy("host", "slot").orderBy("event_time", "log_id")
    steps = requests.where("page IS NOT NULL").select("page", F.lead("page").over(within).alias("next_page")).where("next_page IS NOT NULL")
    across = Window.partitionBy("host", "visit").orderBy("start")
    last = (_slots(requests, gap_minutes).where("content_pages > 0")
            .select(F.col("exit_page").alias("page"), F.lead("entry_page").over(across).alias("next_page")))
    views = steps.union(last).groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("views"))
    all_views = F.sum("views").over(Window.partitionBy("page"))
    return views.select("page", "next_page", "views", (F.col("views") / all_views).alias("share"))
