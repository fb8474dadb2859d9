"""Reports on how a site is used and which of its pages are broken.

Requests that were delivered twice (equal ``log_id``) count once.  They are cut down to the few
fields a report needs before copies are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.numbers import strict_int, strict_long
from logpulse.functions.once import computed_once
from logpulse.functions.requests import is_content_request, request_url
from logpulse.functions.times import event_time, written_date
from logpulse.operators.visits import visitor


def site_usage_report(logs: DataFrame) -> DataFrame:
    """Requests, visitors, page views, bytes sent and failed requests of each date, and of all (null date).

    The date is the one written in the log.  Requests without one count in the total only, where a
    visitor of several dates counts once.
    """
    rows = computed_once(logs, ["log_id"], {
        "date": written_date("timestamp"), "visitor": visitor(), "viewed": is_content_request("request"),
        "sent": strict_long("bytes"), "failed": strict_int("http_reply").between(400, 599)}).dropDuplicates(["log_id"])
    return (rows.cube("date").agg(
        F.grouping("date").alias("total"), F.count(F.lit(1)).alias("requests"), F.countDistinct("visitor").alias("visitors"),
        F.count_if("viewed").alias("page_views"), F.coalesce(F.sum(F.col("sent").cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias("bytes_sent"),
        F.count_if("failed").alias("failed_requests")).where("total = 1 OR date IS NOT NULL").drop("total"))


def broken_pages(logs: DataFrame) -> DataFrame:
    """URLs whose latest answers are 'not found': since when, how often, and how many visitors they met.

    Only failures after the URL's last good answer (status 200 to 399) count.
    """
    rows = computed_once(logs, ["log_id"], {"url": request_url("request"), "at": event_time("timestamp"), "status": strict_int("http_reply"), "visitor": visitor()})
    rows = rows.where("url != '' AND at IS NOT NULL AND (status = 404 OR status BETWEEN 200 AND 399)")
    good = rows.where("status != 404").groupBy("url").agg(F.max("at").alias("last_good"))
    failed = rows.where("status = 404").dropDuplicates(["log_id"])
    return (failed.join(good, "url", "left").where("last_good IS NULL OR at > last_good").groupBy("url")
            .agg(F.max("last_good").alias("last_good"), F.min("at").alias("broken_since"), F.count(F.lit(1)).alias("failed_requests"),
                 F.countDistinct("visitor").alias("visitors")))
