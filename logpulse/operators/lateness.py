"""How far events come behind the latest event time seen before them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.tables import stored

DELAYS_MINUTES = (0, 1, 5, 10, 30, 60, 360)


def with_latest_before(events: DataFrame, time_col: str, order: Sequence[str], out_col: str = "latest_before") -> DataFrame:
    """Add the greatest ``time_col`` of all rows before each one, null for the first.

    Rows are ordered by ``order``, which must tell them apart.  They are sorted in ranges: each
    range has its own greatest time, carried over to the ranges after it, so no task sees them all.
    """
    ranges = stored(events.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ordered-events")
    tops = ranges.groupBy("__range").agg(F.max(time_col).alias("__top"))  # a row for each range
    carried = tops.select("__range", F.max("__top").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)).alias("__carried"))
    within = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("__within", F.max(time_col).over(within)).join(F.broadcast(carried), "__range")
            .withColumn(out_col, F.greatest("__within", "__carried")).drop("__range", "__within", "__carried"))


def watermark_delay_losses(events: DataFrame, time_col: str, order: Sequence[str],
                           delays_minutes: Sequence[int] = DELAYS_MINUTES) -> DataFrame:
    """For each watermark delay, how many events would come too late for it.

    An event's lag is the latest event time before it less its own.  One row per delay, in any case.
    """
    lag = F.unix_micros("latest_before") - F.unix_micros(time_col)
    late = [F.count(F.when(lag > minutes * 60_000_000, 1)).alias(f"late_{i}") for i, minutes in enumerate(delays_minutes)]
    counts = with_latest_before(events, time_col, order).agg(F.count(F.lit(1)).alias("kept_rows"), *late)
    rows = F.array(*[F.struct(F.lit(minutes).alias("delay_minutes"), F.col(f"late_{i}").alias("late_rows")) for i, minutes in enumerate(delays_minutes)])
    return (counts.select("kept_rows", F.inline(rows))
            .select("delay_minutes", "kept_rows", "late_rows", F.try_divide("late_rows", "kept_rows").alias("late_share")))
