"""Approximate aggregates with bounded memory.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``):
  a fixed-size register array per group, merged across partitions.
* Quantiles use ``percentile_approx`` (a mergeable quantile sketch whose
  rank error is about ``1 / accuracy``).
* Heavy hitters use ``approx_top_k``: a frequent-items sketch of fixed size, merged
  across partitions.  It never counts too few, and too many by at most a fixed
  share of all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default relative standard deviation for HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Default accuracy of percentile_approx (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000

# A frequent-items sketch that tracks m values is off by this many m-ths of all rows at most.
SKETCH_ERROR = 5
_DAY_SENTINEL = -1


def approx_distinct(df: DataFrame, group_cols, value_col: str, out_col: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(value_col, rsd).alias(out_col))


def approx_quantiles(df: DataFrame, group_cols, value_col: str, quantiles: dict[str, float],
                     accuracy: int = QUANTILE_ACCURACY, count_col: str | None = None) -> DataFrame:
    """One row per group: the given quantiles of ``value_col`` (values from the data)."""
    probs = list(quantiles.values())
    agg = [F.percentile_approx(value_col, probs, accuracy).alias("__q")]
    if count_col:
        agg.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*group_cols).agg(*agg)
    cols = [F.col(c) for c in group_cols] + ([F.col(count_col)] if count_col else [])
    cols += [F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)]
    return out.select(*cols)


def heavy_hitters(df: DataFrame, key_col: str, n: int, error: float = 0.001,
                  count_col: str = "count") -> DataFrame:
    """Approximate ``n`` heaviest values of the non-null string ``key_col``.

    Returned counts ``c`` satisfy ``true <= c <= true + error * N``; every
    value whose true count exceeds the n-th largest count by more than
    ``error * N`` is returned.  Sorted by estimate, then key.
    """
    tracked = max(n, math.ceil(SKETCH_ERROR / error))
    top = df.select(F.call_function("approx_top_k", F.col(key_col), F.lit(n), F.lit(tracked)).alias("top"))
    return (top.select(F.inline("top")).select(F.col("item").alias(key_col), F.col("count").alias(count_col))
            .orderBy(F.col(count_col).desc(), F.col(key_col).asc()))


def approx_top_day_requests(rows: DataFrame, n: int = 20, error: float = 0.001) -> DataFrame:
    """Approximate top ``n`` (dayOfMonth, request) pairs of content rows.

    The pair is packed into one string key (day, a separator that cannot
    occur in a day number, the request) so the summary is a single column.
    """
    day_text = F.coalesce(F.col("dayOfMonth").cast("string"), F.lit(str(_DAY_SENTINEL)))
    keyed = rows.select(F.concat(day_text, F.lit("|"), F.col("request")).alias("__pair"))
    top = heavy_hitters(keyed, "__pair", n, error)
    day = F.substring_index(F.col("__pair"), "|", 1).cast("int")
    return (top.select(F.when(day != _DAY_SENTINEL, day).alias("dayOfMonth"),
                       F.expr("substr(__pair, instr(__pair, '|') + 1)").alias("request"),
                       F.col("count"))
            .orderBy(F.col("count").desc(), F.col("dayOfMonth").asc_nulls_first(), F.col("request").asc()))
