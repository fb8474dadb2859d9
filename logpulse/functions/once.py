"""Evaluate expensive column expressions once per row, even under later filters.

Catalyst pushes a filter below the projection that defines the columns it
tests, copying those columns' expressions into the filter; a parse then
runs once in the filter and again in the projection (more when several
conditions use it).  Emitting the columns through a one-element
``inline`` (a Generate node) keeps later filters above the expressions,
so each is computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep, columns: dict[str, Column]) -> DataFrame:
    """``df.select(*keep, **columns)`` with each new column computed once per row."""
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(struct)))
