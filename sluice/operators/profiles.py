"""Quick quality profiles at scale: null counts, approximate distincts and quantiles.

Everything is a single aggregate with mergeable partial states (HyperLogLog++
sketches, quantile summaries), so the cost is one pass and a tiny shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.members import AGE, keep_cleanable
from sluice.functions.text import is_ascii_digits

# HyperLogLog++ relative standard deviation; 5% relative error is five deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
DEFAULT_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: exact ``null_count`` and ``approx_distinct`` of non-null values."""
    cols = columns or df.columns
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.approx_count_distinct(c, DISTINCT_RSD).alias(f"d_{c}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"),
                 F.col(f"d_{c}").alias("approx_distinct"))
        for c in cols
    ])
    return wide.select(F.inline(rows))


def valid_age_quantiles(raw: DataFrame, quantiles: list[float] | None = None) -> DataFrame:
    """Approximate quantiles of valid ages among rows that cleaning keeps.

    One row per quantile ``q`` with ``age``; no rows when there is no valid age.
    """
    qs = quantiles or DEFAULT_QUANTILES
    ages = keep_cleanable(raw).where(is_ascii_digits(AGE)).select(F.col(AGE).cast("int").alias("age"))
    summary = ages.agg(F.percentile_approx("age", qs, QUANTILE_ACCURACY).alias("ages"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("ages").alias("age"))
    return summary.where(F.col("ages").isNotNull()).select(F.inline(pairs)).select(
        F.col("q").cast("double"), F.col("age").cast("int")
    )
