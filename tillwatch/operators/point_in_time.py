"""Point-in-time amount and merchant features, using only data from before each payment.

An unpartitioned window would process the whole history in one task. Instead, payments are
range-partitioned into time slices of roughly equal row count. Each payment's statistics combine
the totals of earlier slices with the earlier payments in its own slice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import flag
from tillwatch.functions.times import to_epoch_micros
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.operators.statistics import amount_features, is_uncommon_merchant
from tillwatch.schemas import TIME
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.tables import create_small_dataframe
from tillwatch.workspace import materialize

_SLICES_PER_PARTITION = 4

# Count of non-null amounts, and the sum and sum of squares of their offsets from a reference amount.
_MOMENTS = ("_amounts", "_total", "_squares")


def with_past_features(transactions: DataFrame) -> DataFrame:
    """Add statistics over all strictly earlier payments, and the features derived from them.

    Payments with the same timestamp are excluded from each other's statistics. Rows with a null
    timestamp are dropped.
    """
    timestamped = transactions.where(F.col(TIME).isNotNull())
    reference_amount = _get_reference_amount(timestamped, TIME)
    sliced = _assign_time_slices(timestamped).withColumns(
        _moment_terms(reference_amount, weight=F.lit(1))
    )
    by_merchant = sliced.groupBy("merchant", "_slice")
    totals = materialize(
        by_merchant.agg(F.count("*").alias("payments"), *_sum_moments())
    )
    with_prior_totals = join_lookups(
        sliced, _count_prior_merchant_rows(totals), spread_by="id"
    ).join(F.broadcast(_compute_prior_moments(totals, "_slice")), "_slice", "left")

    # Odd slices hold a single timestamp and need no ordering, so salt them by id to avoid skew.
    salted = with_prior_totals.withColumn(
        "_spread", F.when(F.col("_slice") % 2 == 1, F.col("id"))
    )
    slice_window = Window.partitionBy("_slice", "_spread").orderBy("_micros")
    preceding_frame = slice_window.rangeBetween(Window.unboundedPreceding, -1)
    prior_moments = (
        F.col(f"{name}_before")
        + F.coalesce(F.sum(name).over(preceding_frame), F.lit(0))
        for name in _MOMENTS
    )
    # This window subdivides the previous window's partitions, so it needs no extra shuffle.
    merchant_rank = F.rank().over(
        slice_window.partitionBy("merchant", "_slice", "_spread")
    )
    merchant_rows = (F.col("_merchant_rows_before") + merchant_rank - 1).alias(
        "past_merchant_rows"
    )
    statistics = _statistics_from_moments(reference_amount, *prior_moments)
    with_statistics = salted.withColumns(statistics).select(
        *timestamped.columns, *statistics, merchant_rows
    )
    return with_statistics.withColumns(
        {
            **amount_features(F.col("past_mean"), F.col("past_stddev")),
            "uncommon_merchant": is_uncommon_merchant(
                F.col("merchant"), F.col("past_merchant_rows")
            ),
        }
    )


def compute_prior_amount_stats_by_month(weighted_df: DataFrame) -> DataFrame:
    """Compute the weighted count, mean and sample stddev of the amounts before each ``month``."""
    reference_amount = _get_reference_amount(weighted_df, "month")
    prior_moments = _compute_prior_moments(
        weighted_df.withColumns(_moment_terms(reference_amount, F.col("weight"))),
        "month",
    )
    statistics = _statistics_from_moments(
        reference_amount, *(F.col(f"{name}_before") for name in _MOMENTS)
    )
    return prior_moments.withColumns(statistics).select("month", *statistics)


def _assign_time_slices(timestamped: DataFrame) -> DataFrame:
    """Add the timestamp in epoch microseconds (``_micros``) and its slice index (``_slice``).

    Slice boundaries are timestamp quantiles. Even slices cover the ranges between boundaries, and
    odd slices hold exactly one boundary timestamp. A timestamp with more payments than the target
    slice size always gets its own odd slice.
    """
    df = timestamped.withColumn("_micros", to_epoch_micros(F.col(TIME)))
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = ", ".join(f"{i / num_slices}D" for i in range(1, num_slices))
    quantiles_expr = F.percentile_approx(
        "_micros", F.expr(f"array({probabilities})"), accuracy=50 * num_slices
    )
    (quantiles,) = df.agg(quantiles_expr).first()
    boundaries = F.expr(
        f"array({', '.join(f'{boundary}L' for boundary in sorted(set(quantiles or [0])))})"
    )

    # Binary search for the number of boundaries at or before each payment's timestamp.
    micros = F.col("_micros")
    strides = [2**power for power in reversed(range(num_slices.bit_length()))]
    boundary_count = F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda acc, stride: acc
        + stride * flag(F.get(boundaries, acc + stride - 1) <= micros),
    )
    is_boundary = flag(F.get(boundaries, F.col("_cuts") - 1) == micros)
    return df.withColumn("_cuts", boundary_count).withColumn(
        "_slice", 2 * F.col("_cuts") - is_boundary
    )


def _count_prior_merchant_rows(totals: DataFrame) -> Lookup:
    """Count each merchant's payments before each of its slices.

    Window partitions stay small, with at most one row per slice.
    """
    running_count = F.sum("payments").over(
        Window.partitionBy("merchant").orderBy("_slice")
    )
    prior_counts = totals.where(F.col("merchant").isNotNull()).select(
        "merchant",
        "_slice",
        (running_count - F.col("payments")).alias("_merchant_rows_before"),
    )
    return Lookup(materialize(prior_counts), "merchant", "_slice")


def _compute_prior_moments(df: DataFrame, period_col: str) -> DataFrame:
    """Return one row per period (slice or month) with the summed moments of all earlier periods.

    There are few enough periods to accumulate on the driver.
    """
    prior_moments = []
    running_sums = np.zeros(len(_MOMENTS))
    for period, *moments in sorted(
        df.groupBy(period_col).agg(*_sum_moments()).collect()
    ):
        prior_moments.append((period, *running_sums))
        running_sums += moments
    moment_schema = {f"{name}_before": "double" for name in _MOMENTS}
    return create_small_dataframe(
        df.sparkSession,
        prior_moments,
        {period_col: dict(df.dtypes)[period_col], **moment_schema},
    )


def _get_reference_amount(df: DataFrame, time_col: str) -> float:
    """Return one of the earliest amounts, which every non-empty set of prior amounts includes.

    Shifting by it avoids catastrophic cancellation in the variance, and gives identical amounts a
    standard deviation of exactly zero.
    """
    non_null_amounts = df.where(F.col("amt").isNotNull())
    return non_null_amounts.agg(F.min_by("amt", time_col)).first()[0] or 0.0


def _moment_terms(reference_amount: float, weight: Column) -> dict[str, Column]:
    offset = F.coalesce(F.col("amt") - reference_amount, F.lit(0.0))
    terms = (flag(F.col("amt").isNotNull()), offset, offset * offset)
    return {name: weight * term for name, term in zip(_MOMENTS, terms)}


def _sum_moments() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MOMENTS]


def _statistics_from_moments(
    reference_amount: float, count: Column, total: Column, sum_squares: Column
) -> dict[str, Column]:
    m2 = F.greatest(sum_squares - total * F.try_divide(total, count), F.lit(0.0))
    return {
        "past_amounts": count.cast("bigint"),
        "past_mean": reference_amount + F.try_divide(total, count),
        "past_stddev": F.when(count > 1, F.sqrt(m2 / (count - 1))),
    }
