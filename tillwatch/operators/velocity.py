"""Card velocity features. A stolen card is typically used in a burst of transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import SECONDS_PER_DAY, epoch_second
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.schemas import TIME
from tillwatch.workspace import materialize

_WINDOW_SECONDS = {"hour": 3600, "day": SECONDS_PER_DAY}
_WINDOW_TOTALS = {
    f"{metric}_last_{window_name}": (metric, seconds)
    for window_name, seconds in _WINDOW_SECONDS.items()
    for metric in ("payments", "amount")
}

VELOCITY_FEATURES = (*_WINDOW_TOTALS, "seconds_since_previous")


def with_card_velocity(transactions: DataFrame) -> DataFrame:
    """Add the card's payment count and total amount over the hour and day before each payment.

    Timestamps are truncated to seconds, and payments in the same second are excluded from each
    other's features. ``seconds_since_previous`` is null if the card has no payment in the
    preceding 24 hours. All features are null if the card number or timestamp is null.
    """
    with_seconds = transactions.withColumn("_second", epoch_second(F.col(TIME)))
    key_cols = ["cc_num", "_second"]
    per_second = (
        with_seconds.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("payments"), F.sum("amt").alias("amount"))
    )
    # A window partition covers one card for two days: at most 172,800 rows, even for a hot key.
    second = F.col("_second")
    event_day = F.floor(second / SECONDS_PER_DAY)
    replicated = per_second.withColumn(
        "_day", F.explode(F.array(event_day, event_day + 1))
    )
    card_window = Window.partitionBy("cc_num", "_day").orderBy(second)

    # Subtract cumulative sums: Spark recomputes sliding frames per row but extends growing frames.
    def sum_older_than(metric: str, seconds: int) -> Column:
        frame = card_window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        return F.coalesce(F.sum(metric).over(frame), F.lit(0))

    gap_seconds = second - F.lag(second).over(card_window)
    features = replicated.select(
        *key_cols,
        "_day",
        *(
            (sum_older_than(metric, 0) - sum_older_than(metric, seconds)).alias(name)
            for name, (metric, seconds) in _WINDOW_TOTALS.items()
        ),
        F.when(gap_seconds <= SECONDS_PER_DAY, gap_seconds).alias(
            "seconds_since_previous"
        ),
    )
    velocity = materialize(features.where(F.col("_day") == event_day).drop("_day"))
    return join_lookups(with_seconds, Lookup(velocity, *key_cols), spread_by="id").drop(
        "_second"
    )
