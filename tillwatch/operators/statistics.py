"""Amount statistics and merchant counts used to derive the engineered flags.

They are fitted once on the history and then applied to both batch and streaming rows. Messages are
never scored against statistics of their own micro-batch: a single amount has no standard deviation,
and a merchant seen once is always uncommon.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import late_night
from tillwatch.functions.numbers import flag, sum_where
from tillwatch.operators.lookup import Lookup, join_lookups, estimate_row_bytes
from tillwatch.sinks.tables import UpsertTable, save_table
from tillwatch.workspace import materialize

# A merchant with fewer transactions than this is uncommon.
COMMON_MERCHANT_MIN_TRANSACTIONS = 10

# An amount more than this many sample standard deviations above the mean is unusual.
UNUSUAL_AMOUNT_STDDEVS = 3

PROFILE_KEY = ("scope", "merchant")


def unusual_amount_threshold(mean: Column, stddev: Column) -> Column:
    return mean + UNUSUAL_AMOUNT_STDDEVS * stddev


def amount_features(mean: Column, stddev: Column) -> dict[str, Column]:
    """Return ``amt_zscore`` and ``unusual_amount``; null and 0 when the amounts do not vary."""
    amount = F.col("amt")
    return {
        "amt_zscore": F.try_divide(amount - mean, stddev),
        "unusual_amount": flag(amount > unusual_amount_threshold(mean, stddev)),
    }


def is_uncommon_merchant(merchant: Column, transaction_count: Column) -> Column:
    """Return 1 for a merchant with few or no transactions, and 0 for a common or null merchant."""
    return flag(
        merchant.isNotNull()
        & (F.coalesce(transaction_count, F.lit(0)) < COMMON_MERCHANT_MIN_TRANSACTIONS)
    )


def compute_profile(
    transactions: DataFrame, amounts_per_merchant: bool = False
) -> DataFrame:
    """Compute merchant counts (``scope`` 'merchant') and overall counts and amount moments ('all').

    ``amt_m2`` is the sum of squared deviations from the mean. Unlike a standard deviation, it can
    be merged across profiles.
    """
    amount_count = F.count("amt")
    variance = F.var_pop("amt")
    # If all amounts are equal, use that exact value to avoid floating-point error in the average.
    mean = F.when(variance == 0, F.max("amt")).otherwise(F.avg("amt"))
    moments = [
        F.count("*").alias("transactions"),
        amount_count.alias("amounts"),
        mean.alias("amt_mean"),
        (variance * amount_count).alias("amt_m2"),
    ]
    with_merchant = transactions.where(F.col("merchant").isNotNull())
    by_merchant = with_merchant.groupBy("merchant").agg(
        *(moments if amounts_per_merchant else moments[:1])
    )
    overall = transactions.agg(*moments)
    return by_merchant.select(F.lit("merchant").alias("scope"), "*").unionByName(
        overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )


def merged_moments() -> list[Column]:
    """Return aggregates that merge one or two profile rows as if fitted on their combined data."""
    total_count = F.sum("amounts")
    mean_delta = F.max("amt_mean") - F.min("amt_mean")
    weighted_mean = F.try_divide(
        F.sum(F.col("amounts") * F.col("amt_mean")), total_count
    )
    between_group_m2 = F.try_divide(
        mean_delta * mean_delta * F.min("amounts") * F.max("amounts"), total_count
    )
    return [
        F.sum("transactions").alias("transactions"),
        total_count.alias("amounts"),
        F.when(mean_delta == 0, F.max("amt_mean"))
        .otherwise(weighted_mean)
        .alias("amt_mean"),
        (F.sum("amt_m2") + between_group_m2).alias("amt_m2"),
    ]


def sample_stddev() -> Column:
    """Return a profile row's sample standard deviation, or null for fewer than two amounts."""
    amount_count = F.col("amounts")
    return F.when(amount_count > 1, F.sqrt(F.col("amt_m2") / (amount_count - 1)))


class FeatureStatistics:
    """Stored statistics from :func:`compute_profile`, used to add features to payments."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @classmethod
    def fit(
        cls, transactions: DataFrame, output_path: str | None = None
    ) -> FeatureStatistics:
        """Fit on all ``transactions``. Given ``output_path``, save there and use the saved copy."""
        profile_df = compute_profile(transactions)
        return cls(
            save_table(profile_df, output_path)
            if output_path
            else materialize(profile_df)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureStatistics:
        """Load saved statistics, including any updates upserted by a refresh job."""
        return cls(UpsertTable(spark, path, PROFILE_KEY).read())

    def save(self, path: str) -> None:
        save_table(self.rows, path)

    @property
    def transactions(self) -> int:
        return self._summary.transactions

    @property
    def amounts(self) -> int:
        return self._summary.amounts

    @property
    def mean(self) -> Column:
        return F.lit(self._summary.mean).cast("double")

    @property
    def stddev(self) -> Column:
        return F.lit(self._summary.stddev).cast("double")

    def with_flags(self, payments: DataFrame, spread_by: str | Column) -> DataFrame:
        """Add ``amt_zscore`` and the three flags to rows with time, merchant and amount columns."""
        return self.with_merchant_flag(payments, spread_by).withColumns(
            {
                **amount_features(self.mean, self.stddev),
                "late_night_transaction": late_night(),
            }
        )

    def with_merchant_flag(
        self, payments: DataFrame, spread_by: str | Column
    ) -> DataFrame:
        """Add ``uncommon_merchant``. The lookup holds only common merchants, a small minority."""
        merchant_lookup = Lookup(
            self._common_merchants, "merchant", size=self._summary.common_bytes
        )
        is_uncommon = is_uncommon_merchant(F.col("merchant"), F.col("_merchant_rows"))
        joined = join_lookups(payments, merchant_lookup, spread_by=spread_by)
        return joined.select(*payments.columns, is_uncommon.alias("uncommon_merchant"))

    @cached_property
    def _common_merchants(self) -> DataFrame:
        common_merchants = self.rows.where(_is_common_merchant())
        return common_merchants.select(
            "merchant", F.col("transactions").alias("_merchant_rows")
        )

    @cached_property
    def _summary(self) -> Row:
        overall_stats = {
            "transactions": F.col("transactions"),
            "amounts": F.col("amounts"),
            "mean": F.col("amt_mean"),
            "stddev": sample_stddev(),
        }
        is_overall = F.col("scope") == "all"
        common_bytes = sum_where(
            _is_common_merchant(), estimate_row_bytes(self._common_merchants)
        )
        return self.rows.agg(
            *(
                F.max(F.when(is_overall, value)).alias(name)
                for name, value in overall_stats.items()
            ),
            common_bytes.alias("common_bytes"),
        ).collect()[0]


def _is_common_merchant() -> Column:
    return (F.col("scope") == "merchant") & (
        F.col("transactions") >= COMMON_MERCHANT_MIN_TRANSACTIONS
    )
