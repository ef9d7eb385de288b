"""Aggregations shared by reports and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.features import is_labelled

STATE_TOTALS = ("cardholders", "merchants", "fraudulent_transactions")


def summarise_states(transactions: DataFrame) -> DataFrame:
    """Count non-null card and merchant values (not distinct) and sum the fraud labels per state."""
    totals = [F.count("cc_num"), F.count("merchant"), F.sum("is_fraud")]
    return transactions.groupBy("state").agg(*totals).toDF("state", *STATE_TOTALS)


def fraud_counts() -> list[Column]:
    """Return aggregates that count all ``transactions``, ``labelled`` rows and ``frauds``."""
    return [
        F.count("*").alias("transactions"),
        F.count_if(is_labelled()).alias("labelled"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
    ]


def fraud_rate() -> Column:
    """Return the fraud rate among labelled rows from :func:`fraud_counts`; null if there are none."""
    return F.try_divide("frauds", "labelled").alias("fraud_rate")
