"""Profile and clean the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.features import is_labelled
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.schemas import TIME
from tillwatch.workspace import materialize


def clean_string_columns(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column and replace empty strings with null."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.expr(f"nullif(trim(`{name}`), '')") for name in string_cols}
    )


def with_removal_reason(transactions: DataFrame) -> DataFrame:
    """Add the ``reason`` for excluding a row from training, or null if the row is retained.

    Valid rows are deduplicated by transaction number, keeping the highest id. Only duplicate keys
    are joined back, so the wide rows are not shuffled as long as those keys can be broadcast.
    """
    invalid_reason = (
        F.when(F.col(TIME).isNull(), "no time")
        .when(F.col("amt").isNull(), "no amount")
        .when(~is_labelled(), "no label")
    )
    duplicate_keys = (
        transactions.where(invalid_reason.isNull() & F.col("trans_num").isNotNull())
        .groupBy("trans_num")
        .agg(F.count("*").alias("_copies"), F.max("id").alias("_last_id"))
        .where(F.col("_copies") > 1)
        .drop("_copies")
    )
    joined = join_lookups(
        transactions, Lookup(materialize(duplicate_keys), "trans_num"), spread_by="id"
    )
    reason = F.coalesce(
        invalid_reason, F.when(F.col("id") < F.col("_last_id"), "superseded")
    )
    return joined.select(*transactions.columns, reason.alias("reason"))


def column_profile(df: DataFrame) -> DataFrame:
    """Count each column's nulls, distinct values, mode occurrences, and empty or padded strings.

    The columns are unpivoted so that one aggregation covers them all. Each data type gets its own
    value column, so nothing is cast to string and numbers compare by value.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes} | {"string"})
    value_cols = [f"{dtype}_value" for dtype in dtypes]
    stack_args = ", ".join(
        f"{position}, "
        + ", ".join(
            f"`{name}`" if col_dtype == dtype else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        )
        for position, (name, col_dtype) in enumerate(df.dtypes)
    )
    unpivoted = df.selectExpr(f"stack({len(df.columns)}, {stack_args})").toDF(
        "position", *value_cols
    )
    value_counts = unpivoted.groupBy("position", *value_cols).count()

    is_null = F.expr(" AND ".join(f"`{value_col}` IS NULL" for value_col in value_cols))
    string_value = F.col("string_value")
    count = F.col("count")
    column_stats = value_counts.groupBy("position").agg(
        F.sum(F.when(is_null, count)).alias("nulls"),
        F.count_if(~is_null).alias("distinct_values"),
        F.max(F.when(~is_null, count)).alias("top_value_rows"),
        F.sum(F.when(string_value == "", count)).alias("empty_values"),
        F.sum(
            F.when(string_value.startswith(" ") | string_value.endswith(" "), count)
        ).alias("padded_values"),
    )
    column_metadata = F.array(
        *(
            F.struct(F.lit(position), F.lit(name), F.lit(dtype == "string"))
            for position, (name, dtype) in enumerate(df.dtypes)
        )
    )
    metadata_df = df.sparkSession.range(1, numPartitions=1).select(
        F.inline(column_metadata)
    )
    return (
        metadata_df.toDF("position", "column_name", "is_text")
        .join(column_stats, "position", "left")
        .fillna(0)
        .withColumns(
            {
                name: F.when(F.col("is_text"), F.col(name))
                for name in ("empty_values", "padded_values")
            }
        )
        .drop("position", "is_text")
    )
