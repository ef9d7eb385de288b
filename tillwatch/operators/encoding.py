"""Label encoding between strings and integer codes.

MLlib's ``StringIndexer`` collects all labels on the driver, which doesn't scale to high-cardinality
columns such as merchants and transaction numbers. Here the mapping is a distributed lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators.lookup import (
    Lookup,
    compute_salt_counts,
    join_lookups,
    estimate_row_bytes,
)
from tillwatch.schemas import LABEL_COLUMNS
from tillwatch.sinks.tables import SnapshotTable, save_table
from tillwatch.sources.tables import read_table
from tillwatch.workspace import materialize


def label_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``transactions`` per ``column_name`` and non-null ``label`` in a single pass."""
    labels_df = rows.unpivot([], list(columns), "column_name", "label")
    return (
        labels_df.where(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("transactions"))
    )


def codes_by_frequency(counts: DataFrame) -> DataFrame:
    """Add ``code``: 0 for a column's most frequent label, with ties in code point order."""
    return _assign_label_codes(counts, F.desc("transactions"), F.asc("label"))


def codes_by_alphabet(counts: DataFrame) -> DataFrame:
    """Add ``code``: the index of the label within its column, in code point order."""
    return _assign_label_codes(counts, F.asc("label"))


def _assign_label_codes(counts: DataFrame, *order_cols: Column) -> DataFrame:
    """Sort globally, index labels per partition, and offset by the preceding partitions' counts."""
    index_cols = {
        "_slice": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    # Range partition boundaries are sampled, so materialize to give both passes the same partitions.
    ranked_df = materialize(
        counts.orderBy("column_name", *order_cols).withColumns(index_cols)
    )
    group_cols = ["column_name", "_slice"]
    label_count = F.count("*")
    preceding_count = (
        F.sum(label_count).over(Window.partitionBy("column_name").orderBy("_slice"))
        - label_count
    )
    offsets_df = ranked_df.groupBy(*group_cols).agg(
        (preceding_count - F.min("_number")).alias("_shift")
    )
    # Safe to broadcast: there is at most one offset per column and partition.
    joined_df = ranked_df.join(F.broadcast(offsets_df), group_cols)
    return joined_df.select(
        *counts.columns, (F.col("_number") + F.col("_shift")).alias("code")
    )


class LabelCodes:
    """A label encoder backed by a stored table of ``column_name``, ``label`` and ``code``.

    If the table also has ``transactions`` counts, they are used to detect hot keys for salting.
    """

    def __init__(self, rows: DataFrame):
        count_cols = {"transactions"}.intersection(rows.columns)
        self.rows = rows.select("column_name", "label", "code", *count_cols)

    @classmethod
    def from_encoders(cls, encoders_df: DataFrame) -> LabelCodes:
        """Build serving encoders from each column's ``classes`` array, using indices as codes."""
        required_df = encoders_df.where(F.col("column_name").isin(*LABEL_COLUMNS))
        exploded_classes = F.posexplode_outer("classes").alias("code", "label")
        codes = cls(required_df.select("column_name", exploded_classes))
        if missing_cols := [name for name in LABEL_COLUMNS if name not in codes._sizes]:
            raise ValueError(
                f"No label encoder is stored for {', '.join(missing_cols)}"
            )
        return codes

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> LabelCodes:
        """Load the encoders that the serving model was trained with."""
        return cls.from_encoders(read_table(spark, data_dir, "label_encoders"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelCodes:
        return cls(SnapshotTable(spark, path).read())

    def save(self, path: str) -> None:
        save_table(self.rows, path)

    def extended(self, labels_df: DataFrame) -> DataFrame:
        """Return the existing codes with codes appended for unseen labels, flagged as ``added``.

        ``labels_df`` must have distinct ``column_name`` and ``label`` pairs, and may be of any size.
        """
        join_keys = ["column_name", "label"]
        existing_df = self.rows.where(F.col("label").isNotNull())
        offsets_df = existing_df.groupBy("column_name").agg(
            (F.max("code") + 1).alias("length")
        )
        unseen_df = codes_by_alphabet(
            labels_df.select(*join_keys).join(existing_df, join_keys, "left_anti")
        )
        new_codes_df = unseen_df.join(F.broadcast(offsets_df), "column_name", "left")
        return existing_df.selectExpr(
            *join_keys, "bigint(code) AS code", "false AS added"
        ).union(
            new_codes_df.selectExpr(*join_keys, "code + coalesce(length, 0)", "true")
        )

    def encode(
        self, rows: DataFrame, columns: Sequence[str], spread_by: str | Column
    ) -> DataFrame:
        """Replace the labels in ``columns`` with codes. Null or unknown labels become null."""
        return self._translate(rows, columns, "label", "code", spread_by)

    def decode(
        self, rows: DataFrame, columns: Sequence[str], spread_by: str | Column
    ) -> DataFrame:
        """Replace the codes in ``columns`` with labels. Null or unknown codes become null."""
        return self._translate(rows, columns, "code", "label", spread_by)

    def _translate(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        source_col: str,
        target_col: str,
        spread_by: str | Column,
    ) -> DataFrame:
        def build_lookup(name: str) -> Lookup:
            codes_df = self.rows.where(F.col("column_name") == name)
            mapping_df = codes_df.selectExpr(
                f"{source_col} AS `{name}`", f"{target_col} AS `_new_{name}`"
            )
            has_key_counts = (
                source_col == "label" and "transactions" in self.rows.columns
            )
            hot_keys = partial(self._hot_labels_of, name) if has_key_counts else None
            return Lookup(
                mapping_df, name, size=self._sizes.get(name, 0), hot_keys=hot_keys
            )

        # Join the smallest lookups first, so their strings are encoded before any shuffle.
        lookups = sorted(map(build_lookup, columns), key=lambda lookup: lookup.size)
        return join_lookups(rows, *lookups, spread_by=spread_by).selectExpr(
            *(
                f"`_new_{c}` AS `{c}`" if c in columns else f"`{c}`"
                for c in rows.columns
            )
        )

    def _hot_labels_of(self, name: str) -> DataFrame:
        return self._hot_labels.where(F.col("column_name") == name).drop("column_name")

    @cached_property
    def _hot_labels(self) -> DataFrame:
        totals_df = self.rows.groupBy("column_name").agg(
            F.sum("transactions").alias("total")
        )
        row_fraction = F.col("transactions") / F.col("total")
        counts_df = self.rows.join(F.broadcast(totals_df), "column_name")
        return compute_salt_counts(counts_df, ["label"], row_fraction, "column_name")

    @cached_property
    def _sizes(self) -> dict[str, int]:
        size_bytes = F.sum(estimate_row_bytes(self.rows.drop("column_name")))
        return dict(self.rows.groupBy("column_name").agg(size_bytes).collect())
