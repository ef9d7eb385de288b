"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillwatch.session import get_shuffle_partitions
from tillwatch.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.tillwatch.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 4


class Lookup:
    """A lookup table with at most one row per join ``key``, and its estimated size in bytes.

    The size is estimated on first use unless provided. ``rows`` is read more than once, so it
    should be stored, cached or materialized. If key frequencies are known, pass ``hot_keys``, a
    callable returning their materialized :func:`compute_salt_counts`, to skip sampling the facts.
    """

    def __init__(
        self,
        rows: DataFrame,
        *key: str,
        size: int | None = None,
        hot_keys: Callable[[], DataFrame] | None = None,
    ):
        self.rows = rows
        self.key = list(key)
        self.hot_keys = hot_keys
        self._given_size = size

    @cached_property
    def size(self) -> int:
        if self._given_size is not None:
            return self._given_size
        return self.rows.agg(F.sum(estimate_row_bytes(self.rows))).collect()[0][0] or 0


def estimate_fixed_row_bytes(num_columns: int) -> int:
    """Estimate the size in bytes of a row of fixed-width columns in a broadcast hash table."""
    return 32 + 8 * num_columns


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate row size as :func:`estimate_fixed_row_bytes` plus any variable-length data."""
    fixed_bytes = F.lit(estimate_fixed_row_bytes(len(rows.columns))).cast("bigint")
    return sum(
        (
            _estimate_variable_bytes(F.col(field.name), field.dataType)
            for field in rows.schema
        ),
        fixed_bytes,
    )


def join_lookups(
    facts: DataFrame,
    *lookups: Lookup,
    spread_by: str | Column | None,
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to each lookup; ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'.

    Lookups are broadcast while their combined size fits the limit, which avoids shuffling the
    facts. The rest use a salted sort-merge join, which distributes hot and null keys across
    partitions by ``spread_by``, a high-cardinality column. Pass ``spread_by=None`` to skip hot key
    detection and salting when the keys cannot be skewed.
    """
    limit = facts.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    joined = facts
    remaining_bytes = int(limit or DEFAULT_BROADCAST_LIMIT)
    for lookup in lookups:
        if lookup.size <= remaining_bytes:
            joined = joined.join(F.broadcast(lookup.rows), lookup.key, how)
            remaining_bytes -= lookup.size
        elif spread_by is None:
            joined = joined.join(lookup.rows.hint("merge"), lookup.key, how)
        else:
            hot_keys = (
                lookup.hot_keys()
                if lookup.hot_keys
                else _sampled_hot_keys(facts, lookup.key)
            )
            joined = _salted_join(joined, lookup, hot_keys, spread_by, how)
    return joined


def build_key_filter(
    rows: DataFrame, key: str, spread_by: str | None
) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter that keeps a large table's rows whose ``key`` occurs in ``rows``."""
    key_lookup = Lookup(rows.select(key).distinct(), key)
    return lambda df: join_lookups(df, key_lookup, spread_by=spread_by, how="left_semi")


def build_key_or_null_filter(
    rows: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Like :func:`build_key_filter` for a table with unique keys, but keep the null-key row too."""
    key_filter = build_key_filter(rows, key, spread_by=None)
    return lambda df: key_filter(df).unionByName(df.where(F.col(key).isNull()))


def compute_salt_counts(
    keys: DataFrame, key: Sequence[str], share: Column, *kept: str
) -> DataFrame:
    """Return the hash (``_hash``) and salt count (``_pieces``) of each hot key.

    A key is hot if its ``share`` of the rows exceeds a quarter of a shuffle partition. There are
    at most four such keys per partition, so the result is small enough to broadcast. Salt counts
    affect only how the facts are partitioned, never the join result.
    """
    num_salts = F.ceil(
        share * get_shuffle_partitions(keys.sparkSession) * _SALTS_PER_PARTITION
    )
    salt_counts = keys.select(
        *kept, F.xxhash64(*key).alias("_hash"), num_salts.alias("_pieces")
    )
    # Materialize so that both sides of the join use the same salt count for each key.
    return materialize(salt_counts.where(F.col("_pieces") > 1))


def _estimate_variable_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the bytes a value uses beyond its fixed eight-byte slot."""
    zero = F.lit(0).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (
                8 + _estimate_variable_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            zero,
            lambda acc, element: acc
            + 8
            + _estimate_variable_bytes(element, kind.elementType),
        )
        return F.coalesce(array_bytes, zero)
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), zero)
    return zero


def _sampled_hot_keys(facts: DataFrame, key: Sequence[str]) -> DataFrame:
    counts = facts.select(*key).sample(_SAMPLE_FRACTION, seed=0).groupBy(*key).count()
    return compute_salt_counts(
        counts.dropna(), key, F.col("count") / counts.agg(F.sum("count")).scalar()
    )


def _salted_join(
    facts: DataFrame,
    lookup: Lookup,
    hot_keys: DataFrame,
    spread_by: str | Column,
    how: str,
) -> DataFrame:
    num_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        hashed = rows.withColumn("_hash", F.xxhash64(*lookup.key))
        with_salt_counts = hashed.join(F.broadcast(hot_keys), "_hash", "left")
        return with_salt_counts.select(*rows.columns, salt.alias("_salt"))

    # Cast to the fact table's key types, because equal numbers of different types hash differently.
    cast_keys = {
        name: F.col(name).try_cast(facts.schema[name].dataType) for name in lookup.key
    }
    replicated_lookup = with_salt(
        lookup.rows.withColumns(cast_keys),
        F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )
    # Salt with a hash rather than a random number so that task retries partition rows the same way.
    row_hash = F.xxhash64(spread_by)
    # Null keys never match, so they can go to any partition.
    has_null_key = reduce(or_, (F.col(name).isNull() for name in lookup.key))
    salted_facts = with_salt(
        facts, F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*lookup.key, "_salt"], how
    ).drop("_salt")
