"""Running totals and as-of joins over groups too large for one task.

A window processes each group, or the whole table if unpartitioned, in a single task. Instead, rows
are range-partitioned into slices. Each slice evaluates its own window and combines the result with
the aggregate carried over from earlier slices of the same group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.workspace import materialize


def with_preceding_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running ``sums`` within each group, excluding the current row.

    The first row gets zeros. ``order_by`` must be unique within a group. ``totals`` are sums over
    the whole group. Both ``sums`` and ``totals`` map output names to source columns.
    """

    def add(carry: Column, local: Column) -> Column:
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))

    return _scan(df, group_cols, order_by, sums, totals or {}, F.sum, add)


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    join_key: str,
    row_order: tuple[str, str],
    event_order: tuple[str, str],
) -> DataFrame:
    """As-of join: add struct ``event``, the earliest matching event at or after each row's time.

    ``row_order`` and ``event_order`` each name a time column and a unique id, which breaks ties
    between events. Rows and events are unioned and sorted into one timeline, which avoids a
    many-to-many join on hot keys.
    """
    payload_cols = [
        name for name in events.columns if name != join_key and name not in event_order
    ]
    left_df = df.withColumns({"_time": F.col(row_order[0]), "_id": F.col(row_order[1])})
    right_df = events.where(F.col(join_key).isNotNull()).select(
        join_key,
        F.col(event_order[0]).alias("_time"),
        F.col(event_order[1]).alias("_id"),
        F.struct(*event_order, *payload_cols).alias("_event"),
    )
    timeline = left_df.unionByName(right_df, allowMissingColumns=True)
    is_left_row = F.col("_event").isNull()
    latest_first = [F.desc("_time"), is_left_row.asc(), F.asc("_id")]
    with_next_event = _scan(
        timeline, [join_key], latest_first, {"event": "_event"}, {}, F.min, F.least
    )
    return with_next_event.where(is_left_row).drop("_time", "_id", "_event")


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    running: Mapping[str, str],
    totals: Mapping[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate ``running`` over the preceding rows of each group, and ``totals`` over all of it."""
    # Range boundaries are sampled, so materialize to ensure both passes read the same slices.
    sliced = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_group": F.struct(*group_cols) if group_cols else F.lit(0),
            }
        )
    )

    def build_window_aggs(window: WindowSpec) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                name: aggregate(source).over(preceding_frame)
                for name, source in running.items()
            },
            **{
                name: aggregate(source).over(full_frame)
                for name, source in totals.items()
            },
        }

    source_cols = sorted({*running.values(), *totals.values()})
    cross_slice_aggs = build_window_aggs(Window.partitionBy("_group").orderBy("_slice"))
    multi_slice_groups = (
        sliced.groupBy("_slice", "_group")
        .agg(*(aggregate(source).alias(source) for source in source_cols))
        .select(
            "_slice",
            "_group",
            F.struct(
                *(expr.alias(name) for name, expr in cross_slice_aggs.items())
            ).alias("_carry"),
            F.count("*").over(Window.partitionBy("_group")).alias("_slices"),
        )
        .where(F.col("_slices") > 1)
    )
    # The window's own shuffle would hash several slices into one task, and leave others idle.
    one_slice_per_task = sliced.repartitionById(sliced.rdd.getNumPartitions(), "_slice")
    # Each boundary splits at most one group, so at most two rows per slice are broadcast.
    with_carry = one_slice_per_task.join(
        F.broadcast(multi_slice_groups), ["_slice", "_group"], "left"
    )
    carry = F.col("_carry")
    local_aggs = build_window_aggs(
        Window.partitionBy("_slice", "_group").orderBy(*order_by)
    )
    return with_carry.select(
        *df.columns,
        *(combine(carry[name], local_aggs[name]).alias(name) for name in running),
        *(F.coalesce(carry[name], local_aggs[name]).alias(name) for name in totals),
    )
