"""Exact deduplication by merging sorted runs of digests up a binomial tree, all in Spark SQL.

The input partitions are the leaves of the tree. Each sorts its digests into runs, and every round
merges the runs of a few adjacent nodes, keeping one entry per distinct text. Digests are sharded
with a separate merge tree per shard, so runs stay within a few thousand entries and the last round
is as parallel as the first. The texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import ascii_lower, select_texts
from tillwatch.llm.scratch import store

# Each entry tracks the leaves containing its text in a bitmask, which must fit in one bigint.
_NUM_LEAVES = 64


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
    fan_in: int = 4,
    run_length: int = 2048,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose normalised texts are identical.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary
    ``digest``. The smallest id in each group is kept, or the largest with ``keep_largest``. To guard
    against digest collisions, every merge also compares text length and an independent second hash.

    Null and empty texts form one group. Duplicate input rows are each counted and returned.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan_in of at least 2")

    # The smallest rank is kept. Bitwise NOT reverses the order of ids and cannot overflow.
    def apply_sort_order(col_name: str) -> Column:
        return F.bitwise_not(col_name) if keep_largest else F.col(col_name)

    text = F.col("text")
    dedup_key = F.struct(
        digest(text).alias("digest"),
        F.octet_length(text).alias("length"),
        F.xxhash64(text).alias("witness"),
    )
    leaf = F.spark_partition_id() % _NUM_LEAVES
    normalised = select_texts(docs).withColumn("text", normalise(text))
    keyed = store(
        normalised.select("doc_id", dedup_key.alias("key"), leaf.alias("leaf"))
    )
    num_rows, max_node_id = keyed.agg(F.count("*"), F.max("leaf")).first()

    runs = _build_leaf_runs(
        keyed.withColumn("rank", apply_sort_order("doc_id")), num_rows // run_length + 1
    )
    while max_node_id:
        runs = _merge_round(runs, fan_in)
        max_node_id = max_node_id // fan_in

    # Replicate each kept id only to the leaves containing its text. This salts the join for hot keys.
    source_leaves = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_LEAVES - 1)),
        lambda bit: F.getbit("leaves", bit) == 1,
    )
    duplicate_groups = (
        runs.select(F.inline_outer("run"))
        .where(F.col("copies") > 1)
        .select(
            "key",
            apply_sort_order("rank").alias("winner"),
            "copies",
            F.explode(source_leaves).alias("leaf"),
        )
    )
    keep_id = F.coalesce("winner", "doc_id")
    return keyed.join(duplicate_groups.hint("merge"), ["key", "leaf"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "key.digest",
    )


def _build_leaf_runs(keyed: DataFrame, num_shards: int) -> DataFrame:
    """Build a sorted ``run`` per ``shard`` and ``holder``, combining duplicates map-side."""
    entries = keyed.groupBy("leaf", "key").agg(
        F.min("rank").alias("rank"), F.count("*").alias("copies")
    )
    entry = F.struct(
        "key", "rank", "copies", F.expr("shiftleft(1L, leaf)").alias("leaves")
    )
    shard = F.pmod(F.xxhash64("key.digest"), F.lit(num_shards))
    return entries.groupBy(shard.alias("shard"), F.col("leaf").alias("holder")).agg(
        F.sort_array(F.collect_list(entry)).alias("run")
    )


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge the runs of every ``fan_in`` adjacent tree nodes, keeping one entry per key."""
    merged = F.col("merged")
    group_starts = F.col("heads")

    def is_group_start(position: Column) -> Column:
        return ~merged[position]["key"].eqNullSafe(F.get(merged, position - 1)["key"])

    def merge_entry(acc: Column, position: Column) -> Column:
        entry = merged[position]
        updated = acc.withField("copies", acc["copies"] + entry["copies"])
        return updated.withField("leaves", acc["leaves"].bitwiseOR(entry["leaves"]))

    def reduce_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(group_starts, group_index + 1), F.size(merged)) - 1
        combined = F.aggregate(
            F.sequence(start + 1, end), F.get(merged, start), merge_entry
        )
        return F.when(end > start, combined).otherwise(merged[start])

    # Spark sorts structs with a merge sort that detects presorted runs, so this is a k-way merge.
    return (
        runs.groupBy("shard", F.floor(F.col("holder") / fan_in).alias("holder"))
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("merged"))
        .withColumn(
            "heads", F.filter(F.sequence(F.lit(0), F.size(merged) - 1), is_group_start)
        )
        .select("shard", "holder", F.transform(group_starts, reduce_group).alias("run"))
    )
