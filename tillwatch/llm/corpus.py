"""Document DataFrame helpers shared by all operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import CHUNK_BYTES
from tillwatch.llm.scratch import store
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.sources.tables import estimate_size_bytes

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_BYTES_PER_TASK = 256 * 1024
_SMALL_BYTES_PER_CORE = 4 * 1024**2


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty.

    Also limits the session's Arrow batch size to a few megabytes, unless it is already set. With
    Spark's default, copies of a single text batch use hundreds of megabytes of off-heap memory.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra_columns,
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small for its scan to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(tasks)
        if tasks > 1 and size < cores * _SMALL_BYTES_PER_CORE
        else df
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def in_fold(fold_index: int, folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``folds``, is ``fold_index``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold_index


def sample_prefilter(
    id_column: str, num_rows: int | Column, sample_size: int
) -> Column:
    """Build a hash filter that keeps about ``4 * sample_size`` rows, or all if there are fewer.

    Without it, sampling would send ``sample_size`` rows from every partition to a single task.
    """
    return (
        F.pmod(F.xxhash64(id_column), F.greatest(F.lit(num_rows), F.lit(1)))
        < 4 * sample_size
    )


def sample_labels(labels: DataFrame, label_column: str, max_examples: int) -> DataFrame:
    """Deterministically sample up to ``max_examples`` rows of ``doc_id`` and ``label_column``.

    Null labels are ignored. If a document has multiple labels, the maximum is used.
    """
    non_null = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), label_column
    ).dropna()
    candidates = non_null.where(
        sample_prefilter("doc_id", non_null.count(), max_examples)
    )
    deduplicated = candidates.groupBy("doc_id").agg(
        F.max(label_column).alias(label_column)
    )
    return deduplicated.orderBy(F.xxhash64("doc_id")).limit(max_examples)


def filter_documents(
    docs: DataFrame, decisions: DataFrame, keep_condition: Column
) -> DataFrame:
    """Filter ``docs`` to rows whose decision satisfies ``keep_condition``, preserving all columns.

    ``decisions`` is an operator's output for these rows. Rows that share an id are deduplicated to
    the one with the greatest text, provided any of them passes. Only rejected and duplicate ids are
    joined, so the text is not shuffled as long as those ids are few enough to broadcast.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.bool_or(keep_condition).alias("stays"), F.count("*").alias("rows")
    )
    flagged_ids = store(decisions_by_id.where(~F.col("stays") | (F.col("rows") > 1)))
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        df = docs.where(F.col("doc_id").isNotNull())
        joined = join_lookups(
            df, Lookup(ids.select("doc_id"), "doc_id"), spread_by=None, how=how
        )
        return joined.select(*columns)

    unique_docs = filter_by_ids(flagged_ids, "left_anti")
    duplicate_ids = flagged_ids.where("stays")
    if duplicate_ids.isEmpty():
        return unique_docs
    max_text_row = F.max_by(F.struct(*columns), F.struct("text")).alias("row")
    deduplicated = (
        filter_by_ids(duplicate_ids, "left_semi").groupBy("doc_id").agg(max_text_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))
