"""Read and parse labelled transactions from CSV export files.

An export has a header and one record per line. Fields are comma-delimited and may be double-quoted.
Quotes are escaped by doubling, and backslashes are literal. The unnamed first field is the row ``id``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import CLOCK_PATTERN, DATE_PATTERN
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.operators.once import with_column_once
from tillwatch.operators.running import with_preceding_sums
from tillwatch.schemas import TIME, TRANSACTION_SCHEMA, to_ddl
from tillwatch.sinks.tables import save_table
from tillwatch.sources.tables import Pace, file_stream_options, read_table
from tillwatch.workspace import materialize

HEADER_PREFIX = f",{TIME},"

_PARSER_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "refused"}

_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# Required format for each type. Spark's casts alone would also accept '7.0E+15', 'NaN' or ' 1'.
_VALUE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    "date": DATE_PATTERN,
    "timestamp_ntz": f"{DATE_PATTERN} {CLOCK_PATTERN}",
}
_FIELD_PATTERNS = {
    "string": _ANY_FIELD_PATTERN,
    **{
        dtype: f'(?:{pattern}|"{pattern}"|""|)'
        for dtype, pattern in _VALUE_PATTERNS.items()
    },
}

_ANY_RECORD_PATTERN = rf"\A{','.join([_ANY_FIELD_PATTERN] * len(TRANSACTION_SCHEMA))}\z"
_TYPED_RECORD_PATTERN = (
    rf"\A{','.join(_FIELD_PATTERNS[dtype] for dtype in TRANSACTION_SCHEMA.values())}\z"
)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into ``line_id``, ``file_name`` and ``line`` columns.

    Lines are numbered consecutively in file name order, regardless of how Spark splits the files.
    This requires a first pass to count the lines in each input split.
    """
    text_df = spark.read.option("recursiveFileLookup", "true").text(path)
    # Materialize because a second scan might split the files differently.
    lines = materialize(
        _select_lines(
            text_df,
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS n",
        )
    )
    block_keys = ["file_name", "block"]
    block_sizes = lines.groupBy(*block_keys).agg(
        F.count("*").alias("lines"), F.min("n").alias("first")
    )
    block_starts = with_preceding_sums(
        block_sizes, [], [F.asc(name) for name in block_keys], {"earlier": "lines"}
    )
    offsets = Lookup(
        materialize(block_starts.selectExpr(*block_keys, "earlier - first AS shift")),
        *block_keys,
    )
    joined = join_lookups(lines, offsets, spread_by=None)
    return joined.selectExpr("n + shift AS line_id", "file_name", "line")


def read_export_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    """Read lines from ``csv_path`` if given, otherwise from the ``export_lines`` table."""
    if csv_path:
        return read_export_files(spark, csv_path)
    return read_table(spark, data_dir, "export_lines", spread=True)


def stream_export_files(
    spark: SparkSession, folder: str, trigger: Pace = Pace()
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from CSV files as they arrive in ``folder``."""
    return _select_lines(
        spark.readStream.options(**file_stream_options(trigger)).text(folder)
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the 23 typed transaction columns and a rejection ``reason``.

    Empty lines and headers are skipped wherever they appear. ``reason`` is null for valid lines.
    The raw text is retained only for invalid lines.
    """
    line = F.col("line")
    records = lines.where((line != "") & ~line.startswith(HEADER_PREFIX))
    parsed_record = F.from_csv(
        line, to_ddl({**TRANSACTION_SCHEMA, "refused": "string"}), _PARSER_OPTIONS
    )
    records = with_column_once(
        records, "_record", F.when(line.rlike(_TYPED_RECORD_PATTERN), parsed_record)
    )
    validated = records.withColumn(
        "reason", F.when(~_is_valid_record(F.col("_record")), _rejection_reason())
    )
    return validated.select(
        *(name for name in lines.columns if name != "line"),
        *(f"_record.{name}" for name in TRANSACTION_SCHEMA),
        F.when(F.col("reason").isNotNull(), line).alias("line"),
        "reason",
    )


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed rows from :func:`parse_export_lines`."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines rejected by :func:`parse_export_lines`, with file name and reason."""
    return parsed.where(F.col("reason").isNotNull()).drop(*TRANSACTION_SCHEMA)


def ingest_exports(lines: DataFrame, path: str) -> DataFrame:
    """Parse ``lines`` in one pass into the table at ``path``, and return the valid rows.

    Valid rows are written to the ``status=good`` partition. Invalid lines are written unchanged to
    ``status=quarantined``, with their file name and rejection reason.
    """
    status = F.when(F.col("reason").isNull(), "good").otherwise("quarantined")
    saved = save_table(
        parse_export_lines(lines).withColumn("status", status), path, ["status"]
    )
    return saved.where(F.col("status") == "good").drop("line", "reason", "status")


def _select_lines(text_df: DataFrame, *extra_exprs: str) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_name", "value AS line", *extra_exprs
    )


def _is_valid_record(record: Column) -> Column:
    """Check that a record is well-formed and every value is valid and in range for its type."""
    doubles = (
        F.abs(record[name])
        for name, dtype in TRANSACTION_SCHEMA.items()
        if dtype == "double"
    )
    is_finite = F.greatest(F.lit(0.0), *doubles) < math.inf
    return record.isNotNull() & record["refused"].isNull() & is_finite


def _rejection_reason() -> Column:
    """Return the rejection reason for ``line``. Only invalid lines are checked field by field."""
    error_cases = " ".join(
        f"WHEN {_is_invalid(f'texts.`{name}`', dtype)} THEN 'invalid {name}'"
        for name, dtype in TRANSACTION_SCHEMA.items()
        if dtype != "string"
    )
    schema = to_ddl(dict.fromkeys(TRANSACTION_SCHEMA, "string"))
    raw_fields = f"""from_csv(line, '{schema}', map('escape', '"'))"""
    first_error = F.expr(
        f"transform(array({raw_fields}), texts -> CASE {error_cases} ELSE 'invalid' END)[0]"
    )
    has_all_fields = F.col("line").rlike(_ANY_RECORD_PATTERN)
    return F.when(has_all_fields, first_error).otherwise(
        f"not {len(TRANSACTION_SCHEMA)} fields"
    )


def _is_invalid(text: str, dtype: str) -> str:
    value = f"try_cast({text} AS {dtype})"
    out_of_range = (
        f"abs({value}) = double('inf')" if dtype == "double" else f"{value} IS NULL"
    )
    return rf"{text} != '' AND ({text} NOT RLIKE r'\A{_VALUE_PATTERNS[dtype]}\z' OR {out_of_range})"
