"""Helpers to build small tables, run SQL on them, and compare results."""

import base64
import io
import json
import math
import os
import random
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillwatch.schemas import TABLE_SCHEMAS, TREE_NODE_SCHEMA
from tillwatch.sinks.folders import Folder
from tillwatch.sources.tables import create_small_dataframe

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_ARROW_TYPES[TABLE_SCHEMAS["model_trees"]["nodes"]] = pa.list_(
    pa.struct({name: _ARROW_TYPES[dtype] for name, dtype in TREE_NODE_SCHEMA.items()})
)


def write_tables(data_dir, **tables):
    """Write lists of dicts as Parquet input tables, filling missing columns with nulls."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_output_rows(path):
    """Read a Parquet directory into a list of dicts without using Spark."""
    return pq.read_table(path).to_pylist()


def pushed(payload):
    """Base64-encode ``payload`` for a push message, serializing to JSON unless it is bytes or str."""
    if not isinstance(payload, (bytes, str)):
        payload = json.dumps(payload)
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


class StreamingSource:
    """A mirror of a data directory that delivers ``streamed_tables`` shuffled across several files."""

    def __init__(self, source_dir, target_dir, streamed_tables, files=3):
        self.path = str(target_dir)
        self._waiting = {}
        Path(target_dir).mkdir()
        for name in TABLE_SCHEMAS:
            if name in streamed_tables:
                table = pq.read_table(f"{source_dir}/{name}.parquet")
                indices = random.Random(name).sample(range(len(table)), len(table))
                self._waiting[name] = [
                    table.take(indices[part::files]) for part in range(files)
                ]
                os.mkdir(f"{target_dir}/{name}.parquet")
            else:
                os.symlink(
                    f"{source_dir}/{name}.parquet", f"{target_dir}/{name}.parquet"
                )

    def deliver(self, files=None, only=None):
        """Write the next ``files`` pending files (default: all) of each streamed table, or of ``only``."""
        for name, pending in self._waiting.items():
            for _ in range(len(pending[:files]) if only in (None, name) else 0):
                # Write, then rename atomically, so a running stream never sees a partial file.
                staging_path = Path(self.path, "draft")
                pq.write_table(pending.pop(), staging_path)
                staging_path.rename(
                    f"{self.path}/{name}.parquet/part-{len(pending)}.parquet"
                )


@contextmanager
def stopping_at(path_end):
    """Inject and expect a failure before the subdirectory ending in ``path_end`` is committed."""
    original_publish = Folder.publish

    def publish_or_fail(folder, name, write):
        def write_then_fail(path):
            write(path)
            raise RuntimeError("stopped by the test")

        should_fail = f"{folder.path}/{name}".endswith(path_end)
        original_publish(folder, name, write_then_fail if should_fail else write)

    with mock.patch.object(Folder, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def evaluate(spark, expression, dtype, values, column_name="x"):
    """Evaluate ``expression`` over a single-column DataFrame of ``values`` and return the results."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], {column_name: dtype}
    )
    return [value for (value,) in df.select(expression).collect()]


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df, sql, data_dir):
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatched = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ: {actual_row}, expected {expected_row}"


def pairwise_auc(labels, scores):
    """Compute the exact ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def _sort_key(row):
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
