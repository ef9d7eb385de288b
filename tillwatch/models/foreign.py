"""Distributed scoring with externally trained ONNX or pickled models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import flag

MAX_MODEL_BYTES = 1024**3


def score_with_model_file(
    df: DataFrame, path: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Add the fraud ``probability`` and ``predictions`` columns using the model at ``path``.

    The model receives ``feature_cols`` in order, with nulls as NaN. An ``.onnx`` model must accept
    a single matrix and return the probability in the last column of its last output. Any other file
    is unpickled (with joblib, if installed) into an object with ``predict_proba`` or ``predict``.
    Unpickling can execute arbitrary code, so only use trusted files.
    """
    spark = df.sparkSession
    model_bytes = spark.sparkContext.broadcast(_read_model(spark, path))
    is_onnx = path.endswith(".onnx")

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def load_onnx():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model_bytes.value, options)
        (model_input,) = session.get_inputs()
        dtype = "float64" if model_input.type == "tensor(double)" else "float32"
        return lambda batch: session.run(
            None, {model_input.name: batch.to_numpy(dtype)}
        )[-1]

    def load_pickle():
        import io

        try:
            from joblib import load
        except ImportError:
            from pickle import load
        model = load(io.BytesIO(model_bytes.value))
        return getattr(model, "predict_proba", None) or model.predict

    @F.pandas_udf("double")
    def probability_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        predict_fn = load_onnx() if is_onnx else load_pickle()
        for batch in batches:
            probabilities = (
                pd.DataFrame(predict_fn(batch)).iloc[:, -1].astype("float64")
            )
            if not probabilities.round(6).between(0, 1).all():
                raise ValueError(f"{path} gives values that are not probabilities")
            yield probabilities.clip(0, 1)

    feature_struct = F.struct(
        *(F.col(name).cast("double").alias(name) for name in feature_cols)
    )
    scored_df = df.withColumn("probability", probability_udf(feature_struct))
    return scored_df.withColumn("predictions", flag(F.col("probability") > 0.5))


def _read_model(spark: SparkSession, path: str) -> bytes:
    files_df = spark.read.format("binaryFile").load(path)
    sizes = [row.length for row in files_df.select("length").take(2)]
    if len(sizes) != 1 or sizes[0] > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} must be one model file of at most {MAX_MODEL_BYTES} bytes"
        )
    return bytes(files_df.first().content)
