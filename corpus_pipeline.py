"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last returns a subset of its input rows, with all columns and one row per ``doc_id``.
Rows with a null id are dropped, null text is treated as empty, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.corpus import filter_documents
from tillwatch.llm.exact_dedup import find_exact_duplicates
from tillwatch.llm.language_id import fit_dictionaries, identify_languages
from tillwatch.llm.mixing import mix_documents
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.queries import (
    END_OF_DOCUMENT_ID,
    QUALITY_WEIGHTS,
    SOURCE_SIZE_EXPONENT,
    quality_domains,
    read_table,
    tokenizer_file,
)
from tillwatch.llm.simhash import find_near_duplicates
from tillwatch.session import build_session
from tillwatch.sinks.folders import Folder
from tillwatch.workspace import resolve_output_folder

# Mixing only downsamples, since upsampling would reintroduce duplicates. It retains as many tokens
# as the target weights allow. One tiny source could shrink the result to almost nothing, so
# underrepresented groups may miss their target weights to keep the mix at or above this share.
MIN_TOKEN_SHARE = 2 / 3


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous compression-based language prediction."""
    languages = identify_languages(docs, fit_dictionaries(docs))
    return filter_documents(docs, languages, ~F.col("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id."""
    return filter_documents(
        docs, find_exact_duplicates(docs, keep_largest=True), F.col("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each connected component of SimHash near-duplicates."""
    groups = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return filter_documents(docs, groups, F.col("kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and low-quality text so word shares match the target weights."""
    domains = quality_domains(read_table(spark, sf_dir, "labels"))
    rates = mix_documents(
        docs,
        domains,
        QUALITY_WEIGHTS,
        SOURCE_SIZE_EXPONENT,
        MIN_TOKEN_SHARE,
        max_rate=1,
        enlarge=True,
    )
    return filter_documents(docs, rates, F.col("copies") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences; return segments with token ids and their CRC32."""
    segments = pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT_ID)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to a subdirectory of ``output_dir`` named after the stage. Rerunning
    with the same directory resumes after the last completed stage.
    """
    output_folder = Folder(spark, resolve_output_folder(spark, output_dir))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_folder.has(name):
            output_folder.publish(name, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(f"{output_folder.path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output_dir).show(
        truncate=40
    )
