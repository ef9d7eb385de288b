"""Queries that run the operators on the tables in a data directory, with production settings.

Each query takes a session and the directory, and returns results for every input row. Texts and
token ids are hashed, so that the output stays small and runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.corpus import in_fold
from tillwatch.llm.embedding_dedup import find_near_duplicate_vectors
from tillwatch.llm.exact_dedup import find_exact_duplicates
from tillwatch.llm.language_id import fit_dictionaries, identify_languages
from tillwatch.llm.lm_scoring import encode_texts, score_texts, train_language_model
from tillwatch.llm.mixing import mix_documents
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.quality import score_quality
from tillwatch.llm.simhash import find_near_duplicates
from tillwatch.llm.substring_dedup import remove_repeated_passages
from tillwatch.llm.url_filter import Rule, count_page_words, filter_urls
from tillwatch.llm.word_baseline import score_words

SCORING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
QUALITY_WEIGHTS = {"high_quality": 0.95, "low_quality": 0.05}
# Weight sources by the square root of their size, so that a large one cannot dominate the mix.
SOURCE_SIZE_EXPONENT = 0.5
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

EXACT_DEDUP_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY text)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT *, count(*) OVER ahead = 13 AS whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM passages
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = PACKING_VOCABULARY, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_domains(labels: DataFrame) -> DataFrame:
    """Map quality labels to the two domains in ``QUALITY_WEIGHTS``."""
    quality = F.col("quality")
    domain = F.when(quality == 1, "high_quality").when(quality == 0, "low_quality")
    return labels.select("doc_id", domain.alias("domain"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    groups = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep_largest=True
    )
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and hash what remains."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    single_spaced = F.trim(F.regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates whose SimHashes of three-word shingles differ in at most three bits."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language dictionaries on 75% of the documents, and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    return identify_languages(docs, fit_dictionaries(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("margin").alias("score"),
        "rejected",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to reduce source skew and reach 95% high-quality text, keeping its size."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    mixed = mix_documents(
        docs, quality_domains(labels), QUALITY_WEIGHTS, SOURCE_SIZE_EXPONENT
    )
    posteriors = {f"p_{name}": F.col("membership")[name] for name in QUALITY_WEIGHTS}
    return mixed.withColumns(posteriors).drop("membership")


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train the attention model and word-count baseline on 6 of 7 folds, and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=7)
    encoded = encode_texts(docs, tokenizer_file(SCORING_VOCABULARY, tokenizer_dir))
    scores = score_texts(encoded, train_language_model(encoded.where(~held_out)))
    baseline = score_words(docs, docs.where(~held_out))
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "n_subwords",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens, and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(PACKING_VOCABULARY, tokenizer_dir)
    pieces = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranking model on quality labels for 80% of the documents, and score all documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, folds=5)
    scores = score_quality(docs, labels.where(~held_out), threshold=0.3)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the words in its URL."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = filter_urls(pages, count_page_words(pages), URL_RULES)
    return verdicts.withColumn("host_words", F.array_join("host_words", " "))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )
