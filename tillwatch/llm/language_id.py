"""Compression-based language identification.

Text compresses best when the compressor is primed with text in the same language. Each language is
modelled as a Zstandard dictionary of raw sample text, and a document is assigned the language whose
dictionary gives the smallest compressed size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import Batches, split_batches
from tillwatch.llm.corpus import sample_prefilter, repartition_if_small, select_texts
from tillwatch.sources.tables import collect_model

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_COMPRESSION_LEVEL = 6
_MIN_MATCH_LENGTH = 5
_BLOCK_BYTES = 2048
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_IGNORED_BYTES = (digits + punctuation).encode()


def fit_dictionaries(
    docs: DataFrame, max_examples: int = 256, example_chars: int = 512
) -> dict[str, bytes]:
    """Build each language's dictionary from documents (``doc_id``, ``text``, ``lang``).

    A dictionary contains the middle ``example_chars`` characters of up to ``max_examples``
    documents, sampled by a hash of their id. Rows with a null language or no letters are ignored,
    and excerpts are deduplicated.
    """
    labelled = select_texts(docs, F.col("lang").cast("string").alias("lang")).dropna(
        subset="lang"
    )
    lang_counts = collect_model(
        labelled.groupBy("lang").count(), "languages", MAX_LANGUAGES
    )
    if not lang_counts:
        return {}
    num_docs = F.create_map(*(F.lit(value) for row in lang_counts for value in row))[
        F.col("lang")
    ]
    start = F.greatest(
        F.lit(1), ((F.char_length("text") - example_chars) / 2).cast("int")
    )
    excerpts = labelled.where(
        sample_prefilter("doc_id", num_docs, max_examples) & _has_letter()
    ).select(
        "lang", "doc_id", F.substring("text", start, example_chars).alias("excerpt")
    )
    window = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "excerpt")
    sampled = excerpts.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= max_examples
    )
    samples_by_lang = sampled.groupBy("lang").agg(
        F.collect_set(F.col("excerpt").cast("binary"))
    )
    return {
        lang: b" ".join(sorted({_normalise_text(excerpt) for excerpt in sample}))
        for lang, sample in samples_by_lang.collect()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Predict the language of each document (``doc_id``, ``text``) without a shuffle.

    Returns ``doc_id``, ``language``, ``margin`` and ``rejected``. The margin, from 0 to 1, is the
    fraction of bytes that the best dictionary saves over the second best, or 1 if there is only one
    language. Documents below ``min_margin`` are rejected, and their ``language`` is only a best
    guess. Ties are broken alphabetically.

    If the text has no letters or there are no dictionaries, the document is rejected with language
    'und' and margin 0. Duplicate input rows each produce an output row.
    """
    classify = partial(
        _classify_batches, dictionaries=dict(sorted(dictionaries.items()))
    )
    texts = repartition_if_small(select_texts(docs)).withColumn(
        "text", F.when(_has_letter(), F.col("text")).otherwise("")
    )
    predictions = texts.mapInArrow(
        classify, "doc_id bigint, language string, margin double"
    )
    return predictions.select(
        "doc_id",
        F.coalesce("language", F.lit(UNDETERMINED)).alias("language"),
        "margin",
        (F.col("language").isNull() | (F.col("margin") < min_margin)).alias("rejected"),
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalise_text(text: bytes) -> bytes:
    """Lowercase the text and strip digits and punctuation, which would match in any language."""
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)
    )


def _split_blocks(text: bytes) -> list[bytes]:
    """Split text into blocks, so matches within a long text do not outweigh dictionary matches."""
    starts = range(0, len(text), _BLOCK_BYTES)
    # Pad each block, because the compressor skips matches that start in the last eight bytes.
    return [b" " + text[start : start + _BLOCK_BYTES] + b" " * 8 for start in starts]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Omit optional frame fields, so that headers do not dominate the size of short texts.
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        dict_size=len(content),
        min_match=_MIN_MATCH_LENGTH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _classify_batches(
    batches: Batches, dictionaries: Mapping[str, bytes]
) -> Iterator[pa.RecordBatch]:
    compressors = [_build_compressor(content) for content in dictionaries.values()]
    labels = pa.array(dictionaries.keys(), pa.string())
    for batch in split_batches(batches):
        best_index = np.full(len(batch), -1)
        margin = np.zeros(len(batch))
        for row, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
            if text and compressors:
                blocks = _split_blocks(_normalise_text(text))
                sizes = [
                    sum(map(len, map(compressor.compress, blocks)))
                    for compressor in compressors
                ]
                smallest, second_smallest, *_ = sorted([*sizes, np.inf])
                best_index[row], margin[row] = (
                    sizes.index(smallest),
                    1 - smallest / second_smallest,
                )
        language = labels.take(pa.array(best_index, mask=best_index < 0))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "language": language, "margin": margin}
        )
