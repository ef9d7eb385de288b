"""Tests for corpus pipeline stage chaining, recovery after failure and edge-case handling."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_IDS,
    make_documents,
    lowercase_ascii,
    max_feasible_share,
    make_df,
    split_words,
)
from tests.support import stopping_at, read_table_rows, read_output_rows
from tillwatch.llm.mixing import mix_documents
from tillwatch.llm.queries import quality_domains, read_table

BLANK_IDS = {-(2**63), 1001, 2**63 - 1}


def test_each_stage_consumes_previous_stage_output(spark, medium_data, tmp_path):
    data_dir = str(tmp_path)
    source_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    long_text = " ".join(row.text for row in source_df.where("lang = 'fr'").take(20))
    near_duplicates_df = make_documents(
        spark, [(-n, f"{long_text} {n}", "fr", "src1") for n in (1, 2)]
    )
    source_df.unionByName(near_duplicates_df, True).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    (tmp_path / "labels.parquet").symlink_to(f"{medium_data}/labels.parquet")
    with stopping_at("mixing"):
        corpus_pipeline.run(spark, data_dir, data_dir)
    pieces = corpus_pipeline.run(spark, data_dir, data_dir).collect()

    tables = [read_table_rows(data_dir, "documents")]
    tables += [
        read_output_rows(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    raw, filtered, exact_deduped, near_deduped, mixed = (
        {tuple(row.values()) for row in rows} for rows in tables
    )
    assert raw >= filtered > exact_deduped > near_deduped > mixed and len(
        filtered
    ) > 0.98 * len(raw)
    largest = {lowercase_ascii(text): doc_id for doc_id, text, *_ in sorted(filtered)}
    assert {row[0] for row in exact_deduped} == set(largest.values())
    assert {row[0] for row in near_deduped if row[0] < 0} == {-2}
    word_counts = [
        sum(len(split_words(row[1])) for row in rows) for rows in (near_deduped, mixed)
    ]
    domains = quality_domains(read_table(spark, data_dir, "labels"))
    unmixed = mix_documents(
        spark.read.parquet(f"{data_dir}/simhash_dedup"), domains, {}
    ).toPandas()
    source_weights = dict(unmixed.groupby("source").n_tokens.sum() ** 0.5)
    largest = max_feasible_share(unmixed, source_weights, "high_quality", 0.95)
    expected_share = max(largest, corpus_pipeline.MIN_TOKEN_SHARE)
    assert word_counts[1] / word_counts[0] == pytest.approx(expected_share, abs=0.06)
    assert sorted(p.doc_id for p in pieces if not p.start) == sorted(
        row[0] for row in mixed
    )


def test_mixing_keeps_all_documents_when_corpus_matches_weights(spark, tmp_path):
    docs = make_documents(
        spark, [(n, "one two three", "en", f"src{n % 2}") for n in range(200)]
    )
    make_df(spark, [(0, 1)], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)).count() == 200


@pytest.mark.parametrize(
    "name, stay, go",
    [
        ("language_id", {1004, 1005}, BLANK_IDS),
        ("exact_dedup", set(EDGE_CASE_IDS[1:]), {EDGE_CASE_IDS[0]}),
        ("simhash_dedup", set(EDGE_CASE_IDS[:-1]) - {1001}, {1001, EDGE_CASE_IDS[-1]}),
        ("mixing", set(), set()),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, tmp_path, name, stay, go
):
    labels = make_df(
        spark, [(1004, 1), (1002, 0), (1003, None)], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_docs, str(tmp_path))
    rows = result_df.collect()
    doc_ids = {row.doc_id for row in rows}
    assert result_df.dtypes == odd_docs.dtypes and set(rows) <= set(odd_docs.collect())
    assert len(doc_ids) == len(rows) and stay <= doc_ids and not doc_ids & {None, *go}
    assert stage(spark, no_docs, str(tmp_path)).collect() == []


def test_packing_stage_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    pieces_df = corpus_pipeline.pack_sequences(spark, odd_docs, "")
    assert (
        sorted(piece.doc_id for piece in pieces_df.where("start = 0").collect())
        == EDGE_CASE_IDS
    )
    assert corpus_pipeline.pack_sequences(spark, no_docs, "").collect() == []
