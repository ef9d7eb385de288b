"""Test language identification on held-out documents and edge cases."""

import pytest

from tests.llm.support import EDGE_CASE_IDS, make_documents, generate_text, fold_index
from tests.support import read_table_rows
from tillwatch.llm import queries
from tillwatch.llm.language_id import fit_dictionaries, identify_languages

SYLLABLES = {
    "latin": ("ka", "lo", "mi", "tu", "se"),
    "greek": ("κα", "λο", "μι", "τυ", "σε"),
}


def test_identifies_held_out_languages_and_keeps_clean_documents(spark, medium_data):
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, medium_data).collect()
    }
    docs = {row["doc_id"]: row for row in read_table_rows(medium_data, "documents")}
    assert all(predictions[n].held_out == (fold_index(n, 4) == 2) for n in docs)
    assert all(0 <= row.score <= 1 for row in predictions.values())
    is_correct = [
        predictions[n].lang_pred == docs[n]["lang"]
        for n in docs
        if predictions[n].held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
    clean_ids = [
        row["doc_id"]
        for row in read_table_rows(medium_data, "labels")
        if row["quality"]
    ]
    assert not any(
        predictions[n].rejected for n in clean_ids if docs[n]["n_chars"] > 100
    )


def test_low_margin_document_is_rejected_but_still_gets_a_prediction(spark):
    train_rows = [
        (n, generate_text(n, 200, SYLLABLES[lang]), lang)
        for n, lang in enumerate(SYLLABLES)
    ]
    dictionaries = fit_dictionaries(make_documents(spark, train_rows))
    eval_rows = [
        (0, generate_text(8, 50, SYLLABLES["greek"]).upper()),
        (1, generate_text(9, 50, SYLLABLES["latin"])),
    ]
    predictions = identify_languages(
        make_documents(spark, [*eval_rows, (2, "文"), (3, "12 + 3")]), dictionaries
    )
    assert [(row.language, row.rejected) for row in sorted(predictions.collect())] == [
        ("greek", False),
        ("latin", False),
        ("greek", True),
        ("und", True),
    ]


def test_margin_is_stable_across_text_lengths(spark):
    train_rows = [
        (n, generate_text(n, 200, SYLLABLES[lang]), lang)
        for n, lang in enumerate(SYLLABLES)
    ]
    eval_rows = [
        (num_words, generate_text(5, num_words, SYLLABLES["latin"]))
        for num_words in (1_000, 200_000)
    ]
    dictionaries = fit_dictionaries(make_documents(spark, train_rows))
    short, long = sorted(
        identify_languages(make_documents(spark, eval_rows), dictionaries).collect()
    )
    assert not long.rejected and long.margin == pytest.approx(short.margin, rel=0.3)


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, 100), "en") for n in range(50)]
    first, second = (
        fit_dictionaries(make_documents(spark, rows, partitions), 5, 40)
        for partitions in (1, 7)
    )
    assert first == second and 150 < len(first["en"]) <= 5 * 41


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    dictionaries = fit_dictionaries(odd_docs)
    predictions = sorted(identify_languages(odd_docs, dictionaries).collect())
    assert (
        sorted(dictionaries) == ["en", "fr"]
        and [row.doc_id for row in predictions] == EDGE_CASE_IDS
    )
    blank_ids = {row.doc_id for row in predictions if row[1:] == ("und", 0, True)}
    assert blank_ids == {-(2**63), 1001, 2**63 - 1}
    assert fit_dictionaries(no_docs) == {}
    assert {row[1:] for row in identify_languages(odd_docs, {}).collect()} == {
        ("und", 0, True)
    }
    assert identify_languages(no_docs, dictionaries).collect() == []
