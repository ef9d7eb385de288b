"""Test that fitted sampling rates meet their targets by recomputing token shares from the output."""

import numpy as np
import pandas as pd
import pytest

from tests.llm.support import (
    EDGE_CASE_IDS,
    make_documents,
    max_feasible_share,
    generate_text,
    make_df,
)
from tests.support import read_table_rows
from tillwatch.llm import queries
from tillwatch.llm.mixing import mix_documents

LABELS_SCHEMA = "doc_id bigint, domain string"
SYLLABLES = {"law": ("lex", "ius", "et"), "sport": ("run", "goal", "et")}


@pytest.fixture
def corpus(spark):
    """Return documents (75% law, 80% from one source) and domain labels for a third of them."""
    domains = ["sport" if n % 4 == 0 else "law" for n in range(1_200)]
    rows = [
        (
            n,
            generate_text(n, 1 + n % 37, SYLLABLES[domain]),
            None,
            "hot" if n % 5 else "rare",
        )
        for n, domain in enumerate(domains)
    ]
    return make_documents(spark, rows), make_df(
        spark, list(enumerate(domains))[::3], LABELS_SCHEMA
    )


def expected_token_shares(mixed):
    tokens = mixed.n_tokens * mixed.rate
    by_domain = pd.DataFrame(map(dict, mixed.membership)).mul(tokens, axis=0).sum()
    totals = pd.concat([by_domain, tokens.groupby(mixed.source).sum()])
    return (totals / mixed.n_tokens.sum()).to_dict()


def test_meets_domain_and_source_targets_jointly(corpus):
    mixed = mix_documents(
        *corpus, {"law": 1, "sport": 1}, {"hot": 3, "rare": 2}, 0.8
    ).toPandas()
    targets = {"law": 0.4, "sport": 0.4, "hot": 0.48, "rare": 0.32}
    assert expected_token_shares(mixed) == pytest.approx(targets, rel=0.003)
    assert (
        mixed.rate.between(0, 4).all() and ((mixed.copies - mixed.rate).abs() < 1).all()
    )
    assert mixed.copies.sum() == pytest.approx(mixed.rate.sum(), rel=0.05)
    sport_probs = np.array(
        [dict(membership)["sport"] for membership in mixed.membership]
    )
    assert np.mean((sport_probs > 0.5) == (mixed.doc_id % 4 == 0)) > 0.98
    assert ((sport_probs > 0.05) & (sport_probs < 0.95)).any()


def test_enlarge_finds_largest_feasible_mix_for_overlapping_weights(corpus):
    domain_weights = {"law": 1, "sport": 1}
    source_weights = {"hot": 19, "rare": 1}
    mixed = mix_documents(
        *corpus, domain_weights, source_weights, 0.1, max_rate=1, enlarge=True
    ).toPandas()
    shares = expected_token_shares(mixed)
    total_share = shares["hot"] + shares["rare"]
    assert total_share == pytest.approx(
        max_feasible_share(mixed, source_weights, "sport", 0.5), rel=0.02
    )
    targets = {"law": 0.5, "sport": 0.5, "hot": 0.95, "rare": 0.05}
    assert shares == pytest.approx(
        {name: total_share * w for name, w in targets.items()}, rel=0.005
    )


def test_infeasible_target_is_capped_at_max_rate(corpus):
    docs, labels = corpus
    mixed = mix_documents(docs, labels.limit(0), {}, {"rare": 1}, max_rate=1).toPandas()
    assert (mixed.rate[mixed.source == "rare"] == 1).all()
    assert mixed.rate[mixed.source == "hot"].max() < 0.01


def test_tiny_source_with_large_weight_does_not_block_convergence(spark, corpus):
    docs, labels = corpus
    all_docs = docs.union(make_documents(spark, [(-1, "lex", None, "tiny")]))
    weights = {"hot": 1, "rare": 1, "tiny": 2}
    shares = expected_token_shares(
        mix_documents(all_docs, labels.limit(0), {}, weights).toPandas()
    )
    assert shares == pytest.approx({"hot": 0.25, "rare": 0.25, "tiny": 0}, abs=0.001)


def test_query_favours_high_quality_and_is_deterministic(spark, medium_data):
    mixed = queries.mixing_rates(spark, medium_data).orderBy("doc_id").toPandas()
    rerun = queries.mixing_rates(spark, medium_data).orderBy("doc_id").toPandas()
    assert mixed.copies.equals(rerun.copies)
    tokens = mixed.n_tokens * mixed.rate
    assert tokens.sum() == pytest.approx(mixed.n_tokens.sum(), rel=0.003)
    assert tokens @ mixed.p_high_quality / tokens.sum() == pytest.approx(
        0.95, abs=0.003
    )
    labelled = mixed.merge(pd.DataFrame(read_table_rows(medium_data, "labels")))
    rates = labelled.groupby("quality").rate.mean()
    assert rates[0] < 0.7 < 1 < rates[1]


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    label_rows = [
        (1004, "law"),
        (1002, "sport"),
        (1003, None),
        (None, "law"),
        (7, "art"),
    ]
    labels = make_df(spark, label_rows, LABELS_SCHEMA)
    weights = {"law": 1, "sport": 1, "art": 1}
    mixed = mix_documents(odd_docs, labels, weights).orderBy("doc_id").collect()
    assert [row.doc_id for row in mixed] == EDGE_CASE_IDS and all(
        0 <= row.rate <= 4 for row in mixed
    )
    assert mixed[0][1:4] == ("", 0, {"law": 0.5, "sport": 0.5})
    assert mix_documents(no_docs, labels, weights).collect() == []
