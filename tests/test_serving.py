"""Tests that stored, retrained and third-party models score incoming records correctly."""

import json
import math
import os
import pickle
from collections import defaultdict
from operator import itemgetter

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Row

from tests.support import (
    StreamingSource,
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    pushed,
    run_sql,
    stopping_at,
    read_table_rows,
    write_tables,
    read_output_rows,
)
from tillwatch.models.classifiers import fit, linear_svm
from tillwatch.models.registry import ModelRegistry
from tillwatch.models.releases import SERVED_INPUTS
from tillwatch.models.training_sets import MISSING_VALUE_SENTINEL
from tillwatch.models.trees import TreeModel
from tillwatch.operators.duckdb_sql import with_flags
from tillwatch.operators.merging import combine_with_exports
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.plans import coding, scoring, training
from tillwatch.plans.duckdb_sql import SCORING_RECORDS
from tillwatch.plans.features import feature_matrix
from tillwatch.schemas import FLAGS, LABEL_COLUMNS, MODEL_INPUTS, TIME, TREE_NODE_SCHEMA
from tillwatch.sources.csv_exports import get_valid_lines, parse_export_lines
from tillwatch.sources.duckdb_sql import FEATURE_RECORDS, TRANSACTION_MESSAGES
from tillwatch.sources.tables import Pace, read_table
from tillwatch.streaming import end_to_end, releases, serving
from tillwatch.streaming.duckdb_sql import DERIVED_FEATURES, SCORED_RECORDS
from tillwatch.streaming.features import derive_features_stream
from tillwatch.streaming.scoring import score_messages_stream

SCORABLE_SQL = f"""SELECT message_id, trans_num, {", ".join(MODEL_INPUTS)}
               FROM ({with_flags(TRANSACTION_MESSAGES)}) WHERE amt IS NOT NULL"""


class AmountModelStub:
    """Stub for a model from a third-party library."""

    def predict_proba(self, pdf):
        probability = np.where(pdf["amt"].isna(), 0.25, pdf["amt"] >= 20)
        return np.column_stack([1 - probability, probability])


class MarginModelStub:
    def predict(self, pdf):
        return pdf["amt"] - 20


def read_archived_features(data_dir):
    """Return the numeric features of each archived record, keyed by (message_id, record_no)."""
    return {
        (row["message_id"], row["record_no"]): {
            **{
                k: v
                for k, v in json.loads(row["record"]).items()
                if type(v) in (int, float)
            },
            "time_duration": 5,
        }
        for row in run_sql(FEATURE_RECORDS, data_dir).to_pylist()
    }


def trace_decision_path(nodes, record):
    path = [0]
    while (node := nodes[path[-1]])["leaf"] is None:
        value = record.get(node["feature"])
        if value is None:
            path.append(node["missing"])
        else:
            path.append(node["below" if value < node["threshold"] else "not_below"])
    return path


def test_saved_forest_scores_each_message_exactly_once_across_restart(
    spark, awkward_data, tmp_path
):
    source = StreamingSource(awkward_data, tmp_path / "data", ["raw_messages"])
    source.deliver()

    def run():
        return serving.train_save_and_serve(
            spark, source.path, str(tmp_path), Pace(max_files=1)
        )

    with stopping_at("scores/batch=1"):
        run()
    scores_df = run()
    inputs_df = scores_df.drop("probability", "prediction")
    assert_matches_sql(inputs_df, SCORABLE_SQL, awkward_data)
    mllib_df = (
        ModelRegistry(spark, f"{tmp_path}/model").newest().model.transform(inputs_df)
    )
    expected = {row.message_id: row.probability[1] for row in mllib_df.collect()}
    assert {row.message_id: row.probability for row in scores_df.collect()} == expected
    processed_ids = [
        *expected,
        *(row["message_id"] for row in read_output_rows(tmp_path / "quarantine")),
    ]
    delivered_ids = {
        row["message_id"] for row in read_table_rows(awkward_data, "raw_messages")
    }
    assert sorted(processed_ids) == sorted(delivered_ids)


def test_served_probabilities_approximate_training_fraud_rates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = (
        serving.train_save_and_serve(spark, data_dir)
        .toPandas()
        .groupby(list(FLAGS))
        .probability
    )
    labels = feature_matrix(spark, data_dir).toPandas().groupby(list(FLAGS)).is_fraud
    errors = (scores.mean() - labels.mean()).abs()[
        (scores.size() >= 200) & (labels.size() >= 200)
    ]
    assert len(errors) >= 3 and errors.max() < 0.1
    assert errors[0, 0, 0] < 0.02


def test_saved_svm_serves_raw_margin(spark, awkward_data, tmp_path):
    history_df = read_table(spark, awkward_data, "card_transactions")
    model = fit(linear_svm().setMaxIter(5), feature_matrix(spark, awkward_data))
    ModelRegistry(spark, str(tmp_path)).publish(
        model, FeatureStatistics.fit(history_df)
    )
    scores_df = serving.serve_saved_model(spark, awkward_data, str(tmp_path))
    mllib_rows = model.transform(scores_df.drop("prediction")).collect()
    assert mllib_rows and all(
        row.margin == pytest.approx(row.rawPrediction[1]) for row in mllib_rows
    )


def test_retraining_preserves_rows_not_corrected_by_exports(spark, tmp_path):
    trans_nums = [None, None, "twice", "twice", "wrong", "wrong"]
    history = [
        {"id": n, "trans_num": trans_num, "amt": 1.0}
        for n, trans_num in enumerate(trans_nums)
    ]
    lines = [
        {
            "line_id": n,
            "file_name": "july.csv",
            "line": f"0,,,,,{n}{',' * 13}{trans_num},,,,1",
        }
        for n, trans_num in enumerate(["", "", "wrong", "wrong", "new"], start=10)
    ]
    data_dir = write_tables(tmp_path, card_transactions=history, export_lines=lines)
    history = read_table(spark, data_dir, "card_transactions")
    exports_df = get_valid_lines(
        parse_export_lines(read_table(spark, data_dir, "export_lines"))
    )
    assert set(combine_with_exports(history, exports_df.limit(0)).collect()) == set(
        history.collect()
    )
    train_df = (
        combine_with_exports(history, exports_df)
        .orderBy("amt", "id")
        .select("trans_num", "amt")
    )
    assert train_df.collect() == [
        *((trans_num, 1) for trans_num in trans_nums[:4]),
        *((None, 10), (None, 11), ("wrong", 13), ("new", 14)),
    ]


def test_extended_encoders_accept_previously_unseen_labels(
    spark, awkward_data, tmp_path
):
    before = derive_features_stream(spark, awkward_data, f"{tmp_path}/before").collect()
    extended_df = coding.extend_label_encoders(spark, awkward_data, str(tmp_path)).drop(
        "added"
    )
    release_dir = f"{tmp_path}/release/version=0"
    after = releases.serve_release(spark, awkward_data, release_dir).collect()
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in (TIME, "dob", "amt", *LABEL_COLUMNS)
    )
    servable = run_sql(
        f"FROM ({TRANSACTION_MESSAGES}) WHERE {not_null_filter}", awkward_data
    )
    assert sorted(row.message_id for row in after) == sorted(
        servable["message_id"].to_pylist()
    )
    get_codes = itemgetter("message_id", *LABEL_COLUMNS)
    assert set(map(get_codes, before)) < set(map(get_codes, after))

    rerun_df = coding.extend_label_encoders(
        spark, awkward_data, release_dir=release_dir
    )
    assert set(rerun_df.collect()) == {(*row, False) for row in extended_df.collect()}


def test_refitted_encoders_and_trees_are_served_together(spark, medium_data, tmp_path):
    source = StreamingSource(medium_data, tmp_path / "data", ["raw_messages"], files=2)
    source.deliver()

    def run():
        trigger = Pace(max_files=1)
        return releases.refit_encoders_and_serve(
            spark, source.path, str(tmp_path), trigger, 5
        )

    with stopping_at("scores/batch=1"):
        run()
    scores = run().toPandas().set_index("message_id").sort_index()
    assert os.listdir(tmp_path / "release") == ["version=0"]

    history = read_table_rows(medium_data, "card_transactions")
    merged_encoders = read_table_rows(medium_data, "label_encoders")
    for encoder in merged_encoders:
        seen_labels = {row[encoder["column_name"]] for row in history} - {None}
        encoder["classes"] = sorted(seen_labels.union(encoder["classes"]))
    write_tables(tmp_path, raw_messages=read_table_rows(medium_data, "raw_messages"))
    data_dir = write_tables(
        tmp_path, card_transactions=history, label_encoders=merged_encoders
    )
    expected = (
        run_sql(DERIVED_FEATURES, data_dir)
        .to_pandas()
        .set_index("message_id")
        .sort_index()
    )
    input_cols = ["trans_num", *LABEL_COLUMNS, *FLAGS]
    assert scores[input_cols].equals(expected[input_cols])
    previous_ids = run_sql(DERIVED_FEATURES, medium_data)["message_id"].to_pylist()
    assert scores.newly_served.any() and set(scores.index[~scores.newly_served]) == set(
        previous_ids
    )
    assert (scores.prediction == (scores.probability > 0.5)).all()
    # In the history, nearly all large late-night payments are fraud; unflagged ones rarely are.
    alert_rates = scores.groupby(
        ["unusual_amount", "late_night_transaction"]
    ).prediction.mean()
    assert alert_rates[0, 0] <= 0.25 and alert_rates[1, 1] >= 0.75


@pytest.mark.parametrize(
    "leaves", [(0.4, -0.1, -0.3), (0.1, 0.2, -0.3, 1e-17, 0.7, -0.7)]
)
def test_compiled_and_uncompiled_scores_match_near_threshold(
    spark, monkeypatch, leaves
):
    split = Row(
        feature="amt", threshold=1.0, below=1, not_below=1, missing=1, leaf=None
    )
    model = TreeModel(
        [[split, Row(**dict.fromkeys(TREE_NODE_SCHEMA) | {"leaf": x})] for x in leaves]
    )
    df = spark.range(1).selectExpr("double(id) AS amt")
    compiled_result = model.score(df).first()
    monkeypatch.setattr("tillwatch.models.trees.MAX_COMPILED_NODES", 0)
    assert model.score(df).first() == compiled_result


def test_scorer_switches_to_model_retrained_on_corrected_labels(spark, tmp_path):
    amounts = list(enumerate([10.0, 500.0] * 50))
    history = [
        {"id": n, "trans_num": f"t{n}", "amt": a, "is_fraud": 0} for n, a in amounts
    ]
    corrections = [
        {
            "line_id": n,
            "file_name": "july.csv",
            "line": f"0,,,,,{a}{',' * 13}t{n},,,,{int(a > 99)}",
        }
        for n, a in amounts
    ]
    messages = [
        {"message_id": n, "publish_time": 0, "data": pushed({"amt": 500})}
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=history,
        export_lines=corrections,
        raw_messages=messages,
    )
    source = StreamingSource(
        data_dir, tmp_path / "data", ["export_lines", "raw_messages"], files=2
    )

    def run():
        return serving.swap_model_while_serving_stream(
            spark, source.path, f"{tmp_path}/out"
        )

    source.deliver(files=1, only="raw_messages")
    run()
    source.deliver(only="export_lines")
    run()
    source.deliver()
    scores = run().collect()
    assert sorted(row.message_id for row in scores) == list(range(20))
    assert sorted((r.model_version, r.prediction) for r in scores) == 10 * [
        (0, 0)
    ] + 10 * [(1, 1)]


def test_retrained_tree_scores_match_mllib(spark, medium_data, tmp_path):
    predictions = training.train_serving_model(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    test_set = predictions[predictions.split == "test"]
    assert (
        test_set.prediction == test_set.is_fraud
    ).mean() > 1 - test_set.is_fraud.mean()
    (metrics,) = read_output_rows(tmp_path / "test_metrics")
    assert metrics["tp"] == (test_set.prediction & test_set.is_fraud).sum()

    release_dir = f"{tmp_path}/release/version=0"
    booster = GBTClassificationModel.load(f"{release_dir}/booster")
    records = run_sql(SCORING_RECORDS, medium_data).to_pandas().merge(test_set, on="id")
    baseline_auc = pairwise_auc(records.is_fraud, records.amt.fillna(0))
    assert pairwise_auc(records.is_fraud, records.probability) > baseline_auc + 0.02
    inputs = records[list(SERVED_INPUTS)]
    assert inputs.isna().any(axis=None)
    vectors = [
        (Vectors.dense(row),)
        for row in inputs.fillna(MISSING_VALUE_SENTINEL).to_numpy()
    ]
    mllib_rows = booster.transform(
        spark.createDataFrame(vectors, ["features"])
    ).collect()
    assert list(records.probability) == pytest.approx(
        [row.probability[1] for row in mllib_rows]
    )

    history = end_to_end.detect_fraud_end_to_end(
        spark, medium_data, release_dir=release_dir
    ).toPandas()
    assert 0 < history.alerted.mean() < 0.1


def test_model_too_large_to_compile_returns_same_results(
    spark, awkward_data, monkeypatch
):
    explanations = scoring.explain_alerts(spark, awkward_data).toArrow().to_pylist()
    monkeypatch.setattr("tillwatch.models.trees.MAX_COMPILED_NODES", 0)
    assert_same_rows(
        scoring.explain_alerts(spark, awkward_data).toArrow().to_pylist(), explanations
    )
    assert_matches_sql(
        score_messages_stream(spark, awkward_data), SCORED_RECORDS, awkward_data
    )


def test_missing_model_or_encoders_fail_fast(spark, tmp_path):
    data_dir = write_tables(tmp_path, feature_messages=[], card_transactions=[])
    with pytest.raises(FileNotFoundError, match="model_trees"):
        score_messages_stream(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    trees = [{"tree_id": 0, "nodes": [{"leaf": 1.0}]}]
    encoders = [{"column_name": "job", "classes": []}]
    write_tables(tmp_path, model_trees=trees, label_encoders=encoders)
    with pytest.raises(ValueError, match="merchant, category, gender, city, state$"):
        scoring.score_table_with_trees(spark, data_dir)


def test_pickled_model_scores_every_record(spark, awkward_data, tmp_path):
    (tmp_path / "rule.pickle").write_bytes(pickle.dumps(AmountModelStub()))
    scores_df = scoring.score_with_foreign_model(
        spark, awkward_data, f"{tmp_path}/rule.pickle"
    )
    expected = [
        (*key, float(record["amt"] >= 20) if "amt" in record else 0.25)
        for key, record in read_archived_features(awkward_data).items()
    ]
    assert sorted((*row[:2], row.probability) for row in scores_df.collect()) == sorted(
        expected
    )


def test_onnx_model_scores_every_record(spark, awkward_data, request):
    # Synthetic single-tree model: the margin is 2 when amt >= 20 and -2 otherwise.
    path = str(request.path.with_name("amount_rule.onnx"))
    scores = scoring.score_with_foreign_model(
        spark, awkward_data, path, inputs=["amt"]
    ).collect()
    expected = {
        key: 0.880797 if record.get("amt", 0) >= 20 else 0.119203
        for key, record in read_archived_features(awkward_data).items()
    }
    assert {row[:2]: row.probability for row in scores} == pytest.approx(
        expected, abs=1e-6
    )


def test_rejects_model_without_probability_output(spark, small_data, tmp_path):
    (tmp_path / "rule.pickle").write_bytes(pickle.dumps(MarginModelStub()))
    with pytest.raises(Exception, match="not probabilities"):
        scoring.score_with_foreign_model(spark, small_data, f"{tmp_path}/rule.pickle")


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_explanations_sum_feature_contributions_along_decision_paths(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    records = read_archived_features(data_dir)
    margins = defaultdict(float)
    contributions = defaultdict(float)
    for nodes in (tree["nodes"] for tree in read_table_rows(data_dir, "model_trees")):
        paths = {
            key: trace_decision_path(nodes, record) for key, record in records.items()
        }
        leaves_by_node = defaultdict(list)
        for path in paths.values():
            for node in path:
                leaves_by_node[node].append(nodes[path[-1]]["leaf"])
        node_means = {
            node: math.fsum(leaves) / len(leaves)
            for node, leaves in leaves_by_node.items()
        }
        for key, path in paths.items():
            margins[key] += nodes[path[-1]]["leaf"]
            for parent, child in zip(path, path[1:]):
                contributions[key, nodes[parent]["feature"]] += (
                    node_means[child] - node_means[parent]
                )

    explanations = scoring.explain_alerts(spark, data_dir, reasons=2).collect()
    alert_keys = [key for key in records if margins[key] > 0]
    assert sorted((row[:2], row.place) for row in explanations) == sorted(
        (key, rank) for key in alert_keys for rank in (1, 2)
    )
    for row in explanations:
        ranked = sorted(
            [0, 0, *(v for (key, _), v in contributions.items() if key == row[:2])]
        )[::-1]
        assert row.contribution == pytest.approx(
            contributions[row[:2], row.feature], abs=1e-9
        )
        assert row.contribution == pytest.approx(ranked[row.place - 1], abs=1e-9)
