"""Single-pass estimates from mergeable sketches, which shuffle kilobytes at any table size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import month_start
from tillwatch.plans.evaluation import load_labelled_scores
from tillwatch.schemas import TIME
from tillwatch.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

_AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

_SCORE_QUANTILES = 1_000

# Tracking 50 times the maximum number of heavy hitters keeps the error below share / 10.
_TRACKED_PER_HEAVY_MERCHANT = 50


def approx_state_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cards, merchants and defrauded cards per state and overall, within 5%.

    The overall row is the union of the per-state sketches, which avoids a second pass.
    """
    sketch_inputs = {
        "cardholders": F.col("cc_num"),
        # HLL sketches ignore empty strings, so add a prefix to count an empty merchant name.
        "merchants": F.concat(F.lit("="), "merchant"),
        "defrauded_cardholders": F.when(F.col("is_fraud") == 1, F.col("cc_num")),
    }
    transactions = read_table(spark, data_dir, "card_transactions")
    by_state = transactions.groupBy("state").agg(
        F.count("*").alias("transactions"),
        *(
            F.hll_sketch_agg(col, _DISTINCT_PRECISION).alias(name)
            for name, col in sketch_inputs.items()
        ),
    )
    overall = by_state.agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    sketches = by_state.withColumn("scope", F.lit("state")).unionByName(
        overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )
    # Union each sketch with itself to make its estimate independent of row order.
    estimates = (
        F.hll_sketch_estimate(F.hll_union(name, name)).alias(name)
        for name in sketch_inputs
    )
    return sketches.select("scope", "state", "transactions", *estimates)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by category and label.

    Use these to check the unusual-amount rule against the tails of the observed distributions.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    quantiles = F.percentile_approx(
        "amt", list(_AMOUNT_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        transactions.where(F.col("amt").isNotNull())
        .groupBy("category", "is_fraud")
        .agg(
            F.count("*").alias("amounts"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_AMOUNT_QUANTILES)
            ),
        )
    )


def approx_auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly ROC AUC of the published probabilities, within 0.002.

    Each label's scores are summarised by evenly spaced quantiles. Unlike with fixed bins, the
    error bound holds even when the scores are tightly clustered.
    """
    levels = ", ".join(
        f"{(step + 0.5) / _SCORE_QUANTILES}D" for step in range(_SCORE_QUANTILES)
    )

    def approx_score_quantiles(label: int) -> Column:
        scores = F.when(F.col("is_fraud") == label, F.col("score"))
        return F.percentile_approx(
            scores, F.expr(f"array({levels})"), _QUANTILE_ACCURACY
        )

    by_month = load_labelled_scores(spark, data_dir).groupBy(
        month_start(F.col(TIME)).alias("month_start")
    )
    monthly_quantiles = by_month.agg(
        F.count_if(F.col("is_fraud") == 1).alias("positives"),
        F.count_if(F.col("is_fraud") == 0).alias("negatives"),
        approx_score_quantiles(1).alias("fraud_scores"),
        approx_score_quantiles(0).alias("honest_scores"),
    )
    auc = _rank_sum_auc(F.col("fraud_scores"), F.col("honest_scores"), _SCORE_QUANTILES)
    return monthly_quantiles.select(
        "month_start", "positives", "negatives", auc.alias("auc")
    )


def approx_heavy_merchants(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter merchants in all and in fraudulent transactions, using a top-k sketch.

    Every merchant with at least ``share`` of a population's rows is returned, and none with less
    than ``0.8 * share``.
    """
    top_k = round(2 / share)
    max_items_tracked = round(_TRACKED_PER_HEAVY_MERCHANT / share)
    transactions = read_table(spark, data_dir, "card_transactions")
    population_rows = transactions.where(F.col("merchant").isNotNull()).selectExpr(
        "merchant",
        "explode(IF(is_fraud = 1, array('all', 'fraud'), array('all'))) AS population",
    )
    top_merchants = population_rows.groupBy("population").agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k(merchant, {top_k}, {max_items_tracked})").alias("top"),
    )
    return (
        top_merchants.select(
            "population", "total", F.inline("top").alias("merchant", "estimated_rows")
        )
        .where(F.col("estimated_rows") >= 0.9 * share * F.col("total"))
        .select("population", "merchant", "total", "estimated_rows")
    )


def _rank_sum_auc(
    positive_scores: Column, negative_scores: Column, length: int
) -> Column:
    """Compute the rank-sum ROC AUC of two arrays of ``length`` scores with a single sort.

    To handle ties, each negative score is included twice, sorting once before and once after an
    equal positive score. A positive score is then preceded by two entries for each lower negative
    score and one for each tie.
    """

    def add_tiebreaker(scores: Column, tie_order: int) -> Column:
        return F.transform(
            scores, lambda s: F.struct(s.alias("s"), F.lit(tie_order).alias("tie"))
        )

    ranked = F.sort_array(
        F.concat(
            add_tiebreaker(negative_scores, -1),
            add_tiebreaker(positive_scores, 0),
            add_tiebreaker(negative_scores, 1),
        )
    )
    positive_ranks = F.transform(
        ranked, lambda entry, rank: F.when(entry.tie == 0, rank).otherwise(0)
    )
    rank_sum = F.aggregate(positive_ranks, F.lit(0.0), lambda acc, rank: acc + rank)
    return (rank_sum - length * (length - 1) / 2) / (2 * length * length)
