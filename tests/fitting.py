"""Helpers for generating training data and spying on estimator fits."""

from tillwatch.schemas import MODEL_INPUTS


def make_synthetic_examples(spark, num_rows, amount_expr="exp(8 * size)"):
    """Generate synthetic payments whose fraud rate rises with the flags and ``size`` (0 to 1)."""

    def uniform_expr(seed):
        return f"pmod(xxhash64(id, {seed}), 1000000007) / 1000000007"

    flag_names = MODEL_INPUTS[1:]
    flag_exprs = (
        f"int({uniform_expr(seed)} < 0.3) AS {name}"
        for seed, name in enumerate(flag_names)
    )
    features_df = spark.range(num_rows).selectExpr(
        "id", f"{uniform_expr(7)} AS size", *flag_exprs
    )
    label_expr = f"int({uniform_expr(8)} < size * size / 2 + ({' + '.join(flag_names)}) / 9) AS is_fraud"
    return features_df.selectExpr(
        "id", f"double({amount_expr}) AS amt", *flag_names, label_expr
    )


def spy_on_fit(monkeypatch, estimator_cls):
    """Patch ``estimator_cls.fit`` and return a list that records each call's estimator and data."""
    calls, original_fit = [], estimator_cls.fit

    def fit_spy(estimator, examples):
        calls.append((estimator, examples))
        return original_fit(estimator, examples)

    monkeypatch.setattr(estimator_cls, "fit", fit_spy)
    return calls
