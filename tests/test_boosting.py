"""Test blockwise gradient boosting against MLlib's GBTClassifier fitted on the same data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from riskloom.operators.classifiers import BOOSTED_TREES, fit_candidates
from riskloom.operators.cleaning import FeatureColumns
from tests.support import collect_sorted_rows

FEATURE_COLUMNS = FeatureColumns(["kind"], ["x", "y", "gappy", "flag", "constant"])
KIND_AND_X_LABEL_EXPR = (
    "int(pmod(hash(id), 40) < id % 7 + pmod(hash(id, 1), 1000) / 80)"
)


def make_training_df(spark, num_rows: int, label: str = KIND_AND_X_LABEL_EXPR):
    return spark.range(num_rows).selectExpr(
        "id AS sk_id_curr",
        f"{label} AS target",
        "IF(id % 31 = 0, NULL, string(id % 7)) AS kind",
        "pmod(hash(id, 1), 1000) / 10 AS x",
        "hash(id, 2) / 1e6 AS y",
        "IF(id % 3 = 0, NULL, pmod(hash(id, 3), 11) - 5) AS gappy",
        "pmod(hash(id, 4), 2) AS flag",
        "1 AS constant",
    )


def collect_scores(model, df):
    return collect_sorted_rows(model.score(df), "sk_id_curr", "pd_1")


def test_large_table_uses_blockwise_boosting(spark, monkeypatch):
    train_df = make_training_df(spark, 120_000)
    candidate = BOOSTED_TREES.but(maxIter=2)
    (mllib_model,) = fit_candidates(
        train_df, FEATURE_COLUMNS, [replace(candidate, estimator=GBTClassifier)]
    )
    monkeypatch.setattr(
        GBTClassifier, "_fit_java", lambda *_: pytest.fail("fitted row by row")
    )
    (model,) = fit_candidates(train_df, FEATURE_COLUMNS, [candidate])
    eval_df = make_training_df(spark, 2000)
    np.testing.assert_allclose(
        collect_scores(model, eval_df),
        collect_scores(mllib_model, eval_df),
        rtol=0,
        atol=1e-12,
    )
