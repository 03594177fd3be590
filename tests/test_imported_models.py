import json
import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector

from riskloom.operators.classifiers import positive_probability
from riskloom.operators.features import CategoricalFeature, NumericFeature
from riskloom.plans.book import Book, score_portfolio
from riskloom.queries.inputs import score_tables
from riskloom.sources.locations import open_model
from tests.support import INF, make_booster_stump, collect_sorted_rows, table

SCHEMA = "n int, KIND string, X double, label double"


@pytest.fixture(scope="module")
def foreign(spark):
    """Fit a pipeline of built-in MLlib stages on data where the median of X is 0.25."""
    rows = [
        (0, "a", 0.1, 0.0),
        (1, "a", 0.25, 1.0),
        (2, "b", 0.9, 1.0),
        (3, "a", None, 0.0),
    ]
    stages = [
        StringIndexer(inputCol="KIND", outputCol="KIND_idx", handleInvalid="keep"),
        Imputer(inputCols=["X"], outputCols=["X_imp"], strategy="median"),
        VectorAssembler(inputCols=["KIND_idx", "X_imp"], outputCol="features"),
        LogisticRegression(maxIter=3),
    ]
    return Pipeline(stages=stages).fit(table(spark, SCHEMA, rows))


def test_imported_model_handles_infinite_values_and_missing_columns(
    spark, foreign, tmp_path
):
    foreign.save(f"{tmp_path}/model")
    model = open_model(spark, f"{tmp_path}/model")
    expected = (
        foreign.transform(table(spark, SCHEMA, [(7, None, 0.25, None)]))
        .first()
        .probability[1]
    )
    assert collect_sorted_rows(
        model.score(table(spark, "n int, x double", [(7, INF)]))
    ) == [(7, INF, expected)]


def test_positive_probability_accepts_scalar_array_and_vector(spark):
    outputs = table(
        spark,
        "number float, classes array<double>",
        [(7.5, [0.75, 0.25]), (None, [0.0, 1.0])],
    )
    outputs = outputs.withColumn("vector", array_to_vector("classes"))
    scores = outputs.select(
        *(positive_probability(outputs, name) for name in outputs.columns)
    )
    assert collect_sorted_rows(scores) == [(None, 1.0, 1.0), (7.5, 0.25, 0.25)]


def test_batch_scoring_supports_scalar_probability_column(spark, foreign, tmp_path):
    probability_stage = SQLTransformer(
        statement="SELECT *, X_imp / 2 AS probability FROM __THIS__"
    )
    PipelineModel([foreign.stages[1], probability_stage]).save(f"{tmp_path}/model")
    df = table(
        spark, "sk_id_curr long, target int, x double", [(1, 0, 0.5), (2, 1, None)]
    )
    tables = score_tables(str(tmp_path))
    score_portfolio(Book(df, df), open_model(spark, f"{tmp_path}/model"), tables)
    assert collect_sorted_rows(tables.read(spark).test) == [(1, 0.25), (2, 0.125)]


def test_imports_boosted_trees_without_xgboost(spark, foreign, tmp_path):
    PipelineModel(foreign.stages[:-1]).save(f"{tmp_path}/model")
    stage = {
        "metadata": json.dumps({"paramMap": {"missing": 0.0}}),
        "model": make_booster_stump(),
    }
    for subdir, text in stage.items():
        folder = tmp_path / "model/stages/3_SparkXGBClassifier_0" / subdir
        folder.mkdir(parents=True)
        (folder / "part-00000").write_text(text)

    model = open_model(spark, f"{tmp_path}/model")
    assert model.features == [
        CategoricalFeature("KIND", ["a", "b"]),
        NumericFeature("X", 0.25),
    ]
    scores = collect_sorted_rows(
        model.score(table(spark, "n int, x double", [(0, None), (1, 0.0)])), "n", "pd_1"
    )
    assert scores == [
        (n, pytest.approx(1 / (1 + 4 * math.exp(-leaf))))
        for n, leaf in enumerate([-1, 1])
    ]
