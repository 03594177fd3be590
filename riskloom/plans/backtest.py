"""Out-of-time backtesting: each quarter is scored by a model trained only on earlier applications."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate, extend, project, quote
from riskloom.operators.classifiers import FittedModel
from riskloom.operators.cleaning import (
    FeatureColumns,
    clean_features,
    filter_known_outcomes,
)
from riskloom.operators.families import Point
from riskloom.operators.metrics import roc_auc
from riskloom.operators.ordering import over
from riskloom.operators.refitting import fit_point_on_subsets
from riskloom.operators.subsets import Subsets
from riskloom.runtime import map_concurrently
from riskloom.schema import ID, LABEL, SCORE
from riskloom.sources.scratch import materialize, working_parts

QUARTER = "quarter_start"

_FIRST_DAY = "first_day_of_quarter"
_NULL_SCORE = {SCORE: "CAST(NULL AS double)"}


def backtest(
    applications: DataFrame,
    columns: FeatureColumns,
    family: str,
    params: Point,
    date_col: str = "applied_on",
) -> DataFrame:
    """Return each dated, labelled application with its quarter, ``fit_rows``, score and ``quarter_auc``.

    Preprocessing and the model are refitted for each quarter. Scores are null unless the preceding
    quarters contain both classes. Only per-quarter aggregates and models are collected or broadcast.
    """
    dated_df = filter_known_outcomes(applications).filter(f"{date_col} IS NOT NULL")
    cases_df = extend(
        dated_df, {_FIRST_DAY: f"unix_date(trunc({date_col}, 'quarter'))"}
    )
    counts_df = aggregate(
        cases_df, [_FIRST_DAY], {"n": "count(*)", "defaults": f"count_if({LABEL} = 1)"}
    )
    prior_window = over([], [_FIRST_DAY], before=True)
    prior_count_exprs = {
        name: f"coalesce(sum({name}) {prior_window}, 0)" for name in ("n", "defaults")
    }
    prior_counts = sorted(project(counts_df, [_FIRST_DAY], prior_count_exprs).collect())
    train_sizes = {start: n for start, n, _ in prior_counts}
    scorable_quarters = [
        start for start, n, defaults in prior_counts if 0 < defaults < n
    ]

    def format_result(scored_df: DataFrame, train_size: int) -> DataFrame:
        result_exprs = {
            LABEL: f"double({LABEL})",
            "fit_rows": f"{train_size}L",
            SCORE: SCORE,
        }
        return project(
            scored_df,
            [ID],
            {QUARTER: f"date_from_unix_date({_FIRST_DAY})", **result_exprs},
        )

    result_dfs = [
        format_result(
            extend(cases_df.filter(f"{_FIRST_DAY} = {start}"), _NULL_SCORE), n
        )
        for start, n in train_sizes.items()
        if start not in scorable_quarters
    ]
    if scorable_quarters:
        with working_parts(
            _clean_cases(cases_df, columns), _FIRST_DAY
        ) as partitioned_df:

            def score_quarter(task: tuple[int, FittedModel]) -> DataFrame:
                start, model = task
                quarter_df = partitioned_df.filter(f"{_FIRST_DAY} = {start}")
                return materialize(
                    format_result(model.score(quarter_df), train_sizes[start])
                )

            train_quarters = [
                [quarter for quarter in train_sizes if quarter < start]
                for start in scorable_quarters
            ]
            models = fit_point_on_subsets(
                Subsets(partitioned_df, _FIRST_DAY, train_quarters),
                columns,
                family,
                params,
            )
            result_dfs += map_concurrently(
                applications.sparkSession, score_quarter, zip(scorable_quarters, models)
            )

    scores_df = reduce(
        DataFrame.union,
        result_dfs,
        format_result(extend(cases_df.limit(0), _NULL_SCORE), 0),
    )
    auc_df = roc_auc(scores_df.filter(f"{SCORE} IS NOT NULL"), [QUARTER]).selectExpr(
        QUARTER, "auc AS quarter_auc"
    )
    return scores_df.join(F.broadcast(auc_df), QUARTER, "left").select(
        *scores_df.columns, "quarter_auc"
    )


def _clean_cases(cases_df: DataFrame, columns: FeatureColumns) -> DataFrame:
    string_casts = {
        name: f"CAST({quote(name)} AS string)" for name in columns.categories
    }
    cleaned_df = clean_features(cases_df, columns, [ID, _FIRST_DAY])
    return project(cleaned_df, [ID, _FIRST_DAY, LABEL, *columns.numerics], string_casts)
