"""The application portfolio processed by batch jobs, and its train and test score tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import extend, project
from riskloom.operators.classifiers import Model
from riskloom.operators.cleaning import (
    apply_column_mapping,
    drop_unlabelled,
    cast_numeric_strings,
    sanitize_columns,
)
from riskloom.operators.history import (
    BLOCK_COUNT,
    HistoryTables,
    enrich_with_history,
    build_feature_blocks,
)
from riskloom.runtime import map_concurrently, run_concurrently
from riskloom.schema import ID, LABEL, SCORE
from riskloom.sources.csv_files import read_csv
from riskloom.sources.scratch import materialize, working_tables
from riskloom.sources.tables import Table

logger = logging.getLogger(__name__)

DATASET = "dataset"


@dataclass(frozen=True)
class Book:
    """Historical applications with outcomes (train) and newer applications to score (test)."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        train_path: str,
        test_path: str,
        multiline: bool = False,
    ) -> "Book":
        """Read both files, sanitize the train column names and apply the same mapping to test.

        Training takes many passes, so each CSV is parsed once and materialized as Parquet.
        """
        train_df, test_df = map_concurrently(
            spark,
            lambda path: read_csv(spark, path, multiline=multiline),
            [train_path, test_path],
        )
        train_df, mapping = sanitize_columns(train_df)
        logger.info(
            "renamed columns: %s",
            {old: new for old, new in mapping.items() if old != new},
        )
        renamed_dfs = [train_df, apply_column_mapping(test_df, mapping)]
        return cls(
            *map_concurrently(
                spark, lambda df: cast_numeric_strings(materialize(df)), renamed_dfs
            )
        )

    def with_history(self, history_df: DataFrame) -> "Book":
        """Left join per-applicant history features. Applicants without history get nulls."""
        features_df = history_df.drop(BLOCK_COUNT)
        return Book(
            self.train.join(features_df, ID, "left"),
            self.test.join(features_df, ID, "left"),
        )

    def stacked(self) -> DataFrame:
        """Union train and test, with a ``dataset`` column identifying the source.

        Schemas are inferred per file, so a column may be a string in only one of them. Such
        columns are cast to string in both, and models parse them leniently.
        """
        string_cols = {
            name.lower()
            for name, dtype in (*self.train.dtypes, *self.test.dtypes)
            if dtype == "string"
        }

        def align_and_tag(df: DataFrame, dataset: str) -> DataFrame:
            cols_to_cast = [
                name
                for name, dtype in df.dtypes
                if dtype != "string" and name.lower() in string_cols
            ]
            aligned_df = df.withColumns(
                {name: F.col(name).cast("string") for name in cols_to_cast}
            )
            return aligned_df.selectExpr(f"'{dataset}' AS {DATASET}", "*")

        return align_and_tag(self.train, "train").unionByName(
            align_and_tag(self.test, "test"), allowMissingColumns=True
        )


@dataclass(frozen=True)
class ScoreTables:
    """The score tables: (id, target, score) for train and (id, score) for test."""

    train: Table
    test: Table

    def read(self, spark: SparkSession) -> Book:
        return Book(self.train.read(spark), self.test.read(spark))

    def overwrite(self, scored: Book) -> None:
        """Overwrite both tables with the given scores."""
        run_concurrently(
            scored.train.sparkSession,
            lambda: self.train.overwrite(train_scores(scored.train)),
            lambda: self.test.overwrite(scored.test.select(ID, SCORE)),
        )


def train_scores(scored_df: DataFrame) -> DataFrame:
    """Project the labelled rows to the schema of the train score table."""
    return project(
        drop_unlabelled(scored_df),
        [ID],
        {LABEL: f"CAST({LABEL} AS double)", SCORE: SCORE},
    )


def score_portfolio(
    portfolio: Book,
    model: Model,
    tables: ScoreTables,
    history: HistoryTables | None = None,
) -> None:
    """Score every labelled train row and every test row, and overwrite the score tables.

    All scores are computed, in one pass over the history, before either table is written.
    """
    applications_df = Book(drop_unlabelled(portfolio.train), portfolio.test).stacked()
    if history:
        applications_df = enrich_with_history(
            applications_df, build_feature_blocks(history)
        )
    with working_tables(applications_df.sparkSession) as checkpoint:
        scores_df = checkpoint(
            model.score(applications_df).select(DATASET, ID, LABEL, SCORE)
        )
        tables.overwrite(
            Book(
                scores_df.filter(f"{DATASET} = 'train'"),
                scores_df.filter(f"{DATASET} = 'test'"),
            )
        )


def preview(spark: SparkSession, table: Table, rows: int = 20) -> DataFrame:
    """Return the rows with the lowest IDs and the table's total row count, to sanity-check a load."""
    stored_df = table.read(spark)
    return extend(
        stored_df.orderBy(ID).limit(rows), {"stored_rows": f"{stored_df.count()}L"}
    )
