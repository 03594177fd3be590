"""Credit-history features from the six raw tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import project
from riskloom.operators import coverage, history
from riskloom.plans.book import DATASET
from riskloom.queries.inputs import read_portfolio, read_history, read_tables
from riskloom.schema import CATEGORIES, ID, LABEL, NUMERICS
from riskloom.sources.tables import read_table


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans from other lenders into 13 features per applicant."""
    return history.bureau_features(read_table(spark, data_dir, "bureau_loans"))


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau loan statuses into 34 features per applicant."""
    balances, loans = read_tables(spark, data_dir, "bureau_balances", "bureau_loans")
    return history.bureau_balance_features(balances, loans)


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications into 21 features per applicant."""
    applications = read_table(spark, data_dir, "previous_applications")
    return history.previous_application_features(applications)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installments, including underpayments and late payments, into 19 features per applicant."""
    return history.installment_features(
        read_table(spark, data_dir, "installment_payments")
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan snapshots into 13 features per applicant."""
    return history.pos_cash_features(read_table(spark, data_dir, "pos_cash_balances"))


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly credit card statements into 18 features per applicant."""
    return history.credit_card_features(read_table(spark, data_dir, "card_balances"))


def enrich_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every application with all 170 model inputs: 52 application and 118 history features."""
    application_columns = [DATASET, ID, LABEL, *CATEGORIES, *NUMERICS]
    applications = project(
        read_portfolio(spark, data_dir).stacked(), application_columns
    )
    return history.enrich_with_history(
        applications, history.build_feature_blocks(read_history(spark, data_dir))
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched rows and applicants without records for each history table."""
    portfolio = read_portfolio(spark, data_dir)
    applicants = history.distinct_applicants([portfolio.train, portfolio.test])
    return coverage.history_coverage(read_history(spark, data_dir), applicants)
