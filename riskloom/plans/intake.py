"""Ingestion jobs that convert request bodies into events for the scoring stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.times import PROCESSING_TIME
from riskloom.operators.messages import encode_applications
from riskloom.operators.requests import (
    select_accepted,
    check_requests,
    build_enriched_events,
    select_rejected,
)
from riskloom.runtime import persisted, run_concurrently
from riskloom.sources.tables import Table
from riskloom.sources.topics import Topic


def validate_requests(
    requests_df: DataFrame, accepted_table: Table, rejected_table: Table
) -> None:
    """Write valid requests as typed records, and invalid ones with their bodies and rejection reasons."""
    with persisted(check_requests(requests_df)) as checked_df:
        run_concurrently(
            requests_df.sparkSession,
            lambda: accepted_table.overwrite(select_accepted(checked_df)),
            lambda: rejected_table.overwrite(select_rejected(checked_df)),
        )


def run_intake(
    requests_df: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    topic: Topic,
    rejected_table: Table,
    timestamp_expr: str = PROCESSING_TIME,
) -> None:
    """Validate and enrich requests, and publish one event per accepted request.

    Missing fields are filled from the first DataFrame in ``lookup_dfs`` that contains the
    applicant. ``timestamp_expr`` is the SQL expression for the event time.
    """
    with persisted(check_requests(requests_df)) as checked_df:
        run_concurrently(
            requests_df.sparkSession,
            lambda: topic.publish(
                build_enriched_events(
                    select_accepted(checked_df), lookup_dfs, timestamp_expr
                )
            ),
            lambda: rejected_table.overwrite(select_rejected(checked_df)),
        )


def publish_applications(applications: DataFrame, topic: Topic) -> None:
    """Publish applications as events, timestamped with the publish time."""
    topic.publish(encode_applications(applications))
