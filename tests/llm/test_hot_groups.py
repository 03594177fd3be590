"""Partitions must stay balanced under host, source or text skew, even without adaptive execution.

All URLs and pages in these tests are synthetic.
"""

from collections import Counter

import pytest

from riskloom.llm.components import connected_components, large_star
from riskloom.llm.curriculum import assign_positions
from riskloom.llm.html_extraction import extract_articles
from riskloom.llm.queries import build_ramp_schedule
from riskloom.llm.salting import join_salted
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.url_filter import classify_urls
from riskloom.runtime import session_settings
from tests.support import collect_sorted_rows, table

NUM_ROWS = 30_000
SKEWED_GROUP_EXPR = "IF(id % 3 > 0, 0, id % 100)"


@pytest.fixture(autouse=True)
def fixed_plans(spark, many_tasks):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def assert_complete_and_balanced(df):
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    assert (
        partition_sizes.total() == NUM_ROWS
        and max(partition_sizes.values()) < NUM_ROWS / 3
    )


def test_salted_join_matches_left_join(spark):
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        f"IF(id % 5 = 0, NULL, {SKEWED_GROUP_EXPR}) AS key", "id"
    )
    lookup_df = table(
        spark,
        "key long, name string",
        [(0, "hot"), (3, "cold"), (None, "none"), (-1, "unused")],
    )
    joined_df = join_salted(skewed_df, lookup_df, "key", ["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert_complete_and_balanced(joined_df)
    assert_complete_and_balanced(
        join_salted(skewed_df, lookup_df.limit(0), "key", ["id"])
    )
    assert join_salted(skewed_df.limit(0), lookup_df, "key", ["id"]).isEmpty()


@pytest.mark.parametrize(
    "operator",
    [extract_articles, lambda pages_df: classify_urls(pages_df, pages_df)],
    ids=["articles", "urls"],
)
def test_partitions_stay_balanced_with_skewed_host(spark, operator):
    pages_df = spark.range(NUM_ROWS).selectExpr(
        "id AS page_id",
        f"concat('http://h', {SKEWED_GROUP_EXPR}, '.example/') AS url",
        "concat('<p>Story ', id) AS html",
        "id % 7 = 0 AS bad",
    )
    assert_complete_and_balanced(operator(pages_df))


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicates,
        lambda docs_df: assign_positions(docs_df, build_ramp_schedule(docs_df)),
    ],
    ids=["near copies", "mix"],
)
def test_partitions_stay_balanced_with_skewed_text_and_source(spark, operator):
    docs_df = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id",
        f"concat('text number ', {SKEWED_GROUP_EXPR}) AS text",
        f"string({SKEWED_GROUP_EXPR}) AS source",
    )
    assert_complete_and_balanced(operator(docs_df))


def test_connected_components_handles_high_degree_node(spark):
    star_edges_df = spark.range(2, NUM_ROWS + 2).selectExpr("id AS node", "1L AS other")
    assert_complete_and_balanced(
        large_star(star_edges_df, table(spark, "node long, lowest long", [(1, 0)]))
    )

    edges_df = star_edges_df.union(table(spark, "node long, other long", [(1, 0)]))
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, 0) for node in range(1, NUM_ROWS + 2)
    ]
