import numpy as np
import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.search import (
    VectorBlock,
    compute_sketches,
    find_candidate_pairs,
    search_top_k,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


def vectors(spark, rows, element_type="double"):
    return with_conflicting_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


@pytest.mark.parametrize(
    "metric, kind", [("inner_product", "long"), ("squared_distance", "double")]
)
def test_blockwise_search_matches_brute_force_with_ties(
    spark, many_tasks, metric, kind
):
    values = np.random.default_rng(1).integers(-2, 3, (600, 7))
    values[::3] = values[0]
    corpus = vectors(spark, enumerate(values.tolist()), kind)
    result_df = search_top_k(
        corpus.filter("vec_id < 40"),
        corpus,
        4,
        metric,
        query_block_rows=16,
        corpus_block_rows=250,
    )

    expected = []
    for query_id in range(40):
        is_distance = metric == "squared_distance"
        scores = (
            ((values - values[query_id]) ** 2).sum(axis=1)
            if is_distance
            else values @ values[query_id]
        )
        ranked_ids = sorted(
            set(range(600)) - {query_id},
            key=lambda n: (scores[n] if is_distance else -scores[n], n),
        )
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked_ids[:4], 1)
        ]
    assert_same_rows(result_df.collect(), expected)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_lower_bounds_tighten_with_resolution_and_never_exceed_exact_distance():
    left, right = np.random.default_rng(2).normal(size=(2, 200, 32))
    bounds = [
        ((compute_sketches(left, n) - compute_sketches(right, n)) ** 2).sum(axis=1)
        for n in (1, 4, 16, 32)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    np.testing.assert_allclose(bounds[-1], ((left - right) ** 2).sum(axis=1))


def test_prunes_distant_clusters_without_computing_exact_distances():
    values = (
        np.random.default_rng(3).normal(size=(100, 32))
        + 10 * (np.arange(100) // 10)[:, None]
    )
    block = VectorBlock(
        np.arange(100),
        values,
        (values**2).sum(axis=1),
        [compute_sketches(values, n) for n in (1, 4)],
    )
    query_idx, corpus_idx = find_candidate_pairs(
        block, block, np.arange(100), np.full(100, 200.0), "squared_distance"
    )
    assert len(query_idx) == 1000 and (query_idx // 10 == corpus_idx // 10).all()


def test_handles_edge_case_rows(spark):
    rows = [(1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [3.0]), (3, []), (None, [9.0, 9.0])]
    rows += [(4, None), (5, [NAN, 1.0]), (6, [None, 1.0]), (7, [-INF, 1.0])]
    corpus = vectors(spark, rows)
    assert collect_sorted_rows(
        search_top_k(corpus.filter("vec_id NOT IN (2, 3)"), corpus, 5)
    ) == [(1, 1, 2, 3.0), (1, 2, 3, 0.0)]
    assert collect_sorted_rows(
        search_top_k(corpus.filter("vec_id = 2"), corpus, 1, skip_own_id=False)
    ) == [(2, 1, 2, 9.0)]
    assert (
        search_top_k(corpus, corpus.limit(0), 5).isEmpty()
        and search_top_k(corpus.limit(0), corpus, 5).isEmpty()
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus_dir),
        queries_sql.NEAREST_VECTORS,
        corpus_dir,
    )
