import math
import re
from collections import Counter

import pytest

from riskloom.llm import queries
from riskloom.llm.curriculum import assign_positions, build_training_mix
from riskloom.runtime import session_settings
from riskloom.sources.tables import read_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, table


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id long, source string, text string", rows)
    )


def make_schedule_df(spark, **knots_by_source):
    rows = [
        (source, *knot) for source, knots in knots_by_source.items() for knot in knots
    ]
    return table(spark, "source string, time double, weight double", rows)


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        if not (
            newly_capped := {
                s: 3 * sizes[s]
                for s, weight in uncapped.items()
                if scale * weight > 3 * sizes[s]
            }
        ):
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs_df = make_corpus_df(
        spark, [(n, ("ramp", "gap")[n % 2], "two words") for n in range(8)]
    )
    schedule_df = make_schedule_df(
        spark, ramp=[(0, 0), (1, 2)], gap=[(0, 1), (1, 0), (3, 0), (4, 1), (None, 9)]
    )
    positions_df = assign_positions(docs_df, schedule_df).selectExpr(
        "source", "explode(positions)"
    )
    quantiles = [1 / 8, 3 / 8, 5 / 8, 7 / 8]
    gap_positions = [
        1 - math.sqrt(1 - 2 * x) if x < 0.5 else 3 + math.sqrt(2 * x - 1)
        for x in quantiles
    ]
    assert [time for _, time in collect_sorted_rows(positions_df)] == pytest.approx(
        [*gap_positions, *map(math.sqrt, quantiles)]
    )


def test_training_order_follows_schedule(spark, many_tasks):
    docs_df = make_corpus_df(
        spark,
        [(n, "early" if n % 4 else "late", "three words each") for n in range(2000)],
    )
    mix_df = build_training_mix(
        docs_df, make_schedule_df(spark, early=[(0, 1), (1, 0)], late=[(0, 0), (1, 1)])
    )
    assert mix_df.columns == docs_df.columns
    assert "rangepartitioning" in get_physical_plan(mix_df) and not re.search(
        "Python|Pandas|Arrow", get_physical_plan(mix_df)
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?key", get_physical_plan(mix_df)
            )
        )
        == 2
    )
    rows = mix_df.collect()
    late_by_quarter = [
        sum(row.source == "late" for row in rows[start : start + 500])
        for start in range(0, 2000, 500)
    ]
    assert late_by_quarter == pytest.approx([62.5, 187.5, 312.5, 437.5], abs=2)
    doc_counts = Counter((row.source, row.doc_id) for row in rows)
    assert {(source, count) for (source, _), count in doc_counts.items()} == {
        ("early", 1),
        ("late", 2),
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " "),
        (3, "a", "x y"),
        (3, "a", "x y"),
        (None, "a", "x y"),
    ]
    docs_df = make_corpus_df(
        spark, [*rows, (4, "blank", ""), (5, "unscheduled", "word " * 300_000)]
    )
    schedule_df = make_schedule_df(
        spark, a=[(0, 1), (1, 1)], blank=[(0, 1), (1, 1)], absent=[(0, 1), (1, 1)]
    )
    assert Counter(
        collect_sorted_rows(build_training_mix(docs_df, schedule_df), "doc_id")
    ) == {(3,): 6, (None,): 3}
    assert build_training_mix(
        docs_df.limit(0), queries.build_ramp_schedule(docs_df.limit(0))
    ).isEmpty()


def test_query_meets_redistributed_targets_regardless_of_partitioning(
    spark, corpus_dir
):
    docs = collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "source", "text"
    )
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, _, text in docs
    }
    sizes = Counter()
    for doc_id, source, _ in docs:
        sizes[source] += word_counts[doc_id]
    weights = {
        source: n % 3 + 1
        for n, source in enumerate([*sorted(sizes.keys() - {None}), None])
    }
    targets = compute_expected_targets(sizes, weights)
    assert targets[None] == 3 * sizes[None]

    rows = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in rows} == word_counts
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert queries.source_mix(spark, corpus_dir).collect() == rows
