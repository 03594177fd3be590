import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup, queries, queries_sql
from riskloom.llm.exact_dedup import (
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import documents
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    long_text = "word " * 400_000
    rows = [
        (1, "a b"),
        (3, "a\tb\r\n"),
        (2, " ab\x0b\x0c"),
        (None, "a   b"),
        (4, "A b"),
        (5, "a\xa0b"),
    ]
    rows += [
        (6, None),
        (7, ""),
        (8, " "),
        (9, "twice"),
        (9, "twice"),
        (10, long_text),
        (11, long_text + "!"),
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(find_exact_duplicates(docs_df)) == [
        *((doc_id, 2, 4, doc_id == 2) for doc_id in (None, 1, 2, 3)),
        *((doc_id, doc_id, 1, True) for doc_id in (4, 5)),
        *((doc_id, 8, 3, doc_id == 8) for doc_id in (6, 7, 8)),
        (9, 9, 2, False),
        (9, 9, 2, True),
        *((doc_id, doc_id, 1, True) for doc_id in (10, 11)),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (2,),
        (4,),
        (5,),
        (8,),
        (9,),
        (10,),
        (11,),
    ]


@pytest.mark.parametrize("key_bits", [62, 3], ids=["wide keys", "colliding keys"])
def test_splits_hot_key_across_pages_and_resolves_hash_collisions(
    spark, many_tasks, monkeypatch, key_bits
):
    texts = ["hot" if n % 3 == 0 else f"text {n // 2}" for n in range(900)]
    materialized_dfs = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), bucket_bytes=8000, key_bits=key_bits
    )
    text_counts = Counter(texts)
    assert collect_sorted_rows(result_df) == [
        (n, texts.index(t), text_counts[t], texts.index(t) == n)
        for n, t in enumerate(texts)
    ]

    (entries_df,) = (df for df in materialized_dfs if "link" in df.columns)
    assert (
        max(Counter(collect_sorted_rows(entries_df, "bucket", "page")).values()) < 150
    )
    assert not any(
        re.search("Python|Pandas|Arrow", get_physical_plan(df))
        for df in [*materialized_dfs, result_df]
    )


def test_directory_doubles_and_splits_only_overflowing_buckets(spark):
    loads_df = table(
        spark,
        "key long, load long",
        [(0b0000, 6), (0b0010, 6), (0b0100, 6), (0b1000, 3), (0b1111, 3)],
    )
    directory = build_directory(loads_df, capacity=10, key_bits=4)
    assert directory.depth == 3
    assert [bucket for _, bucket in collect_sorted_rows(directory.slots)] == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        *[0b11] * 4,
    ]


def test_supports_custom_dedup_key_passthrough_columns_and_empty_input(spark):
    docs_df = documents(spark, [(1, "Case"), (2, "case")])
    result_df = find_exact_duplicates(docs_df, F.lower("text"), carried=["key"])
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, True, "clash"),
        (2, 1, 2, False, "clash"),
    ]
    assert drop_exact_duplicates(docs_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, corpus_dir), queries_sql.EXACT_DEDUP, corpus_dir
    )
