import re

import numpy as np
import pytest
import xxhash

from riskloom.llm import queries_sql
from riskloom.llm.__main__ import main
from riskloom.llm.line_dedup import (
    MAX_BROADCAST_BYTES,
    BloomFilter,
    drop_repeated_lines,
    build_duplicate_filter,
)
from riskloom.sources.tables import read_table
from tests.llm.corpora import documents
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 8, 0], ids=["roomy", "squeezed", "joined"]
)
def test_keeps_duplicate_lines_only_in_first_document(spark, many_tasks, limit):
    rows = [
        (5, "Shared line one\nshort\nShared line one"),
        (
            7,
            " \tSHARED LINE ONE\r\nshort\nonly here, twice\nonly here, twice\nÉcole publique\n",
        ),
        (8, "shared line one"),
        (8, "shared line one"),
        (8, "another text under this id\nshared line one"),
        (9, "école publique\n😀😀😀😀😀😀😀😀😀"),
        (10, "😀😀😀😀😀😀😀😀😀"),
        (11, None),
        (12, ""),
        (None, "shared line one\nonly here, twice"),
    ]
    assert collect_sorted_rows(
        drop_repeated_lines(documents(spark, rows), max_broadcast_bytes=limit)
    ) == [
        (None, rows[-1][1], 2, 0),
        (5, rows[0][1], 3, 0),
        (7, "short\nonly here, twice\nonly here, twice\nÉcole publique\n", 6, 1),
        (8, "", 1, 1),
        (8, "", 1, 1),
        (8, "another text under this id", 2, 1),
        (9, rows[5][1], 2, 0),
        (10, rows[6][1], 1, 0),
        (11, "", 1, 0),
        (12, "", 1, 0),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, many_tasks):
    texts_df = spark.range(0, 21_000, numPartitions=7).selectExpr(
        "concat('line number ', id % 20000) AS text"
    )
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(b"line number %d" % n) for n in range(20_000)],
        np.uint64,
    )
    duplicate_filter = build_duplicate_filter(texts_df, 10, MAX_BROADCAST_BYTES)
    is_candidate = BloomFilter(
        duplicate_filter.fetch_words(), duplicate_filter.shards
    ).might_hold(hashes)
    assert is_candidate[:1000].all() and is_candidate[1000:].mean() < 0.01
    assert (
        build_duplicate_filter(texts_df, 10, 2048).size
        <= 2048
        < build_duplicate_filter(texts_df, 10, 256).size
    )


def test_filter_too_large_to_broadcast_shuffles_documents_only_once(
    spark, corpus_dir, many_tasks
):
    docs_df = read_table(spark, corpus_dir, "documents")
    joined_df = drop_repeated_lines(docs_df, max_broadcast_bytes=0)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        drop_repeated_lines(docs_df)
    )
    # One scan hashes the lines. The other is shuffled, and all three joins share that exchange.
    plan = get_physical_plan(joined_df).partition("Initial Plan")[0]
    assert plan.count("FileScan parquet [doc_id") == 2
    assert len(re.findall(r"ReusedExchange \[owner#\d+, text", plan)) == 2


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"])
def test_handles_long_documents_and_empty_input(spark, limit):
    lines = [f"line number {n}" for n in range(100_000)]
    docs_df = documents(spark, [(1, "\n".join(lines[1:])), (2, "\n".join(lines))])
    assert collect_sorted_rows(
        drop_repeated_lines(docs_df, 10, limit).filter("doc_id = 2")
    ) == [(2, lines[0], 100_000, 99_999)]
    assert drop_repeated_lines(docs_df.limit(0), 10, limit).isEmpty()


def test_cli_query_matches_reference_sql(spark, corpus_dir, tmp_path):
    main(["line_dedup", "--tables", corpus_dir, "--output", f"{tmp_path}/lines"], spark)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/lines"), queries_sql.LINE_DEDUP, corpus_dir
    )
