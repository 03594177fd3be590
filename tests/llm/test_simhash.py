import random
import re

import numpy as np
import pytest
import xxhash

from riskloom.llm import queries
from riskloom.llm.components import connected_components, reduce_to_star_edges
from riskloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    group_fingerprints,
    near_duplicates,
)
from riskloom.sources.tables import read_table
from tests.llm.corpora import documents, prose
from tests.support import collect_sorted_rows, table


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def compute_expected_components(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "text", ["", "One", "Two words", "a tied vote here", prose(1, 70_000)], ids=len
)
def test_fingerprint_covers_full_text(text):
    assert compute_fingerprint(text.encode(), 3) == signed(fingerprint_by_hand(text))


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_grouping_handles_transitive_matches_and_skewed_buckets(
    spark, many_tasks, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    fingerprints += [rng.getrandbits(20) << 44 | rng.getrandbits(1) for _ in range(300)]
    rng.shuffle(fingerprints)
    df = table(
        spark, "doc_id long, fingerprint long", enumerate(map(signed, fingerprints))
    )
    actual = collect_sorted_rows(
        group_fingerprints(df, max_distance, block_rows=25), "doc_id", "component_id"
    )
    assert actual == list(
        enumerate(compute_expected_components(fingerprints, max_distance))
    )


def test_finds_connected_components_of_long_path_and_large_star(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(300, 800)),
        (850, 850),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 300) for node in [*range(301, 800), 900]),
    ]
    assert (
        collect_sorted_rows(
            connected_components(table(spark, "node long, other long", edges))
        )
        == expected
    )
    assert list(zip(*reduce_to_star_edges(np.array(edges).T))) == expected


def test_handles_edge_case_rows(spark):
    original = prose(2, 3000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, original),
        (4, original.upper() + " end"),
        (None, original),
    ]
    docs_df = documents(spark, [*rows, (6, prose(3)), (6, prose(3))])
    groups = collect_sorted_rows(near_duplicates(docs_df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (6, 6),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df, "doc_id"
    ) == [(None,), (1,), (4,), (6,)]
    assert near_duplicates(docs_df.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir):
    ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = list(map(fingerprint_by_hand, texts))
    expected = [
        (n, f"{fp:016x}", ids[c])
        for n, fp, c in zip(
            ids, fingerprints, compute_expected_components(fingerprints, 3)
        )
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, corpus_dir)) == expected
