"""Exact nearest-neighbour search that prunes with segment means and standard deviations.

Split two vectors into segments of length l. Their squared distance is at least the sum over segments
of ``l * ((mean_x - mean_q)^2 + (std_x - std_q)^2)``, and finer segments give a tighter bound (Hwang, Han
and Ahn, 2012). Since ``2 x.q = |x|^2 + |q|^2 - distance^2``, it bounds the inner product as well.

Queries and corpus are hash-partitioned into blocks, and a task searches one pair of blocks (a tile)
at a time. Neither side is broadcast, so both may be of any size.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

Metric = Literal["inner_product", "squared_distance"]

# Bounds are relaxed by this fraction of the squared norms, so that rounding error never prunes a tie.
_PRUNING_TOLERANCE = 1e-9
_MAX_CHUNK_ROWS = 512
_MAX_GATHERED_VALUES = 1 << 20


class VectorBlock(NamedTuple):
    """Vectors sorted by id, with their squared norms and one sketch per resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    sketches: list[np.ndarray]


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    skip_own_id: bool = True,
    resolutions: Sequence[int] = (2, 8, 32),
    query_block_rows: int = 2048,
    corpus_block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Rows are ranked by highest inner product or lowest
    squared distance, with ties broken by the smaller id. Integer vectors are scored in 64-bit
    integers, others in doubles. ``resolutions`` lists the segment counts, from coarse to fine.

    A row is excluded if its id, its vector or a component is null, NaN or infinite. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors, including empty ones, are
    zero-padded. A query with fewer than ``k`` candidates returns them all, so an empty input returns no rows.
    Other columns are ignored.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(
            "k must be positive and the metric inner_product or squared_distance"
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    n_blocks = {
        "query_block": max(1, math.ceil(queries.count() / query_block_rows)),
        "corpus_block": max(1, math.ceil(corpus.count() / corpus_block_rows)),
    }

    def group_by_tile(df: DataFrame, block_col: str, other_col: str):
        block_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks[block_col])).cast("int")
        other_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_col] - 1)))
        return (
            _select_valid_vectors(df, numeric_type)
            .select("*", block_id.alias(block_col), other_ids.alias(other_col))
            .groupBy(*n_blocks)
        )

    def search_cogroup(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        query_block, corpus_block = _to_vector_blocks(
            [query_table, corpus_table], resolutions
        )
        query_idx, corpus_idx, scores = _search_tile(
            query_block, corpus_block, k, metric, skip_own_id
        )
        return pa.table(
            {
                "query_id": query_block.ids[query_idx],
                "vec_id": corpus_block.ids[corpus_idx],
                "score": scores,
            }
        )

    query_tiles = group_by_tile(queries, "query_block", "corpus_block")
    tiles = query_tiles.cogroup(group_by_tile(corpus, "corpus_block", "query_block"))
    candidates_df = tiles.applyInArrow(
        search_cogroup, f"query_id long, vec_id long, score {numeric_type}"
    )
    score_order = F.desc("score") if metric == "inner_product" else F.asc("score")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = typed_df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def compute_sketches(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so sketch distance lower-bounds vector distance.

    A sketch has the same norm as its vector.
    """
    segment_length = vectors.shape[1] // n_segments
    segments = vectors.reshape(len(vectors), n_segments, segment_length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        segment_length
    )


def _to_vector_blocks(
    tables: Sequence[pa.Table], resolutions: Sequence[int]
) -> Iterator[VectorBlock]:
    tables = [table.sort_by("vec_id") for table in tables]
    lengths_by_table = [
        pc.list_value_length(table["embedding"]).to_numpy() for table in tables
    ]
    alignment = math.lcm(*resolutions)
    padded_dim = alignment * math.ceil(
        max(lengths.max(initial=1) for lengths in lengths_by_table) / alignment
    )
    for table, lengths in zip(tables, lengths_by_table):
        values = pc.list_flatten(table["embedding"]).to_numpy()
        vectors = np.zeros((len(table), padded_dim), values.dtype)
        vectors[np.arange(padded_dim) < lengths[:, None]] = values
        float_vectors = vectors.astype(np.float64)
        sketches = [
            compute_sketches(float_vectors, n_segments) for n_segments in resolutions
        ]
        yield VectorBlock(
            table["vec_id"].to_numpy(),
            vectors,
            (float_vectors * float_vectors).sum(axis=1),
            sketches,
        )


def _search_tile(
    queries: VectorBlock, corpus: VectorBlock, k: int, metric: Metric, skip_own_id: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's top ``k`` matches in a tile. Chunks start small so early results prune later chunks."""
    sign = 1 if metric == "inner_product" else -1
    query_idx = corpus_idx = np.empty(0, np.intp)
    scores = np.empty(0, corpus.vectors.dtype)
    thresholds = np.full(len(queries.ids), -sign * np.inf)

    start = 0
    while start < len(corpus.ids):
        stop = min(start + min(start + k + 1, _MAX_CHUNK_ROWS), len(corpus.ids))
        new_query_idx, new_corpus_idx = find_candidate_pairs(
            queries, corpus, np.arange(start, stop), thresholds, metric
        )
        if skip_own_id:
            not_self = queries.ids[new_query_idx] != corpus.ids[new_corpus_idx]
            new_query_idx = new_query_idx[not_self]
            new_corpus_idx = new_corpus_idx[not_self]
        new_scores = _exact_scores(
            queries.vectors, corpus.vectors, new_query_idx, new_corpus_idx, metric
        )
        meets_threshold = sign * new_scores >= sign * thresholds[new_query_idx]

        query_idx = np.concatenate([query_idx, new_query_idx[meets_threshold]])
        corpus_idx = np.concatenate([corpus_idx, new_corpus_idx[meets_threshold]])
        scores = np.concatenate([scores, new_scores[meets_threshold]])
        order = np.lexsort((corpus_idx, -sign * scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_best = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[query_idx[kth_best]] = scores[kth_best]
        query_idx = query_idx[top_k]
        corpus_idx = corpus_idx[top_k]
        scores = scores[top_k]
        start = stop
    return query_idx, corpus_idx, scores


def find_candidate_pairs(
    queries: VectorBlock,
    corpus: VectorBlock,
    corpus_idx: np.ndarray,
    thresholds: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, corpus) index pairs within ``corpus_idx`` that are not pruned at any resolution."""
    query_idx = np.arange(len(queries.ids))
    mask = np.ones((len(query_idx), len(corpus_idx)), bool)
    for query_sketch, corpus_sketch in zip(queries.sketches, corpus.sketches):
        norms = queries.norms[query_idx, None] + corpus.norms[corpus_idx]
        lower_bound = (1 - _PRUNING_TOLERANCE) * norms - 2 * query_sketch[
            query_idx
        ] @ corpus_sketch[corpus_idx].T
        threshold = thresholds[query_idx, None]
        mask &= lower_bound <= (
            norms - 2 * threshold if metric == "inner_product" else threshold
        )
        query_mask = mask.any(axis=1)
        corpus_mask = mask.any(axis=0)
        query_idx = query_idx[query_mask]
        corpus_idx = corpus_idx[corpus_mask]
        mask = mask[query_mask][:, corpus_mask]
    query_pos, corpus_pos = np.nonzero(mask)
    return query_idx[query_pos], corpus_idx[corpus_pos]


def _exact_scores(
    queries: np.ndarray,
    corpus: np.ndarray,
    query_idx: np.ndarray,
    corpus_idx: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    scores = np.empty(len(query_idx), corpus.dtype)
    batch_size = max(1, _MAX_GATHERED_VALUES // corpus.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        left = queries[query_idx[batch]]
        right = corpus[corpus_idx[batch]]
        if metric == "squared_distance":
            left = right = left - right
        scores[batch] = np.einsum("ij,ij->i", left, right)
    return scores
