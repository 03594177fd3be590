"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints are within Hamming distance d and are split into ``d // 2 + 1`` segments, some
segment differs in at most one bit. Replacing that bit with a wildcard makes the two segments equal.
Candidate pairs are therefore found by joining on every single-wildcard variant of each segment,
then verified against the full fingerprints.

Fingerprints are deduplicated first, and variants are built from distinct segment values, so each
variant join key has at most two rows. Fingerprints that share a segment value are verified in
blocks of bounded size, which yield a spanning forest rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    Batches,
    Columns,
    to_utf8_bytes,
    map_batches,
    slice_batches,
)
from riskloom.llm.components import connected_components, reduce_to_star_edges
from riskloom.llm.documents import filter_by_verdicts, select_texts
from riskloom.llm.salting import join_salted
from riskloom.sources.scratch import materialize, working_tables

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 18


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bitwise majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full text."""

    def fingerprint_texts(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield batch["doc_id"], [
                compute_fingerprint(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ]

    return map_batches(
        select_texts(docs), fingerprint_texts, "doc_id long, fingerprint long"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Documents are linked if their
    fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the smallest id in the
    document's connected component.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null and blank texts have
    fingerprint zero and are matched normally. Ties in the bitwise majority resolve to 0. Rows with
    the same id count as one document. Rows with a null id get a fingerprint but no edges and a null
    component. Texts may be of any length, other columns are ignored, and empty input gives an empty
    result.
    """
    return group_fingerprints(
        materialize(fingerprint_documents(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one copy of the lowest-id document in each component and of each document with a null id."""
    components_df = near_duplicates(docs, shingle_words, max_distance)
    return filter_by_verdicts(
        docs,
        components_df.selectExpr("doc_id", "doc_id <=> component_id AS kept"),
        once=True,
    )


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, block_rows: int = 512
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .dropna()
    )
    segments_df = _with_segments(nodes_df, max_distance // 2 + 1)
    with working_tables(fingerprints_df.sparkSession) as store:
        counts_df = store(segments_df.groupBy("segment").count())
        blocks_df = store(_build_salted_blocks(segments_df, counts_df, block_rows))
        components_df = connected_components(
            _build_verified_edges(
                _find_similar_segments(counts_df), blocks_df, max_distance
            )
        )

    labels_df = nodes_df.join(components_df, "node", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node"))
    labelled_df = join_salted(fingerprints_df, labels_df, "fingerprint", ["doc_id"])
    return labelled_df.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def _with_segments(nodes_df: DataFrame, num_segments: int) -> DataFrame:
    """Explode each fingerprint into one row per ``segment``, holding its ``bits`` in ``[low, high)``."""
    segments = []
    for low, high in pairwise(
        FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    ):
        mask = F.shiftleft(
            F.shiftrightunsigned(
                F.lit(-1).cast("long"), FINGERPRINT_BITS - (high - low)
            ),
            low,
        )
        bits = F.col("fingerprint").bitwiseAND(mask)
        segments.append(
            F.struct(
                bits.alias("bits"), F.lit(low).alias("low"), F.lit(high).alias("high")
            )
        )
    return nodes_df.withColumn("segment", F.explode(F.array(*segments)))


def _build_salted_blocks(
    segments_df: DataFrame, counts_df: DataFrame, block_rows: int
) -> DataFrame:
    """Group fingerprints by segment, salting skewed segments into blocks of up to about ``block_rows``."""
    skewed_df = counts_df.filter(F.col("count") > block_rows)
    num_salts = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), num_salts).alias("salt")
    salted_groups = segments_df.join(skewed_df, "segment", "left").groupBy(
        "segment", salt
    )
    blocks_df = salted_groups.agg(
        F.collect_list(F.struct("fingerprint", "node")).alias("own")
    )
    return blocks_df.selectExpr(
        "segment", "salt", "own.fingerprint AS prints", "own.node AS nodes"
    )


def _find_similar_segments(counts_df: DataFrame) -> DataFrame:
    """Return pairs of ``segment`` and ``other_segment`` that differ in at most one bit."""
    wildcards_df = counts_df.select("segment.*").selectExpr(
        "*", "explode(sequence(low, high - 1)) AS wildcard"
    )
    variants_df = wildcards_df.withColumn(
        "variant", F.expr("bits | shiftleft(1L, wildcard)")
    )
    bit_set_df = variants_df.filter("variant = bits").select("variant", "wildcard")
    bit_unset_df = variants_df.filter("variant != bits").drop("bits")
    one_bit_pairs_df = bit_unset_df.join(
        bit_set_df.hint("merge"), ["variant", "wildcard"]
    ).selectExpr(
        "struct(variant ^ shiftleft(1L, wildcard) AS bits, low, high) AS segment",
        "struct(variant AS bits, low, high) AS other_segment",
    )
    return one_bit_pairs_df.union(
        counts_df.filter("count > 1").select("segment", "segment")
    )


def _build_verified_edges(
    segment_pairs_df: DataFrame, blocks_df: DataFrame, max_distance: int
) -> DataFrame:
    """Compare blocks of similar segments and return edges connecting fingerprints within ``max_distance``."""
    other_blocks_df = blocks_df.toDF(*(f"other_{name}" for name in blocks_df.columns))
    block_pairs_df = segment_pairs_df.join(blocks_df, "segment").join(
        other_blocks_df, "other_segment"
    )
    block_pairs_df = block_pairs_df.filter(
        "segment != other_segment OR salt <= other_salt"
    )

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        edge_buffer, buffer_size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                fingerprints, nodes, other_fingerprints, other_nodes = (
                    cell.values.to_numpy() for cell in row
                )
                distances = np.bitwise_count(
                    (fingerprints[:, None] ^ other_fingerprints).view(np.uint64)
                )
                indices, other_indices = np.nonzero(distances <= max_distance)
                edge_buffer.append(
                    np.stack([nodes[indices], other_nodes[other_indices]])
                )
                buffer_size += len(indices) + 1
                if buffer_size >= _EDGE_BATCH_SIZE:
                    yield reduce_to_star_edges(np.hstack(edge_buffer))
                    edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield reduce_to_star_edges(np.hstack(edge_buffer))

    repartitioned_df = block_pairs_df.repartition(
        "segment", "salt", "other_segment", "other_salt"
    )
    candidates_df = repartitioned_df.select(
        "prints", "nodes", "other_prints", "other_nodes"
    )
    return map_batches(candidates_df, verify_candidates, "node long, other long")
