"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame operations.

The index (Fagin et al., 1979) consists of three tables in the shared folder:

- The *directory* maps the leading bits of a hash key to a bucket. It doubles until no bucket exceeds
  its capacity. Only buckets over capacity are split, so several slots may point to the same bucket.
- The *overflow* table lists hot keys with too many duplicates for splitting to help. Their rows are
  salted across extra pages, so even a text that makes up a third of the corpus causes no skew.
- The *entries* are written by the task that owns a page, and therefore a key range. Distinct texts
  with the same key form a collision chain. Duplicates require equal bytes, not just equal hashes.

Texts are shuffled once, to the tasks that own their pages.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import WHITE_SPACE, filter_by_verdicts
from riskloom.sources.scratch import materialize, working_tables

MIN_BUCKET_BYTES = 64 << 10
MAX_BUCKET_BYTES = 128 << 20

# Directory and overflow rows hold two numbers each. At the maximum bucket size this covers 100 TB.
MAX_BROADCAST_ROWS = 1 << 21

_ENTRY_BYTES = 64
_BUCKETS_PER_TASK = 8
# A key overflows if fewer than this many keys of its size would fit in a bucket.
_KEYS_PER_BUCKET = 4


class HashDirectory(NamedTuple):
    """``slots`` maps each ``depth``-bit ``slot`` to a ``bucket`` id: a 1 bit followed by its hash prefix."""

    depth: int
    slots: DataFrame


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text. Null becomes an empty string."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return F.coalesce(text, F.lit(""))


def find_exact_duplicates(
    docs: DataFrame,
    content_col: Column | None = None,
    carried: Sequence[Column | str] = (),
    bucket_bytes: int | None = None,
    key_bits: int = 62,
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Rows are duplicates if they match on ``content_col``, which defaults to the text without whitespace.
    The row with the longest text in code points is kept, with ties broken by the smallest id.
    ``carried`` columns are appended to the output. ``bucket_bytes`` defaults to a size that keeps all
    tasks busy. Neither it nor ``key_bits`` affects the result.

    Null and blank texts are duplicates of each other. Identical rows are all counted, and only one is
    kept. Null ids sort last in a tie. Texts may be of any length, and empty input gives an empty result.
    """
    content_col = (
        remove_whitespace(F.col("text"))
        if content_col is None
        else F.coalesce(content_col, F.lit(""))
    )
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    neg_length = -F.coalesce(F.length("text"), F.lit(0))
    rows = docs.select(
        F.struct(
            neg_length.alias("shortness"), F.isnull("doc_id").alias("unnamed"), doc_id
        ).alias("claim"),
        content_col.cast("binary").alias("content"),
        F.struct(doc_id, *carried).alias("row"),
    ).withColumn("key", F.shiftrightunsigned(F.xxhash64("content"), 64 - key_bits))

    with working_tables(docs.sparkSession) as store:
        key_loads = store(
            rows.groupBy("key").agg(
                F.sum(F.length("content") + _ENTRY_BYTES).alias("load")
            )
        )
        capacity = bucket_bytes or _default_capacity(key_loads)
        fits_bucket = F.col("load") * _KEYS_PER_BUCKET <= capacity
        directory = build_directory(key_loads.filter(fits_bucket), capacity, key_bits)
        num_pages = F.ceil(F.col("load") * _KEYS_PER_BUCKET / capacity)
        overflow = materialize(
            key_loads.filter(~fits_bucket).select("key", num_pages.alias("pages"))
        )

    entries = materialize(
        _build_collision_chains(
            _partition_by_bucket(rows, directory, overflow, key_bits)
        )
    )
    return _merge_overflow_pages(entries).select(
        "row.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        F.expr("is_head AND claim = winner").alias("kept"),
        *(
            F.col("row")[name].alias(name)
            for name in rows.schema["row"].dataType.names[1:]
        ),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs), once=True)


def _default_capacity(key_loads: DataFrame) -> int:
    total_bytes = key_loads.agg(F.sum("load")).first()[0] or 0
    num_partitions = int(
        key_loads.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        max(total_bytes // (num_partitions * _BUCKETS_PER_TASK), MIN_BUCKET_BYTES),
        MAX_BUCKET_BYTES,
    )


def build_directory(
    key_loads: DataFrame, capacity: int, key_bits: int
) -> HashDirectory:
    """Build the smallest directory in which no bucket's total ``load`` exceeds ``capacity``."""
    depth = 0
    while True:
        slot = F.shiftrightunsigned("key", key_bits - depth).alias("slot")
        slot_loads = key_loads.groupBy(slot).agg(F.sum("load").alias("load"))
        max_load = slot_loads.agg(F.max("load")).first()[0] or 0
        if max_load <= capacity or depth == key_bits:
            break
        # Splitting a bucket at best halves its load, so at least this many doublings are needed.
        depth = min(key_bits, depth + math.ceil(math.log2(max_load / capacity)))

    # Buckets over capacity are split, and each split ancestor of a slot adds one bit to its bucket id.
    ancestor = F.expr(
        f"explode(transform(sequence(0, {depth}), up -> shiftright(slot + {1 << depth}L, up)))"
    )
    bucket_loads = (
        slot_loads.select(ancestor.alias("bucket"), "load")
        .groupBy("bucket")
        .agg(F.sum("load").alias("load"))
    )
    overfull = _broadcast_if_small(
        bucket_loads.filter(F.col("load") > capacity), 1 << depth
    )
    all_slots = (
        key_loads.sparkSession.range(1 << depth)
        .toDF("slot")
        .select("slot", ancestor.alias("bucket"))
    )
    slot_depths = (
        all_slots.join(overfull, "bucket", "left")
        .groupBy("slot")
        .agg(F.count("load").alias("local_depth"))
    )
    bucket = F.expr(
        f"shiftright(slot + {1 << depth}L, int(greatest({depth} - local_depth, 0)))"
    )
    return HashDirectory(
        depth, materialize(slot_depths.select("slot", bucket.alias("bucket")))
    )


def _broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(table) if max_rows <= MAX_BROADCAST_ROWS else table


def _partition_by_bucket(
    rows: DataFrame, directory: HashDirectory, overflow: DataFrame, key_bits: int
) -> DataFrame:
    """Repartition rows by ``bucket`` and ``page``. Only page 0 is shared by multiple keys."""
    with_slots = rows.withColumn(
        "slot", F.shiftrightunsigned("key", key_bits - directory.depth)
    )
    joined = with_slots.join(
        _broadcast_if_small(directory.slots, 1 << directory.depth), "slot", "left"
    )
    joined = joined.join(_broadcast_if_small(overflow, overflow.count()), "key", "left")
    salted_key = F.xxhash64("key", F.pmod(F.xxhash64("claim"), "pages"))
    page = F.when(F.col("pages").isNull(), 0).otherwise(
        1 + F.shiftrightunsigned(salted_key, 2)
    )
    return joined.select("bucket", page.alias("page"), *rows.columns).repartition(
        "bucket", "page"
    )


def _build_collision_chains(partitioned: DataFrame) -> DataFrame:
    """Assign each key's distinct texts a ``link`` number, and find each group's size and row to keep.

    Content is retained only for the first row of a group on an overflow page, for comparison across pages.
    """
    chain_window = Window.partitionBy("key", "bucket", "page").orderBy("content")
    with_links = partitioned.withColumn("link", F.dense_rank().over(chain_window))
    with_links = with_links.withColumn("content", F.expr("IF(page > 0, content, NULL)"))
    group_window = Window.partitionBy("key", "bucket", "page", "link").orderBy("claim")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_links.withColumns(
        {
            "is_head": F.row_number().over(group_window) == 1,
            "winner": F.first("claim").over(full_group_window),
            "group_size": F.count("*").over(full_group_window),
        }
    )
    return ranked.withColumn("content", F.expr("IF(is_head, content, NULL)"))


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Recompute ``winner`` and ``group_size`` for overflow entries across all pages with the same text."""
    join_keys = ["key", "page", "link"]
    result_cols = ["winner", "group_size"]
    heads = entries.filter("page > 0 AND is_head")
    totals = heads.groupBy("key", "content").agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )
    merged = (
        heads.drop(*result_cols)
        .join(materialize(totals), ["key", "content"])
        .select(*join_keys, *result_cols)
    )
    overflow_entries = (
        entries.filter("page > 0").drop(*result_cols).join(merged, join_keys)
    )
    return entries.filter("page = 0").unionByName(overflow_entries)
