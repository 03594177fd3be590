"""Deduplicate lines across documents, using two Bloom filters to reduce the shuffle.

1. The 8-byte hashes of all lines are partitioned into shards. Each shard streams them through a
   seen-once filter, and any hash already present is added to the seen-twice filter.
2. Lines that match the seen-twice filter are duplicate candidates. The filter is broadcast if it is
   small enough, and otherwise joined with the line hashes.
3. Only candidates are shuffled by text, to confirm duplicates and find the first document with each.
4. The line numbers to drop are joined to the documents, which shuffles each document at most once.

Bloom filters have no false negatives, so their size affects only the cost and never the result.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate
from riskloom.llm.batches import (
    Batches,
    Columns,
    to_utf8_bytes,
    to_list_array,
    map_batches,
    slice_batches,
)
from riskloom.llm.documents import WHITE_SPACE, lower_ascii, select_texts
from riskloom.operators.joins import join_totals
from riskloom.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20

_OWNER_TYPE = "struct<doc_id: long, version: long>"
_LINE_SCHEMA = f"owner {_OWNER_TYPE}, line int"

_HASHES_PER_SHARD = 4_000_000
_BITS_SET_PER_HASH = 4
# Hashes per 64-bit word. Few lines repeat, so the seen-twice filter can be much smaller, and it
# may be shrunk further to fit within the broadcast limit.
_ONCE_LOAD = 2
_TWICE_LOAD = 16
_SQUEEZED_LOAD = 128


def _locate_bloom_bits(
    hashes: np.ndarray, num_shards: int, shard_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's 64-bit word in a sharded filter, and its bit mask in that word."""
    # Mixing makes the word and bits independent of the shard, which is derived from the raw hash.
    mixed = (hashes ^ hashes >> 32) * 0x9E3779B97F4A7C15
    masks = np.zeros_like(hashes)
    for i in range(_BITS_SET_PER_HASH):
        masks |= np.uint64(1) << (mixed >> (58 - 6 * i) & 63)
    word_indices = (
        hashes % num_shards * shard_width + (mixed >> 8 & 0xFFFFFFFF) % shard_width
    )
    return word_indices.view(np.int64), masks.view(np.int64)


class BloomFilter:
    """A blocked Bloom filter. Shards are contiguous slices of ``words``, so they can be built separately."""

    def __init__(self, words: np.ndarray, num_shards: int = 1):
        self.words = words
        self._shape = (num_shards, len(words) // num_shards)

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *_locate_bloom_bits(hashes, *self._shape))

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = _locate_bloom_bits(hashes, *self._shape)
        return self.words[word_indices] & masks == masks


class ShardedBloomFilter(NamedTuple):
    """A distributed Bloom filter of any size. ``table`` holds the ``words`` of each non-empty ``shard``."""

    table: DataFrame
    shards: int
    width: int

    @property
    def size(self) -> int:
        return 8 * self.shards * self.width

    def fetch_words(self) -> np.ndarray:
        collected = self.table.toArrow()
        words = np.zeros((self.shards, self.width), np.int64)
        words[collected["shard"].to_numpy()] = (
            pc.list_flatten(collected["words"]).to_numpy().reshape(-1, self.width)
        )
        return words.ravel()


class _LineBatch(NamedTuple):
    """The lines in a batch that are long enough to be deduplicated."""

    row: np.ndarray
    number: np.ndarray
    key: pa.Array
    hash: np.ndarray


def _extract_long_lines(texts: pa.Array, min_chars: int) -> _LineBatch:
    lines = pc.split_pattern(texts, "\n")
    row_indices = pc.list_parent_indices(lines).to_numpy()
    line_numbers = np.arange(len(row_indices)) - lines.offsets.to_numpy()[row_indices]
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    is_long = pc.utf8_length(keys).to_numpy() >= min_chars
    keys = keys.filter(is_long)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(keys)), np.uint64, len(keys)
    )
    return _LineBatch(row_indices[is_long], line_numbers[is_long], keys, hashes)


def build_duplicate_filter(
    texts: DataFrame, min_chars: int, preferred_bytes: int
) -> ShardedBloomFilter:
    """Build a Bloom filter containing every line key that occurs more than once."""
    num_lines = texts.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 1
    num_words = math.ceil(num_lines / _TWICE_LOAD)
    if num_lines <= preferred_bytes // 8 * _SQUEEZED_LOAD:
        num_words = min(num_words, preferred_bytes // 8)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = min(
        num_words, max(num_partitions, math.ceil(num_lines / _HASHES_PER_SHARD))
    )
    once_width = math.ceil(min(num_lines / num_shards, _HASHES_PER_SHARD) / _ONCE_LOAD)
    twice_width = num_words // num_shards

    def partition_hashes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            hash_arrays = [
                _extract_long_lines(chunk["text"], min_chars).hash
                for chunk in slice_batches([batch])
            ]
            hashes, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
            # Two occurrences are enough to detect a duplicate, however frequent the line is.
            hashes = np.repeat(hashes, np.minimum(counts, 2))
            hashes = hashes[np.argsort(hashes % num_shards)]
            shard_ids, starts = np.unique(hashes % num_shards, return_index=True)
            yield shard_ids, [chunk.tobytes() for chunk in np.split(hashes, starts)[1:]]

    def build_shard_filters(batches: Batches) -> Iterator[Columns]:
        records = (
            row
            for batch in slice_batches(batches, "hashes")
            for row in batch.to_pylist()
        )
        for shard_id, shard_records in groupby(records, itemgetter("shard")):
            seen_once = BloomFilter(np.zeros(once_width, np.int64))
            seen_twice = BloomFilter(np.zeros(twice_width, np.int64))
            for record in shard_records:
                hashes, counts = np.unique(
                    np.frombuffer(record["hashes"], np.uint64), return_counts=True
                )
                seen_twice.add(hashes[(counts > 1) | seen_once.might_hold(hashes)])
                seen_once.add(hashes)
            yield [shard_id], to_list_array(seen_twice.words, [twice_width])

    sharded_hashes = map_batches(
        texts.select("text"), partition_hashes, "shard long, hashes binary"
    )
    by_shard = sharded_hashes.repartition("shard").sortWithinPartitions("shard")
    table = map_batches(by_shard, build_shard_filters, "shard long, words array<long>")
    return ShardedBloomFilter(table, num_shards, twice_width)


def _find_candidates_by_broadcast(
    texts: DataFrame, twice: ShardedBloomFilter, min_chars: int
) -> DataFrame:
    broadcast_words = texts.sparkSession.sparkContext.broadcast(twice.fetch_words())
    num_shards = twice.shards

    def select_candidates(batches: Batches) -> Iterator[Columns]:
        bloom_filter = BloomFilter(broadcast_words.value, num_shards)
        for batch in slice_batches(batches):
            lines = _extract_long_lines(batch["text"], min_chars)
            is_match = bloom_filter.might_hold(lines.hash)
            yield batch["owner"].take(lines.row[is_match]), lines.number[
                is_match
            ], lines.key.filter(is_match)

    candidates = materialize(
        map_batches(texts, select_candidates, f"{_LINE_SCHEMA}, key string")
    )
    broadcast_words.unpersist()
    return candidates


def _find_candidates_by_join(
    texts: DataFrame, twice: ShardedBloomFilter, min_chars: int
) -> DataFrame:
    """Find duplicate candidates by joining line hashes with the Bloom filter table.

    Spark shuffles the texts only once for both the join here and the later one that drops their lines.
    """
    num_shards = twice.shards
    shard_width = twice.width

    def compute_probes(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            lines = _extract_long_lines(batch["text"], min_chars)
            yield batch["owner"].take(lines.row), lines.number, *_locate_bloom_bits(
                lines.hash, num_shards, shard_width
            )

    words = twice.table.selectExpr(
        "shard", "posexplode(words) AS (place, bits)"
    ).filter("bits != 0")
    words = words.selectExpr(f"shard * {shard_width} + place AS word", "bits")
    probes = map_batches(
        texts, compute_probes, f"{_LINE_SCHEMA}, word long, mask long"
    ).join(words, "word")
    matches = (
        probes.filter("bits & mask = mask")
        .groupBy("owner")
        .agg(F.collect_set("line").alias("suspected"))
    )

    with_lines = texts.join(matches, "owner", "left").withColumn(
        "lines", F.split("text", "\n")
    )
    candidate_lines = F.inline(
        F.expr("transform(suspected, line -> struct(line, lines[line] AS sent))")
    )
    key = lower_ascii(F.btrim(F.coalesce("sent", F.lit("")), F.lit(WHITE_SPACE)))
    return with_lines.select("owner", candidate_lines).select(
        "owner", "line", key.alias("key")
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z
    lowercased. If a key has at least ``min_chars`` code points and occurs in multiple documents, only
    the document with the smallest id keeps it, including any repeats within that document.

    A null or empty text counts as one empty line. Rows that share an id count as one document, so they
    are not deduplicated against each other. Rows with a null id neither lose lines nor cause others to.
    Texts may be of any length, other columns are ignored, and empty input gives an empty result.
    """
    # The version distinguishes different texts with the same id, whose line numbers must not be mixed up.
    doc_key = F.struct("doc_id", F.xxhash64("text")).cast(_OWNER_TYPE)
    texts = select_texts(docs).select(doc_key.alias("owner"), "text")
    seen_twice = build_duplicate_filter(texts, min_chars, max_broadcast_bytes)
    find_candidates = (
        _find_candidates_by_broadcast
        if seen_twice.size <= max_broadcast_bytes
        else _find_candidates_by_join
    )
    candidates = find_candidates(texts, seen_twice, min_chars)

    doc_id_ranges = aggregate(
        candidates, ["key"], {"first": "min(owner.doc_id)", "last": "max(owner.doc_id)"}
    )
    duplicates = join_totals(candidates, doc_id_ranges.filter("first < last"), "key")
    lines_to_drop = aggregate(
        duplicates,
        ["owner"],
        {"lost": "collect_set(IF(owner.doc_id > first, line, NULL))"},
    )

    with_lines = texts.join(lines_to_drop, "owner", "left").withColumn(
        "lines", F.split("text", "\n")
    )
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost")
    deduped_text = F.array_join(
        F.transform(keep_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return with_lines.select(
        "owner.doc_id",
        F.when(F.col("lost").isNull(), F.col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )
