"""Mix sources into a training order with time-varying weights, using DataFrame operations.

A schedule defines each source's weight at given times, linearly interpolated between them and zero
outside. Its integral is the source's demand for words. Each source's documents are put in a deterministic
random order, repeated each epoch. A document is scheduled at the time the source's cumulative demand
reaches its midpoint. Sorting by that time interleaves the sources in the scheduled proportions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import WORD_PATTERN
from riskloom.sources.scratch import materialize

_MAX_SLICE_ROWS = 250_000


def assign_positions(
    docs_df: DataFrame,
    schedule_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan a training mix with a budget of ``budget_share`` times the corpus word count.

    ``docs_df`` has ``doc_id``, ``source`` and ``text``, and ``schedule_df`` has ``source``, ``time`` and
    ``weight``. The budget is allocated in proportion to demand. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed among the other sources.

    Each output row has its word count (``size``), its source's ``source_size`` and ``target``, and
    ``positions``, the times at which it is sampled. Documents are never split, so a source deviates from
    its target by at most half a document. ``doc_id`` and ``draw`` identify the row. The plan depends only
    on the rows and the seed, not on partitioning.

    Null sources and null ids are treated as ordinary values. Null or blank texts and sources without a
    schedule get no position. Duplicate rows count separately, and a very long text is sampled only if the
    target reaches its midpoint. Schedule rows with a null time or weight are ignored, as are extra
    columns, and negative weights are clamped to zero. Empty input produces an empty result.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes_df = materialize(
        docs_df.select(
            "doc_id", _source_join_key(), _shuffle_hash(seed), word_count.alias("size")
        )
    )
    source_sizes_df = doc_sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources_df = materialize(
        source_sizes_df.join(_integrate_schedule(schedule_df), "origin", "left").fillna(
            0, ["demand"]
        )
    )
    total_words, max_source_rows = sources_df.agg(
        F.sum("source_size"), F.max("rows")
    ).first()

    word_cap = F.col("source_size") * float(max_epochs)
    words_per_demand = _solve_words_per_demand(
        sources_df, word_cap, budget_share * (total_words or 0)
    )
    targets_df = sources_df.withColumn(
        "target", F.least(F.col("demand") * words_per_demand, word_cap)
    )

    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoints = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.expr("offset + size / 2")
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint <= F.col("target"))
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: _invert_cumulative_demand(
            midpoint / F.col("target") * F.col("demand")
        ),
    )
    return _with_word_offsets(doc_sizes_df, targets_df, max_source_rows or 0).select(
        "doc_id",
        "draw",
        "origin.source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def build_training_mix(
    docs_df: DataFrame,
    schedule_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix planned by :func:`assign_positions`, emitting each row of ``docs_df`` once per position.

    The result is range-partitioned and sorted by position, so output files should be read in filename
    order. Ties are broken by smallest id. All columns are preserved, regardless of name. If rows share
    the same id, source and text, one of them is used for all their positions.
    """
    plan_df = assign_positions(docs_df, schedule_df, budget_share, max_epochs, seed)
    positions_df = plan_df.select(
        F.struct("doc_id", "draw").alias("key"),
        F.explode("positions").alias("position"),
    )
    # Match the join key types exactly, so the join reuses the deduplication shuffle.
    join_key = F.struct("doc_id", _shuffle_hash(seed)).cast(
        positions_df.schema["key"].dataType
    )
    keyed_docs_df = docs_df.select(join_key.alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs_df.dropDuplicates(["key"])
        .join(positions_df, "key")
        .orderBy("position", "key")
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _shuffle_hash(seed: int) -> Column:
    return F.xxhash64(
        F.lit(seed), "doc_id", "source", F.isnull("source"), "text"
    ).alias("draw")


def _integrate_schedule(schedule_df: DataFrame) -> DataFrame:
    """Compute each source's total ``demand`` and its ``spans`` between knots, with the cumulative demand ``before`` each."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    knots_df = schedule_df.dropna(subset=["time", "weight"]).select(
        _source_join_key(), F.col("time").cast("double"), weight.alias("weight")
    )
    source_window = Window.partitionBy("origin").orderBy("time", "weight")
    duration = F.lead("time").over(source_window) - F.col("time")
    next_weight = F.lead("weight").over(source_window)
    spans_df = knots_df.withColumns(
        {
            "area": duration * (F.col("weight") + next_weight) / 2,
            "slope": F.try_divide(next_weight - F.col("weight"), duration),
        }
    ).filter("area > 0")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    spans_df = spans_df.withColumn(
        "before", F.coalesce(F.sum("area").over(preceding_window), F.lit(0.0))
    )
    return spans_df.groupBy("origin").agg(
        F.max(F.col("before") + F.col("area")).alias("demand"),
        F.collect_list(F.struct("before", "time", "weight", "slope")).alias("spans"),
    )


def _invert_cumulative_demand(demand: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches ``demand``, which must be positive.

    Cumulative demand is quadratic within a span. This form of the quadratic formula also handles constant weight.
    """
    span = F.array_max(F.filter("spans", lambda span: span["before"] < demand))
    remaining_demand = demand - span["before"]
    weight_at_demand = F.sqrt(
        F.greatest(
            span["weight"] ** 2 + 2 * span["slope"] * remaining_demand, F.lit(0.0)
        )
    )
    return span["time"] + 2 * remaining_demand / (span["weight"] + weight_at_demand)


def _solve_words_per_demand(
    sources_df: DataFrame, word_cap: Column, budget: float
) -> float:
    """Solve for words per unit of demand, redistributing the excess of capped sources until none exceeds its cap."""
    words_per_demand, previous_capped_count = 0.0, -1
    while True:
        is_capped = F.col("demand") * words_per_demand >= word_cap
        capped_count, capped_words, uncapped_demand = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, F.col("demand"))),
        ).first()
        if capped_count == previous_capped_count or not uncapped_demand:
            return words_per_demand
        words_per_demand = max(
            words_per_demand, (budget - (capped_words or 0)) / uncapped_demand
        )
        previous_capped_count = capped_count


def _with_word_offsets(
    doc_sizes_df: DataFrame, sources_df: DataFrame, max_source_rows: int
) -> DataFrame:
    """Join ``sources_df`` and add ``offset``, the word count of the source's preceding rows in ``draw`` order.

    Each source is partitioned into slices by the leading bits of the ``draw`` hash. Rows are shuffled once,
    by slice, so no single task sorts or joins an entire source.
    """
    num_partitions = int(
        doc_sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    prefix_bits = math.ceil(
        math.log2(max(4 * num_partitions, max_source_rows / _MAX_SLICE_ROWS))
    )
    sliced_df = doc_sizes_df.withColumn("slice", F.shiftright("draw", 64 - prefix_bits))

    def count_preceding_words(
        partition_columns: list[str], order_columns: list[str]
    ) -> Column:
        cumulative_window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*order_columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(cumulative_window) - F.col("size")

    slice_sizes_df = sliced_df.groupBy("origin", "slice").agg(
        F.sum("size").alias("size")
    )
    slice_offsets_df = slice_sizes_df.select(
        "origin", "slice", count_preceding_words(["origin"], ["slice"]).alias("start")
    )
    offset_in_slice = count_preceding_words(["origin", "slice"], ["draw", "doc_id"])
    joined_df = sliced_df.withColumn("within", offset_in_slice).join(
        slice_offsets_df.join(sources_df, "origin"), ["origin", "slice"]
    )
    return joined_df.withColumn("offset", F.col("start") + F.col("within"))
