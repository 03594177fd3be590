"""A salted join that keeps tasks balanced when the join key is skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import materialize

MIN_SLICE_ROWS = 1000

_SLICES_PER_TASK = 4


def join_salted(
    left_df: DataFrame, right_df: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``left_df`` with ``right_df``, salting hot keys to distribute their rows across tasks.

    A key is hot if it has more than a quarter of one task's share of ``left_df``. Its rows are split into
    buckets of that size by a hash of ``salt_cols``, so salts are deterministic across task retries, and
    the key's rows in ``right_df`` are replicated for each bucket. Only hot key hashes are broadcast:
    always fewer than four per shuffle partition. Detecting them costs an extra scan of ``join_key``.

    As in a regular join, null keys never match and duplicate rows are preserved.
    """
    n_buckets = _SLICES_PER_TASK * int(
        left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = max(MIN_SLICE_ROWS, math.ceil(left_df.count() / n_buckets))
    key_hash = F.xxhash64(join_key)
    n_salts = F.coalesce("_salts", F.lit(1))
    salt_counts = left_df.groupBy(key_hash.alias("_hot")).agg(
        F.ceil(F.count("*") / bucket_size).alias("_salts")
    )
    hot_keys = materialize(salt_counts.filter("_salts > 1"))
    if hot_keys.isEmpty():
        return left_df.join(right_df, join_key, "left")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot"), "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_df = add_salt(left_df, F.pmod(F.xxhash64(*salt_cols), n_salts))
    # Materialize so Spark knows the size and can still broadcast a small right side to avoid a shuffle.
    replicated_df = materialize(
        add_salt(right_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")
