"""Document helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the text cleaned by :func:`sanitize_text`."""
    return docs_df.select(F.col("doc_id").cast("long"), sanitize_text())


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id``, cast to string, maps to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _join_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    join_keys_df = ids_df.select(F.col("doc_id").alias("listed"))
    return docs_df.join(
        join_keys_df, docs_df["doc_id"].eqNullSafe(join_keys_df["listed"]), how
    )


def filter_by_verdicts(
    docs_df: DataFrame, verdicts_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs_df`` that ``verdicts_df`` marks as ``kept``, preserving all columns.

    Verdicts are matched on ``doc_id``. Rows that share an id, including null, are all retained if any
    of them is marked ``kept``. If ``once`` is set, those rows are deduplicated by id and text.
    """
    verdicts_by_id_df = verdicts_df.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    flagged_ids_df = materialize(
        verdicts_by_id_df.filter("NOT kept OR copies > 1" if once else "NOT kept")
    )
    unflagged_docs_df = _join_ids(docs_df, flagged_ids_df, "left_anti")
    duplicate_ids_df = flagged_ids_df.filter("kept")
    if not once or duplicate_ids_df.isEmpty():
        return unflagged_docs_df
    return unflagged_docs_df.union(
        _join_ids(docs_df, duplicate_ids_df, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
