"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, regardless of name. Every stage processes texts of any length without truncation, treats null
text as empty, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.curriculum import build_training_mix
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.pieces import encode_documents
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import (
    load_production_piece_model,
    build_ramp_schedule,
    load_training_labels,
    with_piece_digests,
)
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.sources.scratch import materialize, working_tables
from riskloom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below the quality threshold, using a ranker trained on the labels in ``sf_dir``.

    Duplicate rows are kept or dropped together. Ties at the threshold are kept.
    """
    return drop_low_quality(docs, load_training_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the longest.

    Ties are broken by smallest id, and duplicate rows are kept once. All blank texts form one group.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component of SimHash matches.

    Duplicate rows are kept once, and rows with a null id are retained. All blank texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, and sort them into training order.

    Null is treated as its own source, duplicate rows count separately, and blank texts are dropped.
    """
    return build_training_mix(
        docs, build_ramp_schedule(docs), budget_share=1.0, max_epochs=3
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and the decoded text.

    A document repeated in the mix yields one row per occurrence. Empty text yields no ids.
    """
    return with_piece_digests(
        encode_documents(docs, load_production_piece_model(), also_decode=True)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
