"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

import math
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.curriculum import assign_positions
from riskloom.llm.documents import is_held_out
from riskloom.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from riskloom.llm.html_extraction import extract_articles
from riskloom.llm.language_model import fit_language_model, score_documents
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.piece_model import PieceModel, load_piece_model
from riskloom.llm.pieces import encode_documents
from riskloom.llm.quality import score_quality
from riskloom.llm.search import search_top_k
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.url_filter import Rule, classify_urls, url_path
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.tables import read_table, repartition_if_small, table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, table_name), table_path(data_dir, table_name)
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality ranker's training split: three quarters of the labels."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(4, 2))


def load_production_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_piece_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def build_ramp_schedule(docs: DataFrame) -> DataFrame:
    """Build a schedule whose source weights start equal and ramp to average 1, 2, 3, 1, 2, ... over the run.

    Sources are ordered by name, nulls last.
    """
    sources = docs.select("source").distinct().withColumn("sources", F.lit(1))
    numbered_df = with_running_totals(
        sources, ["sources"], ["source IS NULL", "source"]
    )
    mean_weight = "((sources_so_far - 1) % 3 + 1)"
    return numbered_df.selectExpr(
        "source", f"stack(2, 0D, 1L, 1D, 2 * {mean_weight} - 1) AS (time, weight)"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and find every fiftieth one's top five neighbours by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < math.inf, F.floor(256 * x.cast("double"))),
    )
    corpus = embeddings.select("vec_id", quantized.alias("embedding"))
    return search_top_k(corpus.filter("vec_id % 50 = 0"), corpus, k=5)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return line counts and a digest of each remaining text."""
    deduped_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = extract_articles(_read_repartitioned(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page is labelled ``bad``
    if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(\.html|/)?$", 1
    ).try_cast("long")
    doc_labels = labels.selectExpr("doc_id", "quality = 0 OR toxic = 1 AS bad")
    return classify_urls(
        pages,
        pages.select("url", doc_id.alias("doc_id")).join(doc_labels, "doc_id"),
        URL_RULES,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(
        _read_repartitioned(spark, data_dir, "documents"),
        shingle_words=3,
        max_distance=3,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    return with_piece_digests(
        encode_documents(docs, load_production_piece_model(), also_decode=True)
    ).drop("ids")


def with_piece_digests(encoded_df: DataFrame) -> DataFrame:
    """Add the token count and a digest of the token ids, and replace the decoded text with its digest."""
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on six sevenths of the corpus."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out(7, 2))
    )
    return score_documents(
        _read_repartitioned(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        is_held_out(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, holding a quarter of the labels out of training."""
    scores = score_quality(
        _read_repartitioned(spark, data_dir, "documents"),
        load_training_labels(spark, data_dir),
    )
    held_out = is_held_out(4, 2).alias("held_out")
    return scores.select(
        "doc_id", held_out, "score", F.col("kept").cast("int").alias("predicted")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text digest, both ignoring whitespace."""
    digest = F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), carried=[digest]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a corpus-sized curriculum samples from each document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    plan = assign_positions(
        docs, build_ramp_schedule(docs), budget_share=1.0, max_epochs=3
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    sorted_plan = plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
