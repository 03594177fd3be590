"""Score documents with a GRU language model trained on the whole corpus.

Exact counts of all words are kept in a distributed table. The most frequent words form the network's
vocabulary. All others map to a single UNK token, whose probability is divided among them by their
add-one smoothed counts, with one count reserved for unseen words. The model is therefore a proper
distribution over the same tokens as the add-one unigram baseline, and the two can be compared.

Training runs for one epoch. The corpus is split into phases, and each phase into shards. One replica
of the network is trained on each shard, and their averaged weights initialize the next phase.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    to_list_array,
    map_batches,
    slice_batches,
)
from riskloom.llm.documents import select_texts
from riskloom.llm.gru import EOS_ID, Network
from riskloom.sources.scratch import materialize

_UNK_ID = EOS_ID + 1
_EOS_TOKEN = ""

# Each task gets the counts of this many words of up to this length, 4 MB at most. The rest need a join.
_MAX_HEAD_WORDS = (1 << 16) - 2
_MAX_HEAD_WORD_BYTES = 64
# At most N words can each account for 1/N of all tokens, which bounds the search for the top words.
_TOP_WORD_CANDIDATES = 1 << 21

_MAX_REPLICAS = 4096
_WEIGHTS_PER_ROW = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Each replica takes at least ``updates`` steps per phase."""

    vocabulary: int = 4096
    min_count: int = 5
    hidden: int = 16
    classes: int = 48
    window: int = 16
    phases: int = 4
    updates: int = 96
    max_lanes: int = 768
    rate: float = 0.03
    seed: int = 0


class TopWords(NamedTuple):
    """The most frequent words and their counts. The first ``vocabulary`` words have their own token ids."""

    words: pa.Array
    counts: np.ndarray
    vocabulary: int

    def rank(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank, or ``len(self.words)`` if it is not a top word."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def stream(self, ranks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode word ranks as token ids, appending EOS to each document. ``lengths`` are in words."""
        token_ids = np.where(
            ranks < self.vocabulary, ranks + _UNK_ID + 1, _UNK_ID
        ).astype(np.uint16)
        return np.insert(token_ids, np.cumsum(lengths), EOS_ID)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with corpus statistics: each ``word``'s ``count``, and document and token totals."""

    network: Network
    head: TopWords
    counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of lowercase words, and return it with each text's word count."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    lengths = np.add.reduceat(
        non_empty, word_lists.offsets.to_numpy()[:-1], dtype=np.int64
    )
    return words if non_empty.all() else words.filter(non_empty), lengths


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of every ``word``. The empty string represents the end of a document (EOS)."""

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, size=2 * SLICE_BYTES):
            yield pc.value_counts(_words(batch["text"])[0]).flatten()
            yield [_EOS_TOKEN], [len(batch)]

    partial_counts = map_batches(
        select_texts(docs).select("text"), count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def fit_language_model(
    docs: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train a model on all rows of ``docs``. The result does not depend on partitioning.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and each document ends with an EOS token.
    A null or blank text is a single EOS token. Duplicate rows are all counted, and frequency ties in the
    vocabulary are broken lexicographically. Empty input gives an untrained model with no vocabulary.
    """
    counts = materialize(count_tokens(docs))
    eos_count = F.sum(F.when(F.col("word") == _EOS_TOKEN, F.col("count")))
    num_docs, num_tokens, num_distinct = (
        counts.agg(eos_count, F.sum("count"), F.count("*")).fillna(0).first()
    )

    is_short = F.octet_length("word").between(1, _MAX_HEAD_WORD_BYTES)
    candidates = counts.filter(
        is_short & (F.col("count") >= num_tokens / _TOP_WORD_CANDIDATES)
    )
    top_table = (
        candidates.orderBy(F.desc("count"), "word").limit(_MAX_HEAD_WORDS).toArrow()
    )
    top_counts = top_table["count"].to_numpy()
    vocab_size = min(
        settings.vocabulary, int(np.count_nonzero(top_counts >= settings.min_count))
    )
    top_words = TopWords(top_table["word"].combine_chunks(), top_counts, vocab_size)

    oov_mass = _oov_mass(top_words, num_docs, num_tokens, num_distinct)
    smoothed_counts = np.concatenate(
        [[num_docs + 1, oov_mass], top_counts[:vocab_size] + 1]
    )
    network = Network.from_counts(
        smoothed_counts, settings.classes, settings.hidden, settings.seed
    )
    for phase in range(settings.phases if num_tokens else 0):
        network = _train_phase(
            network, select_texts(docs), top_words, phase, num_tokens, settings
        )
    return LanguageModel(network, top_words, counts, num_docs, num_tokens, num_distinct)


def _oov_mass(
    top_words: TopWords, documents: int, num_tokens: int, num_distinct: int
) -> int:
    """Return the total add-one count of out-of-vocabulary words, plus one for unseen words."""
    vocab_mass = (
        int(top_words.counts[: top_words.vocabulary].sum())
        + top_words.vocabulary
        + documents
        + bool(documents)
    )
    return num_tokens + num_distinct + 1 - vocab_mass


def _train_phase(
    network: Network,
    texts: DataFrame,
    top_words: TopWords,
    phase: int,
    num_tokens: int,
    settings: TrainingConfig,
) -> Network:
    """Train replicas on one phase's documents and average them, weighted by tokens processed.

    The replica count depends on the corpus size, not the number of tasks. Each replica streams its shard.
    """
    global_batch_size = math.ceil(
        num_tokens / (settings.phases * settings.updates * settings.window)
    )
    num_replicas = min(math.ceil(global_batch_size / settings.max_lanes), _MAX_REPLICAS)
    batch_size = min(math.ceil(global_batch_size / num_replicas), settings.max_lanes)
    learning_rate = settings.rate * (1 - phase / settings.phases)
    bounds = network.bounds
    hidden = network.hidden
    weights = network.weights

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = Network(bounds, hidden, weights.copy())
        tokenized = (_words(batch["text"]) for batch in slice_batches(batches))
        streams = (
            top_words.stream(top_words.rank(words), lengths)
            for words, lengths in tokenized
        )
        tokens_seen = replica.train(streams, batch_size, settings.window, learning_rate)
        starts = range(0, len(weights), _WEIGHTS_PER_ROW)
        rows = [
            replica.weights[start : start + _WEIGHTS_PER_ROW].tobytes()
            for start in starts
        ]
        yield pa.record_batch(
            {"start": starts, "seen": [tokens_seen] * len(rows), "weights": rows}
        )

    def average_weights(group: pa.Table) -> pa.Table:
        group = group.sort_by("weights")
        stacked = np.stack(
            [np.frombuffer(row, np.float32) for row in group["weights"].to_pylist()]
        )
        mean = np.average(stacked, axis=0, weights=group["seen"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"start": group["start"][:1], "weights": [mean.tobytes()]})

    hashed = texts.withColumn(
        "draw", F.xxhash64("doc_id", "text", F.lit(settings.seed))
    )
    phase_docs = hashed.filter(F.pmod("draw", F.lit(settings.phases)) == phase)
    by_replica = phase_docs.withColumn(
        "replica", F.pmod(F.xxhash64("draw"), F.lit(num_replicas))
    ).repartition("replica")
    shards = by_replica.sortWithinPartitions("replica", "draw").groupBy("replica")
    trained = shards.applyInArrow(
        train_replica, "start long, seen long, weights binary"
    )
    averaged = sorted(
        trained.groupBy("start")
        .applyInArrow(average_weights, "start long, weights binary")
        .collect()
    )
    if not averaged:
        return network
    return Network(
        bounds,
        hidden,
        np.frombuffer(b"".join(row.weights for row in averaged), np.float32),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probability of its whole text.

    ``score`` comes from the network and ``base_score`` from the add-one unigram model. A token is known
    if it occurred in the training data. A null or blank text is a single EOS token. Each row is scored
    independently, regardless of its id or text length, and empty input gives an empty result.
    """
    top_words, network = model.head, model.network

    def score_texts(batches: Batches) -> Iterator[Columns]:
        log_counts = np.log10(np.append(top_words.counts, 0) + 1.0)
        for batch in slice_batches(batches, size=2 * SLICE_BYTES):
            words, lengths = _words(batch["text"])
            ranks = top_words.rank(words)
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            is_oov = ranks >= top_words.vocabulary
            in_tail = ranks == len(top_words.words)
            yield (
                batch["doc_id"],
                lengths + 1,
                network.log_likelihoods(top_words.stream(ranks, lengths), lengths + 1)
                / math.log(10),
                np.bincount(row_indices, log_counts[ranks], len(batch)),
                np.bincount(row_indices[is_oov], log_counts[ranks[is_oov]], len(batch)),
                np.bincount(row_indices[is_oov], minlength=len(batch)),
                to_list_array(
                    words.filter(in_tail),
                    np.bincount(row_indices[in_tail], minlength=len(batch)),
                ),
            )

    schema = (
        "doc_id long, n_tokens long, symbol_score double, head_logs double, rare_logs double, n_rare long,"
        " tail array<string>"
    )
    scored = map_batches(select_texts(docs), score_texts, schema)
    scored = materialize(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_tail": F.size("tail")}
        )
    )
    tail_stats = (
        scored.select("row", F.explode("tail").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.col("count") + 1)).alias("tail_logs"),
            F.count("*").alias("tail_known"),
        )
    )
    joined = (
        scored.drop("tail")
        .join(tail_stats, "row", "left")
        .fillna(0, ["tail_logs", "tail_known"])
    )

    log_eos = math.log10(model.documents + 1)
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    log_oov = math.log10(
        _oov_mass(top_words, model.documents, model.tokens, model.distinct_tokens)
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.expr("n_tokens - n_tail + tail_known") - int(not model.documents)).alias(
            "n_known"
        ),
        (
            F.expr("head_logs + tail_logs") + log_eos - F.col("n_tokens") * log_total
        ).alias("base_score"),
        (
            F.expr("symbol_score + rare_logs + tail_logs") - F.col("n_rare") * log_oov
        ).alias("score"),
    )
