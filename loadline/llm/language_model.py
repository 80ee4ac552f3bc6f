"""Score documents with a gated recurrent language model trained on the corpus.

Each text is tokenized into words (with A-Z lowercased) followed by an end token. The network
predicts the end token, each of the most frequent words, and a single symbol for all rare words,
whose probability is split among them in proportion to their smoothed counts. Exact counts for all
words are kept in a DataFrame.

Training runs for one epoch, split into several rounds. In each round, network replicas train on
their own shard with truncated backpropagation, and Spark then averages their weights
(McDonald et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType

from loadline.folders import materialize
from loadline.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    ship_package_to_workers,
    split_batches,
    split_words,
    iter_text_slices,
)
from loadline.llm.documents import (
    join_results,
    select_key_and_text,
    text_or_empty,
    with_struct_fields,
    materialize_and_clean_shuffles,
)
from loadline.llm.recurrent_network import END, Network
from loadline.llm.words import SPACED_WORD
from loadline.operators.joins import lookup

RARE, FIRST_WORD = 1, 2
SMOOTHING = 0.5
WEIGHTS_PER_ROW = 2048
# Bytes of text counted or scored per batch. The longest text determines the number of time steps,
# so larger batches improve lane utilization.
BATCH_BYTES = 18 << 20
WEIGHTS_IN_CACHE = 1 << 15

_SYMBOL_DTYPE = np.dtype("<u2")
_REPLICA_SCHEMA = "first long, tokens long, weights array<float>"
_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "log_counts": pa.float64(),
        "log_probability": pa.float64(),
        "unlisted": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    ``listed_words`` limits how many words are collected and broadcast. It does not affect scores,
    because counts for the remaining words are joined in. A lane is one sequence in a batch and
    spans ``windows_per_lane`` windows of ``window`` tokens. ``replicas`` defaults to the number of
    cluster cores, and replica weights are averaged after ``tokens_per_task`` tokens.
    """

    vocabulary: int = 8192
    classes: int = 64
    width: int = 32
    listed_words: int = 1 << 18
    lanes: int = 512
    window: int = 16
    windows_per_lane: int = 40
    learning_rate: float = 0.02
    min_parts: int = 4
    tokens_per_task: int = 2_000_000
    replicas: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if FIRST_WORD + self.vocabulary > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("the network's symbols must fit into 16 bits")


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words``, their ``counts``, and totals for the training corpus."""

    words: pa.Array
    counts: np.ndarray
    vocabulary: int
    texts: int
    tokens: int
    distinct: int

    def total_mass(self) -> float:
        """Return the sum of all smoothed counts, including one entry for unseen tokens."""
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def symbol_mass(self) -> np.ndarray:
        """Return the smoothed count of each network symbol."""
        end_mass = self.texts + SMOOTHING
        vocab_mass = self.counts[: self.vocabulary] + SMOOTHING
        return np.concatenate(
            [
                [
                    end_mass,
                    max(SMOOTHING, self.total_mass() - end_mass - vocab_mass.sum()),
                ],
                vocab_mass,
            ]
        )

    def symbols(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map word ranks (-1 if not in the lexicon) to symbols, appending ``END`` to each text."""
        in_vocab = (ranks >= 0) & (ranks < self.vocabulary)
        word_symbols = np.where(in_vocab, FIRST_WORD + ranks, RARE).astype(
            _SYMBOL_DTYPE
        )
        return np.insert(word_symbols, offsets[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``word_counts`` DataFrame covering all training words."""

    word_counts: DataFrame
    lexicon: Lexicon
    network: Network
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on the text of every row.

    A null text counts as a single end token. Empty input produces a uniform model.
    """
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, count long"
    )
    word_counts = materialize_and_clean_shuffles(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(word_counts, texts.count(), training)
    network = Network.for_counts(
        lexicon.symbol_mass(), training.width, training.classes
    )
    weights = network.initial_weights(lexicon.symbol_mass(), training.seed)

    replicas = training.replicas or spark.sparkContext.defaultParallelism
    n_parts = max(
        training.min_parts, -(-lexicon.tokens // (replicas * training.tokens_per_task))
    )
    training_data = _prepare_training_data(
        texts, lexicon, n_parts, replicas, training.seed
    )
    for part in range(n_parts):
        rate = training.learning_rate * (1 - part / n_parts)
        averaged = (
            training_data.where(F.col("part") == part)
            .coalesce(replicas)
            .mapInArrow(
                partial(_train_replica, network, weights, training, rate),
                _REPLICA_SCHEMA,
            )
            .groupBy("first")
            .applyInArrow(_average_weights, "first long, weights array<float>")
            .toArrow()
        )
        if len(averaged):
            weights = pc.list_flatten(averaged.sort_by("first")["weights"]).to_numpy()
    return LanguageModel(word_counts, lexicon, network, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add likelihood columns for each document, carrying the hidden state across its full text.

    * ``n_tokens``, ``n_known``: the token count, and how many of them occur in the training data;
    * ``score``: the log10 probability of the text under the model;
    * ``base_score``: the log10 probability under a smoothed unigram baseline.

    A null or empty text counts as a single end token. Scores do not depend on IDs, and duplicate
    rows get identical scores. Output columns overwrite input columns of the same name.
    """
    ship_package_to_workers(docs.sparkSession)
    lexicon = model.lexicon
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (lexicon, model.network, model.weights)
    )

    @F.arrow_udf(from_arrow_type(_SCORES_TYPE))
    def score(texts: pa.Array) -> pa.Array:
        chunks = [
            _score_texts(*broadcast_model.value, texts[rows])
            for rows in iter_text_slices(texts, BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, _SCORES_TYPE).combine_chunks()

    scored = with_struct_fields(select_key_and_text(docs), score("text")).drop("text")
    scored = materialize_and_clean_shuffles(
        scored.withColumn("row", F.monotonically_increasing_id())
    )
    unlisted_words = scored.select("row", F.explode("unlisted").alias("word"))
    # Words outside the lexicon were scored as unseen. Their actual counts raise both scores equally.
    word_gain = F.log10(1 + F.col("count") / SMOOTHING)
    corrections = (
        lookup(unlisted_words, model.word_counts, ["word"], "inner")
        .groupBy("row")
        .agg(F.count("*").alias("seen"), F.sum(word_gain).alias("gain"))
    )
    n_tokens = F.col("n_tokens")
    gain = F.coalesce("gain", F.lit(0.0))
    n_unknown = (
        F.col("unlisted") - F.coalesce("seen", F.lit(0)) + int(not lexicon.texts)
    )
    compact_scores = scored.withColumn("unlisted", F.size("unlisted"))
    results = compact_scores.join(corrections, "row", "left").select(
        "key",
        "n_tokens",
        (n_tokens - n_unknown).alias("n_known"),
        (F.col("log_counts") + gain - n_tokens * log10(lexicon.total_mass())).alias(
            "base_score"
        ),
        (F.col("log_probability") + gain).alias("score"),
    )
    return join_results(docs, results.dropDuplicates(["key"]))


def _split_words_chunked(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return all words and the word count per text, tokenizing in chunks to save memory."""
    words, offsets = zip(
        *(split_words(texts[rows], SPACED_WORD) for rows in iter_text_slices(texts))
    )
    return pa.chunked_array(words), np.concatenate(
        [np.diff(chunk) for chunk in offsets]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        words, counts = pc.value_counts(
            _split_words_chunked(batch["text"])[0]
        ).flatten()
        yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})


def _build_lexicon(
    word_counts: DataFrame, n_texts: int, training: TrainingConfig
) -> Lexicon:
    limit = max(training.listed_words, training.vocabulary)
    count = F.col("count")
    # Bucket counts by bit length to find a frequency cutoff, so that fewer rows need sorting.
    histogram = (
        word_counts.groupBy(F.length(F.bin(count)))
        .agg(F.count("*"), F.sum(count))
        .collect()
    )
    min_count = n_words = n_distinct = 0
    for bits, bucket_distinct, bucket_words in sorted(histogram, reverse=True):
        if n_distinct < limit:
            min_count = 1 << bits - 1
        n_distinct = n_distinct + bucket_distinct
        n_words = n_words + bucket_words
    top_words = (
        word_counts.where(count >= min_count)
        .orderBy(count.desc(), "word")
        .limit(limit)
        .toArrow()
    )
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return Lexicon(
        words=top_words["word"].cast(pa.large_binary()).combine_chunks(),
        counts=top_words["count"].to_numpy(),
        vocabulary=training.vocabulary,
        texts=n_texts,
        tokens=n_words + n_texts,
        distinct=n_distinct + bool(n_texts),
    )


def _lookup_word_ranks(
    words: pa.Array | pa.ChunkedArray, lexicon_words: pa.Array
) -> np.ndarray:
    return pc.index_in(words, lexicon_words).fill_null(-1).to_numpy()


def _prepare_training_data(
    texts: DataFrame, lexicon: Lexicon, n_parts: int, replicas: int, seed: int
) -> DataFrame:
    """Encode, shuffle and materialize texts, partitioned so each ``part`` is read separately."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf(BinaryType())
    def encode(batch: pa.Array) -> pa.Array:
        chunks = [
            _encode(broadcast_lexicon.value, batch[rows])
            for rows in iter_text_slices(batch)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    return materialize(
        texts.select(shuffle_key.alias("lot"), encode("text").alias("symbols"))
        .withColumn("part", F.pmod("lot", n_parts))
        .repartitionById(
            n_parts * replicas, F.pmod("lot", n_parts * replicas).cast("int")
        )
        .sortWithinPartitions("part", "lot"),
        partition_by=["part"],
    )


def _encode(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    words, word_offsets = split_words(texts, SPACED_WORD)
    symbols = lexicon.symbols(
        _lookup_word_ranks(words, lexicon.words[: lexicon.vocabulary]), word_offsets
    )
    byte_offsets = symbols.itemsize * lengths_to_offsets(np.diff(word_offsets) + 1)
    return to_binary_array(symbols, byte_offsets).cast(pa.binary())


def _train_replica(
    network: Network,
    weights: np.ndarray,
    training: TrainingConfig,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica with one RMSProp step per window and yield its weights as rows to average."""
    weights, mean_square, decay, n_steps, n_tokens = (
        weights.copy(),
        np.zeros_like(weights),
        0.98,
        0,
        0,
    )
    lane_length = training.window * training.windows_per_lane
    chunk_bytes = training.lanes * lane_length * _SYMBOL_DTYPE.itemsize
    columns = (batch["symbols"] for batch in batches)
    for texts in (
        column[rows]
        for column in columns
        for rows in iter_text_slices(column, chunk_bytes)
    ):
        symbols = flatten_to_bytes(texts)[0].view(_SYMBOL_DTYPE).astype(np.intp)
        lanes = _batchify_symbols(symbols, lane_length)
        state = np.zeros((network.width, lanes.shape[1]), np.float32)
        for start in range(0, len(lanes) - 1, training.window):
            window = lanes[start : start + training.window + 1]
            _, gradient, state = network.gradient(weights, window, state)
            n_steps += 1
            ema_weight = (1 - decay) / (1 - decay**n_steps)
            for offset in range(0, len(weights), WEIGHTS_IN_CACHE):
                block = slice(offset, offset + WEIGHTS_IN_CACHE)
                _apply_rmsprop_step(
                    weights[block],
                    gradient[block],
                    mean_square[block],
                    rate,
                    ema_weight,
                )
        n_tokens += len(symbols)
    if n_tokens:
        row_offsets = np.append(
            np.arange(0, len(weights), WEIGHTS_PER_ROW), len(weights)
        )
        weight_rows = pa.ListArray.from_arrays(row_offsets, weights)
        yield pa.record_batch(
            dict(
                first=row_offsets[:-1],
                tokens=[n_tokens] * len(weight_rows),
                weights=weight_rows,
            )
        )


def _apply_rmsprop_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    mean_square: np.ndarray,
    rate: float,
    ema_weight: float,
) -> None:
    """Update the moving average of squared gradients and then the weights, in place."""
    step = gradient * gradient
    step -= mean_square
    step *= ema_weight
    mean_square += step
    # The epsilon term prevents a full-size update for a word seen only once.
    np.sqrt(np.add(mean_square, 0.1, out=step), out=step)
    np.divide(gradient, step, out=step)
    step *= rate
    weights -= step


def _batchify_symbols(symbols: np.ndarray, max_length: int) -> np.ndarray:
    """Split symbols into equal-length lanes (columns), wrapping around at both ends.

    Each lane is prefixed with the symbol that precedes it.
    """
    n_lanes = -(-len(symbols) // max_length)
    length = -(-len(symbols) // n_lanes)
    return symbols.take(
        np.arange(-1, length)[:, None] + length * np.arange(n_lanes), mode="wrap"
    )


def _average_weights(replicas: pa.Table) -> pa.Table:
    weights = pc.list_flatten(replicas["weights"]).to_numpy().reshape(len(replicas), -1)
    mean = np.average(weights, 0, replicas["tokens"].to_numpy()).astype(np.float32)
    return pa.table({"first": replicas["first"][:1], "weights": [mean]})


def _score_texts(
    lexicon: Lexicon, network: Network, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Score texts, treating words outside the lexicon (returned in ``unlisted``) as unseen."""
    words, n_words = _split_words_chunked(texts)
    ranks = _lookup_word_ranks(words, lexicon.words)
    word_offsets = lengths_to_offsets(n_words)
    unlisted_indices = np.flatnonzero(ranks < 0)
    unlisted_words = words.filter(ranks < 0).cast(pa.binary()).combine_chunks()
    symbols = lexicon.symbols(ranks, word_offsets)
    token_offsets = lengths_to_offsets(n_words + 1)

    # Indexed by word rank, with trailing entries for the end token (-2) and unlisted words (-1).
    log_counts = np.log10(np.append(lexicon.counts, [lexicon.texts, 0]) + SMOOTHING)
    rare_log_probs = log_counts - log10(lexicon.symbol_mass()[RARE])
    rare_log_probs[:-2][: lexicon.vocabulary] = rare_log_probs[-2] = 0
    token_ranks = np.insert(ranks, word_offsets[1:], -2)
    network_log_probs = network.log_likelihoods(weights, symbols, token_offsets) / log(
        10
    )
    columns = [
        n_words + 1,
        np.add.reduceat(log_counts[token_ranks], token_offsets[:-1]),
        np.add.reduceat(rare_log_probs[token_ranks], token_offsets[:-1])
        + network_log_probs,
        pa.ListArray.from_arrays(
            np.searchsorted(unlisted_indices, word_offsets), unlisted_words
        ),
    ]
    return pa.StructArray.from_arrays(columns, type=_SCORES_TYPE)
