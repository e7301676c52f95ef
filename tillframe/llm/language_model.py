"""Text scoring with a log-bilinear neural language model and an add-one unigram baseline.

Texts are split into words, with A-Z lowercased, followed by an end-of-sequence (EOS) token. The
network predicts a token's *symbol*, or word class: the most frequent words have dedicated symbols,
and the rest are hashed into shared symbols by spelling. Within a symbol, word probabilities are
proportional to add-one counts, with one extra count reserved for unseen words. Probabilities
therefore sum to one over a vocabulary of any size, at a constant cost per token.

Word counts are stored in a DataFrame. The most frequent words are broadcast, and the rest are
looked up with a join.

Null texts are treated as empty and contain only the EOS token. Texts are never truncated. Every
row is counted and scored separately, including duplicates and null ids. Frequency ties are broken
by byte order. With no training rows, all tokens are unknown and the baseline score is 0. Other
columns are not read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tillframe.llm.arrays import (
    to_list_array,
    flatten_binary_array,
    concat_ranges,
    sum_segments,
    mix_bits,
)
from tillframe.llm.log_bilinear import LogBilinear
from tillframe.llm.tasks import (
    Batches,
    map_batches,
    sum_partition_vectors,
    slice_text_batches,
    encode_utf8,
)
from tillframe.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    EncodedWords,
    split_words,
    translate,
)
from tillframe.operators.joins import skew_aware_join
from tillframe.session import materialize

# EOS is represented by the empty word. Its symbol, 0, also pads the context at the start of a text.
EOS_TOKEN = b""

# A task flushes its partial word counts to the shuffle once it has buffered this many.
_COUNTS_PER_FLUSH = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``broadcast_words`` caps the word counts broadcast to the executors.

    Training runs for ``mixing_steps`` steps, each on a separate shard of the texts. In each step,
    every task trains on its partition from the same initial weights, and the results are averaged.
    """

    word_symbols: int = 512
    spelling_symbols: int = 512
    context: int = 2
    dimensions: int = 16
    mixing_steps: int = 3
    broadcast_words: int = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Dedicated symbols for ``words``, followed by ``shared`` hash buckets for all other words."""

    words: pa.BinaryArray
    shared: int

    def __len__(self) -> int:
        return len(self.words) + self.shared

    def of(self, words: pa.Array) -> np.ndarray:
        """Map words to symbol ids, hashing unlisted words by prefix and trailing punctuation."""
        ids = pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        data, offsets = flatten_binary_array(words)
        first = offsets[:-1][ids < 0]
        last = offsets[1:][ids < 0] - 1
        punctuation = data[last] * (
            translate(data[last], PUNCTUATION_BYTE_CLASSES) == 2
        )
        hashes = np.zeros(len(first), np.uint64)
        for byte in (data[first], data[np.minimum(first + 1, last)], punctuation):
            hashes = mix_bits(hashes + byte)
        ids[ids < 0] = len(self.words) + hashes % self.shared
        return ids


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``symbol_mass`` is the sum of add-one word counts per symbol."""

    train_tokens: int
    distinct_tokens: int
    common_counts: Broadcast[dict[bytes, int]]
    rare_counts: DataFrame
    symbols: Vocabulary
    symbol_mass: np.ndarray
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Compute word counts and train the network on every token in the ``text`` column.

    The counts are exact. The network's weights vary slightly with the input partitioning.
    """
    texts = docs.select(encode_utf8())
    partial_counts = map_batches(texts, _count_tokens, "word binary, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    n_tokens, n_distinct, min_count = _summarise_counts(counts, config.broadcast_words)

    is_common = (col("count") >= min_count) | (col("word") == lit(EOS_TOKEN))
    common = counts.filter(is_common).toArrow()
    common = common.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).to_pydict()
    top_words = list(dict.fromkeys([EOS_TOKEN, *common["word"][: config.word_symbols]]))
    vocab = Vocabulary(
        pa.array(top_words[: config.word_symbols]), config.spelling_symbols
    )

    mass = _compute_symbol_mass(counts, vocab)
    network = LogBilinear.untrained(
        mass / mass.sum(), config.context, config.dimensions
    )
    for step in range(config.mixing_steps):
        shard = texts.filter(pmod(xxhash64("text"), lit(config.mixing_steps)) == step)
        network = _train_and_average(shard, vocab, network, step)

    common_counts = dict(zip(common["word"], common["count"], strict=True))
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(common_counts)
    rare_counts = counts.filter(~is_common)
    return LanguageModel(
        n_tokens, n_distinct, broadcast_counts, rare_counts, vocab, mass, network
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's token count, count of tokens seen in training, and log10 probabilities.

    ``score`` comes from the neural model and ``base_score`` from the add-one unigram model.
    """
    scored = _score_with_common_words(docs, model)
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "text-scores"
    )
    rare_words = scored.select("row", explode("rare_words").alias("word"))
    rare_stats = (
        skew_aware_join(rare_words, model.rare_counts, "word", spread_by="row")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    log_counts = col("common_logs") + coalesce("rare_logs", lit(0.0))
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("symbol_logs")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    words = split_words(texts, lower=True)
    codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.distinct))
    return EncodedWords(
        pa.concat_arrays([words.distinct, pa.array([EOS_TOKEN])]),
        codes,
        words.per_text + 1,
    )


def _build_examples(
    tokens: EncodedWords, vocab: Vocabulary, context_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context symbols (one row per lag) and the target symbol for each token."""
    targets = vocab.of(tokens.distinct)[tokens.codes]
    positions = concat_ranges(np.zeros_like(tokens.per_text), tokens.per_text)
    contexts = [
        np.roll(targets, lag) * (positions >= lag) for lag in range(1, context_size + 1)
    ]
    return np.stack(contexts), targets


def _count_tokens(batches: Batches) -> Batches:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        return (
            by_word.aggregate([("count", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    buffer: list[pa.Table] = []
    for batch in slice_text_batches(batches):
        tokens = _tokenize(batch["text"])
        buffer.append(
            pa.table({"word": tokens.distinct, "count": np.bincount(tokens.codes)})
        )
        if sum(map(len, buffer)) >= _COUNTS_PER_FLUSH:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _summarise_counts(counts: DataFrame, max_words: int) -> tuple[int, int, int]:
    """Return total and distinct token counts, and a count cutoff met by at most ``max_words``."""
    histogram = (
        counts.groupBy(floor(8 * log2("count")))
        .agg(
            F.max("count").alias("top"),
            count("*").alias("words"),
            F.sum("count").alias("sum"),
        )
        .collect()
    )
    n_distinct, min_count = 0, 1
    for bucket in sorted(histogram, key=lambda bucket: -bucket.top):
        n_distinct += bucket.words
        if n_distinct > max_words:
            min_count = max(min_count, bucket.top + 1)
    return sum(bucket.sum for bucket in histogram), n_distinct, min_count


def _compute_symbol_mass(counts: DataFrame, vocab: Vocabulary) -> np.ndarray:
    def sum_partition_mass(batches: Batches) -> np.ndarray:
        mass = np.zeros(len(vocab))
        for batch in batches:
            np.add.at(mass, vocab.of(batch["word"]), batch["count"].to_numpy() + 1.0)
        return mass

    mass = sum_partition_vectors(counts, sum_partition_mass, len(vocab))
    mass[len(vocab.words) :] += 1
    return np.maximum(mass, 1)


def _train_and_average(
    texts: DataFrame, vocab: Vocabulary, network: LogBilinear, step: int
) -> LogBilinear:
    """Train a copy of ``network`` per partition and average them, weighted by token count."""

    def train_partition(batches: Batches) -> np.ndarray:
        local_network = network.with_state(network.state)
        n_tokens = 0
        rng = np.random.default_rng([step, TaskContext.get().partitionId()])
        for batch in slice_text_batches(batches):
            contexts, targets = _build_examples(
                _tokenize(batch["text"]), vocab, network.context
            )
            local_network.learn(contexts, targets, rng)
            n_tokens += len(targets)
        return n_tokens * np.append(local_network.state.astype(np.float64), 1)

    totals = sum_partition_vectors(texts, train_partition, network.state.size + 1)
    return network.with_state(totals[:-1] / totals[-1]) if totals[-1] else network


def _score_with_common_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores using the broadcast counts, and list rare words for a later join."""
    broadcast_counts = model.common_counts
    vocab = model.symbols
    network = model.network
    log_mass = np.log(model.symbol_mass)

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            tokens = _tokenize(batch["text"])
            words = tokens.distinct.to_numpy(zero_copy_only=False)
            counts = np.fromiter(
                map(broadcast_counts.value.get, words, repeat(0)), np.int64
            )
            is_rare = (counts == 0)[tokens.codes]
            n_rare = sum_segments(is_rare, tokens.per_text)
            contexts, targets = _build_examples(tokens, vocab, network.context)
            log_scores = (
                network.log_probabilities(contexts, targets) - log_mass[targets]
            ) / np.log(10)
            log_counts = np.log10(counts + 1)[tokens.codes]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.per_text,
                    "n_common": tokens.per_text - n_rare,
                    "common_logs": sum_segments(
                        log_counts, tokens.per_text, np.float64
                    ),
                    "symbol_logs": sum_segments(
                        log_scores, tokens.per_text, np.float64
                    ),
                    "rare_words": to_list_array(
                        tokens.distinct.take(tokens.codes[is_rare]), n_rare
                    ),
                }
            )

    return map_batches(
        docs.select(col("doc_id").cast("long"), encode_utf8()),
        score_batches,
        "doc_id long, n_tokens long, n_common long, common_logs double, symbol_logs double,"
        " rare_words array<binary>",
    )
