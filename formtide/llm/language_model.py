"""Train a log-bilinear language model on a full corpus and use it to score texts.

The network predicts a token's symbol from the previous two. Tokens that share a symbol split its
probability in proportion to their smoothed corpus counts, giving a distribution over the full corpus
vocabulary plus unseen tokens. The vocabulary grows with the corpus, so it stays in a DataFrame: only
the most frequent tokens are shipped to tasks, and the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from formtide.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    get_local_indices,
    mix64,
    sum_by_range,
)
from formtide.llm.log_bilinear import LogBilinear, Scorer, Trainer
from formtide.llm.tasks import sum_over_partitions, to_utf8_bytes, with_text_columns
from formtide.llm.texts import TextBlock, iter_block_slices, get_byte_lengths
from formtide.llm.vocabulary import (
    N_SUFFIX_BUCKETS,
    SMOOTHING,
    Vocabulary,
    count_tokens,
    tokens_of,
)
from formtide.operators.skew import salted_join
from formtide.workspace import materialize, release_stages

_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_WINDOW_COLUMNS = ("older", "newer", "target")
_WARM_UP_PASSES, _WARM_UP_BATCHES = 2, 150
# The warm-up keeps one in every N tokens of each sampled document.
_WARM_UP_DOWNSAMPLE_FACTOR = 8
# Tokens with fewer occurrences in the warm-up sample are initialised from their suffix bucket.
_WARM_UP_OCCURRENCES = 50
# Extra partitions make it unlikely that two groups hash to the same one.
_PARTITIONS_PER_GROUP = 3


@dataclass(frozen=True)
class ModelConfig:
    """Model and training sizes, which bound all data collected from the executors.

    The ``own_tokens`` most frequent tokens get dedicated embeddings; network size grows linearly
    with this value, and scoring cost with its cube root. Counts for the top ``common_tokens`` are
    available without a join. ``warm_up_tokens`` caps the sample used only to give all tasks the same
    initial weights. Each task trains on about ``group_tokens`` tokens.
    """

    width: int = 16
    own_tokens: int = 1 << 17
    common_tokens: int = 1 << 18
    warm_up_tokens: int = 1_000_000
    group_tokens: int = 3_000_000
    epochs: int = 1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the ``counts`` of all training tokens and a size-limited vocabulary."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the text's log10 probability. ``base_score`` is the same under a unigram model
        with add-0.1 smoothing, and ``n_known`` counts the tokens that were seen in training.

        A null or empty text consists of just the end token, and long texts are not truncated. Every
        row is scored, including duplicates. Other columns are preserved unless their name collides
        with a result column.
        """
        vocabulary = self.vocabulary
        scorer = Scorer(self.network)

        def score_block(texts: TextBlock) -> dict:
            return _score_common_tokens(texts, vocabulary, scorer)

        passthrough_cols = docs.drop(text_col, *_RESULT_COLUMNS).columns
        input_df = docs.select(
            *(
                struct("*")[name].alias(f"carried_{i}")
                for i, name in enumerate(passthrough_cols)
            ),
            monotonically_increasing_id().alias("serial"),
            col(text_col).alias("text"),
        )
        schema = (
            "n_tokens long, common_logs double, context_logs double, rare array<binary>"
        )
        partial_scores_df = materialize(
            with_text_columns(input_df, "text", schema, score_block).drop("text")
        )
        rare_tokens_df = partial_scores_df.select(
            "serial", explode("rare").alias("token")
        )
        matches_by_row = salted_join(
            rare_tokens_df, self.counts, "token", identity="serial"
        ).groupBy("serial")
        # Decimal sums are order-independent, so identical texts get identical scores.
        log_count_sum = F.sum(
            log10(col("count") + SMOOTHING).cast("decimal(17, 15)")
        ).cast("double")
        rare_stats_df = matches_by_row.agg(
            count("*").alias("n_seen"), log_count_sum.alias("seen_logs")
        )
        joined_df = partial_scores_df.withColumn("n_rare", size("rare")).join(
            rare_stats_df, "serial", "left"
        )

        n_unseen = col("n_rare") - coalesce("n_seen", lit(0))
        seen_log_counts = col("common_logs") + coalesce("seen_logs", lit(0.0))
        log_counts = seen_log_counts + n_unseen * math.log10(SMOOTHING)
        base_log_norm, model_log_norm = (
            math.log10(
                vocabulary.n_tokens
                + SMOOTHING * (vocabulary.n_distinct + n_oov_buckets)
            )
            for n_oov_buckets in (1, N_SUFFIX_BUCKETS)
        )
        return joined_df.select(
            *(
                col(f"carried_{i}").alias(name)
                for i, name in enumerate(passthrough_cols)
            ),
            "n_tokens",
            (col("n_tokens") - n_unseen).alias("n_known"),
            (log_counts - col("n_tokens") * base_log_norm).alias("base_score"),
            (log_counts - col("n_tokens") * model_log_norm + col("context_logs")).alias(
                "score"
            ),
        )


def train_language_model(
    docs: DataFrame,
    config: ModelConfig = ModelConfig(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> LanguageModel:
    """Count the tokens in ``docs`` and train the network on all of them in each epoch.

    Each epoch partitions the documents into groups, trains a replica of the network per group, and
    averages the replicas (iterative parameter mixing). Sampling and grouping use a hash of the text
    and id, so the model does not depend on input order or partitioning.

    Null texts are treated as empty, and rows are not deduplicated. Empty input gives an untrained
    model that assigns equal probability to all suffix buckets.
    """
    key = xxhash64(to_utf8_bytes(text_col), id_col, lit(config.seed))
    texts_df = docs.select(to_utf8_bytes(text_col).alias("text"), key.alias("key"))
    counts_df = count_tokens(texts_df)
    n_common = max(config.common_tokens, config.own_tokens)
    vocabulary = Vocabulary.of(counts_df, n_common, config.own_tokens)
    network = LogBilinear.untrained(vocabulary.unigram, config.width, config.seed)
    if vocabulary.n_tokens:
        train_vocab = replace(
            vocabulary, common=vocabulary.common.take(np.arange(vocabulary.n_own))
        )
        trainer = _warm_up(
            _sample_windows(texts_df, train_vocab, config),
            train_vocab,
            network,
            config.seed,
        )
        network = trainer.model
        n_groups = math.ceil(vocabulary.n_tokens / config.group_tokens)
        for epoch in range(config.epochs):
            shuffled_df = texts_df.withColumn("key", xxhash64("key", lit(epoch)))
            shuffled_df = shuffled_df.repartition(
                _PARTITIONS_PER_GROUP * n_groups, pmod("key", n_groups)
            )
            train_df = shuffled_df.sortWithinPartitions("key")
            network = _train_distributed_epoch(
                train_df, train_vocab, network, trainer.squares
            )
    return LanguageModel(counts_df, vocabulary, network)


def _iter_windows(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's windows, with a hash of the document key and token position per window."""
    for batch in batches:
        for block_slice in iter_block_slices(get_byte_lengths(batch["text"])):
            tokens = tokens_of(TextBlock.of(batch["text"][block_slice]))
            token_keys = batch["key"][block_slice].to_numpy()[
                tokens.owners()
            ] + get_local_indices(tokens.offsets)
            hashes = mix64(token_keys.view(np.uint64)).view(np.int64)
            yield vocabulary.windows(tokens, vocabulary.ranks(tokens)), hashes


def _sample_windows(
    texts_df: DataFrame, vocabulary: Vocabulary, config: ModelConfig
) -> np.ndarray:
    """Sample documents by key, then sample windows uniformly from those documents by hash."""
    fraction = config.warm_up_tokens / vocabulary.n_tokens
    doc_fraction = min(1.0, _WARM_UP_DOWNSAMPLE_FACTOR * fraction)
    max_key, max_hash = (
        (2 * rate - 1) * 2.0**63 for rate in (doc_fraction, fraction / doc_fraction)
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, hashes in _iter_windows(batches, vocabulary):
            yield pa.record_batch(
                [hashes, *windows.T], ["lot", *_WINDOW_COLUMNS]
            ).filter(hashes <= max_hash)

    schema = ", ".join(["lot long", *(f"{name} int" for name in _WINDOW_COLUMNS)])
    sampled_df = materialize(
        texts_df.where(col("key") <= max_key).mapInArrow(sample_partition, schema)
    )
    sample = (
        sampled_df.orderBy("lot")
        .limit(config.warm_up_tokens)
        .select(*_WINDOW_COLUMNS)
        .toArrow()
    )
    release_stages(sampled_df)
    return np.column_stack([column.to_numpy() for column in sample.columns])


def _warm_up(
    windows: np.ndarray, vocabulary: Vocabulary, network: LogBilinear, seed: int
) -> Trainer:
    """Pretrain on a sample to break symmetry; replicas that did so independently would average poorly."""
    n_symbols = len(vocabulary.unigram)
    symbol_map = np.arange(n_symbols + 1, dtype=np.int32)
    rare_ids = np.flatnonzero(
        np.bincount(windows[:, 2], minlength=n_symbols) < _WARM_UP_OCCURRENCES
    )
    symbol_map[rare_ids] = vocabulary.endings()[rare_ids]
    trainer = Trainer(network, seed)
    for _ in range(_WARM_UP_PASSES):
        trainer.train(
            symbol_map[windows], batch_windows=len(windows) // _WARM_UP_BATCHES + 1
        )
    contexts, _, outputs = trainer.model.parts()
    contexts[rare_ids], outputs[rare_ids] = (
        contexts[symbol_map[rare_ids]],
        outputs[symbol_map[rare_ids]],
    )
    return trainer


def _train_distributed_epoch(
    train_df: DataFrame,
    vocabulary: Vocabulary,
    network: LogBilinear,
    squared_grads: np.ndarray,
) -> LogBilinear:
    """Train one replica per partition, sum the weight deltas in Spark, and apply their mean."""
    # Half precision halves data transfer in both directions and makes the sums exact in any order.
    network = replace(network, weights=network.weights.astype(np.float16))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        trainer = None
        for windows, hashes in _iter_windows(batches, vocabulary):
            trainer = trainer or Trainer(network, abs(int(hashes[0])), squared_grads)
            trainer.train(windows)
        return trainer and np.append(
            trainer.model.weights - network.weights, np.float32(1)
        )

    sums = sum_over_partitions(
        train_df, train_partition, network.weights.size + 1, np.float16
    )
    mean_deltas = (
        (sums[:-1] / sums[-1]).astype(np.float32).reshape(network.weights.shape)
    )
    return replace(network, weights=network.weights + mean_deltas)


def _score_common_tokens(
    texts: TextBlock, vocabulary: Vocabulary, scorer: Scorer
) -> dict:
    """Sum the score terms that need no join, and list the rare tokens that need a count lookup."""
    tokens = tokens_of(texts)
    ranks = vocabulary.ranks(tokens)
    log_ratios = scorer.log_ratios(vocabulary.windows(tokens, ranks))
    is_rare = ranks == len(vocabulary.common)
    log_counts = np.zeros(len(ranks))
    log_counts[~is_rare] = np.log10(
        vocabulary.common_counts[ranks[~is_rare]] + SMOOTHING
    )
    rare_tokens = tokens.distinct.take(tokens.codes[is_rare[tokens.codes]])
    return {
        "n_tokens": tokens.counts(),
        "common_logs": tokens.total(log_counts),
        "context_logs": sum_by_range(log_ratios, tokens.offsets) / math.log(10),
        "rare": to_list_array(rare_tokens, sizes_to_offsets(tokens.total(is_rare))),
    }
