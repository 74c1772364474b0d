"""Mine frequent phrases per language with Toivonen's algorithm (1996) and rank collocations.

Most phrases occur once, so counting them all would shuffle several times the corpus size. Instead,
a sample is mined at a lowered support threshold to propose likely frequent phrases. One full pass
counts those exactly, along with their negative border: phrases that were not proposed although all
their subphrases were. A frequent phrase in the border is a false negative of the sample. It is
added to the proposed set, and another pass counts only the new border candidates, until no false
negatives remain. Later false negatives can only extend earlier ones, so these passes scan only the
text segments that contain one.

The sample and the Bloom filter affect only how many candidates are counted, never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    regexp_count,
    row_number,
    rtrim,
    sequence,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from formtide.llm.phrases import PhraseBloomFilter, PhraseBlock, iter_phrase_blocks
from formtide.llm.tasks import to_utf8_bytes
from formtide.operators.skew import SkewProfile, salted_join
from formtide.workspace import leaves_one_stage, materialize, replace_stage

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

_PHRASE_KEY_COLUMNS = ["lang", "phrase"]


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining phrases of up to ``max_words`` words with ``min_count`` minimum support.

    A ``sample_share`` fraction of the documents is sampled, and a phrase is proposed if its sample
    count reaches ``lowering * sample_share * min_count``. Proposed phrases are broadcast in a Bloom
    filter of fixed size ``filter_bytes``. A saturated filter yields more false positives, which
    increases runtime but does not affect accuracy.
    """

    min_count: int = 30
    max_words: int = 4
    sample_share: float = 0.1
    lowering: float = 0.6
    filter_bytes: int = 8 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or not 0 <= self.sample_share <= 1:
            raise ValueError(
                "Need a count of 1 or more, two words or more and a share in [0, 1]."
            )


@leaves_one_stage
def frequent_phrases(
    docs: DataFrame,
    mining: MiningConfig = MiningConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return each frequent ``phrase`` per ``lang``, including unigrams, with its exact ``count``.

    ``n_words`` is the phrase length, and ``lang_words`` is the total word count of its language.
    Occurrences may overlap but cannot span punctuation or a line break.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated, and
    rows are not deduplicated. Other columns are ignored. Empty input gives an empty result.
    """
    lang = coalesce(col(lang_col).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), to_utf8_bytes(text_col).alias("text"))
    block_counts = _count_phrase_keys(
        texts.sample(float(mining.sample_share), mining.seed), mining
    )
    sample_counts = block_counts.groupBy("key").agg(F.sum("count").alias("count"))
    is_likely_frequent = (
        col("count") >= mining.lowering * mining.sample_share * mining.min_count
    )
    covered = None
    proposed = PhraseBloomFilter.empty(mining.filter_bytes)
    proposed = proposed.with_keys(sample_counts.where(is_likely_frequent))
    pass_results = []
    while covered is None or not np.array_equal(covered.cells, proposed.cells):
        if covered is not None:
            texts = _filter_candidate_segments(texts, mining, proposed, covered)
        pass_results.append(_count_pass(texts, mining, proposed, covered))
        extensible = pass_results[-1].where(col("n_words") < mining.max_words)
        keys = _count_phrase_keys(
            extensible.selectExpr("lang", "phrase as text"), mining, proposed
        )
        covered = proposed
        proposed = proposed.with_keys(keys)

    counts = reduce(DataFrame.unionByName, pass_results)
    lang_totals = counts.where("n_words = 0").selectExpr("lang", "count as lang_words")
    return salted_join(
        counts.where("n_words > 0"), lang_totals, "lang", identity="phrase"
    )


@leaves_one_stage
def rank_collocations(
    phrases: DataFrame, limit: int = 2_000, absorbed_percent: int = 80
) -> DataFrame:
    """Return the top multi-word ``frequent_phrases`` per language, with a 1-based ``rank``.

    ``score`` is the minimum Dice coefficient over a phrase's two-way splits, in integer millionths.
    ``left_count`` and ``right_count`` come from that split, or from the earliest one if several
    tie. A phrase is dropped if a longer phrase containing it has at least ``absorbed_percent``
    percent of its count. Rank ties are broken by descending count, then by phrase in byte order.
    All arithmetic is exact.
    """
    candidates = phrases.where("n_words > 1").withColumn("words", split("phrase", " "))
    # Checking one-word extensions is enough, since longer ones cannot be more frequent.
    subphrase = explode(
        array(*(_slice_phrase(lit(start), col("n_words") - 1) for start in (1, 2)))
    )
    extensions = candidates.where("n_words > 2").select(
        "lang", subphrase.alias("phrase"), "count"
    )
    max_extension_counts = extensions.groupBy(_PHRASE_KEY_COLUMNS).agg(
        F.max("count").alias("extended")
    )
    is_standalone = (
        _to_decimal(zeroifnull("extended")) * 100
        < _to_decimal("count") * absorbed_percent
    )
    standalone = materialize(
        candidates.join(max_extension_counts, _PHRASE_KEY_COLUMNS, "left").where(
            is_standalone
        )
    )
    return _select_top_k(
        _find_weakest_splits(standalone, phrases), limit, standalone.count()
    )


def _count_phrase_keys(
    texts: DataFrame, mining: MiningConfig, known: PhraseBloomFilter | None = None
) -> DataFrame:
    """Count the keys of extensible phrases per block, skipping those in the ``known`` filter."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_phrase_blocks(batches):
            for length, keys in enumerate(block.keys(mining.max_words - 1), 1):
                keys = keys[block.room >= length]
                keys = keys if known is None else keys[~known.holds(keys)]
                key_counts = pc.value_counts(keys.view(np.int64))
                yield pa.record_batch(key_counts.flatten(), ["key", "count"])

    return texts.mapInArrow(count_keys, "key long, count long")


def _mark_new_candidates(
    block: PhraseBlock,
    mining: MiningConfig,
    proposed: np.ndarray,
    covered: np.ndarray | None,
) -> np.ndarray:
    """Return a mask per phrase length of the candidates under ``proposed`` but not ``covered``."""
    keys = block.keys(mining.max_words - 1)
    masks = np.array(block.candidates(keys, PhraseBloomFilter(proposed)))
    if covered is not None:
        masks &= ~np.array(block.candidates(keys, PhraseBloomFilter(covered)))
    return masks


def _filter_candidate_segments(
    texts: DataFrame,
    mining: MiningConfig,
    proposed: PhraseBloomFilter,
    covered: PhraseBloomFilter,
) -> DataFrame:
    """Keep text segments with a new candidate. These contain every uncounted frequent phrase."""
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(
        (proposed.cells, covered.cells)
    )

    def select_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_phrase_blocks(batches):
            is_new = _mark_new_candidates(block, mining, *broadcast_filters.value).any(
                axis=0
            )
            yield block.pieces_around(np.flatnonzero(is_new))

    segments = replace_stage(
        texts, texts.mapInArrow(select_segments, "lang string, text binary")
    )
    broadcast_filters.destroy()
    return segments


def _count_pass(
    texts: DataFrame,
    mining: MiningConfig,
    proposed: PhraseBloomFilter,
    covered: PhraseBloomFilter | None,
) -> DataFrame:
    """Count the candidates not covered by an earlier pass and return the frequent ones.

    The first pass also emits each language's total word count as a zero-length phrase.
    """
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(
        (proposed.cells, covered and covered.cells)
    )
    is_first_pass = covered is None

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_phrase_blocks(batches):
            if is_first_pass:
                yield from block.count(np.arange(len(block.room)), 0).to_batches()
            masks = _mark_new_candidates(block, mining, *broadcast_filters.value)
            for length, is_start in enumerate(masks, 1):
                yield from block.count(np.flatnonzero(is_start), length).to_batches()

    entries = texts.mapInArrow(count_candidates, "entry binary, count long").groupBy(
        "entry"
    )
    counts = entries.agg(F.sum("count").alias("count"))
    entry = col("entry").cast("string")
    words, lang = (split(entry, "\n", 2)[part] for part in (0, 1))
    frequent = materialize(
        counts.where(
            (col("count") >= mining.min_count) | entry.startswith("\n")
        ).select(
            lang.alias("lang"),
            rtrim(words).alias("phrase"),
            regexp_count(words, lit(" ")).alias("n_words"),
            "count",
        )
    )
    broadcast_filters.destroy()
    return frequent


def _slice_phrase(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _to_decimal(count: Column | str) -> Column:
    return (col(count) if isinstance(count, str) else count).cast("decimal(20, 0)")


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find each phrase's lowest-scoring split. Common words are hot keys, so joins are salted."""
    split_pos = col("cut")
    n_words = col("n_words")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    splits = splits.withColumns(
        {
            "left": _slice_phrase(lit(1), split_pos),
            "right": _slice_phrase(split_pos + 1, n_words - split_pos),
        }
    )
    joined = splits.drop("words")
    for side in ("left", "right"):
        counts = phrases.select("lang", "phrase", "count").toDF(
            "lang", side, f"{side}_count"
        )
        joined = SkewProfile.measure(splits, ["lang", side], ["phrase"]).join(
            joined, counts
        )
    denominator = _to_decimal("left_count") + _to_decimal("right_count")
    score = call_function(
        "div", _to_decimal("count") * (2 * SCORE_SCALE), denominator
    ).alias("score")
    weakest_split = F.min(struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    scored = joined.groupBy(phrases.columns).agg(weakest_split)
    return scored.select(*phrases.columns, "weakest.*").drop("cut")


def _select_top_k(scored: DataFrame, limit: int, n_rows: int) -> DataFrame:
    """Rank per salt bucket, then per language, so a task sorts about sqrt(n_rows * limit) rows."""
    salt = pmod(xxhash64("phrase"), lit(math.isqrt(n_rows // max(limit, 1)) + 1))
    for partition_cols in (["lang", salt], ["lang"]):
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        scored = scored.withColumn("rank", row_number().over(window)).where(
            col("rank") <= limit
        )
    return scored
