"""Generate similarity candidates from each set's rarest shingles, with no false negatives.

Pages that share a template have similar sketches but differ in their page-specific words. With
shingles sorted by ascending frequency in the input, the overlap of two sets is bounded by the
number of shingles remaining in each from their first common shingle onwards, so that shingle must
occur early in both. This is prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, row_number, when, xxhash64

from formtide.llm.shingles import SimilarityConfig
from formtide.llm.texts import TextBlock, iter_block_slices, get_byte_lengths
from formtide.operators.skew import salted_join
from formtide.workspace import leaves_one_stage, materialize, release_stages

# Prevents rounding error from excluding a pair that is exactly at the threshold.
_TOLERANCE = 1e-3


@leaves_one_stage
def rare_shingle_buckets(crowd: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket sets, given as ``node``, ``size`` and ``text`` rows, by their rarest shingles.

    Each output row has a ``bucket``, an upper bound ``n_sets`` on its size, its minimum node as
    ``leader``, and one member ``node`` with an ``is_hub`` flag. Any two similar sets share a bucket
    in which ``is_hub`` is true for the smaller set.
    """
    size = col("size")
    threshold = similarity.threshold
    postings = materialize(_build_postings(crowd, similarity))
    counts = postings.groupBy("shingle").count()
    shared_shingles = materialize(counts.where(col("count") > 1))
    n_remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    # Maximum size of the other set for an overlap of n_remaining shingles to meet the threshold.
    max_match_size = (
        n_remaining * (1 + threshold) / threshold - size + _TOLERANCE
    ).alias("reach")
    ranked = salted_join(postings, shared_shingles, "shingle", identity="node")
    ranked = ranked.select("shingle", "node", "size", max_match_size)
    prefixes = materialize(ranked.where(col("reach") >= threshold * size))
    release_stages(postings, shared_shingles)

    is_hub = size <= col("reach")
    buckets = prefixes.groupBy("shingle").agg(
        bit_xor(xxhash64("node")).alias("bucket"),
        count("*").alias("n_sets"),
        F.min("node").alias("leader"),
        F.min(when(is_hub, size)).alias("smallest_hub"),
    )
    shared_buckets = materialize(
        buckets.where("n_sets > 1 and smallest_hub is not null")
    )
    members = salted_join(prefixes, shared_buckets, "shingle", identity="node")
    candidates = members.where(col("reach") >= col("smallest_hub"))
    return candidates.groupBy("bucket", "n_sets", "leader", "node").agg(
        F.max(is_hub).alias("is_hub")
    )


def _build_postings(crowd: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_block_slices(get_byte_lengths(batch["text"])):
                sets = similarity.sets_of(TextBlock.of(batch["text"][row_slice]))
                row_indices = np.repeat(
                    np.arange(len(sets)), [len(shingles) for shingles in sets]
                )
                repeated = batch[row_slice].select(["node", "size"]).take(row_indices)
                yield repeated.append_column(
                    "shingle", np.concatenate(sets).view(np.int64)
                )

    projected = crowd.select("node", "size", "text")
    return projected.mapInArrow(explode_shingles, "node long, size long, shingle long")
