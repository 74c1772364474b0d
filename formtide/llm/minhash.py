"""Find near-duplicates using MinHash signatures, LSH banding and star contraction.

A signature holds a set's minimum shingle hash under each of many universal hash functions. Two sets
have the same minimum with probability equal to their Jaccard similarity (Broder, 1997). Sets that
match in all rows of any band share a bucket, where full signatures are compared. Candidates that
pass are verified against the full sets, and verified edges are contracted into connected components.

Buckets are never truncated. A bucket too large for signature comparison goes directly to exact
verification, which splits it by rare shingles and connects a large cluster of near-duplicates
through its centre.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    substring,
    when,
    xxhash64,
)

from formtide.llm.arrays import sizes_to_offsets, mix64
from formtide.llm.buckets import agreeing_groups
from formtide.llm.copies import DistinctSets, deduplicate_documents
from formtide.llm.exact_links import Candidates
from formtide.llm.homes import CandidateFilter
from formtide.llm.shingles import EMPTY_SHINGLE_HASH, SimilarityConfig
from formtide.llm.star_components import star_components
from formtide.llm.texts import iter_block_slices
from formtide.operators.skew import salted_join
from formtide.workspace import leaves_one_stage, materialize

_SHINGLES_PER_BATCH = 32_768


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters for signatures of ``bands * rows`` hash values.

    With the defaults, a pair with similarity 0.8 has a one in eight million chance of sharing no
    band, and fails signature comparison with probability at most ``verification_loss``.
    Signatures are compared within buckets of up to ``bucket_limit`` sets.
    """

    bands: int = 40
    rows: int = 5
    verification_loss: float = 1e-7
    bucket_limit: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.bands, self.rows) < 1 or self.n_hashes % 8:
            raise ValueError("Bands times rows must be a positive multiple of 8.")

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows

    def band_recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def least_agreement(self, threshold: float) -> int:
        """Return the minimum number of matching signature values to qualify for exact verification."""
        n = self.n_hashes
        pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )
        return sum(cdf <= self.verification_loss for cdf in accumulate(pmf))

    def coefficients(self) -> np.ndarray:
        """Return a and b of the strongly universal hashes ``(a * x + b) % 2**64 >> 32``."""
        counter = np.arange(1, 2 * self.n_hashes + 1, dtype=np.uint64)
        return mix64(mix64(counter) + np.uint64(self.seed)).reshape(2, -1)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set, using the upper 32 bits of each shingle as x."""
        coefficients = self.coefficients().T
        sizes = np.array([len(shingles) for shingles in sets])
        min_hashes = np.empty((self.n_hashes, len(sets)), np.uint64)
        # Apply one hash function at a time to batches of sets that fit in the CPU cache.
        for batch_slice in iter_block_slices(sizes, _SHINGLES_PER_BATCH):
            x = np.concatenate(sets[batch_slice]) >> 32
            starts = sizes_to_offsets(sizes[batch_slice])[:-1]
            hashes = np.empty_like(x)
            for (a, b), minima in zip(coefficients, min_hashes[:, batch_slice]):
                np.multiply(x, a, out=hashes)
                hashes += b
                np.minimum.reduceat(hashes, starts, out=minima)
        return (min_hashes.T >> 32).astype(np.uint32, order="C")


@leaves_one_stage
def minhash_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(ignores_case=True),
    plan: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    Each connected component is identified by its smallest document id, and that document is kept.
    There are no false-positive edges, and the similarity threshold is inclusive.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no shingles
    and matches nothing. Long texts are not truncated. Rows with a null id are excluded, and rows that
    share an id are treated as one document, using the text with the largest hash. Other columns are
    ignored, and empty input gives an empty result.
    """
    return _assign_components(
        _compute_signatures(docs, similarity, plan, id_col, text_col), similarity, plan
    )


def drop_minhash_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(ignores_case=True),
    plan: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``minhash_components`` keeps.

    All rows with a null id are retained.
    """

    @leaves_one_stage
    def find_dedup_exceptions() -> DataFrame:
        corpus = _compute_signatures(docs, similarity, plan, id_col, text_col)
        return corpus.exceptions(_assign_components(corpus, similarity, plan))

    return deduplicate_documents(docs, find_dedup_exceptions(), id_col, text_col)


def _compute_signatures(
    docs: DataFrame,
    similarity: SimilarityConfig,
    plan: MinHashConfig,
    id_col: str,
    text_col: str,
) -> DistinctSets:
    """Compute signatures with two bytes per hash value. Banding uses both; comparison uses one."""

    def build_signature_columns(sets: list[np.ndarray]) -> dict:
        signatures = mix64(plan.signatures(sets).astype(np.uint64))
        return {
            "has_words": [
                shingles.tolist() != [EMPTY_SHINGLE_HASH]
                for shingles in (s[:2] for s in sets)
            ],
            "digest": [row.tobytes() for row in signatures.astype(np.uint8)],
            "rest": [row.tobytes() for row in (signatures >> 8).astype(np.uint8)],
        }

    schema = "has_words boolean, digest binary, rest binary"
    return DistinctSets.of(
        docs, similarity, schema, build_signature_columns, id_col, text_col
    )


def _assign_components(
    corpus: DistinctSets, similarity: SimilarityConfig, plan: MinHashConfig
) -> DataFrame:
    is_match = partial(
        _signatures_match, least=plan.least_agreement(similarity.threshold)
    )
    verify = partial(agreeing_groups, digests=corpus.sets, agree=is_match)
    groups_df = _build_lsh_groups(corpus.sets.where("has_words"), plan, verify)
    candidates = Candidates.arrange(
        corpus, groups_df, similarity, verify, only_connects=True
    )
    components_df = star_components(candidates.link_summaries())

    set_components_df = corpus.sets.join(components_df, "node", "left").select(
        "fingerprint",
        when(col("has_words"), col("size")).otherwise(0).alias("n_shingles"),
        when(col("has_words"), coalesce("component", "node")).alias("component_id"),
    )
    documents_df = corpus.by_document(set_components_df)
    documents_df = documents_df.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    return documents_df.withColumn("kept", col("doc_id") == col("component_id"))


@leaves_one_stage
def _build_lsh_groups(
    sets: DataFrame, plan: MinHashConfig, verify: CandidateFilter
) -> DataFrame:
    """Return candidate groups: small buckets filtered by ``verify``, and large buckets unfiltered."""
    band_start = explode(lit(list(range(1, plan.n_hashes + 1, plan.rows)))).alias(
        "start"
    )
    band_cols = (
        substring(name, col("start"), plan.rows) for name in ("digest", "rest")
    )
    members_df = sets.select("*", band_start).select(
        xxhash64("start", *band_cols).alias("bucket"), "node"
    )
    bucket_sizes_df = members_df.groupBy("bucket").agg(
        count("*").alias("n_sets"), F.min("node").alias("leader")
    )
    shared_buckets_df = materialize(bucket_sizes_df.where(col("n_sets") > 1))
    members_df = materialize(
        salted_join(members_df, shared_buckets_df, "bucket", identity="node")
    )

    is_small = col("n_sets") <= plan.bucket_limit
    large_buckets_df = members_df.where(~is_small).selectExpr(
        "bucket as group", "node", "leader"
    )
    return verify(members_df.where(is_small)).distinct().unionByName(large_buckets_df)


def _signatures_match(left: np.ndarray, right: np.ndarray, least: int) -> np.ndarray:
    is_equal = left.view(np.uint8) == right.view(np.uint8)
    return np.bitwise_count(is_equal.view(np.uint64)).sum(axis=1) >= least
