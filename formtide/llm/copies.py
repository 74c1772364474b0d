"""Shared near-duplicate removal steps: collapse identical shingle sets and drop duplicate rows.

Ids are integers. Rows with a null id are excluded from matching. Rows that share an id are treated
as one document, using the text with the highest hash.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, xxhash64

from formtide.llm.shingles import SimilarityConfig
from formtide.llm.tasks import to_utf8_bytes, with_text_columns
from formtide.llm.texts import TextBlock
from formtide.operators.skew import salted_join
from formtide.workspace import materialize

# Maximum number of ids for filtering the corpus by broadcast. Above this, texts are shuffled once.
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class DistinctSets:
    """A corpus's ``documents`` and its distinct shingle ``sets``, joinable on ``fingerprint``.

    Each set has a ``size``, a document count (``copies``) and its minimum document id (``node``).
    """

    texts: DataFrame
    documents: DataFrame
    sets: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig,
        schema: str,
        summarize: Callable[[list[np.ndarray]], dict],
        id_col: str,
        text_col: str,
    ) -> Self:
        """Shingle every text and add the ``schema`` columns that ``summarize`` computes per set."""

        def compute_features(block: TextBlock) -> dict:
            sets = similarity.sets_of(block)
            return summarize(sets) | {
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "size": [len(shingles) for shingles in sets],
            }

        texts = (
            _add_document_keys(docs, id_col, text_col)
            .drop("row")
            .where(col("node").isNotNull())
        )
        features = with_text_columns(
            texts, "text", f"fingerprint binary, size long, {schema}", compute_features
        )
        summary_cols = [
            "text_hash",
            *features.drop(*texts.columns, "fingerprint").columns,
        ]
        max_hash_row = F.max(struct(*summary_cols, "fingerprint")).alias("chosen")
        documents = features.groupBy("node").agg(
            max_hash_row, count("*").alias("n_rows")
        )
        documents = materialize(documents.select("node", "n_rows", "chosen.*"))
        representative = F.min(struct("node", *summary_cols)).alias("first")
        sets = documents.groupBy("fingerprint").agg(
            representative, count("*").alias("copies")
        )
        return cls(
            texts,
            documents,
            materialize(sets.select("fingerprint", "copies", "first.*")),
        )

    def with_texts(self, nodes: DataFrame) -> DataFrame:
        """Join ``size``, ``copies`` and ``text`` to a materialized DataFrame unique on ``node``."""
        texts = self.texts
        if _is_broadcastable(nodes):
            texts = texts.join(broadcast(nodes.select("node")), "node", "left_semi")
        requested_sets = self.sets.select("node", "text_hash", "size", "copies").join(
            nodes, "node"
        )
        joined = texts.dropDuplicates(["node", "text_hash"]).join(
            requested_sets, ["node", "text_hash"]
        )
        return joined.drop("text_hash")

    def by_document(self, by_set: DataFrame) -> DataFrame:
        """Join the columns of ``by_set`` to each ``doc_id`` on ``fingerprint``."""
        documents = self.documents.select(col("node").alias("doc_id"), "fingerprint")
        return salted_join(documents, by_set, "fingerprint", identity="doc_id").drop(
            "fingerprint"
        )

    def exceptions(self, keep_flags: DataFrame) -> DataFrame:
        """Given ``doc_id`` and ``kept``, return documents that are dropped or have several rows."""
        flagged_docs = keep_flags.selectExpr("doc_id as node", "kept").join(
            self.documents, "node"
        )
        return flagged_docs.where("not kept or n_rows > 1").select(
            "node", "text_hash", "kept"
        )


def deduplicate_documents(
    docs: DataFrame, duplicates: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per retained document, with all columns. Rows with a null id pass through."""
    rows = _add_document_keys(docs, id_col, text_col).drop("text")
    ids = duplicates.select("node")
    retained = rows.join(
        broadcast(ids) if _is_broadcastable(ids) else ids, "node", "left_anti"
    ).select("row")
    if not (multi_row_docs := duplicates.where("kept")).isEmpty():
        deduplicated = rows.dropDuplicates(["node", "text_hash"]).join(
            multi_row_docs, ["node", "text_hash"]
        )
        retained = retained.unionByName(deduplicated.select("row"))
    return retained.select("row.*")


def _is_broadcastable(ids: DataFrame) -> bool:
    return ids.count() <= MAX_BROADCAST_IDS


def _add_document_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        struct("*").alias("row"),
        col(id_col).cast("long").alias("node"),
        to_utf8_bytes(text_col).alias("text"),
        xxhash64(to_utf8_bytes(text_col)).alias("text_hash"),
    )
