"""Self-join a corpus on the Jaccard similarity of its word n-grams.

Documents with identical n-gram sets are first collapsed into one representative, so exact
duplicates add no comparisons. The Chosen Path algorithm then generates candidate groups from the
representatives' sketches, and every link is verified against the full texts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from formtide.llm.chosen_path import ChosenPathConfig, candidate_groups, search_buckets
from formtide.llm.copies import DistinctSets, deduplicate_documents
from formtide.llm.exact_links import Candidates
from formtide.llm.shingles import SimilarityConfig, digest, sketch
from formtide.operators.graphs import connected_components
from formtide.workspace import leaves_one_stage, materialize


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of a similarity join, available as clusters or as pairs plus membership."""

    corpus: DistinctSets
    candidates: Candidates

    @leaves_one_stage
    def classes(self) -> DataFrame:
        """Return the ``class_id`` and ``n_links`` of each ``doc_id``.

        ``class_id`` is the minimum id in the document's connected component. ``n_links`` is the
        number of other documents similar to it, including exact duplicates.
        """
        summaries = materialize(self.candidates.link_summaries())
        link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        clusters = connected_components(summaries.select("node", "peer"))
        by_set = self.corpus.sets.join(link_counts, "node", "left").join(
            clusters, "node", "left"
        )
        return self.corpus.by_document(
            by_set.select(
                "fingerprint",
                coalesce("cluster", "node").alias("class_id"),
                (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the minimum id with the same n-grams."""
        representatives = self.corpus.sets.selectExpr(
            "fingerprint", "node as representative"
        )
        return self.corpus.by_document(representatives)

    def pairs(self) -> DataFrame:
        """Return similar pairs of representatives: ``left_id`` < ``right_id``, and ``jaccard``."""
        return self.candidates.pairs()


def jaccard_join(
    docs: DataFrame,
    plan: ChosenPathConfig = ChosenPathConfig(),
    shingle_size: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardJoinResult:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``plan.threshold``.

    There are no false positives, and the threshold is inclusive. Shingles are case-sensitive and
    ``shingle_size`` words long. A shorter text forms a single shingle, so null and blank texts are
    duplicates of each other. Ids are integers. Rows with a null id are excluded, and rows that
    share an id are treated as one document, using the text with the highest hash. Other columns
    are ignored.

    Exact duplicates and close near-duplicates take linear time. So do templated pages with some
    unique content, since their rarest shingles separate them. Tiled pairwise comparison is needed
    only where many texts share even their rarest shingles and are not close to a common centre,
    such as duplicates with scattered edits or pages made entirely of boilerplate.
    """
    similarity = SimilarityConfig(shingle_size, plan.threshold)
    schema = "sketch binary, digest binary"
    corpus = DistinctSets.of(
        docs, similarity, schema, _compute_sketches, id_col, text_col
    )
    groups = candidate_groups(corpus.sets, plan)
    candidate_filter = partial(search_buckets, sets=corpus.sets, plan=plan)
    return JaccardJoinResult(
        corpus, Candidates.arrange(corpus, groups, similarity, candidate_filter)
    )


def drop_near_duplicates(
    docs: DataFrame,
    plan: ChosenPathConfig = ChosenPathConfig(),
    shingle_size: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_join`` cluster, keeping the minimum id and all columns.

    Rows with a null id pass through.
    """

    @leaves_one_stage
    def find_duplicates() -> DataFrame:
        result = jaccard_join(docs, plan, shingle_size, id_col, text_col)
        return result.corpus.exceptions(
            result.classes().selectExpr("*", "class_id = doc_id as kept")
        )

    return deduplicate_documents(docs, find_duplicates(), id_col, text_col)


def _compute_sketches(sets: list[np.ndarray]) -> dict:
    sketches = [sketch(shingles) for shingles in sets]
    return {"sketch": sketches, "digest": [digest(tokens) for tokens in sketches]}
