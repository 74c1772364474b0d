"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors cannot cause skew. A search
never shuffles the trees. Instead, it broadcasts the queries in blocks of bounded size, and each task
runs a block against its trees sequentially. Only the top ``k`` results per query and task are
shuffled.

For both the index and the queries, a row is excluded if its id is null, or if its vector is null,
empty, all zeros or has a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Only vectors of the same dimension are compared. Other input
columns are ignored.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    exists,
    forall,
    pmod,
    row_number,
    size,
    xxhash64,
)

from formtide.llm.vantage_tree import KnnSearch, VantagePointTree
from formtide.workspace import leaves_one_stage, materialize

_INDEX_SCHEMA = "dimension int, ids binary, points binary, radii binary, leaf_size long"
_NEIGHBOURS_SCHEMA = "query_id long, found_id long, score double"


@leaves_one_stage
def build_index(
    vectors: DataFrame,
    shard_values: int = 1 << 18,
    leaf_size: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per shard with its serialised tree. The index can be saved and reused.

    A shard has about ``shard_values`` vector components, which bounds memory use per task.
    """
    if leaf_size < 1:
        raise ValueError("A leaf must hold at least one point.")

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = VantagePointTree.build(*_to_numpy_arrays(shard), leaf_size)
        arrays = {
            name: [getattr(tree, name).tobytes()] for name in ("ids", "points", "radii")
        }
        return pa.table(
            {"dimension": shard["dimension"][:1], **arrays, "leaf_size": [leaf_size]}
        )

    shards = _partition_vectors(vectors, id_col, vector_col, shard_values).groupBy(
        "dimension", "part"
    )
    return shards.applyInArrow(build_shard_tree, _INDEX_SCHEMA)


@leaves_one_stage
def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = 1.0,
    block_values: int = 1 << 21,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the distance in double precision, with ties broken by the smaller id. A query never
    matches its own id, and returns all candidates if there are fewer than ``k``. A ``factor`` of 1
    gives exact results; larger values prune more and keep scores within that factor of the optimum.
    The index is scanned once for each block of about ``block_values`` query components.
    """
    if factor < 1 or k < 1:
        raise ValueError("Both k and the pruning factor must be at least 1.")
    query_blocks_df = _partition_vectors(queries, id_col, vector_col, block_values)
    results = [
        index.sparkSession.createDataFrame([], f"{_NEIGHBOURS_SCHEMA}, rank int").limit(
            0
        )
    ]
    for dimension, n_blocks in (
        query_blocks_df.select("dimension", "n_parts").distinct().collect()
    ):
        trees_df = index.where(col("dimension") == dimension)
        for block_id in range(n_blocks):
            block = query_blocks_df.where(
                f"dimension = {dimension} and part = {block_id}"
            ).toArrow()
            if len(block):
                results.append(
                    _search_block(trees_df, _to_numpy_arrays(block), k, factor)
                )
    ranked_df = reduce(DataFrame.unionByName, results)
    return ranked_df.select("query_id", "rank", col("found_id").alias(id_col), "score")


def _search_block(
    trees_df: DataFrame, queries: tuple, k: int, factor: float
) -> DataFrame:
    broadcast_queries = trees_df.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_trees = (
            _tree(shard) for batch in batches for shard in batch.to_struct_array()
        )
        if first_tree := next(local_trees, None):
            knn_search = KnnSearch(first_tree, *broadcast_queries.value, k, factor)
            for tree in local_trees:
                knn_search.extend(tree)
            yield pa.record_batch(
                list(knn_search.found()), ["query_id", "found_id", "score"]
            )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("score", "found_id")
    )
    ranked_df = trees_df.mapInArrow(search_partition, _NEIGHBOURS_SCHEMA).withColumn(
        "rank", rank
    )
    top_k_df = materialize(ranked_df.where(col("rank") <= k))
    broadcast_queries.destroy()
    return top_k_df


def _partition_vectors(
    rows: DataFrame, id_col: str, vector_col: str, values_per_partition: int
) -> DataFrame:
    """Hash valid vectors of each dimension into partitions of about ``values_per_partition`` components."""
    input_df = rows.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    valid_df = input_df.where(col("id").isNotNull() & _is_valid_vector(col("vector")))
    deduped_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    deduped_df = materialize(deduped_df.withColumn("dimension", size("vector")))
    n_partitions = ceil(F.sum("dimension") / values_per_partition).alias("n_parts")
    joined_df = deduped_df.join(
        _aggregate_by_dimension(deduped_df, n_partitions), "dimension"
    )
    return joined_df.withColumn("part", pmod(xxhash64("id"), "n_parts"))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _aggregate_by_dimension(rows: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate by dimension and broadcast the result, whose row count is at most the largest dimension."""
    return broadcast(rows.groupBy("dimension").agg(agg_expr))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), components.reshape(len(table), -1)


def _tree(shard: pa.StructScalar) -> VantagePointTree:
    ids = np.frombuffer(shard["ids"].as_py(), np.int64)
    points, radii = (np.frombuffer(shard[name].as_py()) for name in ("points", "radii"))
    return VantagePointTree(
        ids, points.reshape(len(ids), -1), radii, shard["leaf_size"].as_py()
    )
