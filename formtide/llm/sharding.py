"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored from a hash of the row's key and the child's name, scaled by
its weight, and the highest score is selected (CRUSH straw buckets; Weil et al., 2006). Scores are
independent between children, so a weight change only moves rows into or out of the subtrees whose
weight changed. Only built-in Spark functions are used.
"""

import hashlib
import json
import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import product
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    get,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from formtide.llm.salting import with_salts

_CHILDREN_SCHEMA = "array<array<struct<seed: long, weight: double, node: int>>>"
_RANDOM_BITS = 52
_MIN_RANGES = 256


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. ``generation`` is the expansion that added it, or 0 if original."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    def path(self) -> tuple[str, str, str]:
        """Return the node names on the path from the root to this shard."""
        return f"{self.region}@{self.generation}", self.rack, str(self.number)


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of regions, racks and shards. A node's weight is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be distinct.")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("Weights must be finite, not negative and not all zero.")

    @classmethod
    def balanced(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> Self:
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        locations = enumerate(
            product(range(regions), range(racks_per_region), range(shards_per_rack))
        )
        return cls(
            tuple(Shard(n, f"region-{r}", f"rack-{k}") for n, (r, k, _) in locations)
        )

    def grown(self, new_shards: Iterable[Shard]) -> Self:
        """Return a tree with shards added to existing or new racks. Rows move only to new shards.

        Simply increasing a region's weight would also move rows into its existing shards. Instead,
        the added weight is scored as a separate region node that contains only the new shards.
        """
        generation = 1 + max(shard.generation for shard in self.shards)
        return ShardTree(
            (*self.shards, *(replace(s, generation=generation) for s in new_shards))
        )

    def reweighted(self, number: int, weight: float) -> Self:
        """Return a tree with one shard's weight changed. A weight of 0 drains the shard."""
        shards = (
            replace(s, weight=weight) if s.number == number else s for s in self.shards
        )
        return ShardTree(tuple(shards))

    def shard_of(self, key: Column) -> Column:
        """Return the shard for a key, computing one score per child of each visited node.

        Keys are hashed as strings, so integer width does not matter. Null is a valid key.
        """
        key_hash, node = _hash_key(key), lit(0)
        for level in self._levels():
            children = get(from_json(lit(json.dumps(level)), _CHILDREN_SCHEMA), node)
            node = array_max(
                transform(
                    children, lambda child: _compute_rendezvous_score(key_hash, child)
                )
            )["node"]
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """List the children of each node by level. A leaf's node id is its shard number."""
        levels, parent_ids = [], {(): 0}
        for depth in (1, 2, 3):
            weights = Counter()
            for shard in sorted(self.shards, key=Shard.path):
                if shard.weight:
                    weights[shard.path()[:depth]] += shard.weight
            node_ids = {
                path: int(path[2]) if depth == 3 else n
                for n, path in enumerate(weights)
            }
            children = [[] for _ in parent_ids]
            for path, weight in weights.items():
                child = {
                    "seed": _derive_seed(path),
                    "weight": weight,
                    "node": node_ids[path],
                }
                children[parent_ids[path[:-1]]].append(child)
            levels.append(children)
            parent_ids = node_ids
        return levels


def assign_shards(
    df: DataFrame, tree: ShardTree, key_col: str = "doc_id", range_rows: int = 100_000
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index per shard in pseudo-random order.

    To avoid numbering a whole shard in one task, each shard is split into hash buckets averaging at
    most ``range_rows`` rows. Rows are numbered per bucket, then offset by earlier buckets' sizes.

    Rows with the same key, including null, get the same shard and distinct slots in unspecified
    order; hot keys are salted across all buckets. With unique keys the result depends only on the
    keys. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    key = col(key_col)
    keyed = df.select(struct("*"), tree.shard_of(key), _hash_key(key))
    salted, n_rows = with_salts(keyed.toDF("row", "shard", "key"), hot_rows=range_rows)
    weights = [shard.weight for shard in tree.shards]
    n_buckets = max(
        _MIN_RANGES, math.ceil(n_rows * max(weights) / sum(weights) / range_rows)
    )
    bucketed = salted.withColumn("range", pmod(xxhash64("key", "salt"), lit(n_buckets)))
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("range"))
    sizes = bucketed.groupBy("shard", "range").count()
    offsets = sizes.select(
        "shard", "range", (running_total - col("count")).alias("first_slot")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("key", "salt")
    )
    numbered = bucketed.withColumn("place", row_number).join(
        offsets, ["shard", "range"]
    )
    input_cols = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return numbered.select(
        *input_cols, "shard", (col("first_slot") + col("place") - 1).alias("slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _hash_key(key: Column) -> Column:
    return xxhash64(key.cast("string"))


def _derive_seed(path: tuple[str, ...]) -> int:
    return int.from_bytes(
        hashlib.sha256(json.dumps(path).encode()).digest()[:8], signed=True
    )


def _compute_rendezvous_score(key_hash: Column, child: Column) -> Column:
    """Compute ln(u) / weight for uniform u, so the maximum picks children in proportion to weight."""
    bits = shiftrightunsigned(xxhash64(key_hash, child["seed"]), 64 - _RANDOM_BITS)
    score = log((bits + 0.5) / float(1 << _RANDOM_BITS)) / child["weight"]
    return struct(score.alias("straw"), child["node"].alias("node"))
