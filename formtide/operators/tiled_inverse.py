"""Distributed matrix inversion using block Gauss-Jordan elimination on square tiles.

Each pass eliminates one block of states, with one task per tile, and replaces the previous pass's
output in shared storage. A matrix of n states needs n / ``tile_states`` passes and storage for two
copies, and does not have to fit on one machine. A small matrix is inverted in a single task.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from formtide.operators.skew import salted_join
from formtide.workspace import materialize, replace_stage

_TILE_KEY = ("source_block", "target_block")
_TILE_SCHEMA = "source_block long, target_block long, cells binary"
_EDGE_COLUMNS = ("source", "target")


def compute_expected_visits(transitions: DataFrame, tile_states: int) -> DataFrame:
    """Compute ``back`` for each transition: the (target, source) entry of the inverse of I - P.

    ``transitions`` must have one row per ``source`` and ``target`` with its probability in P
    (``chance``), including a self-loop for every state. Because every walk terminates, each
    diagonal block is invertible.
    """
    states = transitions.where(col("source") == col("target")).select("source")
    n_blocks = max(1, math.ceil(states.count() / tile_states))
    state_index = materialize(
        states.withColumn("block", pmod(xxhash64("source"), lit(n_blocks))).withColumn(
            "place",
            row_number().over(Window.partitionBy("block").orderBy("source")) - 1,
        )
    )
    side = (state_index.agg(F.max("place")).first()[0] or 0) + 1
    steps = transitions
    for endpoint, other_endpoint in (_EDGE_COLUMNS, _EDGE_COLUMNS[::-1]):
        steps = salted_join(
            steps,
            state_index.toDF(endpoint, f"{endpoint}_block", f"{endpoint}_place"),
            endpoint,
            other_endpoint,
        )
    steps = materialize(steps)

    grid = transitions.sparkSession.range(n_blocks**2).select(
        floor(col("id") / n_blocks).alias(_TILE_KEY[0]),
        (col("id") % n_blocks).alias(_TILE_KEY[1]),
    )
    cogrouped = grid.groupBy(*_TILE_KEY).cogroup(steps.groupBy(*_TILE_KEY))
    tiles = materialize(
        cogrouped.applyInArrow(partial(_build_tile, side), _TILE_SCHEMA)
    )
    for pivot in range(n_blocks):
        operands = _replicate_operand_tiles(tiles, pivot, n_blocks).groupBy(*_TILE_KEY)
        tiles = replace_stage(
            tiles, operands.applyInArrow(_eliminate_tile, _TILE_SCHEMA)
        )
    transposed = tiles.groupBy(*_TILE_KEY).cogroup(steps.groupBy(*_TILE_KEY[::-1]))
    schema = transitions.select(*_EDGE_COLUMNS, lit(0.0).alias("back")).schema
    return transposed.applyInArrow(_lookup_reverse_entries, schema)


def _replicate_operand_tiles(tiles: DataFrame, pivot: int, n_blocks: int) -> DataFrame:
    """Replicate pivot-row tiles down their columns and pivot-column tiles across their rows.

    Every tile is also kept at its own coordinates.
    """
    all_blocks = sequence(lit(0), lit(n_blocks - 1).cast("long"))
    for name in _TILE_KEY:
        destinations = when(col(name) == pivot, all_blocks).otherwise(array(name))
        tiles = tiles.withColumn(f"from_{name}", col(name)).withColumn(
            name, explode(destinations)
        )
    return tiles.withColumn("pivot", lit(pivot))


def _build_tile(side: int, address: pa.Table, steps: pa.Table) -> pa.Table:
    row, column = _get_tile_coordinates(address)
    cells = np.eye(side) * (row == column)
    cells[steps["source_place"], steps["target_place"]] -= steps["chance"].to_numpy()
    return _serialize_tile(row, column, cells)


def _eliminate_tile(operands: pa.Table) -> pa.Table:
    (row, column), pivot = _get_tile_coordinates(operands), operands["pivot"][0].as_py()
    origins = zip(*(operands[f"from_{name}"].to_pylist() for name in _TILE_KEY))
    tiles = {
        origin: _deserialize_cells(data)
        for origin, data in zip(origins, operands["cells"])
    }
    identity = np.eye(len(tiles[pivot, pivot]))
    left = -identity if row == pivot else tiles[row, pivot]
    right = identity if column == pivot else tiles[pivot, column]
    base = 0 if pivot in (row, column) else tiles[row, column]
    return _serialize_tile(
        row, column, base - left @ np.linalg.solve(tiles[pivot, pivot], right)
    )


def _lookup_reverse_entries(tile: pa.Table, steps: pa.Table) -> pa.Table:
    reverse_entries = _deserialize_cells(tile["cells"][0])[
        steps["target_place"], steps["source_place"]
    ]
    return steps.select(_EDGE_COLUMNS).append_column("back", pa.array(reverse_entries))


def _get_tile_coordinates(rows: pa.Table) -> tuple[int, ...]:
    return tuple(rows[name][0].as_py() for name in _TILE_KEY)


def _serialize_tile(row: int, column: int, cells: np.ndarray) -> pa.Table:
    return pa.table(
        {_TILE_KEY[0]: [row], _TILE_KEY[1]: [column], "cells": [cells.tobytes()]}
    )


def _deserialize_cells(data: pa.Scalar) -> np.ndarray:
    cells = np.frombuffer(data.as_buffer())
    return cells.reshape(math.isqrt(len(cells)), -1)
