"""Expected visits in an absorbing Markov chain with any number of states.

Expected visits are the entries of the fundamental matrix, the inverse of I - Q, where Q holds the
transition probabilities. I - Q is stored as a DataFrame of square tiles and inverted by block
Gauss-Jordan elimination, with one shuffle per row of tiles. No task holds more than four tiles.
The matrix is diagonally dominant, so the elimination needs no row swaps.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    when,
)

from funnelmart.operators.joins import null_safe_join
from funnelmart.session import (
    materialize,
    add_library_to_worker_path,
    get_shuffle_partitions,
    write_scratch,
)

STATES_PER_TILE = 512

_TILE_KEY = ["tile_row", "tile_column"]
_TILE_SCHEMA = "tile_row int, tile_column int, cells array<double>"


def _to_tile_table(key: tuple[pa.Scalar, ...], cells: np.ndarray) -> pa.Table:
    return pa.table([[key[0]], [key[1]], [cells.ravel()]], [*_TILE_KEY, "cells"])


def _apply_elimination_step(key: tuple[pa.Scalar, ...], given: pa.Table) -> pa.Table:
    """Update one tile from itself, the pivot tile, and its pivot-row and pivot-column tiles."""
    row = key[0].as_py()
    column = key[1].as_py()
    pivot = given["pivot"][0].as_py()
    cells = given["cells"].combine_chunks().flatten().to_numpy()
    tile_size = math.isqrt(len(cells) // len(given))
    coordinates = zip(given["from_row"].to_pylist(), given["from_column"].to_pylist())
    tiles = dict(zip(coordinates, cells.reshape(-1, tile_size, tile_size)))
    pivot_row_tile = np.eye(tile_size) if column == pivot else tiles[pivot, column]
    normalized_tile = np.linalg.solve(tiles[pivot, pivot], pivot_row_tile)
    if row == pivot:
        return _to_tile_table(key, normalized_tile)
    return _to_tile_table(
        key,
        (column != pivot) * tiles[row, column] - tiles[row, pivot] @ normalized_tile,
    )


def _step(tiles: DataFrame, pivot: int, tiles_per_side: int) -> DataFrame:
    def explode_target_indices(index_column: str) -> Column:
        all_indices = sequence(lit(0), lit(tiles_per_side - 1))
        return explode(
            when(col(index_column) == pivot, all_indices).otherwise(array(index_column))
        )

    return (
        tiles.toDF("from_row", "from_column", "cells")
        .withColumn("pivot", lit(pivot))
        .withColumn("tile_row", explode_target_indices("from_row"))
        .withColumn("tile_column", explode_target_indices("from_column"))
        .repartition(
            min(tiles_per_side**2, get_shuffle_partitions(tiles.sparkSession)),
            *_TILE_KEY,
        )
        .groupBy(*_TILE_KEY)
        .applyInArrow(_apply_elimination_step, _TILE_SCHEMA)
    )


def _build_tiles(
    transitions: DataFrame, states: DataFrame, tiles_per_side: int, tile_size: int
) -> DataFrame:
    """Build all tiles of I - Q, padding unused positions with the identity matrix."""

    def fill_tile(key: tuple[pa.Scalar, ...], tile_entries: pa.Table) -> pa.Table:
        q_tile = np.bincount(
            tile_entries["cell"], tile_entries["chance"], tile_size**2
        ).reshape(tile_size, tile_size)
        return _to_tile_table(key, (key[0] == key[1]) * np.eye(tile_size) - q_tile)

    origins = states.toDF("origin", "tile_row", "row")
    targets = states.toDF("target", "tile_column", "column")
    indexed_transitions = null_safe_join(
        transitions.join(origins, "origin"), targets, ["target"], "inner"
    )
    entries = indexed_transitions.select(
        *_TILE_KEY, (col("row") * tile_size + col("column")).alias("cell"), "chance"
    )
    zero_entries = transitions.sparkSession.range(tiles_per_side**2).selectExpr(
        f"int(id div {tiles_per_side})", f"int(id % {tiles_per_side})", "0", "0d"
    )
    return (
        entries.union(zero_entries)
        .groupBy(*_TILE_KEY)
        .applyInArrow(fill_tile, _TILE_SCHEMA)
    )


def compute_expected_visits(
    transitions: DataFrame, states_per_tile: int = STATES_PER_TILE
) -> DataFrame:
    """Compute the expected visits of a random walk starting from each ``state``.

    ``own_visits`` counts visits to the starting state, and ``final_visits`` to the null state.
    ``transitions`` holds the probability (``chance``) of moving from ``origin`` to ``target``.
    Null appears only as a target. If an origin's probabilities sum to less than 1, the remainder
    is the probability of absorption elsewhere.
    """
    spark = transitions.sparkSession
    add_library_to_worker_path(spark)
    state_names = (
        transitions.select("origin")
        .distinct()
        .union(spark.sql("SELECT null"))
        .toDF("state")
    )
    tiles_per_side = math.ceil(state_names.count() / states_per_tile)
    tile_offset = row_number().over(Window.partitionBy("tile").orderBy("state")) - 1
    tile_index = when(isnull("state"), 0).otherwise(
        pmod(F.hash("state"), lit(tiles_per_side))
    )
    states = write_scratch(
        state_names.withColumn("tile", tile_index).withColumn("place", tile_offset)
    )
    tile_size = states.agg(F.max("place")).first()[0] + 1
    tiles = _build_tiles(transitions, states, tiles_per_side, tile_size)
    for pivot in range(tiles_per_side):
        tiles = materialize(_step(tiles, pivot, tiles_per_side))

    def extract_entries(
        output_column: str, tile_filter: Column, stride: int
    ) -> DataFrame:
        offsets = sequence(lit(0), lit(tile_size - 1))
        values = posexplode(
            transform(offsets, lambda offset: col("cells")[offset * stride])
        )
        return (
            tiles.filter(tile_filter)
            .select("tile_row", values)
            .toDF("tile", "place", output_column)
        )

    # The null state sorts first in the first tile.
    own_visits = extract_entries(
        "own_visits", col("tile_row") == col("tile_column"), tile_size + 1
    )
    final_visits = extract_entries("final_visits", col("tile_column") == 0, tile_size)
    return (
        states.join(own_visits, ["tile", "place"])
        .join(final_visits, ["tile", "place"])
        .drop("tile", "place")
    )
