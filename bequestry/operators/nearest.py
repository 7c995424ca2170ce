"""Exact nearest-neighbour search by Manhattan (L1) distance over low-cardinality columns.

The rows lie on a grid and the distance is a sum over its axes, so the search can process a few
axes at a time: explode each reference row to every position along them, then keep only the nearest
per cell. Each step outputs at most one row per grid cell, and no pairwise comparison is needed.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of cells that one row is exploded to in a single step.
_MAX_FANOUT = 36
# Results for grids of up to this many cells get a broadcast hint.
_MAX_BROADCAST_CELLS = 500_000


def find_nearest_on_grid(
    reference_df: DataFrame, query_df: DataFrame, axes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Find the nearest reference rows and their ``distance`` for each cell in ``query_df``.

    ``axes`` maps each column to its possible values. ``reference_df`` has one row per cell, with
    its ``model_count`` and lowest ``model_id``; the result aggregates both over all cells tied at
    the minimum distance. The result is empty if ``reference_df`` is empty.
    """
    candidates_df = reference_df.withColumn("distance", F.lit(0))
    processed_axes: list[str] = []
    for axis_group in _group_axes(axes):
        for axis in axis_group:
            column_updates = {
                "distance": F.col("distance") + F.abs(F.col("_position") - F.col(axis)),
                axis: F.col("_position"),
            }
            candidates_df = candidates_df.withColumn(
                "_position", F.explode(F.lit(list(axes[axis])))
            )
            candidates_df = candidates_df.withColumns(column_updates).drop("_position")
        processed_axes += axis_group
        candidates_df = _keep_nearest_per_cell(
            candidates_df.join(query_df, processed_axes, "left_semi"), list(axes)
        )
    num_cells = math.prod(map(len, axes.values()))
    return (
        F.broadcast(candidates_df)
        if num_cells <= _MAX_BROADCAST_CELLS
        else candidates_df
    )


def _group_axes(axes: Mapping[str, Sequence[int]]) -> Iterator[list[str]]:
    axis_group: list[str] = []
    for axis in axes:
        if (
            axis_group
            and math.prod(len(axes[name]) for name in [*axis_group, axis]) > _MAX_FANOUT
        ):
            yield axis_group
            axis_group = []
        axis_group.append(axis)
    yield axis_group


def _keep_nearest_per_cell(
    candidates_df: DataFrame, cell_columns: list[str]
) -> DataFrame:
    return (
        candidates_df.withColumn(
            "_least", F.min("distance").over(Window.partitionBy(cell_columns))
        )
        .where(F.col("distance") == F.col("_least"))
        .groupBy(*cell_columns, "distance")
        .agg(
            F.sum("model_count").alias("model_count"),
            F.min("model_id").alias("model_id"),
        )
    )
