"""Cluster households into segments with similar points.

This is weighted k-means over the distinct combinations of points. MLlib's k-means starts from
random centroids and may return fewer clusters than requested. This implementation starts from a
split on the two highest-scoring rules, streak and planned gift, and every iteration lowers the sum
of squared errors (SSE). The result is therefore deterministic, has as many segments as requested
where the data allows, and is never worse than the initial split.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.logic import first_match
from bequestry.functions.numbers import weighted_mean
from bequestry.plans.bequest import GIVING_STREAK, bequest_scorecard
from bequestry.scoring.households import has_planned_gift, compute_summed_points
from bequestry.sources import Source, open_source
from bequestry.storage.exports import write_table
from bequestry.storage.scratch import materialize, resolve_output_folder


class Segment(NamedTuple):
    label: int
    households: int
    mean_score: float
    lowest_id: str
    mean: np.ndarray
    # SSE per rule: the sum of the households' squared deviations from the mean.
    scatter: np.ndarray


def cluster_profiles(
    profiles: DataFrame, columns: Sequence[str], initial_label: Column, k: int
) -> tuple[DataFrame, list[Segment]]:
    """Assign each profile the ``label`` of one of ``k`` segments, starting from ``initial_label``.

    Iteration stops only when the SSE no longer decreases, so no profile is closer to another
    segment's centroid. Convergence is guaranteed: no assignment can repeat while the SSE decreases.
    """
    labelled, segments = _split_to_segment_count(
        profiles.withColumn("label", initial_label), columns, k
    )
    while segments:
        distances = F.array(
            *(_squared_distance(F.lit(segment.mean)) for segment in segments)
        )
        nearest = F.array_position(distances, F.array_min(distances))
        relabelled, new_segments = _split_to_segment_count(
            profiles.withColumn("label", nearest), columns, k
        )
        if _total_scatter(new_segments) >= _total_scatter(segments):
            break
        labelled, segments = relabelled, new_segments
    return labelled, segments


def _total_scatter(segments: Sequence[Segment]) -> float:
    return sum(segment.scatter.sum() for segment in segments)


def learned_donor_segments(
    spark: SparkSession, source: Source, output: str | None = None, segments: int = 6
) -> DataFrame:
    """Group households into segments with similar points, numbered by descending mean score.

    Each segment's size and mean points are written to ``output``.
    """
    columns = bequest_scorecard().summed_only().points_columns
    points = materialize(compute_summed_points(open_source(spark, source)))
    profiles = materialize(
        points.groupBy(*columns, "score")
        .agg(F.count("*").alias("households"), F.min("account_id").alias("lowest_id"))
        .withColumn("vector", F.array(*columns))
    )
    has_streak = F.col(GIVING_STREAK.points_column) != 0
    initial_label = (
        2 * has_planned_gift().cast("int") + has_streak.cast("int")
    ) % segments
    labelled, clusters = cluster_profiles(profiles, columns, initial_label, segments)

    clusters.sort(key=lambda segment: (-segment.mean_score, segment.lowest_id))
    in_segment = [F.col("label") == segment.label for segment in clusters]
    segment_number = first_match(zip(in_segment, range(1, segments + 1)))
    centroid = first_match(
        zip(in_segment, (F.lit(s.mean) for s in clusters)), F.col("vector")
    )
    numbered = labelled.withColumns(
        {"segment": segment_number, "squared_distance": _squared_distance(centroid)}
    )
    means = [
        weighted_mean(F.col(name), "households").alias(name)
        for name in ["score", *columns]
    ]
    write_table(
        numbered.groupBy("segment").agg(
            F.sum("households").alias("household_count"), *means
        ),
        resolve_output_folder(spark, output),
    )
    # Small enough to broadcast: the twelve rules allow 27,648 combinations of points.
    assignment = F.broadcast(numbered.select(*columns, "segment", "squared_distance"))
    segmented = points.join(assignment, columns)
    return segmented.select("account_id", "score", "segment", "squared_distance")


def _split_to_segment_count(
    labelled: DataFrame, columns: Sequence[str], k: int
) -> tuple[DataFrame, list[Segment]]:
    """Bisect along the segment and rule with the highest SSE until there are ``k`` or none splits."""
    while True:
        segments = _summarise_segments(labelled, columns)
        widest = max(segments, key=lambda segment: segment.scatter.max(), default=None)
        if len(segments) >= k or widest is None or not widest.scatter.any():
            return labelled, segments
        axis = int(widest.scatter.argmax())
        above_mean = F.col(columns[axis]) > float(widest.mean[axis])
        reassign = (F.col("label") == widest.label) & above_mean
        new_label = segments[-1].label + 1
        labelled = labelled.withColumn(
            "label", F.when(reassign, new_label).otherwise(F.col("label"))
        )


def _summarise_segments(labelled: DataFrame, columns: Sequence[str]) -> list[Segment]:
    """Return one ``Segment`` per label, sorted by label. The sums are integers, so are exact."""
    first_moments = ", ".join(f"sum({name} * households)" for name in columns)
    second_moments = ", ".join(f"sum({name} * {name} * households)" for name in columns)
    totals = labelled.groupBy("label").agg(
        F.sum("households"),
        F.min("lowest_id"),
        F.expr(f"array({first_moments})"),
        F.expr(f"array({second_moments})"),
    )
    return [
        Segment(
            label,
            size,
            sum(sums) / size,
            lowest_id,
            np.array(sums) / size,
            np.array(
                [
                    (size * square - total**2) / size
                    for total, square in zip(sums, squares)
                ]
            ),
        )
        for label, size, lowest_id, sums, squares in sorted(totals.collect())
    ]


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with(
        "vector", centroid, lambda x, mean: (x - mean) * (x - mean)
    )
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
