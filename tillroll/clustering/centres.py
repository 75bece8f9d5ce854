"""Centres of groups of points: means by label, and k-means."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import arrays
from tillroll.functions.vectors import euclidean_distance
from tillroll.operators.ordering import long_array
from tillroll.operators.skew import ensure_parallelism
from tillroll.sources.scratch import checkpoint

SEED = 42
# K-means ends once no more than this share of the points is nearer to another group's mean.
CONVERGENCE_THRESHOLD = 0.005
_SAMPLE_PER_GROUP = 256


def sample_points(
    points: DataFrame, total: int, size: int, seed: int = SEED
) -> pa.Table:
    """About ``size`` of ``total`` points and never more than twice that, chosen by id and sorted by it."""
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(total)) < size
    return points.filter(drawn).orderBy("id").limit(2 * size).toArrow()


def init_centres(
    sample: np.ndarray, count: int, refinements: int, by_mass: int = 1, seed: int = SEED
) -> np.ndarray:
    """Up to ``count`` distinct centres for a sample, refined by Lloyd's steps.

    The first ``by_mass`` start on random points; greedy k-means++ adds the rest where nothing is near yet.
    """
    random = np.random.default_rng(seed)
    chosen = list(random.permutation(len(sample))[: max(by_mass, 1)])
    gaps = np.square(
        sample - sample[chosen][arrays.find_nearest_centres(sample, sample[chosen])]
    ).sum(axis=1)
    # The sample is prepared once, so that a further centre costs one matrix product and no copy of the sample.
    centred = sample - sample.mean(axis=0)
    norms = np.square(centred).sum(axis=1)
    factors = np.ascontiguousarray(
        np.vstack([-2 * centred.T, np.ones(len(sample)), norms])
    )
    error = 4 * (sample.shape[1] + 8) * np.finfo(sample.dtype).eps * norms.max()
    while len(chosen) < count and gaps.any():
        trials = random.choice(len(sample), 4, p=gaps / gaps.sum())
        squares = (
            np.column_stack([centred[trials], norms[trials], np.ones(len(trials))])
            @ factors
        )
        best = np.minimum(squares, gaps).sum(axis=1).argmin()
        chosen.append(trials[best])
        near = np.flatnonzero(squares[best] <= gaps + error)
        gaps[near] = np.minimum(
            gaps[near], np.square(sample[near] - sample[chosen[-1]]).sum(axis=1)
        )
    centres = sample[chosen]
    for _ in range(refinements):
        groups = arrays.find_nearest_centres(sample, centres)
        sizes = np.bincount(groups, minlength=len(centres))
        centres = (
            arrays.sum_by_group(groups, sample, len(centres))[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return np.unique(centres, axis=0)


def assign_cells(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``cell``, the index of each point's nearest centre, and ``offset``, its distance from it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = arrays.to_matrix(batch["vector"])
            cells = arrays.find_nearest_centres(vectors, centres)
            offsets = arrays.paired_distances(vectors, centres[cells])
            yield arrays.with_columns(
                batch, cell=cells.astype(np.int32), offset=offsets
            )

    return points.mapInArrow(
        assign, arrays.extend_schema(points, "cell int, offset double")
    )


def mean_vectors(points: DataFrame, by: str) -> DataFrame:
    """For each value of ``by``: its smallest ``id``, its ``size``, and its mean ``vector`` in doubles."""
    entries = points.select(by, "id", F.posexplode("vector").alias("axis", "value"))
    axes = entries.groupBy(by, "axis").agg(
        F.min("id").alias("id"),
        F.count("*").alias("size"),
        F.avg("value").alias("mean"),
    )
    vector = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    return axes.groupBy(by).agg(
        F.min("id").alias("id"), F.max("size").alias("size"), vector.alias("vector")
    )


def kmeans(points: DataFrame, k: int = 32, seed: int = SEED) -> DataFrame:
    """Each ``id`` with its ``group_id``, the smallest id in its group, and its ``distance`` to the group mean.

    Unlike MLlib's k-means, the start depends on ids and not on partitioning, so the same points give the
    same groups on any cluster. Lloyd's steps run over all points until the groups have settled.
    """
    points = checkpoint(ensure_parallelism(points.select("id", "vector")))
    total = points.count()
    if total == 0:
        return points.select(
            "id", F.col("id").alias("group_id"), F.lit(0.0).alias("distance")
        )
    sample = arrays.to_matrix(
        sample_points(points, total, k * _SAMPLE_PER_GROUP, seed)["vector"]
    )
    assigned = assign_cells(points, init_centres(sample, k, refinements=30, seed=seed))
    while True:
        grouped = assigned.select("id", "vector", F.col("cell").alias("group"))
        means = checkpoint(mean_vectors(grouped, "group"))
        known = means.toArrow().sort_by("group")
        assigned = checkpoint(assign_cells(grouped, arrays.to_matrix(known["vector"])))
        nearest_group = long_array(known["group"].to_pylist())[F.col("cell")]
        if (
            assigned.filter(nearest_group != F.col("group")).count()
            <= CONVERGENCE_THRESHOLD * total
        ):
            break
    # There are at most k means.
    groups = F.broadcast(means.selectExpr("group", "id AS group_id", "vector AS mean"))
    distance = euclidean_distance("vector", "mean").alias("distance")
    return assigned.join(groups, "group").select("id", "group_id", distance)
