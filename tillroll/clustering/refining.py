"""Refine neighbour lists by comparing points that share a neighbour (NN-Descent; Dong, Charikar and Li, 2011).

Each point is grouped with all points that list it as a neighbour, and a *local join* compares the pairs in each
group. If the lists were built from a sample, the first iteration's groups are small cells around the sampled points;
later iterations follow neighbours of neighbours. A point takes part in one bounded local join per neighbour, so the
cost per point of an iteration is independent of the dataset size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import arrays
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import as_parquet

# Larger groups are salted into buckets of about this size, with a different salt in each iteration.
LOCAL_JOIN_ROWS = 128
# Stop once an iteration replaces no more than this fraction of all neighbours.
CONVERGENCE_THRESHOLD = 0.02


def refine_neighbors(points: DataFrame, k: int) -> DataFrame:
    """Update each point's ``k`` sorted ``neighbors`` with any closer points found, until the lists converge."""
    points = as_parquet(points)
    for iteration in count():
        group_key = F.explode(F.array_append("neighbors.id", F.col("id"))).alias("host")
        members = points.select(
            "id", "vector", F.array_max("neighbors.distance").alias("bound"), group_key
        )
        bucket_counts = (
            members.groupBy("host")
            .agg(F.ceil(F.count("*") / LOCAL_JOIN_ROWS).alias("rooms"))
            .filter("rooms > 1")
        )
        salt = F.pmod(F.xxhash64("id", "host", F.lit(iteration)), "rooms")
        salted = lookup_join(
            members, as_parquet(bucket_counts), "host", "left"
        ).withColumn("meeting", F.xxhash64("host", salt))
        partitioned = (
            salted.drop("host", "rooms")
            .repartition("meeting")
            .sortWithinPartitions("meeting")
        )
        candidates = partitioned.mapInArrow(
            partial(_run_local_joins, k=k),
            f"id bigint, found {arrays.NEIGHBOR_LIST_TYPE}",
        )
        candidates_by_id = candidates.groupBy("id").agg(
            F.flatten(F.collect_list("found")).alias("more")
        )

        nearest = F.slice(
            F.sort_array(F.array_union("neighbors", F.coalesce("more", "neighbors"))),
            1,
            k,
        )
        replaced_fraction = F.size(F.array_except(nearest["id"], "neighbors.id")) / k
        refined = points.join(candidates_by_id, "id", "left").withColumns(
            {"neighbors": nearest, "replaced": replaced_fraction}
        )
        refined = as_parquet(refined.drop("more"))
        points = refined.drop("replaced")
        if refined.agg(F.avg("replaced")).first()[0] <= CONVERGENCE_THRESHOLD:
            return points


def _run_local_joins(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """For each member of each group, yield up to ``k`` nearest other members that are closer than its bound."""
    for batch in arrays.rebatch_by_key(batches, "meeting"):
        ids, bounds, group_keys = arrays.numbers(batch, "id", "bound", "meeting")
        vectors = arrays.to_matrix(batch["vector"])
        candidates = []
        for left, offset in arrays.iter_same_key_pairs(group_keys):
            distances = arrays.paired_distances(vectors[left], vectors[left + offset])
            for query_rows, candidate_rows in (
                (left, left + offset),
                (left + offset, left),
            ):
                is_nearer = distances < bounds[query_rows]
                candidates.append(
                    (
                        query_rows[is_nearer],
                        distances[is_nearer],
                        ids[candidate_rows[is_nearer]],
                    )
                )
        if candidates:
            rows, distances, candidate_ids = map(np.concatenate, zip(*candidates))
            order = np.lexsort((candidate_ids, distances, rows))
            top_k = order[
                np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
            ]
            matched_rows, list_indices = np.unique(rows[top_k], return_inverse=True)
            neighbors = arrays.to_neighbor_lists(
                len(matched_rows), list_indices, distances[top_k], candidate_ids[top_k]
            )
            yield pa.record_batch({"id": ids[matched_rows], "found": neighbors})
