"""Link dense clusters of near-duplicates without pairwise comparisons.

By the triangle inequality, all points within half the distance threshold of a centre are linked to
each other. They form a *core*, whose internal links can be counted directly. Regardless of its
size, a core is only compared with points outside it. Results are exact for any centre, but a
representative centre gives a larger core.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from runsift.operators.aggregations import most_frequent
from runsift.operators.lookup import LookupTable
from runsift.session import checkpoint

# Approximate number of points sampled to compute each centre.
_CENTRE_SAMPLE_SIZE = 64


def find_cores(
    members: DataFrame,
    with_points: Callable[[LookupTable], DataFrame],
    compute_centres: Callable[[DataFrame], DataFrame],
    is_near_centre: Column,
) -> DataFrame:
    """Return ``id`` and ``core`` for the members of oversized buckets that belong to a core.

    ``members`` has ``id``, ``bucket`` and the bucket's ``members`` and ``blocks`` counts.
    ``with_points`` adds each id's ``point`` to a lookup table of ``id`` and ``core``.
    ``compute_centres`` aggregates each core's points into a ``centre``, and ``is_near_centre``
    checks whether a point is close enough to it.
    """
    oversized = members.filter("blocks > 1").select("id", "bucket", "members")
    largest_buckets = LookupTable.of(
        oversized.groupBy("id").agg(
            expr("max(struct(members, bucket)).bucket AS home")
        ),
        ids="count(*)",
    )
    if not largest_buckets.metrics["ids"]:
        return largest_buckets.table.selectExpr("id", "home AS core").limit(0)

    # A cluster spans several buckets. Map each bucket to the most common ``home`` (largest bucket)
    # among its members, so that they are all tested against the same centre.
    bucket_cores = (
        largest_buckets.join(oversized, "id")
        .groupBy("bucket", "home")
        .count()
        .groupBy("bucket")
        .agg(
            most_frequent("home", "count").alias("core"),
            F.sum("count").alias("members"),
        )
        .withColumnRenamed("bucket", "home")
    )
    candidates = checkpoint(
        LookupTable.of(bucket_cores).join(largest_buckets.table, "home")
    )
    sample = candidates.filter(
        f"pmod(xxhash64(id, 'voter'), members) < {_CENTRE_SAMPLE_SIZE}"
    )
    centres = LookupTable.of(
        compute_centres(with_points(LookupTable.of(sample.select("id", "core"))))
    )
    points = with_points(LookupTable.of(candidates.select("id", "core")))
    return checkpoint(
        centres.join(points, "core").filter(is_near_centre).select("id", "core")
    )


def core_links(cores: DataFrame, distinct_rows: DataFrame) -> DataFrame:
    """Count the links within each core, in the tile output schema: ``id``, ``links``, ``root``."""
    cores = cores.join(distinct_rows.select("id", "copies"), "id")
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    return (
        LookupTable.of(totals)
        .join(cores, "core")
        .selectExpr("id", "total - copies AS links", "root")
    )
