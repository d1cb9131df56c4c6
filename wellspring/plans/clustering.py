"""Grouping areas by the path of their rural and urban access, and how far the groups can be trusted.

An area's trajectory is its rural and its urban access in every year of the period. k-means groups areas whose
trajectories lie close together, with the best of several random starts. To tell groups from chance, the
clustering is repeated from other starts and on half of the areas, and its labels are matched with the first ones.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.plans.checks import filled_series
from wellspring.plans.ingest import ingest_access
from wellspring.session import reliable_checkpoint

START, END = 2000, 2023
CLUSTERS, STARTS = 3, 4


def trajectories(long: DataFrame, start: int = START, end: int = END) -> DataFrame:
    """Per area: ``path``, its rural and then its urban access in each year; null if it has no rural or no urban row.

    Years between two reports lie on the straight line, years before the first or after the last one take its value.
    """
    filled = filled_series(long.filter(F.col("area_type").isin("rural", "urban")))
    year, years = F.col("year"), F.sequence(F.lit(start), F.lit(end))

    def values(kind: str) -> Column:
        return F.transform(years, lambda y: F.element_at(kind, F.greatest(F.least(y, F.col(f"{kind}_last")), F.col(f"{kind}_first"))))

    aggregates = []
    for kind in ("rural", "urban"):
        own = F.col("area_type") == kind
        aggregates += [F.map_from_entries(F.collect_list(F.when(own, F.struct("year", "access_percentage")))).alias(kind),
                       F.min(F.when(own, year)).alias(f"{kind}_first"), F.max(F.when(own, year)).alias(f"{kind}_last")]
    both = F.col("rural_first").isNotNull() & F.col("urban_first").isNotNull()
    paths = filled.groupBy("area_code").agg(*aggregates).filter(both).select("area_code", F.concat(values("rural"), values("urban")).alias("path"))
    return long.select("area_code").distinct().join(paths, "area_code", "left")


def fitted(paths: DataFrame, k: int = CLUSTERS, seed: int = 7, starts: int = STARTS) -> KMeansModel:
    """The tightest of several k-means clusterings from random starts."""
    models = [KMeans(featuresCol="point", predictionCol="label", k=k, seed=1000 * seed + i, maxIter=50).fit(paths) for i in range(starts)]
    return min(models, key=lambda m: m.summary.trainingCost)


def best_overlap(counts: dict[tuple[int, int], int], k: int) -> dict[int, int]:
    """The renaming of one clustering's labels that agrees with another's on most members; ``counts`` by (other, own) label."""
    best = max(permutations(range(k)), key=lambda names: sum(counts.get((name, own), 0) for own, name in enumerate(names)))
    return dict(enumerate(best))


def _named(label: Column, names: dict[int, int]) -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in names.items() for x in pair)), label) + 1


def stable_clusters(areas: DataFrame, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Cluster of every area, from all areas, from another start and from a random half, and whether all three agree.

    ``areas`` has ``area_code`` and ``path``. Clusters are numbered from 1, the lowest access first, and equal numbers
    mean the same cluster. Areas without a path have nulls. ``k`` is small: labels are matched by trying every order.
    """
    points = reliable_checkpoint(areas.filter("path is not null").select("area_code", array_to_vector("path").alias("point")))
    kinds = ("cluster", "cluster_rerun", "cluster_half")
    if points.isEmpty():
        return areas.select("area_code", *(F.lit(None).cast("int").alias(c) for c in kinds), F.lit(None).cast("boolean").alias("stable"))
    half = points.filter(F.pmod(F.xxhash64("area_code", F.lit(seed)), F.lit(2)) == 0)
    models = [fitted(points, k, seed), fitted(points, k, seed + 1), fitted(points if half.isEmpty() else half, k, seed + 2)]
    found = points
    for kind, model in zip(kinds, models):
        found = model.transform(found).withColumnRenamed("label", kind)
    found = reliable_checkpoint(found.drop("point"))
    level = sorted(range(len(models[0].clusterCenters())), key=lambda i: models[0].clusterCenters()[i].sum())
    names = {"cluster": {old: new for new, old in enumerate(level)}}
    for kind in kinds[1:]:
        # At most k times k rows.
        counts = {(names["cluster"][r["cluster"]], r[kind]): r["count"] for r in found.groupBy("cluster", kind).count().collect()}
        names[kind] = best_overlap(counts, k)
    found = found.select("area_code", *(_named(F.col(c), names[c]).alias(c) for c in kinds))
    agree = (F.col("cluster") == F.col("cluster_rerun")) & (F.col("cluster") == F.col("cluster_half"))
    return areas.select("area_code").join(found.withColumn("stable", agree), "area_code", "left")


def cluster_access_trajectories(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """Areas grouped by how their rural and urban access moved: ``area_code``, ``cluster`` and the path itself."""
    areas = reliable_checkpoint(trajectories(ingest_access(spark, root)))
    return stable_clusters(areas, k).select("area_code", "cluster").join(areas, "area_code")


def access_trajectory_clusters_stability(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """Which areas keep their cluster when clustering starts elsewhere or learns from half of the areas."""
    return stable_clusters(reliable_checkpoint(trajectories(ingest_access(spark, root))), k)
