"""Facility similarity and clustering based on billed services rather than registered type."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.measures import row_count
from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import lookup_join
from careledger.operators.similarity import find_similar_sets
from careledger.schema import CLAIMS, PAIR_KEY, RULES
from careledger.sources.tables import DataFolder, Tables, read_table
from careledger.sources.versions import get_job_output, write_table
from careledger.workspace import checkpoint_eagerly

PROFILES_PER_PARTITION = 200_000
CLUSTERING_SEED = 7


def similar_facilities(
    spark: SparkSession, data_dir: str, threshold: float = 0.7, min_procedures: int = 10
) -> DataFrame:
    """Find facility pairs with similar procedure sets, such as peers or duplicate registrations."""
    procedure_sets = (
        read_table(spark, data_dir, CLAIMS)
        .select("cod_cnes", "cod_proced")
        .distinct()
        .groupBy(F.col("cod_cnes").alias("id"))
        .agg(F.collect_list("cod_proced").alias("items"))
        .filter(F.size("items") >= min_procedures)
    )
    return find_similar_sets(procedure_sets, threshold).withColumnsRenamed(
        {"id_a": "cnes_a", "id_b": "cnes_b"}
    )


def build_service_profiles(tables: Tables) -> tuple[list[str | None], DataFrame]:
    """Return the service kinds and each facility's ``profile``, its share of claims per kind.

    Claims with no matching rule count towards the last kind, ``None``.
    """
    service_kinds = [
        *sorted(
            row[0] for row in tables[RULES].select("natureza").distinct().collect()
        ),
        None,
    ]
    shares = (
        F.count_if(F.col("natureza").eqNullSafe(kind)) / F.count("*")
        for kind in service_kinds
    )
    profiles = (
        lookup_join(
            tables[CLAIMS],
            deduplicate_lookup_table(tables[RULES], PAIR_KEY, "natureza"),
            PAIR_KEY,
        )
        .groupBy("cod_cnes")
        .agg(row_count("n_claims"), F.array(*shares).alias("profile"))
    )
    return service_kinds, profiles


def facility_peer_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, groups: int = 8
) -> DataFrame:
    """Cluster facilities by service mix and compute each one's Euclidean distance to its centroid.

    The cluster centroids are written to the ``group_profiles`` table.
    """
    service_kinds, profiles = build_service_profiles(DataFolder(spark, data_dir))
    clustered = _assign_peer_groups(checkpoint_eagerly(profiles), groups)
    mean_profile = F.array(
        *(F.avg(F.col("profile")[i]) for i in range(len(service_kinds)))
    )
    centroids = clustered.groupBy("peer_group").agg(
        row_count("n_facilities"),
        F.lit(service_kinds).cast("array<string>").alias("kinds"),
        mean_profile.alias("mean_profile"),
    )
    with get_job_output(
        spark, output_dir, "facility_peer_groups"
    ).new_version() as version_dir:
        centroids = write_table(centroids, f"{version_dir}/group_profiles")
    squared_diffs = (
        "zip_with(profile, mean_profile, (own, mean) -> (own - mean) * (own - mean))"
    )
    return lookup_join(clustered, centroids, ["peer_group"]).selectExpr(
        "cod_cnes",
        "n_claims",
        "peer_group",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def _assign_peer_groups(profiles: DataFrame, groups: int) -> DataFrame:
    n_profiles, n_distinct = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    if min(groups, n_distinct) < 2:
        return profiles.withColumn("peer_group", F.lit(0))
    # K-means fails if it finds fewer than k initial centroids. Each init step finds a new one.
    k = min(groups, n_distinct)
    kmeans = KMeans(k=k, initSteps=k, seed=CLUSTERING_SEED, predictionCol="peer_group")
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    n_partitions = math.ceil(n_profiles / PROFILES_PER_PARTITION)
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    repartitioned = vectors.repartition(n_partitions, "cod_cnes").sortWithinPartitions(
        "cod_cnes"
    )
    return kmeans.fit(repartitioned).transform(vectors)
