"""Set similarity join using MinHash locality-sensitive hashing (LSH).

Identical sets are deduplicated first. MinHash banding then generates candidate pairs, and each
candidate is verified exactly, so there are no false positives or approximate scores. The number of
bands is chosen for a false negative rate of about 1 in 10,000 at the threshold, and the rate is far
lower for more similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import lookup_join
from careledger.workspace import checkpoint_eagerly

HASHES_PER_BAND = 6
MISS_RATE = 1e-4
TILE_SIZE = 1000


def find_similar_sets(
    sets_df: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``id_a < id_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``sets_df`` must have a unique ``id`` and ``items``, a non-empty array without duplicates. The
    result also includes the size of the intersection, ``n_shared``.
    """
    sorted_df = sets_df.select("id", F.sort_array("items").alias("items"))
    hashed_df = checkpoint_eagerly(
        sorted_df.withColumn("set", F.unhex(F.md5(F.to_json("items"))))
    )
    distinct_sets_df = hashed_df.groupBy("set").agg(F.first("items").alias("items"))

    bands_df = checkpoint_eagerly(_minhash_bands(distinct_sets_df, threshold))
    candidates_df = (
        tiled_join(
            _suffix_columns(bands_df, "a", "band"),
            _suffix_columns(bands_df, "b", "band"),
            ["band"],
            tile_size,
        )
        .filter("set_a <= set_b")
        .select("set_a", "set_b")
        .distinct()
    )
    for side in "ab":
        candidates_df = lookup_join(
            candidates_df,
            _suffix_columns(distinct_sets_df, side),
            [f"set_{side}"],
            "inner",
        )
    similar_df = (
        candidates_df.withColumn(
            "n_shared", F.size(F.array_intersect("items_a", "items_b"))
        )
        .selectExpr(
            "set_a",
            "set_b",
            "CAST(n_shared AS BIGINT)",
            "n_shared / (size(items_a) + size(items_b) - n_shared) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )

    ids_df = hashed_df.select("id", "set")
    with_id_a_df = checkpoint_eagerly(
        similar_df.join(_suffix_columns(ids_df, "a"), "set_a")
    )
    return (
        tiled_join(with_id_a_df, _suffix_columns(ids_df, "b"), ["set_b"], tile_size)
        .filter("set_a <> set_b OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS id_a",
            "greatest(id_a, id_b) AS id_b",
            "n_shared",
            "similarity",
        )
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Inner join with salting, to spread keys that are frequent on both sides over many tasks.

    Spark detects skew by input size, so it misses joins where only the output is large. Each key's
    right rows are salted into tiles of about ``tile_size`` rows, and its left rows are replicated
    to every tile.
    """
    hot_keys_df = right_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_size).alias("_tiles")
    )
    hot_keys_df = hot_keys_df.filter("_tiles > 1")
    n_tiles = F.coalesce("_tiles", F.lit(1))
    salt = F.pmod(F.xxhash64(*right_df.columns), n_tiles)
    all_salts = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    salted_df = lookup_join(right_df, hot_keys_df, keys).withColumn("_tile", salt)
    replicated_df = lookup_join(left_df, hot_keys_df, keys).withColumn(
        "_tile", all_salts
    )
    # An explicit partition count stops AQE from coalescing the small tiles back together.
    n_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_df = replicated_df.drop("_tiles").repartition(
        n_partitions, *keys, "_tile"
    )
    return replicated_df.join(
        salted_df.drop("_tiles").hint("merge"), [*keys, "_tile"]
    ).drop("_tile")


def _minhash_bands(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return one hash per ``set`` and ``band``, equal when all the band's MinHash values match."""
    band_match_prob = min(threshold**HASHES_PER_BAND, 1 - MISS_RATE)
    n_bands = math.ceil(math.log(MISS_RATE) / math.log1p(-band_match_prob))
    minhashes = ", ".join(
        f"min(xxhash64(item, first_seed + {i}))" for i in range(HASHES_PER_BAND)
    )
    seeds = f"sequence(1, {n_bands * HASHES_PER_BAND}, {HASHES_PER_BAND})"
    return (
        sets_df.selectExpr(
            "set", "explode(transform(items, item -> xxhash64(item))) AS item"
        )
        .selectExpr("*", f"explode({seeds}) AS first_seed")
        .groupBy("set", "first_seed")
        .agg(F.expr(f"xxhash64({minhashes}) AS band"))
        .drop("first_seed")
    )


def _suffix_columns(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )
