"""Exact Hamming-distance search over 64-bit fingerprints using pigeonring filtering.

Split the bits into m segments that form a ring. If two fingerprints differ in at most t bits, there
is a segment from which every chain of l consecutive segments differs in at most l * t / m bits
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).

With m = t + 1, such a chain starts with an identical segment, and the next differs in at most one
bit, so in at most one of its quarters. The matching bits of these two segments form the bucket key:
28 bits for t = 3, compared with 16 for a pigeonhole index. Within a bucket, longer chains prune the
candidate pairs further, and only the remaining pairs get the full Hamming-distance check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.batches import chunks
from careledger.operators.joins import lookup_join
from careledger.workspace import stage_as_parquet

FINGERPRINT_BITS = 64
PART_SIZE = 1024

_FINGERPRINTS_PER_BATCH = 1 << 16


class RingLayout:
    """Bit masks and chain thresholds for a given maximum Hamming distance.

    A probe is a starting segment together with the quarter of the next segment that may differ.
    """

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < FINGERPRINT_BITS // 4:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 4 - 1}"
            )
        self.max_distance = max_distance
        n_segments = max_distance + 1
        segments = np.array_split(
            np.uint64(1) << np.arange(FINGERPRINT_BITS, dtype=np.uint64), n_segments
        )
        key_masks, chain_masks = [], []
        for start in range(n_segments):
            chain = segments[start:] + segments[:start]
            prefix_masks = np.cumsum([segment.sum() for segment in chain])
            quarters = np.array_split(chain[1], 4) if n_segments > 1 else [chain[0][:0]]
            key_masks += [prefix_masks[:2][-1] - quarter.sum() for quarter in quarters]
            chain_masks += [prefix_masks] * len(quarters)
        self.key_masks: list[int] = np.array(key_masks).view(np.int64).tolist()
        self._chains = [
            (np.array(chain_masks)[:, length - 1], length * max_distance // n_segments)
            for length in range(2, n_segments)
        ]

    def linked(self, pair_xors: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Return indices of the XORed pairs that pass their probe's chain filters and the full check."""
        candidates = np.arange(len(pair_xors))
        for masks, threshold in self._chains:
            candidates = candidates[
                np.bitwise_count(pair_xors[candidates] & masks[probes[candidates]])
                <= threshold
            ]
        return candidates[np.bitwise_count(pair_xors[candidates]) <= self.max_distance]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint``. Buckets larger than ``part_size`` are split
    into parts, and each pair of parts is compared in its own tile, so no pair is missed. Tasks
    return a spanning forest of the matches they find rather than all matching pairs.
    """
    ring = RingLayout(max_distance)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["members"], _FINGERPRINTS_PER_BATCH):
                yield _build_spanning_forest(
                    ring, batch["probe"][chunk].to_numpy(), batch["members"][chunk]
                )

    return _build_tiles(fingerprints, ring, part_size).mapInArrow(
        find_edges, "src long, dst long"
    )


def _build_tiles(
    fingerprints: DataFrame, ring: RingLayout, part_size: int
) -> DataFrame:
    bucket_cols = ["probe", "key"]
    key_exprs = ", ".join(f"fingerprint & {mask}L" for mask in ring.key_masks)
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({key_exprs})) AS (probe, key)"
    )
    part_counts = entries.groupBy(*bucket_cols).agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    salted = lookup_join(
        entries, stage_as_parquet(part_counts.filter("parts > 1")), bucket_cols
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS part",
        "explode_outer(sequence(0, parts - 1)) AS partner",
    )
    # Map-side collect_list does not reduce the data, so repartition first and aggregate in the
    # more numerous post-shuffle tasks.
    tile_cols = [*bucket_cols, "low", "high"]
    tiles = (
        salted.filter("parts IS NULL OR part <> partner")
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .repartition(*tile_cols)
        .groupBy(*tile_cols)
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return tiles.filter("size(members) > 1").select("probe", "members")


def _build_spanning_forest(
    ring: RingLayout, probes: np.ndarray, tiles: pa.ListArray
) -> pa.RecordBatch:
    """Build a spanning forest by comparing members at offsets 1, 2, 3, ..., vectorised over tiles."""
    tile_sizes = tiles.value_lengths().to_numpy()
    members = tiles.flatten().to_numpy()
    bits = members.view(np.uint64)
    probes = np.repeat(probes, tile_sizes)
    tile_end = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))

    left = np.arange(len(members))
    for offset in range(1, tile_sizes.max()):
        left = left[left + offset < tile_end[left]]
        matched = left[ring.linked(bits[left] ^ bits[left + offset], probes[left])]
        roots = _union_components(
            roots, node_indices[matched], node_indices[matched + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"src": nodes[has_parent], "dst": nodes[roots[has_parent]]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
