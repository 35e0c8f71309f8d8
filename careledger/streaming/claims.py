"""Streaming jobs that load claims, buffer orphan claims and maintain running totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from careledger.concurrency import run_concurrently
from careledger.functions.measures import sum_columns
from careledger.functions.months import month_label
from careledger.operators.joins import lookup_join, union_by_name
from careledger.plans.classification.cascade import (
    LEVEL_COLUMN,
    claim_totals,
    with_level_for_totals,
    with_rule,
)
from careledger.plans.loading.loader import load, build_load_batch
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    FACILITY_MONTH_KEY,
    LOAD_LINES,
    QUANTITY_COLUMNS,
)
from careledger.sources.tables import DataFolder, read_table
from careledger.sources.versions import VersionedFolder, unsorted_writes
from careledger.sources.warehouse import Warehouse
from careledger.streaming.runner import (
    REPLAY_MICRO_BATCHES,
    StreamingJob,
    split_by_range,
    split_by_hash,
)
from careledger.streaming.sinks import AppendTable, UpsertTable
from careledger.workspace import scratch_space, stage_as_parquet, staged_with

# Approximate claims per write task. Each task adds a file per month, so this limits small files.
CLAIMS_PER_WRITER = 250_000


class ClaimLoader(StreamingJob):
    """Load incoming claim files with the batch loader's validation. Deliveries must land atomically.

    Existing keys are looked up in the claims table, so the stream is stateless and accepts
    arbitrarily late months. ``log`` holds one load report per micro-batch; rows written just before
    an interruption are reported as skipped on retry.
    """

    # A size limit could split a delivery across micro-batches, but files must be validated in full.
    max_increment_bytes = None

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        super().__init__(
            warehouse.spark, folder or f"{warehouse.location}/streams/load_claims"
        )
        self.warehouse = warehouse
        self.log = VersionedFolder(self.spark, f"{self.folder}/load_log")

    def stream(self, landing_dir: str) -> DataFrame:
        return self.arrivals(landing_dir, LOAD_LINES).filter(
            F.col("target") == CLAIMS.name
        )

    def write(self, micro_batch_df: DataFrame, number: int) -> None:
        if not self.log.has(number):
            with self.log.new_version(number) as version_dir, scratch_space(self.spark):
                load(
                    self.warehouse,
                    build_load_batch(micro_batch_df, [CLAIMS]),
                    log_folder=version_dir,
                )


class CareLevelTotals(StreamingJob):
    """Maintain non-monetary totals per facility, month and care level, using tables in ``data_dir``.

    There is no watermark, because a late claim must update its month regardless of age. State holds
    one small row per group, not per claim. As in the batch reports, claims are pre-aggregated by
    their rule's level before the join to facilities, so a large hospital cannot skew that join.
    """

    output_mode = "update"
    key = (*FACILITY_MONTH_KEY, "pair_level")

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        super().__init__(spark, folder)
        self.data_dir = data_dir
        self._totals = UpsertTable(spark, f"{self.folder}/totals", self.key)

    def totals(self) -> DataFrame:
        """Return the current totals, combining care assigned to a level by rule and by facility floor."""
        measures = sum_columns("n_claims", "n_denied", *QUANTITY_COLUMNS)
        return (
            self._totals.read()
            .groupBy(*FACILITY_MONTH_KEY, LEVEL_COLUMN)
            .agg(*measures)
        )

    def stream(self, landing_dir: str) -> DataFrame:
        claims_df = with_rule(
            self.arrivals(landing_dir, CLAIMS), DataFolder(self.spark, self.data_dir)
        )
        return claims_df.groupBy(*self.key).agg(*claim_totals())

    def write(self, micro_batch_df: DataFrame, number: int) -> None:
        self._totals.upsert(
            with_level_for_totals(
                micro_batch_df, DataFolder(self.spark, self.data_dir)
            ),
            number,
        )


class OrphanClaimBuffer(StreamingJob):
    """Buffer each claim until a snapshot matching its facility and month arrives, then release it.

    A stream-stream join without a watermark would keep every claim in state indefinitely. This job
    carries only the held claims between micro-batches. All tables are partitioned by month, and a
    micro-batch touches only the months it contains. Held claims are reread only when a snapshot for
    their month arrives. A release is final.

    The claims in a micro-batch are shuffled at most once, for the join to snapshots. The result is
    staged in two partitions, so the released and held tables each read only their own rows.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._month = F.coalesce(month_label(), F.lit("unknown"))
        self._snapshots = AppendTable(spark, f"{self.folder}/snapshots", self._month)
        self.released, self._waiting = (
            AppendTable(spark, f"{self.folder}/{name}", self._month, rebalance=False)
            for name in ("released", "held")
        )

    def held(self) -> DataFrame:
        """Return the claims that are still waiting for a snapshot."""
        return self._waiting.read()

    def states(self) -> DataFrame:
        """Return the ``state`` and ``snapshot_id`` of every claim.

        If a facility month has duplicate snapshots, the lowest id is used regardless of arrival order.
        """
        claims_df = union_by_name([self.released.read(), self.held()]).select(
            "id", *FACILITY_MONTH_KEY
        )
        state_expr = "IF(snapshot_id IS NULL, 'held', 'released') AS state"
        return self._with_snapshot(claims_df).selectExpr(
            *claims_df.columns, state_expr, "snapshot_id"
        )

    def stream(self, landing_dir: str) -> DataFrame:
        claims_df = self.arrivals(landing_dir, CLAIMS).withColumn(
            "is_claim", F.lit(True)
        )
        snapshots_df = self.arrivals(landing_dir, FACILITIES).select(
            "id", *FACILITY_MONTH_KEY
        )
        return union_by_name(
            [claims_df, snapshots_df.withColumn("is_claim", F.lit(False))]
        )

    def write(self, micro_batch_df: DataFrame, number: int) -> None:
        # The held table is committed last, so a retry before that commit sees the same held claims.
        if self._waiting.has(number):
            return
        with scratch_space(self.spark):
            months, snapshot_months = self._take_snapshots(micro_batch_df, number)
            new_df = micro_batch_df.filter("is_claim").select(*CLAIMS.columns)
            pending_df = (
                union_by_name([new_df, self._waiting.read(snapshot_months)])
                if number
                else new_df
            )
            released_df, held_df = self._decide(pending_df, months)
            self.released.append(released_df, number)
            self._waiting.append(held_df, number, replacing=snapshot_months)

    def _take_snapshots(
        self, micro_batch_df: DataFrame, number: int
    ) -> tuple[list[str], list[str]]:
        """Append the micro-batch's snapshots and return ``(all months, snapshot months)``."""
        months_agg = F.array_join(F.collect_set(self._month), " ").alias("months")
        observation = Observation()
        keys_df = micro_batch_df.select("is_claim", "id", *FACILITY_MONTH_KEY).observe(
            observation, months_agg
        )
        snapshots_df = stage_as_parquet(keys_df.filter("NOT is_claim").drop("is_claim"))
        tasks = [
            partial(self._waiting.partitions_of, snapshots_df),
            partial(self._snapshots.append, snapshots_df, number),
        ]
        snapshot_months, _ = run_concurrently(self.spark, tasks)
        return observation.get["months"].split(), snapshot_months

    def _decide(
        self, claims_df: DataFrame, months: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split claims into those to release, with their ``snapshot_id``, and those to hold."""
        flagged_df = self._with_snapshot(claims_df, months).withColumn(
            "is_held", F.isnull("snapshot_id")
        )
        count_aggs = F.count("snapshot_id"), F.count_if("is_held")
        with unsorted_writes(flagged_df.sparkSession):
            staged_df, (n_released, n_held) = staged_with(
                flagged_df, *count_aggs, partition_by=["is_held"]
            )
        released_df = staged_df.filter("NOT is_held").coalesce(
            n_released // CLAIMS_PER_WRITER + 1
        )
        held_df = staged_df.filter("is_held").coalesce(n_held // CLAIMS_PER_WRITER + 1)
        return released_df.drop("is_held"), held_df.select(*CLAIMS.columns)

    def _with_snapshot(
        self, claims_df: DataFrame, months: list[str] | None = None
    ) -> DataFrame:
        snapshots_df = self._snapshots.read(months)
        min_ids_df = snapshots_df.groupBy(*FACILITY_MONTH_KEY).agg(
            F.min("id").alias("snapshot_id")
        )
        return lookup_join(claims_df, min_ids_df, FACILITY_MONTH_KEY)


def stream_load_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = REPLAY_MICRO_BATCHES,
) -> DataFrame:
    """Replay deliveries in order through :class:`ClaimLoader` and return the inserted claims."""
    warehouse = Warehouse.branch(spark, data_dir, output_dir)
    lines_df = read_table(spark, data_dir, LOAD_LINES)
    ClaimLoader(warehouse).replay(
        {LOAD_LINES: split_by_range(lines_df, F.col("delivery_id"), increments)}
    )
    return warehouse.read_appended(CLAIMS)


def stream_care_level_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = REPLAY_MICRO_BATCHES,
) -> DataFrame:
    """Replay claims out of order through :class:`CareLevelTotals` and return the totals."""
    job = CareLevelTotals(spark, data_dir, output_dir)
    job.replay(
        {CLAIMS: split_by_hash(read_table(spark, data_dir, CLAIMS), ["id"], increments)}
    )
    return job.totals()


def stream_orphan_hold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = REPLAY_MICRO_BATCHES,
) -> DataFrame:
    """Replay claims and snapshots through :class:`OrphanClaimBuffer` and return final claim states."""
    tables = DataFolder(spark, data_dir)
    job = OrphanClaimBuffer(spark, output_dir)
    job.replay(
        {t: split_by_hash(tables[t], ["id"], increments) for t in (CLAIMS, FACILITIES)}
    )
    return job.states()
