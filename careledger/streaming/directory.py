"""Streaming job that maintains the facility directory from out-of-order snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.measures import row_count
from careledger.plans.publishing.views import DIRECTORY_COLUMNS, with_display_name
from careledger.schema import FACILITIES, FACILITY_DETAIL_COLUMNS, SHORT_NAMES
from careledger.sources.tables import read_table
from careledger.streaming.runner import (
    REPLAY_MICRO_BATCHES,
    StreamingJob,
    split_by_hash,
)
from careledger.streaming.sinks import UpsertTable


class StreamingFacilityDirectory(StreamingJob):
    """Upsert each facility's latest snapshot. A late-arriving older one never overwrites a newer one."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, data_dir: str, folder: str | None = None):
        super().__init__(spark, folder)
        self.data_dir = data_dir
        self.entries = UpsertTable(spark, f"{self.folder}/directory", ["cod_cnes"])

    def stream(self, landing_dir: str) -> DataFrame:
        ordering_key = F.struct("competencia", F.bitwise_not("id"))
        return (
            self.arrivals(landing_dir, FACILITIES)
            .groupBy("cod_cnes")
            .agg(
                F.max_by(F.struct(*FACILITY_DETAIL_COLUMNS), ordering_key).alias(
                    "newest"
                ),
                F.max("competencia").alias("competencia_referencia"),
                row_count("n_snapshots"),
                F.min("competencia").alias("first_month"),
            )
        )

    def write(self, micro_batch_df: DataFrame, number: int) -> None:
        short_names_df = read_table(self.spark, self.data_dir, SHORT_NAMES)
        entries_df = with_display_name(
            micro_batch_df.select("*", "newest.*"), short_names_df, "nome_exibicao"
        )
        self.entries.upsert(
            entries_df.select(*DIRECTORY_COLUMNS, "n_snapshots", "first_month"), number
        )


def stream_facility_directory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = REPLAY_MICRO_BATCHES,
) -> DataFrame:
    """Replay snapshots out of order through :class:`StreamingFacilityDirectory` and return its entries."""
    job = StreamingFacilityDirectory(spark, data_dir, output_dir)
    job.replay(
        {
            FACILITIES: split_by_hash(
                read_table(spark, data_dir, FACILITIES), ["id"], increments
            )
        }
    )
    return job.entries.read()
