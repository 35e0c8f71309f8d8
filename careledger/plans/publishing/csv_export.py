"""Export stored claims as monthly CSV files that can be reloaded losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careledger.functions.months import month_label
from careledger.schema import CLAIMS
from careledger.sources.csv_files import CSV_OPTIONS, write_csv
from careledger.sources.tables import read_table
from careledger.sources.versions import VersionedFolder, get_job_output

_EXPORT_FILE_NAME = f"{CLAIMS.name}.csv"


def export_claims(claims: DataFrame, output: VersionedFolder) -> None:
    """Write ``claims`` partitioned by ``month=yyyy-MM``, replacing only the months present."""
    claims_with_month = claims.select(
        *CLAIMS.data_columns, month_label().alias("month")
    )
    with output.new_version() as folder:
        write_csv(
            claims_with_month.hint("rebalance", "month"),
            f"{folder}/{_EXPORT_FILE_NAME}",
            ["month"],
        )


def read_export(output: VersionedFolder) -> DataFrame:
    """Read each month's latest export with the claims schema, failing on a header mismatch.

    CSV cannot distinguish null from an empty string. Codes are never null, and an empty status is
    equivalent to a null one, so both are read back as empty strings.
    """
    partition_paths = output.current_partitions(f"{_EXPORT_FILE_NAME}/month=*")
    schema = StructType([CLAIMS.schema[name] for name in CLAIMS.data_columns])
    reader = output.spark.read.schema(schema).options(
        **CSV_OPTIONS, enforceSchema="false", multiLine="true", mode="FAILFAST"
    )
    month = F.regexp_extract("_metadata.file_path", "/month=([^/]+)/[^/]+$", 1)
    claims = reader.csv(list(partition_paths.values())).select(
        month.alias("month"), "*"
    )
    return claims.fillna("")


def monthly_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all stored claims by month in the loader's layout, then read the export back."""
    output = get_job_output(spark, output_dir, "monthly_csv_export")
    export_claims(read_table(spark, data_dir, CLAIMS), output)
    return read_export(output)
