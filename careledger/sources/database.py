"""Read and write warehouse tables in a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.joins import semi_join, anti_join
from careledger.schema import Table
from careledger.workspace import new_scratch_path, scratch_space, stage_as_parquet

URL_SETTING = "spark.careledger.database.url"
USER_SETTING = "spark.careledger.database.user"
PASSWORD_SETTING = "spark.careledger.database.password"
CONNECTIONS_SETTING = "spark.careledger.database.connections"

DEFAULT_CONNECTIONS = 8
MAX_WRITE_ATTEMPTS = 3
JDBC_BATCH_SIZE = "10000"
IDS_PER_RANGE = 65_536
MAX_FETCHED_SPANS = 256


@dataclass(frozen=True)
class Database:
    """A JDBC database accessed with at most ``connections`` concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database specified in the Spark session config."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise ValueError(
                f"No database is configured: set {URL_SETTING} to its JDBC address"
            )
        config_keys = {"user": USER_SETTING, "password": PASSWORD_SETTING}
        credentials = {
            name: spark.conf.get(key, None) for name, key in config_keys.items()
        }
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
        return cls(
            spark,
            url,
            {name: value for name, value in credentials.items() if value},
            connections,
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Create an empty embedded Derby database for trial runs in local mode."""
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"Executors cannot see an in-process database: set {URL_SETTING}"
            )
        scratch_url = urlsplit(new_scratch_path(spark, "database"))
        storage = "directory" if scratch_url.scheme == "file" else "memory"
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:{storage}:{scratch_url.path};create=true")

    def create_if_missing(self, table: Table) -> None:
        """Create the table with the database's native types and a unique index on ``id``."""
        empty_df = self.spark.createDataFrame([], table.schema).limit(0)
        empty_df.write.jdbc(self.url, table.name, "ignore", dict(self.credentials))
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            with closing(
                metadata.getIndexInfo(None, None, name, True, True)
            ) as unique_indexes:
                has_index = unique_indexes.next()
            if not has_index:
                connection.createStatement().execute(
                    f"CREATE UNIQUE INDEX {table.name}_id ON {table.name} ({_quote_id_column(connection)})"
                )

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel, partitioned by ``id`` range."""
        with closing(self._connect()) as connection:
            min_id, max_id = (
                _query_scalar(
                    connection,
                    f"SELECT {aggregate}({_quote_id_column(connection)}) FROM {table.name}",
                )
                for aggregate in ("MIN", "MAX")
            )
        properties = {**self.credentials, "fetchsize": JDBC_BATCH_SIZE}
        return self.spark.read.jdbc(
            self.url,
            table.name,
            "id",
            min_id,
            max_id,
            self.connections,
            properties=properties,
        )

    def append_missing(self, table: Table, df: DataFrame) -> None:
        """Insert rows whose ``id`` is not yet in the table. Existing rows are never updated.

        Source and target first compute a count and checksum per id range. Ids are fetched from the
        database only for ranges that differ and are non-empty in the target.

        Each task commits independently. If a task is lost just after committing, the unique index
        prevents duplicates, and the write is retried with the rows that are still missing.
        """
        self.create_if_missing(table)
        properties = {**self.credentials, "batchsize": JDBC_BATCH_SIZE}
        for attempts_left in reversed(range(MAX_WRITE_ATTEMPTS)):
            try:
                with scratch_space(self.spark):
                    missing_df = stage_as_parquet(
                        self._missing(table, df.select(*table.columns))
                    )
                    partitioned_df = missing_df.repartitionByRange(
                        self.connections, "id"
                    )
                    partitioned_df.write.jdbc(
                        self.url, table.name, "append", properties
                    )
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise

    def read_ids(self, table: Table, id_ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Read the table's ids within the given inclusive ranges."""
        with closing(self._connect()) as connection:
            conditions = [
                f"{_quote_id_column(connection)} BETWEEN {low} AND {high}"
                for low, high in id_ranges
            ]
        predicates = [
            " OR ".join(conditions[i :: self.connections])
            for i in range(self.connections)
        ]
        properties = {**self.credentials, "fetchsize": JDBC_BATCH_SIZE}
        return self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=list(filter(None, predicates)),
            properties=properties,
        ).select("id")

    def _missing(self, table: Table, df: DataFrame) -> DataFrame:
        with closing(self._connect()) as connection:
            query = f"({_id_range_stats_sql(table.name, _quote_id_column(connection))}) figures"
        source_stats_df = self.spark.sql(_id_range_stats_sql("{rows}", "id"), rows=df)
        target_stats_df = self.spark.read.jdbc(
            self.url, query, properties=dict(self.credentials)
        )
        target_stats_df = target_stats_df.toDF(
            "id_range", *(f"their_{name}" for name in source_stats_df.columns[1:])
        )
        joined_df = source_stats_df.join(target_stats_df, "id_range", "left")
        mismatched_df = stage_as_parquet(
            joined_df.filter("NOT (n_ids <=> their_n_ids AND mixed <=> their_mixed)")
        )

        bucketed_df = df.withColumn(
            "id_range", F.expr(f"id - MOD(id, {IDS_PER_RANGE})")
        )
        candidates_df = semi_join(bucketed_df, mismatched_df, ["id_range"]).select(
            *table.columns
        )
        id_ranges = (
            mismatched_df.filter("their_n_ids > 0")
            .repartitionByRange(MAX_FETCHED_SPANS, "id_range")
            .groupBy(F.spark_partition_id().alias("span"))
            .agg(F.min("their_lowest"), F.max("their_highest"))
            .drop("span")
            .collect()
        )
        return (
            anti_join(candidates_df, self.read_ids(table, id_ranges), ["id"])
            if id_ranges
            else candidates_df
        )

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def _id_range_stats_sql(table_name: str, id_column: str) -> str:
    """Build a query for per-range id statistics that runs on both Spark and the database.

    ``mixed`` is a checksum that distinguishes id sets of the same size.
    """
    offset = f"MOD({id_column}, {IDS_PER_RANGE})"
    return f"""
        SELECT id_range, COUNT(*) AS n_ids, SUM(MOD(scrambled * scrambled, 2147483629)) AS mixed,
            MIN(row_id) AS lowest, MAX(row_id) AS highest
        FROM (
            SELECT {id_column} AS row_id, {id_column} - {offset} AS id_range,
                MOD({offset} * 1103515245 + 12345, 2147483647) AS scrambled
            FROM {table_name}
        ) ids
        GROUP BY id_range"""


def _quote_id_column(connection) -> str:
    """Return the quoted ``id`` identifier. Spark creates the column quoted, so it is lowercase."""
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}id{quote}"


def _query_scalar(connection, query: str) -> int:
    with closing(connection.createStatement().executeQuery(query)) as result:
        result.next()
        return result.getLong(1)
