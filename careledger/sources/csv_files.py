"""CSV file I/O: read a folder into a DataFrame of lines and write files in the loader's layout."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions.text import empty_to_null
from careledger.operators.joins import lookup_join, union_by_name, anti_join
from careledger.schema import Table
from careledger.sources import files
from careledger.sources.tables import read_table, table_path
from careledger.workspace import stage_as_parquet

# The loader's CSV dialect: quotes are doubled, nulls are empty cells and text is never trimmed.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the rows to a new folder of CSV part files, each with a header."""
    rows.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def write_csv_folders(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Like :func:`write_csv`, but for many small partitions with numeric or simple string values.

    Small partitions get one file and large ones several. On a mounted file system Hadoop spawns
    three ``chmod`` processes per file, which costs far more than writing the rows, so tasks write
    the files directly instead. Files then appear one by one, so write to an uncommitted version.
    """
    rebalanced_df = rows.hint("rebalance", *partition_by)
    scheme, _, root = files.qualify_path(rows.sparkSession, path).partition(":")
    if scheme != "file":
        write_csv(rebalanced_df, path, partition_by)
        return
    columns = [name for name in rows.columns if name not in partition_by]
    header = f"{','.join(columns)}\n".encode()

    def write_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        lines = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        for folder, partition_lines in groupby(lines, itemgetter(0)):
            # Rename the temp file only once it is complete. A retried task uses the same part name.
            part_path = Path(root, folder, f"part-{task_context.partitionId():05d}.csv")
            temp_path = part_path.with_name(f".attempt-{task_context.taskAttemptId()}")
            part_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("wb") as stream:
                stream.write(header)
                stream.writelines(map(itemgetter(1), partition_lines))
            temp_path.replace(part_path)
        yield from ()

    def format_partition_dir(name: str) -> Column:
        value = F.url_encode(F.col(name).cast("string"))
        return F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit(_NULL_PARTITION)))

    line = F.concat(F.to_csv(F.struct(*columns), CSV_OPTIONS), F.lit("\n")).cast(
        "binary"
    )
    lines_df = rebalanced_df.sortWithinPartitions(*partition_by).select(
        F.concat_ws("/", *map(format_partition_dir, partition_by)).alias("folder"),
        line.alias("line"),
    )
    Path(root).mkdir(parents=True)
    lines_df.mapInArrow(write_part_files, lines_df.schema).write.format("noop").mode(
        "append"
    ).save()
    files.touch(rows.sparkSession, f"{path}/_SUCCESS")


def write_load_file(rows: DataFrame, folder: str, table: Table) -> None:
    """Write the rows to ``folder`` as the loader's input file for ``table``."""
    write_csv(rows.selectExpr(*table.data_columns), f"{folder}/{table.name}.csv")


def read_lines(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read lines from the folder's Parquet ``table`` if it exists, otherwise from its CSV files."""
    if files.exists(spark, table_path(folder, table)):
        return read_table(spark, folder, table)
    id_col, label_col, _ = table.key
    return read_csv_folder(spark, folder, id_col, label_col)


def read_csv_folder(
    spark: SparkSession, folder: str, id_col: str, label_col: str
) -> DataFrame:
    """Read the CSV files under a folder as lines, with ``id_col`` and ``label_col`` as file key.

    The label is the file name without its case-insensitive ``.csv`` extension. The id comes from
    the first folder in the path named like ``17`` or ``batch_id=17``, and defaults to 1. A
    ``NAME.csv`` folder written by Spark is treated as one file: its part files are concatenated in
    name order under their shared header.

    Large files are read in splits. A line's number is its position in its split plus the line count
    of the preceding splits. A zero-byte file yields one blank line so that it is still reported.
    """
    text_df = spark.read.text(
        str(folder),
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter="*.[cC][sS][vV]",
    )
    # Stage the lines because a second scan may split the files differently.
    lines_df = stage_as_parquet(
        text_df.select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_place"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    path = _relative_path(spark, folder)
    offsets_df = stage_as_parquet(
        _compute_split_offsets(lines_df, path, id_col, label_col)
    )
    numbered_df = (
        lookup_join(lines_df, offsets_df, ["_path", "_start"])
        .filter("NOT (_repeats_header AND _place = _first_place)")
        .select(
            id_col,
            label_col,
            (F.col("_place") + F.col("_shift")).alias("line_no"),
            "line",
        )
    )
    paths_df = spark.createDataFrame(
        pa.table({"_path": pa.array(text_df.inputFiles(), pa.string())})
    )
    file_keys_df = paths_df.withColumns(
        _file_identity_columns(path, id_col, label_col)
    ).select(id_col, label_col)
    empty_files_df = anti_join(file_keys_df.distinct(), offsets_df, [id_col, label_col])
    return union_by_name([numbered_df, empty_files_df.withColumn("line_no", F.lit(1))])


def _compute_split_offsets(
    lines_df: DataFrame, path: Column, id_col: str, label_col: str
) -> DataFrame:
    """Return each split's file key and the ``_shift`` that converts ``_place`` to a line number."""
    splits_df = lines_df.groupBy("_path", "_start").agg(
        F.min("_place").alias("_first_place"),
        F.min_by(F.xxhash64("line"), "_place").alias("_first_line"),
        F.count("*").alias("_size"),
    )
    # Order by path length first so that part-99999 precedes part-100000.
    file_window = Window.partitionBy(id_col, label_col).orderBy(
        F.length("_path"), "_path", "_start"
    )

    def differs_from_first(column: str) -> Column:
        return F.col(column) != F.first(column).over(file_window)

    def raise_file_error(problem: str) -> Column:
        return F.raise_error(
            F.format_string(f"Sending %d has {problem} %s.csv", id_col, label_col)
        )

    repeats_header = F.col("_repeats_header")
    running_line_count = F.sum(F.col("_size") - repeats_header.cast("int")).over(
        file_window
    )
    offset = (
        F.when(differs_from_first("_file"), raise_file_error("more than one"))
        .when(
            repeats_header & differs_from_first("_first_line"),
            raise_file_error("different headers in"),
        )
        .otherwise(running_line_count - F.col("_size") + 1 - F.col("_first_place"))
    )
    return (
        splits_df.withColumns(_file_identity_columns(path, id_col, label_col))
        .withColumn(
            "_repeats_header",
            (F.col("_start") == 0) & (F.row_number().over(file_window) > 1),
        )
        .withColumn("_shift", offset)
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return ``_path`` relative to ``folder``, with a leading slash."""
    depth = urlsplit(files.qualify_path(spark, str(folder))).path.rstrip("/").count("/")
    return F.regexp_replace("_path", f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}", "")


def _file_identity_columns(
    path: Column, id_col: str, label_col: str
) -> dict[str, Column]:
    digits = empty_to_null(F.regexp_extract(path, r"/(?:\w+_id=)?([0-9]+)/", 1))
    return {
        id_col: F.coalesce(digits.cast("long"), F.lit(1)),
        label_col: F.regexp_extract(path, r"(?i)/([^/]+)\.csv(?:/|\z)", 1),
        "_file": F.regexp_extract(path, r"(?i)^(.*?\.csv)(?:/|\z)", 1),
    }
