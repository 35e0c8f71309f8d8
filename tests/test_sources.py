"""Tests for CSV ingestion, versioned outputs, the shared folder and the JDBC database."""

from __future__ import annotations

import time
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from careledger.schema import CLAIMS, SHORT_NAMES
from careledger.sources.csv_files import read_csv_folder, write_load_file
from careledger.sources.csv_lines import parse_cells_to_map
from careledger.sources.database import URL_SETTING, Database
from careledger.sources.tables import read_table
from careledger.sources.versions import VersionedFolder
from careledger.workspace import (
    CHECKPOINT_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    get_shared_folder,
    short_lived_shuffles,
    stage_as_parquet,
)
from tests.building import (
    make_df,
    month,
    make_records,
    collect_sorted_rows,
    write_csv_files,
    write_data_folder,
)

FILE_COLUMNS = ["number", "label"]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        (1, "t"): ["", "\ufeffa,b", "007, x ", "  ", '"",y,extra', "short"],
        (2, "t"): ["b,a,b", "1,2,3"],
        (3, "header only"): ["a,b"],
    }
    lines_df = read_csv_folder(
        spark, write_csv_files(tmp_path / "9" / "in box", files), *FILE_COLUMNS
    )
    assert collect_sorted_rows(parse_cells_to_map(lines_df, FILE_COLUMNS)) == [
        (1, "t", 3, {"a": "007", "b": " x "}),
        (1, "t", 5, {"a": None, "b": "y"}),
        (1, "t", 6, {"a": "short", "b": None}),
        (2, "t", 2, {"a": "2", "b": "3"}),
    ]


def test_header_detection_skips_leading_blank_lines(spark, tmp_path):
    files = {
        (1, "t"): [" "] * 30 + ["a", "late"],
        (2, "t"): ["b", "early"],
        (3, "t"): [" ", ""],
    }
    lines_df = read_csv_folder(spark, write_csv_files(tmp_path, files), *FILE_COLUMNS)
    expected = [(1, "t", 32, {"a": "late"}), (2, "t", 2, {"b": "early"})]
    assert collect_sorted_rows(parse_cells_to_map(lines_df, FILE_COLUMNS)) == expected


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    folder = write_csv_files(tmp_path, {(4, "t"): [f"line {n}" for n in range(1, 501)]})
    lines_df = read_csv_folder(spark, folder, *FILE_COLUMNS)
    assert collect_sorted_rows(lines_df) == [
        (4, "t", n, f"line {n}") for n in range(1, 501)
    ]
    assert collect_sorted_rows(lines_df.filter("line = 'line 321'"), "line_no") == [
        (321,)
    ]


def test_spark_part_files_are_read_as_one_file(spark, tmp_path):
    rows = [(f"{n:03d}", f' "{n}", ', None) for n in range(40)]
    df = make_df(spark, rows, "cod_cnes string, nome_curto string, nome_oficial string")
    partitioned_df = df.repartitionByRange(4, "cod_cnes").sortWithinPartitions(
        "cod_cnes"
    )
    write_load_file(partitioned_df, str(tmp_path), SHORT_NAMES)
    actual = collect_sorted_rows(
        parse_cells_to_map(
            read_csv_folder(spark, tmp_path, *FILE_COLUMNS), FILE_COLUMNS
        )
    )
    assert actual == [
        (1, "short_names", n, dict(zip(df.columns, row)))
        for n, row in enumerate(rows, 2)
    ]


def test_duplicate_file_names_in_one_batch_raise(spark, tmp_path):
    for subfolder in ("north", "south"):
        write_csv_files(tmp_path / subfolder, {(1, "t"): ["a", "1"]})
    with pytest.raises(PySparkException, match="Sending 1 has more than one t.csv"):
        read_csv_folder(spark, tmp_path, *FILE_COLUMNS).collect()


def test_part_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv" / "part-0.csv").write_text("a,b\n1,2\n")
    (tmp_path / "t.csv" / "part-1.csv").write_text("b,a\n2,1\n")
    with pytest.raises(
        PySparkException, match="Sending 1 has different headers in t.csv"
    ):
        read_csv_folder(spark, tmp_path, *FILE_COLUMNS).collect()


def test_empty_folder_returns_empty_dataframe(spark, tmp_path):
    assert read_csv_folder(spark, tmp_path, *FILE_COLUMNS).isEmpty()


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    with output.new_version() as committed_path:
        spark.range(1).write.parquet(committed_path)
    with pytest.raises(ZeroDivisionError), output.new_version() as uncommitted_path:
        spark.range(2).write.parquet(uncommitted_path)
        raise ZeroDivisionError
    assert Path(output.current()).name == Path(committed_path).name


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in get_shared_folder(spark)


def test_short_lived_shuffles_removes_shuffle_files_and_unsets_config(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with short_lived_shuffles(spark):
        staged_df = stage_as_parquet(spark.range(100).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert (
        staged_df.count() == 100
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    )


def test_short_lived_shuffles_preserves_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    with short_lived_shuffles(session):
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING, None) == "false"


def test_cluster_requires_checkpoint_dir_and_database_url():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
    for database_factory in (Database.configured, Database.in_process):
        with pytest.raises(ValueError, match=URL_SETTING):
            database_factory(cluster_session)


def test_append_missing_inserts_only_new_rows_and_round_trips_values(spark, tmp_path):
    columns = "id cod_cnes competencia cod_proced cod_cbo val_aprovado situacao"
    records = make_records(
        columns,
        (-5, "007", month(1), "01", "a ", Decimal("9999999999.99"), None),
        (2, "007", month(1), "01", "a", None, ""),
        (2**40, "7", month(2), "01", "a", Decimal("-0.01"), "é" * 40_000),
    )
    claims_df = read_table(
        spark, write_data_folder(tmp_path, {CLAIMS: records}), CLAIMS
    )
    database = Database.in_process(spark)
    database.append_missing(CLAIMS, claims_df.filter("id < 3"))
    database.append_missing(CLAIMS, claims_df.replace("007", "changed"))
    assert collect_sorted_rows(database.read(CLAIMS)) == collect_sorted_rows(claims_df)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        claims_df.write.jdbc(database.url, CLAIMS.name, "append")


def test_append_missing_fetches_ids_only_from_mismatched_ranges(spark, monkeypatch):
    def make_short_names_df(*ids: int):
        return make_df(
            spark, [(n, "A", "x", None) for n in ids], SHORT_NAMES.schema.toDDL()
        )

    database = Database.in_process(spark)
    fetched_ranges = []
    original_read_ids = Database.read_ids

    def spy_read_ids(self, table, spans):
        fetched_ranges.extend(map(tuple, spans))
        return original_read_ids(self, table, spans)

    monkeypatch.setattr(Database, "read_ids", spy_read_ids)
    database.append_missing(SHORT_NAMES, make_short_names_df(1, 5, 6, 10**6))
    database.append_missing(SHORT_NAMES, make_short_names_df(2, 3, 7, 10**6, 10**9))
    assert fetched_ranges == [(1, 6)]
    assert [n for n, *_ in collect_sorted_rows(database.read(SHORT_NAMES))] == [
        1,
        2,
        3,
        5,
        6,
        7,
        10**6,
        10**9,
    ]
