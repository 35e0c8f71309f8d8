"""What the cleaning jobs write: files that the loader accepts, and quarantines that explain."""

from __future__ import annotations

import pytest

from careledger.plans.cleaning import extracts
from careledger.plans.cleaning.reports import consolidate_reports
from careledger.plans.cleaning.rules import clean_rules
from careledger.plans.facilities.history import backfill_snapshots
from careledger.plans.loading.deliveries import parse_valid_rows
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    LOAD_LINES,
    PRIMARY_CARE,
    REPORT_LINES,
    ROSTER,
    RULE_DRAFTS,
    RULES,
    SHORT_NAMES,
)
from careledger.sources.csv_files import read_lines, write_csv, write_csv_folders
from careledger.sources.versions import get_job_output
from tests.building import (
    make_df,
    month,
    make_records,
    collect_sorted_rows,
    write_csv_files,
    write_data_folder,
)
from tests.comparing import assert_same_rows


def read_output_as_load_rows(spark, output_dir, job, table):
    folder = get_job_output(spark, output_dir, job.__name__).current()
    return parse_valid_rows(read_lines(spark, folder, LOAD_LINES), table)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (extracts.clean_roster_extract, ROSTER),
        (extracts.extract_short_names, SHORT_NAMES),
        (extracts.derive_primary_care_list, PRIMARY_CARE),
        (clean_rules, RULES),
    ],
)
def test_the_loader_reads_back_the_cleaned_rows(spark, small_dir, tmp_path, job, table):
    cleaned = job(spark, small_dir, tmp_path).select(*table.data_columns)
    assert_same_rows(
        read_output_as_load_rows(spark, tmp_path, job, table).select(*cleaned.columns),
        cleaned,
    )


def test_cleaned_snapshots_stay_in_the_order_they_came_in(spark, small_dir, tmp_path):
    job = extracts.clean_facility_extract
    cleaned = collect_sorted_rows(job(spark, small_dir, tmp_path))
    written = collect_sorted_rows(
        read_output_as_load_rows(spark, tmp_path, job, FACILITIES)
    )
    assert [row[2:] for row in written] == [row[2:] for row in cleaned]


def test_extracts_can_come_as_csv_files_and_bad_rows_are_quarantined(spark, tmp_path):
    # The people and the corrupted cells are made up for the test.
    lines = [
        "dt_comp,cnes,profissional_nome,profissional_cns,profissional_cbo,carga_horaria_outros",
        "7/2025,007,A,01,c1,40h",
        "7/2025,007,B,,c1,many",
    ]
    inbox = write_csv_files(tmp_path / "inbox", {(3, "roster"): lines})
    posts = extracts.clean_roster_extract(spark, inbox, tmp_path)
    assert collect_sorted_rows(posts, "extract_id", "competencia", "ch_outros") == [
        (3, month(7), 40)
    ]
    folder = get_job_output(spark, tmp_path, "clean_roster_extract").current()
    quarantined = collect_sorted_rows(spark.read.parquet(f"{folder}/quarantine"))
    assert quarantined == [(3, 3, "missing cns; unreadable ch_outros", lines[2])]


def test_each_accepted_batch_becomes_one_delivery_and_a_rerun_replaces_them(
    spark, small_dir, tmp_path
):
    consolidate_reports(spark, small_dir, tmp_path)
    claims = consolidate_reports(spark, small_dir, tmp_path)
    written = read_output_as_load_rows(spark, tmp_path, consolidate_reports, CLAIMS)
    as_sums = written.withColumnRenamed("delivery_id", "batch_id").to(
        claims.schema.toNullable()
    )
    assert_same_rows(as_sums, claims)


def test_a_batch_costs_one_file_and_nothing_beside_it(spark, tmp_path):
    lines = make_records(
        "batch_id file_name line_no cnes mes_ano procedimento cbo qtd_apresentada qtd_aprovada",
        *(
            (batch, "a", 1, "A", "5/2025", "000000001", "c", "2", "1")
            for batch in range(5)
        ),
    )
    consolidate_reports(
        spark, write_data_folder(tmp_path / "in", {REPORT_LINES: lines}), tmp_path
    )
    written = tmp_path.glob("consolidate_reports/*/claims.csv/month=2025-05/*/*")
    assert sorted(path.parent.name for path in written) == [
        f"batch_id={n}" for n in range(5)
    ]


def test_many_folders_hold_the_same_bytes_as_sparks_own_csv_files(spark, tmp_path):
    texts = [None, "", " ", " a ", 'say "x", y', "two\nlines\r", "ÇÃO\\", "#", "\t"]
    cells = [(n or None, text, month(1), text) for n, text in enumerate(texts)]
    rows = make_df(spark, cells, "k long, first string, day date, last string")

    def written(write) -> dict[str, bytes]:
        folder = tmp_path / f"50% {write.__name__}"
        write(rows, str(folder), ["k"])
        return {path.parent.name: path.read_bytes() for path in folder.glob("*/*.csv")}

    expected = written(write_csv)
    assert len(expected) == len(texts) and written(write_csv_folders) == expected


def test_every_dropped_draft_line_has_a_reason(spark, tmp_path):
    drafts = make_records(
        "line_no cod_proced cod_cbo descricao natureza",
        (1, "p", "c", "UPA", "misspelt"),
        (2, "p", "c", "TERAPIA OCUPACIONAL", "Visit"),
        (3, "p", "c", "UPA", "Consulta"),
        (4, "", "c", None, "Consulta"),
        (5, "q", "c", None, None),
    )
    data_dir = write_data_folder(tmp_path / "in", {RULE_DRAFTS: drafts})
    rules = clean_rules(spark, data_dir, tmp_path, renamed_kinds={"Visit": "Consulta"})
    assert collect_sorted_rows(rules) == [("p", "c", "Consulta", None, "CONTEXTUAL")]
    quarantine = spark.read.parquet(
        get_job_output(spark, tmp_path, "clean_rules").current() + "/quarantine"
    )
    assert collect_sorted_rows(quarantine, "line_no", "reason") == [
        (1, "unknown natureza"),
        (3, "repeated pair"),
        (4, "missing cod_proced"),
        (5, "missing natureza"),
    ]
