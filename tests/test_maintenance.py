"""Tests for month-end close, rule updates, repair and table registration.

The synthetic cases use hand-computed expected results.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from careledger.cli import main
from careledger.plans.classification.adoption import (
    apply_rule_updates,
    adopt_classification,
)
from careledger.plans.loading.creation import migrate_history
from careledger.plans.loading.refresh import close_month
from careledger.plans.publishing.classified_table import (
    refresh_classified_table,
    update_classified,
)
from careledger.plans.publishing.sql_tables import register, register_tables
from careledger.plans.publishing.sql_views import create_views
from careledger.plans.quality.repair import repair_warehouse, validate
from careledger.schema import (
    CLAIMS,
    EXTRACT_LINES,
    FACILITIES,
    LOAD_LINES,
    OCCUPATIONS,
    PRIMARY_CARE,
    PROCEDURES,
    REPORT_LINES,
    ROSTER,
    RULE_DRAFTS,
    RULES,
    SHORT_NAMES,
)
from careledger.sources import files
from careledger.sources.tables import DataFolder, read_table
from careledger.sources.versions import get_job_output
from careledger.sources.warehouse import Warehouse
from careledger.specs import render_spec_sql
from tests.building import (
    data_files,
    make_line_records,
    month,
    make_records,
    collect_sorted_rows,
    write_data_folder,
)
from tests.comparing import assert_same_rows, run_sql

JAN = month(1)
FEB = month(2)
MAR = month(3)
JUL = month(7)
CLAIM_COLUMNS = "cod_cnes competencia cod_proced cod_cbo situacao"
PROCEDURE_CODE = "000000001"
REFERENCE_TABLES = {
    OCCUPATIONS: make_records("cod_cbo", ("nurse",), ("clerk",)),
    PROCEDURES: make_records("cod_proced", (PROCEDURE_CODE,), ("q",)),
    FACILITIES: make_records(
        "cod_cnes competencia nome_fantasia", ("A", JAN, "Clinic")
    ),
}
REVISION_TABLES = REFERENCE_TABLES | {
    CLAIMS: make_records(
        CLAIM_COLUMNS,
        ("A", JAN, PROCEDURE_CODE, "nurse", ""),
        ("A", JAN, "q", "nurse", ""),
    ),
    PRIMARY_CARE: make_records("id cod_cbo descricao", (50, "nurse", "old label")),
    RULES: make_records(
        "cod_proced cod_cbo nivel_atencao",
        (PROCEDURE_CODE, "nurse", "APS"),
        ("q", "nurse", "CONTEXTUAL"),
        ("gone", "nurse", "APS"),
        (PROCEDURE_CODE, "nurse", "TFD"),
    ),
    RULE_DRAFTS: make_records(
        "line_no cod_proced cod_cbo natureza nivel_atencao",
        (1, PROCEDURE_CODE, "nurse", "Consulta", "HOSPITALAR"),
        (2, "gone", "nurse", "Consulta", "APS"),
        (3, PROCEDURE_CODE, "clerk", "Consulta", None),
        (4, "gone", "clerk", "Consulta", None),
        (5, "q", "clerk", "misspelt", None),
    ),
    EXTRACT_LINES: make_line_records(
        EXTRACT_LINES, {(1, "teams"): ["cod_cbo", "clerk", "unknown"]}
    ),
}


def create_warehouse(spark, base_dir: Path, tables) -> tuple[Warehouse, str]:
    data_dir = write_data_folder(base_dir / "in", tables)
    warehouse = Warehouse(spark, str(base_dir / "store"))
    migrate_history(warehouse, DataFolder(spark, data_dir))
    return warehouse, data_dir


def test_month_end_loads_valid_input_and_reports_rejections(spark, tmp_path, capsys):
    roster_header = "cnes,dt_comp,profissional_nome,profissional_cns,profissional_cbo"
    extracts = {
        (1, "facilities"): [
            "CNES,COMPETÊNCIA,NOME FANTASIA",
            "A,7/2025,x",
            "B,7/2025,x",
        ],
        (1, "names"): ["cnes,nome_curto", "A,too late", "B,Bee", "B,second"],
        (1, "roster"): [roster_header, "A,7/2025,x,9,clerk", "A,8/2025,x,9,clerk"],
        (2, "roster"): [
            f"{roster_header},carga_horaria_ambulatorial_sus",
            *["A,7/2025,x,1,nurse,40h", "A,7/2025,x,1,nurse,99", "A,7/2025,x,2,nurse,"],
            *["A,1/2025,x,1,retired,5", "A,13/2025,x,3,nurse,1"],
        ],
        (3, "roster"): [roster_header, "B,7/2025,x,1,unknown"],
    }
    report_lines = make_records(
        "batch_id file_name line_no cnes mes_ano procedimento cbo qtd_apresentada qtd_aprovada",
        *(
            (1, "a", n, "A", "7/2025", PROCEDURE_CODE, cbo, "1", "1")
            for n, cbo in enumerate(["nurse", "clerk"])
        ),
        *(
            (2, "a", n, "B", f"{n}/2025", PROCEDURE_CODE, "nurse", "1", "1")
            for n in (7, 8)
        ),
    )
    tables = REFERENCE_TABLES | {
        SHORT_NAMES: make_records("cod_cnes nome_curto", ("A", "Ay")),
        ROSTER: make_records(
            "cod_cnes competencia cns cod_cbo", ("A", JAN, "1", "retired")
        ),
        CLAIMS: make_records(CLAIM_COLUMNS, ("Z", JAN, PROCEDURE_CODE, "nurse", "")),
        EXTRACT_LINES: make_line_records(EXTRACT_LINES, extracts),
        REPORT_LINES: report_lines,
    }
    warehouse, data_dir = create_warehouse(spark, tmp_path, tables)
    result = close_month(warehouse, data_dir)
    assert collect_sorted_rows(result.figures) == [
        ("A", JAN, "Ay", 1, 0, 0, 0, 0, 0),
        ("A", JUL, "Ay", 2, 2, 40, 2, 2, 1),
        ("B", JUL, "Bee", 0, 0, 0, 0, 0, 0),
        ("Z", JAN, None, 0, 0, 0, 1, 0, 1),
    ]
    expected_rejections = [
        (1, "roster", "orphan"),
        (2, "claims", "rejected"),
        (3, "roster", "unknown_code"),
    ]
    assert collect_sorted_rows(result.turned_away) == expected_rejections

    paths = [
        warehouse.path(table) for table in (SHORT_NAMES, FACILITIES, ROSTER, CLAIMS)
    ]
    files_before = list(map(data_files, paths))
    for command, n_rejected in [("month-end", 3), ("refresh", 1)]:
        assert main([command, data_dir, warehouse.location]) == 1
        assert f"{n_rejected} extract(s) or batch(es)" in capsys.readouterr().err
    assert list(map(data_files, paths)) == files_before


def test_branch_without_team_extracts_keeps_primary_care_list_and_replaces_base_rules(
    spark, tmp_path
):
    data_dir = write_data_folder(tmp_path, REVISION_TABLES | {EXTRACT_LINES: []})
    branch = Warehouse.branch(spark, data_dir)
    apply_rule_updates(branch, data_dir)
    assert collect_sorted_rows(branch.read(PRIMARY_CARE), "id") == [(50,)]
    assert collect_sorted_rows(branch.read(RULES), "id") == [(1,), (2,), (3,), (5,)]


def test_interrupted_table_replace_is_recovered(spark, tmp_path, monkeypatch):
    warehouse = create_warehouse(spark, tmp_path, REVISION_TABLES)[0]
    original_move = files.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", move_then_fail)
        warehouse.replace(RULES, warehouse.read(RULES).filter("id = 2"))
    assert collect_sorted_rows(
        Warehouse.existing(spark, warehouse.location).read(RULES), "id"
    ) == [(2,)]


def test_adopt_classification_matches_sql_spec_on_sample_data(spark, sample_dir):
    decisions_df = adopt_classification(spark, sample_dir)
    assert_same_rows(
        decisions_df.drop("id"),
        run_sql(sample_dir, render_spec_sql("adoption_decisions")),
    )
    id_counts_df = decisions_df.dropna(subset="id").groupBy("table_name", "id").count()
    assert id_counts_df.filter("count > 1").isEmpty()


def test_update_classified_shuffles_claims_once_without_name_columns(
    spark, tmp_path, configure, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    initial_tables = REFERENCE_TABLES | {
        CLAIMS: make_records(CLAIM_COLUMNS, ("A", JAN, PROCEDURE_CODE, "nurse", ""))
    }
    updated_tables = initial_tables | {
        SHORT_NAMES: make_records("cod_cnes nome_curto", ("A", "Short"))
    }
    output = get_job_output(spark, tmp_path, "copy")
    for dir_name, tables in (("stored", initial_tables), ("renamed", updated_tables)):
        changes_df = update_classified(
            DataFolder(spark, write_data_folder(tmp_path / dir_name, tables)), output
        )
    assert collect_sorted_rows(changes_df, "change", "changed") == [
        ("restated", ["nome_estabelecimento"])
    ]
    claims_shuffles = [columns for columns in shuffles if "qtd_aprovada" in columns]
    assert (
        claims_shuffles
        == [{"id", *CLAIM_COLUMNS.split(), "qtd_apresentada", "qtd_aprovada"}] * 2
    )


def test_refresh_skips_claims_checksum_and_computes_max_id_once(
    spark, tmp_path, rows_read
):
    claims = make_records(
        CLAIM_COLUMNS, *[("A", JAN, PROCEDURE_CODE, "nurse", "")] * 1000
    )
    lines = make_line_records(
        LOAD_LINES, {(1, "short_names"): ["cod_cnes,nome_curto", "A,Short"]}
    )
    data_dir = write_data_folder(
        tmp_path, REFERENCE_TABLES | {CLAIMS: claims, LOAD_LINES: lines}
    )
    # One scan each for the max id, initial copy, facility months, join, comparison and rewrite.
    assert (
        rows_read(lambda: refresh_classified_table(spark, data_dir)) // len(claims) == 6
    )


def test_repair_quarantines_invalid_rows_and_backfills_snapshots(spark, tmp_path):
    tables = REFERENCE_TABLES | {
        FACILITIES: make_records(
            "cod_cnes competencia nome_fantasia", ("A", JAN, "Clinic"), ("A", JAN, "x")
        ),
        RULES: make_records(
            "cod_proced cod_cbo nivel_atencao", *[("gone", "nurse", "aps")] * 2
        ),
        ROSTER: make_records(
            "cod_cnes competencia cns cod_cbo", ("A", FEB, "1", "nurse")
        ),
        CLAIMS: make_records(
            CLAIM_COLUMNS,
            ("A", FEB, PROCEDURE_CODE, "nurse", None),
            ("A", FEB, PROCEDURE_CODE, "nurse", ""),
            ("A", MAR, PROCEDURE_CODE, "unknown", None),
            ("A", month(0), PROCEDURE_CODE, "nurse", ""),
        ),
    }
    data_dir = write_data_folder(tmp_path / "in", tables)
    files_before = data_files(data_dir)
    outcomes_df = repair_warehouse(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(outcomes_df.filter("table_name NOT LIKE '%codes'")) == [
        ("care_rules", 1, None, None, "invalid"),
        ("care_rules", 2, None, None, "duplicate"),
        ("claims", 1, "A", FEB, "kept"),
        ("claims", 2, "A", FEB, "duplicate"),
        ("claims", 3, "A", MAR, "unknown_code"),
        ("claims", 4, "A", month(0), "orphan"),
        ("facilities", 1, "A", JAN, "kept"),
        ("facilities", 1, "A", FEB, "added"),
        ("facilities", 2, "A", JAN, "duplicate"),
        ("roster", 1, "A", FEB, "kept"),
    ]
    repaired_dir = get_job_output(spark, tmp_path, "repair_warehouse").current()
    snapshots = collect_sorted_rows(
        read_table(spark, repaired_dir, FACILITIES),
        "id",
        "competencia",
        "nome_fantasia",
    )
    assert snapshots == [(1, JAN, "Clinic"), (3, FEB, "Clinic")]
    assert collect_sorted_rows(
        read_table(spark, repaired_dir, CLAIMS), "id", "situacao"
    ) == [(1, "")]
    quarantine_df = spark.read.parquet(f"{repaired_dir}/quarantine/claims")
    assert collect_sorted_rows(quarantine_df, "id", "situacao") == [
        (2, ""),
        (3, None),
        (4, ""),
    ]
    assert (
        collect_sorted_rows(repair_warehouse(spark, repaired_dir), "outcome")
        == [("kept",)] * 8
    )
    assert data_files(data_dir) == files_before
    with pytest.raises(ValueError, match="broken keys and references and labels"):
        validate(Warehouse(spark, data_dir))


def test_registered_tables_preserve_types_and_include_new_partitions(spark, tmp_path):
    claims = make_records(
        CLAIM_COLUMNS,
        ("07", JAN, PROCEDURE_CODE, "c", None),
        ("7", JAN, PROCEDURE_CODE, "C", ""),
        ("7", FEB, PROCEDURE_CODE, "c ", " "),
    )
    warehouse, _ = create_warehouse(spark, tmp_path, {})
    empty_profile_df = register_tables(spark, warehouse.location, "private")
    assert (
        collect_sorted_rows(empty_profile_df, "n_rows", "n_nulls", "n_distinct")
        == [(0, 0, 0)] * 54
    )

    warehouse.append(
        CLAIMS, read_table(spark, write_data_folder(tmp_path, {CLAIMS: claims}), CLAIMS)
    )
    assert collect_sorted_rows(spark.table("private.claims"), "competencia") == [
        (JAN,),
        (JAN,),
        (FEB,),
    ]
    profile_df = register_tables(spark, warehouse.location).filter(
        "table_name = 'claims'"
    )
    assert collect_sorted_rows(profile_df.drop("table_name")) == [
        ("cod_cbo", "string", 3, 0, 3),
        ("cod_cnes", "string", 3, 0, 2),
        ("cod_proced", "string", 3, 0, 1),
        ("competencia", "date", 3, 0, 2),
        ("id", "bigint", 3, 0, 3),
        ("is_glosada", "boolean", 3, 0, 2),
        ("qtd_apresentada", "int", 3, 0, 1),
        ("qtd_aprovada", "int", 3, 0, 1),
        ("situacao", "string", 3, 1, 2),
        ("val_apresentado", "decimal(12,2)", 3, 3, 0),
        ("val_aprovado", "decimal(12,2)", 3, 3, 0),
    ]


def test_financial_tables_and_public_views_cannot_share_database(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, {})
    spark.sql("CREATE DATABASE open_to_all")
    create_views(spark, data_dir, "open_to_all")
    assert main(["register", data_dir, "finance"]) == 0
    for register_fn, database in [(register, "open_to_all"), (create_views, "finance")]:
        with pytest.raises(ValueError, match="apart"):
            register_fn(spark, data_dir, database)
