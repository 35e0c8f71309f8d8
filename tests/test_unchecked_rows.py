"""Tests for rows that bypassed the loader, using synthetic data and hand-computed results."""

from __future__ import annotations

import pytest

from careledger.cli import main
from careledger.plans.quality.unchecked import (
    ingest_unchecked_rows,
    admit_unchecked_rows,
)
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    OCCUPATIONS,
    PROCEDURES,
    RULES,
    UNCHECKED_ROWS,
)
from careledger.sources.tables import read_table
from careledger.sources.versions import get_job_output
from careledger.sources.warehouse import Warehouse
from tests.building import (
    data_files,
    month,
    make_records,
    collect_sorted_rows,
    write_data_folder,
)

JAN, FEB, MAR = month(1), month(2), month(3)
CLAIM_COLUMNS = "cod_cnes competencia cod_proced cod_cbo situacao qtd_aprovada"
RULE_COLUMNS = "cod_proced cod_cbo natureza nivel_atencao"
STORED_TABLES = {
    OCCUPATIONS: make_records("cod_cbo", ("nurse",)),
    PROCEDURES: make_records(
        "cod_proced descricao", ("p", "Curativo"), ("q", "Consulta de urgência")
    ),
    FACILITIES: make_records("cod_cnes competencia", ("A", JAN)),
    RULES: make_records(RULE_COLUMNS, ("p", "nurse", "Consulta", "APS")),
    CLAIMS: make_records(
        CLAIM_COLUMNS,
        ("A", JAN, "p", "nurse", None, 5),
        ("B", JAN, "p", "nurse", "", 2),
    ),
}


def make_unchecked_records(table_name: str, columns: str, *rows: tuple) -> list[dict]:
    return [
        {"table_name": table_name, **record} for record in make_records(columns, *rows)
    ]


def test_ingests_valid_rows_idempotently_and_quarantines_invalid_rows(spark, tmp_path):
    records = [
        *make_unchecked_records(
            "claims",
            CLAIM_COLUMNS,
            ("A ", JAN, " p", "nurse", "", 5),
            ("B", JAN, "p", "nurse", None, 3),
            ("A", FEB, "p", "clerk", None, None),
            ("A", FEB, "p", "clerk", None, 7),
            ("A", FEB, "p", "clerk", "", 8),
            ("A", MAR, "p", "nurse", "", 1),
            ("A", MAR, "gone", "nurse", "", 1),
        ),
        *make_unchecked_records(
            "facilities", "cod_cnes competencia nome_fantasia", ("A", FEB, "Clinic")
        ),
        *make_unchecked_records(
            "occupation_codes", "cod_cbo descricao", ("clerk", "Clerk"), (" ", "Nobody")
        ),
        *make_unchecked_records(
            "care_rules", RULE_COLUMNS, ("p", "nurse", "Consulta", "aps")
        ),
        *make_unchecked_records("Claims", "cod_cnes", ("A",)),
    ]
    records = [{"qtd_apresentada": 1, **record} for record in records]
    data_dir = write_data_folder(
        tmp_path / "data", {**STORED_TABLES, UNCHECKED_ROWS: records}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    main(["create", data_dir, warehouse.location])
    with pytest.raises(SystemExit, match="8 row"):
        main(["admit", data_dir, warehouse.location])

    output_dir = get_job_output(
        spark, warehouse.location, "admit_unchecked_rows"
    ).current()
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/outcomes").drop("table_name")
    ) == [
        (1, "repeat", 1, []),
        (2, "conflict", 2, ["qtd_aprovada"]),
        (3, "incomplete", None, []),
        (4, "admitted", None, []),
        (5, "conflict", None, ["qtd_aprovada"]),
        (6, "orphan", None, []),
        (7, "unknown_code", None, []),
        (8, "admitted", None, []),
        (9, "admitted", None, []),
        (10, "incomplete", None, []),
        (11, "invalid", 1, []),
        (12, "unknown_table", None, []),
    ]
    quarantined_ids = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "id"
    )
    assert quarantined_ids == [(n,) for n in (2, 3, 5, 6, 7, 10, 11, 12)]
    claims = collect_sorted_rows(
        warehouse.read(CLAIMS), "id", "situacao", "qtd_aprovada"
    )
    assert claims == [(1, None, 5), (2, "", 2), (3, "", 7)]

    files_before = data_files(warehouse.path(CLAIMS))
    rerun_df = ingest_unchecked_rows(
        warehouse, read_table(spark, data_dir, UNCHECKED_ROWS)
    )
    assert collect_sorted_rows(rerun_df.filter("outcome = 'repeat'"), "source_id") == [
        (1,),
        (4,),
        (8,),
        (9,),
    ]
    assert data_files(warehouse.path(CLAIMS)) == files_before


def test_admit_is_noop_without_unchecked_rows(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, STORED_TABLES)
    files_before = data_files(data_dir)
    assert admit_unchecked_rows(spark, data_dir).isEmpty()
    assert data_files(data_dir) == files_before


def test_audit_reports_derived_and_stored_levels_for_manual_rules(check_job):
    manual_rules = make_unchecked_records(
        "care_rules",
        RULE_COLUMNS,
        ("p ", "nurse", "Exame Laboratorial", "APS"),
        ("p", "nurse", "Consulta", "HOSPITALAR"),
        ("q", "nurse", "Consulta", "CONTEXTUAL"),
        ("gone", None, None, None),
    )
    check_job(
        "unchecked_rule_audit",
        {
            **STORED_TABLES,
            UNCHECKED_ROWS: manual_rules
            + make_unchecked_records("claims", "cod_proced", ("p",)),
        },
        "cod_proced string, cod_cbo string, source_id long, nivel_atencao string,"
        " derived_level string, is_stale boolean, stored_level string, n_claims long,"
        " qtd_aprovada long",
        ("p", "nurse", 1, "APS", "APOIO_DIAGNOSTICO", True, "APS", 2, 7),
        ("p", "nurse", 2, "HOSPITALAR", "HOSPITALAR", False, "APS", 2, 7),
        ("q", "nurse", 3, "CONTEXTUAL", "URGENCIA", True, None, 0, 0),
        ("gone", None, 4, None, "CONTEXTUAL", True, None, 0, 0),
    )
