"""Tests for warehouse creation and loading, using synthetic deliveries with some invalid data."""

from __future__ import annotations

import shutil
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from careledger.cli import main
from careledger.plans.loading.corrections import merge_claim_corrections
from careledger.plans.loading.creation import create_warehouse
from careledger.plans.loading.loader import LoadPolicy
from careledger.plans.loading.loads import (
    load_facilities,
    load_folder,
    load_reference_tables,
)
from careledger.plans.loading.refresh import refresh
from careledger.plans.loading.restart import (
    SimulatedLoadFailure,
    FailAfterFacilitiesWarehouse,
    PartialClaimsWriteWarehouse,
    load_restart,
)
from careledger.plans.quality.delivered import orphan_preflight
from careledger.plans.quality.stored import find_missing_parents
from careledger.schema import (
    CLAIMS,
    EXTRACT_LINES,
    FACILITIES,
    LOAD_LINES,
    OCCUPATIONS,
    PROCEDURES,
    REPORT_LINES,
    WAREHOUSE_TABLES,
)
from careledger.sources.versions import get_job_output
from careledger.sources.warehouse import Warehouse
from tests.building import (
    data_files,
    make_line_records,
    month,
    make_records,
    collect_sorted_rows,
    write_csv_files,
    write_data_folder,
)

HEADER = "cod_cnes,competencia,cod_proced,cod_cbo,qtd_apresentada,qtd_aprovada,val_aprovado,situacao"
STORED_TABLES = {
    OCCUPATIONS: make_records("cod_cbo", ("c1",)),
    PROCEDURES: make_records("cod_proced", ("p1",), ("000000001",)),
    FACILITIES: make_records("cod_cnes competencia", ("007", month(1))),
    CLAIMS: make_records(
        "id cod_cnes competencia cod_proced cod_cbo situacao",
        (10, "007", month(1), "p1", "c1", None),
        (20, "007", month(1), "gone", "c1", ""),
    ),
}
DELIVERIES = {
    (1, "occupation_codes"): ["descricao,cod_cbo", "new,c2"],
    (1, "facilities"): [
        "cod_cnes,competencia,nome_fantasia",
        "007,2025-02-01,February",
    ],
    (1, "claims"): [
        HEADER,
        "007,2025-02-01,p1,c2,12.7,3h,1.005,",
        "007,2025-02-01,p1,c2,99,99,,",
        "007,2025-02-01,p1,c2,5,0,, ",
        "007,2025-01-01,p1,c1,6,6,,",
        "007,2025-01-01,gone,c1,7,7,,",
    ],
    (2, "care_rules"): [
        "cod_proced,cod_cbo,natureza,nivel_atencao",
        "p1,c1,Exame de Imagem,APS",
    ],
    (2, "claims"): [HEADER, "007,2025-01-01,p1,c1,1,1,,held up"],
    (3, "claims"): [
        HEADER,
        "007,2025-01-01,p1,c1,1,1,,sound",
        "007,2025-03-01,p1,c1,1,1,,",
    ],
    (4, "claims"): [HEADER, "007,2025-01-01,p1,c9,1,1,,"],
    (5, "claims"): [HEADER, '007,2025-01-01,p1,c1,,1,"1,50",'],
    (6, "roster"): ["cod_cnes"],
}
EXPECTED_NEW_CLAIMS = [
    (month(1), 6, 6, None, "", False),
    (month(2), 5, 0, None, " ", True),
    (month(2), 12, 3, Decimal("1.01"), "", False),
]


def new_claims(warehouse: Warehouse) -> list[tuple]:
    columns = (
        "competencia qtd_apresentada qtd_aprovada val_aprovado situacao is_glosada"
    )
    return collect_sorted_rows(
        warehouse.read(CLAIMS).filter("id > 20"), *columns.split()
    )


def read_warehouse_files(warehouse: Warehouse) -> dict[str, bytes]:
    return {
        k: v for t in WAREHOUSE_TABLES for k, v in data_files(warehouse.path(t)).items()
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    lines = make_line_records(LOAD_LINES, DELIVERIES)
    return write_data_folder(
        tmp_path_factory.mktemp("stored"), STORED_TABLES | {LOAD_LINES: lines}
    )


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    """Create a real warehouse and run one load from a folder of CSV files."""
    folder = tmp_path_factory.mktemp("loaded")
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    create_warehouse(spark, data_dir, warehouse.location)
    inbox = write_csv_files(folder / "inbox", DELIVERIES)
    files_before = read_warehouse_files(warehouse)
    report = load_folder(warehouse, inbox)
    return SimpleNamespace(
        warehouse=warehouse, inbox=inbox, before=files_before, report=report
    )


def test_load_reports_outcome_and_row_counts_per_file(loaded):
    assert collect_sorted_rows(loaded.report.files) == [
        (1, "claims", "loaded", 5, 3, 2),
        (1, "facilities", "loaded", 1, 1, 0),
        (1, "occupation_codes", "loaded", 1, 1, 0),
        (2, "care_rules", "invalid", 1, 0, 0),
        (2, "claims", "not_run", 1, 0, 0),
        (3, "claims", "orphan", 2, 0, 0),
        (4, "claims", "unknown_code", 1, 0, 0),
        (5, "claims", "invalid", 1, 0, 0),
        (6, "roster", "loaded", 0, 0, 0),
    ]


def test_load_reports_line_and_reason_for_each_violation(loaded):
    columns = ("delivery_id", "line_no", "column_name", "problem", "raw_value")
    assert collect_sorted_rows(loaded.report.offences, *columns) == [
        (2, 2, "natureza", "not_allowed", "Exame de Imagem"),
        (3, 3, "cod_cnes, competencia", "not in facilities", "007, 2025-03-01"),
        (4, 2, "cod_cbo", "not in occupation_codes", "c9"),
        (5, 2, "qtd_apresentada", "missing", None),
        (5, 2, "val_aprovado", "unreadable", "1,50"),
    ]
    violation = loaded.report.offences.filter("delivery_id = 4").first()
    assert violation.line == DELIVERIES[4, "claims"][1]


def test_load_inserts_first_row_per_new_key_and_preserves_existing_data(loaded):
    assert new_claims(loaded.warehouse) == EXPECTED_NEW_CLAIMS
    assert loaded.warehouse.read(CLAIMS).select("id").distinct().count() == 5
    assert loaded.before.items() <= read_warehouse_files(loaded.warehouse).items()


def test_month_partition_is_readable_directly_and_includes_denial_flag(spark, loaded):
    february_df = spark.read.parquet(
        f"{loaded.warehouse.path(CLAIMS)}/competencia=2025-02-01"
    )
    assert collect_sorted_rows(february_df, "cod_cnes", "is_glosada") == [
        ("007", False),
        ("007", True),
    ]


def test_cli_rerun_is_idempotent_and_reports_rejected_files(loaded, data_dir, capsys):
    files_before = read_warehouse_files(loaded.warehouse)
    assert main(["create", data_dir, loaded.warehouse.location]) == 0
    assert main(["load", loaded.inbox, loaded.warehouse.location]) == 1
    assert "5 file(s) were not loaded" in capsys.readouterr().err
    assert read_warehouse_files(loaded.warehouse) == files_before


def test_create_warehouse_rejects_null_in_required_column(spark, tmp_path):
    history_dir = write_data_folder(
        tmp_path / "history", {OCCUPATIONS: make_records("cod_cbo", ("c1",), (None,))}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(PySparkException, match="occupation_codes.cod_cbo is required"):
        create_warehouse(spark, history_dir, warehouse.location)
    assert warehouse.read(OCCUPATIONS).isEmpty()


def test_branch_location_must_differ_from_base(spark, data_dir):
    with pytest.raises(ValueError, match="other than its base"):
        Warehouse.branch(spark, data_dir, f"{data_dir}/")


def test_load_requires_existing_warehouse(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="is not a warehouse"):
        main(["load", data_dir, str(tmp_path / "mistyped")])


def test_load_accepts_earlier_snapshot_when_enabled(spark, data_dir, tmp_path):
    files = {(n, "claims"): [HEADER, f"007,{month(n)},p1,c1,1,1,,"] for n in (0, 3)}
    report = load_folder(
        Warehouse.branch(spark, data_dir),
        write_csv_files(tmp_path, files),
        [CLAIMS],
        LoadPolicy(accept_earlier_snapshot=True),
    )
    assert collect_sorted_rows(report.files, "delivery_id", "outcome") == [
        (0, "orphan"),
        (3, "loaded"),
    ]


def test_append_ignores_temporary_files_from_aborted_write(spark, data_dir):
    warehouse = Warehouse.branch(spark, data_dir)
    table_dir = Path(warehouse.path(PROCEDURES).removeprefix("file:"))
    committed_task_dir = (
        table_dir / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    )
    committed_task_dir.mkdir(parents=True)
    shutil.copy(
        f"{data_dir}/procedure_codes.parquet", committed_task_dir / "part-00000.parquet"
    )
    warehouse.append(PROCEDURES, warehouse.read(PROCEDURES).filter("id = 1"))
    assert warehouse.read_appended(PROCEDURES).count() == 1


def test_rerun_completes_interrupted_load(spark, data_dir, tmp_path):
    warehouse = Warehouse.branch(spark, data_dir, str(tmp_path))
    with pytest.raises(SimulatedLoadFailure):
        load_folder(
            FailAfterFacilitiesWarehouse(spark, warehouse.location, data_dir), data_dir
        )
    assert (
        warehouse.read_appended(FACILITIES).count() == 1 and new_claims(warehouse) == []
    )

    with pytest.raises(SimulatedLoadFailure):
        load_folder(
            PartialClaimsWriteWarehouse(spark, warehouse.location, data_dir), data_dir
        )
    partial_rows = collect_sorted_rows(warehouse.read_appended(CLAIMS))
    tables = {table: warehouse.read(table) for table in (CLAIMS, *CLAIMS.parents)}
    assert 0 < len(partial_rows) < len(EXPECTED_NEW_CLAIMS)
    assert find_missing_parents(tables, CLAIMS).filter("child_id > 20").isEmpty()

    load_folder(warehouse, data_dir)
    final_rows = collect_sorted_rows(warehouse.read_appended(CLAIMS))
    assert new_claims(warehouse) == EXPECTED_NEW_CLAIMS
    assert set(partial_rows) < set(final_rows) and len(
        {row[0] for row in final_rows}
    ) == len(final_rows)


def test_restart_reuses_max_id_and_invalid_cell_scans_across_attempts(
    spark, tmp_path, rows_read
):
    stored_claims = make_records(
        "cod_cnes competencia cod_proced cod_cbo", ("007", month(0), "p1", "c1")
    )
    duplicate_lines = ["007,2025-01-01,p1,c1,1,1,,"] * 1000
    files = {
        (1, "claims"): [HEADER, *duplicate_lines],
        (2, "claims"): [HEADER, "007,2025-03-01,p1,c1,,1,,"],
    }
    tables = STORED_TABLES | {
        CLAIMS: stored_claims * 20_000,
        LOAD_LINES: make_line_records(LOAD_LINES, files),
    }
    data_dir = write_data_folder(tmp_path, tables)
    thousands_read = rows_read(lambda: load_restart(spark, data_dir).collect()) // 1000
    # Stored claims are scanned for the max id and the summary. Delivered claims are scanned for
    # headers, cells and invalid cells, then in each of the three attempts for orphans (twice),
    # new keys, code validation and the insert.
    assert divmod(thousands_read, 20) == (2, 3 + 3 * 5)


def test_restart_counts_new_rows_with_invalid_ids_and_reused_branch(spark, tmp_path):
    files = {
        (1, "occupation_codes"): ["cod_cbo,descricao", "c2,new", "c2,again"],
        (1, "short_names"): ["cod_cnes,nome_curto", "007,first of its table"],
    }
    occupations = make_records("id cod_cbo", (-5, "c1"), (-5, "c1"), (None, None))
    tables = {
        OCCUPATIONS: occupations,
        LOAD_LINES: make_line_records(LOAD_LINES, files),
    }
    data_dir = write_data_folder(tmp_path / "in", tables)
    for _ in range(2):
        assert collect_sorted_rows(
            load_restart(spark, data_dir, str(tmp_path / "out"))
        ) == [
            ("occupation_codes", "all", 4, 2, 2, None),
            ("short_names", "all", 1, 1, 1, None),
        ]


def test_code_validation_uses_matching_reference_table_and_skips_nulls(
    spark, data_dir, tmp_path
):
    files = {
        (1, "claims"): [
            HEADER,
            "007,2025-01-01,c1,p1,1,1,,",
            "007,2025-01-01,,c1,1,1,,",
        ]
    }
    warehouse = Warehouse.branch(spark, data_dir)
    violations_df = load_folder(
        warehouse, write_csv_files(tmp_path, files), [CLAIMS]
    ).offences
    assert collect_sorted_rows(
        violations_df, "line_no", "outcome", "column_name", "problem", "raw_value"
    ) == [
        (2, "unknown_code", "cod_cbo", "not in occupation_codes", "p1"),
        (2, "unknown_code", "cod_proced", "not in procedure_codes", "c1"),
        (3, "invalid", "cod_proced", "missing", None),
    ]


def test_orphan_preflight_reports_whether_each_file_can_load(spark, data_dir, tmp_path):
    orphans_df = orphan_preflight(spark, data_dir, tmp_path)
    assert collect_sorted_rows(orphans_df) == [
        (1, "claims", "007", month(2), 3, month(1)),
        (3, "claims", "007", month(3), 1, month(1)),
    ]
    file_status_df = spark.read.parquet(
        get_job_output(spark, tmp_path, "orphan_preflight").current() + "/files"
    )
    assert collect_sorted_rows(
        file_status_df, "delivery_id", "n_pairs_checked", "may_load"
    ) == [
        *[(1, 2, False), (2, 1, True), (3, 2, False)],
        *[(4, 1, True), (5, 1, True), (6, 0, True)],
    ]


def test_corrections_merge_rewrites_only_delivered_months_and_is_idempotent(
    spark, tmp_path
):
    claims = make_records(
        "cod_cnes competencia cod_proced cod_cbo",
        *(("007", month(n), "p1", "c1") for n in (1, 2)),
    )
    files = {
        (1, "claims"): [HEADER, "007,2025-02-01,p1,c1,5,5,,"],
        (2, "claims"): [
            HEADER,
            "007,2025-02-01,p1,c1,8,8,,",
            "007,2025-03-01,p1,c1,9,9,,",
        ],
    }
    data_dir = write_data_folder(
        tmp_path, {CLAIMS: claims, LOAD_LINES: make_line_records(LOAD_LINES, files)}
    )
    expected = [
        (month(1), 1, 1, "kept"),
        (month(2), 8, 2, "updated"),
        (month(3), 9, None, "inserted"),
    ]
    stale_lines = make_line_records(LOAD_LINES, {(1, "claims"): files[1, "claims"]})
    redelivery_dir = write_data_folder(
        tmp_path / "resent", {CLAIMS: claims, LOAD_LINES: stale_lines}
    )
    for input_dir in (data_dir, data_dir, redelivery_dir):
        merged_df = merge_claim_corrections(spark, input_dir, tmp_path / "out")
        assert (
            collect_sorted_rows(
                merged_df, "competencia", "qtd_aprovada", "claim_id", "action"
            )
            == expected
        )
    assert len(list(tmp_path.glob("out/*/*/month=2025-01"))) == 1


def test_corrections_merge_includes_late_arriving_claims_without_partition_rewrite(
    spark, tmp_path
):
    def run_merge(
        dir_name: str, statuses: list[str | None], *lines: str
    ) -> list[tuple]:
        claims = make_records(
            "cod_cnes competencia cod_proced cod_cbo situacao",
            *(("007", month(1), "p1", "c1", status) for status in statuses),
        )
        delivered_lines = make_line_records(
            LOAD_LINES, {(len(statuses), "claims"): [HEADER, *lines]}
        )
        data_dir = write_data_folder(
            tmp_path / dir_name, {CLAIMS: claims, LOAD_LINES: delivered_lines}
        )
        merged_df = merge_claim_corrections(spark, data_dir, tmp_path / "out")
        return collect_sorted_rows(
            merged_df, "situacao", "qtd_aprovada", "claim_id", "action"
        )

    initial_rows = run_merge("first", [""], "007,2025-01-01,p1,c1,5,5,,sent")
    assert initial_rows == [("", 1, 1, "kept"), ("sent", 5, None, "inserted")]
    stored_statuses = ["", "late", None, "sent", "late"]
    expected = [("", 1, 1, "kept"), ("late", 1, 2, "kept"), ("sent", 5, 4, "updated")]
    assert (
        run_merge("second", stored_statuses[:4])
        == run_merge("third", stored_statuses)
        == expected
    )
    assert len(list(tmp_path.glob("out/*/*/month=2025-01"))) == 1
    expected[1] = ("late", 9, 2, "updated")
    assert (
        run_merge("fourth", stored_statuses, "007,2025-01-01,p1,c1,9,9,,late")
        == expected
    )


def test_load_reports_empty_file_and_file_with_uppercase_extension(
    spark, data_dir, tmp_path
):
    delivery_dir = tmp_path / "in box" / "7"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "short_names.csv").touch()
    (delivery_dir / "occupation_codes.CSV").write_text("cod_cbo,descricao\nc7,new")
    report = load_folder(
        Warehouse.branch(spark, data_dir), delivery_dir.parent, WAREHOUSE_TABLES[:3]
    )
    assert collect_sorted_rows(report.files) == [
        (7, "occupation_codes", "loaded", 1, 1, 0),
        (7, "short_names", "loaded", 0, 0, 0),
    ]


@pytest.mark.parametrize("job", [load_reference_tables, load_facilities])
def test_second_load_returns_no_rows(spark, data_dir, tmp_path, job):
    assert [job(spark, data_dir, str(tmp_path)).count() for _ in range(2)] == [1, 0]


def test_monthly_refresh_records_rejected_input_and_is_idempotent(spark, tmp_path):
    extract = [
        "CNES,COMPETÊNCIA,NOME FANTASIA",
        "007,7/2025,July",
        "007,13/2025,no such month",
    ]
    report_lines = make_records(
        "batch_id file_name line_no cnes mes_ano procedimento cbo qtd_apresentada qtd_aprovada",
        (1, "a", 1, "007", "7/2025", "0000000019", "c1", "1.000", "2"),
        (1, "a", 2, "007", "07/2025", "000000001", "c1", "1.000", "2"),
        (1, "a", 3, "TOTAL", None, None, None, "2.000", "4"),
        (2, "a", 1, "007", "7/2025", "000000001", "c1", "1", "1"),
        (2, "b", 1, "007", "7/2025", "000000001", "c1", "1", "1"),
        (3, "a", 1, "007", "8/2025", "000000001", "c1", "1", "1"),
        *(
            (4, "a", n, "007", "1/2025", "000000001", "c1", "2.000.000.000", "1")
            for n in (1, 2)
        ),
    )
    extract_lines = make_line_records(EXTRACT_LINES, {(1, "facilities"): extract})
    data_dir = write_data_folder(
        tmp_path / "in",
        STORED_TABLES | {EXTRACT_LINES: extract_lines, REPORT_LINES: report_lines},
    )
    warehouse = Warehouse.branch(spark, data_dir, str(tmp_path / "warehouse"))

    for n_new in (1, 0):
        totals_df = refresh(warehouse, data_dir).figures.drop("nivel_atencao_efetivo")
        assert collect_sorted_rows(totals_df) == [
            (month(1), 2, 0, 2, 2),
            (month(7), 1, n_new, 2000, 4),
        ]
    run_dir = get_job_output(spark, warehouse.location, "monthly_refresh").current()

    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(f"{run_dir}/{name}"), *columns)

    assert read_output("extract_quarantine", "line_no", "reason") == [
        (3, "unreadable competencia")
    ]
    assert read_output("line_quarantine", "batch_id", "file_name", "line_no") == [
        (1, "a", 3)
    ]
    assert read_output("rejected_batches") == [(2, True, False)]
    assert read_output("load/offences", "delivery_id", "outcome") == [
        (3, "orphan"),
        (4, "invalid"),
    ]
