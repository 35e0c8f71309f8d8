"""Tests for delivery and stored table audits, using synthetic rows and hand-computed results."""

from __future__ import annotations

from decimal import Decimal

from careledger.schema import (
    CLAIMS,
    FACILITIES,
    LOAD_LINES,
    OCCUPATIONS,
    PRIMARY_CARE,
    PROCEDURES,
    REPORT_LINES,
    ROSTER,
    RULES,
)
from tests.building import make_line_records, month, make_records

JAN, FEB = month(1), month(2)
KEY_SCHEMA = "cod_cnes string, competencia date, cod_proced string, cod_cbo string"
CLAIM_COLUMNS = "cod_cnes competencia cod_proced cod_cbo situacao"
HEADER = f"{CLAIM_COLUMNS} qtd_apresentada qtd_aprovada val_aprovado".replace(" ", ",")
REPORT_COLUMNS = "batch_id file_name line_no cnes mes_ano procedimento cbo qtd_apresentada qtd_aprovada"
PROCEDURE_CODE = "000000001"

LINKED_TABLES = {
    OCCUPATIONS: make_records("cod_cbo", ("c",), ("unused",)),
    PROCEDURES: make_records("cod_proced", ("p",)),
    FACILITIES: make_records("cod_cnes competencia", ("A", JAN), ("A", month(3))),
    PRIMARY_CARE: make_records("cod_cbo", ("c",), ("C",)),
    RULES: make_records("cod_proced cod_cbo", ("p", "c"), ("p ", "x")),
    ROSTER: make_records(
        "cod_cnes competencia cns cod_cbo", ("A", JAN, "1", "c"), ("A", FEB, "1", "x")
    ),
    CLAIMS: make_records(
        CLAIM_COLUMNS,
        ("A", JAN, "p", "c", None),
        ("A", JAN, "p", "c", None),
        ("B", JAN, "q", "x", ""),
    ),
}


def test_foreign_key_violations(check_job):
    check_job(
        "foreign_key_violations",
        LINKED_TABLES,
        "child_table string, child_id long, parent_table string, code string, competencia date",
        ("primary_care_list", 2, "occupation_codes", "C", None),
        ("care_rules", 2, "procedure_codes", "p ", None),
        ("care_rules", 2, "occupation_codes", "x", None),
        ("roster", 2, "facilities", "A", FEB),
        ("roster", 2, "occupation_codes", "x", None),
        ("claims", 3, "facilities", "B", JAN),
        ("claims", 3, "procedure_codes", "q", None),
        ("claims", 3, "occupation_codes", "x", None),
    )


def test_blocked_deletes(check_job):
    check_job(
        "blocked_deletes",
        LINKED_TABLES,
        """parent_table string, parent_id long, n_listed long, n_rules long, n_roster long,
        n_claims long, is_blocked boolean""",
        ("occupation_codes", 1, 1, 1, 1, 2, True),
        ("occupation_codes", 2, 0, 0, 0, 0, False),
        ("procedure_codes", 1, 0, 1, 0, 2, True),
        ("facilities", 1, 0, 0, 1, 2, True),
        ("facilities", 2, 0, 0, 0, 0, False),
    )


def test_stored_key_conflicts(check_job):
    check_job(
        "stored_key_conflicts",
        LINKED_TABLES
        | {OCCUPATIONS: make_records("cod_cbo", ("c",), ("c ",), ("c",), ("c",))},
        f"""table_name string, {KEY_SCHEMA}, cns string, situacao string, n_rows long, first_id long,
        last_id long""",
        ("occupation_codes", None, None, None, "c", None, None, 3, 1, 4),
        ("claims", "A", JAN, "p", "c", None, None, 2, 1, 2),
    )


def test_double_counted_claims(check_job):
    claims = make_records(
        f"id {CLAIM_COLUMNS} qtd_aprovada val_aprovado",
        (9, "A", JAN, "p", "c", None, 5, Decimal("1.50")),
        (2, "A", JAN, "p", "c", "", 100, Decimal("9.00")),
        (4, "A", JAN, "p", "c", None, 7, None),
        (5, "A", JAN, "p", "c", " ", 1, None),
        (6, "A", FEB, "p", "c", "x", 1, Decimal("9.00")),
        (7, "A", FEB, "p", "c", "x", 1, None),
    )
    check_job(
        "double_counted_claims",
        {CLAIMS: claims},
        f"""{KEY_SCHEMA}, situacao string, kept_id long, extra_ids array<long>, extra_qtd_aprovada long,
        extra_val_aprovado decimal(22, 2)""",
        ("A", JAN, "p", "c", "", 2, [4, 9], 12, Decimal("1.50")),
        ("A", FEB, "p", "c", "x", 6, [7], 1, None),
    )


def test_duplicate_keys(check_job):
    files = {
        (2, "claims"): [HEADER, "A,2025-01-01,p,c,,40,1,", "A,2025-01-01,p,c,,41,1,"],
        (1, "claims"): [
            HEADER,
            "A,2025-01-01,p,c,,unreadable,1,",
            "A,2025-01-01,p,c,,40h,1,",
            "A,2025-01-01,p,c, ,40,1,",
        ],
        (1, "short_names"): ["cod_cnes,nome_curto", "A,x", "A,x", "a,x"],
        (1, "no_such_table"): ["cod_cnes", "A", "A"],
    }
    check_job(
        "duplicate_keys",
        {LOAD_LINES: make_line_records(LOAD_LINES, files)},
        f"""target string, delivery_id long, line_no long, {KEY_SCHEMA}, cns string, situacao string,
        n_rows long, n_deliveries long, n_versions long""",
        ("claims", 1, 3, "A", JAN, "p", "c", None, "", 3, 2, 2),
        ("short_names", 1, 2, "A", None, None, None, None, None, 2, 1, 1),
    )


def test_lost_corrections(check_job):
    claims = make_records(
        f"{CLAIM_COLUMNS} qtd_aprovada val_aprovado",
        ("A", JAN, "p", "c", "", 1, Decimal("2.00")),
        ("A", JAN, "p", "c", "", 4, Decimal("2.50")),
        ("B", JAN, "p", "c", None, 1, None),
    )
    lines = [
        HEADER,
        "A,2025-01-01,p,c,,1,1,2.00",
        "A,2025-01-01,p,c,,1,4,2.50",
        "A,2025-01-01,p,c,,3,1,",
        "A,2025-01-01,p,c,,,9,",
        "B,2025-01-01,p,c,,9,9,",
    ]
    check_job(
        "lost_corrections",
        {
            CLAIMS: claims,
            LOAD_LINES: make_line_records(LOAD_LINES, {(7, "claims"): lines}),
        },
        """delivery_id long, line_no long, claim_id long, changed array<string>,
        qtd_aprovada_change long, val_aprovado_change decimal(13, 2)""",
        (7, 3, 1, ["qtd_aprovada", "val_aprovado"], 3, Decimal("0.50")),
        (7, 4, 1, ["qtd_apresentada", "val_aprovado"], 0, None),
    )


def test_report_batch_guards(check_job):
    lines = make_records(
        REPORT_COLUMNS,
        (1, "a", 1, "A", "7/2025", PROCEDURE_CODE, "c", "1", "1"),
        (1, "a", 2, "A", "07/2025", PROCEDURE_CODE, "c", "1", "1"),
        (1, "b", 1, "A", "8/2025", PROCEDURE_CODE, "c", "1", "unreadable"),
        (2, "a", 1, "A", "7/2025", PROCEDURE_CODE, "c", "1", "1"),
        (2, "Z", 1, " A ", "8/2025", PROCEDURE_CODE, "c", "1", "1"),
        (2, "Z", 2, "B", "7/2025", PROCEDURE_CODE, "c", "1", "1"),
    )
    check_job(
        "report_batch_guards",
        {REPORT_LINES: lines},
        "batch_id long, guard string, offender string, files array<string>, n_lines long",
        (2, "facility_in_many_files", "A", ["Z", "a"], 2),
        (2, "mixed_months", "2025-07", ["Z", "a"], 2),
        (2, "mixed_months", "2025-08", ["Z"], 1),
    )


def test_report_reconciliation(check_job):
    lines = make_records(
        REPORT_COLUMNS,
        (1, "a", 1, "A", "1/2025", PROCEDURE_CODE, "same", "9", "9"),
        (2, "a", 1, "A", "1/2025", PROCEDURE_CODE, "same", "2", "2"),
        (2, "a", 2, "A", "1/2025", PROCEDURE_CODE, "other", "1", "0"),
        (2, "a", 3, "A", "1/2025", PROCEDURE_CODE, "new", "5", "4"),
        (2, "b", 1, "B", "1/2025", PROCEDURE_CODE, "same", "1", "1"),
    )
    claims = make_records(
        CLAIM_COLUMNS,
        ("A", JAN, PROCEDURE_CODE, "same", ""),
        ("A", JAN, PROCEDURE_CODE, "same", None),
        ("A", JAN, PROCEDURE_CODE, "other", ""),
        ("A", JAN, PROCEDURE_CODE, "gone", ""),
        ("A", FEB, PROCEDURE_CODE, "gone", ""),
    )
    check_job(
        "report_reconciliation",
        {REPORT_LINES: lines, CLAIMS: claims},
        f"""{KEY_SCHEMA}, situacao string, finding string, report_apresentada long, report_aprovada long,
        stored_apresentada long, stored_aprovada long""",
        ("A", JAN, PROCEDURE_CODE, "other", "", "different", 1, 0, 1, 1),
        ("A", JAN, PROCEDURE_CODE, "new", "", "only_report", 5, 4, None, None),
        ("A", JAN, PROCEDURE_CODE, "gone", "", "only_stored", None, None, 1, 1),
    )
