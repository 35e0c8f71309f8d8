"""Tests for facility and staff reports, using synthetic rows and hand-computed expected results."""

from __future__ import annotations

from careledger.schema import CLAIMS, FACILITIES, ROSTER
from tests.building import month, make_records

JAN, FEB, MAR, APR, MAY = map(month, range(1, 6))
STAFF_ASSIGNMENT_COLUMNS = "cod_cnes competencia cns cod_cbo"

CLINIC_TABLES = {
    FACILITIES: make_records(
        "cod_cnes competencia nome_fantasia status",
        ("A", JAN, "Clinic", "ATIVO"),
        ("B", JAN, "Idle", None),
    ),
    ROSTER: make_records(
        f"{STAFF_ASSIGNMENT_COLUMNS} ch_ambulatorial_sus",
        ("A", JAN, "1", "nurse", 30),
        ("A", JAN, "2", "nurse", 10),
        ("A", JAN, "1", "clerk", None),
        ("A", MAR, "1", "nurse", 5),
    ),
    CLAIMS: make_records(
        "cod_cnes competencia cod_cbo qtd_apresentada qtd_aprovada",
        ("A", JAN, "nurse", 60, 50),
        ("A", JAN, "nurse", 60, 50),
        ("A", JAN, "clerk", 1, 1),
        ("A", FEB, "nurse", 3, 2),
    ),
}


def test_same_month_join(check_job):
    check_job(
        "same_month_join",
        CLINIC_TABLES,
        """cod_cnes string, competencia date, nome_fantasia string, status string, n_claims long,
        qtd_apresentada long, qtd_aprovada long, n_posts long, n_people long,
        outpatient_hours long""",
        ("A", JAN, "Clinic", "ATIVO", 3, 121, 101, 3, 2, 40),
        ("A", FEB, None, None, 1, 3, 2, 0, 0, 0),
        ("A", MAR, None, None, 0, 0, 0, 1, 1, 5),
        ("B", JAN, "Idle", None, 0, 0, 0, 0, 0, 0),
    )


def test_staff_productivity(check_job):
    check_job(
        "staff_productivity",
        CLINIC_TABLES,
        """cod_cnes string, competencia date, cod_cbo string, n_people long, weekly_hours long,
        qtd_aprovada long, per_weekly_hour double, finding string""",
        ("A", JAN, "nurse", 2, 40, 100, 2.5, "both"),
        ("A", JAN, "clerk", 1, 0, 1, None, "both"),
        ("A", FEB, "nurse", 0, 0, 2, None, "no_staff"),
        ("A", MAR, "nurse", 1, 5, 0, 0.0, "no_claims"),
    )


def test_team_directory(check_job):
    roster = make_records(
        f"{STAFF_ASSIGNMENT_COLUMNS} ch_ambulatorial_sus equipe_ine equipe_nome equipe_tipo",
        ("A", JAN, "1", "nurse", 30, "t1", "south", "MULTI"),
        ("A", JAN, "2", "nurse", None, "t1", "south", "BUCAL"),
        ("A", JAN, "1", "clerk", 4, "t1", "South", None),
        ("A", JAN, "3", "nurse", None, "t2", None, None),
        ("A", JAN, "4", "nurse", 9, None, "no code", None),
    )
    check_job(
        "team_directory",
        {ROSTER: roster},
        """cod_cnes string, competencia date, equipe_ine string, equipe_nome string,
        equipe_tipo string, n_people long, outpatient_hours long,
        occupations array<struct<cod_cbo: string, n_people: long>>""",
        ("A", JAN, "t1", "south", "BUCAL", 2, 34, [("clerk", 1), ("nurse", 2)]),
        ("A", JAN, "t2", None, None, 1, 0, [("nurse", 1)]),
    )


def test_overbooked_staff(check_job):
    roster = make_records(
        f"{STAFF_ASSIGNMENT_COLUMNS} ch_ambulatorial_sus ch_hospitalar_sus ch_outros",
        ("a", JAN, "1", "nurse", 20, None, 1),
        ("a", JAN, "1", "clerk", 20, None, None),
        ("B", JAN, "1", "nurse", None, 20, None),
        ("a", FEB, "1", "nurse", 20, 20, 20),
        ("a", JAN, "2", "nurse", 2**31 - 1, 1, None),
    )
    check_job(
        "overbooked_staff",
        {ROSTER: roster},
        "cns string, competencia date, weekly_hours long, n_posts long, facilities array<string>",
        ("1", JAN, 61, 3, ["B", "a"]),
        ("2", JAN, 2**31, 1, ["a"]),
    )


def test_staff_turnover(check_job):
    roster = make_records(
        STAFF_ASSIGNMENT_COLUMNS,
        *(("A", JAN, staff_id, "nurse") for staff_id in "1234"),
        *(("A", FEB, staff_id, "clerk") for staff_id in "12356"),
        ("A", FEB, "1", "nurse"),
        ("A", APR, "9", "nurse"),
    )
    check_job(
        "staff_turnover",
        {ROSTER: roster},
        """cod_cnes string, competencia date, n_joined long, n_left long, n_stayed long,
        leave_rate double""",
        ("A", FEB, 2, 1, 3, 0.25),
    )


def test_staff_spells(check_job):
    roster = make_records(
        STAFF_ASSIGNMENT_COLUMNS,
        *(("A", month(n), "1", "nurse") for n in (0, 1, 1, 4, 5)),
        ("A", FEB, "1", "clerk"),
    )
    check_job(
        "staff_spells",
        {ROSTER: roster},
        """cns string, cod_cnes string, cod_cbo string, first_month date, last_month date,
        n_months int, months_away int, is_open boolean""",
        ("1", "A", "nurse", month(0), JAN, 2, None, False),
        ("1", "A", "nurse", APR, MAY, 2, 2, True),
        ("1", "A", "clerk", FEB, FEB, 1, None, False),
    )


def test_facility_history(check_job):
    snapshots = make_records(
        "cod_cnes competencia nome_fantasia diretor",
        ("A", MAY, "Old", None),
        ("A", JAN, "Old", None),
        ("A", MAR, "Old", None),
        ("A", APR, "New", "someone"),
    )
    null_attributes = (None,) * 5
    changed_columns = ["nome_fantasia", "diretor"]
    check_job(
        "facility_history",
        {FACILITIES: snapshots},
        """cod_cnes string, valid_from date, valid_to date, nome_fantasia string, cnpj string,
        tipo_estabelecimento string, nivel_atencao string, status string, telefone string,
        diretor string, location string, n_snapshots long, changed array<string>""",
        ("A", JAN, APR, "Old", *null_attributes, None, None, 2, []),
        ("A", APR, MAY, "New", *null_attributes, "someone", None, 1, changed_columns),
        ("A", MAY, None, "Old", *null_attributes, None, None, 1, changed_columns),
    )


def test_billing_status_gaps(check_job):
    snapshots = make_records(
        "cod_cnes competencia status",
        ("A", JAN, "ATIVO"),
        ("A", MAR, "DESATIVADO"),
        ("starts late", JAN, "ATIVO"),
        ("odd status", JAN, "ativo"),
    )
    claims = make_records(
        "cod_cnes competencia",
        *(("A", claim_month) for claim_month in (JAN, APR, APR)),
        *(("starts late", claim_month) for claim_month in (FEB, APR)),
        ("odd status", JAN),
        ("unregistered", JAN),
    )
    check_job(
        "billing_status_gaps",
        {FACILITIES: snapshots, CLAIMS: claims},
        """cod_cnes string, competencia date, finding string, snapshot_month date, n_claims long,
        last_billed date""",
        ("A", FEB, "silent", JAN, 0, JAN),
        ("A", APR, "billed_while_closed", MAR, 2, JAN),
    )
