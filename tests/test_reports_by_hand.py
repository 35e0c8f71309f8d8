"""Tests for production and denial reports, using synthetic claims and hand-computed results."""

from __future__ import annotations

from decimal import Decimal as Money
from hashlib import sha256

from careledger.schema import CLAIMS, PROCEDURES, RULES
from tests.building import month, make_records

JAN, FEB = month(1), month(2)


def test_top_procedures(check_job):
    claims = make_records(
        "cod_cnes competencia cod_proced qtd_aprovada",
        ("A", JAN, "z", 4),
        ("A", JAN, "z", 6),
        *(("A", JAN, code, 1) for code in "ihgfedcbaZ"),
        ("A", FEB, "a", 0),
    )
    check_job(
        "top_procedures",
        {
            CLAIMS: claims,
            PROCEDURES: make_records("cod_proced descricao", ("z", "Zed")),
        },
        """cod_cnes string, competencia date, position int, cod_proced string,
        desc_procedimento string, qtd_aprovada long, share double""",
        ("A", JAN, 1, "z", "Zed", 10, 0.5),
        *(
            ("A", JAN, rank, code, None, 1, 0.05)
            for rank, code in enumerate("Zabcdefgh", 2)
        ),
        ("A", FEB, 1, "a", None, 0, None),
    )


def test_specialty_trends(check_job):
    claims = make_records(
        "cod_cnes competencia cod_proced cod_cbo qtd_aprovada",
        ("A", JAN, "p", "c", 2),
        ("A", JAN.replace(day=20), "p", "c", 3),
        ("A", month(13), "p", "c", 7),
        ("A", FEB, "no specialty", "c", 1),
        ("A", FEB, "no rule", "c", 1),
    )
    rules = make_records(
        "cod_proced cod_cbo especialidade",
        ("p", "c", "Eyes"),
        ("no specialty", "c", None),
    )
    check_job(
        "specialty_trends",
        {CLAIMS: claims, RULES: rules},
        """cod_cnes string, especialidade string, competencia date, qtd_aprovada long,
        previous_month long, previous_year long, trailing_12 long""",
        ("A", "Eyes", JAN, 5, None, None, 5),
        ("A", "Eyes", FEB, 0, 5, None, 5),
        *(("A", "Eyes", month(n), 0, 0, None, 5) for n in range(3, 13)),
        ("A", "Eyes", month(13), 7, 0, 5, 7),
        ("A", "SEM ESPECIALIDADE", FEB, 2, None, None, 2),
    )


def test_denials_by_reason(check_job):
    claims = make_records(
        "cod_cnes competencia situacao qtd_apresentada qtd_aprovada",
        ("A", JAN, "TETO FÍSICO", 5, 1),
        ("A", JAN, "TETO FÍSICO", 2, 0),
        ("A", JAN, "teto financeiro e teto fisico", 1, 1),
        ("A", JAN, "Teto Financeiro", 1, 3),
        ("A", JAN, " ", 1, 0),
        ("A", JAN, "", 9, 0),
        ("A", JAN, None, 9, 0),
    )
    check_job(
        "denials_by_reason",
        {CLAIMS: claims},
        """competencia date, cod_cnes string, situacao string, cause string, n_claims long,
        qtd_apresentada long, qtd_aprovada long, qtd_denied long""",
        (JAN, "A", "TETO FÍSICO", "physical_ceiling", 2, 7, 1, 6),
        (JAN, "A", "teto financeiro e teto fisico", "physical_ceiling", 1, 1, 1, 0),
        (JAN, "A", "Teto Financeiro", "financial_ceiling", 1, 1, 3, -2),
        (JAN, "A", " ", "other", 1, 1, 0, 1),
    )


def test_ceiling_streaks(check_job):
    claims = make_records(
        "cod_cnes competencia situacao qtd_apresentada",
        *(("A", month(n), "teto físico", 3) for n in (0, 1, 2, 2, 4, 5)),
        ("A", month(3), "another reason", 3),
        *(("B", month(n), "TETO FINANCEIRO", 2) for n in (3, 5)),
        ("B", month(4), "teto fisico", 2),
    )
    check_job(
        "ceiling_streaks",
        {CLAIMS: claims},
        """cod_cnes string, first_month date, last_month date, n_months int, n_claims long,
        qtd_denied long, is_ongoing boolean""",
        ("A", month(0), FEB, 3, 4, 8, False),
        ("B", month(3), month(5), 3, 3, 3, True),
    )


def test_financial_losses(check_job):
    claims = make_records(
        "cod_cnes competencia val_apresentado val_aprovado",
        ("a", JAN, Money(3), Money(2)),
        ("a", FEB, Money(1), Money(5)),
        ("B", JAN, Money(1), Money(0)),
        ("C", JAN, Money("2.50"), Money("0.50")),
        ("C", JAN, Money(99), None),
        ("C", month(0), None, None),
    )
    check_job(
        "financial_losses",
        {CLAIMS: claims},
        """year int, cod_cnes string, n_unpriced long, val_apresentado decimal(22, 2),
        val_aprovado decimal(22, 2), val_lost decimal(22, 2), position long,
        running_share double""",
        (2025, "C", 1, Money("2.50"), Money("0.50"), Money(2), 1, 0.5),
        (2025, "B", 0, Money(1), Money(0), Money(1), 2, 0.75),
        (2025, "a", 0, Money(4), Money(7), Money(1), 3, 1.0),
        (2024, "C", 1, Money(0), Money(0), Money(0), 1, None),
    )


def test_denial_audit_sample(check_job):
    claims = make_records(
        "cod_cnes competencia cod_proced cod_cbo situacao",
        *[("A", JAN, "p", "c", "no")] * 41,
        ("A", month(0), "p", "c", " "),
        ("A", JAN, "p", "c", ""),
        ("B", JAN, "p", "c", None),
    )
    sampled_ids = sorted(
        range(1, 42), key=lambda n: sha256(f"audit:{n}".encode()).hexdigest()
    )[:3]
    check_job(
        "denial_audit_sample",
        {CLAIMS: claims},
        """id long, cod_cnes string, competencia date, cod_proced string, cod_cbo string,
        situacao string, n_stratum long, weight double""",
        *((claim_id, "A", JAN, "p", "c", "no", 41, 41 / 3) for claim_id in sampled_ids),
        (42, "A", month(0), "p", "c", " ", 1, 1.0),
    )


def test_unit_price_outliers(check_job):
    """Procedure p has unit prices 0.99, 1, 3, 4, 9 and 9.01; q has too few claims to compare."""
    amounts_and_quantities = [
        ("0.99", 1),
        ("1", 1),
        ("6", 2),
        ("4", 1),
        ("9", 1),
        ("18.01", 2),
        ("0", 1),
        ("99", 0),
    ]
    claims = make_records(
        "cod_cnes competencia cod_proced val_apresentado qtd_apresentada",
        *(
            ("A", JAN, "p", Money(amount), quantity)
            for amount, quantity in amounts_and_quantities
        ),
        *(("A", JAN, "q", Money(amount), 1) for amount in (1, 1, 1, 50)),
        ("A", month(0), "q", Money(1), 1),
    )
    check_job(
        "unit_price_outliers",
        {CLAIMS: claims},
        """id long, cod_cnes string, competencia date, cod_proced string,
        unit_price decimal(12, 2), median_price decimal(12, 2), n_compared long""",
        (1, "A", JAN, "p", Money("0.99"), Money(3), 6),
        (6, "A", JAN, "p", Money("9.01"), Money(3), 6),
    )


def test_volume_anomalies(check_job):
    volumes = {"A": [7, 8, 10, 10, 10, 10, 11, 11, 11, 11, 13, 14], "B": [6] + [5] * 11}
    volumes["too few months"] = [99] + [5] * 10
    claims = make_records(
        "cod_cnes competencia qtd_apresentada",
        *(
            (code, month(n), v)
            for code, series in volumes.items()
            for n, v in enumerate(series, 1)
        ),
    )
    check_job(
        "volume_anomalies",
        {CLAIMS: claims},
        """cod_cnes string, competencia date, qtd_apresentada long, median double,
        deviation double, direction string""",
        ("A", JAN, 7, 10.5, 0.5, "low"),
        ("A", month(12), 14, 10.5, 0.5, "high"),
        ("B", JAN, 6, 5.0, 0.0, "high"),
    )
