"""Tests for care level reports, using synthetic rows and hand-computed results."""

from __future__ import annotations

from careledger.schema import (
    CLAIMS,
    FACILITIES,
    OCCUPATIONS,
    PRIMARY_CARE,
    PROCEDURES,
    ROSTER,
    RULE_DRAFTS,
    RULES,
    SHORT_NAMES,
)
from tests.building import month, make_records

JAN, FEB = month(1), month(2)
UNCLASSIFIED_LEVEL = "NÃO CLASSIFICADO"

# In id order, the claims are URGENCIA, APS, ESPECIALIZADA, HOSPITALAR, unclassified and unpublished.
SAMPLE_TABLES = {
    FACILITIES: make_records(
        "cod_cnes competencia nome_fantasia tipo_estabelecimento nivel_atencao",
        ("A", JAN, "General", "hospital", "HOSPITALAR"),
        ("B", FEB, "Corner", None, None),
    ),
    PROCEDURES: make_records(
        "cod_proced descricao", ("fixed", "Na UPA"), ("open", "Terapia ocupacional")
    ),
    OCCUPATIONS: make_records("cod_cbo descricao", ("nurse", "Nurse")),
    PRIMARY_CARE: make_records("cod_cbo", ("nurse",)),
    RULES: make_records(
        "cod_proced cod_cbo natureza nivel_atencao",
        ("fixed", "nurse", "Consulta", "URGENCIA"),
        ("open", "nurse", "Consulta", "CONTEXTUAL"),
        ("open", "surgeon", "Exame Laboratorial", "CONTEXTUAL"),
        ("unbilled", "nurse", "Consulta", "TFD"),
    ),
    CLAIMS: make_records(
        "cod_cnes competencia cod_proced cod_cbo qtd_apresentada qtd_aprovada situacao",
        ("A", JAN, "fixed", "nurse", 1, 1, ""),
        ("A", JAN, "open", "nurse", 4, 3, " "),
        ("A", JAN, "open", "surgeon", 4, 4, None),
        ("A", FEB, "odd", "nurse", 8, 0, "denied"),
        ("B", FEB, "odd", "nurse", 16, 0, ""),
        ("B", JAN, "odd", "nurse", 32, 32, ""),
    ),
}


def test_classification_coverage(check_job):
    check_job(
        "classification_coverage",
        SAMPLE_TABLES,
        """competencia date, step string, n_claims long, qtd_apresentada long, n_pairs long,
        n_older_snapshot long""",
        (JAN, "fixed_rule", 1, 1, 1, 0),
        (JAN, "contextual_listed", 1, 4, 1, 0),
        (JAN, "contextual_unlisted", 1, 4, 1, 0),
        (JAN, "dropped", 1, 32, 1, 0),
        (FEB, "facility_floor", 1, 8, 1, 1),
        (FEB, "unclassified", 1, 16, 1, 0),
    )


def test_unmapped_pairs(check_job):
    check_job(
        "unmapped_pairs",
        SAMPLE_TABLES,
        """cod_proced string, cod_cbo string, desc_procedimento string, desc_cbo string,
        n_claims long, n_denied long, n_facilities long, qtd_apresentada long, last_month date""",
        ("odd", "nurse", None, "Nurse", 3, 1, 2, 56, FEB),
    )


def test_rule_level_audit(check_job):
    check_job(
        "rule_level_audit",
        SAMPLE_TABLES,
        """cod_proced string, cod_cbo string, nivel_atencao string, derived_level string,
        is_stale boolean, n_claims long, qtd_aprovada long""",
        ("fixed", "nurse", "URGENCIA", "URGENCIA", False, 1, 1),
        ("open", "nurse", "CONTEXTUAL", "CONTEXTUAL", False, 1, 3),
        ("open", "surgeon", "CONTEXTUAL", "APOIO_DIAGNOSTICO", True, 1, 4),
    )


def test_frequent_pairs(check_job):
    pairs = (
        [("fixed", "nurse")] * 9_993 + [("odd", "nurse")] * 5 + [("open", "nurse")] * 2
    )
    check_job(
        "frequent_pairs",
        SAMPLE_TABLES | {CLAIMS: make_records("cod_proced cod_cbo", *pairs)},
        "cod_proced string, cod_cbo string, n_claims long, nivel_atencao string",
        ("fixed", "nurse", 9_993, "URGENCIA"),
        ("odd", "nurse", 5, None),
    )


def test_reclassify_by_monthly_list(check_job):
    roster = make_records(
        "cod_cnes competencia cns cod_cbo equipe_tipo",
        ("Z", JAN, "1", "surgeon", "BUCAL"),
        ("A", JAN, "2", "nurse", "familia"),
        ("A", FEB, "2", "nurse", "FAMILIA"),
    )
    check_job(
        "reclassify_by_monthly_list",
        SAMPLE_TABLES | {ROSTER: roster},
        """id long, cod_cnes string, competencia date, cod_cbo string, qtd_aprovada int,
        nivel_atencao_efetivo string, nivel_mensal string""",
        (2, "A", JAN, "nurse", 3, "APS", "ESPECIALIZADA"),
        (3, "A", JAN, "surgeon", 4, "ESPECIALIZADA", "APS"),
    )


def test_rule_change_impact(check_job):
    drafts = make_records(
        "line_no cod_proced cod_cbo natureza nivel_atencao",
        (1, "odd", "nurse", "Consulta", None),
        (2, "fixed", "nurse", "OPME", "HOSPITALAR"),
        (3, "open", "nurse", "misspelt", "HOSPITALAR"),
    )
    check_job(
        "rule_change_impact",
        SAMPLE_TABLES | {RULE_DRAFTS: drafts},
        """competencia date, old_level string, new_level string, n_claims long, n_facilities long,
        qtd_aprovada long""",
        (JAN, "URGENCIA", "HOSPITALAR", 1, 1, 1),
        (JAN, "APS", "APS", 1, 1, 3),
        (JAN, "ESPECIALIZADA", "ESPECIALIZADA", 1, 1, 4),
        (FEB, "HOSPITALAR", "APS", 1, 1, 0),
        (FEB, UNCLASSIFIED_LEVEL, "APS", 1, 1, 0),
    )


def test_care_level_by_month(check_job):
    check_job(
        "care_level_by_month",
        SAMPLE_TABLES,
        """competencia date, nivel_atencao_efetivo string, n_claims long, n_denied long,
        n_facilities long, qtd_apresentada long, qtd_aprovada long, month_share double""",
        (JAN, "URGENCIA", 1, 0, 1, 1, 1, 0.125),
        (JAN, "APS", 1, 1, 1, 4, 3, 0.375),
        (JAN, "ESPECIALIZADA", 1, 0, 1, 4, 4, 0.5),
        (FEB, "HOSPITALAR", 1, 1, 1, 8, 0, None),
        (FEB, UNCLASSIFIED_LEVEL, 1, 0, 1, 16, 0, None),
    )


def test_production_cube(check_job):
    """Two claims have the same month and a null natureza, but differ in facility type and level."""
    first_metrics = (1, 1, 8, 0)
    second_metrics = (1, 1, 16, 0)
    total_metrics = (2, 2, 24, 0)
    by_type_and_level = [
        (0, "hospital", "HOSPITALAR", first_metrics),
        (0, None, UNCLASSIFIED_LEVEL, second_metrics),
        (2, "hospital", None, first_metrics),
        (2, None, None, second_metrics),
        (4, None, "HOSPITALAR", first_metrics),
        (4, None, UNCLASSIFIED_LEVEL, second_metrics),
        (6, None, None, total_metrics),
    ]
    check_job(
        "production_cube",
        SAMPLE_TABLES | {CLAIMS: SAMPLE_TABLES[CLAIMS][3:]},
        """rolled_up int, competencia date, tipo_estabelecimento string,
        nivel_atencao_efetivo string, natureza string, n_claims long, n_facilities long,
        qtd_apresentada long, qtd_aprovada long""",
        *(
            (
                grouping_id + extra_bits,
                claim_month,
                facility_type,
                level,
                None,
                *metrics,
            )
            for grouping_id, facility_type, level, metrics in by_type_and_level
            for extra_bits, claim_month in [(0, FEB), (1, FEB), (8, None), (9, None)]
        ),
    )


def test_facility_scorecard(check_job):
    extra_snapshots = make_records(
        "cod_cnes competencia nome_fantasia", ("A", month(9), "x"), ("C", JAN, "Tie")
    )
    tied_claims = make_records(
        "cod_cnes competencia cod_proced cod_cbo qtd_aprovada",
        ("C", JAN, "fixed", "nurse", 8),
    )
    check_job(
        "facility_scorecard",
        SAMPLE_TABLES
        | {
            FACILITIES: SAMPLE_TABLES[FACILITIES] + extra_snapshots,
            CLAIMS: SAMPLE_TABLES[CLAIMS] + tied_claims,
        }
        | {SHORT_NAMES: make_records("cod_cnes nome_curto", ("A", "Short"))},
        """cod_cnes string, year int, nome_exibicao string, tipo_estabelecimento string,
        qtd_aprovada long, aps long, especializada long, urgencia long, hospitalar long,
        apoio_diagnostico long, vigilancia long, tfd long, nao_classificado long,
        denial_rate double, type_rank int""",
        ("A", 2025, "Short", None, 8, 3, 4, 1, 0, 0, 0, 0, 0, 0.5, 1),
        ("C", 2025, "Tie", None, 8, 0, 0, 8, 0, 0, 0, 0, 0, 0.0, 1),
        ("B", 2025, "Corner", None, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 3),
    )
