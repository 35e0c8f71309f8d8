"""Expressions for classifying claims by care level.

The rule for the procedure and occupation takes precedence. The facility's level (the facility
floor) is only a fallback for claims that match no rule. Both steps are defined as SQL strings so
that the published SQL views and the DataFrame jobs can share them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.text import contains_any_phrase, contains_word

PRIMARY = "APS"
SPECIALISED = "ESPECIALIZADA"
HOSPITAL = "HOSPITALAR"
CONTEXTUAL = "CONTEXTUAL"
UNCLASSIFIED = "NÃO CLASSIFICADO"
MANUAL_REVIEW = "REVISAO MANUAL"

# Substrings of the facility registry's free-text list of care levels. Matching is case-sensitive.
BASIC_CARE_MARKER = "01 ATENCAO BASICA"
HOSPITAL_MARKER = "HOSPITALAR"
MEDIUM_COMPLEXITY_MARKER = "02"
HIGH_COMPLEXITY_MARKER = "04"
NOT_APPLICABLE_MARKER = "NAO SE APLICA"

# Values that determine a rule's level regardless of facility: service type, specialty, or keywords
# in the procedure name. Keyword matching ignores case and accents.
DIAGNOSTIC_KINDS = ("Exame Laboratorial", "Exame de Imagem / Diagnóstico")
SURVEILLANCE_SPECIALTY = "Vigilância Sanitária"
TRAVEL_SPECIALTY = "TFD"
URGENT_PHRASES = ("urgencia", "pronto atend")
URGENT_WORD = "upa"

# Care level derived from ``rule_level`` and ``is_listed``; null if no rule matched.
PAIR_LEVEL_SQL = f"""CASE
    WHEN rule_level = '{CONTEXTUAL}' THEN IF(is_listed, '{PRIMARY}', '{SPECIALISED}')
    ELSE rule_level
END"""

# Fallback care level derived from a facility snapshot's ``nivel_atencao`` text; never null.
FACILITY_FLOOR_SQL = f"""CASE
    WHEN contains(nivel_atencao, '{BASIC_CARE_MARKER}') THEN '{PRIMARY}'
    WHEN contains(nivel_atencao, '{HOSPITAL_MARKER}') THEN '{HOSPITAL}'
    WHEN contains(nivel_atencao, '{MEDIUM_COMPLEXITY_MARKER}')
      OR contains(nivel_atencao, '{HIGH_COMPLEXITY_MARKER}') THEN '{SPECIALISED}'
    ELSE '{UNCLASSIFIED}'
END"""


def pair_level() -> Column:
    """Return the rule's care level. Contextual rules are primary care only for listed occupations."""
    return F.expr(PAIR_LEVEL_SQL)


def facility_floor() -> Column:
    """Return a facility snapshot's fallback care level.

    The order of precedence is basic care, hospital, then medium or high complexity.
    """
    return F.expr(FACILITY_FLOOR_SQL)


def floor_or_review() -> Column:
    """Return the facility's fallback level, or manual review if it is unclassified and marked not applicable."""
    fallback_level = facility_floor()
    is_not_applicable = F.col("nivel_atencao").contains(NOT_APPLICABLE_MARKER)
    return F.when(
        (fallback_level == UNCLASSIFIED) & is_not_applicable, MANUAL_REVIEW
    ).otherwise(fallback_level)


def intrinsic_level() -> Column:
    """Derive a draft rule's care level from its service type, specialty and description.

    Falls back to the manually assigned level, then to ``CONTEXTUAL``.
    """
    specialty = F.col("especialidade")
    description = F.col("descricao")
    manual_level = F.col("nivel_atencao")
    is_urgent = contains_any_phrase(description, *URGENT_PHRASES) | contains_word(
        description, URGENT_WORD
    )
    return (
        F.when(F.col("natureza").isin(*DIAGNOSTIC_KINDS), "APOIO_DIAGNOSTICO")
        .when(specialty == SURVEILLANCE_SPECIALTY, "VIGILANCIA")
        .when(specialty == TRAVEL_SPECIALTY, "TFD")
        .when(is_urgent, "URGENCIA")
        .when(manual_level.isin(PRIMARY, SPECIALISED, HOSPITAL), manual_level)
        .otherwise(CONTEXTUAL)
    )
