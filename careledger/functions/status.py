"""Interpret a claim's status (``situacao``). Only the status text is used, never the quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.text import contains_any_phrase

# The payer's status text for a full approval, and for the two ceilings that cause many denials.
FULL_APPROVAL = "APROVADO TOTALMENTE"
PHYSICAL_CEILING = "teto fisico"
FINANCIAL_CEILING = "teto financeiro"

IS_DENIED_SQL = "(situacao IS NOT NULL AND situacao <> '')"


def is_denied() -> Column:
    """Return true if the status is non-empty, even if it is only whitespace. Never null."""
    return F.expr(IS_DENIED_SQL)


def status_or_empty() -> Column:
    """Return the status with null replaced by an empty string, as used in the claim key."""
    return F.coalesce("situacao", F.lit(""))


def denial_reason(reported_status: Column) -> Column:
    """Convert a payer-reported status to a denial reason, which is empty for approved claims."""
    return F.when(reported_status != FULL_APPROVAL, reported_status).otherwise("")


def is_ceiling_denial() -> Column:
    return contains_any_phrase(F.col("situacao"), PHYSICAL_CEILING, FINANCIAL_CEILING)


def denial_cause() -> Column:
    """Classify the status as ``physical_ceiling``, ``financial_ceiling`` or ``other``, in that order."""
    status = F.col("situacao")
    return (
        F.when(contains_any_phrase(status, PHYSICAL_CEILING), "physical_ceiling")
        .when(contains_any_phrase(status, FINANCIAL_CEILING), "financial_ceiling")
        .otherwise("other")
    )
