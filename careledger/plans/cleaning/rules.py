"""Clean the manually maintained draft rules into load-ready rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.care_level import intrinsic_level
from careledger.functions.text import is_filled
from careledger.operators.dedup import first_per_key
from careledger.operators.joins import anti_join
from careledger.plans.cleaning.results import CleaningResult
from careledger.schema import PAIR_KEY, RULE_DRAFTS, RULES, SERVICE_KINDS
from careledger.sources.tables import read_table
from careledger.sources.versions import get_job_output

# Legacy service kind names that drafts still use, mapped to their current names.
SERVICE_KIND_RENAMES = {
    "Exame de Imagem": "Exame de Imagem / Diagnóstico",
    "Teste Rápido": "Testes Rápidos e POCT",
    "OPME": "Materiais e OPMEs",
}


def clean_rule_drafts(
    drafts: DataFrame, renamed_kinds: Mapping[str, str] = SERVICE_KIND_RENAMES
) -> CleaningResult:
    """Keep the first valid draft line per procedure-occupation pair and derive its care level."""
    validation_error = (
        F.when(~is_filled(F.col("cod_proced")), "missing cod_proced")
        .when(~is_filled(F.col("cod_cbo")), "missing cod_cbo")
        .when(F.col("natureza").isNull(), "missing natureza")
        .when(~F.col("natureza").isin(*SERVICE_KINDS), "unknown natureza")
    )
    validated = drafts.replace(dict(renamed_kinds), subset="natureza").withColumn(
        "flaw", validation_error
    )
    valid_drafts = validated.filter("flaw IS NULL")
    classified = valid_drafts.withColumn("nivel_atencao", intrinsic_level())
    rules = first_per_key(
        classified.select("line_no", *RULES.data_columns), PAIR_KEY, ["line_no"]
    )

    retained_lines = valid_drafts.groupBy(*PAIR_KEY).agg(
        F.min("line_no").alias("line_no")
    )
    dropped = anti_join(validated, retained_lines, ["line_no"]).select(
        *drafts.columns, F.coalesce("flaw", F.lit("repeated pair")).alias("reason")
    )
    return CleaningResult(RULES, rules.drop("line_no"), dropped)


def clean_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    renamed_kinds: Mapping[str, str] = SERVICE_KIND_RENAMES,
) -> DataFrame:
    """Build load-ready rules: rename legacy service kinds, derive levels and drop descriptions."""
    cleaned = clean_rule_drafts(read_table(spark, data_dir, RULE_DRAFTS), renamed_kinds)
    cleaned.save(get_job_output(spark, output_dir, "clean_rules"))
    return cleaned.rows
