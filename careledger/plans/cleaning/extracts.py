"""Clean registry extracts and manually maintained sheets, keeping only the warehouse columns.

Unlike a delivery, an extract is not rejected because of an invalid row: that row is quarantined and
the rest are processed. Input is an ``extract_lines`` table or CSV files like ``17/facilities.csv``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.parsing import leading_integer, month_slash_year
from careledger.operators.dedup import first_per_key
from careledger.plans.cleaning.results import CleaningResult
from careledger.schema import (
    DATE,
    EXTRACT_LINES,
    FACILITIES,
    INTEGER,
    PRIMARY_CARE,
    ROSTER,
    SHORT_NAMES,
    TEXT,
    Field,
    Table,
)
from careledger.sources.csv_files import read_lines
from careledger.sources.csv_lines import parse_cells_to_columns
from careledger.sources.versions import get_job_output
from careledger.workspace import checkpoint_eagerly

EXTRACT_ORDER = ("extract_id", "line_no")

_PARSERS = {DATE: month_slash_year, INTEGER: leading_integer, TEXT: lambda text: text}


@dataclass(frozen=True)
class ExtractLayout:
    """Target table and column-to-header mapping for one ``kind`` of extract."""

    kind: str
    table: Table
    headers: Mapping[str, str]


# These headers match the registry exports and the manually maintained sheets.
FACILITY_EXTRACT_LAYOUT = ExtractLayout(
    "facilities",
    FACILITIES,
    {
        "cod_cnes": "CNES",
        "competencia": "COMPETÊNCIA",
        "nome_fantasia": "NOME FANTASIA",
        "cnpj": "CNPJ DO ESTABELECIMENTO",
        "tipo_estabelecimento": "TIPO NOVO DO ESTABELECIMENTO",
        "nivel_atencao": "NÍVEL DE ATENÇÃO",
        "status": "STATUS DO ESTABELECIMENTO",
        "telefone": "TELEFONE",
        "diretor": "DIRETOR RESPONSÁVEL",
        "location": "location",
    },
)
ROSTER_EXTRACT_LAYOUT = ExtractLayout(
    "roster",
    ROSTER,
    {
        "cod_cnes": "cnes",
        "competencia": "dt_comp",
        "profissional_nome": "profissional_nome",
        "cns": "profissional_cns",
        "cod_cbo": "profissional_cbo",
        "ch_ambulatorial_sus": "carga_horaria_ambulatorial_sus",
        "ch_hospitalar_sus": "carga_horaria_hospitalar_sus",
        "ch_outros": "carga_horaria_outros",
        "vinculo": "profissional_vinculo",
        "equipe_nome": "equipe_nome",
        "equipe_ine": "equipe_ine",
        "equipe_tipo": "TIPO EQUIPE",
    },
)
NAME_SHEET_LAYOUT = ExtractLayout(
    "names",
    SHORT_NAMES,
    {"cod_cnes": "cnes", "nome_curto": "nome_curto", "nome_oficial": "nome_oficial"},
)
TEAM_SHEET_LAYOUT = ExtractLayout(
    "teams", PRIMARY_CARE, {"cod_cbo": "cod_cbo", "descricao": "descricao"}
)


def clean_extract(lines: DataFrame, layout: ExtractLayout) -> CleaningResult:
    """Rename, parse and validate the columns of one kind of extract, without deduplicating."""
    fields = layout.table.data_fields
    headers = {f"raw_{name}": F.lit(header) for name, header in layout.headers.items()}
    raw_rows = parse_cells_to_columns(
        lines.filter(F.col("kind") == layout.kind), ["extract_id"], headers
    )
    parsed = raw_rows.withColumns(
        {f.name: _PARSERS[f.type](F.col(f"raw_{f.name}")) for f in fields}
    )
    validated = checkpoint_eagerly(
        parsed.withColumn(
            "reason", F.concat_ws("; ", *map(_validation_error, fields))
        ).selectExpr(
            *EXTRACT_ORDER,
            *layout.table.data_columns,
            "reason",
            "IF(reason = '', NULL, line) AS line",
        )
    )
    return CleaningResult(
        layout.table,
        validated.filter("reason = ''").drop("reason", "line"),
        validated.filter("reason <> ''").select(*EXTRACT_ORDER, "reason", "line"),
    )


def listed_occupations(team_rows: DataFrame) -> DataFrame:
    """Deduplicate cleaned team rows by occupation, keeping the minimum description."""
    return team_rows.groupBy("cod_cbo").agg(F.min("descricao").alias("descricao"))


def clean_facility_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build load-ready facility snapshots, keeping deactivated facilities for historical claims."""
    cleaned = clean_extract(
        read_lines(spark, data_dir, EXTRACT_LINES), FACILITY_EXTRACT_LAYOUT
    )
    cleaned.save(
        get_job_output(spark, output_dir, "clean_facility_extract"), EXTRACT_ORDER
    )
    return cleaned.rows


def clean_roster_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build load-ready roster rows, with weekly hours parsed as integers."""
    cleaned = clean_extract(
        read_lines(spark, data_dir, EXTRACT_LINES), ROSTER_EXTRACT_LAYOUT
    )
    cleaned.save(
        get_job_output(spark, output_dir, "clean_roster_extract"), EXTRACT_ORDER
    )
    return cleaned.rows


def extract_short_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the first display name for each facility from the name sheets."""
    cleaned = clean_extract(
        read_lines(spark, data_dir, EXTRACT_LINES), NAME_SHEET_LAYOUT
    )
    names = first_per_key(cleaned.rows, SHORT_NAMES.key, EXTRACT_ORDER).drop(
        *EXTRACT_ORDER
    )
    replace(cleaned, rows=names).save(
        get_job_output(spark, output_dir, "extract_short_names")
    )
    return names


def derive_primary_care_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the occupations in the primary-care team sheets, each with its minimum description."""
    cleaned = clean_extract(
        read_lines(spark, data_dir, EXTRACT_LINES), TEAM_SHEET_LAYOUT
    )
    occupations = listed_occupations(cleaned.rows)
    replace(cleaned, rows=occupations).save(
        get_job_output(spark, output_dir, "derive_primary_care_list")
    )
    return occupations


def _validation_error(field: Field) -> Column:
    has_raw_value = F.col(f"raw_{field.name}").isNotNull()
    parse_error = F.when(
        has_raw_value & F.col(field.name).isNull(), f"unreadable {field.name}"
    )
    return (
        parse_error.when(~has_raw_value, f"missing {field.name}")
        if field.required
        else parse_error
    )
