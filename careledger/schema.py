"""Table definitions: columns, natural keys, parent tables and allowed values.

Readers, validation and loads are all driven by these definitions, so a new column or foreign key
only needs to be added here. Codes are always strings to preserve leading zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
LONG = LongType()
DATE = DateType()
MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)

# Allowed service types for a care rule.
SERVICE_KINDS = (
    "Procedimento",
    "Exame Laboratorial",
    "Exame de Imagem / Diagnóstico",
    "Consulta",
    "Testes Rápidos e POCT",
    "Procedimento Odontológico",
    "Ações Coletivas e Educativas",
    "Ações de Rede e Matriciamento",
    "Acolhimento, Visita e Intervenção Territorial",
    "Materiais e OPMEs",
)

# Allowed care levels for a care rule.
RULE_LEVELS = (
    "APS",
    "ESPECIALIZADA",
    "URGENCIA",
    "HOSPITALAR",
    "APOIO_DIAGNOSTICO",
    "VIGILANCIA",
    "TFD",
    "CONTEXTUAL",
)


@dataclass(frozen=True)
class Field:
    """A column definition. If ``labels`` is set, only those values are allowed."""

    name: str
    type: DataType = TEXT
    required: bool = False
    labels: tuple[str, ...] = ()


ID = Field("id", LONG, required=True)


@dataclass(frozen=True)
class Table:
    """A table definition, with a foreign key to the natural key of each of its ``parents``."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    parents: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_fields(self) -> list[Field]:
        """The fields expected in an input file: all except the surrogate id."""
        return [field for field in self.fields if field != ID]

    @property
    def data_columns(self) -> list[str]:
        return [field.name for field in self.data_fields]

    @property
    def is_monthly(self) -> bool:
        """Whether the key includes the billing month, so the table is partitioned by month."""
        return "competencia" in self.key

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.type, not f.required) for f in self.fields]
        )


_FACILITY = Field("cod_cnes", required=True)
_MONTH = Field("competencia", DATE, required=True)
_PROCEDURE = Field("cod_proced", required=True)
_OCCUPATION = Field("cod_cbo", required=True)
_LINE_NO = Field("line_no", LONG, required=True)
_RECEIVED_AT = Field("received_at", TimestampNTZType(), required=True)

FACILITY_MONTH_KEY = ("cod_cnes", "competencia")
PAIR_KEY = ("cod_proced", "cod_cbo")
QUANTITY_COLUMNS = ("qtd_apresentada", "qtd_aprovada")
AMOUNT_COLUMNS = ("val_apresentado", "val_aprovado")
MEASURE_COLUMNS = (*QUANTITY_COLUMNS, *AMOUNT_COLUMNS)
HOUR_COLUMNS = ("ch_ambulatorial_sus", "ch_hospitalar_sus", "ch_outros")

OCCUPATIONS = Table(
    "occupation_codes",
    (ID, _OCCUPATION, Field("descricao", required=True)),
    key=("cod_cbo",),
)
PROCEDURES = Table(
    "procedure_codes",
    (ID, _PROCEDURE, Field("descricao", required=True)),
    key=("cod_proced",),
)
SHORT_NAMES = Table(
    "short_names",
    (ID, _FACILITY, Field("nome_curto", required=True), Field("nome_oficial")),
    key=("cod_cnes",),
)
PRIMARY_CARE = Table(
    "primary_care_list",
    (ID, _OCCUPATION, Field("descricao")),
    key=("cod_cbo",),
    parents=(OCCUPATIONS,),
)
FACILITIES = Table(
    "facilities",
    (
        ID,
        _FACILITY,
        _MONTH,
        Field("nome_fantasia", required=True),
        Field("cnpj"),
        Field("tipo_estabelecimento"),
        Field("nivel_atencao"),
        Field("status"),
        Field("telefone"),
        Field("diretor"),
        Field("location"),
    ),
    key=FACILITY_MONTH_KEY,
)
RULES = Table(
    "care_rules",
    (
        ID,
        _PROCEDURE,
        _OCCUPATION,
        Field("natureza", required=True, labels=SERVICE_KINDS),
        Field("especialidade"),
        Field("nivel_atencao", required=True, labels=RULE_LEVELS),
    ),
    key=PAIR_KEY,
    parents=(PROCEDURES, OCCUPATIONS),
)
ROSTER = Table(
    "roster",
    (
        ID,
        _FACILITY,
        _MONTH,
        Field("profissional_nome", required=True),
        Field("cns", required=True),
        _OCCUPATION,
        *(Field(name, INTEGER) for name in HOUR_COLUMNS),
        Field("vinculo"),
        Field("equipe_nome"),
        Field("equipe_ine"),
        Field("equipe_tipo"),
    ),
    key=(*FACILITY_MONTH_KEY, "cns", "cod_cbo"),
    parents=(FACILITIES, OCCUPATIONS),
)
# Claims intentionally have no foreign key to the rules: claims without a rule must still load.
CLAIMS = Table(
    "claims",
    (
        ID,
        _FACILITY,
        _MONTH,
        _PROCEDURE,
        _OCCUPATION,
        *(Field(name, INTEGER, required=True) for name in QUANTITY_COLUMNS),
        *(Field(name, MONEY) for name in AMOUNT_COLUMNS),
        Field("situacao"),
    ),
    key=(*FACILITY_MONTH_KEY, *PAIR_KEY, "situacao"),
    parents=(FACILITIES, PROCEDURES, OCCUPATIONS),
)

# In load order: parents come before their children.
WAREHOUSE_TABLES = (
    OCCUPATIONS,
    PROCEDURES,
    SHORT_NAMES,
    PRIMARY_CARE,
    FACILITIES,
    RULES,
    ROSTER,
    CLAIMS,
)

# Non-key attributes of a facility snapshot.
FACILITY_DETAIL_COLUMNS = tuple(
    name for name in FACILITIES.data_columns if name not in FACILITY_MONTH_KEY
)

LOAD_LINES = Table(
    "load_lines",
    (
        Field("delivery_id", LONG, required=True),
        Field("target", required=True),
        _LINE_NO,
        _RECEIVED_AT,
        Field("line"),
    ),
    key=("delivery_id", "target", "line_no"),
)
EXTRACT_LINES = Table(
    "extract_lines",
    (
        Field("extract_id", LONG, required=True),
        Field("kind", required=True),
        _LINE_NO,
        _RECEIVED_AT,
        Field("line"),
    ),
    key=("extract_id", "kind", "line_no"),
)
REPORT_LINES = Table(
    "report_lines",
    (
        Field("batch_id", LONG, required=True),
        Field("file_name", required=True),
        _LINE_NO,
        _RECEIVED_AT,
        *(
            Field(name)
            for name in (
                "cnes",
                "mes_ano",
                "procedimento",
                "cbo",
                *MEASURE_COLUMNS,
                "situacao",
            )
        ),
    ),
    key=("batch_id", "file_name", "line_no"),
)
RULE_DRAFTS = Table(
    "rule_drafts",
    (
        _LINE_NO,
        Field("cod_proced"),
        Field("cod_cbo"),
        Field("descricao"),
        Field("natureza"),
        Field("especialidade"),
        Field("nivel_atencao"),
    ),
    key=("line_no",),
)
# Rows that bypassed the loader. Has every warehouse column, null where the row's table lacks it.
UNCHECKED_ROWS = Table(
    "unchecked_rows",
    (
        ID,
        Field("table_name", required=True),
        *dict.fromkeys(
            Field(f.name, f.type) for t in WAREHOUSE_TABLES for f in t.data_fields
        ),
    ),
    key=("id",),
)


def get_child_tables(parent: Table) -> list[Table]:
    """Return the warehouse tables with a foreign key to ``parent``, in load order."""
    return [table for table in WAREHOUSE_TABLES if parent in table.parents]
