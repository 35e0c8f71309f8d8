"""Helpers for building small test tables. All names, codes and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careledger.schema import Table
from careledger.sources.tables import table_path
from tests.comparing import ALL_TABLES

RECEIVED_AT = datetime(2025, 8, 1, 12)

_DEFAULTS = {
    "descricao": "name",
    "nome_fantasia": "facility",
    "profissional_nome": "person",
    "natureza": "Consulta",
    "qtd_apresentada": 1,
    "qtd_aprovada": 1,
    "received_at": RECEIVED_AT,
}


def month(number: int, year: int = 2025) -> date:
    """Return the first day of month ``number``, where 1 is January of ``year`` and 13 the next January."""
    return date(year + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, which avoids starting Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_data_folder(folder: Path, tables: Mapping[Table, Sequence[Mapping]]) -> str:
    """Write all tables to ``folder`` as Parquet. IDs start at 1; required fields get defaults."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        defaults = {f.name: _DEFAULTS.get(f.name) for f in table.fields if f.required}
        rows = [
            {**defaults, "id": n, **row}
            for n, row in enumerate(tables.get(table, ()), 1)
        ]
        schema = to_arrow_schema(table.schema.toNullable())
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(folder, table))
    return str(folder)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_line_records(
    table: Table, files: Mapping[tuple[int, str], Sequence[str | None]]
) -> list[dict]:
    """Build one record per line from a mapping of each file's ``(number, label)`` to its lines."""
    return [
        dict(zip((*table.key, "line"), (*file_key, line_no, line)))
        for file_key, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_csv_files(
    folder: Path, files: Mapping[tuple[int, str], Sequence[str | None]]
) -> str:
    """Write ``files``, in the format :func:`make_line_records` takes, to ``NUMBER/LABEL.csv``."""
    for (number, label), lines in files.items():
        path = folder / str(number) / f"{label}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\r\n".join(line or "" for line in lines).encode())
    return str(folder)


def data_files(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of every Parquet and CSV file under ``folder``, for change detection."""
    paths = (
        path for path in Path(folder).rglob("*") if path.suffix in (".parquet", ".csv")
    )
    return {str(path): path.read_bytes() for path in paths if path.is_file()}
