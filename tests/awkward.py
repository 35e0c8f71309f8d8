"""Generate a small data set of the edge cases that the table schemas allow.

It covers month values that are not the first of the month, extreme numbers, empty codes, unusual
whitespace, embedded line breaks, malformed quoting, and coordinates at the poles and on the date
line. All of the data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

from careledger.plans.cleaning.extracts import (
    FACILITY_EXTRACT_LAYOUT,
    NAME_SHEET_LAYOUT,
    ROSTER_EXTRACT_LAYOUT,
    TEAM_SHEET_LAYOUT,
)
from careledger.schema import (
    AMOUNT_COLUMNS,
    CLAIMS,
    DATE,
    EXTRACT_LINES,
    FACILITIES,
    INTEGER,
    LOAD_LINES,
    MONEY,
    OCCUPATIONS,
    PRIMARY_CARE,
    PROCEDURES,
    QUANTITY_COLUMNS,
    REPORT_LINES,
    ROSTER,
    RULE_DRAFTS,
    RULE_LEVELS,
    RULES,
    SERVICE_KINDS,
    SHORT_NAMES,
    UNCHECKED_ROWS,
    WAREHOUSE_TABLES,
    Field,
    Table,
)
from tests.building import RECEIVED_AT, make_line_records, month

MAX_INT32 = 2**31 - 1
FACILITY_CODES = [
    "0000001",
    "0000002",
    "7",
    "007",
    "",
    " 7",
    "É|1",
    "\U0001f3e5",
    "Ａ",
    "b",
    "B",
]
PROCEDURE_CODES = [f"{number:09d}" for number in range(14)]
OCCUPATION_CODES = ["225125", "2251a5", "322205", "000001", "x y"]
MONTHS = [
    *(month(n, 2023) for n in range(1, 21) if n != 9),
    date(2023, 5, 17),
    date(2024, 8, 31),
]

STORED_VALUE_CHOICES = {
    "cod_cnes": FACILITY_CODES,
    "competencia": MONTHS,
    "cod_proced": [*PROCEDURE_CODES, ""],
    "cod_cbo": [*OCCUPATION_CODES, ""],
    "cns": ["1", "01", "", "2", "3", "4", "5", "6", "7", "8", "9"],
    "descricao": ["Médico geral", "Me\u0301dico", "médico", 'a, "b"', ""],
    "natureza": [*SERVICE_KINDS[:3], "Outra"],
    "especialidade": [None, "", "TFD", "SEM ESPECIALIDADE", "Cardiologia"],
    "status": ["ATIVO", "ATIVO", "ATIVO", "DESATIVADO", "ativo", None],
    "equipe_tipo": ["FAMILIA", "BUCAL", "familia", "OUTRA", None],
    "equipe_ine": ["1", "", None],
    "situacao": [
        *(
            "",
            "",
            None,
            None,
            " ",
            "APROVADO TOTALMENTE",
            "TETO FÍSICO",
            "teto fi\u0301sico",
        ),
        *(
            "Teto Financeiro, teto fisico",
            "TETO FINANCEIRO",
            "teto  fisico",
            ' "a", \\"b\\ ',
        ),
        *("two\nlines", "two\r\nlines", "#1", "null", '""', "\ttab"),
    ],
    "location": [
        *(
            "-22.37,-55.09",
            " -22.3704 , -55.0904 ",
            "-22.3708,-55.0908",
            "-22.37,-55.09",
        ),
        *(
            "-22.370000000000000000000001,-55",
            "90,180",
            "89.9999,-20",
            "0,179.9999",
            "0,-180.0",
        ),
        *("-0.0001,0", "0,-0.0", "90.0000001,0", "1.,2", "1,2\n", "1;2", None),
    ],
}
FACILITY_LEVELS = [
    *("01 ATENCAO BASICA, HOSPITALAR", "01 ATENCAO BASICA", "02, HOSPITALAR", "2004"),
    *("00 NAO SE APLICA", "02 NAO SE APLICA", "hospitalar", None),
]
VALID_CELLS = {
    DATE: ["2023-01-01", "2023-05-17", "2024-08-01"],
    INTEGER: [
        "1",
        "1h",
        "\u00a0+1.9",
        "-0",
        "0000000000002",
        str(MAX_INT32),
        str(-MAX_INT32 - 1),
    ],
    MONEY: ["1", " 1.005 ", "-1.005", ".5", "+5.", "9999999999.994", "1.00"],
}
INVALID_CELLS = {
    DATE: [
        "2023-02-29",
        "2023-1-01",
        " 2023-01-01",
        "2023-01-01T00",
        "0000-01-01",
        "٢٠٢٣-01-01",
    ],
    INTEGER: ["h", "- 1", str(MAX_INT32 + 1), "٣", " ", "9" * 50],
    MONEY: ["1,5", "1e2", "NaN", ".", "9999999999.995", "\t1", "1.2.3", "9" * 50],
}


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    sizes = {
        OCCUPATIONS: 9,
        PROCEDURES: 30,
        SHORT_NAMES: 6,
        PRIMARY_CARE: 2,
        FACILITIES: 330,
    }
    sizes |= {RULES: 70, ROSTER: 420, CLAIMS: 1500}
    tables = {
        table: _generate_stored_rows(rng, table, size) for table, size in sizes.items()
    }
    tables[CLAIMS] += [
        {**claim, "id": 2**41 + n, "situacao": claim["situacao"] or None}
        for n, claim in enumerate(rng.choices(tables[CLAIMS][:20], k=30))
    ]
    roster_duplicates = rng.choices(tables[ROSTER][:20], k=30)
    tables[ROSTER] += [
        {**row, "id": 2**41 + n} for n, row in enumerate(roster_duplicates)
    ]
    return tables | {
        LOAD_LINES: make_line_records(LOAD_LINES, _generate_deliveries(rng, tables)),
        EXTRACT_LINES: make_line_records(EXTRACT_LINES, _generate_extracts(rng)),
        REPORT_LINES: _generate_report_lines(rng),
        RULE_DRAFTS: _generate_rule_drafts(rng),
        UNCHECKED_ROWS: _generate_unchecked_rows(rng, tables),
    }


def _generate_stored_value(rng: random.Random, table: Table, field: Field):
    if field.name == "nivel_atencao":
        return rng.choice(
            FACILITY_LEVELS if table == FACILITIES else [*RULE_LEVELS[-3:] * 3, "X"]
        )
    choices_by_type = {
        INTEGER: [0, 1, 1, 2, 3, 30, 40, -1, MAX_INT32, None],
        MONEY: [
            *map(Decimal, ["0", "0.01", "1", "1", "2.5", "-3", "9999999999.99"]),
            None,
        ],
    }
    choices = STORED_VALUE_CHOICES.get(field.name) or choices_by_type.get(
        field.type, ["a", "a", "a", "Z", "", None]
    )
    return rng.choice(
        [value for value in choices if value is not None or not field.required]
    )


def _generate_stored_rows(rng: random.Random, table: Table, size: int) -> list[dict]:
    ids = rng.sample(range(-(2**22), 2**23), size)
    rows = (
        {
            "id": n,
            **{
                f.name: _generate_stored_value(rng, table, f) for f in table.data_fields
            },
        }
        for n in ids
    )
    return list({tuple(row[name] for name in table.key): row for row in rows}.values())


def _generate_unchecked_rows(
    rng: random.Random, stored_tables: dict[Table, list[dict]]
) -> list[dict]:
    """Copy stored rows, setting one field in each to a resampled, null or unknown value."""
    rows = [{"table_name": "unknown"}]
    for table in WAREHOUSE_TABLES:
        for row in rng.choices(stored_tables[table][:8], k=80):
            field = rng.choice(table.data_fields)
            unknown_values = ["new", "new "] if isinstance(row[field.name], str) else []
            value = rng.choice(
                [
                    None,
                    *unknown_values,
                    *[_generate_stored_value(rng, table, field)] * 4,
                ]
            )
            rows.append({**row, "table_name": table.name, field.name: value})
    return [{**row, "id": n} for n, row in enumerate(rng.sample(rows, len(rows)), -5)]


def _generate_cell(
    rng: random.Random, field: Field, error_rate: float, valid_cells=VALID_CELLS
) -> str:
    if rng.random() < error_rate:
        return rng.choice(["", '""', *INVALID_CELLS.get(field.type, ["unknown"])])
    codes = {
        "cod_cnes": ["0000001", "7", " 7", "new"],
        "cod_proced": [*PROCEDURE_CODES[:3], "new"],
        "cod_cbo": [*OCCUPATION_CODES[:3], "new"],
    }
    if field.labels:
        return f'"{rng.choice(field.labels)}"'
    choices = codes.get(field.name) or valid_cells.get(
        field.type, ["a", " ", '"b,""c"""', 'd "e,f" g']
    )
    return rng.choice(choices if field.required else [*choices, ""])


def _generate_csv_lines(
    rng: random.Random,
    headers: dict[Field, str],
    error_rate: float,
    valid_cells=VALID_CELLS,
) -> list:
    fields = [field for field in headers if field.required or rng.random() < 0.9]
    rng.shuffle(fields)
    header_names = [
        headers[fields[0]],
        "",
        *(rng.choice(["{}", '"{}"']).format(headers[f]) for f in fields),
    ]
    lines = [None, " \u3000"][: rng.randint(0, 2)] + [
        rng.choice(["", "\ufeff", " "]) + ",".join(header_names)
    ]
    for _ in range(rng.randint(0, 4)):
        cells = [
            "overridden",
            "unnamed",
            *(_generate_cell(rng, field, error_rate, valid_cells) for field in fields),
        ]
        lines += [
            ",".join(cells) + rng.choice(["", "", ',extra,"open,'])
        ] * rng.randint(1, 2)
        lines += ["\t\u0085"] * (rng.random() < 0.2) + ["short"] * (
            rng.random() < error_rate
        )
    return lines


def _generate_deliveries(rng: random.Random, tables: dict[Table, list[dict]]) -> dict:
    files = {(-1, "claims"): [None, " "], (-1, "notes"): ["a", "b"]}
    for delivery_id in range(90):
        for table in rng.sample(WAREHOUSE_TABLES, rng.randint(1, 8)):
            headers = {field: field.name for field in table.data_fields}
            files[delivery_id, table.name] = _generate_csv_lines(
                rng, headers, rng.choice([0, 0, 0, 0, 0.3])
            )
    known_pairs = product(tables[PROCEDURES], tables[OCCUPATIONS])
    files[90, "care_rules"] = ["cod_proced,cod_cbo,natureza,nivel_atencao"] + [
        f"{procedure['cod_proced']},{occupation['cod_cbo']},Consulta,APS"
        for procedure, occupation in known_pairs
        if procedure["cod_proced"] and occupation["cod_cbo"]
    ]
    approved_claims = [claim for claim in tables[CLAIMS] if not claim["situacao"]]
    for delivery_id, claim in enumerate(rng.choices(approved_claims[:25], k=40), 100):
        key = ",".join(str(claim[name]) for name in CLAIMS.key[:-1])
        quantities = f"{claim['qtd_apresentada']},{rng.choice([claim['qtd_aprovada'], -MAX_INT32])}"
        amounts = ",".join(
            str(claim[name] or "") for name in ("val_apresentado", "val_aprovado")
        )
        files[delivery_id, "claims"] = [
            ",".join(CLAIMS.data_columns),
            f"{key},{quantities},{amounts},",
        ]
    return files


def _generate_extracts(rng: random.Random) -> dict:
    extract_cells = VALID_CELLS | {
        DATE: ["7/2025", " 07/2025 ", "1/2023", "13/2025", "0/2025", "7/25"]
    }
    return {
        (extract_id, layout.kind): _generate_csv_lines(
            rng,
            {f: layout.headers[f.name] for f in layout.table.data_fields},
            0.1,
            extract_cells,
        )
        for extract_id in range(25)
        for layout in (
            FACILITY_EXTRACT_LAYOUT,
            ROSTER_EXTRACT_LAYOUT,
            NAME_SHEET_LAYOUT,
            TEAM_SHEET_LAYOUT,
        )
    }


def _generate_report_lines(rng: random.Random) -> list[dict]:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.04 else typical_values)

    numeric_edge_cases = [
        None,
        " ",
        "12.50",
        "1.2345",
        "+1",
        "1,234",
        ",5",
        "1,5",
        "2.147.483.648",
        "1\n",
    ]
    lines = []
    for batch_id in range(70):
        months = rng.choice([["7/2025", " 07/2025"], ["1/2023", "01/2023"]])
        for file_index, facility in enumerate(
            rng.choices(["0000001", "7", "007 ", "new"], k=2)
        ):
            for line_no in range(1, rng.randint(2, 6)):
                quantities = ["1", " 2 ", "1.234", "-3"] * 4 + ["2.147.483.647"]
                amounts = ["1,5", "1.234,56", "-0,01", None] * 4 + ["9.999.999.999,99"]
                lines.append(
                    {
                        "batch_id": batch_id,
                        "file_name": ["é.xls", "Z.xls"][file_index],
                        "line_no": line_no,
                        "received_at": RECEIVED_AT
                        + timedelta(hours=batch_id * 30 + line_no * 5),
                        "cnes": sample_value([facility], [None, "  "]),
                        "mes_ano": sample_value(
                            months, ["8/2025", "13/2025", "7/0000", "\t7/2025", None]
                        ),
                        "procedimento": sample_value(
                            ["00.00.00.001-9", "000000001"], ["12", "1" * 11, ""]
                        ),
                        "cbo": sample_value(OCCUPATION_CODES[:2], [None, "unknown"]),
                        **{
                            name: sample_value(quantities, numeric_edge_cases)
                            for name in QUANTITY_COLUMNS
                        },
                        **{
                            name: sample_value(amounts, numeric_edge_cases)
                            for name in AMOUNT_COLUMNS
                        },
                        "situacao": rng.choice(
                            [None, " APROVADO TOTALMENTE", "Aprovado totalmente"]
                        ),
                    }
                )
    return [*lines, {"batch_id": 70, "file_name": "footer only", "line_no": 1}]


def _generate_rule_drafts(rng: random.Random) -> list[dict]:
    choices = {
        "cod_proced": [*PROCEDURE_CODES, "", " ", None],
        "cod_cbo": [*OCCUPATION_CODES, "", None],
        "descricao": [
            *("URGÊNCIA", "urge\u0302ncias", "Pronto Atend.", "pronto  atend"),
            *("OCUPACIONAL", "UPA"),
            *(
                "em ÚPA-24h",
                "upa24",
                "_upa_",
                "e\u0301upa",
                "upa\u0301",
                "upaç",
                "ßupa",
                None,
            ),
        ],
        "natureza": [
            *["Consulta"] * 6,
            "Exame de Imagem",
            "OPME",
            "Teste Rápido",
            "consulta",
            None,
        ],
        "especialidade": [*[None] * 6, "", "TFD", "tfd", "Vigilância Sanitária"],
        "nivel_atencao": [None, "APS", "HOSPITALAR", "URGENCIA", "aps"],
    }
    return [
        {
            "line_no": line_no,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for line_no in range(300, 0, -1)
    ]
