"""Tests for the public views, checked against hand-computed results, and for warehouse exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careledger.plans.classification.variants import (
    documented_care_level,
    manual_review_queue,
    monthly_primary_care_list,
)
from careledger.plans.loading.creation import create_warehouse
from careledger.plans.loading.deliveries import parse_valid_rows
from careledger.plans.publishing.csv_export import export_claims, read_export
from careledger.plans.publishing.documents import nest_parent_records
from careledger.schema import (
    CLAIMS,
    FACILITIES,
    LOAD_LINES,
    OCCUPATIONS,
    PRIMARY_CARE,
    ROSTER,
    RULES,
    SHORT_NAMES,
)
from careledger.sources.csv_files import read_lines
from careledger.sources.tables import DataFolder, read_table
from careledger.sources.versions import VersionedFolder, get_job_output
from tests.building import (
    data_files,
    make_df,
    month,
    make_records,
    collect_sorted_rows,
    write_data_folder,
)
from tests.comparing import assert_same_rows

# Claim id -> (facility, month, procedure, occupation, status, expected name, expected care level).
CASCADE = {
    1: ("A", 1, "p1", "c1", "", "Alfa", "URGENCIA"),
    2: ("B", 2, "p2", "c1", None, "B-feb", "APS"),
    3: ("A", 3, "p2", "c2", "TETO", "Alfa", "ESPECIALIZADA"),
    4: ("A", 3, "p9", "c2", "", "Alfa", "APS"),
    5: ("B", 3, "p9", "c1", " ", "B-feb", "ESPECIALIZADA"),
    6: ("B", 4, "p9", "c2", "", "B-apr", "HOSPITALAR"),
    7: ("B", 1, "p1", "c1", "TETO", None, None),
    8: ("C", 5, "p9", "c2", "APROVADO TOTALMENTE", "C-jan", "NÃO CLASSIFICADO"),
    9: ("D", 5, "p9", "c2", "", "D-jan", "NÃO CLASSIFICADO"),
    10: ("E", 5, "p9", "c2", "", "E-jan", "ESPECIALIZADA"),
    11: ("F", 5, "p9", "c2", "", "F-jan", "NÃO CLASSIFICADO"),
    12: ("Z", 5, "p1", "c1", "TETO", None, None),
    13: ("C", 2, "p2", "c2", "", "C-jan", "ESPECIALIZADA"),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write test data. Each lookup table ends with a duplicate key that must not affect results."""
    tables = {
        FACILITIES: make_records(
            "cod_cnes competencia nome_fantasia nivel_atencao",
            ("A", month(1), "A-jan", "01 ATENCAO BASICA, HOSPITALAR - 05"),
            ("B", month(4), "B-apr", "02 MEDIA, HOSPITALAR - 05"),
            ("B", month(2), "B-feb", "02 MEDIA"),
            ("C", month(1), "C-jan", "- 00 NAO SE APLICA"),
            ("D", month(1), "D-jan", None),
            ("E", month(1), "E-jan", "REVISAO 2004"),
            ("F", month(1), "F-jan", "hospitalar"),
            ("B", month(4), "repeat", None),
        ),
        SHORT_NAMES: make_records(
            "cod_cnes nome_curto", ("A", "Alfa"), ("Y", "unused"), ("A", "repeat")
        ),
        OCCUPATIONS: make_records(
            "cod_cbo descricao", ("c1", "nurse"), ("c1", "repeat")
        ),
        PRIMARY_CARE: make_records("cod_cbo", ("c1",), ("c1",)),
        RULES: make_records(
            "cod_proced cod_cbo nivel_atencao",
            ("p1", "c1", "URGENCIA"),
            ("p2", "c1", "CONTEXTUAL"),
            ("p2", "c2", "CONTEXTUAL"),
            ("p1", "c1", "TFD"),
        ),
        ROSTER: make_records(
            "cod_cnes competencia cns cod_cbo equipe_tipo",
            ("A", month(1), "1", "c2", "RUA"),
        ),
        CLAIMS: make_records(
            "cod_cnes competencia cod_proced cod_cbo situacao",
            *((case[0], month(case[1]), *case[2:5]) for case in CASCADE.values()),
        ),
    }
    return write_data_folder(tmp_path_factory.mktemp("cascade"), tables)


def test_medical_specialties_and_team_types_are_configurable(spark, data_dir, tmp_path):
    specialties_df = make_df(spark, [("c2",)], "cod_cbo string")
    care_levels_df = documented_care_level(spark, data_dir, specialties_df).filter(
        "id IN (3, 13)"
    )
    assert (
        collect_sorted_rows(care_levels_df, "nivel_documentado")
        == [("ESPECIALIZADA",)] * 2
    )
    primary_care_df = monthly_primary_care_list(spark, data_dir, team_types=["RUA"])
    assert collect_sorted_rows(primary_care_df) == [(month(1), "c2", 1, 0, False)]

    manual_review_queue(spark, data_dir, tmp_path)
    (queue_csv,) = data_files(tmp_path).values()
    assert queue_csv.decode().splitlines()[1:] == ["C,p2,c2,1,1,2025-02-01,2025-02-01"]


def test_nest_parent_records_supports_any_table(spark, data_dir):
    rules_df = nest_parent_records(DataFolder(spark, data_dir), RULES).filter(
        "id IN (2, 3)"
    )
    nested_rows = collect_sorted_rows(
        rules_df, "id", "procedure_entry", "occupation_entry"
    )
    assert nested_rows == [(2, None, (1, "c1", "nurse")), (3, None, None)]


def test_reexport_overwrites_only_the_exported_month(spark, data_dir, tmp_path):
    claims_df = read_table(spark, data_dir, CLAIMS)
    export = VersionedFolder(spark, str(tmp_path))
    export_claims(claims_df, export)
    export_claims(
        claims_df.filter("id = 9").withColumn("qtd_aprovada", F.lit(77)), export
    )
    monthly_totals_df = read_export(export).groupBy("month").agg(F.sum("qtd_aprovada"))
    assert dict(monthly_totals_df.collect()) == {
        "2025-01": 2,
        "2025-02": 2,
        "2025-03": 3,
        "2025-04": 1,
        "2025-05": 77,
    }


def test_export_round_trips_through_loader(spark, small_dir, tmp_path):
    claims_df = read_table(spark, small_dir, CLAIMS)
    export = get_job_output(spark, tmp_path, "export")
    export_claims(claims_df, export)
    reloaded_df = parse_valid_rows(
        read_lines(spark, export.current(), LOAD_LINES), CLAIMS
    )
    assert_same_rows(
        reloaded_df.select(*CLAIMS.data_columns), claims_df.drop("id").fillna("")
    )
