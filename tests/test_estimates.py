"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from careledger.plans.facilities.peers import facility_peer_groups
from careledger.plans.models.denial_risk import denial_risk
from careledger.plans.models.forecast import production_forecast
from careledger.plans.models.rule_kinds import (
    apply_model,
    build_pair_features,
    suggest_rule_kinds,
)
from careledger.plans.reports.anomalies import QUANTILES, approx_quantity_quantiles
from careledger.plans.staffing.careers import approx_distinct_staff
from careledger.plans.staffing.networks import staff_flow_rank
from careledger.schema import ROSTER
from careledger.sources.tables import DataFolder, table_path
from careledger.sources.versions import get_job_output
from tests.awkward import generate_edge_case_tables
from tests.building import month, make_records, collect_sorted_rows, write_data_folder
from tests.comparing import ALL_TABLES, assert_same_rows, run_sql

LAST_MONTH_SQL = "(SELECT date_trunc('month', max(competencia)) FROM claims)"
LAST_QUARTER_FILTER = f"competencia >= {LAST_MONTH_SQL} - INTERVAL 2 MONTH"


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def copy_with_overrides(data_dir: str, output_dir: Path, **queries: str) -> str:
    """Copy a data folder, replacing each table named in `queries` with its query result."""
    for table in ALL_TABLES:
        arrow_table = run_sql(data_dir, queries.get(table.name, f"FROM {table.name}"))
        pq.write_table(arrow_table, table_path(output_dir, table))
    return str(output_dir)


def test_approx_headcounts_are_within_tolerance(spark, data_dir):
    exact_pdf = query_to_pandas(
        data_dir,
        """SELECT period, coalesce(cod_cbo, 'all') AS occupation, count(*) AS n_posts,
            count(DISTINCT cns) AS people
        FROM (
            SELECT *, competencia::TEXT AS iso, unnest([iso[:7], iso[:4], 'all']) AS period
            FROM roster
        ) GROUP BY period, ROLLUP (cod_cbo)""",
    )
    merged_pdf = (
        approx_distinct_staff(spark, data_dir).toPandas().merge(exact_pdf, how="outer")
    )
    abs_error = (merged_pdf.n_people - merged_pdf.people).abs()
    assert len(merged_pdf) == len(exact_pdf)
    assert (abs_error <= np.maximum(0.05 * merged_pdf.people, 1)).all()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT cod_proced, year(competencia) AS year, list(qtd_apresentada) AS qtd FROM claims"
    exact_pdf = query_to_pandas(data_dir, f"{sql} GROUP BY ALL")
    merged_pdf = (
        approx_quantity_quantiles(spark, data_dir)
        .toPandas()
        .merge(exact_pdf, how="outer")
    )
    for row in merged_pdf.itertuples():
        assert (row.n_claims, row.min_qtd, row.max_qtd) == (
            len(row.qtd),
            min(row.qtd),
            max(row.qtd),
        )
        for name, quantile in QUANTILES.items():
            value = getattr(row, name)
            assert value in row.qtd
            assert (
                (row.qtd < value).mean() - 0.01
                <= quantile
                <= (row.qtd <= value).mean() + 0.01
            )


def test_staff_flow_rank_only_counts_moves_between_consecutive_months(spark, tmp_path):
    facility_histories = {
        "moves from two to one": ["AB", "C"],
        "stays and adds one": ["A", "AD"],
        "pauses a month": ["A", "", "D"],
        "moves and returns": ["C", "A", "C"],
    }
    roster_rows = [
        (person, month(month_number), facility, occupation)
        for person, history in facility_histories.items()
        for month_number, facilities in enumerate(history, 12)
        for facility in facilities
        for occupation in ("c1", "c2")
    ]
    input_dir = write_data_folder(
        tmp_path,
        {ROSTER: make_records("cns competencia cod_cnes cod_cbo", *roster_rows)},
    )
    ranked_rows = collect_sorted_rows(staff_flow_rank(spark, input_dir))
    assert [row[:3] for row in ranked_rows] == [
        ("A", 1, 2),
        ("B", 0, 1),
        ("C", 3, 1),
        ("D", 0, 0),
    ]
    score_c = 2.7 / (1 - 0.85**2)
    raw_scores = np.array([1 + 0.85 * score_c, 1, score_c, 1])
    assert [row[3] for row in ranked_rows] == pytest.approx(
        raw_scores / raw_scores.sum(), rel=1e-8
    )


def test_suggested_kinds_are_accurate_and_more_confident_when_correct(
    spark, sample_dir
):
    pairs_pdf = suggest_rule_kinds(spark, sample_dir).toPandas()
    sql = "SELECT cod_proced, cod_cbo FROM claims UNION SELECT cod_proced, cod_cbo FROM care_rules"
    labeled_pdf = pairs_pdf.dropna(subset="natureza")
    is_correct = labeled_pdf.suggested == labeled_pdf.natureza
    assert len(pairs_pdf) == len(query_to_pandas(sample_dir, sql))
    assert (
        pairs_pdf.suggested.isin(labeled_pdf.natureza).all()
        and pairs_pdf.confidence.between(0, 1).all()
    )
    assert is_correct.mean() >= 0.85
    assert (
        labeled_pdf.confidence[is_correct].mean()
        > labeled_pdf.confidence[~is_correct].mean()
    )


def test_saved_model_reproduces_suggestions_for_unmapped_pairs(
    spark, sample_dir, tmp_path
):
    pairs = suggest_rule_kinds(spark, sample_dir, tmp_path)
    model_df = spark.read.parquet(
        get_job_output(spark, tmp_path, "suggest_rule_kinds").current() + "/votes"
    )
    features_df = build_pair_features(DataFolder(spark, sample_dir)).where(
        "natureza IS NULL"
    )
    assert_same_rows(
        pairs.where("natureza IS NULL"), apply_model(features_df, model_df)
    )

    pairs = pairs.toPandas()
    kinds_by_procedure = (
        pairs.dropna(subset="natureza").groupby("cod_proced").natureza.agg(set)
    )
    unmapped_pdf = pairs[
        pairs.natureza.isna() & pairs.cod_proced.isin(kinds_by_procedure.index)
    ]
    assert len(unmapped_pdf) and all(
        pair.suggested in kinds_by_procedure[pair.cod_proced]
        for pair in unmapped_pdf.itertuples()
    )


def test_same_procedure_labels_only_affect_unmapped_pairs(spark, awkward_dir, tmp_path):
    procedure_filter = "cod_proced = '000000003'"
    relabel_sql = f"SELECT * REPLACE (if({procedure_filter}, 'Outra', natureza) AS natureza) FROM care_rules"
    before_df, after_df = (
        suggest_rule_kinds(spark, input_dir).where(procedure_filter)
        for input_dir in (
            awkward_dir,
            copy_with_overrides(awkward_dir, tmp_path, care_rules=relabel_sql),
        )
    )
    assert_same_rows(
        *(df.dropna(subset="natureza").drop("natureza") for df in (after_df, before_df))
    )
    assert collect_sorted_rows(
        after_df.where("natureza IS NULL").select("suggested").distinct()
    ) == [("Outra",)]


@pytest.mark.parametrize(
    ("folder", "least_area"), [("sample_dir", 0.6), ("large_dir", 0.65)]
)
def test_denial_risk_outperforms_base_rate(spark, request, folder, least_area):
    data_dir = request.getfixturevalue(folder)
    scored_pdf = denial_risk(spark, data_dir).toPandas()
    is_denied = scored_pdf.is_glosada
    n_denied = scored_pdf.is_glosada.sum()
    roc_auc = (scored_pdf.risk.rank()[is_denied].mean() - (n_denied + 1) / 2) / (
        len(scored_pdf) - n_denied
    )
    sql = f"SELECT avg((coalesce(situacao, '') <> '')::INT) FROM claims WHERE NOT {LAST_QUARTER_FILTER}"
    base_rate = query_to_pandas(data_dir, sql).iat[0, 0]

    def log_loss(risk) -> float:
        return -np.log(np.where(is_denied, risk, 1 - risk)).mean()

    assert len(scored_pdf) == len(
        query_to_pandas(data_dir, f"SELECT id FROM claims WHERE {LAST_QUARTER_FILTER}")
    )
    assert roc_auc >= least_area
    assert log_loss(scored_pdf.risk) < log_loss(base_rate)


def test_denial_risk_has_no_target_leakage_from_scored_months(
    spark, awkward_dir, tmp_path
):
    outcome_overrides = "'x' AS situacao, 0 AS qtd_aprovada, NULL AS val_aprovado"
    claims_sql = f"""FROM claims WHERE NOT {LAST_QUARTER_FILTER}
        UNION ALL SELECT * REPLACE ({outcome_overrides}) FROM claims WHERE {LAST_QUARTER_FILTER} ORDER BY id"""
    before, after = (
        collect_sorted_rows(denial_risk(spark, input_dir), "id", "risk")
        for input_dir in (
            awkward_dir,
            copy_with_overrides(awkward_dir, tmp_path, claims=claims_sql),
        )
    )
    assert after == before and all(0 < risk < 1 for _, risk in before)


def test_backtest_outperforms_naive_forecast(spark, sample_dir):
    baseline_pdf = query_to_pandas(
        sample_dir,
        f"""SELECT cod_cnes, arg_max(total, competencia) AS repeated FROM (
            SELECT cod_cnes, competencia, sum(qtd_apresentada)::DOUBLE AS total
            FROM claims WHERE NOT {LAST_QUARTER_FILTER} GROUP BY ALL
        ) GROUP BY ALL HAVING count(*) >= 12""",
    )
    forecast_pdf = (
        production_forecast(spark, sample_dir)
        .toPandas()
        .merge(baseline_pdf, how="outer")
    )
    backtest_pdf = forecast_pdf.dropna(subset="actual")
    assert len(forecast_pdf) == 6 * len(baseline_pdf) and set(backtest_pdf.phase) == {
        "backtest"
    }
    assert (backtest_pdf.predicted - backtest_pdf.actual).abs().sum() < 0.9 * (
        (backtest_pdf.repeated - backtest_pdf.actual).abs().sum()
    )


def test_backtest_has_no_leakage_from_holdout_months(spark, awkward_dir, tmp_path):
    zeroed_quantity_expr = (
        f"if({LAST_QUARTER_FILTER}, 0, qtd_apresentada) AS qtd_apresentada"
    )
    claims_sql = f"SELECT * REPLACE ({zeroed_quantity_expr}) FROM claims"
    before, after = (
        collect_sorted_rows(
            production_forecast(spark, input_dir)
            .where("phase = 'backtest'")
            .drop("actual")
        )
        for input_dir in (
            awkward_dir,
            copy_with_overrides(awkward_dir, tmp_path, claims=claims_sql),
        )
    )
    assert before and after == before
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in before)


def test_peer_groups_are_compact_saved_and_deterministic(
    spark, sample_dir, tmp_path, configure
):
    sql = "SELECT cod_cnes, coalesce(natureza, '') AS kind FROM claims"
    kinds_pdf = query_to_pandas(
        sample_dir, f"{sql} LEFT JOIN care_rules USING (cod_proced, cod_cbo)"
    )
    profiles = pd.crosstab(kinds_pdf.cod_cnes, kinds_pdf.kind, normalize="index")
    groups_pdf = (
        facility_peer_groups(spark, sample_dir, tmp_path)
        .toPandas()
        .set_index("cod_cnes")
    )
    residuals = profiles - profiles.groupby(groups_pdf.peer_group).transform("mean")
    assert np.allclose(
        np.linalg.norm(residuals, axis=1), groups_pdf.distance[profiles.index]
    )
    assert (residuals**2).values.sum() <= (
        (profiles - profiles.mean()) ** 2
    ).values.sum() / 2

    profiles_path = (
        get_job_output(spark, tmp_path, "facility_peer_groups").current()
        + "/group_profiles"
    )
    assert (
        spark.read.parquet(profiles_path).count()
        == groups_pdf.peer_group.nunique()
        <= 8
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    rerun_df = facility_peer_groups(spark, sample_dir).select("cod_cnes", "peer_group")
    assert dict(rerun_df.collect()) == groups_pdf.peer_group.to_dict()


def test_peer_groups_are_singletons_with_fewer_facilities_than_groups(spark, small_dir):
    groups_pdf = facility_peer_groups(spark, small_dir, groups=20).toPandas()
    assert (
        len(groups_pdf) == groups_pdf.peer_group.nunique() < 20
        and not groups_pdf.distance.any()
    )
