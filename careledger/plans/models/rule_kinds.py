"""Suggest service kinds with a naive Bayes classifier trained on the existing rules.

For an unmapped pair, the prediction serves as a draft rule. For a pair that has a rule, it is a
cross-check: a high-confidence mismatch flags the rule as suspect. To avoid label leakage, that
prediction excludes every rule of the same procedure. The model consists only of counts, so this is
exact and cheap: the procedure's own counts are subtracted, with no retraining.

Unmapped pairs are scored with the saved model unchanged. If the procedure has rules for other
occupations, the prediction is restricted to the kinds of those rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.dedup import deduplicate_lookup_table
from careledger.operators.joins import lookup_join
from careledger.schema import CLAIMS, PAIR_KEY, RULES, Table
from careledger.sources.tables import DataFolder, Tables
from careledger.sources.versions import get_job_output, write_table
from careledger.workspace import checkpoint_eagerly

# Constant feature present on every pair. Its counts give the class prior.
BIAS_FEATURE = "*"

# Prefix of the procedure code feature, whose votes are the kinds of that procedure's own rules.
PROCEDURE_FEATURE_PREFIX = "procedure "

# Minimum support: a feature is ignored until it has this many votes from other procedures.
MIN_VOTES = 5


def build_pair_features(tables: Tables) -> DataFrame:
    """Return one row per code or description ``feature`` of each billed or mapped pair."""
    rules = deduplicate_lookup_table(tables[RULES], PAIR_KEY, "natureza")
    pairs = rules.join(
        tables[CLAIMS].select(*PAIR_KEY).distinct(), list(PAIR_KEY), "full"
    )
    code_features = F.array(
        F.lit(BIAS_FEATURE),
        F.concat(F.lit(PROCEDURE_FEATURE_PREFIX), "cod_proced"),
        F.concat(F.lit("group "), F.substring("cod_proced", 1, 2)),
        F.concat(F.lit("subgroup "), F.substring("cod_proced", 1, 4)),
        F.concat(F.lit("family "), F.substring("cod_cbo", 1, 4)),
    )
    featurized = pairs.withColumn("features", code_features)
    for catalogue in RULES.parents:
        tokens = deduplicate_lookup_table(
            tables[catalogue], catalogue.key, _words(catalogue).alias("words")
        )
        all_features = F.concat("features", F.coalesce("words", F.array()))
        featurized = lookup_join(featurized, tokens, catalogue.key).withColumn(
            "features", all_features
        )
        featurized = featurized.drop("words")
    return featurized.select(
        *PAIR_KEY, "natureza", F.explode("features").alias("feature")
    )


def suggest_rule_kinds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each pair with its stored kind, if any, a ``suggested`` kind and a ``confidence``.

    The model is saved as the ``votes`` table, which counts procedures per feature and kind.
    """
    tables = DataFolder(spark, data_dir)
    kinds = sorted(
        row[0] for row in tables[RULES].select("natureza").distinct().collect()
    )
    if not kinds:
        raise ValueError("There are no rules to learn from")
    features = checkpoint_eagerly(build_pair_features(tables).repartition("cod_proced"))

    # Count a procedure once per feature and kind, however many occupations it has rules for.
    kind_indicators = (F.max((F.col("natureza") == kind).cast("int")) for kind in kinds)
    procedure_votes = (
        features.filter("natureza IS NOT NULL")
        .groupBy("cod_proced", "feature")
        .agg(F.array(*kind_indicators).alias("own"))
    )
    votes = procedure_votes.groupBy("feature").agg(
        F.lit(kinds).alias("kinds"),
        F.array(*(F.sum(F.col("own")[i]) for i in range(len(kinds)))).alias("votes"),
    )
    with get_job_output(
        spark, output_dir, "suggest_rule_kinds"
    ).new_version() as folder:
        votes = write_table(votes, f"{folder}/votes")

    leave_one_out_votes = (
        _join_feature_votes(features.filter("natureza IS NOT NULL"), votes)
        .join(procedure_votes, ["cod_proced", "feature"])
        .withColumn("votes", F.expr("zip_with(votes, own, (v, o) -> v - o)"))
    )
    unmapped_predictions = apply_model(features.filter("natureza IS NULL"), votes)
    return _predict_most_likely_kind(leave_one_out_votes, kinds).union(
        unmapped_predictions
    )


def apply_model(features: DataFrame, votes: DataFrame) -> DataFrame:
    """Predict kinds for the output of :func:`build_pair_features` using a saved ``votes`` table."""
    return _predict_most_likely_kind(
        _join_feature_votes(features, votes), votes.first().kinds
    )


def _join_feature_votes(features: DataFrame, votes: DataFrame) -> DataFrame:
    return lookup_join(features, votes.drop("kinds"), ["feature"], "inner")


def _predict_most_likely_kind(feature_votes: DataFrame, kinds: list[str]) -> DataFrame:
    """Return each pair's top kind, scored as the log prior plus the feature log-likelihoods."""
    is_prior = f"feature = '{BIAS_FEATURE}'"
    n_votes = " + ".join(f"votes[{i}]" for i in range(len(kinds)))
    is_procedure = f"startswith(feature, '{PROCEDURE_FEATURE_PREFIX}')"

    def score_kind(i: int) -> Column:
        # Sum logs as fixed-point integers (millionths) so the result is independent of row order.
        log_votes = (
            f"IF({is_procedure}, NULL, CAST(ln(votes[{i}] + 0.5) * 1e6 AS BIGINT))"
        )
        log_score = f"sum({log_votes}) - (count({log_votes}) - 1) * sum(IF({is_prior}, {log_votes}, 0))"
        is_excluded = F.expr(f"bool_or({is_procedure} AND votes[{i}] = 0)")
        return F.when(is_excluded, float("-inf")).otherwise(F.expr(log_score) / 1e6)

    scores = map(score_kind, range(len(kinds)))
    return (
        feature_votes.filter(
            f"{is_prior} OR {n_votes} >= IF({is_procedure}, 1, {MIN_VOTES})"
        )
        .groupBy(*PAIR_KEY, "natureza")
        .agg(F.array(*scores).alias("scores"))
        .withColumns({"kinds": F.lit(kinds), "best": F.array_max("scores")})
        .selectExpr(
            *PAIR_KEY,
            "natureza",
            "kinds[array_position(scores, best) - 1] AS suggested",
            "1 / aggregate(scores, 0D, (total, s) -> total + exp(s - best)) AS confidence",
        )
    )


def _words(catalogue: Table) -> Column:
    tokens = F.regexp_extract_all(F.lower("descricao"), F.lit(r"[\p{L}\p{M}]{3,}"), 0)
    return F.transform(
        F.array_distinct(tokens),
        lambda token: F.concat(F.lit(f"{catalogue.name} "), token),
    )
