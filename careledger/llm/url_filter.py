"""URL filtering with a curated allow/block list, falling back to mined association rules.

FP-growth finds frequent token sets among labelled URLs. Those that predict a verdict with enough
support and confidence become rules, which are matched to URLs through an inverted index. Everything
runs in the JVM on deduplicated URLs, so hot hosts and repeated URLs add no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.batches import (
    ascii_lower,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from careledger.operators.joins import lookup_join, anti_join
from careledger.workspace import stage_as_parquet

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class MiningThresholds:
    """Minimum thresholds that a mined rule must meet."""

    min_support: float = 0.005
    min_examples: int = 10
    min_confidence: float = 0.9


def build_url_list(
    spark: SparkSession, entries: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the allow/block list for :func:`filter_urls` from (verdict, "host/path") pairs."""
    pairs = F.array(
        *(F.array(F.lit(verdict), F.lit(rule)) for verdict, rule in entries)
    )
    return (
        spark.range(1)
        .select(F.explode(pairs.cast("array<array<string>>")).alias("entry"))
        .selectExpr(
            "regexp_extract(entry[1], '^[^/]*', 0) AS host",
            "regexp_extract(entry[1], '/.*', 0) AS path",
            "entry[0] AS verdict",
        )
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Return the URL's distinct words, prefixed by URL component, e.g. ``host:casino``."""

    def tokenize(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    query = F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1)
    token_arrays = (
        tokenize("host", url_host(url)),
        tokenize("path", url_path(url)),
        tokenize("query", query),
    )
    return F.array_distinct(F.concat(*token_arrays))


def filter_urls(
    pages: DataFrame,
    url_list: DataFrame,
    labels: DataFrame | None = None,
    thresholds: MiningThresholds = MiningThresholds(),
    url_column: str = "url",
) -> DataFrame:
    """Append ``host``, ``path``, ``rule``, ``mined_rule``, ``confidence`` and ``verdict``.

    ``url_list`` has ``host``, ``path`` and ``verdict``. An entry matches URLs on its host or any
    subdomain whose path starts with the entry's path. The longest match sets the verdict and is
    reported as ``rule``. Other URLs use the highest-confidence matching mined rule, or are allowed
    if none matches. Rules are mined from the URLs that the list matches, and from ``labels``
    (``url``, ``verdict``) for the rest. Ties between entries or between rules resolve to block.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. URLs are never
    truncated. Entries and labels with a null or unknown value are ignored. Duplicate rows are all
    returned but count once for mining, and empty input gives empty output. Other columns pass
    through unchanged, including nulls, unless an output column of the same name overwrites them.
    """
    urls = pages.select(text_or_empty(url_column).alias("url")).distinct()
    list_verdicts = stage_as_parquet(_apply_url_list(urls, url_list))
    examples = list_verdicts.filter("rule IS NOT NULL").select("url", "verdict")
    if labels is not None:
        examples = examples.union(
            anti_join(labels.select("url", "verdict"), examples, ["url"])
        )
    mined_verdicts = match_rules(
        list_verdicts.filter("rule IS NULL"), mine_rules(examples, thresholds)
    )

    join_key = temp_column_name()
    result_column = temp_column_name()
    detail_columns = ["host", "path", "rule", "mined_rule", "confidence"]
    verdict = F.coalesce("verdict", "mined_verdict", F.lit(ALLOW)).alias("verdict")
    verdicts = list_verdicts.join(mined_verdicts, "url", "left").select(
        F.col("url").alias(join_key),
        F.struct(*detail_columns, verdict).alias(result_column),
    )
    joined_df = lookup_join(
        pages.withColumn(join_key, text_or_empty(url_column)), verdicts, [join_key]
    )
    return with_struct_fields(
        joined_df, F.col(result_column), [*detail_columns, "verdict"]
    ).drop(join_key, result_column)


def mine_rules(
    examples: DataFrame, thresholds: MiningThresholds = MiningThresholds()
) -> DataFrame:
    """Mine association rules from examples with ``url`` and ``verdict`` columns.

    Returns ``tokens``, ``verdict``, ``confidence``, ``support`` and ``anchor``, the rule's rarest
    token. A rule is pruned if removing one of its tokens would not lower its confidence. All tokens
    of all examples are used, and rule length is unbounded.
    """
    valid_df = examples.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    distinct_df = valid_df.select("url", "verdict").distinct()
    tokenized_df = stage_as_parquet(
        distinct_df.withColumn("tokens", url_tokens(F.col("url")))
    )
    n_examples = tokenized_df.count()
    # Subtract an epsilon so floating-point error cannot raise the threshold by one URL.
    min_count = max(
        thresholds.min_examples, thresholds.min_support * n_examples - 1e-6, 1
    )

    postings = tokenized_df.select("url", "verdict", F.explode("tokens").alias("token"))
    items = stage_as_parquet(_frequent_items(postings, min_count))
    tokens_rarest_first = F.sort_array(F.collect_list(F.struct("urls", "token")))[
        "token"
    ]
    baskets = (
        lookup_join(postings, items.select("token", "urls"), ["token"], "inner")
        .groupBy("url", "verdict")
        .agg(tokens_rarest_first.alias("rest"))
    )

    patterns_by_length = list(_run_fp_growth(baskets, min_count))
    rules = (
        reduce(DataFrame.unionByName, patterns_by_length)
        .filter(F.col("improves") & (F.col("confidence") >= thresholds.min_confidence))
        .withColumn("support", F.col("agreeing") / max(n_examples, 1))
    )
    return stage_as_parquet(_expand_rules(rules, items, len(patterns_by_length)))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``mined_rule``, ``mined_verdict`` and ``confidence`` for each matching ``url``.

    Each rule is indexed only by its anchor token, so a URL joins to few candidate rules, and to
    each at most once.
    """
    tokenized_df = urls.select("url", url_tokens(F.col("url")).alias("own"))
    probes = tokenized_df.withColumn("anchor", F.explode("own"))
    candidates = lookup_join(probes, rules, ["anchor"], "inner")
    matches = candidates.filter("size(array_except(tokens, own)) = 0")
    best_rule = F.max(F.struct("confidence", "support", "verdict", "tokens")).alias(
        "best"
    )
    return (
        matches.groupBy("url")
        .agg(best_rule)
        .selectExpr(
            "url",
            "array_join(best.tokens, ' ') AS mined_rule",
            "best.verdict AS mined_verdict",
            "best.confidence",
        )
    )


def _frequent_items(postings: DataFrame, min_count: float) -> DataFrame:
    """Group frequent tokens that occur in exactly the same examples as ``members`` of one item.

    ``token`` is the item's representative member. Sets of examples are identified by their size,
    ``urls``, and a 128-bit fingerprint.
    """
    hashes = F.bit_xor(F.xxhash64("url", "verdict")), F.bit_xor(
        F.xxhash64("verdict", "url")
    )
    return (
        postings.groupBy("token")
        .agg(F.count("*").alias("urls"), F.array(*hashes).alias("fingerprint"))
        .filter(F.col("urls") >= min_count)
        .groupBy("urls", "fingerprint")
        .agg(F.collect_list("token").alias("members"))
        .select(F.array_min("members").alias("token"), "urls", "members")
    )


def _run_fp_growth(baskets: DataFrame, min_count: float) -> Iterator[DataFrame]:
    """Run FP-growth on DataFrames, yielding each verdict's frequent patterns by increasing length.

    Each row of a conditional pattern base holds a pattern's ``items``, the more frequent items that
    follow it in a basket (``rest``), and the basket count per verdict. Identical paths are merged.
    Unlike Spark's built-in FP-growth, this avoids enumerating every subset of a long, common URL.
    """
    counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    sums = [F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]
    unpivoted_counts = F.stack(
        F.lit(2), F.lit(ALLOW), ALLOW, BLOCK, F.lit(BLOCK), BLOCK, ALLOW
    )
    pattern_bases = baskets.groupBy("rest").agg(*counts)
    pattern_bases = pattern_bases.withColumn("items", F.array().cast("array<string>"))
    parents = None
    while parents is None or not parents.isEmpty():
        exploded_df = stage_as_parquet(pattern_bases).select(
            "*", F.posexplode("rest").alias("place", "item")
        )
        extended_df = exploded_df.selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, place + 2, size(rest)) AS rest",
            ALLOW,
            BLOCK,
        )
        frequent_patterns = (
            extended_df.groupBy("items")
            .agg(*sums)
            .select("items", unpivoted_counts.alias("verdict", "agreeing", "against"))
            .filter(F.col("agreeing") >= min_count)
            .withColumn("confidence", F.expr("agreeing / (agreeing + against)"))
        )
        patterns = stage_as_parquet(
            _prune_redundant_patterns(frequent_patterns, parents)
        )
        yield patterns

        parents = patterns.filter("against > 0")
        extendable_df = extended_df.filter("size(rest) > 0").join(
            parents, "items", "left_semi"
        )
        pattern_bases = extendable_df.groupBy("items", "rest").agg(*sums)


def _prune_redundant_patterns(
    patterns: DataFrame, parents: DataFrame | None
) -> DataFrame:
    """Keep the patterns in which every item excludes at least one counterexample.

    An item that excludes none also excludes none in any superset of the pattern, so it can never
    raise confidence. ``improves`` flags patterns with higher confidence than all their parents.
    """
    if parents is None:
        return patterns.withColumn("improves", F.lit(True))
    parent_itemsets = F.transform("items", lambda item: F.array_remove("items", item))
    parent_stats = parents.selectExpr(
        "items AS shorter",
        "verdict",
        "against AS against_general",
        "confidence AS general",
    )
    return (
        patterns.withColumn("shorter", F.explode(parent_itemsets))
        .join(parent_stats, ["shorter", "verdict"])
        .filter("against < against_general")
        .groupBy(*patterns.columns)
        .agg(F.count("*").alias("useful"), F.max("general").alias("general"))
        .filter("useful = size(items)")
        .selectExpr(*patterns.columns, "general < confidence AS improves")
    )


def _expand_rules(rules: DataFrame, items: DataFrame, max_length: int) -> DataFrame:
    """Emit a rule per combination of one member per item, as a new URL may contain only one."""
    rule_columns = ["verdict", "confidence", "support"]
    exploded_df = rules.select(
        "items", *rule_columns, F.posexplode("items").alias("place", "token")
    )
    choices = F.sort_array(F.collect_list(F.struct("place", "members")))[
        "members"
    ].alias("choices")
    expanded_df = (
        lookup_join(exploded_df, items, ["token"], "inner")
        .groupBy("items", *rule_columns)
        .agg(choices)
    )
    token_columns = [f"token_{position}" for position in range(max_length)]
    for position, name in enumerate(token_columns):
        expanded_df = expanded_df.withColumn(
            name, F.explode_outer(F.get("choices", position))
        )
    tokens = F.sort_array(F.array_compact(F.array(*token_columns)))
    return expanded_df.select(
        tokens.alias("tokens"), *rule_columns, F.col(token_columns[0]).alias("anchor")
    )


def _apply_url_list(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """Look up each host and its parent domains, up to the depth of the list's deepest entry."""
    entries = url_list.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    )
    max_depth = entries.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    domains_expr = (
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    parsed_df = urls.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    probes = parsed_df.withColumn(
        "domain", F.explode(F.array_distinct(F.expr(domains_expr)))
    )

    rule = F.concat("domain", "prefix")
    candidate = F.struct(F.length(rule), "verdict", rule.alias("rule"))
    longest_match = F.max(
        F.when(F.col("path").startswith(F.col("prefix")), candidate)
    ).alias("entry")
    matched_df = (
        lookup_join(probes, entries, ["domain"])
        .groupBy("url", "host", "path")
        .agg(longest_match)
    )
    return matched_df.select("url", "host", "path", "entry.rule", "entry.verdict")
