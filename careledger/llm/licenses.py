"""Detect license names and notices in documents using n-gram diagonal voting.

Each document's word n-grams are hashed and joined to the template n-grams. Each hit votes for a
diagonal: its position in the document minus its position in the template. An exact match puts all
its votes on one diagonal, while insertions and deletions shift later votes to a nearby one. Nearby
diagonals are therefore merged into bands, and bands with enough votes are verified by edit distance.

Documents are scanned once and never shuffled: each hit carries the context needed to verify it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.llm.batches import ascii_lower, text_or_empty
from careledger.llm.license_templates import TEMPLATES, LicenseTemplate
from careledger.operators.joins import lookup_join
from careledger.workspace import stage_as_parquet

NGRAM_SIZE = 3
# Maximum gap between consecutive diagonals in the same band.
MAX_DIAGONAL_DRIFT = 6
# Together, these limits cap the broadcast index at 500,000 entries.
MAX_TEMPLATES = 2_000
MAX_TEMPLATE_WORDS = 250

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_words`` and license ``matches`` for each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Matches are
    sorted by position and may overlap. Each has ``start`` and ``end`` (zero-based word offsets, end
    exclusive), ``template`` (an index into ``templates``), ``label`` and ``similarity`` (one minus
    the word-level edit distance divided by the template length). A template shorter than
    ``ngram_size`` is treated as a single n-gram.

    Text is never truncated, and null text has no words or matches. Each input row produces one
    output row, even if its id is null or duplicated. Empty input returns an empty DataFrame. Other
    columns are ignored, regardless of their names.
    """
    templates_df, ngram_sizes = _prepare_templates(
        docs.sparkSession, templates, ngram_size
    )
    index_df = _hash_ngrams(templates_df, ngram_sizes).filter("gram IS NOT NULL")
    # A match containing a hit lies within the template's extent on that diagonal, padded by the
    # allowed number of edits.
    index_df = index_df.selectExpr(
        "gram",
        "template",
        "place AS template_place",
        "place + edits AS behind",
        "size(words) - place + edits AS ahead",
    )

    text = text_or_empty(text_column)
    tokenized_df = docs.select(
        F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("content")).alias(
            "doc"
        ),
        F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    # Keep each document's first n-gram even without a hit, so every document appears in the output.
    is_first_ngram = (F.col("size") == ngram_sizes[0]) & (
        F.coalesce("place", F.lit(0)) == 0
    )
    context_start = F.greatest(F.expr("place - behind"), F.lit(0))
    hits_df = stage_as_parquet(
        _hash_ngrams(tokenized_df, ngram_sizes)
        .join(F.broadcast(index_df), "gram", "left")
        .filter(is_first_ngram | F.col("template").isNotNull())
        .select(
            "doc",
            is_first_ngram.alias("heads"),
            F.size("words").cast("long").alias("n_words"),
            "template",
            "place",
            F.expr("place - template_place").alias("diagonal"),
            context_start.alias("opening"),
            F.slice(
                "words", context_start + 1, F.expr("place + ahead") - context_start
            ).alias("context"),
        )
    )

    spans_df = _verify_candidates(
        _find_candidate_bands(hits_df, templates_df), templates_df
    )
    matches_df = spans_df.groupBy("doc").agg(
        F.sort_array(F.collect_set("span")).alias("matches")
    )
    return lookup_join(hits_df.filter("heads"), matches_df, ["doc"]).select(
        F.col("doc.id").alias(id_column),
        "n_words",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the templates with their n-gram ``size`` and max ``edits``, and the distinct sizes."""
    if not 0 < len(templates) <= MAX_TEMPLATES:
        raise ValueError(f"Give 1 to {MAX_TEMPLATES} templates")
    rows = []
    for template_id, template in enumerate(templates):
        words = re.findall(_WORD_PATTERN, template.text.encode().lower().decode())
        if not 0 < len(words) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"A template needs 1 to {MAX_TEMPLATE_WORDS} words: {template.label}"
            )
        max_edits = math.floor(round(len(words) * (1 - template.min_similarity), 9))
        rows.append(
            (template_id, template.label, words, min(ngram_size, len(words)), max_edits)
        )
    table = pa.table(
        list(map(list, zip(*rows))), ["template", "label", "words", "size", "edits"]
    )
    schema = "template int, label string, words array<string>, size int, edits int"
    return spark.createDataFrame(table, schema), sorted(set(table["size"].to_pylist()))


def _hash_ngrams(df: DataFrame, ngram_sizes: list[int]) -> DataFrame:
    """Explode ``words`` into one row per position (``place``) and n-gram ``size``.

    If the input already has a ``size`` column, each row uses only its own size.

    ``gram`` is a cyclic-polynomial rolling hash: each word is hashed once, and a window is the XOR
    of its word hashes, each rotated by its offset. It is null for incomplete windows.
    """
    hashed_df = df.withColumn(
        "hashes", F.expr("transform(words, word -> xxhash64(word))")
    )
    if "size" not in df.columns:
        hashed_df = hashed_df.withColumn("size", F.explode(F.lit(ngram_sizes)))

    def rotate_hash(offset: int) -> Column:
        word_hash = F.get("hashes", F.col("place") + offset)
        rotated = F.shiftleft(word_hash, offset).bitwiseOR(
            F.shiftrightunsigned(word_hash, 64 - offset)
        )
        return F.when(F.col("size") > offset, rotated).otherwise(0)

    ngram_hash = reduce(
        lambda acc, i: acc.bitwiseXOR(rotate_hash(i)),
        range(1, ngram_sizes[-1]),
        F.col("first"),
    )
    exploded_df = hashed_df.select(
        "*", F.posexplode_outer("hashes").alias("place", "first")
    )
    return exploded_df.withColumn("gram", ngram_hash)


def _find_candidate_bands(hits_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return bands of nearby diagonals with enough votes, each with its ``windows`` in text order.

    One edit affects at most ``size`` n-grams, so any span within the edit limit reaches
    ``min_votes``.
    """
    # All hits on a diagonal share the same context, and duplicate rows vote only once.
    diagonals_df = (
        hits_df.filter("template IS NOT NULL")
        .groupBy(
            "doc",
            "template",
            "diagonal",
            F.struct("opening", "context").alias("window"),
        )
        .agg(F.size(F.collect_set("place")).alias("votes"))
    )
    thresholds_df = templates_df.selectExpr(
        "template",
        f"least(edits, {MAX_DIAGONAL_DRIFT}) AS drift",
        "size(words) - size + 1 - edits * size AS min_votes",
    )
    window_spec = Window.partitionBy("doc", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window_spec)
    return (
        diagonals_df.join(F.broadcast(thresholds_df), "template")
        .withColumn("band", F.count_if(gap > F.col("drift")).over(window_spec))
        .groupBy("doc", "template", "band", "min_votes")
        .agg(
            F.sum("votes").alias("votes"),
            F.sort_array(F.collect_list("window")).alias("windows"),
        )
        .filter("votes >= min_votes")
    )


def _verify_candidates(bands_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each band's best match as ``span``, if it is within the template's edit limit."""
    # A band's windows overlap, so take words from each only up to the start of the next.
    slice_length = (
        "coalesce(get(windows, i + 1).opening - own.opening, size(own.context))"
    )
    passage = F.expr(
        f"flatten(transform(windows, (own, i) -> slice(own.context, 1, {slice_length})))"
    )
    candidates_df = bands_df.join(F.broadcast(templates_df), "template")
    best_match = _best_approximate_match(
        passage, F.expr("windows[0].opening"), F.col("words")
    )
    candidates_df = candidates_df.select("*", F.inline(F.array(best_match)))
    span = F.struct(
        F.expr("bigint(end - length)").alias("start"),
        F.expr("bigint(end)").alias("end"),
        "template",
        "label",
        F.expr("1 - distance / size(words)").alias("similarity"),
    )
    return candidates_df.filter("distance <= edits").select("doc", span.alias("span"))


def _best_approximate_match(
    passage: Column, start_offset: Column, pattern: Column
) -> Column:
    """Return ``distance``, ``length`` and ``end`` of the span with fewest edits from ``pattern``.

    Uses Sellers' algorithm: after each passage word, cell ``n`` holds the best span ending there
    for the first ``n`` pattern words. Ties go to the shortest span, then the earliest.
    ``start_offset`` is the position of the passage's first word in the document.
    """

    def make_cell(distance: Column, length: Column) -> Column:
        return F.struct(distance.alias("distance"), length.alias("length"))

    def make_state(cells: Column, end: Column, best: Column | None = None) -> Column:
        last = F.element_at(cells, -1).withField("end", end)
        best = last if best is None else F.least(best, last)
        return F.struct(cells.alias("cells"), end.alias("end"), best.alias("best"))

    def advance(state: Column, word: Column) -> Column:
        def append_cell(cells: Column, pattern_word: Column) -> Column:
            substitution, insertion = (
                F.get(state["cells"], F.size(cells) - offset) for offset in (1, 0)
            )
            deletion = F.element_at(cells, -1)
            best_cell = F.least(
                make_cell(
                    substitution["distance"] + (word != pattern_word).cast("int"),
                    substitution["length"] + 1,
                ),
                make_cell(insertion["distance"] + 1, insertion["length"] + 1),
                make_cell(deletion["distance"] + 1, deletion["length"]),
            )
            return F.concat(cells, F.array(best_cell))

        def finish(cells: Column) -> Column:
            return make_state(cells, state["end"] + 1, state["best"])

        return F.aggregate(
            pattern, F.array(make_cell(F.lit(0), F.lit(0))), append_cell, finish
        )

    initial_cells = F.transform(
        F.sequence(F.lit(0), F.size(pattern)), lambda n: make_cell(n, F.lit(0))
    )
    return F.aggregate(passage, make_state(initial_cells, start_offset), advance)[
        "best"
    ]
