"""Tests for license scanning, using a brute-force reference and synthetically edited notices."""

from __future__ import annotations

import random
import re

import pytest

from careledger.llm.license_templates import (
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from careledger.llm.licenses import scan_licenses
from careledger.llm.queries import license_labels
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    sort_rows,
    read_sample_rows,
    write_corpus,
)

BASE_COLUMNS = "doc_id n_words n_base first_word last_word base_labels".split()
LICENSE_NAMES = {
    "gpl": ["gnu", "general", "public", "license"],
    "apache": ["apache", "license"],
    "cc-by": ["cc", "by"],
    "mit": ["mit", "license"],
}


def reference_license_search(doc_id: int | None, text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (i, label)
        for label, name in LICENSE_NAMES.items()
        for i, word in enumerate(words)
        if word == name[0] and words[i : i + len(name)] == name
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return doc_id, len(words), len(matches), first_start, last_start, labels


def test_license_name_matches_agree_with_reference_search(spark, sample_dir, tmp_path):
    rng = random.Random(9)
    fragments = [
        "GNU general",
        "public",
        "License",
        "MIT",
        "cc",
        "by",
        "Apache",
        "mİt",
        "licenseé",
        "4",
    ]
    random_texts = (
        "".join(rng.choice(fragments) + rng.choice(" -_\n") for _ in range(40))
        for _ in range(200)
    )
    synthetic_docs = enumerate(
        [*random_texts, "cc by", "by cc", "cc by " * 20_000], 10**6
    )
    docs = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
        *synthetic_docs,
    ]
    docs += [(None, "MIT license"), (None, "cc by"), (5, "cc by"), (5, "cc by")]
    rows = license_labels(spark, write_corpus(tmp_path, documents=docs)).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(
        reference_license_search(*doc) for doc in docs
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1 if row.labels else 0)


def test_edits_shift_alignment_and_lower_similarity(spark):
    notice = "a b c d e f g h i j k l m n o p q r s t"
    expected_by_text = {
        f"x x {notice} x": [(2, 22, 1.0)],
        notice.replace("j", "x"): [(0, 20, 0.95)],
        notice.replace("e", "e x x").replace("o", ""): [(0, 21, 0.85)],
        notice.replace("j", "j x x x x"): [(0, 24, 0.8)],
        notice.replace("j", "j x x x x x"): [],
        notice.replace("f", "x").replace("h", "x"): [(0, 20, 0.9)],
        notice.replace("a b", ""): [(0, 18, 0.9)],
        notice.replace("f g h i j", "x x x x x"): [],
        f"{notice[20:]} {notice[:20]}": [],
        f"{notice} {notice}": [(0, 20, 1.0), (20, 40, 1.0)],
    }
    docs_df = make_docs_df(
        spark,
        list(enumerate(expected_by_text)),
        "words",
        "size",
        "matches",
        "template",
        "doc",
    )
    rows = collect_sorted_rows(
        scan_licenses(docs_df, [LicenseTemplate("made-up", notice, 0.8)]),
        "doc_id",
        "matches",
    )
    actual = [
        [(m.start, m.end, round(m.similarity, 9)) for m in matches]
        for _, matches in rows
    ]
    assert actual == list(expected_by_text.values())


def test_match_extends_past_edits_near_notice_boundaries(spark):
    # The edits to this notice are synthetic.
    expected_by_text = {
        "This is free and unencumbered software released into a public domain": (
            0,
            11,
            1,
        ),
        "So: this is good and unencumbered software released into the public domain": (
            1,
            12,
            1,
        ),
        "x This is a free and unencumbered software released into the wide public domain x": (
            1,
            14,
            2,
        ),
    }
    rows = collect_sorted_rows(
        scan_licenses(make_docs_df(spark, list(enumerate(expected_by_text)))),
        "doc_id",
        "matches",
    )
    assert [
        [(m.label, m.start, m.end, m.similarity) for m in matches]
        for _, matches in rows
    ] == [
        [("unlicense", start, end, pytest.approx(1 - edits / 11))]
        for start, end, edits in expected_by_text.values()
    ]


def min_edit_distance(words: list[str], pattern: list[str]) -> int:
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def test_similarity_of_edited_notices_matches_brute_force_edit_distance(spark):
    # The notices are randomly corrupted for this test only.
    rng, docs, expected = random.Random(10), [], []
    notices = [re.findall(r"\w+", notice.text.lower()) for notice in NOTICE_TEMPLATES]
    for doc_id in range(600):
        words = list(rng.choice(notices))
        for _ in range(rng.randint(0, 6)):
            position = rng.randrange(len(words))
            new_word = rng.choice(["x", rng.choice(words)])
            words[position : position + 1] = rng.choice(
                [[], [new_word], [new_word, words[position]]]
            )
        words = ["y"] * rng.randint(0, 8) + words + ["y"] * rng.randint(0, 8)
        docs.append((doc_id, " ".join(words)))
        similarities = [
            round(1 - min_edit_distance(words, notice) / len(notice), 9)
            for notice in notices
        ]
        expected.append(
            [(index, value) for index, value in enumerate(similarities) if value >= 0.8]
        )
    rows = collect_sorted_rows(
        scan_licenses(make_docs_df(spark, docs), NOTICE_TEMPLATES), "doc_id", "matches"
    )
    actual = [
        [(m.template, round(m.similarity, 9)) for m in matches] for _, matches in rows
    ]
    assert actual == expected and 300 < sum(map(bool, expected)) < 600


def test_each_template_matches_its_own_text_and_notices_add_labels(spark, tmp_path):
    edited_notice = (
        "// Permission is hereby granted, free of charge, to anyone obtaining a copy of this\n"
        "// code and associated documentation files (the Software), to deal in the Software without"
    )
    docs = [
        *enumerate(template.text for template in TEMPLATES),
        (99, edited_notice),
        (100, "CC BY-NC 4.0"),
    ]
    rows = collect_sorted_rows(
        license_labels(spark, write_corpus(tmp_path, documents=docs))
    )
    assert all(
        template.label in row[6].split(",") for template, row in zip(TEMPLATES, rows)
    )
    assert rows[-2][5:] == ("", "mit", pytest.approx(1 - 4 / 29))
    assert rows[-1][5:] == ("cc-by", "cc-by,cc-by-nc", 1)


def test_rejects_templates_that_are_empty_or_exceed_broadcast_limit(spark):
    for templates in (
        [],
        [LicenseTemplate("empty", "--")],
        [LicenseTemplate("long", "word " * 251)],
    ):
        with pytest.raises(ValueError, match="1 to"):
            scan_licenses(make_docs_df(spark, []), templates)
