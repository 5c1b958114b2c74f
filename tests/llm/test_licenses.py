import random
import re

import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tillhouse.llm import reports
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.license_notices import STANDARD_NOTICES
from tillhouse.llm.licenses import ROWS_PER_BAND, TemplateIndex, scan_licenses

STATEMENTS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def matches(texts, index=None):
    return (index or TemplateIndex()).scan(pa.array(texts))["matches"].to_pylist()


def shingles(words):
    return list(zip(words, words[1:], words[2:]))


def test_lsh_bands_meet_target_collision_probability():
    index = TemplateIndex()
    assert 1 - (1 - index.least_similarity**ROWS_PER_BAND) ** index.n_bands >= 0.9999


def test_each_notice_matches_only_its_own_license():
    rng = random.Random(0)
    texts = [
        f"É {random_text(rng, 40)}\n# {notice.upper()}\n{random_text(rng, 40)}"
        for _, notice in STANDARD_NOTICES
    ]
    for (license, notice), text, actual in zip(
        STANDARD_NOTICES, texts, matches(texts), strict=True
    ):
        assert [(match["license"], match["containment"]) for match in actual] == [
            (license, 1)
        ]
        assert re.findall(
            r"\w+", text[actual[0]["start"] : actual[0]["end"]]
        ) == re.findall(r"\w+", notice.upper())


def test_edited_template_detection_matches_brute_force():
    rng = random.Random(0)
    templates = [
        (f"made-up-{size}", " ".join(f"w{size}x{n}" for n in range(size)))
        for size in (3, 6, 9, 17, 25, 60)
    ]
    texts = []
    for _ in range(600):
        words = rng.choice(templates)[1].split()
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        texts.append(
            f"{random_text(rng, rng.randrange(9))} {' '.join(words)} {random_text(rng, rng.randrange(9))}"
        )
    for text, actual in zip(
        texts, matches(texts, TemplateIndex(templates)), strict=True
    ):
        text_shingles, expected = shingles(text.split()), {}
        for name, template in templates:
            target = set(shingles(template.split()))
            windows = (
                text_shingles[start : start + int(len(target) / 0.8)]
                for start in range(len(text_shingles) + 1)
            )
            if (
                containment := max(
                    len(target.intersection(window)) for window in windows
                )
                / len(target)
            ) >= 0.8:
                expected[name] = containment
        assert {match["license"]: match["containment"] for match in actual} == expected


def test_matches_do_not_cross_document_boundaries():
    assert (
        matches(["All rights", "reserved", "", "under the", "MIT License"]) == [[]] * 5
    )


def test_finds_all_notices_in_long_text(documents):
    filler = random_text(random.Random(0), 60_000)
    text = f"All rights reserved. {filler} under CC0 1.0 {filler} all rights RESERVED"
    *edge_case_rows, long_row = scan_licenses(
        documents([*EDGE_CASE_TEXTS, text])
    ).collect()
    assert all(row.licenses == row.matches == [] for row in edge_case_rows)
    assert (long_row.licenses, len(long_row.matches)) == (
        ["CC0-1.0", "LicenseRef-All-Rights-Reserved"],
        3,
    )


def test_too_short_template_raises():
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([("MIT", "MIT License")])


def test_detects_corpus_license_statements_without_false_positives(spark, medium_dir):
    for row in (
        reports.document_licenses(spark, medium_dir)
        .join(read_corpus(spark, medium_dir), "doc_id")
        .collect()
    ):
        expected = {
            license
            for statement, license in STATEMENTS.items()
            if statement in row.text
        }
        assert expected <= set(row.licenses) <= set(STATEMENTS.values())
        assert not row.licenses or re.search(
            "licensed? |released under|rights reserved", row.text.lower()
        )
