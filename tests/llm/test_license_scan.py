"""Tests for license scanning on synthetic documents that quote real license texts."""

import re
from random import Random

import pyarrow as pa
import pytest

from carrel.llm.license_scan import TemplateIndex, scan_licenses
from carrel.llm.license_templates import (
    BSD_GRANT,
    BSD_THIRD_CLAUSE,
    MIT_GRANT,
    ALL_RIGHTS_RESERVED,
    common_templates,
)
from tests.llm.support import make_dataframe, random_text, words


def max_containment(template: list[str], text: list[str]) -> float:
    template_shingles, text_shingles = (
        list(zip(tokens, tokens[1:], tokens[2:], strict=False))
        for tokens in (template, text)
    )
    return max(
        len(
            set(template_shingles)
            & set(text_shingles[i : i + 2 * len(template_shingles)])
        )
        for i in range(len(text_shingles))
    ) / len(set(template_shingles))


def test_each_template_matches_only_its_license_at_any_offset():
    rng, templates = Random(0), common_templates()
    texts = [
        f"{random_text(rng, rng.randrange(40))} {template.upper()} {random_text(rng, 9)}"
        for _, template in templates
    ]
    results = TemplateIndex(templates, 0.8, 1e-4).scan(pa.array(texts))
    assert [
        [(match["license"], match["containment"]) for match in matches]
        for matches in results
    ] == [[(license_id, 1.0)] for license_id, _ in templates]


def test_lsh_bands_retrieve_all_matches_meeting_containment_threshold():
    rng = Random(1)
    templates = [words(rng, length, "abcdefgh") for length in (3, 7, 12, 20, 35, 90)]
    index = TemplateIndex(
        [
            (str(template_id), " ".join(template))
            for template_id, template in enumerate(templates)
        ],
        0.8,
        1e-4,
    )
    outcomes = set()
    for _ in range(400):
        template_id = rng.randrange(len(templates))
        edited_copy = [
            word if rng.random() > 0.06 else "changed"
            for word in templates[template_id]
            if rng.random() > 0.02
        ]
        text = (
            words(rng, rng.randrange(3, 40), "xyz")
            + edited_copy
            + words(rng, rng.randrange(20), "xyz")
        )
        containment = max_containment(templates[template_id], text)
        (matches,) = index.scan(pa.array([" ".join(text)]))
        assert [(match["license"], match["containment"]) for match in matches] == [
            (str(template_id), containment)
        ] * (containment >= 0.8)
        outcomes.add((containment >= 0.8) + (containment == 1))
    assert outcomes == {0, 1, 2}


@pytest.mark.parametrize("gap", [0, 5, 600])
def test_reports_every_occurrence_when_one_template_contains_another(gap):
    parts = [
        f"{BSD_GRANT} {BSD_THIRD_CLAUSE}",
        BSD_GRANT,
        MIT_GRANT,
        MIT_GRANT,
        BSD_GRANT,
    ]
    text = f"\n{random_text(Random(2), gap)}\n".join(parts)
    (matches,) = TemplateIndex(common_templates(), 0.8, 1e-4).scan(pa.array([text]))
    assert [match["license"] for match in matches] == [
        "BSD-3-Clause",
        "BSD-2-Clause",
        "MIT",
        "MIT",
        "BSD-2-Clause",
    ]
    assert [text[match["start"] : match["end"]] for match in matches] == [
        part.strip(" \n.:") for part in parts
    ]


def test_consecutive_edited_copies_match_once_each():
    rng = Random(3)
    template = words(rng, 60, "abcdefgh")
    index = TemplateIndex([("own", " ".join(template))], 0.8, 1e-4)
    for _ in range(200):
        # Simulate edits by replacing up to three words in each copy.
        edits = [
            rng.sample(range(60), rng.randrange(4)) for _ in range(rng.randint(2, 6))
        ]
        edited_copies = [
            ["changed" if i in positions else word for i, word in enumerate(template)]
            for positions in edits
        ]
        (matches,) = index.scan(pa.array([" ".join(map(" ".join, edited_copies))]))
        assert [match["containment"] for match in matches] == [
            max_containment(template, copy) for copy in edited_copies
        ]


def test_handles_comment_markers_edits_near_misses_and_edge_cases(spark):
    customized_bsd = f"{BSD_GRANT} {BSD_THIRD_CLAUSE}".replace(
        "the copyright holder", "Acme"
    )
    fragmented_mit = re.sub(r"((?:\S+\s+){12})", r"\1" + "filler " * 200, MIT_GRANT)
    cases = [
        ("é" * 5 + "\n# " + MIT_GRANT.replace("\n", "\n# "), ["MIT"]),
        (
            f"Copyright Acme. All rights reserved.\n{customized_bsd}",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ),
        ("word " * 400_000 + "(CC BY-NC-SA 4.0)", ["CC-BY-NC-SA-4.0"]),
        (
            "She studied at MIT and has a license to drive. All rights of way are reserved.",
            [],
        ),
        (fragmented_mit, []),
        (None, []),
        ("", []),
    ] * 2
    scanned_df = scan_licenses(
        make_dataframe(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    rows = scanned_df.orderBy("doc_id").select("licenses", "matches").collect()
    assert [row.licenses for row in rows] == [licenses for _, licenses in cases]
    (match,) = rows[0].matches
    assert (match.start, match.end) == (8, len(cases[0][0]) - 1)


def test_handles_empty_input_and_rejects_short_template(spark):
    assert (
        scan_licenses(make_dataframe(spark, [])).select("licenses", "matches").collect()
        == []
    )
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(make_dataframe(spark, []), [("MIT", "MIT License")])
