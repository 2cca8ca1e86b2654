import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from ringrank.llm import jobs
from ringrank.llm import license_templates as wordings
from ringrank.llm.corpus import read_corpus_table
from ringrank.llm.licenses import find_license_matches, scan_licenses
from tests.llm.support import collect_by_id, make_corpus, edited, generate_words

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
}


@pytest.mark.parametrize("percent", [50, 80])
def test_pruning_matches_brute_force_template_comparison(spark, percent):
    rng = random.Random(1)
    words = generate_words(120, 1)
    templates = [
        (f"L{size:03d}", " ".join(words[:size])) for size in (4, 9, 20, 30, 70, 120)
    ]
    texts = [
        edited(words[: rng.randint(4, 120)], rng.randrange(5), seed)
        for seed in range(300)
    ]

    def dice_coefficient(*text_pair: str) -> float:
        left, right = (
            set(pairwise(re.findall("[a-z]+|[0-9]+", text))) for text in text_pair
        )
        return 2 * len(left & right) / (len(left) + len(right))

    scores = (
        [(name, dice_coefficient(text, template)) for name, template in templates]
        for text in texts
    )
    best_matches = enumerate(max(row, key=lambda score: score[1]) for row in scores)
    result = find_license_matches(
        make_corpus(spark, enumerate(texts)), templates, percent
    )
    expected = {
        doc_id: score for doc_id, score in best_matches if score[1] >= percent / 100
    }
    assert (
        collect_by_id(result.filter("scope = 'document'"), "license", "dice")
        == expected
    )


def test_detects_licenses_in_files_comments_and_prose(spark):
    filler = " ".join(generate_words(300, 1))
    bsd2_text = wordings.BSD_CLAUSES + wordings.BSD_DISCLAIMER
    cases = {
        f"Copyright 2020 Example\n{wordings.MIT_GRANT}{wordings.MIT_TERMS}".upper(): "MIT",
        f"All rights reserved.\n{bsd2_text}": "BSD-2-Clause",
        wordings.BSD_CLAUSES
        + wordings.BSD_THIRD_CLAUSE
        + wordings.BSD_DISCLAIMER: "BSD-3-Clause",
        f"{textwrap.indent(wordings.MPL_HEADER, '# ')}\n#\n{filler}": "MPL-2.0",
        f"{filler}. This project is distributed under the ISC licence. More {filler}": "ISC",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Released under the GNU GPL v2": "GPL-2.0",
        "They lost their license under the bridge near MIT.": None,
    }
    result = scan_licenses(make_corpus(spark, enumerate(cases)))
    assert collect_by_id(result, "license") == dict(enumerate(cases.values()))


def test_equivalent_wordings_score_as_exact_matches(spark):
    cases = {
        "This file is licensed under the MIT License.": "MIT",
        "This code is released under the MIT License.": "MIT",
        "Available under the MIT License.": "MIT",
        "This content is licensed under CC BY 4.0.": "CC-BY-4.0",
        "This content is available under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Distributed under the terms of the ISC License.": "ISC",
        wordings.MIT_GRANT.replace("sublicense", "sublicence"): "MIT",
    }
    result = collect_by_id(
        scan_licenses(make_corpus(spark, enumerate(cases))), "license", "dice"
    )
    assert result == {doc_id: (name, 1) for doc_id, name in enumerate(cases.values())}


def test_detects_multi_paragraph_licenses_in_long_texts(spark):
    def make_header(*parts: str) -> str:
        body = re.sub(r"\n(?=[1-3]\. |THIS SOFTWARE IS)", "\n\n", "".join(parts))
        return f"Copyright 2020 Example\nAll rights reserved.\n{body}"

    filler = textwrap.fill(" ".join(generate_words(600, 1)))
    rights_reserved = "All-Rights-Reserved"
    bsd2_header = make_header(wordings.BSD_CLAUSES, wordings.BSD_DISCLAIMER)
    bsd3_header = make_header(
        wordings.BSD_CLAUSES, wordings.BSD_THIRD_CLAUSE, wordings.BSD_DISCLAIMER
    )
    cases = {
        f"{bsd2_header}\n\n{filler}": ["BSD-2-Clause"],
        f"{bsd3_header}\n\n{filler}": ["BSD-3-Clause"],
        f"{filler}\n{textwrap.indent(bsd3_header, '// ')}\n{filler}": ["BSD-3-Clause"],
        f"{bsd2_header}\n\n{bsd3_header}\n\n{filler}": ["BSD-3-Clause", "BSD-2-Clause"],
        f"{bsd2_header}\nLicensed under\nthe ISC License\n{filler}": [
            "BSD-2-Clause",
            "ISC",
        ],
    }
    result = collect_by_id(
        scan_licenses(make_corpus(spark, enumerate(cases))),
        "license",
        "dice",
        "licenses",
    )
    for doc_id, names in enumerate(cases.values()):
        assert result[doc_id] == (names[0], 1, sorted([rights_reserved, *names]))


@pytest.mark.parametrize("percent", [50, 80])
def test_pruning_keeps_highest_scoring_line_run(spark, percent):
    rng, words = random.Random(2), list("abcdefghi")
    template_bigrams = set(pairwise(words))
    candidate_lines = [
        words[:3],
        words[3:6],
        words[6:],
        words[2:7],
        ["a"],
        ["x"],
        ["y", "z"],
    ]
    texts = [
        [
            line
            for line in rng.choices(candidate_lines, k=10)
            for _ in range(rng.choice([1, 1, 9]))
        ]
        for _ in range(100)
    ]

    def compute_best_score(lines: list[list[str]]) -> float:
        bounds = combinations(range(len(lines) + 1), 2)
        runs = (set(pairwise(sum(lines[start:stop], []))) for start, stop in bounds)
        counts = (
            (len(run & template_bigrams), len(run) + len(template_bigrams))
            for run in runs
        )
        return max(
            (2 * n * n / total for n, total in counts if 200 * n >= percent * total),
            default=0,
        )

    docs = make_corpus(
        spark, enumerate("\n".join(map(" ".join, lines)) for lines in texts)
    )
    runs = find_license_matches(docs, [("A", " ".join(words))], percent).filter(
        "scope = 'run'"
    )
    result = (
        runs.selectExpr("doc_id", "shared * dice AS strength")
        .groupBy("doc_id")
        .max("strength")
    )
    expected = {
        doc_id: score
        for doc_id, score in enumerate(map(compute_best_score, texts))
        if score
    }
    assert expected and collect_by_id(result, "max(strength)") == pytest.approx(
        expected
    )


def test_edge_case_rows_and_ties(spark):
    templates = [
        ("B", "free for all"),
        ("A", "Free for all!"),
        ("C", "ask first please"),
    ]
    long_text = "Some words here.\n" * 50_000 + "Free for all. Ask first, please."
    rows = [
        (1, None),
        (2, ""),
        (3, "free"),
        (4, long_text),
        (4, long_text),
        (None, "free for all"),
    ]
    result = collect_by_id(
        scan_licenses(make_corpus(spark, rows), templates),
        "license",
        "dice",
        "licenses",
    )
    assert result == {
        **dict.fromkeys([1, 2, 3], (None, None, [])),
        4: ("A", 1, ["A", "C"]),
    }
    assert scan_licenses(make_corpus(spark, [])).count() == 0


def test_detects_license_notices_in_sample(spark, medium):
    result = collect_by_id(jobs.document_licenses(spark, medium), "licenses")
    for doc_id, text in collect_by_id(read_corpus_table(spark, medium), "text").items():
        assert result[doc_id] == sorted(
            name for notice, name in NOTICES.items() if notice in text
        )
