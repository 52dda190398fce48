import re
from random import Random

import pytest

from tallyhouse.llm.license_templates import (
    NOTICES,
    TEMPLATES,
    Template,
    make_passage_templates,
    make_phrase_template,
)
from tallyhouse.llm.licenses import (
    find_licenses,
    find_license_copies,
    extract_license_evidence,
    scan_licenses,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, generate_text
from tests.support import get_physical_plan, collect_tuples


def reference_tokenize(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_matches(text, templates, stride):
    """Yield matches by checking each template against every block and each phrase at every word offset."""
    words = reference_tokenize(text)
    for template_id, template in enumerate(templates):
        template_words = set(template.words)
        for start in range(0, len(words), 1 if template.is_phrase else stride):
            containment = len(
                template_words.intersection(words[start : start + 2 * stride])
            ) / len(template_words)
            is_exact_match = (
                words[start : start + len(template.words)] == template.words
            )
            if (
                is_exact_match
                if template.is_phrase
                else containment >= template.threshold
            ):
                yield template_id, template.label, start, containment


def test_filtered_search_matches_brute_force(spark):
    rng = Random(1)
    vocabulary = [f"w{n}" for n in range(40)]

    def generate_zipf_text(num_words):
        return " ".join(
            rng.choices(vocabulary, [1 / (n + 1) for n in range(40)], k=num_words)
        )

    templates = [
        Template(f"t{n}", generate_zipf_text(n % 10 + 1), (0.3, 0.6, 0.8, 1.0)[n % 4])
        for n in range(40)
    ]
    templates += [
        make_phrase_template(f"p{n}", generate_zipf_text(n % 3 + 1)) for n in range(10)
    ] + [make_phrase_template("echo", "w0 w0")]
    rows = [
        (
            n,
            f"{generate_zipf_text(rng.randrange(40))} {generate_text(n, n % 3)} {generate_zipf_text(n % 20)}",
        )
        for n in range(200)
    ]
    expected = sorted(
        (n, *match)
        for n, text in rows
        for match in brute_force_matches(text, templates, 10)
    )
    assert (
        len(expected) > 5000
        and collect_tuples(find_licenses(make_documents_df(spark, rows), templates, 10))
        == expected
    )


def test_finds_reworded_and_reflowed_notices_at_any_offset(spark):
    def rewrite_as_comment(notice):
        return "\n * ".join(
            " ".join([*notice.split()[:3], "hereafter", *notice.split()[4:]])
            .upper()
            .split(", ")
        )

    rows = [
        (
            n,
            f"{generate_text(n, n)} {rewrite_as_comment(NOTICES[n % 8].text)} {generate_text(n, 70)}",
        )
        for n in range(200)
    ]
    for n, labels, score in collect_tuples(
        scan_licenses(make_documents_df(spark, rows), NOTICES),
        "doc_id",
        "labels",
        "score",
    ):
        assert labels == [NOTICES[n % 8].label] and 0.8 <= score <= 1


def test_license_name_matches_only_consecutive_words(spark):
    expected = {
        "MIT\n--License; (mit_license)": ["mit"],
        "a license from MIT, the public in general": [],
        "submit licenses, MİT license, MIT License": [],
        "GNU Lesser General Public License": ["gpl", "lgpl"],
        "Licensed under CC BY-NC 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
    }
    actual = collect_tuples(
        scan_licenses(make_documents_df(spark, enumerate(expected))),
        "doc_id",
        "labels",
        "matches",
    )
    assert [labels for _, labels, _ in actual] == list(expected.values())
    assert [list(match.values()) for match in actual[0][2]] == [
        [0, "mit", 2, 0, 2, 1.0]
    ]


def test_scans_every_edge_case_row_without_python_workers(spark):
    licensed_rows = [
        (1, f"{generate_text(1, 60_000)} Apache License"),
        (None, "apache license"),
        (None, "apache license"),
    ]
    scanned_df = scan_licenses(make_documents_df(spark, EDGE_CASE_ROWS + licensed_rows))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop", get_physical_plan(scanned_df)
    )
    expected = [
        (n, len(reference_tokenize(text)), [], 0.0) for n, text in EDGE_CASE_ROWS
    ]
    expected += [
        (n, len(reference_tokenize(text)), ["apache"], 1.0) for n, text in licensed_rows
    ]
    assert collect_tuples(
        scanned_df, "doc_id", "n_words", "labels", "score"
    ) == sort_rows(expected)
    assert (
        collect_tuples(scanned_df.where("score > 0"), "matches.places") == [([1],)] * 3
    )
    assert collect_tuples(scan_licenses(make_documents_df(spark, []))) == []


def test_rejects_oversized_missing_or_empty_templates(spark):
    for templates, stride in ((TEMPLATES, 10), ((), 48)):
        with pytest.raises(ValueError, match="templates"):
            scan_licenses(make_documents_df(spark, []), templates, stride)
    with pytest.raises(ValueError, match="needs words"):
        Template("blank", "--")


@pytest.mark.parametrize("size", [1, 48, 49, 1000])
def test_passages_cover_each_word_once_within_length_bounds(size):
    words = [f"w{n}" for n in range(size)]
    passages = [
        passage.words for passage in make_passage_templates("long", " ".join(words), 48)
    ]
    assert sum(passages, []) == words and all(
        min(size, 24) <= len(passage) <= 48 for passage in passages
    )


def test_distinguishes_full_copy_from_excerpt_and_related_license(spark):
    # Both licenses are synthetic. They have ten passages each and share the first three.
    shared, strict, lax = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in (("c", 144), ("s", 336), ("l", 336))
    )
    license_texts = {"strict": " ".join(shared + strict), "lax": " ".join(shared + lax)}
    edited_text = "\n# ".join(
        "Holder" if n % 40 == 0 else word.upper()
        for n, word in enumerate(shared + strict)
    )
    rows = [
        (101, f"{'filler ' * 48_000}{edited_text}"),
        (102, " ".join(lax[:48])),
        (103, " ".join(lax[:240] * 2)),
    ]
    rows += [(None, license_texts["lax"])] * 2
    copies_df = find_license_copies(
        make_documents_df(spark, EDGE_CASE_ROWS + rows), license_texts
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop", get_physical_plan(copies_df)
    )
    assert collect_tuples(copies_df) == [
        (None, "lax", 1.0, 0, 432),
        (101, "strict", 1.0, 47_952, 48_432),
        (103, "lax", 0.5, 0, 432),
    ]
    assert (
        collect_tuples(find_license_copies(make_documents_df(spark, []), license_texts))
        == []
    )


def test_evidence_quotes_best_match_per_template_verbatim(spark):
    def get_expected_evidence(doc_id, text):
        spans = [
            word.span()
            for word in re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
        ]
        matches_by_score = sorted(
            brute_force_matches(text, templates, 48),
            key=lambda match: (match[3], -match[2]),
        )
        for template_id, label, word_offset, containment in {
            match[0]: match for match in matches_by_score
        }.values():
            matched_spans = spans[
                word_offset : word_offset
                + (
                    len(templates[template_id].words)
                    if templates[template_id].is_phrase
                    else 96
                )
            ]
            start = matched_spans[0][0]
            end = matched_spans[-1][1]
            yield doc_id, template_id, label, containment, start, end, text[start:end]

    templates = [make_phrase_template("mit", "MIT License"), *NOTICES[:3]]
    rows = [
        (
            n,
            f"/* 😀 {generate_text(n, 7 * n)}\n * {NOTICES[n % 3].text} {generate_text(n, 5 * n)} */",
        )
        for n in range(20)
    ]
    rows += [(20, "MIT\n--License; mit license")] * 2 + [
        (None, f"{generate_text(1, 30_000)} (MIT license)"),
        *EDGE_CASE_ROWS,
    ]
    evidence_df = extract_license_evidence(make_documents_df(spark, rows), templates)
    actual = collect_tuples(evidence_df)
    assert actual == sort_rows(
        evidence for row in set(rows) for evidence in get_expected_evidence(*row)
    )
    assert len(actual) >= 22 and (20, 0, "mit", 1.0, 0, 13, "MIT\n--License") in actual
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(evidence_df))
    assert (
        collect_tuples(
            extract_license_evidence(make_documents_df(spark, []), templates)
        )
        == []
    )
