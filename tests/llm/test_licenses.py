import random
import re
import string

import pytest

from roadflow.llm.licenses import PHRASES, TEMPLATES, LicenseTemplate, scan_licenses
from roadflow.llm.queries import document_licenses
from tests.llm.corpus import corpus, make_documents, get_executed_plan, records, stored

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWERCASE_TABLE)
    )


def reference_matches(text, templates, min_overlap_percent):
    template_word_sets = [
        (label, set(tokenize_words(notice))) for label, notice in templates
    ]
    blocks = [
        set(tokenize_words(block)) for block in re.split(r"(?<=[.!?\n])\r?\n", text)
    ]
    return {
        (block_index, label, len(template & block) / len(template))
        for block_index, block in enumerate(blocks)
        for label, template in template_word_sets
        if 100 * len(template & block) >= min_overlap_percent * len(template)
    }


def test_report_matches_brute_force_without_python_udfs(spark, corpus_dir):
    report_df = document_licenses(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(report_df)
    )
    for row, doc in zip(records(report_df), stored(corpus_dir), strict=True):
        words = tokenize_words(doc["text"] or "")
        phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
        phrase_matches = [
            (i, label)
            for i in range(len(words))
            for p, label in phrases
            if words[i : i + len(p)] == p
        ]
        template_matches = reference_matches(doc["text"] or "", TEMPLATES, 90)
        assert row == {
            "doc_id": doc["doc_id"],
            "n_words": len(words),
            "n_base": len(phrase_matches),
            "first_word": phrase_matches[0][0] if phrase_matches else None,
            "last_word": phrase_matches[-1][0] if phrase_matches else None,
            "base_labels": ",".join(sorted({match[1] for match in phrase_matches})),
            "labels": ",".join(
                sorted({match[1] for match in [*phrase_matches, *template_matches]})
            ),
            "score": max((match[2] for match in template_matches), default=0.0),
        }


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)

    def make_sentence(max_words):
        return " ".join(
            rng.choices(
                string.ascii_lowercase, range(26, 0, -1), k=rng.randint(3, max_words)
            )
        )

    templates = [LicenseTemplate(f"t{i}", make_sentence(14)) for i in range(12)]
    texts = [".\n".join(make_sentence(25) for _ in range(5)) for _ in range(100)]
    rows = records(
        scan_licenses(corpus(spark, make_documents(texts)), templates, percent)
    )
    expected = [reference_matches(text, templates, percent) for text in texts]
    assert any(expected)
    assert [
        {tuple(match.values()) for match in row["matches"]} for row in rows
    ] == expected


def test_matches_wrapped_and_reworded_notices_but_not_scattered_words(spark):
    cases = {
        "# Permission is hereby granted, free of\n# charge, to every person obtaining a copy": [
            "mit"
        ],
        "Licensed under CC BY-NC 4.0. cc/by": ["cc-by", "cc-by-nc"],
        "All is well.\nRights matter.\nSeats are reserved.": [],
        "summit license, mit licenses": [],
    }
    rows = records(scan_licenses(corpus(spark, make_documents(cases))))
    assert [row["labels"] for row in rows] == list(cases.values())
    assert rows[0]["score"] == 12 / 13
    assert [match["word"] for match in rows[1]["places"]] == [2, 7]
