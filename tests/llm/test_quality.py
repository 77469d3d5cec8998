import re
from collections import Counter

from roadflow.llm.quality import Rule, assess_quality, filter_quality
from roadflow.llm.queries import document_quality, read_table
from tests.llm.corpus import (
    corpus,
    make_documents,
    get_executed_plan,
    generate_text,
    records,
    stored,
    words,
)


def reference_counts(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    }


def test_counts_match_brute_force_and_kept_flags_match_labels(
    spark, corpus_dir, sample_dir
):
    quality_labels = {
        label["doc_id"]: bool(label["quality"])
        for label in stored(sample_dir, "labels")
    }
    for row, doc in zip(
        records(document_quality(spark, corpus_dir)), stored(corpus_dir), strict=True
    ):
        assert row.items() >= reference_counts(doc["text"] or "").items()
        assert row["kept"] == (
            not row["base_failed"] and quality_labels.get(doc["doc_id"], row["kept"])
        )


def test_each_rule_flags_expected_documents(spark):
    valid_words = words(80)
    cases = {
        generate_text(50): [],
        generate_text(49): ["too_short"],
        " ".join(valid_words[:60] + valid_words[:20]): [],
        " ".join(valid_words[:60] + valid_words[:21]): ["repeated_words"],
        " ".join(word if word == "the" else word * 3 for word in valid_words): [
            "word_length"
        ],
        generate_text() + "#" * 8: [],
        generate_text() + "#" * 9: ["symbols"],
        " ".join([*valid_words, *map(str, range(1000, 1040))]): ["letterless_words"],
        " ".join(word if word == "the" else word.upper() for word in valid_words): [
            "capitals"
        ],
        generate_text().replace("the ", ""): ["stop_words"],
        generate_text() + "\nagain" * 4: ["repeated_lines"],
        "- " + generate_text(): ["bullet_lines"],
        generate_text() + "... ": ["ellipsis_lines"],
    }
    docs_df = corpus(spark, make_documents(cases))
    assert [row["failed_rules"] for row in records(assess_quality(docs_df))] == list(
        cases.values()
    )
    assert [row["text"] for row in records(filter_quality(docs_df))] == [
        t for t in cases if not cases[t]
    ]


def test_supports_custom_rules(spark):
    rules = [
        Rule("wordy", "n_words", per="n_lines", most=2),
        Rule("foreign", "n_stop_words", least=1),
    ]
    docs_df = corpus(spark, make_documents(["och b\nc d", "Och b c", "a", None]))
    rows = records(assess_quality(docs_df, rules, ["och"]))
    assert [row["failed_rules"] for row in rows] == [
        [],
        ["wordy"],
        ["foreign"],
        ["foreign"],
    ]


def test_rules_run_without_udfs_shuffles_or_explodes(spark, sample_dir):
    for df in (
        document_quality(spark, sample_dir),
        filter_quality(read_table(spark, sample_dir)),
    ):
        assert not re.search("Python|Arrow|Exchange|Generate", get_executed_plan(df))
        assert (
            get_executed_plan(df).count("regexp_replace") == 1
        ), "the words are found once"
