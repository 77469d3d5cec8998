"""Detect licence notices by exact phrase matching and a set-similarity join against notice templates.

Each text is split into *blocks*, and a block matches a template if it contains a given percentage of the
template's distinct words, in any order. The join is exact. It sorts words by ascending corpus frequency
and applies the length, prefix and positional filters of Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (WWW 2008). Only built-in Spark functions are used.
"""

import json
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    from_json,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.llm.columns import (
    unique_column_name,
    indices,
    let,
    row_key,
    to_valid_utf8,
    expand_struct,
)


class LicenseTemplate(NamedTuple):
    label: str
    notice: str


# Phrases that explicitly name a licence, mapped to its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Distinctive sentences from common licence notices.
TEMPLATES = (
    LicenseTemplate("agpl", "under the terms of the GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD-Clause"),
    LicenseTemplate("cc-by", "licensed under a Creative Commons Attribution License"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nc", "under CC BY-NC"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "under CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "gpl", "This work is licensed under the GNU General Public License, version 3"
    ),
    LicenseTemplate(
        "gpl",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("lgpl", "under the terms of the GNU Lesser General Public License"),
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "subject to the terms of the Mozilla Public License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Matches a word in lowercased text: ASCII letters, digits and any non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a line that is blank or ends a sentence, so a notice can span multiple lines.
_BLOCK_END = r"\n(?<=[.!?\n]\r?\n)"
_PREFIXES_SCHEMA = "array<struct<word string, place int, label string, template array<string>, needed int>>"


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return a struct of `n_words` and `places`, the start index and label of each phrase match."""
    tokenized_phrases = [
        (re.findall(_WORD, phrase.lower()), label) for phrase, label in phrases.items()
    ]

    def match_phrases_at(start: Column) -> Column:
        matches = (
            when(
                F.slice(words, start + 1, len(phrase)) == lit(phrase),
                struct(start.alias("word"), lit(label).alias("label")),
            )
            for phrase, label in tokenized_phrases
        )
        return array_compact(
            array(*matches).cast("array<struct<word long, label string>>")
        )

    starts = F.filter(
        indices(size(words)),
        lambda i: words[i].isin([p[0] for p, _ in tokenized_phrases]),
    )
    positions = flatten(transform(starts, match_phrases_at))
    return struct(size(words).cast("long").alias("n_words"), positions.alias("places"))


def _blocks(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return one row per block with its distinct template words. Other words cannot affect containment."""
    blocks = posexplode(split(to_valid_utf8(), _BLOCK_END)).alias("block_no", "block")
    template_words = array_distinct(
        F.filter(_words(col("block")), lambda word: word.isin(vocabulary))
    )
    return (
        docs.select(row_key().alias("key"), "text")
        .select("key", blocks)
        .select("key", "block_no", template_words.alias("words"))
    )


def _sort_words_by_frequency(blocks: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """Sort template words by ascending block frequency. Collects one row per word to the driver."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _min_overlap(template: set[str], percent: int) -> int:
    return -(-len(template) * percent // 100)


def _build_template_prefixes(
    spark: SparkSession,
    templates: Sequence[tuple[str, set[str]]],
    word_order: Sequence[str],
    percent: int,
) -> DataFrame:
    """Return one row per word in each template's prefix: its rarest words, one of which any match contains."""
    rows = []
    for label, words in templates:
        ordered = [word for word in word_order if word in words]
        min_overlap = _min_overlap(words, percent)
        for i, word in enumerate(ordered[: len(ordered) - min_overlap + 1]):
            rows.append(
                {
                    "word": word,
                    "place": i,
                    "label": label,
                    "template": ordered,
                    "needed": min_overlap,
                }
            )
    return spark.tvf.inline(from_json(lit(json.dumps(rows)), _PREFIXES_SCHEMA))


def _match_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], percent: int
) -> DataFrame:
    """Return the `key` and `matches` of each document that matches at least one template."""
    word_sets = [
        (label, set(re.findall(_WORD, notice.lower()))) for label, notice in templates
    ]
    if (
        not word_sets
        or not all(words for _, words in word_sets)
        or not 0 < percent <= 100
    ):
        raise ValueError(
            "templates with words and a percentage from 1 to 100 are required"
        )
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    blocks = save(
        _blocks(docs, vocabulary), create_scratch_folder(docs.sparkSession, "licenses")
    )
    word_order = _sort_words_by_frequency(blocks, vocabulary)
    prefixes = _build_template_prefixes(
        docs.sparkSession, word_sets, word_order, percent
    )

    min_block_size = min(_min_overlap(words, percent) for _, words in word_sets)
    block_size = size("words")
    min_overlap = col("needed")
    block_prefix = F.slice(
        array_intersect(lit(word_order), "words"), 1, block_size - min_block_size + 1
    )
    max_overlap = least(block_size - col("position"), size("template") - col("place"))
    overlap = size(array_intersect("template", "words"))
    match = struct(
        "block_no", "label", (overlap / size("template")).alias("containment")
    )
    return (
        blocks.filter(block_size >= min_block_size)
        .select("*", posexplode(block_prefix).alias("position", "word"))
        .join(broadcast(prefixes), "word")
        .filter(
            (block_size >= min_overlap)
            & (max_overlap >= min_overlap)
            & (overlap >= min_overlap)
        )
        .groupBy("key")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    percent: int = 90,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Add licence detection columns to each document. Matching is case-insensitive.

    - `n_words`: the word count.
    - `places`: the (word, label) of every occurrence of one of `phrases`, where word is a zero-based index.
    - `matches`: the (block_no, label, containment) of every block with at least `percent` of a template.
    - `labels`: the sorted distinct labels from both. A notice that contains another gets both labels.
    - `score`: the highest containment among the matches, or 0 if there are none.

    Null or empty texts have no words and no labels. Rows with duplicate ids are scanned independently.
    Only the templates are broadcast.
    """
    join_key = unique_column_name(docs, "key")
    matches_col = unique_column_name(docs, "found")
    phrase_positions = let(
        _words(to_valid_utf8()), lambda words: _find_phrase_positions(words, phrases)
    )
    scanned = (
        expand_struct(docs.withColumn(join_key, row_key()), phrase_positions)
        .join(
            _match_templates(docs, templates, percent).toDF(join_key, matches_col),
            join_key,
            "left",
        )
        .withColumn("matches", coalesce(matches_col, array()))
        .drop(join_key, matches_col)
    )
    labels = array_union(col("places")["label"], col("matches")["label"])
    score = coalesce(array_max(col("matches")["containment"]), lit(0.0))
    return scanned.withColumns({"labels": sort_array(labels), "score": score})
