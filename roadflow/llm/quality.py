"""Quality rules: a table of thresholds on text statistics, compiled into one Spark expression.

The statistics follow Rae et al., "Scaling Language Models" (2021), appendix A. The rules use only
built-in functions and require no shuffle, so they run as part of the scan.
"""

from collections.abc import Callable, Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from roadflow.llm.columns import indices, let, to_valid_utf8, expand_struct


class Rule(NamedTuple):
    """Inclusive thresholds on a count from `text_counts`, or on its ratio to the count named by `per`.

    A ratio of 0/0 satisfies any threshold.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# Rules that apply to any language with space-delimited words.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("letterless_words", "n_letterless_words", per="n_words", most=0.3),
    Rule("capitals", "n_capitals", per="word_chars", most=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.03),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with be as by this at are from have
    de la le et les des en un du une que est pour qui dans sur au par pas avec
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y los se del las por un con una no su para es al lo
""".split()

# In Spark regexes, whitespace is the ASCII space and the control characters from tab to carriage return.
_CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
}
_LINE_COUNTS = {
    "n_bullet_lines": r"^\s*+[-*•‣◦]",
    "n_ellipsis_lines": r"(?s)\A(?>.*\S)(?<=\.\.\.|…)",
}
_NGRAM_SIZE = 3


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return entries with duplicate keys, each once or twice. Sorting the entries must order them by key."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        pair_starts = F.filter(
            indices(size(ordered) - 1), lambda i: key(ordered[i]) == key(ordered[i + 1])
        )
        return flatten(
            transform(pair_starts, lambda i: array(ordered[i], ordered[i + 1]))
        )

    return let(sort_array(entries), find_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams are first sorted by hash to eliminate most of them cheaply, then the remaining candidates are
    sorted by text. In both passes, the trigram's position is appended to the sort key.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    hash_entries = transform(
        indices(size(words) - _NGRAM_SIZE + 1),
        lambda i: F.hash(*ngram_at(i)) * 2**32 + i,
    )
    candidates = array_distinct(
        _find_duplicate_entries(hash_entries, lambda entry: shiftright(entry, 32))
    )
    starts = transform(candidates, lambda entry: pmod(entry, 2**32))
    text_entries = transform(
        starts, lambda i: concat_ws(" ", *ngram_at(i), i.cast("string"))
    )
    duplicates = _find_duplicate_entries(
        text_entries, lambda entry: substring_index(entry, " ", _NGRAM_SIZE)
    )
    starts = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    spans = transform(
        starts, lambda i: array(*(i + offset for offset in range(_NGRAM_SIZE)))
    )
    return size(array_distinct(flatten(spans)))


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all counts that rules can reference.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    Stop words match in lowercase or capitalised form.
    """
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def filter_lines(lines: Column, pattern: str) -> Column:
        return F.filter(lines, lambda line: line.rlike(pattern))

    def compute_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{
                name: size(filter_lines(lines, pattern))
                for name, pattern in _LINE_COUNTS.items()
            },
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHARACTER_COUNTS.items()
            },
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
        lines = filter_lines(split(text, "\n"), r"\S")
        return let(
            array(words, lines), lambda parts: compute_counts(text, parts[0], parts[1])
        )

    return let(text, split_and_count)


def _violates_rule(rule: Rule, counts: Column) -> Column:
    """Check whether the counts violate a rule, using integer arithmetic for exact threshold comparisons."""

    def scaled_difference(threshold: float) -> Column:
        ratio = Fraction(threshold).limit_denominator()
        total = counts[rule.per] if rule.per else lit(1)
        return counts[rule.measure] * ratio.denominator - total * ratio.numerator

    too_low = lit(False) if rule.least is None else scaled_difference(rule.least) < 0
    too_high = lit(False) if rule.most is None else scaled_difference(rule.most) > 0
    return too_low | too_high


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def add_failed_rules(counts: Column) -> Column:
        names = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
        )
        return counts.withField(
            "failed_rules", array_compact(names).cast("array<string>")
        )

    return let(text_counts(to_valid_utf8(), stop_words), add_failed_rules)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `text_counts` columns, the names of the `failed_rules`, and `kept` (true if all rules pass).

    Null or empty texts have counts of 0. Duplicate rows are evaluated independently.
    """
    assessed = expand_struct(docs, _evaluate_rules(rules, stop_words))
    return assessed.withColumn("kept", size("failed_rules") == 0)


def filter_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the documents that pass all rules, unchanged."""
    return docs.filter(size(_evaluate_rules(rules, stop_words)["failed_rules"]) == 0)
