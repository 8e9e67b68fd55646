"""Quality filtering: drop lines that violate a rule, then documents that lose too much text.

All checks are column expressions over a single document's words and lines, so no shuffle is needed,
and the cost per document is at most O(n log n) in its word count.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stintworks.llm.columns import bind_once, text_or_empty, expand_struct

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_MARK = r"[.!?…:;。！？।؟]"
_SENTENCE_END = _SENTENCE_MARK + r"""["'”’»)\]]*+\s*+\z"""
_DOUBLED_MARKS = r"[!?]{2,}"
_MENU_SEPARATOR = r"[|•·›→]|(?<=\s)[>/](?=\s)"

# Site navigation labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases that indicate legal notices or page boilerplate. Lines that name a licence are retained,
# since they state the terms under which the text may be used.
BOILERPLATE_PHRASES = (
    "©",
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. The `*_share` fields are fractions between 0 and 1."""

    # Punctuation: short lines must end with sentence punctuation, and long lines must contain some.
    fragment_words: int = 5
    run_on_words: int = 100
    max_symbol_share: float = 0.1
    max_doubled_marks_per_word: float = 0.3
    # Navigation: a menu has at least two separators, and few words between them.
    max_separators_per_word: float = 0.15
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    # Boilerplate: longer lines are treated as prose, even if they contain one of the phrases.
    notice_words: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Document-level thresholds.
    max_lost_share: float = 0.5
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule a line violates: `navigation`, `boilerplate`, `punctuation`, or null."""
    navigation_pattern = (
        rf"(?iU)\A\W*+(?:{_build_alternation(rules.navigation_labels)})\W*+\z"
    )
    boilerplate_pattern = rf"(?iu){_build_alternation(rules.boilerplate_phrases)}"

    def classify_line(word_count: Column) -> Column:
        max_separators = greatest(lit(1), word_count * rules.max_separators_per_word)
        is_navigation = line.rlike(navigation_pattern) | (
            _count_matches(line, _MENU_SEPARATOR) > max_separators
        )
        is_boilerplate = (word_count <= rules.notice_words) & line.rlike(
            boilerplate_pattern
        )
        has_bad_punctuation = (
            ((word_count <= rules.fragment_words) & ~line.rlike(_SENTENCE_END))
            | ((word_count >= rules.run_on_words) & ~line.rlike(_SENTENCE_MARK))
            | (_count_matches(line, _SYMBOL) > length(line) * rules.max_symbol_share)
            | (
                _count_matches(line, _DOUBLED_MARKS)
                > word_count * rules.max_doubled_marks_per_word
            )
        )
        return (
            when(word_count == 0, lit(None).cast("string"))
            .when(is_navigation, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(has_bad_punctuation, "punctuation")
        )

    return bind_once(_count_matches(line, _WORD), classify_line)


def assess_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, cleaned text and a pass/fail flag to each document.

    Raw text metrics: `n_words`; `word_chars` (code points in words); `n_symbols`; `n_dup_lines`
    (non-blank lines that duplicate an earlier line); `n_repeat_words` (words covered by a repeated
    n-gram); and `base_failed` (the text is too short or too repetitive).

    Cleaning results: `clean_text`; `n_removed_lines`; `lost_share` (fraction of characters removed,
    excluding newlines); and `kept` (not `base_failed`, and `lost_share` is within the limit).

    Null text is treated as empty and fails. Blank lines are preserved. Rows, including duplicates,
    are evaluated independently, and existing columns with the names above are overwritten.
    """
    text = text_or_empty()
    checked_lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"),
            first_line_violation(line, rules).isNull().alias("passes"),
        ),
    )
    all_words = regexp_extract_all(text, lit(_WORD), 0)
    document_stats = struct(
        bind_once(
            all_words, lambda words: _compute_word_stats(words, rules.repeat_window)
        ).alias("words"),
        bind_once(checked_lines, _compute_line_stats).alias("lines"),
    )

    def build_assessment(stats: Column) -> Column:
        word_stats = stats["words"]
        line_stats = stats["lines"]
        base_failed = (word_stats["count"] < rules.min_words) | (
            100 * word_stats["repeated"]
            > rules.max_repeat_percent * word_stats["count"]
        )
        return struct(
            word_stats["count"].alias("n_words"),
            word_stats["chars"].alias("word_chars"),
            _count_matches(text, _SYMBOL).cast("long").alias("n_symbols"),
            line_stats["duplicates"].alias("n_dup_lines"),
            word_stats["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (line_stats["lost_share"] <= rules.max_lost_share)).alias(
                "kept"
            ),
            line_stats["removed"].alias("n_removed_lines"),
            line_stats["lost_share"].alias("lost_share"),
            line_stats["clean_text"].alias("clean_text"),
        )

    return expand_struct(documents, bind_once(document_stats, build_assessment))


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `assess_documents`, with the cleaned text as `text`."""
    assessed_df = assess_documents(
        documents.select(struct("*").alias("row"), "text"), rules
    )
    cleaned_row = col("row").withField("text", col("clean_text"))
    return assessed_df.where("kept").select(cleaned_row.alias("row")).select("row.*")


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _compute_line_stats(checked_lines: Column) -> Column:
    invalid_lines = F.filter(checked_lines, lambda entry: ~entry["passes"])["line"]
    valid_lines = F.filter(checked_lines, lambda entry: entry["passes"])["line"]
    non_blank_lines = F.filter(checked_lines["line"], lambda line: line.rlike(_WORD))
    duplicate_count = bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    total_chars = greatest(length(array_join(checked_lines["line"], "")), lit(1))
    return struct(
        duplicate_count.cast("long").alias("duplicates"),
        size(invalid_lines).cast("long").alias("removed"),
        (length(array_join(invalid_lines, "")) / total_chars).alias("lost_share"),
        array_join(valid_lines, "\n").alias("clean_text"),
    )


def _compute_word_stats(words: Column, ngram_size: int) -> Column:
    return struct(
        size(words).cast("long").alias("count"),
        length(array_join(words, "")).cast("long").alias("chars"),
        _count_repeated_words(words, ngram_size).cast("long").alias("repeated"),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_ngrams, index - 1)
            next_entry = get(sorted_ngrams, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(lit(ngram_size), start - get(starts, index - 1))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, index: struct(ngram.alias("window"), index.alias("start")),
        )
        repeated_count = bind_once(
            bind_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return when(
            size(array_distinct(ngrams)) < size(ngrams), repeated_count
        ).otherwise(0)

    ngrams = transform(
        sequence(lit(1), size(words) - ngram_size + 1),
        lambda start: array_join(F.slice(words, start, ngram_size), " "),
    )
    return when(
        size(words) > ngram_size, bind_once(ngrams, count_from_ngrams)
    ).otherwise(0)
