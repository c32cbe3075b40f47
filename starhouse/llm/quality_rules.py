"""Heuristic quality rules, run as a short-circuit cascade of built-in expressions.

Each rule's cost and rejection rate are measured on a sample, and the rules are then evaluated in
descending order of rejections per second. The order affects performance but never which rows pass.
No shuffle is required and no Python runs on executors. The thresholds follow those commonly used
for web text (Rae et al., 2021).
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starhouse.llm.corpus import clean_text
from starhouse.scratch import cached

log = logging.getLogger(__name__)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 5
SAMPLE_ROWS = 2_000

# Common English insults and profanity, excluding words that also have a common benign meaning.
ABUSIVE_WORDS = (
    "asshole bastard bitch cretin dickhead dimwit disgusting dumb dumbass fool fuck fucker fucking"
    " halfwit idiot idiotic imbecile jackass loser moron moronic nitwit pathetic scum scumbag shit"
    " slut stupid twat wanker whore worthless"
).split()

# Lower bound on a rule's estimated cost; anything shorter is within timing noise.
_MIN_SECONDS = 0.005

Metrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named ``rejects`` predicate over ``text``, ``words`` and the metrics from ``measure``."""

    name: str
    rejects: Callable[[Metrics], Column]


def _count_matching_characters(text: Column, pattern: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0))).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def blocked_words(words: Iterable[str], max_percent: int = 1) -> Rule:
    """Build a rule that rejects texts where blocked words exceed ``max_percent`` of all words.

    Matching is literal and case-insensitive. Empty strings are ignored, and an empty blocklist
    rejects nothing.
    """
    alternation = "|".join(re.escape(word) for word in words if word) or "(?!)"
    pattern = rf"(?iU)(?<!\w)(?:{alternation})(?!\w)"
    return Rule(
        "blocked_words",
        lambda m: 100 * regexp_count(m["text"], lit(pattern))
        > max_percent * m["n_words"],
    )


BASE_RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    # Allow one duplicate line even in short texts: a heading is often repeated as the footer.
    Rule(
        "repeated_lines",
        lambda m: (m["n_dup_lines"] > 1)
        & (10 * m["n_dup_lines"] > 3 * size(_non_blank_lines(m["text"]))),
    ),
    Rule("short_words", lambda m: m["word_chars"] < 3 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 12 * m["n_words"]),
    Rule(
        "shouting",
        lambda m: 2 * _count_matching_characters(m["text"], r"\p{Lu}+")
        > m["word_chars"],
    ),
    Rule(
        "few_letters",
        lambda m: 2 * _count_matching_characters(m["text"], r"[^\p{L}\p{M}\s]+")
        > m["word_chars"],
    ),
)
# An abusive text may be well written, so this rule is not among the defaults.
ABUSE_RULE = replace(blocked_words(ABUSIVE_WORDS), name="abusive")


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection count and runtime on the sample."""

    rule: Rule
    rejections: int
    seconds: float


@dataclass(frozen=True)
class RuleCascade:
    """A sequence of rules in evaluation order."""

    rules: Sequence[Rule]

    @classmethod
    def ordered(cls, estimates: Iterable[RuleEstimate]) -> RuleCascade:
        """Order rules by descending rejections per second, breaking ties by lowest runtime."""
        ranked = sorted(estimates, key=lambda e: (-e.rejections / e.seconds, e.seconds))
        return cls([estimate.rule for estimate in ranked])

    def first_rejection(self, metrics: Metrics) -> Column:
        """Return the name of the first rule that rejects, or null. Later rules are skipped."""
        rejections = (when(rule.rejects(metrics), rule.name) for rule in self.rules)
        return coalesce(*rejections, lit(None).cast("string"))

    def accepts(self, text: Column) -> Column:
        """Return whether the text passes all rules, computing each metric only when needed."""
        rejection = _evaluate_once(
            _words(text),
            lambda words: self.first_rejection(_build_rule_inputs(text, words)),
        )
        return rejection.isNull()


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` random rows, relative to a no-op baseline."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    texts_df = (
        docs.select("text")
        .sample(fraction, seed=0)
        .select(clean_text("text").alias("text"))
    )
    # Use few partitions so that task scheduling overhead does not dominate the timings.
    texts_df = texts_df.repartition(2).withColumn("words", _words(col("text")))
    inputs = _build_rule_inputs(col("text"), col("words"))

    with cached(texts_df) as sample_df:

        def run_trial(predicate: Column) -> tuple[int, float]:
            start_time = time.perf_counter()
            return (
                sample_df.agg(count_if(predicate)).first()[0],
                time.perf_counter() - start_time,
            )

        baseline = size("words") > octet_length("text")
        overhead = min(run_trial(baseline)[1] for _ in range(2))
        trials = [run_trial(rule.rejects(inputs)) for rule in rules]
    estimates = [
        RuleEstimate(rule, rejections, max(seconds - overhead, _MIN_SECONDS))
        for rule, (rejections, seconds) in zip(rules, trials)
    ]
    for e in estimates:
        log.info(
            "%s rejected %d sampled rows in %.3f s",
            e.rule.name,
            e.rejections,
            e.seconds,
        )
    return estimates


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns regardless of their names.

    The default rules reject null and empty texts for too few words; long text is not truncated.
    Null IDs and duplicate rows are processed normally, and empty input returns no rows.
    """
    return docs.filter(
        RuleCascade.ordered(estimate_rules(docs, rules)).accepts(clean_text("text"))
    )


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, flags: Sequence[Rule] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, all metrics from ``measure``, and a boolean ``kept`` column.

    Each rule in ``flags`` adds a column named after it, indicating whether it would reject the row.

    All metrics are zero for null or empty text, and long text is not truncated. A value exactly at
    a threshold passes. Null IDs and duplicate rows are processed normally, extra columns are
    ignored, and empty input returns no rows.
    """
    cascade = RuleCascade.ordered(estimate_rules(docs, rules))
    text, words = col("text"), col("words")
    metrics = measure(text, words)
    metrics_df = (
        docs.select("doc_id", clean_text("text").alias("text"))
        .withColumn("words", _words(text))
        .withColumns(metrics)
    )
    inputs = {name: col(name) for name in metrics_df.columns}
    passes_rules = cascade.first_rejection(inputs).isNull().alias("kept")
    flag_cols = (rule.rejects(inputs).alias(rule.name) for rule in flags)
    return metrics_df.select("doc_id", *metrics, passes_rules, *flag_cols)


def measure(text: Column, words: Column) -> dict[str, Column]:
    """Return the metric expressions used by the rules, keyed by name.

    The metrics count words, code points in words, markup symbols, non-blank lines that duplicate an
    earlier line, and words covered by 5-grams that occur more than once.
    """
    n_dup_lines = _evaluate_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_matching_characters(text, SYMBOL_PATTERN),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _evaluate_once(words, _count_repeated_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _build_rule_inputs(text: Column, words: Column) -> Metrics:
    return {"text": text, "words": words} | measure(text, words)


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than for each array element."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, comparing the text only of n-grams with duplicate hashes."""

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def make_entry(key: Column, start: Column) -> Column:
        return struct(key.alias("key"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        candidate_starts = _find_duplicate_starts(transform(hashes, make_entry))
        candidates = transform(
            candidate_starts, lambda i: make_entry(array_join(get_ngram(i), " "), i)
        )
        duplicate_starts = sort_array(_find_duplicate_starts(candidates))
        return when(all_distinct, 0).otherwise(
            _evaluate_once(duplicate_starts, _count_covered_words)
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashes = transform(starts, lambda i: xxhash64(get_ngram(i)))
    return when(
        size(words) > REPEAT_WINDOW, _evaluate_once(hashes, count_from_hashes)
    ).otherwise(0)


def _find_duplicate_starts(entries: Column) -> Column:
    """Return the ``start`` of each entry with a duplicate ``key``; sorting makes these adjacent."""

    def select_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (entry["key"] == prev_entry["key"]) | (
                entry["key"] == next_entry["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    return _evaluate_once(sort_array(entries), select_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

    return aggregate(transform(starts, count_new_words), lit(0), lambda acc, n: acc + n)
