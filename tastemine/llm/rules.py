"""Quality rules evaluated as a short-circuit cascade, using only built-in Spark expressions.

A document is kept if no rule rejects it, so rule order affects only the cost of filtering, not which rows are kept.
Each rule is timed per row on a sample, and the rules are then ordered by rejections per second, highest first. Metrics
are computed lazily, when the first rule that needs them is reached, and are reused by later rules.

Edge cases: null text is treated as empty, so it has no words and is rejected as too short. Rows are evaluated
independently, so duplicate rows, null ids and other columns pass through unchanged, and empty input gives empty output.
An input column with the same name as an output column is overwritten. Texts are never truncated.
"""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemine.llm.frames import let, repartition_if_small, text
from tastemine.scratch import materialize

log = logging.getLogger(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
REPEAT_WINDOW = 5
SAMPLE_ROWS = 1000
# Use the fastest of this many runs to exclude pauses and warm-up. Long texts dwarf that noise, so they are timed once.
_TIMING_RUNS = 3
_LONG_TEXT_BYTES = 2**15

ColumnsByName = Mapping[str, Column]


def _count_characters(text_col: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text_col, f"[^{character_class}]+", "")).cast(
        "long"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text.

    Most texts have no duplicate windows. A cheap distinct-hash check rules those out, so only the rest need a sort.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    n_distinct = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*get_window(start)))
        )
    )
    duplicate_starts = let(
        F.sort_array(F.transform(starts, build_window_struct)), _duplicate_window_starts
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(n_distinct == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(let(duplicate_starts, _count_covered_words))
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["words"].isin(
            F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


# Each metric declares its inputs through its parameter names: ``text`` or other metrics.
METRICS: Mapping[str, Callable[..., Column]] = {
    "words": lambda text: F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
    "n_words": lambda words: F.size(words).cast("long"),
    # Total number of code points in all words.
    "word_chars": lambda words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text: _count_characters(text, SYMBOLS),
    "n_capitals": lambda text: _count_characters(text, r"\p{Lu}"),
    # Non-blank lines, and how many of them duplicate an earlier line.
    "lines": lambda text: F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    ),
    "n_dup_lines": lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast(
        "long"
    ),
    # Number of words covered by 5-grams that occur more than once in the text, including first occurrences.
    "n_repeat_words": lambda words: _count_repeated_words(words).cast("long"),
}


@dataclass(frozen=True)
class Rule:
    """A named quality rule.

    ``rejects`` is a predicate whose parameter names select its inputs: ``text`` or keys of ``METRICS``. A null result
    does not reject the row.
    """

    name: str
    rejects: Callable[..., Column]


BASE_RULES = (
    Rule("too_short", lambda n_words: n_words < 10),
    Rule(
        "repeated_phrases",
        lambda n_repeat_words, n_words: 100 * n_repeat_words > 20 * n_words,
    ),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda n_symbols, n_words: 4 * n_symbols > n_words),
    Rule("repeated_lines", lambda n_dup_lines, lines: 2 * n_dup_lines > F.size(lines)),
    Rule("mostly_capitals", lambda n_capitals, word_chars: 2 * n_capitals > word_chars),
    Rule("overlong_words", lambda word_chars, n_words: word_chars > 25 * n_words),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among the rows that reach it in the cascade."""

    rule: Rule
    seconds: float
    rejected_share: float


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the metrics listed in ``report`` and ``rejected_by``, the name of the rejecting rule or null if all pass.

    Rules reuse the reported metrics. Other metrics are computed only for rows that no earlier rule has rejected. If
    several rules would reject a row, the profiled rule order determines which one is reported.
    """
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, report, sample_rows)
    ]
    return _with_metrics(repartition_if_small(docs), report).withColumn(
        "rejected_by", first_rejection(ordered_rules, report)
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass all rules, with their columns unchanged."""
    if (repartitioned_df := repartition_if_small(docs)) is not docs:
        # Materialize so that Spark does not push the filter below the repartition.
        docs = materialize(repartitioned_df)
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, (), sample_rows)
    ]
    return docs.filter(first_rejection(ordered_rules).isNull())


def first_rejection(
    rules: Sequence[Rule], reported_metrics: Sequence[str] = ()
) -> Column:
    """Return the name of the first rule that rejects the row, or null. Later rules are not evaluated."""

    def build_cascade(rule_chain: Sequence[Rule], bindings: ColumnsByName) -> Column:
        if not rule_chain:
            return F.lit(None).cast("string")
        rule, *remaining_rules = rule_chain

        def apply_rule(bindings: ColumnsByName) -> Column:
            return F.when(
                _call_with_columns(rule.rejects, bindings), rule.name
            ).otherwise(build_cascade(remaining_rules, bindings))

        return _bind_metrics(_parameter_names(rule.rejects), bindings, apply_rule)

    return build_cascade(
        rules, {"text": text(), **{name: F.col(name) for name in reported_metrics}}
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` random rows and return the estimates in evaluation order."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample_df = (
        docs.sample(fraction, seed=0)
        .select(text())
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    trials = F.array(*(_time_rule(rule, report) for rule in rules)).cast(
        "array<struct<nanos: long, rejects: boolean>>"
    )
    timings_df = _with_metrics(sample_df, report).select(trials.alias("trials"))
    total_nanos = (F.sum(F.col("trials.nanos")[i]) for i in range(len(rules)))
    # Safe to collect: the result has at most one row per sampled row.
    outcome_stats = (
        timings_df.groupBy("trials.rejects").agg(F.count("*"), *total_nanos).collect()
    )
    seconds = [
        max(sum(row[2 + i] for row in outcome_stats), 1) / 1e9
        for i in range(len(rules))
    ]
    cascade = order_rules(rules, seconds, [row[:2] for row in outcome_stats])
    log.info(
        "rule order: %s",
        ", ".join(
            f"{e.rule.name} ({e.rejected_share:.1%}, {e.seconds:.3f} s)"
            for e in cascade
        ),
    )
    return cascade


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    outcome_counts: Sequence[tuple[Sequence[bool], int]],
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per second on the sampled rows that have not been rejected yet.

    ``outcome_counts`` holds the row count for each combination of rule outcomes. Counting only the remaining rows
    avoids crediting a rule for rows that an earlier rule already rejected. Ties go to the cheaper rule.
    """
    pending, cascade = list(range(len(rules))), []
    while pending:
        n_rejected = {
            i: sum(n for outcomes, n in outcome_counts if outcomes[i]) for i in pending
        }
        best = max(pending, key=lambda i: (n_rejected[i] / seconds[i], -seconds[i]))
        cascade.append(
            RuleEstimate(
                rules[best],
                seconds[best],
                n_rejected[best] / max(sum(n for _, n in outcome_counts), 1),
            )
        )
        pending.remove(best)
        outcome_counts = [
            (outcomes, n) for outcomes, n in outcome_counts if not outcomes[best]
        ]
    return cascade


def _parameter_names(function: Callable[..., Column]) -> list[str]:
    return list(inspect.signature(function).parameters)


def _call_with_columns(
    function: Callable[..., Column], bindings: ColumnsByName
) -> Column:
    return function(*(bindings[name] for name in _parameter_names(function)))


def _bind_metrics(
    names: Sequence[str],
    bindings: ColumnsByName,
    body: Callable[[ColumnsByName], Column],
) -> Column:
    """Call ``body`` with ``bindings`` extended by the metrics in ``names``, computing each metric only once."""
    name = next((name for name in names if name not in bindings), None)
    if name is None:
        return body(bindings)

    def bind_metric(bindings: ColumnsByName) -> Column:
        return let(
            _call_with_columns(METRICS[name], bindings),
            lambda value: _bind_metrics(names, {**bindings, name: value}, body),
        )

    return _bind_metrics(_parameter_names(METRICS[name]), bindings, bind_metric)


def _with_metrics(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    if not names:
        return docs
    metrics = _bind_metrics(
        names,
        {"text": text()},
        lambda bindings: F.struct(*(bindings[name].alias(name) for name in names)),
    )
    # Expand the struct with a generator so that Spark does not duplicate the whole expression for each field.
    return docs.drop(*names).select("*", F.inline(F.array(metrics)))


def _time_rule(rule: Rule, reported_metrics: Sequence[str]) -> Column:
    """Return a struct of the rule's runtime on the row, in nanoseconds, and whether it rejects the row.

    The executor's clock is read immediately before and after the rule, which excludes planning, scheduling and I/O.
    """
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    is_rejected = first_rejection([rule], reported_metrics).isNotNull()

    def time_once(_: Column) -> Column:
        run = F.struct(
            nano_time.alias("start"),
            is_rejected.alias("rejects"),
            nano_time.alias("end"),
        )
        return let(
            run,
            lambda run: F.struct(
                (run["end"] - run["start"]).alias("nanos"), run["rejects"]
            ),
        )

    n_runs = F.when(F.octet_length("text") > _LONG_TEXT_BYTES, 1).otherwise(
        _TIMING_RUNS
    )
    return F.array_min(F.transform(F.sequence(F.lit(1), n_runs), time_once))
