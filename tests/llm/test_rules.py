import pytest
from pyspark.sql import functions as F

from tastemine.llm import queries, rules
from tastemine.llm.rules import Rule
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.brute_force import passes_rules, compute_text_metrics
from tests.llm.corpora import (
    documents,
    prose,
    read_stored_rows,
    make_corpus_with_duplicates,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_metrics_match_brute_force_on_edge_cases(spark):
    long_text = prose(1, 60_000, vocabulary=12)
    rows = [
        *make_corpus_with_duplicates(),
        (1, long_text),
        (2, "a\n \n \na\na \na\r\n\n"),
        (3, "a a a a a"),
        (4, "a a a a a a #<|>"),
    ]
    evaluated_df = rules.evaluate_rules(
        documents(spark, rows, extra=["n_words", "rejected_by"]),
        report=BASE_METRIC_COLUMNS,
    )
    assert_rows_equal(
        evaluated_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [(doc_id, *compute_text_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_matching_text_and_clean_text_passes(spark):
    text = prose(2, 80)
    text_by_rule = {
        "too_short": None,
        "repeated_phrases": f"{text} {text}",
        "many_symbols": text.replace(" ", " | "),
        "repeated_lines": "".join(f"menu\nhome\n{prose(n, 3)}\n" for n in range(9)),
        "mostly_capitals": " ".join(f"{word}LOUD" for word in text.upper().split()),
        "overlong_words": " ".join(word * 12 for word in text.split()),
        None: text,
    }
    docs_df = documents(spark, enumerate(text_by_rule.values()))
    assert_rows_equal(
        rules.evaluate_rules(docs_df).select("doc_id", "rejected_by"),
        enumerate(text_by_rule),
    )
    assert_rows_equal(rules.filter_by_rules(docs_df), docs_df.where("doc_id = 6"))


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows():
    candidates = [
        Rule(name, lambda: F.lit(False))
        for name in ("slow", "shadowed", "best", "rare")
    ]
    pattern_counts = [
        ([True, True, True, False], 40),
        ([False, False, True, False], 10),
        ([True, False, False, False], 20),
    ]
    cascade = rules.order_rules(
        candidates, [10, 1, 1, 1], [*pattern_counts, ([False, False, False, True], 30)]
    )
    assert [(step.rule.name, step.rejected_share) for step in cascade] == [
        ("best", 0.5),
        ("rare", 0.6),
        ("slow", 1.0),
        ("shadowed", 0.0),
    ]


def test_rule_that_never_rejects_is_ordered_last(spark):
    noop_rule = Rule("idle", lambda n_repeat_words: n_repeat_words < 0)
    cascade = rules.plan_cascade(
        documents(spark, make_corpus_with_duplicates()),
        [noop_rule, rules.BASE_RULES[0]],
    )
    assert [step.rule.name for step in cascade] == ["too_short", "idle"]


def test_rules_rejecting_the_same_rows_are_ordered_by_cost(spark):
    rules_by_cost = [
        Rule("counted", lambda n_words: n_words < 10),
        Rule("split", lambda text: F.size(F.split(text, r"\s+")) < 10),
        Rule("sorted", lambda n_repeat_words, n_words: n_words + n_repeat_words < 10),
    ]
    docs_df = documents(
        spark, [(n, prose(n, 600 if n % 4 else 3, vocabulary=9)) for n in range(60)]
    )
    for shift in range(6):
        cascade = rules.plan_cascade(
            docs_df,
            rules_by_cost[shift % 3 :] + rules_by_cost[: shift % 3],
            report=["n_words"],
        )
        assert [step.rule for step in cascade] == rules_by_cost and cascade[
            0
        ].rejected_share == 0.25


def test_evaluation_short_circuits_after_first_rejection(spark):
    failing_rule = Rule("failing", lambda n_words: 1 / n_words > 1)
    rejection_col = rules.first_rejection([rules.BASE_RULES[0], failing_rule])
    assert_rows_equal(
        documents(spark, [(1, "")]).select(rejection_col), [("too_short",)]
    )


@pytest.mark.parametrize("chosen", [rules.DEFAULT_RULES, ()])
def test_empty_table(spark, chosen):
    assert rules.evaluate_rules(documents(spark, []), chosen).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    result_df = queries.rule_verdicts(spark, sample_dir)
    expected_metrics = [
        (doc_id, *compute_text_metrics(text), passes_rules(text))
        for doc_id, text in read_stored_rows(sample_dir)
    ]
    assert_rows_equal(
        result_df,
        [
            (*row[:6], row[1] < 10 or 100 * row[5] > 20 * row[1], row[6])
            for row in expected_metrics
        ],
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
