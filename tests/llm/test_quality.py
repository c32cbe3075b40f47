"""Tests for the quality rule cascade and the k-NN classifier. Low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import assert_true, col

from starhouse.llm import quality_rules
from starhouse.llm.quality_classifier import QualityClassifier
from starhouse.llm.quality_rules import RuleCascade, RuleEstimate, Rule
from starhouse.sources.parquet import create_small_df
from tests.compare import get_physical_plan, rows_of
from tests.llm.samples import documents, generate_text

LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_passages": " ".join(generate_text(2, 8).split() * 2),
    "many_symbols": generate_text(3, 30).replace(" ", "# "),
    "repeated_lines": " ".join(generate_text(4, 40).split()) + "\nmenu\nmenu\nmenu",
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": generate_text(5, 20).replace(" ", "unbrokenstretch "),
    "shouting": generate_text(6, 30).upper(),
    "few_letters": " ".join(str(n**5) for n in range(10, 30)),
}


def test_each_rule_rejects_only_its_target_text(spark):
    docs = documents(spark, [generate_text(0, 200), *LOW_QUALITY_TEXTS.values()])
    estimates = quality_rules.estimate_rules(docs)
    assert {e.rule.name: e.rejections for e in estimates} == dict.fromkeys(
        LOW_QUALITY_TEXTS, 1
    )
    accepted_docs = docs.filter(RuleCascade.ordered(estimates).accepts(col("text")))
    assert rows_of(accepted_docs.select("doc_id")) == [(0,)]


def test_accepts_document_with_heading_repeated_in_footer(spark):
    body = " ".join(generate_text(0, 200).split())
    docs = documents(spark, [f"Harbor news\n{body}\nHarbor news"])
    assert quality_rules.drop_low_quality(docs).count() == 1


def test_abuse_is_flagged_and_dropped_only_on_request(spark):
    texts = [
        f"{generate_text(7, 60)} What a stupid idea, you Nitwit!",
        f"{generate_text(0, 200)} A stupid slip.",
    ]
    docs = documents(spark, [*texts, None])
    abuse_rule = quality_rules.ABUSE_RULE
    assessed = quality_rules.assess_quality(docs, flags=[abuse_rule]).select(
        "kept", "abusive"
    )
    assert rows_of(assessed) == [(True, True), (True, False), (False, False)]
    accepted_docs = quality_rules.drop_low_quality(
        docs, [*quality_rules.BASE_RULES, abuse_rule]
    )
    assert rows_of(accepted_docs.select("doc_id")) == [(1,)]


def test_rules_are_ordered_by_rejections_per_second():
    rule_stats = {
        "dear": (90, 9.0),
        "idle": (0, 0.1),
        "sharp": (20, 1.0),
        "useless": (0, 5.0),
    }
    cascade = RuleCascade.ordered(
        RuleEstimate(Rule(name, None), *stats) for name, stats in rule_stats.items()
    )
    assert [rule.name for rule in cascade.rules] == ["sharp", "dear", "idle", "useless"]


def test_cascade_short_circuits_on_first_rejection(spark):
    asserting_rule = Rule(
        "trap", lambda metrics: assert_true(metrics["n_words"] >= 10).isNotNull()
    )
    cascade = RuleCascade([quality_rules.BASE_RULES[0], asserting_rule])
    docs = documents(spark, ["too short", generate_text(0, 10)]).repartition(2)
    assert docs.filter(cascade.accepts(col("text"))).count() == 1


def test_blocklist_matches_whole_words_case_insensitively(spark):
    texts = [
        f"{generate_text(0, 50)} Dolt! a.b",
        f"{generate_text(0, 500)} dolt",
        "dolts a-b",
    ]
    rules = [quality_rules.blocked_words(["dolt", "a.b"])]
    accepted_docs = quality_rules.drop_low_quality(documents(spark, texts), rules)
    assert rows_of(accepted_docs.select("doc_id")) == [(1,), (2,)]


@pytest.mark.parametrize(
    "words, kept", [([], [0, 1, 2]), (["", "d**"], [0, 2]), ([r"a\E(", "é b"], [0, 1])]
)
def test_blocklist_handles_empty_input_and_special_characters(spark, words, kept):
    docs = documents(spark, ["plain text", "what a d** thing", r"odd a\E( word"])
    cascade = RuleCascade([quality_rules.blocked_words(words)])
    assert [
        row[0] for row in rows_of(docs.filter(cascade.accepts(col("text"))))
    ] == kept


@pytest.mark.parametrize(
    "apply", [quality_rules.assess_quality, quality_rules.drop_low_quality]
)
def test_rules_use_no_python_udfs_or_shuffles(spark, corpora, apply):
    plan = get_physical_plan(
        apply(spark.read.parquet(f"{corpora['empty']}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_scores_match_brute_force_knn_and_sample_size_is_capped(spark):
    texts = [
        generate_text(n, 30 + n % 50).replace(" ", " | " if n % 4 == 0 else " ")
        for n in range(600)
    ]
    label_rows = [(n, int(n % 4 > 0 and n % 7 > 0)) for n in range(0, 900, 3)]
    docs = documents(spark, texts)
    labels = create_small_df(spark, "doc_id bigint, quality int", label_rows)
    classifier = QualityClassifier.fit(docs, labels, max_examples=150, dimensions=10)
    assert classifier.examples.shape == (150, 10)

    similarities = classifier.embed(pa.array(texts)) @ classifier.examples.T
    nearest = np.argsort(-similarities, axis=1)[:, :5]
    weights = np.take_along_axis(similarities, nearest, axis=1)
    expected = np.average(classifier.labels[nearest], axis=1, weights=weights)
    scores = [
        score for _, score in sorted(rows_of(classifier.score(docs, neighbours=5)))
    ]
    assert scores == pytest.approx(expected, abs=1e-3)


def test_vote_includes_examples_tied_with_kth_neighbour():
    examples = np.array([[1.0, 0.0]] * 4 + [[0.0, 1.0]])
    classifier = QualityClassifier(
        None, None, examples, np.array([1.0, 0.0, 0.0, 0.0, 1.0])
    )
    vectors = np.array([[1.0, 0.0], [-1.0, 0.0]])
    assert classifier.vote(vectors, neighbours=1) == pytest.approx(
        [0.25, 0.4], abs=1e-3
    )


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([(0, 1), (1, None), (None, 0)], 1.0)]
)
def test_score_falls_back_to_label_mean_with_too_few_labels(spark, marks, score):
    docs = documents(spark, ["some text", None, ""])
    classifier = QualityClassifier.fit(
        docs, create_small_df(spark, "doc_id long, quality int", marks)
    )
    assert rows_of(classifier.score(docs).select("score")) == [(score,)] * 3
