from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tallyforge.llm.positive_unlabelled import (
    SparseExamples,
    estimate_risk,
    train_pu_classifier,
)
from tallyforge.llm.queries import toxicity_scores
from tallyforge.llm.toxicity import ToxicityConfig, fit_toxicity_model
from tests import brute_force
from tests.llm.samples import make_docs_df, generate_prose
from tests.support import assert_same_rows


def matrix_to_examples(matrix: np.ndarray) -> SparseExamples:
    return SparseExamples(len(matrix), *np.nonzero(matrix), matrix[matrix != 0])


def test_held_out_predictions_have_high_recall_and_few_false_positives(spark, large):
    scores = toxicity_scores(spark, large.dir).toPandas()
    assert list(scores.held_out) == [
        crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(large.frame("FROM labels"))
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
    assert brute_force.area_under_roc(held_out.toxic, held_out.score) > 0.95


def test_scores_edge_case_rows_without_held_out_label_leakage(
    spark, corpus, documents, tmp_path
):
    scores = toxicity_scores(spark, corpus.dir).collect()
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in documents])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )

    held_out_ids = [row.doc_id for row in scores if row.held_out]
    flipped_sql = f"SELECT doc_id, if(doc_id IN {held_out_ids}, 1 - toxic, toxic) AS toxic FROM labels"
    corpus.duckdb.sql(f"COPY ({flipped_sql}) TO '{tmp_path}/labels.parquet'")
    corpus.duckdb.sql(f"COPY documents TO '{tmp_path}/documents.parquet'")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)


def test_detects_unlabelled_positives_from_few_confirmed_examples(spark):
    # Every fifth text contains a synthetic insult; only the first third of those are labelled.
    rows = [
        (n, generate_prose(30, seed=n) + " Grobnak!" * (n % 5 == 0)) for n in range(900)
    ]
    docs = make_docs_df(spark, rows)
    confirmed = docs.where("doc_id % 5 = 0 AND doc_id < 300")
    model = fit_toxicity_model(
        docs, confirmed, 0.2, ToxicityConfig(max_confirmed=40, shard_rows=300)
    )
    assert model.weight_of("Grobnak") > 0 and model.converged
    flagged = model.score(docs).where("score >= 0.5").select("doc_id")
    assert_same_rows(flagged, zip(range(0, 900, 5)))


def test_scores_match_reference_trainer(spark):
    # Synthetic insults that also occur in clean texts, at a lower rate.
    rng = np.random.default_rng(1)
    insults = ["grobnak", "vurp", "zilth"]
    prior = 0.25
    toxic = np.arange(800) < 200
    insult_counts = rng.poisson(np.where(toxic[:, None], [1.2, 0.8, 0.5], 0.12))
    texts = [
        " ".join([generate_prose(20, n), *np.repeat(insults, row)])
        for n, row in enumerate(insult_counts)
    ]
    word_counts = [Counter(text.split()) for text in texts]
    x = np.sqrt(
        [
            [*(100 * counts[word] / counts.total() for word in insults), 1]
            for counts in word_counts
        ]
    )

    penalties = 0.05 * prior * np.sqrt((x**2).mean(axis=0) / toxic.sum()) * [1, 1, 1, 0]
    weights = np.zeros(4)
    for _ in range(5000):
        gradient = x.T @ (1 / (1 + np.exp(-x @ weights))) / len(x) - prior * x[
            toxic
        ].mean(axis=0)
        weights = np.maximum(weights - (gradient + penalties), [0, 0, 0, -np.inf])

    docs = make_docs_df(spark, enumerate(texts))
    scores = (
        fit_toxicity_model(docs, docs.where("doc_id < 200"), prior)
        .score(docs)
        .orderBy("doc_id")
    )
    expected = 1 / (1 + np.exp(-x @ weights))
    assert [row.score for row in scores.collect()] == pytest.approx(expected, abs=1e-3)


def test_feature_selection_does_not_cap_discriminative_words(spark):
    toxic_text = " ".join(f"slur{n}" for n in range(20_000))
    docs = make_docs_df(
        spark,
        [
            (n, f"{n} {toxic_text}" if n < 8 else generate_prose(20, n))
            for n in range(200)
        ],
    )
    model = fit_toxicity_model(
        docs, docs.where("doc_id < 8"), 0.04, ToxicityConfig(max_steps=1)
    )
    assert len(model.cells) > 19_900 and not model.converged
    assert all(model.weight_of(f"slur{n}") > 0 for n in range(0, 20_000, 50))


def test_scores_equal_prior_without_confirmed_examples(spark):
    docs = make_docs_df(spark, [(1, "some words"), (2, None)])
    assert_same_rows(
        fit_toxicity_model(docs, docs.limit(0), 0.1).score(docs), [(1, 0.1), (2, 0.1)]
    )


def test_pu_risk_and_gradient_match_supervised_loss():
    rng = np.random.default_rng(0)
    x = rng.random((200, 4))
    toxic = np.arange(200) < 50
    weights = rng.normal(size=5)
    risk = estimate_risk(
        weights, matrix_to_examples(x[toxic]), matrix_to_examples(x), prior=0.25
    )

    def loss(params: np.ndarray) -> float:
        return np.logaddexp(
            0, np.where(toxic, -1, 1) * (x @ params[:-1] + params[-1])
        ).mean()

    assert risk.total == pytest.approx(loss(weights))
    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(5)
    ]
    assert risk.positive_gradient + risk.negative_gradient == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_risk_stays_non_negative_when_overfitting_positives():
    positives = matrix_to_examples(np.eye(20))
    unlabelled = matrix_to_examples(np.zeros((100, 20)))
    assert not train_pu_classifier(
        positives, unlabelled, 0.3, np.zeros(20), max_steps=30
    ).converged
    weights, _, converged = train_pu_classifier(
        positives, unlabelled, 0.3, np.zeros(20), max_steps=5000
    )
    assert converged
    assert estimate_risk(weights, positives, unlabelled, 0.3).negative == pytest.approx(
        0, abs=0.01
    )
