import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tallyforge.llm import exchange
from tallyforge.llm.class_model import ClassModelConfig, fit_class_model
from tallyforge.llm.exchange import END, RARE
from tallyforge.llm.queries import language_model_scores
from tallyforge.sources.tables import small_table
from tallyforge.sources.workspace import materialize
from tests.llm.samples import make_docs_df, words_of
from tests.support import assert_same_rows, settings

WORD_CLASSES = ("article", "noun", "verb")


def generate_sentences(count: int, seed: int) -> list[str]:
    """Generate texts that cycle through the word classes, with Zipf-distributed words in each."""
    rng = random.Random(seed)
    weights = [1 / rank**1.5 for rank in range(1, 61)]
    return [
        " ".join(
            f"{word_class}{rng.choices(range(60), weights)[0]}"
            for word_class in WORD_CLASSES * 6
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def train() -> list[str]:
    return generate_sentences(400, seed=1)


@pytest.fixture(scope="module")
def model(spark, train):
    config = ClassModelConfig(classes=3, min_share=0.004, min_count=5, tolerance=0.0)
    return fit_class_model(make_docs_df(spark, enumerate(train)), config)


@pytest.fixture(scope="module")
def classes(model) -> tuple[dict[str, int], dict[str, int]]:
    """Return word-to-class mappings for the frequent words and for the full vocabulary."""
    frequent = {
        word.decode(): c for word, c in zip(model.words, model.clustering.classes)
    }
    return frequent, frequent | {
        row[0].decode(): row[2] for row in model.others.collect()
    }


def test_counts_and_unigram_scores_match_reference(spark, corpus, documents):
    rows = [
        (
            doc_id,
            doc_id is not None and crc32(b"%d" % doc_id) % 7 == 2,
            words_of(text, True) + [""],
        )
        for doc_id, text in documents
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in rows:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        known_count = sum(token in counts for token in tokens)
        expected.append((doc_id, held_out, len(tokens), known_count, total, base_score))
    scores = language_model_scores(spark, corpus.dir).collect()
    assert_same_rows([row[:6] for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
    assert all(row.converged for row in scores)


def test_exchange_clustering_recovers_word_classes(model, classes, train):
    frequent, class_by_word = classes
    counts = Counter(" ".join(train).split())
    clustered = [word for word, count in counts.items() if count >= 5]
    assert set(clustered) - set(frequent) and model.clustering.converged
    assignments = {
        (word.rstrip("0123456789"), class_by_word[word]) for word in clustered
    }
    assert (
        len(assignments)
        == len({class_id for _, class_id in assignments})
        == len(WORD_CLASSES)
    )
    assert {class_by_word[word] for word in counts.keys() - clustered} == {RARE}


def test_scores_match_recomputed_transitions_and_emissions(
    spark, model, classes, train
):
    _, class_by_word = classes

    def get_transitions(text: str) -> list[tuple[int, int, str]]:
        tokens = [*text.split(), "\n"]
        prev_classes = [END, *(class_by_word.get(token, RARE) for token in tokens)]
        return [
            (prev, class_by_word.get(t, RARE), t)
            for prev, t in zip(prev_classes, tokens)
        ]

    pair_counts, counts = np.zeros((5, 5)), Counter()
    for prev, class_id, token in (
        step for text in train for step in get_transitions(text)
    ):
        pair_counts[prev, class_id] += 1
        counts[token] += 1
    assert (pair_counts == model.pairs).all()

    weights = 10 ** model.log_steps()
    outcomes = [
        (class_by_word[token], count + 1) for token, count in counts.items()
    ] + [(RARE, 1)]
    assert sum(
        weights[:, class_id] * mass for class_id, mass in outcomes
    ) == pytest.approx(1)

    texts = [*generate_sentences(20, seed=2), "unseen words noun0", ""]
    expected = [
        (
            n,
            sum(
                math.log10(weights[a, b] * (counts[token] + 1))
                for a, b, token in get_transitions(text)
            ),
        )
        for n, text in enumerate(texts)
    ]
    scores_df = model.score(make_docs_df(spark, enumerate(texts)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(scores_df.select("doc_id", "score"), expected)


def test_infrequent_word_uses_its_assigned_class_as_context(spark, model, classes):
    frequent, class_by_word = classes
    clustered = [
        word
        for word in class_by_word.keys() - frequent.keys()
        if class_by_word[word] != RARE
    ]
    infrequent = [
        min(word for word in clustered if word.startswith(prefix))
        for prefix in WORD_CLASSES
    ]
    texts = [
        "article0 noun0 verb0",
        f"article0 {infrequent[1]} verb0",
        " ".join(infrequent),
    ]
    scores = model.score(make_docs_df(spark, enumerate(texts))).collect()
    gains = [row.score - row.unigram_score for row in scores]
    assert gains == pytest.approx([gains[0]] * len(texts))


def test_word_order_affects_class_score_but_not_unigram_score(spark, model):
    [text] = generate_sentences(1, seed=3)
    docs_df = make_docs_df(spark, [(0, text), (1, " ".join(reversed(text.split())))])
    original, reordered = model.score(docs_df).orderBy("doc_id").collect()
    assert original.unigram_score == pytest.approx(reordered.unigram_score)
    assert original.score > original.unigram_score > reordered.score


def test_logs_non_convergence_at_max_sweeps(spark, train, caplog):
    model = fit_class_model(
        make_docs_df(spark, enumerate(train)), ClassModelConfig(classes=3, max_sweeps=1)
    )
    assert not model.clustering.converged and "still moved" in caplog.text


def test_tree_aggregation_gives_same_classes_as_flat_aggregation(spark, monkeypatch):
    rng = np.random.default_rng(4)
    blocks = [
        np.append(rng.integers(2, 40, 300), END).astype(np.int32) for _ in range(5)
    ]
    blocks_df = small_table(
        spark, [(block.tobytes(),) for block in blocks], "numbers binary"
    )
    streams_df = materialize(blocks_df.repartition(5))

    def run_one_sweep() -> exchange.Clustering:
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
            return exchange.fit_exchange_clustering(
                streams_df, 40, 6, max_sweeps=1, tolerance=0.0
            )

    flat_result = run_one_sweep()
    monkeypatch.setattr(exchange, "FAN_IN", 2)
    assert (
        flat_result.gains[0] > 0
        and (run_one_sweep().classes == flat_result.classes).all()
    )


def test_reassignment_selects_maximum_likelihood_class():
    rng, num_classes = np.random.default_rng(5), 7
    tokens = np.append(2 + np.cumsum(rng.integers(1, 9, 4000)) % 60, END)
    classes = np.append([END, RARE], rng.integers(2, num_classes, 60))
    neighbours = classes[np.roll(tokens, 1)], num_classes + classes[np.roll(tokens, -1)]

    def log_likelihood(token_classes: np.ndarray) -> float:
        """Return the log-likelihood of all tokens' neighbouring classes given `token_classes`."""
        cooccurrences = Counter(
            pair for side in neighbours for pair in zip(token_classes, side)
        )
        sizes = Counter(token_classes)
        return sum(
            count * math.log(count / sizes[c])
            for (c, _), count in cooccurrences.items()
        )

    pair_counts = np.zeros((num_classes, num_classes), int)
    np.add.at(pair_counts, (neighbours[0], classes[tokens]), 1)
    for word in range(2, 62):
        context = np.bincount(
            np.hstack([side[tokens == word] for side in neighbours]),
            None,
            2 * num_classes,
        )
        [new_class] = exchange.reassign_word_classes(
            context[None].astype(float), classes[[word]], pair_counts
        )
        token_classes = classes[tokens]
        scores = [
            log_likelihood(np.where(tokens == word, target, token_classes))
            for target in range(2, num_classes)
        ]
        assert new_class == 2 + np.argmax(scores)
