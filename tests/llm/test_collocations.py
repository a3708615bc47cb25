import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyforge.llm.collocations import (
    find_collocations,
    score_phrases,
    get_top_collocations,
)
from tallyforge.llm.queries import top_collocations
from tallyforge.llm.stripes import count_stripes, extract_frequent_phrases
from tallyforge.sources.tables import small_table
from tests.llm.samples import EDGE_CASE_TEXTS, make_docs_df
from tests.support import assert_same_rows, settings

COLUMNS = "lang rank phrase count left_count right_count lang_words score".split()


def reference_counts(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, 6):
                ngrams = zip(*(words[offset:] for offset in range(length)))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def reference_ranking(
    rows: list[tuple], least: int, first: int, percent: int = 100
) -> list[tuple]:
    ranking = []
    for lang, counts in reference_counts(rows).items():
        total, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        candidates = {
            " ".join(words): count
            for words, count in counts.items()
            if len(words) > 1 and count >= least
        }
        for phrase, count in candidates.items():
            longer_phrases = (
                other
                for other in candidates
                if other != phrase and f" {phrase} " in f" {other} "
            )
            longer_counts = map(candidates.get, longer_phrases)
            if all(
                100 * longer_count < percent * count for longer_count in longer_counts
            ):
                words = tuple(phrase.split(" "))
                splits = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                left, right = min(
                    splits,
                    key=lambda split: 1000 * count * total // (split[0] * split[1]),
                )
                scored.append(
                    (
                        phrase,
                        count,
                        left,
                        right,
                        total,
                        1000 * count * total // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranking += [
            (lang, rank, *row) for rank, row in enumerate(scored[:first], start=1)
        ]
    return ranking


def generate_documents(count: int, seed: int) -> list[tuple]:
    """Generate synthetic (lang, text) rows from a few words, fixed phrases and punctuation."""
    rng = random.Random(seed)
    parts = [
        *"a B é É ｚ 😀 x\xa0y . , ; : ! ?".split(" "),
        "\t",
        "\r\n",
        "\x0b",
        "",
        "a a",
    ]
    parts += ["New York", "new york city hall of fame", "of the", "the"]
    langs = ["en", "en", "en", "", "und", None]
    return [
        (rng.choice(langs), " ".join(rng.choices(parts, k=40))) for _ in range(count)
    ]


def test_corpus_ranking_matches_reference(spark, corpus):
    expected = reference_ranking(
        corpus.rows("SELECT lang, text FROM documents"), 100, 2000
    )
    assert_same_rows(top_collocations(spark, corpus.dir), expected)
    assert ("und", "la la la la la", 2996) in {
        (row[0], row[2], row[3]) for row in expected
    }


def test_ties_subsumption_and_limit_match_reference(spark, as_on_a_cluster):
    rows = [
        *generate_documents(150, seed=1),
        *generate_documents(5, seed=1),
        *(("en", text) for text in EDGE_CASE_TEXTS[:9]),
    ]
    collocations_df = find_collocations(
        small_table(spark, rows, "lang string, text string"), 4, 5, 80
    )
    expected = reference_ranking(rows, least=4, first=60, percent=80)
    assert_same_rows(
        get_top_collocations(collocations_df, 60).select(COLUMNS), expected
    )
    assert (
        len(reference_ranking(rows, least=4, first=1000, percent=80))
        > len(expected)
        > 2 * 60
    )


def test_counts_are_exact_with_sketch_collisions_and_stripes_spanning_batches(spark):
    rows = [("en", text) for _, text in generate_documents(40, seed=2)]
    texts_df = small_table(spark, rows, "lang binary, text binary")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        stripes_df = count_stripes(texts_df, min_count=3, max_words=5, sketch_cells=7)
    expected_counts = reference_counts(rows)["en"].items()
    assert_same_rows(
        extract_frequent_phrases(stripes_df),
        [("en", " ".join(p), n) for p, n in expected_counts if n >= 3],
    )
    assert stripes_df.filter("prefix = 'the'").agg(F.count("*") > 1).first()[0]


def test_scores_are_exact_beyond_64_bits(spark):
    total = 9 * 10**15 + 7
    left = 3 * 10**14 + 1
    right = 10**14 + 3
    count = 10**13 + 9
    rows = [
        ("en", "", total, [("x", left), ("y", right)]),
        ("en", "x", left, [("y", count)]),
    ]
    schema = "lang string, prefix string, total long, next map<string, long>"
    scored_df = score_phrases(
        small_table(spark, [*rows, ("en", "y", right, [])], schema)
    )
    assert_same_rows(
        scored_df.select("phrase", "score"),
        [("x y", 1000 * count * total // (left * right))],
    )


def test_missing_lang_column_defaults_to_und(spark):
    collocations_df = find_collocations(
        make_docs_df(spark, [(None, "Good day. " * 3), (1, None)]), min_count=3
    )
    assert collocations_df.select("lang", "phrase", "score").collect() == [
        ("und", "good day", 2000)
    ]
