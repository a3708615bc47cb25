import random

from tallyforge.llm.line_dedup import (
    MIN_WORDS,
    deduplicate_lines,
    deduplicate_lines_and_drop_stubs,
    find_duplicate_line_runs,
)
from tallyforge.llm.queries import deduplicated_lines
from tallyforge.llm.suffix_array import SuffixArray
from tallyforge.sources.tables import small_table
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    generate_prose,
    words_of,
)
from tests.support import assert_same_rows


def reference_dedup(rows: list[tuple], min_words: int) -> list[tuple]:
    """Deduplicate lines by matching each document suffix, in order, to a trie of earlier ones."""
    trie, results = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, deleted = (text or "").split("\n"), set()
        word_counts = [len(words_of(line)) for line in lines]
        for start in range(len(lines)):
            node, end = trie, start
            for i in range(start, len(lines)):
                end += lines[i] in node
                node = node.setdefault(lines[i], {})
            if sum(word_counts[start:end]) >= min_words:
                deleted.update(range(start, end))
        retained_lines = (line for i, line in enumerate(lines) if i not in deleted)
        results[doc_id, text] = text and "\n".join(retained_lines)
    return [(row[0], results[row]) for row in rows]


def test_suffix_order_and_repeats_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(3)
    sequences = ["".join(rng.choices("aab", k=size)) for size in (30, 1, 12)] + [
        "a" * 11,
        "z",
    ]
    sequences += [sequences[0][3:16], "a"]
    suffixes = {
        (n, i): text[i:] for n, text in enumerate(sequences) for i in range(len(text))
    }
    symbols = [(*location, suffix[0]) for location, suffix in suffixes.items()]
    suffix_array = SuffixArray.of(
        small_table(spark, symbols, "sequence int, position int, symbol string")
    )
    assert suffix_array.in_order().collect() == sorted(suffixes, key=suffixes.get)

    longest_matches = {}
    for location, suffix in suffixes.items():
        for length in range(1, len(suffix) + 1):
            source = next(
                loc
                for loc, other in suffixes.items()
                if other.startswith(suffix[:length])
            )
            if source < location:
                longest_matches[location] = length, source
    maximal_matches = [
        ((n, i), length, source)
        for (n, i), (length, source) in longest_matches.items()
        if longest_matches.get((n, i - 1), [0])[0] <= length
    ]
    assert_same_rows(suffix_array.later_copies(), maximal_matches)


def test_corpus_deduplication_matches_reference(spark, corpus, documents):
    result = deduplicated_lines(spark, corpus.dir).collect()
    assert_same_rows([row[:2] for row in result], reference_dedup(documents, MIN_WORDS))
    assert all(row.n_chars in (None, len(row.text or "")) for row in result)
    assert {row[5:] for row in result} == {tuple(CONFLICTING_COLUMNS)}


def test_min_words_applies_to_whole_runs_of_short_and_blank_lines(spark):
    rng = random.Random(8)
    lines = ["", "a", "a", "b c", "d e f", "g\r"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(60)]
    result_df = deduplicate_lines(make_docs_df(spark, rows), min_words=6).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, reference_dedup(rows, 6))


def test_removes_short_and_rare_duplicates_but_preserves_paragraph_breaks(spark):
    # Synthetic documents: a common footer, a passage without spaces, and a word that recurs once.
    footer = "All rights reserved."
    unspaced = "今日は晴れです。\n明日は雨でしょう。"
    bodies = [(n, f"Title {n}\n\nBody {n}") for n in range(300)]
    rows = [(n, f"{body}\n{footer}") for n, body in bodies]
    rows += [
        (300, f"{unspaced}\nYes."),
        (301, f"前\n{unspaced}\n後"),
        (302, "Well?\nYes."),
    ]
    expected = [rows[0], *bodies[1:], rows[300], (301, "前\n後"), (302, "Well?")]
    assert_same_rows(
        deduplicate_lines(make_docs_df(spark, rows)).select("doc_id", "text"), expected
    )


def test_reports_maximal_duplicate_runs_with_their_source(spark):
    rows = [(2, "x\na\nb\nc\ny"), (1, "a\nb\nc\nd"), (3, "b\nc\ny\nz")]
    assert_same_rows(
        find_duplicate_line_runs(make_docs_df(spark, rows)),
        [(2, 1, 3, 1, 0), (3, 0, 3, 2, 2)],
    )


def test_drops_only_stubs_left_by_deduplication(spark, as_on_a_cluster):
    article = generate_prose(600, 1)
    note = generate_prose(70, 2)
    short_text = generate_prose(20, 3)
    long_text = generate_prose(60, 4)
    originals = [(1, article), (2, note), (3, None), (None, ""), (4, "Hi")]
    duplicates = [
        (5, article),
        (6, f"{article}\n{generate_prose(100, 5)}"),
        (7, f"{note}\n{short_text}"),
    ]
    docs_df = make_docs_df(
        spark,
        [*originals, *duplicates, (8, f"{note}\n{long_text}"), (9, "Hi\nand more")],
    )
    result_df = deduplicate_lines_and_drop_stubs(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [*originals, (8, long_text), (9, "and more")],
    )
