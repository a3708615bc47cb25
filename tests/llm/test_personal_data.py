"""All addresses, numbers and credentials in these tests are synthetic."""

import random
from hashlib import sha256
from unittest.mock import patch

from tallyforge.llm import personal_data
from tallyforge.llm.mentions import find_mentions
from tallyforge.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tallyforge.llm.queries import BASE_PII_KINDS, personal_data_spans
from tallyforge.sources.tables import small_table
from tallyforge.sources.workspace import materialize
from tests.llm.plain_bootstrap import find_all_spans, reference_spans
from tests.llm.samples import make_docs_df, generate_prose
from tests.support import assert_same_rows


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def redact_texts(
    spark, texts: list, config: BootstrapConfig = BootstrapConfig()
) -> list:
    result = redact_personal_data(make_docs_df(spark, enumerate(texts)), config)
    return [row.text for row in sorted(result.collect())]


def test_corpus_digests_match_regex_reference(spark, corpus, documents):
    expected = []
    for (doc_id, text), all_spans in zip(documents, find_all_spans(documents)):
        spans = reference_spans(text)
        counts = (sum(span[1] == kind for span in spans) for kind in BASE_PII_KINDS)
        digest = sha256(listed(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, listed(all_spans)))
    assert_same_rows(personal_data_spans(spark, corpus.dir), expected)


def test_fuzzed_text_spans_match_regex_reference(spark, as_on_a_cluster):
    fragments = "a@b.c _ @ . . - + +1 ( ) 0 0255 256 1.2.3 10.0.0.1 4111-1111-1111-1111 555 x 😀 é"
    rng = random.Random(5)
    parts = [" ", "\n", *fragments.split()]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(400)]
    rows += [rows[0], (None, rows[1][1]), (2, None)]
    actual = find_personal_data(make_docs_df(spark, rows)).collect()
    base_pii = [
        (row[0], [span for span in row.spans if span.kind in BASE_PII_KINDS])
        for row in actual
    ]
    assert_same_rows(
        base_pii, [(doc_id, reference_spans(text)) for doc_id, text in rows]
    )
    assert {span.kind for _, spans in base_pii for span in spans} == set(BASE_PII_KINDS)


def test_all_spans_match_reference_bootstrap(spark):
    rng = random.Random(8)
    templates = [
        "Call {} now",
        "my login:  {}",
        "the {} ok",
        "Konto" + " " * 70 + "{}.",
        "of {}",
    ]
    generators = [
        lambda: f"+49 30 {rng.randrange(10**6, 10**7)}",
        lambda: f"AKIA{rng.randrange(10**16):016}",
        lambda: f"0171-{rng.randrange(10**6, 10**7)}",
        lambda: generate_prose(1, rng.randrange(10**6)),
        lambda: rng.choice(["me", "cat", "42"]),
    ]
    weights = [
        (30, 0, 5, 0, 1),
        (0, 30, 0, 3, 1),
        (1, 1, 1, 9, 9),
        (0, 30, 0, 4, 0),
        (0, 0, 1, 1, 9),
    ]
    indices = (rng.randrange(len(templates)) for _ in range(600))
    rows = list(
        enumerate(
            templates[k].format(rng.choices(generators, weights[k])[0]())
            for k in indices
        )
    )
    expected = find_all_spans(rows)
    assert_same_rows(find_personal_data(make_docs_df(spark, rows)), enumerate(expected))
    matches = [
        (text, *span) for (_, text), spans in zip(rows, expected) for span in spans
    ]
    identifiers = [
        (text, text[start:end])
        for text, start, kind, end in matches
        if kind == "identifier"
    ]
    discovered = {(text[:4], value.isalpha()) for text, value in identifiers}
    assert discovered >= {("Call", False), ("my l", True), ("Kont", True)}


def test_common_words_near_seeds_cause_no_false_positives(spark):
    clean = [
        "The sky is blue today.",
        "This is a test.",
        "Lunch is served at noon sharp.",
    ] * 250
    seeds = [f"my key is AKIA{n:016}" for n in range(30)]
    seeds += [f"server at 10.0.0.{n}" for n in range(30)]
    redacted_seeds = ["my key is [SECRET]"] * 30 + ["server at [IP]"] * 30
    texts = redact_texts(spark, [*clean, *seeds, "my key is swordfish"])
    assert texts == [*clean, *redacted_seeds, "my key is [IDENTIFIER]"]


def test_prunes_common_patterns_early_without_skipping_edge_case_rows(
    spark, monkeypatch
):
    row_counts = []
    original_filter = personal_data._still_sure

    def spy_filter(trusted, counts_df, config):
        row_counts.append(counts_df.filter("pattern = 'the <code>'").count())
        return original_filter(trusted, counts_df, config)

    monkeypatch.setattr(personal_data, "_still_sure", spy_filter)
    cases = [(n, f"the w{n}", []) for n in range(4000)]
    cases += [(n, f"the AKIA{n:Q>16}", [(4, "secret", 24)]) for n in range(5)]
    cases += [(n, f"key AKIA{n:Q>16}", [(4, "secret", 24)]) for n in range(3000)]
    cases += [(n, f"key k{n:04}", [(4, "identifier", 9)]) for n in range(1500)]
    cases += [
        cases[-1],
        (None, "key other", [(4, "identifier", 9)]),
        (1, None, []),
        (2, "", []),
    ]
    actual = find_personal_data(make_docs_df(spark, [case[:2] for case in cases]))
    assert_same_rows(actual, [(doc_id, spans) for doc_id, _, spans in cases])
    assert 0 < sum(row_counts) < 4000 / 100


def test_low_support_patterns_are_not_scored(spark):
    texts = [
        f"{word} 10.0.0.{n}"
        for n, word in enumerate("host host host node node box".split())
    ]
    mentions = materialize(find_mentions(make_docs_df(spark, enumerate(texts))))
    with patch.object(
        personal_data, "lookup_join", wraps=personal_data.lookup_join
    ) as join_spy:
        trusted = personal_data.learn_trusted_patterns(
            mentions, mentions, BootstrapConfig()
        )
    assert_same_rows(trusted, [("host <number>", "ip", 0.6, 5.0, 5.0)])
    scored = {
        row.pattern
        for call in join_spy.call_args_list
        for row in call.args[0].collect()
    }
    assert scored == {"host <number>"}


def test_discovered_values_seed_next_bootstrap_iteration(spark):
    seeds = [f"Please call +49 30 90182{n:02}" for n in range(30)]
    first_pass = [f"Please call 0171-55500{n:02}" for n in range(6)]
    # The new numbers also precede "after hours", so that pattern is learned and matches one more.
    first_pass = [f"{text} after hours" for text in first_pass]
    second_pass = "Try 0800-1234567 after hours"
    clean = [
        "Order 0171-5550000 shipped on 2021-03-04",
        "Please call Maria",
        "Version 12.04",
    ]
    texts = redact_texts(
        spark,
        [*seeds, *first_pass, second_pass, *clean],
        BootstrapConfig(min_confidence=0.5),
    )
    assert texts[:30] == ["Please call [PHONE]"] * 30
    assert texts[30:36] == ["Please call [IDENTIFIER] after hours"] * 6
    assert texts[36:] == ["Try [IDENTIFIER] after hours", *clean]


def test_learns_from_custom_seeds_but_not_duplicates_or_common_patterns(spark):
    staff = [f"Badge no. EMP-{number}" for number in range(7000, 7007)]
    common = [f"the EMP-700{n}" for n in range(3)] + [
        f"the ISO-900{n}" for n in range(5)
    ]
    duplicates = ["host 10.0.0.1"] * 50 + ["host 20240131"]
    seed_rows = [("staff", text.split()[-1]) for text in staff[:-1]]
    config = BootstrapConfig(
        seeds=small_table(spark, seed_rows, "kind string, value string")
    )
    texts = redact_texts(spark, [*staff, *common, *duplicates], config)
    assert texts[:10] == ["Badge no. [IDENTIFIER]"] * 7 + ["the [IDENTIFIER]"] * 3
    assert texts[10:] == [*common[3:], *["host [IP]"] * 50, "host 20240131"]


def test_only_high_confidence_patterns_redact_tokens_of_any_shape(spark):
    # Synthetic credentials, plus synthetic keys that follow the common word "the".
    expected = {
        f"Password: madeup{n:03} ok": "Password: [SECRET] ok" for n in range(20)
    }
    for value in ("swordfish", "E1234", "пароль", "pass!word"):
        expected[f"😀 İ  PASSWORD:\n {value}."] = "😀 İ  PASSWORD:\n [IDENTIFIER]."
    expected |= {
        text: text for text in ("Is lunch ok?", "Password: lunch", "Time for lunch")
    }
    expected |= {f"the AKIA{n:016}": "the [SECRET]" for n in range(8)}
    expected |= {
        f"the {word}": f"the {word}" for word in "cat dog hen fox owl elk".split()
    }
    assert redact_texts(spark, list(expected)) == list(expected.values())


def test_redacts_custom_seeds_of_any_shape_and_learns_their_patterns(
    spark, as_on_a_cluster
):
    # Synthetic employee IDs, names and a password.
    seed_values = [
        *(f"E123{n}" for n in range(6)),
        "jdoe",
        "Zoë Roe",
        "a(b\\E*",
        "§§",
        "",
    ]
    expected = {f"Badge E123{n}": "Badge [IDENTIFIER]" for n in range(7)} | {
        "é /home/jdoe, jdoes, jdoe": "é /home/[IDENTIFIER], jdoes, [IDENTIFIER]",
        "Ask Zoë Roe, not Zoë Poe": "Ask [IDENTIFIER], not Zoë Poe",
        "Type a(b\\E* or §§": "Type [IDENTIFIER] or [IDENTIFIER]",
        "jdoe@example.org": "[EMAIL]",
    }
    seeds = small_table(
        spark, [("staff", value) for value in seed_values], "kind string, value string"
    )
    assert redact_texts(spark, list(expected), BootstrapConfig(seeds=seeds)) == list(
        expected.values()
    )


def test_redacts_overlaps_credentials_and_long_matches_as_single_spans(spark):
    expected = {
        "😀 a.1.2.3.4@x.org, é +4 111.1.1.1 1111é": "😀 [EMAIL], é [PHONE]é",
        f'Token = "abcdef0123", AKIA{"Q" * 16}': 'Token = "[SECRET]", [SECRET]',
        "Password: forgotten": "Password: forgotten",
        "a@b" + ".c" * 50_000: "[EMAIL]",
        " 7" * 200_000 + "z" * 200_000 + "@": " 7" * 200_000 + "z" * 200_000 + "@",
        "é 1.1.1.1;" * 20_000: "é [IP];" * 20_000,
        "": "",
        None: None,
    }
    assert redact_texts(spark, list(expected)) == list(expected.values())
