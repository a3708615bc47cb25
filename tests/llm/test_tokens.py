import sys
from hashlib import sha256

import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tallyforge.llm import tokens
from tallyforge.llm.bpe import BytePairCodec
from tallyforge.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trips
from tallyforge.llm.tokens import pack_ids, resolve_tokenizer_path
from tallyforge.llm.word_tokenizer import word_encoder
from tallyforge.sources.tables import small_table
from tests.llm.samples import EDGE_CASE_ROWS, make_docs_df
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x85",
    "aaa",
    "Σ",
    "é",
    "1",
    "<|endoftext|>",
]
TEXT_FRAGMENTS = strategies.sampled_from(EDGE_CASE_FRAGMENTS) | strategies.text(
    max_size=4
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def agrees(request, spark, codec):
    """Return a predicate checking that our encoder and the reference give the same token IDs."""
    reference = load_reference_tokenizer(request.param)
    path = resolve_tokenizer_path(request.param)
    encode = (
        codec.encode_texts
        if request.param == BYTE_TOKENIZER
        else word_encoder(spark, path)
    )
    return lambda text: encode([text.encode(), b""]) == [
        pack_ids(reference.encode(text).ids),
        b"",
    ]


@given(text=strategies.lists(TEXT_FRAGMENTS).map("".join))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_token_ids_match_reference_for_arbitrary_text(agrees, text):
    assert agrees(text)


def test_token_ids_match_reference_across_unicode_scripts(agrees):
    code_points = [
        *range(0x2200),
        *range(0x2200, 0xD800, 23),
        *range(0xE000, sys.maxunicode, 211),
    ]
    assert [
        hex(code) for code in code_points if not agrees(f"A{chr(code)}'s {chr(code)}")
    ] == []


def test_corpus_digests_match_reference(spark, corpus, documents):
    reference = load_reference_tokenizer(BYTE_TOKENIZER)
    expected = []
    for doc_id, text in documents:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            pack_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert_same_rows(token_round_trips(spark, corpus.dir), expected)


def test_dataframe_round_trip_restores_every_text(spark, codec):
    restored = codec.decode(codec.encode(make_docs_df(spark, EDGE_CASE_ROWS)))
    assert_same_rows(
        restored, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(spark, codec):
    ids = [8582, 64, 99_999, 50256, 127]
    df = small_table(
        spark, [(1, pack_ids(ids)), (2, None)], "doc_id int, token_ids binary"
    )
    expected = load_reference_tokenizer(BYTE_TOKENIZER).decode(
        ids, skip_special_tokens=False
    )
    assert_same_rows(codec.decode(df), [(1, expected), (2, "")])


def test_full_cache_evicts_only_newest_pieces():
    cache_misses = []
    encode = tokens.make_piece_encoder(
        {}, list, lambda piece: cache_misses.append(piece) or piece.encode(), 4
    )
    assert encode(b"abcdeabd") == b"abcdeabd" and cache_misses == list("abcded")


def test_rejects_mismatched_tokenizer_type(spark):
    for factory, name in (
        (BytePairCodec, WORD_TOKENIZER),
        (word_encoder, BYTE_TOKENIZER),
    ):
        with pytest.raises(ValueError, match="byte-level"):
            factory(spark, resolve_tokenizer_path(name))
