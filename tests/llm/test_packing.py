import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

from tokenizers import Tokenizer

from tallyforge.llm import packing
from tallyforge.llm.packing import PackingConfig, assemble_sequences, pack_documents
from tallyforge.llm.queries import WORD_TOKENIZER, packing_layout
from tallyforge.llm.tokens import pack_ids, resolve_tokenizer_path, unpack_ids
from tests.llm.samples import make_docs_df


def id_per_byte(texts: list[bytes]) -> list[bytes]:
    return [pack_ids(text) for text in texts]


def sequence_lengths(pieces: list) -> list[int]:
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert [p.offset for p in sequence] == [
            0,
            *accumulate(p.length for p in sequence[:-1]),
        ]
    return [
        sequence[-1].offset + sequence[-1].length for sequence in sequences.values()
    ]


def test_packs_every_token_once_into_nearly_full_sequences(spark, corpus, documents):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in documents
    ]
    ids_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    pieces = packing_layout(spark, corpus.dir).collect()
    coverage = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == crc32(
            pack_ids(ids_by_doc[doc_id, doc_tokens][start : start + length])
        )
        coverage.update((doc_id, i) for i in range(start, start + length))
    assert coverage == Counter(
        (doc_id, i) for doc_id, ids in encoded for i in range(len(ids))
    )

    _, *other_lengths = sorted(sequence_lengths(pieces))
    assert 2048 - 16 <= other_lengths[0] <= other_lengths[-1] <= 2048


def test_packer_uses_best_fit_and_closes_fullest_window(spark):
    sizes = [5, 7, 2, 4, 6, 23]
    config = PackingConfig(capacity=10, open_windows=2, max_padding=10)
    docs = make_docs_df(spark, [(size, "x" * (size - 1)) for size in sizes]).coalesce(1)
    packer = packing._Packer(config)
    closed = packer.add(
        packing._Piece(size, 0, size, pack_ids([0] * size)) for size in sizes
    )
    assert [[piece.length for piece in window] for window in closed] == [
        [7, 2],
        [10],
        [10],
    ]
    assert [[piece.length for piece in window] for window in packer.drain()] == [
        [5, 4],
        [6, 3],
    ]

    packed_df = pack_documents(docs, id_per_byte, 1, config)
    assert sorted(piece.length for piece in packed_df.collect()) == [
        2,
        3,
        4,
        5,
        6,
        7,
        10,
        10,
    ]


def test_packer_fills_and_closes_oldest_window_on_ties():
    def get_closed_windows(*lengths: int) -> list[list[int]]:
        packer = packing._Packer(
            PackingConfig(capacity=10, open_windows=2, max_padding=10)
        )
        pieces = (
            packing._Piece(i, 0, n, pack_ids([0] * n)) for i, n in enumerate(lengths)
        )
        return [[piece.doc_id for piece in window] for window in packer.add(pieces)]

    assert get_closed_windows(7, 7, 3) == [[0, 2]] and get_closed_windows(7, 7, 6) == [
        [0]
    ]


def test_partial_windows_merge_across_partitions_and_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "_FAN_IN", 2)
    monkeypatch.setattr(
        "tallyforge.llm.corpus.spread", lambda docs: docs.repartition(12)
    )
    rng = random.Random(4)
    config = PackingConfig(capacity=16, open_windows=3, max_padding=0)
    texts = {n: "".join(rng.choices("abc", k=rng.randint(0, 40))) for n in range(200)}
    packed_df = pack_documents(
        make_docs_df(spark, texts.items()), id_per_byte, ord("."), config
    )
    pieces = packed_df.orderBy("start").collect()
    assert sum(length < 16 for length in sequence_lengths(pieces)) <= 1
    assert len({piece.sequence_id >> 50 for piece in pieces}) > 2

    assembled = assemble_sequences(packed_df, 0, config).collect()
    sequences = {row.sequence_id: unpack_ids(row.token_ids) for row in assembled}
    restored = defaultdict(str)
    for piece in pieces:
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        restored[piece.doc_id] += bytes(ids).decode()
    assert restored == {n: text + "." for n, text in texts.items()}
    assert set(map(len, sequences.values())) == {16}
