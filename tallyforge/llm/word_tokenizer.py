"""Fast encoding for a `tokenizers` BPE that lowercases, drops whitespace and marks word ends.

A text's token ids are the concatenated ids of its words, so only the distinct words in each block
of texts are normalised and pre-tokenized. Nearly all the resulting pieces are cache hits; the
library runs the BPE merges once per piece per worker.
"""

import json
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers

from tallyforge.llm.tokens import (
    ID_BYTES,
    BYTE_TO_UNICODE,
    Encoder,
    Splitter,
    pack_ids,
    make_piece_encoder,
    make_piece_splitter,
)
from tallyforge.llm.workers import cache_per_worker

# Pre-tokenizer regex: contractions, runs of letters, single digits and runs of other symbols.
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{digit}]|[^{space}{letter}{digit}]+"
)
_EXPECTED_PIPELINE_STEPS = [
    ("NFC", None),
    ("Replace", {"Regex": r"\s+"}),
    ("Lowercase", None),
    (
        "Split",
        {
            "Regex": _PRETOKENIZE_PATTERN.format(
                letter=r"\p{L}", digit=r"\p{N}", space=r"\s"
            )
        },
    ),
    ("ByteLevel", None),
]
# Words are encoded in a single call, each followed by a space that maps to this sentinel id.
_WORD_END_MARKER = 2**32 - 1
_PIECE_CACHE_SIZE = 330_000


def word_encoder(spark: SparkSession, path: str | Path) -> Encoder:
    """Return an encoder whose ids match `tokenizers` with `add_special_tokens=False`.

    The tokenizer file only needs to exist on the driver.
    """
    source = Path(path).read_text(encoding="utf-8")
    config = json.loads(source)
    steps = (config["normalizer"] or {}).get("normalizers", [])
    steps += (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [
        (step["type"], step.get("pattern")) for step in steps
    ] != _EXPECTED_PIPELINE_STEPS:
        raise ValueError(f"{path} is not a lower-case byte-level tokenizer of words")
    get_encoder = cache_per_worker(
        spark, _build_encoder, source, make_piece_splitter(f" |{_PRETOKENIZE_PATTERN}")
    )
    return lambda texts: get_encoder()(texts)


def _build_encoder(source: str, split: Splitter) -> Encoder:
    tokenizer = Tokenizer.from_str(source)
    normaliser = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    special_tokens = {
        token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    apply_bpe = tokenizer.model.tokenize

    def pretokenize(text: str) -> list[str]:
        # Fast path: str.lower is much faster than the library's normaliser, and differs only on
        # final sigma and on characters missing from Python's Unicode database.
        if (
            "Σ" not in text
            and text.isprintable()
            and unicodedata.is_normalized("NFC", text)
        ):
            return split(text.lower())
        return split(normaliser.normalize_str(text))

    def encode_piece(piece: str) -> bytes:
        byte_chars = piece.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
        return pack_ids(
            [_WORD_END_MARKER]
            if piece == " "
            else [token.id for token in apply_bpe(byte_chars)]
        )

    encode_words = make_piece_encoder(
        special_tokens, pretokenize, encode_piece, _PIECE_CACHE_SIZE
    )

    def encode(texts: list[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_array = words.flatten().view(pa.binary()).dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids_per_word = _split_at_word_ends(
            encode_words(b" ".join([*distinct_words, b""]))
        ).take(dict_array.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids_per_word), b""
        ).to_pylist()

    return encode


def _split_at_word_ends(packed_ids: bytes) -> pa.BinaryArray:
    ids = np.frombuffer(packed_ids, "<u4")
    word_ends = np.flatnonzero(ids == _WORD_END_MARKER)
    offsets = (
        np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32) * ID_BYTES
    )
    buffers = None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, word_ends))
    return pa.Array.from_buffers(pa.binary(), len(word_ends), buffers)
