"""Byte-level byte-pair encoding (BPE) and decoding that matches the `tokenizers` library."""

import json
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyforge.llm.tokens import (
    BYTE_TO_UNICODE,
    Splitter,
    pack_ids,
    make_piece_encoder,
    make_piece_splitter,
    unpack_ids,
)
from tallyforge.llm.workers import Batches, map_texts, cache_per_worker

# The standard byte-level pre-tokenization pattern. Merges never cross piece boundaries.
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)

_PIECE_CACHE_SIZE = 650_000

# Two values are bit-packed into one integer: either a pair of ids, or a rank and a position.
_SHIFT_BITS = 32
_LOW_BITS_MASK = (1 << _SHIFT_BITS) - 1
# Sentinel for the end of the symbol list and for symbols already merged into a neighbour.
_TOMBSTONE = _LOW_BITS_MASK


class BytePairCodec:
    """Encodes and decodes DataFrames with the byte-level BPE in a `tokenizers` JSON file.

    Special tokens in the input are encoded to their ids and decoded back to text; none are added.
    The file only needs to exist on the driver.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        _check_supported(json.loads(config_json))
        self._model = cache_per_worker(
            spark, _BpeModel, config_json, make_piece_splitter(_PRETOKENIZE_PATTERN)
        )

    def encode_texts(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids. Usable as a sequence packing encoder."""
        return list(map(self._model().encode, texts))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and packed `token_ids` for each document. Empty text yields no tokens."""
        return map_texts(
            docs, lambda text: (self._model().encode(text),), "token_ids binary"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode packed `token_ids`, returning `doc_id` and `text`.

        Null and unknown ids decode to empty text, and invalid UTF-8 bytes become U+FFFD.
        """

        def decode_batches(batches: Batches) -> Batches:
            for batch in batches:
                texts = [
                    self._model().decode(ids.as_py() or b"")
                    for ids in batch["token_ids"]
                ]
                yield batch.select(["doc_id"]).append_column(
                    "text", pa.array(texts, pa.string())
                )

        tokens_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "token_ids")
        return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning `doc_id`, `token_ids` and `decoded`."""

        def encode_and_decode(text: bytes) -> tuple[bytes, str]:
            ids = self._model().encode(text)
            return ids, self._model().decode(ids)

        return map_texts(docs, encode_and_decode, "token_ids binary, decoded string")


class _BpeModel:
    def __init__(self, config_json: str, split: Splitter):
        config = json.loads(config_json)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._ranks = {
            vocab[a] << _SHIFT_BITS | vocab[b]: rank
            for rank, (a, b) in enumerate(merges)
        }
        self._merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        self._byte_ids = [vocab[chr(BYTE_TO_UNICODE[byte])] for byte in range(256)]

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unicode_to_byte = {
            codepoint: byte for byte, codepoint in BYTE_TO_UNICODE.items()
        }
        self._strings = {
            i: text.translate(unicode_to_byte).encode("latin-1")
            for text, i in vocab.items()
        }
        self._strings |= {i: text.encode() for text, i in special_tokens.items()}
        self.encode = make_piece_encoder(
            special_tokens, split, self._merge, _PIECE_CACHE_SIZE
        )

    def decode(self, packed_ids: bytes) -> str:
        token_bytes = filter(None, map(self._strings.get, unpack_ids(packed_ids)))
        return b"".join(token_bytes).decode(errors="replace")

    def _merge(self, piece: str) -> bytes:
        """Apply BPE merges to a piece's bytes, lowest rank first and leftmost on ties.

        Symbols form a doubly linked list and candidate pairs are kept in a heap, so n bytes take
        O(n log n) time. The heap uses lazy deletion: stale entries are skipped when popped.
        """
        get_rank, merges = self._ranks.get, self._merges
        symbols = [*map(self._byte_ids.__getitem__, piece.encode()), _TOMBSTONE]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols)))
        heap = [
            rank << _SHIFT_BITS | right - 1
            for right in next_pos
            if (rank := get_rank(symbols[right - 1] << _SHIFT_BITS | symbols[right]))
            is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry & _LOW_BITS_MASK
            first, second, merged = merges[entry >> _SHIFT_BITS]
            if symbols[pos] != first or symbols[second_pos := next_pos[pos]] != second:
                continue
            symbols[pos], symbols[second_pos] = merged, _TOMBSTONE
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank(symbols[left] << _SHIFT_BITS | merged)) is not None:
                heappush(heap, rank << _SHIFT_BITS | left)
            if (rank := get_rank(merged << _SHIFT_BITS | symbols[right])) is not None:
                heappush(heap, rank << _SHIFT_BITS | pos)
        return pack_ids([symbol for symbol in symbols if symbol != _TOMBSTONE])


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only a plain byte-level BPE without normalisation is supported"
        )
