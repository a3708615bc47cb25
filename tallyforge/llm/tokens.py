"""Shared tokenizer utilities: token id serialization, pre-tokenization and piece caching.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format that a
trainer memory-maps.
"""

import functools
import os
import re
import struct
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

ID_BYTES = 4

# Vocabulary files store these bytes as is and map the rest to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: code_point
    for code_point, byte in enumerate(
        sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100
    )
}

_MAX_BMP_CODE_POINT = 0xFFFF
_MAX_CACHED_PIECE_LENGTH = 64

# Encodes each UTF-8 text in a batch as packed token ids. Runs inside a task.
Encoder = Callable[[list[bytes]], list[bytes]]
Splitter = Callable[[str], list[str]]


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of `filename` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to bytes."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> tuple[int, ...]:
    """Deserialize token ids from bytes."""
    return struct.unpack(f"<{len(packed) // ID_BYTES}I", packed)


def make_piece_encoder(
    special_tokens: Mapping[str, int],
    split: Splitter,
    encode_piece: Callable[[str], bytes],
    cache_size: int,
) -> Callable[[bytes], bytes]:
    """Build an encoder that maps `special_tokens` to their ids and encodes the pieces between them.

    The ids of up to `cache_size` pieces are cached, at about 200 bytes per entry.
    """
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    cache = _PieceCache(encode_piece, cache_size)

    def encode(text: bytes) -> bytes:
        parts = special_pattern.split(text.decode(errors="replace"))
        parts[::2] = [
            b"".join(map(cache.__getitem__, split(segment))) for segment in parts[::2]
        ]
        parts[1::2] = [pack_ids([special_tokens[token]]) for token in parts[1::2]]
        return b"".join(parts)

    return encode


def make_piece_splitter(template: str) -> Splitter:
    """Build a pre-tokenizer from a regex with {letter}, {digit} and {space} in character classes.

    Regex engines disagree on newly assigned characters, so the ranges come from the engine in
    `tokenizers`. Matching is much faster without the ranges above U+FFFF, which few texts need.
    """
    classes = {"letter": r"\p{L}", "digit": r"\p{N}", "space": r"\s"}
    bmp_pattern, full_pattern = (
        re.compile(
            template.format_map(
                {
                    key: _unicode_class_ranges(name, max_code_point)
                    for key, name in classes.items()
                }
            )
        )
        for max_code_point in (_MAX_BMP_CODE_POINT, sys.maxunicode)
    )

    def split(text: str) -> list[str]:
        is_bmp_only = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return (bmp_pattern if is_bmp_only else full_pattern).findall(text)

    return split


class _PieceCache(dict[str, bytes]):
    """Bounded cache of packed token ids per piece, computed on first access.

    When full, it evicts the most recently added half, since common pieces tend to be seen first.
    """

    def __init__(self, encode_piece: Callable[[str], bytes], capacity: int):
        self._piece_ids = encode_piece
        self._capacity = capacity

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 2):
                self.popitem()
        ids = self._piece_ids(piece)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


@functools.cache
def _unicode_class_ranges(unicode_class: str, last: int) -> str:
    characters = (
        np.arange(last + 1, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    matching_chars = Replace(Regex(f"[^{unicode_class}]+"), "").normalize_str(
        characters
    )
    code_points = np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
