"""Pack documents into training sequences with bounded-space best-fit bin packing.

Each task streams its documents through a fixed number of open windows (bins), so texts are
tokenised once and only the pieces left in those windows are shuffled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
)

from tallyforge.llm.tokens import ID_BYTES, Encoder, pack_ids
from tallyforge.llm.workers import (
    Batches,
    arrow_schema,
    to_record_batch,
    select_binary_texts,
    limit_arrow_batch_size,
    iter_text_blocks,
)
from tallyforge.sources.workspace import materialize

_PIECES_SCHEMA = """doc_id long, start long, doc_tokens long, token_ids binary,
    length long, sequence_id long, offset long"""
# A merge task takes the unassigned pieces of at most this many upstream tasks.
_FAN_IN = 8
_BATCH_ROWS = 1024
_ENCODE_BATCH_BYTES = 4 << 20
# A sequence id encodes the merge level, the partition id and a per-task counter.
_TASK_BITS, _NUMBER_BITS = 22, 28


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: `capacity` tokens per sequence and up to `open_windows` windows per task.

    A window about to be closed with room for more than `max_padding` tokens is filled with the
    start of the document that did not fit. If `max_padding` equals the capacity, only documents
    longer than a sequence are split. Ties between equally full windows are broken in FIFO order,
    both when placing a piece and when closing a window.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self):
        if min(self.capacity, self.open_windows) < 1:
            raise ValueError(
                "Packing needs at least one window with room for one token"
            )


def pack_documents(
    docs: DataFrame,
    encode: Encoder,
    separator: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    A document is its token ids followed by `separator`, so an empty or null text has one token.
    Every row is packed regardless of its id. A piece's packed `token_ids` hold `length` of the
    `doc_tokens` tokens of document `doc_id`, beginning at `start`. It is placed at `offset` in
    sequence `sequence_id`. Sequence ids are not consecutive, and which pieces share a sequence
    depends on the input partitioning.
    """
    separator_bytes = pack_ids([separator])

    def encode_documents(batches: Batches) -> Iterator[_Piece]:
        for doc_ids, block in iter_text_blocks(batches, _ENCODE_BATCH_BYTES):
            for doc_id, ids in zip(doc_ids.to_pylist(), encode(block)):
                yield _Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + separator_bytes)

    levels = [
        _pack_level(
            select_binary_texts(docs), encode_documents, config, number=0, last=False
        )
    ]
    while (
        unassigned_tokens := _filter_unassigned_pieces(levels[-1])
        .agg(F.sum("length"))
        .first()[0]
    ):
        num_partitions = math.ceil(
            unassigned_tokens / (_FAN_IN * config.open_windows * config.capacity)
        )
        repartitioned = _filter_unassigned_pieces(levels[-1]).repartition(
            num_partitions
        )
        longest_first = repartitioned.sortWithinPartitions(
            desc("length"), "doc_id", "start"
        )
        levels.append(
            _pack_level(
                longest_first,
                _read_pieces,
                config,
                len(levels),
                last=num_partitions == 1,
            )
        )
    return reduce(DataFrame.union, levels).filter("sequence_id IS NOT NULL")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return each `sequence_id` with its `token_ids`, padded to capacity, and piece `lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(token_ids, config.capacity * ID_BYTES, lit(pack_ids([pad_id])))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded.alias("token_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // ID_BYTES

    def part(self, offset: int, length: int) -> "_Piece":
        ids = self.token_ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return self._replace(start=self.start + offset, token_ids=ids)


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)


class _Packer:
    """Best-fit packer. Keeps open windows fullest first and yields each closed window's pieces."""

    def __init__(self, config: PackingConfig):
        self._layout = config
        self._limit = config.open_windows
        self.windows: list[_Window] = []

    def add(self, pieces: Iterable[_Piece]) -> Iterator[list[_Piece]]:
        for piece in pieces:
            for offset in range(0, piece.length, self._layout.capacity):
                yield from self._place(piece.part(offset, self._layout.capacity))

    def drain(self) -> Iterator[list[_Piece]]:
        """Close all windows by repeatedly repacking the emptiest one into the others."""
        while len(self.windows) > 1:
            self._limit = len(self.windows) - 1
            yield from self.add(self.windows.pop().pieces)
        if self.windows:
            yield self.windows.pop().pieces

    def _place(self, piece: _Piece) -> Iterator[list[_Piece]]:
        windows = self.windows
        sort_key = attrgetter("room")
        if piece.length == self._layout.capacity:
            yield [piece]
            return
        if len(windows) >= self._limit and windows[-1].room < piece.length:
            fullest = windows.pop(0)
            if fullest.room > self._layout.max_padding:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield fullest.pieces

        best_index = bisect_left(windows, piece.length, key=sort_key)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else _Window(self._layout.capacity)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(windows, window, key=sort_key)
        else:
            yield window.pieces


def _pack_level(
    rows: DataFrame,
    read_pieces: Callable[[Batches], Iterator[_Piece]],
    config: PackingConfig,
    number: int,
    last: bool,
) -> DataFrame:
    """Pack each partition. Pieces in windows that remain open get a null `sequence_id`.

    The result is materialized because a recomputed task might read its rows in a different order.
    """
    schema = arrow_schema(_PIECES_SCHEMA)

    def assign_pieces(batches: Batches) -> Iterator[tuple]:
        packer = _Packer(config)
        sequence_id = (
            number << _TASK_BITS | TaskContext.get().partitionId()
        ) << _NUMBER_BITS
        for closed_windows in (
            packer.add(read_pieces(batches)),
            packer.drain() if last else (),
        ):
            for pieces in closed_windows:
                offset = 0
                for piece in pieces:
                    yield *piece, piece.length, sequence_id, offset
                    offset += piece.length
                sequence_id += 1
        for window in packer.windows:
            yield from ((*piece, piece.length, None, None) for piece in window.pieces)

    def pack_partition(batches: Batches) -> Batches:
        return (
            to_record_batch(chunk, schema)
            for chunk in batched(assign_pieces(batches), _BATCH_ROWS)
        )

    with limit_arrow_batch_size(rows.sparkSession, _ENCODE_BATCH_BYTES):
        return materialize(rows.mapInArrow(pack_partition, _PIECES_SCHEMA))


def _filter_unassigned_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.filter("sequence_id IS NULL")


def _read_pieces(batches: Batches) -> Iterator[_Piece]:
    for batch in batches:
        yield from map(_Piece, *(batch[name].to_pylist() for name in _Piece._fields))
