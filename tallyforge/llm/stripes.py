"""N-gram counting with the stripes pattern: one map from next word to count for each prefix.

Tasks build stripes per block of text, and stripes with the same prefix are summed elementwise. The
merged stripe gives the prefix's frequency, the words that follow it and its most common extension.
Prefixes grow by one word per pass, since only frequent phrases can be part of a longer frequent
one. To avoid skew, the stripe of a common prefix is split into slices by the next word.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    concat_ws,
    explode,
    expr,
    lit,
    log2,
    nullif,
    pmod,
    shiftright,
    split,
    unhex,
    xxhash64,
)

from tallyforge.llm.bundles import (
    estimate_num_buckets,
    bundled,
    unpack_numbers,
    find_run_bounds,
    hash_words,
    unpack_words,
)
from tallyforge.llm.workers import (
    BLOCK_BYTES,
    Batches,
    arrow_schema,
    limit_arrow_batch_size,
    iter_text_blocks,
)
from tallyforge.operators.sizing import estimate_input_splits
from tallyforge.sources.workspace import materialize

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Maximum size in bytes, per phrase length, of the broadcast sketch of possibly frequent phrases.
SKETCH_CELLS = 1 << 24

# Sentinel key under which a stripe counts anything that cannot extend it to a frequent phrase.
_BOUNDARY_TOKEN = b"\n"
_NORMALIZE_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", _BOUNDARY_TOKEN * len(PHRASE_DELIMITERS) + b" "
).lower()
# A stripe's key is its slice id, hex-encoded language and prefix, separated by tabs. The n slices
# of a stripe are numbered from n, so a key starting with this tag belongs to an unsliced stripe.
_UNSLICED_TAG = b"1\t"
_BUNDLE_SCHEMA = "bucket long, keys binary, sizes binary, words binary, counts binary"
_MERGED_STRIPES_SCHEMA = "key binary, total long, next map<binary, long>"
_SLICES_PER_BUCKET = 4
_TEXT_BLOCK_BYTES = 4 * BLOCK_BYTES
_CELLS_PER_PHRASE = 64
# Number of bits to shift a phrase's running hash before combining it with the next word's hash.
_HASH_SHIFT = 5


def count_stripes(
    texts: DataFrame, min_count: int, max_words: int, sketch_cells: int = SKETCH_CELLS
) -> DataFrame:
    """Compute merged stripes from non-null binary `lang` and `text` columns.

    Returns one row per `lang`, `prefix` and slice. Summing `total` over the slices gives the prefix
    count, or the total word count for the empty prefix. `next` holds the words that follow at least
    `min_count` times. Every prefix that reaches `min_count` and is shorter than `max_words` is
    included, and a few less frequent ones may be too.
    """
    spark = texts.sparkSession
    num_buckets = estimate_num_buckets(texts)
    num_slices = num_buckets * _SLICES_PER_BUCKET
    sketches = [np.array([num_slices.bit_length()], np.uint8)]
    with limit_arrow_batch_size(spark, _TEXT_BLOCK_BYTES):
        levels = [_run_stripe_pass(texts, sketches, num_buckets, min_count)]
        (num_words,) = levels[0].agg(F.sum("total")).first()
        while len(levels) < max_words and (
            num_phrases := extract_frequent_phrases(levels[-1]).count()
        ):
            num_cells = min(_CELLS_PER_PHRASE * num_phrases, sketch_cells)
            sketches.append(
                _build_sketch(
                    extract_frequent_phrases(levels[-1]),
                    num_cells,
                    num_words / num_slices,
                )
            )
            levels.append(_run_stripe_pass(texts, sketches, num_buckets, min_count))
    return reduce(DataFrame.union, levels)


def extract_frequent_phrases(stripes: DataFrame) -> DataFrame:
    """Return `lang`, `phrase` and `count` for every frequent phrase in the stripes."""
    entries = stripes.select("lang", "prefix", explode("next").alias("word", "count"))
    phrase = concat_ws(" ", nullif("prefix", lit("")), "word")
    return entries.select("lang", phrase.alias("phrase"), "count")


def _run_stripe_pass(
    texts: DataFrame, sketches: list, num_buckets: int, min_count: int
) -> DataFrame:
    """Build and merge stripes for prefixes of the same length as the last sketch's phrases."""
    broadcast_sketches = texts.sparkSession.sparkContext.broadcast(sketches)
    bundle_schema = arrow_schema(_BUNDLE_SCHEMA)
    merged_schema = arrow_schema(_MERGED_STRIPES_SCHEMA)

    def build_stripes(batches: Batches) -> Batches:
        for langs, block in iter_text_blocks(batches, _TEXT_BLOCK_BYTES):
            stripes, bucket_ids = _Block(langs, block).stripes(
                broadcast_sketches.value, num_buckets
            )
            yield pa.record_batch(stripes.in_bundles(bucket_ids), schema=bundle_schema)

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            partials.append(_Stripes.unbundled(batch))
            if sum(len(partial.counts) for partial in partials) > 3 * len(
                partials[0].counts
            ):
                partials = [_Stripes.summed(partials)]
        yield _Stripes.summed(partials).trimmed(min_count).cast(merged_schema)

    merged_df = (
        texts.mapInArrow(build_stripes, _BUNDLE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_stripes, _MERGED_STRIPES_SCHEMA)
    )
    lang, prefix = (
        expr(f"split_part(string(key), char(9), {part})") for part in (2, 3)
    )
    key_cols = unhex(lang).cast("string").alias("lang"), prefix.alias("prefix")
    stripes = materialize(merged_df.select(*key_cols, "total", "next"))
    broadcast_sketches.destroy()
    return stripes


def _build_sketch(
    phrases: DataFrame, num_cells: int, words_per_slice: float
) -> np.ndarray:
    """Build a hash sketch whose cells hold 1 + log2(slices needed), or 0 for no frequent phrase.

    Hash collisions only cause unnecessary stripes or slices, never incorrect counts.
    """

    def combine_hash(acc: Column, word: Column) -> Column:
        return shiftright(acc, _HASH_SHIFT).bitwiseXOR(xxhash64(word))

    cell_index = pmod(
        aggregate(split("phrase", " "), xxhash64("lang"), combine_hash), num_cells
    )
    cell_value = 1 + ceil(log2(ceil(F.max("count") / words_per_slice)))
    cells = phrases.groupBy(cell_index.cast("int")).agg(cell_value.cast("byte"))
    cells = cells.coalesce(estimate_input_splits(phrases)).toArrow()
    sketch = np.zeros(num_cells, np.uint8)
    sketch[cells[0].to_numpy()] = cells[1].to_numpy()
    return sketch


class _Stripes(NamedTuple):
    """Columnar batch of stripes: `keys[i]` has `sizes[i]` entries in `words` and `counts`."""

    keys: pa.Array
    sizes: np.ndarray
    words: pa.Array
    counts: np.ndarray

    @classmethod
    def summed(cls, partials: Sequence["_Stripes"]) -> "_Stripes":
        """Merge batches, summing stripes with the same key elementwise."""
        keys, sizes, words, counts = zip(*partials)
        keys, words = (
            pa.concat_arrays(arrays).dictionary_encode() for arrays in (keys, words)
        )
        stripe_ids = (
            keys.indices.to_numpy().astype(np.int64).repeat(np.concatenate(sizes))
        )
        entries = stripe_ids * len(words.dictionary) + words.indices.to_numpy()
        entries, inverse = np.unique(entries, return_inverse=True)
        sums = np.zeros(len(entries), np.int64)
        np.add.at(sums, inverse, np.concatenate(counts))
        stripe_ids, word_ids = np.divmod(entries, len(words.dictionary))
        return cls(
            keys.dictionary,
            np.bincount(stripe_ids),
            words.dictionary.take(word_ids),
            sums,
        )

    @classmethod
    def unbundled(cls, batch: pa.RecordBatch) -> "_Stripes":
        """Deserialize stripes from a batch of bundles."""
        sizes, counts = (
            unpack_numbers(batch[name], np.int64) for name in ("sizes", "counts")
        )
        return cls(
            unpack_words(batch["keys"]), sizes, unpack_words(batch["words"]), counts
        )

    def in_bundles(self, bucket_ids: np.ndarray) -> list:
        """Serialize stripes into one row per bucket, as most are too small to justify their own.

        `bucket_ids` must be sorted in ascending order.
        """
        buckets, stripe_offsets = find_run_bounds(bucket_ids)
        entry_offsets = self._bounds()[stripe_offsets]
        return [
            buckets,
            *map(
                bundled,
                self,
                (stripe_offsets, stripe_offsets, entry_offsets, entry_offsets),
            ),
        ]

    def trimmed(self, min_count: int) -> pa.RecordBatch:
        """Return the total and frequent entries of each stripe whose prefix may be frequent."""
        totals = np.add.reduceat(self.counts, self._bounds()[:-1])
        is_word = pc.not_equal(self.words, _BOUNDARY_TOKEN).to_numpy(
            zero_copy_only=False
        )
        frequent_indices = np.flatnonzero(is_word & (self.counts >= min_count))
        offsets = frequent_indices.searchsorted(self._bounds()).astype(np.int32)
        next_counts = pa.MapArray.from_arrays(
            offsets, self.words.take(frequent_indices), self.counts[frequent_indices]
        )
        is_rare = pc.and_(pc.starts_with(self.keys, _UNSLICED_TAG), totals < min_count)
        batch = pa.record_batch(
            {"key": self.keys, "total": totals, "next": next_counts}
        )
        return batch.filter(pc.invert(is_rare))

    def _bounds(self) -> np.ndarray:
        return np.cumulative_sum(self.sizes, include_initial=True)


class _Block:
    """Texts encoded as one sequence of word ids, with a boundary token after each segment."""

    def __init__(self, langs: pa.Array, texts: list[bytes]):
        normalized = [
            (text + _BOUNDARY_TOKEN)
            .translate(_NORMALIZE_TABLE)
            .replace(_BOUNDARY_TOKEN, b" \n ")
            for text in texts
        ]
        tokens = pc.split_pattern(pa.array(normalized, pa.binary()), b" ")
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        words = tokens.values.dictionary_encode().filter(is_word)
        langs = langs.dictionary_encode()
        self._vocabulary = words.dictionary
        self._words = words.indices.to_numpy()
        self._names = langs.dictionary
        self._langs = langs.indices.take(
            tokens.value_parent_indices().filter(is_word)
        ).to_numpy()
        self._hashes, self._stop = hash_words(self._vocabulary), self._words[-1]

    def stripes(
        self, sketches: Sequence[np.ndarray], num_buckets: int
    ) -> tuple[_Stripes, np.ndarray]:
        """Return stripes and bucket ids for the prefixes that match every sketch, sorted by bucket.

        `sketches[n]` covers prefixes of n words.
        """
        prefix_length = len(sketches) - 1
        positions, hashes, cell_values = self._after_prefixes(sketches)
        next_words = self._words[positions]
        if prefix_length:
            next_words[~self._can_grow(positions)] = self._stop
        num_slices = 1 << cell_values.astype(np.int64) - 1
        slice_ids = num_slices + (self._hashes[next_words] & num_slices - 1)

        stripe_ids = _numbered(slice_ids * len(self._names) + self._langs[positions])
        for lag in range(1, prefix_length + 1):
            stripe_ids = _numbered(
                stripe_ids * len(self._vocabulary) + self._words[positions - lag]
            )
        representatives = np.empty(stripe_ids.max(initial=-1) + 1, np.int64)
        representatives[stripe_ids] = np.arange(len(positions))
        bucket_ids = (
            hashes[representatives] % num_buckets + slice_ids[representatives]
        ) % num_buckets
        order = bucket_ids.argsort(kind="stable")
        keys = self._keys(
            positions[representatives[order]],
            slice_ids[representatives[order]],
            prefix_length,
        )

        entries = order.argsort()[stripe_ids] * len(self._vocabulary) + next_words
        entries, counts = np.unique(entries, return_counts=True)
        stripe_ids, word_ids = np.divmod(entries, len(self._vocabulary))
        stripes = _Stripes(
            keys, np.bincount(stripe_ids), self._vocabulary.take(word_ids), counts
        )
        return stripes, bucket_ids[order]

    def _after_prefixes(self, sketches: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the exclusive end position, hash and sketch value of each candidate prefix.

        A prefix is a candidate if all of its subphrases may be frequent.
        """
        positions = np.arange(len(self._words))
        if len(sketches) == 1:
            positions = positions[self._words != self._stop]
        hashes = hash_words(self._names)[self._langs[positions]]
        cell_values = sketches[0].repeat(len(positions))
        for sketch in sketches[1:]:
            can_extend = self._can_grow(positions)
            positions = positions[can_extend] + 1
            hashes = (
                hashes[can_extend] >> _HASH_SHIFT
                ^ self._hashes[self._words[positions - 1]]
            )
            cell_values = sketch[hashes % len(sketch)]
            positions, hashes, cell_values = (
                array[cell_values > 0] for array in (positions, hashes, cell_values)
            )
        return positions, hashes, cell_values

    def _can_grow(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the prefixes that may stay frequent when extended by their next word.

        The extended phrase can only be frequent if it is also frequent without its first word.
        """
        return (np.diff(positions, append=-1) == 1) & (
            self._words[positions] != self._stop
        )

    def _keys(
        self, positions: np.ndarray, slice_ids: np.ndarray, prefix_length: int
    ) -> pa.Array:
        words = [
            self._vocabulary.take(self._words[positions - lag])
            for lag in range(prefix_length, 0, -1)
        ]
        prefixes = pc.binary_join_element_wise(*words, b" ") if words else b""
        hex_langs = pa.array(
            [lang.hex() for lang in self._names.to_pylist()], pa.binary()
        )
        slice_tags = pa.array(slice_ids).cast(pa.string()).cast(pa.binary())
        langs = hex_langs.take(self._langs[positions])
        return pc.binary_join_element_wise(slice_tags, langs, prefixes, b"\t")


def _numbered(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
