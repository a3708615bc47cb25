"""SimHash near-duplicate detection: group documents by Hamming distance between fingerprints.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Spark builds the
upper levels of the search tree as bounded-size buckets that share a masked bit pattern, and a
Gray-order index searches within each bucket. Tasks return spanning edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lit,
    sequence,
    transform,
)
from xxhash import xxh64_intdigest

from tallyforge.llm.corpus import document_key, with_document_key
from tallyforge.llm.gray_index import GrayIndex, gray_rank
from tallyforge.llm.workers import Batches, map_texts
from tallyforge.operators.components import connected_components
from tallyforge.operators.joins import lookup_join
from tallyforge.sources.workspace import materialize, materialize_step

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
BUCKET_SIZE = 1 << 14

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text's word shingles as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased. A text shorter than a shingle forms one shingle, and a text with no words gives 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), _HASH_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `group_id` for each document.

    Documents within Hamming distance `max_bits` are linked. `group_id` is the minimum id in the
    connected component, or null if it has none. Null texts, texts without words and duplicate rows
    are linked like any others.
    """
    return _with_group_representatives(docs, shingle_words, max_bits).select(
        "doc.doc_id", "fingerprint", col("leader.doc_id").alias("group_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id per group, breaking ties on id and text arbitrarily."""
    groups_df = _with_group_representatives(docs, shingle_words, max_bits)
    representatives = materialize(
        groups_df.filter("doc = leader").select("doc").distinct()
    )
    return (
        with_document_key(docs)
        .dropDuplicates(["doc"])
        .join(representatives, "doc", "semi")
        .select("row.*")
    )


def find_hamming_links(
    fingerprints: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (a, b) that connect distinct `fingerprint`s as all pairs within `max_bits` would.

    If the bits are split into `max_bits` + 1 bands, two nearby fingerprints match on at least one
    band (pigeonhole principle) and share its bucket. The same holds for the bits that still vary
    in an oversized bucket, so buckets are split, losing no pairs, until none exceeds `bucket_size`.
    """
    if bucket_size < 1 << max_bits:
        raise ValueError(f"Buckets must hold {1 << max_bits} codes to be divisible")
    finalized_dfs, num_bands = [], max_bits + 1
    initial_masks = fingerprints.sparkSession.range(1).select(
        _refine_masks(lit(-1).cast("long"), num_bands)
    )
    members = _explode_by_mask(
        fingerprints.withColumn(
            "finer", lit(initial_masks.first()[0]).cast("array<long>")
        )
    )
    while True:
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        stats = members.groupBy("mask", "pattern").agg(
            count("*").alias("size"), varying_bits
        )
        refined_masks = _refine_masks(col("varying"), num_bands).alias("finer")
        oversized_df = materialize(
            stats.filter(f"size > {bucket_size}").select(
                "mask", "pattern", refined_masks
            )
        )
        if oversized_df.isEmpty():
            break
        flagged_df = materialize(
            lookup_join(members, oversized_df, ["mask", "pattern"], "left")
        )
        finalized_dfs.append(flagged_df.filter("finer IS NULL").drop("finer"))
        # Deduplicate, since different buckets can split into the same sub-bucket.
        members = _explode_by_mask(flagged_df).distinct()

    def find_edges(batches: Batches) -> Batches:
        for block in _iter_complete_buckets(batches):
            yield pa.record_batch(_find_spanning_links(block, max_bits), ["a", "b"])

    buckets = reduce(DataFrame.unionByName, finalized_dfs, members).repartition(
        "mask", "pattern"
    )
    return buckets.sortWithinPartitions("mask", "pattern").mapInArrow(
        find_edges, "a long, b long"
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return each document's key `doc`, its `fingerprint` and its group's minimum key `leader`."""
    hashed = map_texts(
        docs,
        lambda text: (compute_simhash(text, shingle_words),),
        "fingerprint long",
        key=document_key().alias("doc"),
    )
    hashed = materialize(hashed)
    return lookup_join(
        hashed,
        materialize_step(_find_group_representatives, hashed, max_bits),
        ["fingerprint"],
    )


def _find_group_representatives(hashed: DataFrame, max_bits: int) -> DataFrame:
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    roots = connected_components(find_hamming_links(fingerprints, max_bits)).toDF(
        "fingerprint", "root"
    )
    components = materialize(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    return lookup_join(components, representatives, ["root"]).select(
        "fingerprint", "leader"
    )


def _refine_masks(varying_bits: Column, num_bands: int) -> Column:
    """Return masks that each add one band of the varying bits to a bucket's shared bits."""
    bit_positions = F.filter(
        sequence(lit(0), lit(_FINGERPRINT_BITS - 1)),
        lambda bit: getbit(varying_bits, bit) == 1,
    )

    def set_bit(mask: Column, bit: Column) -> Column:
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(bit_positions, lambda _, index: index % num_bands == band)
        return aggregate(band_bits, bitwise_not(varying_bits), set_bit)

    return transform(sequence(lit(0), lit(num_bands - 1)), build_band_mask)


def _explode_by_mask(fingerprints: DataFrame) -> DataFrame:
    """Return one (mask, pattern, fingerprint) row for each of a fingerprint's `finer` masks."""
    exploded_df = fingerprints.select(explode("finer").alias("mask"), "fingerprint")
    return exploded_df.selectExpr(
        "mask", "fingerprint & mask AS pattern", "fingerprint"
    )


def _iter_complete_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Yield sorted (mask, pattern, fingerprint) rows in blocks that never split a bucket."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, np.column_stack([column.to_numpy() for column in batch])]
        )
        last_bucket_start = _bucket_starts(rows)[-1]
        pending = rows[last_bucket_start:]
        yield rows[:last_bucket_start]
    yield pending


def _bucket_starts(rows: np.ndarray) -> np.ndarray:
    """Return the start index of each row's bucket."""
    is_start = (rows[:, :2] != np.roll(rows[:, :2], 1, axis=0)).any(axis=1)
    return np.maximum.accumulate(np.arange(len(rows)) * is_start)


def _find_spanning_links(rows: np.ndarray, max_bits: int) -> list[np.ndarray]:
    starts = _bucket_starts(rows)
    fingerprints = rows[np.lexsort((gray_rank(rows[:, 2].view(np.uint64)), starts)), 2]
    roots = GrayIndex(fingerprints.view(np.uint64)).components(starts, max_bits)
    is_non_root = roots != np.arange(len(roots))
    return [fingerprints[is_non_root], fingerprints[roots[is_non_root]]]
