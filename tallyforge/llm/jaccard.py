"""An exact self-join of documents on the Jaccard similarity of their sets of word shingles.

Spark reduces the join to groups of candidate sets without missing any similar pair:

1. Identical sets are deduplicated, and sets with too many unshared shingles are filtered out.
2. With shingles sorted rarest first, two similar sets must share a prefix shingle. Each prefix
   shingle maps to a hub, the most typical set with it in its prefix, which is the grouping key.
3. Groups are split into blocks of bounded size, where a T-occurrence search finds similar pairs.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyforge.llm.corpus import document_key, text_or_empty
from tallyforge.llm.divide_skip import InvertedIndex
from tallyforge.llm.workers import (
    Batches,
    arrow_schema,
    to_record_batch,
    map_texts,
    iter_text_blocks,
)
from tallyforge.operators.components import connected_components
from tallyforge.operators.joins import lookup_join, bloom_prefilter
from tallyforge.sources.workspace import (
    materialize,
    materialize_compact,
    materialize_step,
    release,
)

# Must be odd so that multiplication loses no information from earlier words of a shingle.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The prefilter samples this multiple of the fraction of shingles a similar set may leave unshared.
_SCREENING_MARGIN = 1.6
# Each set counts as at least this many shingles, which bounds the number of sets per block.
_MIN_WEIGHT = 256
_LINKS_SCHEMA = "a long, b long, shared long, similarity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match at `percent` Jaccard similarity or more, on shingles of `shingle_words` words.

    `block_shingles` limits how much a task indexes at once, and has no effect on the results.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. Too few words give one shingle, no words none."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + words[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes.view(np.int64))
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether `overlap` meets the similarity threshold for sets of these sizes."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def required(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap needed to meet the similarity threshold."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


def find_similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents and return `doc_id`, `n_shingles`, `group_id` and `group_size`.

    `group_id` is the group's minimum `doc_id`, or null if all are null. ASCII case is ignored. Null
    texts and texts without words match nothing; other duplicate rows match each other. Sets already
    known to be connected are not compared, so a cluster of near-duplicates takes linear time.
    """
    members, distinct_sets, sets = _prefilter_sets(docs, similarity)
    roots = materialize_step(_find_component_roots, sets, similarity)
    with_roots = distinct_sets.join(roots, "set", "left").withColumn(
        "root", coalesce("root", "set")
    )
    with_roots = materialize_compact(
        with_roots.select("digest", "root", "doc.doc_id", "rows")
    )
    group_aggs = F.min("doc_id").alias("group_id"), F.sum("rows").alias("group_size")
    groups = materialize_compact(with_roots.groupBy("root").agg(*group_aggs))
    digest_groups = materialize_compact(
        lookup_join(with_roots.select("digest", "root"), groups, ["root"])
    )
    return lookup_join(members, digest_groups, ["digest"], "left").select(
        "doc.doc_id",
        col("size").alias("n_shingles"),
        coalesce("group_id", "doc.doc_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    A set is represented by its minimum `doc_id`. The first DataFrame lists each pair `a`, `b` once,
    with its `shared` shingle count and `similarity`, so it is quadratic in the size of a cluster of
    near-duplicates. The second maps each `doc_id` to its `representative`, null if it has no words.
    """
    members, distinct_sets, sets = _prefilter_sets(docs, similarity)
    groups = _build_candidate_groups(sets, similarity).withColumn("label", col("set"))
    links = _search(
        _assign_block_pairs(groups, lit(True), similarity),
        sets,
        similarity,
        spanning=False,
    )
    links = materialize(links.distinct())
    for side in "ab":
        doc_keys = distinct_sets.selectExpr(f"set AS {side}", f"doc AS doc_{side}")
        links = lookup_join(links, doc_keys, [side])
    pairs = links.select(
        least("doc_a", "doc_b")["doc_id"].alias("a"),
        greatest("doc_a", "doc_b")["doc_id"].alias("b"),
        "shared",
        "similarity",
    )
    representatives = distinct_sets.selectExpr("digest", "doc.doc_id AS representative")
    assignments = lookup_join(members, representatives, ["digest"], "left")
    return pairs, assignments.select("doc.doc_id", "representative")


def _prefilter_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set `digest`, the distinct sets, and the candidate sets that may match.

    Sampling shingles from the low end of the hash range is enough to rule out most sets for having
    too many unshared shingles. Only the remaining sets are processed in full.
    """
    sample_fraction = _SCREENING_MARGIN * (100 - similarity.percent) / 100
    max_hash = min(int((sample_fraction - 0.5) * 2**64), 2**63 - 1)

    def summarize_shingles(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        return xxh3_128_digest(shingles), len(shingles), shingles[shingles <= max_hash]

    schema_ddl = "digest binary, size long, low array<long>"
    summaries = map_texts(
        docs, summarize_shingles, schema_ddl, key=document_key().alias("doc")
    )
    summaries = materialize(summaries.withColumn("set", monotonically_increasing_id()))
    members = materialize(summaries.drop("low"))
    set_aggs = (
        F.min("set").alias("set"),
        F.min("doc").alias("doc"),
        count("*").alias("rows"),
    )
    distinct_sets = materialize_compact(
        members.filter("size > 0").groupBy("digest", "size").agg(*set_aggs)
    )

    by_shingle = summaries.select("set", explode("low").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.min("set").alias("set"), count("*").alias("sets")
    ).filter("sets = 1")
    max_overlap = col("size") - coalesce("count", lit(0))
    with_counts = distinct_sets.join(unshared.groupBy("set").count(), "set", "left")
    candidates = with_counts.filter(
        similarity.suffices(max_overlap, col("size"), max_overlap)
    )
    candidates = materialize_compact(candidates.select("doc", "set"))
    release(summaries)
    return (
        members,
        distinct_sets,
        materialize_step(_get_shared_shingles, docs, candidates, similarity),
    )


def _get_shared_shingles(
    docs: DataFrame, chosen: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return shared `shingles` (rarest first) and a `typical` score for `chosen` sets that may match."""
    schema_ddl = "set long, shingles array<long>"
    schema = arrow_schema(schema_ddl)

    def compute_shingles(batches: Batches) -> Batches:
        for keys, block in iter_text_blocks(batches):
            yield pa.record_batch(
                [keys, list(map(similarity.shingles, block))], schema=schema
            )

    keyed_docs = docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )
    candidate_docs = (
        bloom_prefilter(keyed_docs, chosen, ["doc"])
        .dropDuplicates(["doc"])
        .join(chosen, "doc")
    )
    full_sets = materialize(
        candidate_docs.select("set", "text").mapInArrow(compute_shingles, schema_ddl)
    )
    with_sizes = full_sets.withColumn("size", F.size("shingles").cast("long"))
    postings = with_sizes.select("set", "size", explode("shingles").alias("shingle"))
    counts = materialize_compact(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    num_shared = F.size("shingles").cast("long")
    return (
        lookup_join(postings, counts, ["shingle"])
        .repartition("set")
        .groupBy("set", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shingles"
            ),
            (F.sum("count") / col("size")).alias("typical"),
        )
        .filter(similarity.suffices(num_shared, col("size"), num_shared))
    )


def _build_candidate_groups(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return rows of `hub`, `set` and `weight` such that any two similar sets share a hub.

    They share the hub of their rarest common shingle, where both still have enough shingles `left`.
    """
    size = col("size")
    num_shared = F.size("shingles").cast("long")
    num_remaining = col("left")
    slack = num_shared - expr(f"({similarity.percent} * size + 99) div 100")
    prefix = F.slice("shingles", 1, (slack + 1).cast("int"))
    postings = (
        sets.select(
            "set",
            "size",
            "typical",
            num_shared.alias("shared"),
            prefix.alias("first_few"),
        )
        .select("*", posexplode("first_few").alias("rarer", "shingle"))
        .selectExpr("set", "size", "typical", "shingle", "shared - rarer AS left")
    )
    hubs = postings.groupBy("shingle").agg(
        F.max(struct("typical", "set"))["set"].alias("hub"),
        F.min("size").alias("least_size"),
        count("*").alias("holders"),
    )
    can_match = similarity.suffices(num_remaining, size, col("least_size"))
    return materialize_compact(
        lookup_join(
            postings, materialize_compact(hubs.filter("holders > 1")), ["shingle"]
        )
        .filter(can_match | (col("set") == col("hub")))
        .select("hub", "set", greatest(size, lit(_MIN_WEIGHT)).alias("weight"))
        .distinct()
    )


def _find_component_roots(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the component `root` of each `set` that is connected to a set with a smaller id.

    Each block is first searched on its own with a copy of its hub, which connects most of a cluster.
    Sets still disconnected from the hub are then searched against all blocks of the group.
    """
    groups = _build_candidate_groups(sets, similarity)
    block_counts = groups.groupBy("hub").agg(
        _block_count(lit(True), similarity).alias("blocks")
    )
    large_groups = materialize_compact(block_counts.filter("blocks > 1"))
    num_blocks = coalesce("blocks", lit(1))
    hashed_block = array(pmod(xxhash64("set"), num_blocks))
    block_ids = when(
        col("set") == col("hub"), sequence(lit(0), num_blocks - 1)
    ).otherwise(hashed_block)
    self_pairs = (
        lookup_join(groups, large_groups, ["hub"], "left")
        .select("hub", "set", explode(block_ids).alias("block"))
        .selectExpr("*", "set AS label", "block AS queries", "block AS indexed")
    )
    roots = connected_components(_search(self_pairs, sets, similarity).select("a", "b"))
    if not large_groups.isEmpty():
        labels = roots.toDF("set", "label")
        hub_labels = roots.toDF("hub", "hub_label")
        labelled = lookup_join(groups, large_groups, ["hub"]).join(
            labels, "set", "left"
        )
        labelled = lookup_join(
            materialize_compact(labelled), hub_labels, ["hub"], "left"
        )
        labelled = materialize_compact(
            labelled.withColumn("label", coalesce("label", "set"))
        )
        is_disconnected = col("label") != coalesce("hub_label", "hub")
        extra_links = _search(
            _assign_block_pairs(labelled, is_disconnected, similarity), sets, similarity
        )
        roots = connected_components(extra_links.select("a", "b").union(roots))
    return roots.toDF("set", "root")


def _block_count(condition: Column, similarity: SimilarityConfig) -> Column:
    weight = F.sum(when(condition, col("weight")).otherwise(0))
    return ceil(weight / similarity.block_shingles)


def _assign_block_pairs(
    groups: DataFrame, is_query: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set a `block` and replicate it to every (`queries`, `indexed`) pair of that block.

    A group's query blocks are numbered first, and each is paired with itself and all later blocks.
    """
    block_counts = groups.groupBy("hub").agg(
        _block_count(is_query, similarity).alias("asking"),
        _block_count(~is_query, similarity).alias("silent"),
    )
    set_hash = xxhash64("set")
    num_query = col("asking")
    num_other = col("silent")
    block = when(is_query, pmod(set_hash, num_query)).otherwise(
        num_query + pmod(set_hash, num_other)
    )
    num_pairs = when(is_query, num_query + num_other).otherwise(num_query)
    return (
        lookup_join(
            groups, materialize_compact(block_counts.filter(num_query > 0)), ["hub"]
        )
        .withColumns(
            {"block": block, "partner": explode(sequence(lit(0), num_pairs - 1))}
        )
        .withColumn("queries", least("block", "partner"))
        .withColumn("indexed", greatest("block", "partner"))
        .select("hub", "set", "block", "label", "queries", "indexed")
    )


def _search(
    assignments: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool = True,
) -> DataFrame:
    """Find similar sets in each block pair. If `spanning`, keep only links needed for connectivity."""
    schema = arrow_schema(_LINKS_SCHEMA)

    def search_block_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "descending") for name in ("block", "typical", "set")]
        )
        return pa.Table.from_batches(
            [to_record_batch(_links(rows, similarity, spanning), schema)]
        )

    block_pairs = assignments.join(sets, "set").groupBy("hub", "queries", "indexed")
    return block_pairs.applyInArrow(search_block_pair, _LINKS_SCHEMA)


def _links(rows: pa.Table, similarity: SimilarityConfig, spanning: bool) -> list[tuple]:
    """Match each query set against the preceding indexed sets that have a different label."""
    set_ids, sizes, blocks = (
        rows[name].to_numpy() for name in ("set", "size", "block")
    )
    labels = rows["label"].to_numpy().copy()
    is_indexed = blocks == rows["indexed"].to_numpy()
    index = InvertedIndex(rows["shingles"].to_numpy())
    links = []
    for query in np.flatnonzero(blocks == rows["queries"].to_numpy()):
        min_overlaps = similarity.required(sizes[query], sizes[:query])
        can_match = (
            np.minimum(index.shared[query], index.shared[:query]) >= min_overlaps
        )
        candidate_mask = bytearray(
            can_match & is_indexed[:query] & (labels[:query] != labels[query])
        )
        for match, overlap in index.search(query, min_overlaps, candidate_mask):
            union_size = sizes[query] + sizes[match] - overlap
            links.append(
                (*sorted(set_ids[[query, match]]), overlap, overlap / union_size)
            )
            if spanning:
                labels[labels == labels[query]] = labels[match]
                np.frombuffer(candidate_mask, bool)[
                    labels[:query] == labels[query]
                ] = False
    return links
