"""A class-based bigram language model (Brown et al., 1992) for scoring documents.

P(word | previous) = P(word's class | previous word's class) * P(word | its class). Text is split on
ASCII whitespace, A-Z are lowercased, and an end token is appended to each document.

Every training word gets an exact count and a class, using rules that scale to any corpus size:

- Frequent words, with at least `min_share` of the tokens, are assigned by exchange clustering.
  There are at most 1 / `min_share` of them, so they fit in task memory.
- Infrequent words stay in a DataFrame and are joined. Each with at least `min_count` occurrences is
  assigned once, to the class that maximizes the likelihood of its left and right contexts.
- Words below `min_count` share the rare class with the unknown word.

Transitions into and out of every word are counted and scored using that word's assigned class.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, zeroifnull

from tallyforge.llm.bundles import (
    estimate_num_buckets,
    bundled,
    unpack_numbers,
    unpack_words,
)
from tallyforge.llm.exchange import (
    END,
    NUM_RESERVED_WORDS,
    RARE,
    Clustering,
    fit_exchange_clustering,
)
from tallyforge.llm.lexicon import (
    LOOKUP_RESULT_DTYPE,
    BUCKETED_WORDS_SCHEMA,
    bucket_words,
    iter_single_row_batches,
    lookup_words,
)
from tallyforge.llm.workers import (
    LARGE_ROW_PARQUET_OPTIONS,
    Batches,
    select_binary_texts,
    limit_arrow_batch_size,
    iter_text_blocks,
    broadcast_word_index,
)
from tallyforge.sources.workspace import materialize, release

log = logging.getLogger(__name__)

# Whitespace is never a word, so it can safely encode the end token and the rare-word placeholder.
_SPECIAL_TOKEN_BYTES = {END: b"\n", RARE: b" "}
# Table for bytes.translate: lowercases A-Z and maps all whitespace to spaces.
_NORMALIZE_TABLE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ").lower()
# Number of blocks whose word counts a task pre-aggregates before emitting them.
_COUNT_BATCH_BLOCKS = 24
# A token's neighboring classes, and an occurrence indexed into its block's infrequent words.
_CONTEXT_DTYPE = np.dtype([("history", "i2"), ("follower", "i2")])
_OCCURRENCE_DTYPE = np.dtype([("word", "i4"), ("context", _CONTEXT_DTYPE)])
_RARE_WORDS_SCHEMA = "words binary, occurrences binary"
_DOC_TOTALS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double"
)
# Pseudo-count added to each class's outgoing transitions, spread by the overall class distribution.
_PRIOR_TOKENS = 200


@dataclass(frozen=True)
class ClassModelConfig:
    """Training settings: number of learned classes, frequency thresholds and stopping criteria.

    Clustering continues while a sweep lowers training perplexity by about the fraction `tolerance`.
    """

    classes: int = 32
    min_share: float = 1e-6
    min_count: int = 10
    max_sweeps: int | None = None
    tolerance: float = 0.005


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `counts` and `clustering` are aligned by index with the frequent `words`. `others` holds the
    `word`, `count` and `class` of infrequent words. `pairs` is the class transition count matrix,
    and `sizes` is the number of distinct words per class.
    """

    words: list[bytes]
    counts: np.ndarray
    clustering: Clustering
    others: DataFrame
    pairs: np.ndarray
    sizes: np.ndarray

    @property
    def train_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.pairs.sum())

    def log_steps(self) -> np.ndarray:
        """Return log10(P(word | previous) / (word count + 1)), indexed by the two words' classes.

        Emissions use add-one smoothing, including the unknown word, so probabilities sum to 1.
        """
        token_counts = self.pairs.sum(axis=0)
        masses = token_counts + self.sizes + (np.arange(len(token_counts)) == RARE)
        smoothed = self.pairs + _PRIOR_TOKENS * masses / masses.sum()
        transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
        factors = np.divide(
            transitions, masses, out=np.ones_like(transitions), where=masses > 0
        )
        return np.log10(factors)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `score`, `perplexity` and `unigram_score` per row.

        Scores are log10 probabilities; `unigram_score` is an add-one unigram baseline that shows
        the gain from using classes. Empty or null text is scored as a single end token. Rows are
        scored independently, regardless of their id.
        """
        log_steps = self.log_steps()
        with limit_arrow_batch_size(docs.sparkSession):
            blocks = _materialize_blocks(self._sums_of_frequent_words(docs, log_steps))

        def add_rare_word_totals(row: pa.Table, lookup_results: np.ndarray) -> pa.Table:
            sums = pa.Table.from_struct_array(row["documents"][0].values)
            tokens = _Resolved.of(row, lookup_results)
            doc_indices = np.arange(len(sums)).repeat(sums["n_others"])
            outgoing = log_steps[tokens.own, tokens.follower] * (
                tokens.follower != RARE
            )
            increments = {
                "n_known": tokens.counts > 0,
                "log_counts": np.log10(tokens.counts + 1),
                "log_steps": log_steps[tokens.history, tokens.own] + outgoing,
            }
            totals = {name: sums[name].to_numpy().copy() for name in increments}
            for name, values in increments.items():
                np.add.at(totals[name], doc_indices, values.astype(totals[name].dtype))
            return pa.table(
                {"doc_id": sums["doc_id"], "n_tokens": sums["n_tokens"], **totals}
            )

        log_counts = col("log_counts")
        score = log_counts + col("log_steps")
        log_total = float(np.log10(self.train_tokens + self.sizes.sum() + 1))
        return lookup_words(
            blocks, self.others, add_rare_word_totals, _DOC_TOTALS_SCHEMA
        ).select(
            "doc_id",
            "n_tokens",
            "n_known",
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
            (log_counts - col("n_tokens") * log_total).alias("unigram_score"),
        )

    def _sums_of_frequent_words(
        self, docs: DataFrame, log_steps: np.ndarray
    ) -> DataFrame:
        """Return each block's infrequent words and the per-document sums that exclude them."""
        word_index = broadcast_word_index(docs.sparkSession, self.words)
        counts, classes, log_steps = (
            self.counts,
            self.clustering.classes,
            _mask_rare_class(log_steps),
        )

        def score_blocks(batches: Batches) -> Batches:
            log_counts = np.log10(counts + 1)
            for doc_ids, block in _numbered(batches, word_index):
                token_classes = classes[block.numbers]
                sums = {
                    "doc_id": doc_ids,
                    "n_tokens": block.sums(np.ones(len(token_classes), np.int64)),
                    "n_known": block.sums(counts[block.numbers] > 0),
                    "log_counts": block.sums(log_counts[block.numbers]),
                    "log_steps": block.sums(
                        log_steps[np.roll(token_classes, 1), token_classes]
                    ),
                    "n_others": block.sums(block.numbers == RARE),
                }
                documents = pa.record_batch(sums).to_struct_array()
                documents_column = pa.ListArray.from_arrays(
                    [0, len(documents)], documents
                )
                yield block.others(classes).append_column("documents", documents_column)

        schema = f"{_RARE_WORDS_SCHEMA}, documents array<struct<{_DOC_TOTALS_SCHEMA}, n_others long>>"
        return select_binary_texts(docs).mapInArrow(score_blocks, schema)


def fit_class_model(
    docs: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Fit the model on all of `docs`. An empty corpus gives every text probability 1."""
    with limit_arrow_batch_size(docs.sparkSession):
        return _fit(docs, config)


def _fit(docs: DataFrame, config: ClassModelConfig) -> ClassModel:
    vocabulary = materialize(_vocabulary(docs))
    (total_tokens,) = vocabulary.agg(zeroifnull(F.sum("count"))).first()
    is_frequent = (
        col("count") >= max(config.min_count, config.min_share * total_tokens)
    ) | (col("word") == _SPECIAL_TOKEN_BYTES[END])
    word_counts = dict(
        zip(*vocabulary.filter(is_frequent).toArrow().to_pydict().values())
    )
    end_count = word_counts.pop(_SPECIAL_TOKEN_BYTES[END], 0)
    ranked = sorted(word_counts, key=lambda word: (-word_counts[word], word))
    words = [*_SPECIAL_TOKEN_BYTES.values(), *ranked]
    counts = np.array([end_count, 0, *map(word_counts.get, ranked)])
    release(vocabulary)

    num_classes = NUM_RESERVED_WORDS + config.classes
    streams = materialize(_encode_blocks(docs, words), **LARGE_ROW_PARQUET_OPTIONS)
    stopping_criteria = config.max_sweeps, config.tolerance
    clustering = fit_exchange_clustering(
        streams, len(words), num_classes, *stopping_criteria
    )
    if not clustering.converged:
        log.warning(
            "Word classes still moved when the sweeps ended; gains: %s",
            clustering.gains,
        )

    def extract_rare_words(batches: Batches) -> Batches:
        return (
            _Block.of(row).others(clustering.classes)
            for row in iter_single_row_batches(batches)
        )

    blocks = _materialize_blocks(
        streams.mapInArrow(extract_rare_words, _RARE_WORDS_SCHEMA)
    )
    release(streams)
    assignments = materialize(
        _assign_rare_word_classes(blocks, clustering.pairs, config.min_count)
    )
    pair_counts = _mask_rare_class(clustering.pairs) + _count_rare_word_transitions(
        blocks, assignments, num_classes
    )
    release(blocks)

    class_sizes = np.bincount(clustering.classes[counts > 0], minlength=num_classes)
    for class_id, num_words in assignments.groupBy("class").count().collect():
        class_sizes[class_id] += num_words
    return ClassModel(words, counts, clustering, assignments, pair_counts, class_sizes)


class _Block(NamedTuple):
    """A block of documents encoded as word ids. `picks` indexes `words` for each RARE token."""

    numbers: np.ndarray
    words: pa.Array
    picks: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch) -> "_Block":
        """Deserialize a block from a token stream row."""
        word_ids, rare_indices = (
            unpack_numbers(row[name], np.int32) for name in ("numbers", "picks")
        )
        return cls(word_ids, unpack_words(row["words"]), rare_indices)

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(
            token_values, np.flatnonzero(np.roll(self.numbers, 1) == END)
        )

    def others(self, classes: np.ndarray) -> pa.RecordBatch:
        """Return a single row with the infrequent `words` and their `occurrences`."""
        positions = np.flatnonzero(self.numbers == RARE)
        occurrences = np.empty(len(positions), _OCCURRENCE_DTYPE)
        occurrences["word"] = self.picks
        for field, offset in ("history", -1), ("follower", 1):
            occurrences["context"][field] = classes[self.numbers[positions + offset]]
        return pa.record_batch(
            {"words": bundled(self.words), "occurrences": bundled(occurrences)}
        )


class _Resolved(NamedTuple):
    """A block's infrequent tokens with their word `counts` and assigned classes (`own`).

    `history` is the previous token's assigned class. An infrequent `follower` stays RARE, because
    that transition is already covered by the next token's `history`.
    """

    counts: np.ndarray
    history: np.ndarray
    own: np.ndarray
    follower: np.ndarray

    @classmethod
    def of(cls, row: pa.Table, lookup_results: np.ndarray) -> "_Resolved":
        """Resolve tokens from lookup results. Unmatched words are unknown and default to RARE."""
        occurrences = unpack_numbers(row["occurrences"], _OCCURRENCE_DTYPE)
        word_entries = np.full(
            len(occurrences), np.array((0, RARE, 0), LOOKUP_RESULT_DTYPE)
        )
        word_entries[lookup_results["word"]] = lookup_results
        token_entries = word_entries[occurrences["word"]]
        context = occurrences["context"]
        classes = token_entries["class"]
        history = np.where(
            context["history"] == RARE, np.roll(classes, 1), context["history"]
        )
        return cls(token_entries["count"], history, classes, context["follower"])


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()),
        **LARGE_ROW_PARQUET_OPTIONS,
    )


def _mask_rare_class(class_matrix: np.ndarray) -> np.ndarray:
    is_frequent = np.arange(len(class_matrix)) != RARE
    return class_matrix * np.outer(is_frequent, is_frequent)


def _tokenize(texts: list[bytes]) -> pa.DictionaryArray:
    """Tokenize texts into one dictionary-encoded array, so only distinct words reach Python."""
    suffix = b" %b " % _SPECIAL_TOKEN_BYTES[END]
    normalized = pa.array(
        [text.translate(_NORMALIZE_TABLE) + suffix for text in texts], pa.binary()
    )
    tokens = pc.split_pattern(normalized, b" ").values
    return tokens.filter(pc.not_equal(tokens, b"")).dictionary_encode()


def _vocabulary(docs: DataFrame) -> DataFrame:
    """Return each distinct token as a `word` with its `count`."""

    def count_words(texts: list[bytes]) -> pa.Table:
        tokens = _tokenize(texts)
        return pa.table(
            {"word": tokens.dictionary, "count": np.bincount(tokens.indices)}
        )

    def preaggregate_counts(batches: Batches) -> Batches:
        for tables in batched(
            (count_words(block) for _, block in iter_text_blocks(batches)),
            _COUNT_BATCH_BLOCKS,
        ):
            grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
            yield from grouped.aggregate([("count", "sum")]).to_batches()

    partial_counts = select_binary_texts(docs).mapInArrow(
        preaggregate_counts, "word binary, count_sum long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count_sum").alias("count"))


def _numbered(
    batches: Batches, word_index: Callable[[], dict]
) -> Iterator[tuple[pa.Array, _Block]]:
    for doc_ids, block in iter_text_blocks(batches):
        tokens = _tokenize(block)
        distinct_words = tokens.dictionary
        indices = tokens.indices.to_numpy()
        id_iter = map(
            word_index().get,
            distinct_words.to_numpy(zero_copy_only=False),
            repeat(RARE),
        )
        word_ids = np.fromiter(id_iter, np.int32)
        is_rare = word_ids == RARE
        rare_indices = (np.cumsum(is_rare, dtype=np.int32) - 1)[
            indices[is_rare[indices]]
        ]
        yield doc_ids, _Block(
            word_ids[indices], distinct_words.filter(is_rare), rare_indices
        )


def _encode_blocks(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """Encode documents as one row per block, with each field packed into a binary column."""
    word_index = broadcast_word_index(docs.sparkSession, words)

    def encode(batches: Batches) -> Batches:
        for _, block in _numbered(batches, word_index):
            yield pa.record_batch(list(map(bundled, block)), _Block._fields)

    return select_binary_texts(docs).mapInArrow(
        encode, "numbers binary, words binary, picks binary"
    )


def _assign_rare_word_classes(
    blocks: DataFrame, pair_counts: np.ndarray, min_count: int
) -> DataFrame:
    """Return the `word`, `count` and assigned `class` of every infrequent word.

    Such a word barely affects class statistics, so it simply gets the class that maximizes the
    likelihood of its contexts. None can be a hot key, or it would be a frequent word.
    """
    log_likelihoods = [
        np.log((counts + 1) / (counts + 1).sum(axis=0))
        for counts in (pair_counts, pair_counts.T)
    ]
    num_buckets = estimate_num_buckets(blocks)
    context_fields = list(_CONTEXT_DTYPE.names)

    def bucket_occurrences(batches: Batches) -> Batches:
        for row in iter_single_row_batches(batches):
            tokens = unpack_numbers(row["occurrences"], _OCCURRENCE_DTYPE)
            yield bucket_words(
                unpack_words(row["words"]).take(tokens["word"]),
                tokens["context"],
                num_buckets,
            )

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = []
        for batch in batches:
            contexts = unpack_numbers(batch["notes"], _CONTEXT_DTYPE)
            ones = np.ones(len(contexts), np.int64)
            columns = [
                unpack_words(batch["words"]),
                *(contexts[field] for field in context_fields),
                ones,
            ]
            batch_counts = pa.table(columns, ["word", *context_fields, "count"])
            grouped = pa.concat_tables([*totals, batch_counts]).group_by(
                ["word", *context_fields], use_threads=False
            )
            totals = [
                grouped.aggregate([("count", "sum")]).rename_columns(
                    {"count_sum": "count"}
                )
            ]
        yield _select_best_classes(totals[0], log_likelihoods, min_count)

    buckets = blocks.mapInArrow(bucket_occurrences, BUCKETED_WORDS_SCHEMA).groupBy(
        "bucket"
    )
    return buckets.applyInArrow(assign_classes, "word binary, count long, class int")


def _select_best_classes(
    context_counts: pa.Table, log_likelihoods: list[np.ndarray], min_count: int
) -> pa.RecordBatch:
    words = context_counts["word"].combine_chunks().dictionary_encode()
    weights = context_counts["count"].to_numpy()
    word_indices = words.indices.to_numpy()
    counts = np.bincount(word_indices, weights).astype(np.int64)
    is_eligible = counts >= min_count
    eligible_rows = np.flatnonzero(is_eligible[word_indices])
    scores = 0
    matrix_rows = (np.cumsum(is_eligible) - 1)[word_indices[eligible_rows]]
    for field, log_likelihood in zip(_CONTEXT_DTYPE.names, log_likelihoods):
        contexts = np.zeros((is_eligible.sum(), len(log_likelihood)), np.int64)
        np.add.at(
            contexts,
            (matrix_rows, context_counts[field].to_numpy()[eligible_rows]),
            weights[eligible_rows],
        )
        scores += contexts @ log_likelihood[:, RARE:]
    classes = np.full(len(counts), RARE, np.int32)
    classes[is_eligible] = RARE + scores.argmax(axis=1)
    return pa.record_batch(
        {"word": words.dictionary, "count": counts, "class": classes}
    )


def _count_rare_word_transitions(
    blocks: DataFrame, assignments: DataFrame, num_classes: int
) -> np.ndarray:
    """Count transitions into and out of infrequent words, using their assigned classes."""

    def count_transitions(row: pa.Table, lookup_results: np.ndarray) -> pa.Table:
        _, prev_class, word_class, next_class = (
            field.astype(int) for field in _Resolved.of(row, lookup_results)
        )
        cells = np.append(
            prev_class * num_classes + word_class,
            (word_class * num_classes + next_class)[next_class != RARE],
        )
        return pa.table(np.unique(cells, return_counts=True), ["cell", "count"])

    reassigned = assignments.filter(col("class") != RARE)
    partial_counts = lookup_words(
        blocks, reassigned, count_transitions, "cell long, count long"
    )
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow()
    pair_counts = np.zeros(num_classes * num_classes, np.int64)
    pair_counts[cells.to_numpy()] = counts.to_numpy()
    return pair_counts.reshape(num_classes, num_classes)
