"""Audit queries that run each operator on a data directory with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    flatten,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyforge.llm.bpe import BytePairCodec
from tallyforge.llm.class_model import fit_class_model
from tallyforge.llm.collocations import find_collocations, get_top_collocations
from tallyforge.llm.corpus import in_fold, read_corpus_table
from tallyforge.llm.jaccard import find_similar_groups
from tallyforge.llm.licences import scan_licences
from tallyforge.llm.line_dedup import deduplicate_lines
from tallyforge.llm.packing import pack_documents
from tallyforge.llm.personal_data import find_personal_data
from tallyforge.llm.quality import REPETITIVE_RULE, TOO_SHORT_RULE, evaluate_quality
from tallyforge.llm.search import quantise, top_inner_products
from tallyforge.llm.simhash import find_near_duplicate_groups
from tallyforge.llm.tokens import ID_BYTES, resolve_tokenizer_path
from tallyforge.llm.toxicity import fit_toxicity_model
from tallyforge.llm.word_tokenizer import word_encoder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1

# Findings that the audit tables report separately as the "base" subset.
BASE_LICENCE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)
BASE_PII_KINDS = ("email", "ip", "card", "phone")

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 10
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class model fitted on six of seven folds."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(7, 2)
    model = fit_class_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
        lit(model.clustering.converged).alias("converged"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, short-or-repetitive flag and filter result."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir), report=metrics)
    columns = {name: col(name) for name in metrics}
    base_failed = TOO_SHORT_RULE.rejects(columns) | REPETITIVE_RULE.rejects(columns)
    return quality_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that also occur earlier in the corpus."""
    return deduplicate_lines(read_corpus_table(spark, data_dir))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and a score for how restrictive they are."""
    licences_df = scan_licences(read_corpus_table(spark, data_dir))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_LICENCE_PHRASES)
    )
    base_families = sort_array(array_distinct(flatten(base_notices["families"])))
    return licences_df.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(base_families, ",").alias("base_labels"),
        array_join("families", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return codec.round_trip(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        (length("token_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for each embedding whose id is a multiple of 100."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=1024)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences, with a checksum of each chunk's token ids."""
    encoder = word_encoder(
        docs.sparkSession, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return pack_documents(docs, encoder, SEPARATOR_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_training_sequences(
        read_corpus_table(spark, data_dir), tokenizer_dir
    ).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the positive labels in four of five folds.

    Negative labels are only used to estimate the class prior (the toxic fraction of the corpus).
    """
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    is_toxic = col("toxic") == 1
    (prior,) = labels.agg((count_if(is_toxic) + 0.5) / (count("toxic") + 2)).first()
    model = fit_toxicity_model(
        docs.filter(~is_held_out), labels.filter(is_toxic), prior
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        lit(model.converged).alias("converged"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("group_id").alias("component_id"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component.

    Documents are linked at a Jaccard threshold of 0.8. A component is identified by its minimum id.
    """
    groups = find_similar_groups(read_corpus_table(spark, data_dir))
    return groups.toDF("doc_id", "n_shingles", "component_id", "component_size")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, with the counts used to score them."""
    phrases = get_top_collocations(
        find_collocations(read_corpus_table(spark, data_dir)), per_language=2000
    )
    count_exprs = "count AS a", "left_count AS l", "right_count AS r", "lang_words AS n"
    return phrases.selectExpr("lang", "rank", "phrase", *count_exprs, "score")
