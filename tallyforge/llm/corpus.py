"""Corpus table helpers and column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyforge.operators.joins import lookup_join
from tallyforge.operators.sizing import spread

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`, with enough partitions for compute-heavy work."""
    return spread(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def document_key() -> Column:
    """Return the key that identifies and sorts documents: id (nulls last), then a text hash.

    Unlike a row number, it is deterministic across scans. It is cast to its stored type up front,
    because a cast in a join would stop Spark from reusing the existing partitioning.
    """
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64(text_or_empty()))
    return key.cast("struct<unnumbered: boolean, doc_id: long, digest: long>")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's key as `doc`, with its original columns nested in the struct `row`."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace the text with `edit_fn(text, edits)` for documents in the (doc, edits) table.

    `n_chars`, if present, is recomputed for the new text. All other rows and columns are unchanged.
    """
    text = col("row.text").cast("string")

    def with_text(new_text: Column) -> Column:
        row = col("row").withField("text", new_text)
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", length(new_text).cast(docs.schema["n_chars"].dataType)
            )
        return when(new_text != text, row).otherwise(col("row"))

    edited_text = when(col("edits").isNotNull(), edit_fn(text, col("edits")))
    joined = lookup_join(with_document_key(docs), edits, ["doc"], "left")
    return joined.select(inline(array(let(edited_text, with_text))))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `num_folds` is `fold`. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    An expression that is only assigned a name is inlined into the lambdas that use it, and is then
    re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
