"""From raw documents to packed training sequences: spark-submit corpus_pipeline.py DATA OUTPUT.

Each stage is materialized as Parquet in the cluster's shared directory before the next reads it.
All stages except the last preserve their input columns, including extra ones, and update `n_chars`
when the text changes. Null text is treated as empty, other nulls are passed through, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyforge.llm.corpus import read_corpus_table
from tallyforge.llm.line_dedup import deduplicate_lines_and_drop_stubs
from tallyforge.llm.personal_data import redact_personal_data
from tallyforge.llm.quality import filter_by_quality
from tallyforge.llm.queries import pack_training_sequences
from tallyforge.llm.simhash import drop_near_duplicates
from tallyforge.session import build_session
from tallyforge.sources.versions import VersionedFolder
from tallyforge.sources.workspace import materialize, release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including all with null or empty text."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop rows left with too little text."""
    return deduplicate_lines_and_drop_stubs(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster of near or exact duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders without dropping any rows."""
    return redact_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences; return one row per segment with its token IDs."""
    return pack_training_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments."""
    docs = read_corpus_table(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        input_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(input_docs)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, stage_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `stage_dir` and skip completed stages.

    Partially written output is never read. Each checkpoint is nested in the version directory of
    its upstream stage, so it cannot outlive its input. Use a new `stage_dir` for a different corpus.
    """
    docs = read_corpus_table(spark, sf_dir)
    parent_path = stage_dir
    for name, stage in STAGES:
        checkpoint = VersionedFolder(spark, f"{parent_path}/{name}")
        if checkpoint.current() is None:
            with checkpoint.publish() as version_path:
                stage(spark, docs, sf_dir).write.parquet(f"{version_path}/rows")
        docs = checkpoint.read("rows")
        parent_path = checkpoint.current_path()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition(":")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the new Parquet table of packed pieces")
    parser.add_argument(
        "--stages", help="keep the stages in this folder, and resume from them"
    )
    options = parser.parse_args()
    if options.stages:
        pieces = run_resumable(build_session(), options.data_dir, options.stages)
    else:
        pieces = run(build_session(), options.data_dir)
    pieces.write.parquet(options.output)
