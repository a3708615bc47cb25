"""Deduplicate runs of consecutive lines across the corpus, keeping the first occurrence.

Lines are split on "\\n" and compared by exact text, including blank lines. Occurrences are ordered
by document id, then by line number. Rows with the same id and text are treated as one document and
get the same result. Implemented entirely with DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    greatest,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from tallyforge.llm.corpus import (
    WORD_PATTERN,
    document_key,
    apply_text_edits,
    let,
    text_or_empty,
)
from tallyforge.llm.suffix_array import SuffixArray
from tallyforge.operators.joins import lookup_join
from tallyforge.sources.workspace import materialize, materialize_step

# Remove any duplicate run that has text. All-blank runs are kept, as they only separate paragraphs.
MIN_WORDS = 1
# A document reduced to less than half its size is a stub unless at least this many words remain.
MIN_REMAINING_WORDS = 50


def deduplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate line runs from the documents, regardless of run length or frequency.

    The first occurrence of a line is always kept, and no rows are dropped: a fully duplicated
    document ends up with empty text, and null text stays null. Runs of fewer than `min_words`
    words are kept, which by default only applies to entirely blank runs.
    """
    edits = materialize_step(_collect_runs_per_document, docs)
    return apply_text_edits(
        docs, edits, lambda text, runs: _remove_line_runs(text, runs, min_words)
    )


def deduplicate_lines_and_drop_stubs(
    docs: DataFrame, min_remaining_words: int = MIN_REMAINING_WORDS
) -> DataFrame:
    """Apply `deduplicate_lines`, then drop the rows that were reduced to stubs.

    A stub retains under a fifth of its text, or under half and fewer than `min_remaining_words`
    words. Only its differing lines remain, so later stages could not detect it as a near-duplicate.
    Unchanged rows are kept, including those with empty or null text.
    """
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    deduplicated = deduplicate_lines(
        docs.withColumn(temp_col, octet_length(text_or_empty()))
    )
    new_size = octet_length(text_or_empty())
    old_size = col(temp_col)
    is_short = regexp_count(text_or_empty(), lit(WORD_PATTERN)) < min_remaining_words
    return deduplicated.filter(
        ~((new_size < old_size / 5) | (new_size < old_size / 2) & is_short)
    ).drop(temp_col)


def find_duplicate_line_runs(docs: DataFrame) -> DataFrame:
    """Find every maximal duplicate line run, however short, along with one earlier occurrence.

    Returns `doc_id`, `first_line` (zero-based), `n_lines`, `source_doc_id` and `source_line`.
    """
    return _find_later_occurrences(docs).select(
        "doc.doc_id",
        "first_line",
        "n_lines",
        col("source.sequence.doc_id").alias("source_doc_id"),
        col("source.position").alias("source_line"),
    )


def _collect_runs_per_document(docs: DataFrame) -> DataFrame:
    runs = sort_array(collect_list(struct("first_line", "n_lines")))
    return _find_later_occurrences(docs).groupBy("doc").agg(runs.alias("edits"))


def _find_later_occurrences(docs: DataFrame) -> DataFrame:
    """Find duplicate runs. Identical sequences have identical suffixes, so only the first is indexed."""
    sequences = materialize_step(_build_repeated_line_sequences, docs)
    first_occurrences = materialize(
        sequences.groupBy("lines").agg(F.min("place").alias("source"))
    )
    exact_duplicates = (
        lookup_join(sequences, first_occurrences, ["lines"])
        .filter("source < place")
        .select("place", size("lines").alias("length"), "source")
    )
    symbols = first_occurrences.select("source.*", posexplode("lines")).selectExpr(
        "sequence", "position + pos AS position", "col AS symbol"
    )
    return exact_duplicates.unionByName(
        SuffixArray.of(symbols).later_copies()
    ).selectExpr(
        "place.sequence AS doc",
        "place.position AS first_line",
        "length AS n_lines",
        "source",
    )


def _build_repeated_line_sequences(docs: DataFrame) -> DataFrame:
    """Convert documents to sequences of line ids, split at lines that occur only once.

    Most lines are unique, and no duplicate run can span one. Line ids are 128-bit hashes.
    """
    split_docs = docs.select(
        document_key().alias("sequence"), split(text_or_empty(), "\n").alias("all")
    )
    lines = materialize(
        split_docs.select(
            "sequence", posexplode("all").alias("position", "line")
        ).withColumn("line", unhex(md5("line")))
    )
    repeated_lines = materialize(
        lines.groupBy("line").count().filter("count > 1").select("line")
    )
    return (
        lookup_join(lines, repeated_lines, ["line"])
        .groupBy("sequence")
        .agg(sort_array(collect_set(struct("position", "line"))).alias("found"))
        .select("sequence", posexplode("found").alias("number", "entry"))
        .groupBy("sequence", col("entry.position") - col("number"))
        .agg(
            F.min("entry.position").alias("position"),
            sort_array(collect_list("entry"))["line"].alias("lines"),
        )
        .select(struct("sequence", "position").alias("place"), "lines")
    )


def _remove_line_runs(text: Column, runs: Column, min_words: int) -> Column:
    """Remove runs of at least `min_words` words from `text`. `runs` must be sorted."""

    def rebuild_text(lines: Column) -> Column:
        def has_min_words(run: Column) -> Column:
            run_text = array_join(
                F.slice(lines, run["first_line"] + 1, run["n_lines"]), " "
            )
            return regexp_count(run_text, lit(WORD_PATTERN)) >= min_words

        def get_remaining_lines(removed_runs: Column) -> Column:
            def get_gap_before(run_index: Column) -> Column:
                previous = get(removed_runs, run_index - 1)
                start = coalesce(previous["first_line"] + previous["n_lines"], lit(0))
                stop = coalesce(get(removed_runs, run_index)["first_line"], size(lines))
                return F.slice(lines, start + 1, greatest(stop - start, lit(0)))

            return flatten(
                transform(sequence(lit(0), size(removed_runs)), get_gap_before)
            )

        return array_join(let(F.filter(runs, has_min_words), get_remaining_lines), "\n")

    return let(split(text, "\n"), rebuild_text)
