import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tallyforge.llm import queries
from tallyforge.sources.workspace import materialize
from tests.llm.samples import EDGE_CASE_ROWS, make_docs_df, generate_prose
from tests.support import assert_same_rows, name_of

NATIVE_STAGES = ("quality_rules", "line_dedup", "pii")
QUERIES = [
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.licence_notices,
    queries.token_round_trips,
    queries.nearest_embeddings,
    queries.packing_layout,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.simhash_groups,
    queries.jaccard_groups,
    queries.top_collocations,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=name_of)
def test_empty_corpus_returns_no_rows(spark, no_corpus, query):
    assert query(spark, no_corpus.dir).isEmpty()


def test_each_stage_processes_previous_stage_output(spark, monkeypatch):
    # Synthetic documents: low-quality text, a shared footer, rewrapped text, an email address.
    footer = generate_prose(12, seed=20)
    article = generate_prose(200, seed=21)
    rows = [
        (1, f"{generate_prose(60, 22)}\n{footer}"),
        (2, f"{generate_prose(60, 23)}\n{footer}"),
        (3, article),
    ]
    rows += [(4, article.replace("\n", " ")), (5, generate_prose(60, 24).upper())]
    rows += [(6, f"{generate_prose(60, 25)} jo@example.org"), *EDGE_CASE_ROWS]
    # An exact duplicate, and near-duplicates with one and three changed lines.
    rows += [
        (7, article),
        (8, f"Now {article}"),
        (9, article.replace("\n", " too\n", 3)),
    ]

    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    docs, outputs = make_docs_df(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        plans.clear()
        input_df, docs = docs, materialize(stage(spark, docs, ""))
        assert name == "packing" or docs.dtypes == input_df.dtypes
        assert (name in NATIVE_STAGES) != bool(
            re.search("Python|Pandas|Arrow", "".join(plans))
        )
        outputs[name] = {
            row[0]: row[1] for row in docs.where("doc_id BETWEEN 1 AND 9").collect()
        }

    assert set(outputs["quality_rules"]) == {1, 2, 3, 4, 6, 7, 8, 9}
    assert set(outputs["line_dedup"]) == {1, 2, 3, 4, 6}
    assert (outputs["line_dedup"][1], outputs["line_dedup"][2]) == (
        rows[0][1],
        generate_prose(60, 23),
    )
    assert set(outputs["simhash_near_dedup"]) == set(outputs["packing"]) == {1, 2, 3, 6}
    assert outputs["pii"] == outputs["simhash_near_dedup"] | {
        6: f"{generate_prose(60, 25)} [EMAIL]"
    }


def test_full_pipeline_packs_most_of_sample_corpus(spark, corpus, documents, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus.dir).toPandas()
    first_pieces = pieces[pieces.start == 0]
    assert (
        0.6 * len(documents) < len(first_pieces) < len(documents)
        and first_pieces.doc_tokens.min() > 25
    )
    resumable = corpus_pipeline.run_resumable(
        spark, corpus.dir, str(tmp_path)
    ).toPandas()
    assert sorted(resumable[resumable.start == 0].doc_tokens) == sorted(
        first_pieces.doc_tokens
    )
    assert (
        pieces.length.sum()
        == first_pieces.doc_tokens.sum()
        == pieces.token_ids.map(len).sum() / 4
    )


def test_run_resumes_from_failed_stage(spark, corpus, tmp_path, monkeypatch):
    started_stages = []

    def run_pipeline(**conditions: str):
        def make_filter_stage(name: str):
            def stage(spark, docs, sf_dir):
                started_stages.append(name)
                return docs.where(conditions[name])

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_filter_stage, conditions))
        )
        return corpus_pipeline.run_resumable(spark, corpus.dir, str(tmp_path))

    with pytest.raises(PySparkException, match="broken"):
        run_pipeline(first="doc_id > 5", second="raise_error('broken') IS NULL")
    result = run_pipeline(first="doc_id > 5", second="doc_id < 9")
    assert started_stages == ["first", "second", "second"]
    assert_same_rows(result.select("doc_id"), zip([6, 7, 8]))
