"""Dataset fixtures for the corpus queries."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tests.support import Tables

# Synthetic bad data: a null vector, null elements, NaN, infinity, and three identical vectors.
EDGE_CASE_VECTORS = [
    None,
    [None] * 64,
    [math.nan] * 64,
    [math.inf] + [0.0] * 63,
    *[[0.25] * 64] * 3,
]


def _write_tables(
    source_dir: Path, target_dir: Path, extra_rows: dict[str, list[dict]] | None
) -> Tables:
    for name in ("documents", "embeddings", "labels"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [] if extra_rows is None else table.to_pylist() + extra_rows[name]
        table = pa.Table.from_pylist(rows, table.schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(rows), pa.string())
            )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return Tables(target_dir)


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> Tables:
    """Return the smallest sample corpus, extended with edge-case rows and conflicting columns."""
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS
        ],
        "embeddings": [
            {"vec_id": 100 * i, "embedding": vector}
            for i, vector in enumerate(EDGE_CASE_VECTORS, start=90)
        ],
        "labels": [{"doc_id": 9000, "toxic": 1}, {"doc_id": 9001}, {"toxic": 1}],
    }
    return _write_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("corpus"), extra_rows
    )


@pytest.fixture(scope="session")
def documents(corpus) -> list[tuple[int | None, str | None]]:
    return corpus.rows("SELECT doc_id, text FROM documents")


@pytest.fixture(scope="session")
def no_corpus(data_root, tmp_path_factory) -> Tables:
    return _write_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("no_corpus"), None
    )
