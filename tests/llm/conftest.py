"""Shared vocabulary and dataset fixtures for the training-data operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallylake.llm.vocabulary import Vocabulary
from tallylake.session import overriding
from tallylake.sources.dataset import table_path
from tests.builders import read_stored_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(autouse=True)
def small_batches(spark):
    """Use small Arrow batches so that groups and running sums span batch boundaries."""
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        yield


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def corpus(tmp_path_factory, small_dataset):
    """Copy the small documents and benchmark tables, adding unlabelled edge-case and long texts."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    table = pq.read_table(table_path(small_dataset, "documents"))
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 60_000)]
    extra_rows = [{"doc_id": 10**12 + n, "text": text} for n, text in enumerate(texts)]
    table = pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)])
    pq.write_table(table, table_path(corpus_dir, "documents"))
    benchmark_table = pq.read_table(table_path(small_dataset, "benchmark"))
    pq.write_table(benchmark_table, table_path(corpus_dir, "benchmark"))
    return corpus_dir


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    """Return the `corpus` texts keyed and ordered by `doc_id`, with nulls as empty strings."""
    rows = sorted(read_stored_rows(corpus, "documents"), key=lambda row: row["doc_id"])
    return {row["doc_id"]: row["text"] or "" for row in rows}
