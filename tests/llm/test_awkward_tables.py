"""Test every query and stage on tables with nulls, duplicate rows and conflicting column names."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallylake.llm import queries
from tallylake.sources.dataset import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS

QUERIES = [
    queries.jaccard_components,
    queries.dropout_tokens,
    queries.quality_posterior,
    queries.language_by_cross_parsing,
    queries.linked_secrets,
    queries.license_notices,
    queries.benchmark_leaks,
    queries.lattice_likelihood,
    queries.repeated_bytes,
    queries.balanced_shards,
]


def find_source_names():
    """Return all quoted names in the operators' source code, covering every column they create."""
    sources = [
        *Path(queries.__file__).parent.glob("*.py"),
        Path(corpus_pipeline.__file__),
    ]
    return {
        name
        for path in sources
        for name in re.findall(r'"([a-z_]+)"', path.read_text())
    }


def awkward(table, id_col):
    rows = table.slice(0, 30).to_pylist()
    rows += [
        {**rows[0], id_col: -n - 1, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        {**rows[1], id_col: 2**40 + n, name: None}
        for n, name in enumerate(table.column_names)
    ]
    return pa.Table.from_pylist([*rows, *rows[:3], {}, {}], table.schema)


@pytest.fixture(scope="module")
def datasets(tmp_path_factory, small_dataset):
    """Write the edge-case tables twice: without and with extra columns from `find_source_names`."""
    base_dir, wide_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("plain", "crowded")
    )
    for name, id_col in {"documents": "doc_id", "benchmark": "item_id"}.items():
        table = awkward(pq.read_table(table_path(small_dataset, name)), id_col)
        pq.write_table(table, table_path(base_dir, name))
        for extra_col in sorted(find_source_names() - set(table.column_names)):
            table = table.append_column(extra_col, pa.repeat("extra", len(table)))
        pq.write_table(table, table_path(wide_dir, name))
    return base_dir, wide_dir


def collect_normalized_rows(df):
    rows = df.collect()
    return sorted(
        str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in rows
    )


@pytest.mark.parametrize("query", QUERIES)
def test_extra_columns_do_not_affect_query_results(spark, datasets, query):
    base_df, wide_df = (query(spark, dataset) for dataset in datasets)
    assert wide_df.dtypes == base_df.dtypes
    assert collect_normalized_rows(wide_df) == collect_normalized_rows(base_df) != []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_extra_columns_do_not_affect_stage_results(spark, datasets, stage):
    base_df, wide_df = (
        stage(spark, queries.load_documents(spark, d), d) for d in datasets
    )
    assert (
        collect_normalized_rows(wide_df.select(*base_df.columns))
        == collect_normalized_rows(base_df)
        != []
    )
