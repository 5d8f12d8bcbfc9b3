"""Test the corpus pipeline on synthetic documents, with one case targeting each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallylake.llm.pieces import decode
from tallylake.llm.queries import load_documents
from tallylake.sources.dataset import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    generate_text,
)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, vocabulary
):
    item = generate_text("item", 30)
    clean_text = generate_text("clean", 200)
    dataset = str(tmp_path)
    # The password is a fake test value.
    texts = [
        clean_text,
        f"{clean_text} more",
        f"{generate_text(2, 50)} {item}",
        "w1 password=made-up-secret w2",
        "1",
    ]
    docs_df = documents(spark, texts, lang=["w"] * 5, source=[None] * 5)
    docs_df.write.parquet(table_path(dataset, "documents"))
    pq.write_table(
        pa.table({"item_id": [0], "text": [item]}), table_path(dataset, "benchmark")
    )
    result_df = corpus_pipeline.run(spark, dataset).withColumn(
        "text", decode("token_ids", vocabulary)
    )
    assert collect_ordered_values(result_df, "text") == [
        clean_text,
        "w1 password=<SECRET> w2",
    ]


def test_language_filter_drops_unknown_languages_and_keeps_prose(spark, medium_dataset):
    unknown_texts = [
        "Съешь же ещё этих мягких булок. " * 40,
        "東京は晴れです。" * 99,
        "qzx wvkj xq " * 80,
    ]
    known_df = load_documents(spark, medium_dataset).select("doc_id", "text", "lang")
    unknown_df = documents(spark, unknown_texts, [-1, -2, -3], lang=[None] * 3).select(
        known_df.columns
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, known_df.union(unknown_df), medium_dataset
    )
    ids = set(
        collect_ordered_values(
            filtered_df.selectExpr("doc_id", "doc_id AS kept"), "kept"
        )
    )
    assert min(ids) >= 0
    assert ids >= {
        row.doc_id for row in known_df.filter("length(text) > 200").collect()
    }


def test_stages_preserve_schema_and_handle_edge_case_and_empty_input(spark, corpus):
    count = len(EDGE_CASE_TEXTS)
    labels = {"lang": [None, *["x"] * (count - 1)], "source": [None] * count}
    edge_case_df = documents(
        spark, EDGE_CASE_TEXTS, [0, 1, 2, 3, 4, 5, None, 7, 7], **labels
    )
    edge_case_df = edge_case_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    for (name, stage), expected_count in zip(
        corpus_pipeline.STAGES, [5, 8, 9, 9, 9], strict=True
    ):
        result_df = stage(spark, edge_case_df, corpus)
        assert len(result_df.collect()) == expected_count
        assert result_df.dtypes == edge_case_df.dtypes or name == "tokenization"
        assert stage(spark, edge_case_df.limit(0), corpus).collect() == []
