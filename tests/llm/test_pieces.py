"""Test encoding against SentencePiece, BPE-dropout against a reference, and round-trip decoding."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tallylake.llm import texts as tx
from tallylake.llm.pieces import _Merges, decode, encode
from tallylake.llm.queries import dropout_tokens
from tallylake.llm.vocabulary import DEFAULT_MODEL, SPACE_MARK
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    collect_ordered_values,
)

LONG_RUNS = ["a" * 300, "international" * 9, " " * 70 + "x  y", "=" * 65, " <s> lead"]


def reference_bpe_merge(text, key, vocabulary, dropout):
    """Return token IDs after repeatedly applying or dropping the highest-scoring BPE merge."""
    tokens = list(enumerate(f" {text}"))
    skipped = set()
    while candidates := [
        (-vocabulary.scores[vocabulary.pieces[a + b]], index, start, a, b)
        for index, ((start, a), (_, b)) in enumerate(zip(tokens, tokens[1:]))
        if a + b in vocabulary.pieces and (start, a, b) not in skipped
    ]:
        _, index, start, a, b = min(candidates)
        merge_key = (
            key + start * int(tx.GOLDEN_RATIO_64) + vocabulary.pieces[a + b]
        ) % 2**64
        if int(tx.mix64(np.array([merge_key], np.uint64))[0]) >> 32 < round(
            dropout * 2**32
        ):
            skipped.add((start, a, b))
        else:
            tokens[index : index + 2] = [(start, a + b)]
    return [vocabulary.pieces[token] for _, token in tokens]


def test_token_ids_match_sentencepiece_without_dropout(spark, vocabulary, corpus_texts):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    texts = [
        text.replace(SPACE_MARK, "") for text in [*corpus_texts.values(), *LONG_RUNS]
    ]
    actual = collect_ordered_values(
        encode(documents(spark, texts), vocabulary, dropout=0), "token_ids"
    )
    assert actual == sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        texts
    )


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_bpe_dropout_matches_reference(vocabulary, dropout):
    texts = [
        "the unbelievably long words of a made-up sentence, twice twice",
        *LONG_RUNS,
    ]
    keys = np.arange(7, 7 + len(texts), dtype=np.uint64)
    ids, offsets = _Merges.of(vocabulary, dropout).encode(pa.array(texts), keys)
    expected = [
        reference_bpe_merge(text, int(key), vocabulary, dropout)
        for text, key in zip(texts, keys)
    ]
    assert tx.to_list_array(ids, offsets).to_pylist() == expected


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, *LONG_RUNS]
    encoded_df = encode(documents(spark, texts), vocabulary, dropout=0.4)
    assert (
        collect_ordered_values(
            encoded_df.withColumn("back", decode("token_ids", vocabulary)), "back"
        )
        == texts
    )


def test_token_ids_depend_on_seed_and_doc_id_but_not_partitioning(spark, vocabulary):
    docs_df = documents(
        spark, ["a made-up sentence about segmentation " * 9] * 4, [None, 1, 1, 2]
    )
    ids = collect_ordered_values(encode(docs_df, vocabulary, seed=1), "token_ids")
    assert ids[0] != ids[1] == ids[2] != ids[3]
    assert ids == collect_ordered_values(
        encode(docs_df.coalesce(1), vocabulary, seed=1), "token_ids"
    )
    assert ids != collect_ordered_values(
        encode(docs_df, vocabulary, seed=2), "token_ids"
    )


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary):
    ids = [
        vocabulary.end_id,
        vocabulary.pieces[" a"],
        None,
        -5,
        10**6,
        vocabulary.byte_ids[0xFF],
    ]
    ids_df = spark.createDataFrame([(ids,)], "ids array<int>")
    assert ids_df.select(decode("ids", vocabulary)).first()[0] == "a�"


def test_query_tokenizes_every_document(spark, corpus, corpus_texts):
    rows_by_id = collect_by_id(dropout_tokens(spark, corpus))
    assert rows_by_id.keys() == corpus_texts.keys()
    assert all(
        r["lossless"] and r["n_tokens"] == len(r["token_ids"] or ())
        for r in rows_by_id.values()
    )


def test_handles_empty_input(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).collect() == []
