"""Test cross-parsing against substring search and check its accuracy on held-out documents."""

from random import Random

import pyarrow as pa

from tallylake.llm.language import SEGMENT_LENGTH, CrossParser
from tallylake.llm.queries import language_by_cross_parsing
from tests.builders import read_stored_rows
from tests.llm.corpus import collect_by_id, documents, collect_ordered_values


def reference_phrase_count(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


def test_phrase_counts_match_greedy_longest_match_parsing():
    rng = Random(4)
    references = {
        name: "".join(rng.choices(name, k=300)) for name in ("ab", "abc", "cd")
    }
    texts = [
        "".join(rng.choices("abcde", [9, 9, 3, 1, 1], k=n))
        for n in (0, 1, 50, 256, 900)
    ]
    # These texts have phrases that cross segment boundaries or repeat out of alignment with them.
    texts += [
        references["abc"],
        references["ab"] * 4,
        "a" * 4 * SEGMENT_LENGTH,
        "abb" * SEGMENT_LENGTH,
    ]
    expected = [
        [reference_phrase_count(text, reference) for text in texts]
        for reference in references.values()
    ]
    assert CrossParser.of(references).phrases(pa.array(texts)).tolist() == expected


def test_held_out_accuracy(spark, medium_dataset):
    predictions = collect_by_id(language_by_cross_parsing(spark, medium_dataset))
    rows = read_stored_rows(medium_dataset, "documents")
    rows = [row for row in rows if predictions[row["doc_id"]]["held_out"]]
    correct_count = sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in rows
    )
    assert correct_count >= 0.98 * len(rows) > 250


def test_language_with_short_reference_is_not_predicted_for_other_texts(
    spark, corpus_texts
):
    reference, *texts = sorted(
        (text for n, text in corpus_texts.items() if n < 100), key=len
    )[:-9:-1]
    parser = CrossParser.of(
        {"large": reference + " ".join(text[:600] for text in texts), "tiny": "ok"}
    )
    predictions_df = parser.identify(documents(spark, [*texts, "ok"]))
    assert collect_ordered_values(predictions_df, "lang_pred") == ["large"] * len(
        texts
    ) + ["tiny"]


def test_only_texts_without_letters_are_undetermined(spark, corpus, corpus_texts):
    predictions = collect_by_id(language_by_cross_parsing(spark, corpus))
    for doc_id, text in corpus_texts.items():
        assert (predictions[doc_id]["lang_pred"] == "und") == (
            not any(map(str.isalpha, text))
        )
        assert 0 <= predictions[doc_id]["score"] <= 1


def test_handles_ties_edge_case_labels_and_empty_training_data(spark):
    texts = ["abc", "abc", "abc", None, "123"]
    languages = ["y", "x", None, "z", "w"]
    docs_df = documents(spark, texts, [None, 1, 1, 2, 3], lang=languages)
    predictions_df = CrossParser.fit(docs_df).identify(docs_df)
    assert collect_ordered_values(predictions_df, "lang_pred") == [
        "x",
        "x",
        "x",
        "und",
        "und",
    ]
    assert collect_ordered_values(predictions_df, "score") == [0.5, 0.5, 0.5, 0, 0]
    assert collect_ordered_values(predictions_df, "entropy") == [
        8 / 3,
        8 / 3,
        8 / 3,
        None,
        None,
    ]
    empty_parser = CrossParser.fit(docs_df.limit(0))
    assert (
        collect_ordered_values(empty_parser.identify(docs_df), "lang_pred")
        == ["und"] * 5
    )
    assert empty_parser.identify(docs_df.limit(0)).collect() == []
