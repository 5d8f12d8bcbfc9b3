"""Test metrics against plain Python, and the label model against known accuracies and labels."""

from collections import Counter
from random import Random

import pytest

from tallylake.llm.quality import LabelModel, QualityRule, assess
from tallylake.llm.queries import quality_posterior
from tests.builders import read_stored_rows
from tests.llm.corpus import collect_by_id, documents, collect_ordered_values


def reference_metrics(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_metrics_match_reference(spark, corpus, corpus_texts):
    rows_by_id = collect_by_id(quality_posterior(spark, corpus))
    for doc_id, text in corpus_texts.items():
        assert reference_metrics(text).items() <= rows_by_id[doc_id].items()
        assert not (rows_by_id[doc_id]["base_failed"] and rows_by_id[doc_id]["kept"])


def test_predictions_agree_with_held_out_labels(spark, medium_dataset):
    rows_by_id = collect_by_id(quality_posterior(spark, medium_dataset))
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]]["kept"])
        for label in read_stored_rows(medium_dataset, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_label_model_recovers_accuracies_and_downweights_noisy_rule(spark):
    rng = Random(3)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.6}

    def sample_vote(label, accuracy):
        return 0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label

    true_labels = rng.choices([1, -1], [7, 3], k=8000)
    votes = [
        [sample_vote(label, accuracy) for accuracy in accuracies.values()]
        for label in true_labels
    ]
    rules = [QualityRule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    model = LabelModel.fit(spark.createDataFrame(votes, list(accuracies)), rules)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.prior == pytest.approx(0.7, abs=0.03)
    cases_df = spark.createDataFrame([(1, 1, 0, -1), (-1, 0, 0, 1)], list(accuracies))
    assert [row[0] for row in cases_df.select(model.posterior > 0.5).collect()] == [
        True,
        False,
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    assessed_df = assess(documents(spark, [None, "", ""], [None, 1, 1]))
    assert collect_ordered_values(assessed_df, "is_good") == [False] * 3
    assert assess(documents(spark, [])).collect() == []
