"""Test lattice sums against exhaustive segmentation and the word model against Python counts."""

from collections import Counter
from math import log, log10, prod
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm.lattice import PieceTrie, log_probabilities
from tallylake.llm.queries import lattice_likelihood
from tallylake.llm.scoring import SubwordModel
from tests.llm.corpus import (
    collect_by_id,
    documents,
    collect_ordered_values,
    generate_text,
)

WORDS = ["the", "thinking", "ação", "東", "a"]


def segmentations(content, pieces):
    if not content:
        yield []
    for end in range(1, len(content) + 1):
        for piece in pieces.get(content[:end], ()):
            yield from ([piece, *rest] for rest in segmentations(content[end:], pieces))


@pytest.fixture(scope="module")
def paths(vocabulary):
    """Return all subword segmentations of each word in `WORDS`."""
    pieces = {}
    for piece, surface in enumerate(vocabulary.surfaces):
        pieces.setdefault(surface, []).append(piece)
    return [list(segmentations(f" {word}".encode(), pieces)) for word in WORDS]


def test_forward_and_backward_sums_cover_all_segmentations(vocabulary, paths):
    weights = log_probabilities(vocabulary)
    counts = np.arange(1, len(WORDS) + 1)
    probs = np.exp(weights)
    expected_counts = np.zeros(len(weights))
    likelihoods = []
    for word_paths, count in zip(paths, counts):
        likelihoods.append(sum(prod(probs[path]) for path in word_paths))
        for path in word_paths:
            np.add.at(
                expected_counts, path, count * prod(probs[path]) / likelihoods[-1]
            )
    lattice = PieceTrie.of(vocabulary).lattice(pa.array(WORDS, pa.binary()))
    assert probs.sum() == pytest.approx(1)
    assert lattice.log_likelihoods(weights) == pytest.approx(
        [log(likelihood) for likelihood in likelihoods]
    )
    assert np.allclose(lattice.expected_uses(weights, counts), expected_counts)


def test_document_score_sums_word_and_end_token_scores(spark, vocabulary, paths):
    docs_df = documents(spark, ["THE\t" + " ".join(WORDS[1:]), None, "x" * 20_000])
    model = SubwordModel.fit(docs_df, vocabulary)
    probs = np.exp(model.weights)
    end_score = log10(probs[vocabulary.end_id])
    words_score = sum(
        log10(sum(prod(probs[path]) for path in word_paths)) for word_paths in paths
    )
    *scores, long_word_score = collect_ordered_values(model.score(docs_df), "score")
    assert (
        scores == pytest.approx([words_score + end_score, end_score])
        and -np.inf < long_word_score < 0
    )


def test_broadcast_matches_join_and_duplicates_are_scored_once(spark, vocabulary):
    texts = [generate_text(n, 200, 100) for n in range(4)]
    model = SubwordModel.fit(documents(spark, texts[:2]), vocabulary)
    docs_df = documents(spark, [*texts, texts[3]], [None, 1, 2, 3, 3])
    joined, broadcast = (
        collect_by_id(model.score(docs_df, common_words=limit)) for limit in (5, 1000)
    )
    assert joined == {doc_id: pytest.approx(row) for doc_id, row in broadcast.items()}
    assert len(joined) == 4


def test_word_model_matches_reference_counts(spark, corpus, corpus_texts):
    tokens = {
        doc_id: [*text.encode().lower().split(), None]
        for doc_id, text in corpus_texts.items()
    }
    held_out = {doc_id for doc_id in tokens if crc32(str(doc_id).encode()) % 10 == 0}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    actual = collect_by_id(lattice_likelihood(spark, corpus))
    total = counts.total()
    for doc_id, doc_tokens in tokens.items():
        baseline_score = sum(
            log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for t in doc_tokens
        )
        expected = [
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        ]
        assert list(actual[doc_id].values())[:6] == [
            *expected,
            pytest.approx(baseline_score, rel=1e-9),
        ]


def test_training_improves_held_out_likelihood(spark, vocabulary, corpus_texts):
    texts = list(corpus_texts.values())
    train_df = documents(spark, texts[:150])
    held_out_df = documents(spark, texts[150:200])
    trained = SubwordModel.fit(train_df, vocabulary)
    untrained = SubwordModel.fit(train_df.limit(0), vocabulary)
    assert np.allclose(untrained.weights, log_probabilities(vocabulary))
    totals = [
        sum(collect_ordered_values(model.score(held_out_df), "score"))
        for model in (trained, untrained)
    ]
    assert totals[0] > 0.8 * totals[1]
    assert untrained.score(train_df.limit(0)).collect() == []
