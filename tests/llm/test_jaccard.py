"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tallylake.llm.jaccard import JaccardJoin
from tallylake.llm.queries import jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    collect_ordered_values,
    generate_text,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_edges(texts, shingle_size, threshold_pct):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def components(ids, edges):
    labels = {doc_id: doc_id for doc_id in ids}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return labels


@pytest.fixture(scope="module")
def families():
    """Build near-duplicates around the threshold, a transitive chain and texts sharing a passage."""
    rng = Random(1)
    passage = generate_text("passage", 40)
    texts = [
        replace_random_words(generate_text(n % 2, 120), rng, rng.randrange(5))
        for n in range(120)
    ]
    texts += [f"{passage} {generate_text(n, n % 9)}" for n in range(30)]
    texts += [generate_text(n, 12, vocabulary=2) for n in range(30)]
    texts += [
        " ".join(generate_text("chain", 200).split()[n : n + 60])
        for n in range(0, 140, 5)
    ]
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS]


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    labels = components(corpus_texts, brute_force_edges(corpus_texts, 4, 85))
    rows_by_id = collect_by_id(jaccard_components(spark, corpus))
    assert {
        n: (row["n_shingles"], row["component_id"]) for n, row in rows_by_id.items()
    } == {n: (len(shingles(text, 4)), labels[n]) for n, text in corpus_texts.items()}


def test_small_blocks_preserve_connected_components(spark, families, as_if_huge):
    join = JaccardJoin(3, 80, block_sets=6)
    texts = dict(enumerate(families))
    expected = components(texts, brute_force_edges(texts, 3, 80))
    assert collect_ordered_values(
        join.components(documents(spark, families)), "component_id"
    ) == [*expected.values()]


def test_edges_and_degrees_match_brute_force(spark, families):
    pairs_df, members = JaccardJoin(3, 80, block_sets=20).links(
        documents(spark, families)
    )
    edges, members = brute_force_edges(dict(enumerate(families)), 3, 80), collect_by_id(
        members
    )
    set_edges = {frozenset(members[node]["set_id"] for node in edge) for edge in edges}
    assert sorted(pairs_df.collect()) == sorted(
        (max(p), min(p)) for p in set_edges if len(p) == 2
    )
    assert all(
        row["n_links"] == sum(n in edge for edge in edges) for n, row in members.items()
    )


def test_deduplicate_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    def make_text(word_count, prefix):
        return " ".join(f"{prefix}{n}" for n in range(word_count))

    texts = [
        make_text(20, "a"),
        make_text(17, "a"),
        make_text(20, "b"),
        make_text(16, "b"),
    ]
    docs_df = documents(
        spark, [*texts, *texts[:3], "short"], [0, 1, 2, 3, None, 1, 2, 2]
    )
    deduped_df = JaccardJoin(shingle_words=1, percent=85).deduplicate(docs_df)
    assert (
        collect_ordered_values(deduped_df, "score") == ["extra"] * 6
        and deduped_df.columns == docs_df.columns
    )
    assert {row.doc_id for row in deduped_df.collect()} == {None, 0, 2, 3}


def test_candidates_require_prefix_overlap_in_every_ordering():
    tile = dict.fromkeys(["n_shingles", "block", "low_block", "high_block"], [9, 9, 9])
    tile |= {"prefix_0": [[1], [1], [1]], "prefix_1": [[2], [3], [2]]}
    candidates = JaccardJoin(orders=2)._candidates(pa.record_batch(tile))
    assert list(zip(*candidates.nonzero())) == [(0, 2)]


def test_handles_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()
