"""Test alignment against reference Smith-Waterman, and detection of edited benchmark items."""

from itertools import product
from random import Random

import numpy as np

from tallylake.llm import decontamination
from tallylake.llm.decontamination import Decontaminator, smith_waterman
from tallylake.llm.queries import benchmark_leaks
from tests.builders import read_stored_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    collect_ordered_values,
    generate_text,
)


def reference_score(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for i, passage_word in enumerate(passage):
            diagonal = prev_row[i] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[i + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


def brute_force_pairs(texts, items):
    return {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (score := reference_score(item, text.split()))
        >= 2 * max(min(0.4 * len(item), 13), 6)
    }


def collect_matched_pairs(spark, texts, items):
    matches_df = Decontaminator().matches(
        documents(spark, texts), documents(spark, items, id_name="item_id")
    )
    return set(matches_df.select("doc_id", "item_id", "score").collect())


def replace_every_nth_word(step, text):
    return " ".join(word if n % step else "x" for n, word in enumerate(text.split()))


def test_smith_waterman_matches_reference():
    rng = Random(6)
    for _ in range(200):
        item, passage = (rng.choices(range(6), k=rng.randrange(25)) for _ in range(2))
        score, start, end = smith_waterman(np.array(item), np.array(passage))
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


def test_edited_copy_detection_matches_brute_force(spark, at_either_size):
    rng = Random(7)
    items = [generate_text(f"item{n}", 20 + 8 * n, 200) for n in range(5)]
    passages = [
        replace_random_words(item, rng, len(item.split()) // 4) for item in items
    ]
    passages += [item.replace(" w1", " added w1") for item in items]
    passages += [" ".join(items[4].split()[5:end]) for end in (17, 18)]
    passages += [f"{items[0]} {items[1]}", " ".join(sorted(items[3].split())), ""]
    texts = [
        f"{generate_text(n, 80, 200)} {passage} {generate_text(-n, 80, 200)}"
        for n, passage in enumerate(passages)
    ]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (score := reference_score(item, text.split()))
        >= 2 * min(0.4 * len(item), 13)
    }
    reformatted_texts = [text.upper().replace(" ", "” – ") for text in texts]
    matches_df = Decontaminator().matches(
        documents(spark, reformatted_texts), documents(spark, items, id_name="item_id")
    )
    assert set(matches_df.select("doc_id", "item_id", "score").collect()) == expected
    assert {doc_id for doc_id, *_ in expected} == {*range(10), 11, 12}


def test_shared_template_alone_produces_no_candidate_pairs(
    spark, at_either_size, monkeypatch
):
    template = "read the question and pick one answer"
    find_candidates = Decontaminator._leads
    candidates = []

    def capture_candidates(*args):
        candidates_df = find_candidates(*args)
        candidates.extend(candidates_df.select("doc_id", "item_id").collect())
        return candidates_df

    monkeypatch.setattr(Decontaminator, "_leads", capture_candidates)
    items = [
        f"{template} q{n} {generate_text(f'item{n}', 25)} q{n} {template}"
        for n in range(60)
    ]
    texts = [
        f"{generate_text(n, 30)} {template} {generate_text(-n, 30)}" for n in range(60)
    ]
    texts += [items[3], replace_random_words(items[5], Random(8), 6)]
    matches_df = Decontaminator().matches(
        documents(spark, texts), documents(spark, items, id_name="item_id")
    )
    assert (
        set(matches_df.select("doc_id", "item_id").collect())
        == set(candidates)
        == {(60, 3), (61, 5)}
    )


def test_common_phrase_meeting_threshold_matches_all_items_containing_it(spark):
    long_phrase = generate_text("phrase", 15).split()
    short_phrase = generate_text("short", 7).split()
    items = [" ".join([*long_phrase, generate_text(f"item{n}", 30)]) for n in range(20)]
    items += [" ".join([f"q{n}", *short_phrase]) for n in range(20)]
    spans = [
        long_phrase[:13],
        long_phrase[1:14],
        long_phrase[2:],
        long_phrase[3:],
        short_phrase[:6],
        short_phrase[1:],
        short_phrase[2:],
    ]
    texts = [" ".join(span) for span in spans]
    matches_df = Decontaminator().matches(
        documents(spark, texts), documents(spark, items, id_name="item_id")
    )
    expected = {
        *product([0, 1, 2], range(20), [26]),
        *product([4, 5], range(20, 40), [12]),
    }
    assert set(matches_df.select("doc_id", "item_id", "score").collect()) == expected


def test_edited_passage_matches_all_items_sharing_it(spark, at_either_size):
    passages = {count: generate_text(f"passage{count}", 60) for count in (16, 17, 40)}
    items = [
        f"{passage} {generate_text(f'question{count}/{n}', 5 + n)}"
        for count, passage in passages.items()
        for n in range(count)
    ]
    texts = [
        f"{generate_text(n, 400)} {replace_every_nth_word(12, passage)} end"
        for n, passage in passages.items()
    ]
    actual = collect_matched_pairs(spark, [*texts, None, ""], items)
    expected = brute_force_pairs(texts, items)
    assert len(actual) == len(expected) == 16 + 17 + 40
    assert actual == expected


def test_common_phrases_below_threshold_still_seed_candidates(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_SCREEN_WORDS", 700, raising=False)
    monkeypatch.setattr(decontamination, "_SCREEN_CELLS", 500, raising=False)
    prefix = generate_text("opening", 9)
    first = generate_text("first", 8)
    second = generate_text("second", 8)
    items = [f"{prefix} {generate_text(f'own{n}', 30)}" for n in range(20)]
    items += [
        f"{first} slot{n} {second} {generate_text(f'rest{n}', 20)}" for n in range(20)
    ]
    texts = [
        f"{prefix} {replace_every_nth_word(3, generate_text('own4', 30))}",
        f"{first} x {second}",
        prefix,
    ]
    actual = collect_matched_pairs(spark, texts, items)
    expected = brute_force_pairs(texts, items)
    assert len(actual) == len(expected) == 1 + 20
    assert actual == expected


def test_detects_edited_copy_from_any_intact_trigram(spark):
    item = generate_text("item", 40)
    # The second item makes some words in the first more frequent than their neighbours.
    items = [item, " ".join(item.split()[::-4])]

    def edit_around_trigram(start):
        edit_positions = {*range(start - 1, -1, -3), *range(start + 3, 40, 3)}
        return " ".join(
            "x" if n in edit_positions else word for n, word in enumerate(item.split())
        )

    texts = [edit_around_trigram(start) for start in range(38)]
    actual = collect_matched_pairs(spark, texts, items)
    expected = brute_force_pairs(texts, items)
    assert len(actual) == len(expected) == 38
    assert actual == expected


def test_query_flags_verbatim_items_but_not_unrelated_documents(
    spark, corpus, corpus_texts
):
    items = [row["text"] for row in read_stored_rows(corpus, "benchmark")]
    rows_by_id = collect_by_id(benchmark_leaks(spark, corpus))
    assert rows_by_id.keys() == corpus_texts.keys()
    verbatim_ids = {
        n for n, text in corpus_texts.items() if any(item in text for item in items)
    }
    flagged_ids = {n for n, row in rows_by_id.items() if row["contaminated"]}
    assert set() != verbatim_ids <= flagged_ids
    for doc_id in flagged_ids - verbatim_ids:
        assert (
            max(
                reference_score(item.split(), corpus_texts[doc_id].split())
                for item in items
            )
            >= 12
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    item = generate_text("item", 20)
    decontaminator = Decontaminator()
    texts = [item, item, None, "", "w1 w2 w3", item]
    items_df = documents(spark, texts, [1, 1, 2, 3, 4, None], "item_id")
    docs_df = documents(spark, [item, item, item, None, "w1 w2 w3"], [None, 1, 1, 2, 3])
    assert collect_ordered_values(decontaminator.clean(docs_df, items_df), "text") == [
        item,
        None,
        "w1 w2 w3",
    ]
    assert decontaminator.clean(docs_df, items_df.limit(0)).count() == 5
    assert decontaminator.clean(docs_df.limit(0), items_df).isEmpty()
