"""Test vectorized text operations against pure-Python references."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import texts as tx

TEXT_BATCHES = st.lists(
    st.none() | st.text("ab \n\x00é", max_size=40), min_size=1, max_size=5
)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@given(TEXT_BATCHES)
@settings(deadline=None, database=None)
def test_word_and_ngram_hashes_match_iff_values_are_equal(batch):
    texts = tx.Texts.of(pa.array(["sliced off", *batch], pa.string())[1:])
    spans = texts.runs()
    tokenized = [(text or "").encode().split() for text in batch]
    words = [word for row in tokenized for word in row]
    assert texts.cut(spans.starts, spans.ends).to_pylist() == words
    assert_one_to_one(words, texts.hashes(spans))
    ngrams = [
        tuple(row[i : i + 3])
        for row in tokenized
        if row
        for i in range(max(len(row) - 2, 1))
    ]
    assert_one_to_one(
        ngrams,
        tx.hash_ngrams(texts.hashes(spans), spans.offsets, 3, keep_short=True)[0],
    )


@given(st.text("ab", max_size=120), st.integers(1, 50))
@settings(deadline=None, database=None)
def test_window_hashes_match_iff_windows_are_equal(text, width):
    windows = [text[i : i + width] for i in range(len(text) - width + 1)]
    assert_one_to_one(windows, tx.Texts.of(pa.array([text])).window_hashes(width))
