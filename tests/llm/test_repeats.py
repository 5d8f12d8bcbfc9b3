"""Test repeated substring removal and maximal repeat groups against brute-force references."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from tallylake.llm.frames import Steps
from tallylake.llm.queries import repeated_bytes
from tallylake.llm.repeats import RepeatFinder
from tallylake.session import overriding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    collect_ordered_values,
    generate_text,
)


def removal_masks(texts, width):
    seen = set()
    for text in texts:
        content = (text or "").encode()
        mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                mask[start : start + width] = b"x" * width
            seen.add(content[start : start + width])
        yield bytes(
            byte for byte, is_masked in zip(content, mask) if not is_masked
        ), mask


def maximal_repeats(texts, width):
    """Yield (first doc, first offset, length, count, doc, offset) per maximal repeat occurrence."""
    contents = [(text or "").encode() for text in texts]
    positions = [
        (doc, offset)
        for doc, text in enumerate(contents)
        for offset in range(len(text))
    ]
    while positions:
        groups = defaultdict(list)
        for doc, offset in positions:
            if offset + width <= len(contents[doc]):
                groups[contents[doc][offset : offset + width]].append((doc, offset))
        repeated = [group for group in groups.values() if len(group) > 1]
        for group in repeated:
            left = {
                contents[doc][offset - 1] if offset else (doc,) for doc, offset in group
            }
            right = {
                contents[doc][offset + width : offset + width + 1] or (doc,)
                for doc, offset in group
            }
            if len(left) > 1 and len(right) > 1:
                yield from (
                    (*group[0], width, len(group), *position) for position in group
                )
        positions, width = [
            position for group in repeated for position in group
        ], width + 1


@pytest.fixture(scope="module")
def texts():
    rng, line = Random(2), generate_text("line", 5)
    return [
        line,
        *(
            replace_random_words(
                f"{generate_text(0, 20)} {line} {generate_text(1, 20)}", rng, n % 3
            )
            for n in range(8)
        ),
        *(f"{generate_text(n, 3)} {line} {generate_text(-n, 3)}" for n in range(2, 60)),
        *("".join(rng.choices("ab", [9, 1], k=80)) for _ in range(4)),
        *("é" * 40, "xyz" * 30, "q" * 20, "r" * 21),
        *("0123456789", "abcdefghij", "0123456789abcdefghij"),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(params=["ordinary", "crowded"])
def finder(request, spark):
    if request.param == "ordinary":
        yield RepeatFinder(20)
    else:
        with overriding(spark, {"spark.sql.shuffle.partitions": "40"}):
            yield RepeatFinder(20, common_anchor=4, min_crowd=1)


def test_repeated_bytes_matches_brute_force(spark, corpus, corpus_texts):
    expected = {
        doc_id: (
            doc_id,
            len(mask),
            mask.count(b"x"),
            len(re.findall(b"x+", mask)),
            sha256(deduped).hexdigest(),
        )
        for doc_id, (deduped, mask) in zip(
            corpus_texts, removal_masks(corpus_texts.values(), 100)
        )
    }
    actual = collect_by_id(repeated_bytes(spark, corpus))
    assert {doc_id: tuple(row.values()) for doc_id, row in actual.items()} == expected


def test_matches_can_overlap_but_not_cross_document_boundaries(spark, texts, finder):
    expected = [deduped for deduped, _ in removal_masks(texts, 20)]
    assert (
        collect_ordered_values(finder.remove(documents(spark, texts)), "kept")
        == expected
    )


def test_groups_returns_all_occurrences_of_maximal_repeats(spark, texts, finder):
    actual = finder.groups(documents(spark, texts)).collect()
    assert sorted(actual) == sorted(maximal_repeats(texts, 20))


def test_skewed_cell_is_split_without_exploding_all_windows(spark):
    rng = Random(3)
    line = generate_text("footer", 30)[:70]
    texts = [
        f"{rng.randbytes(50).hex()}{line}{rng.randbytes(50).hex()}" for _ in range(200)
    ]
    docs_df = documents(spark, texts)
    finder = RepeatFinder(min_crowd=20)
    with overriding(spark, {"spark.sql.shuffle.partitions": "40"}), Steps(
        spark
    ) as materializer:
        positions_df, distinct_df = finder._cells(docs_df, materializer)
        assert positions_df.count() < 20 * len(texts)
        assert (
            max(size for _, size in distinct_df.groupBy("cell").count().collect())
            < len(texts) / 4
        )
        actual = collect_ordered_values(finder.remove(docs_df), "kept")
    assert actual == [deduped for deduped, _ in removal_masks(texts, 100)]


def test_null_and_duplicate_ids(spark):
    docs_df = documents(
        spark, ["abcdef", "abcdef", "abcdef", "xabcdef", "uvwxyz"], [None, 1, 1, 2, 2]
    )
    actual = collect_ordered_values(RepeatFinder(5).remove(docs_df), "kept")
    assert actual == [b"abcdef", b"abcdef", b"abcdef", b"uvwxyz", b"x"]


def test_long_single_byte_run_collapses_to_one_byte(spark):
    assert collect_ordered_values(
        RepeatFinder().remove(documents(spark, ["a" * 200_000])), "kept"
    ) == [b"a"]


def test_periodic_text_is_merged_into_blocks_and_matches_brute_force(spark, finder):
    texts = ["x" + "a" * 260 + "y", "a" * 333, "abc" * 250 + "a" * 200, "bca" * 170]
    docs_df = documents(spark, texts)
    assert collect_ordered_values(finder.remove(docs_df), "kept") == [
        deduped for deduped, _ in removal_masks(texts, 20)
    ]
    assert sorted(finder.groups(docs_df).collect()) == sorted(
        maximal_repeats(texts, 20)
    )
    assert len(finder._runs(pa.array(["a" * 100_000])).flatten()) < 100_000 / 25


def test_empty_input(spark):
    assert RepeatFinder().remove(documents(spark, [])).isEmpty()
    assert RepeatFinder().groups(documents(spark, [])).isEmpty()
