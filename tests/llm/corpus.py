"""Builders for small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import collect_dicts

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score size shard slot count cell start end kept removed secrets licenses token_ids n_tokens "
    "component_id set_id item_id word key row found group part rank text_hash odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "one",
    "?! 123",
    "Ação é ótima 東京 😀 \x00 ▁x",
    "same words here\nsame words here\n\nsame words here",
    "same words here\nsame words here\n\nsame words here",
]


def words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(seed: object, word_count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(Random(str(seed)), word_count, vocabulary))


def replace_random_words(text: str, rng: Random, count: int) -> str:
    """Return the text with `count` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = f"x{rng.randrange(40)}"
    return " ".join(tokens)


def documents(spark, texts, ids=None, id_name="doc_id", **columns) -> DataFrame:
    """Build a three-partition DataFrame of texts that includes all `CONFLICTING_COLUMN_NAMES`.

    IDs are sequential from 0 unless `ids` is given.
    """
    arrays = {
        **dict.fromkeys(
            CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(texts), pa.string())
        ),
        id_name: pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def collect_ordered_values(df: DataFrame, column: str) -> list:
    """Collect a column's values ordered by `doc_id`, nulls first."""
    rows = collect_dicts(df.select("doc_id", column))
    rows.sort(
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            str(row[column]),
        )
    )
    return [row[column] for row in rows]


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_dicts(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
