"""Five-stage pipeline from raw documents to token ids; each stage reads the previous one's output.

All stages except the last preserve their input columns. The first stage drops texts that are null,
empty or contain no letters; later stages pass them through if run alone. Rows without a `doc_id`
are never flagged as duplicates or benchmark leaks, identical rows are kept or dropped together,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.credentials import SecretScanner
from tallylake.llm.decontamination import Decontaminator
from tallylake.llm.jaccard import JaccardJoin
from tallylake.llm.language import CrossParser
from tallylake.llm.pieces import encode
from tallylake.llm.queries import load_benchmark, load_documents
from tallylake.llm.vocabulary import Vocabulary
from tallylake.sources.scratch import Scratch, stored

MIN_LANGUAGE_SCORE = 0.5
# Above 8 bits per byte, the parse costs more than the raw text, so the language is not a match.
MAX_LANGUAGE_ENTROPY = 8.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a learned language with a score above all others combined."""
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    identified_df = CrossParser.fit(docs).identify(nested_df)
    is_known = (F.col("score") > MIN_LANGUAGE_SCORE) & (
        F.col("entropy") <= MAX_LANGUAGE_ENTROPY
    )
    return identified_df.filter(is_known).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin(shingle_words=5, percent=80).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark test item."""
    return Decontaminator().clean(docs, load_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every secret and its linked parts, then recompute `n_chars`."""
    redacted_df = SecretScanner().redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with merge dropout, and verify that its token ids decode to its text."""
    encoded_df = encode(docs, Vocabulary.load(), verify=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to a dataset's documents, materializing each stage's output."""
    docs = load_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
