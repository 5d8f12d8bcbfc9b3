"""Queries that run the training-data operators on a dataset's `documents` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.credentials import SecretScanner
from tallylake.llm.decontamination import Decontaminator
from tallylake.llm.jaccard import JaccardJoin
from tallylake.llm.language import CrossParser
from tallylake.llm.licenses import LicenseScanner
from tallylake.llm.pieces import encode
from tallylake.llm.quality import assess
from tallylake.llm.repeats import RepeatFinder
from tallylake.llm.scoring import SubwordModel
from tallylake.llm.sharding import assign_shards
from tallylake.llm.vocabulary import Vocabulary
from tallylake.sources.dataset import table_path

_STANDALONE_SECRET_KINDS = ("assign", "access", "hex")


def load_documents(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the dataset's training documents."""
    return spark.read.parquet(table_path(dataset, "documents"))


def load_benchmark(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the dataset's benchmark items."""
    return spark.read.parquet(table_path(dataset, "benchmark"))


def jaccard_components(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(shingle_words=4, percent=85).components(
        load_documents(spark, dataset)
    )


def dropout_tokens(spark: SparkSession, dataset: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and verify the round trip."""
    encoded = encode(load_documents(spark, dataset), Vocabulary.load(), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def quality_posterior(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each document's metrics and quality. Very short or repetitive ones are never kept."""
    fails_baseline = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return assess(load_documents(spark, dataset)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_baseline.alias("base_failed"),
        (~fails_baseline & F.col("is_good")).alias("kept"),
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def language_by_cross_parsing(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = load_documents(spark, dataset).select("doc_id", "text", "lang")
    held_out = _assign_fold(3) == 1
    predictions = CrossParser.fit(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def linked_secrets(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the standalone ones."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    credentials = F.array_distinct(F.array_compact("secrets.credential"))
    scanned = SecretScanner().scan(load_documents(spark, dataset))
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in _STANDALONE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*_STANDALONE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(credentials).cast("long").alias("n_credentials"),
    )


def license_notices(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's licences, with the location and wording differences of each notice."""
    license_names = F.array_sort(F.array_distinct("licenses.license"))
    scanned = LicenseScanner().scan(load_documents(spark, dataset))
    return scanned.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_notices"),
        F.array_join(license_names, ",").alias("licenses"),
        F.col("licenses").alias("notices"),
    )


def benchmark_leaks(spark: SparkSession, dataset: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and list the alignment of each match."""
    documents = load_documents(spark, dataset)
    matches = Decontaminator().matches(documents, load_benchmark(spark, dataset))
    alignment = F.struct("item_id", "score", "similarity", "start_word", "end_word")
    leaks = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(alignment)).alias("found")
    )
    alignments = F.coalesce("found", F.array())
    joined = documents.select("doc_id").join(leaks, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.col("found").isNotNull().alias("contaminated"),
        F.size(alignments).cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("found.similarity")).alias("similarity"),
        alignments.alias("alignments"),
    )


def lattice_likelihood(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 90% of the documents."""
    documents = load_documents(spark, dataset)
    held_out = _assign_fold(10) == 0
    model = SubwordModel.fit(documents.filter(~held_out), Vocabulary.load())
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_bytes(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarise each document after removing substrings of 100 bytes or more that occurred earlier."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    deduplicated = RepeatFinder(min_bytes=100).remove(load_documents(spark, dataset))
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts adjacent."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    digests = load_documents(spark, dataset).select(
        "doc_id",
        (F.length(content) + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    return assign_shards(digests, 8, F.col("size"), F.col("digest")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
