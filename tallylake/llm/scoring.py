"""Document likelihood under a unigram model of subword pieces, summed over all segmentations.

Pieces never cross word boundaries, so a document's probability is the product of its word and
end-token probabilities. The corpus is therefore aggregated to word counts first. The most frequent
words are scored once and broadcast; only the remaining words are scored on the lattice where they
occur and joined with their counts. This also keeps hot keys out of the join.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm import texts as tx
from tallylake.llm.frames import (
    CHUNK_BYTES,
    Steps,
    chunked_udf,
    split_into_chunks,
    map_batches,
    text_hash,
)
from tallylake.llm.lattice import PieceTrie, log_probabilities
from tallylake.llm.vocabulary import Vocabulary
from tallylake.sources.scratch import stored

# Additive smoothing constant for the baseline word model.
SMOOTHING = 0.1

_MAX_COMMON_WORD_BYTES = 64
_COUNT_BATCH_BYTES = 2**25
_LATTICE_BYTES = 2**16


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model holding subword piece weights and the training word counts.

    Words are delimited by ASCII whitespace, with ASCII letters lowercased. A document's tokens
    are its words plus an end token, so a null or empty text has one token.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary: Vocabulary,
        n_iterations: int = 1,
        prior_strength: float = 10_000,
    ) -> "SubwordModel":
        """Count words in all rows, including duplicates, and adapt the vocabulary's scores with EM.

        The set of pieces is fixed. Each iteration adds the expected piece counts in the training
        text to `prior_strength` pseudocounts, distributed by the vocabulary's own probabilities.
        With no iterations or no rows, the vocabulary's scores are used unchanged.
        """
        partial_counts = map_batches(
            documents.select("text"), _count_words, "word binary, count long"
        )
        counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        counts = Steps(documents.sparkSession).store(counts)
        n_documents = documents.count()
        n_words, n_distinct = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        trie = PieceTrie.of(vocabulary)
        log_prior = log_probabilities(vocabulary)
        weights = log_prior
        for _ in range(n_iterations):
            piece_counts = prior_strength * np.exp(
                log_prior
            ) + _compute_expected_counts(counts, trie, weights)
            piece_counts[vocabulary.end_id] += n_documents
            weights = np.log(
                piece_counts / piece_counts.sum(),
                out=log_prior.copy(),
                where=piece_counts > 0,
            )
        n_distinct += n_documents > 0
        return cls(
            vocabulary, weights, counts, n_documents, n_words + n_documents, n_distinct
        )

    def score(self, documents: DataFrame, common_words: int = 2**18) -> DataFrame:
        """Score documents, returning one row per distinct `doc_id` and text, including nulls.

        `score` is the text's log10 probability. `base_score` is the same under a baseline word model
        with additive smoothing. `n_known` counts how many of the `n_tokens` were seen in training.
        At most `common_words` short words are broadcast; this limit does not affect the result.
        """
        key = F.struct("doc_id", text_hash()).alias("key")
        scanned = documents.select(
            key, self._scanner(common_words)("text").alias("found")
        )
        with Steps(documents.sparkSession) as materializer:
            return stored(
                self._completed(materializer.store(scanned.select("key", "found.*")))
            )

    def _completed(self, scanned: DataFrame) -> DataFrame:
        """Join each document's rare words to their counts to complete the baseline metrics."""
        # Both sides are plain scans, so AQE can handle skew from words frequent only outside training.
        rare_stats = (
            scanned.select("key", F.explode("rare").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("key")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("rare_gain"),
            )
        )
        agg_exprs = (
            F.max(name).alias(name) for name in ("n_tokens", "known", "gain", "score")
        )
        distinct = scanned.groupBy("key").agg(F.count("*").alias("copies"), *agg_exprs)
        n_known = F.col("known") + F.zeroifnull("rare_known") / F.col("copies")
        gain = F.col("gain") + F.zeroifnull("rare_gain") / F.col("copies")
        oov_log_prob = log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        return distinct.join(rare_stats, "key", "left").select(
            "key.doc_id",
            "n_tokens",
            n_known.cast("long").alias("n_known"),
            (F.col("n_tokens") * oov_log_prob + gain).alias("base_score"),
            "score",
        )

    def _scanner(self, common_words: int) -> Callable[..., Column]:
        """Build a UDF that scores a text and lists its `rare` words, those not in the broadcast lookup.

        `known` and `gain` cover the remaining tokens. A token's gain is its log10 probability ratio
        to an out-of-vocabulary token under the baseline word model.
        """
        trie = PieceTrie.of(self.vocabulary)
        weights = self.weights
        end_score = weights[self.vocabulary.end_id]
        end_count = self.n_documents

        def hash_and_score_words(words: pa.Array) -> pa.Array:
            texts = tx.Texts.of(words)
            log_likelihoods = trie.lattice(words).log_likelihoods(weights)
            return tx.to_struct_array(
                hash=texts.hashes(texts.runs()).view(np.int64), score=log_likelihoods
            )

        short_words = self.word_counts.filter(
            F.length("word") <= _MAX_COMMON_WORD_BYTES
        )
        scored_word = chunked_udf(
            hash_and_score_words, "hash long, score double", _LATTICE_BYTES
        )("word")
        lookup = short_words.filter(
            F.col("count") >= _find_count_threshold(short_words, common_words)
        )
        lookup = (
            lookup.select(scored_word.alias("word"), "count")
            .select("word.*", "count")
            .toArrow()
        )
        hashes, scores, counts = (column.to_numpy() for column in lookup.columns)
        gains = np.log10(1 + counts / SMOOTHING)
        broadcast_lookup = short_words.sparkSession.sparkContext.broadcast(
            (pd.Index(hashes), np.append(scores, 0.0), np.append(gains, 0.0))
        )

        def score_texts(text: pa.Array) -> pa.Array:
            index, common_scores, common_gains = broadcast_lookup.value
            texts = tx.Texts.of(pc.ascii_lower(text))
            words = texts.runs()
            lookup_indices = index.get_indexer(texts.hashes(words).view(np.int64))
            rare_indices = np.flatnonzero(lookup_indices < 0)
            rare_words = texts.cut(words.starts[rare_indices], words.ends[rare_indices])
            encoded = rare_words.dictionary_encode()
            log_likelihoods = common_scores[lookup_indices]
            lattice = trie.lattice(encoded.dictionary)
            log_likelihoods[rare_indices] = lattice.log_likelihoods(weights)[
                encoded.indices.to_numpy()
            ]
            return tx.to_struct_array(
                n_tokens=np.diff(words.offsets) + 1,
                known=tx.sums(lookup_indices >= 0, words.offsets) + (end_count > 0),
                gain=tx.sums(common_gains[lookup_indices], words.offsets)
                + log10(1 + end_count / SMOOTHING),
                score=(tx.sums(log_likelihoods, words.offsets) + end_score)
                / np.log(10),
                rare=tx.to_list_array(
                    rare_words, np.searchsorted(rare_indices, words.offsets)
                ),
            )

        schema = (
            "n_tokens long, known long, gain double, score double, rare array<binary>"
        )
        return chunked_udf(score_texts, schema)


def _find_count_threshold(word_counts: DataFrame, max_words: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most `max_words` words."""
    histogram = (
        word_counts.groupBy(F.length(F.bin("count"))).agg(F.count("*")).collect()
    )
    for bit_length, n_words in sorted(histogram, reverse=True):
        max_words -= n_words
        if max_words < 0:
            return 2**bit_length
    return 1


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, flushing the buffer when full to bound memory use."""

    def merge_counts(partial_counts: list[pa.Array]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table(
            {"word": totals["values"], "count": totals["counts_sum"]}
        ).to_batches()

    buffer, buffer_bytes = [], 0
    for batch in batches:
        for chunk in split_into_chunks(batch["text"], 4 * CHUNK_BYTES):
            texts = tx.Texts.of(pc.ascii_lower(batch["text"][chunk]))
            words = texts.runs()
            buffer.append(texts.cut(words.starts, words.ends).value_counts())
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes > _COUNT_BATCH_BYTES:
                yield from merge_counts(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield from merge_counts(buffer)


def _compute_expected_counts(
    word_counts: DataFrame, trie: PieceTrie, weights: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece across all counted words (the E-step)."""

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(weights))
        for batch in batches:
            for chunk in split_into_chunks(batch["word"], _LATTICE_BYTES):
                lattice = trie.lattice(batch["word"][chunk])
                piece_counts += lattice.expected_uses(
                    weights, batch["count"][chunk].to_numpy()
                )
        nonzero_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": nonzero_ids, "uses": piece_counts[nonzero_ids]})

    partial_counts = map_batches(word_counts, count_pieces, "piece long, uses double")
    piece_ids, piece_counts = (
        partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    return np.bincount(piece_ids.to_numpy(), piece_counts.to_numpy(), len(weights))
