"""Document quality scoring with weak supervision.

Heuristic rules act as labeling functions that vote good, vote bad or abstain. No ground-truth
labels are needed: expectation-maximisation (EM) estimates each rule's class-conditional vote
probabilities from the agreement between rules (Dawid and Skene, 1979). The score is the posterior
probability that a document is good, so one failed rule does not necessarily reject it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm import texts as tx
from tallylake.llm.frames import chunked_udf
from tallylake.sources.scratch import stored

BAD, ABSTAIN, GOOD = -1, 0, 1
# The model is fitted on vote pattern counts, and there are at most 3**MAX_RULES patterns.
MAX_RULES = 12
REPEAT_WINDOW = 8

_BYTE_COUNTS = {
    "n_symbols": tx.byte_class(b"#*$%&|<>"),
    "n_exclamations": tx.byte_class(b"!"),
    "n_stops": tx.byte_class(b".?"),
    "n_upper": tx.byte_class(bytes(range(ord("A"), ord("Z") + 1))),
    "n_lower": tx.byte_class(bytes(range(ord("a"), ord("z") + 1))),
    "word_chars": tx.NON_WHITESPACE & ~tx.byte_class(bytes(range(0x80, 0xC0))),
}
QUALITY_METRICS = (
    "n_words",
    "n_distinct_words",
    "n_letter_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_COUNTS,
)


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates over `QUALITY_METRICS`. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> Column:
        """The rule's vote for a row of metrics."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("length", "n_words < 20 OR n_words > 100000", "n_words >= 25"),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3.5 * n_words AND 7.5 * n_words",
        "word_chars BETWEEN 4 * n_words AND 6.5 * n_words",
    ),
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    QualityRule(
        "marks",
        "n_symbols + n_exclamations > 0.1 * word_chars",
        "n_symbols + n_exclamations < 0.03 * word_chars",
    ),
    QualityRule(
        "letter_words",
        "n_letter_words < 0.8 * n_words",
        "n_letter_words > 0.95 * n_words",
    ),
    QualityRule("capitals", "n_upper > n_lower", "n_upper < 0.1 * n_lower"),
    QualityRule("sentences", "n_words > 60 * (n_stops + 1)", "n_words < 40 * n_stops"),
    QualityRule(
        "variety",
        "n_distinct_words < least(0.3 * n_words, 2 * sqrt(n_words))",
        "n_distinct_words > least(0.6 * n_words, 5 * sqrt(n_words))",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior for good documents, and vote probabilities indexed by class, rule and vote."""

    rules: Sequence[QualityRule]
    prior: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        metrics: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        max_iterations: int = 500,
    ) -> "LabelModel":
        """Fit the model with EM on the votes for all rows, aggregated to pattern counts in Spark."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules")
        patterns = metrics.groupBy(
            *(rule.vote.alias(rule.name) for rule in rules)
        ).count()
        table = np.array(sorted(patterns.collect()), np.int64).reshape(
            -1, len(rules) + 1
        )
        one_hot_votes = np.eye(3)[table[:, :-1] - BAD]
        counts = table[:, -1]
        # Initialise patterns with no bad vote as good, to fix the class order (avoid label switching).
        p_good = (table[:, :-1] != BAD).all(axis=1).astype(float)
        for _ in range(max_iterations):
            model = cls._most_likely(
                rules, one_hot_votes, np.array([1 - p_good, p_good]) * counts
            )
            log_odds = model._prior_odds + np.einsum(
                "prv,rv->p", one_hot_votes, model._weights
            )
            p_good, prev_p_good = 1 / (1 + np.exp(-log_odds)), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    @classmethod
    def _most_likely(
        cls,
        rules: Sequence[QualityRule],
        one_hot_votes: np.ndarray,
        class_counts: np.ndarray,
    ) -> "LabelModel":
        """Run the M-step on expected class counts, with pseudocounts that favour correct votes."""
        pseudocounts = np.array([[[2, 1, 1]], [[0.1, 1, 2.9]]])
        vote_counts = (
            np.einsum("cp,prv->crv", class_counts, one_hot_votes) + pseudocounts
        )
        prior = (class_counts[1].sum() + 1) / (class_counts.sum() + 2)
        return cls(rules, prior, vote_counts / vote_counts.sum(axis=2, keepdims=True))

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint_bad, joint_good = (
            self.chances * np.array([1 - self.prior, self.prior])[:, None, None]
        )
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    @property
    def posterior(self) -> Column:
        """The posterior probability that a document is good, given its metrics."""
        log_odds = F.lit(self._prior_odds)
        for rule, weights in zip(self.rules, self._weights):
            log_odds += F.lit(weights.tolist())[rule.vote - BAD]
        return 1 / (1 + F.exp(-log_odds))

    @property
    def _prior_odds(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))

    @property
    def _weights(self) -> np.ndarray:
        return np.log(self.chances[1] / self.chances[0])


def measure(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `QUALITY_METRICS` of each row. Metrics are 0 for null or blank text.

    Words are delimited by ASCII whitespace. `n_lines` counts non-blank lines, and `n_dup_lines`
    counts those that duplicate an earlier line. `n_repeat_words` counts the words covered by
    n-grams of `REPEAT_WINDOW` words that occur at least twice in the text.
    """
    metrics_udf = chunked_udf(
        _measure, ", ".join(f"{name} long" for name in QUALITY_METRICS)
    )
    return documents.select("doc_id", metrics_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def assess(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's metrics, `objections` (the rules that vote bad), `quality` and `is_good`.

    All rows, including duplicates, are used for fitting and returned. Blank text is never good.
    """
    metrics = stored(measure(documents))
    failed_rules = (F.when(rule.vote == BAD, rule.name) for rule in rules)
    return metrics.select(
        "*",
        F.array_compact(F.array(*failed_rules)).alias("objections"),
        LabelModel.fit(metrics, rules).posterior.alias("quality"),
    ).withColumn(
        "is_good", (F.col("quality") >= min_probability) & (F.col("n_words") > 0)
    )


def _measure(text: pa.Array) -> pa.Array:
    texts = tx.Texts.of(text)
    words = texts.runs()
    lines = texts.runs(~tx.byte_class(b"\n"))
    hashes = texts.hashes(words)
    nonblank_lines = np.flatnonzero(
        np.diff(np.searchsorted(words.starts, lines.ends), prepend=0)
    )
    line_offsets = np.searchsorted(nonblank_lines, lines.offsets)
    _, distinct_line_offsets = tx.sorted_unique_per_list(
        texts.hashes(lines)[nonblank_lines], line_offsets
    )
    has_letter = np.logical_or.reduceat(tx.LETTER.take(texts.data), words.starts)
    byte_counts = np.bincount(
        tx.offsets_to_parent_indices(texts.offsets) * 256 + texts.data,
        minlength=256 * len(text),
    )
    histograms = byte_counts.reshape(-1, 256)
    return tx.to_struct_array(
        n_words=np.diff(words.offsets),
        n_distinct_words=np.diff(tx.sorted_unique_per_list(hashes, words.offsets)[1]),
        n_letter_words=tx.sums(has_letter, words.offsets),
        n_repeat_words=_count_repeated_words(hashes, words.offsets),
        n_lines=np.diff(line_offsets),
        n_dup_lines=np.diff(line_offsets - distinct_line_offsets),
        **{
            name: histograms[:, byte_mask].sum(axis=1)
            for name, byte_mask in _BYTE_COUNTS.items()
        },
    )


def _count_repeated_words(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ngram_hashes, ngram_offsets = tx.hash_ngrams(word_hashes, offsets, REPEAT_WINDOW)
    rows = tx.offsets_to_parent_indices(ngram_offsets)
    codes = (
        pa.array(ngram_hashes + rows.view(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    ngram_starts = repeated + (offsets - ngram_offsets)[rows[repeated]]
    is_covered = np.zeros(len(word_hashes), bool)
    is_covered[ngram_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return tx.sums(is_covered, offsets)
