"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases found in a language's reference text, using a
suffix automaton that needs one table lookup per byte. Each phrase costs the logarithm of the
reference length, and the language with the lowest total cost is predicted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm import texts as tx
from tallylake.llm.frames import chunked_udf, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_MODEL_BYTES = 2**29
# A phrase may be a single unknown byte. A cost below 8 bits would favour very short references.
MIN_PHRASE_BITS = 8
# Segment size in bytes for vectorised parsing. Does not affect the results.
SEGMENT_LENGTH = 256


@dataclass(frozen=True)
class CrossParser:
    """Language classifier that stores all automata in one transition table, `moves`.

    The table has a row per state. Each entry is twice the offset of the next state's row, plus 1
    if the transition starts a new phrase. `symbols` maps each byte to its column, and
    `phrase_bits` holds the cost of a phrase for each language.
    """

    languages: Sequence[str]
    symbols: np.ndarray
    moves: np.ndarray
    starts: np.ndarray
    phrase_bits: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_rows: int = 256,
        reference_chars: int = 2**15,
    ) -> "CrossParser":
        """Fit on rows with non-null `text` and a known `lang`. With none, the model is empty.

        About `sample_rows` rows are sampled per language by hashing `doc_id` and `text`. Excerpts
        from the middle of those texts total about `reference_chars` characters per language.
        """
        valid_df = labelled_df.filter(
            F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED)
        )
        lang_counts = (
            valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        if not lang_counts:
            return cls.of({})
        n_rows = F.create_map(*(F.lit(value) for row in lang_counts for value in row))[
            F.col("lang")
        ]
        width = F.ceil(reference_chars / F.least(n_rows, F.lit(sample_rows))).cast(
            "int"
        )
        start = F.greatest((F.length("text") - width) / 2, F.lit(0)).cast("int") + 1
        # Scale the uniform hash by the language's row count, so about `n` keys fall below `n`.
        sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**52)) / 2**52 * n_rows
        candidates_df = valid_df.filter(sample_key < 2 * sample_rows)
        sample_df = candidates_df.select(
            sample_key, "lang", F.substring("text", start, width)
        )
        sample_df = sample_df.toDF("draw", "lang", "excerpt").orderBy(
            "draw", "lang", "excerpt"
        )
        excerpts: dict[str, dict[str, None]] = {}
        for _, lang, excerpt in sample_df.limit(
            sample_rows * len(lang_counts)
        ).collect():
            excerpts.setdefault(lang, {})[excerpt] = None
        return cls.of(
            {lang: " ".join(lang_excerpts) for lang, lang_excerpts in excerpts.items()}
        )

    @classmethod
    def of(cls, references: Mapping[str, str]) -> "CrossParser":
        """Build an automaton from each language's reference text, skipping any with no letters."""
        languages = sorted(
            lang for lang, text in references.items() if any(map(str.isalpha, text))
        )
        texts = _normalise_text(
            pa.array([references[lang] for lang in languages], pa.string())
        )
        alphabet = np.unique(texts.data)
        symbols = np.zeros(256, np.uint8)
        width = len(alphabet) + 1
        symbols[alphabet] = np.arange(1, width)
        if 2 * (len(texts.data) + len(languages)) * width * 4 > MAX_MODEL_BYTES:
            raise ValueError(
                "the automata are too large to broadcast; use shorter references"
            )
        tables, starts = [np.zeros(0, np.int32)], []
        for start, end in zip(texts.offsets, texts.offsets[1:]):
            table_offset = sum(map(len, tables))
            transitions = _build_transition_table(
                symbols[texts.data[start:end]].tolist(), width
            )
            tables.append(transitions + 2 * table_offset)
            starts.append(table_offset + len(transitions) - width)
        bits = np.maximum(np.log2(np.diff(texts.offsets) + 1), MIN_PHRASE_BITS)
        return cls(
            languages, symbols, np.concatenate(tables), np.array(starts, np.int32), bits
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `entropy` columns, computed independently for each text.

        `score` is the softmax probability of the predicted language, with costs measured in
        phrases. Ties are broken by language name. A language is predicted even if none fits well;
        a poor fit shows in `entropy`, the bits per byte of the best parse. Texts that are null or
        have no letters get `und`, score 0 and null entropy, as do all texts if the model is empty.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def cross_parse(text: pa.Array) -> pa.Array:
            return broadcast_model.value._predict(text)

        schema = "lang_pred string, score double, entropy double"
        return with_struct_fields(
            documents, chunked_udf(cross_parse, schema, size=2**20)("text")
        )

    def phrases(self, text: pa.Array) -> np.ndarray:
        """Count the phrases in the greedy parse of each full text, per language."""
        return self._phrases(_normalise_text(text))

    def _phrases(self, texts: tx.Texts) -> np.ndarray:
        symbols = self.symbols.take(texts.data)
        lengths = np.diff(texts.offsets)
        segment_offsets = tx.counts_to_offsets(-(-lengths // SEGMENT_LENGTH))
        padded = np.zeros(segment_offsets[-1] * SEGMENT_LENGTH, np.uint8)
        padded[tx.ranges(segment_offsets[:-1] * SEGMENT_LENGTH, lengths)] = symbols
        steps = padded.reshape(-1, SEGMENT_LENGTH).T.astype(np.int32, order="C")
        rows = tx.offsets_to_parent_indices(segment_offsets)
        states = np.repeat(self.starts[:, None], segment_offsets[-1], axis=1)
        counts = np.zeros_like(states)
        for step in steps:
            transitions = self.moves.take(states + step)
            counts += transitions & 1
            states = transitions >> 1
        unconverged = self._join_stretches(steps, rows, states, counts)
        # The padding symbol is not in any reference, so each padding byte was counted as a phrase.
        padding = np.diff(segment_offsets) * SEGMENT_LENGTH - lengths
        totals = np.array([tx.sums(row, segment_offsets) - padding for row in counts])
        for language, row in unconverged:
            start, end = texts.offsets[row : row + 2]
            totals[language, row] = self._parse_through(symbols[start:end], language)
        return totals

    def _join_stretches(
        self,
        steps: np.ndarray,
        rows: np.ndarray,
        end_states: np.ndarray,
        counts: np.ndarray,
    ) -> set[tuple[int, int]]:
        """Correct `counts` in place for mid-text segments that were parsed from the start state.

        Each segment is reparsed from the previous segment's end state until the two parses
        converge, usually within a few phrases. Returns the (language, row) pairs with a segment
        that did not converge.
        """
        is_continuation = np.diff(rows, prepend=-1) == 0
        language, segment = np.broadcast_to(is_continuation, counts.shape).nonzero()
        states = np.array([self.starts[language], end_states[language, segment - 1]])
        for step in steps:
            assumed, actual = transitions = self.moves.take(states + step[segment])
            counts[language, segment] += (actual & 1) - (assumed & 1)
            active = np.flatnonzero(assumed >> 1 != actual >> 1)
            language = language[active]
            segment = segment[active]
            states = transitions[:, active] >> 1
        return set(zip(language.tolist(), rows[segment].tolist()))

    def _parse_through(self, symbols: np.ndarray, language: int) -> int:
        """Count phrases sequentially. Fallback for periodic texts whose parses do not converge."""
        transitions = memoryview(self.moves)
        state = int(self.starts[language])
        count = 0
        for symbol in symbols.tobytes():
            transition = transitions[state + symbol]
            state = transition >> 1
            count = count + (transition & 1)
        return count

    def _predict(self, text: pa.Array) -> pa.Array:
        labels = np.full(len(text), UNDETERMINED, object)
        scores = np.zeros(len(text))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(text, r"\pL").fill_null(False)
        )
        entropy = np.ma.masked_all(len(text))
        if self.languages:
            texts = _normalise_text(text)
            bits = self._phrases(texts).T[valid_rows] * self.phrase_bits
            costs = bits / self.phrase_bits.mean()
            labels[valid_rows] = np.array(self.languages, object)[costs.argmin(axis=1)]
            scores[valid_rows] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
            entropy[valid_rows] = bits.min(axis=1) / np.diff(texts.offsets)[valid_rows]
        return tx.to_struct_array(
            lang_pred=pa.array(labels, pa.string()),
            score=scores,
            entropy=pa.array(entropy),
        )


def _normalise_text(text: pa.Array) -> tx.Texts:
    """Lowercase each text, strip leading non-letters and collapse other runs of them to a space."""
    texts = tx.Texts.of(pc.utf8_lower(text))
    is_letter = tx.LETTER.take(texts.data)
    follows_letter = np.append(False, is_letter)
    follows_letter[texts.offsets] = False
    keep_indices = np.flatnonzero(is_letter | follows_letter[:-1])
    normalised = np.where(is_letter, texts.data, np.uint8(ord(" ")))
    return tx.Texts(
        normalised[keep_indices], np.searchsorted(keep_indices, texts.offsets)
    )


def _build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions. Every substring is a path from state 0."""
    edges: list[dict[int, int]] = [{}]
    links, depths, last = [-1], [0], 0

    def add_state(depth: int, link: int, transitions: dict[int, int]) -> int:
        edges.append(transitions)
        links.append(link)
        depths.append(depth)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state(depths[last] + 1, 0, {})
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = edges[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = add_state(depths[state] + 1, links[target], dict(edges[target]))
            links[target] = links[last] = clone
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = links[state]
    return edges


def _build_transition_table(symbols: Sequence[int], width: int) -> np.ndarray:
    """Build a flat transition table where a symbol that cannot extend a phrase starts a new one.

    The last row is the start state, which is also entered after an unknown symbol.
    """
    edges = _build_suffix_automaton(symbols)
    start_state = len(edges)
    targets = np.full((start_state + 1, width), start_state, np.int32)
    for state, transitions in enumerate(edges):
        targets[state, list(transitions)] = list(transitions.values())
    ends_phrase = targets == start_state
    return (
        2 * width * np.where(ends_phrase, targets[0], targets) + ends_phrase
    ).ravel()
