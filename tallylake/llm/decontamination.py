"""Finds benchmark items in training documents, even where they were edited or partly reworded.

Every word n-gram of an item is a seed. Documents are joined to items on these seeds, and each
candidate passage around a seed hit is aligned with its item by Smith-Waterman. A Bloom filter of the
seeds discards nearly all of the corpus's n-grams before they are exploded into rows.

A common phrase, such as a prompt template, would be a hot join key, pairing every item that contains it
with every document that does. Items with common seeds are instead broadcast and filtered map-side by an
upper bound on their scores, and only those that may reach the threshold are emitted as rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm import texts as tx
from tallylake.llm.frames import Steps, chunked_udf
from tallylake.operators.joins import dimension_join, prefilter_by_keys
from tallylake.sources.scratch import stored

MATCH, MISMATCH, GAP = 2, -1, -1

_WORD_BYTES = tx.LETTER | tx.DIGIT
# The Bloom filter uses a 64-bit word per seed, capped at this many words (32 MiB).
_MAX_FILTER_WORDS = 2**22
_ITEM_WORDS_PER_BATCH = 2**14
# Items with common seeds are broadcast in batches of about this many words, one per document scan.
_SCREEN_WORDS = 2**20
_SCREEN_CELLS = 2**18
_NGRAMS_SCHEMA = "array<struct<gram long, position long>>"
_ALIGNMENT_ARROW_TYPE = pa.struct(
    dict.fromkeys(["index", "score", "start_word", "end_word"], pa.int32())
)


@dataclass(frozen=True)
class Decontaminator:
    """Detects passages whose alignment with a benchmark item reaches a score threshold.

    Words are lower-cased runs of letters and digits. A matching word scores 2, and a substitution,
    insertion or deletion -1. The threshold is the lower of `min_similarity` times the item's perfect
    score and the score of `telling_words` matches, but at least the score of `min_words` matches.
    So items with fewer than `min_words` words, and null or empty texts, match nothing. Rows with a
    null id are ignored, and only the best alignment is reported for rows with duplicate ids.

    An edited copy is found if it keeps any `seed_words` consecutive words. A seed is rare if it occurs
    in at most `rare_items` distinct items; that only decides whether it is joined or filtered map-side.
    """

    seed_words: int = 3
    min_similarity: float = 0.4
    telling_words: int = 13
    min_words: int = 6
    rare_items: int = 16

    def matches(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Return the best alignment per matching document and item, breaking ties by earliest start.

        `items` has `item_id` and `text`. The result has `doc_id`, `item_id`, `score`, `similarity`
        and the passage's `start_word` and exclusive `end_word`.
        """
        documents = documents.select("doc_id", "text")
        with Steps(documents.sparkSession) as steps:
            tokenize_udf = chunked_udf(_word_lists, "array<long>")
            items = (
                items.filter(F.col("item_id").isNotNull())
                .select("item_id", "text")
                .distinct()
            )
            items = steps.store(
                items.select("item_id", tokenize_udf("text").alias("words"))
            )
            ngrams = steps.store(self._item_grams(items))
            item_counts = (
                ngrams.select("gram", "version").distinct().groupBy("gram").count()
            )
            common_seeds = steps.store(
                item_counts.filter(F.col("count") > self.rare_items).select("gram")
            )
            rare_seeds = steps.store(_select_rare_seeds(ngrams, common_seeds))
            common_seed_items = steps.store(
                _find_items_with_common_seeds(items, ngrams, common_seeds)
            )
            candidates = steps.store(
                self._leads(documents, rare_seeds, common_seed_items, steps)
            )
            candidates_by_doc = dimension_join(
                candidates, items, ["item_id"], "inner"
            ).groupBy("doc_id")
            candidate = F.struct("item_id", "words", "origins")
            candidate_docs = prefilter_by_keys(documents, candidates, "doc_id").join(
                candidates_by_doc.agg(F.collect_list(candidate).alias("leads")),
                "doc_id",
            )
            return stored(self._best_alignments(candidate_docs))

    def clean(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows of the documents that match no item."""
        contaminated_ids = self.matches(documents, items).select("doc_id").distinct()
        return dimension_join(documents, contaminated_ids, ["doc_id"], "left_anti").to(
            documents.schema
        )

    def _enough(self, item_length: int) -> float:
        """Return the score threshold for an item of `item_length` words."""
        return MATCH * max(
            min(self.min_similarity * item_length, self.telling_words), self.min_words
        )

    def _item_grams(self, items: DataFrame) -> DataFrame:
        """Explode items into one row per `gram`, with its word `offset` in the item."""

        def extract_ngrams(words: pa.Array) -> pa.Array:
            offsets = tx.counts_to_offsets(words.value_lengths().to_numpy())
            hashes = words.flatten().to_numpy().view(np.uint64)
            return self._grams(
                hashes, offsets, lambda ngrams: np.ones(len(ngrams), bool)
            )

        ngrams = chunked_udf(extract_ngrams, _NGRAMS_SCHEMA, _ITEM_WORDS_PER_BATCH)(
            "words"
        ).alias("grams")
        return (
            items.select("item_id", _item_text_hash(), ngrams)
            .select("item_id", "version", F.inline("grams"))
            .withColumnRenamed("position", "offset")
        )

    def _leads(
        self,
        documents: DataFrame,
        seeds: DataFrame,
        common_seed_items: DataFrame,
        steps: Steps,
    ) -> DataFrame:
        """Return candidate document-item pairs with `origins`, the start positions implied by seed hits."""
        origins = self._rare_origins(documents, seeds)
        n_batches = -(
            -(common_seed_items.agg(F.sum(F.size("words"))).first()[0] or 0)
            // _SCREEN_WORDS
        )
        for batch_id in range(n_batches):
            batch = common_seed_items.filter(
                F.pmod(F.xxhash64("item_id", "words"), n_batches) == batch_id
            )
            origins = origins.unionByName(self._stock_origins(documents, batch, steps))
        sorted_origins = F.sort_array(F.collect_set("origin")).alias("origins")
        return origins.groupBy("doc_id", "item_id").agg(sorted_origins)

    def _rare_origins(self, documents: DataFrame, seeds: DataFrame) -> DataFrame:
        bloom_bc = documents.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(seeds)
        )

        def probe_bloom_filter(text: pa.Array) -> pa.Array:
            return self._grams(
                *_hash_words(text),
                lambda ngrams: _bloom_might_contain(bloom_bc.value, ngrams),
            )

        hits = documents.select(
            "doc_id",
            chunked_udf(probe_bloom_filter, _NGRAMS_SCHEMA)("text").alias("hits"),
        )
        hits = dimension_join(
            hits.select("doc_id", F.inline("hits")), seeds, ["gram"], "inner"
        )
        return hits.selectExpr("doc_id", "item_id", "position - offset AS origin")

    def _stock_origins(
        self, documents: DataFrame, items: DataFrame, steps: Steps
    ) -> DataFrame:
        seed_filter = _CommonSeedFilter(items.toArrow(), self._enough)
        filter_bc = documents.sparkSession.sparkContext.broadcast(seed_filter)

        def screen_items(text: pa.Array) -> pa.Array:
            return filter_bc.value.leads(*_hash_words(text), self.seed_words)

        id_type = items.schema["item_id"].dataType.simpleString()
        screen_udf = chunked_udf(
            screen_items, f"array<struct<item_id {id_type}, origins array<long>>>"
        )
        origins = steps.store(
            documents.select("doc_id", screen_udf("text").alias("leads"))
            .select("doc_id", F.inline("leads"))
            .select("doc_id", "item_id", F.explode("origins").alias("origin"))
        )
        filter_bc.destroy()
        return origins

    def _best_alignments(self, candidate_docs: DataFrame) -> DataFrame:
        fields = ", ".join(f"{name} int" for name in _ALIGNMENT_ARROW_TYPE.names)
        align_udf = chunked_udf(self._align, f"array<struct<{fields}>>")
        candidate = F.col("leads")[F.col("index")]
        similarity = (F.col("score") / (MATCH * F.size(candidate.words))).alias(
            "similarity"
        )
        alignment = F.struct("score", similarity, "start_word", "end_word")
        sort_key = F.struct("score", -F.col("start_word"), similarity, "end_word")
        return (
            candidate_docs.select(
                "doc_id", "leads", align_udf("text", "leads").alias("found")
            )
            .select("doc_id", "leads", F.inline("found"))
            .groupBy("doc_id", candidate.item_id.alias("item_id"))
            .agg(F.max_by(alignment, sort_key).alias("best"))
            .select("doc_id", "item_id", "best.*")
        )

    def _grams(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        predicate: Callable[[np.ndarray], np.ndarray],
    ) -> pa.Array:
        """Return each text's n-grams that satisfy `predicate`, with their word positions."""
        ngrams, ngram_offsets = tx.hash_ngrams(words, offsets, self.seed_words)
        selected = np.flatnonzero(predicate(ngrams))
        selected_offsets = np.searchsorted(selected, ngram_offsets)
        positions = (
            selected - ngram_offsets[tx.offsets_to_parent_indices(selected_offsets)]
        )
        structs = tx.to_struct_array(
            gram=ngrams[selected].view(np.int64), position=positions
        )
        return tx.to_list_array(structs, selected_offsets)

    def _align(self, text: pa.Array, candidates: pa.Array) -> pa.Array:
        hashes, offsets = _hash_words(text)
        documents = np.split(hashes.view(np.int64), offsets[1:-1])
        _, items, origins = candidates.flatten().flatten()
        items, origins = _to_numpy_arrays(items), _to_numpy_arrays(origins)
        alignments = [
            [
                (index, *alignment)
                for index in range(count)
                for alignment in self._alignments(
                    words, next(items), next(origins).tolist()
                )
            ]
            for words, count in zip(documents, candidates.value_lengths().to_pylist())
        ]
        return pa.array(alignments, pa.list_(_ALIGNMENT_ARROW_TYPE))

    def _alignments(
        self, words: np.ndarray, item: np.ndarray, origins: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the score, start and end of each alignment around `origins` that reaches the threshold."""
        min_score = self._enough(len(item))
        for start, end in _find_candidate_passages(origins, len(item)):
            passage = words[start:end]
            if _score_upper_bound(item, passage) >= min_score:
                score, match_start, match_end = smith_waterman(item, passage)
                if score >= min_score:
                    yield score, start + match_start, start + match_end


class _CommonSeedFilter:
    """Prefilters items with common seeds. Seeds in the same set of items are checked as one family."""

    def __init__(self, items: pa.Table, min_score_fn: Callable[[int], float]) -> None:
        self.ids, words, seeds = (column.combine_chunks() for column in items.columns)
        self.words = words.flatten().to_numpy()
        self.lengths = words.value_lengths().to_numpy()
        self.starts = tx.counts_to_offsets(self.lengths)
        self.enough = np.array(
            [min_score_fn(length) for length in self.lengths.tolist()]
        )
        self.seeds = np.column_stack(seeds.flatten().flatten())
        self.seed_starts = tx.counts_to_offsets(seeds.value_lengths().to_numpy())
        ngrams, rows = np.unique(
            [self.seeds[:, 0], tx.offsets_to_parent_indices(self.seed_starts)], axis=1
        )
        self.grams, first_indices = np.unique(ngrams, return_index=True)
        family_ids: dict[bytes, int] = {}
        posting_lists = np.split(rows, first_indices[1:])
        self.families = np.array(
            [family_ids.setdefault(p.tobytes(), len(family_ids)) for p in posting_lists]
        )
        self.members = [np.frombuffer(members, np.int64) for members in family_ids]

    def leads(
        self, words: np.ndarray, offsets: np.ndarray, seed_words: int
    ) -> pa.Array:
        """Return, per text, the `item_id` and `origins` of each item that shares a seed and may match."""
        ngrams, ngram_offsets = tx.hash_ngrams(words, offsets, seed_words)
        words = words.view(np.int64)
        ngrams = ngrams.view(np.int64)
        hits, seed_indices = _lookup_sorted(self.grams, ngrams)
        hit_offsets = np.searchsorted(hits, ngram_offsets)
        counts = np.zeros(len(hit_offsets) - 1, np.int64)
        items = []
        origins = []
        for row in np.flatnonzero(np.diff(hit_offsets)):
            row_slice = slice(hit_offsets[row], hit_offsets[row + 1])
            text = words[offsets[row] : offsets[row + 1]]
            positions = hits[row_slice] - ngram_offsets[row]
            candidates = self._hopeful(
                text, _group_by_key(self.families[seed_indices[row_slice]], positions)
            )
            seed_positions = _group_by_key(ngrams[hits[row_slice]], positions)
            counts[row] = len(candidates)
            items += candidates
            origins += [self._origins(item, seed_positions) for item in candidates]
        structs = tx.to_struct_array(
            item_id=self.ids.take(pa.array(items, pa.int64())),
            origins=pa.array(origins, pa.list_(pa.int64())),
        )
        return tx.to_list_array(structs, tx.counts_to_offsets(counts))

    def _hopeful(
        self, text: np.ndarray, hits_by_family: dict[int, list[int]]
    ) -> list[int]:
        """Return the items whose score upper bound reaches the threshold near their seed family's hits."""
        candidates = set()
        for family, positions in hits_by_family.items():
            members = self.members[family]
            max_len = int(self.lengths[members].max())
            # An alignment with a positive score spans less than three times its item's length.
            for start, end in _find_candidate_passages(
                [pos - max_len for pos in positions], 2 * max_len
            ):
                passage = text[start:end]
                batch_size = max(_SCREEN_CELLS // (len(passage) + max_len), 1)
                for batch in np.split(
                    members, range(batch_size, len(members), batch_size)
                ):
                    candidates.update(
                        batch[
                            self._bounds(batch, passage) >= self.enough[batch]
                        ].tolist()
                    )
        return sorted(candidates)

    def _bounds(self, items: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """Compute `_score_upper_bound`, vectorized over `items`."""
        vocab, word_codes = np.unique(passage, return_inverse=True)
        lengths = self.lengths[items]
        hits, vocab_indices = _lookup_sorted(
            vocab, self.words[tx.ranges(self.starts[items], lengths)]
        )
        scores = np.full((len(vocab), len(items)), max(MISMATCH, GAP), np.int8)
        scores[
            vocab_indices,
            tx.offsets_to_parent_indices(tx.counts_to_offsets(lengths))[hits],
        ] = MATCH
        prefix_sums = np.zeros((len(passage) + 1, len(items)), np.int32)
        np.cumsum(scores[word_codes], axis=0, dtype=np.int32, out=prefix_sums[1:])
        return (prefix_sums - np.minimum.accumulate(prefix_sums)).max(axis=0)

    def _origins(self, item: int, seed_positions: dict[int, list[int]]) -> list[int]:
        seeds = self.seeds[self.seed_starts[item] : self.seed_starts[item + 1]].tolist()
        return list(
            {
                pos - offset
                for ngram, offset in seeds
                for pos in seed_positions.get(ngram, ())
            }
        )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment, and its start and exclusive end in `passage`.

    Only one row of the scoring matrix is kept. Each cell packs its score and, in the low bits, its
    alignment's start. With a linear gap penalty, a running maximum resolves the gaps within a row.
    """
    scale = len(passage) + 1
    columns = np.arange(len(passage) + 1)
    row = columns.copy()
    best = columns.copy()
    gap_costs = -GAP * scale * columns
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP * scale), columns[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end


def _score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Bound the alignment score by the passage's best span, counting any word of `item` as a match."""
    sorted_words = np.sort(item)
    matches = (
        sorted_words.take(np.searchsorted(sorted_words, passage), mode="clip")
        == passage
    )
    prefix_sums = np.cumsum(np.append(0, np.where(matches, MATCH, max(MISMATCH, GAP))))
    return (prefix_sums - np.minimum.accumulate(prefix_sums)).max()


def _find_candidate_passages(origins: list[int], item_length: int) -> list[list[int]]:
    """Return the word ranges around `origins` that may contain the item, merging any that overlap."""
    ranges: list[list[int]] = []
    for origin in origins:
        start = max(origin - item_length, 0)
        end = origin + 2 * item_length
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return ranges


def _lookup_sorted(
    known: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in the sorted array `known`, and their positions in it."""
    positions = np.searchsorted(known, values)
    hits = np.flatnonzero(known.take(positions, mode="clip") == values)
    return hits, positions[hits]


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, list[int]]:
    groups = defaultdict(list)
    for key, value in zip(keys.tolist(), values.tolist()):
        groups[key].append(value)
    return groups


def _select_rare_seeds(ngrams: DataFrame, common_seeds: DataFrame) -> DataFrame:
    """Return the `gram` of each rare seed, its `item_id` and its word `offset` in the item."""
    rare_seeds = dimension_join(ngrams, common_seeds, ["gram"], "left_anti")
    return rare_seeds.select("gram", "item_id", "offset").distinct()


def _find_items_with_common_seeds(
    items: DataFrame, ngrams: DataFrame, common_seeds: DataFrame
) -> DataFrame:
    """Return the `item_id`, `words` and common `seeds` of each item with at least one common seed."""
    item_keys = ["item_id", "version"]
    return (
        dimension_join(ngrams, common_seeds, ["gram"], "inner")
        .groupBy(*item_keys)
        .agg(F.collect_set(F.struct("gram", "offset")).alias("seeds"))
        .join(items.select("*", _item_text_hash()), item_keys)
        .select("item_id", "words", "seeds")
    )


def _item_text_hash() -> Column:
    """Hash an item's words to identify its text independently of its id."""
    return F.xxhash64("words").alias("version")


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter. Each `gram` hash selects one 64-bit word and sets two bits in it."""
    size = min(1 << ngrams.count().bit_length(), _MAX_FILTER_WORDS)
    bit_mask = F.expr(
        "shiftleft(1L, int(gram & 63)) | shiftleft(1L, int(shiftright(gram, 6) & 63))"
    )
    words = ngrams.groupBy(F.shiftright("gram", 12).bitwiseAND(size - 1)).agg(
        F.bit_or(bit_mask)
    )
    word_indices, bits = (column.to_numpy() for column in words.toArrow().columns)
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[word_indices] = bits
    return bloom_filter.view(np.uint64)


def _bloom_might_contain(bloom_filter: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    bits = bloom_filter[((ngrams >> 12) & len(bloom_filter) - 1).view(np.int64)]
    return (bits >> (ngrams & 63) & bits >> (ngrams >> 6 & 63) & 1).astype(bool)


def _hash_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return the flattened word hashes with each text's offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(text), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    texts = tx.Texts.of(normalized)
    words = texts.runs(_WORD_BYTES)
    return texts.hashes(words), words.offsets


def _word_lists(text: pa.Array) -> pa.Array:
    hashes, offsets = _hash_words(text)
    return tx.to_list_array(hashes.view(np.int64), offsets)


def _to_numpy_arrays(lists: pa.Array) -> Iterator[np.ndarray]:
    return iter(
        np.split(
            lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        )
    )
