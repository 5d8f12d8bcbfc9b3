"""An exact Jaccard self-join on word shingles, using prefix filtering under several global orderings.

If two sets meet the similarity threshold, their prefixes (first few shingles) overlap under any global
ordering. Each ordering here puts rare shingles first and sorts those of similar frequency by a
different hash. False positives seldom pass every prefix filter, so few pairs are left to verify.

1. Identical sets are deduplicated, and identified by their lowest `doc_id`.
2. Sets whose prefix contains only shingles unique to that set are pruned. This removes most sets.
3. The rest are replicated to the *cells* (buckets) of their first prefix. A shingle's cell is the lowest
   id of a set containing it, so near-duplicates are compared in a few cells, not once per shared shingle.
4. Cells are partitioned into *tiles* (pairs of blocks) of bounded size, where the filters are
   intersected and the remaining candidate pairs verified.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm import texts as tx
from tallylake.llm.frames import (
    Steps,
    chunked_udf,
    map_batches,
    text_hash,
    rebatch_by_group,
)
from tallylake.operators.components import find_connected_components
from tallylake.operators.joins import dimension_join, lookup_join, prefilter_by_keys
from tallylake.sources.scratch import stored

_TILE_KEYS = ["cell", "low_block", "high_block"]
_EDGE_SCHEMA = pa.schema({name: pa.int64() for name in ("cell", "doc_id", "other_id")})
_MATRIX_COLUMNS = 4096
_TIERS_PER_DOUBLING = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text of fewer than
    `shingle_words` words has one shingle; a null or blank text has none and matches nothing.
    Rows with a null `doc_id` are ignored. Rows with the same `doc_id` count as one document,
    represented by the text with the most shingles. An empty table gives an empty result.

    `orders`, `block_sets` and `block_shingles` affect performance only, never the result. A tile holds
    two blocks, each limited to about `block_sets` sets or `block_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3
    block_sets: int = 96
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.orders) < 1:
            raise ValueError(
                "percent must be 1 to 100; shingle_words and orders at least 1"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `n_shingles`, `component_id` and `set_id` for each document.

        `component_id` is the lowest `doc_id` in the connected component, and `set_id` the lowest with
        an identical shingle set. Pairs that are already known to be connected are not compared.
        """
        with Steps(documents.sparkSession) as steps:
            members = self._members(documents, steps)
            forest = self._forest(self._signatures(documents, members, steps), steps)
            endpoints = ("doc_id", "other_id")
            edges = forest.select(
                F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("lower")
            )
            roots = find_connected_components(edges, steps).withColumnRenamed(
                "node", "set_id"
            )
            component_id = F.coalesce("lower", "set_id").alias("component_id")
            labelled = lookup_join(members, roots, ["set_id"])
            return stored(
                labelled.select("doc_id", "n_shingles", component_id, "set_id")
            )

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the mapping of documents to sets.

        The first DataFrame has `set_id` and the lower `other_set_id`. The second has `doc_id`,
        `set_id` and `n_links`, the number of other documents it matches, including exact duplicates.
        """
        with Steps(documents.sparkSession) as steps:
            members = self._members(documents, steps)
            signatures = self._signatures(documents, members, steps)
            tile_rows = self._crossed(
                _replicate_to_cells(signatures).withColumn("open", F.lit(True)), steps
            )
            edges = self._compare(tile_rows, signatures, spanning=False).select(
                "doc_id", "other_id"
            )
            pairs = stored(edges.distinct().toDF("set_id", "other_set_id"))
            doc_counts = steps.store(members.groupBy("set_id").count())
            symmetric_pairs = pairs.union(pairs.select("other_set_id", "set_id"))
            neighbors = lookup_join(symmetric_pairs, doc_counts, ["set_id"]).select(
                "other_set_id", "count"
            )
            counts_by_set = doc_counts.union(neighbors).groupBy("set_id")
            degrees = counts_by_set.agg((F.sum("count") - 1).alias("n_links"))
            with_degrees = lookup_join(members, degrees, ["set_id"])
            return pairs, stored(with_degrees.select("doc_id", "set_id", "n_links"))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the rows with the lowest `doc_id` in each component, and those with a null `doc_id`."""
        duplicate_ids = (
            self.components(documents).filter("doc_id != component_id").select("doc_id")
        )
        return dimension_join(documents, duplicate_ids, ["doc_id"], "left_anti").to(
            documents.schema
        )

    def _members(self, documents: DataFrame, steps: Steps) -> DataFrame:
        """Return one row per document, with the `set_id` of its shingle set."""
        summary_udf = chunked_udf(
            self._summarise, "n_shingles long, digest struct<a long, b long>"
        )
        version = F.struct(summary_udf("text").alias("set"), text_hash()).alias(
            "version"
        )
        sets = steps.store(
            documents.filter(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long"), version)
            .groupBy("doc_id")
            .agg(F.max("version").alias("version"), F.count("*").alias("n_rows"))
            .select("doc_id", "n_rows", "version.text_hash", "version.set.*")
        )
        set_ids = sets.filter("n_shingles > 0").groupBy("digest")
        set_ids = steps.store(set_ids.agg(F.min("doc_id").alias("set_id")))
        members = lookup_join(sets, set_ids, ["digest"]).drop("digest")
        return steps.store(members.withColumn("set_id", F.coalesce("set_id", "doc_id")))

    def _contenders(self, documents: DataFrame, members: DataFrame) -> DataFrame:
        """Return candidate sets, pruning those known to have a full prefix of unshared shingles."""
        sample_udf = chunked_udf(self._screening_shingles, "array<long>")
        unshared_counts = (
            documents.select("doc_id", sample_udf("text").alias("shingles"))
            .select("doc_id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_private"))
        )
        can_prune = (F.col("n_rows") == 1) & (
            F.zeroifnull("n_private") >= self._prefix_length
        )
        sets = members.filter("doc_id = set_id AND n_shingles > 0")
        return (
            sets.join(unshared_counts, "doc_id", "left")
            .filter(~can_prune)
            .select("doc_id", "text_hash")
        )

    def _signatures(
        self, documents: DataFrame, members: DataFrame, steps: Steps
    ) -> DataFrame:
        """Compute the shared shingles, prefixes and cells of each candidate set."""
        candidates = steps.store(self._contenders(documents, members))
        join_keys = ["doc_id", "text_hash"]
        texts = documents.select(F.col("doc_id").cast("long"), text_hash(), "text")
        texts = prefilter_by_keys(texts, candidates, "doc_id").join(
            candidates, join_keys
        )
        shingles = chunked_udf(self._all_shingles, "array<long>")("text").alias(
            "shingles"
        )
        sets = texts.dropDuplicates(join_keys).select("doc_id", shingles)
        sets = steps.store(
            sets.withColumn("n_shingles", F.size("shingles").cast("long"))
        )
        postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
        # Small counts get a tier each, so shingles unique to a group sort before those also seen outside it.
        tier = (_TIERS_PER_DOUBLING * F.log2(F.count("*"))).cast("short").alias("tier")
        frequencies = postings.groupBy("shingle").agg(
            tier, F.min("doc_id").alias("cell")
        )
        frequencies = steps.store(frequencies.filter("tier > 0"))
        # A set's unshared shingles come first in every ordering, and use up part of each prefix.
        shared_prefix_length = self._prefix_length - (
            F.col("n_shingles") - F.size("shared")
        )
        prefixes = {
            f"prefix_{order}": _shingle_prefix(order) for order in range(self.orders)
        }
        return steps.store(
            lookup_join(postings, frequencies, ["shingle"], "inner")
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("tier", "shingle", "cell")).alias("shared"))
            .join(sets.select("doc_id", "n_shingles"), "doc_id")
            .withColumn("room", shared_prefix_length.cast("int"))
            .filter("room > 0")
            .withColumns(prefixes)
            .select(
                "doc_id",
                "n_shingles",
                F.aggregate("shared.tier", F.lit(0.0), lambda acc, x: acc + x).alias(
                    "commonness"
                ),
                F.array_distinct("prefix_0.cell").alias("cells"),
                F.col("shared.shingle").alias("shingles"),
                *(F.col(f"{name}.shingle").alias(name) for name in prefixes),
            )
        )

    def _forest(self, signatures: DataFrame, steps: Steps) -> DataFrame:
        """Return a reduced edge set with the same connected components as the full similarity graph.

        Each block of a cell is first compared with itself and with the cell's most representative set,
        the pivot. Sets connected to the pivot need no pairwise comparison, so the cost of a large group
        of near-duplicates is linear in its size. Only the other sets are then compared across blocks.
        """
        cell_rows = _replicate_to_cells(signatures)
        pivot = F.max_by("doc_id", F.struct("typical", "doc_id")).alias("pivot")
        cells = cell_rows.groupBy("cell").agg(
            self._blocks(F.lit(True)).alias("blocks"), pivot
        )
        cell_rows = steps.store(
            lookup_join(cell_rows, steps.store(cells), ["cell"], "inner")
        )
        is_pivot = F.col("doc_id") == F.col("pivot")
        blocks = F.when(is_pivot, _index_sequence("blocks")).otherwise(
            F.array(_hash_to_block("blocks"))
        )
        tile_rows = cell_rows.select(
            "cell", "doc_id", is_pivot.alias("is_pivot"), F.explode(blocks)
        )
        tile_rows = tile_rows.withColumns(
            dict.fromkeys(["block", *_TILE_KEYS[1:]], F.col("col"))
        ).drop("col")
        block_edges = steps.store(self._compare(tile_rows, signatures, spanning=True))
        multi_block = cell_rows.filter("blocks > 1")
        if multi_block.isEmpty():
            return block_edges
        is_unresolved = F.coalesce("other_id", "doc_id") != F.col("pivot")
        multi_block = multi_block.join(block_edges, ["cell", "doc_id"], "left")
        multi_block = steps.store(
            multi_block.select(
                "cell", "doc_id", "n_shingles", is_unresolved.alias("open")
            )
        )
        return block_edges.union(
            self._compare(self._crossed(multi_block, steps), signatures, spanning=True)
        )

    def _crossed(self, cell_rows: DataFrame, steps: Steps) -> DataFrame:
        """Assign sets to tiles, pairing each unresolved (`open`) set with every other set in its cell."""
        is_unresolved = F.col("open")
        unresolved_blocks = F.col("open_blocks")
        cells = cell_rows.groupBy("cell").agg(
            self._blocks(is_unresolved).alias("open_blocks"),
            self._blocks(~is_unresolved).alias("shut_blocks"),
        )
        block = F.when(is_unresolved, _hash_to_block("open_blocks"))
        block = block.otherwise(unresolved_blocks + _hash_to_block("shut_blocks"))
        n_tiles = F.when(
            is_unresolved, unresolved_blocks + F.col("shut_blocks")
        ).otherwise(unresolved_blocks)
        return (
            lookup_join(
                cell_rows,
                steps.store(cells.filter(unresolved_blocks > 0)),
                ["cell"],
                "inner",
            )
            .select("cell", "doc_id", block.alias("block"), n_tiles.alias("met"))
            .withColumn("other", F.explode(_index_sequence("met")))
            .select(
                "cell",
                "doc_id",
                "block",
                F.lit(False).alias("is_pivot"),
                F.least("block", "other").alias("low_block"),
                F.greatest("block", "other").alias("high_block"),
            )
        )

    def _compare(
        self, tile_rows: DataFrame, signatures: DataFrame, spanning: bool
    ) -> DataFrame:
        def find_tile_edges(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, offsets in rebatch_by_group(batches, _TILE_KEYS):
                edges = [np.zeros((2, 0), np.int64)]
                for tile in np.flatnonzero(np.diff(offsets) > 1):
                    start, end = offsets[tile : tile + 2]
                    edges.append(start + self._verify(batch[start:end], spanning))
                src_rows, dst_rows = np.concatenate(edges, axis=1)
                cells = batch["cell"].take(src_rows)
                doc_ids = batch["doc_id"]
                yield pa.record_batch(
                    [cells, doc_ids.take(src_rows), doc_ids.take(dst_rows)],
                    _EDGE_SCHEMA,
                )

        return (
            tile_rows.join(signatures.drop("cells", "commonness"), "doc_id")
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, F.desc("is_pivot"), "doc_id")
            .transform(
                map_batches, find_tile_edges, "cell long, doc_id long, other_id long"
            )
        )

    def _candidates(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the tile's row pairs that pass the length filter and every prefix filter."""
        sizes = tile["n_shingles"].to_numpy()
        blocks = tile["block"].to_numpy()
        length_mask = 100 * sizes[:, None] >= self.percent * sizes
        candidates = np.triu(length_mask & length_mask.T, 1)
        if tile["low_block"][0] != tile["high_block"][0]:
            candidates &= blocks[:, None] != blocks
        for order in range(self.orders):
            if candidates.any():
                candidates &= _find_overlapping_pairs(tile[f"prefix_{order}"])
        return candidates

    def _verify(self, tile: pa.RecordBatch, spanning: bool) -> np.ndarray:
        """Return verified edges as (higher, lower) row indices, or as (row, component root) if `spanning`."""
        candidates = self._candidates(tile)
        sizes = tile["n_shingles"].to_numpy()
        codes, offsets = _dictionary_encode(tile["shingles"])
        lengths = np.diff(offsets)
        in_row = np.zeros(len(codes), bool)
        roots = np.arange(len(tile))
        adjacency = np.zeros_like(candidates)
        for row in np.flatnonzero(candidates.any(axis=1)):
            others = np.flatnonzero(candidates[row] & (roots != roots[row]))
            if not len(others):
                continue
            row_codes = codes[offsets[row] : offsets[row + 1]]
            in_row[row_codes] = True
            hits = in_row[codes[tx.ranges(offsets[others], lengths[others])]]
            in_row[row_codes] = False
            overlap = tx.sums(hits, tx.counts_to_offsets(lengths[others]))
            others = others[
                100 * overlap >= self.percent * (sizes[row] + sizes[others] - overlap)
            ]
            adjacency[others, row] = True
            if spanning:
                roots_to_merge = roots[np.append(others, row)]
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        if not spanning:
            return np.array(adjacency.nonzero())
        non_roots = np.flatnonzero(roots != np.arange(len(tile)))
        return np.array([non_roots, roots[non_roots]])

    @property
    def _prefix_length(self) -> Column:
        """The maximum number of a set's shingles that a matching set can lack, plus one."""
        return F.expr(f"n_shingles * {100 - self.percent} DIV 100 + 1")

    def _blocks(self, condition: Column) -> Column:
        blocks_by_shingles = (
            F.sum(F.when(condition, F.col("n_shingles"))) / self.block_shingles
        )
        return F.ceil(
            F.greatest(F.count_if(condition) / self.block_sets, blocks_by_shingles)
        )

    def _sets(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = tx.Texts.of(pc.ascii_lower(text))
        words = texts.runs()
        shingles = tx.hash_ngrams(
            texts.hashes(words), words.offsets, self.shingle_words, True
        )
        return tx.sorted_unique_per_list(*shingles)

    def _summarise(self, text: pa.Array) -> pa.Array:
        shingles, offsets = self._sets(text)
        a, b = (
            tx.sums(hashes, offsets).view(np.int64)
            for hashes in (shingles, tx.mix64(shingles))
        )
        return tx.to_struct_array(
            n_shingles=np.diff(offsets), digest=tx.to_struct_array(a=a, b=b)
        )

    def _all_shingles(self, text: pa.Array) -> pa.Array:
        shingles, offsets = self._sets(text)
        return tx.to_list_array(shingles.view(np.int64), offsets)

    def _screening_shingles(self, text: pa.Array) -> pa.Array:
        """Sample shingles by hash, keeping about twice as many as a prefix contains.

        The sample's unshared shingles are enough to prune most sets; the rest are joined in full.
        """
        shingles, offsets = self._sets(text)
        sampled = np.flatnonzero(shingles % 100 <= 2 * (100 - self.percent))
        return tx.to_list_array(
            shingles[sampled].view(np.int64), np.searchsorted(sampled, offsets)
        )


def _shingle_prefix(order: int) -> Column:
    """Sort a set's `shared` shingles by the given global ordering and return the first `room` entries."""

    def add_sort_key(entry: Column) -> Column:
        rank = F.xxhash64(F.lit(order), entry.shingle).alias("rank")
        tier, shingle, cell = (
            entry[name].alias(name) for name in ("tier", "shingle", "cell")
        )
        return F.struct(tier, rank, shingle, cell)

    return F.slice(F.sort_array(F.transform("shared", add_sort_key)), 1, F.col("room"))


def _replicate_to_cells(signatures: DataFrame) -> DataFrame:
    """Explode signatures into one row per set and assigned cell."""
    mean_tier = (F.col("commonness") / F.col("n_shingles")).alias("typical")
    return signatures.select(
        F.explode("cells").alias("cell"), "doc_id", "n_shingles", mean_tier
    )


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _hash_to_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _dictionary_encode(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the list elements, returning their codes and the zero-based list offsets."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().dictionary_encode().indices.to_numpy(), offsets - offsets[0]


def _find_overlapping_pairs(lists: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of lists that have an element in common."""
    codes, offsets = _dictionary_encode(lists)
    rows = tx.offsets_to_parent_indices(offsets)
    n_codes = codes.max() + 1
    overlapping = np.zeros((len(lists), len(lists)), bool)
    for start in range(0, n_codes, _MATRIX_COLUMNS):
        in_chunk = (codes >= start) & (codes < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(lists), min(_MATRIX_COLUMNS, n_codes - start)), np.float32
        )
        incidence[rows[in_chunk], codes[in_chunk] - start] = 1
        overlapping |= incidence @ incidence.T > 0
    return overlapping
