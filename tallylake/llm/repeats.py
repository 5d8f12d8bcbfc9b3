"""Exact substring deduplication across a corpus, using partitioned suffix arrays.

A *window* is a byte string of the minimum repeat length. Its *anchor* is its minimizer, the
minimum hash of its byte n-grams, so identical windows have the same anchor.

1. Count anchors across the corpus. Windows whose anchor occurs only once cannot repeat.
2. Assign the remaining windows to *cells* (buckets used as the partition key), merging adjacent
   windows into a *fragment*. An anchor's cell is the first document that contains it, so a
   duplicated passage is co-located with its original as a single fragment. A frequent anchor gets
   its own cell. Oversized cells are split using progressively longer n-grams, up to whole windows.
3. Deduplicate the fragments. Each task sorts the suffixes of its cells and scans their longest
   common prefix (LCP) intervals. All occurrences of a window are in one cell, so none is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.llm import texts as tx
from tallylake.llm.frames import (
    Steps,
    chunked_udf,
    map_batches,
    temp_column_name,
    text_hash,
    rebatch_by_group,
    with_struct_fields,
)
from tallylake.llm.suffixes import (
    LEFT_DIVERSE,
    LcpInterval,
    Suffix,
    find_candidate_starts,
    find_maximal_intervals,
)
from tallylake.operators.joins import lookup_join
from tallylake.operators.rows import union_by_name
from tallylake.sources.scratch import stored

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_FRAGMENTS_SCHEMA = "array<struct<cell long, start long, before long, bytes binary>>"
_SPANS_SCHEMA = "array<struct<start long, end long>>"
_SCAN_BYTES = 2**19
_PERIODS_PER_RUN = 32

RepeatReporter = Callable[
    [list[Suffix], Iterator[LcpInterval], list[bytes]], Iterator[tuple]
]


@dataclass(frozen=True)
class RepeatFinder:
    """Finds repeated substrings of at least `min_bytes` UTF-8 bytes, including overlapping ones.

    Matches never cross document boundaries. Null text is treated as empty, and rows with a null
    `doc_id` are excluded from matching. Duplicate rows share the same locations, so neither counts
    as earlier; different texts with one `doc_id` are ordered by hash. Empty input gives empty output.

    The other fields only affect performance: an anchor occurring more than `common_anchor` times
    gets its own cell, and a cell with at most `min_crowd` distinct fragments is never split.
    """

    min_bytes: int = 100
    common_anchor: int = 64
    min_crowd: int = 1000

    def __post_init__(self) -> None:
        if self.min_bytes < 1:
            raise ValueError("min_bytes must be at least 1")

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove all but the first occurrence of each repeat, ordered by `doc_id` and start offset.

        Adds `removed`, the merged byte ranges removed, and `kept`, the remaining bytes. `kept`
        may not be valid UTF-8, since a repeat can start or end inside a multi-byte character.
        """
        key_col = temp_column_name()
        spans_col = temp_column_name()
        with Steps(documents.sparkSession) as materializer:
            locations, distinct = self._cells(documents, materializer)
            first_copy_spans = self._scan(
                distinct,
                _report_later_occurrences,
                "doc_id long, text_hash int, start long, end long",
            )
            duplicated = distinct.filter("copies > 1").select("fragment", "first")
            later_copy_spans = (
                lookup_join(locations, duplicated, ["fragment"], "inner")
                .filter(F.struct(*_DOCUMENT_KEYS, "start") != F.col("first"))
                .select(*_DOCUMENT_KEYS, "start", "end")
            )
            spans_to_remove = stored(
                first_copy_spans.union(later_copy_spans)
                .groupBy(F.struct(*_DOCUMENT_KEYS).alias(key_col))
                .agg(
                    F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                        spans_col
                    )
                )
            )
        join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
        joined = documents.withColumn(key_col, join_key).join(
            spans_to_remove, key_col, "left"
        )
        remove_udf = chunked_udf(_cut_out, f"removed {_SPANS_SCHEMA}, kept binary")
        return with_struct_fields(joined, remove_udf("text", spans_col)).drop(
            key_col, spans_col
        )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return every occurrence of every maximal repeat, as `doc_id` and byte offset `start`.

        A repeat is maximal if extending it by a byte on either side would lose an occurrence. Its
        group is keyed by `first_doc_id`, `first_start` and `length`, and has `n_occurrences` rows.

        The first scan finds where these repeats start, but a repeat may extend into another cell.
        A second scan therefore sorts the suffixes at those offsets, each up to the end of the
        repeated text. Repeats can be nested, so periodic text or many near-duplicates produce
        output far larger than the input.
        """
        with Steps(documents.sparkSession) as materializer:
            locations, distinct = self._cells(documents, materializer)
            longest_repeats = self._scan(
                distinct,
                _report_longest_repeats,
                "fragment binary, skip long, length long, opens int",
            )
            start = F.col("start") + F.col("skip")
            span = F.struct(
                start.alias("start"), (start + F.col("length")).alias("end"), "opens"
            )
            spans = locations.join(
                materializer.store(longest_repeats), "fragment"
            ).groupBy(*_DOCUMENT_KEYS)
            spans = spans.agg(F.sort_array(F.collect_set(span)).alias("parts"))
            locations, distinct = _deduplicate_fragments(
                _extract_fragments(documents, spans, self._tails, materializer),
                materializer,
            )
            members = self._scan(
                distinct,
                _report_all_occurrences,
                "fragment binary, first_doc_id long, first_start long, length long, "
                "n_occurrences long",
                inner_starts=False,
            )
            occurrences = materializer.store(members).join(locations, "fragment")
            return stored(occurrences.drop("fragment", "cell", "text_hash", "end"))

    def _cells(
        self, documents: DataFrame, materializer: Steps
    ) -> tuple[DataFrame, DataFrame]:
        """Return all fragment locations, and the distinct fragments in cells of bounded size."""
        runs_udf = chunked_udf(
            self._runs, "array<struct<anchor long, start int, windows int>>"
        )
        runs = _prepare_texts(documents).select(
            *_DOCUMENT_KEYS, runs_udf("text").alias("runs")
        )
        runs = runs.select(*_DOCUMENT_KEYS, F.inline("runs"))
        first_doc_id = F.when(
            F.count("*") <= self.common_anchor, F.min("doc_id")
        ).alias("home")
        repeated = (
            runs.groupBy("anchor")
            .agg(first_doc_id, F.count("*").alias("seen"))
            .filter("seen > 1")
        )
        run = F.struct(
            "start",
            "windows",
            F.coalesce("home", "anchor").alias("cell"),
            F.col("home").isNull().cast("int").alias("common"),
        )
        # Both sides are plain scans, so AQE can split join partitions skewed by a hot anchor.
        doc_runs = runs.join(
            materializer.store(repeated.drop("seen")), "anchor"
        ).groupBy(*_DOCUMENT_KEYS)
        doc_runs = materializer.store(
            doc_runs.agg(F.sort_array(F.collect_set(run)).alias("parts"))
        )
        fragments = _extract_fragments(
            documents, doc_runs, self._joined_runs, materializer
        )
        locations, distinct = _deduplicate_fragments(fragments, materializer)
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Fewer than `n_partitions` cells can exceed twice the average partition size.
        max_cell_size = max(self.min_crowd, 2 * distinct.count() // n_partitions)
        ngram_size = self._anchor_bytes
        completed_levels = []
        while ngram_size < self.min_bytes and (
            oversized := _find_oversized_cells(distinct, max_cell_size)
        ):
            is_oversized = F.col("cell").isin(oversized)
            completed_levels.append(
                (locations.filter(~is_oversized), distinct.filter(~is_oversized))
            )
            ngram_size = self.min_bytes - (self.min_bytes - ngram_size) // 3
            fragments = self._dealt_out(
                fragments.filter(is_oversized), ngram_size, materializer
            )
            locations, distinct = _deduplicate_fragments(fragments, materializer)
        locations, distinct = (
            union_by_name(*levels)
            for levels in zip(*completed_levels, (locations, distinct))
        )
        return locations.drop("cell"), distinct

    @property
    def _anchor_bytes(self) -> int:
        return min(32, -(-self.min_bytes // 3))

    def _dealt_out(
        self, fragments: DataFrame, ngram_size: int, materializer: Steps
    ) -> DataFrame:
        """Split fragments into runs by `ngram_size`-byte anchors, using each anchor as the cell."""

        def split_fragments(
            content: pa.Array, start: pa.Array, prev_byte: pa.Array
        ) -> pa.Array:
            texts = tx.Texts.of(content)
            _, starts, window_counts, anchors = self._anchored(texts, ngram_size)
            ends = starts + window_counts + self.min_bytes - 1
            return _slice_fragments(
                texts, starts, ends, anchors, start.to_numpy(), prev_byte.to_numpy()
            )

        split_udf = chunked_udf(split_fragments, _FRAGMENTS_SCHEMA, size=2**14)
        return _materialize_fragments(
            fragments, split_udf("bytes", "start", "before"), materializer
        )

    def _scan(
        self,
        distinct: DataFrame,
        reporter: RepeatReporter,
        schema: str,
        inner_starts: bool = True,
    ) -> DataFrame:
        """Apply `reporter` to each cell's suffix arrays and LCP intervals, and return its rows."""
        row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

        def generate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for batch, offsets in rebatch_by_group(batches, ["cell"]):
                chunk_ids = (
                    tx.Texts.of(batch["bytes"]).offsets[offsets[:-1]] // _SCAN_BYTES
                )
                starts = offsets[
                    np.flatnonzero(np.diff(chunk_ids, prepend=-1))
                ].tolist()
                for start, end in zip(starts, [*starts[1:], len(batch)]):
                    fragment_ids = batch["fragment"][start:end].to_pylist()
                    for array in self._suffix_arrays(batch[start:end], inner_starts):
                        yield from reporter(
                            array,
                            find_maximal_intervals(array, self.min_bytes),
                            fragment_ids,
                        )

        def scan_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = generate_rows(batches)
            while batch_rows := list(islice(rows, 50_000)):
                yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

        cells = distinct.repartition("cell").sortWithinPartitions("cell")
        return map_batches(cells, scan_cells, schema)

    def _suffix_arrays(
        self, cells: pa.RecordBatch, inner_starts: bool
    ) -> Iterator[list[Suffix]]:
        """Yield the sparse suffix array of complete cells, in groups that share their first window."""
        texts, prev_bytes = tx.Texts.of(cells["bytes"]), cells["before"].to_numpy()
        if inner_starts:
            is_duplicated = cells["copies"].to_numpy() > 1
            groups = find_candidate_starts(
                texts, prev_bytes, is_duplicated, self.min_bytes
            )
        else:
            cell_boundaries = np.flatnonzero(np.diff(cells["cell"].to_numpy())) + 1
            groups = np.split(texts.offsets[:-1], cell_boundaries)
        data = texts.data.tobytes()
        bounds = texts.offsets.tolist()
        copy_counts = cells["copies"].to_pylist()
        first_locations = list(
            zip(*(field.to_pylist() for field in cells["first"].flatten()))
        )
        parent_rows, prev_bytes = (
            tx.offsets_to_parent_indices(texts.offsets),
            prev_bytes.tolist(),
        )

        def build_suffix(position: int, row: int) -> Suffix:
            (doc_id, content_hash, start), offset = (
                first_locations[row],
                position - bounds[row],
            )
            prev_byte = data[position - 1] if offset else prev_bytes[row]
            location = (doc_id, content_hash, start + offset)
            return Suffix(
                data[position : bounds[row + 1]],
                location,
                prev_byte,
                copy_counts[row],
                row,
                offset,
            )

        for group in groups:
            rows = parent_rows[group].tolist()
            if len(rows) > 1 or copy_counts[rows[0]] > 1:
                yield sorted(map(build_suffix, group.tolist(), rows))

    def _runs(self, text: pa.Array) -> pa.Array:
        """Return each text's runs of adjacent windows that share an anchor position."""
        texts = tx.Texts.of(text)
        rows, starts, window_counts, anchors = self._anchored(texts, self._anchor_bytes)
        first_indices = self._periods_joined(rows, anchors)
        runs = tx.to_struct_array(
            anchor=anchors[first_indices],
            start=(starts - texts.offsets[rows])[first_indices].astype(np.int32),
            windows=tx.sums(window_counts, np.append(first_indices, len(rows))).astype(
                np.int32
            ),
        )
        return tx.to_list_array(
            runs, np.searchsorted(starts[first_indices], texts.offsets)
        )

    def _anchored(self, texts: tx.Texts, ngram_size: int) -> tuple[np.ndarray, ...]:
        """Return each run's row, start, window count and anchor, using `ngram_size`-byte n-grams."""
        min_hashes = hashes = texts.window_hashes(ngram_size)
        n_covered = 1
        ngrams_per_window = self.min_bytes - ngram_size + 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[: len(min_hashes)] = hashes[ngrams_per_window - 1 :] == min_hashes
        is_boundary[1 : len(min_hashes)] |= min_hashes[1:] != min_hashes[:-1]
        start_limits = np.maximum(
            texts.offsets[1:] - self.min_bytes + 1, texts.offsets[:-1]
        )
        is_boundary[texts.offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(texts.offsets, boundaries[:-1], side="right") - 1
        valid_runs = np.flatnonzero(boundaries[:-1] < start_limits[rows])
        starts = boundaries[valid_runs]
        return (
            rows[valid_runs],
            starts,
            np.diff(boundaries)[valid_runs],
            min_hashes[starts].view(np.int64),
        )

    def _periods_joined(self, rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Merge interior runs of periodic text into equal blocks; return the remaining run indices.

        In periodic text the anchor recurs every period, so each run would otherwise become a
        window-length fragment. The blocks are identical, so they can still be deduplicated.
        """
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (np.diff(rows) != 0) | (np.diff(anchors) != 0)
        counts = np.diff(np.flatnonzero(is_boundary))
        margin = max(self.min_bytes, self.common_anchor)
        block_index, block_offset = np.divmod(
            tx.ranges(np.full_like(counts, -margin), counts), _PERIODS_PER_RUN
        )
        n_blocks = np.repeat((counts - 2 * margin) // _PERIODS_PER_RUN, counts)
        return np.flatnonzero(
            (block_offset == 0) | (block_index < 0) | (block_index >= n_blocks)
        )

    def _joined_runs(self, text: pa.Array, runs: pa.Array) -> pa.Array:
        """Merge each text's runs into fragments. Frequent-anchor runs stay separate for deduplication."""
        texts = tx.Texts.of(text)
        rows, (starts, window_counts, cells, is_frequent) = _flatten_struct_lists(runs)
        starts = starts + texts.offsets[rows]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) != window_counts[:-1]) | (
            is_frequent[1:] == 1
        )
        is_boundary[1:-1] |= (np.diff(cells) != 0) | (np.diff(rows) != 0)
        first_indices = np.flatnonzero(is_boundary[:-1])
        last_indices = np.flatnonzero(is_boundary[1:])
        ends = starts[last_indices] + window_counts[last_indices] + self.min_bytes - 1
        return _slice_fragments(
            texts, starts[first_indices], ends, cells[first_indices]
        )

    def _tails(self, text: pa.Array, spans: pa.Array) -> pa.Array:
        """Return each text's suffixes that start a maximal repeat, truncated where repeated windows end."""
        texts = tx.Texts.of(text)
        rows, (starts, ends, is_repeat_start) = _flatten_struct_lists(spans)
        starts = starts + texts.offsets[rows]
        ends = ends + texts.offsets[rows]
        first_indices, region_ends = _merge_ranges(
            rows, starts, ends, overlap=self.min_bytes - 1
        )
        repeat_indices = np.flatnonzero(is_repeat_start)
        ends = region_ends[
            np.searchsorted(first_indices, repeat_indices, side="right") - 1
        ]
        cells = texts.window_hashes(self.min_bytes)[starts[repeat_indices]].view(
            np.int64
        )
        return _slice_fragments(texts, starts[repeat_indices], ends, cells)


def _prepare_texts(documents: DataFrame) -> DataFrame:
    valid_documents = documents.filter(F.col("doc_id").isNotNull())
    return valid_documents.select(F.col("doc_id").cast("long"), text_hash(), "text")


def _extract_fragments(
    documents: DataFrame,
    parts: DataFrame,
    extract_fn: Callable[..., pa.Array],
    materializer: Steps,
) -> DataFrame:
    """Return one row per fragment that `extract_fn` produces from a document's text and `parts`."""
    fragments = chunked_udf(extract_fn, _FRAGMENTS_SCHEMA)("text", "parts")
    return _materialize_fragments(
        _prepare_texts(documents).join(parts, _DOCUMENT_KEYS), fragments, materializer
    )


def _materialize_fragments(
    df: DataFrame, fragments: Column, materializer: Steps
) -> DataFrame:
    """Explode and materialize `fragments`, adding each one's `end` offset and content-hash id."""
    fragment_arrays = df.select(*_DOCUMENT_KEYS, fragments.alias("fragments"))
    content = F.concat(
        F.lpad(F.col("before").cast("string"), 3, "0").cast("binary"), "bytes"
    )
    new_columns = {
        "fragment": F.unhex(F.sha2(content, 256).substr(1, 32)),
        "end": F.col("start") + F.length("bytes"),
    }
    return materializer.store(
        fragment_arrays.select(*_DOCUMENT_KEYS, F.inline("fragments")).withColumns(
            new_columns
        )
    )


def _deduplicate_fragments(
    fragments: DataFrame, materializer: Steps
) -> tuple[DataFrame, DataFrame]:
    """Return all fragment locations, and each distinct fragment with its count and first location."""
    distinct = fragments.groupBy("fragment", "cell", "before", "bytes").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*_DOCUMENT_KEYS, "start")).alias("first"),
    )
    return fragments.select(
        "fragment", "cell", *_DOCUMENT_KEYS, "start", "end"
    ), materializer.store(distinct)


def _find_oversized_cells(distinct: DataFrame, max_cell_size: int) -> list[int]:
    sizes = distinct.groupBy("cell").count()
    return [row.cell for row in sizes.filter(F.col("count") > max_cell_size).collect()]


def _report_later_occurrences(
    _array: list[Suffix], repeats: Iterator[LcpInterval], _names: list[bytes]
) -> Iterator[tuple]:
    """Yield each repeat's occurrences after the first, except those covered by a longer repeat."""
    for repeat in repeats:
        earliest = repeat.earliest
        for suffix in repeat.leaders:
            if suffix is not earliest:
                yield *suffix.first_place, suffix.first_place[2] + repeat.length


def _report_longest_repeats(
    array: list[Suffix], repeats: Iterator[LcpInterval], names: list[bytes]
) -> Iterator[tuple]:
    """Yield each repeated suffix's longest repeat, and whether a left-diverse repeat starts there."""
    lengths, is_repeat_start = np.zeros((2, len(array)), np.int64)
    for repeat in repeats:
        members = slice(repeat.low, repeat.high)
        lengths[members] = np.maximum(lengths[members], repeat.length)
        is_repeat_start[members] |= repeat.before == LEFT_DIVERSE
    for index in np.flatnonzero(lengths):
        yield names[array[index].fragment], array[index].offset, lengths[
            index
        ], is_repeat_start[index]


def _report_all_occurrences(
    array: list[Suffix], repeats: Iterator[LcpInterval], names: list[bytes]
) -> Iterator[tuple]:
    for repeat in repeats:
        if repeat.before == LEFT_DIVERSE:
            doc_id, _, start = repeat.earliest.first_place
            for suffix in array[repeat.low : repeat.high]:
                yield names[
                    suffix.fragment
                ], doc_id, start, repeat.length, repeat.occurrences


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into parent row indices and one array per field."""
    rows = tx.offsets_to_parent_indices(
        tx.counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )
    return rows, [field.to_numpy() for field in lists.flatten().flatten()]


def _slice_fragments(
    texts: tx.Texts,
    starts: np.ndarray,
    ends: np.ndarray,
    cells: np.ndarray,
    base_offsets: np.ndarray | int = 0,
    prev_bytes: np.ndarray | int = LEFT_DIVERSE,
) -> pa.Array:
    """Slice each text into fragments, given its offset in its document and its preceding byte."""
    offsets = np.searchsorted(starts, texts.offsets)
    rows = tx.offsets_to_parent_indices(offsets)
    base_offsets = np.broadcast_to(base_offsets, len(offsets) - 1)[rows]
    prev_bytes = np.broadcast_to(prev_bytes, len(offsets) - 1)[rows]
    relative_starts = starts - texts.offsets[rows]
    fragments = tx.to_struct_array(
        cell=cells,
        start=base_offsets + relative_starts,
        before=np.where(relative_starts > 0, texts.data[starts - 1], prev_bytes),
        bytes=texts.cut(starts, ends),
    )
    return tx.to_list_array(fragments, offsets)


def _merge_ranges(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ranges sharing at least `overlap` bytes; return each union's first index and end."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] + overlap > max_ends[:-1]) | (np.diff(rows) != 0)
    return np.flatnonzero(is_boundary[:-1]), max_ends[is_boundary[1:]]


def _cut_out(text: pa.Array, spans: pa.Array) -> pa.Array:
    texts = tx.Texts.of(text)
    rows, (starts, ends) = _flatten_struct_lists(spans)
    base_offsets = texts.offsets[rows]
    first_indices, ends = _merge_ranges(
        rows, starts + base_offsets, ends + base_offsets
    )
    starts = starts[first_indices] + base_offsets[first_indices]
    base_offsets = base_offsets[first_indices]
    offsets = np.searchsorted(starts, texts.offsets)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    remaining = tx.Texts(
        texts.data[keep_mask],
        texts.offsets - tx.counts_to_offsets(ends - starts)[offsets],
    )
    removed = tx.to_struct_array(start=starts - base_offsets, end=ends - base_offsets)
    return tx.to_struct_array(
        removed=tx.to_list_array(removed, offsets), kept=remaining.to_arrow()
    )
