"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Encoding starts from characters and keeps a priority queue of adjacent pairs that form a piece. The
highest-scoring pair (leftmost on ties) is popped and merged, unless the merge is dropped based on a
keyed hash of the document, position and piece. See Provilkov et al., "BPE-Dropout" (2020).
There is no random state, so a retried task produces the same ids.
"""

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm import texts as tx
from tallylake.llm.frames import chunked_udf, with_struct_fields
from tallylake.llm.vocabulary import Vocabulary

# Runs are bucketed by these maximum lengths for vectorised merging; longer runs each use a heap.
_LANE_WIDTHS = (3, 5, 8, 12, 20, 64)
_POSITION_BITS = 6
_NO_RANK = 2**24
_MERGED_AWAY, _UNKNOWN = -1, -2


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, plus a `lossless` round-trip flag if `verify` is set.

    The ids depend only on the text, `doc_id`, `seed` and `dropout`; use a new seed for each epoch.
    Without dropout they match SentencePiece, except that the text is never normalised and a
    literal U+2581 uses byte fallback so that it does not decode as a space. Null text gives null
    ids and empty text gives an empty array; both have 0 tokens and are lossless.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    merges = _Merges.of(vocabulary, dropout)
    decoder = _Speller.of(vocabulary)

    def encode_pieces(text: pa.Array, key: pa.Array) -> pa.Array:
        ids, offsets = merges.encode(text.fill_null(""), key.to_numpy().view(np.uint64))
        id_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=text.is_null()
        )
        fields = {"token_ids": id_lists, "n_tokens": np.diff(offsets)}
        if verify:
            fields["lossless"] = pc.equal(
                decoder.spell(id_lists), tx.Texts.of(text).to_arrow()
            )
        return tx.to_struct_array(**fields)

    schema = "token_ids array<int>, n_tokens long" + (
        ", lossless boolean" if verify else ""
    )
    key = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("long"))
    return with_struct_fields(
        documents, chunked_udf(encode_pieces, schema)("text", key)
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, returning null for null input.

    Control, null and unknown ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = _Speller.of(vocabulary)
    decoded = chunked_udf(decoder.spell, "binary")(token_ids)
    return F.when(F.isnotnull(token_ids), F.make_valid_utf8(decoded.cast("string")))


@dataclass(frozen=True)
class _Speller:
    surfaces: pa.Array

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Speller":
        return cls(pa.array([*vocabulary.surfaces, b""], pa.binary()))

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.surfaces) - 1
        parts = tx.Texts.of(
            self.surfaces.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        offsets = tx.counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        decoded = tx.Texts(parts.data, parts.offsets[offsets]).to_arrow()
        trimmed = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)


@dataclass(frozen=True)
class _Merges:
    """BPE merge table mapping each pair of pieces to its merged piece and rank.

    `results` and `ranks` are aligned with `pairs`, plus a final sentinel entry for pairs that do
    not merge. `joinable` holds the pairs of characters that are adjacent in at least one piece.
    """

    characters: np.ndarray
    byte_ids: np.ndarray
    joinable: pd.Index
    pairs: pd.Index
    results: np.ndarray
    ranks: np.ndarray
    skip_below: int

    @classmethod
    def of(cls, vocabulary: Vocabulary, dropout: float) -> "_Merges":
        pieces = vocabulary.pieces
        char_ids = {
            ord(text): piece for text, piece in pieces.items() if len(text) == 1
        }
        characters = np.full(max(char_ids, default=0) + 2, _UNKNOWN, np.int32)
        characters[list(char_ids)] = list(char_ids.values())
        merges, joinable = {}, set()
        for text, piece in pieces.items():
            for split in range(1, len(text)):
                if text[:split] in pieces and text[split:] in pieces:
                    merges[pieces[text[:split]] << 32 | pieces[text[split:]]] = piece
                if text[split - 1] in pieces and text[split] in pieces:
                    joinable.add(pieces[text[split - 1]] << 32 | pieces[text[split]])
        merged_ids = np.array(list(merges.values()), np.int32)
        ranks = np.unique(-np.array(vocabulary.scores), return_inverse=True)[1]
        return cls(
            characters,
            np.array(vocabulary.byte_ids, np.int32),
            pd.Index(list(joinable), np.int64),
            pd.Index(list(merges), np.int64),
            np.append(merged_ids, _UNKNOWN).astype(np.int32),
            np.append(ranks[merged_ids], _NO_RANK).astype(np.int32),
            round(dropout * 2**32),
        )

    def encode(self, text: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        texts = [f" {value}" if value else "" for value in text.to_pylist()]
        lengths = np.array([len(value) for value in texts])
        offsets = tx.counts_to_offsets(lengths)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = self.characters.take(code_points, mode="clip")
        salts = np.repeat(
            keys - offsets[:-1].view(np.uint64) * tx.GOLDEN_RATIO_64, lengths
        )
        salts += np.arange(len(code_points), dtype=np.uint64) * tx.GOLDEN_RATIO_64
        # No piece spans a non-joinable character pair, so each run can be merged independently.
        is_joinable = np.zeros(len(symbols) + 1, bool)
        is_joinable[1:-1] = (
            self.joinable.get_indexer(_encode_pair(symbols[:-1], symbols[1:])) >= 0
        )
        is_joinable[offsets] = False
        run_offsets = np.flatnonzero(~is_joinable)
        starts = run_offsets[:-1]
        run_lengths = np.diff(run_offsets)
        for prev_width, width in zip((1, *_LANE_WIDTHS), _LANE_WIDTHS):
            runs = np.flatnonzero((run_lengths > prev_width) & (run_lengths <= width))
            self._merge_lanes(symbols, salts, starts[runs], run_lengths[runs], width)
        for run in np.flatnonzero(run_lengths > _LANE_WIDTHS[-1]):
            span = slice(run_offsets[run], run_offsets[run + 1])
            symbols[span] = self._merge_run(
                symbols[span].tolist(), salts[span].tolist()
            )
        token_starts = np.flatnonzero(symbols != _MERGED_AWAY)
        return self._with_bytes(
            symbols[token_starts],
            code_points[token_starts],
            np.searchsorted(token_starts, offsets),
        )

    def _skips(self, salts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return tx.mix64(salts + pieces.astype(np.uint64)) >> 32 < self.skip_below

    def _merge_lanes(
        self,
        symbols: np.ndarray,
        salts: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        width: int,
    ) -> None:
        """Apply merges in place to a batch of short runs, one candidate per run per iteration.

        Each table is a flattened array with a column (lane) per run and a row per position.
        """
        n_lanes = len(starts)
        empty = _NO_RANK << _POSITION_BITS
        queue = np.full(width * n_lanes, empty, np.int32)
        candidates = np.empty(width * n_lanes, np.int32)
        sizes, prev_sizes = np.ones((2, (width + 1) * n_lanes), np.int8)

        def enqueue_pairs(
            lane: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            start, slot = starts[lane], left * n_lanes + lane
            indices = self.pairs.get_indexer(
                _encode_pair(symbols[start + left], symbols[start + right])
            )
            queue[slot] = self.ranks[indices] << _POSITION_BITS | left
            candidates[slot] = self.results[indices]

        left = tx.ranges(np.zeros_like(lengths), lengths - 1)
        enqueue_pairs(np.repeat(np.arange(n_lanes), lengths - 1), left, left + 1)
        while True:
            best = queue.reshape(width, n_lanes).min(axis=0)
            lane = np.flatnonzero(best < empty)
            if not len(lane):
                return
            left = (best[lane] & 2**_POSITION_BITS - 1).astype(np.int64)
            slot = left * n_lanes + lane
            queue[slot] = empty
            accepted = np.flatnonzero(
                ~self._skips(salts[starts[lane] + left], candidates[slot])
            )
            lane, left, slot = lane[accepted], left[accepted], slot[accepted]
            start, right = starts[lane], left + sizes[slot]
            right_slot = right * n_lanes + lane
            next_pos = right + sizes[right_slot]
            symbols[start + left], symbols[start + right] = (
                candidates[slot],
                _MERGED_AWAY,
            )
            queue[right_slot] = empty
            sizes[slot] = prev_sizes[next_pos * n_lanes + lane] = next_pos - left
            inner = np.flatnonzero(next_pos < lengths[lane])
            enqueue_pairs(lane[inner], left[inner], next_pos[inner])
            inner = np.flatnonzero(left)
            enqueue_pairs(
                lane[inner], left[inner] - prev_sizes[slot[inner]], left[inner]
            )

    def _merge_run(self, symbols: list[int], salts: list[int]) -> list[int]:
        """Apply merges to one long run using a heap, skipping stale entries whose rank changed."""
        count, heap = len(symbols), []
        next_pos = list(range(1, count + 1))
        prev_pos = list(range(-1, count))
        ranks = [_NO_RANK] * count
        candidates = [_UNKNOWN] * count

        @cache
        def lookup_merge(pair: int) -> tuple[int, int]:
            index = self.pairs.get_loc(pair) if pair in self.pairs else -1
            return int(self.ranks[index]), int(self.results[index])

        def enqueue_pair(left: int) -> None:
            if left >= 0 and (right := next_pos[left]) < count:
                ranks[left], candidates[left] = lookup_merge(
                    symbols[left] << 32 | symbols[right]
                )
                if ranks[left] != _NO_RANK:
                    heapq.heappush(heap, ranks[left] * count + left)

        for left in range(count):
            enqueue_pair(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), count)
            if rank != ranks[left]:
                continue
            ranks[left], right = _NO_RANK, next_pos[left]
            if tx.mix64_scalar(salts[left] + candidates[left]) >> 32 < self.skip_below:
                continue
            symbols[left], symbols[right], ranks[right] = (
                candidates[left],
                _MERGED_AWAY,
                _NO_RANK,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            enqueue_pair(prev_pos[left])
            enqueue_pair(left)
        return symbols

    def _with_bytes(
        self, ids: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply UTF-8 byte fallback to out-of-vocabulary characters."""
        unknown = np.flatnonzero(ids == _UNKNOWN)
        counts = np.ones(len(ids), np.int64)
        counts[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], side="right"
        )
        utf8_bytes = code_points[unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids, counts)
        ids[ids == _UNKNOWN] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, tx.counts_to_offsets(counts)[offsets]


def _encode_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack two ids into one int64 key, which is negative unless both are valid piece ids."""
    return left.astype(np.int64) << 32 | right
