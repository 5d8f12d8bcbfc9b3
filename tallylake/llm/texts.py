"""Vectorised operations on text batches: byte views, word spans and 64-bit hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
_UINT64_MASK = 2**64 - 1

# Gather in batches: an index array uses eight times the memory of the bytes it selects.
_INDEX_BATCH_SIZE = 2**20
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE = ~byte_class(b" \t\n\v\f\r")
# Every byte of a non-ASCII character counts as part of a letter.
LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
DIGIT = byte_class(b"0123456789")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def mix64_scalar(value: int) -> int:
    """Apply `mix64` to an integer's low 64 bits, for loops where NumPy scalars are too slow."""
    value &= _UINT64_MASK
    value = (value ^ (value >> 30)) * _MIX_FIRST & _UINT64_MASK
    value = (value ^ (value >> 27)) * _MIX_SECOND & _UINT64_MASK
    return value ^ (value >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: each list's start, then the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning zero for empty lists. `offsets` must cover all of `values`."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. The spans of text `i` are at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a contiguous UTF-8 buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty texts."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def runs(self, class_table: np.ndarray = NON_WHITESPACE) -> Spans:
        """Find the maximal runs of bytes in a byte class (by default, whitespace-split words)."""
        in_class = class_table.take(self.data)
        continues_run = np.zeros(len(in_class) + 1, bool)
        continues_run[1:-1] = in_class[:-1] & in_class[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(in_class & ~continues_run[:-1])
        ends = np.flatnonzero(in_class & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as an Arrow binary array."""
        offsets = counts_to_offsets(ends - starts)
        splits = np.flatnonzero(np.diff(offsets[:-1] // _INDEX_BATCH_SIZE)) + 1
        index_batches = map(
            ranges, np.split(starts, splits), np.split(ends - starts, splits)
        )
        return Texts(
            np.concatenate([self.data[idx] for idx in index_batches]), offsets
        ).to_arrow()

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        blocks = self._octets()
        lengths = spans.ends - spans.starts
        acc = mix64(blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        offsets = 8 * ranges(np.ones_like(counts), counts)
        tail = blocks[spans.starts[span_ids] + offsets]
        tail &= _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        acc[long_spans] += sums(
            mix64(mix64(tail) + offsets.view(np.uint64)), counts_to_offsets(counts)
        )
        return acc + lengths.view(np.uint64) * GOLDEN_RATIO_64

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash every sliding window of `width` bytes, including those crossing text boundaries."""
        hashed_width = min(width, 8)
        hashes = self._octets() & _LOW_BYTE_MASKS[hashed_width]
        while True:
            hashes *= _MIX_FIRST
            hashes ^= hashes >> 29
            if hashed_width == width:
                return hashes[: max(len(self.data) - width + 1, 0)]
            step = min(hashed_width, width - hashed_width)
            hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
            hashed_width += step

    def _octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


def hash_ngrams(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    ngram_size: int,
    keep_short: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word n-grams of each text, returning the hashes and their offsets.

    With `keep_short`, a non-empty text shorter than `ngram_size` words yields one hash of them all.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - ngram_size + 1, (lengths > 0) & keep_short)
    starts = counts_to_offsets(lengths + ngram_size)
    padded = np.zeros(starts[-1] + ngram_size, np.uint64)
    padded[ranges(starts[:-1], lengths)] = word_hashes
    hashes = padded[:-ngram_size].copy()
    for step in range(1, ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[step : step - ngram_size]
    return mix64(hashes[ranges(starts[:-1], counts)]), counts_to_offsets(counts)


def sorted_unique_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the values and their new offsets."""
    values, bounds = values.copy(), offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
