"""Enhanced suffix array over text fragments, with longest common prefix (LCP) interval traversal.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from tallylake.llm import texts as tx

# Sentinel for the preceding byte at the start of a document, or when it varies across occurrences.
LEFT_DIVERSE = 256

_TABLE_BITS = 22


class Suffix(NamedTuple):
    """A fragment's suffix starting at `offset`. `copies` is the number of identical fragments."""

    text: bytes
    first_place: tuple[int, int, int]
    before: int
    copies: int
    fragment: int
    offset: int


@dataclass(slots=True)
class LcpInterval:
    """The suffix array range [`low`, `high`) of all suffixes that share a given prefix.

    `leaders` holds the earliest suffix of each child interval.
    """

    length: int
    low: int
    high: int = 0
    before: int | None = None
    occurrences: int = 0
    leaders: list[Suffix] = field(default_factory=list)

    def adopt(self, earliest_suffix: Suffix, prev_byte: int, occurrences: int) -> None:
        """Add a child interval or leaf, merging its preceding byte and occurrence count."""
        self.leaders.append(earliest_suffix)
        self.before = prev_byte if self.before in (None, prev_byte) else LEFT_DIVERSE
        self.occurrences += occurrences

    @property
    def earliest(self) -> Suffix:
        """The suffix at the first occurrence of the shared prefix."""
        return min(self.leaders, key=lambda suffix: suffix.first_place)


def find_candidate_starts(
    texts: tx.Texts, prev_bytes: np.ndarray, is_duplicated: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return candidate start positions of maximal repeats, grouped by their first `width` bytes.

    Candidates are windows that start a fragment or whose occurrences have different preceding
    bytes. Skipping the rest keeps the suffix array sparse. Hash collisions only add false
    positives. A window that occurs once is kept only if its fragment is flagged in `is_duplicated`.
    """
    starts = texts.offsets[:-1]
    positions = tx.ranges(starts, np.diff(texts.offsets) - width + 1)
    all_hashes = texts.window_hashes(width) >> 9
    left_context = np.roll(texts.data, 1).astype(np.uint16)
    left_context[starts] = prev_bytes
    hashes = all_hashes[positions]
    keys = np.sort(hashes << 9 | left_context[positions])
    diffs = keys[1:] ^ keys[:-1]
    target_hashes = np.sort(
        np.append(keys[1:][(diffs > 0) & (diffs < 512)] >> 9, all_hashes[starts])
    )
    prefilter = np.zeros(2**_TABLE_BITS, bool)
    shift = 55 - _TABLE_BITS
    prefilter[target_hashes >> shift] = True
    candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
    nearest = target_hashes.take(
        np.searchsorted(target_hashes, hashes[candidates]), mode="clip"
    )
    candidates = candidates[nearest == hashes[candidates]]
    candidates = candidates[np.argsort(hashes[candidates])]
    is_boundary = np.ones(len(candidates) + 1, bool)
    is_boundary[1:-1] = np.diff(hashes[candidates]) != 0
    fragment_indices = np.searchsorted(starts, positions[candidates], side="right") - 1
    is_repeat = ~(is_boundary[:-1] & is_boundary[1:]) | is_duplicated[fragment_indices]
    return np.split(
        positions[candidates[is_repeat]], np.flatnonzero(is_boundary[:-1][is_repeat])
    )[1:]


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (difference.bit_length() + 7) // 8


def find_maximal_intervals(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[LcpInterval]:
    """Yield LCP intervals of sorted `suffixes` whose repeats are maximal within their fragments.

    Every interval is right-maximal. It is also left-maximal if its occurrences have different
    preceding bytes or one of them starts a fragment. Children are yielded before their parents.
    """
    lcp_array = [
        common_prefix_length(a.text, b.text) for a, b in zip(suffixes, suffixes[1:])
    ]
    stack = [LcpInterval(0, 0)]
    last_fragment_start = -1
    for index, (suffix, depth) in enumerate(zip(suffixes, [*lcp_array, 0])):
        if suffix.offset == 0:
            last_fragment_start = index
        suffix_depth = len(suffix.text) if suffix.copies > 1 else depth
        if suffix_depth > stack[-1].length:
            stack.append(LcpInterval(suffix_depth, index))
        stack[-1].adopt(suffix, suffix.before, suffix.copies)
        while depth < stack[-1].length:
            interval = stack.pop()
            interval.high = index + 1
            is_left_maximal = (
                interval.before == LEFT_DIVERSE or last_fragment_start >= interval.low
            )
            if interval.length >= min_length and is_left_maximal:
                yield interval
            if depth > stack[-1].length:
                stack.append(LcpInterval(depth, interval.low))
            stack[-1].adopt(interval.earliest, interval.before, interval.occurrences)
