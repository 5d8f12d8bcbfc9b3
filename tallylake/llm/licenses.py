"""Licence detection by conditional compression.

The block of text around a licence keyword is compressed once per notice, using the notice as a raw
Zstandard dictionary. The notices that save the most bytes are candidate matches. Candidates are
then compared with the block word by word, because a version number or a "not" can change the
licence while barely affecting the compressed size.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tallylake.llm.frames import chunked_udf, with_struct_fields
from tallylake.llm.license_notices import (
    LICENSE_HINT_PATTERN,
    SIGNIFICANT_WORDS,
    NOTICES,
    SYNONYMS,
    LicenseNotice,
)

_WORD = re.compile(r"\d+(?:\.\d+)*|v(?=\d)|[^\W_]+")
_FINDINGS_SCHEMA = (
    "array<struct<license string, start long, end long, reduction double, "
    "missing array<string>, added array<string>>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "reduction": pa.float64(),
    }
    | dict.fromkeys(["missing", "added"], pa.list_(pa.string()))
)
# Characters searched on each side of a keyword for a one-line notice. Longer notices use more.
_NARROW_SEARCH_RADIUS = 128
_NEGATIONS = {"not", "never"}


class _Match(NamedTuple):
    strength: int
    license: str
    start: int
    end: int
    reduction: float
    missing: list[str]
    added: list[str]


@dataclass(frozen=True)
class LicenseScanner:
    """Detects `notices` in texts, ignoring case, punctuation and line breaks.

    A notice's reduction is the bytes it saves when compressing a block, divided by the bytes it
    saves when compressing itself. Notices that reach `min_reduction` are candidates, checked in
    descending order. A candidate is confirmed if the missing and added words total at most
    `max_difference` of its word count, and none is a significant word or a number from the notice.
    When confirmed matches overlap, the most complete one is reported.
    """

    notices: Sequence[LicenseNotice] = NOTICES
    cues: str = LICENSE_HINT_PATTERN
    min_reduction: float = 0.4
    max_difference: float = 0.2

    def __post_init__(self) -> None:
        for notice in self.notices:
            if not re.search(self.cues, notice.wording):
                raise ValueError(f"no cue matches this notice: {notice.wording}")

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add a `licenses` array column, sorted by `start` and empty for null or empty text.

        Each entry has `license`, `start` and `end` in code points, `reduction`, and the words
        `missing` from and `added` to the notice. Rows are scanned independently; none are dropped.
        """
        matcher = _Matcher(self)

        def find_licenses(text: pa.Array) -> pa.Array:
            rows: list[tuple] = [([],)] * len(text)
            for row in np.flatnonzero(
                pc.match_substring_regex(text, self.cues).fill_null(False)
            ):
                rows[row] = (matcher.find(text[row].as_py()),)
            return pa.array(
                rows, pa.struct({"licenses": pa.list_(_FINDING_ARROW_TYPE)})
            )

        return with_struct_fields(
            documents,
            chunked_udf(find_licenses, f"licenses {_FINDINGS_SCHEMA}")("text"),
        )


class _Template:
    """A notice preprocessed for dictionary compression and word-level comparison."""

    def __init__(
        self, notice: LicenseNotice, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license = notice.license
        self.words = _normalise_tokens(_WORD.finditer(notice.wording))
        content = " ".join(self.words).encode()
        self.compressor = _build_compressor(content)
        self.own_saving = max(
            len(baseline_compressor.compress(content)) - self.size_of(content), 1
        )
        self.reach = _NARROW_SEARCH_RADIUS
        while self.reach < 1.25 * len(notice.wording):
            self.reach *= 3

    def size_of(self, content: bytes) -> int:
        return len(self.compressor.compress(content))


class _Matcher:
    """Per-task scanner state. Compressors cannot be serialised, so each task builds them lazily."""

    def __init__(self, scanner: LicenseScanner):
        self.scanner = scanner

    @cached_property
    def plain(self) -> zstandard.ZstdCompressor:
        return _build_compressor(None)

    @cached_property
    def templates_by_reach(self) -> dict[int, list[_Template]]:
        groups: dict[int, list[_Template]] = {}
        for notice in self.scanner.notices:
            template = _Template(notice, self.plain)
            groups.setdefault(template.reach, []).append(template)
        return groups

    def find(self, text: str) -> list[tuple]:
        hint_offsets = [hint.start() for hint in re.finditer(self.scanner.cues, text)]
        matches = [
            match
            for radius, templates in self.templates_by_reach.items()
            for start, end in _blocks(hint_offsets, radius)
            for match in self._confirmed(
                list(_WORD.finditer(text, start, end)), templates
            )
        ]
        is_covered = np.zeros(len(text), bool)
        selected = []
        for match in sorted(
            matches, key=lambda m: (-m.strength, -m.reduction, m.start, m.license)
        ):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                selected.append(match)
        return [match[1:] for match in sorted(selected, key=lambda match: match.start)]

    def _confirmed(
        self, tokens: list[re.Match], templates: list[_Template]
    ) -> Iterator[_Match]:
        """Rank templates by reduction on a block and yield matches confirmed by a word diff."""
        words = _normalise_tokens(tokens)
        content = " ".join(words).encode()
        baseline_size = len(self.plain.compress(content))
        reductions = [
            (baseline_size - t.size_of(content)) / t.own_saving for t in templates
        ]
        for reduction, template in sorted(
            zip(reductions, templates), key=lambda pair: -pair[0]
        ):
            if reduction < self.scanner.min_reduction:
                return
            max_edits = int(self.scanner.max_difference * len(template.words))
            for first, last, missing, added in _find_fuzzy_matches(
                template.words, words, max_edits
            ):
                score = len(template.words) - 2 * len(missing) - len(added)
                start = tokens[first].start()
                end = tokens[last].end()
                yield _Match(
                    score, template.license, start, end, reduction, missing, added
                )


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    """Build a compressor whose savings come only from substring matches.

    A negative level disables entropy coding of literals, so surrounding text does not skew the
    savings measured for a notice.
    """
    raw = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=-1, dict_data=raw, write_dict_id=False)


def _normalise_tokens(tokens: Iterator[re.Match] | list[re.Match]) -> list[str]:
    words = (token[0].lower() for token in tokens)
    return [SYNONYMS.get(word, word.removesuffix(".0")) for word in words]


def _blocks(hint_offsets: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Yield bounded-length ranges such that the `radius` window around each hint fits in one."""
    first = last = None
    for offset in hint_offsets:
        if first is not None and offset > first + radius:
            yield max(first - radius, 0), last + radius
            first = None
        first = offset if first is None else first
        last = offset
    if first is not None:
        yield max(first - radius, 0), last + radius


def _find_fuzzy_matches(
    notice: list[str], block: list[str], max_edits: int
) -> Iterator[tuple]:
    """Yield occurrences of `notice` in `block` with at most `max_edits` missing or added words.

    Each result is (first word index, last word index, missing words, added words).
    """
    if sum(word not in block for word in set(notice)) > max_edits:
        return
    remaining: list[str | None] = list(block)
    while True:
        # Any match within `max_edits` must contain an exact run of at least this length.
        anchor = SequenceMatcher(
            None, notice, remaining, autojunk=False
        ).find_longest_match()
        if anchor.size < (len(notice) - max_edits) / (max_edits + 1):
            return
        window_start = max(anchor.b - anchor.a - max_edits, 0)
        window = block[window_start : anchor.b - anchor.a + len(notice) + max_edits]
        first, last, missing, added = _diff_against_notice(notice, window)
        changes_terms = any(
            word[0].isdigit() for word in missing
        ) or SIGNIFICANT_WORDS & {*missing, *added}
        is_negated = _NEGATIONS.intersection(block[: window_start + first][-1:])
        if (
            len(missing) + len(added) <= max_edits
            and not changes_terms
            and not is_negated
        ):
            yield window_start + first, window_start + last, missing, added
        remaining[anchor.b : anchor.b + anchor.size] = [None] * anchor.size


def _diff_against_notice(
    notice: list[str], words: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Return the first and last matched index in `words`, and the span's missing and added words."""
    matching_blocks = SequenceMatcher(
        None, notice, words, autojunk=False
    ).get_matching_blocks()
    notice_indices = {
        a + offset for a, _, size in matching_blocks for offset in range(size)
    }
    word_indices = {
        b + offset for _, b, size in matching_blocks for offset in range(size)
    }
    first, last = min(word_indices), max(word_indices)
    missing = [word for index, word in enumerate(notice) if index not in notice_indices]
    return (
        first,
        last,
        missing,
        [words[i] for i in range(first, last) if i not in word_indices],
    )
