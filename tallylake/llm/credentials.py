"""Secret scanning that links the parts of a credential.

A credential has up to three parts: an access identifier, a secret and an endpoint. Some kinds are
identifiable by format alone. Others, such as a user name, a URL or 40 alphanumeric characters, are
common in harmless text. These weak candidates are interval-joined with the other parts in their
scope, and reported only when a complementary part is in range: anywhere in the same section,
or nearby in the same paragraph of unstructured text.

A scope never spans documents, so the join runs map-side and needs no shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallylake.llm.frames import chunked_udf, with_struct_fields

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# A section runs from a header line such as `[production]` to the next one or the end of the text.
_SECTION_HEADER = re.compile(r"^\[[^\[\]\n]+\][ \t\r]*$", re.MULTILINE)
_PARAGRAPH_END = re.compile(r"\n[ \t\r]*(?=\n)")
_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_FINDINGS_SCHEMA = "array<struct<kind string, start long, end long, credential long>>"
_FINDING_ARROW_TYPE = pa.struct(
    {"kind": pa.string()} | dict.fromkeys(["start", "end", "credential"], "int64")
)


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern that captures a credential part of at least `min_length` characters in group 1.

    `hint` is an RE2 prefilter that matches wherever `pattern` can, so most texts skip the search.
    A pattern without a role is reported but never linked. If `with_key` is set, the reported span
    begins at the start of the full match, though only the captured part is linked and masked.
    """

    name: str
    role: str | None
    pattern: str
    hint: str
    min_length: int = 1
    weak: bool = False
    with_key: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (reported start, part start, part end) for each leftmost non-overlapping match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[1]) >= self.min_length:
                yield match.start(0 if self.with_key else 1), *match.span(1)


def _build_assignment_pattern(
    name: str, role: str, key_regex: str, value_chars: str, **options: int
) -> CredentialPattern:
    prefix = f"(?i)(?:{key_regex}){_ASSIGNMENT_PATTERN}"
    return CredentialPattern(name, role, f"{prefix}({value_chars}+)", prefix, **options)


CREDENTIAL_PATTERNS = (
    _build_assignment_pattern(
        "assign",
        SECRET,
        "password|passwd|secret|token|api_?key",
        r"[\w+/.=-]",
        min_length=12,
        with_key=True,
    ),
    CredentialPattern("access", IDENTIFIER, "(AKIA[A-Z0-9]+)", "AKIA", min_length=18),
    # Commit IDs and card numbers also match, so this pattern never confirms a weak candidate.
    CredentialPattern("hex", None, "([0-9a-f]{16,})", "[0-9a-f]{16}"),
    _build_assignment_pattern(
        "account",
        IDENTIFIER,
        "user(?:_?name|_?id)?|login|(?:client|account|app|key)_?s?id",
        "[A-Za-z0-9_.@+-]",
        min_length=2,
        weak=True,
    ),
    _build_assignment_pattern(
        "passphrase",
        SECRET,
        "pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret|private)_?key",
        r"""[^\s"',;]""",
        min_length=4,
        weak=True,
    ),
    CredentialPattern(
        "bare_key",
        SECRET,
        r"(?<![\w+/.-])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])(?=[\w+/-]*\d)([\w+/-]{32,}={0,2})",
        r"[\w+/-]{32}",
        weak=True,
    ),
    CredentialPattern(
        "url_password", SECRET, r"://[^\s:/@]+:([^\s/@]+)@", "://", weak=True
    ),
    CredentialPattern(
        "url", ENDPOINT, r"""\b([a-z][a-z0-9+]{1,15}://[^\s"'<>]+)""", "://", weak=True
    ),
    _build_assignment_pattern(
        "host",
        ENDPOINT,
        "host(?:name)?|server|endpoint",
        r"[\w.:/-]",
        min_length=4,
        weak=True,
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        r"(?<![\w.])(\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?)(?!\.?\d)",
        r"\d\.\d+\.\d+\.\d",
        weak=True,
    ),
)


class _CredentialPart(NamedTuple):
    start: int
    order: int
    end: int
    kind: CredentialPattern
    reported_start: int
    credential: int | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Links a secret to every identifier or endpoint in its section, regardless of distance.

    Outside sections, parts must be in the same paragraph and at most `reach` characters apart.
    Every row is scanned independently and returned. Null or empty text has no findings.
    """

    kinds: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS
    reach: int = 200

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add a `secrets` array of findings, sorted by `start` and then by their order in `kinds`.

        Offsets are in code points. An `assign` span covers the whole assignment, key included.
        Linked parts share a `credential` ID, the first part's start; it is null for unlinked parts.
        """

        def find_secrets(texts: pa.Array) -> pa.Array:
            rows = [(_format_findings(findings),) for findings in self._findings(texts)]
            return pa.array(rows, pa.struct({"secrets": pa.list_(_FINDING_ARROW_TYPE)}))

        return with_struct_fields(
            documents, chunked_udf(find_secrets, f"secrets {_FINDINGS_SCHEMA}")("text")
        )

    def redact(self, documents: DataFrame, mask: str = "<SECRET>") -> DataFrame:
        """Replace each finding in `text` with `mask`, merging overlapping findings.

        Assignment keys and null values are preserved.
        """

        def redact_secrets(texts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), self._findings(texts))
            rows = [
                (_mask_findings(text, findings, mask) if findings else text,)
                for text, findings in pairs
            ]
            return pa.array(rows, pa.struct({"text": pa.string()}))

        return with_struct_fields(
            documents, chunked_udf(redact_secrets, "text string")("text")
        )

    def _findings(self, texts: pa.Array) -> Iterator[list[_CredentialPart]]:
        hint_masks = [
            pc.match_substring_regex(texts, kind.hint).fill_null(False)
            for kind in self.kinds
        ]
        for row_index, hint_matches in enumerate(np.transpose(hint_masks).tolist()):
            if not any(hint_matches):
                yield []
                continue
            text = texts[row_index].as_py()
            parts = sorted(
                _CredentialPart(start, order, end, kind, reported_start)
                for order, kind in enumerate(self.kinds)
                if hint_matches[order]
                for reported_start, start, end in kind.spans(text)
            )
            yield self._linked(text, parts)

    def _linked(self, text: str, parts: list[_CredentialPart]) -> list[_CredentialPart]:
        """Return the parts that are strong or linked, dropping weak duplicates of strong parts."""
        strong_spans = {
            (part.start, part.end, part.kind.role)
            for part in parts
            if not part.kind.weak
        }
        parts = [
            p
            for p in parts
            if not p.kind.weak or (p.start, p.end, p.kind.role) not in strong_spans
        ]
        parents: dict[int, int] = {}

        def find_root(index: int) -> int:
            while parents.setdefault(index, index) != index:
                parents[index] = parents[parents[index]]
                index = parents[index]
            return index

        for pair in self._interval_join(text, parts):
            low_root, high_root = sorted(map(find_root, pair))
            parents[high_root] = low_root
        credential_ids = {
            index: parts[find_root(index)].reported_start for index in parents
        }
        return [
            part._replace(credential=credential_ids.get(index))
            for index, part in enumerate(parts)
            if index in parents or not part.kind.weak
        ]

    def _interval_join(
        self, text: str, parts: list[_CredentialPart]
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs that link complementary parts within range, using a sweep line."""
        section_ends = [
            *(match.start() for match in _SECTION_HEADER.finditer(text)),
            len(text),
        ]
        prose_end = section_ends[0]
        paragraph_breaks = _PARAGRAPH_END.finditer(text, 0, prose_end)
        paragraph_ends = [*(match.start() for match in paragraph_breaks), prose_end]
        active_intervals: dict[bool, list[tuple[int, int]]] = {True: [], False: []}
        for index, (start, _, end, kind, *_) in enumerate(parts):
            if kind.role is None:
                continue
            is_secret = kind.role == SECRET
            overlaps = [
                (limit, i)
                for limit, i in active_intervals[not is_secret]
                if limit >= start
            ]
            yield from ((other_index, index) for _, other_index in overlaps)
            # These are now one connected component, so keep only the interval that ends last.
            active_intervals[not is_secret] = [max(overlaps)] if overlaps else []
            if start < prose_end:
                limit = min(
                    end + self.reach,
                    paragraph_ends[bisect_right(paragraph_ends, start)],
                )
            else:
                limit = section_ends[bisect_right(section_ends, start)]
            active_intervals[is_secret].append((limit, index))


def _format_findings(findings: list[_CredentialPart]) -> list[tuple]:
    ordered = sorted(findings, key=lambda part: (part.reported_start, part.order))
    return [
        (part.kind.name, part.reported_start, part.end, part.credential)
        for part in ordered
    ]


def _mask_findings(text: str, findings: list[_CredentialPart], mask: str) -> str:
    segments, position = [], 0
    for start, _, end, *_ in findings:
        if start >= position:
            segments += [text[position:start], mask]
        position = max(position, end)
    return "".join([*segments, text[position:]])
