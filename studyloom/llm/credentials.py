"""Detect credentials in texts and link the parts of multi-part credentials.

A credential has up to three parts: an identifier, a secret and an endpoint. Some parts, such as a
cloud access key, are high-confidence matches (``Evidence.CERTAIN``). Others are weak candidates: a
username, host or random-looking token is harmless alone. A weak candidate is reported only if an
interval join finds a complementary part nearby in the same scope (the text between blank lines).

Scopes never span documents, so the join runs as a sort-merge inside the task with no shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.batches import as_list, make_chunked_udf
from studyloom.llm.columns import sanitized_text, with_struct_fields

MAX_LINK_DISTANCE = 200
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Evidence(IntEnum):
    """The type of evidence that a match is part of a credential."""

    SHAPE = 1
    LABEL = 2
    CERTAIN = 3


@dataclass(frozen=True)
class Kind:
    """A detection rule. The span is the ``part`` capture group if defined, else the full match.

    A match is dropped if its ``value`` group has fewer than ``min_value`` characters.
    """

    name: str
    role: str
    evidence: Evidence
    pattern: str
    min_value: int = 0

    def find(self, text: str) -> Iterator["Part"]:
        pattern = re.compile(self.pattern, re.ASCII)
        for match in pattern.finditer(text):
            if not self.min_value or len(match["value"]) >= self.min_value:
                yield Part(*match.span(pattern.groupindex.get("part", 0)), self)

    def is_backed_by(self, other: "Kind") -> bool:
        """Return whether a nearby match of ``other`` supports reporting a match of this kind.

        The roles must differ. Unless ``other`` is high-confidence, one of the two must be a secret
        and at least one must be matched by a label.
        """
        has_label = Evidence.LABEL in (self.evidence, other.evidence)
        is_plausible = has_label and SECRET in (self.role, other.role)
        return other.role != self.role and (
            other.evidence is Evidence.CERTAIN or is_plausible
        )


class Part(NamedTuple):
    start: int
    end: int
    kind: Kind


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""


def _build_assignment_pattern(key_pattern: str) -> str:
    return rf"""(?i)(?<![a-z0-9])(?:{key_pattern}){_ASSIGNMENT_OPERATOR_PATTERN}[^\s"',;&]+"""


_SECRET_ASSIGNMENT_PATTERN = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)"
_PASSWORD_NAMES = "pass(?:word|wd|phrase)?|pwd|pin|auth|secret|token|(?:api)?key"
_USER_NAMES = "user(?:_?name|_?id)?|uid|login|account(?:_?name)?|(?:client|app|key)_?id"
_HOST_NAMES = "host(?:_?name)?|server|endpoint"
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64_CHAR}*?{char_class})" for char_class in ("[0-9]", "[a-z]", "[A-Z]")
)
_OPAQUE_TOKEN_PATTERN = f"(?<!{_BASE64_CHAR})(?={_BASE64_CHAR}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64_CHAR}+=*"
_HOST_PATTERN = r"[\w-]++(?:\.[\w-]++)*+(?::\d{1,5})?"

# When weak candidates overlap, the kind listed first takes precedence.
KINDS = (
    Kind("assign", SECRET, Evidence.CERTAIN, _SECRET_ASSIGNMENT_PATTERN, min_value=6),
    Kind("access", IDENTIFIER, Evidence.CERTAIN, "AKIA[A-Z0-9]{16,}"),
    Kind("hex", SECRET, Evidence.CERTAIN, "[0-9a-f]{24,}"),
    Kind(
        "url_user",
        IDENTIFIER,
        Evidence.LABEL,
        r"://(?P<part>[^\s:/@]++)(?::[^\s/@]*+)?@",
    ),
    Kind("url_password", SECRET, Evidence.LABEL, r"://[^\s:/@]*+:(?P<part>[^\s/@]++)@"),
    Kind(
        "url_host",
        ENDPOINT,
        Evidence.SHAPE,
        rf"://(?:[^\s/@]*+@)?(?P<part>{_HOST_PATTERN})",
    ),
    Kind(
        "password", SECRET, Evidence.LABEL, _build_assignment_pattern(_PASSWORD_NAMES)
    ),
    Kind("user", IDENTIFIER, Evidence.LABEL, _build_assignment_pattern(_USER_NAMES)),
    Kind("host", ENDPOINT, Evidence.LABEL, _build_assignment_pattern(_HOST_NAMES)),
    Kind(
        "email",
        IDENTIFIER,
        Evidence.SHAPE,
        r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
    ),
    Kind(
        "address", ENDPOINT, Evidence.SHAPE, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b"
    ),
    Kind("opaque", SECRET, Evidence.SHAPE, _OPAQUE_TOKEN_PATTERN),
)
CERTAIN_KINDS = tuple(kind.name for kind in KINDS if kind.evidence is Evidence.CERTAIN)

# Nothing is reported without a high-confidence part or a secret, and this pattern matches both.
_PREFILTER_PATTERN = f"(?i)(?:{_PASSWORD_NAMES}){_ASSIGNMENT_OPERATOR_PATTERN}|://[^ /@]*@|{_BASE64_CHAR}{{20}}"
_SCOPE_BREAK = re.compile(r"\n[\t\r ]*+\n")
_SPANS_SCHEMA = "array<struct<kind: string, role: string, start: long, end: long, credential: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [(name, pa.string()) for name in ("kind", "role")]
        + [(name, pa.int64()) for name in ("start", "end", "credential")]
    )
)


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Add a ``spans`` column of credential parts, sorted by ``start`` and then ``KINDS`` order.

    Each span has a ``kind``, a ``role``, ``start`` and exclusive ``end`` offsets in code points, and
    a ``credential`` id shared by parts chained at most ``max_distance`` apart within a scope.
    Null and empty texts have no spans, and runtime is linear in text length. Rows are scanned
    independently, so ids and duplicates have no effect. An existing ``spans`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = pa.array(scan_texts(texts, max_distance), _SPANS_ARROW_TYPE)
        return pa.StructArray.from_arrays([spans], ["spans"])

    scan_udf = make_chunked_udf(docs.sparkSession, scan_batch, f"spans {_SPANS_SCHEMA}")
    return with_struct_fields(docs, scan_udf(sanitized_text()))


def redact_credentials(
    docs: DataFrame, mask: str = "[REDACTED]", max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each ``find_credentials`` span in ``text`` with ``mask``, merging overlapping spans.

    No rows are dropped. Null texts stay null, and other columns are unchanged.
    """

    def redact_text(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                segments += [text[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return "".join([*segments, text[cursor:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, as_list(texts), scan_texts(texts, max_distance)),
            pa.string(),
        )

    redacted = make_chunked_udf(docs.sparkSession, redact_batch, "string")(
        sanitized_text()
    )
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))


def scan_texts(
    texts: pa.Array, max_distance: int = MAX_LINK_DISTANCE
) -> list[list[dict]]:
    """Return each text's credential spans. A cheap prefilter skips the full scan for most texts."""
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    candidate_spans = (
        _link_parts(text, max_distance) for text in as_list(texts.filter(is_candidate))
    )
    return [next(candidate_spans) if flag else [] for flag in is_candidate]


def _link_parts(text: str, max_distance: int) -> list[dict]:
    parts = _find_candidates(text)
    scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]

    def to_interval(part: Part) -> tuple[int, int]:
        """Return the part's span, shifted so parts in different scopes are too far apart to link."""
        shift = bisect_right(scope_breaks, part.start) * (max_distance + 1)
        return part.start + shift, part.end + shift

    confirmed_parts = []
    for kind in KINDS:
        matches = [part for part in parts if part.kind is kind]
        if matches and kind.evidence is not Evidence.CERTAIN:
            supporting_parts = (part for part in parts if kind.is_backed_by(part.kind))
            matches = compress(
                matches,
                _is_near(
                    map(to_interval, matches),
                    map(to_interval, supporting_parts),
                    max_distance,
                ),
            )
        confirmed_parts += matches

    spans, credential_id, window_end = [], -1, -1
    for part in sorted(confirmed_parts, key=lambda part: part.start):
        start, end = to_interval(part)
        credential_id += start > window_end
        window_end = max(window_end, end + max_distance)
        metadata = {
            "kind": part.kind.name,
            "role": part.kind.role,
            "credential": credential_id,
        }
        spans.append({**metadata, "start": part.start, "end": part.end})
    return spans


def _find_candidates(text: str) -> list[Part]:
    """Return all high-confidence parts, plus weak ones that overlap no part of an earlier kind."""
    parts: list[Part] = []
    for kind in KINDS:
        matches = list(kind.find(text))
        if matches and kind.evidence is not Evidence.CERTAIN:
            overlaps = _is_near(
                (part[:2] for part in matches), (part[:2] for part in parts), -1
            )
            matches = [
                part for part, has_overlap in zip(matches, overlaps) if not has_overlap
            ]
        parts += matches
    return parts


def _is_near(
    intervals: Iterable[tuple[int, int]],
    others: Iterable[tuple[int, int]],
    max_gap: int,
) -> list[bool]:
    """Flag each interval that is within ``max_gap`` of any in ``others`` (an interval semi-join)."""
    others = sorted(others)
    starts = [start for start, _ in others]
    max_ends = list(accumulate((end for _, end in others), max, initial=float("-inf")))
    return [
        max_ends[bisect_right(starts, end + max_gap)] >= start - max_gap
        for start, end in intervals
    ]
