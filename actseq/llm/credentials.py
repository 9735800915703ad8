"""Secrets in texts, with weak candidates confirmed by their complementary parts.

Strong patterns are reported wherever they occur: assignments to names such as password,
access ids and long hexadecimal strings. A credential often comes in several parts of
which none is telling alone: an identifier (user name, mail address or access id), a
secret value and an endpoint (URL, host or IP address). Such parts are weak candidates.
Within each scope, a paragraph, the intervals of secret values are joined with those of
identifiers and endpoints, and only parts that find their complement are reported. In
prose they must lie within ``REACH`` characters; in a block of settings, most of whose
lines are a name and a value, the whole block is one context.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters between two parts of one credential in prose at most.
REACH = 200
#: (kind, pattern, group that must have the least length, least length), in order of report.
STRONG = [
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = [*(kind for kind, *_ in STRONG), "identifier", "value", "endpoint"]
#: Parts of credentials that prove nothing alone.
IDENTIFIER = re.compile(
    r"(?<![a-z0-9])(?:user(?:name)?|login|client_id|account(?:_?name)?)[\"']?\x20*[:=]\x20*[\"']?[\w.@-]{3,64}|\b[\w.+-]{1,64}@[\w-]{1,64}(?:\.[\w-]{1,64})+",
    re.I | re.A,
)
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{1,5})?\b", re.A)
#: Long mixed strings, but not the name that an identifier gives with ``name=value``.
VALUE = re.compile(
    r"(?<![\w+/-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])"
    r"(?<!(?i:user=))(?<!(?i:username=))(?<!(?i:login=))(?<!(?i:client_id=))(?<!(?i:account=))(?<!(?i:accountname=))(?<!(?i:account_name=))"
    r"[\w+/-]{20,}={0,2}",
    re.A,
)
#: Shorter or plainer secrets that their name gives away.
NAMED = re.compile(r"""(?<![a-z])(?:pass|pwd|(?:secret|secret_access|account)_?key)=["']?([^\s"'<>;&]{8,})""", re.I)
_SCOPE = re.compile(r"\n\s*\n")
_SETTING = re.compile(
    r"""[ \t]*(?:export[ \t]+|-[ \t]+)?["']?[\w.-]+["']?[ \t]*[:=][ \t]*(?:"[^"]*"|'[^']*'|[^\s"']\S*)?[ \t]*[,;]?[ \t]*(?:\#.*)?"""
)

Span = tuple[int, int, int]  # start, position of the kind in KINDS, end


def strong_spans(text: str) -> list[Span]:
    found = []
    for kind, (_, pattern, group, least) in enumerate(STRONG):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def is_settings(block: str) -> bool:
    """Whether a block has several lines and most of them are a name and a value."""
    lines = [line for line in block.splitlines() if line.strip()]
    return len(lines) > 1 and 2 * sum(_SETTING.fullmatch(line) is not None for line in lines) > len(lines)


def near(spans: list[Span], others: list[Span], cuts: list[int], settings: Callable[[int], bool]) -> Iterator[Span]:
    """Those of ``spans`` with one of ``others`` in the same scope and, in prose, within reach; sorted input."""
    starts = [s[0] for s in others]
    longest = max((s[2] - s[0] for s in others), default=0)
    for span in spans:
        scope = bisect_right(cuts, span[0])
        first = cuts[scope - 1] if scope else 0
        low = max(first, span[0] - REACH - longest)
        high = min(cuts[scope] if scope < len(cuts) else span[2] + REACH, span[2] + REACH)
        candidates = range(bisect_left(starts, low), bisect_right(starts, high))
        if any(others[i][2] >= span[0] - REACH for i in candidates):
            yield span
        elif (i := bisect_left(starts, first)) < len(starts) and bisect_right(cuts, starts[i]) == scope and settings(scope):
            yield span


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts confirmed by their complement; what a strong span covers isn't repeated."""
    covered = sorted(strong)
    starts = [s[0] for s in covered]
    reached = []  # the furthest end of the spans so far
    for _, _, end in covered:
        reached.append(max(end, reached[-1] if reached else 0))

    def weak(pattern: re.Pattern, kind: int, group: int = 0) -> list[Span]:
        spans = [(m.start(group), kind, m.end(group)) for m in pattern.finditer(text)]
        return [s for s in spans if not (i := bisect_left(starts, s[2])) or reached[i - 1] <= s[0]]

    # Where both patterns find a value, the longer span holds.
    values = list({s[0]: s for s in sorted(weak(VALUE, 4) + weak(NAMED, 4, 1))}.values())
    if not values and not strong:
        return []
    companions = sorted(weak(IDENTIFIER, 3) + weak(ENDPOINT, 5) + [s for s in strong if s[1] == 1])
    cuts = [m.start() for m in _SCOPE.finditer(text)]
    secrets = sorted(values + [s for s in strong if s[1] == 0])  # plain hexadecimal may be any checksum

    @cache
    def settings(scope: int) -> bool:
        return is_settings(text[cuts[scope - 1] if scope else 0 : cuts[scope] if scope < len(cuts) else None])

    found = near(companions, secrets, cuts, settings)
    return [*near(values, companions, cuts, settings), *(s for s in found if s[1] != 1)]


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Strong spans and all spans, each by start and then kind; none for a null text."""
    text = text or ""
    strong = sorted(strong_spans(text))
    return strong, sorted(strong + linked_spans(text, strong))


def secret_spans(text: Column) -> Column:
    """array<struct<kind, start, end, strong>> of each text, in code points, the end exclusive."""

    def run(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            _, spans = find_spans(value.as_py())
            found.append([{"kind": KINDS[k], "start": a, "end": b, "strong": k < len(STRONG)} for a, k, b in spans])
        return pa.array(found, _SPANS)

    return F.arrow_udf(run, "array<struct<kind: string, start: bigint, end: bigint, strong: boolean>>")(text)


_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strong", pa.bool_())])
)


def redacted(text: Column, mask: str = "[secret]") -> Column:
    """The text with every reported span replaced; overlapping spans are replaced once."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([_masked(t.as_py(), mask) for t in texts], pa.string())

    return F.arrow_udf(run, "string")(text)


def _masked(text: str | None, mask: str) -> str | None:
    spans = find_spans(text)[1]
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
