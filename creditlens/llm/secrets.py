"""Finds credentials in documents, including those that only their company gives away.

Some strings are credentials by their form: assignments to a name such as ``password``, access key
ids and long hexadecimal keys.  Others are weak candidates: a random-looking string, an account
name or a service address mean little alone.  They are reported only where the parts complement
each other, found by joining each part's neighbourhood with the others within one paragraph.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE, LEAST_ACCESS_ID = 6, 20

#: Possessive repeats cannot backtrack, which keeps runs of any length linear.
RANDOM_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=-])")
ACCOUNT = re.compile(r"""\b(?:user(?:name|_id)?|login|account(?:_id)?|client_?id|key_?id|tenant)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,}+)""", re.ASCII | re.IGNORECASE)
ENDPOINT = re.compile(r"""\b(?:[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]{4,}+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}+(?::[0-9]{2,5})?)""", re.ASCII | re.IGNORECASE)
PARAGRAPH = re.compile(r"\n[ \t\r]*\n")
#: Bits a sign that a random-looking string must carry.
LEAST_ENTROPY = 3.5
#: Signs between two parts of one credential at most.
REACH = 300

KINDS = ("assign", "access", "hex", "secret", "account", "endpoint")
#: What a part must have near it to be reported, if it is a weak candidate.
COMPLEMENTS = {"secret": ("access", "account", "endpoint"), "account": ("assign", "hex", "secret"), "endpoint": ("assign", "hex", "secret")}

_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Every account name or service address holds one of these.
_COMPANY_WORDS = ("user", "login", "account", "client", "key", "tenant", "://", "host", "endpoint", "server")
#: Marks hexadecimal digits as ``h``, which finds long runs without a pattern search.
_HEX_MARKS = bytes(104 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
Span = tuple[str, int, int]


def certain_spans(text: str) -> list[Span]:
    """Credentials that their form proves; positions count code points, the end is exclusive."""
    found: list[Span] = []
    lower = text.lower()
    if any(w in lower for w in _WORDS):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_ID.finditer(text) if len(m[0]) >= LEAST_ACCESS_ID]
    if b"h" * 24 in text.encode("latin-1", "replace").translate(_HEX_MARKS):
        found += [("hex", *m.span()) for m in HEX_KEY.finditer(text)]
    return found


def _random_looking(value: str) -> bool:
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= LEAST_ENTROPY


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The ``spans`` that overlap none of the ``others``."""
    if not others:
        return spans
    # The others can overlap each other: for each start, the furthest end so far.
    others = sorted(others, key=lambda s: s[1])
    starts, furthest = [s[1] for s in others], list(accumulate((s[2] for s in others), max))
    return [s for s in spans if not (i := bisect_left(starts, s[2])) or furthest[i - 1] <= s[1]]


def weak_spans(text: str, certain: list[Span]) -> list[Span]:
    """Candidates that need company; those that lie in a certain span are part of it."""
    lower = text.lower()
    if not certain and not any(w in lower for w in _COMPANY_WORDS):
        return []  # a random string has no company here
    endpoints = [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    secrets = [("secret", *m.span()) for m in RANDOM_STRING.finditer(text) if _random_looking(m[0])]
    accounts = [("account", *m.span()) for m in ACCOUNT.finditer(text)]
    # The path of a link can look random, but belongs to the link.
    return _apart(_apart(secrets, endpoints) + accounts + endpoints, certain)


def linked(text: str, certain: list[Span], weak: list[Span], reach: int = REACH) -> list[Span]:
    """The weak candidates with a complementary part within ``reach`` signs of the same paragraph."""
    breaks = [m.span() for m in PARAGRAPH.finditer(text)]
    parts: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    for kind, start, end in certain + weak:
        parts[kind].append((start, end))
    starts = {k: sorted(x[0] for x in v) for k, v in parts.items()}
    ends = {k: sorted(x[1] for x in v) for k, v in parts.items()}

    def meets(kind: str, low: int, start: int, end: int, high: int) -> bool:
        """True if a part of ``kind`` ends from ``low`` to ``start``, or starts from ``end`` to ``high``; none completes itself."""
        before, after = ends[kind], starts[kind]
        return bisect_right(before, start) > bisect_left(before, low) or bisect_right(after, high) > bisect_left(after, end)

    out = []
    for kind, start, end in weak:
        i = bisect_right(breaks, (start, end))
        low = max(start - reach, breaks[i - 1][1] if i else 0)
        high = min(end + reach, breaks[i][0] if i < len(breaks) else len(text))
        if any(meets(other, low, start, end, high) for other in COMPLEMENTS[kind]):
            out.append((kind, start, end))
    return out


def credential_spans(text: str | None) -> list[Span]:
    """All credentials of a text by start, then kind in the order of ``KINDS``; none for null."""
    text = text or ""
    certain = certain_spans(text)
    return sorted(certain + linked(text, certain, weak_spans(text, certain)), key=lambda s: (s[1], KINDS.index(s[0])))


def find_credentials(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``credentials``, an array of ``(kind, start, end)``.

    Every row is kept, whatever its columns hold.  Null and empty texts have an empty array.  Texts
    are searched whole, each on its own, so hot sources and repeated rows need no care.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = ([dict(zip(("kind", "start", "end"), s)) for s in credential_spans(t.as_py())] for t in texts)
        return pa.array(rows, type=_SPANS)

    return docs.withColumn("credentials", spans(F.col(text)))
