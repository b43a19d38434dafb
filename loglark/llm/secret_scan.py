"""Secrets in texts: assignments, access keys, hex keys and high-entropy strings.

Three patterns find secrets by their form. Anything else that looks random is
found by its entropy: over every candidate string (a long run of letters,
digits and key punctuation) a window slides whose character counts are kept
up to date, so each step costs the same however wide the window is. The limit
depends on the characters the window draws from, since 16 hex digits can never
reach the entropy of 64 different letters. Known harmless forms are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Bits per character that a window of 20 characters must reach, by the characters it draws from.
WINDOW = 20
LIMITS = ((re.compile(r"[0-9]+"), math.inf), (re.compile(r"[0-9a-fA-F]+"), 3.1), (re.compile(r".+"), 3.8))

# Strings of these forms are not secrets, however random they look.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"[^0-9]*",  # words, paths and identifiers without any digit
    r"(?i:.*(example|placeholder|x{6}|0{8}|1234567).*)",
)

# Slugs and lower-case paths: joined words look random together, so each part is judged alone.
SLUG = re.compile(r"[a-z]+([/_=-]+[a-z0-9]+)+")
PART = re.compile(r"[a-z0-9]+")


def secret_spans(texts: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All secrets of a text column as ``array<struct<kind, start, end>>``, by start, then kind.

    Offsets count code points, the end is exclusive. Kinds are ``assign``
    (a named password, token or key with 6 or more characters), ``access``
    (access key ids), ``hex`` (24 or more hex digits) and ``entropy``.
    An entropy span never overlaps a span of another kind. ``allowed`` holds
    patterns that suppress a whole candidate string of the last kind; of slugs
    and lower-case paths only the parts that look random by themselves are
    secrets. NULL and empty texts have no secrets.
    """
    harmless = _any(allowed)

    @F.arrow_udf(SPANS)
    def find(column: pa.Array) -> pa.Array:
        return pa.array(
            [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in _find(x.as_py() or "", harmless)] for x in column],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
        )

    return find(texts.cast("string"))


def masked(texts: Column, by: str = "[secret]", allowed: Sequence[str] = ALLOWED) -> Column:
    """The texts with every secret replaced; overlapping spans are replaced together. NULL stays NULL."""
    harmless = _any(allowed)

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        texts = (x.as_py() for x in column)
        return pa.array([x and _mask(x, _find(x, harmless), by) for x in texts], pa.string())

    return mask(texts.cast("string"))


def _any(patterns: Sequence[str]) -> re.Pattern:
    return re.compile("|".join(f"(?:{x})" for x in patterns) if patterns else r"(?!)")


def _mask(text: str, spans: list[tuple[int, int, int]], by: str) -> str:
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], by]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _find(text: str, harmless: re.Pattern) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken = sorted((a, b) for a, _, b in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end or harmless.fullmatch(text, start, end):
            continue
        if SLUG.fullmatch(text, start, end):
            found += [(x.start(), 3, x.end()) for x in PART.finditer(text, start, end) if random_parts(x[0])]
        else:
            found += [(start + a, 3, start + b) for a, b in random_parts(m[0])]
    return sorted(found)


def random_parts(text: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """The stretches covered by windows whose entropy reaches the limit of their character class."""
    if len(text) < window:
        return []
    limit = next(bits for form, bits in LIMITS if form.fullmatch(text))
    weigh = [k * math.log2(k) if k else 0.0 for k in range(window + 1)]
    counts: dict[str, int] = {}
    total, parts = 0.0, []
    for k, char in enumerate(text):
        if k >= window:
            n = counts[text[k - window]]
            total += weigh[n - 1] - weigh[n]
            counts[text[k - window]] = n - 1
        n = counts.get(char, 0)
        total += weigh[n + 1] - weigh[n]
        counts[char] = n + 1
        if k >= window - 1 and math.log2(window) - total / window >= limit:
            start = k + 1 - window
            if parts and start <= parts[-1][1]:
                parts[-1] = (parts[-1][0], k + 1)
            else:
                parts.append((start, k + 1))
    return parts
