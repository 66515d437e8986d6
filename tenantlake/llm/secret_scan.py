"""Secrets in text: known forms, and strings too random to be language.

Besides password assignments, access keys and long hex strings, a window
slides over every long unbroken string and measures the Shannon entropy of its
characters.  The counts are updated by one character in and one out, so the cost
is linear in the string.  An allow-list suppresses identifiers that look random
but are no secret.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.spans import SPANS

KINDS = ["assign", "access", "hex"]
KEYWORDS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# The character classes a secret may be written in, and the bits per character from which a window is suspect.
# Twenty random characters have about 3.2 bits as hex digits and 4.0 as letters and digits.
CLASSES = [(frozenset("0123456789abcdef"), 2.9), (frozenset("0123456789ABCDEF"), 2.9),
           (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), 3.7)]
# Not secret: plain words joined by dashes and the like, numbers and UUIDs.
ALLOWED = [r"[A-Za-z]+(?:[+/_=-]+[A-Za-z]+)*[+/_=-]*", r"[0-9+/_=-]+",
           r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"]
# Placeholders from manuals.  Only the suspect part counts: plain words before and after it, as in a path, say nothing of it.
PLACEHOLDER = re.compile(r"EXAMPLE|example|xxxx|XXXX")
BESIDE = re.compile(r"^(?:(?:[A-Z]?[a-z]*|[A-Z]+)[/=]+)+|(?:[/=]+(?:[A-Z]?[a-z]*|[A-Z]+))+$")
SHARE = [n * math.log2(n) / WINDOW if n else 0.0 for n in range(WINDOW + 1)]


def random_windows(text: str, characters: frozenset, bits: float) -> list[tuple[int, int]]:
    """Merged windows of ``text`` that hold only ``characters``, a digit among them, at ``bits`` or more each."""
    found: list[tuple[int, int]] = []
    counts: dict[str, int] = {}
    outside = digits = 0
    repeats = 0.0  # the entropy is log2(WINDOW) less this sum over the counts
    for i, c in enumerate(text):
        n = counts[c] = counts.get(c, 0) + 1
        repeats += SHARE[n] - SHARE[n - 1]
        outside += c not in characters
        digits += c.isdigit()
        if i >= WINDOW:
            old = text[i - WINDOW]
            n = counts[old] = counts[old] - 1
            repeats += SHARE[n] - SHARE[n + 1]
            outside -= old not in characters
            digits -= old.isdigit()
        if i >= WINDOW - 1 and not outside and digits and math.log2(WINDOW) - repeats >= bits:
            start = i - WINDOW + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def secret_spans(text: str | None, allowed: re.Pattern) -> list[dict]:
    """All spans by start, then kind; entropy spans inside one of the known forms are left out."""
    if not text:
        return []
    known = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        known += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    known += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found = list(known)
    for m in CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        windows = sorted({w for characters, bits in CLASSES for w in random_windows(m[0], characters, bits)})
        reach = 0
        for start, end in windows:
            example = PLACEHOLDER.search(BESIDE.sub("", m[0][start:end]))
            start, end = m.start() + max(start, reach), m.start() + end
            if end > start and not example and not any(a <= start and end <= b for a, _, b in known):
                found.append((start, 3, end))
            reach = max(reach, end - m.start())
    names = [*KINDS, "entropy"]
    return [{"start": a, "rank": k, "end": b, "kind": names[k]} for a, k, b in sorted(found)]


def find_secrets(docs: DataFrame, allow: tuple[str, ...] = ()) -> DataFrame:
    """Add ``__spans``: every secret in each whole text; none for a null or empty one.

    ``allow`` adds patterns of whole strings that are no secret to the built-in list.
    """
    pattern = "|".join(f"(?:{p})" for p in (*ALLOWED, *allow))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        allowed = re.compile(pattern)
        for texts in batches:
            yield pa.array([secret_spans(t.as_py(), allowed) for t in texts], kind)

    return docs.withColumn("__spans", spans("text"))
