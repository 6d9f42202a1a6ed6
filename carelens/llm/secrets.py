"""Secrets in texts, with credentials that are spread over several parts linked together.

Some parts betray themselves: a value assigned to a word such as ``password``,
an access key id, or a long hexadecimal string. Other parts are weak: an account
name, a random-looking string, or the address of a server means little alone. The
weak parts of a text are joined by position with the parts that would complete
them, and are reported only where both stand within one scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# kinds that are reported wherever they occur, in the order of the report
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
BASE_KINDS = ("assign", "access", "hex")

# weak kinds, by the part of a credential that they could be
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
                     re.IGNORECASE | re.ASCII)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])[A-Za-z0-9+/_-]{20,}={0,2}")
UNBROKEN = re.compile(r"[A-Za-z0-9]{20,}")
SERVER = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]{4,}|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]{2,5})?(?![0-9.])")
# a web address is a server to log in to if it names a user or a port, or stands in a setting
WEB, LOGIN = re.compile(r"https?://"), re.compile(r"https?://[^/?#]*(?:@|:[0-9])")
SETTING = re.compile(r"""(?:url|uri|host|server|endpoint)["']?\x20*[:=]\x20*["']?$""", re.IGNORECASE | re.ASCII)
WORD = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}(?![a-z])")
NO_WORD = re.compile(r"[bcdfghjklmnpqrstvwxz]{5}", re.IGNORECASE)
WEAK_KINDS = ("account", "random", "server")
KINDS = (*BASE_KINDS, *WEAK_KINDS)

SECRET, IDENTIFIER, ENDPOINT = 0, 1, 2
ROLE = {"assign": SECRET, "hex": SECRET, "random": SECRET, "access": IDENTIFIER, "account": IDENTIFIER, "server": ENDPOINT}
# a secret is completed by an identifier or an endpoint, either of these by a secret
COMPLETED_BY = {SECRET: (IDENTIFIER, ENDPOINT), IDENTIFIER: (SECRET,), ENDPOINT: (SECRET,)}

Span = tuple[str, int, int]


def certain_parts(text: str) -> list[Span]:
    """Parts that are secrets by themselves; start and end count code points."""
    lower = text.lower()
    found: list[Span] = []
    if any(w in lower for w in ("passw", "secret", "token", "apikey", "api_key")):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


def _named(value: str) -> bool:
    """A string most of whose letters are in pieces that could be words, as in the names of classes and files."""
    pieces = [p for p in WORD.findall(value) if not NO_WORD.search(p) and re.search("[aeiouy]", p, re.IGNORECASE)]
    if any(c.islower() for c in value):  # capitals in a row are no words there
        pieces = [p for p in pieces if not p.isupper()]
    return 2 * sum(map(len, pieces)) > sum(c.isalpha() for c in value)


def _varied(value: str) -> bool:
    """A string that mixes letters with digits, or capital with small letters, the way generated keys do.

    With fewer than three digits it must not be made of words.
    """
    digits = sum(c.isdigit() for c in value)
    mixed = digits and any(c.isalpha() for c in value) or any(c.isupper() for c in value) and any(c.islower() for c in value)
    return bool(mixed) and len(set(value)) >= 12 and (digits >= 3 or not _named(value))


def _varied_in_address(value: str) -> bool:
    """The same within a server's address, where ordinary paths mix capitals and digits too.

    Each address completes the strings in it, so these need several digits or an
    unbroken run that is varied by itself.
    """
    return _varied(value) and (sum(c.isdigit() for c in value) >= 3 or any(map(_varied, UNBROKEN.findall(value))))


def weak_parts(text: str) -> list[Span]:
    found = [("server", m.start(), m.end()) for m in SERVER.finditer(text)] if "://" in text or "." in text else []
    starts, ends = [start for _, start, _ in found], [end for _, _, end in found]
    pages = {k for k, start in enumerate(starts) if WEB.match(text, start) and not LOGIN.match(text, start)
             and not SETTING.search(text, max(0, start - 30), start)}
    for m in RANDOM.finditer(text):
        before = bisect_right(starts, m.start())
        inside = before and ends[before - 1] > m.start()
        if (_varied_in_address if inside else _varied)(m.group()):
            found.append(("random", m.start(), m.end()))
            if inside:
                pages.discard(before - 1)  # an address that carries its own key
    found = [part for k, part in enumerate(found) if k not in pages]
    if "=" in text or ":" in text:
        found += [("account", m.start(), m.end()) for m in ACCOUNT.finditer(text)]
    return found


def _outside(certain: list[Span], weak: list[Span]) -> list[Span]:
    """The weak parts that overlap no certain one."""
    taken = sorted((start, end) for _, start, end in certain)
    reach, top = [], 0  # furthest end of the certain parts up to each one
    for _, end in taken:
        top = max(top, end)
        reach.append(top)
    free = []
    for part in weak:
        before = bisect_left(taken, (part[2], -1))
        if not before or reach[before - 1] <= part[1]:
            free.append(part)
    return free


def link_parts(certain: list[Span], weak: list[Span], scope: int) -> list[Span]:
    """The weak parts that have a completing part no more than ``scope`` code points away."""
    weak = _outside(certain, weak)
    by_role: dict[int, list[tuple[int, int]]] = {SECRET: [], IDENTIFIER: [], ENDPOINT: []}
    for kind, start, end in sorted(certain + weak, key=lambda s: s[2]):
        by_role[ROLE[kind]].append((end, start))
    # least start of each part and all that end later, as one part may contain another
    begins = {role: list(accumulate((start for _, start in reversed(parts)), min))[::-1] for role, parts in by_role.items()}
    kept = []
    for kind, start, end in weak:
        for role in COMPLETED_BY[ROLE[kind]]:
            others = by_role[role]
            at = bisect_left(others, (start - scope, -1))
            if at < len(others) and begins[role][at] <= end + scope:
                kept.append((kind, start, end))
                break
    return kept


def find_secrets(text: str | None, scope: int = 200) -> list[Span]:
    """All reported spans by start, then kind. Null and empty texts have none."""
    if not text:
        return []
    certain, weak = certain_parts(text), weak_parts(text)
    if weak:
        certain = certain + link_parts(certain, weak, scope)
    return sorted(certain, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, scope: int = 200) -> Column:
    """``array<struct<kind, start, end>>`` of a text's secrets; empty for null."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, scope)] for t in texts],
                         dtype=object)

    return find(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
