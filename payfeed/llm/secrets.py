"""Secrets in source code, configuration and text.

Three fixed patterns find assigned passwords and tokens, cloud access keys and
long hexadecimal strings. Beside them, text is read as name-literal pairs, as
source code, JSON, YAML, XML and settings files write them: strings of any
quotes and prefix, strings joined from parts, block values and bare words. A
literal given to a constant is followed to the names that the constant is
assigned to, before or after. A literal is reported when one of its names is that of a credential. Under names
such as `pwd` any quoted literal will do, also a phrase of several words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeed.llm.arrow import append_columns

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# A name, in quotes or brackets or with a type after it, and the sign that gives it a value.
TARGET = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?\]?[\x20\t]*+(?::[\x20\t]*+[A-Za-z_][\w.\[\]|,\x20]{0,60}?(?==(?!=)))?(?::=|=>|=(?!=)|:(?![:=]))[\x20\t]*+(?:\(\s*+)?""")
# A string: in three quotes, or in one with escapes, or in one as it stands.
STRING = re.compile(r'''[rbuRBUfF]{0,2}(?:"""(.*?)"""|\'\'\'(.*?)\'\'\'|"((?:[^"\\\n]|\\.)*+)"|\'((?:[^\'\\\n]|\\.)*+)\'|"([^"\n]*+)"|\'([^\'\n]*+)\')''', re.S)
JOIN = re.compile(r"""[\x20\t]*+(?:(?:\+|\\)[\x20\t]*+)?(?:\n[\x20\t]*+)?(?:\+[\x20\t]*+)?(?=[rbuRBUfF]{0,2}["'])""")
BLOCK = re.compile(r"[|>][+-]?\d?[\x20\t]*+\n([\x20\t]++)([^\n]++(?:\n\1[^\n]++)*+)")
INDENT = re.compile(r"\n([\x20\t]++)")
BARE = re.compile(r"""[^\s"',;(){}\[\]<>]++""")
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)[^<>]*+>([^<>]++)</")
PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
# How strongly a part of a name says that the value is a credential.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "credential": 3,
             "credentials": 3, "apikey": 3, "key": 1, "api": 1, "private": 1, "access": 1, "auth": 1, "encryption": 1}
NAME_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "auth")
LOWEST_SCORE = 3
LONGEST_CHAIN = 100  # constants given to constants
# Names with one of these parts are credentials by themselves, and the values of some may be phrases.
ITSELF = {part for part, weight in SENSITIVE.items() if weight == 3}
PHRASES = {"password", "passwd", "pwd", "passphrase"}
# Unless another part says that the value only tells about the credential.
ABOUT = {"description", "error", "field", "file", "format", "help", "hint", "label", "message", "name", "path", "pattern",
         "placeholder", "policy", "prompt", "text", "title", "type", "url"}
# Modes of a web request, which are given under the name "credentials".
MODES = ("include", "same-origin")


def name_score(name: str) -> int:
    """Sum of the weights of a name's parts, split at punctuation and at case changes."""
    return sum(SENSITIVE.get(part.lower(), 0) for part in PARTS.findall(name))


def literal_score(literal: str, phrase: bool = False) -> int:
    """1 for digits mixed with letters, 1 for 12 characters or more; -9 for placeholders, short values and,
    unless it may be a `phrase`, values with spaces."""
    if len(literal) < 6 or len(set(literal)) < 4 or literal[0] in "$<{%" or literal in MODES or " " in literal and not phrase:
        return -9
    mixed = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
    return int(mixed) + int(len(literal) >= 12)


def is_secret(name: str, literal: str, quoted: bool) -> bool:
    """Whether name and literal together look like a credential. A literal without quotes may
    be code or a path, so it needs more than a telling name."""
    score = name_score(name)
    if score < 2:
        return False
    parts = {part.lower() for part in PARTS.findall(name)}
    plain = quoted and not parts & ABOUT
    value = literal_score(literal, plain and bool(parts & PHRASES))
    return score + value > LOWEST_SCORE or plain and bool(parts & ITSELF) and score + value == LOWEST_SCORE


def read_value(text: str, at: int) -> tuple[int, int, bool] | None:
    """Start and end of the literal or name that begins at `at`, and whether it is a string or block. Joined strings count as one."""
    first = m = STRING.match(text, at)
    if m:
        while (joined := JOIN.match(text, m.end())) and (more := STRING.match(text, joined.end())):
            m = more
        return first.start(first.lastindex), m.end(m.lastindex), True
    if text[at:at + 1] in ("|", ">") and (inner := INDENT.search(text, at, at + 200)):
        line = text.rfind("\n", 0, at) + 1
        deeper = text[line:line + len(inner[1])].strip(" \t-")  # else the lines below aren't part of this value
        if deeper and (m := BLOCK.match(text, at)):
            return *m.span(2), True
    m = BARE.match(text, at)
    return (*m.span(), False) if m else None


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals whose own name, or a name their constant is passed on to, is sensitive."""
    given: dict[str, list[tuple[int, int, bool]]] = {}  # literals by name, in order
    passed = []  # (name, place, the constant it is given)
    for m in TARGET.finditer(text):
        value = read_value(text, m.end())
        if value:
            start, end, quoted = value
            word = text[start:end]
            if not quoted and word.isidentifier():
                passed.append((m[1], start, word))
            if quoted or not word.isidentifier() or any(c.isdigit() for c in word):
                given.setdefault(m[1], []).append(value)
    for m in ELEMENT.finditer(text):
        given.setdefault(m[1], []).append((*m.span(2), True))

    found = {(start, end) for name, values in given.items() for start, end, quoted in values if is_secret(name, text[start:end], quoted)}
    constants = {name: other for name, _, other in passed}
    for name, place, other in passed:
        seen = {name}
        while other not in given and other in constants and other not in seen and len(seen) < LONGEST_CHAIN:
            seen.add(other)
            other = constants[other]
        if other in given:  # its last value before this place, or else its first
            values = given[other]
            start, end, quoted = values[max(0, bisect_right(values, (place,)) - 1)]
            if is_secret(name, text[start:end], quoted):
                found.add((start, end))
    return sorted(found)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and kind. A
    literal wholly inside a span of the three patterns isn't reported again."""
    text = text or ""
    low = text.lower()
    spans = []
    if any(hint in low for hint in HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if ("=" in text or ":" in text or "</" in text) and any(hint in low for hint in NAME_HINTS):
        known = sorted((start, end) for _, start, end in spans)
        starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))
        for start, end in assigned_literals(text):
            before = bisect_right(starts, start)  # spans that start no later than this literal
            if not before or reach[before - 1] < end:
                spans.append(("literal", start, end))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])


def _as_rows(text: str | None) -> list[dict]:
    return [{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(text)]


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with an array column `secrets` of (kind, start, end); empty for null, empty and clean texts."""
    return append_columns(docs, text_col, T.StructType([T.StructField("secrets", T.ArrayType(SPAN))]),
                          lambda: lambda text: (_as_rows(text),))


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by the name of its kind in brackets."""
    if not text:
        return text
    parts, at = [], 0
    for kind, start, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with secrets replaced in the text; null texts stay null and clean ones as they are."""
    field = T.StructType([T.StructField(text_col, T.StringType())])
    return append_columns(docs, text_col, field, lambda: lambda text: (redact(text),)).select(
        *[f"`{c}`" for c in docs.columns])


def spans_text(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """kind:start:end of the spans of these kinds, comma-joined."""
    of_kind = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(of_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
