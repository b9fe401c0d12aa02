"""Finding secrets in one text: fixed patterns and an assignment-aware lexer.

These helpers run inside Arrow batches. Positions are code points, ends are exclusive.
"""

from __future__ import annotations

import re
from math import log2
from typing import NamedTuple

KINDS = ("assign", "access", "hex", "literal")  # the order of spans that start together

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_ASSIGN_HINTS = ("password", "passwd", "secret", "token", "key")

# A name, quoted or not, and an assignment sign of some programming or configuration language.
# Variables may begin with $ and a scope, as in $env:NAME.
_TARGET = re.compile(
    r"""(?<![\w.\-$])(?:(["'])([A-Za-z_][\w.\-]*+)\1|(?:\$(?:[A-Za-z]\w*+:(?=[A-Za-z_]))?)?([A-Za-z_][\w.\-]*+))"""
    r"""\]?[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+"""
)
# What may stand between the sign and the value: further targets and type annotations.
_CHAIN = re.compile(r"(?:\$?[A-Za-z_][\w.\[\]]*+[ \t]*+=(?!=)[ \t]*+)*+")
_QUOTED = re.compile(r""""(?:[^"\\\n]++|\\.)*+"|'(?:[^'\\\n]++|\\.)*+'|`[^`\n]*+`""")
_JOINED = re.compile(r"[ \t]*+(?:\+|\.\.?)?[ \t]*+(?=[\"'`])")
_BARE = re.compile(r"[^\s\"'`,;(){}\[\]<>]++")

# How surely a variable with such a word in its name holds a secret.
SENSITIVE_NAMES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "accesskey": 1.0, "privatekey": 1.0, "signingkey": 1.0, "encryptionkey": 1.0, "credential": 1.0, "auth": 0.7,
}
_NAME_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "auth")
MARK = "[REDACTED]"  # stands where a secret was; never a secret itself
LEAST_SCORE = 0.6
LEAST_LENGTH = 8


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int  # where the secret itself begins, after a name and a sign


def _pattern_spans(text: str, lower: str) -> list[Span]:
    found = []
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [Span("assign", m.start(), m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [Span("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [Span("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    return found


def _name_weight(name: str) -> float:
    plain = re.sub(r"[^a-z]", "", name.lower())
    return max((weight for word, weight in SENSITIVE_NAMES.items() if word in plain), default=0.0)


def _strength(literal: str) -> float:
    """0 for what no secret looks like, up to 1 for a literal of three bits a character."""
    if len(literal) < LEAST_LENGTH or MARK in literal or any(c.isspace() for c in literal):
        return 0.0
    shares = [literal.count(c) / len(literal) for c in set(literal)]
    return min(1.0, -sum(p * log2(p) for p in shares) / 3)


def _assignments(text: str) -> list[tuple[str, list[tuple[int, int]], str]]:
    """Name, literal spans and referenced name of every assignment, in order of the text."""
    found = []
    for target in _TARGET.finditer(text):
        at = _CHAIN.match(text, target.end()).end()
        parts, quoted = [], _QUOTED.match(text, at)
        while quoted:
            if quoted.end() - quoted.start() > 2:
                parts.append((quoted.start() + 1, quoted.end() - 1))
            joined = _JOINED.match(text, quoted.end())
            quoted = _QUOTED.match(text, joined.end()) if joined else None
        reference = ""
        if not parts and (bare := _BARE.match(text, at)):
            reference = bare[0].removeprefix("$")
            variable = text[target.start()] == text[at] == "$"  # where names have a $, so has every variable
            if not variable and any(c.isdigit() for c in reference):
                parts = [bare.span()]
        found.append((target[2] or target[3], parts, reference))
    return found


def _literal_spans(text: str) -> list[Span]:
    """Literals that end up in a variable with a sensitive name, directly or through other
    variables of the text."""
    pairs = _assignments(text)
    constants: dict[str, list[list[tuple[int, int]]]] = {}
    aliases: dict[str, set[str]] = {}
    for name, parts, reference in pairs:
        if parts:
            constants.setdefault(name, []).append(parts)
        if reference and reference != name:
            aliases.setdefault(name, set()).add(reference)
    weights: dict[str, float] = {}
    for name in {name for name, _, _ in pairs}:
        if weight := _name_weight(name):
            reach = [name]
            while reach:  # every name is taken up again only by a more sensitive one
                one = reach.pop()
                if weights.get(one, 0.0) < weight:
                    weights[one] = weight
                    reach += aliases.get(one, ())
    found = []
    for name, weight in weights.items():
        for parts in constants.get(name, ()):
            if weight * _strength("".join(text[a:b] for a, b in parts)) >= LEAST_SCORE:
                found += [Span("literal", a, b, a) for a, b in parts]
    return found


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text, sorted by start and kind. A literal inside a pattern's span is not
    reported again."""
    text = text or ""
    lower = text.lower()
    found = _pattern_spans(text, lower)
    if any(hint in lower for hint in _NAME_HINTS):
        covered, reach = [], 0
        for span in sorted(found, key=lambda s: s.start):
            covered.append((span.start, reach := max(reach, span.end)))
        at = 0
        for literal in sorted(set(_literal_spans(text)), key=lambda s: s.start):
            while at + 1 < len(covered) and covered[at + 1][0] <= literal.start:
                at += 1
            if not covered or not covered[at][0] <= literal.start < literal.end <= covered[at][1]:
                found.append(literal)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by ``MARK``; names and signs before it stay. What
    becomes visible as a secret only then is replaced as well."""
    while text and (spans := find_secrets(text)):
        kept, at = [], 0
        for begin, end in sorted((s.secret_start, s.end) for s in spans):
            if begin >= at:
                kept += [text[at:begin], MARK]
            at = max(at, end)
        text = "".join(kept) + text[at:]
    return text
