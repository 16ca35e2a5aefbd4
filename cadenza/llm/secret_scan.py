"""Secrets in documents: credentials assigned to a name, access keys, long hex strings and service tokens.

All rules are compiled to one automaton that reads each text once, character by character. It knows
where matches of each rule end; where they begin is read backwards from there. A private key's heading
is followed on through the key itself.

Defined results: NULL and empty texts hold no secret. Spans of one kind never overlap; the leftmost
match wins, and a match whose value is too short uses up its characters but is not reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from cadenza.llm.automaton import Automaton, compile_patterns


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what introduces it, its value, and the value's least length."""

    kind: str
    head: str
    value: str
    least: int


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", r"AKIA", r"[A-Z0-9]+", 16),
    Rule("hex", r"", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN\x20", r"[A-Z\x20]*PRIVATE\x20KEY-----", 16),
    Rule("hosting_token", r"gh[oprsu]_", r"[A-Za-z0-9]+", 36),
    Rule("signed_token", r"eyJ", r"[A-Za-z0-9_.-]+", 60),
)

# What follows a private key's heading: all up to its END line or, without one, header lines and lines of
# base64. Line ends may be escaped, and lines quoted or commented out.
_GAP = r"""(?:\\[nrt]|[\s\\"'+,>#*|])*+"""
_KEY_BODY = re.compile(
    r"(?:[^-]|-(?!----))*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)++(?:(?:\\[nr]|[\r\n])++[A-Za-z0-9+/=]++(?=[\s\\\"']|\Z))?+)?+"
)


def _whole(rule: Rule) -> str:
    """Head and value as one pattern; only the head may ignore case, and values that do are closed under it."""
    fold = "(?i)" if rule.head.startswith("(?i)") else ""
    return f"{fold}{rule.head.removeprefix('(?i)')}{rule.value}"


@cache
def _compiled() -> tuple[Automaton, list[Automaton], list[Automaton]]:
    """The scanner for all rules; and for each rule its reversed whole and its head."""
    return (
        compile_patterns([_whole(r) for r in RULES], anywhere=True),
        [compile_patterns([_whole(r)], anywhere=False, reverse=True) for r in RULES],
        [compile_patterns([r.head], anywhere=False) for r in RULES],
    )


def _longest(automaton: Automaton, codes: bytes) -> int:
    """Length of the longest prefix that the automaton accepts, or -1."""
    state = automaton.start
    found = 0 if state >= automaton.first_accepting else -1
    for n, code in enumerate(codes, 1):
        state = automaton.moves[state + code]
        if state >= automaton.first_accepting:
            found = n
        elif state == automaton.dead:
            break
    return found


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, rule, end) of every secret, in order; positions count code points."""
    scanner, backwards, heads = _compiled()
    # One byte for each code point; none of the rules has the character that stands for all others.
    codes = (text or "").encode("ascii", "replace").replace(b"?", b"\x00")
    moves, accepting, state = scanner.moves, scanner.first_accepting, scanner.start
    ends: dict[int, list[int]] = defaultdict(lambda: [-1])
    for at, code in enumerate(codes):
        state = moves[state + code]
        if state >= accepting:
            for rule in scanner.accepts[state]:
                if ends[rule][-1] == at:
                    ends[rule][-1] = at + 1
                else:
                    ends[rule].append(at + 1)
    found = []
    for rule, places in ends.items():
        free = 0
        for end in places[1:]:
            length = _longest(backwards[rule], codes[free:end][::-1])
            if length <= 0:
                continue
            start = end - length
            value = start + _longest(heads[rule], codes[start:end])
            if RULES[rule].kind == "private_key":
                end = _KEY_BODY.match(text, end).end()
            free = end
            if end - value >= RULES[rule].least:
                found.append((start, rule, end))
    return sorted(found)


SECRETS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))


@F.pandas_udf(SECRETS)
def secrets_in(texts: pd.Series) -> pd.Series:
    """Kind, start and end (exclusive, in code points) of every secret in a text."""
    return pd.Series([[{"kind": RULES[r].kind, "start": s, "end": e} for s, r, e in find_secrets(t)] for t in texts])


def joined_spans(secrets: str | Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by its kind in brackets; other columns are unchanged.

    Overlapping spans of different kinds are replaced together, under the kind that starts first.
    """

    @F.pandas_udf(StringType())
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            parts, done = [], 0
            for start, rule, end in find_secrets(text):
                if start >= done:
                    parts += [text[done:start], f"[{RULES[rule].kind}]"]
                done = max(done, end)
            return "".join([*parts, text[done:]]) if parts else text

        return texts.map(clean, na_action="ignore")

    return docs.withColumn("text", redacted("text"))
