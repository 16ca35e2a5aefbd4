"""Regular expressions compiled to transition arrays: subset construction, then minimisation.

The syntax is the part that token rules need: literals, ``\\xHH`` and other escapes, ``.``, classes, groups,
``|``, ``?``, ``*``, ``+`` and ``{m}``, ``{m,}``, ``{m,n}``, over ASCII. ``(?i)`` in front ignores case.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

ALPHABET = 128


class _Parser:
    """Builds a tree of ('set', codes), ('cat', parts), ('alt', parts) and ('rep', part, low, high)."""

    def __init__(self, pattern: str):
        self.fold = pattern.startswith("(?i)")
        self.rest = list(pattern.removeprefix("(?i)"))[::-1]

    def peek(self) -> str:
        return self.rest[-1] if self.rest else ""

    def escape(self) -> int:
        c = self.rest.pop()
        if c == "x":
            return int(self.rest.pop() + self.rest.pop(), 16)
        return {"n": 10, "t": 9, "r": 13}.get(c, ord(c))

    def char(self) -> int:
        c = self.rest.pop()
        return self.escape() if c == "\\" else ord(c)

    def codes(self, found: set[int]) -> tuple:
        if self.fold:
            found |= {ord(x) for c in found for x in (chr(c).lower(), chr(c).upper())}
        return ("set", frozenset(found))

    def either(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.rest.pop()
            parts.append(self.sequence())
        return ("alt", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() and self.peek() not in "|)":
            parts.append(self.repeated(self.atom()))
        return ("cat", parts)

    def atom(self) -> tuple:
        c = self.peek()
        if c == "(":
            self.rest.pop()
            inner = self.either()
            self.rest.pop()
            return inner
        if c == "[":
            return self.bracket()
        if c == ".":
            self.rest.pop()
            return self.codes(set(range(ALPHABET)) - {10})
        return self.codes({self.char()})

    def bracket(self) -> tuple:
        self.rest.pop()
        negated = self.peek() == "^"
        if negated:
            self.rest.pop()
        found: set[int] = set()
        while self.peek() != "]":
            first = self.char()
            if self.peek() == "-" and self.rest[-2] != "]":
                self.rest.pop()
                found |= set(range(first, self.char() + 1))
            else:
                found.add(first)
        self.rest.pop()
        return self.codes(set(range(ALPHABET)) - found if negated else found)

    def repeated(self, part: tuple) -> tuple:
        while self.peek() and self.peek() in "?*+{":
            c = self.rest.pop()
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[c]
            if c == "{":
                text = ""
                while self.peek() != "}":
                    text += self.rest.pop()
                self.rest.pop()
                first, comma, last = text.partition(",")
                low, high = int(first), (int(last) if last else None) if comma else int(first)
            part = ("rep", part, low, high)
        return part


class _Steps:
    """A nondeterministic automaton: per state its free moves and its moves on a set of codes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def add(self, node: tuple, start: int, reverse: bool) -> int:
        """Adds a tree behind a state; returns the state after it."""
        kind = node[0]
        if kind == "set":
            at, end = self.state(), self.state()
            self.free[start].append(at)
            self.on[at] = (node[1], end)
            return end
        if kind == "cat":
            for part in reversed(node[1]) if reverse else node[1]:
                start = self.add(part, start, reverse)
            return start
        end = self.state()
        if kind == "alt":
            for part in node[1]:
                self.free[self.add(part, start, reverse)].append(end)
            return end
        _, part, low, high = node
        for _ in range(low):
            start = self.add(part, start, reverse)
        if high is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(part, loop, reverse)].append(loop)
            self.free[loop].append(end)
        else:
            self.free[start].append(end)
            for _ in range(high - low):
                start = self.add(part, start, reverse)
                self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for target in self.free[todo.pop()]:
                if target not in seen:
                    seen.add(target)
                    todo.append(target)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``moves[state + code]`` is the next state, where states are multiples of the alphabet's size.

    States from ``first_accepting`` on accept; ``accepts[state]`` has the indexes of their patterns.
    ``dead`` is the state that nothing leaves, or -1.
    """

    start: int
    moves: list[int]
    first_accepting: int
    accepts: dict[int, tuple[int, ...]]
    dead: int


def compile_patterns(patterns: list[str], anywhere: bool, reverse: bool = False) -> Automaton:
    """One automaton for all patterns; ``anywhere`` lets matches begin at every character."""
    steps = _Steps()
    root = steps.state()
    ends = {}
    for k, pattern in enumerate(patterns):
        own = steps.state()
        steps.free[root].append(own)
        ends[steps.add(_Parser(pattern).either(), own, reverse)] = k

    first = steps.closure({root})
    numbers, table, todo = {first: 0}, [], [first]
    while todo:
        states = todo.pop(0)
        targets: list[set[int]] = [set() for _ in range(ALPHABET)]
        for s in states:
            if steps.on[s]:
                for code in steps.on[s][0]:
                    targets[code].add(steps.on[s][1])
        row, seen = [], {}
        for target in map(frozenset, targets):
            if target not in seen:
                closed = steps.closure(target | {root} if anywhere else target)
                if closed not in numbers:
                    numbers[closed] = len(numbers)
                    todo.append(closed)
                seen[target] = numbers[closed]
            row.append(seen[target])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in numbers]
    return _minimised(table, accepts)


def _minimised(table: list[list[int]], accepts: list[tuple[int, ...]]) -> Automaton:
    """Merges states that no input tells apart, by refining groups; accepting groups come last."""
    groups, count = [], 0
    labels: dict = {}
    for a in accepts:
        groups.append(labels.setdefault(a, len(labels)))
    while count != len(labels):
        count = len(labels)
        labels = {}
        groups = [labels.setdefault((g, *(groups[t] for t in row)), len(labels)) for g, row in zip(groups, table, strict=True)]
    members: dict[int, int] = {}
    for state, g in enumerate(groups):
        members.setdefault(g, state)
    order = sorted(members, key=lambda g: (bool(accepts[members[g]]), g))
    number = {g: ALPHABET * k for k, g in enumerate(order)}
    moves = [number[groups[t]] for g in order for t in table[members[g]]]
    hits = defaultdict(tuple, {number[g]: accepts[members[g]] for g in order if accepts[members[g]]})
    dead = [number[g] for g in order if g not in (groups[t] for t in table[members[g]] if groups[t] != g) and not hits.get(number[g]) and all(groups[t] == g for t in table[members[g]])]
    return Automaton(number[groups[0]], moves, min(hits, default=len(moves)), dict(hits), dead[0] if dead else -1)
