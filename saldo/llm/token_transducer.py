"""A byte-pair vocabulary compiled into a deterministic transducer that counts tokens.

Byte-pair encoding has two properties that make it a finite-state task: the
last token of a word's beginning depends only on that beginning, and a row of
tokens is the encoding of a word exactly if no merge can cross the border of
any two neighbours. A state therefore holds the places inside the current word
where a longer token may still begin, each with the token before it. Reading a
byte changes the number of tokens so far by a fixed amount, the output of that
transition; the last byte of a word leads back to the start state.

States are made when a text first needs them and kept in arrays, so reading is
an array lookup per byte. A stream of bytes is cut into chunks that are all read
in step. A chunk's state map sends the state before the chunk to the state
after it and a count; chunks that contain the end of a word have the same state
after them whatever came before, so composing the maps from left to right
settles every chunk's first state in few passes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np

# Chunk length of the stream that is read in step.
CHUNK = 128

# States kept before all are made anew, which bounds the memory of a task.
MOST_STATES = 150_000

# A rule lists the tokens it admits when fewer than this many can still come.
FEW = 32

END = 256  # added to the last byte of a word
_NEVER = 1 << 40


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Merges:
    """Which tokens may stand side by side, from the ranked merges of a vocabulary."""

    def __init__(self, merges: list[list[str]], suffix: str):
        symbols = byte_characters()
        self.ids = {s: i for i, s in enumerate([*symbols, *(s + suffix for s in symbols)])}
        self.spelling = [(i,) for i in range(2 * END)]
        self.parts: list[tuple[int, int, int] | None] = [None] * (2 * END)
        self.rank: dict[tuple[int, int], int] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        dead = set()
        for rank, (left, right) in enumerate(merges):
            a, b = self.ids[left], self.ids[right]
            self.rank[a, b] = rank
            token = self.ids.setdefault(left + right, len(self.spelling))
            if token == len(self.spelling):
                self.spelling.append(self.spelling[a] + self.spelling[b])
                self.parts.append((a, b, rank))
        for token in range(2 * END, len(self.spelling)):
            a, b, rank = self.parts[token]
            if a in dead or b in dead or not self._apart(a, b, rank):
                dead.add(token)
        self.tokens = [t for t in range(len(self.spelling)) if t not in dead]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Pieces at one edge of a token while it is built, each with the rank of the merge that ends it."""
        found = self.edges.get((token, side))
        if found is None:
            made = self.parts[token]
            found = [] if made is None else [(made[side], made[2]), *self._edge(made[side], side)]
            self.edges[token, side] = found
        return found

    def _apart(self, a: int, b: int, until: int = _NEVER) -> bool:
        left, right = [(b, until), *self._edge(b, 0)], self.rank
        for x, x_ends in [(a, until), *self._edge(a, 1)]:
            for y, y_ends in left:
                rank = right.get((x, y))
                if rank is not None and rank < x_ends and (rank < y_ends or rank == y_ends < until):
                    return False
        return True

    def apart(self, a: int, b: int) -> bool:
        """Whether the encoding of a's and b's bytes is a, b."""
        return self._apart(a, b)


class TokenTransducer:
    """Counts the tokens of words given as bytes, the last byte of each word raised by ``END``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.merges = Merges(spec["model"]["merges"], spec["model"]["end_of_word_suffix"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.child: dict[tuple[int, int], int] = {}
        self.token_at = [-1]
        for token in self.merges.tokens:
            node = 0
            for symbol in self.merges.spelling[token]:
                following = self.child.setdefault((node, symbol), len(self.token_at))
                if following == len(self.token_at):
                    self.token_at.append(-1)
                node = following
            self.token_at[node] = token
        self.longer = self._longer()
        self.column = np.full(2 * END, -1, np.int64)
        self.width = 0
        self._clear()

    def _longer(self) -> list[frozenset[int] | None]:
        """For each place in the vocabulary's tree the tokens that go on from there, or None if they are many."""
        below: list[frozenset[int] | None] = [frozenset()] * len(self.token_at)
        for (node, _), following in reversed(self.child.items()):  # children come after their parents
            token, more = self.token_at[following], below[following]
            have = below[node]
            if have is None or more is None or len(have) + len(more) >= FEW:
                below[node] = None
            else:
                below[node] = have | more | ({token} if token >= 0 else frozenset())
        return below

    def _clear(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.number, self.rules = [start], {start: 0}, {}
        self.next = np.full((1024, max(self.width, 64)), -1, np.int32)
        self.emits = np.zeros(self.next.shape, np.int16)

    def _admitted(self, before: int, node: int) -> frozenset[int]:
        found = self.rules.get((before, node))
        if found is None:
            found = self.rules[before, node] = frozenset(t for t in self.longer[node] if self.merges.apart(before, t))
        return found

    def _transition(self, state: int, symbol: int) -> tuple[int, int]:
        """The state reached and the change in the number of tokens.

        An open place is a node of the vocabulary's tree, a rule on the tokens
        that may end there, and the number of tokens before it, relative to the
        current one. The rule is the token before the place or, once few tokens
        are left to come, the set of those that it admits; places that admit
        none are dropped, so states that behave alike are one state.
        """
        open_, last, apart = [], None, self.merges.apart
        for node, rule, count in self.states[state]:
            node = self.child.get((node, symbol))
            if node is None:
                continue
            token, listed = self.token_at[node], isinstance(rule, frozenset)
            if token >= 0 and last is None and (token in rule if listed else rule < 0 or apart(rule, token)):
                last = token, count + 1
            longer = self.longer[node]
            if longer is not None and symbol < END:
                rule = rule & longer if listed else longer if rule < 0 else self._admitted(rule, node)
                if not rule:
                    continue
            open_.append((node, rule, count))
        token, gain = last
        if symbol >= END:
            return 0, gain
        reached = (*((node, rule, count - gain) for node, rule, count in open_), (0, token, 0))
        number = self.number.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        return number, gain

    def _learn(self, states: np.ndarray, symbols: np.ndarray) -> None:
        """Make the transitions of these states that are still missing."""
        for symbol in np.unique(symbols[self.column[symbols] < 0]).tolist():
            self.column[symbol] = self.width
            self.width += 1
        if self.width > self.next.shape[1]:
            self._resize(len(self.next), min(2 * END, 2 * self.width))
        for pair in np.unique(states.astype(np.int64) * (2 * END) + symbols).tolist():
            state, symbol = divmod(pair, 2 * END)
            column = self.column[symbol]
            if self.next[state, column] < 0:
                reached, gain = self._transition(state, symbol)
                if len(self.states) > len(self.next):
                    self._resize(2 * len(self.next), self.next.shape[1])
                self.next[state, column], self.emits[state, column] = reached, gain

    def _resize(self, rows: int, columns: int) -> None:
        for name, empty in (("next", -1), ("emits", 0)):
            old = getattr(self, name)
            new = np.full((rows, columns), empty, old.dtype)
            new[: old.shape[0], : old.shape[1]] = old
            setattr(self, name, new)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = self.column[symbols]
        reached = self.next[states, columns]
        if (bad := (reached < 0) | (columns < 0)).any():
            self._learn(states[bad], symbols[bad])
            columns = self.column[symbols]
            reached = self.next[states, columns]
        return reached, self.emits[states, columns]

    def _read(self, stream: np.ndarray, states: np.ndarray, gains: np.ndarray, lanes: np.ndarray, heads: np.ndarray | None) -> None:
        """Read the chunks ``lanes`` in step from ``states``, up to ``heads`` bytes each, or whole."""
        for at in range(stream.shape[0]):
            if heads is not None:
                going = heads[lanes] > at
                if not going.all():
                    lanes = lanes[going]
                if not len(lanes):
                    return
                states[lanes], gains[at, lanes] = self._step(states[lanes], stream[at, lanes])
            else:
                states[:], gains[at] = self._step(states, stream[at])

    def counts(self, symbols: np.ndarray) -> np.ndarray:
        """The change in the number of tokens at each byte of a stream of whole words."""
        n = len(symbols)
        if not n:
            return np.zeros(0, np.int16)
        if len(self.states) > MOST_STATES:
            self._clear()
        lanes = -(-n // CHUNK)
        padded = np.full(lanes * CHUNK, END + ord("a"), np.int16)
        padded[:n] = symbols
        stream = np.ascontiguousarray(padded.reshape(lanes, CHUNK).T)
        gains = np.zeros(stream.shape, np.int16)
        after = np.zeros(lanes, np.int64)
        self._read(stream, after, gains, np.arange(lanes), None)
        # The part up to the first end of a word depends on the state before the chunk.
        ends = stream >= END
        heads = np.where(ends.any(axis=0), ends.argmax(axis=0) + 1, CHUNK)
        assumed = np.zeros(lanes, np.int64)
        while True:
            before = np.concatenate([[0], after[:-1]])
            wrong = np.flatnonzero(before != assumed)
            if not len(wrong):
                return gains.T.reshape(-1)[:n]
            assumed[wrong] = before[wrong]
            reached = before.copy()
            self._read(stream, reached, gains, wrong, heads)
            through = wrong[heads[wrong] == CHUNK]
            through = through[~ends[-1, through]]
            after[through] = reached[through]
