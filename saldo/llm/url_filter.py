"""URL filtering by glob rules, all simulated at once by a bit-parallel automaton.

A URL is first brought to a canonical form: a dot, the host in lower case, and the
path, without scheme, query and fragment. The leading dot makes ``*.example.org/**``
cover a host and its subdomains alike.

In a glob, ``*`` stands for any run of characters but ``/``, ``**`` for any run,
``?`` for one character but ``/``, and ``[ab]`` for one of those listed. Every
character of a glob is one bit of a Shift-And automaton, and all globs lie side by
side in a row of 64-bit words. One shift and two masks a character move all globs
on, for many URLs together. Rules stand in order of precedence: the first that fits
decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITE_AND_PATH = "^(?s:.*?)://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST_STATES = 1 << 20  # words of automaton state that one step of a task holds

# Words that name a site of spam or adult content when they stand alone between dots and hyphens of its host.
UNWANTED_WORDS = ("adult", "betting", "casino", "escorts", "gambling", "nudes", "payday", "phishing", "pills", "porn", "spam", "viagra", "warez", "xxx")
CONTINUED = set(range(0x80, 0xC0))  # UTF-8 bytes within a character


@dataclass(frozen=True)
class Rule:
    """``glob`` over canonical URLs, what follows if it fits, and a name to report."""

    glob: str
    verdict: str
    name: str | None = None


def site_rules(rules: Sequence[tuple[str, str, str]]) -> list[Rule]:
    """Rules (verdict, host, path) for a host with its subdomains and all paths that start alike; the longest comes first."""
    longest = sorted(rules, key=lambda r: -len((r[1] + r[2]).encode()))
    return [Rule(f"*.{_literal(host)}{_literal(path)}**", verdict, host + path) for verdict, host, path in longest]


def unwanted_hosts(words: Sequence[str] = UNWANTED_WORDS) -> list[Rule]:
    """Block hosts that have one of ``words`` between its dots and hyphens."""
    return [Rule(f"*[.-]{_literal(word)}{end}**", "block") for word in words for end in ("[.:-]", "/")]


def _literal(text: str) -> str:
    return "".join(f"[{c}]" if c in "*?[" else c for c in text)


@dataclass
class Automaton:
    """``enter[c]`` and ``stay[c]`` are the bits that a byte c may reach or keep; every glob has one start and one end bit."""

    enter: np.ndarray
    stay: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rule_of_bit: np.ndarray


def _steps(glob: str) -> Iterator[tuple[set[int], set[int]]]:
    """For the start and then every character of a glob: the bytes that lead to it, and those that it may pass over after it."""
    every = set(range(256))
    segment = every - {ord("/")}
    reached, passed, at = set(), set(), 0
    while at < len(glob):
        if glob[at] == "*":
            double = glob.startswith("**", at)
            passed |= every if double else segment
            at += 2 if double else 1
            continue
        if glob[at] == "[":
            close = glob.index("]", at + 2)
            options, at = [{ord(c)} for c in glob[at + 1: close]], close + 1
            following = [set().union(*options)]
        elif glob[at] == "?":
            following, at = [segment - CONTINUED], at + 1
        else:
            following, at = [{b} for b in glob[at].encode()], at + 1
        wild = glob[at - 1] == "?" and len(following[0]) > 1
        for bytes_ in following:
            yield reached, passed
            reached, passed = bytes_, set(CONTINUED) if wild else set()
    yield reached, passed


def compile_rules(rules: Sequence[Rule]) -> Automaton:
    """Lay all globs side by side; a start bit is reached by no byte, so nothing runs over from the glob before."""
    steps = [list(_steps(rule.glob)) for rule in rules]
    size = (sum(len(s) for s in steps) + 63) // 64 or 1
    enter, stay = np.zeros((2, 256, size), np.uint64)
    start, end = np.zeros((2, size), np.uint64)
    rule_of_bit, bit = np.full(64 * size, -1), 0
    for number, glob in enumerate(steps):
        start[bit // 64] |= np.uint64(1 << bit % 64)
        for reached, passed in glob:
            one = np.uint64(1 << bit % 64)
            enter[sorted(reached), bit // 64] |= one
            stay[sorted(passed), bit // 64] |= one
            bit += 1
        end[(bit - 1) // 64] |= np.uint64(1 << (bit - 1) % 64)
        rule_of_bit[bit - 1] = number
    return Automaton(enter, stay, start, end, rule_of_bit)


def first_fitting(texts: pa.Array, automaton: Automaton) -> np.ndarray:
    """Number of the first rule that fits each text as a whole, or -1."""
    texts = texts.cast(pa.large_binary())
    n, size = len(texts), len(automaton.start)
    found = np.full(n, -1)
    if not n:
        return found
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
    longest_first = np.argsort(-np.diff(bounds), kind="stable")
    rows = max(1, MOST_STATES // size)
    for low in range(0, n, rows):
        part = longest_first[low: low + rows]
        begins, lengths = bounds[part], np.diff(bounds)[part]
        state = np.repeat(automaton.start[None], len(part), axis=0)
        running = len(part)
        for step in range(int(lengths[0])):
            while lengths[running - 1] <= step:
                running -= 1
            byte, now = raw[begins[:running] + step], state[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & automaton.enter[byte]) | (now & automaton.stay[byte])
        ended = state & automaton.end
        word = (ended != 0).argmax(axis=1)
        bits = ended[np.arange(len(part)), word]
        lowest = np.log2((bits & (~bits + np.uint64(1))).astype(np.float64), where=bits != 0, out=np.zeros(len(part)))
        found[part] = np.where(bits != 0, automaton.rule_of_bit[64 * word + lowest.astype(np.int64)], -1)
    return found


def judged(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", key: str = "page_id") -> DataFrame:
    """Verdict on the url of every row of ``pages``: key, host, path, rule, verdict and glob.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; the path goes on up to ``?``, ``#`` or the end. Without
    ``://``, or without a url, both are empty. ``rule`` is the name of the first rule
    that fits, ``glob`` its pattern; both are null, and the verdict is ``otherwise``,
    if none fits. Repeated rows get the same verdict. Other columns are ignored.
    """
    automaton = compile_rules(rules)
    names, globs = pa.array([r.name for r in rules], pa.string()), pa.array([r.glob for r in rules], pa.string())
    verdicts = pa.array([*(r.verdict for r in rules), otherwise], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = first_fitting(batch.column("canonical"), automaton)
            which = pa.array(found, mask=found < 0)
            yield pa.record_batch([batch.column(key), batch.column("host"), batch.column("path"), names.take(which),
                                   verdicts.take(pa.array(np.where(found < 0, len(rules), found))), globs.take(which)],
                                  names=[key, "host", "path", "rule", "verdict", "glob"])

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    part = lambda group: F.regexp_extract(url, SITE_AND_PATH, group)
    parts = pages.select(key, F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    rows = parts.withColumn("canonical", F.concat(F.lit("."), "host", "path"))
    kind = pages.schema[key].dataType.simpleString()
    return rows.mapInArrow(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string, glob string")
