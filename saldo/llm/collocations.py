"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The corpus is cut into shards, which are scanned in a circle. The first scan counts
single words. As soon as both parts of a longer phrase (all its words but the last, and
all but the first) have reached the threshold, the phrase is counted along with the
shorter ones, from the next shard on, until it has seen every shard once. So all lengths
are counted side by side, and a phrase with a rare part is never counted.

Texts are split once, when the shards are written. A phrase is a 64-bit key there, and a
task adds up equal keys before they are shuffled. Which phrases have reached the threshold
is sent to the tasks as a table of bits. Two keys may share a bit, so a few phrases are
counted too early or twice: an early one has a part that is rare, so it is rare itself, and
counts are kept by shard, so none counts double.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.textbytes import PRIME, mix, slices, words
from saldo.session import staged

SHARDS = 3
LONGEST = 3  # words
LEAST = 10  # occurrences
COVERED = 50  # percent of a phrase's places inside one longer phrase that make it a mere part of it
BEST = 2000
MOST_SLOTS = 1 << 26  # entries of the table of bits: 128 MB; beyond it more phrases are counted than needed, never fewer
_SLICE = 1 << 20  # bytes of text that are split at once
_BUFFER = 1 << 21  # places that a task adds up at once
_KEPT = 1 << 22  # phrases that a task remembers while it looks for others
_FEWEST = 1 << 22  # slots when phrases are looked up, so that few others share theirs
_SALTS = 64

# Byte -> what it adds to a word, or 0 where a word ends: blank, tab, and the marks that end a piece.
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
PHRASE_BYTES = np.arange(1, 257).astype(np.uint16)
PHRASE_BYTES[65:91] += 32
PHRASE_BYTES[ENDS_PIECE] = 0
PHRASE_BYTES[[9, 32]] = 0

# The columns from word on are arrays as plain bytes, which Spark moves as a whole; spelling has the words in the order of word.
_SHARD = "shard int, lang string, n_words long, word binary, spelling string, times binary, place binary"


def _split(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Texts of one language at a time: their different words, and for every place the word's number from 1, or 0 between pieces."""
    turn = TaskContext.get().partitionId()
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch.column("lang")))
        langs = batch.column("lang").to_pylist()
        edges = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            for part in slices(batch.column("text").slice(first, last - first), _SLICE):
                found = words(part, PHRASE_BYTES)
                if not len(found.hashes):
                    continue
                word, seen, number, times = np.unique(found.hashes, return_index=True, return_inverse=True, return_counts=True)
                marks = np.cumsum(ENDS_PIECE[part.data])
                apart = marks[found.ends[:-1] - 1] != marks[found.starts[1:]]
                apart[found.bounds[1:-1][(found.bounds[1:-1] > 0) & (found.bounds[1:-1] < len(number))] - 1] = True
                place = np.zeros(len(number) + apart.sum() + 1, _place_type(len(word)))
                place[np.arange(len(number)) + np.concatenate([[0], np.cumsum(apart)])] = number + 1
                turn += 1
                columns = [word, times, place]
                word, times, place = (pa.array([c.tobytes()], pa.binary()) for c in columns)
                yield pa.record_batch([pa.array([turn % shards], pa.int32()), pa.array([langs[first]]), pa.array([len(number)]), word,
                                       _spellings(part.data, found.starts[seen], found.ends[seen]), times, place],
                                      names=["shard", "lang", "n_words", "word", "spelling", "times", "place"])


def _place_type(different: int) -> type:
    """Most slices have few enough different words for short numbers."""
    return np.uint16 if different < 1 << 16 else np.uint32


def _spellings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One string with the words at the given places, with A-Z in lower case and a blank after each."""
    lengths = ends - starts + 1
    lasts = np.cumsum(lengths)
    at = np.arange(lasts[-1]) + np.repeat(starts - lasts + lengths, lengths)
    spelled = data[np.minimum(at, len(data) - 1)]
    spelled = spelled + 32 * ((spelled >= 65) & (spelled <= 90)).astype(np.uint8)
    spelled[lasts - 1] = 32
    return pa.array([spelled.tobytes()], pa.binary()).cast(pa.string())


class _Places:
    """Keys of the phrases that start at each place of a slice, by length; a key holds the language too."""

    def __init__(self, lang: str, word: np.ndarray, place: np.ndarray):
        self.lang = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()))
        self.hashes = np.concatenate([np.zeros(1, np.uint64), word])[place]
        self.inside = [place > 0]
        self._sums = [self.hashes * np.uint64(PRIME)]
        self.keys = [mix(self._sums[0] + self.lang)]

    def longer(self) -> None:
        """Go on to phrases of one word more."""
        size = len(self.keys)
        self._sums.append(self._sums[-1][:-1] + self.hashes[size:] * np.uint64(pow(PRIME, size + 1, 1 << 64)))
        self.inside.append(self.inside[-1][:-1] & self.inside[0][size:])
        self.keys.append(mix(self._sums[-1] + self.lang))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[dict, _Places]]:
    for row in batch.to_pylist():
        row["word"] = np.frombuffer(row["word"], np.uint64)
        row["place"] = np.frombuffer(row["place"], _place_type(len(row["word"])))
        yield row, _Places(row["lang"], row["word"], row["place"])


def _counter(step: int, shards: int, longest: int, starts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of all phrases that are in their first full circle at ``step``.

    Bit s of an entry of ``starts`` says that a phrase there lets longer ones begin at step s.
    """
    begun = np.uint16((2 << step) - 1)
    circle = begun & ~np.uint16((2 << step - shards) - 1 if step >= shards else 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = starts.value
        shift = np.uint64(64 - (len(table).bit_length() - 1))
        kept: dict[int, list[np.ndarray]] = {size: [] for size in range(2, longest + 1)}

        def added(least: int) -> Iterator[pa.RecordBatch]:
            for size, found in kept.items():
                if sum(map(len, found)) > least:
                    keys, n = np.unique(np.concatenate(found), return_counts=True)
                    found.clear()
                    yield _counts(keys, size, n)

        for batch in batches:
            for row, at in _rows(batch):
                if step < shards:
                    yield _counts(mix(row["word"] * np.uint64(PRIME) + at.lang), 1, np.frombuffer(row["times"], np.int64))
                for size in range(2, longest + 1) if table.any() else ():
                    part = table[at.keys[-1] >> shift] & begun
                    at.longer()
                    left, right = part[:-1], part[1:]
                    now = at.inside[-1] & (left != 0) & (right != 0) & ((left | right) & circle != 0)
                    kept[size].append(at.keys[-1][now])
                yield from added(_BUFFER)
        yield from added(0)

    return count


def _counts(keys: np.ndarray, size: int, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), size, np.int32)), pa.array(n)], names=["key", "size", "n"])


def _slots(keys: DataFrame, slots: int) -> np.ndarray:
    """One flag for every slot of a table that any of ``keys`` falls into; at most one row for 64 slots is collected."""
    slot = F.shiftrightunsigned("key", 64 - (slots.bit_length() - 1))
    words_ = (keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow())
    flags = np.zeros(slots // 64, np.int64)
    flags[words_.column("at").to_numpy()] = words_.column("bits").to_numpy()
    return np.unpackbits(flags.view(np.uint8), bitorder="little")


def _add_up(counts: list[DataFrame], size: int, shards: int, least: int) -> DataFrame:
    """Phrases of ``size`` words with at least ``least`` occurrences in all shards; a shard that was counted twice counts once."""
    parts = [c.where(F.col("size") == size).select("key", "n", F.lit(step % shards).alias("shard")) for step, c in enumerate(counts)]
    n = sum(F.coalesce(F.max(F.when(F.col("shard") == k, F.col("n"))), F.lit(0)) for k in range(shards))
    return reduce(DataFrame.unionByName, parts).groupBy("key").agg(n.alias("n")).where(F.col("n") >= least).withColumn("size", F.lit(size))


def frequent_phrases(corpus: DataFrame, least: int = LEAST, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """Key, count and size of every phrase of one to ``longest`` words with at least ``least`` occurrences in the split ``corpus``."""
    if shards * longest > 16:
        raise ValueError("shards times longest may be 16 at most")
    context = corpus.sparkSession.sparkContext
    starts, counts, reached, totals = np.zeros(64, np.uint16), [], [], []
    for step in range(shards * longest):
        shared = context.broadcast(starts)
        places = corpus.where(F.col("shard") == step % shards).select("lang", "word", "times", "place")
        found = places.mapInArrow(_counter(step, shards, longest, shared), "key long, size int, n long")
        counts.append(staged(found.groupBy("key", "size").agg(F.sum("n").alias("n")), "phrase-counts"))
        if not step:
            starts = np.zeros(_slot_count(counts[0].count()), np.uint16)
        ready = counts[-1].where((F.col("n") >= least) & (F.col("size") < longest)).select("key")
        if (step + 1) % shards == 0:  # by now every phrase of this length has seen all shards
            size = (step + 1) // shards
            totals.append(staged(_add_up(counts, size, shards, least), "frequent-phrases"))
            ready = ready.unionByName(totals[-1].select("key")).distinct() if size < longest else ready.limit(0)
        if reached:
            ready = ready.join(reduce(DataFrame.unionByName, reached), "key", "left_anti")
        reached.append(staged(ready, "reached"))
        starts |= _slots(reached[-1], len(starts)).astype(np.uint16) << np.uint16(step + 1)
        shared.unpersist()
    return reduce(DataFrame.unionByName, totals)


class _Once:
    """Picks places of phrases that a task has not met before, with one kept key for each slot.

    A phrase that lost its slot to another one may be picked again, but none is left out.
    """

    def __init__(self):
        self._last = np.zeros(_KEPT, np.uint64)
        self._last[0] = ~np.uint64(0)  # like 0 elsewhere, a key of another slot
        self._shift = np.uint64(64 - (_KEPT.bit_length() - 1))

    def pick(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        found = keys[places]
        new = self._last[found >> self._shift] != found
        found, first = np.unique(found[new], return_index=True)
        self._last[found >> self._shift] = found
        return places[new][first]


def _finder(longest: int, wanted, describe: Callable[[dict, _Places, int, np.ndarray], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What ``describe`` tells of every phrase whose slot is wanted: about once a task."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, once = wanted.value, _Once()
        shift = np.uint64(64 - (len(table).bit_length() - 1))
        for batch in batches:
            for row, at in _rows(batch):
                for size in range(2, longest + 1):
                    at.longer()
                    first = once.pick(at.keys[-1], np.flatnonzero(at.inside[-1] & (table[at.keys[-1] >> shift] != 0)))
                    if len(first):
                        yield describe(row, at, size, first)

    return find


def _cut(longest: int) -> Callable[[dict, _Places, int, np.ndarray], pa.RecordBatch]:
    """Keys of both parts for each cut of a phrase; left_k has its first k words."""

    def describe(row: dict, at: _Places, size: int, first: np.ndarray) -> pa.RecordBatch:
        n, none = len(first), pa.nulls(len(first), pa.int64())
        columns = {"key": at.keys[size - 1][first], "lang_key": np.full(n, at.lang)}
        for k in range(1, size):
            columns |= {f"left_{k}": at.keys[k - 1][first], f"right_{k}": at.keys[size - k - 1][first + k]}
        longs = {c: pa.array(v.view(np.int64)) for c, v in columns.items()}
        return pa.record_batch({"size": pa.array(np.full(n, size, np.int32))} | {c: longs.get(c, none) for c in _cut_columns(longest)})

    return describe


def _cut_columns(longest: int) -> list[str]:
    return ["key", "lang_key", *(f"{side}_{k}" for k in range(1, longest) for side in ("left", "right"))]


def _spell(row: dict, at: _Places, size: int, first: np.ndarray) -> pa.RecordBatch:
    spelling = pa.array(row["spelling"].split(" ")[:-1], pa.string())
    words_ = [spelling.take(pa.array(row["place"][first + k] - 1)) for k in range(size)]
    return pa.record_batch({"key": pa.array(at.keys[size - 1][first].view(np.int64)), "lang": pa.array([row["lang"]] * len(first), pa.string()),
                            "phrase": pc.binary_join_element_wise(*words_, " ")})


def _found(corpus: DataFrame, phrases: DataFrame, longest: int, columns: list[str], describe, schema: str, shards: int = SHARDS) -> DataFrame:
    """``phrases`` (with a key) with what ``describe`` tells of each.

    Most phrases are found in the first shard; the others are asked only for the rest.
    """
    found, missing = [], phrases
    for shard in range(shards):
        left = missing.count()
        if shard and not left:
            break
        wanted = corpus.sparkSession.sparkContext.broadcast(_slots(missing, max(_FEWEST, _slot_count(left))))
        told = corpus.where(F.col("shard") == shard).select("lang", "word", "place", *columns).mapInArrow(_finder(longest, wanted, describe), schema)
        once = told.groupBy("key").agg(*(F.first(c).alias(c) for c in told.columns if c != "key"))
        found.append(staged(once.join(missing, "key"), "phrases"))
        missing = staged(missing.join(found[-1].select("key"), "key", "left_anti"), "not-found")
    return reduce(DataFrame.unionByName, found)


def _slot_count(keys: int) -> int:
    return 1 << min(MOST_SLOTS.bit_length() - 1, max(16, (8 * keys).bit_length()))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The phrases of each language in ``docs`` (lang, text) whose words attract each other most.

    A piece of text ends at ``. , ; : ! ?`` and at line breaks; its words, with A-Z in
    lower case, at blanks and tabs. A phrase of 2 to ``longest`` words with at least
    ``least`` occurrences can be cut after each of its words. With a, l and r, the
    occurrences of the phrase and of both parts, a cut scores floor(1000000*a*a/(l*r));
    the lowest score counts, in ties that of the first cut. A phrase with half its
    places or more inside one longer phrase is left out.

    Columns: lang, rank (from 1; by score, then a, then phrase), phrase, a, l, r, n (words
    of the language) and score. Rows without lang form the language ``und``. A text that is
    null or empty has no words; repeated rows count each time. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    corpus = staged(texts.mapInArrow(lambda batches: _split(batches, SHARDS), _SHARD), "split-texts", "shard")
    counts = staged(frequent_phrases(corpus, least, longest), "frequent")

    parts = "size int, " + ", ".join(f"{c} long" for c in _cut_columns(longest))
    phrases = _found(corpus, counts.where("size > 1").select("key", F.col("n").alias("a")), longest, [], _cut(longest), parts)

    cut = lambda k: F.struct(F.lit(k).alias("cut"), F.col(f"left_{k}").alias("left"), F.col(f"right_{k}").alias("right"))
    cuts = phrases.select("key", "a", "size", F.inline(F.array(*map(cut, range(1, longest))))).where("cut < size")
    of = lambda part, n: counts.select(F.col("key").alias(part), F.col("n").alias(n))
    score = F.expr("(cast(a as decimal(38, 0)) * a * 1000000) div (cast(l as decimal(38, 0)) * r)").alias("score")
    weakest = (cuts.join(of("left", "l"), "left").join(of("right", "r"), "right")
               .groupBy("key").agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest")))
    # Of all longer phrases around a phrase, one with a single word more is the most frequent.
    inner = F.array(F.when(F.col("cut") == F.col("size") - 1, F.col("left")), F.when(F.col("cut") == 1, F.col("right")))
    covering = cuts.where("size > 2").select(F.explode(inner).alias("key"), F.col("a").alias("longer")).where("key is not null").groupBy("key").agg(F.max("longer").alias("longer"))
    own = (phrases.select("key", "lang_key", "a").join(weakest, "key").join(covering, "key", "left")
           .where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True))))

    # Only phrases that can be among the best, ties for the last place included, are spelled.
    order = [F.desc("score"), F.desc("a")]
    leading = _leading(own.select("key", "lang_key", "a", "weakest.*"), "lang_key", F.rank(), order, best)
    spelled = _found(corpus, staged(leading.drop("rank"), "leading"), longest, ["spelling"], _spell, "key long, lang string, phrase string")
    ranked = _leading(spelled, "lang", F.row_number(), [*order, "phrase"], best)
    sizes = corpus.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _leading(phrases: DataFrame, lang: str, rank: Column, order: list, best: int) -> DataFrame:
    """Rows of ``phrases`` up to rank ``best`` of their language: the best of each part first, so no language meets in one task."""
    phrases = phrases.withColumn("salt", F.pmod("key", F.lit(_SALTS)))
    for group in ([lang, "salt"], [lang]):
        phrases = phrases.withColumn("rank", rank.over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= best)
    return phrases.drop("salt")
