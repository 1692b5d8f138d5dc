"""Language identification by the order of frequent character n-grams.

A language's profile is the list of its most frequent n-grams of one to three
letters, most frequent first, with a blank before and after each word. A text is
ranked in the same way; its out-of-place distance to a profile adds up how far
each of its n-grams stands from the place that it has there. The language with
the least distance wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.textbytes import slices
from saldo.llm.token_counts import LETTER, character_classes

PROFILE = 300  # n-grams in a profile
SAMPLE_ROWS = 2000  # documents of each language that its profile is learned from, about
UNKNOWN = "und"

_BLANK = 32
_SHIFT = 21  # bits of a code point


@dataclass
class Profiles:
    """For each n-gram of any profile its place in every language; ``PROFILE`` where it is missing."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, with everything between words made one blank; empty without a letter."""
    codes = np.frombuffer(unicodedata.normalize("NFC", text).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = character_classes()[codes] == LETTER
    if not is_letter.any():
        return np.zeros(0, np.int64)
    codes = np.concatenate([[_BLANK], np.where(is_letter, codes, _BLANK), [_BLANK]]).astype(np.int64)
    blank = codes == _BLANK
    return codes[np.concatenate([[True], ~(blank[1:] & blank[:-1])])]


def ranked(codes: np.ndarray, most: int = PROFILE) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams and their counts; of equal ones the smaller code comes first."""
    pairs = codes[:-1] << _SHIFT | codes[1:]
    triples = pairs[:-1] << _SHIFT | codes[2:]
    found = np.concatenate([codes[codes != _BLANK], pairs, triples[codes[1:-1] != _BLANK]])
    grams, counts = np.unique(found, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:most]
    return grams[order], counts[order]


def identify(text: str, profiles: Profiles) -> tuple[str, float]:
    """The nearest language and its closeness from 0 to 1."""
    codes = letters(text)
    if not len(codes) or not profiles.languages:
        return UNKNOWN, 0.0
    grams, _ = ranked(codes)
    at = np.searchsorted(profiles.grams, grams)
    at[at == len(profiles.grams)] = 0
    known = profiles.grams[at] == grams
    places = np.where(known[:, None], profiles.places[at], PROFILE)
    distance = np.where(places == PROFILE, PROFILE, np.abs(places - np.arange(len(grams))[:, None])).sum(axis=0)
    best = int(distance.argmin())
    return profiles.languages[best], float(1 - distance[best] / (PROFILE * len(grams)))


def learn_profiles(docs: DataFrame, usable: Column | None = None) -> Profiles:
    """Profiles of every language in ``docs`` (doc_id, text, lang), from about ``SAMPLE_ROWS`` documents each.

    The documents are those whose identifiers hash below the language's share.
    Rows without a language are left out; so are those that ``usable`` rules out.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = (rows if usable is None else rows.where(usable)).select("doc_id", F.col("lang").alias("lang"), "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_ROWS / n))))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs).tolist():
                texts = batch.column("text").filter(pa.array(langs == lang)).to_pylist()
                codes = [c for c in map(letters, texts) if len(c)]
                if codes:
                    grams, counts = ranked(np.concatenate(codes), 1 << 62)
                    yield pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    best = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", place).where(F.col("place") < PROFILE).collect())
    languages = sorted(sizes)
    grams = np.unique(np.array([r["gram"] for r in best], np.int64))
    places = np.full((len(grams), len(languages)), PROFILE, np.int64)
    for r in best:
        places[np.searchsorted(grams, r["gram"]), languages.index(r["lang"])] = r["place"]
    return Profiles(languages, grams, places)


def languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs`` (doc_id, text).

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if no language could be learned. Equal distances go to the language that
    comes first in alphabetical order. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                texts = batch.column("text").slice(part.first, part.rows).to_pylist()
                found = [identify(t or "", shared.value) for t in texts]
                yield pa.record_batch([batch.column("doc_id").slice(part.first, part.rows), pa.array([f[0] for f in found], pa.string()),
                                       pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(name, "doc_id long, lang_pred string, score double")
