"""Collocations against a plain count of all phrases. All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from saldo.llm import collocations, queries

SCHEMA = "doc_id long, text string, lang string, n string, key string, size string"


def expected(rows, best=2000):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang, text = lang or "und", (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, f in counts.items():
        found, longer = [], {}
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= 10:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(a, longer.get(part, 0))
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= 10 and 100 * longer.get(phrase, -1) < 50 * a:
                cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1):
            out[lang, rank] = (phrase.decode(), -a, l, r, sizes[lang], -score)
    return out


def found(spark, path, rows):
    table = spark.createDataFrame([(i, *r, "a", "b", "c") for i, r in enumerate(rows)], SCHEMA)
    table.repartition(5).write.parquet(f"{path}/documents.parquet")
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in queries.phrase_collocations(spark, str(path)).collect()}


def test_phrases_equal_a_plain_count(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = ["the", "The", "old", "mill", "red", "fox", "New", "york", "city", "é", "É", "x\0", "x", " ", "中文", "a-b"]
    weights = [30, 9, 5, 5, 4, 4, 6, 6, 6, 3, 3, 2, 2, 1, 1, 1]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " \r\n", "\x0b", "?! "]

    def text():
        return "".join(rng.choices(vocabulary, weights)[0] + rng.choice(gaps) for _ in range(rng.randint(0, 60)))

    rows = [(text(), rng.choice(["en", "en", "en", "fr", None, "und"])) for _ in range(400)]
    rows += [(None, "en"), ("", "de"), (" .,", "de"), ("new york city " * 3000, "en"), *[("once upon a time", "fr")] * 12]
    got, want = found(spark, tmp_path, rows), expected(rows)
    assert got == want and len(want) > 100


@pytest.mark.parametrize("rows", [[], [(None, None)], [("one two three", "en")]])
def test_nothing_to_find(spark, tmp_path, rows):
    assert found(spark, tmp_path, rows) == {}


def test_equal_scores_at_the_last_rank_go_by_phrase(spark):
    rows = [(f"left{i} right{i}", lang) for i in range(40) for lang in ("en", "fr") for _ in range(12)]
    table = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), best=7)
    got = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in table.collect()}
    assert got == expected(rows, best=7) and len(got) == 14


def test_a_task_picks_a_phrase_once_and_misses_none():
    once, rng = collocations._Once(), np.random.default_rng(3)
    keys = np.concatenate([rng.integers(0, 1 << 64, 500, np.uint64), np.array([0, 1, (1 << 64) - 1], np.uint64)])
    picked = [keys[once.pick(keys, rng.integers(0, len(keys), 2000))] for _ in range(20)]
    met = np.concatenate(picked)
    assert set(met.tolist()) == set(keys.tolist())
    assert len(met) < 2 * len(keys)
