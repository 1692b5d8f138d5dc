"""Token counts of whole texts under a public byte-pair tokenizer.

Texts are prepared as the tokenizer's own file prescribes (canonical composition,
lower case, splitting into letter runs, single digits, symbol runs and English
contractions), and a transducer compiled from the vocabulary counts the tokens
(see ``token_transducer``). Each task works on its own rows; nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.textbytes import slices
from saldo.llm.token_transducer import END, TokenTransducer

OTHER, SPACE, LETTER, NUMBER = range(4)

_CONTRACTION = regex.compile(r"'(?:[stmd]|re|ve|ll)")


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    found = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((SPACE, r"\p{White_Space}"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        found[[ord(c) for c in regex.findall(pattern, every)]] = kind
    return found


@functools.cache
def transducer(path: str) -> TokenTransducer:
    """The compiled vocabulary; a Python worker makes it once for all its tasks."""
    return TokenTransducer(path)


def require_supported(path: str) -> None:
    """Fail early on tokenizer files whose text preparation is not the one followed here."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
    if steps != ["NFC", "Replace", "Lowercase"] or not spec["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path}: only lower-casing byte-pair vocabularies with word ends are supported")


def _ends(codes: np.ndarray, text: str, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which characters belong to a piece, and which end one; ``borders`` are the last characters of texts."""
    kinds = character_classes()[codes]
    border = np.zeros(len(codes), bool)
    border[borders] = True
    ends = np.ones(len(codes), bool)
    ends[:-1] = (kinds[1:] != kinds[:-1]) | (kinds[:-1] == NUMBER)
    ends |= border
    # A contraction is a piece of its own where its apostrophe starts one.
    for at in np.flatnonzero((codes == ord("'")) & np.concatenate([[True], ends[:-1]])).tolist():
        found = _CONTRACTION.match(text, at)
        if found and not border[at: found.end() - 1].any():
            ends[at: found.end() - 1] = False
            ends[found.end() - 1] = True
    return kinds != SPACE, ends


def count_tokens(texts: list[str], model: TokenTransducer) -> np.ndarray:
    """Tokens of each text, without tokens added around it; special strings count as one token."""
    special = re.compile("|".join(map(re.escape, model.special)) or r"(?!)")
    extra = np.zeros(len(texts), np.int64)
    clean = []
    for i, text in enumerate(texts):
        if any(s in text for s in model.special):
            text, extra[i] = special.subn(" ", text)
        # Lower case is taken character by character, so a final sigma is an ordinary one.
        clean.append(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
    lengths = np.fromiter(map(len, clean), np.int64, len(clean))
    text = "".join(clean)
    if not text:
        return extra
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    stops = np.cumsum(lengths)
    keep, ends = _ends(codes, text, stops[lengths > 0] - 1)
    width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    after = np.cumsum(width)
    symbols = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int16)
    symbols[after[ends] - 1] += END
    kept = np.repeat(keep, width)
    gains = np.zeros(len(symbols), np.int64)
    gains[kept] = model.counts(symbols[kept])
    total = np.concatenate([[0], np.cumsum(gains)])
    edges = np.concatenate([[0], after])[np.concatenate([[0], stops])]
    return extra + np.diff(total[edges])


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Size of each text of ``docs`` (doc_id, text) in bytes and tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens),
    one row per input row, repeated rows included. A null text counts as empty and
    has no tokens; a null doc_id is carried along. Other columns are ignored.
    """
    require_supported(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            for part in slices(texts):
                here = texts.slice(part.first, part.rows).to_pylist()
                tokens = count_tokens(here, model)
                yield pa.record_batch([batch.column("doc_id").slice(part.first, part.rows), pa.array(np.diff(part.bounds)),
                                       pa.array(tokens), pa.array(tokens > limit)],
                                      names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
