"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_BITS = 1 << 24  # bits of the map that stands for a list of identifiers: 2 MB


def unused(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name


def flag_listed(frame: DataFrame, column: str, listed: DataFrame, flag: str) -> DataFrame:
    """``frame`` with a boolean ``flag``: false only where ``column`` is surely not in ``listed``.

    ``listed`` has one column of whole numbers. It is folded into a bitmap of
    fixed size, which is small enough to be sent to every executor whatever the
    length of the list. Rows that are not flagged need no shuffle to be told from
    the listed ones; flagged rows may include some by chance.
    """
    slot = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(LIST_BITS))
    word, bits = unused(frame, "list_word"), unused(frame, "list_bits")
    bitmap = (listed.select(slot(listed.columns[0]).alias("slot")).groupBy(F.shiftright("slot", 6).alias(word))
              .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias(bits)))
    joined = frame.join(F.broadcast(bitmap), F.shiftright(slot(column), 6) == F.col(word), "left")
    listed_bit = F.getbit(F.col(bits), slot(column).bitwiseAND(F.lit(63)).cast("int"))
    return joined.withColumn(flag, F.coalesce(listed_bit, F.lit(0)) == 1).drop(word, bits)


def without_listed(frame: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """The rows of ``frame`` whose ``column`` is not in ``listed``; only likely matches are shuffled."""
    flag, name = unused(frame, "may_be_listed"), unused(frame, "listed_value")
    flagged = flag_listed(frame, column, listed, flag)
    likely = flagged.where(flag)
    rest = likely.join(listed.toDF(name), likely[column] == F.col(name), "left_anti")
    return flagged.where(~F.col(flag)).unionByName(rest).drop(flag)
