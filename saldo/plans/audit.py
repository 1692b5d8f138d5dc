"""The audit table: one row per start or end event of a job or mart day.

The table is append-only and never dropped. Each event stores an increasing
id and the time it was recorded. Work on many days at once writes the start
events of all its days in one append before it touches any of them, and their end
events in one append when all are done, so work that fails leaves starts without
ends.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import threading
from collections.abc import Iterator, Sequence

from pyspark.sql import functions as F

from saldo.plans.warehouse import LOG, Warehouse
from saldo.schemas import AUDIT_SCHEMA


def range_subject(start, end) -> str:
    return f"{start}..{end}"


class Audit:
    def __init__(self, wh: Warehouse):
        self.wh = wh
        wh.create_log()
        self._next = None
        self._turn = threading.RLock()  # loads that run side by side share the log

    def next_id(self) -> int:
        """The id that the next event gets. One program writes to a warehouse at a time, so it is read once, then counted on."""
        if self._next is None:
            top = self.wh.read("logs", LOG).agg(F.max("log_id")).first()[0]
            self._next = 0 if top is None else top + 1
        return self._next

    def _write(self, event: str, work: tuple[tuple[str, str], ...]) -> None:
        with self._turn:
            base, now = self.next_id(), dt.datetime.now()
            rows = [(base + i, job, event, subject, f"{event} {job} {subject}".strip(), now) for i, (job, subject) in enumerate(work)]
            self.wh.append("logs", LOG, self.wh.spark.createDataFrame(rows, AUDIT_SCHEMA))
            self._next = base + len(rows)

    @contextlib.contextmanager
    def around(self, *work: tuple[str, str], unfinished: Sequence[tuple[str, str]] = ()) -> Iterator[None]:
        """Log the start of each (job, subject) before the block and its end after it, unless the block fails.

        ``unfinished`` is work that is known to be refused: it gets no end.
        """
        self._write("start", (*work, *unfinished))
        yield
        self._write("end", work)

    def events(self):
        return self.wh.read("logs", LOG)

    def days(self, job: str) -> dict[dt.date, tuple[int, int]]:
        """Ids of the latest start and end event of every day of ``job``; -1 where there is none."""
        latest = lambda event: F.coalesce(F.max(F.when(F.col("event") == event, F.col("log_id"))), F.lit(-1)).alias(event)
        found = self.events().where(F.col("job") == job).groupBy("subject").agg(latest("start"), latest("end"))
        return {dt.date.fromisoformat(r["subject"]): (r["start"], r["end"]) for r in found.collect()}
