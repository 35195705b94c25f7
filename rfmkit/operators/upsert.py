"""A versioned account-summary table kept current by merging new tickets.

Layout under one root folder (on the cluster's shared storage)::

    root/v00000/summary/      full summary snapshot of that version
    root/v00000/ledger/       ticket_ids first counted in that version, sorted
    root/v00000/_COMMITTED    written last; a version without it is ignored

A merge reads the latest committed version, removes tickets already in the
ledger (so a ticket delivered on both sides of a load counts once), folds the
rest into the summary by account_id (update and insert) and writes the next
version. A merge that stops half way leaves an uncommitted folder that the
rerun ignores and replaces by a fresh one, so the result is the same table.

The ledger lookup reads only row groups that hold ids close to new ones (Parquet
min/max statistics over sorted ids). The new ids are covered by many narrow ranges,
so a late ticket among recent ones adds the row groups around it, not all between.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.operators.summary import aggregate_distinct, distinct_tickets, merge_summaries
from rfmkit.operators.versions import VersionedFolder

# Parts of equal width in which the ids of a merge are looked for.
ID_PARTS = 64


def id_ranges(tickets: DataFrame) -> list[tuple[int, int]]:
    """Ranges that hold every ticket_id, with a gap wherever one of ID_PARTS equal parts of their span is empty."""
    lo, hi = tickets.agg(F.min("ticket_id"), F.max("ticket_id")).first()
    if lo is None:
        return []
    width = max((hi - lo) / ID_PARTS, 1.0)
    part = F.least(F.floor((F.col("ticket_id").cast("double") - F.lit(float(lo))) / F.lit(width)), F.lit(ID_PARTS - 1))
    found = (tickets.where(F.col("ticket_id").isNotNull()).groupBy(part.alias("part"))
             .agg(F.min("ticket_id"), F.max("ticket_id")).collect())
    ranges, before = [], None
    for part, first, last in sorted(found):
        start = ranges.pop()[0] if before == part - 1 else first
        ranges.append((start, last))
        before = part
    return ranges


class SummaryStore(VersionedFolder):
    """Summary versions under a root folder."""

    def summary(self, version: int | None = None) -> DataFrame:
        """The summary of a committed version (the latest by default)."""
        folders = self._folders()
        if not folders:
            raise ValueError(f"no committed summary under {self.root}")
        return self.spark.read.parquet(f"{folders[max(folders) if version is None else version]}/summary")

    def ledger(self) -> DataFrame:
        """All ticket_ids counted so far."""
        return self.spark.read.parquet(*(f"{folder}/ledger" for folder in self._folders().values()))

    def _commit(self, version: int, summary: DataFrame, ledger: DataFrame) -> str:
        folder = self._new_folder(version)
        summary.write.mode("errorifexists").parquet(f"{folder}/summary")
        ledger.write.mode("errorifexists").parquet(f"{folder}/ledger")
        self._mark(folder)
        return folder

    def initialise(self, tickets: DataFrame) -> int:
        """Write version 0 from a first load of tickets."""
        if self.versions():
            raise ValueError(f"{self.root} already holds a summary")
        unique = distinct_tickets(tickets).persist()
        try:
            self._commit(0, aggregate_distinct(unique),
                         unique.select("ticket_id").sort("ticket_id"))
        finally:
            unique.unpersist()
        return 0

    def merge(self, tickets: DataFrame) -> int:
        """Fold new tickets into the latest version; returns the new version."""
        versions = self.versions()
        if not versions:
            return self.initialise(tickets)
        current = versions[-1]
        unique = distinct_tickets(tickets).persist()
        try:
            ranges = id_ranges(unique)
            if not ranges:
                fresh = unique.limit(0)
            else:
                near = reduce(or_, (F.col("ticket_id").between(*ends) for ends in ranges))
                fresh = unique.join(self.ledger().where(near).select("ticket_id"), "ticket_id", "left_anti")
            merged = merge_summaries(self.summary(current), aggregate_distinct(fresh))
            self._commit(current + 1, merged,
                         fresh.select("ticket_id").sort("ticket_id"))
        finally:
            unique.unpersist()
        return current + 1
