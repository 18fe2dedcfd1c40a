"""Compaction: the many small batches of a long-running ingest become few large ones.

As soon as ``fan_in`` neighbouring batches of equal span exist, they are merged into one,
which may complete the next larger span. So after n batches only about
``fan_in * log(n)`` folders are left to read, and each row is rewritten log(n) times.

A merged batch is written aside and appears under its name in one step. From then on
readers skip the batches that it covers, also if one of them is replayed later. Their
folders stay until the next merge, for readers that have already planned, and are then
removed if this run wrote them. Folders of earlier runs are no longer read; removing
them is left to the owner of the warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skerry.plans.warehouse import Warehouse, span_of, stream_batch
from skerry.session import join_path

TABLES = ("events", "announcements", "quarantine")


def due(spans: list[tuple[int, int]], fan_in: int) -> tuple[int, int] | None:
    """The range of the next merge: the last ``fan_in`` spans, if they are equally long
    and follow each other."""
    last = sorted(spans)[-fan_in:]
    if len(last) < fan_in or len({b - a for a, b in last}) > 1 or any(x[1] + 1 != y[0] for x, y in zip(last, last[1:])):
        return None
    return last[0][0], last[-1][1]


class Compactor:
    """Merges the batches of one ingest run and remembers which folders it made."""

    def __init__(self, spark: SparkSession, wh: Warehouse, fan_in: int = 8):
        self.spark, self.wh, self.fan_in = spark, wh, fan_in
        self.made: set[str] = set()
        self.retired: list[str] = []

    def _path(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _folder(self, table: str, batch: str) -> str:
        return join_path(self.wh.path(table), f"batch={batch}")

    def stored(self, batch_id: int) -> None:
        """To be called for each batch that was stored. All earlier ones are committed, so
        only these are merged: the last one may still be replayed."""
        self.made |= {self._folder(t, stream_batch(batch_id)) for t in TABLES}
        while True:
            live = [s for s in map(span_of, self.wh.batches(self.spark, TABLES[-1])[0]) if s and s[1] < batch_id]
            span = due(live, self.fan_in)
            if span is None:
                return
            self._remove_retired()
            # The table that is asked for above comes last: a merge that stopped half-way is repeated.
            for table in TABLES:
                self._merge(table, span)

    def _merge(self, table: str, span: tuple[int, int]) -> None:
        merged = stream_batch(*span)
        parts = [b for b in self.wh.batches(self.spark, table)[0] if (s := span_of(b)) and span[0] <= s[0] and s[1] <= span[1]]
        if parts == [merged]:
            return
        folders, aside = [self._folder(table, b) for b in parts], self.wh.staging(f"merged-{table}")
        rows = self.spark.read.parquet(*folders)
        if "event_date" in rows.columns:
            # Days stay together, so that readers can skip the others.
            rows = rows.hint("rebalance", "event_date").sortWithinPartitions("created_at")
        else:
            rows = rows.hint("rebalance")
        rows.write.parquet(aside)
        (source, files), (target, _) = self._path(aside), self._path(self._folder(table, merged))
        if not files.rename(source, target):
            raise RuntimeError(f"could not move {aside} to {target}")
        self.made.add(self._folder(table, merged))
        self.retired += [f for f in folders if f in self.made]

    def _remove_retired(self) -> None:
        for folder in self.retired:
            path, files = self._path(folder)
            files.delete(path, True)
        self.retired = []
