"""State that micro-batches add to, whose reading cost doesn't grow with their number.

Each micro-batch writes its own changes. After a fixed number of them the state
so far is folded into a snapshot, so a reader needs one snapshot and at most
that many changes, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentlens.sources.fs import child_names, path_exists

#: The epoch under which a state is seeded, before the first micro-batch.
SEED = -1


@dataclass(frozen=True)
class FoldedState:
    """Rows of ``schema`` under ``folder``; ``fold`` brings old and new rows together and must not depend on their order.

    A folder belongs to one stream checkpoint, whose micro-batch numbers it uses.
    """

    spark: SparkSession
    folder: str
    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]
    every: int = 20

    def add(self, changes: DataFrame, epoch_id: int, keep_first: bool = False) -> None:
        """Write one micro-batch's changes.

        A replayed micro-batch replaces its own, or leaves them with
        ``keep_first``, for changes that can't be worked out a second time.
        """
        self._write(changes, self._changes(epoch_id), keep_first)
        if (epoch_id + 1) % self.every == 0 and epoch_id > 0:
            self._write(self.at(epoch_id, folded=False), self._snapshot(epoch_id), keep_first)

    def at(self, epoch_id: int, folded: bool = True) -> DataFrame:
        """The state after a micro-batch."""
        through = (epoch_id + 1) // self.every * self.every - 1
        if not folded:
            through -= self.every
        while through > 0 and not self._complete(self._snapshot(through)):
            through -= self.every
        parts = [self._snapshot(through)] if through > 0 else [self._changes(SEED)]
        parts += [self._changes(e) for e in range(max(through + 1, 0), epoch_id + 1)]
        found = [part for part in parts if self._complete(part)]
        rows = self.spark.read.schema(self.schema).parquet(*found) if found else self.spark.createDataFrame([], self.schema)
        return self.fold(rows)

    def latest(self) -> DataFrame:
        """The state after the last micro-batch that has written its changes."""
        names = child_names(self.spark, f"{self.folder}/changes")
        return self.at(max((int(n.split("=")[1]) for n in names if n.startswith("epoch=")), default=SEED))

    def _changes(self, epoch_id: int) -> str:
        return f"{self.folder}/changes/epoch={epoch_id}"

    def _snapshot(self, epoch_id: int) -> str:
        return f"{self.folder}/snapshots/through={epoch_id}"

    def _complete(self, part: str) -> bool:
        return path_exists(self.spark, f"{part}/_SUCCESS")

    def _write(self, rows: DataFrame, part: str, keep_first: bool) -> None:
        if not (keep_first and self._complete(part)):
            rows.write.mode("overwrite").parquet(part)
