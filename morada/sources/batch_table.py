"""A Parquet table written in numbered batches, for streaming sinks and upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from morada.functions.sql import with_columns, literal
from morada.operators.latest import keep_latest
from morada.session import create_small_df
from morada.sources.folders import list_child_names
from morada.sources.tables import is_write_complete, write_parquet


@dataclass(frozen=True)
class BatchTable:
    """A table that stores each batch in its own directory, visible only once its success marker exists.

    Commits are therefore atomic and idempotent. With `keys`, the table is merge-on-read: a batch holds
    only the changed rows and readers get the latest row per key, so the cost of an upsert scales with
    the change rather than the table. A full snapshot is written every `snapshot_every` batches.
    Without keys, compaction is tiered: every `snapshot_every` directories in a tier are merged into one
    in the next tier, which limits write amplification. Readers skip superseded directories, so storage
    retention policies can expire them.

    With `merge`, each batch holds partial aggregates per key, and the function combines them on read into one row
    per key with the same columns. Writers then do not need to read the table or keep per-key state.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    snapshot_every: int = 64
    merge: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def like(cls, df: DataFrame, path: str, keys: Sequence[str] = ()) -> Self:
        """Return a table at `path` with the schema of `df`, with all fields nullable."""
        return cls(df.sparkSession, path, df.schema.toNullable().toDDL(), keys)

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        active_dirs = self._current_folders()
        return _last_batch_id(active_dirs[0]) + 1 if active_dirs else 0

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch unless it is already committed, and return whether it was written."""
        batch_dir = f"{self.path}/{batch_id:012d}-changes"
        is_new = not is_write_complete(self.spark, batch_dir)
        if is_new:
            write_parquet(with_columns(df, _batch=literal(batch_id)), batch_dir)
        if batch_id + 1 >= self.snapshot_every:
            self._compact()
        return is_new

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._rows(self._current_folders()).drop("_batch")

    def _compact(self) -> None:
        """Compact the newest tier while it has enough directories. This also recovers from interrupted compactions."""
        while True:
            active_dirs = self._current_folders()
            latest_id, kind, *_ = active_dirs[0].split("-")
            same_tier_dirs = [
                name for name in active_dirs if name.split("-")[1] == kind
            ]
            if kind == "snapshot" or len(same_tier_dirs) < max(self.snapshot_every, 2):
                return
            if self.keys:
                write_parquet(
                    self._rows(active_dirs), f"{self.path}/{latest_id}-snapshot"
                )
            else:
                tier = 1 if kind == "changes" else int(kind.removeprefix("merged")) + 1
                name = f"{latest_id}-merged{tier:02d}-{_first_batch_id(same_tier_dirs[-1]):012d}"
                write_parquet(
                    self._rows(same_tier_dirs).hint("rebalance"), f"{self.path}/{name}"
                )

    def _rows(self, dir_names: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint"
        if not dir_names:
            return create_small_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in dir_names)
        )
        if not self.keys or len(dir_names) == 1:
            return df
        if self.merge:
            return with_columns(
                self.merge(df.drop("_batch")),
                _batch=literal(_last_batch_id(dir_names[0])),
            )
        return keep_latest(df, self.keys, ["_batch"])

    def _current_folders(self) -> list[str]:
        """List the active, committed directories, newest first. Superseded ones are skipped without being accessed."""
        active_dirs = []
        for name in reversed(
            [
                name
                for name in list_child_names(self.spark, self.path)
                if name[:12].isdigit()
            ]
        ):
            is_superseded = active_dirs and _last_batch_id(name) >= _first_batch_id(
                active_dirs[-1]
            )
            if not is_superseded and is_write_complete(
                self.spark, f"{self.path}/{name}"
            ):
                active_dirs.append(name)
        return active_dirs


def _last_batch_id(dir_name: str) -> int:
    """Return the ID of the newest batch that a directory covers."""
    return int(dir_name.partition("-")[0])


def _first_batch_id(dir_name: str) -> int:
    """Return the ID of the oldest batch that a directory covers."""
    last_id, kind, *first_id = dir_name.split("-")
    return 0 if kind == "snapshot" else int((first_id or [last_id])[0])
