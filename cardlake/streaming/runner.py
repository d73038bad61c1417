"""Run ``foreachBatch`` streaming queries and merge their micro-batches into lake tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators.joins import join_dimension
from cardlake.sources.lake import Lake, Partition, get_partitions
from cardlake.tables import STREAM_LOADS, Table

# Interval, in micro-batches, for merging deltas and compacting the small loads of earlier micro-batches.
COMPACT_EVERY = 8

_COMPACTED_LOAD = "stream"

Combine = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. If interrupted, Spark replays its rows with the same batch ID."""

    rows: DataFrame
    number: int
    lake: Lake
    job: str

    @property
    def load(self) -> str:
        """The load ID for this micro-batch, so that a replay overwrites its earlier output."""
        return f"stream-{self.number}"

    def add(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to a ``by_load`` table exactly once."""
        self.compact_loads(table)
        self.lake.replace_partitions(table, df, self.load)

    def merge_later(self, table: Table, changes: DataFrame, combine: Combine) -> None:
        """Defer ``merge`` for a table where a key can be in any partition, so merging needs a full scan.

        Most micro-batches only write their combined changes as a delta to one of a few rotating slots.
        The first micro-batch, and every ``COMPACT_EVERY``-th after it, merges the deltas into the table.
        Use ``read_merged`` for the current rows. Slots never need clearing because merging is idempotent.
        """
        if slot := self.number % COMPACT_EVERY:
            self.lake.replace_partitions(
                get_deltas_table(table), combine(changes), f"slot-{slot}"
            )
        else:
            self.merge(
                table,
                changes.unionByName(self.lake.read_or_empty(get_deltas_table(table))),
                combine,
            )

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        combine: Combine,
        on: Sequence[str] | None = None,
        reach: Column | None = None,
    ) -> None:
        """Upsert ``changes`` into ``table``, rewriting only the affected partitions.

        ``combine`` reduces rows with the table's schema that share the merge key ``on`` (by default
        the table's key). It must be idempotent, and each output row must stay in the partition of
        one of its inputs. ``reach`` is a predicate that prunes existing rows that can't be affected.
        """
        if not self.lake.exists(table):
            self.lake.replace_partitions(table, combine(changes))
            return
        on = on or table.key
        partitions = get_partitions(changes, table)
        if not set(table.partition_by) <= set(on):
            existing_df = (
                self.lake.read(table)
                if reach is None
                else self.lake.read(table).filter(reach)
            )
            matched_df = join_dimension(
                existing_df, changes.select(*on).distinct(), on, "left_semi"
            )
            partitions |= get_partitions(matched_df, table)
        self.rewrite(
            table,
            combine(self.lake.read(table, partitions).unionByName(changes)),
            partitions,
        )

    def rewrite(
        self, table: Table, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may derive from them. No data is lost if interrupted."""
        with self.lake.saved_first(table, f"{self.job}-{self.number}", df) as staged_df:
            self.lake.replace_partitions(table, staged_df, covering=partitions)

    def compact_loads(self, table: Table) -> None:
        """Periodically compact the loads of completed micro-batches into one load per partition."""
        if (
            self.number == 0
            or self.number % COMPACT_EVERY
            or not self.lake.exists(table)
        ):
            return
        prior_loads = [
            (partition, load)
            for partition, load in self.lake.loads(table, STREAM_LOADS)
            if load != self.load
        ]
        load_counts = Counter(partition for partition, _ in prior_loads)
        fragmented_partitions = [
            partition for partition, count in load_counts.items() if count > 1
        ]
        df = self.lake.read(
            table, fragmented_partitions, {load for _, load in prior_loads}
        )
        with self.lake.saved_first(table, f"{self.job}-{self.number}", df) as staged_df:
            compacted_partitions = get_partitions(staged_df, table)
            replaced_loads = [
                (partition, load)
                for partition, load in prior_loads
                if partition in compacted_partitions
            ]
            self.lake.replace_partitions(
                table, staged_df, _COMPACTED_LOAD, superseding=replaced_loads
            )


def read_merged(
    lake: Lake, table: Table, combine: Combine, keys: DataFrame | None = None
) -> DataFrame:
    """Read a table maintained by ``merge_later`` with its deltas applied, optionally filtered to ``keys``."""
    df = lake.read_or_empty(table).unionByName(
        lake.read_or_empty(get_deltas_table(table))
    )
    if keys is not None:
        df = join_dimension(df, keys, table.key, "left_semi")
    return combine(df) if lake.exists(get_deltas_table(table)) else df


def get_deltas_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}_deltas", partition_by=(), by_load=True)


def start(
    stream: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint of job ``name`` in ``lake``.

    If the trigger interval ``every`` is set (such as '5 minutes'), the query runs until stopped.
    Otherwise it processes all available data and terminates.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            MicroBatch(batch_df, batch_id, Lake(batch_df.sparkSession, lake.root), name)
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{lake.root}/checkpoints/{name}"
    )
    return writer.trigger(**trigger).start()
