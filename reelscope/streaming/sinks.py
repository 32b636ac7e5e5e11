"""Exactly-once append and upsert sinks for Parquet tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelscope.operators.extraction import QUARANTINE
from reelscope.operators.keyset import KeySet
from reelscope.operators.ranking import get_latest_rows
from reelscope.schemas import TableSpec
from reelscope.session import starting_stream
from reelscope.sources.scratch import scratch_scope
from reelscope.sources.store import Store
from reelscope.sources.tables import read_table
from reelscope.streaming.lookups import SLOT, LookupKeys, SlotPartitioner, write_slotted

# Compact a table once it has accumulated change sets from this many batches.
MAX_CHANGE_SETS = 16


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table: a base table plus change sets from later batches. Reads return the latest row per key.

    The latest row has the highest `recency` values, with ties broken by the highest batch ID. A change with
    `deleted` set is a tombstone for its key. Each batch writes only its changes instead of rewriting the table.

    Tables that batches read back set `slots`, so that key lookups can skip unrelated rows.
    """

    spec: TableSpec
    recency: tuple[str, ...] = ()
    slots: SlotPartitioner | None = None

    @property
    def changes(self) -> TableSpec:
        return TableSpec(
            f"{self.spec.name}_changes",
            {**self.spec.columns, "batch_id": "bigint", "deleted": "boolean"},
        )

    def _laid_out(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        typed_df = df.selectExpr(*spec.casts)
        return self.slots.gathered(typed_df) if self.slots else typed_df

    def start_from(self, df: DataFrame, output_dir: str) -> None:
        """Initialize the base table from `df` if it does not exist yet."""
        store = Store.open(df.sparkSession, output_dir)
        if self.spec.name not in store:
            store.publish(
                {self.spec.name: self._laid_out(df, self.spec)}, write=write_slotted
            )

    def read(self, store: Store, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in the materialized DataFrame `only`."""
        specs = (self.spec, self.changes)
        if only is None or self.spec.name not in store:
            base, changes = map(store.table_or_empty, specs)
        else:
            has_slot_key = self.slots is not None and set(self.slots.key) <= set(
                only.columns
            )
            lookup = (
                self.slots.search(only)
                if has_slot_key
                else LookupKeys(KeySet.of(only), None)
            )
            slotted_specs = (
                TableSpec(spec.name, {**spec.columns, SLOT: "bigint"}) for spec in specs
            )
            base, changes = (
                lookup.matching(store.table_or_empty(spec)) for spec in slotted_specs
            )
        return self._newest(base, changes) if self.changes.name in store else base

    def _newest(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        versions = base.unionByName(changes, allowMissingColumns=True)
        latest = get_latest_rows(versions, self.spec.key, [*self.recency, "batch_id"])
        return latest.filter("deleted IS NOT TRUE").select(*self.spec.columns)

    def _folded(self, store: Store) -> DataFrame:
        """Return the base table with changes merged in. Unaffected rows keep their order and are not shuffled."""
        # Hashing makes key matching null-safe. Collisions are harmless, as the merge uses the actual key.
        key_hash = xxhash64(*self.spec.key).alias("key_digest")
        base = store.table(self.spec).select("*", key_hash)
        changes = store.table(self.changes)
        changed_keys = KeySet.of(changes.select(key_hash))
        unchanged, candidates = (
            df.drop("key_digest")
            for df in (changed_keys.ruled_out(base), changed_keys.candidates(base))
        )
        merged = self._laid_out(self._newest(candidates, changes), self.spec)
        return merged.unionByName(
            self.slots.marked(unchanged) if self.slots else unchanged
        )

    def data_set(
        self, store: Store, df: DataFrame, batch_id: int
    ) -> tuple[str, DataFrame]:
        """Return the dataset name and rows to publish for a batch with one row per key.

        The batch becomes the base table if none exists yet, and a change set otherwise.
        """
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        if self.spec.name not in store:
            return self.spec.name, self._laid_out(df.filter("NOT deleted"), self.spec)
        return self.changes.name, self._laid_out(
            df.withColumn("batch_id", lit(batch_id)), self.changes
        )

    def fold(self, store: Store, min_change_sets: int = 1) -> Store:
        """Compact pending change sets into the base table if there are at least `min_change_sets`."""
        if len(store.folders.get(self.changes.name, [])) < min_change_sets:
            return store
        return store.publish(
            {self.spec.name: self._folded(store)},
            drop=[self.changes.name],
            write=write_slotted,
        )


Changes = Mapping[KeyedTable, DataFrame]

# Keyed so that an invalid page redelivered in a later batch is quarantined only once.
QUARANTINED = KeyedTable(QUARANTINE)


def _create_stream_writer(
    stream: DataFrame, output_dir: str, interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).trigger(**trigger)


def start_append_stream(
    stream: DataFrame, spec: TableSpec, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table in `output_dir` through Spark's exactly-once file sink."""
    writer = _create_stream_writer(stream.select(*spec.columns), output_dir, interval)
    with starting_stream(stream.sparkSession):
        return writer.format("parquet").start(f"{output_dir}/{spec.name}")


def read_appended(spark: SparkSession, spec: TableSpec, output_dir: str) -> DataFrame:
    """Read the rows of all batches committed by `start_append_stream`."""
    return read_table(spark, spec, f"{output_dir}/{spec.name}")


def start_upsert_stream(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame, Store], Changes],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Run `compute_changes` on each batch and atomically publish the result to the store at `output_dir`."""

    @scratch_scope()
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store.open(stream.sparkSession, output_dir)
        if batch_id < store.last_batch:
            raise RuntimeError(
                f"The checkpoint in {output_dir} is behind its tables. Start in a new folder."
            )
        if batch_id == store.last_batch:
            # Replay after a restart: the batch is already published, but must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        changes = compute_changes(batch_df, store)
        datasets = dict(
            table.data_set(store, df, batch_id) for table, df in changes.items()
        )
        change_table_names = [table.changes.name for table in changes]
        store = store.publish(
            datasets, extend=change_table_names, write=write_slotted, batch=batch_id
        )
        for table in changes:
            store = table.fold(store, MAX_CHANGE_SETS)

    with starting_stream(stream.sparkSession):
        return (
            _create_stream_writer(stream, output_dir, interval)
            .outputMode("update")
            .foreachBatch(publish_batch)
            .start()
        )
