"""Hash-clustered tables that support data skipping for per-batch key lookups.

Each row is assigned to a slot by hashing its key, and rows are clustered by slot in small Parquet row groups.
A batch pushes its slots down to the scan as an IN filter, and Parquet dictionary filtering skips row groups with no
match. Slots are far more granular than partition directories could be, so even thousands of scattered keys skip most
of a large table. A batch with too many slots for the filter does a full scan, but still shuffles only candidate rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, collect_set, isnull, lit, pmod, xxhash64

from reelscope.operators.keyset import KeySet
from reelscope.sources.store import Store

SLOT = "key_slot"
ROWS_PER_GROUP = 8192
MAX_LISTED_SLOTS = 8192
ROWS_PER_BUCKET = 1_000_000
SLOTS_PER_BUCKET = 1024


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return (
        rows.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
        if SLOT in rows.columns
        else rows.write
    )


def write_slotted(rows: DataFrame, path: str) -> None:
    """Write Parquet, using small row groups if the `SLOT` column is present."""
    _create_writer(rows).parquet(path)


def _write_buckets(rows: DataFrame, path: str) -> None:
    _create_writer(
        rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", SLOT)
    ).partitionBy("bucket").parquet(path)


@dataclass(frozen=True)
class LookupKeys:
    """A batch's lookup `keys` and their `slots`. `slots` is None if there are too many to push down."""

    keys: KeySet
    slots: list[int] | None

    def matching(self, df: DataFrame) -> DataFrame:
        """Filter a scan to the rows that match the lookup keys, and drop the `SLOT` column."""
        if self.slots is not None:
            slot_literals = ", ".join(f"{slot}L" for slot in self.slots) or "NULL"
            # Files without slots are read in full. Use a union, as OR-ing the null check prevents row group skipping.
            df = df.filter(f"{SLOT} IN ({slot_literals})").unionByName(
                df.filter(isnull(SLOT))
            )
        return self.keys.matching(df.drop(SLOT))


@dataclass(frozen=True)
class SlotPartitioner:
    """Hash-partitions rows into `count` slots by their `key` columns. The default is sized for a billion rows."""

    key: tuple[str, ...]
    count: int = 2**18

    def of_row(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.count))

    def marked(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(SLOT, self.of_row())

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Add the `SLOT` column and cluster rows by it. Adaptive query execution splits slots skewed by a hot key."""
        return self.marked(rows).hint("rebalance", SLOT).sortWithinPartitions(SLOT)

    def search(self, keys_df: DataFrame) -> LookupKeys:
        """Build a lookup on all columns of `keys_df`, which must be materialized and include the key columns."""
        slots = sorted(
            slot
            for (slot,) in keys_df.select(self.of_row())
            .distinct()
            .take(MAX_LISTED_SLOTS + 1)
        )
        return LookupKeys(
            KeySet.of(keys_df), slots if len(slots) <= MAX_LISTED_SLOTS else None
        )


class LookupTable:
    """A copy of the static `rows` in the store at `output_dir`, hashed into slots by the `key` column.

    The slot count scales with the table size, and slots are distributed across bucket directories, so a small lookup
    opens only a few files. The copy is written when the stream first starts and reloaded by `name` on resume.
    """

    def __init__(self, name: str, rows: DataFrame, key: str, output_dir: str):
        store = Store.open(rows.sparkSession, output_dir)
        schema = (
            SlotPartitioner((key,)).marked(rows).withColumn("bucket", lit(0)).schema
        )
        self._buckets = (
            store.read(name, schema) if name in store else rows
        ).count() // ROWS_PER_BUCKET + 1
        self._slots = SlotPartitioner((key,), self._buckets * SLOTS_PER_BUCKET)
        if name not in store:
            bucketed = self._slots.marked(rows).withColumn("bucket", self._bucket())
            store = store.publish({name: bucketed}, write=_write_buckets)
        self._rows = store.read(name, schema)

    def _bucket(self) -> Column:
        return (self._slots.of_row() % self._buckets).cast("int")

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching on all columns of `keys_df`, which must be materialized and include the key column."""
        lookup = self._slots.search(keys_df)
        if lookup.slots is None:
            bucket_ids = keys_df.agg(collect_set(self._bucket())).first()[0]
        else:
            bucket_ids = {slot % self._buckets for slot in lookup.slots}
        return lookup.matching(
            self._rows.filter(col("bucket").isin(bucket_ids)).drop("bucket")
        )
