"""Copy-on-write table updates that rewrite only the files containing changed rows.

Each operation first scans as few columns as possible to find the affected files. Their unchanged rows are copied
without a shuffle, and all other files are retained. Rows that a load inserts or matches are written separately from
the copied rows and clustered by parent key. Frequently recrawled rows thus end up in a few files, cold rows stop
being rewritten, and the next crawl of a video finds its comments in one file.

Comments are partitioned into `pending=true` and `pending=false`, so that scoring can prune the `pending=false`
partition entirely.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnotnull, isnull, struct, when

from reelscope.operators.changes import row_digest
from reelscope.operators.joins import union_all
from reelscope.operators.keyset import KeySet
from reelscope.operators.merge import Load
from reelscope.operators.sentiment import is_pending
from reelscope.schemas import COMMENTS, TableSpec
from reelscope.sources.files import Location
from reelscope.sources.scratch import compressed_writer, materialize, write_dense
from reelscope.sources.store import Store
from reelscope.sources.tables import (
    FILE,
    empty_table,
    file_address,
    files_of,
    read_table,
)

_PENDING_COLUMN = "pending"
_SETTLED_PARTITION = f"{_PENDING_COLUMN}=false"


@dataclass(frozen=True)
class Patch:
    """The next version of a table: existing locations to retain (`kept`) and any new `rows` to write."""

    spec: TableSpec
    kept: list[str]
    rows: DataFrame | None


@dataclass(frozen=True)
class TableFiles:
    """A file-level view of one table in a store. A missing table is treated as empty."""

    store: Store
    spec: TableSpec

    @property
    def locations(self) -> list[str]:
        return self.store.folders.get(self.spec.name, [])

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the given files or directories (the whole table by default), adding `FILE` and `FILE_ID` columns."""
        return read_table(
            self.store.spark,
            self.spec,
            *(self.locations if paths is None else paths),
            with_file=True,
        )

    def files_in(self, paths: Sequence[str]) -> set[str]:
        return set(map(file_address, self.read(paths).inputFiles()))

    def holding(self, keys: KeySet) -> list[str]:
        """Return the files that contain any of the keys, reading only the key columns."""
        return (
            files_of(keys.matching(self.read().select(*keys.key, FILE)))
            if self.locations
            else []
        )

    def without(self, paths: Iterable[str]) -> list[str]:
        """Return the table's locations excluding `paths`, expanding affected directories into their remaining files."""
        removed = set(paths)
        parent_dirs = {
            directory
            for path in removed
            for directory in accumulate(path.split("/")[:-1], "{}/{}".format)
        }
        expanded = [
            entry
            for path in self.locations
            for entry in sorted(
                self.files_in([path]) if path in parent_dirs else [path]
            )
        ]
        if unknown_paths := removed.difference(expanded):
            raise FileNotFoundError(
                f"{min(unknown_paths)} is not a part of {self.spec.name} in {self.store.root}"
            )
        return [path for path in expanded if path not in removed]

    def replace(
        self, files: Sequence[str], rows: DataFrame, new_rows: DataFrame | None = None
    ) -> Patch:
        """Replace `files` with `rows` and append any `new_rows`. If `files` is empty, `rows` is ignored."""
        dfs = [
            df.select(*self.spec.columns)
            for df in (rows if files else None, new_rows)
            if df is not None
        ]
        return Patch(self.spec, self.without(files), union_all(dfs) if dfs else None)

    def by_parent(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows by parent key, if any. Adaptive query execution splits skewed partitions."""
        if (parent := self.spec.parent) is None:
            return rows
        return rows.hint("rebalance", *parent.key).sortWithinPartitions(*parent.key)

    def append(self, rows: DataFrame) -> Patch:
        return Patch(self.spec, self.locations, rows.select(*self.spec.columns))

    def delete(self, keys: KeySet, new_rows: DataFrame | None = None) -> Patch:
        """Delete the rows matching `keys` and append any `new_rows`."""
        files = self.holding(keys)
        return self.replace(files, keys.others(self.read(files)), new_rows)

    def update(self, updates: KeySet, files: Sequence[str] | None = None) -> Patch:
        """Update matching rows with the values in `updates`, including nulls. Unmatched keys are ignored.

        Unless `files` is given, the files that change are found by scanning only the key and updated columns.
        """
        value_cols = [name for name in updates.rows.columns if name not in updates.key]
        incoming = updates.narrowed(
            updates.rows.select(*updates.key, struct(*value_cols).alias("sent"))
        )
        if files is None:
            files = files_of(
                incoming.with_values(self.read(), "inner").filter(
                    struct(*value_cols) != col("sent")
                )
            )
        assignments = {
            name: when(isnull("sent"), col(name)).otherwise(col("sent")[name])
            for name in value_cols
        }
        return self.replace(
            files, incoming.with_values(self.read(files)).withColumns(assignments)
        )

    def upsert(self, load: Load, deleted_keys: KeySet | None = None) -> Patch:
        """Merge a load and delete any other rows matching `deleted_keys`.

        Files whose rows are unchanged are not rewritten, so reloading the same rows is a no-op.
        """
        files_with_deletes = set(self.holding(deleted_keys) if deleted_keys else ())
        apply_deletes = deleted_keys.others if deleted_keys else lambda rows: rows
        if self.spec.is_set:
            existing = apply_deletes(load.keys.candidates(self.read()))
            new_rows = materialize(
                load.rows.join(existing, load.keys.key, "left_anti"), dense=True
            )
        elif matched_files := self.holding(load.keys):
            return self._merge(
                load,
                sorted(files_with_deletes.union(matched_files)),
                files_with_deletes,
                apply_deletes,
            )
        else:
            new_rows = load.rows
        files = sorted(files_with_deletes)
        return self.replace(
            files,
            apply_deletes(self.read(files)),
            None if new_rows.isEmpty() else self.by_parent(new_rows),
        )

    def _merge(
        self,
        load: Load,
        matched_files: list[str],
        files_with_deletes: set[str],
        apply_deletes: Callable[[DataFrame], DataFrame],
    ) -> Patch:
        """Merge the load with all candidate rows, including false positives, so no stored row is shuffled twice."""
        merged = materialize(
            load.merged(load.keys.candidates(self.read(matched_files)), FILE),
            dense=True,
        )
        # Inserted rows have no source file, so they are grouped under None.
        changed_by_file = dict(merged.groupBy(FILE).agg(bool_or("changed")).collect())
        unchanged_files = [
            uri
            for uri, changed in changed_by_file.items()
            if uri and not (changed or file_address(uri) in files_with_deletes)
        ]
        files = sorted(
            files_with_deletes.union(
                file_address(uri) for uri, changed in changed_by_file.items() if changed
            )
        )
        upserted = merged.filter(isnull(FILE) | ~col(FILE).isin(unchanged_files))
        if files_with_deletes:
            is_incoming = isnull(FILE) | isnotnull("changed")
            upserted = upserted.filter(is_incoming).unionByName(
                apply_deletes(upserted.filter(~is_incoming))
            )
        copied = apply_deletes(load.keys.ruled_out(self.read(files)))
        return self.replace(
            files,
            copied,
            (
                self.by_parent(upserted)
                if len(unchanged_files) < len(changed_by_file)
                else None
            ),
        )

    def overwrite(self, load: Load, deleted_keys: KeySet) -> Patch:
        """Upsert a load that refreshes every column, comparing row digests to keep text columns out of the join.

        Falls back to a full-row `upsert` if it finds a duplicate or null key.
        """
        key_cols = load.keys.key
        digest = row_digest(self.spec)
        if self.spec.is_set:
            return self.upsert(load, deleted_keys)
        files_with_deletes = set(self.holding(deleted_keys))
        existing = load.keys.candidates(
            self.read(sorted(files_with_deletes.union(self.holding(load.keys))))
        )
        incoming = load.rows.select(*key_cols, digest.alias("sent"))
        joined = existing.select(*key_cols, FILE, digest.alias("stored")).join(
            incoming, key_cols, "left"
        )
        outdated_file = F.max(when(col("stored") != col("sent"), col(FILE))).alias(FILE)
        is_invalid_key = expr(
            " OR ".join(["count(*) > 1", *(f"{name} IS NULL" for name in key_cols)])
        ).alias("is_odd")
        unchanged_key_cols = (
            when(isnull(FILE), col(name)).alias(name) for name in key_cols
        )
        compared = materialize(
            joined.groupBy(*key_cols)
            .agg(outdated_file, is_invalid_key)
            .select(*unchanged_key_cols, FILE, "is_odd")
        )
        file_has_invalid_key = dict(
            compared.groupBy(FILE).agg(bool_or("is_odd")).collect()
        )
        if any(file_has_invalid_key.values()):
            return self.upsert(load, deleted_keys)
        unchanged_keys = KeySet.of(compared.filter(isnull(FILE)).select(*key_cols))
        files = sorted(
            files_with_deletes.union(
                file_address(uri) for uri in file_has_invalid_key if uri
            )
        )
        rows = self.read(files)
        new_rows = unchanged_keys.others(load.rows)
        copied = deleted_keys.others(
            load.keys.ruled_out(rows).unionByName(unchanged_keys.matching(rows))
        )
        return self.replace(
            files, copied, None if new_rows.isEmpty() else self.by_parent(new_rows)
        )


def is_settled(location: str) -> bool:
    """Return whether a comments path is a `pending=false` partition or a file in one."""
    return _SETTLED_PARTITION in location.split("/")[-2:]


def _write(rows: DataFrame, path: str) -> list[str] | None:
    if rows.columns != list(COMMENTS.columns):
        return write_dense(rows, path)
    compressed_writer(
        rows.withColumn(_PENDING_COLUMN, is_pending().eqNullSafe(True))
    ).partitionBy(_PENDING_COLUMN).parquet(path)
    if partitions := Location(
        rows.sparkSession, f"{path}/{_PENDING_COLUMN}=*"
    ).matches():
        return partitions
    # An empty write creates no partitions, but a table needs at least one file to preserve its schema.
    empty_table(rows.sparkSession, COMMENTS).write.parquet(
        f"{path}/{_SETTLED_PARTITION}"
    )
    return [f"{path}/{_SETTLED_PARTITION}"]


def publish_patches(
    store: Store,
    patches: Iterable[Patch],
    full_datasets: Mapping[str, DataFrame] | None = None,
    drop: Sequence[str] = (),
) -> Store:
    """Atomically publish the patches and any `full_datasets`, skipping the write if nothing changes."""
    patches_by_table = {
        patch.spec.name: patch for patch in patches if patch.rows is not None
    }
    datasets = {
        **{name: patch.rows for name, patch in patches_by_table.items()},
        **(full_datasets or {}),
    }
    if not datasets and not any(name in store for name in drop):
        return store
    return store.publish(
        datasets,
        keep={name: patch.kept for name, patch in patches_by_table.items()},
        drop=drop,
        write=_write,
    )
