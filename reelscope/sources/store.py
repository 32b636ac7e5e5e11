"""Atomic publishing of multiple datasets.

Each publish writes its datasets to new directories, then commits a small versioned manifest that lists the
directories and individual files of every current dataset:

    <root>/data/<version>-<random>/<dataset>/part-*
    <root>/manifests/<version>.json

Readers use the latest manifest, so a job that fails midway leaves the previous snapshot intact. Nothing is
overwritten or deleted. A root supports one writer at a time; a commit from a stale snapshot fails.

Plain tables named `<root>/<name>.parquet` or `<root>/<name>.jsonl` are treated as current until a publish
supersedes them, so any data directory can serve as a root.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscope.schemas import STORED_TABLES, Tables, TableSpec
from reelscope.sources.files import Location
from reelscope.sources.scratch import run_concurrently
from reelscope.sources.tables import empty_table, read_table

# Writes a DataFrame to a new directory and returns any subdirectories that should be read separately.
Writer = Callable[[DataFrame, str], list[str] | None]


class ConcurrentPublishError(RuntimeError):
    """Another job published to the same root after this job read its snapshot."""


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


@dataclass(frozen=True)
class Store:
    """An immutable snapshot of the datasets under a root. `publish` returns the next snapshot."""

    spark: SparkSession
    root: str
    version: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    last_batch: int = -1

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, version: int | None = None
    ) -> "Store":
        """Load the latest snapshot or the given `version`, including any plain tables not in its manifest."""
        root, version_glob = str(Location(spark, str(root))), (
            "*" if version is None else f"{version:010d}"
        )
        manifest_paths = Location(
            spark, f"{root}/manifests/{version_glob}.json"
        ).matches(last=1)
        if version and not manifest_paths:
            raise FileNotFoundError(f"{root} has no version {version}")
        manifest = (
            json.loads(Location(spark, manifest_paths[0]).read_text())
            if manifest_paths
            else {}
        )
        plain_tables = {
            PurePosixPath(path).stem: [path]
            for path in Location(spark, root + "/*.{parquet,jsonl}").matches()
        }
        return cls(
            spark,
            root,
            **{**manifest, "folders": plain_tables | manifest.get("folders", {})},
        )

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def locations(self, name: str) -> list[str]:
        """Return a dataset's directory and file paths, or raise `FileNotFoundError` if it does not exist."""
        if name not in self:
            raise FileNotFoundError(f"{self.root} has no data set called {name}")
        return self.folders[name]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet dataset, inferring the schema from its files unless one is given."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*self.locations(name))

    def table(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, spec, *self.locations(spec.name))

    def table_or_empty(self, spec: TableSpec) -> DataFrame:
        return self.table(spec) if spec.name in self else empty_table(self.spark, spec)

    def tables(self) -> Tables:
        return Tables(*map(self.table, STORED_TABLES))

    def create_tables(self) -> "Store":
        """Create any missing `STORED_TABLES` as empty tables, leaving existing ones unchanged."""
        missing_tables = {
            spec.name: empty_table(self.spark, spec)
            for spec in STORED_TABLES
            if spec.name not in self
        }
        return self.publish(missing_tables) if missing_tables else self

    def adopt(self, dataset_paths: Mapping[str, list[str]]) -> "Store":
        """Register external datasets, which are never copied or modified. Names already in use are skipped."""
        new_paths = {
            name: paths for name, paths in dataset_paths.items() if name not in self
        }
        return (
            self._commit({**self.folders, **new_paths}, self.last_batch)
            if new_paths
            else self
        )

    def publish(
        self,
        datasets: Mapping[str, DataFrame],
        *,
        extend: Iterable[str] = (),
        keep: Mapping[str, list[str]] | None = None,
        drop: Iterable[str] = (),
        write: Writer = write_parquet,
        batch: int | None = None,
    ) -> "Store":
        """Write datasets concurrently, then commit them atomically.

        Each replaces the dataset of the same name, or is appended to it if listed in `extend`. With `keep`, only
        the given paths are retained alongside the new rows. `drop` lists datasets to remove from the manifest.
        Streams pass their `batch` ID so that they can detect a replay later.
        """
        new_paths = self._write(self.new_run(), datasets, write)
        retained_paths = {
            **{name: self.folders.get(name, []) for name in extend},
            **(keep or {}),
        }
        updated_paths = {
            name: [*retained_paths.get(name, []), *new_paths[name]] for name in datasets
        }
        unchanged_paths = {
            name: self.folders[name] for name in self.folders.keys() - set(drop)
        }
        return self._commit(
            {**unchanged_paths, **updated_paths},
            self.last_batch if batch is None else batch,
        )

    def publish_in_place(
        self, datasets: Mapping[str, DataFrame], write: Writer = write_parquet
    ) -> "Store":
        """Publish each dataset to the fixed path `<root>/<name>`, for readers that cannot use a manifest.

        All datasets are staged first and then renamed into place, so a failed write leaves every target unchanged.
        Replaced data is retained under `data/`. A target holding data that this store did not write is rejected,
        and nothing else under the root is modified.
        """
        targets = {name: self.address(name) for name in datasets}
        run_dir = self.new_run()
        self._write(run_dir, datasets, write)
        dataset_paths = {name: [str(target)] for name, target in targets.items()}
        store = self._commit({**self.folders, **dataset_paths}, self.last_batch)
        for name, target in targets.items():
            if target.exists():
                target.move_to(Location(self.spark, f"{run_dir}/replaced/{name}"))
            if not Location(self.spark, f"{run_dir}/{name}").move_to(target):
                raise ConcurrentPublishError(
                    f"{target} could not be replaced; run again."
                )
        return store

    def address(self, name: str) -> Location:
        """Return a dataset's fixed path, or raise `FileExistsError` if it holds data this store did not write."""
        target = Location(self.spark, f"{self.root}/{name}")
        if target.exists() and self.folders.get(name) != [str(target)]:
            raise FileExistsError(
                f"{target} was not written by an earlier run of this job"
            )
        return target

    def new_run(self) -> str:
        """Generate a unique path for a new run directory under `data/`."""
        return f"{self.root}/data/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, run_dir: str, datasets: Mapping[str, DataFrame], write: Writer
    ) -> dict[str, list[str]]:
        """Write datasets concurrently and return their output paths by name."""
        results = run_concurrently(
            self.spark,
            (partial(write, df, f"{run_dir}/{name}") for name, df in datasets.items()),
        )
        return {
            name: subdirs or [f"{run_dir}/{name}"]
            for name, subdirs in zip(datasets, results, strict=True)
        }

    def _commit(
        self, dataset_paths: Mapping[str, list[str]], last_batch: int
    ) -> "Store":
        manifest = {
            "version": self.version + 1,
            "folders": dataset_paths,
            "last_batch": last_batch,
        }
        temp_file = Location(self.spark, f"{self.root}/{uuid.uuid4().hex}.draft")
        temp_file.create_text(json.dumps(manifest, indent=2, sort_keys=True))
        if not temp_file.move_to(
            Location(self.spark, f"{self.root}/manifests/{self.version + 1:010d}.json")
        ):
            raise ConcurrentPublishError(
                f"{self.root} has moved on from version {self.version}; run again."
            )
        return Store(self.spark, self.root, **manifest)
