"""Read input tables from a single folder using their declared schemas."""

from functools import cached_property, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from reelscope import schemas
from reelscope.schemas import Pages, Tables, TableSpec
from reelscope.sources.store import Store
from reelscope.sources.tables import group_paths_by_read_options


class DataFolder:
    """A folder in which each table is a file or folder named `<table>.parquet` or `<table>.jsonl`.

    In JSON Lines, a page's `body` is either a string or the response as a nested object. The folder may also be
    the root of a store, in which case a published table takes precedence over a plain one of the same name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._store = Store.open(spark, path)
        self.path = self._store.root

    def locations(self, spec: TableSpec) -> list[str]:
        return self._store.locations(spec.name)

    def location(self, spec: TableSpec) -> str:
        (path,) = self.locations(spec)
        return path

    def read(self, spec: TableSpec) -> DataFrame:
        return self._store.table(spec)

    def stream(self, spec: TableSpec, max_files_per_batch: int = 1000) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        # By default, Spark ignores files more than a week older than the newest one.
        stream_options = {
            "maxFilesPerTrigger": max_files_per_batch,
            "maxFileAge": "36500d",
            "mode": "FAILFAST",
        }
        streams = []
        for paths, read_options in group_paths_by_read_options(
            spec, self.locations(spec)
        ):
            for parent, child_paths in groupby(
                paths, lambda path: path.rpartition("/")[0]
            ):
                # A literal path must be a single folder; a glob can match multiple folders and individual files.
                names = ",".join(
                    path.rpartition("/")[2].replace(",", r"\,") for path in child_paths
                )
                streams.append(
                    self.spark.readStream.load(
                        f"{parent}/{{{names}}}",
                        schema=spec.ddl,
                        **stream_options,
                        **read_options,
                    )
                )
        return reduce(
            DataFrame.unionByName, (df.select(*spec.columns) for df in streams)
        )

    def start_store(self, root: str) -> Store:
        """Open the store at `root` and register any missing tables from this folder, so jobs never write here."""
        return Store.open(self.spark, root).adopt(self._store.folders)

    @cached_property
    def channels(self) -> DataFrame:
        return self.read(schemas.CHANNELS)

    @cached_property
    def videos(self) -> DataFrame:
        return self.read(schemas.VIDEOS)

    @cached_property
    def comments(self) -> DataFrame:
        return self.read(schemas.COMMENTS)

    @cached_property
    def tags(self) -> DataFrame:
        return self.read(schemas.TAGS)

    @property
    def tables(self) -> Tables:
        return Tables(self.channels, self.videos, self.comments, self.tags)

    @property
    def pages(self) -> Pages:
        return Pages(*map(self.read, schemas.PAGE_TABLES))
