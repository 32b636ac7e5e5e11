"""Incrementally sync a table to a flat folder of CSV part files.

Each part comes from one source file and is named `<version>-<number>-of-<count>.csv` using that file's version.
Missing and stale parts can therefore be detected from file names alone, even after an interrupted run.
`_SUCCESS` is removed before the first part is moved and recreated after the last.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from reelscope.schemas import TableSpec
from reelscope.sources.csv import write_csv
from reelscope.sources.files import Location
from reelscope.sources.store import ConcurrentPublishError

_SUCCESS_MARKER = "_SUCCESS"
_PART_FILE_PATTERN = re.compile(r"([0-9a-f]{16})-\d+-of-(\d+)\.csv")
# Sentinel version for a table with no files, which still gets a header-only part.
_NO_FILE = 0
_MAX_CONCURRENT_MOVES = 16


def _format_version(version: int) -> str:
    return f"{version % 2**64:016x}"


class CsvMirror:
    """A single incremental sync of `output_dir`. Call `follow`, `stage` and `swap` in that order."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, output_dir: str, staging_dir: str
    ):
        self.spec = spec
        self._spark = spark
        self._address = output_dir
        self._staging = staging_dir
        self._names = {
            path.rpartition("/")[2]
            for path in Location(spark, f"{output_dir}/*").matches()
        }
        self._kept: set[str] = set()
        self._lacking: set[int] = set()
        self._staged: dict[str, str] = {}

    def follow(self, versions: Iterable[int]) -> set[int]:
        """Set the source file versions to sync and return those with missing parts."""
        versions_by_prefix = {
            _format_version(version): version for version in versions
        } or {_format_version(_NO_FILE): _NO_FILE}
        matches = [
            match
            for match in map(_PART_FILE_PATTERN.fullmatch, self._names)
            if match and match[1] in versions_by_prefix
        ]
        part_counts = Counter(match.groups() for match in matches)
        complete_prefixes = {
            prefix
            for (prefix, expected), actual in part_counts.items()
            if actual == int(expected)
        }
        self._kept = {match[0] for match in matches if match[1] in complete_prefixes}
        self._lacking = {
            version
            for prefix, version in versions_by_prefix.items()
            if prefix not in complete_prefixes
        }
        return self._lacking

    def stage(
        self, df: DataFrame, source_column: str, versions: Mapping[int, int]
    ) -> None:
        """Write missing parts to the staging folder. `versions` maps each `source_column` value to its version."""
        paths_by_version = defaultdict(list)
        if versions:
            write_csv(
                df.select(*self.spec.columns, source_column),
                self._staging,
                source_column,
            )
            for path in Location(
                self._spark, f"{self._staging}/{source_column}=*/part-*"
            ).matches():
                paths_by_version[
                    versions[int(path.split("/")[-2].removeprefix(f"{source_column}="))]
                ].append(path)
        for version in self._lacking:
            paths = paths_by_version[version] or [self._header_only(version)]
            for number, path in enumerate(paths, 1):
                self._staged[path] = (
                    f"{self._address}/{_format_version(version)}-{number:05d}-of-{len(paths):05d}.csv"
                )

    def swap(self, archive_dir: str) -> dict:
        """Move stale files to `archive_dir`, publish the staged parts and return the part counts."""
        stale_names = self._names - self._kept - {_SUCCESS_MARKER}
        if stale_names or self._staged or _SUCCESS_MARKER not in self._names:
            for names in (self._names & {_SUCCESS_MARKER}, stale_names):
                self._move(
                    {
                        f"{self._address}/{name}": f"{archive_dir}/{name}"
                        for name in names
                    }
                )
            self._move(self._staged)
            Location(self._spark, f"{self._address}/{_SUCCESS_MARKER}").create(b"")
        counts = {
            "written": len(self._staged),
            "kept": len(self._kept),
            "replaced": len(stale_names),
        }
        return {"export_name": self.spec.name, **counts}

    def _header_only(self, version: int) -> str:
        """Stage a header-only part for a source file that yields no records, so its version counts as complete."""
        path = f"{self._staging}/{_format_version(version)}.csv"
        Location(self._spark, path).create_text(",".join(self.spec.columns) + "\n")
        return path

    def _move(self, targets: Mapping[str, str]) -> None:
        def move_file(path: str) -> bool:
            return Location(self._spark, path).move_to(
                Location(self._spark, targets[path])
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            if not all(pool.map(move_file, targets)):
                raise ConcurrentPublishError(
                    f"{self._address} could not be brought up to date; run again."
                )
