"""Versioned Parquet tables that isolate readers from interrupted writes."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewledger.operators.unions import union_all
from crewledger.session import create_small_dataframe
from crewledger.sources.filesystem import (
    join_path,
    create_text,
    exists,
    list_names,
    escape_glob,
    read_text,
    resolve_hadoop_path,
)


@dataclass(frozen=True)
class Version:
    """Metadata for one completed write.

    Attributes:
        parts: The data subdirectories, some of which may be shared with earlier versions.
        label: An idempotency key that identifies the write so that a rerun can detect it.
        hold: A marker file next to the table directory. Readers ignore the version while it exists.
    """

    number: int
    parts: list[str]
    label: str | None
    notes: dict
    schema: dict
    hold: str | None = None


class VersionedTable:
    """A directory of immutable Parquet versions that supports one writer at a time.

    Each write goes to its own subdirectory and becomes visible only once its manifest exists
    under ``_versions``. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._records = join_path(path, "_versions")

    def newest_first(self) -> Iterator[Version]:
        """Lazily yield the committed versions, newest first."""
        for name in reversed(list_names(self.spark, self._records)):
            version = Version(
                **json.loads(read_text(self.spark, join_path(self._records, name)))
            )
            if not (
                version.hold
                and exists(self.spark, join_path(self.path, "..", version.hold))
            ):
                yield version

    def latest(self) -> Version | None:
        """Return the current version, if any."""
        return next(self.newest_first(), None)

    def find(self, label: str) -> Version | None:
        """Return the latest version with the given label, if any."""
        return next(
            (version for version in self.newest_first() if version.label == label), None
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        return self._load(version.parts, StructType.fromJson(version.schema))

    def publish(self, rows: DataFrame, **options) -> Version:
        """Stage and commit ``rows`` as a new version, passing ``options`` to ``stage``."""
        return self.commit(self.stage(rows, **options))

    def stage(
        self,
        rows: DataFrame,
        *,
        mode: Literal["replace", "append", "replace_partitions"] = "replace",
        partition_by: str | None = None,
        compression: str | None = None,
        label: str | None = None,
        inspect: Callable[[DataFrame], dict] | None = None,
    ) -> Version:
        """Write the next version without committing it. Retained data is referenced, not copied.

        Args:
            mode: Whether to replace the table, append to it, or replace only the partitions
                present in ``rows``.
            compression: The Parquet codec. Defaults to the session setting.
            inspect: A callback run on the newly written rows before commit. It returns metadata
                for the version's ``notes``, or raises to leave the table unchanged.
        """
        previous = self.latest()
        manifests = list_names(self.spark, self._records)
        version_number = (
            int(manifests[-1].removesuffix(".json")) + 1 if manifests else 1
        )
        folder = f"v{version_number:08d}-{uuid4().hex[:8]}"
        path = join_path(self.path, folder)
        rows.write.parquet(path, partitionBy=partition_by, compression=compression)
        partitions = list_names(self.spark, path) if partition_by else []
        new_parts = [join_path(folder, partition) for partition in partitions] or [
            folder
        ]
        notes = inspect(self._load(new_parts, rows.schema)) if inspect else {}

        retained_parts = previous.parts if previous and mode != "replace" else []
        if mode == "replace_partitions":
            retained_parts = [
                part
                for part in retained_parts
                if part.partition("/")[2] not in partitions
            ]
        return Version(
            version_number,
            retained_parts + new_parts,
            label,
            notes,
            rows.schema.jsonValue(),
        )

    def commit(self, version: Version) -> Version:
        """Commit a staged version by writing its manifest."""
        manifest_path = join_path(self._records, f"{version.number:08d}.json")
        create_text(self.spark, manifest_path, json.dumps(asdict(version)))
        return version

    def _load(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.spark, [], schema)
        if not any(f"/{name}=" in part for part in parts for name in schema.names):
            paths = (escape_glob(join_path(self.path, part)) for part in parts)
            return self.spark.read.schema(schema).parquet(*paths)
        paths_by_base = defaultdict(list)
        for part in parts:
            base_path = join_path(self.path, part.partition("/")[0])
            paths_by_base[base_path].append(escape_glob(join_path(self.path, part)))
        combined_df = union_all(
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            for base_path, paths in paths_by_base.items()
        )
        return combined_df.to(schema.toNullable())


def commit_atomically(
    spark: SparkSession, folder: str, staged: Mapping[str, Version]
) -> None:
    """Atomically commit staged versions, keyed by table name, for tables in one directory.

    The versions share a ``hold`` marker, so no table changes if the run stops before deleting it.
    """
    marker_name = f"_hold-{uuid4().hex}"
    create_text(spark, join_path(folder, marker_name), json.dumps(list(staged)))
    for name, version in staged.items():
        VersionedTable(spark, join_path(folder, name)).commit(
            replace(version, hold=marker_name)
        )
    fs, marker_path = resolve_hadoop_path(spark, join_path(folder, marker_name))
    if not fs.delete(marker_path, False):
        raise OSError(
            f"could not lift {join_path(folder, marker_name)}, so no table has changed"
        )
