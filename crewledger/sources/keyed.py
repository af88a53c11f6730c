"""Upserts into a Parquet table that rewrite only the key ranges affected by a batch."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from crewledger.functions.columns import is_true
from crewledger.operators.ranges import quantile_bounds, range_index
from crewledger.operators.ranking import top_per_group
from crewledger.sources.versions import Version, VersionedTable
from crewledger.sources.workspace import materialize, temporary_tables

RANGE_ROWS = 2**16

# Beyond billions of rows, ranges grow in size rather than number to keep the metadata small.
_MAX_RANGES = 2**16
_RANGES_PER_TASK = 16
# Number of batch rows per key that a range's task can handle without prior deduplication.
_LOW_DUPLICATE_THRESHOLD = 4

_RANGE_COLUMN = "key_range"
# True for a batch row to upsert, false for one that deletes its key, null for an existing row.
_KEPT_COLUMN = "_kept"
# The existing row that a batch row replaced (its pre-image).
_REPLACED_COLUMN = "_replaced"
_MERGE_OUTCOMES = ("inserted", "updated", "unchanged")


class NullMergeKeyError(ValueError):
    """Some rows have a null key or ordering column, so merging would drop them."""


class KeyedTable:
    """A plain Parquet table with one row per non-null key, range-partitioned by that key.

    A batch is merged with the partitions that its keys fall in, and the result replaces them. A
    partition that reaches twice ``range_rows`` is split at its key quantiles, so the cost of a small
    batch does not grow with the table. Ranges use the full key, so data skewed towards one person
    is spread over many partitions. Key columns must be integers, strings or dates.

    A merge shuffles full rows once, by range. The sort that orders a partition for writing also
    groups each key's rows together, so deduplication needs no join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType,
        range_rows: int | None = None,
    ):
        self.versions = VersionedTable(spark, path)
        self.key = list(key)
        self.schema = schema
        self.range_rows = range_rows or RANGE_ROWS

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current version of the table.

        Args:
            among: Values of the leading key columns to filter by. Only matching rows are returned,
                and other partitions are pruned.
        """
        version = self.before(None)
        if among is None:
            return self.versions.read(version)
        return self._near(among, version).join(
            among.distinct(), among.columns, "left_semi"
        )

    def changes(self, version: Version) -> DataFrame:
        """Return the rows of the partitions a version wrote (``sign`` 1) and replaced (``sign`` -1).

        An unchanged row appears with both signs or not at all, so signed sums give the net change.
        After ``revise``, unchanged rows are always omitted.
        """
        previous = self.before(version)

        def read_partition_diff(left: Version, right: Version) -> DataFrame:
            return self.versions.read(
                replace(left, parts=sorted(set(left.parts) - set(right.parts)))
            )

        if version.notes.get("marked"):
            tracked_version = replace(
                version, schema=self._layout(marked=True).jsonValue()
            )
            upserted_df = read_partition_diff(tracked_version, previous).filter(
                _KEPT_COLUMN
            )
            added_df = upserted_df.select(*self.schema.names)
            removed_df = upserted_df.filter(isnotnull(_REPLACED_COLUMN)).select(
                f"{_REPLACED_COLUMN}.*"
            )
        else:
            added_df = read_partition_diff(version, previous)
            removed_df = read_partition_diff(previous, version)
        return added_df.withColumn("sign", lit(1)).union(
            removed_df.withColumn("sign", lit(-1))
        )

    def before(self, version: Version | None) -> Version:
        """Return the preceding version (the latest for ``None``), or an empty one if none exists."""
        committed = self.versions.newest_first()
        earlier_versions = (
            candidate
            for candidate in committed
            if not version or candidate.number < version.number
        )
        empty_version = Version(
            0, [], None, {"bounds": [], "rows": []}, self.schema.jsonValue()
        )
        return next(earlier_versions, empty_version)

    def apply(self, rows: DataFrame, label: str, keep: Column | None = None) -> Version:
        """Upsert one row per changed key, deleting the keys for which ``keep`` is not true.

        This is a no-op if the last write had the same label, so an interrupted step can be rerun.
        """
        current = self.before(None)
        if current.label == label:
            return current
        is_upsert = lit(True) if keep is None else is_true(keep)
        not_in_batch = (
            F.count(_KEPT_COLUMN).over(Window.partitionBy(_RANGE_COLUMN, *self.key))
            == 0
        )
        should_keep = coalesce(
            _KEPT_COLUMN, reduce(or_, map(isnull, self.key), not_in_batch)
        )
        with temporary_tables(self.versions.spark):
            batch = materialize(
                rows.select(*self.schema.names, is_upsert.alias(_KEPT_COLUMN)), "batch"
            )
            batch_counts = dict(self._per_range(current, batch, count_if(_KEPT_COLUMN)))
            bounds = self._refined(current, batch.filter(_KEPT_COLUMN), batch_counts)
            return self._merge(
                current,
                batch,
                batch_counts,
                bounds,
                _make_window_filter(should_keep),
                label,
                {},
            )

    def add(self, rows: DataFrame, label: str, keep: Column) -> Version:
        """Add the amounts in ``rows``, one row per key, to the stored ones and ``apply`` the sums.

        The sums are computed during the merge, so existing rows need no separate lookup.
        """
        current = self.before(None)
        if current.label == label:
            return current
        measure_fields = (field for field in self.schema if field.name not in self.key)
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measure_fields
        ]

        def sum_by_key(combined_df: DataFrame) -> DataFrame:
            return combined_df.groupBy(_RANGE_COLUMN, *self.key).agg(*sums).filter(keep)

        with temporary_tables(self.versions.spark):
            batch = materialize(rows.select(*self.schema.names), "batch")
            batch_counts = dict(self._per_range(current, batch, F.count("*")))
            bounds = self._refined(current, batch, batch_counts)
            return self._merge(
                current, batch, batch_counts, bounds, sum_by_key, label, {}
            )

    def upsert(self, rows: DataFrame, order_column: str, label: str) -> Version:
        """``apply`` each key's latest row by ``order_column`` if it is new or strictly newer.

        The version's notes count the keys ``inserted``, ``updated`` and ``unchanged``. The keys of
        ``rows`` are scanned several times, so materialize expensive inputs first.

        Raises:
            NullMergeKeyError: A key or ``order_column`` is null. Nothing is written.
        """
        current = self.before(None)
        if current.label == label:
            return current
        # Looking up the batch's ranges first is only worthwhile if there are ranges to prune.
        affected_ranges = (
            self._sent(current, rows, order_column, label)
            if _get_range_bounds(current)
            else [0]
        )
        range_stats = self._compare(current, rows, order_column, affected_ranges)
        self._refuse_unkeyed(
            sum(stats.unkeyed for stats in range_stats), order_column, label
        )
        notes = {
            outcome: sum(stats[outcome] for stats in range_stats)
            for outcome in _MERGE_OUTCOMES
        }
        batch_counts = {
            stats[_RANGE_COLUMN]: count
            for stats in range_stats
            if (count := stats.inserted + stats.updated)
        }
        if len(batch_counts) < len(range_stats):
            rows = rows.filter(
                self._range(_get_range_bounds(current)).isin(list(batch_counts))
            )
        if sum(stats.surplus for stats in range_stats) > self.range_rows:
            rows = top_per_group(rows, self.key, [order_column])

        is_latest = row_number().over(self._best_first(order_column)) == 1
        batch = rows.select(*self.schema.names, lit(True).alias(_KEPT_COLUMN))
        bounds = self._refined(current, batch, batch_counts)
        existing_counts = current.notes["rows"] or [0]
        insert_counts = {stats[_RANGE_COLUMN]: stats.inserted for stats in range_stats}
        sizes = {
            range_id: existing_counts[range_id] + insert_counts[range_id]
            for range_id in batch_counts
        }
        return self._merge(
            current,
            batch,
            batch_counts,
            bounds,
            _make_window_filter(is_latest),
            label,
            notes,
            sizes,
        )

    def revise(self, rows: DataFrame, order_column: str, label: str) -> Version:
        """Like ``upsert``, but record each new row's pre-image for ``changes`` to read.

        The batch is compared with existing rows only during the merge, so outcomes are not counted
        and a range is rewritten even if the batch has no newer rows for it.
        """
        current = self.before(None)
        if current.label == label:
            return current
        batch_counts = self._sent(current, rows, order_column, label)
        bounds = self._refined(current, rows, batch_counts)
        # Splitting caps the distinct keys per range, so only duplicates can still make it oversized.
        max_rows = (
            _LOW_DUPLICATE_THRESHOLD * 2 * self._range_rows(current, batch_counts)
        )
        range_counts_df = (
            rows.select(self._range(bounds).alias(_RANGE_COLUMN))
            .groupBy(_RANGE_COLUMN)
            .count()
        )
        oversized_df = range_counts_df.filter(col("count") > max_rows)
        if (
            any(count > max_rows for count in batch_counts.values())
            and not oversized_df.isEmpty()
        ):
            rows = top_per_group(rows, self.key, [order_column])

        rank_window = self._best_first(order_column)
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        existing_row = F.first(
            when(isnull(_KEPT_COLUMN), struct(*self.schema.names)), ignorenulls=True
        )
        tracking_columns = {
            _REPLACED_COLUMN: when(col(_KEPT_COLUMN), existing_row.over(full_window))
        }
        keep_latest = _make_window_filter(
            row_number().over(rank_window) == 1, tracking_columns
        )
        batch = rows.select(*self.schema.names, lit(True).alias(_KEPT_COLUMN))
        return self._merge(
            current, batch, batch_counts, bounds, keep_latest, label, {"marked": True}
        )

    def _sent(
        self, current: Version, rows: DataFrame, order_column: str, label: str
    ) -> dict[int, int]:
        """Count a batch's rows per range, raising if any has a null key or ``order_column``."""
        is_invalid = reduce(or_, map(isnull, [*self.key, order_column]))
        counts = self._per_range(current, rows, F.count("*"), count_if(is_invalid))
        self._refuse_unkeyed(
            sum(invalid_count for _, _, invalid_count in counts), order_column, label
        )
        return {range_id: row_count for range_id, row_count, _ in counts}

    def _refuse_unkeyed(
        self, invalid_count: int, order_column: str, label: str
    ) -> None:
        if invalid_count:
            required_columns = " or ".join([*self.key, order_column])
            raise NullMergeKeyError(
                f"{label} has {invalid_count} row(s) without {required_columns}"
            )

    def _best_first(self, order_column: str) -> WindowSpec:
        """Return a per-key window by descending ``order_column``, with existing rows first on ties."""
        tiebreakers = (
            desc(name)
            for name in self.schema.names
            if name not in (*self.key, order_column)
        )
        key_window = Window.partitionBy(_RANGE_COLUMN, *self.key)
        return key_window.orderBy(
            desc(order_column), asc_nulls_first(_KEPT_COLUMN), *tiebreakers
        )

    def _compare(
        self,
        current: Version,
        rows: DataFrame,
        order_column: str,
        affected_ranges: Collection[int],
    ) -> list[Row]:
        """Count a batch's keys by merge outcome, and its excess duplicates (``surplus``), per range.

        Rows with a null key or ``order_column`` count as ``unkeyed``. Only those columns are shuffled.
        """
        key_columns = (
            when(isnotnull(order_column), col(name)).alias(name) for name in self.key
        )
        incoming_df = rows.select(
            *key_columns,
            col(order_column).alias("_sent"),
            lit(True).alias(_KEPT_COLUMN),
        )
        existing_df = self._read_ranges(current, affected_ranges).select(
            *self.key, col(order_column).alias("_stored")
        )
        combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        latest_values = (F.max(side).alias(side) for side in ("_sent", "_stored"))
        keys_df = combined_df.groupBy(*self.key).agg(
            *latest_values, F.count(_KEPT_COLUMN).alias("_times")
        )
        is_newer = col("_sent") > col("_stored")
        has_null_key = reduce(or_, map(isnull, self.key))
        return self._per_range(
            current,
            keys_df.filter(col("_times") > 0),
            count_if(isnull("_stored")).alias("inserted"),
            count_if(is_newer).alias("updated"),
            count_if(~is_newer).alias("unchanged"),
            F.sum(greatest(col("_times") - _LOW_DUPLICATE_THRESHOLD, lit(0))).alias(
                "surplus"
            ),
            F.sum(when(has_null_key, col("_times")).otherwise(0)).alias("unkeyed"),
        )

    def _per_range(
        self, current: Version, rows: DataFrame, *aggregations: Column
    ) -> list[Row]:
        with_range_df = rows.withColumn(
            _RANGE_COLUMN, self._range(_get_range_bounds(current))
        )
        return with_range_df.groupBy(_RANGE_COLUMN).agg(*aggregations).collect()

    def _merge(
        self,
        current: Version,
        batch: DataFrame,
        batch_counts: Mapping[int, int],
        bounds: Sequence[tuple],
        combine: Callable[[DataFrame], DataFrame],
        label: str,
        notes: dict,
        sizes: Mapping[int, int] | None = None,
    ) -> Version:
        """Rewrite the affected ranges by applying ``combine`` to their rows unioned with the batch.

        Args:
            batch_counts: The maximum number of rows that the batch adds to each affected range.
            bounds: The bounds from ``_refined``, used to shuffle and partition the output.
            sizes: The row count of each affected range after merging but before splitting, if known.
        """

        def count_written_rows(written_df: DataFrame) -> dict[int, int]:
            if sizes is None:
                return _count_rows_per_range(written_df)
            return _count_rows_after_splits(
                written_df, sizes, _get_range_bounds(current), bounds
            )

        num_ranges = len(batch_counts) + len(bounds) - len(_get_range_bounds(current))
        shuffle_partitions = int(
            self.versions.spark.conf.get("spark.sql.shuffle.partitions")
        )
        combined_df = (
            self._read_ranges(current, batch_counts)
            .unionByName(batch, allowMissingColumns=True)
            .withColumn(_RANGE_COLUMN, self._range(bounds))
            .repartition(
                max(
                    min(num_ranges, shuffle_partitions),
                    num_ranges // _RANGES_PER_TASK,
                    1,
                ),
                _RANGE_COLUMN,
            )
        )
        merged_df = combine(combined_df).to(
            self._layout(notes.get("marked", False)).add(_RANGE_COLUMN, "integer")
        )
        staged = self.versions.stage(
            merged_df.sortWithinPartitions(_RANGE_COLUMN, *self.key),
            partition_by=_RANGE_COLUMN,
            # Replaced partitions stay on disk with their versions, so their size adds up.
            compression="zstd",
            label=label,
            inspect=count_written_rows,
        )
        partitions, metadata = _merge_partition_metadata(
            current, batch_counts, staged, bounds
        )
        new_version = replace(
            staged, parts=partitions, notes=metadata | notes, schema=current.schema
        )
        return self.versions.commit(new_version)

    def _layout(self, marked: bool) -> StructType:
        """Return the file schema. Change-tracking columns apply only to the version that wrote them."""
        file_schema = self.schema.toNullable()
        return (
            file_schema.add(_KEPT_COLUMN, "boolean").add(
                _REPLACED_COLUMN, self.schema.toNullable()
            )
            if marked
            else file_schema
        )

    def _range_rows(self, current: Version, batch_counts: Mapping[int, int]) -> int:
        total_rows = sum(current.notes["rows"]) + sum(batch_counts.values())
        return max(self.range_rows, total_rows // _MAX_RANGES)

    def _refined(
        self, current: Version, incoming_df: DataFrame, batch_counts: Mapping[int, int]
    ) -> list[tuple]:
        """Return the range bounds, with split points added inside oversized ranges.

        Existing keys are read only for ranges that the batch could make oversized, and only a sample
        of the keys is shuffled.
        """
        bounds = _get_range_bounds(current)
        sizes = current.notes["rows"] or [0]
        range_rows = self._range_rows(current, batch_counts)
        oversized_ranges = {
            range_id
            for range_id in batch_counts
            if sizes[range_id] + batch_counts[range_id] >= 2 * range_rows
        }
        if not oversized_ranges:
            return bounds
        keys_df = (
            self._read_ranges(current, oversized_ranges)
            .select(*self.key)
            .union(incoming_df.select(*self.key))
        )
        key_struct = struct(*self.key)
        key_hash = xxhash64(*self.key)
        split_points = quantile_bounds(
            keys_df.distinct(), key_struct, self._range(bounds), key_hash, range_rows
        )
        return sorted({*bounds, *map(_serialize_bound, split_points)})

    def _range(
        self, bounds: Sequence[tuple], prefix_length: int | None = None
    ) -> Column:
        """Return a key's range ID, or with ``prefix_length`` the last range that can hold its prefix."""
        fields = [self.schema[name] for name in self.key[:prefix_length]]
        key_struct = struct(
            *(
                col(field.name).cast(field.dataType).alias(field.name)
                for field in fields
            )
        )
        named_bounds = [dict(zip(self.key[:prefix_length], bound)) for bound in bounds]
        return range_index(key_struct, named_bounds, StructType(fields))

    def _near(self, keys_df: DataFrame, version: Version) -> DataFrame:
        if not (bounds := _get_range_bounds(version)):
            return self.versions.read(version)
        # Nulls sort first, so padding a prefix with nulls gives the lowest key with that prefix.
        prefix_length = len(keys_df.columns)
        min_keys_df = keys_df.withColumns(
            dict.fromkeys(self.key[prefix_length:], lit(None))
        )
        span = array(self._range(bounds), self._range(bounds, prefix_length))
        spans = min_keys_df.agg(collect_set(span)).first()[0]
        range_ids = {
            range_id for first, last in spans for range_id in range(first, last + 1)
        }
        return self._read_ranges(version, range_ids)

    def _read_ranges(self, version: Version, range_ids: Collection[int]) -> DataFrame:
        partitions = [
            partition
            for range_id, partition in enumerate(version.parts)
            if range_id in range_ids
        ]
        return self.versions.read(replace(version, parts=partitions))


def _make_window_filter(
    condition: Column, extra_columns: Mapping[str, Column] | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that supports window functions. ``extra_columns`` are added before filtering."""
    columns = {**(extra_columns or {}), "_survives": condition}
    return lambda rows: rows.withColumns(columns).filter("_survives")


def _serialize_bound(key: Sequence) -> tuple:
    """Convert a key to JSON-serializable values that preserve Spark's sort order."""
    return tuple(
        value.isoformat() if isinstance(value, date) else value for value in key
    )


def _get_range_bounds(version: Version) -> list[tuple]:
    """Return the lower bound of each range but the first. A scalar covers only the first key column."""
    return [
        tuple(bound) if isinstance(bound, list) else (bound,)
        for bound in version.notes["bounds"]
    ]


def _count_rows_per_range(written_df: DataFrame) -> dict[int, int]:
    return dict(written_df.groupBy(_RANGE_COLUMN).count().collect())


def _count_rows_after_splits(
    written_df: DataFrame,
    sizes: Mapping[int, int],
    old_bounds: Sequence[tuple],
    new_bounds: Sequence[tuple],
) -> dict[int, int]:
    """Return the row count of each written range, given the ``sizes`` under ``old_bounds``.

    Only newly split-off ranges are scanned. Each original range's count is derived by subtraction.
    """
    id_by_bound = {
        bound: range_id for range_id, bound in enumerate(new_bounds, start=1)
    }
    start_ids = [0, *(id_by_bound[bound] for bound in old_bounds), len(new_bounds) + 1]
    splits_by_range = {
        old_id: range(start_ids[old_id] + 1, start_ids[old_id + 1]) for old_id in sizes
    }
    split_ids = [split_id for splits in splits_by_range.values() for split_id in splits]
    split_counts = (
        _count_rows_per_range(written_df.filter(col(_RANGE_COLUMN).isin(split_ids)))
        if split_ids
        else {}
    )
    moved_counts = {
        old_id: sum(split_counts[split_id] for split_id in splits_by_range[old_id])
        for old_id in sizes
    }
    return {
        start_ids[old_id]: size - moved_counts[old_id] for old_id, size in sizes.items()
    } | split_counts


def _merge_partition_metadata(
    current: Version,
    affected_ranges: Collection[int],
    staged: Version,
    bounds: Sequence[tuple],
) -> tuple[list[str], dict]:
    """Return the unaffected and new partitions in key order, with ``bounds`` and ``rows`` metadata.

    A range that has become empty is merged into an adjacent range.
    """
    id_by_bound = {bound: range_id for range_id, bound in enumerate([None, *bounds])}
    existing_ranges = zip(
        [None, *_get_range_bounds(current)], current.parts, current.notes["rows"]
    )
    active_ranges = {
        id_by_bound[bound]: (partition, row_count)
        for range_id, (bound, partition, row_count) in enumerate(existing_ranges)
        if range_id not in affected_ranges
    }
    staged_by_id = {
        partition.rpartition("=")[2]: partition for partition in staged.parts
    }
    active_ranges |= {
        range_id: (staged_by_id[str(range_id)], row_count)
        for range_id, row_count in staged.notes.items()
    }
    sorted_ids = sorted(active_ranges)
    metadata = {
        "bounds": [list(bounds[range_id - 1]) for range_id in sorted_ids[1:]],
        "rows": [active_ranges[range_id][1] for range_id in sorted_ids],
    }
    return [active_ranges[range_id][0] for range_id in sorted_ids], metadata
