"""Point-in-time lookups and timelines for overlapping date intervals.

An interval table has the key columns, ``start``, ``end``, ``row_id`` and any payload columns.
Both bounds are inclusive and a null end is unbounded. Intervals with a null key, a null start or
reversed bounds never match. When several cover a date, the best interval is the one with the latest
start, with ties broken by the highest ``row_id``. It is returned as a struct of non-key columns.

This is not an as-of join: when a short interval ends, an older one that is still open applies again.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    date_sub,
    exists,
    explode,
    get,
    lag,
    least,
    lit,
    struct,
    transform,
    when,
)

from crewledger.functions.columns import ColumnOrName, as_column, is_true
from crewledger.functions.dates import day_after
from crewledger.functions.numbers import or_zero
from crewledger.operators.joins import fan_out, lookup_join
from crewledger.operators.pages import Pages, paginate
from crewledger.operators.skew import compute_salts
from crewledger.operators.sweep import day_before_next, sweep_intervals
from crewledger.sources.workspace import materialize

# Array column of the entries covering a date, read by ``best_interval`` and ``coverage_count``.
COVERAGE = "cover"


def build_interval_pages(
    intervals: DataFrame,
    by: Sequence[str],
    name: str = "_intervals",
    kinds: Sequence[str] = (),
) -> Pages:
    """Group intervals into pages that ``coverage_at`` can search by date.

    Each entry holds the best ``interval`` of the ``count`` active from ``first`` to ``last``.

    Args:
        kinds: Payload columns that define groups, each with its own ``best_interval``.
    """
    interval = _interval_struct(intervals, by)

    def compact_history(df: DataFrame) -> DataFrame:
        periods = sweep_intervals(df.withColumn("best", interval), [*by, *kinds])
        entry = _page_entry("valid_from", "valid_to", col("count"), col("best"))
        return periods.withColumn("entry", entry)

    start, end = col("start"), col("end")
    valid_df = intervals.dropna(subset=[*by, "start"]).filter(
        end.isNull() | (end >= start)
    )
    date_bounds = (start, coalesce(day_after(end), start))
    return paginate(
        valid_df,
        by,
        name,
        _page_entry("start", "end", lit(1), interval),
        date_bounds,
        compact_history,
    )


def coverage_at(page: str, at: str) -> Column:
    """Return the page entries that cover the date in column ``at``."""
    day = col(at)
    return F.filter(
        page, lambda entry: day.between(entry["first"], coalesce(entry["last"], day))
    )


def interval_lookup(
    left: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    at: str,
    *,
    kinds: Sequence[str] = (),
    facts: DataFrame | None = None,
    base: DataFrame | None = None,
    ties: str = "one",
) -> DataFrame:
    """Add a ``cover`` array of the entries matching each row's key and date ``at``. Keeps all rows.

    Args:
        facts: A table with one row per key whose columns are added by the same join.
        base: An upstream DataFrame that is cheaper to scan for hot keys than ``left``.
        ties: With ``"all"``, a row is repeated for every covering interval that has the latest
            start in its ``kinds`` group, and its ``cover`` contains only that interval.
    """
    if ties not in ("one", "all"):
        raise ValueError(f"ties must be 'one' or 'all', not {ties!r}")
    pages = build_interval_pages(intervals, by, kinds=kinds)
    joined_df = pages.attach(left, at, facts, base)
    coverage_df = joined_df.withColumn(COVERAGE, coverage_at(pages.name, at)).drop(
        pages.name
    )
    return (
        coverage_df
        if ties == "one"
        else _expand_ties(coverage_df, intervals, by, at, kinds)
    )


def split_into_periods(
    intervals: DataFrame, by: Sequence[str], kinds: Sequence[str] = ()
) -> DataFrame:
    """Split each key's history into periods at every interval boundary.

    Returns:
        The keys, ``valid_from``, ``valid_to`` (null if open-ended) and the period's ``cover``.
        Periods are contiguous from a key's first start, including gaps between intervals.
    """
    boundaries = array_union("page.first", transform("page.last", day_after))
    return (
        build_interval_pages(intervals, by, "page", kinds)
        .explode_days(array_compact(boundaries), "valid_from")
        .select(*by, "valid_from", coverage_at("page", "valid_from").alias(COVERAGE))
        .withColumn("valid_to", day_before_next(by))
    )


def best_interval(coverage: ColumnOrName = COVERAGE, **filters: str) -> Column:
    """Return the best covering interval, or null. Keyword arguments filter by payload field."""
    candidates = as_column(coverage)["interval"]
    for field, value in filters.items():
        candidates = _filter_by_field(candidates, field, value)
    return array_max(candidates)


def coverage_count(coverage: ColumnOrName = COVERAGE) -> Column:
    """Count the intervals represented by a coverage array."""
    counts = as_column(coverage)["count"]
    return or_zero(aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x))


def flatten_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    best_intervals: Mapping[str, Column],
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal period with unchanged ``best_intervals``, including null ones."""
    periods = split_into_periods(intervals, by, kinds).withColumns(dict(best_intervals))
    change_key = array(*(col(name)["row_id"] for name in best_intervals))
    return merge_runs(
        periods.select(*by, "valid_from", *best_intervals), by, change_key
    )


def merge_runs(changes: DataFrame, by: Sequence[str], change_key: Column) -> DataFrame:
    """Convert change records, unique by key and ``valid_from``, into periods with a ``valid_to``.

    Consecutive records with the same ``change_key`` are merged into one period.
    """
    previous_key = lag(change_key).over(Window.partitionBy(*by).orderBy("valid_from"))
    return (
        changes.withColumn("_repeats", is_true(change_key == previous_key))
        .filter(~col("_repeats"))
        .select(*changes.columns, day_before_next(by).alias("valid_to"))
    )


def close_open_intervals(
    df: DataFrame, end_columns: Sequence[str], condition: Column, at: str
) -> DataFrame:
    """Fill null end dates from ``at`` where ``condition`` holds. Existing ends are unchanged."""
    close_date = when(condition, col(at))
    return df.withColumns({name: coalesce(name, close_date) for name in end_columns})


def censor_at(df: DataFrame, start: str, end: str, cutoff: str) -> DataFrame:
    """Keep only the part of each interval before ``cutoff``. Rows with no cutoff are unchanged."""
    filtered_df = df.filter(col(cutoff).isNull() | (col(start) < col(cutoff)))
    return filtered_df.withColumn(end, least(end, date_sub(cutoff, 1)))


def _expand_ties(
    df: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    at: str,
    kinds: Sequence[str],
) -> DataFrame:
    """Join the intervals tied with each best interval, which a hot key's compacted pages omit.

    Tied intervals share the best interval's start and have not yet ended. Each start has at most
    one distinct end per calendar day, so each row first filters a short list of end dates and then
    joins only to the intervals that belong in its output.
    """

    def start_key(interval: Column) -> Column:
        return struct(*(interval[name].alias(name) for name in (*kinds, "start")))

    def is_superseded(interval: Column) -> Column:
        def supersedes(other: Column) -> Column:
            aligned = other.withField("start", interval["start"])
            return (other["start"] > interval["start"]) & (
                start_key(aligned) == start_key(interval)
            )

        return exists(candidates, supersedes)

    interval = _interval_struct(intervals, by)
    candidates = col(COVERAGE)["interval"]
    ties_df = intervals.dropna(subset=[*by, "start"]).select(
        *by,
        start_key(interval).alias("_start"),
        coalesce("end", lit(date.max)).alias("_end"),
        array(_page_entry("start", "end", lit(1), interval)).alias(COVERAGE),
    )
    df = materialize(df, "covered")
    ties_df = materialize(ties_df, "tied")
    ends_df = ties_df.groupBy(*by, "_start").agg(collect_set("_end").alias("_ends"))

    latest = F.filter(candidates, lambda candidate: ~is_superseded(candidate))
    starts = array_distinct(transform(latest, start_key))
    join_keys = [*by, "_start"]
    probe_df = df.withColumn("_start", explode(starts)).drop(COVERAGE)
    probe_df = lookup_join(
        probe_df, ends_df, join_keys, "inner", salts=compute_salts(probe_df, join_keys)
    )
    active_ends = explode(F.filter("_ends", lambda end: end >= col(at)))
    probe_df = materialize(
        probe_df.withColumn("_end", active_ends).drop("_ends"), "asking"
    )
    matched_df = fan_out(probe_df, ties_df, [*by, "_start", "_end"]).drop(
        "_start", "_end"
    )
    return df.filter(get(COVERAGE, 0).isNull()).unionByName(matched_df)


def _interval_struct(intervals: DataFrame, by: Sequence[str]) -> Column:
    payload = [
        column for column in intervals.columns if column not in (*by, "start", "row_id")
    ]
    return struct("start", "row_id", *payload)


def _page_entry(first: str, last: str, count: Column, interval: Column) -> Column:
    bounds = [col(first).alias("first"), col(last).alias("last")]
    return struct(
        *bounds, count.cast("long").alias("count"), interval.alias("interval")
    )


def _filter_by_field(structs: Column, field: str, value: str) -> Column:
    return F.filter(structs, lambda x: x[field] == value)
