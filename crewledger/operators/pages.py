"""Per-key histories stored as bounded arrays (pages), used by as-of and interval lookups.

Joining to a history by key would fan each row out to all of the key's entries, and a window over
both tables would send a hot key to one task. Pages avoid both by joining each row to one short array.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import broadcast_if_small, find_hot_keys, compute_salts
from crewledger.sources.workspace import materialize

# Maximum number of rows per key collected into one array.
PAGE_ROWS = 256
# Maximum number of days per page for keys that exceed PAGE_ROWS.
PAGE_DAYS = 32


@dataclass(frozen=True)
class Pages:
    """Each key's history as short arrays that can be searched by date without another shuffle.

    Attributes:
        name: The name of the array column.
        whole: One page per non-skewed key. Hot keys store their page layout here instead.
        numbered: The hot keys' pages, indexed by ``_number``; ``None`` if there are no hot keys.
    """

    name: str
    by: Sequence[str]
    whole: DataFrame
    numbered: DataFrame | None

    def attach(
        self,
        df: DataFrame,
        at: str,
        facts: DataFrame | None = None,
        base: DataFrame | None = None,
    ) -> DataFrame:
        """Join each row to the page for its key and date ``at``. Unmatched rows get null."""
        return self.attach_numbered(self.attach_whole(df, facts, base), at)

    def attach_whole(
        self,
        df: DataFrame,
        facts: DataFrame | None = None,
        base: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``whole`` by key, as the first step of ``attach``.

        This step needs no date, so it can run on a small dimension table.

        Args:
            facts: A table with one row per key whose columns are added by the same join.
            base: An upstream DataFrame that is cheaper to scan for hot keys than ``df``.
        """
        lookup_df = (
            self.whole
            if facts is None
            else self.whole.join(facts, list(self.by), "full")
        )
        salts = compute_salts(df if base is None else base, self.by)
        return lookup_join(df, lookup_df, self.by, salts=salts)

    def attach_numbered(self, df: DataFrame, at: str) -> DataFrame:
        """Join the hot keys' pages, as the second step of ``attach``."""
        if self.numbered is None:
            return df
        pages = self.numbered.select(*self.by, "_number", col(self.name).alias("_page"))
        probe_df = df.withColumn("_number", _page_number(self.name, col(at)))
        return (
            lookup_join(probe_df, broadcast_if_small(pages), [*self.by, "_number"])
            .withColumn(self.name, coalesce(self.name, "_page"))
            .drop("_number", "_page", _layout(self.name))
        )

    def explode_days(self, dates: Column, output_col: str) -> DataFrame:
        """Explode ``dates`` into one row per key and date, with the page for that date."""
        day = explode(dates).alias(output_col)
        non_skewed_df = self.whole.select(*self.by, self.name, day)
        if self.numbered is None:
            return non_skewed_df
        matches_page = _page_number(self.name, col(output_col)) == col("_number")
        skewed_df = self.numbered.select("*", day).filter(matches_page)
        return non_skewed_df.union(skewed_df.select(*non_skewed_df.columns))


def paginate(
    history: DataFrame,
    by: Sequence[str],
    name: str,
    entry: Column,
    date_bounds: tuple[Column, Column],
    compact: Callable[[DataFrame], DataFrame],
) -> Pages:
    """Group a dated history with non-null keys into pages of bounded size.

    A non-skewed key gets one page with an ``entry`` per row. A key with more than ``PAGE_ROWS``
    rows is first compacted to the entries that a lookup could return, at most a few per calendar
    day. Its history is then split into pages of one to ``PAGE_DAYS`` days, with shorter pages for
    denser histories. Each page holds the entries valid within its date range.

    Args:
        date_bounds: The first and last date on which a history row causes a change.
        compact: Transforms the hot keys' rows into the key columns, an ``entry``, and its validity
            range ``valid_from`` to ``valid_to``, where null is unbounded.
    """
    first = F.min(date_bounds[0])
    last = F.max(date_bounds[1])
    page_days = least(floor(datediff(last, first) / count("*")) + 1, lit(PAGE_DAYS))
    layout = struct(first.alias("first"), last.alias("last"), page_days.alias("days"))
    hot_keys = find_hot_keys(history, by, PAGE_ROWS, layout.alias(_layout(name)))
    page = collect_list(entry).alias(name)
    if hot_keys is None:
        return Pages(name, by, history.groupBy(*by).agg(page), None)

    hot_lookup = broadcast_if_small(hot_keys)
    single_pages = (
        lookup_join(history, hot_lookup, by, "left_anti").groupBy(*by).agg(page)
    )
    valid_from = col("valid_from")
    valid_to = coalesce("valid_to", f"{_layout(name)}.last")
    page_numbers = sequence(
        _page_number(name, valid_from), _page_number(name, valid_to)
    )
    hot_pages = (
        lookup_join(
            compact(lookup_join(history, hot_lookup, by, "left_semi")),
            hot_lookup,
            by,
            "inner",
        )
        .withColumn("_number", explode(page_numbers))
        .groupBy(*by, _layout(name), "_number")
        .agg(collect_list("entry").alias(name))
    )
    return Pages(
        name,
        by,
        single_pages.join(hot_keys, list(by), "full"),
        materialize(hot_pages, "hot-pages"),
    )


def _layout(name: str) -> str:
    return f"{name}_layout"


def _page_number(name: str, day: Column) -> Column:
    """Return a date's page number, clamped to the hot key's range. Null maps to the first page."""
    layout = col(_layout(name))
    clamped_day = least(greatest(day, layout["first"]), layout["last"])
    return floor(unix_date(clamped_day) / coalesce(layout["days"], lit(1)))
