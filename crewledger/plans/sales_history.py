"""Changes in engagement win probabilities and their calibration against actual outcomes.

An *update* is a row of ``opportunity_history`` with a name, a timestamp and a probability from 0
(lost) to 100 (won). Updates are ordered by timestamp and then by ``row_id``. One engagement may
account for a third of them, so they are pre-aggregated by probability or month to avoid skewed
window partitions.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
    year,
)

from crewledger.functions.columns import is_true
from crewledger.functions.dates import add_months, day_start, truncate_to_month
from crewledger.functions.numbers import WEIGHTED_TOTAL_TYPE, or_zero, percent, total
from crewledger.functions.text import label
from crewledger.operators.joins import lookup_join
from crewledger.operators.medians import exact_median
from crewledger.operators.ranking import top_per_group
from crewledger.operators.skew import compute_salts
from crewledger.plans.opportunities import is_open
from crewledger.sources.workspace import materialize

_ENGAGEMENT_KEY = "engagement_name"
_ORDER_COLUMNS = ["changed_at", "row_id"]
_AMOUNT_TYPE = "decimal(24,2)"


def get_probability_updates(
    history: DataFrame, before: date | None = None
) -> DataFrame:
    """Return the valid updates, optionally limited to those before the start of a given day."""
    valid_updates = history.dropna(subset=[_ENGAGEMENT_KEY, "changed_at"]).filter(
        "probability BETWEEN 0 AND 100"
    )
    if before is None:
        return valid_updates
    return valid_updates.filter(col("changed_at") < day_start(before))


def get_probabilities_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return each engagement's latest ``probability`` at the start of the ``as_of`` date."""
    return top_per_group(
        get_probability_updates(history, as_of), [_ENGAGEMENT_KEY], _ORDER_COLUMNS
    ).select(_ENGAGEMENT_KEY, "probability")


def summarize_probability_ratings(updates: DataFrame) -> DataFrame:
    """Aggregate updates to one row per engagement and probability.

    Returns:
        The ``first`` update with that probability, the engagement's ``final`` probability, and
        ``last_other``, its latest update with a probability other than the final one.
    """
    engagement_window = Window.partitionBy(_ENGAGEMENT_KEY)
    sort_key = struct(*_ORDER_COLUMNS)
    differs_from_final = col("probability") != col("final")
    return (
        updates.groupBy(_ENGAGEMENT_KEY, "probability")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .withColumn("final", max_by("probability", "last").over(engagement_window))
        .withColumn(
            "last_other",
            F.max(when(differs_from_final, col("last"))).over(engagement_window),
        )
        .drop("last")
    )


def probability_calibration(history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Summarize engagement outcomes by open probability and the year it was first assigned.

    An engagement is decided at the first update of its final consecutive run of 0 or of 100, so a
    reopened engagement counts by its final outcome. ``median_days`` is the median time from first
    being assigned the probability to that decision.
    """
    updates = get_probability_updates(history)
    ratings = materialize(summarize_probability_ratings(updates), "ratings")
    closed_updates = updates.filter(~is_open())
    final_ratings = ratings.filter(~is_open() & (col("probability") == col("final")))
    join_keys = [_ENGAGEMENT_KEY, "probability"]
    decisions = (
        lookup_join(
            closed_updates,
            final_ratings,
            join_keys,
            "inner",
            salts=compute_salts(closed_updates, join_keys),
        )
        .filter(~is_true(struct(*_ORDER_COLUMNS) < col("last_other")))
        .groupBy(_ENGAGEMENT_KEY)
        .agg(F.min("changed_at").alias("decided_at"))
    )
    amounts = (
        opportunities.filter(col("schedule_amount") > 0)
        .groupBy(_ENGAGEMENT_KEY)
        .agg(F.sum("schedule_amount").alias("amount"))
    )
    outcomes = lookup_join(
        ratings.filter(is_open()),
        decisions.join(amounts, _ENGAGEMENT_KEY, "left"),
        [_ENGAGEMENT_KEY],
    )
    durations = outcomes.select(
        year("first.changed_at").alias("year"),
        "probability",
        "final",
        "amount",
        datediff("decided_at", "first.changed_at").alias("days"),
    )
    durations = materialize(durations, "waits")
    group_keys = ["year", "probability"]

    is_won = col("final") == 100
    is_lost = col("final") == 0
    win_rates = durations.groupBy(*group_keys).agg(
        count("*").alias("engagements"),
        count_if(is_won).alias("won"),
        count_if(is_lost).alias("lost"),
        percent(count_if(is_won), count_if(is_won | is_lost)).alias("win_pct"),
        percent(
            total(when(is_won, col("amount")), _AMOUNT_TYPE), F.sum("amount")
        ).alias("amount_win_pct"),
    )
    return win_rates.join(
        exact_median(durations, group_keys, "days", "median_days"), group_keys, "left"
    )


def weighted_sales_movement(
    opportunities: DataFrame, history: DataFrame, as_of: date
) -> DataFrame:
    """Build a roll-forward of open weighted sales by region for months before the ``as_of`` month.

    The amounts satisfy ``closing = opening + added + revised - won - lost``. An engagement is only
    processed for months in which it has an update; the balances are running totals over one row
    per region and month.
    """
    cutoff = add_months(as_of, 0)
    movements = _aggregate_movements(
        opportunities, get_probability_updates(history, cutoff)
    )
    amount_cols = [name for name in movements.columns if name.endswith("_amount")]
    added, revised, won, lost = map(col, amount_cols)
    net_change = added + revised - won - lost
    region_window = Window.partitionBy("region").orderBy("month")
    fill_until = F.add_months(
        coalesce(lead("month").over(region_window), lit(cutoff)), -1
    )
    balances = movements.withColumns(
        {
            "closing": F.sum(net_change).over(region_window).cast(WEIGHTED_TOTAL_TYPE),
            "still_open": F.sum("opened").over(region_window),
            "months": sequence("month", fill_until, expr("INTERVAL 1 MONTH")),
        }
    ).select("*", posexplode("months").alias("quiet_for", "shown"))

    def zero_if_gap_filled(amount: Column) -> Column:
        return or_zero(when(col("quiet_for") == 0, amount))

    return balances.filter((col("quiet_for") == 0) | (col("still_open") > 0)).select(
        "region",
        col("shown").alias("month"),
        (col("closing") - zero_if_gap_filled(net_change))
        .cast(WEIGHTED_TOTAL_TYPE)
        .alias("opening_amount"),
        *(zero_if_gap_filled(col(name)).alias(name) for name in amount_cols),
        col("closing").alias("closing_amount"),
    )


def _aggregate_movements(opportunities: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate the four movements and net deals ``opened`` per region and month with activity."""
    with_month = updates.withColumn("month", truncate_to_month("changed_at"))
    previous_probability = lag("probability").over(
        Window.partitionBy(_ENGAGEMENT_KEY).orderBy("month")
    )
    was_open = is_true(is_open("before"))
    now_open = is_open()
    changes = top_per_group(
        with_month, [_ENGAGEMENT_KEY, "month"], _ORDER_COLUMNS
    ).withColumn("before", previous_probability)
    amounts = opportunities.groupBy(
        _ENGAGEMENT_KEY, label("region").alias("region")
    ).agg(total("schedule_amount", _AMOUNT_TYPE).alias("amount"))

    def sum_weighted_amount(weight_pct: Column, condition: Column) -> Column:
        weighted_amount = col("amount") * weight_pct * lit(Decimal("0.01"))
        return total(when(condition, weighted_amount), WEIGHTED_TOTAL_TYPE)

    old_pct = col("before")
    new_pct = col("probability")
    return (
        lookup_join(
            amounts, changes.filter(was_open | now_open), [_ENGAGEMENT_KEY], "inner"
        )
        .groupBy("region", "month")
        .agg(
            sum_weighted_amount(new_pct, ~was_open).alias("added_amount"),
            sum_weighted_amount(new_pct - old_pct, was_open & now_open).alias(
                "revised_amount"
            ),
            sum_weighted_amount(old_pct, new_pct == 100).alias("won_amount"),
            sum_weighted_amount(old_pct, new_pct == 0).alias("lost_amount"),
            (count_if(now_open) - count_if(was_open)).alias("opened"),
        )
    )
