"""Job title history.

Salary rows carry the employee's current title, so the title at the time of each pay change must
come from the title change log. A promotion is often dated a few days before or after its raise.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lead,
    lit,
    percentile,
    when,
)

from crewledger.functions.columns import map_lookup
from crewledger.functions.text import employee_key, normalize_text, is_blank
from crewledger.operators.asof import asof_match, asof_neighbors
from crewledger.operators.intervals import merge_runs
from crewledger.operators.joins import fan_out, lookup_join
from crewledger.operators.ranking import top_per_group
from crewledger.operators.skew import compute_salts
from crewledger.plans.salaries import (
    EFFECTIVE_DATE,
    EMPLOYEE_KEY,
    salary_rows,
    filter_comp_in_scope,
)
from crewledger.rules import PAY_RULES, TITLE_ABBREVIATIONS, PayRules
from crewledger.sources.workspace import materialize

OVERRIDE_COLUMNS = (
    "row_id",
    "salary_currency",
    "office_location",
    "job_title",
    "title_change_date_used",
    EFFECTIVE_DATE,
    "title_match_strategy",
    "division",
    "salary_notes",
    "start_date",
    "employee_number",
    "level",
    "salary_end_date",
    "step",
    "salary_start_date",
    "department",
    "user_status",
    "last_name",
    "salary",
    "type",
    "employee_type",
    "first_name",
)


def build_title_change_log(titles: DataFrame) -> DataFrame:
    """Return the title history as a change log keyed by employee."""
    return titles.select(
        employee_key("employee_number").alias(EMPLOYEE_KEY),
        col("title_change_date").alias("day"),
        "row_id",
        "title",
    )


def get_valid_title_changes(titles: DataFrame) -> DataFrame:
    """Return the title change log without rows that contain nulls. Blank titles are kept."""
    return build_title_change_log(titles).dropna()


def resolve_title(
    salaries: DataFrame,
    changes: DataFrame,
    tolerance_days: int,
    employee_attributes: DataFrame | None = None,
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Replace ``job_title`` with the effective title and add the matched date and match strategy.

    In order of precedence, use the latest change within the tolerance before the effective date,
    the earliest within the tolerance after it, the latest prior change of any age, or the row's
    existing title.

    Args:
        employee_attributes: One row per employee, whose columns are added in the same join.
        base_df: The rows before any expensive transformation, used instead to detect hot keys.
    """
    tolerance_match = asof_match(EFFECTIVE_DATE, "prefer_backward", tolerance_days)
    matched_change = coalesce(tolerance_match, "prior")
    strategy = (
        when(tolerance_match.isNotNull(), f"window±{tolerance_days}d")
        .when(col("prior").isNotNull(), "fallback_before")
        .otherwise("no_match")
    )
    return asof_neighbors(
        salaries, changes, [EMPLOYEE_KEY], EFFECTIVE_DATE, employee_attributes, base_df
    ).withColumns(
        {
            "job_title": coalesce(matched_change["title"], "job_title"),
            "title_change_date_used": matched_change["day"],
            "title_match_strategy": strategy,
        }
    )


def apply_title_overrides(
    comp: DataFrame, titles: DataFrame, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Return the in-scope salary rows, each with the title as of its effective date."""
    salaries = filter_comp_in_scope(comp, rules)
    resolved = resolve_title(
        salaries, get_valid_title_changes(titles), rules.title_tolerance_days
    )
    return resolved.select(*OVERRIDE_COLUMNS)


def find_title_match_ties(
    comp: DataFrame, titles: DataFrame, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Return one row per salary row and distinct title logged on its matched change date."""
    changes = get_valid_title_changes(titles)
    join_keys = [EMPLOYEE_KEY, "title_change_date_used"]
    candidates = (
        changes.select(EMPLOYEE_KEY, "day", "title")
        .toDF(*join_keys, "title")
        .distinct()
    )
    counts = candidates.groupBy(*join_keys).agg(count("title").alias("tied_titles"))
    resolved = resolve_title(salary_rows(comp), changes, rules.title_tolerance_days)
    matched = materialize(
        resolved.select("row_id", *join_keys).dropna(), "matched-days"
    )
    with_counts = lookup_join(
        candidates,
        counts,
        join_keys,
        "inner",
        salts=compute_salts(candidates, join_keys),
    )
    return fan_out(matched, materialize(with_counts, "tied-titles"), join_keys).select(
        "row_id", "title", "title_change_date_used", "tied_titles"
    )


def days_from_prior() -> Column:
    """Return the number of days from the ``prior`` change to the effective date."""
    return datediff(EFFECTIVE_DATE, "prior.day")


def days_to_next() -> Column:
    """Return the number of days from the effective date to the ``next`` change."""
    return datediff("next.day", EFFECTIVE_DATE)


def find_adjacent_title_changes(comp: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each salary row's prior and next title change at any distance, including null titles."""
    return asof_neighbors(
        salary_rows(comp),
        build_title_change_log(titles),
        [EMPLOYEE_KEY],
        EFFECTIVE_DATE,
    ).select(
        "row_id",
        EFFECTIVE_DATE,
        col("prior.day").alias("prior_date"),
        col("prior.title").alias("prior_title"),
        days_from_prior().alias("days_from_prior"),
        col("next.day").alias("next_date"),
        col("next.title").alias("next_title"),
        days_to_next().alias("days_to_next"),
    )


def find_unresolved_titles(
    comp: DataFrame, titles: DataFrame, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Return the in-scope salary rows that match no title change.

    A row is unmatched exactly when the employee's first valid change is missing or falls after the
    tolerance window, so a per-employee aggregate replaces an as-of join.
    """
    title_stats = (
        build_title_change_log(titles)
        .groupBy(EMPLOYEE_KEY)
        .agg(
            count("*").alias("title_rows"),
            F.min(when(col("title").isNotNull(), col("day"))).alias("first_title_date"),
        )
    )
    salaries = filter_comp_in_scope(comp, rules, or_active=True)
    days_to_first_title = datediff("first_title_date", EFFECTIVE_DATE)
    return (
        lookup_join(
            salaries,
            title_stats,
            [EMPLOYEE_KEY],
            salts=compute_salts(salaries, [EMPLOYEE_KEY]),
        )
        .filter(
            days_to_first_title.isNull()
            | (days_to_first_title > rules.title_tolerance_days)
        )
        .select(
            "row_id",
            "employee_number",
            "job_title",
            EFFECTIVE_DATE,
            coalesce("title_rows", lit(0)).alias("title_rows"),
            "first_title_date",
            days_to_first_title.alias("days_to_first_title"),
        )
    )


def aggregate_employee_attributes(titles: DataFrame) -> DataFrame:
    """Return each employee's title row count, latest termination date and preferred name.

    An employee's rows often conflict, so the maximum of each attribute is taken independently.
    """
    return (
        titles.withColumn(EMPLOYEE_KEY, employee_key("employee_number"))
        .dropna(subset=[EMPLOYEE_KEY])
        .groupBy(EMPLOYEE_KEY)
        .agg(
            count("*").alias("title_rows"),
            F.max("termination_date").alias("termination_date"),
            F.max("preferred_first_name").alias("preferred_first_name"),
        )
    )


def normalize_job_titles(
    titles: DataFrame, abbreviations: Mapping[str, str] = TITLE_ABBREVIATIONS
) -> DataFrame:
    """Map whole titles to canonical form, ignoring case and padding. Unmapped titles are unchanged."""
    title_mapping = {
        abbrev.strip(" ").upper(): canonical
        for abbrev, canonical in abbreviations.items()
    }
    mapped_title = map_lookup(normalize_text("title"), title_mapping)
    return titles.select(
        "row_id",
        "title",
        coalesce(mapped_title, "title").alias("canonical_title"),
        mapped_title.isNotNull().alias("mapped"),
    )


def build_title_periods(titles: DataFrame) -> DataFrame:
    """Build title periods per employee, keeping each day's last row and merging consecutive repeats."""
    latest_per_day = top_per_group(
        get_valid_title_changes(titles), [EMPLOYEE_KEY, "day"], ["row_id"]
    )
    periods = merge_runs(
        latest_per_day.withColumnRenamed("day", "valid_from"),
        [EMPLOYEE_KEY],
        normalize_text("title"),
    )
    return periods.select(EMPLOYEE_KEY, "valid_from", "valid_to", "title")


def summarize_title_transitions(titles: DataFrame) -> DataFrame:
    """Count transitions between each pair of titles, with the median days in the earlier title.

    Transitions are pre-aggregated by duration, so each median processes at most one row per
    distinct number of days.
    """
    employee_window = Window.partitionBy(EMPLOYEE_KEY).orderBy("valid_from")
    transitions = build_title_periods(titles.filter(~is_blank("title"))).select(
        EMPLOYEE_KEY,
        normalize_text("title").alias("from_title"),
        lead(normalize_text("title")).over(employee_window).alias("to_title"),
        (datediff("valid_to", "valid_from") + 1).alias("days"),
    )
    group_keys = ["from_title", "to_title"]
    return (
        transitions.dropna(subset=["to_title"])
        .groupingSets(
            [[*group_keys, "days"], [*group_keys, EMPLOYEE_KEY]],
            *group_keys,
            "days",
            EMPLOYEE_KEY,
        )
        .agg(count("*").alias("moves"))
        .groupBy(*group_keys)
        .agg(
            F.sum(when(col("days").isNotNull(), col("moves"))).alias("moves"),
            count(EMPLOYEE_KEY).alias("employees"),
            percentile("days", 0.5, col("moves")).alias("median_days"),
        )
    )
