"""Department, division and office history, built from assignments that may overlap or have gaps."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    date_sub,
    datediff,
    desc,
    explode,
    isnull,
    least,
    lit,
    struct,
    when,
)

from crewledger.functions.text import categorize, email_key, normalize_text
from crewledger.operators.intervals import (
    COVERAGE,
    flatten_intervals,
    interval_lookup,
    best_interval,
)
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import max_before
from crewledger.operators.skew import compute_salts
from crewledger.operators.unions import union_all
from crewledger.plans.salaries import EFFECTIVE_DATE, EMAIL_KEY, salary_rows
from crewledger.rules import ORG_KINDS, PAY_RULES, PayRules

# Output column name and coverage note label for each org type.
UNIT_COLUMNS = {
    "office": "office_location",
    "department": "department",
    "division": "division",
}
_UNIT_LABELS = {
    "department": "Department",
    "division": "Division",
    "office": "Office Location",
}


def normalize_org_type(org_type: str = "org_type") -> Column:
    """Map known spellings to ``department``, ``division`` or ``office``, and others to null."""
    aliases = {
        kind: [name.upper() for name in names] for kind, names in ORG_KINDS.items()
    }
    return categorize(normalize_text(org_type), aliases)


def build_assignment_intervals(
    assignments: DataFrame, kind: str | None = None
) -> DataFrame:
    """Build an interval table from the assignments that have an email and a known org type."""
    intervals = assignments.select(
        email_key("email").alias(EMAIL_KEY),
        normalize_org_type().alias("org_kind"),
        col("assignment_start_date").alias("start"),
        col("assignment_end_date").alias("end"),
        "row_id",
        "org_unit",
    ).dropna(subset=[EMAIL_KEY, "org_kind"])
    return (
        intervals.filter(col("org_kind") == kind).drop("org_kind")
        if kind
        else intervals
    )


def with_active_assignments(
    df: DataFrame,
    assignments: DataFrame,
    facts: DataFrame | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """Add each org type's active assignment on the effective date as ``<kind>_stay``.

    Args:
        facts: A table with one row per email whose columns are added by the same join.
        base: The input before any expensive transformations, used instead of ``df`` to detect
            hot keys.
    """
    with_coverage = interval_lookup(
        df,
        build_assignment_intervals(assignments),
        [EMAIL_KEY],
        EFFECTIVE_DATE,
        kinds=["org_kind"],
        facts=facts,
        base=base,
    )
    active_assignments = {
        f"{kind}_stay": best_interval(org_kind=kind) for kind in UNIT_COLUMNS
    }
    return with_coverage.withColumns(active_assignments).drop(COVERAGE)


def unit_columns() -> dict[str, Column]:
    """Map output columns to the unit, start and end fields from ``with_active_assignments``."""
    fields = {"": "org_unit", "_start_date": "start", "_end_date": "end"}
    return {
        f"{name}{suffix}": col(f"{kind}_stay.{field}")
        for kind, name in UNIT_COLUMNS.items()
        for suffix, field in fields.items()
    }


def org_units_as_of(comp: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the office, department and division as of each salary row's effective date."""
    unit_cols = unit_columns()
    enriched = with_active_assignments(salary_rows(comp), assignments).withColumns(
        unit_cols
    )
    return enriched.select("row_id", EFFECTIVE_DATE, *unit_cols)


def org_unit_candidates(comp: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the distinct candidate org units for each salary row, or nulls if it has none.

    For each org type, the candidates are the units with the latest start date among the
    assignments that cover the effective date.
    """
    max_end_date = F.max(coalesce("end", lit(date.max)))
    units = (
        build_assignment_intervals(assignments)
        .groupBy(EMAIL_KEY, "org_kind", "start", "org_unit")
        .agg(max_end_date.alias("end"), F.max("row_id").alias("row_id"))
    )
    salaries = salary_rows(comp).select("row_id", EMAIL_KEY, EFFECTIVE_DATE)
    candidates = interval_lookup(
        salaries, units, [EMAIL_KEY], EFFECTIVE_DATE, kinds=["org_kind"], ties="all"
    )
    start_date = col("stay.start").alias("assignment_start_date")
    return candidates.withColumn("stay", best_interval()).select(
        "row_id", EFFECTIVE_DATE, "stay.org_kind", "stay.org_unit", start_date
    )


def org_unit_ties(comp: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return tied org units and the number of ``salary_rows`` for which row order broke the tie.

    Units tie when their assignments cover the effective date and share the latest start date.
    Salary rows and units are combined as daily counts to avoid a many-to-many join.
    """
    tie_keys = [EMAIL_KEY, "org_kind", "start"]
    units = (
        build_assignment_intervals(assignments)
        .groupBy(*tie_keys, "org_unit")
        .agg(F.max(coalesce("end", lit(date.max))).alias("day"))
    )
    active_assignment = explode(
        array_compact(array(*(f"{kind}_stay" for kind in UNIT_COLUMNS)))
    )
    salaries = (
        with_active_assignments(salary_rows(comp), assignments)
        .select(
            EMAIL_KEY, col(EFFECTIVE_DATE).alias("day"), active_assignment.alias("stay")
        )
        .select(
            EMAIL_KEY, "stay.org_kind", "stay.start", "day", lit(1).alias("salaries")
        )
    )
    tie_window = Window.partitionBy(*tie_keys)
    is_tied = F.sum("endings").over(tie_window.orderBy(desc("day"))) > 1
    affected_counts = (
        union_all([salaries, units.withColumn("endings", lit(1))])
        .groupBy(*tie_keys, "day")
        .agg(F.sum("salaries").alias("salaries"), F.sum("endings").alias("endings"))
        .withColumn("tied", when(is_tied, col("salaries")))
        .select(
            *tie_keys,
            "day",
            F.sum("tied").over(tie_window.orderBy("day")).alias("salary_rows"),
        )
        .filter(col("salary_rows") > 0)
    )
    return lookup_join(units, affected_counts, [*tie_keys, "day"], "inner").select(
        col(EMAIL_KEY).alias("email"),
        "org_kind",
        col("start").alias("assignment_start_date"),
        "org_unit",
        "salary_rows",
    )


def with_coverage_notes(
    df: DataFrame, assignments: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Add ``org_units_notes``, listing the org data missing on the effective date ('' if none)."""
    emails = assignments.select(
        email_key("email").alias(EMAIL_KEY), lit(True).alias("is_known")
    )
    gap_notes = [
        when(isnull(f"{kind}_stay"), f"no {name} covering comp date")
        for kind, name in _UNIT_LABELS.items()
    ]
    notes = concat_ws(
        "; ", when(isnull("is_known"), "no org-units for email"), *gap_notes
    )
    return with_active_assignments(df, assignments, emails.distinct(), base).withColumn(
        "org_units_notes",
        when(isnull(EMAIL_KEY), "missing work email").otherwise(notes),
    )


def org_coverage_notes(comp: DataFrame, assignments: DataFrame) -> DataFrame:
    """Report which org assignments are missing on each salary row's effective date."""
    annotated = with_coverage_notes(salary_rows(comp), assignments)
    return annotated.select("row_id", EFFECTIVE_DATE, "org_units_notes")


def find_management_cutoffs(
    assignments: DataFrame, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Return each email's ``cutoff_date``, the date the person first joined top management."""
    return (
        build_assignment_intervals(assignments, "division")
        .filter(
            (normalize_text("org_unit") == rules.management_unit.upper())
            & col("start").isNotNull()
        )
        .groupBy(EMAIL_KEY)
        .agg(F.min("start").alias("cutoff_date"))
    )


def salary_cutoff_audit(
    comp: DataFrame, assignments: DataFrame, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Classify the salary rows of employees with a management cutoff as kept, capped or dropped."""
    cutoff = col("cutoff_date")
    end = col("salary_end_date")
    starts_before_cutoff = col(EFFECTIVE_DATE) < cutoff
    is_unchanged = starts_before_cutoff & (end < cutoff)
    outcome = (
        when(is_unchanged, "kept")
        .when(starts_before_cutoff, "capped")
        .otherwise("dropped")
    )
    salaries = salary_rows(comp)
    cutoffs = find_management_cutoffs(assignments, rules)
    with_cutoff = lookup_join(
        salaries,
        cutoffs,
        [EMAIL_KEY],
        "inner",
        salts=compute_salts(salaries, [EMAIL_KEY]),
    )
    return with_cutoff.select(
        "row_id",
        EFFECTIVE_DATE,
        cutoff,
        outcome.alias("outcome"),
        when(starts_before_cutoff, least(end, date_sub(cutoff, 1))).alias(
            "resulting_end_date"
        ),
    )


def org_unit_periods(assignments: DataFrame) -> DataFrame:
    """Flatten assignments into non-overlapping validity periods per person and org type."""
    periods = flatten_intervals(
        build_assignment_intervals(assignments),
        [EMAIL_KEY, "org_kind"],
        {"stay": best_interval()},
    )
    return periods.dropna(subset=["stay"]).select(
        col(EMAIL_KEY).alias("email"),
        "org_kind",
        "valid_from",
        "valid_to",
        col("stay.row_id").alias("assignment_row_id"),
        "stay.org_unit",
    )


def assignment_gaps_overlaps(assignments: DataFrame) -> DataFrame:
    """Find assignments that have invalid dates, overlap earlier ones, or start after a gap."""
    start, end = col("start"), col("end")
    date_issue = when(start.isNull(), "no_start").when(end < start, "reversed")
    checked = (
        build_assignment_intervals(assignments)
        .drop("org_unit")
        .withColumn("issue", date_issue)
    )

    end_bound = struct(end.isNull().alias("is_open"), end)
    valid_intervals = checked.filter(col("issue").isNull())
    with_prior_end = max_before(
        valid_intervals, [EMAIL_KEY, "org_kind"], end_bound, "reach", day="start"
    )
    days_between = datediff(start, "reach.end") - 1
    overlaps = col("reach.is_open") | (days_between < 0)
    flagged = with_prior_end.withColumns(
        {
            "issue": when(overlaps, "overlap").when(days_between > 0, "gap"),
            "gap_days": when(days_between > 0, days_between),
        }
    )
    return (
        flagged.unionByName(checked, allowMissingColumns=True)
        .filter(col("issue").isNotNull())
        .select(
            "row_id", col(EMAIL_KEY).alias("email"), "org_kind", "issue", "gap_days"
        )
    )
