"""Jobs for salary history and salary bands."""

import os
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.unions import union_with_label
from crewledger.plans import (
    bands,
    estimates,
    misalignment,
    org,
    payroll,
    salary_history,
    titles,
)
from crewledger.plans.salaries import EFFECTIVE_DATE, filter_employees, salary_rows
from crewledger.plans.staff import filter_leaders
from crewledger.rules import DEFAULT_AS_OF, DEFAULT_RUN_TIME, PAY_RULES, PayRules
from crewledger.session import run_concurrently
from crewledger.sources.exports import check_snapshot_absent, write_snapshot
from crewledger.sources.schemas import HR_TABLES, schema_of
from crewledger.sources.tables import (
    output_folder,
    publish,
    publish_all,
    read_bound_table,
    read_table,
    read_tables,
)
from crewledger.sources.workspace import cleans_up

_REFRESH_INPUTS = (*HR_TABLES, "salary_bands")
# These input columns are optional because no refresh output depends on them.
_UNUSED_COLUMNS = {"comp_group", "step_level"}
_OVERVIEW_COLUMNS = (
    "row_id",
    "employee_number",
    EFFECTIVE_DATE,
    "job_title",
    "title_change_date_used",
    "department",
    "division",
    "salary",
    "salary_end_date",
    bands.TARGET,
    "reason",
    "org_units_notes",
)


@cleans_up
def compensation_refresh(
    spark: SparkSession,
    data_dir: str,
    environment: Mapping[str, str] = os.environ,
    *,
    output: str | None = None,
    inputs: Mapping[str, str] | None = None,
    rules: PayRules = PAY_RULES,
) -> DataFrame:
    """Publish title overrides, salary history and the misalignment report from configured inputs.

    All inputs are resolved and validated before any write, and the three outputs are committed
    atomically. Returns the main columns of the published rows.

    Args:
        environment: Connection settings for database inputs.
        inputs: Source overrides for comp_history, title_history, org_assignments or salary_bands.
            Each is another table name in the data directory, catalog:<table>, database:<table>
            or a path. Column names may differ in case, spacing and punctuation.
    """
    bindings = {name: name for name in _REFRESH_INPUTS} | dict(inputs or {})
    if unknown_inputs := sorted(bindings.keys() - set(_REFRESH_INPUTS)):
        raise ValueError(f"there is no input called {', '.join(unknown_inputs)}")

    def read_input(name: str) -> DataFrame:
        required_cols = set(schema_of(name).names) - _UNUSED_COLUMNS
        return read_bound_table(
            spark, data_dir, name, bindings[name], required_cols, environment
        )

    comp_df, titles_df, org_df, bands_df = run_concurrently(
        spark, read_input, _REFRESH_INPUTS
    )
    history_df = salary_history.cohort_history(comp_df, titles_df, org_df, rules=rules)
    results = {
        "title_override": titles.apply_title_overrides(comp_df, titles_df, rules),
        "salary_history_by_title_list": salary_history.banded_by_title_list(
            history_df, bands_df
        ),
        "misalignment_report": misalignment.misalignment_report(
            comp_df, titles_df, org_df, rules
        ),
    }
    published_dfs = dict(zip(results, publish_all(spark, results, output)))
    return union_with_label(published_dfs, "output").select(
        "output", *_OVERVIEW_COLUMNS
    )


@cleans_up
def title_override(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: PayRules = PAY_RULES,
) -> DataFrame:
    """Publish the division's salary rows with the job title as of their effective date."""
    comp_df, titles_df = read_tables(spark, data_dir, "comp_history", "title_history")
    return publish(
        titles.apply_title_overrides(comp_df, titles_df, rules),
        output,
        "title_override",
    )


@cleans_up
def salary_history_by_title_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    employees: Sequence[str] | DataFrame | None = None,
    rules: PayRules = PAY_RULES,
) -> DataFrame:
    """Publish point-in-time salary history with bands matched on title and department lists."""
    *hr_tables, bands_df = read_tables(spark, data_dir, *HR_TABLES, "salary_bands")
    history_df = salary_history.cohort_history(*hr_tables, employees, rules)
    banded_df = salary_history.banded_by_title_list(history_df, bands_df)
    return publish(banded_df, output, "salary_history_by_title_list")


@cleans_up
def salary_history_by_whole_title(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    employees: Sequence[str] | DataFrame | None = None,
    rules: PayRules = PAY_RULES,
) -> DataFrame:
    """Publish salary history with recorded levels and targets matched on full title or step key."""
    *hr_tables, bands_df = read_tables(spark, data_dir, *HR_TABLES, "salary_bands")
    history_df = salary_history.cohort_history(*hr_tables, employees, rules)
    banded_df = salary_history.banded_by_whole_title(history_df, bands_df, rules)
    return publish(banded_df, output, "salary_history_by_whole_title")


@cleans_up
def misalignment_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: PayRules = PAY_RULES,
) -> DataFrame:
    """Export a timestamped CSV of salary changes with no nearby title change, including reasons."""
    output_dir = output_folder(spark, output)
    check_snapshot_absent(spark, output_dir, "misalignment_report", run_time)
    report_df = misalignment.misalignment_report(
        *read_tables(spark, data_dir, *HR_TABLES), rules
    )
    # CSV cannot distinguish empty strings from nulls, so also publish the report as a table.
    published_df = publish(report_df, output_dir, "misalignment_report")
    write_snapshot(published_df, output_dir, "misalignment_report", run_time)
    return published_df


def unresolved_titles(
    spark: SparkSession, data_dir: str, *, rules: PayRules = PAY_RULES
) -> DataFrame:
    """List salary rows with no title match within the tolerance and no fallback title."""
    comp_df, titles_df = read_tables(spark, data_dir, "comp_history", "title_history")
    return titles.find_unresolved_titles(comp_df, titles_df, rules)


def title_changes_without_raise(
    spark: SparkSession, data_dir: str, *, rules: PayRules = PAY_RULES
) -> DataFrame:
    """List title changes with no matching salary change, and the time until the next one."""
    comp_df, titles_df = read_tables(spark, data_dir, "comp_history", "title_history")
    return misalignment.title_changes_without_raise(comp_df, titles_df, rules)


def title_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the previous and next title change for each salary row, with no date limit."""
    return titles.find_adjacent_title_changes(
        *read_tables(spark, data_dir, "comp_history", "title_history")
    )


def title_match_ties(
    spark: SparkSession, data_dir: str, *, rules: PayRules = PAY_RULES
) -> DataFrame:
    """List all titles recorded on each salary row's matched title change date."""
    comp_df, titles_df = read_tables(spark, data_dir, "comp_history", "title_history")
    return titles.find_title_match_ties(comp_df, titles_df, rules)


def org_units_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the office, department and division as of each salary row's effective date."""
    return org.org_units_as_of(
        *read_tables(spark, data_dir, "comp_history", "org_assignments")
    )


def org_unit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all candidate org units for each salary row, without breaking ties by row order."""
    return org.org_unit_candidates(
        *read_tables(spark, data_dir, "comp_history", "org_assignments")
    )


def org_unit_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List org units tied on start date, with the salary rows affected by each tie."""
    return org.org_unit_ties(
        *read_tables(spark, data_dir, "comp_history", "org_assignments")
    )


def org_coverage_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which org assignments are missing on each salary row's effective date."""
    return org.org_coverage_notes(
        *read_tables(spark, data_dir, "comp_history", "org_assignments")
    )


def salary_cutoff_audit(
    spark: SparkSession, data_dir: str, *, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Report which salary rows are kept, truncated or dropped on a move into top management."""
    comp_df, org_df = read_tables(spark, data_dir, "comp_history", "org_assignments")
    return org.salary_cutoff_audit(comp_df, org_df, rules)


def salary_rows_for_key_list(
    spark: SparkSession,
    data_dir: str,
    *,
    employees: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Return salary rows for the given employees, defaulting to the leaders."""
    if employees is None:
        employees = filter_leaders(read_table(spark, data_dir, "staff_users"))
    salaries_df = salary_rows(read_table(spark, data_dir, "comp_history"))
    return filter_employees(salaries_df, employees).select(
        "row_id",
        "employee_number",
        EFFECTIVE_DATE,
        "salary_end_date",
        "job_title",
        "salary_currency",
        "salary",
    )


def salary_bands_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually maintained salary bands into typed amounts, dates and arrays."""
    return bands.salary_bands_typed(read_table(spark, data_dir, "salary_bands"))


def band_by_step_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each salary row to its band on the level-and-step key."""
    return bands.band_by_step_key(
        *read_tables(spark, data_dir, "comp_history", "salary_bands")
    )


def band_by_title_list(
    spark: SparkSession, data_dir: str, *, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Map each salary row to a band that lists its title, and count the candidate bands."""
    comp_df, bands_df = read_tables(spark, data_dir, "comp_history", "salary_bands")
    return bands.band_by_title_list(comp_df, bands_df, rules)


def band_nearest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the band step whose target is nearest to each dollar salary."""
    return bands.band_nearest_salary(
        *read_tables(spark, data_dir, "comp_history", "salary_bands")
    )


def band_mapping_by_era(
    spark: SparkSession, data_dir: str, *, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Map the division's salaries to bands: older rows by nearest target, newer by step key."""
    comp_df, bands_df = read_tables(spark, data_dir, "comp_history", "salary_bands")
    return bands.band_mapping_by_era(comp_df, bands_df, rules)


def band_variance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual salaries with band targets by year, level and step."""
    comp_df, bands_df = read_tables(spark, data_dir, "comp_history", "salary_bands")
    return bands.band_variance_summary(comp_df, bands_df)


def band_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count salary rows with no matching band, multiple matching bands or no target."""
    return bands.band_coverage_gaps(
        *read_tables(spark, data_dir, "comp_history", "salary_bands")
    )


def salary_changes(
    spark: SparkSession, data_dir: str, *, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Add the previous salary, the raise and a title change flag to each salary row."""
    comp_df, titles_df = read_tables(spark, data_dir, "comp_history", "title_history")
    return payroll.salary_changes(comp_df, titles_df, rules)


def employee_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each employee's salary history into periods at every salary or title change."""
    return payroll.employee_timeline(
        *read_tables(spark, data_dir, "comp_history", "title_history")
    )


def monthly_headcount_payroll(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = PAY_RULES.history_start,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate month-end headcount and total salary by division and currency."""
    comp_df, org_df = read_tables(spark, data_dir, "comp_history", "org_assignments")
    return payroll.monthly_headcount_payroll(comp_df, org_df, since, as_of)


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of annual dollar salaries by year and level."""
    return estimates.approx_salary_percentiles(
        read_table(spark, data_dir, "comp_history")
    )
