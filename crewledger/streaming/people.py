"""Tables updated incrementally from HR streams: leave, org snapshots and title changes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crewledger.operators.months import MonthWindow
from crewledger.plans.leave import aggregate_leave_by_person_month
from crewledger.plans.salaries import EFFECTIVE_DATE, EMPLOYEE_KEY, filter_comp_in_scope
from crewledger.plans.staff import current_org_units
from crewledger.plans.titles import resolve_title, get_valid_title_changes
from crewledger.rules import PAY_RULES, PayRules
from crewledger.session import create_small_dataframe
from crewledger.sources.filesystem import join_path
from crewledger.sources.keyed import KeyedTable
from crewledger.sources.workspace import materialize, temporary_tables
from crewledger.streaming.runner import run_foreach_batch

_RESOLVED_TITLES_SCHEMA = "row_id long, job_title string, title_change_date_used date, title_match_strategy string"


def refresh_leave_totals(
    leave: DataFrame, window: MonthWindow, target: str
) -> DataFrame:
    """Update leave record counts and days per name and month. Each target supports one window."""
    totals = aggregate_leave_by_person_month(leave, window)
    key_columns = ["full_name", "month"]
    table = KeyedTable(leave.sparkSession, target, key_columns, totals.schema)
    run_foreach_batch(totals, target, table.apply)
    return table.read()


def refresh_org_units(snapshot: DataFrame, target: str) -> DataFrame:
    """Upsert each email's org units from its highest ``row_id``, regardless of arrival order."""
    org_units = current_org_units(snapshot)
    table = KeyedTable(snapshot.sparkSession, target, ["email"], org_units.schema)
    run_foreach_batch(org_units, target, table.apply)
    return table.read()


def refresh_titles(
    comp: DataFrame, titles: DataFrame, target: str, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Update the resolved title of each in-scope salary row as title changes arrive.

    A backdated change can affect any of an employee's rows. The change log and the four required
    salary columns are therefore stored alongside the result, keyed by employee, and each batch
    reads and recomputes only the affected employees. ``comp`` is read only on a target's first run.
    """
    spark = comp.sparkSession
    in_scope_df = filter_comp_in_scope(comp, rules).select(
        EMPLOYEE_KEY, "row_id", EFFECTIVE_DATE, "job_title"
    )
    changes = get_valid_title_changes(titles)

    def open_employee_table(name: str, secondary_key: str, df: DataFrame) -> KeyedTable:
        key_columns = [EMPLOYEE_KEY, secondary_key]
        return KeyedTable(spark, join_path(target, name), key_columns, df.schema)

    def resolve_salary_titles(
        salaries: DataFrame, title_changes: DataFrame
    ) -> DataFrame:
        return resolve_title(
            salaries, title_changes, rules.title_tolerance_days
        ).select(
            "row_id", "job_title", "title_change_date_used", "title_match_strategy"
        )

    salary_table = open_employee_table("salary_rows", "row_id", in_scope_df)
    change_log = open_employee_table("title_changes", "day", changes)
    empty_changes = create_small_dataframe(spark, [], changes.schema)
    table = KeyedTable(
        spark, target, ["row_id"], StructType.fromDDL(_RESOLVED_TITLES_SCHEMA)
    )
    if table.versions.latest() is None:
        salary_table.apply(in_scope_df.dropna(subset=[EMPLOYEE_KEY]), "start")
        with temporary_tables(spark):
            table.apply(resolve_salary_titles(in_scope_df, empty_changes), "start")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        change_log.upsert(batch_df, "row_id", label)
        affected_keys = batch_df.select(EMPLOYEE_KEY)
        inputs = (
            materialize(source.read(among=affected_keys), "affected")
            for source in (salary_table, change_log)
        )
        table.apply(resolve_salary_titles(*inputs), label)

    run_foreach_batch(changes, target, write_batch)
    return table.read()
