"""Jobs for employee titles, org units, identity resolution and the leader roster."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.sampling import sample_exact
from crewledger.plans import identity, org, staff, titles
from crewledger.rules import STAFF_RULES, TITLE_ABBREVIATIONS, StaffRules
from crewledger.sources.staffing import read_sources
from crewledger.sources.tables import publish, read_if_present, read_table, read_tables
from crewledger.sources.workspace import cleans_up

log = logging.getLogger(__name__)


def employee_title_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title history per employee: row count, termination date and preferred name."""
    return titles.aggregate_employee_attributes(
        read_table(spark, data_dir, "title_history")
    )


def title_normalization(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary: Mapping[str, str] = TITLE_ABBREVIATIONS,
) -> DataFrame:
    """Map abbreviated job titles to canonical ones, leaving all others unchanged."""
    return titles.normalize_job_titles(
        read_table(spark, data_dir, "title_history"), dictionary
    )


@cleans_up
def title_periods(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish title history as contiguous, non-overlapping periods."""
    periods_df = titles.build_title_periods(
        read_table(spark, data_dir, "title_history")
    )
    return publish(periods_df, output, "title_periods")


def title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between job titles and summarise tenure in the previous title."""
    return titles.summarize_title_transitions(
        read_table(spark, data_dir, "title_history")
    )


def org_unit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten overlapping org assignments into one timeline per employee and org type."""
    return org.org_unit_periods(read_table(spark, data_dir, "org_assignments"))


def assignment_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List org assignments that leave a gap, overlap an earlier one or have invalid dates."""
    return org.assignment_gaps_overlaps(read_table(spark, data_dir, "org_assignments"))


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the employee numbers and emails that identify the same person across systems."""
    comp_df, users_df = read_tables(spark, data_dir, "comp_history", "staff_users")
    return identity.person_identity_clusters(comp_df, users_df)


@cleans_up
def enriched_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Publish the leaders with their current org units, and log how many have no department."""
    (users_df,) = read_sources(spark, data_dir, rules, "staff_users")
    snapshot_df = read_if_present(spark, data_dir, "org_snapshot")
    published_df = publish(
        staff.enriched_leaders(users_df, snapshot_df, rules), output, "enriched_leaders"
    )
    counts = staff.check_enrichment(published_df, rules=rules)
    log.info("%d leaders, %d of them without a department", *counts)
    return published_df


def leader_roster(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """List the leaders in the leave system's schema, with defaults for missing values."""
    return staff.leader_roster(
        *read_sources(spark, data_dir, rules, "staff_users"), rules
    )


def leader_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.3,
    at_least: int = 20,
    seed: int = 0,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Draw a reproducible random sample containing an exact fraction of the leaders."""
    leaders_df = staff.filter_leaders(
        *read_sources(spark, data_dir, rules, "staff_users"), rules.roles
    )
    names_df = leaders_df.select("id", "first_name", "last_name", "role")
    return sample_exact(names_df, "id", fraction, at_least, seed)
