"""Filter and enrich leaders, the time-booking system users included in capacity planning."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    when,
)

from crewledger.functions.numbers import total
from crewledger.functions.text import categorize, clean_email
from crewledger.operators.headers import (
    MissingColumnsError,
    select_canonical_columns,
    resolve_headers,
)
from crewledger.operators.joins import override_attributes
from crewledger.operators.ranking import top_per_group
from crewledger.rules import (
    HOME_REGION,
    LEADER_ROLES,
    SALES_OFFICES,
    STAFF_RULES,
    StaffRules,
)
from crewledger.sources.schemas import HEADER_ALIASES
from crewledger.sources.workspace import materialize

log = logging.getLogger(__name__)

_USER_HEADERS = HEADER_ALIASES["staff_users"]
_SNAPSHOT = HEADER_ALIASES["org_snapshot"]
_SNAPSHOT_HEADERS = {
    "email": _SNAPSHOT["work_email"],
    "row_id": ("row id",),
    "org_department": _SNAPSHOT["dept"],
    "org_division": _SNAPSHOT["division"],
    "org_office_location": _SNAPSHOT["office"],
}

# Maps the time-booking system's org columns, which are not kept up to date, to the snapshot
# columns that replace them.
ORG_COLUMNS = {
    "department": "org_department",
    "division": "org_division",
    "location": "org_office_location",
}


def filter_leaders(users: DataFrame, roles: Sequence[str] = LEADER_ROLES) -> DataFrame:
    """Filter users by exact role match. If the role column is missing, warn and keep all users."""
    try:
        role_col = resolve_headers(users.columns, {"role": _USER_HEADERS["role"]})[
            "role"
        ]
    except MissingColumnsError:
        log.warning("the users have no role column; keeping all of them")
        return users.withColumn("role", lit(None).cast("string"))
    return users.withColumnRenamed(role_col, "role").filter(
        col("role").isin(list(roles))
    )


def full_name() -> Column:
    """Concatenate first and last name with a space, returning null if either is null.

    Other systems use this value to identify people.
    """
    return concat("first_name", lit(" "), "last_name")


def with_person_join_keys(
    users: DataFrame, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Add the capacity plan join keys: ``user_id``, ``full_name`` and the two region columns.

    ``region`` identifies the working calendar. ``sales_region`` also distinguishes Europe.
    """
    return users.withColumns(
        {
            "user_id": col("id"),
            "full_name": full_name(),
            "region": categorize("location", rules.offices, rules.home_region),
            "sales_region": categorize("location", SALES_OFFICES, HOME_REGION),
        }
    )


def current_org_units(snapshot: DataFrame) -> DataFrame:
    """Return the latest snapshot row for each non-blank email. Also supports streaming input.

    Raises:
        MissingColumnsError: A required column is not found under any of its known aliases.
    """
    cleaned = select_canonical_columns(snapshot, _SNAPSHOT_HEADERS).withColumn(
        "email", clean_email("email")
    )
    return top_per_group(cleaned.filter(col("email") != ""), ["email"], ["row_id"])


def enriched_leaders(
    users: DataFrame, snapshot: DataFrame | None, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Return the leaders with their stale org attributes replaced by the snapshot's values.

    Leaders missing from the snapshot get nulls rather than the stale values. If the snapshot is
    absent or a required column is missing, the leaders are returned unchanged.
    """
    leaders = filter_leaders(users, rules.roles)
    if snapshot is None:
        return leaders
    try:
        email_col = resolve_headers(users.columns, {"email": _USER_HEADERS["email"]})[
            "email"
        ]
        units = current_org_units(snapshot).drop("row_id")
    except MissingColumnsError as error:
        log.warning("skipping the org units because %s", error)
        return leaders
    cleaned = leaders.withColumnRenamed(email_col, "email").withColumn(
        "email", clean_email("email")
    )
    return override_attributes(cleaned, units, ["email"], stale=list(ORG_COLUMNS))


def materialize_leaders(
    users: DataFrame, snapshot: DataFrame | None, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Materialize the result of ``enriched_leaders`` for joining to large fact tables.

    Spark overestimates the size of a join's output. Without accurate size statistics it would
    shuffle the fact table even when the leaders table is small enough to broadcast.
    """
    return materialize(enriched_leaders(users, snapshot, rules), "leaders")


def check_enrichment(
    df: DataFrame, weight_col: str | None = None, rules: StaffRules = STAFF_RULES
) -> tuple[int, int]:
    """Return an enriched table's total row count and the count missing ``org_department``.

    Args:
        weight_col: A column holding the number of source rows that each row represents.

    Raises:
        ValueError: At least one row has a non-leadership role.
    """

    def count_where(condition: Column) -> Column:
        return total(when(condition, col(weight_col) if weight_col else 1), "long")

    has_units = "org_department" in df.columns
    row_count, missing_department_count, invalid_role_count = df.agg(
        count_where(lit(True)),
        count_where(isnull("org_department") if has_units else lit(True)),
        count_where(~col("role").isin(list(rules.roles))),
    ).first()
    if invalid_role_count:
        raise ValueError(
            f"{invalid_role_count} rows have a role outside {', '.join(rules.roles)}"
        )
    return row_count, missing_department_count


def leader_roster(users: DataFrame, rules: StaffRules = STAFF_RULES) -> DataFrame:
    """Map the leaders to the leave system's schema, filling nulls with defaults."""
    id_str = col("id").cast("string")
    padded_id = lpad(id_str, greatest(length(id_str), lit(6)), "0")
    return filter_leaders(users, rules.roles).select(
        "id",
        full_name().alias("full_name"),
        "first_name",
        "last_name",
        coalesce("employee_number", concat(lit("EMP-"), padded_id)).alias(
            "employee_number"
        ),
        lit("Staff Full Time").alias("employee_type"),
        coalesce("location", lit("Remote")).alias("office_location"),
        col("role").alias("job_title"),
        coalesce("discipline", lit("Leadership")).alias("departments"),
    )
