"""Schema definitions for the source tables.

``row_id`` is a row's unique position in its export: higher means later. Timestamps are in UTC, and
date ranges are inclusive. Any column not marked ``NOT NULL`` may contain nulls, blanks or duplicates.
"""

from pyspark.sql.types import StructType

HR_TABLES = ("comp_history", "title_history", "org_assignments")

# Columns that identify a booking version. Jobs that sum hours can use exports without them.
BOOKING_VERSION = ("booking_id", "updated_at")

# Manually entered dates, which are therefore stored as strings and parsed leniently.
TEXT_DATES = dict.fromkeys(
    ["leave_records", "leave_additions"], ("start_date", "departure_date")
)

_LEAVE_COLUMNS = """
    full_name string, first_name string, last_name string, employee_number string,
    job_title string, office_location string, departments string, employee_type string,
    user_status string, type string, start_date string, departure_date string, units string,
    used decimal(12,2), scheduled decimal(12,2)
"""

SCHEMAS = {
    "comp_history": """
        row_id bigint NOT NULL, employee_number string, work_email string, first_name string,
        last_name string, job_title string, division string, department string,
        office_location string, user_status string, employee_type string, type string,
        salary_notes string, salary_currency string, level string, step string, start_date date,
        salary_start_date date, salary_end_date date, salary decimal(12,2)
    """,
    "title_history": """
        row_id bigint NOT NULL, employee_number string, title string, preferred_first_name string,
        title_change_date date, termination_date date
    """,
    "org_assignments": """
        row_id bigint NOT NULL, email string, org_type string, org_unit string,
        assignment_start_date date, assignment_end_date date
    """,
    "org_snapshot": """
        row_id bigint NOT NULL, work_email string, dept string, division string, office string
    """,
    "salary_bands": """
        row_id bigint NOT NULL, comp_group string, level string, step string, step_level string,
        roles_titles string, department string, annual_salary_usd string,
        salary_start_effective_date string, salary_end_effective_date string
    """,
    "staff_users": """
        id bigint NOT NULL, first_name string, last_name string, email string,
        employee_number string, role string, discipline string, location string,
        department string, division string, hire_date date
    """,
    "bookings": """
        booking_id bigint NOT NULL, user_id bigint, project_code string, client string,
        phase_name string, booking_date date, incurred_hours decimal(12,2),
        scheduled_hours decimal(12,2), total_hours decimal(12,2), updated_at timestamp_ntz NOT NULL
    """,
    "leave_records": f"""
        row_id bigint NOT NULL, {_LEAVE_COLUMNS}, scheduled_from_accrued decimal(12,2),
        accrual_year bigint, batch_id bigint, batch_last_run timestamp_ntz
    """,
    "leave_additions": f"{_LEAVE_COLUMNS}, accrual_year bigint",
    "opportunities": """
        engagement_name string, account_name string, region string, primary_partner string,
        probability decimal(5,2), schedule_month date, schedule_amount decimal(14,2),
        engagement_start date, engagement_end date
    """,
    "opportunity_history": """
        row_id bigint NOT NULL, engagement_name string, changed_at timestamp_ntz,
        probability decimal(5,2)
    """,
    "account_status": "user_id bigint NOT NULL, account_type string, termination_date date",
    "work_hours_us": """
        month date NOT NULL, start_date date, end_date date, holiday_1 date, holiday_2 date,
        holiday_3 date, holiday_4 date, net_working_hours int, column_9 int,
        first_closure_day string, billable_days int, total_closures int, column_13 string
    """,
    "work_hours_uae": """
        month date NOT NULL, start_date date, end_date date, holiday_1 date, holiday_2 date,
        holiday_3 date, holiday_4 date, holiday_5 date, net_working_hours int, working_days int,
        column_11 string, first_closure_day string, billable_days int, total_closures int
    """,
    "work_hours_europe": """
        month date NOT NULL, start_date date, end_date date, holiday_1 date, holiday_2 date,
        holiday_3 date, holiday_4 date, net_working_hours int, column_9 int,
        first_closure_day string, billable_days int, total_closures int, column_13 string
    """,
}

_EMAIL_HEADERS = ("email", "work email", "employee email", "e-mail")

# Header aliases used by exports, in order of preference. Jobs skip the dependent step when one of
# these columns is missing, so unlike other columns they are never filled with nulls.
HEADER_ALIASES = {
    "staff_users": {"role": ("role", "job title", "position"), "email": _EMAIL_HEADERS},
    "org_snapshot": {
        "work_email": _EMAIL_HEADERS,
        "dept": ("department", "dept"),
        "division": ("division", "div"),
        "office": ("office location", "location", "office", "current office location"),
    },
}


def schema_of(table: str) -> StructType:
    """Return the declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS[table])


def calendar_layout(name: str) -> str:
    """Return a calendar's schema name, falling back to the widest calendar schema if undeclared."""
    return name if name in SCHEMAS else "work_hours_uae"
