"""Business rules: scope filters, value mappings and history start dates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

# Jobs never read the system clock, so runs are reproducible. These defaults apply when a job is
# not given a reporting date or run time.
DEFAULT_AS_OF = date(2025, 7, 1)
DEFAULT_RUN_TIME = datetime(2025, 7, 1)

# Capacity is planned for the current month and the next three.
PLANNING_MONTHS = 4
HOURS_PER_DAY = 9
PAID_HOURS_PER_YEAR = 2080

# Roles in the time-booking system that are included in capacity planning.
LEADER_ROLES = (
    "Design",
    "Principal",
    "Program Management",
    "Strategy",
    "Studio",
    "Tech",
)

# Offices by working calendar and by sales region. All other offices belong to the home region.
HOME_REGION = "US"
CALENDAR_OFFICES = {"UAE": ("Dubai", "Abu Dhabi")}
SALES_OFFICES = {"UAE": ("Dubai", "Abu Dhabi"), "Europe": ("London", "Zürich")}

CALENDAR_TABLES = {"US": "work_hours_us", "UAE": "work_hours_uae"}
# Regional overrides of ``HOURS_PER_DAY``.
DAY_HOURS = {"Europe": 8}

# Labels the HR system uses for each org unit type.
ORG_KINDS = {
    "department": ("Department", "Departments"),
    "division": ("Division", "Divisions"),
    "office": (
        "Office Location",
        "Office Locations",
        "Location",
        "Locations",
        "Office",
    ),
}

# Placeholder employee number shared by all contractors, so it cannot identify an individual.
SHARED_EMPLOYEE_NUMBER = "EMP-000000"

# Leave types by reporting category.
OTHER_LEAVE = "Other"
LEAVE_CATEGORIES = {
    "Vacation": ("Vacation", "UAE Vacation", "Work From Anywhere"),
    "Sick Leave": ("Sick", "UAE Sick Time"),
    "Parental Leave": ("Parental Leave (UAE)", "Prenatal Leave"),
    "Family Leave": (
        "Family Caregiver Leave",
        "Family Caregiver Leave (UAE)",
        "Bereavement",
    ),
    OTHER_LEAVE: ("Jury Duty", "UAE Study Leave"),
}

# Leave types that do not reduce working hours because the employee continues to work.
WORKING_LEAVE = ("Work From Anywhere",)

# Abbreviated job titles and their canonical form.
TITLE_ABBREVIATIONS = {
    "Sr. Designer": "Senior Designer",
    "Sr Designer": "Senior Designer",
    "Sr. Strategist": "Senior Strategist",
    "Sr Strategist": "Senior Strategist",
    "Sr. Engineer": "Senior Engineer",
    "Sr Engineer": "Senior Engineer",
    "Jr. Designer": "Junior Designer",
    "Jr. Engineer": "Junior Engineer",
    "Program Mgr": "Program Manager",
}


@dataclass(frozen=True)
class PayRules:
    """Scope and tolerances of the compensation history.

    Attributes:
        division: The division whose pay is analysed.
        cohort_token: Text that marks an org unit or a band as part of that division.
        history_start: The start date of the history and of the pay scale.
        step_key_start: The date from which a salary row's level and step are reliable.
        title_tolerance_days: The maximum days between a title change and its related pay change.
        active_status: The status that keeps an early hire in the diagnostic reports.
        inactive_status: The status of a former employee.
        management_unit: The division with confidential pay. Joining it ends an employee's history.
    """

    division: str = "Consulting"
    cohort_token: str = "consult"
    history_start: date = date(2016, 1, 1)
    step_key_start: date = date(2022, 2, 1)
    title_tolerance_days: int = 15
    active_status: str = "Active"
    inactive_status: str = "Inactive Employee"
    management_unit: str = "MLT"


PAY_RULES = PayRules()


class RulesError(ValueError):
    """Raised when the configured rules are inconsistent or invalid."""


@dataclass(frozen=True)
class StaffRules:
    """Capacity planning scope, working calendars and source date formats.

    Attributes:
        roles: The roles that classify a user as a leader, matched exactly.
        offices: The locations that use each region's calendar, matched exactly.
        home_region: The default region for all other locations.
        calendars: The table name or path of each region's working calendar.
        day_hours: Regional overrides of ``HOURS_PER_DAY``.
        date_formats: Spark date patterns such as ``M/d/yyyy``. The first match is used.
    """

    roles: Sequence[str] = LEADER_ROLES
    offices: Mapping[str, Sequence[str]] = field(default_factory=CALENDAR_OFFICES.copy)
    home_region: str = HOME_REGION
    calendars: Mapping[str, str] = field(default_factory=CALENDAR_TABLES.copy)
    day_hours: Mapping[str, int] = field(default_factory=DAY_HOURS.copy)
    date_formats: Sequence[str] = ("yyyy-MM-dd", "MM/dd/yyyy")

    def __post_init__(self):
        list_settings = (self.roles, self.date_formats, *self.offices.values())
        if any(isinstance(setting, str) or not setting for setting in list_settings):
            raise RulesError(
                "roles, date formats and a region's offices must be non-empty lists"
            )
        if missing_regions := sorted(
            {self.home_region, *self.offices} - set(self.calendars)
        ):
            raise RulesError(f"no calendar is named for {', '.join(missing_regions)}")
        all_offices = [
            office for offices in self.offices.values() for office in set(offices)
        ]
        if duplicates := sorted(
            {office for office in all_offices if all_offices.count(office) > 1}
        ):
            raise RulesError(f"more than one region has {', '.join(duplicates)}")


STAFF_RULES = StaffRules()

# Rules for planning by sales region, where Europe has its own calendar.
REGIONAL_RULES = StaffRules(
    offices=SALES_OFFICES, calendars=CALENDAR_TABLES | {"Europe": "work_hours_europe"}
)
