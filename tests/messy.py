"""Small test tables with far dirtier data than any real export. All people and values are synthetic.

Keys have low cardinality, so ties, duplicates, overlaps and name collisions are common. The data is
skewed, with about a third of the rows on one person. Dates cluster around business rule boundaries.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from crewledger.functions.dates import add_months
from crewledger.rules import LEADER_ROLES, LEAVE_CATEGORIES

NUMBERS = [
    *["E-1"] * 9,
    "e-1 ",
    " E-1",
    "",
    "  ",
    "EMP-000000",
    *(f"E-{n}" for n in range(2, 16)),
]
EMAILS = [
    *["p1@firm.example"] * 9,
    " P1@Firm.example ",
    "\tp2@firm.example",
    "É@firm.example",
    "é@firm.example",
    "",
    " ",
    *(f"p{n}@firm.example" for n in range(2, 15)),
]
FIRST_NAMES = ["Ann", "Ann", "ann", "Zoë", "Bo", ""]
LAST_NAMES = ["Lee", "Lee", "Öz", "Ray ", ""]
FULL_NAMES = [f"{first} {last}" for first in FIRST_NAMES for last in LAST_NAMES] + [
    "Nobody",
    "",
]
TITLES = [
    "Lead",
    " lead ",
    "Team Lead",
    "Analyst",
    "Director, Studio",
    "Sr. Designer",
    "",
    " ",
]
DIVISIONS = ["Consulting"] * 5 + [
    "consulting ",
    " Consulting",
    "MLT",
    "internal partners",
    "",
]
DEPARTMENTS = ["Design Consulting", " design consulting", "Studio", "Finance", "", " "]
OFFICES = [
    "Dubai",
    "Abu Dhabi",
    "dubai",
    "London",
    "Zürich",
    "Zurich",
    "Unknown",
    "Austin",
    "",
]
ORG_TYPES = [
    "Department",
    "departments ",
    "Division",
    " DIVISIONS",
    "Office",
    "Location",
    "Team",
]
LEVELS = ["L1", "L2", " l2", "L3 ", ""]
STEPS = ["1", "2", " 2 ", ""]
FREE_TEXT = [
    "plain",
    ' "quoted", and \\ ',
    "two\r\nlines\n",
    "ünï",
    "Unknown",
    "",
    " ",
    "\t",
]
HOURS = [0, 8, 8, 20.25, 40, 40, 72.5, 168, 168.01, 400, -8, -90]

_PAY_DAYS = [date(2015, 6, 1), date(2016, 1, 1), date(2019, 12, 31), date(2022, 2, 1)]
_PAY_DAYS += [date(2024, 6, 30), date(2025, 6, 30)]
_OFFSETS = [0, 0, 0, 1, -1, 15, -15, 16, -16, 30, -31, 200]
PAY_DAYS = [
    base_date + timedelta(days=offset) for base_date in _PAY_DAYS for offset in _OFFSETS
]
END_DAYS = [*PAY_DAYS, *[None] * 40, date(2099, 12, 31), date.max, date.max]
MONTHS = [add_months(date(2024, 5, 1), offset) for offset in range(20)]
WORK_DAYS = [
    month + timedelta(days=offset) for month in MONTHS for offset in (-1, 0, 14, 15)
]
WORK_DAYS += WORK_DAYS[-28:] * 2


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, satisfying only the declared schema constraints."""
    rng = random.Random(seed)

    def generate_rows(count: int, **pools: Sequence) -> list[dict]:
        def sample_value(pool: Sequence) -> object:
            return None if rng.random() < 0.07 else rng.choice(pool)

        rows = [
            {column: sample_value(pool) for column, pool in pools.items()}
            for _ in range(count)
        ]
        return [dict(row) for row in rows + rng.choices(rows, k=count // 10)]

    leave_pools = _leave_pools()
    return {
        "comp_history": generate_rows(
            400,
            employee_number=[*NUMBERS, "E-98"],
            work_email=[*EMAILS, "unknown@firm.example"],
            first_name=FIRST_NAMES,
            last_name=LAST_NAMES,
            job_title=TITLES,
            division=DIVISIONS,
            department=DEPARTMENTS,
            office_location=OFFICES,
            user_status=["Active", "active ", "Active Employee", " inactive employee"],
            type=["Yearly"] * 5 + ["yearly", "Hourly"],
            salary_notes=FREE_TEXT,
            salary_currency=["USD"] * 6 + ["usd ", " USD", "AED", ""],
            level=LEVELS,
            step=STEPS,
            start_date=PAY_DAYS,
            salary_start_date=[*PAY_DAYS, *[None] * 12],
            salary_end_date=END_DAYS,
            salary=[
                0,
                -5,
                1,
                90,
                100,
                100.01,
                111,
                120,
                120,
                150,
                1234.5,
                9_999_999_999.99,
            ],
        ),
        "title_history": generate_rows(
            90,
            employee_number=NUMBERS,
            title=TITLES,
            preferred_first_name=FIRST_NAMES,
            title_change_date=PAY_DAYS,
            termination_date=[*PAY_DAYS[:30], *[None] * 90],
        ),
        "org_assignments": generate_rows(
            260,
            email=EMAILS,
            org_type=ORG_TYPES,
            org_unit=[*DIVISIONS, *DEPARTMENTS, *OFFICES, " mlt "],
            assignment_start_date=PAY_DAYS,
            assignment_end_date=END_DAYS,
        ),
        "org_snapshot": generate_rows(
            40,
            work_email=EMAILS,
            dept=[*DEPARTMENTS, None],
            division=DIVISIONS,
            office=OFFICES,
        ),
        "salary_bands": generate_rows(70, **_band_pools()),
        "staff_users": generate_rows(
            30,
            first_name=FIRST_NAMES,
            last_name=LAST_NAMES,
            email=EMAILS,
            employee_number=NUMBERS,
            role=[*LEADER_ROLES, *LEADER_ROLES, "design", "Tech ", "Legal", ""],
            discipline=["Design", ""],
            location=OFFICES,
            division=DIVISIONS,
            hire_date=PAY_DAYS,
        ),
        "bookings": _generate_bookings(generate_rows, rng),
        "leave_records": generate_rows(250, **leave_pools, batch_id=[1, 99]),
        "leave_additions": generate_rows(20, **leave_pools),
        "opportunities": generate_rows(
            200,
            engagement_name=[*(f"Deal {n}" for n in range(60)), "deal 1", ""],
            account_name=FREE_TEXT,
            region=["US", " us", "UAE", "Europe ", "Asia", "Unknown", ""],
            primary_partner=FULL_NAMES,
            probability=[0, 0, 0, 100, 100, 100, 0.01, 33.33, 50, 99.99, 150, -10],
            schedule_month=WORK_DAYS,
            schedule_amount=[0, 0.01, 1234.56, 300_000, 900_000, -5000],
            engagement_start=WORK_DAYS,
        ),
        "work_hours_us": _generate_calendar(rng, "column_9", ["first_closure_day"]),
        "work_hours_uae": _generate_calendar(
            rng, "working_days", ["first_closure_day", "column_11"]
        ),
        "work_hours_europe": _generate_calendar(rng, "column_9", ["first_closure_day"]),
        "account_status": _generate_account_status(generate_rows),
        "opportunity_history": generate_rows(
            400,
            engagement_name=[
                *["Deal 1"] * 30,
                *(f"Deal {n}" for n in range(2, 70)),
                "deal 1",
                "",
            ],
            changed_at=[
                f"{day} {time_of_day}"
                for day in WORK_DAYS
                for time_of_day in ("00:00:00", "23:59:59")
            ],
            probability=[0, 0, 100, 100, 100, 0.01, 25, 25, 50, 50, 99.99, 150, -10],
        ),
    }


def _generate_account_status(generate_rows: Callable[..., list[dict]]) -> list[dict]:
    statuses = generate_rows(
        28,
        account_type=[*["Employee"] * 6, "Contractor", " placeholder ", ""],
        termination_date=[
            *[None] * 4,
            "2020-01-01",
            "2024-06-30",
            "2024-07-01",
            "2025-03-01",
        ],
    )
    return [row | {"user_id": user_id} for user_id, row in enumerate(statuses, start=5)]


def _band_pools() -> dict[str, list]:
    formatted_dates = [
        f"{day:{month_format}} {day.day}, {day.year}"
        for day in PAY_DAYS
        for month_format in ("%B", "%b")
    ]
    date_strings = [
        *formatted_dates,
        *map(str, PAY_DAYS),
        *["February 30, 2020", "soon", "", "2019"] * 5,
    ]
    return {
        "comp_group": ["Core", ""],
        "level": LEVELS,
        "step": STEPS,
        "step_level": [
            "L1 - Step 1",
            "l2 - step 2 ",
            "L3 - Step 1",
            " L1 - Step 2",
            "L2 - Step",
        ],
        "roles_titles": [
            *TITLES,
            "Analyst, Lead",
            "Lead,lead,,Analyst",
            "Analyst,  Lead, ",
        ],
        "department": [*DEPARTMENTS, "Studio, Design Consulting", "Consulting,Finance"],
        "annual_salary_usd": [
            "$90",
            "100",
            " $111.00 ",
            "150",
            "$1,234.50",
            "$0",
            "-3",
            "n/a",
            "",
        ],
        "salary_start_effective_date": date_strings,
        "salary_end_effective_date": [*date_strings, *[""] * 60],
    }


def _leave_pools() -> dict[str, list]:
    malformed_dates = ["2025-02-30", "31/12/2024", "2025", "TBD", ""]
    date_strings = [
        *map(str, WORK_DAYS),
        *(f"{day:%m/%d/%Y}" for day in WORK_DAYS),
        *malformed_dates * 4,
    ]
    return {
        "full_name": FULL_NAMES,
        "first_name": FIRST_NAMES,
        "last_name": LAST_NAMES,
        "employee_number": [*NUMBERS, *["E-99"] * 20],
        "office_location": OFFICES,
        "type": [
            *(
                leave_type
                for leave_types in LEAVE_CATEGORIES.values()
                for leave_type in leave_types
            ),
            "vacation",
            "",
        ],
        "start_date": date_strings,
        "departure_date": [*date_strings, "2035-01-01"],
        "units": ["days", "hours"],
        "used": [0, 0, 0.25, 0.05, 1, 3.5, -1],
        "scheduled": [0, 0, 0, 0.15, 2, -2],
    }


def _generate_bookings(
    generate_rows: Callable[..., list[dict]], rng: random.Random
) -> list[dict]:
    versions = generate_rows(
        1500,
        user_id=[*[1] * 15, *range(2, 30), 999],
        project_code=["P1", "P2", "p1", ""],
        client=FREE_TEXT,
        phase_name=FREE_TEXT,
        booking_date=[*WORK_DAYS, date(2026, 7, 1), date(2026, 7, 2), date(2035, 3, 3)],
        incurred_hours=HOURS,
        scheduled_hours=HOURS,
        total_hours=HOURS,
    )
    for row, offset in zip(versions, rng.sample(range(10_000), len(versions))):
        updated_at = datetime(2024, 5, 1) + offset * timedelta(hours=1, microseconds=1)
        row.update(
            booking_id=rng.choice([7, *rng.sample(range(900), 2)]),
            updated_at=updated_at,
        )
    return versions + rng.choices(versions, k=100)


def _generate_calendar(
    rng: random.Random, days_column: str, closure_columns: Sequence[str]
) -> list[dict]:
    def generate_row(month: date) -> dict:
        candidate_dates = [
            month + timedelta(days=offset) for offset in range(-3, 35, 2)
        ]
        closure_values = [None, None, "2115", f"{rng.choice(candidate_dates):%m-%d-%Y}"]
        return {
            "month": month,
            "start_date": rng.choice([month, month, month, None]),
            "end_date": add_months(month, 1)
            - timedelta(days=rng.choice([1, 1, 1, 366])),
            "net_working_hours": rng.choice([*[180, 189, 198, 207] * 3, 80, 0, None]),
            days_column: rng.choice([20, 21, 22, None]),
            **{
                f"holiday_{n}": rng.choice([*candidate_dates, *[None] * 20])
                for n in range(1, 5)
            },
            **{column: rng.choice(closure_values) for column in closure_columns},
        }

    return [generate_row(month) for month in rng.sample(MONTHS, len(MONTHS) - 1)]
