"""Sanitize HR tables for sharing by dropping PII columns and out-of-scope rows.

PII is detected from column names only; values are not scanned. No values are modified, except
that string start dates are parsed to dates.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, inline, lit, lower, struct

from crewledger.functions.columns import header, is_true
from crewledger.functions.dates import ISO, US_SLASHED
from crewledger.operators.headers import as_date, coerce_dates, header_words

# A column is treated as PII if its name contains any of these. Substring matching errs on the
# side of dropping too much; use keep_keywords to allowlist false positives.
SENSITIVE_KEYWORDS = (
    "account",
    "acct",
    "address",
    "apt",
    "attachment",
    "bank",
    "birth",
    "cell",
    "city",
    "comment",
    "country",
    "county",
    "dependent",
    "description",
    "dob",
    "e-mail",
    "email",
    "emergency",
    "employee id",
    "employee number",
    "iban",
    "mobile",
    "name",
    "national id",
    "nin",
    "note",
    "passport",
    "phone",
    "postal",
    "province",
    "routing",
    "sin",
    "social security",
    "ssn",
    "state",
    "street",
    "suite",
    "swift",
    "tax",
    "user id",
    "uuid",
    "visa",
    "withholding",
    "zip",
)

_START_DATE_FORMATS = (ISO, US_SLASHED)


@dataclass(frozen=True)
class PrivacyPolicy:
    """Rules for which columns and rows may be shared.

    Attributes:
        extra_keywords: Additional column name substrings that mark a column as PII.
        keep_keywords: Column name substrings that allowlist a column, overriding any PII match.
        include_divisions: If set, the only divisions to keep; overrides ``exclude_divisions``.
        exclude_divisions: Divisions whose rows are dropped.
        min_start_date: Rows with an earlier or unknown start date are dropped.
    """

    extra_keywords: Sequence[str] = ()
    keep_keywords: Sequence[str] = ()
    include_divisions: Sequence[str] = ()
    exclude_divisions: Sequence[str] = ("MLT", "Internal Partners")
    min_start_date: date = date(2017, 1, 1)

    def __post_init__(self) -> None:
        if not isinstance(self.min_start_date, date):
            raise ValueError(
                f"min_start_date must be a date, not {self.min_start_date!r}"
            )

    def removed_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the sorted names of the PII columns to drop."""
        sensitive_keywords = (*SENSITIVE_KEYWORDS, *self.extra_keywords)
        return sorted(
            name
            for name in columns
            if _contains_any(name, sensitive_keywords)
            and not _contains_any(name, self.keep_keywords)
        )

    def keeps_row(self, df: DataFrame) -> Column:
        """Build the row filter for ``df``, skipping any rule whose column is missing."""
        headers = {header_words(name): name for name in df.columns}
        predicate = lit(True)
        if "division" in headers:
            divisions = [
                name.lower()
                for name in self.include_divisions or self.exclude_divisions
            ]
            is_listed = is_true(lower(header(headers["division"])).isin(divisions))
            predicate &= is_listed if self.include_divisions else ~is_listed
        if "start date" in headers:
            predicate &= (
                as_date(df, headers["start date"], _START_DATE_FORMATS)
                >= self.min_start_date
            )
        return predicate


def sanitize(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return the rows and columns that the policy allows. Dropped columns are never read."""
    removed_cols = policy.removed_columns(df.columns)
    allowed_cols = [header(name) for name in df.columns if name not in removed_cols]
    start_date_cols = [
        name for name in df.columns if header_words(name) == "start date"
    ]
    parsed = coerce_dates(
        df.filter(policy.keeps_row(df)), start_date_cols, _START_DATE_FORMATS
    )
    return parsed.select(*allowed_cols)


def removal_report(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return one row with the columns ``sanitize`` drops and the row counts before and after."""
    return df.agg(
        lit("; ".join(policy.removed_columns(df.columns))).alias("removed_columns"),
        count("*").alias("original_rows"),
        count_if(policy.keeps_row(df)).alias("kept_rows"),
    )


def column_report(headers: Sequence[str], output_df: DataFrame) -> DataFrame:
    """Report whether each input column was ``removed`` and, if not, its non-null output count."""

    def build_column_stats(name: str) -> Column:
        is_retained = name in output_df.columns
        non_null_count = count(header(name)) if is_retained else lit(None).cast("long")
        return struct(
            lit(name).alias("column_name"),
            lit(not is_retained).alias("removed"),
            non_null_count.alias("written_values"),
        )

    column_stats = array(*map(build_column_stats, headers)).alias("entries")
    return output_df.agg(count("*"), column_stats).select(inline("entries"))


def _contains_any(name: str, keywords: Iterable[str]) -> bool:
    def normalize(text: str) -> str:
        return text.replace("_", " ").strip().lower()

    return any(
        keyword in normalize(name) for keyword in filter(None, map(normalize, keywords))
    )
