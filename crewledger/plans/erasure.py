"""Identify rows that belong to employees who left before the retention period.

Rows are matched by user id, employee number and email, never by name. Numbers can be reused and
emails shared, so a row that matches both a leaver and a retained user is marked as disputed
rather than erased, unless it has the leaver's user id.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    btrim,
    col,
    count,
    create_map,
    explode,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.types import LongType

from crewledger.functions.casts import exact_cast
from crewledger.functions.columns import header, is_true
from crewledger.operators.headers import MissingColumnsError, find_headers
from crewledger.operators.joins import lookup_join, compute_salts_across_columns
from crewledger.operators.skew import compute_salts
from crewledger.rules import SHARED_EMPLOYEE_NUMBER
from crewledger.sources.schemas import HEADER_ALIASES

FATE, ROWS = "_fate", "_rows"
ERASED = "erased"
DISPUTED = "disputed"
KEPT = "kept"

# Source column headers for each kind of identifier, in order of preference.
_IDENTIFIERS = {
    "user": ("user id", "id"),
    "number": ("employee number",),
    "email": HEADER_ALIASES["staff_users"]["email"],
}
_OWNER_FLAGS = ("of_leaver", "of_other")


def resolve_identifier_owners(
    users: DataFrame, status: DataFrame, retention_cutoff: date
) -> DataFrame:
    """Flag whether each identifier (``kind``, ``value``) belongs to a leaver, another user or both."""
    is_leaver = is_true(col("termination_date") < retention_cutoff)
    identifiers = _identifiers(users, "staff_users")
    identifier_map = create_map(
        *(part for kind, value in identifiers.items() for part in (lit(kind), value))
    )
    return (
        lookup_join(users, status.withColumnRenamed("user_id", "id"), ["id"])
        .select(explode(identifier_map).alias("kind", "value"), "termination_date")
        .dropna(subset=["value"])
        .groupBy("kind", "value")
        .agg(
            bool_or(is_leaver).alias("of_leaver"), bool_or(~is_leaver).alias("of_other")
        )
    )


def with_erasure_action(df: DataFrame, owners: DataFrame, table: str) -> DataFrame:
    """Add the erasure action column (``FATE``), using the output of ``resolve_identifier_owners``.

    A row with a leaver's user id is marked for erasure. So is a row with a leaver's number or email,
    unless any of its identifiers also belongs to someone else: then it is disputed and retained.

    Raises:
        MissingColumnsError: The table has no identifier columns.
    """
    identifiers = _identifiers(df, table)
    keyed_df = df.withColumns(
        {f"_{kind}": value for kind, value in identifiers.items()}
    )
    salts = compute_salts_across_columns(keyed_df, [f"_{kind}" for kind in identifiers])
    for kind in identifiers:
        owner_flags = owners.filter(col("kind") == kind).select(
            "value", struct(*_OWNER_FLAGS)
        )
        keyed_df = lookup_join(
            keyed_df,
            owner_flags.toDF(f"_{kind}", f"_{kind}_is"),
            [f"_{kind}"],
            salts=salts,
        )

    def any_identifier_has(flag: str, kinds: Collection[str] = identifiers) -> Column:
        flags = [col(f"_{kind}_is")[flag] for kind in identifiers if kind in kinds]
        return is_true(array_contains(array(lit(False), *flags), True))

    action = (
        when(any_identifier_has("of_leaver", kinds=["user"]), ERASED)
        .when(
            any_identifier_has("of_leaver"),
            when(any_identifier_has("of_other"), DISPUTED).otherwise(ERASED),
        )
        .otherwise(KEPT)
    )
    return keyed_df.select(*map(header, df.columns), action.alias(FATE))


def resolve_erasure_actions(df: DataFrame, owners: DataFrame, table: str) -> DataFrame:
    """Return the erasure action for each identity (distinct combination of identifiers) in a table.

    ``ROWS`` holds each identity's row count. All of its rows get the same action, so only the
    identifier columns need to be read.
    """
    identity_counts = df.groupBy(*_identifier_columns(df).values()).agg(
        count("*").alias(ROWS)
    )
    return with_erasure_action(identity_counts, owners, table)


def compute_identity_salts(actions: DataFrame) -> dict[int, int]:
    """Compute salts for skewed identities from the output of ``resolve_erasure_actions``."""
    key_columns = _identifier_columns(actions)
    return compute_salts(actions.withColumns(key_columns), list(key_columns), col(ROWS))


def match_identities(
    df: DataFrame, identities: DataFrame, how: str, salts: Mapping[int, int]
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows that match the given identities."""
    key_columns = _identifier_columns(df)
    join_keys = list(key_columns)
    lookup_df = identities.withColumns(key_columns).select(*key_columns)
    filtered_df = lookup_join(
        df.withColumns(key_columns),
        lookup_df,
        join_keys,
        how,
        null_safe=join_keys,
        salts=salts,
    )
    return filtered_df.select(*map(header, df.columns))


def _identifier_columns(df: DataFrame) -> dict[str, Column]:
    """Map join key names to the table's raw identifier columns."""
    headers_by_kind = find_headers(df.columns, _IDENTIFIERS)
    return {f"_{kind}": header(name) for kind, name in headers_by_kind.items()}


def _identifiers(df: DataFrame, table: str) -> dict[str, Column]:
    """Return a table's identifiers as normalized strings; null if blank, invalid or a placeholder."""
    identifiers = {}
    for kind, name in find_headers(df.columns, _IDENTIFIERS).items():
        column = header(name)
        if kind == "user":
            column = exact_cast(column, df.schema[name].dataType, LongType(), ())
        value = lower(btrim(column.cast("string"), lit(" \t")))
        identifiers[kind] = when(~value.isin("", SHARED_EMPLOYEE_NUMBER.lower()), value)
    if not identifiers:
        raise MissingColumnsError(["user_id, employee_number or email"], table)
    return identifiers
