"""Erase stored data for employees who left before the retention cutoff."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crewledger.plans.erasure import (
    DISPUTED,
    ERASED,
    FATE,
    ROWS,
    resolve_identifier_owners,
    resolve_erasure_actions,
    compute_identity_salts,
    match_identities,
)
from crewledger.session import run_concurrently, create_small_dataframe
from crewledger.sources.csv_files import find_csv_exports
from crewledger.sources.filesystem import join_path, list_names, escape_glob
from crewledger.sources.tables import (
    output_folder,
    publish_all,
    read_as_stored,
    read_tables,
)
from crewledger.sources.workspace import cleans_up

PERSONAL_TABLES = (
    "staff_users",
    "account_status",
    "bookings",
    "comp_history",
    "title_history",
    "org_assignments",
    "org_snapshot",
    "leave_records",
    "leave_additions",
)
_REPORT_SCHEMA = """
    table_name string, original_rows bigint, erased_rows bigint, kept_rows bigint,
    disputed_rows bigint
"""


@cleans_up
def leaver_data_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    left_before: date = date(2024, 7, 1),
    tables: Sequence[str] = PERSONAL_TABLES,
) -> DataFrame:
    """Publish the PII tables, excluding employees who left before the retention cutoff.

    Writes each table, its ``<table>_disputed`` rows for review, and an ``erasure_report`` of row
    counts, which is also returned. All outputs are committed atomically, so an interrupted run is
    safe to retry. Erased rows are never written to the output or to temporary storage. The input
    is not modified: point consumers at the output, then decommission the old location.

    Raises:
        FileExistsError: Any version of the output already contains rows that must be erased.
    """
    folder = output_folder(spark, output)
    cache_stack = ExitStack()
    users_df, status_df = read_tables(spark, data_dir, "staff_users", "account_status")

    def cache_lookup(lookup_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Eagerly cache a lookup so Spark knows its size and can broadcast it if it is small."""
        # AQE does not coalesce cached partitions, however small they are.
        lookup_df = lookup_df.coalesce(
            max(source_df.rdd.getNumPartitions(), 1)
        ).persist()
        cache_stack.callback(lookup_df.unpersist, blocking=True)
        lookup_df.count()
        return lookup_df

    def plan_erasure(name: str) -> tuple[dict[str, DataFrame], tuple]:
        _verify_erasure(spark, folder, name, owners)
        df = read_as_stored(spark, data_dir, name)
        actions_df = cache_lookup(resolve_erasure_actions(df, owners, name), df)
        counts = dict(actions_df.groupBy(FATE).agg(F.sum(ROWS)).collect())
        salts = compute_identity_salts(actions_df)

        def join_identities(action: str, how: str) -> DataFrame:
            identities_df = cache_lookup(actions_df.filter(col(FATE) == action), df)
            return match_identities(df, identities_df, how, salts)

        total = sum(counts.values())
        erased = counts.get(ERASED, 0)
        disputed = counts.get(DISPUTED, 0)
        outputs = {
            name: join_identities(ERASED, "left_anti") if erased else df,
            f"{name}_disputed": (
                join_identities(DISPUTED, "left_semi") if disputed else df.limit(0)
            ),
        }
        return outputs, (name, total, erased, total - erased, disputed)

    with cache_stack:
        owners = cache_lookup(
            resolve_identifier_owners(users_df, status_df, left_before), users_df
        )
        table_outputs, report_rows = zip(*run_concurrently(spark, plan_erasure, tables))
        results = {
            "erasure_report": create_small_dataframe(spark, report_rows, _REPORT_SCHEMA)
        }
        for outputs in table_outputs:
            results |= outputs
        return publish_all(spark, results, folder)[0]


def _verify_erasure(
    spark: SparkSession, folder: str, name: str, owners: DataFrame
) -> None:
    """Raise if any output file of the table, committed or not, may contain rows to be erased."""
    existing_names = {name, f"{name}.parquet"} & set(list_names(spark, folder))
    has_csv_export = name in find_csv_exports(spark, folder)
    if existing_names == {name} and not has_csv_export:
        path = escape_glob(join_path(folder, name))
        reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        if not reader.text(path).inputFiles():
            return
        actions_df = resolve_erasure_actions(reader.parquet(path), owners, name)
        if actions_df.filter(col(FATE) == ERASED).isEmpty():
            return
    if existing_names or has_csv_export:
        raise FileExistsError(
            f"{folder} would keep leavers' rows of {name}; choose a new output"
        )
