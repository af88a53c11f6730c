"""Identity resolution for employee numbers and emails across the HR and time-booking systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    lower,
    when,
)

from crewledger.functions.text import employee_key, blank_to_null
from crewledger.operators.components import connected_components
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import compute_salts

# Employee numbers shared by many people, which cannot be used as identifiers.
PLACEHOLDER_NUMBERS = ("EMP-000000",)

_NUMBER, _EMAIL = "number:", "email:"


def person_identity_clusters(
    compensation: DataFrame,
    users: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_NUMBERS,
) -> DataFrame:
    """Cluster identifiers into connected components, linking those that appear in the same row.

    Each identifier gets its cluster's smallest identifier as ``person_key``, and the cluster's
    counts of numbers and emails. Large counts indicate reused numbers or shared mailboxes.
    """
    edges = _extract_identifier_pairs(
        compensation, "work_email", placeholders
    ).unionByName(_extract_identifier_pairs(users, "email", placeholders))
    nodes = edges.select(explode(array("a", "b")).alias("node")).dropna().distinct()
    components = connected_components(edges)
    members = lookup_join(nodes, components, ["node"]).select(
        col("node").alias("identifier"),
        coalesce("component", "node").alias("component"),
    )
    identifier = col("identifier")
    clusters = members.groupBy("component").agg(
        F.min(identifier).alias("person_key"),
        count_if(identifier.startswith(_NUMBER)).alias("cluster_numbers"),
        count_if(identifier.startswith(_EMAIL)).alias("cluster_emails"),
    )
    component_salts = compute_salts(components, ["component"])
    return lookup_join(
        members, clusters, ["component"], "inner", salts=component_salts
    ).drop("component")


def _extract_identifier_pairs(
    df: DataFrame, email_column: str, placeholders: Sequence[str]
) -> DataFrame:
    number = employee_key("employee_number")
    email = blank_to_null(lower(btrim(email_column, lit(" \t"))))
    return df.select(
        concat(lit(_NUMBER), when(~number.isin(list(placeholders)), number)).alias("a"),
        concat(lit(_EMAIL), email).alias("b"),
    )
