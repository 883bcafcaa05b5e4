"""Group complaints into cases by shared arrest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.text import strip_to_null
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.complaints.schema import ID
from tallyhouse.sources.scratch import materialize

PLACEHOLDER_ID = "UNASSIGNED"


def link_cases(complaints: DataFrame) -> DataFrame:
    """Return the ``case_id`` and the case's complaint and arrest counts for every complaint with an arrest.

    An arrest's complaints are linked to its lowest complaint id rather than pairwise, so each arrest adds
    one edge per complaint. Most arrests have a single complaint and are excluded from the graph.
    """
    ids = with_columns_evaluated_once(
        complaints.dropna(subset="arrest_id"),
        complaint_id=strip_to_null(ID),
        arrest=strip_to_null("arrest_id"),
    )
    pairs = (
        ids.select("complaint_id", "arrest")
        .dropna()
        .filter(col("complaint_id") != PLACEHOLDER_ID)
    )
    min_id = F.min("complaint_id")
    max_id = F.max("complaint_id")
    arrests = pairs.groupBy("arrest").agg(
        min_id.alias("first_id"), (min_id != max_id).alias("shared")
    )
    arrests = materialize(arrests, "arrests")
    edges = join_lookup(pairs, arrests.filter("shared"), ["arrest"])
    components = find_connected_components(edges, "complaint_id", "first_id")

    # Count each arrest once, under its lowest complaint id. All other complaints come from the components.
    arrest_counts = arrests.groupBy(col("first_id").alias("node")).count()
    case_members = arrest_counts.join(components, "node", "full_outer").selectExpr(
        "node AS complaint_id",
        "coalesce(root, node) AS case_id",
        "coalesce(count, 0) AS arrests",
    )
    case_members = materialize(case_members, "members")
    case_sizes = case_members.groupBy("case_id").agg(
        count("*").alias("case_complaints"), F.sum("arrests").alias("case_arrests")
    )
    multi_complaint_cases = materialize(
        case_sizes.filter("case_complaints > 1"), "cases"
    )
    return join_lookup(
        case_members, multi_complaint_cases, ["case_id"], "left"
    ).selectExpr(
        "complaint_id",
        "case_id",
        "coalesce(case_complaints, 1) AS case_complaints",
        "coalesce(case_arrests, arrests) AS case_arrests",
    )
