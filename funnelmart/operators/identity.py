"""Identity resolution: merge the user ids that belong to one person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    when,
)

from funnelmart.functions.columns import ascii_lower, blank_to_null
from funnelmart.operators.groups import with_group_aggregates
from funnelmart.operators.joins import lookup_join
from funnelmart.operators.skew import HotKeys
from funnelmart.session import materialize, write_scratch


def build_identity_edges(contacts: DataFrame) -> DataFrame:
    """Build ``(node, other)`` edges between users who share an email or a device.

    Each user is linked to the smallest user id with the same identifier, so a device shared by n
    users produces n - 1 edges rather than one per pair.
    """
    identifiers = array(
        concat(lit("email:"), ascii_lower(blank_to_null("email"))),
        concat(lit("device:"), blank_to_null("device_id")),
    )
    user_identifiers = contacts.filter(isnotnull("user_id")).select(
        col("user_id").alias("node"), explode(identifiers).alias("identifier")
    )
    user_identifiers = user_identifiers.filter(isnotnull("identifier"))
    edges = with_group_aggregates(
        user_identifiers, ["identifier"], {"other": F.min("node")}
    )
    return edges.filter(col("node") != col("other")).select("node", "other")


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Run one large-star/small-star iteration, flagging changed edges as ``moved``.

    Edges point from a larger ``node`` to a smaller ``other``. Each node reconnects first its larger
    neighbours, then its smaller ones, to the minimum node in its neighbourhood. Every input edge
    produces exactly one output edge, and connectivity is preserved.
    """
    node = col("node")
    other = col("other")
    smallest = col("smallest")
    min_node_agg = {"smallest": F.min(least(node, other))}
    symmetric_edges = edges.select(
        stack(lit(2), node, other, other, node).alias("node", "other")
    )
    hot = HotKeys.measure(symmetric_edges, ["node"])
    large_star_edges = (
        with_group_aggregates(symmetric_edges, ["node"], min_node_agg, hot)
        .filter(other > node)
        .select(
            other.alias("node"),
            smallest.alias("other"),
            (smallest != node).alias("moved"),
        )
    )
    return with_group_aggregates(large_star_edges, ["node"], min_node_agg, hot).select(
        when(other == smallest, node).otherwise(other).alias("node"),
        smallest.alias("other"),
        (col("moved") | (other != smallest)).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another node with the ``smallest`` node in its component.

    Iterates until each component is a star centred on its smallest node. Each iteration roughly
    halves the length of a chain (the large-star and small-star steps of Kiveris et al., "Connected
    components in MapReduce and beyond", 2014).
    """
    node, other = col("node"), col("other")
    oriented_edges = edges.select(greatest(node, other), least(node, other)).toDF(
        "node", "other"
    )
    edges = materialize(
        oriented_edges.filter(node != other).distinct().withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize(_compress_paths(edges))
    members = explode(array(node, other)).alias("node")
    return edges.select(members, other.alias("smallest")).distinct()


def find_linked_users(contacts: DataFrame) -> DataFrame:
    """Map each linked user to a ``person_id``, the smallest user id in their component."""
    return connected_components(build_identity_edges(contacts)).toDF(
        "user_id", "person_id"
    )


def resolve_identities(contacts: DataFrame, conversions: DataFrame) -> DataFrame:
    """Map every user in either table to a ``person_id``. Unlinked users map to their own id."""
    users = contacts.select("user_id").union(conversions.select("user_id"))
    identity_map = with_group_aggregates(
        materialize(find_linked_users(contacts)),
        ["person_id"],
        {"person_users": count("*")},
    )
    return (
        users.filter(isnotnull("user_id"))
        .distinct()
        .join(identity_map, "user_id", "left")
        .select(
            "user_id",
            coalesce("person_id", "user_id").alias("person_id"),
            coalesce("person_users", lit(1)).alias("person_users"),
        )
    )


def remap_to_person_ids(
    events: DataFrame, contacts: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Replace each event's ``user_id`` with its resolved person id.

    Pass the known hot user ids as ``hot`` to skip skew detection.
    """
    identity_map = write_scratch(find_linked_users(contacts))
    resolved = lookup_join(events, identity_map, ["user_id"], "left", hot)
    return resolved.withColumn("user_id", coalesce("person_id", "user_id")).select(
        events.columns
    )
