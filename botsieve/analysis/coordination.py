"""Detection of IPs in the same /16 network that violate the threshold in the same windows.

Two IPs are linked if they share at least ``least_shared`` offending windows. This is a set overlap
join, computed exactly with a prefix filter (Chaudhuri et al., "A Primitive Operator for Similarity
Joins in Data Cleaning", ICDE 2006): linked IPs still share a window after each excludes its
``least_shared - 1`` most frequent windows, so a one-off traffic spike yields no candidates.
IPs with few windows are joined on pairs of windows, which is a far more selective key.
A network has at most 65,536 IPs, which bounds the size of every window group and every ring.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.addresses import is_ipv4, leading_octets
from botsieve.operators.components import connected_components
from botsieve.operators.counting import window_counts
from botsieve.operators.detection import violates_threshold
from botsieve.operators.joins import lookup_join, tiled_join
from botsieve.rules import WINDOWED, Rule
from botsieve.session import materialize

_CROWD = ["network", "window"]
_SIGNATURE = ["network", "first", "second"]

# Takes rows and their join keys, and adds a ``passive`` flag to exclude rows from the probe side.
_RoleAssigner = Callable[[DataFrame, list[str]], DataFrame]

# Number of windows per IP, beyond ``least_shared``, used in the initial search for links.
_SPARE_WINDOWS = 2

# An IP with more offending windows than this has too many window pairs and is flagged ``busy``.
_FEW_WINDOWS = 16


def coordinated_pairs(
    events: DataFrame, least_shared: int = 3, rule: Rule = WINDOWED
) -> DataFrame:
    """Return each linked IP pair once, with its shared window count and Jaccard similarity."""
    bursts = materialize(_shared_offending_windows(events, least_shared, rule))
    singletons = bursts.withColumn("band", F.col("ip"))
    return _links_between_bands(singletons, least_shared, _mark_all_active).selectExpr(
        "a.ip AS ip_a",
        "b.ip AS ip_b",
        "shared_windows",
        "shared_windows / (a.offences + b.offences - shared_windows) AS overlap",
    )


def bot_rings(
    events: DataFrame, least_shared: int = 3, rule: Rule = WINDOWED
) -> DataFrame:
    """Return each linked IP with the minimum IP and size of its connected component (``ring``).

    A botnet of ``n`` IPs has up to ``n * n / 2`` links, so they are not enumerated. A cheap first
    pass groups IPs into clusters (``band``), and the second only searches for cross-cluster links.
    """
    bursts = materialize(_shared_offending_windows(events, least_shared, rule))
    components = connected_components(_links_by_top_windows(bursts, least_shared))
    clustered = bursts.join(components.toDF("ip", "band"), "ip", "left")
    clustered = materialize(clustered.withColumn("band", F.coalesce("band", "ip")))
    links = _links_between_bands(clustered, least_shared, _mark_largest_band_passive)
    cross_cluster_edges = materialize(links.select("a.ip", "b.ip"))
    if not cross_cluster_edges.isEmpty():
        components = connected_components(components.union(cross_cluster_edges))
    components = components.toDF("ip", "ring")
    sizes = materialize(components.groupBy("ring").agg(F.count("*").alias("ring_size")))
    return lookup_join(components, sizes, ["ring"], "inner").select(
        "ip", "ring", "ring_size"
    )


def _shared_offending_windows(
    events: DataFrame, least_shared: int, rule: Rule
) -> DataFrame:
    """Return the offending windows each IP shares within its network, ranked by IP count.

    Each row also has the IP's violation count (``offences``) and the windows excluded from its
    prefix (``aside``).
    """
    by_ip = Window.partitionBy("ip")
    excluded = F.collect_list(
        F.when(F.col("rank") < least_shared, F.col("window"))
    ).over(by_ip)
    return (
        window_counts(events, rule)
        # Nested so that the IPv4 check runs only on violations rather than on every event.
        .filter(F.when(violates_threshold(rule), is_ipv4("ip")))
        .select("ip", F.col("window_start").alias("window"))
        .withColumn("network", leading_octets("ip", 2))
        .withColumn("crowd", F.count("*").over(Window.partitionBy(*_CROWD)))
        .withColumn(
            "rank", F.row_number().over(by_ip.orderBy(F.desc("crowd"), "window"))
        )
        .withColumns(
            {"offences": F.count("*").over(by_ip), "aside": F.sort_array(excluded)}
        )
        .withColumn(
            "busy", F.col("offences") > (_FEW_WINDOWS if least_shared > 1 else 0)
        )
        .filter("crowd > 1")
    )


def _links_by_top_windows(bursts: DataFrame, least_shared: int) -> DataFrame:
    """Link IPs that share enough of their most frequent windows to the group's minimum IP."""
    top_k = least_shared + _SPARE_WINDOWS
    subsets = combinations(range(top_k), least_shared)
    signatures = F.array(
        *(F.array(*(F.get("windows", i) for i in subset)) for subset in subsets)
    )
    join_keys = ["network", "signature"]
    ip_signatures = materialize(
        bursts.filter(F.col("rank") <= top_k)
        .groupBy("ip", "network")
        .agg(F.sort_array(F.collect_list("window")).alias("windows"))
        .withColumn("signature", F.explode(signatures))
        .filter(F.col("signature")[least_shared - 1].isNotNull())
        .select("ip", *join_keys)
    )
    min_ips = materialize(
        ip_signatures.groupBy(*join_keys).agg(F.min("ip").alias("least"))
    )
    return lookup_join(ip_signatures, min_ips, join_keys, "inner").select("ip", "least")


def _mark_all_active(rows: DataFrame, crowd: list[str]) -> DataFrame:
    return rows.withColumn("passive", F.lit(False))


def _mark_largest_band_passive(rows: DataFrame, crowd: list[str]) -> DataFrame:
    """Mark the largest cluster per join key ``passive``: it can be matched but does not probe."""
    band_size = F.count("*").over(Window.partitionBy(*crowd, "band"))
    largest_band = (
        F.max(F.struct("band_size", "band")).over(Window.partitionBy(*crowd)).band
    )
    with_sizes = rows.repartition(*crowd).withColumn("band_size", band_size)
    return materialize(with_sizes.withColumn("passive", F.col("band") == largest_band))


def _links_between_bands(
    bursts: DataFrame, least_shared: int, roles: _RoleAssigner
) -> DataFrame:
    """Return ``(a, b, shared_windows)`` for linked IPs in different clusters (``band``)."""
    endpoints = [f"struct({side}.ip, {side}.offences) AS {side}" for side in "ab"]
    high_activity, low_activity = (
        find_links(bursts, least_shared, roles).selectExpr(*endpoints, "shared_windows")
        for find_links in (_high_activity_links, _low_activity_links)
    )
    return high_activity.union(low_activity)


def _low_activity_links(
    bursts: DataFrame, least_shared: int, roles: _RoleAssigner
) -> DataFrame:
    """Find links between low-activity IPs by joining on their two rarest shared windows."""
    rarest_first = F.sort_array(
        F.collect_list(F.struct("rank", "window")), asc=False
    ).window
    ip_struct = F.struct("ip", "offences", "windows", "band")
    signatures = materialize(
        bursts.filter("NOT busy")
        .groupBy("network", "ip", "offences", "band")
        .agg(rarest_first.alias("windows"))
        .filter(F.size("windows") >= least_shared)
        .selectExpr("*", "posexplode(windows) AS (i, first)")
        .selectExpr("*", "posexplode(windows) AS (j, second)")
        .filter(f"i < j AND j < size(windows) - {least_shared - 2}")
        .select(*_SIGNATURE, "band", ip_struct.alias("found"))
    )
    targets = roles(signatures, _SIGNATURE).select(*_SIGNATURE, "passive", "found")
    probes = targets.filter("NOT passive").selectExpr(*_SIGNATURE, "found AS seeker")
    return (
        tiled_join(probes, targets, _SIGNATURE)
        .filter("seeker.band != found.band AND (passive OR seeker.ip < found.ip)")
        .withColumn("shared", F.array_intersect("seeker.windows", "found.windows"))
        .filter(
            f"size(shared) >= {least_shared} AND slice(shared, 1, 2) = array(first, second)"
        )
        .selectExpr(
            "least(seeker, found) AS a",
            "greatest(seeker, found) AS b",
            "size(shared) AS shared_windows",
        )
    )


def _high_activity_links(
    bursts: DataFrame, least_shared: int, roles: _RoleAssigner
) -> DataFrame:
    """Find links that involve at least one high-activity (``busy``) IP.

    All non-passive IPs probe for busy IPs. The busy ones also probe for passive low-activity IPs.
    """
    ip_struct = F.struct("ip", "offences", "aside", "band", "busy")
    prefix = roles(bursts.filter(F.col("rank") >= least_shared), _CROWD)
    busy_key = F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("busy")))).alias(
        "sought"
    )
    probes = prefix.filter("NOT passive").select(
        *_CROWD, busy_key, ip_struct.alias("seeker")
    )
    targets = prefix.filter("busy OR passive").withColumn("sought", F.col("busy"))
    targets = targets.select(*_CROWD, "sought", "passive", ip_struct.alias("found"))
    candidates = (
        tiled_join(probes, targets, [*_CROWD, "sought"])
        .filter(
            "seeker.band != found.band AND (passive OR NOT seeker.busy OR seeker.ip < found.ip)"
        )
        .groupBy(
            F.least("seeker", "found").alias("a"),
            F.greatest("seeker", "found").alias("b"),
        )
        .agg(F.count("*").alias("met"))
    )
    # A window excluded from either prefix still counts if the other IP also has a violation in it.
    excluded_windows = """
        inline_outer(concat(
            transform(a.aside, w -> struct(b.ip AS ip, w AS window)),
            transform(array_except(b.aside, a.aside), w -> struct(a.ip AS ip, w AS window))))
    """
    return (
        candidates.selectExpr("a", "b", "met", excluded_windows)
        .join(bursts.select("ip", "window", "rank"), ["ip", "window"], "left")
        .groupBy("a", "b", "met")
        .agg((F.col("met") + F.count("rank")).alias("shared_windows"))
        .filter(F.col("shared_windows") >= least_shared)
    )
