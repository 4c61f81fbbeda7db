"""Connected components, and addresses grouped by the scripts or credentials they share.

Components come from alternating star contractions.  The large star links every node's greater
neighbours to the least node it sees; the small star does the same for its lesser neighbours.
Paths shorten by about half each round, so the number of rounds grows with the logarithm of the
longest path, and the loop ends only when a round changes no link.  Each round's links are cut
from their lineage with ``checkpoint()`` in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeytrail.operators.techniques import recon_scripts
from honeytrail.sources.scratch import shared_folder


def _to_least(links: DataFrame) -> DataFrame:
    """Each link ``a, b`` with the least node that ``a`` is linked to, itself included."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def _star_round(links: DataFrame) -> DataFrame:
    """One large and one small star over links ``a > b``; the result again has ``a > b``."""
    both_ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _to_least(both_ways).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    small = _to_least(large)
    return (
        small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                       F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
        .select("link.*").filter("a > b").distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its least node.

    Links may repeat, point either way or lead from a node to itself; those with a NULL end are
    ignored.
    """
    shared_folder(edges.sparkSession)
    edges = edges.filter("a IS NOT NULL AND b IS NOT NULL")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = links.filter("a > b")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = _star_round(links).checkpoint()
    least = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(least, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def bipartite_components(links: DataFrame) -> DataFrame:
    """Component label (lowest node) of every node in a ``node, item`` link table.

    Nodes are connected when they share an item, transitively.  Each item links its nodes to the
    lowest of them, so the number of links stays that of the input.
    """
    lowest = links.groupBy("item").agg(F.min("node").alias("b"))
    return connected_components(links.join(lowest, "item").select(F.col("node").alias("a"), "b"))


def _address_scripts(sessions: DataFrame, commands: DataFrame, rules: DataFrame) -> DataFrame:
    scripts = recon_scripts(commands, rules).select("command")
    owners = sessions.filter(F.col("session_id").isNotNull() & F.col("src_ip").isNotNull()).select(
        "session_id", "src_ip"
    )
    ran = commands.filter(F.col("session_id").isNotNull()).join(scripts, "command", "left_semi")
    return ran.join(owners, "session_id").select(F.col("src_ip").alias("node"), F.col("command").alias("item")).distinct()


def campaign_components(sessions: DataFrame, commands: DataFrame, rules: DataFrame) -> DataFrame:
    """Addresses grouped by identical multi-stage scripts they ran, closed transitively."""
    return _summarise(_address_scripts(sessions, commands, rules), "scripts")


def credential_overlap_components(sessions: DataFrame, logins: DataFrame, max_ips: int = 5) -> DataFrame:
    """Addresses grouped by rare credential pairs (tried by 2 to ``max_ips`` addresses) they share."""
    owners = sessions.filter(F.col("session_id").isNotNull() & F.col("src_ip").isNotNull()).select(
        "session_id", "src_ip"
    )
    tried = (
        logins.filter(
            F.col("session_id").isNotNull() & F.col("username").isNotNull() & F.col("password").isNotNull()
        )
        .select("session_id", "username", "password")
        .distinct()
        .join(owners, "session_id")
        .select(F.col("src_ip").alias("node"), F.struct("username", "password").alias("item"))
        .distinct()
    )
    rare = tried.groupBy("item").agg(F.count(F.lit(1)).alias("ips")).filter(F.col("ips").between(2, max_ips))
    return _summarise(tried.join(rare.select("item"), "item", "left_semi"), "shared_pairs")


def _summarise(links: DataFrame, items_name: str) -> DataFrame:
    shared_folder(links.sparkSession)
    links = links.checkpoint()
    components = bipartite_components(links)
    per_component = (
        links.join(components, "node")
        .groupBy("component")
        .agg(F.count_distinct("node").alias("size"), F.count_distinct("item").alias(items_name))
    )
    return components.join(per_component, "component").select(
        F.col("node").alias("ip"), "component", "size", items_name
    )
