"""Graph algorithms on memberships: two ``member`` values are neighbours if they share a ``link``.

Member pairs are never enumerated, since a link with n members would produce n * n of them. Each
iteration is materialized in the shared folder. A single link or component may hold a large share
of all members, so every join is either salted or, between materialized tables, relies on adaptive
skew-join handling.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    greatest,
    least,
    lit,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from touchpoint.operators.lineage import materialize
from touchpoint.operators.ranking import first_per_key, top_per_key
from touchpoint.operators.sizing import broadcast_if_small
from touchpoint.operators.skew import with_key_total
from touchpoint.parallel import run_concurrently

# Contracting a node connects every pair of its neighbours, so cap the degree of eligible nodes.
MAX_BRIDGED_NEIGHBOURS = 16


def connected_components(memberships: DataFrame) -> DataFrame:
    """Map each ``member`` to ``component``, its smallest connected member, where the two differ."""
    edges = with_key_total(memberships, ["link"], "member", "low", col("member"), F.min)
    return connected_components_from_edges(edges.select("member", "low"))


def connected_components_from_edges(pairs: DataFrame) -> DataFrame:
    """Like ``connected_components``, but for a two-column edge list.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations is logarithmic in path length.
    """
    endpoints = greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias(
        "low"
    )
    edges = materialize(pairs.select(*endpoints).filter("high <> low").distinct())
    while True:
        parents = materialize(_find_parents(edges))
        if parents.filter("is_inner").isEmpty():
            return edges.selectExpr("high AS member", "low AS component")
        edges = materialize(_small_star(_large_star(edges, parents)))


def _find_parents(edges: DataFrame) -> DataFrame:
    """For each node with smaller neighbours, return the smallest and whether its own degree > 1."""
    nodes = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)").groupBy(
        "node"
    )
    return nodes.agg(
        F.min("lower").alias("parent"), (F.count("*") > 1).alias("is_inner")
    ).dropna()


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's parent, if it has one."""
    joined = edges.join(broadcast_if_small(parents), col("low") == col("node"), "left")
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(broadcast_if_small(min_neighbours), "high")
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def propagate_nearest_labels(memberships: DataFrame) -> DataFrame:
    """Assign each unlabelled member the smallest ``label`` among its nearest labelled members.

    Returns ``member``, ``label`` and ``hops``, omitting members with no reachable label.

    Members and links form a bipartite graph. Each iteration sends every node's best label to its
    neighbours, until no node improves. It also contracts a subset of the low-degree nodes, adding
    distance-preserving shortcuts. Labels propagate along these too, so the number of iterations
    is logarithmic in path length.
    """
    member, link = (concat(lit(kind[0]), kind) for kind in ("member", "link"))
    unlabelled = memberships.filter("label IS NULL")
    arcs = unlabelled.select(
        stack(lit(2), member, link, link, member).alias("node", "neighbour")
    )
    arcs = arcs.withColumns({"length": lit(1), "is_open": lit(True)})
    candidates = memberships.filter("label IS NOT NULL").select(
        link.alias("node"), _label_candidate(lit(1))
    )
    best = _select_best_candidates(candidates.withColumn("is_new", lit(True)))
    for iteration in count():
        writes = (partial(materialize, df) for df in (best, _bridged(arcs, iteration)))
        best, arcs = run_concurrently(memberships.sparkSession, *writes)
        frontier = best.filter("is_new").select("node", "offer.*")
        if frontier.isEmpty():
            break
        next_candidate = _label_candidate(col("distance") + col("length"))
        candidates = arcs.join(frontier, "node").select(
            "neighbour", next_candidate, lit(True)
        )
        best = _select_best_candidates(
            best.withColumn("is_new", lit(False)).union(candidates)
        )
    return best.filter(col("node").startswith("m")).selectExpr(
        "substr(node, 2) AS member", "offer.label", "int(offer.distance div 2) AS hops"
    )


def _label_candidate(distance: Column) -> Column:
    return struct(distance.alias("distance"), "label").alias("offer")


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    return first_per_key(candidates, ["node"], ["offer", "is_new"])


def _bridged(arcs: DataFrame, seed: int) -> DataFrame:
    """Contract an independent set of nodes: close their arcs and add shortcuts that bypass them."""
    open_arcs = arcs.filter("is_open")
    capped = top_per_key(
        open_arcs, ["node"], ["neighbour"], MAX_BRIDGED_NEIGHBOURS + 1, "place"
    )
    nodes = capped.groupBy("node").agg(
        collect_list(struct("neighbour", "length")).alias("ends")
    )

    def hash_node(node: Column) -> Column:
        return xxhash64(lit(seed), node)

    is_local_min = forall(
        "ends", lambda arc: hash_node(col("node")) < hash_node(arc["neighbour"])
    )
    selected = nodes.filter((size("ends") <= MAX_BRIDGED_NEIGHBOURS) & is_local_min)
    pairs = selected.withColumn("one", explode("ends")).withColumn(
        "other", explode("ends")
    )
    arc_updates = pairs.selectExpr("""stack(3,
        one.neighbour, other.neighbour, one.length + other.length, true,
        node, one.neighbour, one.length, false,
        one.neighbour, node, one.length, false)""")
    merged = (
        arcs.union(arc_updates).filter("node <> neighbour").groupBy("node", "neighbour")
    )
    return merged.agg(
        F.min("length").alias("length"), bool_and("is_open").alias("is_open")
    )
