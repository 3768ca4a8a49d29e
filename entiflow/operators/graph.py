"""Hierarchy analysis over the relationship edges.

Paths are enumerated from root entities (those that are nobody's child) down
the edges, at most ``MAX_DEPTH`` levels deep, one equi-join per level. A path
whose next entity is already on it is kept as a *cycle* row and not extended.

Repeated edges between the same two entities repeat the rows below them. Rather
than carrying every copy through the joins, each distinct path carries its
multiplicity ``mult`` (the product of the edge multiplicities along it); the
copies are expanded only in the final output, numbered by ``occurrence``. This
keeps the per-level shuffle proportional to the distinct paths.

The per-path figures are correlated subqueries in their plain form (rows whose
entity lies on my path). They are carried down the paths instead: a first walk
totals the graph rows of each entity, and a second one adds the totals of the
next entity at every step. So no path is taken apart, sorted or grouped, and only
rows that lead further are shuffled.

Each level is checkpointed into the session's checkpoint folder, which cuts the
lineage, so a lost executor recomputes one level, not the whole recursion.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.attributes import as_number, key_exists, parse_attributes
from ..session import discard, materialize

MAX_DEPTH = 5


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df, "graph")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of the undirected ``edges`` (src, dst); component = smallest id.

    Min-label propagation with pointer jumping. Each vertex starts with the
    smallest id among itself and its neighbours; every round it takes the
    smallest label of its neighbours, then the label of its label, which
    halves the distance to the smallest id of long chains. Labels only shrink
    and stay inside the component, so the loop stops when a round changes
    none, and then every vertex holds its component's smallest id. Each round
    is a join and a partial min aggregate; its result is checkpointed, so
    lineage stays one round deep. There is no cap on the number of rounds.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = _checkpoint(both.filter(F.col("src") != F.col("dst")).distinct())
    labels = _checkpoint(und.groupBy("src").agg(F.min("dst").alias("m"))
                         .select(F.col("src").alias("id"), F.least("src", "m").alias("label")))
    while True:
        nb = (und.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nb_label")), "dst")
              .groupBy(F.col("src").alias("id")).agg(F.min("nb_label").alias("nb_label")))
        step = labels.join(nb, "id").select("id", F.least("label", "nb_label").alias("label"))
        hop = step.select(F.col("id").alias("label"), F.col("label").alias("hop_label"))
        new = _checkpoint(step.join(hop, "label").select("id", F.least("label", "hop_label").alias("label")))
        changed = (new.join(labels.select("id", F.col("label").alias("old")), "id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        discard(labels)
        labels = new
        if changed == 0:
            discard(und)
            return labels.select("id", F.col("label").alias("component"))


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n positions the smallest position that it is linked with, over any number of links."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        np.minimum.at(new, label, new.copy())
        new = new[new]
        if (new == label).all():
            return label
        label = new


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """(parent, child, n): how many edge rows join the two entities, all types and validity."""
    return (edges.groupBy(F.col("parent_entity_id").alias("parent"),
                          F.col("child_entity_id").alias("child"))
            .agg(F.count(F.lit(1)).alias("n")))


#: Children that one task joins with the paths to their parent; those of larger parents are dealt to several.
FAN = 1000


def dealt_links(edges: DataFrame) -> DataFrame:
    """``edge_multiplicity`` with the ``part`` of its parent that each link is in, and the number of ``parts`` of the child.

    ``parts`` is null for a child that leads nowhere.
    """
    links = _checkpoint(edge_multiplicity(edges))
    parts = links.groupBy("parent").agg(F.ceil(F.count("*") / FAN).cast("int").alias("parts"))
    return _checkpoint(links.join(parts, "parent").withColumn("part", F.pmod(F.xxhash64("child"), "parts").cast("int")).drop("parts")
                       .join(parts.withColumnRenamed("parent", "child"), "child", "left"))


def _onward(level: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of a level that lead further, with each of their links."""
    return (level.where(~F.col("cycle") & F.col("parts").isNotNull())
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumnRenamed("entity_id", "parent").drop("parts", "depth", "cycle")
            .join(links, ["parent", "part"]))


def graph_roots(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Entities that never appear as a child, with the number of edges they parent."""
    children = edges.select(F.col("child_entity_id").alias("entity_id"))
    out_degree = (edges.groupBy(F.col("parent_entity_id").alias("entity_id"))
                  .agg(F.count(F.lit(1)).alias("out_degree")))
    roots = entities.select("entity_id").join(children, "entity_id", "left_anti")
    return (roots.join(out_degree, "entity_id", "left")
            .select("entity_id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")))


def _start_rows(entities: DataFrame, edges: DataFrame, links: DataFrame, root: str | None) -> DataFrame:
    """The rows of depth 0: ``root`` when given, else every root entity."""
    start = graph_roots(entities, edges) if root is None else entities.where(F.col("entity_id") == F.lit(root))
    parts = links.groupBy(F.col("parent").alias("entity_id")).agg((F.max("part") + 1).alias("parts"))
    return start.select("entity_id").join(parts, "entity_id", "left").select(
        "entity_id", F.lit(0).alias("depth"), F.array("entity_id").alias("path"), F.lit(False).alias("cycle"),
        F.lit(1).cast("bigint").alias("mult"), "parts")


def _path_levels(start: DataFrame, links: DataFrame) -> list[DataFrame]:
    """The graph rows of each depth. The deepest ones lead no further, so they aren't stored."""
    levels = [_checkpoint(start)]
    for depth in range(1, MAX_DEPTH + 1):
        level = _onward(levels[-1], links).select(
            F.col("child").alias("entity_id"),
            F.lit(depth).alias("depth"),
            F.array_append("path", F.col("child")).alias("path"),
            F.array_contains("path", F.col("child")).alias("cycle"),
            (F.col("mult") * F.col("n")).alias("mult"),
            "parts",
        )
        levels.append(_checkpoint(level) if depth < MAX_DEPTH else level)
    return levels


def path_graph(entities: DataFrame, edges: DataFrame, root: str | None = None) -> DataFrame:
    """All distinct graph rows: (entity_id, depth, path, cycle, mult).

    Start rows are ``root`` when given, else every root entity. A row extends
    along each distinct edge while it is no cycle and shallower than the depth
    limit; ``mult`` counts the identical rows that repeated edges produce.
    """
    links = dealt_links(edges)
    return reduce(DataFrame.unionByName, _path_levels(_start_rows(entities, edges, links, root), links)).drop("parts")


def expand_occurrences(df: DataFrame) -> DataFrame:
    """One row per copy of a graph row, numbered 1..mult."""
    return df.withColumn("occurrence", F.explode(F.sequence(F.lit(1), F.col("mult").cast("int"))))


def graph_paths(entities: DataFrame, edges: DataFrame) -> DataFrame:
    g = path_graph(entities, edges)
    return expand_occurrences(g).select("entity_id", "depth", "path", "cycle", "occurrence")


def _deeper(depth: int) -> str:
    return f"deeper_than_{depth}"


def _entity_totals(levels: list[DataFrame], entities: DataFrame) -> DataFrame:
    """What each entity of the graph adds to the figures of a path that it lies on, and its own flags."""
    counts = reduce(DataFrame.unionByName, [lv.groupBy("entity_id", "depth").agg(F.sum("mult").alias("rows")) for lv in levels])
    totals = counts.groupBy("entity_id").agg(F.sum("rows").alias("rows"), *[
        F.sum(F.when(F.col("depth") > d, F.col("rows")).otherwise(0)).alias(_deeper(d)) for d in range(MAX_DEPTH)])
    own = entities.select("entity_id", as_number(parse_attributes()["revenue"]).alias("revenue"),
                          key_exists("acquisitions").alias("has_acquisitions"), key_exists("subsidiaries").alias("has_subsidiaries"))
    return totals.join(own, "entity_id", "left").select(
        "entity_id", *[_deeper(d) for d in range(MAX_DEPTH)], (F.col("revenue") * F.col("rows")).alias("revenue"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_acquisitions", "has_subsidiaries")])


def path_figures(entities: DataFrame, edges: DataFrame, root: str | None = None) -> DataFrame:
    """All distinct non-cycle graph rows with ``downstream_count``, ``total_hierarchy_revenue`` and the flags of their entity.

    downstream_count counts graph rows (copies included) deeper than the path's
    row whose entity lies on the path; total_hierarchy_revenue sums the revenue
    of every graph row whose entity lies on the path.
    """
    links = dealt_links(edges)
    levels = _path_levels(_start_rows(entities, edges, links, root), links)
    totals = _checkpoint(_entity_totals(levels, entities))
    described = _checkpoint(links.join(totals.select(F.col("entity_id").alias("child"), *[
        F.col(c).alias(f"child_{c}") for c in totals.columns if c != "entity_id"]), "child"))
    flags = ["has_acquisitions", "has_subsidiaries"]
    level = _checkpoint(levels[0].join(totals, "entity_id"))
    for done in levels[:-1]:
        discard(done)
    out = []
    for depth in range(MAX_DEPTH + 1):
        if depth:
            revenue, added = F.col("revenue"), F.col("child_revenue")
            level = _onward(level, described).where(~F.array_contains("path", F.col("child"))).select(
                F.col("child").alias("entity_id"), F.lit(depth).alias("depth"), F.array_append("path", F.col("child")).alias("path"),
                F.lit(False).alias("cycle"), (F.col("mult") * F.col("n")).alias("mult"), "parts",
                *[(F.col(_deeper(d)) + F.col(f"child_{_deeper(d)}")).alias(_deeper(d)) for d in range(depth, MAX_DEPTH)],
                F.coalesce(revenue + added, revenue, added).alias("revenue"), *[F.col(f"child_{c}").alias(c) for c in flags])
            level = _checkpoint(level) if depth < MAX_DEPTH else level
        # No row is deeper than those of the last level.
        deeper = F.col(_deeper(depth)) if depth < MAX_DEPTH else F.lit(0)
        out.append(level.select("entity_id", "depth", "path", "mult", deeper.cast("bigint").alias("downstream_count"),
                                F.col("revenue").alias("total_hierarchy_revenue"), *flags))
    return reduce(DataFrame.unionByName, out)


def path_recurrence_count(entities: DataFrame, edges: DataFrame) -> DataFrame:
    return expand_occurrences(path_figures(entities, edges)).select("path", "occurrence", "downstream_count")


def path_revenue_sum(entities: DataFrame, edges: DataFrame) -> DataFrame:
    return expand_occurrences(path_figures(entities, edges)).select("path", "occurrence", "total_hierarchy_revenue")


def relationship_network(entities: DataFrame, edges: DataFrame, root: str | None = None) -> DataFrame:
    """Hierarchy paths with relation type, impact class and recurrence figures.

    Cycle rows are not output but count in the figures. normalized_centrality
    divides by the largest downstream_count of the output: one scalar,
    aggregated on the cluster and read back as a literal (never a window over
    one task).
    """
    rows = path_figures(entities, edges, root)
    # Rows of the last level count nothing deeper, so they needn't be made for this.
    max_downstream = rows.where(F.col("depth") < MAX_DEPTH).agg(F.max("downstream_count")).first()[0]
    total = F.col("total_hierarchy_revenue")
    out = rows.select(
        "entity_id",
        F.col("depth").cast("int").alias("depth"),
        "path",
        "mult",
        F.when(F.col("depth") == 0, "Root").when(F.col("depth") == 1, "Direct Child")
        .otherwise("Indirect Child").alias("relationship_type"),
        F.size("path").cast("int").alias("path_length"),
        "downstream_count",
        "total_hierarchy_revenue",
        F.when(total > 10000000, "Strategic").when(total > 1000000, "Important")
        .otherwise("Standard").alias("business_impact"),
        (F.col("downstream_count") / F.nullif(F.lit(max_downstream).cast("bigint"), F.lit(0)))
        .cast("double").alias("normalized_centrality"),
        "has_acquisitions",
        "has_subsidiaries",
    )
    return expand_occurrences(out).select(
        "entity_id", "depth", "path", "occurrence", "relationship_type", "path_length",
        "downstream_count", "total_hierarchy_revenue", "business_impact",
        "normalized_centrality", "has_acquisitions", "has_subsidiaries")


#: What entities with more children than this lead to is found once, and shared by all that lead to them.
HUB = 1000


def _within_depth(start: DataFrame, links: DataFrame) -> DataFrame:
    """(source, node, dist): what the rows of ``start``, all one step apart, lead to over ``links`` within the depth limit.

    Each level joins the newly reached pairs with the links and keeps only pairs
    not reached before, so every pair appears once, at its shortest distance.
    """
    reached = frontier = _checkpoint(start.select(F.col("node").alias("source"), F.col("next").alias("node"), F.lit(1).alias("dist")))
    for dist in range(2, MAX_DEPTH + 1):
        step = (frontier.select("source", "node").join(links, "node")
                .select("source", F.col("next").alias("node"))
                .where(F.col("source") != F.col("node"))
                .distinct()
                .join(reached.select("source", "node"), ["source", "node"], "left_anti"))
        frontier = _checkpoint(step.withColumn("dist", F.lit(dist)))
        reached = reached.unionByName(frontier)
        if frontier.isEmpty():
            break
    return reached


def relationship_descendants(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct entities reachable from each parent within the depth limit.

    Searches run for all sources at once, but stop at hubs. Sources that meet the same hubs
    at the same distances share one set of what lies behind these. A source's own finds count
    only where that set lacks them or has them further away, and the source itself never counts.
    So the work doesn't grow with the entities above a hub times those below it.
    """
    links = _checkpoint(edges.where(F.col("parent_entity_id") != F.col("child_entity_id"))
                        .select(F.col("parent_entity_id").alias("node"), F.col("child_entity_id").alias("next"))
                        .distinct())
    hubs = _checkpoint(links.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > HUB).select("node"))
    plain = links.join(hubs, "node", "left_anti")
    found = _within_depth(plain, plain)
    at_hub = hubs.select(F.col("node").alias("source"), "node", F.lit(0).alias("dist"))
    behind = _within_depth(links.join(hubs, "node", "left_semi"), links).unionByName(at_hub)
    met = _checkpoint(found.join(hubs, "node", "left_semi").select("source", "node", "dist").unionByName(at_hub)
                      .groupBy("source").agg(F.array_sort(F.collect_list(F.struct("dist", "node"))).alias("hubs")))
    shared = _checkpoint(met.select("hubs").distinct().withColumn("hub", F.explode("hubs"))
                         .select("hubs", F.col("hub.node").alias("source"), F.col("hub.dist").alias("before"))
                         .join(behind, "source").where(F.col("before") + F.col("dist") <= MAX_DEPTH)
                         .groupBy("hubs", "node").agg(F.min(F.col("before") + F.col("dist")).alias("shared_dist")))
    revenue = entities.select(F.col("entity_id").alias("node"), as_number(parse_attributes()["revenue"]).alias("revenue"))

    def figures(within: list[Column], value: Column, sign: Column) -> list[Column]:
        return [*[F.sum(w).alias(f"n_{d}") for d, w in enumerate(within, 1)],
                F.sum(value).alias("revenue"), F.sum(F.when(value.isNotNull(), sign).otherwise(0)).alias("known")]

    depths = range(1, MAX_DEPTH + 1)
    of_hubs = shared.join(revenue, "node", "left").groupBy("hubs").agg(
        *figures([(F.col("shared_dist") <= d).cast("int") for d in depths], F.col("revenue"), F.lit(1)))
    # A source that hubs lead back to is taken out of their set again.
    own = (found.join(met, "source", "left").unionByName(met.select("source", F.col("source").alias("node"), F.lit(0).alias("dist"), "hubs"))
           .join(shared, ["hubs", "node"], "left").join(revenue, "node", "left"))
    itself, there = F.col("dist") == 0, F.col("shared_dist").isNotNull()
    added = own.groupBy("source").agg(F.first("hubs").alias("hubs"), *figures(
        [F.when(itself, -F.coalesce(F.col("shared_dist") <= d, F.lit(False)).cast("int"))
         .otherwise(((F.col("dist") <= d) & ~F.coalesce(F.col("shared_dist") <= d, F.lit(False))).cast("int")) for d in depths],
        F.when(itself & there, -F.col("revenue")).when(~itself & ~there, F.col("revenue")), F.when(itself, -1).otherwise(1)))

    def total(name: str) -> Column:
        return F.coalesce(added[name], F.lit(0)) + F.coalesce(of_hubs[name], F.lit(0))

    count = total(f"n_{MAX_DEPTH}")
    return added.join(of_hubs, "hubs", "left").select(
        F.col("source").alias("entity_id"), count.cast("bigint").alias("descendant_count"),
        F.when(total("known") > 0, total("revenue")).cast("double").alias("descendant_revenue"),
        sum(((total(f"n_{d}") < count).cast("int") for d in depths), F.lit(1)).cast("int").alias("max_depth"))


# Reference SQL (DuckDB): the recursive and correlated forms, as written, over the same tables.
GRAPH_ROWS_SQL = """
WITH RECURSIVE g(entity_id, depth, path, cycle) AS (
  SELECT entity_id, 0, [entity_id], false FROM entities
  WHERE entity_id NOT IN (SELECT child_entity_id FROM entity_relationships)
  UNION ALL
  SELECT r.child_entity_id, g.depth + 1, list_append(g.path, r.child_entity_id),
         list_contains(g.path, r.child_entity_id)
  FROM g JOIN entity_relationships r ON r.parent_entity_id = g.entity_id
  WHERE NOT g.cycle AND g.depth < 5
)
"""

_REVENUE_SQL = ("(SELECT entity_id, CASE WHEN regexp_full_match(trim(json_extract_string(attributes, '$.revenue')),"
                " '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
                " THEN TRY_CAST(trim(json_extract_string(attributes, '$.revenue')) AS DOUBLE) END AS revenue"
                " FROM entities)")

GRAPH_ROOTS_SQL = """
SELECT e.entity_id, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree
FROM entities e
LEFT JOIN (SELECT parent_entity_id, count(*) n FROM entity_relationships GROUP BY 1) o
  ON o.parent_entity_id = e.entity_id
WHERE e.entity_id NOT IN (SELECT child_entity_id FROM entity_relationships)
"""

GRAPH_PATHS_SQL = GRAPH_ROWS_SQL + """
SELECT entity_id, CAST(depth AS INT) AS depth, path, cycle,
       CAST(row_number() OVER (PARTITION BY path) AS INT) AS occurrence
FROM g
"""

PATH_FIGURES_SQL = GRAPH_ROWS_SQL + f""",
rev AS {_REVENUE_SQL},
gr AS (SELECT g.*, rev.revenue FROM g LEFT JOIN rev USING (entity_id)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY path) AS INT) AS occurrence FROM g WHERE NOT cycle)
SELECT r.entity_id, r.depth, r.path, r.occurrence,
  CAST((SELECT count(*) FROM g s WHERE list_contains(r.path, s.entity_id) AND s.depth > r.depth) AS BIGINT)
    AS downstream_count,
  CAST((SELECT sum(s.revenue) FROM gr s WHERE list_contains(r.path, s.entity_id)) AS DOUBLE)
    AS total_hierarchy_revenue
FROM r
"""

PATH_RECURRENCE_COUNT_SQL = (PATH_FIGURES_SQL.replace(
    "SELECT r.entity_id, r.depth, r.path, r.occurrence,", "SELECT r.path, r.occurrence,", 1)
    .replace(""",
  CAST((SELECT sum(s.revenue) FROM gr s WHERE list_contains(r.path, s.entity_id)) AS DOUBLE)
    AS total_hierarchy_revenue""", ""))

PATH_REVENUE_SUM_SQL = (PATH_FIGURES_SQL.replace(
    "SELECT r.entity_id, r.depth, r.path, r.occurrence,", "SELECT r.path, r.occurrence,", 1)
    .replace("""
  CAST((SELECT count(*) FROM g s WHERE list_contains(r.path, s.entity_id) AND s.depth > r.depth) AS BIGINT)
    AS downstream_count,""", ""))

RELATIONSHIP_NETWORK_SQL = f"""
WITH f AS ({PATH_FIGURES_SQL}),
m AS (SELECT max(downstream_count) AS mx FROM f)
SELECT f.entity_id, f.depth, f.path, f.occurrence,
  CASE WHEN f.depth = 0 THEN 'Root' WHEN f.depth = 1 THEN 'Direct Child' ELSE 'Indirect Child' END
    AS relationship_type,
  CAST(len(f.path) AS INT) AS path_length,
  f.downstream_count, f.total_hierarchy_revenue,
  CASE WHEN f.total_hierarchy_revenue > 10000000 THEN 'Strategic'
       WHEN f.total_hierarchy_revenue > 1000000 THEN 'Important' ELSE 'Standard' END AS business_impact,
  CAST(f.downstream_count AS DOUBLE) / nullif(m.mx, 0) AS normalized_centrality,
  coalesce(json_exists(e.attributes, '$.acquisitions'), false) AS has_acquisitions,
  coalesce(json_exists(e.attributes, '$.subsidiaries'), false) AS has_subsidiaries
FROM f CROSS JOIN m LEFT JOIN entities e ON e.entity_id = f.entity_id
"""

RELATIONSHIP_DESCENDANTS_SQL = f"""
WITH RECURSIVE l AS (
  SELECT DISTINCT parent_entity_id AS node, child_entity_id AS nxt FROM entity_relationships
  WHERE parent_entity_id <> child_entity_id
),
walk(source, node, dist) AS (
  SELECT node, nxt, 1 FROM l
  UNION
  SELECT w.source, l.nxt, w.dist + 1 FROM walk w JOIN l ON l.node = w.node WHERE w.dist < 5
),
best AS (SELECT source, node, min(dist) AS dist FROM walk WHERE source <> node GROUP BY 1, 2),
rev AS {_REVENUE_SQL}
SELECT b.source AS entity_id, CAST(count(*) AS BIGINT) AS descendant_count,
       CAST(sum(rev.revenue) AS DOUBLE) AS descendant_revenue, CAST(max(b.dist) AS INT) AS max_depth
FROM best b LEFT JOIN rev ON rev.entity_id = b.node
GROUP BY 1
"""
