"""What entities reach over relationship edges, in any number of steps: groups in force by month, and loops.

Searches run for all entities at once, as joins of the edges with what was found last, and
stop when nothing new comes. Each round's result is written to the checkpoint folder, so a
lost executor recomputes one round. No depth, path or number of rounds is limited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import discard, materialize
from . import graph
from .graph import graph_roots
from .timeseries import monthly_readings

OWNERSHIP = ("subsidiary", "acquisition", "division")
#: Months in one bit mask.
MASK_MONTHS = 63


def _bit(place: str) -> Column:
    return F.expr(f"shiftleft(1L, {place})")


def ownership_in_force(edges: DataFrame, months: DataFrame) -> DataFrame:
    """(parent, child, era, mask): the months in which one entity owns another, as bits of one mask for each era.

    ``months`` has ``month_start``, ``era`` and ``place``; it has one row for each calendar month.
    """
    first = F.col("month_start").cast("timestamp")
    in_force = (F.col("effective_from") <= first) & (F.col("effective_to").isNull() | (F.col("effective_to") > first))
    owned = edges.filter(F.col("relationship_type").isin(*OWNERSHIP) & (F.col("parent_entity_id") != F.col("child_entity_id")))
    return (owned.join(F.broadcast(months), in_force)
            .groupBy(F.col("parent_entity_id").alias("parent"), F.col("child_entity_id").alias("child"), "era")
            .agg(F.bit_or(_bit("place")).alias("mask")))


def reached_in_force(links: DataFrame) -> DataFrame:
    """(parent, child, era, mask) for every entity that another reaches, with the months in which a way exists.

    The ways of all months are found in one search, because a mask of a way holds the months
    that all its edges share. Round n joins the pairs whose shortest way was found last with
    all pairs so far, which doubles the length of ways: a chain of 1000 takes ten rounds.
    """
    known = materialize(links.withColumn("fresh", F.col("mask")), "reached")
    while True:
        onward = known.select(F.col("parent").alias("child"), F.col("child").alias("next"), "era", F.col("mask").alias("onward"))
        longer = (known.filter("fresh != 0").join(onward, ["child", "era"])
                  .select("parent", F.col("next").alias("child"), "era", F.col("fresh").bitwiseAND(F.col("onward")).alias("found"),
                          F.lit(0).cast("long").alias("mask"))
                  .filter("found != 0 AND parent != child"))
        found = (longer.unionByName(known.select("parent", "child", "era", F.lit(0).cast("long").alias("found"), "mask"))
                 .groupBy("parent", "child", "era").agg(F.bit_or("found").alias("found"), F.bit_or("mask").alias("mask"))
                 .select("parent", "child", "era", F.col("found").bitwiseOR(F.col("mask")).alias("mask"),
                         F.col("found").bitwiseAND(F.bitwise_not("mask")).alias("fresh")))
        found = materialize(found, "reached")
        discard(known)
        known = found
        if known.filter("fresh != 0").isEmpty():
            return known.drop("fresh")


def _joined_ways(first: DataFrame, second: DataFrame) -> DataFrame:
    """The ways of ``first`` with those of ``second`` that go on from their ends, in the months that both have."""
    onward = second.select(F.col("parent").alias("child"), F.col("child").alias("next"), "era", F.col("mask").alias("onward"))
    return (first.join(onward, ["child", "era"])
            .select("parent", F.col("next").alias("child"), "era", F.col("mask").bitwiseAND(F.col("onward")).alias("mask"))
            .filter("mask != 0 AND parent != child"))


def _merged(ways: DataFrame) -> DataFrame:
    return ways.groupBy("parent", "child", "era").agg(F.bit_or("mask").alias("mask"))


def _behind_hubs(links: DataFrame, hubs: DataFrame, plain: DataFrame) -> DataFrame:
    """All that ``hubs`` reach, themselves included. ``plain`` has what others reach without passing a hub."""
    direct = links.join(hubs, ["parent", "era"], "left_semi")
    near = materialize(_merged(direct.unionByName(_joined_ways(direct, plain))), "near")
    between = reached_in_force(near.join(hubs.withColumnRenamed("parent", "child"), ["child", "era"], "left_semi").select(near.columns))
    own = hubs.select("parent", F.col("parent").alias("child"), "era", F.lit(-1).cast("long").alias("mask"))
    return materialize(_merged(near.unionByName(_joined_ways(between, near)).unionByName(between).unionByName(own)), "behind")


def _by_month(members: DataFrame) -> DataFrame:
    """A row for each row of ``members`` and month of its mask, with the ``place`` of the month and the member's ``revenue`` in it."""
    return (members.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(MASK_MONTHS - 1))))
            .filter(F.col("mask").bitwiseAND(_bit("place")) != 0)
            .withColumn("revenue", F.col("by_place")[F.col("place")]).drop("by_place", "mask"))


def group_revenue(edges: DataFrame, series: DataFrame) -> DataFrame:
    """Revenue of each month over every corporate group: an entity and all it owns, directly or through others.

    A month's ownership is what is in force at its first instant. Every member counts once,
    whatever ways lead to it. Only months with a revenue reading and entities that own
    another one then have a row.

    Searches stop at hubs, which own very many. Owners that reach the same hubs in a month share
    the figures of all behind these, and members that are there too are taken off their own.
    So the work doesn't grow with the owners of a hub times its members.
    """
    readings = materialize(monthly_readings(series).select("entity_id", "month_start", "revenue"), "readings")
    order = F.row_number().over(Window.orderBy("month_start")) - 1  # one row for each calendar month
    months = readings.select("month_start").distinct().select(
        "month_start", F.floor(order / MASK_MONTHS).cast("int").alias("era"), (order % MASK_MONTHS).cast("int").alias("place"))
    links = materialize(ownership_in_force(edges, months), "ownership")
    hubs = materialize(links.groupBy("parent", "era").agg(F.count("*").alias("n")).filter(F.col("n") > graph.HUB).drop("n"), "hubs")
    owners = (links.groupBy("parent", "era").agg(F.bit_or("mask").alias("mask"))
              .select("parent", F.col("parent").alias("child"), "era", "mask"))
    plain = reached_in_force(links.join(hubs, ["parent", "era"], "left_anti").select(links.columns))
    members = plain.unionByName(owners)

    # The hubs that an owner reaches in each month, and all that lies behind each such set of hubs.
    met = materialize(members.join(hubs.withColumnRenamed("parent", "child"), ["child", "era"], "left_semi")
                      .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(MASK_MONTHS - 1))))
                      .filter(F.col("mask").bitwiseAND(_bit("place")) != 0)
                      .groupBy("parent", "era", "place").agg(F.array_sort(F.collect_set("child")).alias("hubs")), "met")
    shared = materialize(met.groupBy("hubs", "era").agg(F.bit_or(_bit("place")).alias("months")).withColumn("parent", F.explode("hubs"))
                         .join(_behind_hubs(links, hubs, plain), ["parent", "era"])
                         .groupBy("hubs", "era", "child").agg(F.bit_or(F.col("mask").bitwiseAND(F.col("months"))).alias("mask"))
                         .filter("mask != 0"), "shared")
    twice = (members.join(met.groupBy("parent", "era", "hubs").agg(F.bit_or(_bit("place")).alias("months")), ["parent", "era"])
             .join(shared.withColumnRenamed("mask", "there"), ["hubs", "era", "child"])
             .select("parent", "child", "era", F.col("mask").bitwiseAND(F.col("months")).bitwiseAND(F.col("there")).alias("mask")))

    # A member brings its readings of an era as one short list, so that pairs are joined once, not once a month.
    reported = (readings.join(F.broadcast(months), "month_start")
                .groupBy(F.col("entity_id").alias("child"), "era")
                .agg(F.map_from_entries(F.collect_list(F.struct("place", "revenue"))).alias("by_place")))
    signed = members.withColumn("sign", F.lit(1)).unionByName(twice.withColumn("sign", F.lit(-1)))
    revenue, off = F.col("revenue"), F.col("sign") < 0
    # Members go to their owner before they are taken apart by month, as that makes many rows of each.
    gathered = (signed.join(reported, ["child", "era"], "left").withColumn("own", (F.col("parent") == F.col("child")) & ~off)
                .drop("child").repartition("parent", "era"))
    groups = _by_month(gathered).groupBy("parent", "era", "place").agg(
        F.sum("sign").alias("members"), F.sum(F.when(revenue.isNotNull(), F.col("sign"))).alias("reporting"),
        F.sum(F.when(off, -revenue).otherwise(revenue)).alias("total"),
        F.max(F.when(F.col("own"), revenue)).alias("own_revenue"))
    of_hubs = _by_month(shared.join(reported, ["child", "era"], "left")).groupBy("hubs", "era", "place").agg(
        F.count("*").alias("hub_members"), F.count("revenue").alias("hub_reporting"), F.sum("revenue").alias("hub_total"))

    def both(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"hub_{name}", F.lit(0))

    return (groups.join(met.join(of_hubs, ["hubs", "era", "place"]), ["parent", "era", "place"], "left")
            .join(F.broadcast(months), ["era", "place"]).select(
                "month_start", F.col("parent").alias("entity_id"), both("members").alias("member_count"), both("reporting").alias("reporting_count"),
                F.when(both("reporting") > 0, both("total")).cast("decimal(25,2)").alias("group_revenue"), "own_revenue"))


def _spread(start: DataFrame, links: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``id`` of all entities that the rows of ``start`` lead to over ``links`` (src, dst), themselves included."""
    step = 0
    known = materialize(start.select(*keys, "id").distinct().withColumn("step", F.lit(step)), "spread")
    while True:
        onward = known.filter(F.col("step") == step).join(links, F.col("id") == F.col("src"))
        step += 1
        found = materialize(known.unionByName(onward.select(*keys, F.col("dst").alias("id"), F.lit(step).alias("step")))
                            .groupBy(*keys, "id").agg(F.min("step").alias("step")), "spread")
        discard(known)
        known = found
        if known.filter(F.col("step") == step).isEmpty():
            return known.drop("step")


def _on_ways(links: DataFrame) -> DataFrame:
    """The links left when entities that no link enters, or none leaves, are taken away until there are none."""
    links = materialize(links.select("src", "dst"), "links")
    while True:
        passed = links.select(F.col("src").alias("id")).intersect(links.select(F.col("dst").alias("id")))
        kept = materialize(links.join(passed.select(F.col("id").alias("src")), "src", "left_semi")
                           .join(passed.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst"), "links")
        done = kept.count() == links.count()
        discard(links)
        links = kept
        if done:
            return links


def _smallest_leading(links: DataFrame) -> DataFrame:
    """(id, label): the smallest id that leads to each entity of the links, itself included."""
    labels = materialize(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("label", F.col("id")), "labels")
    while True:
        offered = (links.join(labels.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offered")))
        lower = materialize(labels.select("id", "label").join(offered, "id", "left").select(
            "id", F.least("label", "offered").alias("label"), (F.col("offered") < F.col("label")).alias("changed")), "labels")
        discard(labels)
        labels = lower
        if labels.filter("changed").isEmpty():
            return labels.select("id", "label")


def loops(links: DataFrame) -> DataFrame:
    """(group_id, id) of all entities that lead back to themselves; those that lead to each other share a group.

    ``links`` holds distinct pairs (src, dst). In each round every entity takes the smallest id
    that leads to it. One that keeps its own id then forms a group with all entities of that
    label that lead back to it. They leave, and the rest goes on. A group is named by its smallest id.
    """
    own = links.filter("src = dst").select(F.col("src").alias("id"))
    groups = links.select(F.col("src").alias("group_id"), F.col("src").alias("id")).limit(0)
    left = _on_ways(links)
    while not left.isEmpty():
        labels = _smallest_leading(left)
        back = (left.join(labels.withColumnRenamed("id", "src"), "src")
                .join(labels.select(F.col("id").alias("dst"), F.col("label").alias("other")), "dst")
                .filter("label = other").select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        group = _spread(labels.filter("id = label"), materialize(back, "back"), ["label"]).withColumnRenamed("label", "group_id")
        groups = groups.unionByName(group)
        left = _on_ways(left.join(group.select(F.col("id").alias("src")), "src", "left_anti")
                        .join(group.select(F.col("id").alias("dst")), "dst", "left_anti"))
    # An entity alone in its group only lies between loops, unless a link leads from it to itself.
    several = groups.groupBy("group_id").agg(F.count("*").alias("n")).filter("n > 1").select("group_id")
    alone = own.select(F.col("id").alias("group_id"))
    return materialize(groups.join(several.union(alone).distinct(), "group_id"), "loops")


def relationship_loops(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Groups of entities whose relationships run in a circle, what they lead to, and what no root leads to.

    ``hidden_count`` are the entities of a group, or reached from it, that a search from the
    root entities never finds. ``members`` lists a whole group in one row.
    """
    links = materialize(edges.select(F.col("parent_entity_id").alias("src"), F.col("child_entity_id").alias("dst")).distinct(), "links")
    groups = loops(links)
    shown = _spread(graph_roots(entities, edges).select(F.col("entity_id").alias("id")), links, [])
    reached = (_spread(groups, links, ["group_id"]).join(shown.withColumn("shown", F.lit(1)), "id", "left")
               .groupBy("group_id").agg(F.count("*").alias("all"), F.count_if(F.col("shown").isNull()).alias("hidden_count")))
    members = groups.groupBy("group_id").agg(F.array_sort(F.collect_set("id")).alias("members"))
    return members.join(reached, "group_id").select(
        "group_id", "members", (F.col("all") - F.size("members")).alias("reached_count"), "hidden_count")
