"""Connected components of graphs: of given edges, or of links that are looked for in buckets."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldwork.llm.saved import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of an edge; a component is named by its smallest id.

    ``edges`` has two columns of integers, the ends. Each round first links the larger
    neighbours of every node to its smallest neighbour, then the smaller ones, until every
    component is a star around its smallest id. That takes about log² rounds for a chain.
    A node's neighbours are only reduced to their minimum, never gathered, so a node may
    have any number of them. Edges with a null end are ignored.
    """
    a, b = edges.columns
    ends = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).isNotNull() & F.col(b).isNotNull())
    stars = saved(ends.where(ends[2]).select("high", "low").where("high <> low").distinct(), "components")
    before = None
    while (now := _checksum(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        linked = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        least = linked.groupBy("high").agg(F.min("low").alias("root"))
        moved = linked.join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).where("high <> low")
        stars = saved(moved.unionByName(least.withColumnRenamed("root", "low")).distinct(), "components")
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(stars.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def linked_groups(
    places: list[DataFrame],
    may_match: Callable[[Column, Column], Column],
    verified: Callable[[DataFrame], DataFrame],
    details: DataFrame | None = None,
    alike: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Components of the links between ids that share a bucket: (id, component) for linked ids.

    ``places`` are tables of bucket, about and id, all integers. Each bucket is in one of them
    only, and they are shuffled one after the other. ``may_match`` rules out pairs by
    their two values of about, and ``verified`` gets distinct pairs (a, b) and returns the
    links.

    A bucket of many similar members has a number of pairs that grows with the square of
    its size. Therefore each bucket is first compared with its member of the smallest
    ``about`` only. What this leaves in different groups is then compared with each other, which loses
    no link between groups, while a bucket of near copies costs about one pair for each copy.

    Variants of one text that are all just too different from each other stay in groups of
    their own, and meet in every bucket. ``details`` (id, detail) and ``alike``, which gets
    two details, rule their pairs out inside the join, before any is written.
    """
    in_order = Window.partitionBy("bucket").orderBy("about", "id")
    lead = F.first(F.struct("id", "about")).over(in_order)

    def besides_lead(part: DataFrame) -> DataFrame:
        near = part.withColumn("lead", lead).withColumn("previous", F.lag("id").over(in_order)).withColumn("next", F.lead("id").over(in_order))
        members = near.where((F.col("id") != F.col("lead.id")) & (F.col("id") != F.col("previous")))
        alone = (F.col("previous") == F.col("lead.id")) & F.col("next").isNull()
        return saved(members.select("bucket", "id", "about", "lead", alone.alias("alone")), "links")

    parts = [besides_lead(part) for part in places]
    members = reduce(DataFrame.unionByName, parts)
    tried = members.where(may_match(F.col("about"), F.col("lead.about"))).select(F.greatest("id", "lead.id").alias("a"), F.least("id", "lead.id").alias("b"))
    tried = saved(tried.distinct(), "links")
    links = saved(verified(tried), "links")

    groups = saved(connected_components(links), "links")
    own = groups.select("id", F.col("component").alias("own"))
    of_lead = groups.select(F.col("id").alias("lead_id"), F.col("component").alias("of_lead"))
    bucket = Window.partitionBy("bucket")

    def undecided(part: DataFrame) -> DataFrame:
        # Most buckets have one member besides their lead, or members of one group: nothing is left to compare there.
        members = part.where("not alone").select("bucket", "id", "about", F.col("lead.id").alias("lead_id")).join(own, "id", "left").join(of_lead, "lead_id", "left")
        members = members.select("bucket", "id", "about", F.coalesce("own", "id").alias("group"), F.coalesce("of_lead", "lead_id").alias("main"))
        several = members.withColumn("first", F.min("group").over(bucket)).withColumn("last", F.max("group").over(bucket)).where("first <> last")
        return saved(several.drop("first", "last"), "links")

    def compared(part: DataFrame) -> DataFrame:
        members = undecided(part)
        x, y = members.where("group <> main").alias("x"), members.alias("y")
        if details is not None:
            x, y = [side.join(details, "id").alias(name) for side, name in ((x, "x"), (y, "y"))]
        once = (F.col("y.group") == F.col("y.main")) | (F.col("x.id") > F.col("y.id"))
        meet = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.group") != F.col("y.group")) & once & may_match(F.col("x.about"), F.col("y.about"))
        pairs = x.join(y, meet if details is None else meet & alike(F.col("x.detail"), F.col("y.detail")))
        return saved(pairs.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct(), "links")

    rest = reduce(DataFrame.unionByName, map(compared, parts)).distinct().join(tried, ["a", "b"], "left_anti")
    stars = groups.where("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    return connected_components(stars.unionByName(verified(rest)))
