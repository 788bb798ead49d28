"""Graph reports over child -> parent edge tables.

All algorithms are iterative joins over DataFrames: each round joins only the
rows that are new to it, saves its result in the shared checkpoint folder to
cut lineage, and the last round finds nothing new.  Rounds grow with path lengths, not with data volume.  One person
(a hub parent) may carry a large share of all edges; adaptive execution splits
the partition of such a key over several tasks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebatch.session import checkpoint_root, new_output_dir


def saved(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    For loops that join results of earlier rounds with each other.  A
    checkpoint keeps the estimated size of its plan, which such joins multiply
    round by round without bound; a table has the size of its files.
    """
    path = new_output_dir(df.sparkSession, "graph-step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``saved`` plus the row count of what was saved (a cheap job over the checkpoint)."""
    out = saved(df)
    return out, out.count()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_edges(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """Distinct ``[_c, _p]`` edges; repeated edge rows count once."""
    return edges.select(F.col(src).alias("_c"), F.col(dst).alias("_p")).distinct()


def people(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """Every name occurring in an edge, once: ``[person]``."""
    return (edges.select(F.col(src).alias("person"))
                 .union(edges.select(F.col(dst).alias("person")))
                 .distinct())


def numbered(edges: DataFrame, src: str = "child", dst: str = "parent") -> tuple[DataFrame, DataFrame]:
    """A number for every name, ``[_id, _name]``, and the distinct edges between these numbers, ``[_c, _p]``.

    Searches that pass edges or pairs around many times move numbers instead
    of names.  An edge without one of its names is left out.
    """
    names = written(people(edges, src, dst).where(F.col("person").isNotNull())
                    .select(F.monotonically_increasing_id().alias("_id"), F.col("person").alias("_name")))
    below, above = (names.select(F.col("_id").alias(end), F.col("_name").alias(f"{end}_name")) for end in ("_c", "_p"))
    links = (edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst"))
                  .join(below, F.col("_src") == F.col("_c_name")).join(above, F.col("_dst") == F.col("_p_name")))
    return names, written(links.select("_c", "_p").distinct())


def with_names(rows: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the numbers in ``columns`` replaced by their names."""
    for column in columns:
        # Hashing the names spares sorting the rows, which are far more.
        named = names.select(F.col("_id"), F.col("_name")).hint("shuffle_hash")
        rows = rows.join(named, F.col(column) == F.col("_id")).select(
            *(F.col("_name").alias(c) if c == column else F.col(c) for c in rows.columns))
    return rows


def ancestor_closure(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """All ``(person, ancestor)`` pairs with the fewest edges between them: ``[person, ancestor, hops]``.

    A person on a cycle is its own ancestor.
    """
    names, links = numbered(edges, src, dst)
    return with_names(numbered_ancestors(links), names, "person", "ancestor")


def numbered_ancestors(links: DataFrame) -> DataFrame:
    """``ancestor_closure`` over distinct saved ``[_c, _p]`` of numbers.

    Everybody passes all their ancestors on to their children once, in one
    round, after their own parents have done so.  A pair is therefore written
    once for each parent that it comes through and is never compared with the
    pairs of other rounds.

    That order needs edges without cycles.  Groups of people who are ancestors
    of each other are searched by ``climb``.  No way that leaves such a group
    comes back to it, so each of its people then gets direct edges, with their
    lengths, to everybody just outside that they reach through it.
    """
    spark = links.sparkSession
    core = circular_links(links)
    within = written(climb(core, written(_first_pairs(core)), 1))
    outside = links.join(core, ["_c", "_p"], "left_anti").withColumn("_length", F.lit(1).cast("bigint"))
    through = (within.join(outside, F.col("ancestor") == F.col("_c"))
                     .select(F.col("person").alias("_c"), "_p", (F.col("hops") + 1).alias("_length")))
    ways = written(outside.unionByName(through).groupBy("_c", "_p").agg(F.min("_length").alias("_length")))

    # The round in which somebody passes on; -1 for people without children, who never do.
    turns = written(ways.select(F.col("_p").alias("_who")).distinct()
                        .join(_longest_ways_up(ways), F.col("_who") == F.col("_c"), "left")
                        .select("_who", F.coalesce("_longest", F.lit(0)).alias("_when")))
    turn = F.coalesce("_when", F.lit(-1)).alias("_turn")
    ways = written(ways.join(turns, F.col("_c") == F.col("_who"), "left").select("_c", "_p", "_length", turn)
                       .join(turns, F.col("_p") == F.col("_who")).select("_c", "_p", "_length", "_turn", F.col("_when").alias("_from")))
    found = (ways.select(F.col("_c").alias("person"), F.col("_p").alias("ancestor"), F.col("_length").alias("hops"), "_turn")
                 .unionByName(within.join(turns, F.col("person") == F.col("_who"), "left").select("person", "ancestor", "hops", turn)))
    path = new_output_dir(spark, "ancestors")

    def add(pairs: DataFrame) -> None:
        pairs.write.mode("append").option("compression", "zstd").partitionBy("_turn").parquet(path)

    def nearest(condition: str) -> DataFrame:
        pairs = spark.read.schema(found.schema).parquet(path).where(condition)
        return pairs.repartition("person").groupBy("person", "ancestor").agg(F.min("hops").alias("hops"))

    add(found)
    for now in range((turns.agg(F.max("_when")).first()[0] or 0) + 1):
        to_children = ways.where(F.col("_from") == now).withColumnRenamed("_turn", "_next").hint("shuffle_hash")
        add(nearest(f"_turn = {now}").join(to_children, F.col("person") == F.col("_p"))
            .select(F.col("_c").alias("person"), "ancestor", (F.col("hops") + F.col("_length")).alias("hops"), F.col("_next").alias("_turn")))
    return nearest("true")


def _first_pairs(links: DataFrame) -> DataFrame:
    return links.select(F.col("_c").alias("person"), F.col("_p").alias("ancestor"), F.lit(1).cast("bigint").alias("hops"))


def _longest_ways_up(links: DataFrame) -> DataFrame:
    """Per child, the number of edges of the longest way up, over ``[_c, _p]`` without cycles: ``[_c, _longest]``.

    Each round keeps the edges whose parent still is a child in the round before.
    """
    left, rounds = links, []
    while not left.isEmpty():
        rounds.append(left.select("_c", F.lit(len(rounds) + 1).alias("_longest")))
        children = left.select(F.col("_c").alias("_up")).distinct()
        left = written(left.select("_c", "_p").join(children, F.col("_p") == F.col("_up"), "left_semi"))
    if not rounds:
        return links.select("_c", F.lit(0).alias("_longest"))
    return _union(rounds).groupBy("_c").agg(F.max("_longest").alias("_longest"))


def climb(edges: DataFrame, level: DataFrame, hops: int) -> DataFrame:
    """``level``, saved pairs ``[person, ancestor, hops]``, and all pairs above them with their fewest edges.

    ``edges`` are distinct saved ``[_c, _p]``; every row of ``level`` is ``hops`` edges away.
    Breadth-first: each round joins the pairs first found in the round before
    to the edges and keeps the pairs not seen before, so the first round that
    finds a pair gives its shortest distance.  It compares with all pairs found
    so far in every round, so it is meant for small parts of a graph.
    """
    levels = [level]
    for hops in count(hops + 1):
        step = (level.join(edges, F.col("ancestor") == F.col("_c"))
                     .select("person", F.col("_p").alias("ancestor"))
                     .distinct())
        seen = _union(levels).select("person", "ancestor")
        new, new_rows = saved_counted(step.join(seen, ["person", "ancestor"], "left_anti")
                                           .withColumn("hops", F.lit(hops).cast("bigint")))
        if new_rows == 0:
            break
        levels.append(new)
        level = new
    return _union(levels)


def cyclic_part(links: DataFrame) -> DataFrame:
    """The rows of distinct ``[_c, _p]`` that can lie on a cycle, or on a way from one cycle to another.

    Repeatedly drops edges whose child has no incoming edge or whose parent
    has no outgoing edge among the remaining ones.  What survives is usually a
    tiny part of a family graph.
    """
    cur, size = links, links.count()
    while True:
        has_in = cur.select(F.col("_p").alias("_in")).distinct()
        has_out = cur.select(F.col("_c").alias("_out")).distinct()
        nxt = written(cur.join(has_out, F.col("_p") == F.col("_out"), "left_semi")
                         .join(has_in, F.col("_c") == F.col("_in"), "left_semi"))
        n = nxt.count()
        if n == size:
            return nxt
        cur, size = nxt, n


def cycle_core(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """The distinct edges ``[_c, _p]`` that can lie on a cycle, or on a way from one cycle to another."""
    names, links = numbered(edges, src, dst)
    return written(with_names(cyclic_part(links), names, "_c", "_p"))


def _smallest_below(edges: DataFrame) -> DataFrame:
    """Per person, the smallest name from which edges lead to it, its own included: ``[person, origin]``.

    Each round passes on only the names that became smaller in the round before.
    """
    names = edges.select(F.explode(F.array("_c", "_p")).alias("person")).distinct()
    origins = changed = written(names.withColumn("origin", F.col("person")))
    while True:
        offers = (edges.join(changed, F.col("_c") == F.col("person"))
                       .groupBy("_p").agg(F.min("origin").alias("_offer")))
        changed = written(offers.join(origins, F.col("_p") == F.col("person"))
                               .where(F.col("_offer") < F.col("origin"))
                               .select("person", F.col("_offer").alias("origin")))
        if changed.isEmpty():
            return origins
        lower = changed.withColumnRenamed("origin", "_lower")
        origins = written(origins.join(lower, "person", "left").select("person", F.coalesce("_lower", "origin").alias("origin")))


def _reaching_origin(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """The people from whom edges lead back to their own origin: ``[person, origin]``."""
    level = written(origins.where(F.col("person") == F.col("origin")))
    levels = [level]
    while True:
        below = (edges.join(level, (F.col("_p") == F.col("person")) & (F.col("_origin") == F.col("origin")))
                      .select(F.col("_c").alias("person"), "origin").distinct())
        level = written(below.join(_union(levels), ["person", "origin"], "left_anti"))
        if level.isEmpty():
            return _union(levels)
        levels.append(level)


def circular_groups(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """People who are ancestors of each other, two or more in a group: ``[person, circle]``, named by its smallest name."""
    return _groups_within(cycle_core(edges.where(F.col(src) != F.col(dst)), src, dst))


def _groups_within(left: DataFrame) -> DataFrame:
    """``circular_groups`` of what ``cyclic_part`` leaves of edges without self loops.

    These are the strongly connected components of the graph.  Everybody
    learns the smallest name that leads to them (their origin), and those from
    whom a way leads back to their origin form its group.  The rest is
    searched again: it can only hold cycles among people of the same origin.
    """
    groups = []
    while not left.isEmpty():
        origins = _smallest_below(left)
        below, above = (origins.select(F.col("person").alias(end), F.col("origin").alias(f"{end}_origin")) for end in ("_c", "_p"))
        inside = written(left.join(below, "_c").join(above, "_p").where(F.col("_c_origin") == F.col("_p_origin"))
                           .select("_c", "_p", F.col("_c_origin").alias("_origin")))
        group = written(_reaching_origin(inside, origins))
        groups.append(group)
        rest = (inside.join(group, F.col("_c") == F.col("person"), "left_anti")
                      .join(group, F.col("_p") == F.col("person"), "left_anti"))
        left = cyclic_part(written(rest.select("_c", "_p")))
    if not groups:
        return left.select(F.col("_c").alias("person"), F.col("_c").alias("circle"))
    # An origin that no way leads back to is a group of one.
    found = _union(groups).withColumnRenamed("origin", "circle")
    several = found.groupBy("circle").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("circle")
    return found.join(several, "circle", "left_semi").select("person", "circle")


def circular_links(links: DataFrame) -> DataFrame:
    """The rows of distinct ``[_c, _p]`` that lie on a cycle: self loops, and edges within one circular group."""
    part = cyclic_part(links.where(F.col("_c") != F.col("_p")))
    groups = written(_groups_within(part))
    below, above = (groups.select(F.col("person").alias(end), F.col("circle").alias(f"{end}_circle")) for end in ("_c", "_p"))
    within = part.join(below, "_c").join(above, "_p").where(F.col("_c_circle") == F.col("_p_circle")).select("_c", "_p")
    return written(within.unionByName(links.where(F.col("_c") == F.col("_p"))))


def cycle_members(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """People from whom a path of one or more edges leads back to themselves: ``[person, cycle_length]``."""
    names, links = numbered(edges, src, dst)
    core = circular_links(links)
    closure = climb(core, written(_first_pairs(core)), 1)
    return with_names(closure.where(F.col("person") == F.col("ancestor"))
                             .select("person", F.col("hops").alias("cycle_length")), names, "person")


def depth_to_roots(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """Fewest edges from each person up to a root (a name that is nobody's child): ``[person, depth]``.

    Multi-source breadth-first search downward from all roots at once; people
    with only cycles above them get NULL.
    """
    e = saved(distinct_edges(edges, src, dst))
    everyone = saved(people(e, "_c", "_p"))
    roots = everyone.join(e.select(F.col("_c").alias("person")).distinct(), "person", "left_anti")
    level = saved(roots.withColumn("depth", F.lit(0).cast("bigint")))
    levels = [level]
    for depth in count(1):
        step = (e.join(level.select(F.col("person").alias("_fp")), F.col("_p") == F.col("_fp"), "left_semi")
                 .select(F.col("_c").alias("person")).distinct())
        seen = _union(levels).select("person")
        new, new_rows = saved_counted(step.join(seen, "person", "left_anti")
                                           .withColumn("depth", F.lit(depth).cast("bigint")))
        if new_rows == 0:
            break
        levels.append(new)
        level = new
    reached = _union(levels)
    return everyone.join(reached, "person", "left")


def connected_components(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """Label every name with the smallest name of its undirected component: ``[person, family]``.

    Alternates two steps that replace edges by edges to smaller names of the
    same component (large star and small star, Kiveris et al., "Connected
    components in MapReduce and beyond", 2014), until every name has one edge,
    to the smallest.  The number of edges never grows, and a hub's edges are
    spread by adaptive skew splitting.
    """
    everyone = people(edges, src, dst).where(F.col("person").isNotNull())
    stars = written(edges.where(F.col(src) != F.col(dst))
                        .select(F.greatest(src, dst).alias("_n"), F.least(src, dst).alias("_m")).distinct())
    before = None
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("_n", "_m").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = stars.union(stars.select("_m", "_n"))
        lowest = both.groupBy("_n").agg(F.min("_m").alias("_low")).select("_n", F.least("_n", "_low").alias("_low"))
        large = written(both.join(lowest, "_n").where(F.col("_m") > F.col("_n"))
                           .select(F.col("_m").alias("_n"), F.col("_low").alias("_m"))
                           .union(stars.join(lowest, "_n").select("_n", F.col("_low").alias("_m"))).distinct())
        lowest = large.groupBy("_n").agg(F.min("_m").alias("_low"))
        stars = written(large.join(lowest, "_n").select(F.col("_m").alias("_n"), F.col("_low").alias("_m"))
                            .where(F.col("_n") != F.col("_m")).union(lowest).distinct())
    return everyone.join(stars.withColumnRenamed("_n", "person"), "person", "left").select(
        "person", F.coalesce("_m", "person").alias("family"))


def sibling_counts(edges: DataFrame, src: str = "child", dst: str = "parent", max_subset_parents: int = 8) -> DataFrame:
    """Per child, the other names sharing a parent, and those with the same parents: ``[person, siblings, full_siblings]``.

    Children with the same parent set have the same counts, so all work is on
    distinct parent sets with their numbers of children.  The children reached
    from a set come from inclusion-exclusion over its non-empty subsets S:
    ``|U C(p)| = sum (-1)^(|S|+1) * cnt(S)``, where cnt(S) is the number of
    children whose parents include all of S.  That forms no pairs within one
    parent, so a parent with millions of children costs one count per set.
    Sets of more than ``max_subset_parents`` parents (rare) are joined to the
    sets that share a parent with them instead.
    """
    children = saved(distinct_edges(edges, src, dst).groupBy("_c").agg(F.sort_array(F.collect_list("_p")).alias("_ps")))
    sets = saved(children.groupBy("_ps").agg(F.count(F.lit(1)).alias("_members")))
    many = sets.where(F.size("_ps") > max_subset_parents)

    subsets = F.expr(
        "transform(sequence(1, shiftleft(1, size(_ps)) - 1), "
        "m -> filter(_ps, (x, i) -> (shiftright(m, i) & 1) = 1))")
    parts = saved(sets.where(F.size("_ps") <= max_subset_parents).select("_ps", "_members", F.explode(subsets).alias("_s")))
    within_few = parts.groupBy("_s").agg(F.sum("_members").alias("_cnt"))
    asked = within_few.select("_s", F.size("_s").alias("_n"), F.explode("_s").alias("_e"))
    within_many = (asked.join(many.select(F.col("_ps").alias("_y"), F.col("_members").alias("_ym"), F.explode("_ps").alias("_yp")),
                              F.col("_e") == F.col("_yp"))
                        .groupBy("_s", "_n", "_y", "_ym").agg(F.count(F.lit(1)).alias("_shared"))
                        .where(F.col("_shared") == F.col("_n"))
                        .groupBy("_s").agg(F.sum("_ym").alias("_cnt")))
    including = (within_few.unionByName(within_many).groupBy(F.col("_s").alias("_s2")).agg(F.sum("_cnt").alias("_cnt")))
    signed = F.when(F.size("_s") % 2 == 1, F.col("_cnt")).otherwise(-F.col("_cnt"))
    from_few = (parts.join(including, F.col("_s") == F.col("_s2"))
                     .groupBy("_ps", "_members").agg(F.sum(signed).alias("_reached")))

    by_parent = sets.select(F.col("_ps").alias("_y"), F.col("_members").alias("_ym"), F.explode("_ps").alias("_yp"))
    from_many = (many.select("_ps", "_members", F.explode("_ps").alias("_p")).join(by_parent, F.col("_p") == F.col("_yp"))
                     .select("_ps", "_members", "_y", "_ym").distinct()
                     .groupBy("_ps", "_members").agg(F.sum("_ym").alias("_reached")))

    counts = from_few.unionByName(from_many).withColumnRenamed("_ps", "_of")
    return children.join(counts, F.col("_ps") == F.col("_of")).select(
        F.col("_c").alias("person"), (F.col("_reached") - 1).cast("bigint").alias("siblings"),
        (F.col("_members") - 1).cast("bigint").alias("full_siblings"))
