"""Queries over the child-parent files ``kinship_lines`` (the self-join job).

A line splits at its first space: child before, parent after (the parent may
hold spaces or be empty).  Lines without a space are malformed; a line whose
child is exactly ``child`` is a header wherever it occurs.  Names compare as
exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebatch.operators import graph, pedigree
from linebatch.operators.relational import even_join, two_hop
from linebatch.plans.output import output_dir, save_table
from linebatch.sources.loaders import edge_rejects, load_edges
from linebatch.sources.tables import read_table
from linebatch.sources.writers import read_tsv_header, write_tsv_header

KINSHIP = "kinship_lines"

# DuckDB statements of what the kinship queries return (tables registered as views by name).
# An edge: a line with a space, split at the first one, whose child is not the header 'child'.
EDGES_SQL = """
SELECT line_id, child, parent FROM (
  SELECT line_id, substr(line, 1, position(' ' IN line) - 1) AS child,
         substr(line, position(' ' IN line) + 1) AS parent
  FROM kinship_lines WHERE position(' ' IN line) > 0)
WHERE child <> 'child'
"""

EDGE_LINE_REJECTS_SQL = """
SELECT line_id, path, line_no, line FROM kinship_lines WHERE position(' ' IN line) = 0
"""

GRANDPARENTS_SQL = f"""
SELECT a.child AS grandchild, b.parent AS grandparent
FROM ({EDGES_SQL}) a JOIN ({EDGES_SQL}) b ON a.parent = b.child
"""

GRANDPARENT_PAIR_COUNTS_SQL = f"""
SELECT grandchild, grandparent, count(*) AS paths FROM ({GRANDPARENTS_SQL}) GROUP BY ALL
"""

GREAT_GRANDPARENTS_SQL = f"""
SELECT a.child AS great_grandchild, c.parent AS great_grandparent
FROM ({EDGES_SQL}) a JOIN ({EDGES_SQL}) b ON a.parent = b.child JOIN ({EDGES_SQL}) c ON b.parent = c.child
"""

KIN_DEGREES_SQL = f"""
WITH e AS ({EDGES_SQL}),
     d AS (SELECT DISTINCT child, parent FROM e),
     occ AS (SELECT child AS person FROM e UNION ALL SELECT parent FROM e WHERE parent <> child)
SELECT person,
       (SELECT count(*) FROM d WHERE d.child = o.person) AS parents,
       (SELECT count(*) FROM d WHERE d.parent = o.person) AS children,
       count(*) AS edge_rows
FROM occ o GROUP BY person
"""

SIBLING_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT child, parent FROM ({EDGES_SQL}))
SELECT a.child AS person, count(DISTINCT b.child) FILTER (WHERE b.child <> a.child) AS siblings
FROM d a JOIN d b ON a.parent = b.parent GROUP BY a.child
"""

SIBLING_COUNTS_BY_KIND_SQL = f"""
WITH d AS (SELECT DISTINCT child, parent FROM ({EDGES_SQL})),
     s AS (SELECT child, list_sort(list(parent)) AS parents FROM d GROUP BY child),
     f AS (SELECT parents, count(*) - 1 AS others FROM s GROUP BY parents)
SELECT s.child AS person, f.others AS full_siblings, c.siblings - f.others AS half_siblings
FROM s JOIN f ON s.parents = f.parents JOIN ({SIBLING_COUNTS_SQL}) c ON c.person = s.child
"""

KIN_ROOTS_LEAVES_SQL = f"""
WITH e AS ({EDGES_SQL})
(SELECT parent AS person, 'root' AS role FROM e EXCEPT SELECT child, 'root' FROM e)
UNION ALL
(SELECT child AS person, 'leaf' AS role FROM e EXCEPT SELECT parent, 'leaf' FROM e)
"""

# Distinct links with their number of lines, and whether a way leads from the parent back to the child.
MARKED_LINKS_SQL = f"""
WITH RECURSIVE link AS (SELECT child, parent, count(*) AS edge_rows FROM ({EDGES_SQL}) GROUP BY ALL),
     above AS (SELECT child, parent FROM link
               UNION SELECT above.child, link.parent FROM above JOIN link ON above.parent = link.child)
SELECT *, EXISTS (SELECT 1 FROM above WHERE above.child = link.parent AND above.parent = link.child) OR child = parent AS circular
FROM link
"""

CLEAN_PEDIGREE_SQL = f"SELECT child, parent, edge_rows FROM ({MARKED_LINKS_SQL}) WHERE NOT circular"

LINEAGE_PATHS_COUNT_SQL = f"""
WITH RECURSIVE link AS MATERIALIZED (SELECT * FROM ({MARKED_LINKS_SQL})),
     way AS (SELECT child AS person, parent AS founder FROM link
             WHERE NOT circular AND parent NOT IN (SELECT child FROM link)
             UNION ALL SELECT link.child, way.founder FROM way JOIN link ON link.parent = way.person WHERE NOT circular)
SELECT person, founder, count(*) AS paths FROM way GROUP BY ALL
"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, KINSHIP)


def _edges(spark: SparkSession, root: str) -> DataFrame:
    """Valid, non-header edges ``[child, parent]``; malformed lines ignored."""
    return load_edges(_lines(spark, root), on_error="drop", keep=())


def load_edges_table(spark: SparkSession, root: str, on_error: str = "fail",
                     out_dir: str | None = None) -> DataFrame:
    """Parse child-parent lines into ``[line_id, child, parent]``, write the table and return it."""
    return save_table(load_edges(_lines(spark, root), on_error=on_error), "edges", out_dir)


def edge_line_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of child-parent lines holding no space; written and returned."""
    return save_table(edge_rejects(_lines(spark, root)), "edge_rejects", out_dir)


def grandparents_job(spark: SparkSession, root: str, on_error: str = "fail",
                     out_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Every (grandchild, grandparent) pair, one row per two-edge path, written with a header line.

    With ``on_error='drop'`` lines without a space go to a quarantine table;
    with ``'fail'`` the first one stops the job.  Returns the folder read
    back as ``[grandchild, grandparent]``.
    """
    lines = _lines(spark, root)
    if on_error == "drop":
        save_table(edge_rejects(lines), "grandparent_rejects", quarantine_dir)
    edges = load_edges(lines, on_error=on_error, keep=())
    pairs = two_hop(edges, "child", "parent", "grandchild", "grandparent")
    path = output_dir(spark, "grandparents", out_dir)
    write_tsv_header(pairs, path)
    return read_tsv_header(spark, path, "grandchild string, grandparent string")


def grandparent_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (grandchild, grandparent) once with its number of two-edge paths.

    Repeated edges are first collapsed into one row with a multiplicity, so
    the join sees each distinct edge once and a path count is a product.
    """
    mult = _edges(spark, root).groupBy("child", "parent").agg(F.count(F.lit(1)).alias("_m"))
    first = mult.select(F.col("child").alias("_a"), F.col("parent").alias("_b"), F.col("_m").alias("_m1"))
    second = mult.select(F.col("child").alias("_b2"), F.col("parent").alias("_c"), F.col("_m").alias("_m2"))
    joined = even_join(first, second, "_b", "_b2")
    return (joined.groupBy(F.col("_a").alias("grandchild"), F.col("_c").alias("grandparent"))
                  .agg(F.sum(F.col("_m1") * F.col("_m2")).cast("bigint").alias("paths")))


def great_grandparents(spark: SparkSession, root: str) -> DataFrame:
    """Every (great-grandchild, great-grandparent) pair, one row per three-edge path."""
    edges = _edges(spark, root)
    two = two_hop(edges, "child", "parent", "_a", "_c")
    third = edges.select(F.col("child").alias("_c2"), F.col("parent").alias("_d"))
    joined = two.join(third, F.col("_c") == F.col("_c2"))
    return joined.select(F.col("_a").alias("great_grandchild"), F.col("_d").alias("great_grandparent"))


def all_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every (person, ancestor) pair with the fewest generations between them: ``[person, ancestor, hops]``."""
    return graph.ancestor_closure(_edges(spark, root))


def kin_cycle_members(spark: SparkSession, root: str) -> DataFrame:
    """People recorded as their own ancestor, with the shortest cycle length."""
    return graph.cycle_members(_edges(spark, root))


def lineage_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per person, the fewest generations up to a founder; NULL when only cycles lie above."""
    return graph.depth_to_roots(_edges(spark, root))


def family_components(spark: SparkSession, root: str) -> DataFrame:
    """Per person, the family (undirected component) named by its smallest name, and its size."""
    labels = graph.connected_components(_edges(spark, root))
    sizes = labels.groupBy(F.col("family").alias("_f")).agg(F.count(F.lit(1)).alias("members"))
    joined = labels.join(sizes, F.col("family") == F.col("_f"))
    return joined.select("person", "family", "members")


def kin_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Per person: distinct parents, distinct children, and edge rows it occurs in."""
    edges = _edges(spark, root)
    distinct = edges.select("child", "parent").distinct()
    parents = distinct.groupBy(F.col("child").alias("person")).agg(F.count(F.lit(1)).alias("parents"))
    children = distinct.groupBy(F.col("parent").alias("person")).agg(F.count(F.lit(1)).alias("children"))
    rows = (edges.select(F.explode(F.array_distinct(F.array("child", "parent"))).alias("person"))
                 .groupBy("person").agg(F.count(F.lit(1)).alias("edge_rows")))
    return (rows.join(parents, "person", "left").join(children, "person", "left")
                .select("person",
                        F.coalesce("parents", F.lit(0)).cast("bigint").alias("parents"),
                        F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
                        "edge_rows"))


def sibling_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per child, the distinct other people sharing at least one parent: ``[person, siblings]``."""
    return graph.sibling_counts(_edges(spark, root)).select("person", "siblings")


def sibling_counts_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Per child, the other people with the same parents and those who share only some: ``[person, full_siblings, half_siblings]``."""
    return graph.sibling_counts(_edges(spark, root)).select(
        "person", "full_siblings", (F.col("siblings") - F.col("full_siblings")).alias("half_siblings"))


def kin_roots_leaves(spark: SparkSession, root: str) -> DataFrame:
    """Founders (only ever parents, role 'root') and leaves (only ever children, role 'leaf')."""
    edges = _edges(spark, root)
    as_child = edges.select(F.col("child").alias("person")).distinct()
    as_parent = edges.select(F.col("parent").alias("person")).distinct()
    roots = as_parent.join(as_child, "person", "left_anti").withColumn("role", F.lit("root"))
    leaves = as_child.join(as_parent, "person", "left_anti").withColumn("role", F.lit("leaf"))
    return roots.unionByName(leaves)


def clean_pedigree_job(spark: SparkSession, root: str, on_error: str = "fail", out_dir: str | None = None,
                       quarantine_dir: str | None = None, circular_dir: str | None = None) -> DataFrame:
    """Every recorded link once, without those that would make someone their own ancestor: ``[child, parent, edge_rows]``.

    ``edge_rows`` is the number of lines that hold the link.  All links of a
    circle go to a table of their own, since the records do not tell which of
    them is wrong.  With ``on_error='drop'`` lines without a space go to a
    quarantine table; with ``'fail'`` the first one stops the job.
    """
    lines = _lines(spark, root)
    if on_error == "drop":
        save_table(edge_rejects(lines), "pedigree_rejects", quarantine_dir)
    links = load_edges(lines, on_error=on_error, keep=()).groupBy("child", "parent").agg(F.count(F.lit(1)).alias("edge_rows"))
    marked = graph.saved(pedigree.mark_circular(graph.saved(links)))
    save_table(marked.where("circular").drop("circular"), "circular_links", circular_dir)
    return save_table(marked.where("not circular").drop("circular"), "pedigree", out_dir)


def lineage_paths_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of lines of descent between each person and each founder: ``[person, founder, paths]``.

    Several ways to one founder show a pedigree collapse.
    """
    return pedigree.path_counts(_edges(spark, root))


def related_parents(spark: SparkSession, root: str) -> DataFrame:
    """Couples with a common child who are related by descent, and how closely: ``[parent_a, parent_b, children, distance]``."""
    return pedigree.related_couples(_edges(spark, root))
