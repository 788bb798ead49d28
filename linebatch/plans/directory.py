"""Queries over the mixed factory and address files ``directory_lines`` (the two-table join job).

Lines containing ``factoryname`` or ``addressId`` are headers and dropped
first.  The rest split at the last space into A and B: a line starting with
an ASCII digit is an address (id A, name B), any other a factory (name A,
id B).  Ids are text: ``01`` is not ``1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebatch.operators.relational import equi_join
from linebatch.operators.similar import one_edit_apart
from linebatch.plans.output import output_dir, save_table
from linebatch.sources.loaders import directory_rejects, load_directory
from linebatch.sources.tables import read_table
from linebatch.sources.writers import read_tsv_header, write_tsv_header

DIRECTORY = "directory_lines"

# DuckDB statements of what the directory queries return (tables registered as views by name).
# Headers dropped; the rest split at the last space; a leading digit marks an address.
RELATIONS_SQL = r"""
SELECT line_id,
       CASE WHEN regexp_matches(line, '^[0-9]') THEN 'right' ELSE 'left' END AS relation,
       CASE WHEN regexp_matches(line, '^[0-9]') THEN a ELSE b END AS key,
       CASE WHEN regexp_matches(line, '^[0-9]') THEN b ELSE a END AS name
FROM (SELECT line_id, line, regexp_extract(line, '(?s)^(.*) ', 1) AS a,
             regexp_extract(line, '(?s) ([^ ]*)$', 1) AS b
      FROM directory_lines
      WHERE NOT contains(line, 'factoryname') AND NOT contains(line, 'addressId')
        AND contains(line, ' '))
"""

FACTORIES_SQL = f"SELECT line_id, name AS factoryname, key AS address_id FROM ({RELATIONS_SQL}) WHERE relation = 'left'"

ADDRESSES_SQL = f"SELECT line_id, key AS address_id, name AS addressname FROM ({RELATIONS_SQL}) WHERE relation = 'right'"

DIRECTORY_LINE_REJECTS_SQL = """
SELECT line_id, path, line_no, line FROM directory_lines
WHERE NOT contains(line, 'factoryname') AND NOT contains(line, 'addressId') AND NOT contains(line, ' ')
"""

FACTORY_ADDRESS_SQL = f"""
SELECT f.factoryname, a.addressname FROM ({FACTORIES_SQL}) f JOIN ({ADDRESSES_SQL}) a ON f.address_id = a.address_id
"""

FACTORIES_WITHOUT_ADDRESS_SQL = f"""
SELECT * FROM ({FACTORIES_SQL}) f WHERE f.address_id NOT IN (SELECT address_id FROM ({ADDRESSES_SQL}))
"""

ADDRESSES_WITHOUT_FACTORY_SQL = f"""
SELECT * FROM ({ADDRESSES_SQL}) a WHERE a.address_id NOT IN (SELECT address_id FROM ({FACTORIES_SQL}))
"""

FACTORIES_PER_ADDRESS_SQL = f"""
SELECT a.address_id, a.address_lines, coalesce(f.factories, 0) AS factories
FROM (SELECT address_id, count(*) AS address_lines FROM ({ADDRESSES_SQL}) GROUP BY address_id) a
LEFT JOIN (SELECT address_id, count(*) AS factories FROM ({FACTORIES_SQL}) GROUP BY address_id) f
  ON a.address_id = f.address_id
"""

ADDRESS_ID_CONFLICTS_SQL = f"""
SELECT address_id, list_sort(list(DISTINCT addressname)) AS names, count(*) AS address_lines
FROM ({ADDRESSES_SQL}) GROUP BY address_id HAVING count(DISTINCT addressname) >= 2
"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DIRECTORY)


def _relations(spark: SparkSession, root: str) -> DataFrame:
    return load_directory(_lines(spark, root), on_error="drop")


def factories(relations: DataFrame) -> DataFrame:
    """Factory rows ``[line_id, factoryname, address_id]``."""
    return (relations.filter(F.col("relation") == F.lit("left"))
                     .select("line_id", F.col("name").alias("factoryname"), F.col("key").alias("address_id")))


def addresses(relations: DataFrame) -> DataFrame:
    """Address rows ``[line_id, address_id, addressname]``."""
    return (relations.filter(F.col("relation") == F.lit("right"))
                     .select("line_id", F.col("key").alias("address_id"), F.col("name").alias("addressname")))


def load_directory_table(spark: SparkSession, root: str, on_error: str = "fail",
                         out_dir: str | None = None) -> DataFrame:
    """Parse mixed lines into ``[line_id, relation, key, name]``, write the table and return it."""
    return save_table(load_directory(_lines(spark, root), on_error=on_error), "relations", out_dir)


def directory_line_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of non-header directory lines holding no space; written and returned."""
    return save_table(directory_rejects(_lines(spark, root)), "directory_rejects", out_dir)


def factory_address_job(spark: SparkSession, root: str, on_error: str = "fail",
                        out_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Join factories to addresses by id text and write ``factoryname<TAB>addressname`` with a header.

    One row per (factory line, address line) with equal ids; repeats
    multiply.  With ``on_error='drop'`` lines without a space go to a
    quarantine table; with ``'fail'`` the first one stops the job.  Returns
    the folder read back as ``[factoryname, addressname]``.
    """
    lines = _lines(spark, root)
    if on_error == "drop":
        save_table(directory_rejects(lines), "factory_address_rejects", quarantine_dir)
    relations = load_directory(lines, on_error=on_error)
    left = factories(relations).select("factoryname", F.col("address_id").alias("_fk"))
    right = addresses(relations).select(F.col("address_id").alias("_ak"), "addressname")
    pairs = equi_join(left, right, "_fk", "_ak")
    path = output_dir(spark, "factory_address", out_dir)
    write_tsv_header(pairs.select("factoryname", "addressname"), path)
    return read_tsv_header(spark, path, "factoryname string, addressname string")


def factories_without_address(spark: SparkSession, root: str) -> DataFrame:
    """Factory lines whose id matches no address line: ``[line_id, factoryname, address_id]``."""
    relations = _relations(spark, root)
    ids = addresses(relations).select(F.col("address_id").alias("_ak")).distinct()
    return factories(relations).join(ids, F.col("address_id") == F.col("_ak"), "left_anti")


def addresses_without_factory(spark: SparkSession, root: str) -> DataFrame:
    """Address lines that no factory line refers to: ``[line_id, address_id, addressname]``."""
    relations = _relations(spark, root)
    ids = factories(relations).select(F.col("address_id").alias("_fk")).distinct()
    return addresses(relations).join(ids, F.col("address_id") == F.col("_fk"), "left_anti")


def factories_per_address(spark: SparkSession, root: str) -> DataFrame:
    """Per address id: its address lines and the factory lines using it (0 if none)."""
    relations = _relations(spark, root)
    defined = addresses(relations).groupBy("address_id").agg(F.count(F.lit(1)).alias("address_lines"))
    used = factories(relations).groupBy("address_id").agg(F.count(F.lit(1)).alias("factories"))
    return (defined.join(used, "address_id", "left")
                   .select("address_id", "address_lines",
                           F.coalesce("factories", F.lit(0)).cast("bigint").alias("factories")))


def address_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Address ids defined with two or more distinct names: ``[address_id, names, address_lines]``."""
    per_name = (addresses(_relations(spark, root))
                .groupBy("address_id", "addressname").agg(F.count(F.lit(1)).alias("_n")))
    per_id = per_name.groupBy("address_id").agg(
        F.array_sort(F.collect_list("addressname")).alias("names"),
        F.sum("_n").cast("bigint").alias("address_lines"))
    return per_id.filter(F.size("names") >= 2)


def misspelt_names(spark: SparkSession, root: str) -> DataFrame:
    """Factory names that one character sets apart, with their numbers of lines: ``[name_a, name_b, lines_a, lines_b]``."""
    names = (factories(_relations(spark, root)).groupBy(F.col("factoryname").alias("name")).agg(F.count(F.lit(1)).alias("lines")))
    of_a, of_b = (names.select(F.col("name").alias(f"name_{side}"), F.col("lines").alias(f"lines_{side}")) for side in "ab")
    return (one_edit_apart(names, "name").join(of_a, "name_a").join(of_b, "name_b")
            .select("name_a", "name_b", "lines_a", "lines_b"))
