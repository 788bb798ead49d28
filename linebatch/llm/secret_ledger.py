"""Secret scans of texts with a ledger of what has been scanned before.

Every version of a text is addressed by the SHA-256 of its content.  The
ledger, a folder of Parquet files, records which version was scanned with
which version of which rule, and the spans that were found.  A run scans only
pairs of version and rule that the ledger lacks, once for all rows that hold
the same text, and joins the findings back to every row.  Everything runs as
built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

MASK = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if group ``group`` has at least ``least`` characters.  A new pattern needs a new version."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"(AKIA[A-Z0-9]+)", 1, 18),
    Rule("hex", 1, r"([0-9a-f]{16,})", 1, 16),
)

_LEDGER = "blob string, rule string, start bigint, end bigint"


def _blob(text: str) -> Column:
    return F.sha2(F.coalesce(F.encode(text, "UTF-8"), F.encode(F.lit(""), "UTF-8")), 256)


def _read(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger: a row per pair scanned, with null ends, and a row per span found; empty before its first run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(_LEDGER).parquet(folder) if there else spark.createDataFrame([], _LEDGER)


def _matches(text: Column, rule: Rule) -> Column:
    """An entry per match: its order, the characters since the match before, its length and whether it counts."""
    pattern = F.lit(rule.pattern)
    gaps, found, groups = (F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                           F.regexp_extract_all(text, pattern, F.lit(rule.group)))
    return F.transform(F.arrays_zip(found.alias("found"), groups.alias("counted"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap")),
                       lambda m, i: F.struct(F.lit(rule.name).alias("rule"), i.alias("at"), F.length(m["gap"]).alias("gap"),
                                             F.length(m["found"]).alias("length"), (F.length(m["counted"]) >= rule.least).alias("counts")))


def scan(documents: DataFrame, ledger: str, *, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> None:
    """Scan the texts that ``ledger`` lacks under ``rules``, and add them and their spans to it.

    One row stands for all rows with the same text.  A span is a whole match,
    in characters from 0, its end exclusive; matches of a rule do not overlap.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), _blob(text).alias("blob"))
    seen = _read(spark, ledger).where("end is null").groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    names = F.array(*(F.lit(r.name) for r in rules))
    todo = (rows.groupBy("blob").agg(F.min("key").alias("first")).join(seen, "blob", "left")
            .withColumn("todo", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))).where(F.size("todo") > 0)
            .select(F.col("blob").alias("due"), "first", "todo"))
    due = rows.join(todo, (F.col("blob") == F.col("due")) & F.col("key").eqNullSafe(F.col("first")))
    none = F.array().cast("array<struct<rule:string,at:int,gap:int,length:int,counts:boolean>>")
    found = F.concat(*(F.when(F.array_contains("todo", r.name) & F.col("text").rlike(r.pattern), _matches(F.col("text"), r)).otherwise(none)
                       for r in rules))
    scanned = F.transform("todo", lambda r: F.struct(r.alias("rule"), F.lit(-1).alias("at"), F.lit(0).alias("gap"),
                                                     F.lit(0).alias("length"), F.lit(False).alias("counts")))
    # Rows that repeat both key and text scan alike, so their matches are dropped here.
    matches = due.select("blob", F.inline(F.concat(scanned, found))).dropDuplicates(["blob", "rule", "at"])
    order = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(order)
    (matches.withColumn("end", end).where("counts or at < 0")
     .select("blob", "rule", F.when(F.col("at") >= 0, F.col("end") - F.col("length")).alias("start"),
             F.when(F.col("at") >= 0, F.col("end")).alias("end"))
     .write.mode("append").parquet(ledger))


def findings(documents: DataFrame, ledger: str, *, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: the spans that ``ledger`` has for each row's text, by start and then order of ``rules``.

    A column that is already named ``secrets`` is replaced.
    """
    place = reduce(lambda rest, r: F.when(F.col("rule") == r[1].name, r[0]).otherwise(rest), enumerate(rules), F.lit(None).cast("int"))
    kind = F.element_at(F.array(*(F.lit(r.kind) for r in rules)), F.col("place") + 1)
    spans = (_read(documents.sparkSession, ledger).where("end is not null").withColumn("place", place).where("place is not null")
             .distinct().groupBy(F.col("blob").alias("_blob"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "place", "end", kind.alias("kind")))).alias("_secrets")))
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string>>")
    # The documents' columns are numbered meanwhile, so that no name of theirs can clash.  The address is a column of its
    # own, so that the text is not shuffled unless it is asked for.  It is joined as bytes: the spans, grouped by its
    # letters, are then shuffled once more, without which adaptive execution could not split the copies of one text.
    kept = [c for c in documents.columns if c != "secrets"]
    addressed = documents.select(F.unhex(_blob(text)).alias("_address"), *(F.col(f"`{c}`").alias(f"_own_{i}") for i, c in enumerate(kept)))
    return (addressed.join(spans, F.col("_address") == F.unhex("_blob"), "left")
            .select(*(F.col(f"_own_{i}").alias(c) for i, c in enumerate(kept)), F.transform(
                F.coalesce("_secrets", none), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
            ).alias("secrets")))


def mask_secrets(documents: DataFrame, ledger: str, *, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``documents`` with every span that ``ledger`` has for a text replaced by a mark; overlapping spans share one."""
    names = documents.columns
    own = [f"_column_{i}" if c == "secrets" else c for i, c in enumerate(names)]
    marked = findings(documents.toDF(*own), ledger, rules=rules, text=text)
    nothing = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def joined(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        overlaps = (F.size(done) > 0) & (F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(-1)) > span["start"])
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(overlaps, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown))).otherwise(
            F.concat(done, F.array(F.struct(span["start"].alias("start"), span["end"].alias("end")))))

    spans = F.aggregate("secrets", nothing, joined)
    edges = F.arrays_zip(F.concat(F.array(F.lit(0).cast("bigint")), spans["end"]).alias("from"),
                         F.concat(spans["start"], F.array(F.length(text).cast("bigint"))).alias("to"))
    kept = F.transform(edges, lambda e: F.substring(F.col(text), (e["from"] + 1).cast("int"), (e["to"] - e["from"]).cast("int")))
    clean = F.when(F.size("secrets") > 0, F.array_join(kept, MASK)).otherwise(F.col(text))
    return marked.withColumn(text, clean).drop("secrets").toDF(*names)
