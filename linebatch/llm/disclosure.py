"""Personal data in texts, and the words that would still give it away once it is masked.

E-mail and IP addresses, card and phone numbers are found by rules.  Each
different one is an entity.  Words that stand near an entity can reveal it by
themselves; how strongly is estimated from the whole corpus, as in
information-theoretic sanitisation (Sanchez and Batet, "C-sanitized", 2016):
the pointwise mutual information of entity and word, divided by the
information of the entity.  At 1 every text with the word has the entity near
it; at 0 the word says nothing about it.  Words above a threshold are masked
in the texts that hold the entity.

Everything runs as built-in Spark expressions.  Rows with the same text share
an address, the SHA-256 of the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linebatch.operators.graph import written


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether 13 to 19 digits end in their check digit: every second one from the right counts double, less 9 if above 9."""
    digits = _digits(match)
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, size - place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.when(size.between(13, 19), F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0).otherwise(False)


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``valid`` holds."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]


# A match can only begin where a run of its first characters begins or where the last match ended.  Saying so, and
# giving back nothing of a run, keeps the search linear in texts with very long runs.
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
RULES = (
    Rule("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: m.isNotNull()),
    Rule("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"\A{_PART}(?:\.{_PART}){{3}}\z")),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)
KINDS = (*(r.kind for r in RULES), "word")

_LETTER = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"
#: Characters on either side of an entity in which words stand near it, and the shortest such word.
NEAR, SHORTEST = 80, 3


def _address(text: str) -> Column:
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def _words(text: Column) -> Column:
    """Distinct words, A-Z lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                                 F.lit(f"{_LETTER}{{{SHORTEST},}}"), F.lit(0)))


def _matches(text: Column, pattern: Column, kind: int, valid: Callable[[Column], Column]) -> Column:
    """Per match: its order, the characters since the match before, its length, whether it counts, itself and the text around it."""
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    parts = F.arrays_zip(found.alias("found"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), F.slice(gaps, F.lit(2), F.size(found)).alias("next"))
    return F.transform(parts, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("at"), F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("length"), valid(m["found"]).alias("counts"),
        F.lower(m["found"]).alias("entity"), F.concat_ws(" ", F.right(m["gap"], F.lit(NEAR)), F.left(m["next"], F.lit(NEAR))).alias("around")))


def _placed(matches: DataFrame) -> DataFrame:
    """Matches that count, with the place of each in its text: ``[address, kind, start, end, entity, around]``."""
    order = Window.partitionBy("address", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap").cast("bigint") + F.col("length")).over(order)
    # Rows with the same text match alike.
    return (matches.dropDuplicates(["address", "kind", "at"]).withColumn("end", end).where("counts")
            .select("address", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "entity", "around"))


def find_entities(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """The personal data of each different text, by ``RULES``: ``[address, kind, start, end, entity, around]``.

    ``kind`` is a place in ``KINDS``; spans are in characters from 0, their ends exclusive.
    """
    rows = documents.select(_address(text).alias("address"), F.col(text).alias("text")).where("text is not null")
    none = F.array().cast("array<struct<kind:int,at:int,gap:int,length:int,counts:boolean,entity:string,around:string>>")
    found = [F.when(F.col("text").rlike(r.pattern), _matches(F.col("text"), F.lit(r.pattern), i, r.valid)).otherwise(none) for i, r in enumerate(RULES)]
    return _placed(rows.select("address", F.inline(F.concat(*found))))


def revealing_words(documents: DataFrame, entities: DataFrame, *, text: str = "text", least: int = 3) -> DataFrame:
    """How strongly words near an entity reveal it: ``[kind, entity, word, disclosure]``.

    Only entities and pairs found in at least ``least`` different texts count:
    fewer say nothing about how often the two go together.  Their shares are
    those of all rows, so copies weigh alike on both sides.
    """
    addresses = documents.select(_address(text).alias("address"))
    copies = (addresses.join(entities.select("address").distinct(), "address", "left_semi").groupBy("address").agg(F.count("*").alias("copies")))
    near = (entities.select("kind", "entity", "address", F.explode(_words(F.col("around"))).alias("word")).distinct()
            .join(copies, "address").groupBy("kind", "entity", "word").agg(F.count("*").alias("texts"), F.sum("copies").alias("together")))
    known = (entities.select("kind", "entity", "address").distinct().join(copies, "address")
             .groupBy("kind", "entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("with_entity")))
    pairs = written(near.where(F.col("texts") >= least).drop("texts").join(known.where(F.col("texts") >= least).drop("texts"), ["kind", "entity"]))
    total = documents.count()
    spread = documents.select(F.explode(_words(F.col(text))).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    shared = F.log(F.col("together") * F.lit(float(total)) / (F.col("with_entity") * F.col("with_word")))
    # An entity of every text is no secret.
    return (pairs.join(spread, "word").where(F.col("with_entity") < total)
            .select("kind", "entity", "word", (shared / F.log(F.lit(float(total)) / F.col("with_entity"))).alias("disclosure")))


def find_private(documents: DataFrame, *, text: str = "text", least: int = 3, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """All spans to mask in each different text: ``[address, kind, start, end, action]``.

    ``action`` is 'mask' for personal data.  Words that reveal an entity of
    the same text to at least ``generalise`` or ``remove`` have that action,
    wherever they stand in it.  Texts without any span have no rows.
    """
    entities = written(find_entities(documents, text=text))
    telling = revealing_words(documents, entities, text=text, least=least).where(F.col("disclosure") >= generalise)
    due = written(entities.select("address", "kind", "entity").distinct().join(telling, ["kind", "entity"])
                  .groupBy("address", "word").agg(F.max("disclosure").alias("disclosure")))
    word = F.concat(F.lit(f"(?i)(?<!{_LETTER})(?:"), F.array_join(F.sort_array(F.collect_list("word")), "|"), F.lit(f")(?!{_LETTER})"))
    patterns = written(due.groupBy(F.col("address").alias("due")).agg(word.alias("pattern")))
    rows = documents.select(_address(text).alias("address"), F.col(text).alias("text")).join(patterns, F.col("address") == F.col("due"))
    found = _placed(rows.select("address", F.inline(_matches(F.col("text"), F.col("pattern"), len(RULES), lambda m: m.isNotNull()))))
    lowered = F.translate("entity", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (found.withColumn("word", lowered).join(due, ["address", "word"])
             .select("address", "kind", "start", "end", F.when(F.col("disclosure") >= remove, "remove").otherwise("generalise").alias("action")))
    return entities.select("address", "kind", "start", "end", F.lit("mask").alias("action")).unionByName(words)


def with_spans(documents: DataFrame, private: DataFrame, *, text: str = "text", out: str = "private") -> DataFrame:
    """``documents`` with the spans of ``find_private`` for each row's text, by kind and then start.

    A column that is already named ``out`` is replaced.
    """
    spans = private.groupBy(F.col("address").alias("_of")).agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "action"))).alias("_spans"))
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint,action:string>>")
    # Columns are numbered meanwhile, so that no name can clash.  The join is on bytes, which shuffles the grouped spans
    # once more: only so can adaptive execution split the many copies of one text.
    kept = [c for c in documents.columns if c != out]
    addressed = documents.select(F.unhex(_address(text)).alias("_address"), *(F.col(f"`{c}`").alias(f"_own_{i}") for i, c in enumerate(kept)))
    return (addressed.join(spans, F.col("_address") == F.unhex("_of"), "left")
            .select(*(F.col(f"_own_{i}").alias(c) for i, c in enumerate(kept)), F.coalesce("_spans", none).alias(out)))


def sanitise(documents: DataFrame, private: DataFrame, *, text: str = "text") -> DataFrame:
    """``documents`` with the spans of ``private`` replaced in their texts.

    Personal data gives way to its kind, such as ``[EMAIL]``; a revealing word
    to ``[NAME]`` if it begins with a capital, else to ``[WORD]``, or to nothing
    if it is to be removed.  Overlapping spans are replaced as one, by the first.
    """
    order = Window.partitionBy("address").orderBy("start", "kind")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(reached <= F.col("start"), F.lit(True)), 1).otherwise(0)
    joined = (private.withColumn("_new", begins).withColumn("_part", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy("address", "_part").agg(F.min(F.struct("start", "kind", "action")).alias("first"), F.max("end").alias("end"))
              .select("address", F.col("first.kind").alias("kind"), F.col("first.start").alias("start"), "end", F.col("first.action").alias("action")))
    marked = with_spans(documents.withColumn("_text", F.col(text)), joined, text="_text", out="_private")
    spans = F.array_sort("_private", lambda a, b: F.when(a["start"] < b["start"], -1).otherwise(1))
    begin, whole = F.lit(0).cast("bigint"), F.length("_text").cast("bigint")
    pieces = F.arrays_zip(F.concat(F.array(begin), spans["end"]).alias("from"), F.concat(spans["start"], F.array(whole)).alias("to"),
                          F.concat(spans, F.array(F.lit(None))).alias("span"))
    label = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def piece(p: Column) -> Column:
        span = p["span"]
        first = F.substring(F.col("_text"), (span["start"] + 1).cast("int"), F.lit(1))
        mark = (F.when(span.isNull() | (span["action"] == "remove"), "").when((span["kind"] == len(RULES)) & (F.lower(first) != first), "[NAME]")
                .otherwise(F.element_at(label, span["kind"] + 1)))
        return F.concat(F.substring(F.col("_text"), (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")), mark)

    clean = F.when(F.size("_private") > 0, F.array_join(F.transform(pieces, piece), "")).otherwise(F.col("_text"))
    return marked.withColumn(text, clean).select(*documents.columns)
