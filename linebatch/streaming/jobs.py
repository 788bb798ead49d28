"""Structured Streaming versions of the jobs.

Sources are folders of Parquet files landed in arrival order; each ``run_*``
function processes what has landed since its last run (``availableNow``
trigger), commits its progress in its checkpoint folder, and returns the
current output read back as a batch DataFrame.  Stopping a run at any point
and running it again neither loses nor repeats rows:

* append outputs go to Spark's file sink, which commits each micro-batch
  exactly once through its metadata log;
* running aggregates keep their state in the state store and append the
  rows that changed to a Parquet table (``linebatch.streaming.results``).

"First arrival" de-duplication keeps, per key, the row with the smallest
``(ingested_at, line_id)`` as a running minimum in the state store, so it
stays on the JVM and does not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from linebatch.functions.timeparts import hour_start
from linebatch.operators.text import explode_tokens
from linebatch.sources.loaders import load_scores, score_rejects
from linebatch.streaming.results import append_to, read_current

_TYPES = {"bigint": LongType(), "string": StringType(), "timestamp": TimestampType()}


def _schema(*fields: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind]) for name, kind in fields])


CORPUS_SCHEMA = _schema(("line_id", "bigint"), ("path", "string"), ("line_no", "bigint"), ("line", "string"),
                        ("written_at", "timestamp"), ("ingested_at", "timestamp"))
LINE_SCHEMA = _schema(("line_id", "bigint"), ("path", "string"), ("line_no", "bigint"), ("line", "string"))

WORD_COUNT_SCHEMA = _schema(("word", "string"), ("cnt", "bigint"))
HOURLY_COUNT_SCHEMA = _schema(("hour", "timestamp"), ("word", "string"), ("cnt", "bigint"))
SCORE_AVERAGE_SCHEMA = _schema(("name", "string"), ("lines", "bigint"), ("average", "bigint"))
DISTINCT_LINE_SCHEMA = _schema(("line", "string"), ("first_line_id", "bigint"), ("first_ingested_at", "timestamp"))
MERGED_LINE_SCHEMA = _schema(("line", "string"), ("first_line_id", "bigint"), ("copies", "bigint"))


# By default the file source skips files whose modification time lies a week behind the newest one; copies keep old times.
ANY_AGE = {"maxFileAge": "36500d"}


def read_landed(spark: SparkSession, landing: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``landing``, oldest files first, however old they are."""
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _run(spark: SparkSession, writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Process everything landed so far, then stop; progress is kept in ``checkpoint``.

    ``state_partitions`` sets how many partitions the query's shuffles and
    state store use.  It is taken from the session when the query first
    starts and then kept in the checkpoint, and adaptive execution does not
    coalesce stateful shuffles, so it should match the data: a few per core
    for small streams, thousands for a stream of terabytes.  The session
    setting is changed only while the query starts.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if state_partitions else None
    if previous is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# ---------------------------------------------------------------- first arrivals

def first_arrivals_stream(stream: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Update-mode stream of each key's first-arriving row: ``[columns...]``.

    The state per key is the smallest ``(ingested_at, line_id, ...)``, an
    ordinary streaming aggregate.  A row passes in the micro-batch that brings
    it, so later copies pass nothing on.  Where rows land out of order, an
    earlier one that comes later passes too and takes the place of the first.
    """
    carried = ["ingested_at", "line_id"] + [c for c in columns if c not in keys + ["ingested_at", "line_id"]]
    # All rows of a micro-batch share this time, also when it is replayed.
    timed = stream.withColumn("_batch_time", F.current_timestamp())
    first = timed.groupBy(*keys).agg(F.min(F.struct(*carried, "_batch_time")).alias("_first"), F.max("_batch_time").alias("_now"))
    return first.where("_first._batch_time = _now").select(
        *[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in columns])


def run_dedup_redeliveries(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           state_partitions: int | None = None) -> DataFrame:
    """Keep, for every file line ``(path, line_no)``, its first-arriving row; later copies never replace it.

    Each micro-batch appends the file lines that it brings for the first time to ``table``.
    """
    stream = read_landed(spark, landing, CORPUS_SCHEMA, max_files_per_trigger)
    passed = first_arrivals_stream(stream, ["path", "line_no"], CORPUS_SCHEMA.fieldNames())
    _run(spark, passed.writeStream.outputMode("update").foreachBatch(append_to(table)),
         checkpoint, state_partitions)
    return read_current(spark, table, CORPUS_SCHEMA, ["path", "line_no"])


def run_distinct_lines(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       state_partitions: int | None = None) -> DataFrame:
    """Each non-NULL line value with its first-arriving row: ``[line, first_line_id, first_ingested_at]``."""
    stream = read_landed(spark, landing, CORPUS_SCHEMA, max_files_per_trigger)
    rows = stream.filter(F.col("line").isNotNull())
    passed = first_arrivals_stream(rows, ["line"], ["line", "line_id", "ingested_at"])
    out = passed.select("line", F.col("line_id").alias("first_line_id"),
                        F.col("ingested_at").alias("first_ingested_at"))
    _run(spark, out.writeStream.outputMode("update").foreachBatch(append_to(table)),
         checkpoint, state_partitions)
    return read_current(spark, table, DISTINCT_LINE_SCHEMA, ["line"])


# ---------------------------------------------------------------- running aggregates

def word_count_stream(stream: DataFrame) -> DataFrame:
    """Running token counts of a stream of lines: ``[word, cnt]``."""
    return (explode_tokens(stream.select("line"), "line")
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def run_word_count(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   state_partitions: int | None = None) -> DataFrame:
    """Keep a word-count table current over every row landed in ``source`` (re-deliveries count)."""
    stream = read_landed(spark, source, CORPUS_SCHEMA, max_files_per_trigger)
    counts = word_count_stream(stream)
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(append_to(table)),
         checkpoint, state_partitions)
    return read_current(spark, table, WORD_COUNT_SCHEMA, ["word"])


def run_windowed_word_count(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            watermark: str = "1 day",
                            max_files_per_trigger: int | None = None,
                            state_partitions: int | None = None) -> DataFrame:
    """Token counts per hour of writing time; rows older than the watermark when they arrive are dropped.

    The watermark trails the latest writing time seen by ``watermark``, so
    state for hours older than that is released and late rows no longer
    change them.  Returns ``[hour, word, cnt]`` as currently published.
    """
    stream = read_landed(spark, landing, CORPUS_SCHEMA, max_files_per_trigger)
    lines = stream.withWatermark("written_at", watermark).select(F.window("written_at", "1 hour").alias("w"), "line")
    counts = (explode_tokens(lines, "line", keep=("w",)).groupBy("w", "word")
                    .agg(F.count(F.lit(1)).alias("cnt"))
                    .select(hour_start(F.col("w.start")).alias("hour"), "word", "cnt"))
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(append_to(table)),
         checkpoint, state_partitions)
    return read_current(spark, table, HOURLY_COUNT_SCHEMA, ["hour", "word"])


def run_score_average(spark: SparkSession, landing: str, table: str, quarantine: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      state_partitions: int | None = None) -> DataFrame:
    """Keep each name's valid line count and truncated average current; quarantine malformed lines.

    Two queries share the source: the running aggregate (state: a 64-bit sum
    and a count per name) and the quarantine (exactly-once file sink).
    """
    stream = read_landed(spark, landing, LINE_SCHEMA, max_files_per_trigger)
    scores = load_scores(stream, on_error="drop", keep=())
    agg = (scores.groupBy("name")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("score").cast("bigint")).alias("_total"))
                 .select("name", "lines", F.expr("_total div lines").cast("bigint").alias("average")))
    _run(spark, agg.writeStream.outputMode("update").foreachBatch(append_to(table)),
         f"{checkpoint.rstrip('/')}/averages", state_partitions)
    rejects = score_rejects(read_landed(spark, landing, LINE_SCHEMA, max_files_per_trigger))
    _run(spark, rejects.writeStream.format("parquet").option("path", quarantine).outputMode("append"),
         f"{checkpoint.rstrip('/')}/quarantine", state_partitions)
    return read_current(spark, table, SCORE_AVERAGE_SCHEMA, ["name"])


def run_dedup_lines_merge(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          state_partitions: int | None = None) -> DataFrame:
    """Upsert landed record batches into a distinct-line table ``[line, first_line_id, copies]``.

    A row id already merged is remembered in state and never counted again,
    even if its batch lands twice.
    """
    stream = read_landed(spark, landing, LINE_SCHEMA, max_files_per_trigger)
    merged = (stream.dropDuplicates(["line_id"])
                    .groupBy("line")
                    .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies")))
    _run(spark, merged.writeStream.outputMode("update").foreachBatch(append_to(table)),
         checkpoint, state_partitions)
    return read_current(spark, table, MERGED_LINE_SCHEMA, ["line"])


def run_word_count_incremental(spark: SparkSession, landing: str, workdir: str,
                               max_files_per_trigger: int | None = None,
                               state_partitions: int | None = None) -> DataFrame:
    """Word counts over landed corpus files, counting each file line ``(path, line_no)`` once.

    Two chained streams, each committing its own progress.  The first keeps
    the first-arriving row of every file line (the record of counted lines).
    The second reads that table as it grows, passes each file
    line on once (``dropDuplicates`` state), and keeps the word counts
    current.  Since files land in arrival order, the first row published for
    a file line is its final one, so a stopped run resumes without double
    counting.
    """
    root = workdir.rstrip("/")
    lines_table = f"{root}/counted_lines"
    run_dedup_redeliveries(spark, landing, lines_table, f"{root}/checkpoints/counted_lines",
                           max_files_per_trigger, state_partitions)
    once = read_landed(spark, f"{lines_table}/*", CORPUS_SCHEMA).dropDuplicates(["path", "line_no"])
    counts = word_count_stream(once)
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(append_to(f"{root}/word_counts")),
         f"{root}/checkpoints/word_counts", state_partitions)
    return read_current(spark, f"{root}/word_counts", WORD_COUNT_SCHEMA, ["word"])
