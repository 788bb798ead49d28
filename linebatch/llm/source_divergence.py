"""How far the vocabularies of text sources lie apart, by chunk factorization.

Text is cut at white space into chunks, which are lower-cased, stripped of
punctuation around them, counted per document and summed up within each slice
of documents.  A chunk of letters alone is a term as it stands.  Every other
chunk that occurs anywhere is tokenized once, and its terms are joined back to
the counts.  So the work of tokenizing grows with the number of different
chunks, not with the corpus.

All figures are whole numbers: a term's share is given in billionths, with one
occurrence added to each term.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linebatch.llm.texts import batch_slices
from linebatch.operators.graph import written

#: Letters: A-Z, a-z and every character beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: The rest of ASCII, which chunks lose at both ends.
_NO_LETTERS = "".join(chr(i) for i in range(128) if not chr(i).isalpha())
SLICE_BYTES = 32 << 20
_COUNTS = pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("documents", pa.list_(pa.int64())), ("sources", pa.list_(pa.string())),
                     ("times", pa.list_(pa.int64()))])


def _lists(values: pa.Array, of: np.ndarray, many: int) -> pa.Array:
    """``values`` as one list for each of ``many`` rows; ``of``, sorted, tells where each belongs."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(many + 1)).astype(np.int32)), values)


def _chunk_counts(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """For each language, the occurrences of each chunk by source, and the first ``least`` documents that hold it.

    A row without a chunk lists all sources of each language.
    """
    lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    of_lang, of_source, sources = lang.indices.to_numpy().astype(np.int64), source.indices.to_numpy(), len(source.dictionary)
    document = np.unique(batch.column("id").fill_null(np.iinfo(np.int64).min).to_numpy(), return_inverse=True)[1]
    pieces = pc.ascii_split_whitespace(batch.column("text"))
    chunk = pc.ascii_lower(pc.utf8_trim(pc.list_flatten(pieces), characters=_NO_LETTERS)).dictionary_encode()
    many = max(len(chunk.dictionary), 1)
    per_document, times = np.unique(pc.list_parent_indices(pieces).to_numpy() * many + chunk.indices.to_numpy(), return_counts=True)
    row, code = np.divmod(per_document, many)
    cells, cell = np.unique(of_lang[row] * many + code, return_inverse=True)

    order = np.lexsort((document[row], cell))
    of, held = cell[order], document[row][order]
    fresh = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(held, prepend=-1) != 0))
    nth = np.arange(len(fresh)) - np.searchsorted(of[fresh], of[fresh])
    fresh = fresh[nth < least]
    documents = _lists(batch.column("id").take(pa.array(row[order][fresh])), of[fresh], len(cells))

    used, place = np.unique(cell * sources + of_source[row], return_inverse=True)
    summed = np.bincount(place, times, len(used)).astype(np.int64)
    names = source.dictionary.take(pa.array(used % max(sources, 1)))
    found = pa.table([lang.dictionary.take(pa.array(cells // many)), chunk.dictionary.take(pa.array(cells % many)), documents,
                      _lists(names, used // max(sources, 1), len(cells)), _lists(pa.array(summed), used // max(sources, 1), len(cells))], names=_COUNTS.names)
    groups, langs = np.unique(of_lang * sources + of_source), len(lang.dictionary)
    itself = pa.table([lang.dictionary, pa.nulls(langs, pa.string()), pa.nulls(langs, pa.list_(pa.int64())),
                       _lists(source.dictionary.take(pa.array(groups % sources)), groups // sources, langs), pa.nulls(langs, pa.list_(pa.int64()))],
                      names=_COUNTS.names)
    return pa.concat_tables([found.cast(_COUNTS), itself.cast(_COUNTS)]).combine_chunks().to_batches()[0]


def _counter(least: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text", SLICE_BYTES):
            if batch.num_rows:
                yield _chunk_counts(batch, least)

    return count


def chunk_counts(documents: DataFrame, *, least: int = 3, key: str = "doc_id", text: str = "text", lang: str = "lang",
                 source: str = "source") -> DataFrame:
    """``[lang, chunk, documents, sources, times]`` for each slice of the documents; null texts and names read as ''.

    ``times`` counts the chunk for each of ``sources``.  ``documents`` lists up
    to ``least`` keys, enough to tell whether a chunk or term is found in that
    many documents.  Rows that share a key are one document.  Rows with a null
    chunk list all sources of a language.
    """
    rows = documents.select(F.col(key).cast("bigint").alias("id"), *(F.coalesce(F.col(c), F.lit("")).alias(name)
                                                                     for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    return rows.mapInArrow(_counter(least), "lang string, chunk string, documents array<bigint>, sources array<string>, times array<bigint>")


def chunk_terms(chunks: DataFrame) -> DataFrame:
    """The terms of each distinct ``chunk``, A-Z lower-cased, a repeated term as often as it occurs: ``[chunk, term]``."""
    lower = F.translate("chunk", string.ascii_uppercase, string.ascii_lowercase)
    return chunks.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))


def _share(times: str, total: str, terms: str) -> Column:
    """Billionths, from 1, of a term with ``times`` occurrences among ``total`` of ``terms`` different ones."""
    return F.expr(f"1 + cast(1000000000 as decimal(10,0)) * cast({times} + 1 as decimal(19,0)) div cast({total} + {terms} as decimal(19,0))")


def _apart(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div {q}"


def source_divergence(documents: DataFrame, *, least: int = 3, top: int = 200, key: str = "doc_id", text: str = "text",
                      lang: str = "lang", source: str = "source") -> DataFrame:
    """How far each source's use of words lies from the other sources of its language, and by which terms.

    Only terms found in at least ``least`` documents of a language count.  With
    a term's shares p and q in billionths, its distance is (p - q)^2 / q,
    rounded down.  Returns ``[lang, source, part, item, value, rank]``:

    * part ``pair``: ``item`` is another source of the language, with q its
      shares, and ``value`` the sum over all terms;
    * part ``term``: ``item`` is one of the ``top`` terms that the source uses
      more than its language does, with q the language's shares.

    A source without words still has its pairs, and one with no other source
    in its language none; an empty table gives no rows.
    """
    counted = written(chunk_counts(documents, least=least, key=key, text=text, lang=lang, source=source))
    lettered = F.col("chunk").rlike(f"^{TERM}$")
    mixed = counted.where("chunk is not null").where(~lettered)
    terms = (counted.where(lettered).withColumn("term", F.col("chunk"))
             .unionByName(mixed.join(chunk_terms(mixed), "chunk")))
    # One row may list enough documents by itself; only the others are compared document by document.
    enough = F.size("documents") >= least
    kept = (terms.where(enough).select("lang", "term").unionAll(
        terms.where(~enough).select("lang", "term", F.explode("documents").alias("document")).distinct()
        .groupBy("lang", "term").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("lang", "term")).distinct())
    per_source = F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("times").alias("times")))
    used = written(terms.select("lang", "term", per_source).groupBy("lang", "source", "term").agg(F.sum("times").alias("times"))
                   .join(kept, ["lang", "term"]))

    size = used.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    totals = used.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = written(counted.where("chunk is null").select("lang", F.explode("sources").alias("source")).distinct().join(size, "lang", "left").join(totals, ["lang", "source"], "left")
              .fillna(0, ["terms", "total"]).withColumn("rest", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(1)))
    shares = written(used.join(groups, ["lang", "source"]).select("lang", "source", "term", "times", "rest", _share("times", "total", "terms").alias("p")))
    by_value = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    # Most terms are absent from most sources and have the same share there, ``rest``.  So the sum over all terms starts
    # from two such shares and is mended by the terms of either source, counted by share, and by those of both.
    one, other = (groups.select("lang", F.col("source").alias(s), F.col("rest").alias(f"rest_{s}"), "terms") for s in "ab")
    pairs = one.join(other.drop("terms"), "lang").where("a != b")
    none = _apart("rest_a", "rest_b")
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    in_a = pairs.join(levels.withColumnRenamed("source", "a"), ["lang", "a"]).select("lang", "a", "b", F.expr(f"n * ({_apart('p', 'rest_b')} - {none})").alias("value"))
    in_b = pairs.join(levels.withColumnRenamed("source", "b"), ["lang", "b"]).select("lang", "a", "b", F.expr(f"n * ({_apart('rest_a', 'p')} - {none})").alias("value"))
    of_a, of_b = (shares.select("lang", "term", F.col("source").alias(s), F.col("rest").alias(f"rest_{s}"), F.col("p").alias(f"p_{s}")) for s in "ab")
    mended = lambda a, b: F.expr(f"sum({_apart(f'p_{a}', f'p_{b}')} - {_apart(f'p_{a}', f'rest_{b}')} - {_apart(f'rest_{a}', f'p_{b}')}"
                                 f" + {_apart(f'rest_{a}', f'rest_{b}')})")
    in_both = (of_a.join(of_b, ["lang", "term"]).where("a < b").groupBy("lang", "a", "b").agg(mended("a", "b").alias("there"), mended("b", "a").alias("back"))
               .select("lang", F.expr("inline(array(struct(a, b, there as value), struct(b as a, a as b, back as value)))")))
    absent = pairs.select("lang", "a", "b", F.expr(f"terms * ({none})").alias("value"))
    pair = (absent.unionAll(in_a).unionAll(in_b).unionAll(in_both).groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item"))
            .agg(F.sum("value").alias("value")).withColumn("rank", by_value))

    whole = used.groupBy("lang", "term").agg(F.sum("times").alias("times"))
    overall = whole.join(whole.groupBy("lang").agg(F.sum("times").alias("total"), F.count("*").alias("terms")), "lang").select(
        "lang", "term", _share("times", "total", "terms").alias("q"))
    term = (shares.join(overall, ["lang", "term"]).where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value"))
            .withColumn("rank", by_value).where(F.col("rank") <= top))
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pair, "pair").unionAll(columns(term, "term"))
