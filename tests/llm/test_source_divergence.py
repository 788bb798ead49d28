"""Divergence of sources against a plain version that counts every term of every text.

All texts are made up for the test.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from linebatch.llm.source_divergence import chunk_terms, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, chunk int, term string"


def plain(rows, least=3, top=200):
    used, found = defaultdict(Counter), defaultdict(set)
    for key, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        used[lang, source].update(terms)
        for t in terms:
            found[lang, t].add(key)
    kept = defaultdict(list)
    for (lang, term), keys in found.items():
        if len(keys) >= least:
            kept[lang].append(term)

    def shares(counts, terms):
        total = sum(counts[t] for t in terms)
        return {t: 1 + 1_000_000_000 * (counts[t] + 1) // (total + len(terms)) for t in terms}

    apart = lambda p, q: (p - q) * (p - q) // q
    out = set()
    for lang, source in used:
        p, terms = shares(used[lang, source], kept[lang]), kept[lang]
        whole = shares(sum((c for (x, _), c in used.items() if x == lang), Counter()), terms)
        pair = [(other, sum(apart(p[t], q[t]) for t in terms)) for x, other in used if x == lang and other != source
                for q in [shares(used[lang, other], terms)]]
        term = [(t, apart(p[t], whole[t])) for t in terms if used[lang, source][t] and p[t] > whole[t]]
        for part, items, most in (("pair", pair, None), ("term", term, top)):
            ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
            out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def test_matches_the_plain_version(spark):
    random.seed(1)
    words = ["the", "The,", "été", "ÉTÉ", "a-b", "b_a", "x1x", "42", "don't", "(the)", "日本語", "no break", "rare", "o.k."]
    rows = [(i, " \t\n".join(random.choices(words, range(1, 15), k=random.randrange(30))), random.choice(["en", "fr"]), random.choice("abcd"))
            for i in range(120)]
    rows += [(1000, None, "en", "empty"), (1001, "", None, None), (1002, "the the", "xx", "alone"), (1, "only once", "en", "a"), (None, "the", "fr", None),
             (1003, "word " * 50_000, "en", "a"), (1004, "x" * 100_000, "en", "b"), (3, rows[3][1], rows[3][2], rows[3][3])]
    documents = spark.createDataFrame([(*r, 7, "own") for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in source_divergence(documents, top=5).collect()]
    assert set(got) == plain(rows, top=5) and len(got) == len(set(got))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_chunk_is_tokenized_once(spark):
    chunks = spark.createDataFrame([("A-b,a",), ("A-b,a",), ("12",)], "chunk string")
    assert sorted(r.term for r in chunk_terms(chunks).collect()) == ["a", "a", "b"]
