"""Verbatim matches against a search for every window in every text."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from linebatch.llm.suffix_arrays import TestItems as Items
from linebatch.llm.suffix_arrays import find_leaks, remove_leaked, verbatim_matches
from linebatch.llm.texts import ALPHANUMERIC, hashed_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits_by_windows(text, items, window):
    found = words(text)
    hit, ids = set(), set()
    for item_id, item in items:
        of_item = words(item)
        size = min(window, len(of_item))
        windows = {tuple(of_item[i:i + size]) for i in range(len(of_item) - size + 1)} if size else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i:i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(item_id)
    return len(found), len(hit), ids


def invented(seed):
    """Made-up items and texts over few words, so that matches overlap and repeat."""
    r = random.Random(seed)
    some = lambda n: r.choices(["a", "b", "cé", "D4"], k=n)
    items = [("i1", None), ("i2", "..."), ("i3", "b, A"), *((f"j{i}", " ".join(some(r.choice([5, 12, 14, 40])))) for i in range(12))]
    items += [items[-1], ("copy", items[-1][1])]
    texts = [(1, None), (2, ""), (3, "!"), (4, "b a"), (5, "a")]
    for i in range(60):
        own = some(r.choice([3, 30, 200]))
        at = r.randrange(len(own))
        texts.append((10 + i, r.choice([" ", "-", ". "]).join(own[:at] + words(r.choice(items)[1]) + own[at:])))
    return texts, items


def test_matches_are_those_of_all_windows(spark):
    texts, items = invented(4)
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = {key: hits_by_windows(text, items, 10) for key, text in texts}
    assert any(n for _, n, _ in want.values()) and not all(n for _, n, _ in want.values())
    for block_bytes in (1 << 20, 100):
        got = find_leaks(documents, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in got} == want
    kept = remove_leaked(documents, benchmark)
    assert {r.doc_id for r in kept.collect()} == {key for key, (_, n, _) in want.items() if not n}


def test_matches_say_where_they_lie(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    documents = spark.createDataFrame([(1, f"x y {passage} z")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([("q", f"u {passage}")], "item_id string, text string")
    assert [tuple(m) for m in find_leaks(documents, benchmark).first().matches] == [("q", 1, 2, 15)]


def test_longest_match_of_each_text_and_item():
    texts, items = invented(7)
    hashes, rows = hashed_words(pa.array([t for _, t in texts], pa.string()), ALPHANUMERIC)
    known = [(key, text) for key, text in items if text is not None]
    found = verbatim_matches(hashes, rows, Items.of([k for k, _ in known], [t for _, t in known], 10))[1]
    want = {}
    for t, (_, text) in enumerate(texts):
        for i, (_, item) in enumerate(known):
            a, b = words(text), words(item)
            best, above = 0, [0] * (len(b) + 1)
            for x in a:
                above = [0] + [above[k] + 1 if x == y else 0 for k, y in enumerate(b)]
                best = max(best, *above)
            if b and best >= min(10, len(b)):
                want[t, i] = best
    assert {(t, i): n for t, _, i, _, n in found.tolist()} == want and len(found) == len(want)


def test_a_million_equal_words():
    items = Items.of(["zeros", "pairs"], ["0 " * 1000, "0 1 " * 500], 10)
    hashes, rows = hashed_words(pa.array(["0 " * 1_000_000, "0 1 " * 100_000, "1 " * 50]), ALPHANUMERIC)
    spans, longest = verbatim_matches(hashes, rows, items)
    assert spans.tolist() == [[0, 0, 1_000_000], [1, 0, 200_000]]
    assert np.array_equal(longest[:, [0, 2, 4]], [[0, 0, 1000], [1, 1, 1000]])
