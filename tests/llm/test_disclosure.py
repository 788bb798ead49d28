"""Personal data against plain patterns, and revealing words on a small corpus.

All addresses, numbers and texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from linebatch.llm import disclosure
from linebatch.llm.queries import private_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind, match):
    digits = [int(c) for c in match if c.isascii() and c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if counts(k, m[0])]


def spans(df):
    return {r.doc_id: [(disclosure.KINDS[s.kind], s.start, s.end) for s in r.private if s.kind < 4] for r in df.collect()}


SCHEMA = "doc_id bigint, text string, private int, address string, _of string"


def test_personal_data_matches_plain_patterns(spark):
    random.seed(2)
    parts = ["a.b", "@", "x.org", ".", "-", "_", "%", "+", "1", "00", "255", "256", " ", "4111 1111 1111 1111", "4111-1111-1111-1112", "(", ")", "é", "😀", "+49 30",
             "123456", "10.0.0.1", "\n", "me@mail.example.com"]
    texts = ["".join(random.choices(parts, k=random.randrange(25))) for _ in range(600)]
    texts += [None, "", "a@b.c_x@d.fr", "1.2.3.4.5.6.7.8", "001.02.3.255", "a" * 3000 + " a@b.cd", "7" * 3000, "1." * 3000, "+1" + " " * 3000 + "x",
              "me@mail.example.com " * 3000]
    documents = spark.createDataFrame([(i, t, 1, "own", "own") for i, t in enumerate(texts + texts[:5])], SCHEMA)
    found = disclosure.with_spans(documents, disclosure.find_private(documents))
    assert found.columns == ["doc_id", "text", "address", "_of", "private"]
    assert spans(found) == {i: plain(t) for i, t in enumerate(texts + texts[:5])}


def test_very_long_runs(spark):
    """Runs for which a search from every character would take hours."""
    texts = {0: "a" * 1_000_000 + " a@b.cd", 1: "7" * 1_000_000, 2: "+1" + " " * 1_000_000 + "x"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert spans(disclosure.with_spans(documents, disclosure.find_entities(documents).selectExpr(
        "address", "kind", "start", "end", "'mask' as action"))) == {0: [("email", 1_000_001, 1_000_007)], 1: [], 2: []}


def corpus(spark):
    """Only texts about the invented Zorblax name one address; 'office' stands near it too, but also in most other texts."""
    own = [f"Zorblax {w} office mail zor@example.org now. The zorblax {w}" for w in ("red", "green", "blue", "grey")]
    rest = [f"the office of {i} is open {'abcdefgh'[i % 8] * 4}" for i in range(60)]
    once = ["only here: unique@example.org by Quibble"] * 5
    return spark.createDataFrame(list(enumerate(own + rest + once)), "doc_id bigint, text string")


def test_words_that_reveal_an_entity_are_masked(spark):
    documents = corpus(spark)
    private = disclosure.find_private(documents)
    clean = {r.doc_id: r.text for r in disclosure.sanitise(documents, private).collect()}
    assert clean[0] == " red office  [EMAIL] . The  red"
    assert clean[10] == documents.collect()[10].text
    assert clean[64] == "only here: [EMAIL] by Quibble", "copies of one text are no evidence"
    softer = disclosure.sanitise(documents, disclosure.find_private(documents, remove=1.1))
    assert softer.where("doc_id = 0").first().text == "[NAME] red office [WORD] [EMAIL] [WORD]. The [WORD] red"


def test_empty_table(spark):
    documents = spark.createDataFrame([], SCHEMA)
    private = disclosure.find_private(documents)
    assert disclosure.with_spans(documents, private).collect() == [] and disclosure.sanitise(documents, private).collect() == []


def test_query_columns(spark, tmp_path):
    corpus(spark).write.parquet(f"{tmp_path}/documents.parquet")
    row = private_documents(spark, str(tmp_path)).where("doc_id = 64").first()
    assert row.n_email == 1 and row.spans == "email:11:29"
    assert row.base_sha256 == hashlib.sha256(b"email:11:29").hexdigest()
