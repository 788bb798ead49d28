"""Token counts against whole texts given to the tokenizer at once."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from linebatch.llm.queries import tokenizer_file
from linebatch.llm.token_counts import count_tokens


def test_counts_are_those_of_whole_texts(spark, sf0001):
    r = random.Random(6)
    parts = ["word", " ", "  ", "\n", "\r\n", "\t", " ", " ", "　", "\u0085", "don't", "I'LL", "123", ".", "!?", "你好", "é",
             "\U0001f600", "<|endoftext|>", "\x1c", "​", " "]
    texts = [None, "", " ", "\n\n", "a" * 30_000, " " * 3000, *("".join(r.choices(parts, k=r.choice([3, 10, 60]))) for _ in range(1500))]
    texts += [row.text for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    file = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), file).collect()
    wrong = [(texts[x.doc_id], x.n_tokens) for x in got
             if x.n_tokens != len(tokenizer.encode(texts[x.doc_id] or "", add_special_tokens=False).ids)]
    assert not wrong[:5] and len(got) == len(texts)
    assert all(x.n_bytes == len((texts[x.doc_id] or "").encode()) for x in got)
