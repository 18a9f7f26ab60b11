import hashlib
import os
import random

import pytest
import tiktoken

from recordforge.llm.byte_bpe import decode, encode, read_ranks, round_trip
from recordforge.llm.token_counts import SPLIT


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks_path):
    dice = random.Random(5)
    texts = ["", " ", "a", "it's  two\n\n words ", "ñandú 北京 😀é", "\t\t x", "aaaa" * 300, "ab" * 700, " " * 500 + "x",
             "<|endoftext|>", "\0\x01", *("".join(dice.choice("thein reñ9'") for _ in range(400)) for _ in range(20))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, " "), (None, "a"), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    with open(ranks_path, "rb") as file:
        library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(file.read()), special_tokens={})
    got = decode(encode(docs, ranks_path), ranks_path).collect()
    assert len(got) == len(rows)
    assert got == round_trip(docs, ranks_path).collect()
    for row in got:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_empty_table(spark, ranks_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, ranks_path), ranks_path).count() == 0
    assert round_trip(docs, ranks_path).count() == 0
