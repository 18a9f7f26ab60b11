import os

from tokenizers import Tokenizer

from recordforge.llm.token_counts import count_tokens


def test_counts_equal_the_library_and_known_texts_are_not_encoded_again(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", "one two", "one two", None, "a<|endoftext|>b <|endoftext|>", "ñ  \n\n x's", "z" * 5000]
    docs = spark.createDataFrame([*enumerate(texts), (0, "other text"), (None, "no key")], "doc_id long, text string")
    docs = docs.selectExpr("*", "'x' AS digest", "1 AS n_tokens")
    cache = str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    want = sorted((len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                  for t in [*texts, "other text", "no key"])
    for _ in range(2):
        got = count_tokens(docs, cache, path)
        assert sorted((r["n_bytes"], r["n_tokens"]) for r in got.collect()) == want
        assert spark.read.parquet(cache).count() == 7
    assert count_tokens(docs.limit(0), cache, path).count() == 0
    other = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert count_tokens(docs, cache, other).count() == len(want)
    assert spark.read.parquet(cache).count() == 14
