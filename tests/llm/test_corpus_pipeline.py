import random

import pytest

import corpus_pipeline
from recordforge.llm import decontamination, jaccard_join

SECRET = "0123456789abcdef0123456789"  # made up for the test


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    dice = random.Random(9)
    word = lambda: "".join(dice.choice("abcdefghij") for _ in range(5))
    fresh = lambda: [word() for _ in range(80)]
    passage, docs, labels = fresh()[:30], [], []
    for i in range(300):
        words = fresh()
        if i % 5 == 0:  # an insult made up for the test
            words[7] = "grobnik"
        docs.append((i, " ".join(words), "en", "s", 479))
        labels.append((i, 1, int(i % 5 == 0)))
    copy = docs[1][1].split()
    copy[-1] = "changed"
    docs += [(1000, " ".join(copy), "en", "s", 1), (1001, " ".join(fresh() + passage), "en", "s", 1),
             (1002, " ".join([*fresh(), SECRET, "end"]), "en", "s", 1), (1003, None, None, None, None), (1004, "", "en", None, 0),
             (1005, " ".join(fresh()), None, None, None), (1005, " ".join(fresh()), "en", "s", 2)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(passage)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_decision_takes_effect_and_clean_documents_stay(spark, tables):
    assert len(corpus_pipeline.STAGES) == 5
    rows = corpus_pipeline.run(spark, tables).collect()
    assert sorted(r["doc_id"] for r in rows) == [*(i for i in range(300) if i % 5), 1002, 1003, 1004, 1005, 1005]
    masked = next(r for r in rows if r["doc_id"] == 1002)
    assert masked["text"].endswith(" [SECRET] end") and masked["n_chars"] == len(masked["text"])
    assert all(r["n_tokens"] == len(r["ids"]) and (r["n_tokens"] > 0) == bool(r["text"]) for r in rows)


def test_stages_keep_the_columns_and_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs.limit(0), tables)
        assert out.columns == docs.columns and out.count() == 0
    assert jaccard_join.PERCENT == 75 and decontamination.MASKS
