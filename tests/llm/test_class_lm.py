import math
import random
from collections import Counter

import pytest
import pyspark.sql.functions as F

from recordforge.llm import class_lm
from recordforge.llm.class_lm import score_texts

def held():
    return F.coalesce(F.col("doc_id"), F.lit(1)) % 7 == 2


def test_base_scores_equal_their_definition(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "PACK_BYTES", 300)
    monkeypatch.setattr(class_lm, "FREQUENT", 20)
    dice = random.Random(6)
    texts = ["", None, "A a\tB", *(" ".join(dice.choice("abcdefghijklmnopqrs") * dice.randint(1, 3) for _ in range(dice.randint(0, 40)))
                                   for _ in range(150))]
    rows = [*enumerate(texts), (5, "new words here"), (None, "a b"), (9, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS held")
    tokens = lambda t: [*(t or "").lower().split(), None]
    learned = Counter(w for i, t in rows if (i or 1) % 7 != 2 for w in tokens(t))
    total = sum(learned.values())
    want = sorted(((i if i is not None else -1), len(tokens(t)), sum(w in learned for w in tokens(t)),
                   round(sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in tokens(t)), 6)) for i, t in rows)
    got = score_texts(docs, held()).collect()
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == want
    assert {r["train_tokens"] for r in got} == {total} and all(r["score"] < 0 for r in got)


def test_classes_predict_held_out_texts_better_than_counts(spark):
    dice = random.Random(7)
    nouns, verbs = ([f"{kind}{i}" for i in range(150)] for kind in "nv")
    texts = [(i, " ".join(dice.choice((nouns, verbs)[k % 2]) for k in range(60))) for i in range(700)]
    rows = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), held()).filter("held_out").collect()
    assert len(rows) == 100
    gain = sum(r["score"] - r["base_score"] for r in rows) / sum(r["n_tokens"] for r in rows)
    assert gain == pytest.approx(math.log10(2), abs=0.06)


def test_scores_do_not_depend_on_how_texts_are_packed(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "FREQUENT", 40)
    dice = random.Random(8)
    frequent, rare = ([f"{kind}{i}" for i in range(n)] for kind, n in (("f", 40), ("r", 60)))
    texts = [(i, " ".join(dice.choice(rare if dice.random() < 0.2 else frequent[i % 4::4]) for _ in range(40))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)

    def scores(size):
        monkeypatch.setattr(class_lm, "PACK_BYTES", size)
        return {r["doc_id"]: r["score"] for r in score_texts(docs, held()).collect()}

    assert scores(500) == pytest.approx(scores(1 << 24), abs=1e-9)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, held()).count() == 0
    assert score_texts(spark.createDataFrame([(2, "a b")], docs.schema), held()).count() == 1
