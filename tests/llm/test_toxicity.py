import random

import pytest

from recordforge.llm import toxicity

# Insults and texts here are made up for the test.
INSULTS = ("grobnik", "snarfel")


@pytest.fixture(scope="module")
def tables(spark):
    dice = random.Random(11)
    syllables = ["ta", "re", "mo", "lin", "do", "ves", "pa", "cu"]
    texts, labels = [], []
    for i in range(600):
        words = ["".join(dice.choice(syllables) for _ in range(dice.randint(1, 4))) for _ in range(40)]
        toxic = i % 6 == 0
        if toxic:
            words[dice.randrange(40)] = dice.choice(INSULTS) + dice.choice(["", "s", "!"])
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    disguised = ["pata gr0bn1k do", "remo g r o b n i k pa", "lindo snaaaarfel ves", "ta $narfel cu", "s.n.a.r.f.e.l"]
    texts += [(1000 + i, t) for i, t in enumerate(disguised)] + [(2000, ""), (2001, None), (2002, "pata 100 $$$ !!!"), (None, "do"), (0, "re")]
    labels += [(None, 1), (5000, None), (0, 1)]
    return (spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS features"),
            spark.createDataFrame(labels, "doc_id long, toxic int").selectExpr("*", "'x' AS text"))


def test_disguised_words_are_restored_and_scored(tables):
    docs, labels = tables
    model = toxicity.learn(docs, labels)
    restored = {r["doc_id"]: r["restored"] for r in toxicity.restore(docs.filter("doc_id >= 1000"), model.letters).collect()}
    assert "grobnik" in restored[1000] and "grobnik" in restored[1001]
    assert "snarfel" in restored[1002] and "snarfel" in restored[1003] and "snarfel" in restored[1004]
    rows = toxicity.score(docs, model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        plain = row["doc_id"] in (None, 2000, 2001, 2002) or row["doc_id"] < 1000 and row["doc_id"] % 6 or row["text"] == "re"
        assert (row["toxicity"] >= 0.5) == (not plain), row


def test_no_labels_or_one_class_gives_one_score(tables):
    docs, labels = tables
    for kept, high in ((labels.limit(0), False), (labels.filter("toxic = 1"), True)):
        scores = {r["toxicity"] for r in toxicity.score(docs, toxicity.learn(docs, kept)).collect()}
        assert len(scores) == 1 and (scores.pop() > 0.5) == high
    assert toxicity.score(docs.limit(0), toxicity.learn(docs.limit(0), labels)).count() == 0
