import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from recordforge.llm.quality import MEASURES, RULES, estimate, judge, measure, measured

WORD = " ".join


def brute_force(text):
    words = [w for w in text.translate(str.maketrans(dict.fromkeys("\t\n\v\f\r", " "))).split(" ") if w]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


@given(st.text(alphabet="ab \n\t\x0b\x1cñ #😀", max_size=60))
def test_measures_equal_their_definition(text):
    assert measure(text)[:5] == brute_force(text)


def test_good_and_bad_texts_are_told_apart_without_labels(spark):
    dice = random.Random(3)
    fresh = lambda: "".join(dice.choice("abcdefghijklmno") for _ in range(dice.randint(2, 9)))
    rows = []
    for i in range(400):
        words = [fresh() for _ in range(120)]
        bad = i % 8 == 0
        if bad and i % 16:
            words = [w + "$$$" for w in words]
        elif bad:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, WORD(words), bad))
    odd = [(None, None, True), (1, "", True), (1, "a" * 100_000, True)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, bad boolean").selectExpr("*", "1 AS n_words")
    table = judge(measured(docs))
    assert table.count() == len(rows) + 3
    bad = {i for i, _, b in rows if b}
    verdicts = {r["doc_id"]: r["good"] for r in table.filter("n_words = 120").collect()}
    assert verdicts == {i: i not in bad for i in range(400)}
    assert judge(measured(docs.limit(0))).count() == 0
    assert len(measure("")) == len(MEASURES)


def test_a_rule_that_contradicts_all_others_counts_little():
    dice = np.random.default_rng(1)
    good = dice.random(4000) < 0.8
    votes = np.stack([np.where(dice.random(4000) < 0.9, good, ~good) * 2 - 1 for _ in range(4)]
                     + [dice.choice([-1, 1], 4000)], axis=1)
    model = estimate(*np.unique(votes, axis=0, return_counts=True))
    weights = np.array(model.weights)
    assert (weights[:4, 2] - weights[:4, 0] > 3).all() and abs(weights[4, 2] - weights[4, 0]) < 1
    assert len(estimate(np.empty((0, 2), dtype=int), np.empty(0)).weights) == 2 and len(RULES) > 5
