import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from recordforge.llm import jaccard_join
from recordforge.llm.jaccard_join import pack, similar_groups, similar_in_tree

SETS = st.lists(st.integers(0, 14), min_size=1, max_size=12, unique=True).map(sorted)


@settings(max_examples=300)
@given(SETS, st.lists(SETS, max_size=12))
def test_the_tree_finds_what_all_comparisons_find(probe, sets):
    packed = lambda s: pack(np.array(s, dtype=np.uint64) << np.uint64(40))
    want = [100 * len(set(probe) & set(s)) >= 75 * len(set(probe) | set(s)) for s in sets]
    assert similar_in_tree(packed(probe), [packed(s) for s in sets]) == want


def brute_force(texts):
    sets = []
    for text in texts:
        words = (text or "").translate(str.maketrans({c: " " for c in "\t\n\v\f\r"})).split(" ")
        words = [w.lower() for w in words if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_groups_equal_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 3)
    dice = random.Random(8)
    word = lambda: dice.choice("abcdefghijklmnopqrstuvwxyz") + dice.choice("abcdefghijk")
    passage = [word() for _ in range(30)]
    texts = ["", None, " \n", "One two", "one  TWO", "one two three", "x " * 3000]
    for _ in range(12):
        base = [word() for _ in range(dice.randint(5, 60))]
        if dice.random() < 0.5:
            base += passage
        for _ in range(dice.choice([1, 2, 9])):  # a chain of copies, each edited a little more
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(dice.randint(0, 2)):
                base[dice.randrange(len(base))] = word()
    dice.shuffle(texts)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 AS size", "2 AS key")
    got = sorted(tuple(r) for r in similar_groups(docs).collect())
    assert got == brute_force(texts)


def test_odd_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (7, "other text"), (None, "alone")], "doc_id long, text string")
    got = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert got == sorted([(None, 1, 7), (7, 1, 7), (7, 1, 7), (7, 1, 7), (None, 1, None)], key=str)
    assert similar_groups(docs.limit(0)).count() == 0
