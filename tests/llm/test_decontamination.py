import random

from recordforge.llm.decontamination import find_leaks


def test_passages_are_found_with_replaced_words(spark):
    dice = random.Random(4)
    word = lambda: "".join(dice.choice("abcdefghij") for _ in range(5))
    fresh = lambda n: [word() for _ in range(n)]
    items = [fresh(30) for _ in range(20)] + [fresh(5)]
    docs, want = [], set()
    for i in range(200):
        text = fresh(80)
        if i % 10 == 0:
            item = i // 10
            part = list(items[item][dice.randrange(5):])
            for k in range(dice.randrange(7), len(part), 9):
                part[k] = word()
            text[40:40] = [w.upper() + "," for w in part]
            want.add((i, item))
        elif i % 10 == 1:
            text[40:40] = items[i // 10][:9]  # too short to count
        docs.append((i, " ".join(text)))
    docs += [(1000, " ".join(items[0])), (1000, " ".join(items[0])), (1001, None), (1002, ""), (1003, "a " * 100_000), (1004, " ".join(items[20]))]
    texts = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS words")
    rows = [(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = find_leaks(texts, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted(want | {(1000, 0), (1004, 20)})
    whole = next(r for r in found if r["doc_id"] == 1000)
    assert (whole["first_word"], whole["n_words"], whole["n_equal"]) == (0, 30, 30)
    assert find_leaks(texts.limit(0), benchmark).count() == 0
    assert find_leaks(texts, benchmark.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    eleven = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so {eleven} end"), (2, eleven.replace("six", "6")), (3, "Paris, " * 500), (4, "in paris now")], "doc_id long, text string")
    items = spark.createDataFrame([(1, eleven), (2, "Paris"), (3, "paris then")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in find_leaks(docs, items).collect()}
    assert found == {(1, 1, 1, 11), (3, 2, 0, 1), (4, 2, 1, 1)}
