import random

import pytest

from recordforge.llm.conversation_trie import TurnTree, _middle_first, conversation_tree


def plain(conversations):
    """All columns but the node numbers, from every prefix of every conversation."""
    members, ends = {}, {}
    for key, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(key)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    out = []
    for node, keys in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        out.append((len(node), min(keys), min(members[node[:-1]]) if node else -1, len(keys),
                    sum(len(n) == len(node) + 1 for n in below), sum(map(leaf, below)),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sorted(ends.get(node, []))))
    return sorted(out)


@pytest.mark.parametrize("range_turns", [1 << 20, 7])
def test_equals_comparing_all_prefixes(spark, range_turns):
    dice = random.Random(range_turns)
    made_up = [("user", "hi"), ("user", "hello"), ("bot", "hi"), ("bot", ""), ("", "é"), ("user:", "x"), ("user", ":x")]  # turns made up for the test
    conversations = {key: [dice.choice(made_up[:dice.choice([1, 3, 7])]) for _ in range(dice.choice([0, 1, 3, 5]))] for key in range(-3, 60)}
    conversations |= {key: made_up * 6 for key in range(100, 140)}
    rows = [(key, turn or None, role or None, text or None, 1, "x") for key, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int, key string")
    keys = spark.createDataFrame([(key,) for key in conversations], "conv_id long")
    nodes, ends = conversation_tree(turns, keys, range_turns=range_turns)
    complete = {}
    for row in ends.orderBy("node", "part").collect():
        complete.setdefault(row["node"], []).extend(row["keys"])
    found = {r["node"]: r for r in nodes.collect()}
    assert len(found) == nodes.count()
    for row in found.values():
        assert row["parent"] is None or found[row["parent"]]["key"] == row["parent_key"]
    got = sorted((r["depth"], r["key"], -1 if r["parent_key"] is None else r["parent_key"], r["n_members"], r["n_children"], r["n_leaves"], r["saved"],
                  complete.get(r["node"], [])) for r in found.values())
    assert got == plain(conversations)


def test_tree_stays_flat_when_turns_come_in_order():
    tree = TurnTree()
    for turn in _middle_first(1000):
        tree.insert([turn], [1])
    deepest, open_ = 0, [(tree.down[0], 1)]
    while open_:
        node, depth = open_.pop()
        if node >= 0:
            deepest = max(deepest, depth)
            open_ += [(tree.left[node], depth + 1), (tree.right[node], depth + 1)]
    assert deepest <= 10


def test_no_conversations(spark):
    nodes, ends = conversation_tree(spark.createDataFrame([(None, 1, "user", "x")], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == 0 and ends.count() == 0
