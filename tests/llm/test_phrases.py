import random
import re
from collections import Counter

from recordforge.llm import phrases
from recordforge.llm.phrases import collocations


def plain(rows, longest, least, top):
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        found, n = Counter(), 0
        for text in (text or "" for own, text in rows if (own or "und") == lang):
            for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
                words = [w for w in re.split("[ \t]", piece) if w]
                n += len(words)
                found.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        kept = []
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and b >= a and inside(q) for q, b in candidates.items()):
                score, _, l, r = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def test_equals_counting_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 900)  # texts are cut between pieces
    dice = random.Random(5)
    words = ["a", "B", "été", "İx", "New", "York", "city", "of", "x\x00y", "rare1", "rare2"]
    rows = [(None, None), ("en", ""), ("en", " .,\t!")]
    for _ in range(150):
        text = "".join(dice.choice(words) + dice.choice([" ", " ", " ", "\t", " \t", ". ", "\n", "\r", ", "]) for _ in range(dice.randint(1, 40)))
        rows.append((dice.choice(["en", "en", "de", None]), text + dice.choice(["", "New York City of Light", "the end of the end of the end"])))
    rows.append(("en", "one long piece without an end " * 200))
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS part", "3 AS phrase")
    assert sorted(map(tuple, collocations(docs, least=12, top=25).collect())) == plain(rows, 5, 12, 25)


def test_large_counts_are_exact_and_empty_tables_give_nothing(spark):
    one = spark.sql("SELECT (1000 * CAST(9000000000000 AS decimal(19,0)) * CAST(9000000000007 AS decimal(19,0))) "
                    "div (CAST(9000000000001 AS decimal(19,0)) * CAST(9000000000003 AS decimal(19,0)))").first()[0]
    assert one == 1000 * 9000000000000 * 9000000000007 // (9000000000001 * 9000000000003)
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
