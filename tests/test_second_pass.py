"""Refinement, chained merges, suggested rules and screening against plain versions (all records made up for the test)."""

import random

import pytest

from recordforge.functions.similarity import gestalt_score
from recordforge.plans import  screening

MASTER = "ID long, ENTITY string, ADDRESS string, CITY string, ZIPCODE string, SOURCES array<int>, COUNT_OCCURRENCES long"
RECORDS = "FILE_NAME int, ROW_NO long, ENTITY string, ADDRESS string, CITY string, ZIPCODE string"


def alike(a, b):
    return gestalt_score(min(a, b), max(a, b))


def random_listing(dice):
    name = dice.choice(["OAK CAFE", "OAK CAFFE", "THE OAK CAFE", "ELM BAR", "ELM BAR AND GRILL", "ZEN SPA"])
    street = dice.choice(["1 MAIN STREET", "1 MAIN ST", "1 MAIN STREET WEST", "12 HIGH ROAD", "12 HILL ROAD", "PLAZA EAST"])
    return name, street, dice.choice(["TOWN", "TOWNE"]), dice.choice(["01234", "05678"])


def test_changes_are_judged_one_after_another(spark):
    dice = random.Random(5)
    blank = lambda values: tuple(None if dice.random() < 0.05 else v for v in values)
    stored = {(dice.randint(1, 2), n): blank(random_listing(dice)) for n in range(30)}
    changes = [(dice.randint(1, 2), dice.randint(0, 40), dice.choice([None, 1, 2, 3]), dice.randint(1, 3), 2**60 + n, *blank(random_listing(dice))) for n in range(300)]
    want, version = {}, {k: v for k, v in stored.items() if None not in v}
    for file, row, sent, received, update, *values in sorted(changes, key=lambda c: (c[2] or 0, c[3], c[4])):
        if None in values:
            want[update] = (None, None, "quarantine")
            continue
        before = version.get((file, row))
        scores = (alike(before[0], values[0]), alike(before[1], values[1])) if before else (None, None)
        want[update] = (*scores, "push" if not before or max(scores) >= 70 else "review")
        if want[update][2] == "push":
            version[file, row] = values
    sent = spark.createDataFrame(changes, "FILE_NAME int, ROW_NO long, SENT_AT int, RECEIVED_AT int, UPDATE_ID long, ENTITY string, ADDRESS string, CITY string, ZIPCODE string")
    got = screening.screened_changes(spark.createDataFrame([(*k, *v) for k, v in stored.items()], RECORDS), sent).collect()
    assert {r["UPDATE_ID"]: (r["NAME_SCORE"], r["ADDRESS_SCORE"], r["ROUTE"]) for r in got} == want
    assert len(got) == len(want) and {r["ROUTE"] for r in got} == {"push", "review", "quarantine"}
