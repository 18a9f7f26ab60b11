"""Text quality by weak supervision.

Simple rules each call a text good, call it bad, or abstain. No labels are
needed: expectation-maximisation estimates from the agreement between rules
how far each can be trusted, and a text is kept when it is probably good given
all its votes, so one misfiring rule cannot reject it alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm.words import WHITE_SPACE
from recordforge.session import Workspace

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_distinct", "n_capitals", "n_letters", "n_marks", "n_symbol_words")
_SYMBOL_ENDS = re.compile(rb"[#*$%&|<>](?![^ \t-\r])")


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text. Capitals and letters are counted within A-Z; marks are ``!`` and ``?``."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    gone = lambda chars: len(data) - len(data.translate(None, chars))
    capitals = gone(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return (len(words), len(text or "") - gone(WHITE_SPACE), gone(SYMBOLS), len(lines) - len(set(lines)), _repeated(words),
            len(lines), len(set(words)), capitals, capitals + gone(b"abcdefghijklmnopqrstuvwxyz"), gone(b"!?"),
            len(_SYMBOL_ENDS.findall(data)))


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a three-word run occurring more than once."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    times, total, covered = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def measured(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the ``MEASURES`` of every row; null texts count as empty."""
    def batch_measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py()) for t in batch[1]]
            columns = zip(*rows) if rows else [[]] * len(MEASURES)
            yield pa.record_batch([batch[0], *[pa.array(c, pa.int64()) for c in columns]], [key, *MEASURES])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(batch_measures, f"{key} {kind}, " + ", ".join(f"{m} long" for m in MEASURES))


class Rule(NamedTuple):
    """Calls a text bad if ``value`` is over ``bad`` and good if it is ``good`` at most; else, or if it is null, it abstains."""

    name: str
    value: str
    good: float
    bad: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", 0.02, 0.08),
    Rule("symbol_words", "try_divide(n_symbol_words, n_words)", 0.05, 0.20),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.15, 0.40),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.10, 0.40),
    Rule("capitals", "try_divide(n_capitals, n_letters)", 0.20, 0.50),
    Rule("marks", "try_divide(n_marks, n_words)", 0.10, 0.50),
    Rule("few_different_words", "try_divide(sqrt(n_words), n_distinct)", 0.40, 1.00),
    Rule("word_length", "abs(try_divide(word_chars, n_words) - 6)", 3.00, 6.00),
    Rule("brevity", "try_divide(50, n_words)", 0.50, 1.00),
)


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 for no opinion."""
    value = F.expr(rule.value)
    return F.when(value > rule.bad, -1).when(value <= rule.good, 1).otherwise(0)


class VoteModel(NamedTuple):
    """Log-odds of a good text: the prior, and what a vote of -1, 0 or 1 of each rule adds."""

    prior: float
    weights: list[list[float]]

    def log_odds(self, votes: list[str]) -> Column:
        terms = [F.element_at(F.array(*map(F.lit, w)), F.col(v) + 2) for v, w in zip(votes, self.weights)]
        return sum(terms, F.lit(self.prior))


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns and how many texts cast each.

    Starts by doubting every text that some rule calls bad, and assumes that rules
    err independently. Counts are smoothed, so a vote never seen for a class stays possible.
    """
    good = np.where((votes == -1).any(axis=1), 0.1, 0.95)
    seen = np.stack([votes == v for v in (-1, 0, 1)], axis=2)
    for _ in range(rounds):
        share, tables = [], []
        for belief in (good, 1 - good):
            weight = belief * counts
            share.append(weight.sum() + 1)
            tables.append((np.einsum("p,pjv->jv", weight, seen) + 1) / (weight.sum() + 3))
        prior, weights = float(np.log(share[0] / share[1])), np.log(tables[0] / tables[1])
        before, good = good, 1 / (1 + np.exp(-(prior + np.einsum("jv,pjv->p", weights, seen))))
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return VoteModel(prior, weights.tolist())


def judge(measures: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Add ``quality``, the probability that a text is good, and ``good`` (at least ``threshold``).

    Reads ``measures`` twice, so it should be a stored table. Only the distinct
    vote patterns reach the driver: three to the power of the number of rules at most.
    """
    names = [f"_vote_{rule.name}" for rule in rules]
    voted = measures.withColumns({name: vote(rule) for name, rule in zip(names, rules)})
    patterns = voted.groupBy(*names).count().collect()
    model = estimate(np.array([r[:-1] for r in patterns], dtype=np.int64).reshape(-1, len(rules)),
                     np.array([r["count"] for r in patterns], dtype=float))
    quality = 1 / (1 + F.exp(-model.log_odds(names)))
    return voted.withColumn("quality", quality).withColumn("good", F.col("quality") >= threshold).drop(*names)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept: long enough, not mostly repetition, and probably good."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    measures = Workspace(spark, "quality").keep(measured(docs), "measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(measures).select("doc_id", *MEASURES[:5], failed.alias("base_failed"),
                                  (~failed & F.col("good")).alias("kept"), "quality")
