"""String similarity used for matching.

The name score is the gestalt pattern-matching ratio of Ratcliff and
Obershelp (1988) on a 0-100 scale: find the longest common substring, count
it, recurse on the pieces left and right of it; the score is
``round(100 * 2M / (len(a) + len(b)))`` rounded half to even. The standard
library's ``difflib.SequenceMatcher`` computes exactly this recursion when no
character is treated as junk. It is evaluated in Arrow batches by a pandas
UDF, only over blocked candidate pairs; everything else stays JVM-side.
"""

from __future__ import annotations

import sys
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gestalt_score(a, b) -> int:
    """Score two strings 0..100; a null scores 0, equal strings 100. Argument order matters."""
    if a is None or b is None:
        return 0
    if a == b:
        return 100
    total = len(a) + len(b)
    if total == 0:
        return 100
    matcher = SequenceMatcher(None, a, b, autojunk=False)
    matched = sum(block.size for block in matcher.get_matching_blocks())
    return int(round(100 * (2.0 * matched / total)))


PAIRS_AT_ONCE = 1 << 17


def _characters(values: list) -> tuple[np.ndarray, np.ndarray]:
    """The length of each value, and how often it holds each character, by code point modulo 64."""
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    codes = np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), np.uint32) & 63
    counts = np.bincount(np.repeat(np.arange(len(values)) * 64, lengths) + codes, minlength=64 * len(values)).reshape(-1, 64)
    return lengths, counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _likely_pairs(values: list, one: np.ndarray, other: np.ndarray, threshold: int) -> np.ndarray:
    """Which pairs may reach ``threshold``: the characters that a score matches are among those that both values hold."""
    lengths, counts = _characters(values)
    wanted = (threshold - 0.5) * (lengths[one] + lengths[other])
    likely = np.flatnonzero(200 * np.minimum(lengths[one], lengths[other]) >= wanted)
    shared = np.minimum(counts[one[likely]], counts[other[likely]]).sum(axis=1, dtype=np.int64)
    return likely[200 * shared >= wanted[likely]]


def _root(parents: list, at: int) -> int:
    while parents[at] != at:
        parents[at] = at = parents[parents[at]]
    return at


def _similar(values: list, one: list, other: list, threshold: int, connect: bool):
    """Position and score of the pairs that reach ``threshold``; with ``connect`` none whose values are connected already."""
    matcher, last, parents = SequenceMatcher(autojunk=False), None, list(range(len(values)))
    for i, (a, b) in enumerate(zip(one, other)):
        if connect and _root(parents, a) == _root(parents, b):
            continue
        if values[a] == values[b]:
            score = 100
        else:
            if b != last:  # what the matcher learns about its second text serves all pairs with it
                matcher.set_seq2(values[b])
                last = b
            matcher.set_seq1(values[a])
            matched = sum(block.size for block in matcher.get_matching_blocks())
            score = int(round(100 * (2.0 * matched / (len(values[a]) + len(values[b])))))
        if score >= threshold:
            parents[_root(parents, a)] = _root(parents, b)
            yield i, score


def _compare(rows: pa.RecordBatch, threshold: int, connect: bool) -> pa.RecordBatch:
    one, other = rows.column("ONE"), rows.column("OTHER")
    within = np.asarray(other.is_null())
    n, m = (np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64) for lists in (one, other))
    held = pa.concat_arrays([one.flatten(), other.flatten()])
    first = np.cumsum(n) - n
    second = np.where(within, first, n.sum() + np.cumsum(m) - m)
    m = np.where(within, n, m)
    row = np.repeat(np.arange(len(n)), n * m)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
    a, b = at // m[row], at % m[row]
    once = ~within[row] | (a < b)
    row, a, b = row[once], (first[row] + a)[once], (second[row] + b)[once]
    values = held.field("v").to_pylist()
    likely = _likely_pairs(values, a, b, threshold)
    row, a, b = row[likely], a[likely], b[likely]
    swap = np.fromiter((values[x] > values[y] for x, y in zip(a.tolist(), b.tolist())), bool, len(a))
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    order = np.lexsort((a, b))
    row, a, b = row[order], a[order], b[order]
    found = list(_similar(values, a.tolist(), b.tolist(), threshold, connect))
    at = np.fromiter((i for i, _ in found), np.int64, len(found))
    columns = {name: rows.column(name).take(pa.array(row[at])) for name in rows.schema.names if name not in ("ONE", "OTHER")}
    return pa.RecordBatch.from_pydict({**columns, "ONE": held.take(pa.array(a[at])), "OTHER": held.take(pa.array(b[at])),
                                       "SCORE": pa.array([score for _, score in found], pa.int32())})


def compare_buckets(threshold: int, connect: bool = False):
    """A function for ``mapInArrow`` that scores the values of two buckets against each other, or those of one among themselves.

    ``ONE`` and ``OTHER`` are lists of structs with the value ``v``; without ``OTHER``, the pairs within ``ONE`` are meant.
    Each pair that reaches ``threshold`` becomes a row with its structs, the lesser value first, and SCORE. With
    ``connect`` there are only as many pairs as connect all values that similar pairs connect.
    """
    def compare(batches):
        for batch in batches:
            n, m = (np.asarray(batch.column(c).value_lengths().fill_null(0)).astype(np.int64) for c in ("ONE", "OTHER"))
            pairs = np.cumsum(n * np.where(np.asarray(batch.column("OTHER").is_null()), n, m))
            start = 0
            while start < batch.num_rows:
                done = pairs[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(pairs, done + PAIRS_AT_ONCE, "right")))
                yield _compare(batch.slice(start, stop - start), threshold, connect)
                start = stop
    return compare


def _score_series(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([gestalt_score(x, y) for x, y in zip(a, b)], dtype="int32")


# Ship this module's functions by value so Python workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_score_udf = F.pandas_udf(_score_series, T.IntegerType())


def score(a: Column, b: Column) -> Column:
    """Gestalt score of ``a`` against ``b``, in that order."""
    return _score_udf(a, b)


def ordered_score(a: Column, b: Column) -> Column:
    """Gestalt score with the alphabetically earlier value first, so it is symmetric; 0 when either is null.

    ``least`` and ``greatest`` skip nulls, so the null case is decided first.
    """
    return F.when(a.isNull() | b.isNull(), F.lit(0)).otherwise(_score_udf(F.least(a, b), F.greatest(a, b)))


def min_matched_for(threshold: float):
    """Smallest fraction of the longer length two strings must share to reach ``threshold``.

    ``2M / (la + lb) >= t`` with ``M <= lb <= la`` gives ``lb >= la * t / (2 - t)``;
    it is the length filter applied before any pair is scored.
    """
    return threshold / (2.0 - threshold)


def length_compatible(len_a: Column, len_b: Column, threshold: int) -> Column:
    """Necessary condition for a score of at least ``threshold``: the shorter string is long enough.

    Uses the lowest raw ratio that still rounds up to the threshold.
    """
    t = (threshold - 0.5) / 100.0
    ratio = min_matched_for(t)
    return F.least(len_a, len_b) >= F.greatest(len_a, len_b) * F.lit(ratio) - F.lit(1e-9)


def levenshtein_similarity(a: Column, b: Column) -> Column:
    """1 - distance / longer length, in characters; 1.0 for two empty strings."""
    longest = F.greatest(F.length(a), F.length(b))
    dist = F.levenshtein(a, b)
    return F.when(longest == 0, F.lit(1.0)).otherwise(1.0 - dist / longest)
