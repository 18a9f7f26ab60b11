"""Toxicity of texts whose writers disguise words.

The disguise is treated as noise on a channel: letters replaced by look-alike
digits and symbols, letters repeated, letters spaced out. Each suspicious
word is a lattice of possible letters, and the Viterbi path through it under
a character model of the corpus is the restored word. A linear model over
restored words and their stems then scores the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm.words import slices
from recordforge.session import Workspace

#: Letters that a digit or symbol may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
LOOK_ALIKE, DROPPED, SHORTENED, DOUBLED = -1.0, -2.5, -0.5, -1.0  # log-probabilities of what the channel did
OUTER = ".,;:!?\"'()[]{}<>-_"
_SPACED = re.compile(r"(?<!\S)(?:[^\W_][\s._*-]+){2,}[^\W_](?![^\s.,;:!?])")
_CODES = np.zeros(256, dtype=np.int64)
_CODES[list(range(97, 123))] = _CODES[list(range(65, 91))] = range(1, 27)
_CODES[128:] = -1
_CODES[list(b"0123456789")] = -1
STEMS = (4, 5, 6)


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each letter after the two before it, over all texts; 0 stands for the edge of a word.

    Counts are summed in the tasks, so 27^3 numbers reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, dtype=np.int64)
        for batch in batches:
            for _, run in slices(batch[0]):
                codes = _CODES[np.frombuffer(b"\n\n".join([b"", *run, b""]), dtype=np.uint8)]
                three = np.stack((codes[:-2], codes[1:-1], codes[2:]))
                plain = (three >= 0).all(axis=0) & ((three[1] > 0) | (three[2] > 0))
                total += np.bincount(three[:, plain].T @ np.array([729, 27, 1]), minlength=27**3)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["at", "n"])

    counts = np.full(27**3, 0.1)
    for row in docs.select(text).mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] += row["n"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _choices(char: str, times: int) -> list[tuple[str, float]]:
    """Letters that ``times`` copies of a character may stand for, with their cost."""
    if char.isalpha():
        if times == 1:
            return [(char, 0.0)]
        return [(char * 2, 0.0 if times == 2 else DOUBLED), (char, SHORTENED)]
    return [("", DROPPED)] + [(letter, LOOK_ALIKE) for letter in LOOK_ALIKES.get(char, "")]


class Restorer:
    """Finds the likeliest plain spelling of words under a letter model."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def word(self, word: str) -> str:
        """Lower-case ``word`` without outer punctuation, decoded if it looks disguised."""
        core = word.strip(OUTER)
        if core.isalpha() and not re.search(r"(.)\1\1", core) or not re.search(r"[a-z]", core):
            return core
        paths = {(0, 0): (0.0, "")}
        for char, run in groupby(core):
            step: dict[tuple[int, int], tuple[float, str]] = {}
            for letters, cost in _choices(char, len(list(run))):
                for state, (score, made) in paths.items():
                    total, (a, b) = score + cost, state
                    for letter in letters:
                        code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                        total += self.model[a][b][code] if code else -3.0
                        a, b = b, code
                    if total > step.get((a, b), (-1e300, ""))[0]:
                        step[a, b] = total, made + letters
            paths = step
        return max((score + self.model[a][b][0], made) for (a, b), (score, made) in paths.items())[1]

    def words(self, text: str) -> list[str]:
        """All words of a text, restored; runs of single letters become one word."""
        text = _SPACED.sub(lambda m: re.sub(r"[\W_]+", "", m.group()), text.lower())
        return [self.word(w) for w in text.split()]


def _features(word: str) -> set[str]:
    return {word, *(word[:n] + "-" for n in STEMS if len(word) >= n)} if len(word) > 2 else set()


class Toxicity(NamedTuple):
    """What scoring needs: the letter model, and the weight of each telling word or stem (``stem-``)."""

    letters: np.ndarray
    weights: dict[str, float]
    intercept: float


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 2_000, key: str = "doc_id",
          text: str = "text", label: str = "toxic") -> Toxicity:
    """Fit the model on ``sample`` labelled texts at most, chosen by a hash of the key, and the letters of all texts.

    Words and stems count as telling if chance would hardly tie any of them so
    closely to toxic texts; the ``features`` closest are weighted by logistic
    regression. Unlabelled rows and null keys are left out. With one class only,
    every text gets the same score.
    """
    letters = letter_model(docs, text)
    chosen = (labels.select(key, F.col(label).cast("double").alias("_label")).dropna().dropDuplicates([key])
              .orderBy(F.xxhash64(key), key).limit(sample))
    work = Workspace(docs.sparkSession, "toxicity")
    rows = work.keep(docs.select(key, F.coalesce(text, F.lit("")).alias("_text"))
                     .join(F.broadcast(chosen), key).select("_text", "_label").distinct(), "sample")
    size = {r["_label"]: r["count"] for r in rows.groupBy("_label").count().collect()}
    toxic, clean = size.get(1.0, 0), size.get(0.0, 0)
    if not toxic or not clean:
        return Toxicity(letters, {}, 10.0 if toxic else -10.0)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, found = Restorer(letters), (Counter(), Counter())
        for batch in batches:
            for content, tag in zip(batch["_text"], batch["_label"]):
                words = set(restorer.words(content.as_py()))
                found[int(tag.as_py())].update({f for w in words for f in _features(w)})
        for tag in (0, 1):
            yield pa.record_batch([pa.array(found[tag].keys(), pa.string()), pa.array(found[tag].values(), pa.int64()),
                                   pa.array([tag] * len(found[tag]), pa.int32())], ["feature", "n", "tag"])

    in_toxic, in_clean = F.col("toxic"), F.col("clean")
    total, base = in_toxic + in_clean, toxic / (toxic + clean)
    gain = in_toxic * F.log(in_toxic / total / base) + F.when(in_clean > 0, in_clean * F.log(in_clean / total / (1 - base))).otherwise(0)
    counted = (rows.repartition(16).mapInArrow(seen, "feature string, n long, tag int").groupBy("feature")
               .agg(F.sum(F.when(F.col("tag") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                    F.sum(F.when(F.col("tag") == 0, F.col("n")).otherwise(0)).alias("clean")))
    telling = [r["feature"] for r in counted.filter((in_toxic > 2) & (in_toxic / total > base)).withColumn("gain", gain)
               .filter("gain > 12").orderBy(F.desc("gain"), "feature").limit(features).collect()]
    if not telling:
        return Toxicity(letters, {}, float(np.log(toxic / clean)))
    place = {f: i for i, f in enumerate(telling)}

    @F.arrow_udf("array<double>")
    def vector(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(letters)
        for batch in texts:
            out = np.zeros((len(batch), len(place)))
            for i, content in enumerate(batch):
                for f, n in Counter(f for w in restorer.words(content.as_py()) for f in _features(w) if f in place).items():
                    out[i, place[f]] = np.log1p(n)
            yield pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), len(place)).cast(pa.list_(pa.float64()))

    training = work.keep(rows.repartition(16).select(array_to_vector(vector("_text")).alias("features"), F.col("_label").alias("label")), "vectors")
    fitted = LogisticRegression(regParam=1e-3, standardization=False, maxIter=50).fit(training)
    work.drop("sample")
    work.drop("vectors")
    weights = {f: float(w) for f, w in zip(telling, fitted.coefficients.toArray()) if abs(w) > 1e-6}
    return Toxicity(letters, weights, float(fitted.intercept))


def score(docs: DataFrame, model: Toxicity, text: str = "text", toxicity: str = "toxicity") -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic; null texts count as empty."""
    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(model.letters)

        @lru_cache(maxsize=200_000)
        def telling(word: str) -> tuple[str, ...]:
            return tuple(f for f in _features(restorer.word(word)) if f in model.weights)

        for batch in texts:
            sums = []
            for content in batch:
                words = _SPACED.sub(lambda m: re.sub(r"[\W_]+", "", m.group()), (content.as_py() or "").lower()).split()
                found = Counter(f for w in words if (fs := telling(w)) for f in fs)
                sums.append(model.intercept + sum(model.weights[f] * np.log1p(n) for f, n in found.items()))
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))) if sums else [], pa.float64())

    return docs.withColumn(toxicity, scored(F.col(text)))


def restore(docs: DataFrame, letters: np.ndarray, text: str = "text", restored: str = "restored") -> DataFrame:
    """Add ``restored``: the words of ``text`` in lower case, without outer punctuation and disguises."""
    @F.arrow_udf("string")
    def plain(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(letters)
        for batch in texts:
            yield pa.array([" ".join(restorer.words(t.as_py() or "")) for t in batch], pa.string())

    return docs.withColumn(restored, plain(F.col(text)))


def held_out(key: str, folds: int = 5):
    """Whether a key falls into the fold that is never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn(docs, labels.filter(~held_out("doc_id")))
    return score(docs, model, toxicity="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
