"""Byte-level BPE encoding and decoding on numpy matrices.

Distinct pieces of text are sorted into matrices by length and padded. In each
round every row merges its leftmost pair of lowest rank; all pairs are looked
up in one hash table, and each row closes the gap, so the matrix loses a
column. Rows without a mergeable pair leave. Pieces too long for a matrix go
through a heap that merges in the same order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm.token_counts import SPLIT
from recordforge.llm.words import slices

NEVER = np.int32(2**31 - 1)
WIDTHS = (4, 8, 16, 32, 64, 128)
CACHED_PIECES = 150_000
DECODED_IDS = 1 << 18  # tokens decoded at a time
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """Rank of the token that two adjacent tokens form, from a hash table with linear probing."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:k]] << 32) + ranks[t[k:]]: r for t, r in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        bits = max(8, (2 * len(pairs)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ranks = np.full(1 << bits, -1, dtype=np.int64), np.full(1 << bits, NEVER, dtype=np.int32)
        keys = np.fromiter(pairs, dtype=np.int64, count=len(pairs))
        ranks_of = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]  # of several keys for one slot the last stays
            placed = self.keys[slot] == keys
            self.ranks[slot[placed]] = ranks_of[placed]
            keys, ranks_of, slot = keys[~placed], ranks_of[~placed], (slot[~placed] + 1) & self.last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank for each pair, ``NEVER`` where the two do not merge; padding is -1."""
        keys = ((left.astype(np.int64) << 32) | right).ravel()  # padding makes the key negative
        keys[keys == -1] = -2
        slot = self._slot(keys)
        seen = self.keys[slot]
        out = np.where(seen == keys, self.ranks[slot], NEVER)
        open_ = np.flatnonzero((seen != keys) & (seen != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.last
            seen = self.keys[slot[open_]]
            hit = seen == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (seen != -1)]
        return out.reshape(left.shape)


def gather(flat: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``which`` of a ragged array; also returns where each run ends."""
    sizes = offsets[which + 1] - offsets[which]
    ends = np.cumsum(sizes)
    at = np.repeat(offsets[which] - (ends - sizes), sizes)
    return flat[at + np.arange(len(at))], ends


class Vocabulary:
    """Tokens by rank, with encoding of pieces and decoding of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))

    @cached_property
    def pairs(self) -> PairRanks:
        return PairRanks(self.ranks)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the offset of each piece's first id (one more at the end)."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for low, width in zip((0, *WIDTHS), WIDTHS):
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            if len(rows):
                packed = b"".join([pieces[i].ljust(width, b"\0") for i in rows])
                ids = self.single[np.frombuffer(packed, dtype=np.uint8)].reshape(len(rows), width)
                ids[np.arange(width) >= sizes[rows, None]] = -1
                self._merge(ids, rows, parts)
        for i in np.flatnonzero(sizes > WIDTHS[-1]):
            ids = self._merge_long(self.single[np.frombuffer(pieces[i], dtype=np.uint8)])
            parts.append((np.array([i]), np.array([len(ids)]), ids))
        if not parts:
            return np.empty(0, dtype=np.int32), np.zeros(len(pieces) + 1, dtype=np.int64)
        rows, counts, flat = map(np.concatenate, zip(*parts))
        place = np.zeros(len(pieces), dtype=np.int64)
        place[rows] = np.arange(len(rows))
        ordered, ends = gather(flat, np.concatenate(([0], np.cumsum(counts))), place[sizes > 0])
        offsets = np.zeros(len(pieces) + 1, dtype=np.int64)
        offsets[1:][sizes > 0] = ends
        return ordered, np.maximum.accumulate(offsets)

    def _merge(self, ids: np.ndarray, rows: np.ndarray, parts: list) -> None:
        """Merge a padded matrix to the end; ``rows`` says which piece each row is."""
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        while len(ids):
            every = np.arange(len(ids))
            best = ranks.argmin(axis=1) if ranks.shape[1] else every * 0
            merged = ranks[every, best] if ranks.shape[1] else np.full(len(ids), NEVER)
            done = merged == NEVER
            if done.any():
                real = ids[done] >= 0
                parts.append((rows[done], real.sum(axis=1), ids[done][real]))
                ids, ranks, rows, best, merged = ids[~done], ranks[~done], rows[~done], best[~done], merged[~done]
                every = np.arange(len(ids))
            if not len(ids):
                return
            ids[every, best] = merged
            keep = np.ones(ids.shape, dtype=bool)
            keep[every, best + 1] = False
            ids = ids[keep].reshape(len(ids), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(ids), -1)
            left, right = np.flatnonzero(best > 0), np.flatnonzero(best < ids.shape[1] - 1)
            rows_at, at = np.concatenate((left, right)), np.concatenate((best[left] - 1, best[right]))
            ranks[rows_at, at] = self.pairs(ids[rows_at, at], ids[rows_at, at + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        ranks = self.pairs(ids[:-1], ids[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != NEVER)]
        heapq.heapify(heap)
        token, size = ids.tolist(), len(ids)
        after, before, rank = list(range(1, size + 1)), list(range(-1, size - 1)), ranks.tolist() + [int(NEVER)]

        @lru_cache(maxsize=1 << 16)
        def rank_of(a: int, b: int) -> int:
            return int(self.pairs(np.array([a]), np.array([b]))[0])

        def update(i: int) -> None:
            if i >= 0:
                rank[i] = rank_of(token[i], token[after[i]]) if after[i] < size else int(NEVER)
                if rank[i] != NEVER:
                    heapq.heappush(heap, (rank[i], i))

        while heap:
            r, i = heapq.heappop(heap)
            if token[i] < 0 or rank[i] != r:
                continue
            j = after[i]
            token[i], token[j], after[i] = r, -1, after[j]
            if after[j] < size:
                before[after[j]] = i
            update(i)
            update(before[i])
        return np.array([t for t in token if t >= 0], dtype=np.int32)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and where each token ends."""
        return gather(self.bytes, self.offsets, ids)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


@lru_cache(maxsize=1)
def _vocabulary(data: bytes) -> Vocabulary:
    return Vocabulary(read_ranks(data))


class _PieceCache:
    """Token ids of the pieces seen so far in a task; emptied when it holds too many."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._clear()

    def _clear(self) -> None:
        self.index: defaultdict[str, int] = defaultdict(count().__next__)  # numbers each new piece
        self.flat, self.offsets = np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and where each piece ends."""
        if len(self.index) > CACHED_PIECES:
            self._clear()
        known = len(self.index)
        which = np.fromiter(map(self.index.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        if fresh := [p.encode() for p in islice(reversed(self.index), len(self.index) - known)][::-1]:
            ids, offsets = self.vocabulary.encode(fresh)
            self.offsets = np.concatenate((self.offsets, len(self.flat) + offsets[1:]))
            self.flat = np.concatenate((self.flat, ids))
        return gather(self.flat, self.offsets, which)


def _encoded(texts: Iterator[pa.Array], data: bytes) -> Iterator[pa.Array]:
    """The token ids of each batch of texts."""
    cache, pattern = _PieceCache(_vocabulary(data)), regex.compile(SPLIT)
    for batch in texts:
        flat, sizes = bytearray(), [np.zeros(1, dtype=np.int64)]
        for _, run in slices(batch, 1 << 20):
            found = [pattern.findall(t.decode()) for t in run]
            tokens, ends = cache.encode([p for pieces in found for p in pieces])
            flat += tokens.tobytes()
            bounds = np.cumsum([0, *map(len, found)])
            sizes.append(np.diff(np.concatenate(([0], ends))[bounds]))
        values = pa.Array.from_buffers(pa.int32(), len(flat) // 4, [None, pa.py_buffer(flat)])
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), values)
    pa.default_memory_pool().release_unused()  # the worker lives on for other tasks


def _decoded(batch: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The bytes that a batch of lists of token ids stands for."""
    out, first = [], 0
    counts = np.cumsum(batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    while first < len(batch):
        done = counts[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(counts, done + DECODED_IDS, side="right")))
        rows = batch.slice(first, last - first)
        text, ends = vocabulary.decode(rows.flatten().to_numpy(zero_copy_only=False))
        bounds = np.concatenate(([0], ends))[np.concatenate(([0], counts[first:last] - done))]
        whole = text.tobytes()
        out += [whole[a:b] for a, b in zip(bounds, bounds[1:])]
        first = last
    return pa.array(out, pa.binary())


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the token ids of ``text``, to every row; null and empty texts have none.

    Each match of the usual split pattern is encoded by itself, without special tokens.
    """
    data = _read(ranks_path)

    @F.arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encoded(texts, data)

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(rows: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null and empty lists give no bytes."""
    data = _read(ranks_path)

    @F.arrow_udf("binary")
    def joined(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            yield _decoded(batch, _vocabulary(data))

    return rows.withColumn(decoded, joined(F.col(ids)))


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add what ``encode`` and then ``decode`` add, by one Python worker a task instead of two."""
    data = _read(ranks_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _encoded(texts, data):
            yield pa.StructArray.from_arrays([batch, _decoded(batch, _vocabulary(data))], ["ids", "decoded"])

    rows = docs.withColumn("_both", both(F.col(text)))
    return rows.withColumns({ids: F.col("_both.ids"), decoded: F.col("_both.decoded")}).drop("_both")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count, and digests of the ids and of the restored bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = round_trip(docs, ranks)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
