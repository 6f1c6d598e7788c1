"""Documents packed into as few token sequences of fixed length as possible.

Only the number of pieces of each length matters for the plan, so the plan is made from a histogram. Its linear program over
fill patterns is solved by multiplicative weights: lengths that lag behind gain weight, and a knapsack finds the pattern of most
weight. Whole uses of the patterns are kept, and what is left over fills further sequences, each as full as can be.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landform.llm.blocks import table
from landform.llm.token_files import encoded, with_end
from landform.session import new_run_dir


def best_pattern(worth: np.ndarray, room: int) -> dict[int, int]:
    """Lengths and how often each, of total at most ``room`` and the most worth; ``worth`` is by length, 0 if there is none."""
    best, chosen = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for size in range(1, room + 1):
        total = best[size - 1::-1] + worth[1:size + 1]
        length = int(total.argmax()) + 1
        if total[length - 1] > best[size - 1] and worth[length] > 0:
            best[size], chosen[size] = total[length - 1], length
        else:
            best[size] = best[size - 1]
    pattern: dict[int, int] = {}
    while room:
        if length := int(chosen[room]):
            pattern[length] = pattern.get(length, 0) + 1
        room -= max(1, length)
    return pattern


def solve(counts: np.ndarray, room: int, step: float = 0.25, steps: int = 600) -> list[tuple[dict[int, int], float]]:
    """Patterns and their (fractional) uses that cover ``counts`` pieces of each length, as far as ``steps`` go."""
    present = counts > 0
    done, found = np.zeros(len(counts)), []
    for _ in range(steps):
        lag = np.where(present, np.exp(-8 * np.minimum(done, 4)), 0)
        worth = np.where(present & (done < 1), lag * np.arange(len(counts)), 0)
        if not worth.any():
            break
        pattern = best_pattern(worth, room)
        use = min(step * counts[n] / k for n, k in pattern.items())
        found.append((pattern, use))
        for n, k in pattern.items():
            done[n] += use * k / counts[n]
    return found


def whole_uses(counts: np.ndarray, patterns: list[tuple[dict[int, int], float]], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns with whole uses that hold exactly ``counts`` pieces of each length."""
    left, out = counts.copy(), []
    # of equally full patterns, the one with longer pieces: short ones fit anywhere later
    lengths = np.arange(len(counts)) * (1 + 0.5 / len(counts) ** 2 * np.arange(len(counts)))
    merged: dict[tuple, float] = {}
    for pattern, use in patterns:
        key = tuple(sorted(pattern.items()))
        merged[key] = merged.get(key, 0) + use
    for key, use in sorted(merged.items(), key=lambda p: -sum(n * k for n, k in p[0])):
        times = min([int(use), *(int(left[n]) // k for n, k in key)])
        if times and sum(n * k for n, k in key) == room:
            out.append((dict(key), times))
            for n, k in key:
                left[n] -= times * k
    while left.any():
        first = int(np.flatnonzero(left)[-1])
        left[first] -= 1
        pattern = best_pattern(np.where(left > 0, lengths, 0), room - first) if room > first else {}
        left[first] += 1
        held = {first: 1}
        free = room - first
        for n, k in sorted(pattern.items(), reverse=True):
            fits = min(k, int(left[n]) - held.get(n, 0))
            held[n] = held.get(n, 0) + fits
            free -= fits * n
        # a length may run out before the pattern is full
        while (some := [n for n in np.flatnonzero(left[:free + 1]) if left[n] > held.get(int(n), 0)]):
            held[int(some[-1])] = held.get(int(some[-1]), 0) + 1
            free -= int(some[-1])
        held = {n: k for n, k in held.items() if k}
        times = max(1, min(int(left[n]) // k for n, k in held.items()))
        out.append((held, times))
        for n, k in held.items():
            left[n] -= times * k
    return out


@dataclass
class Plan:
    """For each length, runs of places: the first piece's number, sequence and offset, and pieces of it per sequence."""

    places: dict[int, tuple[np.ndarray, ...]]
    sequences: int

    @staticmethod
    def of(patterns: list[tuple[dict[int, int], int]]) -> Plan:
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        used: dict[int, int] = {}
        sequence = 0
        for pattern, times in patterns:
            offset = 0
            for n, k in sorted(pattern.items(), reverse=True):
                runs.setdefault(n, []).append((used.get(n, 0), sequence, offset, k))
                used[n] = used.get(n, 0) + times * k
                offset += n * k
            sequence += times
        return Plan({n: tuple(np.array(x) for x in zip(*r)) for n, r in runs.items()}, sequence)

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, each the ``numbers``-th (from 0) of its length."""
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for n in np.unique(lengths):
            own = lengths == n
            first, begin, at, each = self.places[int(n)]
            run = np.searchsorted(first, numbers[own], "right") - 1
            row, column = np.divmod(numbers[own] - first[run], each[run])
            sequence[own], offset[own] = begin[run] + row, at[run] + column * n
        return sequence, offset


def plan(counts: np.ndarray, room: int) -> Plan:
    """Places for ``counts[n]`` pieces of each length n up to ``room``."""
    whole = {room: 1}, int(counts[room])
    counts = counts.copy()
    counts[room] = 0
    return Plan.of([whole] * (whole[1] > 0) + whole_uses(counts, solve(counts, room), room))


PIECES = "doc_id long, piece int, start long, length int, task int, number long, ids_crc32 long, ids binary"


def cut_pieces(docs: DataFrame, tokenizer: str, room: int = 1024, end: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of all texts, each with ``end`` added, in pieces of at most ``room``; written to the shared work folder.

    A longer document's first piece takes what the full ones leave. ``number`` counts pieces of one length within ``task``.
    """
    def work(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(room + 1, np.int64)
        for batch in batches:
            for a, (ids, bounds) in encoded(batch["text"], tokenizer):
                ids, bounds = with_end(ids, bounds, end)
                size = np.diff(bounds)
                pieces = -(-size // room)
                of = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = size - (pieces - 1) * room
                start = np.where(piece == 0, 0, first[of] + (piece - 1) * room)
                length = np.where(piece == 0, first[of], room)
                order = np.argsort(length, kind="stable")
                rank = np.empty(len(of), np.int64)
                rank[order] = np.arange(len(of)) - np.searchsorted(length[order], length[order])
                number = seen[length] + rank
                seen += np.bincount(length, minlength=room + 1)
                data = [ids[x:x + n].tobytes() for x, n in zip((bounds[:-1][of] + start).tolist(), length.tolist())]
                yield table(PIECES, [batch["id"].take(pa.array(a + of)), piece.astype(np.int32), start, length.astype(np.int32), np.full(len(of), task, np.int32), number, [zlib.crc32(d) for d in data], data]).combine_chunks().to_batches()[0]

    path = new_run_dir(docs.sparkSession, "pieces")
    pieces = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(work, PIECES)
    pieces.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack(docs: DataFrame, tokenizer: str, room: int = 1024, end: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    Columns: ``doc_id``, ``piece``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id``, ``offset``. Sequences hold at most ``room`` ids, without gaps. A null text is empty and still has
    its end id; null and repeated ids are kept as they are.
    """
    pieces = cut_pieces(docs, tokenizer, room, end, id_column, text_column)
    sizes = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(room + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    made = plan(counts, room)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), made.place(length.to_numpy(), number.to_numpy()))))

    placed = pieces.join(first, ["task", "length"]).withColumn("place", place("length", F.col("first") + F.col("number")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "ids", "place.sequence_id", "place.offset")
