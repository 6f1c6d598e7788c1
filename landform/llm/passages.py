"""Removal of passages that an earlier document holds, by suffix arrays that merge geometrically.

Every string of ``length`` bytes that also starts in a document with a smaller id is removed, wherever it is found.
A string's mark is the smallest hash of the short grams in it, so equal strings carry equal marks wherever they
stand, and neighbouring strings mostly share one. Only runs of strings whose mark is known to another document
travel. Each bucket of marks keeps a family of suffix arrays: runs come in batches by document id, a batch is
sorted, scanned against the arrays that exist, added as a new array, and arrays of like size merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landform.llm import blocks as B
from landform.llm.arrays import BASE, VALUES, mix, release_memory, slices, span_hashes, text_bytes

GRAM = 24
BATCH = 200_000
NONE = np.uint64(2**64 - 1)


def _marks(flat: np.ndarray, length: int) -> np.ndarray:
    """Smallest hash of the grams inside each string of ``length`` bytes."""
    gram = min(GRAM, length)
    hashes, have, whole, done = VALUES[flat], 1, None, 0
    rest = gram
    while rest:
        if rest & 1:
            whole = hashes if whole is None else whole[:len(hashes) - done] * np.uint64(pow(BASE, have, 2**64)) + hashes[done:]
            done += have
        rest >>= 1
        if rest:
            hashes = hashes[:-have] * np.uint64(pow(BASE, have, 2**64)) + hashes[have:]
            have *= 2
    least = mix(whole[:len(flat) - gram + 1])
    span, reach = length - gram + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def runs(flat: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark, first and last + 1 start of every run of neighbouring strings of ``length`` bytes with one mark."""
    found = []
    for a, b in slices(offsets, 1 << 18):
        own = offsets[a:b + 1]
        part = flat[own[0]:own[-1]]
        if len(part) < length:
            continue
        marks = np.append(_marks(part, length), np.full(length - 1, NONE))
        over = (own[1:, None] - own[0] - np.arange(1, length)).ravel()
        marks[over[over >= 0]] = NONE
        begins = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
        ends = np.append(begins[1:], len(marks))
        real = marks[begins] != NONE
        found.append((marks[begins[real]], begins[real] + own[0], ends[real] + own[0]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


class SuffixFamily:
    """Sorted arrays of strings with the first document of each; array sizes at least double from new to old."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Add a batch, whose ids aren't below earlier ones; return which strings a smaller id holds too."""
        order = np.lexsort((ids, strings))
        strings, own = strings[order], ids[order]
        new = np.concatenate([[True], strings[1:] != strings[:-1]])
        first = own[np.flatnonzero(new)]
        different = strings[new]
        for level, earliest in self.levels:
            at = np.minimum(np.searchsorted(level, different), len(level) - 1)
            first = np.where(level[at] == different, np.minimum(first, earliest[at]), first)
        repeated = np.empty(len(ids), bool)
        repeated[order] = first[np.cumsum(new) - 1] < own
        self.levels.append((different, first))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            both, earliest = np.concatenate([a, b]), np.concatenate([x, y])
            order = np.lexsort((earliest, both))
            both, earliest = both[order], earliest[order]
            keep = np.concatenate([[True], both[1:] != both[:-1]])
            self.levels.append((both[keep], earliest[keep]))
        return repeated


RUNS = "bucket int, block long, marks binary, hashes binary, ids binary, rows binary, starts binary, counts binary, text binary"
REMOVED = "block long, rows binary, starts binary, ends binary"


def _first_of_each(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id among the entries with the same hash, for each entry."""
    order = np.lexsort((ids, hashes))
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]) if len(order) else np.zeros(0, bool)
    out = np.empty_like(ids)
    out[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def repeated_strings(stored: DataFrame, length: int) -> DataFrame:
    """Per block, the starts (from, to) of strings that a smaller id holds too, by row.

    ``stored`` has block, row, c0 (id) and c1 (text).
    """
    buckets = 4 * B.partitions(stored.sparkSession)

    def send(group: pa.Table) -> pa.Table:
        marks, _, _ = runs(*text_bytes(group["c1"]), length)
        return B.send_keys(group["block"][0].as_py(), marks, buckets)

    def travel(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = docs["block"][0].as_py()
        docs = docs.filter(pc.is_valid(docs["c0"]))
        flat, offsets = text_bytes(docs["c1"])
        marks, begins, ends = runs(flat, offsets, length)
        of = np.searchsorted(offsets, begins, "right") - 1
        ids = docs["c0"].to_numpy().astype(np.int64)[of]
        known = B.is_shared(marks, answers, buckets)
        order = np.lexsort((of, marks))
        edge = np.flatnonzero(np.concatenate([[True], marks[order][1:] != marks[order][:-1], [True]])) if len(marks) else np.zeros(1, np.int64)
        several = of[order][edge[:-1]] != of[order][edge[1:] - 1]
        known[order] |= np.repeat(several, np.diff(edge))
        marks, begins, ends, of, ids = (x[known] for x in (marks, begins, ends, of, ids))
        rows = docs["row"].to_numpy()[of]
        starts = begins - offsets[of]
        hashes = np.concatenate([span_hashes(flat[offsets[a]:offsets[b]], begins[i:j] - offsets[a], ends[i:j] + length - 1 - offsets[a])
                                 for a, b in slices(offsets, 1 << 20) for i, j in [np.searchsorted(of, [a, b])]] or [np.zeros(0, np.uint64)])
        later = _first_of_each(hashes, ids) < ids
        out = [[-1 - block % buckets], [block], [b""], [b""], [b""], [B.packed(rows[later])], [B.packed(starts[later])], [B.packed((ends - begins)[later])], [b""]]
        go = np.flatnonzero(~later)
        order, found, cuts = B.by_bucket(marks[go], buckets)
        for bucket, a, b in zip(found, cuts, cuts[1:]):
            own = go[order[a:b]]
            text = b"".join(flat[x:y].tobytes() for x, y in zip(begins[own], ends[own] + length - 1))
            values = (marks[own], hashes[own], ids[own], rows[own], starts[own], (ends - begins)[own])
            for column, value in zip(out, (bucket, block, *map(B.packed, values), zstandard.compress(text, 1))):
                column.append(value)
        return B.table(RUNS, out)

    def compare(group: pa.Table) -> pa.Table:
        marks, hashes = (B.joined(group[c], np.uint64) for c in ("marks", "hashes"))
        ids, rows, starts, counts = (B.joined(group[c], np.int64) for c in ("ids", "rows", "starts", "counts"))
        block = np.repeat(group["block"].to_numpy(), B.sizes(group["rows"], np.int64))
        begin = [starts]
        end = [starts + counts]
        owner = [np.arange(len(rows))]
        if group["bucket"][0].as_py() >= 0:
            text = np.frombuffer(b"".join(zstandard.decompress(x) for x in group["text"].to_pylist()), np.uint8)
            places = np.concatenate([[0], np.cumsum(counts + length - 1)])[:-1]
            later = _first_of_each(hashes, ids) < ids
            begin, end, owner = [starts[later]], [(starts + counts)[later]], [np.flatnonzero(later)]
            order = np.lexsort((hashes, marks))
            new = np.concatenate([[True], marks[order][1:] != marks[order][:-1]])
            other = np.concatenate([[False], ~new[1:] & (hashes[order][1:] != hashes[order][:-1])])
            several = np.empty(len(marks), bool)
            several[order] = np.logical_or.reduceat(other, np.flatnonzero(new))[np.cumsum(new) - 1]
            left = np.flatnonzero(several & ~later)
            left = left[np.argsort(ids[left], kind="stable")]
            family, ends = SuffixFamily(), np.cumsum(counts[left])
            windows = np.lib.stride_tricks.sliding_window_view(text, length) if len(left) else None
            a = 0
            while a < len(left):
                b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + BATCH, "right")))
                some = left[a:b]
                run = np.repeat(some, counts[some])
                step = np.arange(len(run)) - np.repeat(np.cumsum(counts[some]) - counts[some], counts[some])
                strings = np.ascontiguousarray(windows[places[run] + step]).view(f"S{length}").ravel()
                hit = family.add(strings, ids[run])
                begin.append((starts[run] + step)[hit])
                end.append((starts[run] + step)[hit] + 1)
                owner.append(run[hit])
                a = b
        begin, end, owner = map(np.concatenate, (begin, end, owner))
        order = np.argsort(block[owner], kind="stable")
        found, cuts = np.unique(block[owner][order], return_index=True)
        parts = [np.split(x[order], cuts[1:]) for x in (rows[owner], begin, end)] if len(found) else [[], [], []]
        return B.table(REMOVED, [found, *([B.packed(p) for p in x] for x in parts)])

    shared = B.shared_keys(stored.groupBy("block").applyInArrow(send, B.SENT))
    travelling = stored.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(travel, RUNS)
    return travelling.groupBy("bucket").applyInArrow(compare, REMOVED)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """Documents without the passages that a document with a smaller id holds too.

    Texts count as UTF-8 bytes. A byte goes if it lies in a string of ``length`` bytes that also starts in a document
    with a smaller id; texts are judged as they came. All columns stay; added are ``kept`` (binary, what is left) and
    ``removed`` (array of start and end, one for each maximal run); columns of these names are replaced. A null text is
    empty. Rows with a null id stay whole and no other is judged by them; rows with the same id don't judge each other.
    """
    stored = B.store_blocks(docs)
    gone = repeated_strings(B.narrow(stored, id_column, text_column), length)
    names = [f.name for f in docs.schema if f.name not in ("kept", "removed")]
    schema = T.StructType([docs.schema[n] for n in names] + T._parse_datatype_string("kept binary, removed array<struct<start: bigint, end: bigint>>").fields)

    def cut(rows: pa.Table, removed: pa.Table) -> pa.Table:
        rows = rows.sort_by("row").combine_chunks()
        doc = rows["doc"].combine_chunks() if isinstance(rows["doc"], pa.ChunkedArray) else rows["doc"]
        doc = doc.chunk(0) if isinstance(doc, pa.ChunkedArray) else doc
        flat, offsets = text_bytes(doc.field(text_column))
        at, begin, end = (B.joined(removed[c], np.int64) for c in ("rows", "starts", "ends"))
        base = offsets[np.searchsorted(rows["row"].to_numpy(), at)]
        change = np.zeros(len(flat) + 1, np.int32)
        np.add.at(change, base + begin, 1)
        np.add.at(change, base + end + length - 1, -1)
        out = np.cumsum(change, out=change)[:len(flat)] > 0
        opens, closes = out.copy(), out.copy()
        opens[1:] &= ~out[:-1]
        closes[:-1] &= ~out[1:]
        bounds = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(flat))]
        opens[bounds] |= out[bounds]
        closes[bounds - 1] |= out[bounds - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        of = np.searchsorted(offsets, first, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(first - offsets[of]), pa.array(last - offsets[of])], ["start", "end"])
        change[0] = 0
        np.cumsum(~out, out=change[1:])
        left = change[offsets]
        kept = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(left), pa.py_buffer(flat[~out])])
        lists = pa.ListArray.from_arrays(np.searchsorted(first, offsets).astype(np.int32), spans)
        return pa.table([*(doc.field(n) for n in names), kept, lists], names=[*names, "kept", "removed"])

    return stored.groupBy("block").cogroup(gone.groupBy("block")).applyInArrow(cut, schema)



def cut_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with the passages that ``remove_repeated_passages`` finds cut from the texts; all columns as they were.

    What a cut leaves of a character of several bytes goes too. Documents of which nothing is left go; texts that were
    null or empty stay.
    """
    def rewrite(batches):
        place = names.index(text_column)
        for batch in batches:
            texts = [kept.decode(errors="ignore") if spans else text for text, kept, spans in zip(*(batch[c].to_pylist() for c in (text_column, "kept", "removed")))]
            gone = pa.array([bool(spans) and not text for text, spans in zip(texts, batch["removed"].to_pylist())], pa.bool_())
            columns = [batch[c] for c in names]
            columns[place] = pa.array(texts, batch[text_column].type)
            yield pa.RecordBatch.from_arrays(columns, names).filter(pc.invert(gone))
        release_memory()

    names = [c for c in docs.columns if c not in ("kept", "removed")]
    clash = {c: f"own_{c}" for c in ("kept", "removed") if c in docs.columns}
    if clash:
        back = {v: k for k, v in clash.items()}
        return cut_repeated_passages(docs.withColumnsRenamed(clash), id_column, text_column, length).withColumnsRenamed(back)
    return remove_repeated_passages(docs, id_column, text_column, length).mapInArrow(rewrite, docs.schema)
