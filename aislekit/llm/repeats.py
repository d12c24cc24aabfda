"""Removal of passages that repeat an earlier document, found by recompression.

Neighbouring words are joined into pairs, and the pairs into longer symbols, by rules that look only at
the symbols themselves.  Equal passages therefore get equal symbols inside, whatever stands around
them, and a symbol chosen from the inside of a passage brings all its copies together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import hash_runs, hash_words, mix, slices, stored, text_bytes

WINDOW = 13
# Text bytes whose windows meet in one group.
GROUP_BYTES = 4 << 20
# After two rounds a symbol has at most 4 words, and depends on at most 3 words on either side.
ROUNDS, LONGEST, AROUND = 2, 4, 3


def recompress(words: np.ndarray, at: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """First word and name of every symbol after some rounds; ``at`` parts the texts.

    In each round a name's hash puts it on the left or the right side, and a left symbol joins a right
    one after it.  A name is a hash of what it stands for, so all tasks name alike without exchanging
    names.  The words of a run (one word again and again) are on the same side and stay apart, which
    keeps symbols short and independent of where the run began.
    """
    starts, names = np.arange(len(words)), words
    for k in range(rounds):
        right = (mix(names + np.uint64(k + 1)) >> np.uint64(63)).astype(bool)
        joined = np.zeros(len(names) + 1, bool)  # with the one before
        joined[1:-1] = ~right[:-1] & right[1:]
        joined[np.searchsorted(starts, at)] = False
        first = np.flatnonzero(~joined[:-1])
        pair = joined[first + 1]
        new = names[first].copy()
        new[pair] = mix(new[pair] * np.uint64(3) + names[first[pair] + 1])
        starts, names = starts[first], new
    return starts, names


def anchors(words: np.ndarray, at: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window the least symbol name within it that depends on words of the window only."""
    n = len(words) - window + 1
    starts, names = recompress(words, at)
    name = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    size = np.full(len(words), LONGEST + 1, np.int8)
    name[starts], size[starts] = mix(names), np.diff(starts, append=len(words)).clip(max=LONGEST + 1)
    out = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for k in range(AROUND, window - AROUND):
        inside = size[k:k + n] <= window - AROUND - k
        np.minimum(out, name[k:k + n], out=out, where=inside)
    return out


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Word offsets of the texts; for each window within one text its text, first word, hash and anchor."""
    words, at = hash_words(*text_bytes(texts))
    if len(words) < window:
        return at, *[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 2
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
    first = np.flatnonzero(doc[:len(doc) - window + 1] == doc[window - 1:])
    return at, doc[first], first, hash_runs(words, window)[first], anchors(words, at, window)[first]


def heavy_anchors(docs: DataFrame, groups: int, every: int, window: int = WINDOW) -> np.ndarray:
    """Anchors, in order, that hold over a quarter of an even group's windows, counted in one of ``every`` documents."""
    def count(batches):
        for batch in slices(batches):
            anchor, n = np.unique(_windows(batch["text"], window)[4], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n), pa.array(np.zeros(len(n), bool))], ["anchor", "n", "total"])
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([int(n.sum())]), pa.array([True])], ["anchor", "n", "total"])

    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    counts = stored(some.mapInArrow(count, "anchor long, n long, total boolean").groupBy("total", "anchor").agg(F.sum("n").alias("n")), "anchors")
    total = (counts.where("total").first() or [0, 0, 0])[2]
    heavy = counts.where(~F.col("total") & (F.col("n") * 4 * groups > total)).select("anchor").collect()
    return np.sort(np.array([r[0] for r in heavy], np.int64).view(np.uint64))


def group_of(anchor: np.ndarray, value: np.ndarray, heavy: np.ndarray, groups: int) -> np.ndarray:
    """The group of each window: by its anchor, or by its own hash where the anchor is heavy."""
    return (np.where(np.isin(anchor, heavy), mix(value), anchor) % np.uint64(groups)).astype(np.int32)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document (doc_id, text) with n_words, n_removed and its remaining words as ``text``.

    A word goes if a run of ``window`` words around it also starts in a document with a smaller doc_id,
    judged on the texts as they came.  Words are parted by ASCII white space and joined again by one
    space.  A null text has no words.  Other columns are ignored; doc_id must be unique.

    Windows travel to groups chosen by their anchor.  A window that many documents share is settled
    within each slice of the input but for the smallest document there, so a passage in a third of all
    documents sends one entry per slice.  Groups are as many as the text's size asks for.  Windows of an
    anchor that is very common, such as a frequent word, are dealt out by their own hash.
    """
    if window < 2 * AROUND + 2 * LONGEST - 1:
        raise ValueError(f"windows must have at least {2 * AROUND + 2 * LONGEST - 1} words")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    heavy = heavy_anchors(docs, groups, min(50, max(1, size >> 24)), window) if groups > 1 else np.zeros(0, np.uint64)

    def send(batches):
        for batch in slices(batches, most=2 * GROUP_BYTES):
            batch = batch.take(pa.array(np.argsort(batch["doc_id"].to_numpy())))
            at, doc, at_start, value, anchor = _windows(batch["text"], window)
            if not len(value):
                continue
            group = group_of(anchor, value, heavy, groups)
            order = np.argsort(value, kind="stable")
            new = np.diff(value[order], prepend=~value[order[:1]]) != 0
            smallest = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            settled = np.zeros(len(order), bool)
            settled[order] = doc[order] != smallest
            order = np.lexsort((settled, group)) if settled.any() else np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order] * 2 + settled[order], prepend=-1, append=-1))
            number, first = batch["doc_id"].to_numpy()[doc], at_start - at[doc]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                own = order[a:b]
                rows.append((int(group[own[0]]), None if settled[own[0]] else value[own].tobytes(), *_packed(number[own], first[own])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 3])], ["group", "windows", "docs", "starts"])

    def settle(table: pa.Table) -> pa.Table:
        """Windows that a smaller document has too, dealt out by groups of documents."""
        rows = table.to_pylist()
        done = [_unpacked(r["docs"], r["starts"]) for r in rows if r["windows"] is None]
        open_rows = [r for r in rows if r["windows"] is not None]
        if open_rows:
            value = np.concatenate([np.frombuffer(r["windows"], np.uint64) for r in open_rows])
            number, first = (np.concatenate(x) for x in zip(*(_unpacked(r["docs"], r["starts"]) for r in open_rows)))
            order = np.lexsort((number, value))
            new = np.diff(value[order], prepend=~value[order[:1]]) != 0
            smallest = number[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            repeat = order[number[order] != smallest]
            done.append((number[repeat], first[repeat]))
        number, first = (np.concatenate(x) for x in zip(*done))
        page = (mix(number.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((first, number, page))
        cuts = np.flatnonzero(np.diff(page[order], prepend=-1, append=-1))
        out = [(int(page[order[a]]), *_packed(number[order[a:b]], first[order[a:b]])) for a, b in zip(cuts, cuts[1:])]
        return pa.table([pa.array([r[k] for r in out], t) for k, t in enumerate([pa.int64(), pa.binary(), pa.binary()])], ["page", "docs", "starts"])

    repeats = docs.mapInArrow(send, "group int, windows binary, docs binary, starts binary").groupBy("group").applyInArrow(settle, "page long, docs binary, starts binary")

    def number_pages(batches):
        for batch in batches:
            page = (mix(batch["doc_id"].to_numpy().astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(page), *batch.columns], ["page", "doc_id", "text"])

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        parts = [_unpacked(r["docs"], r["starts"]) for r in found.to_pylist()]
        number, first = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        order = np.argsort(number, kind="stable")
        number, first = number[order], first[order]
        ids = texts["doc_id"].to_pylist()
        lows, highs = np.searchsorted(number, ids), np.searchsorted(number, ids, "right")
        rows = []
        for doc, text, a, b in zip(ids, texts["text"], lows, highs):
            words = (text.as_py() or "").encode().split()
            n = len(words)
            if b > a:
                change = np.zeros(n + 1, np.int64)
                np.add.at(change, first[a:b], 1)
                np.add.at(change, first[a:b] + window, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            rows.append((doc, n, n - len(words), b" ".join(words).decode()))
        return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int64()] * 3 + [pa.string()])], ["doc_id", "n_words", "n_removed", "text"])

    pages = docs.mapInArrow(number_pages, "page long, doc_id long, text string")
    return pages.groupBy("page").cogroup(repeats.groupBy("page")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def _packed(number: np.ndarray, first: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted numbers as differences, which the shuffle's compression makes small."""
    return np.diff(number, prepend=0).tobytes(), np.diff(first, prepend=0).astype(np.int32).tobytes()


def _unpacked(number: bytes, first: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(np.frombuffer(number, np.int64)), np.cumsum(np.frombuffer(first, np.int32), dtype=np.int64)
