"""Audit of quality filters: what each of them removes, in every order in which they could run.

A document survives exactly those subsets of the filters that hold none which it fails.  One 32-bit word
per document says which of the 32 subsets it survives.  Adding up these words bit by bit gives the
survivors of every subset, and from them all orders follow without another look at the texts.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import slices, stored

# A: under 50 words.  B: under 65% distinct words.  C: over 5% capital letters.  D: holds a mark of
# tables or code.  E: same text as a document with a smaller id.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
_CAPITALS = bytes(range(65, 91))
_MARKS = re.compile(rb"[#$%&*|]")
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Bytes of a text whose words are held at once.
PIECE_BYTES = 4 << 20

# For each set of failed filters, the word of the subsets that a document survives.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & fails) for fails in range(SUBSETS)], np.uint32)

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text fails, as bits 0 to 3; words are parted by ASCII white space."""
    n, distinct, start = 0, set(), 0
    while start < len(text):
        space = _SPACE.search(text, start + PIECE_BYTES)
        stop = space.start() if space else len(text)
        words = text[start:stop].split()
        n, start = n + len(words), stop
        distinct.update(words)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    letters = len(text.decode())
    return ((n < LEAST_WORDS) | (100 * len(distinct) < LEAST_DISTINCT * n) << 1
            | (100 * capitals > MOST_CAPITALS * letters) << 2 | (_MARKS.search(text) is not None) << 3)


def mark_failures(docs: DataFrame) -> DataFrame:
    """Each document's part (its source), failed filters A to D and a digest of its text; null texts are empty."""
    columns = ["doc_id", "part", "fails", "digest"]

    def mark(batches):
        for batch in slices(batches):
            texts = [(t.as_py() or "").encode() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["part"], pa.array(map(failed_filters, texts), pa.int32()),
                pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], columns)

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long"), part, "text").mapInArrow(
        mark, "doc_id long, part string, fails int, digest binary")


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many 32-bit words have each bit set, by carry-save addition.

    Three words of one weight make a sum of that weight and a carry of twice the weight, for all 32 bits
    at once, until at most two words of each weight are left to be read bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        for word in words:
            counts += weight * (int(word) >> np.arange(32) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def count_survivors(marked: DataFrame) -> DataFrame:
    """Per part and subset of filters: the documents that survive it, and the good and toxic ones among them.

    ``marked`` has part, fails (A to E), good and toxic.  Every task sends 32 counts per part and label,
    however many documents it saw.
    """
    labels = ["part", "good", "toxic"]

    def count(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(labels).aggregate([("fails", "list")]).to_pylist()
            rows = []
            for g in groups:
                for subset, n in enumerate(count_bits(SURVIVAL[np.array(g["fails_list"])]).tolist()):
                    rows.append((g["part"], subset, n, n * g["good"], n * g["toxic"]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "subset", "documents", "good", "toxic"])

    counts = marked.select(*labels, "fails").mapInArrow(count, "part string, subset long, documents long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])


def _steps() -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """All orders of the filters step by step: the order, its step's filter, and the subsets applied before and after."""
    names, filters, before = [], [], []
    for order in permutations(range(len(FILTERS))):
        for k, f in enumerate(order):
            names.append("".join(FILTERS[i] for i in order))
            filters.append(f)
            before.append(sum(1 << i for i in order[:k]))
    filters, before = np.array(filters), np.array(before)
    return names, filters, before, before | 1 << filters


def audit_orders(survivors: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the survivors of every subset.

    ``redundant`` documents fail the step's filter but went earlier, ``unique_fails`` fail no other one.
    ``shapley`` adds up what the filter removes over all orders.
    """
    names, filters, before, after = _steps()
    bits = 1 << np.arange(len(FILTERS))
    subsets = np.arange(SUBSETS)
    sizes = np.array([int(s).bit_count() for s in subsets])
    orders = np.array([factorial(n) * factorial(max(0, len(FILTERS) - 1 - n)) for n in sizes])  # with just these filters before one
    columns = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)

    def expand(batches):
        for batch in batches:
            for row in batch.to_pylist():
                total, good, toxic = (np.array([s[c] for s in row["subsets"]]) for c in ("documents", "good", "toxic"))
                removed = total[before] - total[after]
                shapley = np.array([((total - total[subsets | b]) * orders)[subsets & b == 0].sum() for b in bits])
                values = [total[after], removed, (total[0] - total[bits])[filters] - removed,
                          (total[SUBSETS - 1 - bits] - total[SUBSETS - 1])[filters],
                          good[before] - good[after], toxic[before] - toxic[after], shapley[filters]]
                steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(names) // len(FILTERS))
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(names)), pa.array(names), pa.array(steps), *map(pa.array, values)],
                                                 ["part", "filter_order", "step", *COUNTS])

    subset_counts = F.sort_array(F.collect_list(F.struct("subset", "documents", "good", "toxic"))).alias("subsets")
    return survivors.groupBy("part").agg(subset_counts).mapInArrow(expand, columns)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the filters act together on ``docs`` (doc_id, text, source): see ``audit_orders``.

    ``labels`` (doc_id, quality, toxic) says which documents are good or toxic; others count as neither.
    A null source is the part ``''``, an empty table has no rows, other columns are ignored.  Repeated
    texts are found by digest; the smallest id of each is looked up by id, so copies never meet in one task.
    """
    marks = stored(mark_failures(docs), "filter-marks")
    firsts = marks.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(0).alias("_repeat"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = marks.drop("digest").join(firsts, "doc_id", "left").join(known, "doc_id", "left").select(
        "part", (F.col("fails") + 16 * F.coalesce("_repeat", F.lit(1))).alias("fails"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")])
    return audit_orders(count_survivors(marked))
