"""Benchmark decontamination: test items are indexed, and every training passage queries the index.

The index is an inverted one with BM25 weights.  Items are grouped into blocks, and each word knows the
most it can add to any item of a block, so a passage is scored only against blocks in which some item
can still reach the threshold (block-max WAND).  Question and answer of each hit are then looked for around the passage.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import hash_runs, hash_words, slices, stored, text_bytes

K1, B = 1.2, 0.75
# Words in a passage and from one passage to the next: every part of an item fits into some passage.
PASSAGE, STRIDE = 64, 32
# Item parts in a block, and blocks whose bounds are looked at together.
BLOCK, GROUP = 16, 16
# Items in one index; more items make more indexes, each sent to the executors by itself.
INDEX_ITEMS = 1000
# Shorter items must stand in a text whole.  Words are taken without case and marks.
LEAST_WORDS = 5
# Letters of scripts without spaces between words; each counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
# Share of a part's own score that a passage must reach, and of word pairs that must be there.
LEAST_SCORE, LEAST_OVERLAP = 0.7, 0.75
_ANSWER = re.compile(r"(.*[.?!])\s+(\S.*)", re.DOTALL)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.utf8_lower(texts)
    if (text_bytes(texts)[0] >= 0xE0).any():  # the first byte of all these letters
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    return hash_words(*text_bytes(texts), plain=True)


def _hashes(text: str) -> np.ndarray:
    return _words(pa.array([text]))[0]


def _overlap(part: np.ndarray, around: np.ndarray) -> float:
    """Share of a part's word pairs (of its only word, if it has one) that is there; 1 for no words."""
    size = min(2, len(part))
    return float(np.isin(hash_runs(part, size), hash_runs(around, size)).mean()) if size else 1.0


def _parts(words: np.ndarray) -> list[np.ndarray]:
    """A text's words in parts of at most ``STRIDE``; none for short texts."""
    return np.array_split(words, math.ceil(len(words) / STRIDE)) if len(words) >= LEAST_WORDS else []


class ItemIndex:
    """Blocks of item parts; a part has at most ``STRIDE`` words.

    ``uses`` tells in how many of all ``n_parts`` parts, also those of other indexes, each word stands, and
    ``mean`` their mean length, so an item's weights don't depend on which index it is in.
    """

    def __init__(self, items: list[tuple[int, str]], uses: dict[int, int], n_parts: int, mean: float):
        self.ids, self.checks, parts = [item for item, _ in items], [], []
        short = defaultdict(list)
        for number, (_, text) in enumerate(items):
            words = _hashes(text)
            both = _ANSWER.fullmatch(text.strip())
            question, answer = both.groups() if both else (text, "")
            self.checks.append((len(words), _hashes(question), _hashes(answer)))
            parts += [(number, p) for p in _parts(words)]
            if 0 < len(words) < LEAST_WORDS:
                short[len(words)].append((hash_runs(words, len(words))[0], number))
        self.short = {size: tuple(np.array(c) for c in zip(*sorted(runs))) for size, runs in short.items()}
        parts.sort(key=lambda p: len(p[1]))  # parts of a block have similar thresholds
        self.items = np.array([number for number, _ in parts], np.int64)
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *[p for _, p in parts]]))
        idf = np.array([math.log(1 + (n_parts - uses[t] + 0.5) / (uses[t] + 0.5)) for t in self.terms.tolist()], np.float32)
        self.groups = []
        for start in range(0, len(parts), BLOCK * GROUP):
            group = parts[start:start + BLOCK * GROUP]
            sizes = np.array([len(p) for _, p in group])
            own, where = np.unique(np.searchsorted(self.terms, np.concatenate([p for _, p in group])), return_inverse=True)
            weight = np.zeros((len(own) + 1, BLOCK * GROUP), np.float32)  # the last row is for words of no item here
            np.add.at(weight, (where, np.repeat(np.arange(len(group)), sizes)), 1)
            length = np.ones(BLOCK * GROUP, np.float32)
            length[:len(group)] = K1 * (1 - B + B * sizes / mean)
            weight[:-1] *= (K1 + 1) * idf[own, None] / (weight[:-1] + length)
            least = np.full(BLOCK * GROUP, np.inf, np.float32)
            least[:len(group)] = weight.sum(0)[:len(group)] * LEAST_SCORE - 1e-3
            row = np.full(len(self.terms), len(own), np.int32)
            row[own] = np.arange(len(own))
            self.groups.append((start, row, weight, weight.reshape(-1, GROUP, BLOCK).max(2), least))
        self.seen = np.zeros(1 << 16, bool)
        self.seen[(self.terms & np.uint64(0xFFFF)).astype(np.int64)] = True

    def _known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that some item has, and their numbers."""
        likely = np.flatnonzero(self.seen[(words & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.searchsorted(self.terms, words[likely]).clip(max=len(self.terms) - 1)
        hit = self.terms[at] == words[likely]
        return likely[hit], at[hit]

    def _whole_items(self, words: np.ndarray, at: np.ndarray) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Short items of which all words stand in a text one after another, with score 0."""
        found = {}
        for size, (runs, numbers) in self.short.items():
            here = hash_runs(words, size)
            place = np.flatnonzero(np.isin(here, runs))
            row = np.searchsorted(at, place, "right") - 1
            inside = place + size <= at[row + 1]
            for r, run in set(zip(row[inside].tolist(), here[place[inside]].tolist())):
                for k in np.flatnonzero(runs == np.uint64(run)):
                    found[r, self.ids[numbers[k]]] = (0.0, 1.0, 1.0)
        return found

    def search(self, texts: pa.Array) -> list[tuple[int, int, float, float, float]]:
        """Row, item, score, and overlap with question and answer, for every item found in a text."""
        words, at = _words(texts)
        found = self._whole_items(words, at)
        if not len(self.terms) or not len(words):
            return [(*key, *value) for key, value in found.items()]
        place, term = self._known(words)
        # Passages are numbered through; each word is in the one that starts last before it and the one before.
        passages = -(-np.diff(at) // STRIDE)
        before = np.cumsum([0, *passages])
        row = np.searchsorted(at, place, "right") - 1
        own = (place - at[row]) // STRIDE
        keys = np.concatenate([(before[row] + own) * len(self.terms) + term, ((before[row] + own - 1) * len(self.terms) + term)[own > 0]])
        keys.sort()
        keys = keys[np.diff(keys, prepend=-1) != 0]
        passage, term = np.divmod(keys, len(self.terms))
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        ends = np.append(starts[1:], len(passage))
        for start, rows, weight, top, least in self.groups if len(starts) else ():
            bound = np.add.reduceat(top[rows[term]], starts, axis=0)
            for p, block in zip(*np.nonzero(bound >= least.reshape(GROUP, BLOCK).min(1))):
                parts = slice(block * BLOCK, (block + 1) * BLOCK)
                score = weight[rows[term[starts[p]:ends[p]]], parts].sum(0)
                for k in np.flatnonzero(score >= least[parts]):
                    text = int(np.searchsorted(before, passage[starts[p]], "right")) - 1
                    first = at[text] + (passage[starts[p]] - before[text]) * STRIDE
                    number = int(self.items[start + block * BLOCK + k])
                    item, (size, question, answer) = self.ids[number], self.checks[number]
                    around = words[max(at[text], first - size):min(at[text + 1], first + PASSAGE + size)]
                    q, a = _overlap(question, around), _overlap(answer, around)
                    if q >= LEAST_OVERLAP and a >= LEAST_OVERLAP:
                        found[text, item] = max(found.get((text, item), (0.0, 0.0, 0.0)), (float(score[k]), q, a))
        return [(*key, *value) for key, value in found.items()]


def item_indexes(items: DataFrame, least_words: int = 1) -> list[ItemIndex]:
    """Indexes over (item_id, text), each of a bounded number of items; null texts are left out, as are items
    with fewer than ``least_words`` words.

    How common a word is gets counted over all items first.  Each index takes the counts of its own words.
    """
    known = items.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    shards = max(1, math.ceil(known.count() / INDEX_ITEMS))
    known = known.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)))

    def words(batches):
        for batch in batches:
            for shard, text in zip(batch["shard"].to_pylist(), batch["text"].to_pylist()):
                for part in _parts(_hashes(text)):
                    own = np.unique(part)
                    yield pa.RecordBatch.from_arrays([pa.array([shard] * len(own), pa.int64()),
                                                      pa.array(own.view(np.int64)), pa.array([len(part)] + [0] * (len(own) - 1), pa.int64())],
                                                     ["shard", "word", "size"])

    uses = stored(known.mapInArrow(words, "shard long, word long, size long"), "item-words")
    n_parts, size = uses.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    counts = stored(uses.select("shard", "word").distinct().join(uses.groupBy("word").count(), "word"), "item-word-counts")
    indexes = []
    for k in range(shards):
        own = {w % (1 << 64): n for w, n in counts.where(F.col("shard") == k).select("word", "count").collect()}
        rows = [(i, t) for i, t in known.where(F.col("shard") == k).select("item_id", "text").collect() if least_words < 2 or len(_hashes(t)) >= least_words]
        indexes.append(ItemIndex(rows, own, n_parts, size / max(1, n_parts)))
    return indexes


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Test items found in training documents: doc_id, item_id, score, question_overlap, answer_overlap.

    An item's last sentence counts as its answer, the rest as its question; an item of one sentence is
    all question.  An item of fewer than LEAST_WORDS words is found where it stands whole, with score 0.  Each
    text of a repeated item_id is looked for.  Whole texts are searched, without a shuffle.  Documents without leaks, and null
    texts, have no row; without items the result is empty.
    """
    spark = docs.sparkSession
    columns = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    out = spark.createDataFrame([], columns)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    for index in item_indexes(items):
        sent = spark.sparkContext.broadcast(index)

        def search(batches, sent=sent):
            for batch in slices(batches):
                if hits := sent.value.search(batch["text"]):
                    ids = batch["doc_id"]
                    rows, *rest = zip(*hits)
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), *map(pa.array, rest)], [c.split()[0] for c in columns.split(", ")])

        out = out.union(docs.mapInArrow(search, columns))
    return out


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns stay.

    Items of fewer than LEAST_WORDS words drop nothing: they stand in many texts by chance.
    """
    for index in item_indexes(items, LEAST_WORDS):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches, sent=sent):
            for batch in slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[hit[0] for hit in sent.value.search(batch["text"])]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
