"""Scores texts by a probabilistic suffix tree: the words before a word choose how far back the model looks.

The tree holds contexts of up to ``DEPTH`` words that are frequent and after which other words follow than
after the shorter context.  A word is scored by the longest context in the tree that stands before it; that
context's counts are smoothed by those of the shorter ones.

Runs of words that make up at least ``LEAST_SHARE`` of the corpus are few at any size of it, and every task
knows them.  The others are counted where they meet: each word travels by the shortest rare run that it
closes, so no place receives more than that share, and all counts that the word needs are there.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import hash_words, mix, slices, stored, text_bytes

DEPTH = 2
LEAST_SHARE = 1e-5
# Log-likelihood that a context must gain over the shorter one for each following word it is compared by.
LEAST_GAIN = 3.0
# Closes every text, and stands before its first word.
END = np.uint64(0x9E3779B97F4A7C15)
# Text bytes whose rare runs meet in one group, and names counted at once inside a task.
GROUP_BYTES, TALLY = 32 << 20, 4 << 20
_SUMS = np.dtype([("n_tokens", "<i8"), ("n_known", "<i8"), ("base_score", "<f8"), ("score", "<f8")])


def _longer(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Names of runs with one more word; a run of one word is named by the word's hash."""
    return mix(run * np.uint64(0xD6E8FEB86659FD93) + word)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words with the end of each text, and where each text starts."""
    words, at = hash_words(*text_bytes(texts), fold_case=True)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _contexts(tokens: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``DEPTH`` words, the name of the context before each token, and whether the text reaches so far back."""
    before = np.insert(tokens[:-1], 0, END)
    reach = np.arange(len(tokens)) - np.repeat(at[:-1], np.diff(at)) + 1  # the text's start is a context too
    name = before
    for size in range(1, DEPTH + 1):
        yield name, reach >= size
        name = _longer(np.insert(name[:-1], 0, END), before)


class SuffixTree:
    """``names`` are the frequent runs in order, with their ``counts``.  ``lines`` holds, for every run that is a
    context of the tree, the places of its suffixes in ``names`` from the shortest to itself, then -1.

    The shorter context weighs as many tokens (``weights``) as there are frequent words after a context, and rare
    ones.  So the more often something new has followed, the more the model trusts the shorter context.
    """

    def __init__(self, words: list[tuple[int, int]], runs: list[tuple[int, int, int]], n_tokens: int, n_words: int):
        """From frequent words (word, count) and longer runs (context, word, count) of a corpus."""
        self.n_tokens, self.total = n_tokens, n_tokens + n_words + 1
        counts = dict(words)
        following = defaultdict(list)
        for context, word, n in runs:
            following[context].append((word, n))
        shorter: dict[int, int | None] = {word: None for word, _ in words}  # a run without its first word
        weights, apart = {}, []  # apart: contexts after which other words follow than after the shorter one
        for _ in range(DEPTH):
            level = [c for c in shorter if c in following and c not in weights]
            if not level:
                break
            context = np.repeat(np.array(level, np.uint64), [len(following[c]) for c in level])
            word = np.array([w for c in level for w, _ in following[c]], np.uint64)
            rest = [shorter[c] for c in context.tolist()]
            parent = np.where([r is None for r in rest], word, _longer(np.array([r or 0 for r in rest], np.uint64), word)).tolist()
            names = _longer(context, word).tolist()
            for name, p, n in zip(names, parent, (n for c in level for _, n in following[c])):
                shorter[name], counts[name] = p, n
            k = 0
            for c in level:
                size, up = len(following[c]), shorter[c]
                own = np.array([counts[x] for x in names[k:k + size]]) / counts[c]
                usual = np.array([counts[x] for x in parent[k:k + size]]) / (n_tokens if up is None else counts[up])
                k += size
                weights[c] = size + counts[c] * (1 - own.sum())
                rest_own, rest_usual = max(1 - own.sum(), 1e-12), max(1 - usual.sum(), 1e-12)
                gain = counts[c] * ((own * np.log(own / usual)).sum() + rest_own * math.log(rest_own / rest_usual))
                if gain >= LEAST_GAIN * size:
                    apart.append(c)
        self.names = np.array(sorted(counts), np.uint64)
        self.counts = np.array([counts[x] for x in self.names.tolist()], np.int64)
        self.lines = np.full((len(self.names) + 1, DEPTH), -1, np.int32)  # the last row is for no context
        self.weights = np.array([weights.get(x, 1.0) for x in self.names.tolist()])
        for c in apart:
            line = [c]
            while (c := shorter[c]) is not None:
                line.insert(0, c)
            places = self.find(np.array(line, np.uint64))
            for size, place in enumerate(places, 1):  # the shorter contexts belong to the tree too
                self.lines[place, :size] = places[:size]

    def find(self, names: np.ndarray) -> np.ndarray:
        """Places of the names, -1 for rare runs."""
        if not len(self.names):
            return np.full(len(names), -1, np.int32)
        at = np.searchsorted(self.names, names).clip(max=len(self.names) - 1)
        return np.where(self.names[at] == names, at, -1).astype(np.int32)

    def states(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The longest context of the tree before each token, -1 if there is none."""
        state = np.full(len(tokens), -1, np.int32)
        for size, (name, there) in enumerate(_contexts(tokens, at)):
            rows = np.flatnonzero(there & (state >= 0) if size else there)
            found = self.find(name[rows])
            inside = self.lines[found, size] >= 0
            state[rows[inside]] = found[inside]
        return state

    def rate(self, words: np.ndarray, states: np.ndarray, learned: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Each word's probability after its context and by its own count, that count, and the shortest rare run it closes.

        With ``learned`` (which of the words belong to the corpus) rare runs are counted among the given words;
        without it they count 0, and the run's name tells where to have the word rated (0: here).
        """
        route = np.zeros(len(words), np.uint64)

        def count(rows: np.ndarray, names: np.ndarray) -> np.ndarray:
            place = self.find(names)
            n = np.where(place >= 0, self.counts[place] if len(self.counts) else 0, 0)
            rare = np.flatnonzero(place < 0)
            if learned is None:
                new = rows[rare]
                route[new] = np.where(route[new] == 0, names[rare], route[new])
            elif len(rare):
                order = np.argsort(names[rare])
                same = np.cumsum(np.diff(names[rare][order], prepend=names[rare][order[:1]]) != 0)
                n[rare[order]] = np.bincount(same, learned[rows[rare][order]]).astype(np.int64)[same]
            return n

        own = count(np.arange(len(words)), words)
        usual = (own + 1) / self.total
        p = usual.copy()
        for size in range(DEPTH):
            context = self.lines[states, size]
            rows = np.flatnonzero(context >= 0)
            if len(rows):
                context = context[rows]
                n, weight = count(rows, _longer(self.names[context], words[rows])), self.weights[context]
                p[rows] = (n + weight * p[rows]) / (self.counts[context] + weight)
        return p, usual, own, route


def _tally(names: Iterator[tuple[np.ndarray, ...]], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts of equal rows, gathered over many texts before they leave the task."""
    def counted() -> pa.RecordBatch:
        rows = [np.concatenate(c) for c in zip(*held)]
        order = np.lexsort(rows)
        new = np.zeros(len(order), bool)
        new[:1] = True
        for c in rows:
            new[1:] |= np.diff(c[order]) != 0
        first = np.flatnonzero(new)
        return pa.RecordBatch.from_arrays([*[pa.array(c[order][first].view(np.int64)) for c in rows], pa.array(np.diff(first, append=len(order)))], [*columns, "n"])

    held, size = [], 0
    for part in names:
        held.append(part)
        size += len(part[0])
        if size >= TALLY:
            yield counted()
            held, size = [], 0
    if size:
        yield counted()


def fit_suffix_tree(docs: DataFrame) -> SuffixTree:
    """Learns from every text of ``docs``; null texts count as empty ones, which have only an end.

    All words are counted.  Of the counts, those of the frequent runs come to the driver: at most
    ``1 / LEAST_SHARE`` for each length.
    """
    def words(batches):
        return _tally(((_tokens(b["text"])[0],) for b in slices(batches)), ["word"])

    counts = stored(docs.select("text").mapInArrow(words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    least = LEAST_SHARE * n_tokens
    frequent = [(w % (1 << 64), n) for w, n in counts.where(F.col("n") >= least).collect()]
    known = np.array(sorted(w for w, _ in frequent), np.uint64)

    def runs(batches):
        def of(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
            tokens, at = _tokens(texts)
            if len(known) and len(tokens):
                often = known[np.searchsorted(known, tokens).clip(max=len(known) - 1)] == tokens
                before = np.insert(often[:-1], 0, True)
                for context, there in _contexts(tokens, at):
                    often = often & before
                    before = np.insert(before[:-1], 0, True)
                    yield context[often & there], tokens[often & there]
        return _tally((part for b in slices(batches) for part in of(b["text"])), ["context", "word"])

    found = docs.select("text").mapInArrow(runs, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return SuffixTree(frequent, [(c % (1 << 64), w % (1 << 64), n) for c, w, n in found.collect()], n_tokens, n_words)


def score_texts(docs: DataFrame, learned: str = "learned") -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text) under a tree learned from some of them.

    The boolean column ``learned`` names the texts to learn from.  Words are parted by ASCII white space, A-Z
    count as a-z, and every text has an end after its last word; null and empty texts have only that.  Returns
    doc_id, n_tokens, n_known (tokens of the learned texts), train_tokens, base_score (from the counts of single
    words, plus one) and score (from the tree).  Other columns are ignored; doc_id must be unique.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col(learned), F.lit(False)).alias("learned"))
    tree = fit_suffix_tree(docs.where("learned"))
    groups = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / GROUP_BYTES))
    sent = docs.sparkSession.sparkContext.broadcast(tree)
    schema = "group int, docs binary, sizes binary, learned binary, words binary, states binary, sums binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def send(batches):
        """Rates what frequent runs suffice for; the rest goes to the groups of its rare runs."""
        for batch in slices(batches, most=16 << 20):
            tokens, at = _tokens(batch["text"])
            ids, corpus = batch["doc_id"].to_numpy(), batch["learned"].to_numpy(zero_copy_only=False)
            states = sent.value.states(tokens, at)
            *rated, route = sent.value.rate(tokens, states)
            sums = _sums(*(np.where(route == 0, x, 1) for x in rated[:2]), np.where(route == 0, rated[2], 0), at[:-1])
            sums["n_tokens"] = np.diff(at)
            rows = [(int(ids[0]) % groups, ids.tobytes(), None, None, None, None, sums.tobytes())]
            away = np.flatnonzero(route)
            group = (route[away] % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            away, group = away[order], group[order]
            doc = np.searchsorted(at, away, "right") - 1
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else []
            for a, b in zip(cuts, cuts[1:]):
                first = np.flatnonzero(np.diff(doc[a:b], prepend=-1))
                own = doc[a:b][first]
                rows.append((int(group[a]), ids[own].tobytes(), np.diff(first, append=b - a).astype(np.int32).tobytes(), corpus[own].tobytes(),
                             tokens[away[a:b]].tobytes(), states[away[a:b]].tobytes(), None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 6])], names)

    def rate(table: pa.Table) -> pa.Table:
        here = table.filter(pa.compute.is_valid(table["sums"]))
        ids, sums = [_joined(here["docs"], np.int64)], [_joined(here["sums"], _SUMS)]
        away = table.filter(pa.compute.is_valid(table["words"]))
        if len(away):
            docs, sizes = _joined(away["docs"], np.int64), _joined(away["sizes"], np.int32)
            corpus = np.repeat(_joined(away["learned"], bool), sizes)
            p, usual, own, _ = sent.value.rate(_joined(away["words"], np.uint64), _joined(away["states"], np.int32), corpus)
            ids.append(docs)
            sums.append(_sums(p, usual, own, np.cumsum(sizes) - sizes))
        ids, sums = np.concatenate(ids), np.concatenate(sums)
        page = (mix(ids.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(page, kind="stable")
        cuts = np.flatnonzero(np.diff(page[order], prepend=-1, append=-1)).tolist()
        parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table([pa.array([int(page[o[0]]) for o in parts], pa.int64()), pa.array([ids[o].tobytes() for o in parts], pa.binary()),
                         pa.array([sums[o].tobytes() for o in parts], pa.binary())], ["page", "docs", "sums"])

    def add_up(table: pa.Table) -> pa.Table:
        ids, sums = _joined(table["docs"], np.int64), _joined(table["sums"], _SUMS)
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.diff(ids[order], prepend=~ids[order[:1]]))
        return pa.table([ids[order[first]], *[np.add.reduceat(sums[c][order], first) for c in _SUMS.names]], ["doc_id", *_SUMS.names])

    # A document's words were rated in many groups.  Their sums travel by pages of documents, not row by row.
    parts = docs.mapInArrow(send, schema).groupBy("group").applyInArrow(rate, "page long, docs binary, sums binary")
    scored = parts.groupBy("page").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tree.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _joined(column: pa.ChunkedArray, kind: type | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _sums(p: np.ndarray, usual: np.ndarray, own: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Known words and log10 probabilities, added up from each start to the next."""
    out = np.zeros(len(starts), _SUMS)
    if len(starts):
        out["n_known"] = np.add.reduceat((own > 0).astype(np.int64), starts)
        out["base_score"] = np.add.reduceat(np.log10(usual), starts)
        out["score"] = np.add.reduceat(np.log10(p), starts)
    return out
