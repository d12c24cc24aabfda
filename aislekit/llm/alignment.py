"""Alignment of two tokenizers over the same texts, and how often each pair of their tokens is linked.

Wherever a token of either tokenizer ends at the same byte, a group of tokens closes.  A chunk of a text
gives a fragment ``open prefix ; closed groups ; open suffix``.  Fragments join associatively, the suffix
of one with the prefix of the next, so the chunks of a very long text are aligned by many tasks and put
together as a tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import slices, stored
from aislekit.llm.encoding import CACHE_WORDS, has_odd_space

# Longer texts, in characters, are cut into chunks of this size.
CHUNK = 1 << 16
# Fragments joined by one task at each level of the tree.
FAN_IN = 16
NOTHING = "|"
_BEFORE_SPACES = re.compile(r"(?<=[^ \n])(?= )")


def join_fragments(x: str, y: str) -> str:
    """Two neighbouring fragments as one: ``a1,a2|b1;a3|`` and ``a4|b2;|`` give ``a1,a2|b1;a3,a4|b2;|``.

    The part after the last semicolon is still open, as is the one before the first.  ``NOTHING`` is neutral.
    """
    closed, left, tail = x.rpartition(";")
    head, right, rest = y.partition(";")
    both = zip(tail.split("|"), head.split("|"))
    return closed + left + "|".join(",".join(filter(None, ids)) for ids in both) + right + rest


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves, the others
    for 256 and up."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Tokenizer A (a byte-level file of the library tokenizers) and B (a sentencepiece model).

    Tokens that end together hold the same last bytes, so one's bytes end with the other's.  ``pairs`` lists
    every pair of ids for which that is so; it is as long as the vocabularies allow, whatever the corpus.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        letters, special = _byte_letters(), {t.content for t in self.a.get_added_tokens_decoder().values()}
        self.bytes_a = {i: bytes(letters[c] for c in t) for t, i in self.a.get_vocab().items() if t not in special}
        pieces = {i: self.b.id_to_piece(i) for i in range(self.b.get_piece_size()) if not (self.b.is_control(i) or self.b.is_unknown(i))}
        self.bytes_b = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()}
        self.sizes_a, self.sizes_b = ({i: len(t) for i, t in tokens.items()} for tokens in (self.bytes_a, self.bytes_b))
        self.pairs = self._possible_pairs()
        self.places = dict(zip(self.pairs.tolist(), range(len(self.pairs))))
        self.cache: dict[str, tuple[str, bytes, int] | None] = {}

    def _possible_pairs(self) -> np.ndarray:
        ids: tuple[dict, dict] = ({}, {})
        for where, tokens in zip(ids, (self.bytes_a, self.bytes_b)):
            for i, t in tokens.items():
                where.setdefault(t, []).append(i)
        found = {(a, b) for t, own in ids[0].items() for k in range(len(t)) for b in ids[1].get(t[k:], ()) for a in own}
        found |= {(a, b) for t, own in ids[1].items() for k in range(len(t)) for a in ids[0].get(t[k:], ()) for b in own}
        return np.array(sorted(a << 32 | b for a, b in found), np.int64)

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Ids of both tokenizers for texts that start with a space; None if the tokens don't give back the text."""
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        space = [self.b.piece_to_id("▁")]  # which B does not add to nothing
        b = [ids or space for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]

        def whole(text: str, ids: list[int], tokens: dict[int, bytes]) -> bool:
            return b"".join([tokens.get(i, b"") for i in ids]) == text.encode()
        return [(x, y) if whole(t, x, self.bytes_a) and whole(t, y, self.bytes_b) else None for t, x, y in zip(texts, a, b)]

    def fragment(self, a: list[int], b: list[int], skip: int = 0, take: int | None = None) -> tuple[str, bytes, int]:
        """The fragment of the tokens that end after byte ``skip`` and not after ``take``; the places in ``pairs``
        of its links, as 32-bit integers; and the numbers of tokens of A (upper half) and B."""
        ends_a = list(accumulate(map(self.sizes_a.__getitem__, a)))
        ends_b = list(accumulate(map(self.sizes_b.__getitem__, b)))
        if take is not None:
            a, b = ([i for i, end in zip(ids, ends) if skip < end <= take] for ids, ends in ((a, ends_a), (b, ends_b)))
            ends_a, ends_b = ([end for end in ends if skip < end <= take] for ends in (ends_a, ends_b))
        until_b = dict(zip(ends_b, range(1, len(b) + 1)))
        names_a, names_b = list(map(str, a)), list(map(str, b))
        groups, links, i0, j0 = [], array("i"), 0, 0
        for i, end in enumerate(ends_a, 1):
            if j := until_b.get(end):
                groups.append(",".join(names_a[i0:i]) + "|" + ",".join(names_b[j0:j]))
                links.append(self.places[a[i - 1] << 32 | b[j - 1]])
                i0, j0 = i, j
        groups.append(",".join(names_a[i0:]) + "|" + ",".join(names_b[j0:]))
        return ";".join(groups), links.tobytes(), len(a) << 32 | len(b)

    def align(self, texts: list[str | None]) -> list[tuple[str, bytes, int] | None]:
        """For each text, with a space before it, its closed groups, links and numbers of tokens; None without tokens.

        Neither tokenizer has a token that holds a space after another character, so a text may be cut before
        its spaces, and each distinct piece is aligned once per worker.  Texts with unusual white space stay whole.
        """
        pieces = [self._pieces(f" {t}") if t else [] for t in texts]
        kept, fresh = len(self.cache), list({p for ps in pieces for p in ps}.difference(self.cache))
        for piece, ids in zip(fresh, self.encode(fresh)):
            if ids:
                groups, links, n = self.fragment(*ids)
                self.cache[piece] = groups.removesuffix(";" + NOTHING), links, n
            else:
                self.cache[piece] = None
        out = []
        for ps in pieces:
            parts = [self.cache[p] for p in ps]
            if not parts or None in parts:
                out.append(None)
                continue
            groups, links, n = zip(*parts)
            out.append((";".join(groups), b"".join(links), sum(n)))
        if len(self.cache) > CACHE_WORDS:  # forget the newest: the earliest pieces are the frequent ones
            for p in list(self.cache)[max(kept, CACHE_WORDS):]:
                del self.cache[p]
        return out

    @staticmethod
    def _pieces(text: str) -> list[str]:
        if has_odd_space(text) or "\0" in text:
            return [text]
        return _BEFORE_SPACES.split(text) if "  " in text else text.replace(" ", "\0 ").split("\0")[1:]


@lru_cache(2)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per worker process and pair of vocabularies."""
    return Aligner(path_a, path_b)


def cut_text(text: str, size: int = CHUNK) -> list[tuple[str, int, int]]:
    """Chunks of a text that starts with a space: (piece, skip, take), where the chunk's tokens are those of the
    piece that end after its byte ``skip`` and not after ``take``.

    A chunk may start and end anywhere.  Its piece reaches out to the next places before a space where both
    tokenizers part, so that its tokens are those of the whole text.  Without such a place between two borders
    the chunks stay together, so a long run without spaces is encoded twice at most.
    """
    def cut_before(at: int) -> int:
        at = text.rfind(" ", 0, at + 1)
        while at > 0 and text[at - 1].isspace():
            at = text.rfind(" ", 0, at)
        return max(at, 0)

    def cut_after(at: int) -> int:
        at = text.find(" ", at)
        while at > 0 and text[at - 1].isspace():
            at = text.find(" ", at + 1)
        return at if at > 0 else len(text)

    borders, last = [0], 0
    for at in range(size, len(text), size):
        if (before := cut_before(at)) > last:
            borders.append(at)
            last = before
    chunks = []
    for start, stop in zip(borders, borders[1:] + [len(text)]):
        first = cut_before(start)
        piece = text[first:cut_after(stop)]
        chunks.append((piece, len(text[first:start].encode()), len(text[first:stop].encode())))
    return chunks


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


_CHUNKS = "doc_id long, place int, n_a long, n_b long, links binary, groups string, whole boolean"


def _align_long(docs: DataFrame, paths: tuple[str, str], size: int) -> DataFrame:
    """Chunks of the given documents, each aligned by the task that it falls to."""
    def cut(batches):
        for batch in slices(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                chunks = cut_text(" " + text.as_py(), size)
                yield pa.RecordBatch.from_arrays([pa.array([doc] * len(chunks)), pa.array(range(len(chunks)), pa.int32()), *map(pa.array, zip(*chunks))],
                                                 ["doc_id", "place", "text", "skip", "take"])

    def align(batches):
        both = aligner(*paths)
        for batch in slices(batches):
            rows = []
            for r, ids in zip(batch.to_pylist(), both.encode(batch["text"].to_pylist())):
                groups, links, n = both.fragment(*ids, r["skip"], r["take"]) if ids else (NOTHING, b"", 0)
                rows.append((r["doc_id"], r["place"], n >> 32, n & 0xFFFFFFFF, links, groups, ids is not None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.bool_()])], _columns(_CHUNKS))

    chunks = docs.mapInArrow(cut, "doc_id long, place int, text string, skip long, take long")
    aligned = stored(chunks.repartition("doc_id", "place").mapInArrow(align, _CHUNKS), "aligned-chunks")
    return aligned.join(aligned.where("not whole").select("doc_id").distinct(), "doc_id", "left_anti")


def _join_chunks(chunks: DataFrame) -> DataFrame:
    """The fragments of each document joined as a tree, ``FAN_IN`` neighbours at a time: doc_id, groups."""
    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place").to_pylist()
        return pa.table([pa.array([rows[0]["doc_id"]]), pa.array([rows[0]["place"] // FAN_IN], pa.int32()),
                         pa.array([reduce(join_fragments, [r["groups"] for r in rows])])], ["doc_id", "place", "groups"])

    last = chunks.agg(F.max("place")).first()[0]
    tree = chunks.select("doc_id", "place", "groups")
    while last:
        tree = tree.groupBy("doc_id", F.floor(F.col("place") / FAN_IN).alias("_parent")).applyInArrow(join, "doc_id long, place int, groups string")
        last //= FAN_IN
    return tree.select("doc_id", F.expr(f"substring(groups, 1, length(groups) - {len(NOTHING) + 1})").alias("groups"))


def count_links(aligned: DataFrame, paths: tuple[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each possible pair is linked in all texts, and whether no other pair of its B id is linked more often.

    Each task sends one count per pair it has seen; the result is no longer than the list of possible pairs.
    """
    pairs = aligner(*paths).pairs
    size = len(pairs)

    def count(batches):
        counts = np.zeros(size, np.int64)
        for batch in batches:
            links = np.frombuffer(b"".join(batch["links"].to_pylist()), np.int32)
            counts += np.bincount(links, minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])

    counts = np.zeros(size, np.int64)
    for pair, n in aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    of_b = pairs & 0xFFFFFFFF
    most = np.zeros(int(of_b.max()) + 1, np.int64)
    np.maximum.at(most, of_b, counts)
    return counts, counts == most[of_b]


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, chunk: int = CHUNK) -> DataFrame:
    """Groups and links of every document (doc_id, text) under a byte-level tokenizer A and a sentencepiece model B.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair is the most frequent of its
    B id), count_sum (how often the pairs of its links are linked in all texts, added up) and groups_sha256,
    the SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those that the
    tokens don't give back, have zeros and an empty string.  Other columns are ignored; doc_id must be unique.
    """
    paths = path_a, path_b
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    schema = "doc_id long, n_a long, n_b long, links binary, groups_sha256 string"

    def align(batches):
        for batch in slices(batches, most=1 << 20):
            found = [(groups and hashlib.sha256(groups.encode()).hexdigest(), links, n)
                     for groups, links, n in (x or ("", b"", 0) for x in aligner(*paths).align(batch["text"].to_pylist()))]
            digests, links, n = zip(*found)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([x >> 32 for x in n]), pa.array([x & 0xFFFFFFFF for x in n]),
                                              pa.array(links, pa.binary()), pa.array(digests, pa.string())], _columns(schema))

    short = stored(docs.where(~is_long).mapInArrow(align, schema), "aligned-texts")
    long = _align_long(docs.where(is_long), paths, chunk)
    sent = docs.sparkSession.sparkContext.broadcast(count_links(short.select("links").unionByName(long.select("links")), paths))

    def rate(batches):
        counts, best = sent.value
        for batch in batches:
            links = [np.frombuffer(x, np.int32) for x in batch["links"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "n_a", "n_b"]).columns, pa.array([len(x) for x in links]),
                                              pa.array([int(best[x].sum()) for x in links]), pa.array([int(counts[x].sum()) for x in links]),
                                              batch["groups_sha256"]], [*names, "groups_sha256"])

    names = ["doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum"]
    rated = ", ".join(f"{c} long" for c in names) + ", groups_sha256 string"
    parts = long.select("doc_id", "n_a", "n_b", "links", F.lit("").alias("groups_sha256")).mapInArrow(rate, rated)
    sums = parts.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in names[1:]])
    joined = docs.where(is_long).select("doc_id").join(sums, "doc_id", "left").join(_join_chunks(long), "doc_id", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in names[1:]], F.coalesce(F.sha2("groups", 256), F.lit("")).alias("groups_sha256"))
    return short.mapInArrow(rate, rated).unionByName(joined).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
