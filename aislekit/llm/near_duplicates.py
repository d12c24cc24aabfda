"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature is cut into chunks.  By the pigeonhole principle two signatures with few differing values
have a chunk with at most one, so documents are looked up by every chunk with every single value left
out.  Whole shingle sets then decide about each pair that meets this way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import hash_runs, hash_words, likely_among, mix, slices, stored, text_bytes
from aislekit.llm.components import connected_components, spanning_links

# Values in a chunk, of which one may differ.
CHUNK = 6
# A pair at the threshold shares no looked-up chunk with at most this probability.
MISS = 3e-5
# Documents compared with each other at once; larger groups are dealt out as pairs of blocks.
BLOCK = 512


def chunks_for(percent: int, miss: float = MISS) -> int:
    """How many chunks make a pair with this similarity meet, but for ``miss``."""
    s = percent / 100
    meet = s**CHUNK + CHUNK * (1 - s) * s ** (CHUNK - 1)
    return 1 if meet >= 1 else math.ceil(math.log(miss) / math.log(1 - meet))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's runs of ``size`` words, A-Z in lower case.

    A text with fewer words has its whole sequence as one shingle, one without words an empty set.
    """
    words, at = hash_words(*text_bytes(texts), fold_case=True)
    runs = hash_runs(words, size)
    return [np.unique(runs[a:b - size + 1]) if b - a >= size else hash_runs(words[a:b], b - a) if b > a else runs[:0] for a, b in zip(at, at[1:])]


def signatures(sets: list[np.ndarray], values: int) -> np.ndarray:
    """A row of ``values`` 16-bit minimum hashes for each non-empty set."""
    rng = np.random.default_rng(5)
    salts, factors = rng.integers(0, 1 << 32, (2, values), np.uint32)
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), values), np.uint64)
    for k in range(values):
        out[:, k] = np.minimum.reduceat((flat ^ salts[k]) * (factors[k] | np.uint32(1)), starts)
    return mix(out + np.uint64(1)) & np.uint64(0xFFFF)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every document (doc_id, text) with n_shingles, component_id and kept.

    Documents link if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths; groups are what links reach, and the smallest doc_id of each is kept.  Null
    texts and texts without words link with nothing.  Documents with equal sets are compared once.
    Other columns are ignored; doc_id must be unique.

    Pairs never leave a task.  Documents that share a key are first gathered into candidate families,
    by links to the smallest id of each key, so a key shared by a third of all rows costs one link per
    row.  Each document's set is then sent to its family once, or once per block of a large family.
    """
    chunks = chunks_for(percent)
    values = chunks * CHUNK
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def sketch(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], words)
            full = [s for s in sets if len(s)]
            rows = iter(signatures(full, values).astype(np.int32)) if full else iter(())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array([int(s.sum().astype(np.int64)) for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mix(s)).astype(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([next(rows) if len(s) else None for s in sets], pa.list_(pa.int32()))], ["doc_id", "n_shingles", "sum", "xor", "signature"])

    sketched = stored(docs.mapInArrow(sketch, "doc_id long, n_shingles long, sum long, xor long, signature array<int>"), "sketches")
    equal = ["n_shingles", "sum", "xor"]
    first = stored(sketched.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")), "sets")

    keys = F.array(*[F.xxhash64(F.lit(c * CHUNK + out), *[F.col("signature")[c * CHUNK + k] for k in range(CHUNK) if k != out])
                     for c in range(chunks) for out in range(CHUNK)])
    keyed = first.select("first_id", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low < high").select("key", "low")
    families = connected_components(keyed.join(shared, "key").where("first_id <> low").select("first_id", "low"), "first_id", "low")
    families = stored(families.select(F.col("id").alias("doc_id"), F.col("component_id").alias("family")), "families")

    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    bundles = max(1, families.count() // BLOCK)  # small families share tasks
    dealt = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("bundle", F.when(F.col("blocks") > 1, F.col("family")).otherwise(-1 - F.pmod(F.xxhash64("family"), F.lit(bundles))))

    def with_sets(batches):
        for batch in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(batch["text"], words)]
            yield batch.set_column(batch.schema.get_field_index("text"), "shingles", pa.array(sets, pa.binary()))

    chosen = likely_among(docs, families).join(dealt, "doc_id").select("doc_id", "family", "bundle", "block", "blocks", "text")
    chosen = chosen.mapInArrow(with_sets, "doc_id long, family long, bundle long, block int, blocks int, shingles binary")
    met = chosen.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(table: pa.Table) -> pa.Table:
        family = table["family"].to_numpy()
        order = np.argsort(family, kind="stable")
        number, block = table["doc_id"].to_numpy()[order], table["block"].to_numpy()[order]
        binaries = table["shingles"].combine_chunks().take(pa.array(order)).to_pylist()
        sets = [np.frombuffer(b, np.uint64) for b in binaries]
        cuts = [0, *(np.flatnonzero(np.diff(family[order])) + 1), len(order)]
        u, v = [], []
        for a, b in zip(cuts, cuts[1:]):
            i, j = similar_pairs(sets[a:b], signatures(sets[a:b], values), percent)
            if table["low"][0] != table["high"][0]:  # pairs within a block are found elsewhere
                i, j = i[block[a + i] != block[a + j]], j[block[a + i] != block[a + j]]
            x, y = spanning_links(number[a:b], i, j)
            u.append(x)
            v.append(y)
        return pa.table({"a": np.concatenate(u), "b": np.concatenate(v)})

    links = met.groupBy("bundle", "low", "high").applyInArrow(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("id", "first_id")
    reached = first.drop("signature").join(groups, "first_id", "left").withColumn("component_id", F.coalesce("component_id", "first_id"))
    out = sketched.drop("signature").join(reached, equal, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def similar_pairs(sets: list[np.ndarray], signature: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that share a chunk but for one value, and whose sets are similar enough."""
    n = len(sets)
    flat, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes[:-1]])
    names, flat = np.unique(flat, return_inverse=True)
    mine = np.zeros(len(names), bool)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(n - 1):
        same = (signature[i + 1:] == signature[i]).reshape(n - i - 1, -1, CHUNK).sum(2)
        near = np.flatnonzero((same >= CHUNK - 1).any(1)) + i + 1
        if not len(near):
            continue
        own = flat[starts[i]:starts[i] + sizes[i]]
        mine[own] = True
        if len(near) > 8:
            common = np.add.reduceat(mine[flat[starts[i + 1]:]], starts[i + 1:] - starts[i + 1], dtype=np.int64)[near - i - 1]
        else:
            common = np.array([np.count_nonzero(mine[flat[starts[j]:starts[j] + sizes[j]]]) for j in near])
        mine[own] = False
        near = near[100 * common >= percent * (sizes[i] + sizes[near] - common)]
        left.append(np.full(len(near), i))
        right.append(near)
    return np.concatenate(left), np.concatenate(right)
