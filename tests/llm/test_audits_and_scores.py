"""Tokenizer alignment, filter audit and text scores against plain versions, on small rows with odd ones."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import reduce
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislekit.llm import alignment, filter_audit, suffix_tree
from aislekit.llm.encoding import tokenizer_path
from tests.llm.test_corpus import corpus, found, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARIES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts with unusual spaces, special tokens as text, and the character by which pieces write a space.
ODD_TEXTS = ["a\n  b", "  lead", "tail  ", "a\t b", "a\n b \n\n c", "<|endoftext|> <s> hi</s>", "x ▁ y", "漢字 テスト", "\n", "é  b", "don't  stop\n\n",
             "x" * 3000, "one two  three　four " * 200]


@pytest.fixture(scope="module")
def rows():
    texts = [r[1] for r in corpus()] + ODD_TEXTS
    return [(5 * k - 9, t, [None, "a", "b"][k % 3], k % 7) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_a int").repartition(3)


@pytest.fixture(scope="module")
def both():
    return alignment.aligner(*map(tokenizer_path, VOCABULARIES))


def plain_alignment(both, texts: dict) -> dict:
    """Alignment by sets of byte positions, one whole text at a time."""
    links, per_doc = Counter(), {}
    for doc, text in texts.items():
        ids = both.encode([f" {text}"])[0] if text else None
        if not ids:
            per_doc[doc] = None
            continue
        ends = [list(accumulate(len(tokens[i]) for i in x)) for x, tokens in zip(ids, (both.bytes_a, both.bytes_b))]
        groups, linked, start = [], [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            own = [[i for i, e in zip(x, es) if start < e <= end] for x, es in zip(ids, ends)]
            groups.append("|".join(",".join(map(str, x)) for x in own))
            linked.append((own[0][-1], own[1][-1]))
            start = end
        links.update(linked)
        per_doc[doc] = (*map(len, ids), linked, hashlib.sha256(";".join(groups).encode()).hexdigest())
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    return {d: (0,) * 6 + ("",) if x is None else
            (x[0], x[1], len(x[2]), len(x[2]), sum(links[p] == most[p[1]] for p in x[2]), sum(links[p] for p in x[2]), x[3]) for d, x in per_doc.items()}


@pytest.mark.parametrize("chunk", [1 << 16, 40])
def test_alignment(docs, rows, both, chunk):
    texts = {d: t if t is None or len(t) < 5000 else t[:5000] for d, t, *_ in rows}
    short = docs.withColumn("text", F.substring("text", 1, 5000))
    got = found(alignment.align_tokenizers(short, *map(tokenizer_path, VOCABULARIES), chunk=chunk))
    assert got == plain_alignment(both, texts)
    assert sum(v[0] == 0 for v in got.values()) == 3  # null, empty, and the one that its pieces don't give back


def test_fragments_join_in_any_order(both):
    text = " " + prose(8, 40) + "  end\n\nof it" + "ab" * 60
    parts = [both.fragment(*ids, skip, take)[0] for (_, skip, take), ids in
             ((c, both.encode([c[0]])[0]) for c in alignment.cut_text(text, 7))]
    whole = both.fragment(*both.encode([text])[0])[0]
    join = alignment.join_fragments
    assert len(parts) > 20
    assert reduce(join, parts) == whole == reduce(lambda x, y: join(y, x), reversed(parts))
    assert join(alignment.NOTHING, whole) == whole == join(whole, alignment.NOTHING)


def test_alignment_of_nothing(docs):
    assert alignment.align_tokenizers(docs.limit(0), *map(tokenizer_path, VOCABULARIES)).count() == 0


def test_bits_are_counted():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.uint64).astype(np.uint32)
    for n in (0, 1, 2, 3, 1001):
        assert filter_audit.count_bits(words[:n]).tolist() == [int((words[:n] >> np.uint32(k) & 1).sum()) for k in range(32)]


def test_filter_audit(spark, docs, rows):
    labels = {rows[k][0]: (k % 2, k % 3 == 0) for k in range(0, len(rows), 2)} | {10 ** 6: (1, True)}
    table = spark.createDataFrame([(d, q, int(t), "x") for d, (q, t) in labels.items()] + [(rows[1][0], None, None, "x")],
                                  "doc_id long, quality int, toxic int, source string")
    first = {}
    for d, t, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(t or "", d)
    parts = defaultdict(list)
    for d, t, source, _ in rows:
        t = t or ""
        words = WORD.findall(t)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                 "D": re.search(r"[#$%&*|]", t) is not None, "E": first[t] != d}
        good, toxic = labels.get(d, (0, False))
        parts[source or ""].append(({f for f, failed in tests.items() if failed}, good == 1, toxic))
    want = {}
    for part, members in parts.items():
        removals = Counter(next(f for f in order if f in fails) for order in permutations("ABCDE") for fails, *_ in members if fails)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone, left = [m for m in left if f in m[0]], [m for m in left if f not in m[0]]
                failing = sum(f in m[0] for m in members)
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(m[0] == {f} for m in members),
                                                    sum(m[1] for m in gone), sum(m[2] for m in gone), removals[f])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(docs, table).collect()}
    assert got == want
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0


def lower(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + ["<end>"]


def test_text_scores(docs, rows, monkeypatch):
    learned = docs.withColumn("learned", F.when(F.col("doc_id") % 3 != 0, True))
    texts = {d: lower(t) for d, t, *_ in rows}
    counts = Counter(w for d, ws in texts.items() if d % 3 for w in ws)
    n = sum(counts.values())
    got = found(suffix_tree.score_texts(learned))
    assert got.keys() == texts.keys()
    for d, ws in texts.items():
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in ws)
        assert got[d][:3] == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert got[d][3] == pytest.approx(base)
        assert -1e9 < got[d][4] < 0
    # Where words meet, and which of them are rated at once, makes no difference.
    monkeypatch.setattr(suffix_tree, "GROUP_BYTES", 5000)
    assert {d: pytest.approx(v) for d, v in found(suffix_tree.score_texts(learned)).items()} == got


def test_tree_learns_what_follows(spark):
    """In made-up texts a word's successor depends on the two words before it, which single words don't tell."""
    rng = np.random.default_rng(4)

    def text(n: int) -> str:
        words = [0, 1]
        for _ in range(n):
            words.append((words[-1] * 3 + words[-2] * 5 + int(rng.random() < 0.1)) % 7)
        return " ".join(map(str, words))
    docs = spark.createDataFrame([(k, text(3000), k > 3) for k in range(20)], "doc_id long, text string, learned boolean")
    scores = suffix_tree.score_texts(docs).where("doc_id <= 3").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert scores[1] / scores[2] > -0.3 > -0.7 > scores[0] / scores[2]


def test_probabilities_add_up_to_one():
    """After any context, over all words of a made-up corpus and one unknown word."""
    words = [(suffix_tree.END.item(), 20), (11, 500), (22, 280), (33, 200)]
    runs = [(words[0][0], 11, 20), (11, 22, 280), (11, 33, 200), (11, words[0][0], 20), (22, 11, 280), (33, 11, 200)]
    tree = suffix_tree.SuffixTree(words, runs, 1000, 4)
    every = np.array([w for w, _ in words] + [44], np.uint64)
    contexts = np.flatnonzero(tree.lines[:, 0] >= 0)
    assert len(contexts) >= 3
    for state in [-1, *contexts]:
        assert tree.rate(every, np.full(5, state, np.int32))[0].sum() == pytest.approx(1)


def test_scores_without_learned_texts(docs):
    got = found(suffix_tree.score_texts(docs.withColumn("learned", F.lit(None).cast("boolean"))))
    assert all(v[1:] == (0, 0, 0.0, 0.0) for v in got.values())
    assert suffix_tree.score_texts(docs.withColumn("learned", F.lit(True)).limit(0)).count() == 0
