"""Corpus operators against plain versions, exact round trips and held-out accuracy, on small rows with odd ones."""

import base64
import hashlib
import os
import re
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislekit.llm import archives, language, leaks, near_duplicates, packing, repeats, replies, secrets, token_files, vectors
from aislekit.llm.components import connected_components
from aislekit.llm.encoding import WordEncoder, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, window string, label int"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{int(k)}" for k in rng.zipf(1.3, n) % 5000)


def corpus() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, and null, empty, blank and very long ones."""
    base, passage = prose(1, 120), prose(2, 40)
    texts = [base, base, base.upper(), base.replace(base.split()[60], "other", 1), prose(3, 50) + " " + passage, passage + "\n" + prose(4, 30),
             prose(5, 9) + "\t" + passage, None, "", " \n ", "one", "one", "two words", "a " * 60, "a " * 70, prose(6, 30_000), "É ß 漢字 \x1f !", passage]
    return [(3 * k - 5, t, "x", k % 2) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


def found(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def reached(ids, links) -> dict:
    up = {i: i for i in ids}

    def top(a):
        while up[a] != a:
            a = up[a]
        return a
    for a, b in links:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_components(spark):
    rng = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (170, 2))] + [(k, k + 1) for k in range(400, 440)] + [(None, 1), (5, 5)]
    got = found(connected_components(spark.createDataFrame(links, "a long, b long")))
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = reached({i for x in real for i in x}, real)
    assert {k: v[0] for k, v in got.items()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, words, percent):
    sets = {}
    for d, t, *_ in corpus():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(t or "")]
        sets[d] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = reached(sets, links)
    assert links
    assert found(near_duplicates.near_duplicate_groups(docs, words, percent)) == {d: (len(s), groups[d], groups[d] == d) for d, s in sets.items()}


def test_large_family_of_near_copies_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    words = prose(8, 200).split()
    rows = [(k, " ".join(words[:k] + [f"changed{k}"] + words[k + 1:])) for k in range(90)]
    got = found(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85))
    assert {v[1] for v in got.values()} == {0}


def test_repeated_passages(docs):
    first, want = {}, {}
    for d, t, *_ in sorted(corpus()):
        w = WORD.findall(t or "")
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), d) != d:
                gone.update(range(k, k + 13))
        want[d] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert sum(v[1] for v in want.values()) > 300
    assert found(repeats.remove_repeats(docs)) == want


def test_windows_of_a_common_anchor_are_dealt_out(spark, monkeypatch):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"the {k}" for k in rng.integers(0, 10**9, 60)) for _ in range(60)]
    rows = [(k, t) for k, t in enumerate(texts + texts[:5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    heavy = repeats.heavy_anchors(docs, 20, 1)
    *_, value, anchor = repeats._windows(pa.array(texts), 13)
    even = len(value) / 20
    assert np.bincount((anchor % np.uint64(20)).astype(int)).max() > 3 * even
    assert np.bincount(repeats.group_of(anchor, value, heavy, 20)).max() < 2 * even
    monkeypatch.setattr(repeats, "GROUP_BYTES", 4000)
    assert {k: v[1] for k, v in found(repeats.remove_repeats(docs)).items()} == {k: 120 * (k >= 60) for k, _ in rows}


def test_equal_windows_have_equal_anchors():
    rng = np.random.default_rng(0)
    inside = rng.integers(0, 9, 13).astype(np.uint64)
    seen = set()
    for k in range(50):
        words = np.concatenate([rng.integers(0, 9, k).astype(np.uint64), inside, rng.integers(0, 9, 50 - k).astype(np.uint64)])
        seen.add(int(repeats.anchors(words, np.array([0, len(words)]))[k]))
    assert len(seen) == 1 and seen != {np.iinfo(np.uint64).max}


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    near = base[:20] + rng.standard_normal((20, 16)) * rng.uniform(0.05, 0.5, (20, 1))
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate([*base, *near, base[0], base[0], base[1] * 3])]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] * 16, 1), (104, rows[0][1], None), (105, [1.0], 0), (106, [], 0)]
    sound = [(k, np.array(v) / np.linalg.norm(v), lab) for k, v, lab in rows if k < 100]
    links = [(a, b) for a, x, i in sound for b, y, j in sound if a < b and i == j and x @ y >= 0.93]
    groups, n = reached([r[0] for r in rows], links), defaultdict(int)
    for link in links:
        for k in link:
            n[k] += 1
    got = found(vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")))
    assert got == {k: (n[k], groups[k], groups[k] == k) for k in groups}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_whole_texts(name):
    rng = np.random.default_rng(2)
    marks = list("  \n\t.,'!aBsÉé9\r\x1f ΣİI") + ["'s", "  ", "don't", "<|endoftext|>"]
    texts = ["".join(rng.choice(marks, 40)) for _ in range(800)] + [prose(1, 50), ""]
    encoder = WordEncoder(tokenizer_path(name))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs):
    path = tokenizer_path("word_bpe_49k.json")
    whole = WordEncoder(path)
    folder, start, want = tempfile.mkdtemp(prefix="tokens-"), 0, {}
    token_files.write_token_files(docs, folder, path, end_id=1)
    for d, t, *_ in sorted(corpus()):
        ids = whole.encode([t])[0] + b"\1\0\0\0"
        want[d] = (start, len(ids) // 4, zlib.crc32(ids), np.frombuffer(ids, "<u4").tolist())
        start += len(ids) // 4
    assert found(token_files.read_token_files(spark, folder, keep_ids=True)) == want


def test_packing(docs):
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for place in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(place))])
        assert [o for o, _ in sorted(place)] == ends[:-1].tolist() and ends[-1] <= 2048
    whole = WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    for d, t, *_ in corpus():
        n = len(whole.encode([t])[0]) // 4 + 1
        assert sum(x[2] for x in pieces[d]) == n and all(x[2] == 2048 for x in sorted(pieces[d])[1:])
    assert len(places) <= sum(r.length for r in rows) // 2048 + 1


def test_plan_is_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(4)
    lengths, n = np.unique(np.minimum(2048, rng.lognormal(6, 1, 50_000).astype(int) + 1), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), n.tolist())))
    assert max(first + high - low for _, low, high, first, _ in plan) + 1 <= 1.002 * (lengths * n).sum() / 2048 + 1


def test_secrets(spark):
    """All credentials here are made up."""
    key, bare = "AKIA" + "Q7" * 8, "aB3" * 13
    texts = [None, "", f'API_KEY = "abcdef1" and token: x1 {key} {"0a" * 13}', bare, f"login: someone, {bare} at https://db.example/x", f"login: someone {'x ' * 400}{bare}",
             "tokeN='é' paſſword=abcdefgh secret=token=abcdef"]
    got = found(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[k][:3] for k in range(7)] == [(0, 0, 0), (0, 0, 0), (1, 1, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0)]
    assert got[0][3] == hashlib.sha256(b"").hexdigest()
    assert got[2][4] == "assign:0:18,access:34:54,hex:55:81"
    assert [k for k in got if got[k][5]] == [4] and re.findall("[a-z_]+", got[4][4]) == ["linked_identifier", "linked_secret", "linked_endpoint"]
    rows = [(k, t, None if t is None else len(t), "kept") for k, t in enumerate(texts)]
    clean = found(secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kind string")))
    assert clean[4][0] == "[secret], [secret] at [secret]" and clean[4][1] == 30 and clean[3] == (bare, 39, "kept") and clean[0] == (None, None, "kept")


def test_every_part_of_a_credential_is_linked():
    """All credentials here are made up."""
    bare = "aB3" * 13
    kinds = lambda text: sorted(k for *_, k in secrets.linked_spans(text, secrets.base_spans(text)))
    assert kinds(f"username: someone, client_id: some-app, {bare} at https://a.example/x or https://b.example/y") == ["linked_endpoint"] * 2 + ["linked_identifier"] * 2 + ["linked_secret"]
    assert kinds(f"{bare} for 10.0.0.1:80") == ["linked_endpoint", "linked_secret"]
    assert kinds(f"see https://a.example/{bare} and https://b.example/{bare}") == []


def test_leaks(spark):
    items = [(1, prose(11, 30) + ". Then " + prose(12, 8)), (2, prose(13, 90)), (3, None), (4, "too short"), (5, ""), (6, prose(14, 25))]
    full = items[0][1]
    texts = [prose(20, 500) + " " + full.upper().replace(" ", " ## ") + " " + prose(21, 40), "(" + items[1][1] + ")", full.split(". ")[0], prose(22, 3000), None, "", full]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, table).collect()} == {(0, 1), (1, 2), (6, 1)}
    assert {r.doc_id for r in leaks.without_leaks(docs, table).collect()} == {2, 3, 4, 5}
    assert leaks.find_leaks(docs, table.limit(0)).count() == 0


def plain_leaks(docs: dict, items: list[tuple[int, str]]) -> dict:
    """Every passage against every part of every item, word by word."""
    def words(text):
        return re.findall(r"[\u4e00-\u9fff]|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F\u4e00-\u9fff]+", text.lower())

    def overlap(part, around):
        size = min(2, len(part))
        runs, there = ([tuple(x[k:k + size]) for k in range(len(x) - size + 1)] for x in (part, around))
        return sum(r in set(there) for r in runs) / len(runs) if size else 1.0
    parts = [(n, p.tolist()) for n, (_, t) in enumerate(items) if len(words(t)) >= 5 for p in np.array_split(words(t), -(-len(words(t)) // 32))]
    uses = defaultdict(int)
    for _, p in parts:
        for w in set(p):
            uses[w] += 1
    mean = sum(len(p) for _, p in parts) / len(parts)
    weights = [{w: np.log(1 + (len(parts) - uses[w] + 0.5) / (uses[w] + 0.5)) * 2.2 * p.count(w) / (p.count(w) + 1.2 * (0.25 + 0.75 * len(p) / mean))
                for w in set(p)} for _, p in parts]
    found = {}
    for d, text in docs.items():
        own = words(text or "")
        for item, t in items:
            w = words(t)
            if 0 < len(w) < 5 and any(own[k:k + len(w)] == w for k in range(len(own))):
                found[d, item] = 0.0
        for start in range(0, len(own), 32):
            passage = set(own[start:start + 64])
            for (n, _), weight in zip(parts, weights):
                score = sum(v for w, v in weight.items() if w in passage)
                if score < 0.7 * sum(weight.values()):
                    continue
                item, t = items[n]
                size, (question, answer) = len(words(t)), re.fullmatch(r"(.*[.?!])\s+(\S.*)", t, re.DOTALL).groups() if re.search(r"[.?!]\s+\S", t) else (t, "")
                around = own[max(0, start - size):start + 64 + size]
                if min(overlap(words(question), around), overlap(words(answer), around)) >= 0.75:
                    found[d, item] = max(found.get((d, item), 0), score)
    return found


def test_leaks_equal_brute_force(spark, monkeypatch):
    """Over a thousand made-up items: edited ones, short ones, one in Chinese, and two texts under one id."""
    rng = np.random.default_rng(9)
    items = [(k, prose(100 + k, 12 + k % 50) + ". " + prose(5000 + k, 4)) for k in range(1100)]
    items += [(7, prose(9000, 20)), (2000, "Zebra!"), (2001, "zebra quagga"), (2002, "中文測試題目的答案"), (2003, "##"), (2004, "貓狗")]
    texts = {0: "no zebra, quagga", 1: "前文中文測試題目的答案後文", 2: "quagga zebra 貓 狗", 3: None, 4: items[7][1], 5: "x " * 40 + items[1100][1]}
    for d in range(6, 40):
        words = items[int(rng.integers(1100))][1].split()
        for _ in range(int(rng.integers(len(words) // 3 + 1))):
            words[int(rng.integers(len(words)))] = "changed"
        texts[d] = " ".join([prose(d, int(rng.integers(60))), *words, prose(d + 50, 30)])
    want = plain_leaks(texts, items)
    assert {(0, 2000), (0, 2001), (1, 2002), (2, 2000), (2, 2004), (4, 7), (5, 7)} <= want.keys() and 15 < len(want) < 40  # some edited items are found, others are not
    docs, table = spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (1000, 5000):  # two indexes, or one
        monkeypatch.setattr(leaks, "INDEX_ITEMS", size)
        got = {(r.doc_id, r.item_id): r.score for r in leaks.find_leaks(docs, table).groupBy("doc_id", "item_id").agg(F.max("score").alias("score")).collect()}
        assert got == {k: pytest.approx(v, rel=1e-3) for k, v in want.items()}


def test_languages(spark, monkeypatch):
    """Invented words with the letter habits of four languages."""
    rng = np.random.default_rng(5)
    parts = {"en": "the ing th er and wh", "de": "sch ung der ein ich z", "fr": "eau les oi que ai é", "es": "ción los ue ñ rr do"}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang].split(), 3)) for _ in range(30))
    rows = [(k, text(lang), lang) for k in range(60) for lang in parts]
    labelled = spark.createDataFrame(rows[:160], "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled)
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    rest = spark.createDataFrame([*rows[160:], (900, None, "en"), (901, "12 --", "en"), (902, "", None), (903, "½ ² Ⅷ", None)], "doc_id long, text string, lang string")
    got = language.identify_languages(rest, model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got if r.doc_id < 900)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    assert language.in_known_language(rest, model).count() == 80
    everything = spark.createDataFrame([(k, text(lang), lang) for k in range(250) for lang in parts], "doc_id long, text string, lang string")
    monkeypatch.setattr(language, "fit_language_model", lambda docs: model)
    _, least = language.fit_known_languages(everything)
    monkeypatch.undo()
    strange = [" ".join("".join(rng.choice(list("bdfgjkmpqvxy"), 6)) for _ in range(30)) for _ in range(20)]  # made-up letter noise
    mixed = everything.union(spark.createDataFrame([(1000 + k, t, None) for k, t in enumerate(strange)], everything.schema))
    assert {r.doc_id for r in language.in_known_language(mixed, model, least).select("doc_id").distinct().collect()} == set(range(250))
    none = language.fit_language_model(labelled.limit(0))
    assert language.in_known_language(rest, none).count() == 80
    assert {r.lang_pred for r in language.identify_languages(rest, none).collect()} == {"und"}


def test_archives_round_trip(spark):
    html = ["<p>" + "é" * 30_000, "", None, "<b>x</b>", "<b>x</b>", "<p>" + "é" * 30_000, "0\r\n\r\n"]
    pages = spark.createDataFrame([(9 - k, f"http://x/{k}\n" if k else None, h, 1) for k, h in enumerate(html)], "page_id long, url string, html string, refers_to int")
    folder = tempfile.mkdtemp(prefix="warc-") + "/a"
    archives.write_archives(pages, folder)
    records = archives.read_archives(spark, folder, keep_payload=True)
    first, want = {}, {}
    for p, t in sorted((9 - k, (h or "").encode()) for k, h in enumerate(html)):
        to = first.setdefault(t, p)
        want[p] = (len(t), base64.b32encode(hashlib.sha1(t).digest()).decode(), "response" if to == p else "revisit", None if to == p else to)
    assert found(archives.page_records(records)) == want
    assert {bytes(r.payload) for r in records.where("record_type = 'response'").collect()} == set(first)
    assert records.where("not complete").count() == 0


def test_replies_become_conversations(spark):
    """Made-up mail."""
    ask, answer = "Where is it?\nPlease say.", "In the  hall."
    mails = [(1, "ann", ask), (2, "bob", f"{answer}\nOn Monday, ann wrote:\n> Where is it? Please\n> say."), (3, "ann", f"Thanks\n> In the hall.\n>> {ask.splitlines()[0]}\n>> Please say."),
             (4, "eve", "Lost\n> a mail nobody has"), (5, "eve", None), (6, "eve", "> only quoted words"), (7, None, "alone"), (7, None, "alone")]
    mails += [(k, "ann", "Hello") for k in (20, 21)] + [(k, "bob", f"Hi {k}\n> Hello") for k in (22, 23)]
    got = {r.conversation_id: [(t.message_id, t.role, t.text) for t in r.turns] for r in
           replies.conversations_from_replies(spark.createDataFrame(mails, "message_id long, role string, text string")).collect()}
    assert got == {3: [(1, "ann", ask), (2, "bob", answer), (3, "ann", "Thanks")], 4: [(None, None, "a mail nobody has"), (4, "eve", "Lost")], 7: [(7, None, "alone")],
                   20: [(20, "ann", "Hello")], 22: [(21, "ann", "Hello"), (22, "bob", "Hi 22")], 23: [(21, "ann", "Hello"), (23, "bob", "Hi 23")]}


def threads(spark, mails) -> dict:
    got = replies.conversations_from_replies(spark.createDataFrame(mails, "message_id long, role string, text string")).collect()
    return {r.conversation_id: [t.message_id or t.text for t in r.turns] for r in got}


def test_repeated_words_keep_their_replies(spark):
    """Made-up mail: two threads side by side with equal short answers, and a later copy of an opening."""
    mails = [(1, "a", "First"), (2, "a", "Second"), (3, "b", "ok\n> First"), (4, "b", "ok\n> Second"), (5, "a", "good\n> ok\n> > First"), (6, "a", "good\n> ok\n> > Second"),
             (7, "b", "bye\n> good\n> > ok\n> > > First"), (8, "b", "bye\n> good\n> > ok\n> > > Second"), (9, "a", "First")]
    assert threads(spark, mails) == {7: [1, 3, 5, 7], 8: [2, 4, 6, 8], 9: [9]}


def test_quotations_inside_missing_mail_are_linked(spark):
    """Made-up mail."""
    mails = [(1, "a", "Start"), (2, "b", "Next\n> Start"), (3, "a", "End\n> gone\n> > gone too\n> > > Next\n> > > > Start"), (4, "a", "Alone\n> newer\n> > older")]
    assert threads(spark, mails) == {3: [1, 2, "gone too", "gone", 3], 4: ["older", "newer", 4]}


def test_each_unanswered_message_has_its_own_path(spark):
    """Made-up mail: one announcement with many answers, one of which goes on."""
    mails = [(1, "a", "News")] + [(k, "b", f"Answer {k}\n> News") for k in range(2, 40)] + [(50, "a", "More\n> Answer 7\n> > News")]
    assert threads(spark, mails) == {k: [1, k] for k in range(2, 40) if k != 7} | {50: [1, 7, 50]}


def test_empty_tables(spark, docs):
    none, path = docs.limit(0), tokenizer_path("byte_bpe_50k.json")
    folder = tempfile.mkdtemp(prefix="tokens-")
    token_files.write_token_files(none, folder, path, 0)
    for df in (near_duplicates.near_duplicate_groups(none), repeats.remove_repeats(none), secrets.find_secrets(none), packing.pack_documents(none, path), token_files.read_token_files(spark, folder),
               vectors.link_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"), "label"))):
        assert df.count() == 0
