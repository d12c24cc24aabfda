"""Hierarchical language identification: the language family first, then the language within it.

At both levels one-versus-one linear support vector machines vote on hashed letter sequences.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import slices, stored, text_bytes

# Closely related languages, by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
UNKNOWN = "und"
# Hashed sequences of two to four bytes.
FEATURES = 2048
# Texts whose features are held at once, 16 KB each.
ROWS = 512
# At most about so many labelled documents of each language are used for fitting.
SAMPLE_PER_LANGUAGE = 1500
# Held-out documents of one length that a limit needs.
FEWEST = 20
_LETTER = re.compile(r"[^\W\d_]")  # and some numbers, such as fractions

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # white space, digits and most punctuation only part words


def has_letters(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text or ""))


def features(texts: pa.Array) -> np.ndarray:
    """A row of unit length per text, from the counts of its hashed byte sequences."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    counts = np.zeros(n * FEATURES, np.float64)
    folded = _FOLD[data]
    rows = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(offsets))
    code = folded.copy()
    for size in (2, 3, 4):
        if len(folded) < size:
            break
        code = code[:-1] * np.uint32(257) + folded[size - 1:]
        inside = rows[:len(code)] == rows[size - 1:]
        cells = rows[:len(code)] + ((code * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int64)
        counts += np.bincount(cells[inside], minlength=len(counts))
    x = np.sqrt(counts.reshape(n, FEATURES))
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


class LanguageModel:
    """``votes``: for each pair of classes at one level, the weights that favour the second."""

    def __init__(self, families: dict[str, list[str]]):
        self.families = families
        self.votes: dict[tuple[str, str], tuple[np.ndarray, float]] = {}

    def _best(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most won duels (ties: by margins) and its weakest duel as a value from 0 to 1."""
        wins, weakest = np.zeros((len(x), len(names))), np.ones((len(x), len(names)))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            w, c = self.votes[a, b]
            second = 1 / (1 + np.exp(-4 * (x @ w + c)))
            for k, p in ((i, 1 - second), (j, second)):
                wins[:, k] += (p > 0.5) + p * 1e-3
                weakest[:, k] = np.minimum(weakest[:, k], p)
        best = wins.argmax(1)
        return best, weakest[np.arange(len(x)), best]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        names = list(self.families)
        if not names:
            return [UNKNOWN] * len(x), np.zeros(len(x))
        family, score = self._best(x, names)
        found = np.full(len(x), UNKNOWN, object)
        for k, name in enumerate(names):
            rows = np.flatnonzero(family == k)
            best, p = self._best(x[rows], self.families[name])
            found[rows] = np.array(self.families[name], object)[best]
            score[rows] *= p
        return list(found), score

    def label(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; without letters, ``und`` and 0."""
        found, score = self.predict(features(texts))
        letters = [has_letters(t) for t in texts.to_pylist()]
        return [f if there else UNKNOWN for f, there in zip(found, letters)], np.where(letters, score, 0.0)


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of the given rows; those without either are ignored.

    The sample is drawn by a hash of the text, about ``per_language`` rows of each language.
    """
    known = docs.where("lang is not null and text is not null")
    counts = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    homes = {lang: name for name, langs in FAMILIES.items() for lang in langs}
    families: dict[str, list[str]] = defaultdict(list)
    for lang in sorted(counts):
        families[homes.get(lang, lang)].append(lang)
    model = LanguageModel(dict(families))
    if len(counts) < 2:
        return model
    shares = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < shares[F.col("lang")] * 1_000_003)

    def rows(batches):
        for batch in slices(batches, rows=ROWS):
            yield pa.RecordBatch.from_arrays([batch["lang"].cast(pa.string()), pa.array(list(features(batch["text"])), pa.list_(pa.float64()))], ["lang", "x"])

    sample = stored(chosen.select("text", "lang").mapInArrow(rows, "lang string, x array<double>"), "languages")
    sample = sample.select("lang", array_to_vector("x").alias("features"))
    duels = [(sorted(families), {f: ls for f, ls in families.items()})] + [(ls, {x: [x] for x in ls}) for ls in families.values()]
    for names, members in duels:
        for a, b in combinations(names if len(names) > 1 else [], 2):
            pair = sample.where(F.col("lang").isin(members[a] + members[b])).withColumn("label", F.col("lang").isin(members[b]).cast("double"))
            fitted = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
            model.votes[a, b] = (fitted.coefficients.toArray(), fitted.intercept)
    model.families = {f: families[f] for f in sorted(families)}
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from the whole text alone.

    A null text or one without letters is ``und`` with score 0, as is every text if no language was
    learned.  Columns of ``docs`` with the names lang_pred and score are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def label(batches):
        for batch in slices(batches, rows=ROWS):
            found, score = model.label(batch["text"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(score)], schema.names)

    return kept.mapInArrow(label, schema)


def fit_known_languages(docs: DataFrame) -> tuple[LanguageModel, np.ndarray]:
    """A model, and for each size of text the least score at which it counts as being in a learned language.

    A fifth of the labelled documents of each language is kept from the fit, but for rare languages.  The
    limit lies halfway between an even duel and what all but a hundredth of the held-out documents reach.
    Short texts score low in any language, so each power of two of the length has its own limit; a length
    with few held-out documents takes that of the next shorter one, and 0 lets every text through.
    """
    counts = {r[0]: r[1] for r in docs.where("lang is not null and text is not null").groupBy("lang").count().collect()}
    shares = {lang: min(1.0, SAMPLE_PER_LANGUAGE / n) for lang, n in counts.items() if n >= 10 * FEWEST}
    held_out = F.coalesce(F.col("lang").isin(list(shares)) & (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0), F.lit(False))
    model, least = fit_language_model(docs.where(~held_out)), np.zeros(65)
    if not shares:
        return model, least
    share = F.create_map(*[F.lit(v) for pair in shares.items() for v in pair])[F.col("lang")]
    chosen = docs.where(held_out & F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003))

    def rate(batches):
        for batch in slices(batches, rows=ROWS):
            found, score = model.label(batch["text"])
            right = pa.array([f == lang for f, lang in zip(found, batch["lang"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(_sizes(batch["text"])), pa.array(score)], ["size", "score"]).filter(right)

    scores = defaultdict(list)
    for size, score in chosen.select("text", "lang").mapInArrow(rate, "size long, score double").collect():
        scores[size].append(score)
    for size in range(1, len(least)):
        usual = np.quantile(scores[size], 0.01) if len(scores[size]) >= FEWEST else None
        least[size] = least[size - 1] if usual is None else (0.5 + usual) / 2 if usual > 0.5 else 0.0
    return model, least


def _sizes(texts: pa.Array) -> np.ndarray:
    """Binary digits of each text's length in bytes."""
    return np.frexp(np.diff(text_bytes(texts)[1]).astype(np.float64))[1].astype(np.int64)


def in_known_language(docs: DataFrame, model: LanguageModel, least: np.ndarray | None = None) -> DataFrame:
    """``docs`` without null texts, texts without letters and those in no learned language; all columns stay.

    ``least`` holds the limits of ``fit_known_languages``; without it, or if no language was learned,
    every text with letters stays.
    """
    limits = np.zeros(65) if least is None or not model.families else least

    def keep(batches):
        for batch in slices(batches, rows=ROWS):
            if model.families:
                found, score = model.label(batch["text"])
                known = (np.array(found, object) != UNKNOWN) & (score >= limits[_sizes(batch["text"])])
            else:
                known = [has_letters(t) for t in batch["text"].to_pylist()]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
