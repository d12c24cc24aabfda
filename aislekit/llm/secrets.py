"""Secret scanning with multipart credential linking.

Some secrets give themselves away by their form or their label.  Others, such as a bare 32-character
string, are common in harmless text and only count beside what they belong to: the identifier or the
endpoint of the same credential.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.common import slices

_CASELESS = re.ASCII | re.IGNORECASE
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _CASELESS)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Weak parts: counted only in company.
BARE_SECRET = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")
IDENTIFIER = re.compile(r"""(?:client_?id|user(?:name)?|login|account|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", _CASELESS)
ENDPOINT = re.compile(r"""[a-z][a-z0-9+]*://[^\s"'<>]+|\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?""")
KINDS = ("assign", "access", "hex", "linked_secret", "linked_identifier", "linked_endpoint")
# Characters within which the parts of one credential stand.
REACH = 300


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Labelled values of 6 or more characters, access identifiers of 20 or more, and hexadecimal runs of 24 or more."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return spans


def linked_spans(text: str, base: list[tuple[int, int, str]], reach: int = REACH) -> list[tuple[int, int, str]]:
    """Weak parts whose complement stands within ``reach`` characters.

    A bare secret needs an identifier (or strong access identifier) or an endpoint; within an address,
    where long names are common, only an identifier counts.  Every identifier and endpoint near a secret
    is linked.  Each kind of part is searched by position, so the work grows with the number of parts and
    not with their pairs.
    """
    taken = sorted(base)
    starts = [s for s, _, _ in taken]

    def free(span: tuple[int, int]) -> bool:
        k = bisect_left(starts, span[1])
        return not any(e > span[0] for _, e, _ in taken[max(0, k - 3):k])

    bare = [m.span() for m in BARE_SECRET.finditer(text) if _mixed(m[0]) and free(m.span())]
    strong = [(s, e) for s, e, kind in taken if kind in ("assign", "hex")]
    if not bare and not strong:
        return []
    labelled = [m.span() for m in IDENTIFIER.finditer(text)] if ":" in text or "=" in text else []
    endpoints = [m.span() for m in ENDPOINT.finditer(text)]
    by_identifier = _near(labelled + [(s, e) for s, e, kind in taken if kind == "access"], reach)
    by_endpoint, in_endpoint = _near(endpoints, reach), _near(endpoints, -1)
    secrets = [s for s in bare if by_identifier(s) or by_endpoint(s) and not in_endpoint(s)]
    by_secret = _near(secrets + strong, reach)
    out = {(*s, "linked_secret") for s in secrets}
    out |= {(*s, "linked_identifier") for s in labelled if free(s) and by_secret(s)}
    return list(out | {(*s, "linked_endpoint") for s in endpoints if free(s) and by_secret(s)})


def _mixed(value: str) -> bool:
    return any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value)


def _near(spans: list[tuple[int, int]], reach: int) -> Callable[[tuple[int, int]], bool]:
    """Tells whether any of the spans is at most ``reach`` characters from a given one; -1 asks for a common character."""
    spans = sorted(spans)
    starts, ends = [s for s, _ in spans], list(accumulate((e for _, e in spans), max))

    def near(to: tuple[int, int]) -> bool:
        k = bisect_right(starts, to[1] + reach)
        return k > 0 and ends[k - 1] >= to[0] - reach

    return near


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """One row per document: counts per base kind and linked parts, and the spans as text and as a digest.

    Whole texts are read in place, without a shuffle; a null text counts as empty.  Spans are
    ``kind:start:end`` in code points, end exclusive, by start and then kind; ``base_sha256`` is over
    those of the base kinds.  Columns other than doc_id and text are ignored.
    """
    columns = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long"

    def scan(batches):
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                base = base_spans(text or "")
                more = linked_spans(text or "", base, reach)
                kinds = [k for _, _, k in base]
                rows.append((doc, kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                             sha256(_listed(base).encode()).hexdigest(), _listed(base + more), len(more)))
            names = [c.split()[0] for c in columns.split(", ")]
            types = [pa.string() if c.endswith("string") else pa.int64() for c in columns.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, columns)


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]))))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", reach: int = REACH) -> DataFrame:
    """``docs`` with every found span replaced in ``text``; ``n_chars``, if there, follows. Other rows stay as they are."""
    names, at = docs.columns, docs.columns.index("text")

    def clean(batches):
        for batch in slices(batches):
            out, changed = [], False
            for text in batch["text"].to_pylist():
                base = base_spans(text or "")
                spans = sorted(base + linked_spans(text or "", base, reach))
                if spans:
                    parts, end = [], 0
                    for s, e, _ in spans:
                        if s >= end:
                            parts += [text[end:s], mask]
                        end = max(end, e)
                    text, changed = "".join(parts) + text[end:], True
                out.append(text)
            yield batch.set_column(at, names[at], pa.array(out, batch.schema.field(at).type)) if changed else batch

    masked = docs.mapInArrow(clean, docs.schema)
    return masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else masked
