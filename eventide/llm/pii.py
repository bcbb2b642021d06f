"""Personal data and credentials in texts: fixed patterns plus weakly supervised spans.

E-mail addresses, IP addresses, payment cards and international phone numbers are
found by pattern and checksum and always reported. Other suspicious spans (long
mixed codes, number groups, spelled-out addresses) are judged without hand labels:
small labelers vote on each from its shape, from word lists and from its context;
expectation-maximisation estimates how reliable each labeler is from the counts of
all vote patterns; and a span classifier trained on the resulting beliefs decides.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

from .common import slices

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Spans that the patterns above may miss, by the kind they are reported as.
CODE = re.compile(r"[A-Za-z0-9_+/-]{20,}={0,2}")
NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}")
SPELLED = re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]+)+")
CANDIDATES = (("secret", CODE), ("number", NUMBER), ("address", SPELLED))

# Words before a span that speak for a credential or contact, and words that speak against.
SECRET_WORDS = {"api", "apikey", "auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "pwd", "secret", "token"}
CONTACT_WORDS = {"account", "call", "contact", "fax", "iban", "mail", "mobile", "phone", "ssn", "tel", "telephone", "whatsapp"}
OTHER_WORDS = {"build", "chapter", "checksum", "commit", "doi", "figure", "invoice", "isbn", "issn", "order", "page", "pages", "revision", "sha", "version"}
# Beginnings that issuers give to their access keys.
KEY_STARTS = ("AKIA", "AIza", "ghp_", "glpat-", "sk-", "xoxb-", "eyJ")

#: Fitting uses at most about this many candidates, chosen by hash; the vote counts cover all of them.
SAMPLE_SPANS = 20_000
LABELERS = 6
SPAN = "struct<kind:string,start:int,end:int,votes:array<int>,features:array<float>>"


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Addresses from left to right, each found from its ``@`` so that long runs of letters cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of all pattern matches that pass their check."""
    found = list(_emails(text))
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _entropy(value: str) -> float:
    counts = np.unique(list(value), return_counts=True)[1] / len(value)
    return float(-(counts * np.log2(counts)).sum())


def _votes(kind: str, value: str, before: list[str], after: str) -> list[int]:
    """One vote per labeler: 1 private, -1 harmless, 0 no opinion."""
    letters, digits = sum(c.isalpha() for c in value), sum(c.isdigit() for c in value)
    wanted = SECRET_WORDS if kind == "secret" else CONTACT_WORDS
    return [
        # shape: codes mix letters and digits; phone-like numbers come in groups
        (1 if letters and digits >= 4 and _entropy(value) > 3 else -1) if kind == "secret" else 1 if kind == "address" else
        (1 if 9 <= digits <= 12 and re.search(r"[ ().-]", value) else -1),
        # word lists: what stands before the span, and how issued keys begin
        1 if wanted & set(before) else 0,
        -1 if OTHER_WORDS & set(before) else 0,
        1 if value.startswith(KEY_STARTS) else 0,
        # context: assigned or quoted values, and numbers that carry a unit or are years and dates
        1 if before and before[-1] in ("=", ":", '"', "'") else 0,
        -1 if re.match(r"\s?(%|km|kg|eur|usd|€|\$)", after, re.I) or re.fullmatch(r"(19|20)\d\d[.-]?\d\d[.-]?\d\d", value) else 0,
    ]


def _describe(kind: str, value: str, before: list[str], after: str) -> list[float]:
    """Features of the span itself and of its neighbourhood, for the classifier."""
    n = len(value)
    nearby = np.zeros(16)
    for word in before:
        nearby[hashlib.blake2b(word.encode(), digest_size=1).digest()[0] % 16] = 1
    return [float(kind == k) for k, _ in CANDIDATES] + [
        math.log(n), sum(c.isdigit() for c in value) / n, sum(c.isupper() for c in value) / n, len(set(value)) / n,
        _entropy(value) / 5, sum(not c.isalnum() for c in value) / n, float(after[:1] in ("\"", "'")), *nearby]


def candidate_spans(text: str, taken: list[tuple[str, int, int]]) -> list[dict]:
    """Further suspicious spans, none overlapping ``taken`` or each other, with votes and features."""
    starts, ends, found = [], [], []  # of the parts of the text that are taken, apart and in order
    for _, a, b in sorted(taken, key=lambda span: span[1:]):
        if ends and a < ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)
    for kind, pattern in CANDIDATES:
        if kind == "address" and "(at)" not in text and "[at]" not in text:
            continue
        for m in pattern.finditer(text):
            a, b = m.span()
            if kind == "secret" and not (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])):
                continue
            at = bisect_left(starts, b)
            if at and ends[at - 1] > a:
                continue
            starts.insert(at, a)
            ends.insert(at, b)
            before = re.findall(r"\w+|[=:\"']", text[max(0, a - 40):a].lower())[-4:]
            args = (kind, m[0], before, text[b:b + 8])
            found.append({"kind": kind, "start": a, "end": b, "votes": _votes(*args), "features": _describe(*args)})
    return found


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, the certain spans (``base``) and the ``candidates`` of every whole text."""
    kinds = pa.schema([("doc_id", pa.int64()),
                       ("base", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                       ("candidates", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                          ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.float32()))])))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    base = base_spans(text)
                    rows.append({"doc_id": doc_id, "base": [dict(zip(("kind", "start", "end"), s)) for s in base],
                                 "candidates": candidate_spans(text, base)})
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        search, f"doc_id long, base array<struct<kind:string,start:int,end:int>>, candidates array<{SPAN}>")


def labeler_beliefs(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that each vote pattern marks private data, by expectation-maximisation.

    Every labeler has its own vote distribution for private and for harmless spans;
    the start takes the sum of votes at face value.
    """
    belief = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(rounds):
        log_odds = np.zeros(len(votes))
        for sign, weight in ((1, belief * counts), (-1, (1 - belief) * counts)):
            log_odds += sign * np.log((weight.sum() + 1) / (counts.sum() + 2))
            for j in range(votes.shape[1]):
                share = np.array([weight[votes[:, j] == v].sum() + 0.5 for v in (-1, 0, 1)]) / (weight.sum() + 1.5)
                log_odds += sign * np.log(share[votes[:, j] + 1])
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return belief


def fit(scanned: DataFrame, sample_spans: int = SAMPLE_SPANS) -> np.ndarray:
    """Weights of the span classifier (last one: intercept); all zero but a low intercept without candidates."""
    spans = scanned.select("doc_id", F.explode("candidates").alias("c")).select("doc_id", "c.*")
    patterns = spans.groupBy("votes").count().orderBy("votes").collect()  # at most 3**LABELERS rows
    size = len(CANDIDATES) + 23
    if not patterns:
        return np.array([0.0] * size + [-10.0])
    votes, counts = np.array([r.votes for r in patterns]), np.array([r["count"] for r in patterns], float)
    belief = {tuple(v): b for v, b in zip(votes.tolist(), labeler_beliefs(votes, counts))}
    share = min(1.0, sample_spans / counts.sum())
    picked = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = spans.where(picked).select("votes", "features").collect()
    if not sample:
        return np.array([0.0] * size + [-10.0])
    x = np.array([[*r.features, 1.0] for r in sample])
    y = np.array([belief[tuple(r.votes)] for r in sample])
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps on the penalised likelihood of the soft labels
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - chance) - 0.1 * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def find_private_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document with its private spans.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the certain spans and
    ``base_sha256`` digests them; ``spans`` lists all spans as ``kind:start:end``, the
    certain ones first by kind, then those the classifier adds. Null and empty texts
    have none.
    """
    scanned = materialize(scan(docs))
    weights = fit(scanned)
    order = {k: i for i, k in enumerate((*KINDS, *(k for k, _ in CANDIDATES)))}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                base = sorted((order[s["kind"]], s["start"], s["end"], s["kind"]) for s in row["base"])
                more = sorted((order[s["kind"]], s["start"], s["end"], s["kind"]) for s in row["candidates"]
                              if np.dot(weights[:-1], s["features"]) + weights[-1] > math.log(threshold / (1 - threshold)))
                text = ",".join(f"{k}:{a}:{b}" for _, a, b, k in base)
                rows.append({"doc_id": row["doc_id"], **{f"n_{k}": sum(s[3] == k for s in base) for k in KINDS},
                             "base_sha256": hashlib.sha256(text.encode()).hexdigest(),
                             "spans": ",".join(f"{k}:{a}:{b}" for _, a, b, k in base + more)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("spans", pa.string())]))

    return scanned.mapInArrow(report, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")
