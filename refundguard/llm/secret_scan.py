"""Secrets in text: fixed patterns, and strings that look random.

Patterns find assignments such as ``password=...``, access keys and long hex
strings. A second detector compares two Markov models of characters: one of
random strings, trained on what the patterns found, and one of the ordinary
words and identifiers around them. Other long strings that the first model
explains better, by ``MARGIN`` nats a character, are reported as ``random``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.llm.tables import read_table

MARGIN = 0.5
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Characters of the models: 1 to 68; 0 is anything else and ends a string.
_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_SIZE = len(_ALPHABET) + 1
_CODES = np.zeros(256, dtype=np.int64)
_CODES[list(_ALPHABET)] = np.arange(1, _SIZE)

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of the pattern matches, in code points."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _secret_part(text: str, span: Span) -> str:
    start, kind, end = span
    return _ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]


def transitions(texts: list[str]) -> np.ndarray:
    """How often each character follows another, within strings."""
    codes = _CODES[np.frombuffer(("\n" + "\n".join(texts)).encode("utf-8", "replace"), dtype=np.uint8)]
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


def _count_transitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Transition counts of a task: random strings (label 1) and the rest (0)."""
    counts = np.zeros((2, _SIZE * _SIZE), dtype=np.int64)
    for batch in batches:
        secrets, rest = [], []
        for text in batch["text"]:
            text = text or ""
            kept_from = 0
            for span in pattern_spans(text):
                secrets.append(_secret_part(text, span))
                rest.append(text[kept_from:span[0]])
                kept_from = max(kept_from, span[2])
            rest.append(text[kept_from:])
        counts[0] += transitions(rest)
        counts[1] += transitions(secrets)
    label, pair = np.nonzero(counts)
    yield pd.DataFrame({"label": label, "pair": pair, "n": counts[label, pair]})


def _log_chances(counts: np.ndarray) -> np.ndarray:
    """Log chance of every transition; rare ones lean on how common the second
    character is overall."""
    table = counts.reshape(_SIZE, _SIZE)
    overall = (table.sum(axis=0) + 1.0) / (table.sum() + _SIZE)
    return np.log((table + _SIZE * overall) / (table.sum(axis=1, keepdims=True) + _SIZE))


def log_ratio(random_counts: np.ndarray, ordinary_counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every transition."""
    return _log_chances(random_counts) - _log_chances(ordinary_counts)


def train(docs: DataFrame) -> np.ndarray:
    """Fit both models to all texts. The tasks return counts of character
    pairs, which the alphabet bounds, whatever the number of documents."""
    rows = docs.select("text").mapInPandas(_count_transitions, "label int, pair int, n long") \
        .groupBy("label", "pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros((2, _SIZE * _SIZE))
    for r in rows:
        counts[r["label"], r["pair"]] = r["n"]
    return log_ratio(counts[1], counts[0])


def randomness(string: str, ratio: np.ndarray) -> float:
    """Mean log-likelihood ratio a character; above 0 looks random."""
    codes = _CODES[np.frombuffer(b"\n" + string.encode(), dtype=np.uint8)]
    return float(ratio[codes[:-1], codes[1:]].mean())


def all_spans(text: str, ratio: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and those with the random strings outside them."""
    base = pattern_spans(text)
    added = [
        (m.start(), 3, m.end()) for m in _LONG.finditer(text)
        if randomness(m[0], ratio) > MARGIN and all(m.end() <= s or e <= m.start() for s, _, e in base)
    ]
    return base, sorted(base + added)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(spark: SparkSession, docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Per document ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    Spans are ``kind:start:end`` in order of start, in code points, end
    exclusive; ``base_sha256`` covers those of the patterns alone. A null
    text is empty.
    """
    model = spark.sparkContext.broadcast(ratio)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = all_spans(text or "", model.value)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", scan("text").alias("_found")).select("doc_id", "_found.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with models trained on the same documents."""
    docs = read_table(spark, folder, "documents")
    return scan_secrets(spark, docs, train(docs))
