"""Secrets in texts: known forms, and random strings found by two character models.

Three patterns find assignments to credential names, access keys and long hexadecimal runs.
Beyond them, two Markov models say how likely one character follows another in random strings
and in ordinary identifiers. A token that is clearly likelier under the first is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
CREDENTIAL_NAMES = ("password", "passwd", "secret", "token", "api")  # without one of them, nothing is assigned
# In the order in which spans that start together are listed: pattern, group that counts, its least length.
KINDS = {
    "assign": (ASSIGNED, 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),  # a run is matched whole, so shorter ones can be passed over
}
RANDOM = "random"
LONG_TOKEN = re.compile("[A-Za-z0-9+/_=-]{16,}")  # access keys and long hexadecimal runs lie within one
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_-]{7,}")

# Characters of the models; any other counts as the last one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SYMBOLS = len(ALPHABET) + 1
SAMPLE_DOCUMENTS = 20_000  # about so many documents, chosen by a hash of their id, show ordinary identifiers
LEAST_RATIO = 1.0  # log-likelihood ratio per character from which a token counts as random

Span = tuple[str, int, int]
SPANS = "array<struct<kind: string, start: int, end: int>>"

_CODES = np.full(128, SYMBOLS - 1)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def known_spans(text: str) -> list[Span]:
    """Spans of the known forms in code points, by start and then in the order of KINDS."""
    lower = text.lower()
    kinds = ["assign"] if any(name in lower for name in CREDENTIAL_NAMES) else []
    if LONG_TOKEN.search(text):
        kinds += ["access", "hex"]
    spans = []
    for kind in kinds:
        pattern, group, least = KINDS[kind]
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(spans, key=lambda span: span[1])


def steps(tokens: list[str]) -> np.ndarray:
    """Each step from one character of a token to the next, as one number."""
    characters = np.frombuffer("\n".join(tokens).encode("utf-32-le", "replace"), "<u4")
    codes = _CODES[np.minimum(characters, 127)]
    within = (characters[:-1] != 10) & (characters[1:] != 10)
    return (codes[:-1] * SYMBOLS + codes[1:])[within]


def fit_ratios(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each step, from tokens labelled ``is_random`` or not.

    ``samples`` has columns token and is_random. All of them count; the driver gets one row for
    each label and pair of characters at most. Unseen steps are likely as one seen half a time.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, SYMBOLS * SYMBOLS), np.int64)
        for batch in batches:
            for is_random in (0, 1):
                found = steps(batch["token"][batch["is_random"] == bool(is_random)].tolist())
                counts[is_random] += np.bincount(found, minlength=SYMBOLS * SYMBOLS)
        is_random, step = np.nonzero(counts)
        yield pd.DataFrame({"is_random": is_random, "step": step, "n": counts[is_random, step]})

    known = samples.select("token", F.col("is_random").cast("boolean").alias("is_random")).dropna()
    table = known.mapInPandas(counted, "is_random int, step int, n long").groupBy("is_random", "step").agg(F.sum("n").alias("n"))
    counts = np.full((2, SYMBOLS, SYMBOLS), 0.5)
    for row in table.collect():
        counts[row.is_random].reshape(-1)[row.step] += row.n
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (random - ordinary).reshape(-1)


def sample_tokens(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Labelled samples for documents: (token, is_random).

    Identifiers of about SAMPLE_DOCUMENTS documents, outside of known secrets, are ordinary.
    Digests of those documents' ids, in the alphabets that keys are written in, are random.
    """

    def identifiers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = []
            for body in batch["text"]:
                at = 0
                for _, start, end in [*known_spans(body), ("", len(body), len(body))]:
                    tokens += IDENTIFIER.findall(body, at, max(at, start))
                    at = max(at, end)
            if tokens:
                yield pd.DataFrame({"token": tokens, "is_random": False})

    rows = documents.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text")).dropna()
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    digest = F.sha2("id", 256)
    random = rows.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("token"), F.lit(True).alias("is_random"))
    return rows.mapInPandas(identifiers, "token string, is_random boolean").union(random)


def random_spans(text: str, known: list[Span], ratios: np.ndarray) -> list[Span]:
    """Tokens outside of the known spans, which come by start, that look random; numbers alone are none."""
    found = []
    at = reach = 0  # known spans that start before the token's end, and where the last of them ends
    for token in LONG_TOKEN.finditer(text):
        start, end = token.span()
        while at < len(known) and known[at][1] < end:
            reach = max(reach, known[at][2])
            at += 1
        if start < reach:
            continue
        if re.search("[A-Za-z]", token[0]) and ratios[steps([token[0]])].mean() >= LEAST_RATIO:
            found.append((RANDOM, start, end))
    return found


def fit_secret_finder(samples: DataFrame) -> Callable[[Column], Column]:
    """Learn the two models from labelled tokens and return a function from a text column to its
    secrets: an array of (kind, start, end), by start and then in the order assign, access,
    hex, random. Offsets count code points; ends are exclusive.

    Null and empty texts have no secrets. Spans of different known kinds may overlap; random
    ones overlap no other. Without samples, nothing looks random.
    """
    ratios = samples.sparkSession.sparkContext.broadcast(fit_ratios(samples))

    @F.pandas_udf(SPANS)
    def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for text in texts:
                known = known_spans(text or "")
                spans = sorted(known + random_spans(text or "", known, ratios.value), key=lambda span: span[1])
                found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
            yield pd.Series(found, dtype=object)

    return secrets
