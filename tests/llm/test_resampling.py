"""Importance resampling against a plain count of every word. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from feedmetrics.llm import resampling
from feedmetrics.llm.resampling import NgramTable, resample_documents, score_documents
from tests.llm.conftest import DOCUMENTS, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def features(text, longest):
    words = WORD.findall(lowered(text))
    return [" ".join(words[at : at + n]).encode() for n in range(1, longest + 1) for at in range(len(words) - n + 1)]


def expected(documents, target, seed, percent, least, longest, buckets):
    held = {key: Counter(zlib.crc32(f) % buckets for text in texts for f in features(text, longest))
            for key, texts in {"s": [text for _, text in documents], "t": target}.items()}
    source, wanted = sum(held["s"].values()), sum(held["t"].values())
    rows = []
    for doc, text in documents:
        found = [zlib.crc32(f) % buckets for f in features(text, longest)]
        gains = [math.floor(1000 * math.log((held["t"][b] + 1) * (source + buckets) / ((held["s"][b] + 1) * (wanted + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc, len(features(text, 1)), len(found), weight, score))
    fit = sorted((-score, doc) for doc, words, _, _, score in rows if words >= least)
    ranks = {doc: at for at, (_, doc) in enumerate(fit[: percent * len(fit) // 100], 1)}
    return sorted((*row, ranks.get(row[0])) for row in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_equal_a_plain_count(spark, monkeypatch, longest):
    texts = [None, "", " .,! ", "Élan ÉLAN élan x", "A-b_c 9z\x00Q", *(prose(seed % 40, 5 + seed) for seed in range(150)), prose(7, 3000)]
    target = [prose(seed, 30) for seed in range(5)] + [None]
    documents = spark.createDataFrame([(number, text, None, None, None) for number, text in enumerate(texts)], DOCUMENTS)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    found = score_documents(documents, wanted, 11, percent=30, longest=longest, buckets=97)
    want = expected(list(enumerate(texts)), target, 11, 30, 20, longest, 97)
    assert sorted(map(tuple, found.collect()), key=lambda row: row[0]) == want
    drawn = {row[0] for row in want if row[5]}
    assert {row.doc_id for row in resample_documents(documents, wanted, 11, percent=30, longest=longest, buckets=97).collect()} == drawn


def test_long_texts_are_read_in_stretches(monkeypatch):
    text = prose(3, 400)
    whole = [gram for _, runs in resampling.ngrams(text, 3) for gram in runs]
    monkeypatch.setattr(resampling, "STRETCH", 50)
    parts = [gram for _, runs in resampling.ngrams(text, 3) for gram in runs]
    assert sorted(parts) == sorted(whole) == sorted(features(text, 3))


def test_equal_hashes_stay_apart(monkeypatch):
    grams = [word.encode() for word in prose(5, 2000).split()]
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    table = NgramTable(grams, 1 << 31)
    assert dict(zip(table.buckets.tolist(), table.counts.tolist(), strict=True)) == Counter(zlib.crc32(g) % (1 << 31) for g in grams)


def test_odd_rows(spark, odd_documents, no_documents):
    found = score_documents(odd_documents, odd_documents, 1, percent=100)
    assert found.count() == odd_documents.count()
    drawn = found.where("n_words >= 20")
    assert sorted(row["rank"] for row in drawn.collect()) == list(range(1, drawn.count() + 1))
    assert score_documents(no_documents, odd_documents, 1).count() == 0
    assert score_documents(odd_documents, no_documents, 1).where("rank IS NOT NULL").count() == 0
