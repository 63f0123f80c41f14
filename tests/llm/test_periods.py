"""Runs of repeated words against a search that tries every period, on invented texts."""

import re
from hashlib import sha256

import numpy as np
import pytest

from atelier.llm import periods

SCHEMA = "doc_id long, text string, runs int"


def _plain(text):
    """All runs and the collapsed text, found by comparing the words at every distance."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start >= max(12 - q, q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    runs = sorted((s, n, q) for (s, n), q in found.items())
    runs.sort(key=lambda r: (r[0], r[2]))
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    rng = np.random.default_rng(5)
    some = lambda n, k: [f"w{x}" for x in rng.integers(0, k, n)]
    texts = [None, "", " \n", "a " * 11, "a " * 12, "A a " * 30, "x y " * 5 + "z", "one two three four five six " * 2, "  b c " * 40]
    for n, k, p in [(50, 2, 3), (80, 3, 7), (200, 2, 20), (300, 50, 90), (400, 4, 33), (30, 2, 1), (700, 900, 300), (500, 2, 16)]:
        body = some(p, k)
        texts.append(" ".join(some(n // 4, k) + (body * n)[:n] + some(n // 5, k) + body * 2))
    word, thue = [0], "ab"
    for _ in range(9):
        word += [1 - x for x in word]
    texts.append(" ".join(thue[x] for x in word))
    return texts


@pytest.mark.parametrize("tile", [periods.TILE_WORDS, 16])
def test_runs_equal_a_search_of_all_periods(spark, monkeypatch, tile):
    monkeypatch.setattr(periods, "TILE_WORDS", tile)
    monkeypatch.setattr(periods, "TILE_PERIODS", 1 if tile == 16 else 8)
    texts = _texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[12], 1), (3, texts[12], 1), (None, texts[13], 1), (None, texts[14], None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periods.collapse_runs(docs).collect()), key=str)
    assert found == sorted(((i, *_plain(t)) for i, t, _ in rows), key=str)
    digests = {r["collapsed"] for r in periods.collapse_runs(docs, digest=True).collect()}
    assert digests == {sha256(_plain(t)[2].encode()).hexdigest() for _, t, _ in rows}
    assert periods.collapse_runs(docs.limit(0)).count() == 0


def test_a_long_text_of_one_word_keeps_few_pieces():
    words = np.full(50_000, 7, dtype=np.uint64)
    assert periods.fragments(words, 10) == [(0, 50_000, 1024)]
