"""The context tree against a plain recursion over all contexts, and on held-out documents."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from atelier.llm import context_tree as tree

SCHEMA = "doc_id long, text string, score int"
TEXTS = ["The cat sat on the mat.", "the cat  SAT", "", None, "ünïcode the cat the cat", " \n", "a" * 300, "the cat sat on the mat. the end", "zzz new words"]


def _plain(rows, held_out):
    """``(score, base score, known words)`` of each row, with one dictionary of counts for each context."""
    lower = lambda t: "".join(c.lower() if c < "\x80" else c for c in t or "").encode()
    decisions = lambda data: [(data[i - d:i], (data[i] | 256) >> (8 - bit), data[i] >> (7 - bit) & 1, d, i, bit)
                              for i in range(4, len(data)) for bit in range(8) for d in range(5)]
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for i, text, _ in rows:
        if i not in held_out:
            for context, node, one, d, *_ in decisions(b"\xff" * 4 + lower(text) + b"\xff"):
                counts[context, node][one] += 1
                if d:
                    longer[context[1:], node].add(context)
    own = lambda key: math.lgamma(counts[key][0] + .5) + math.lgamma(counts[key][1] + .5) - math.lgamma(sum(counts[key]) + 1) - math.log(math.pi)
    known = {}

    def whole(context, node):
        if (context, node) not in known:
            known[context, node] = own((context, node)) if len(context) == 4 else float(np.logaddexp(
                own((context, node)), sum(whole(c, node) for c in longer[context, node])) - math.log(2))
        return known[context, node]

    words = Counter(w for i, t, _ in rows if i not in held_out for w in [*lower(t).split(), "end"])
    size, out = sum(words.values()), []
    for i, text, _ in rows:
        chance, total = None, 0.0
        for context, node, one, d, _, _ in reversed(decisions(b"\xff" * 4 + lower(text) + b"\xff")):
            zeros_ones = counts[context, node]
            estimate = (zeros_ones[one] + .5) / (sum(zeros_ones) + 1)
            share = 1.0 if d == 4 else math.exp(own((context, node)) - math.log(2) - whole(context, node))
            chance = share * estimate + (1 - share) * (chance or 0)
            if d == 0:
                total += math.log10(chance)
        tokens = [*lower(text).split(), "end"]
        base = sum(math.log10((words[w] + .1) / (size + .1 * (len([w for w in words if words[w]]) + 1))) for w in tokens)
        out.append((i, i in held_out, len(tokens), sum(words[w] > 0 for w in tokens), size, base, total))
    return out


def test_scores_equal_a_plain_recursion(spark, monkeypatch):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1], 0), (None, TEXTS[0], None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = sorted(_plain(rows, {2, 7, 8}), key=str)
    for share in (tree.SHARE, 40, 1):          # all keys frequent, some, hardly any
        monkeypatch.setattr(tree, "SHARE", share)
        found = sorted((tuple(r)[:7] for r in tree.score_texts(docs, F.col("doc_id").isin(2, 7, 8)).collect()), key=str)
        assert [f[:5] for f in found] == [e[:5] for e in expected]
        assert np.allclose([f[5:] for f in found], [e[5:] for e in expected])


def test_probabilities_of_all_next_bytes_sum_to_one():
    rng = np.random.default_rng(2)
    keys = np.concatenate([(c << 8) + np.arange(256) for c in (0x6161, 0x6162, 0x61626364)])
    chances, _ = tree.solve_contexts(keys, rng.integers(0, 3, len(keys)) * (rng.random(len(keys)) < .1), 0)
    assert np.allclose(chances.prod(axis=1).reshape(-1, 256).sum(axis=1), 1)


def test_held_out_documents_cost_less_than_by_single_bytes(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = tree.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
    # single letters of this text have an entropy of more than four bits
    assert found.filter("held_out").agg(F.expr("percentile(bits_per_byte, 0.5)")).first()[0] < 3
    assert found.count() == docs.count() and tree.score_texts(docs.limit(0), F.lit(True)).count() == 0
