"""Scores texts with a language model that weighs contexts of all lengths against each other.

Each byte is predicted by eight binary decisions, each in the context of the last 0 to 4 bytes. A context
estimates a decision from the zeros and ones seen in it (Krichevsky and Trofimov); a tree of contexts mixes the estimates of all
depths, each weighted by how well it predicted the training texts (context-tree weighting). A plain word
model with added counts is reported beside it.

What a byte costs depends only on itself and its context, so the tree is solved once for every sequence of five bytes that
occurs. Texts then add up looked-up values: sequences and words above a fixed share of all are sent to every task, which
bounds their number; the others are joined.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.batches import in_small_batches, read_table, record_batch, release_memory, spans_by_size
from atelier.llm.shingles import SLICE_BYTES, mixed, word_hashes
from atelier.session import stored

DEPTH = 4                  # bytes of the longest context
HELD = 4_000_000           # keys that a task gathers before it counts them
SHARE = 2_000_000          # a key is frequent if it makes up one in SHARE of all; there are at most SHARE of those
ADDED = 0.1                # what the word model adds to every count
END = np.uint64(2 ** 64 - 1)          # stands for the end of a text among its words
_WORD = np.uint64(1 << 63)


def _contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte of each text and for its end: the bytes before it, latest first, then the byte itself.

    Byte 255, which no UTF-8 text holds, stands for the end and fills the contexts of the first bytes. Also
    returns where each text starts among the keys.
    """
    edge = b"\xff" * DEPTH
    data = np.frombuffer(edge + edge.join(t.lower() for t in texts) + b"\xff", dtype=np.uint8)
    keys = data[DEPTH:].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        keys |= data[DEPTH - back:-back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    ends = starts + sizes + (DEPTH - 1) * np.arange(len(texts))
    inside = np.ones(len(keys), dtype=bool)
    inside[(ends[:-1, None] + np.arange(DEPTH - 1)).ravel()] = False
    return keys[inside], starts


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word of each text and for its end, and where each text starts among them."""
    own = [part for words in word_hashes(texts) for part in (words | _WORD, np.array([END]))]
    sizes = np.array([len(w) + 1 for w in own[::2]])
    return np.concatenate(own), np.cumsum(sizes) - sizes


def _texts(batch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").to_pylist()]


def _counted(batches):
    """How often each key occurs, in all texts and in those to learn from."""
    schema = pa.schema([("key", pa.int64()), ("times", pa.int64()), ("learned", pa.int64())])
    release_memory()
    gathered, sizes = {True: [], False: []}, {True: 0, False: 0}

    def counts(held_out):
        keys, times = np.unique(np.concatenate(gathered[held_out]), return_counts=True)
        gathered[held_out], sizes[held_out] = [], 0
        return record_batch({"key": keys.view(np.int64), "times": times, "learned": np.zeros_like(times) if held_out else times}, schema)

    for batch in batches:
        texts, flags = _texts(batch), batch.column("held_out").to_pylist()
        for held_out in (True, False):
            own = [t for t, flag in zip(texts, flags, strict=True) if flag == held_out]
            for a, b in spans_by_size([len(t) for t in own], SLICE_BYTES):
                for keys, _ in (_contexts(own[a:b]), _words(own[a:b])):
                    gathered[held_out].append(keys)
                    sizes[held_out] += len(keys)
                if sizes[held_out] > HELD:
                    yield counts(held_out)
    for held_out in (True, False):
        if gathered[held_out]:
            yield counts(held_out)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, for x shifted up by eight."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - sum(np.log(x + i) for i in range(8))


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weigh(zeros, ones, below) -> tuple[np.ndarray, np.ndarray]:
    """A context's log probability of its decisions, and the share of its own estimate in it.

    ``below`` is the sum of the log probabilities of its longer contexts; None for the longest.
    """
    own = block_probability(zeros, ones)
    if below is None:
        return own, np.ones_like(own)
    whole = np.logaddexp(own, below) - np.log(2)
    return whole, np.exp(own - np.log(2) - whole)


def solve_contexts(keys: np.ndarray, learned: np.ndarray, lowest: int) -> tuple[np.ndarray, list[tuple]]:
    """Mixes the contexts of ``lowest`` to DEPTH bytes for all ``keys``.

    Returns the probability of each key's eight decisions, and for each decision the contexts of ``lowest`` bytes:
    ``(context, node, zeros, ones, log probability)``. A node is the path of decisions before, led by a one.
    """
    mixed_, tops = np.empty((len(keys), 8)), []
    for bit in range(8):
        node = (keys & 255 | 256) >> (8 - bit)
        one = (keys >> (7 - bit)) & 1
        way, below, steps = np.arange(len(keys)), None, []
        here = (keys >> 8 << 8) | node
        zeros, ones = learned * (1 - one), learned * one
        for depth in range(DEPTH, lowest - 1, -1):
            # From the contexts one byte longer to those of this depth, whose oldest byte is zero in the key.
            here = here & ~((1 << 8 * (DEPTH + 1 - depth)) - 1) | (here & 255)
            here, up = np.unique(here, return_inverse=True)
            zeros, ones = (np.bincount(up, c, len(here)) for c in (zeros, ones))
            below = None if depth == DEPTH else np.bincount(up, below, len(here))
            below, own = weigh(zeros, ones, below)
            way = up[way]
            steps.append((own[way], (np.where(one, ones[way], zeros[way]) + 0.5) / (zeros + ones + 1)[way]))
        chance = 0
        for own, estimate in steps:
            chance = own * estimate + (1 - own) * chance
        mixed_[:, bit] = chance
        tops.append((here >> 8 * (DEPTH + 1 - lowest), here & 255, zeros, ones, below))
    return mixed_, tops


_SOLVED = pa.schema([("key", pa.int64()), ("times", pa.int64()), ("chances", pa.list_(pa.float64())),
                     ("latest", pa.int32()), ("node", pa.int32()), ("zeros", pa.float64()), ("ones", pa.float64()), ("below", pa.float64())])


def _solved(batches):
    """Solves the contexts of two and more bytes; rows come sorted, and those that share their latest two bytes together."""
    release_memory()
    held = np.empty((3, 0), dtype=np.int64)
    for batch in chain(batches, [None]):
        if batch is None:
            ready = held.shape[1]
        else:
            held = np.hstack([held, [batch.column(c).to_numpy() for c in ("key", "times", "learned")]])
            ready = np.searchsorted(held[0], held[0, -1] >> 24 << 24) if held.shape[1] > HELD // 4 else 0
        if not ready:
            continue
        (keys, times, learned), held = held[:, :ready], held[:, ready:]
        chances, tops = solve_contexts(keys, learned, 2)
        none = [None] * len(keys)
        yield record_batch({"key": keys, "times": times, "chances": list(chances), **dict.fromkeys(_SOLVED.names[3:], none)}, _SOLVED)
        for context, *columns in tops:
            none = [None] * len(context)
            yield record_batch({"key": none, "times": none, "chances": none, "latest": context >> 8,
                                **dict(zip(_SOLVED.names[4:], columns, strict=True))}, _SOLVED)


def _sequence_values(counts: DataFrame) -> DataFrame:
    """``(key, times, value)``: the log10 probability of each sequence's last byte after the others."""
    solved = stored(counts.filter("key >= 0").repartition(F.shiftright("key", 24)).sortWithinPartitions("key")
                    .mapInArrow(_solved, "key long, times long, chances array<double>, latest int, node int, zeros double, ones double, below double"), "contexts")
    # The contexts of one byte and none: at most 256 x 255 rows.
    sums = (solved.filter("node is not null").groupBy("latest", "node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toPandas())
    zeros, ones, below = (np.zeros((256, 256)) for _ in range(3))
    for table, name in ((zeros, "zeros"), (ones, "ones"), (below, "below")):
        table[sums["latest"], sums["node"]] = sums[name]
    whole, own = weigh(zeros, ones, below)
    _, root = weigh(zeros.sum(axis=0), ones.sum(axis=0), whole.sum(axis=0))
    estimates = (ones + 0.5) / (zeros + ones + 1), (ones.sum(axis=0) + 0.5) / ((zeros + ones).sum(axis=0) + 1)

    def run(batches):
        schema = pa.schema([("key", pa.int64()), ("times", pa.int64()), ("value", pa.float64())])
        for batch in batches:
            keys = batch.column("key").to_numpy()
            latest, total = keys >> 32, np.zeros(len(keys))
            chances = batch.column("chances").flatten().to_numpy().reshape(-1, 8)
            for bit in range(8):
                node, one = (keys & 255 | 256) >> (8 - bit), (keys >> (7 - bit)) & 1
                near, top = (np.where(one, e, 1 - e) for e in (estimates[0][latest, node], estimates[1][node]))
                chance = own[latest, node] * near + (1 - own[latest, node]) * chances[:, bit]
                total += np.log10(root[node] * top + (1 - root[node]) * chance)
            yield record_batch({"key": keys, "times": batch.column("times"), "value": total}, schema)
    return solved.filter("key is not null").select("key", "times", "chances").mapInArrow(run, "key long, times long, value double")


class _Values:
    """Looks keys up in a table: most by a slot of their own, the others in the sorted keys."""

    def __init__(self, table: pa.Table):
        keys = table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.append(table.column("value").to_numpy()[order], 0.0)
        self.known = np.append(table.column("known").to_numpy()[order], 0)
        self.shift = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), dtype=np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys):
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; those not in the table get the last one, whose value is 0."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64)
        at = self.slots[self._slot(keys)].astype(np.int64)
        other = np.flatnonzero(self.keys[at] != keys)
        found = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        at[other] = np.where(self.keys[found] == keys[other], found, len(self.keys))
        return at


_SCORED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()),
                     ("n_known", pa.int64()), ("words", pa.float64()), ("bytes", pa.float64()), ("key", pa.int64())])


def _scored(frequent: _Values):
    """One row for each text with the sums over its frequent keys, and one for each other key."""
    def run(batches):
        release_memory()
        for batch in batches:
            texts, rows = _texts(batch), batch.column("row").to_numpy()
            for a, b in spans_by_size([len(t) for t in texts], SLICE_BYTES):
                own, sums = rows[a:b], {}
                for name, (keys, starts) in (("bytes", _contexts(texts[a:b])), ("words", _words(texts[a:b]))):
                    at = frequent(keys)
                    sums[name] = np.add.reduceat(frequent.values[at], starts)
                    sums["n_known"] = np.add.reduceat(frequent.known[at], starts)
                    sums["n_tokens"] = np.diff(np.append(starts, len(keys)))
                    rare = np.flatnonzero(at == len(frequent.keys))
                    none = [None] * len(rare)
                    yield record_batch({**dict.fromkeys(_SCORED.names, none), "row": own[np.searchsorted(starts, rare, side="right") - 1],
                                        "key": keys[rare].view(np.int64)}, _SCORED)
                yield record_batch({"row": own, "doc_id": batch.column("doc_id")[a:b], "held_out": batch.column("held_out")[a:b],
                                    "n_bytes": [len(t) for t in texts[a:b]], "key": [None] * (b - a), **sums}, _SCORED)
    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores each row of ``docs`` (``doc_id``, ``text``) with models learned from those that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in training texts),
    ``train_tokens``, ``base_score`` (log10 probability by the word model), ``score`` (log10 probability of all bytes
    and the end by the context tree) and ``bits_per_byte``. A-Z are read as a-z. A null text is empty and has only its
    end; a null ``held_out`` counts as false. Repeated rows are counted and returned each; other columns are not read.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"),
                                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(docs.select("text", "held_out").mapInArrow(_counted, "key long, times long, learned long")
                    .groupBy("key").agg(F.sum("times").alias("times"), F.sum("learned").alias("learned")), "counts")
    total, tokens, distinct = counts.agg(F.sum("times"), F.sum(F.when(F.col("key") < 0, F.col("learned"))),
                                         F.count_if((F.col("key") < 0) & (F.col("learned") > 0))).first()
    words = counts.filter("key < 0").select("key", "times", F.log10(F.col("learned") + ADDED).alias("value"), (F.col("learned") > 0).cast("long").alias("known"))
    values = stored(_sequence_values(counts).withColumn("known", F.lit(0).cast("long")).unionByName(words), "values")
    often = F.col("times") * SHARE >= (total or 0)
    frequent = _Values(values.filter(often).select("key", "value", "known").toArrow())
    scored = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _scored(frequent), "row long, doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, words double, bytes double, key long"), "scored")
    rare = (scored.filter("key is not null").select("row", "key").join(values.filter(~often), "key").groupBy("row")
            .agg(F.sum("known").alias("more_known"), F.sum(F.when(F.col("key") < 0, F.col("value")).otherwise(0.0)).alias("more_words"),
                 F.sum(F.when(F.col("key") >= 0, F.col("value")).otherwise(0.0)).alias("more_bytes")))
    rows = scored.filter("key is null").join(rare, "row", "left").na.fill(0, ["more_known", "more_words", "more_bytes"])
    score = F.col("bytes") + F.col("more_bytes")
    return rows.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"), F.lit(tokens or 0).cast("long").alias("train_tokens"),
                       (F.col("words") + F.col("more_words") - F.col("n_tokens") * float(np.log10((tokens or 0) + ADDED * (distinct + 1)))).alias("base_score"),
                       score.alias("score"), (-score * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores all documents with models learned from nine tenths of them."""
    return score_texts(read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
