"""Finds stretches of text that repeat with a period of any length, and collapses them.

A run of period q is a stretch in which all words q apart are identical, at least twice as long as q. Periods
are searched octave by octave (2 to 3, 4 to 7, ...). For each octave a text is laid out in overlapping tiles whose
length goes with the period, so that a stretch of two periods always lies whole in one tile. Tiles are
dealt over the cluster and solved on their own: a run must hold a whole block between two grid points, and from the
points where such a block recurs the run is followed to both sides. The pieces are stitched by text and period.
"""

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.batches import in_small_batches, record_batch, release_memory, spans_by_size
from atelier.llm.shingles import SLICE_BYTES, mixed, word_hashes
from atelier.session import stored

SHORTEST = 12          # words in the shortest run
TILE_WORDS = 4096      # tiles of short periods are this long
TILE_PERIODS = 8       # others hold this many of their longest periods

_FOUND = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("text", pa.binary()), ("open", pa.bool_()),
                    ("octave", pa.int32()), ("start", pa.int64()), ("words", pa.binary())])


def _block(octave: int) -> int:
    """log2 of the words in a block, so that every run of the octave holds a whole one between two grid points."""
    return {0: 2, 1: 2, 2: 1}.get(octave, octave - 1)


def _doubled(level: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all blocks of ``2 * size`` words from those of ``size`` words."""
    return mixed(level[:-size] + mixed(level[size:])) if len(level) > size else level[:0]


def _recurring(level: np.ndarray, octave: int) -> np.ndarray:
    """For each block on the grid (rows) and period of the octave (columns): does it recur that many words later?"""
    shortest = 1 << octave
    ahead = np.lib.stride_tricks.sliding_window_view(np.concatenate([level, np.zeros(2 * shortest, dtype=np.uint64)]), shortest)
    grid = level[::1 << _block(octave)]
    return ahead[shortest::1 << _block(octave)][:len(grid)] == grid[:, None]


def promising(words: np.ndarray, longest: int):
    """``(octave, places)`` of blocks that recur within each octave; a text without any has no run."""
    octaves = {}
    for octave in range(max(0, (longest // 2).bit_length())):
        octaves.setdefault(_block(octave), []).append(octave)
    level = words
    for size in range(1, max(octaves, default=0) + 1):
        level = _doubled(level, 1 << (size - 1))
        for octave in octaves.get(size, []):
            found = _recurring(level, octave)
            if octave == 2:          # its blocks of two words always come in pairs
                found = found[1:] & found[:-1]
            places = np.flatnonzero(found.any(axis=1)) << size
            if len(places):
                yield octave, places


def fragments(words: np.ndarray, octave: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of the octave's runs within one tile; of several periods of a stretch the smallest."""
    levels = [words]
    for size in range(_block(octave)):
        levels.append(_doubled(levels[-1], 1 << size))
    found = _recurring(levels.pop(), octave).T
    edge = np.zeros((len(found), 1), dtype=bool)
    period, first = np.nonzero(found & ~np.hstack([edge, found[:, :-1]]))
    last = np.nonzero(found & ~np.hstack([found[:, 1:], edge]))[1]
    period, left, right = period + (1 << octave), first << len(levels), (last + 1) << len(levels)
    for size in range(len(levels) - 1, -1, -1):          # how far the boundary blocks go on agreeing, to both sides
        level, step = levels[size], 1 << size
        at = right + period
        right = right + step * ((at + step <= len(words)) & (level[np.minimum(right, len(level) - 1)] == level[np.minimum(at, len(level) - 1)]))
        at = left - step
        left = left - step * ((at >= 0) & (level[np.maximum(at, 0)] == level[np.maximum(at, 0) + period]))
    long = right - left >= np.maximum(SHORTEST - period, period)
    smallest = {}
    for start, end, q in zip(left[long].tolist(), (right + period)[long].tolist(), period[long].tolist(), strict=True):
        smallest[start, end] = min(q, smallest.get((start, end), q))
    return [(start, end, q) for (start, end), q in smallest.items()]


def _joined(words, digest: bool) -> bytes:
    text = b" ".join(words)
    return sha256(text).hexdigest().encode() if digest else text


def _tiles(digest: bool):
    """One row for each text, and one for each tile that may hold a run."""
    def run(batches):
        release_memory()
        for batch in batches:
            rows, texts = batch.column("row").to_pylist(), [t or b"" for t in batch.column("text").to_pylist()]
            for a, b in spans_by_size([len(t) for t in texts], SLICE_BYTES):
                own = word_hashes(texts[a:b], fold=False)
                lengths = np.array([len(w) for w in own])
                starts = np.concatenate([[0], np.cumsum(lengths)])
                # A text's number goes into its words, so nothing matches across texts.
                words = np.concatenate(own) ^ np.repeat(mixed(np.arange(1, b - a + 1, dtype=np.uint64)), lengths)
                tiles = {n: [] for n in ("row", "octave", "start", "words")}
                for octave, places in promising(words, int(lengths.max())):
                    margin = max(SHORTEST, 2 << octave)
                    core = max(TILE_WORDS, TILE_PERIODS * margin)
                    text = np.searchsorted(starts, places, side="right") - 1
                    for i, tile in sorted(set(zip(text.tolist(), ((places - starts[text]) // core).tolist(), strict=True))):
                        start = max(0, tile * core - margin)
                        tiles["row"].append(rows[a + i])
                        tiles["octave"].append(octave)
                        tiles["start"].append(start)
                        tiles["words"].append(words[starts[i] + start:min(starts[i + 1], starts[i] + (tile + 1) * core + 2 * margin)].tobytes())
                n, open_ = len(tiles["row"]), set(tiles["row"])
                yield record_batch({"doc_id": [None] * n, "n_words": [None] * n, "text": [None] * n, "open": [None] * n, **tiles}, _FOUND)
                none = [None] * (b - a)
                yield record_batch({"row": rows[a:b], "doc_id": batch.column("doc_id")[a:b], "n_words": lengths, "open": [r in open_ for r in rows[a:b]],
                                    "text": [t if r in open_ else _joined(t.split(), digest) for r, t in zip(rows[a:b], texts[a:b], strict=True)],
                                    "octave": none, "start": none, "words": none}, _FOUND)
    return run


def _solved(batches):
    release_memory()
    schema = pa.schema([("row", pa.int64()), ("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = [(row, q, at + a, at + b) for row, octave, at, words in zip(*(batch.column(c).to_pylist() for c in ("row", "octave", "start", "words")), strict=True)
                 for a, b, q in fragments(np.frombuffer(words, dtype=np.uint64), octave)]
        yield record_batch(dict(zip(schema.names, zip(*found, strict=True), strict=True)) if found else dict.fromkeys(schema.names, []), schema)


def stitched(pieces: DataFrame) -> DataFrame:
    """Whole runs ``(row, start, length, period)`` from the pieces that the tiles of a text hold.

    Pieces of one run share at least a period of words; different runs of one period share less. A stretch
    found with several periods keeps the smallest.
    """
    by = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(by.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("reached") - F.col("start") >= F.col("period"), 0).otherwise(1)).over(by.rowsBetween(Window.unboundedPreceding, 0))
    whole = (pieces.withColumn("reached", reached).withColumn("run", number).groupBy("row", "period", "run")
             .agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return whole.groupBy("row", "start", "end").agg(F.min("period").alias("period")).select("row", "start", (F.col("end") - F.col("start")).alias("length"), "period")


def _collapse(digest: bool):
    """Drops all words that lie in a run after its first period; ``first`` and ``end`` bound those of each run."""
    def run(texts: pd.Series, first: pd.Series, end: pd.Series) -> pd.Series:
        out = []
        for text, a, b in zip(texts, first, end, strict=True):
            words = text.split()
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(depth, a, 1)
            np.subtract.at(depth, b, 1)
            out.append(_joined((words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)), digest))
        return pd.Series(out, dtype=object)
    return F.pandas_udf(run, "binary")


def collapse_runs(docs: DataFrame, digest: bool = False) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists ``(start, length, period)`` of every run of at least 12 words, by start and period, with words numbered
    from 0; a run is as long as its smallest period holds. ``collapsed`` is the text without the words that a run repeats,
    joined by single spaces, or with ``digest`` the SHA-256 of it. Words are what lies between blanks, upper and lower case
    differ. A null text has no words and collapses to an empty one. Repeated rows, also those without an id, are each
    returned; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    found = stored(in_small_batches(rows).mapInArrow(
        _tiles(digest), "row long, doc_id long, n_words long, text binary, open boolean, octave int, start long, words binary"), "tiles")
    texts = found.filter("n_words is not null").select("row", "doc_id", "n_words", "text", "open")
    pieces = (found.filter("octave is not null").select("row", "octave", "start", "words").repartition("row", "octave", "start")
              .mapInArrow(_solved, "row long, period long, start long, end long"))
    runs = stitched(pieces).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    texts = (texts.filter("open").join(runs, "row", "left").withColumn("runs", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)))
             .withColumn("text", _collapse(digest)("text", F.expr("transform(runs, r -> r.start + r.period)"), F.expr("transform(runs, r -> r.start + r.length)")))
             .unionByName(texts.filter("not open"), allowMissingColumns=True))
    return texts.select("doc_id", "n_words", F.coalesce(F.expr("transform(runs, r -> struct(r.start, r.length, r.period))"), F.expr(
        "array()")).alias("runs"), F.col("text").cast("string").alias("collapsed"))
