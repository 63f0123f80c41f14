"""Packs tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces are placed longest first into the open sequence that they fill best: among those
with room in every respect, the one whose weighted residual is smallest.

All pieces of one length are alike, so the plan is made for counts of lengths: a few thousand
numbers whatever the size of the corpus. Spark then numbers the pieces of each length and looks up
their places.
"""

import base64
import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.batches import in_small_batches, read_table, record_batch, release_memory
from atelier.session import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
WEIGHTS = (1.0, 0.001, 0.001)     # of the residual tokens, documents and attention cost
ROWS_PER_GROUP = 1_000_000
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64())])


def encoder(folder: str):
    """The byte-level tokenizer whose vocabulary lies in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def pieces(docs: DataFrame, tokenizers: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cuts each text's ids, closed by id 0, into pieces of at most ``most`` ids.

    Only longer texts are cut; all their pieces but the first have ``most`` ids. A null text is empty
    and gives one piece holding just the closing id. ``ids_crc32`` identifies a piece's ids (as
    unsigned little-endian 32-bit numbers). ``tokenizers`` is a folder that every executor has.
    """
    def cut(batches):
        release_memory()
        coder = encoder(tokenizers)
        for batch in batches:
            out = {name: [] for name in _PIECES.names}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*coder.encode(text.as_py() or "", allowed_special="all"), END_ID], dtype="<u4")
                cuts = [0, *range(len(ids) % most or most, len(ids), most), len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    for name, value in zip(_PIECES.names, (doc_id, piece, start, end - start, crc32(ids[start:end])), strict=True):
                        out[name].append(value)
            yield record_batch(out, _PIECES)

    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def plan(counts: dict[int, int], capacity: tuple[int, int, int], weights=WEIGHTS) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first, last, sequence, offset)`` rows.

    The pieces numbered ``first`` to ``last`` of a length start at ``offset`` of the sequences
    numbered from ``sequence`` on. Open sequences with equal room are kept as ranges of numbers.
    """
    scale = np.array(weights) / np.array(capacity, dtype=float)
    room = np.empty((0, 3), dtype=np.int64)        # of each kind of open sequence
    open_ranges: list[list[list[int]]] = []        # its [first number, how many]
    kinds: dict[tuple, int] = {}
    placed, opened = [], 0

    def add(left, first, n):
        nonlocal room
        key = tuple(int(x) for x in left)
        if key not in kinds:
            kinds[key] = len(open_ranges)
            open_ranges.append([])
            room = np.vstack([room, left])
        open_ranges[kinds[key]].append([first, n])

    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], dtype=np.int64)
        if (need > capacity).any():
            raise ValueError(f"a piece of {length} tokens fits into no sequence")
        at, left = 0, counts[length]
        while left:
            fits = np.flatnonzero((room >= need).all(axis=1))
            fits = [k for k in fits[np.argsort((((room[fits] - need) * scale) ** 2).sum(axis=1), kind="stable")] if open_ranges[k]]
            if not fits:
                n = -(-left // int((np.array(capacity) // need).min()))
                add(np.array(capacity, dtype=np.int64), opened, n)
                opened += n
                continue
            for kind in fits:
                while left and open_ranges[kind]:
                    first, n = open_ranges[kind].pop()
                    used = min(n, left)
                    if used < n:
                        open_ranges[kind].append([first + used, n - used])
                    placed.append((length, at, at + used - 1, first, int(capacity[0] - room[kind][0])))
                    add(room[kind] - need, first, used)
                    at, left = at + used, left - used
                break
    return placed


def pack(items: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """``items`` (with a ``length`` column) with ``sequence_id`` and ``offset``.

    Sequences hold at most ``tokens`` tokens, ``documents`` items and ``attention`` squared lengths;
    the last two do not bind unless given. An empty table gives an empty result.
    """
    spark = items.sparkSession
    capacity = (tokens, documents or tokens, attention or tokens * tokens)
    items = stored(items, "packing")
    counts = {r["length"]: r["n"] for r in items.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(plan(counts, capacity) or [], "length long, first long, last long, sequence long, offset long")

    # Pieces are numbered within (length, group), so a very common length is no single task's work.
    groups = max(1, sum(counts.values()) // ROWS_PER_GROUP)
    items = items.withColumn("_group", F.pmod(F.xxhash64(*items.columns), F.lit(groups)))
    before = (items.groupBy("length", "_group").agg(F.count("*").alias("n"))
              .withColumn("_before", F.sum("n").over(Window.partitionBy("length").orderBy("_group")) - F.col("n")).drop("n"))
    order = Window.partitionBy("length", "_group").orderBy(*(c for c in items.columns if c not in ("length", "_group")))
    return (items.withColumn("_number", F.row_number().over(order)).join(before, ["length", "_group"])
            .withColumn("_number", F.col("_number") + F.col("_before") - 1).alias("i")
            .join(F.broadcast(places).alias("p"), F.expr("i.length = p.length and i._number between p.first and p.last"))
            .select("i.*", (F.col("p.sequence") + F.col("i._number") - F.col("p.first")).alias("sequence_id"), "p.offset")
            .drop("_group", "_number", "_before"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their sequence and place, in sequences of 2048 tokens."""
    return (pack(pieces(read_table(spark, root, "documents"), tokenizers or os.environ["TOKENIZER_DIR"]))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
