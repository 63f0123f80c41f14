"""Merkle fingerprints of documents: equality from the root, edits from the differing branches.

A text is a sequence of sections (separated by blank lines), a section a sequence of paragraphs
(lines), and a paragraph a sequence of sentences. A long sentence, or a text without full stops, is a
sequence of runs whose borders depend on the characters before them, so they are found again after an
edit elsewhere. Each leaf is hashed, each node hashes the hashes below it, and the root stands for the
whole text. Equal texts have equal trees; after an edit only the branches above the changed leaves differ.

A fingerprint is the string ``root:sections``: sections joined by ``/``, paragraphs by ``.``,
each paragraph the short hashes of its sentences or their runs. It is enough to compare two texts without them.
"""

import re
from collections import Counter
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.batches import read_table, record_batch
from atelier.llm.shingles import mixed

LEAF_DIGITS = 6
_SENTENCES = re.compile(r"[^.!?。！？।؟۔]+[.!?。！？।؟۔]*|[.!?。！？।؟۔]+")
LONG = 256            # characters above which a sentence is cut into runs, and the most of a run
SHORTEST, SEEN = 16, 8    # the least characters of a run, and those on which a border depends
ONE_IN = 48           # places of which one is a border, on average
SLICE_CHARS = 1_000_000
ROWS_PER_PART = 20_000


def _digest(parts, size: int) -> str:
    return blake2b("|".join(parts).encode(), digest_size=size).hexdigest()


def _hash(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def runs(sentence: str) -> list[str]:
    """``sentence`` in runs of at most LONG characters; a short one stays whole."""
    if len(sentence) <= LONG:
        return [sentence]
    out, start = [], 0
    for at in range(0, len(sentence), SLICE_CHARS):
        low = max(0, at - SEEN)
        part = sentence[low:at + SLICE_CHARS]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        seen = np.zeros(max(0, len(codes) - SEEN + 1), dtype=np.uint64)
        for i in range(SEEN):
            seen = mixed(seen + codes[i:i + len(seen)])
        hit = seen % np.uint64(ONE_IN) == 0
        first = hit & ~np.append(at > 0, hit[:-1])[:len(hit)]          # one border where a character repeats
        for border in (np.flatnonzero(first) + low + SEEN).tolist():
            while border - start > LONG:
                out.append(sentence[start:start + LONG])
                start += LONG
            if border - start >= SHORTEST:
                out.append(sentence[start:border])
                start = border
    return out + [sentence[i:i + LONG] for i in range(start, len(sentence), LONG)]


def fingerprint(text: str) -> str:
    """The Merkle fingerprint of ``text``; the empty text has one too."""
    sections, roots = [], []
    for section in text.split("\n\n"):
        paragraphs, nodes = [], []
        for line in section.split("\n"):
            sentences = [[_hash(r) for r in runs(s)] for s in _SENTENCES.findall(line)]
            paragraphs.append("".join(leaf[:LEAF_DIGITS] for leaves in sentences for leaf in leaves))
            nodes.append(_digest([leaves[0] if len(leaves) == 1 else _digest(leaves, 8) for leaves in sentences], 16))
        sections.append(".".join(paragraphs))
        roots.append(_digest(nodes, 16))
    return f"{_digest(roots, 16)}:{'/'.join(sections)}"


def _leaves(print_: str) -> Counter:
    return Counter(part[i:i + LEAF_DIGITS] for part in re.split("[./]", print_.partition(":")[2])
                   for i in range(0, len(part), LEAF_DIGITS))


def likeness(a: str, b: str) -> float:
    """Shared share of two fingerprints' leaves: 1 for equal roots, 0 for nothing in common."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    x, y = _leaves(a), _leaves(b)
    shared = sum((x & y).values())
    return shared / max(1, sum(x.values()) + sum(y.values()) - shared)


def differing_sections(a: str, b: str) -> list[int]:
    """Numbers of the sections in which two fingerprints differ, from 0: where to look for edits."""
    x, y = (p.partition(":")[2].split("/") for p in (a, b))
    return [i for i in range(max(len(x), len(y))) if x[i:i + 1] != y[i:i + 1]]


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` column; a null text counts as empty."""
    @F.pandas_udf("string")
    def prints(column):
        return column.map(lambda t: fingerprint(t or ""))

    return docs.withColumn("fingerprint", prints(F.coalesce(F.col(text).cast("string"), F.lit(""))))


_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                       ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                       ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(batches):
    """Compares each text with the one after it; rows come sorted by part and id."""
    def row(doc, next_text, next_print):
        doc_id, text, own = doc
        cut = len(text) // 4
        edited = text[:len(text) - cut] + next_text[:cut]
        changed = fingerprint(edited)
        return (doc_id, len(text), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
                likeness(own, changed), likeness(own, next_print))

    held, part = None, None
    for batch in batches:
        rows = []
        for p, doc_id, text, follows in zip(*(batch.column(n).to_pylist() for n in ("part", "doc_id", "text", "follows")),
                                            strict=True):
            print_ = fingerprint(text)
            if held is not None and p == part:
                rows.append(row(held, text, print_))
            held, part = None if follows else (doc_id, text, print_), p
        if rows:
            yield record_batch(dict(zip(_COMPARED.names, zip(*rows, strict=True), strict=True)), _COMPARED)


def in_parts(docs: DataFrame, rows: int) -> DataFrame:
    """``docs`` with ``part``: ascending ranges of ``doc_id`` with about ``rows`` rows each, -1 for null ids.

    Rows with equal ids share a range.
    """
    ranges = max(2, -(-docs.count() // rows))
    borders = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], max(10_000, 20 * ranges))).first()[0]
    splits = [-float("inf"), *sorted({float(b) for b in borders or [0]}), float("inf")]
    found = Bucketizer(splits=splits, inputCol="doc_id", outputCol="part", handleInvalid="keep").transform(docs)
    return found.withColumn("part", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("part")).cast("long"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited version, with their likeness.

    The edited version replaces the last quarter of the characters by the beginning of the next
    text in ascending ``doc_id``; the first text follows the last. Null ids come first, rows with
    equal ids are ordered by text, and a single row follows itself. Null texts count as empty.

    The texts are shuffled once: ids are cut into ranges with about equally many rows, and the first text
    of each range is also sent to the range before it, so every text meets the one after it
    without any global window.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = in_parts(docs, ROWS_PER_PART)

    # One row for each range, so small enough to broadcast: its first id and the range before it.
    firsts = docs.groupBy("part").agg(F.min("doc_id").alias("first_id"))
    last = firsts.agg(F.max("part").alias("last"))
    firsts = (firsts.crossJoin(F.broadcast(last))
              .select(F.col("part").alias("_own"), "first_id",
                      F.coalesce(F.lag("part").over(Window.orderBy("part")), "last").alias("before")))
    sent = (docs.join(F.broadcast(firsts), (F.col("part") == F.col("_own")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
            .select("doc_id", "text", F.explode(F.when(F.col("before").isNull(), F.array(F.struct("part", F.lit(False).alias("follows"))))
                    .otherwise(F.array(F.struct("part", F.lit(False).alias("follows")),
                                       F.struct(F.col("before").alias("part"), F.lit(True).alias("follows"))))).alias("to"))
            .select("to.part", "to.follows", "doc_id", "text"))
    return (sent.repartition("part").sortWithinPartitions("part", "follows", "doc_id", "text")
            .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and its edited version; see :func:`compare_with_edits`."""
    return compare_with_edits(read_table(spark, root, "documents"))
