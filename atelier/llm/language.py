"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is bound into one
vector by multiplying its letters' vectors, each rotated by its place in the trigram. A text
is the sum (bundle) of its trigram vectors, a language the sum over its training texts, and a
text gets the language whose prototype has the largest cosine with it.
"""

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.batches import in_small_batches, read_table, spans_by_size

DIMENSIONS = 1024
SYMBOLS = 40          # blank, a-z, and 13 classes into which all other letters are hashed
SLICE_CHARS = 250_000
BLOCK_TRIGRAMS = 4096  # different ones whose vectors are held at a time
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """Symbol of each code point: 0 for anything but letters; case is ignored."""
    table = np.zeros(0x110000, dtype=np.uint8)
    for c in range(0x110000):
        ch = chr(c)
        if ch.isalpha():
            low = ord(ch.lower()[0])
            table[c] = low - 96 if 97 <= low <= 122 else 27 + (low * 2654435761 >> 7) % 13
    return table


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the first two letters of a trigram, bound to each other, and of the third one."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), size=(SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None] * second[None]).reshape(-1, DIMENSIONS), letters


def _trigrams(texts) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, trigram number)`` of every letter trigram, words padded with a blank."""
    joined = " " + "  ".join(texts) + "  "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in texts])
    owner = np.concatenate([owner[:1], owner])[:len(codes)]
    symbols = _symbol_of()[codes].astype(np.int32)
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    symbols, owner = symbols[keep], owner[keep]
    grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    inside = symbols[1:-1] != 0
    return owner[1:-1][inside], grams[inside]


def _text_vectors(texts) -> np.ndarray:
    """The bundle of each text; a zero vector for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    owner, grams = _trigrams(texts)
    if not len(grams):
        return out
    pairs, letters = _letter_vectors()
    keys = np.sort(owner.astype(np.int64) * SYMBOLS ** 3 + grams)
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(new, len(keys))).astype(np.float32)
    owner, grams = np.divmod(keys[new], SYMBOLS ** 3)
    for text, start, end in zip(*_runs(owner), strict=True):
        for at in range(start, end, BLOCK_TRIGRAMS):
            part = slice(at, min(at + BLOCK_TRIGRAMS, end))
            before, last = np.divmod(grams[part], SYMBOLS)
            out[text] += counts[part] @ (pairs[before] * letters[last])
    return out


def _runs(values: np.ndarray):
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], starts, np.append(starts[1:], len(values))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """Prototype vector of each language, learned from every row of ``labelled``.

    Each task adds up the trigram counts of its texts by language and sends one vector for
    each language, so the result's size depends on the number of languages only. Rows with a
    null text or language teach nothing.
    """
    def bundles(frames):
        (pairs, letters), sums = _letter_vectors(), {}
        for frame in frames:
            frame = frame.sort_values("lang")
            texts, langs = frame["text"].tolist(), frame["lang"].to_numpy()
            for start, end in spans_by_size([len(t) for t in texts], SLICE_CHARS):
                owner, grams = _trigrams(texts[start:end])
                for name in pd.unique(langs[start:end]):
                    own = (langs[start:end] == name)[owner]
                    sums[name] = sums.get(name, 0) + np.bincount(grams[own], minlength=SYMBOLS ** 3)
        for name, counts in sums.items():
            vector = ((counts.reshape(-1, SYMBOLS) @ letters.astype(np.float64)) * pairs).sum(axis=0)
            yield pd.DataFrame({"lang": name, "place": np.arange(DIMENSIONS), "value": vector})

    rows = (in_small_batches(labelled).select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
            .dropna().mapInPandas(bundles, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
            .collect())
    return {r["lang"]: [x["value"] for x in r["vector"]] for r in sorted(rows, key=lambda r: r["lang"])}


def predict(docs: DataFrame, prototypes: dict[str, list[float]], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's prototype (0 to 1).

    A null text, a text without letters, or an empty set of prototypes gives ``und`` and 0.
    Ties go to the language that sorts first. Columns of these two names are replaced.
    """
    names = np.array([*prototypes, UNDETERMINED], dtype=object)
    matrix = np.array([prototypes[n] for n in prototypes], dtype=np.float32).reshape(-1, DIMENSIONS)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf("lang_pred string, score double")
    def guess(column: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in column]
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for start, end in spans_by_size([len(t) for t in texts], SLICE_CHARS):
            vectors = _text_vectors(texts[start:end])
            norms = np.linalg.norm(vectors, axis=1)
            if len(matrix):
                cosines = vectors @ matrix.T / np.maximum(norms, 1e-9)[:, None]
                best[start:end] = np.where(norms > 0, cosines.argmax(axis=1), len(names) - 1)
                score[start:end] = np.where(norms > 0, np.clip(cosines.max(axis=1), 0, 1), 0)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    # Spark repeats a deterministic function wherever its result is filtered, here for each text once more.
    guess = guess.asNondeterministic()
    return (in_small_batches(docs).withColumn("_guess", guess(F.col(text).cast("string")))
            .withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")})
            .drop("_guess"))


def held_out(doc_id="doc_id"):
    """True for the quarter of documents kept out of training; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    prototypes = train(docs.filter(~held_out()))
    return (predict(docs.select("doc_id", "text", held_out().alias("held_out")), prototypes)
            .select("doc_id", "held_out", "lang_pred", "score"))
