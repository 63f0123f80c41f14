"""Personal data in texts: emails, IP addresses, card and phone numbers.

Rules find the well-formed ones exactly. A character tagger (see :mod:`atelier.llm.tagger`) adds those that
the rules' patterns miss, such as numbers written in another way: it is trained on labelled spans as they
stand and on the same spans written anew (see :mod:`atelier.llm.spellings`). It reads overlapping windows around every digit and @ sign; each of these kinds of data contains one, so
text without them needs no window. Where windows overlap, a character's label comes from the window in
which it stands furthest from the edges, and spans are read off the joined labels.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import tagger
from atelier.llm.batches import in_small_batches, read_table, record_batch, release_memory
from atelier.llm.shingles import mixed
from atelier.llm.spellings import rewritten
from atelier.session import stored

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 48, 24
TRAINING_WINDOWS = 3000        # labelled windows that the tagger learns from, at most
DIGITS = {"email": (0, WINDOW), "ip": (4, 12), "card": (12, 19), "phone": (9, 15)}      # fewest and most in a tagged span
_BATCH_WINDOWS = 1024

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text):
    """Local part, @ and dotted domain. Walks from one @ to the next, so long runs cost no more."""
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def _ips(text):
    """Four dotted numbers up to 255; longer dotted runs are read four at a time."""
    for run in _DOTTED.finditer(text):
        parts, start = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i:i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i:i + 4]):
                yield start, end
            start = end + 1


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _cards(text):
    for m in _DIGITS.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield m.span()


def _phones(text):
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            yield m.span()


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of every well-formed item, by start, then kind; kinds may overlap."""
    if not _SIGNS.search(text):
        return []
    finders = (_emails, _ips, _cards, _phones)
    return sorted(((s, e, k) for k, find in enumerate(finders) for s, e in find(text)), key=lambda x: (x[0], x[2]))


def _windows(text: str) -> list[int]:
    """Starts of the half-overlapping windows that hold a digit or @; every such character lies in two."""
    cells = {m.start() // STRIDE for m in _SIGNS.finditer(text)}
    return sorted({STRIDE * c for k in cells for c in (k - 1, k) if c >= 0})


def _labels(length: int, spans) -> np.ndarray:
    """0 outside; for kind k, 2k + 1 on a span's first character and 2k + 2 on the others."""
    out = np.zeros(length, dtype=np.int64)
    for start, end, kind in reversed(spans):
        out[start:end] = 2 * kind + 2
        out[start] = 2 * kind + 1
    return out


class _Lowest:
    """The ``most`` different windows with the lowest hashes among those added."""

    def __init__(self, most: int):
        self.most, self.parts, self.size, self.limit = most, [], 0, 2 ** 63 - 1

    def add(self, picks: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
        low = picks < self.limit
        self.parts.append((picks[low], x[low], y[low]))
        self.size += int(low.sum())
        if self.size > 4 * self.most:
            self.rows()

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        picks, x, y = (np.concatenate(c) for c in zip(*self.parts, strict=True))
        picks, first = np.unique(picks, return_index=True)
        picks, first = picks[:self.most], first[:self.most]
        self.parts, self.size = [(picks, x[first], y[first])], len(picks)
        if len(picks) == self.most:
            self.limit = int(picks[-1])
        return self.parts[0]


def _cut(values: np.ndarray, start: int, fill: int) -> np.ndarray:
    part = values[start:start + WINDOW]
    return np.concatenate([part, np.full(WINDOW - len(part), fill, dtype=np.int64)])


def _labelled_windows(text: str, spans):
    """Symbols and labels of the windows of ``text``, then of the text with its spans written in other ways."""
    known = spans(text)
    for value, own in [(text, known), rewritten(text, known)] if known else [(text, known)]:
        codes = np.append(tagger.symbols(value), tagger.PADDING).astype(np.uint8)
        truth, starts = np.append(_labels(len(value), own), 0).astype(np.uint8), np.array(_windows(value), dtype=np.int64)
        for at in range(0, len(starts), _BATCH_WINDOWS):
            places = np.minimum(starts[at:at + _BATCH_WINDOWS, None] + np.arange(WINDOW), len(value))
            yield codes[places], truth[places]


def train(docs: DataFrame, most: int = TRAINING_WINDOWS, text: str = "text", spans=rule_spans) -> dict[str, np.ndarray]:
    """Weights of the tagger, learned from at most ``most`` windows of ``docs`` labelled by ``spans``."""
    return tagger.fit(*training_windows(docs, most, text, spans), 2 * len(KINDS) + 1)


def training_windows(docs: DataFrame, most: int = TRAINING_WINDOWS, text: str = "text", spans=rule_spans) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and labels of at most ``most`` different windows, chosen by a seeded hash over all of ``docs``.

    Half of them hold labelled spans, or more or fewer where there are not enough of one sort.
    """
    schema = pa.schema([("labelled", pa.bool_()), ("pick", pa.int64()), ("x", pa.binary()), ("y", pa.binary())])
    factors = np.random.default_rng(5).integers(1, 2 ** 63, 2 * WINDOW, dtype=np.uint64)

    def label(batches):
        release_memory()
        lowest = {False: _Lowest(most), True: _Lowest(most)}
        for batch in batches:
            for value in batch.column("text"):
                for x, y in _labelled_windows(value.as_py(), spans):
                    picks = (mixed(np.concatenate([x, y], axis=1) @ factors) >> np.uint64(1)).astype(np.int64)
                    labelled = y.any(axis=1)
                    for sort, own in lowest.items():
                        own.add(*(c[labelled == sort] for c in (picks, x, y)))
        for sort, own in lowest.items():
            if own.parts:
                picks, x, y = own.rows()
                yield record_batch({"labelled": [sort] * len(picks), "pick": picks, "x": [r.tobytes() for r in x], "y": [r.tobytes() for r in y]}, schema)

    found = stored(in_small_batches(docs).select(F.col(text).cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]"))
                   .mapInArrow(label, "labelled boolean, pick long, x binary, y binary"), "training-windows")
    inside, outside = (found.filter(F.col("labelled") == sort).dropDuplicates(["pick"]).orderBy("pick").limit(most).collect() for sort in (True, False))
    inside = inside[:max(most // 2, most - len(outside))]
    rows = sorted(inside + outside[:most - len(inside)], key=lambda r: r["pick"])
    x, y = (np.frombuffer(b"".join(r[c] for r in rows), dtype=np.uint8).astype(np.int64).reshape(-1, WINDOW) for c in ("x", "y"))
    return x, y


def _tagged(weights, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans that the tagger finds in each text."""
    owners = [(i, start) for i, text in enumerate(texts) for start in _windows(text)]
    codes = {i: tagger.symbols(texts[i]).astype(np.uint8) for i in {i for i, _ in owners}}
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    joined: dict[int, np.ndarray] = {i: np.zeros(len(texts[i]), dtype=np.int8) for i in codes}
    depth = {i: np.zeros(len(texts[i]), dtype=np.int8) for i in codes}
    inside = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.int8)
    for at in range(0, len(owners), _BATCH_WINDOWS):
        part = owners[at:at + _BATCH_WINDOWS]
        labels = tagger.decode(weights, np.stack([_cut(codes[i], start, tagger.PADDING) for i, start in part]))
        for (i, start), own in zip(part, labels, strict=True):
            n = min(WINDOW, len(texts[i]) - start)
            better = inside[:n] > depth[i][start:start + n]
            joined[i][start:start + n][better] = own[:n][better]
            depth[i][start:start + n][better] = inside[:n][better]
    for i, labels in joined.items():
        marked = np.flatnonzero(labels)
        if len(marked):
            kinds = (labels[marked] - 1) // 2
            new = np.concatenate([[True], (np.diff(marked) > 1) | (np.diff(kinds) != 0) | (labels[marked][1:] % 2 == 1)])
            starts = np.flatnonzero(new)
            for s, e in zip(starts, np.append(starts[1:], len(marked)), strict=True):
                found[i].append((int(marked[s]), int(marked[e - 1]) + 1, int(kinds[s])))
    return found


def _plausible(text: str, span) -> bool:
    start, end, kind = span
    part = text[start:end]
    digits, (least, most) = _NOT_DIGIT.sub("", part), DIGITS[KINDS[kind]]
    return least <= len(digits) <= most and (kind != 0 or "@" in part[1:-1]) and (kind != 2 or _luhn(digits))


def _spans(weights, texts: list[str]) -> list[list[dict]]:
    """All spans of each text: those of the rules, and the tagger's where they touch none of these."""
    release_memory()
    rows = []
    for value, guesses in zip(texts, _tagged(weights, texts), strict=True):
        known = rule_spans(value)
        more = [g for g in guesses if _plausible(value, g) and not any(g[0] < e and s < g[1] for s, e, _ in known)]
        rows.append([{"kind": KINDS[k], "start": s, "end": e, "by_rule": ruled}
                     for s, e, k, ruled in sorted([(*x, True) for x in known] + [(*x, False) for x in more],
                                                  key=lambda x: (x[0], x[2]))])
    return rows


def with_spans(docs: DataFrame, weights, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: an array of (kind, start, end, by_rule), in characters, end exclusive.

    Sorted by start, then kind. All spans of the rules are kept; the tagger's are added where they touch
    none of those. A null text has no spans; an existing column of that name is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, by_rule: boolean>>")
    def find(column: pa.Array) -> pa.Array:
        return pa.array(_spans(weights, [t or "" for t in column.to_pylist()]), type=kind)

    return in_small_batches(docs).withColumn("spans", find(F.col(text).cast("string")))


def redact(docs: DataFrame, weights, text: str = "text") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind in angle brackets; null stays null."""
    @F.arrow_udf("string")
    def replace(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        for i, found in enumerate(_spans(weights, [t or "" for t in texts])):
            if found:
                parts, at = [], 0
                for s in found:
                    if s["start"] >= at:
                        parts += [texts[i][at:s["start"]], f"<{s['kind'].upper()}>"]
                    at = max(at, s["end"])
                texts[i] = "".join([*parts, texts[i][at:]])
        return pa.array(texts, type=pa.string())

    return in_small_batches(docs).withColumn(text, replace(F.col(text).cast("string")))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    ruled = F.filter("spans", lambda s: s["by_rule"])
    count = lambda kind: F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_spans(docs, train(docs)).select("doc_id", *map(count, KINDS), F.sha2(line(ruled), 256).alias("base_sha256"),
                                                line(F.col("spans")).alias("spans"))
