"""Removes passages that occur in an earlier document, found by suffix order.

A byte goes when it lies in a run of LENGTH bytes that also starts in a document with a smaller id. A
suffix array orders all positions by the text that follows them; positions with the same next LENGTH
bytes then stand together, and the previous smaller document in that order is the earlier match. The
longest previous factor is only needed up to LENGTH, so positions are sorted by that many bytes, then by
document, which leaves no smaller document behind a position to look for.

No suffix array spans the corpus. Every run of LENGTH bytes contains an anchor, a place chosen by its own
next bytes alone, so equal runs have equal anchors. Only anchors are compared across the corpus; then the
surroundings of those that several texts share are brought together and sorted. Equal texts count once.

Where too many texts share an anchor for one task, such as a common footer, their passages are dealt out
evenly. Each part sends every different run of LENGTH bytes once, by its hash, to where the smallest document
of this run is found, and gets the answer back.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.batches import in_small_batches, read_table, record_batch, release_memory, sized, spans_by_size
from atelier.llm.shingles import mixed
from atelier.session import stored

LENGTH = 50
ANCHOR = 24
REACH = LENGTH - ANCHOR + 1      # anchors among which the smallest is chosen
SLICE_BYTES = 1_000_000
HELD = 1_000_000                 # anchors that a task gathers before it hands them on
SORTED_BYTES = 2_000_000         # text that is sorted at once
CROWD = 50_000                   # anchors in a block whose passages one task still compares
LAST = 2 ** 63 - 1
_TOP = np.uint64(2 ** 64 - 1)


def _sliding(best, values, width):
    """``best`` (a ufunc) of each ``width`` neighbours from a place on; the ends use what there is."""
    done, out = 1, values.copy()
    while done < width:
        step = min(done, width - done)
        out[:-step] = best(out[:-step].copy(), out[step:])
        done += step
    return out


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts like them."""
    return np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)


def anchors(texts: list[bytes]):
    """``(text number, place, hash)`` arrays of the anchors of ``texts``, slice by slice."""
    factors = mixed(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)
    for start, end in spans_by_size([len(t) for t in texts], SLICE_BYTES):
        sizes = np.array([len(t) for t in texts[start:end]])
        data = np.frombuffer(b"".join([*texts[start:end], bytes(LENGTH)]), dtype=np.uint8)
        words, n = _words(data), int(sizes.sum())
        if n < LENGTH:
            continue
        hashes = mixed(words[:n] * factors[0] + words[8:n + 8] * factors[1] + words[16:n + 16] * factors[2])
        borders = np.cumsum(sizes)
        left = np.repeat(borders, sizes) - np.arange(n)
        hashes[left < ANCHOR] = _TOP
        lowest = _sliding(np.minimum, hashes, REACH)
        lowest[left < LENGTH] = 0
        highest = _sliding(np.maximum, lowest[::-1], REACH)[::-1]
        places = np.flatnonzero((hashes == highest) & (left >= ANCHOR))
        owner = np.searchsorted(borders, places, side="right")
        yield owner + start, places - (borders - sizes)[owner], hashes[places]


def _bytes_of(column) -> list[bytes]:
    return [v.as_buffer().to_pybytes() if v.is_valid else b"" for v in column]


def _pack_anchors(buckets: int):
    schema = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("texts", pa.binary())])

    def run(batches):
        release_memory()
        hashes, owners, size, known = [], [], 0, set()

        def packed():
            all_hashes, all_owners = np.concatenate(hashes), np.concatenate(owners)
            bucket = (all_hashes % np.uint64(buckets)).astype(np.int32)
            by = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[by], return_index=True)
            parts = np.split(by, starts[1:])
            return record_batch({"bucket": found, "hashes": [all_hashes[p].tobytes() for p in parts],
                                 "texts": [all_owners[p].tobytes() for p in parts]}, schema)

        for batch in batches:
            ids = batch.column("text_id").to_numpy()
            new = []
            for i, text_id in enumerate(ids.tolist()):
                if text_id not in known:
                    known.add(text_id)
                    new.append(i)
            texts = _bytes_of(batch.column("text").take(pa.array(new, type=pa.int64())))
            for owner, _, own in anchors(texts):
                hashes.append(own)
                owners.append(ids[new][owner])
                size += len(own)
                if size > HELD:
                    yield packed()
                    hashes, owners, size = [], [], 0
        if size:
            yield packed()
    return run


def _shared(table: pa.Table) -> pa.Table:
    """Anchors of one bucket that several texts have, by text and by the smallest of these texts.

    ``places`` counts how often they occur in the text.
    """
    hashes, texts = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in (("hashes", np.uint64), ("texts", np.int64)))
    by = np.lexsort((texts, hashes))
    hashes, texts = hashes[by], texts[by]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    first, last = texts[starts], texts[np.append(starts[1:], len(texts)) - 1]
    own = np.flatnonzero(new | np.concatenate([[True], texts[1:] != texts[:-1]]))
    several = (first != last)[group[own]]
    keep, places = own[several], np.diff(np.append(own, len(texts)))[several]
    hashes, texts, blocks = hashes[keep], texts[keep], first[group[keep]]
    by = np.lexsort((blocks, texts))
    hashes, texts, blocks, places = hashes[by], texts[by], blocks[by], places[by]
    starts = np.flatnonzero(np.concatenate([[True], (texts[1:] != texts[:-1]) | (blocks[1:] != blocks[:-1])])) if len(texts) else np.array([], int)
    return pa.table({"text_id": pa.array(texts[starts], pa.int64()), "block": pa.array(blocks[starts], pa.int64()),
                     "places": pa.array(np.add.reduceat(places, starts) if len(starts) else [], pa.int64()),
                     "hashes": pa.array([h.tobytes() for h in np.split(hashes, starts[1:])] if len(starts) else [], pa.binary())})


_PASSAGE = pa.schema([("block", pa.int64()), ("rank", pa.int64()), ("text_id", pa.int64()), ("start", pa.int64()), ("passage", pa.binary())])


def _passages(batches):
    """Cuts out the surroundings of shared anchors, one passage for neighbours of the same block."""
    release_memory()
    for batch in batches:
        texts, out = _bytes_of(batch.column("text")), {n: [] for n in _PASSAGE.names}
        ranks, ids = batch.column("rank").to_pylist(), batch.column("text_id").to_pylist()
        shared = batch.column("shared")
        for owner, places, hashes in anchors(texts):
            borders = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            for a, b in zip(borders, np.append(borders[1:], len(owner)), strict=True):
                i = int(owner[a])
                rows = shared[i].as_py()
                known = np.concatenate([np.frombuffer(r["hashes"], dtype=np.uint64) for r in rows])
                blocks = np.repeat([r["block"] for r in rows], [len(r["hashes"]) // 8 for r in rows])
                by = np.argsort(known)
                at = np.minimum(np.searchsorted(known[by], hashes[a:b]), len(known) - 1)
                hit = known[by][at] == hashes[a:b]
                own, place = blocks[by][at][hit], places[a:b][hit]
                order = np.lexsort((place, own))
                own, place = own[order], place[order]
                new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (place[1:] - place[:-1] > 2 * LENGTH - ANCHOR)]))
                for s, e in zip(new, np.append(new[1:], len(own)), strict=True):
                    start = max(0, int(place[s]) - (LENGTH - ANCHOR))
                    for n, v in zip(_PASSAGE.names, (int(own[s]), ranks[i], ids[i], start, texts[i][start:int(place[e - 1]) + LENGTH]), strict=True):
                        out[n].append(v)
        yield record_batch(out, _PASSAGE)


def _order(keys: np.ndarray) -> np.ndarray:
    """The places of ``keys``, 64-bit numbers from 0 on, in the order of their values.

    First by the lower half, then by the upper one. Each time the place is part of the sorted number, since numpy
    sorts numbers much faster than it finds their order.
    """
    keys, places = keys.astype(np.uint64, copy=False), np.arange(len(keys), dtype=np.uint64)
    half, bits = np.uint64(32), np.uint64(len(keys).bit_length())
    mask = (np.uint64(1) << bits) - np.uint64(1)

    def placed(part):
        part = (part << bits) | places
        part.sort()
        part &= mask
        return part.astype(np.int64)

    lower = placed(keys & np.uint64(2 ** 32 - 1))
    return lower[placed(keys[lower] >> half)]


def earlier_matches(passages: list[bytes], ranks: np.ndarray) -> np.ndarray:
    """For the joined ``passages``: whether the next LENGTH bytes of a place also start in one of smaller rank."""
    sizes = np.array([len(p) for p in passages])
    data = np.frombuffer(b"".join([*passages, bytes(2 * LENGTH)]), dtype=np.uint8)
    n = int(sizes.sum())

    def order(places, *keys):
        """Ranks of ``places`` by ``keys``, from 1; 0 for those with keys of their own and for all other places."""
        joined = keys[0][places]
        for more in keys[1:]:                            # ranks of up to 2 ** 21 places fit into one number three times
            if len(places) and int(joined.max() + 1) * int(more.max() + 1) > LAST:
                joined = np.unique(joined, return_inverse=True)[1]
            joined = joined * (more.max(initial=0) + 1) + more[places]
        by = _order(joined)
        joined = joined[by]
        again = np.concatenate([[False], joined[1:] == joined[:-1]])[:len(by)]
        several = again | np.append(again[1:], False)[:len(by)]
        ranked = np.zeros(len(keys[0]), dtype=np.int64)
        ranked[places[by[several]]] = np.cumsum(~again[several])
        return ranked

    # By 8 bytes, then by 24, then whole runs; a run with a part of its own matches none and is not sorted any further.
    words = _words(data)
    suffix = order(np.arange(len(words)), words)
    parts = suffix[:-16], suffix[8:-8], suffix[16:]
    suffix = order(np.flatnonzero((parts[0] > 0) & (parts[1] > 0) & (parts[2] > 0)), *parts)
    parts = suffix[:n], suffix[24:n + 24], suffix[LENGTH - 24:n + LENGTH - 24]
    whole = np.repeat(np.cumsum(sizes), sizes) - np.arange(n) >= LENGTH
    suffix = order(np.flatnonzero(whole & (parts[0] > 0) & (parts[1] > 0) & (parts[2] > 0)), *parts)
    matched, places = np.zeros(n, dtype=bool), np.flatnonzero(suffix)
    first = np.full(suffix.max(initial=0) + 1, LAST)
    owner = np.repeat(ranks, sizes)[places]
    np.minimum.at(first, suffix[places], owner)
    matched[places] = owner > first[suffix[places]]
    return matched


def _runs(flags: np.ndarray) -> np.ndarray:
    """``(start, end)`` of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).reshape(-1, 2)


def _covered(matched: np.ndarray) -> np.ndarray:
    """``(start, end)`` of the bytes covered by LENGTH-byte runs that start at true values."""
    runs = _runs(matched)
    runs[:, 1] += LENGTH - 1
    keep = np.concatenate([[True], runs[1:, 0] > runs[:-1, 1]])[:len(runs)]
    return np.stack([runs[keep, 0], runs[np.append(np.flatnonzero(keep)[1:], len(runs)) - 1, 1]], axis=1) if len(runs) else runs


def _removals(batches):
    """Compares the passages of each block, which arrive by block and rank.

    Small blocks are sorted together. A larger one is taken in steps; what a step found to be new is
    carried on. Blocks of more than CROWD anchors do not come here, which bounds what is carried.
    """
    release_memory()
    schema = pa.schema([("text_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    carried: list[tuple[int, bytes]] = []

    def step(rows, more):
        nonlocal carried
        ranks = np.array([r for r, _ in carried] + [r[1] for r in rows], dtype=np.int64)
        texts = [p for _, p in carried] + [r[4] for r in rows]
        matched, at = earlier_matches(texts, ranks), sum(len(p) for _, p in carried)
        out: list[tuple[int, int, int]] = []
        for _, rank, text_id, start, passage in rows:
            own = matched[at:at + len(passage)]
            out += [(text_id, start + int(s), start + int(e)) for s, e in _covered(own)]
            if more:
                new = ~own
                new[max(0, len(own) - LENGTH + 1):] = False
                carried += [(rank, passage[s:e]) for s, e in _covered(new)]
            at += len(passage)
        if not more:
            carried = []
        return record_batch({n: [o[i] for o in out] for i, n in enumerate(schema.names)}, schema)

    held, size, block = [], 0, None
    for batch in batches:
        for row in zip(*(batch.column(n).to_pylist() for n in _PASSAGE.names), strict=True):
            if size > SORTED_BYTES + sum(len(p) for _, p in carried) or (carried and row[0] != block):
                yield step(held, row[0] == block)
                held, size = [], 0
            held.append(row)
            size, block = size + len(row[4]), row[0]
    if held:
        yield step(held, False)


def _window_hashes(passages: list[bytes], ranks) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(place, hash, second hash, rank)`` of each run of LENGTH bytes in the joined ``passages``."""
    sizes = np.array([len(p) for p in passages], dtype=np.int64)
    words, n = _words(np.frombuffer(b"".join([*passages, bytes(LENGTH)]), dtype=np.uint8)), int(sizes.sum())
    places = np.flatnonzero(np.repeat(np.cumsum(sizes), sizes) - np.arange(n) >= LENGTH)
    a, b = np.zeros(n, dtype=np.uint64), np.full(n, _TOP)
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        a, b = mixed(a ^ words[at:at + n]), mixed(b + words[at:at + n])
    return places, a[places], b[places], np.repeat(np.array(ranks, dtype=np.int64), sizes)[places]


def _alike(a: np.ndarray, b: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts equal pairs together, smallest rank first, where each group starts, and each one's group."""
    by = np.lexsort((ranks, b, a))
    new = np.concatenate([[True], (a[by][1:] != a[by][:-1]) | (b[by][1:] != b[by][:-1])])[:len(by)]
    return by, np.flatnonzero(new), np.cumsum(new) - 1


def _split(keys: np.ndarray, **columns: np.ndarray) -> tuple[np.ndarray, dict[str, list[bytes]]]:
    """The different ``keys``, and the values of ``columns`` packed for each."""
    by = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[by], return_index=True)
    return found, {n: [v[p].tobytes() for p in np.split(by, starts[1:])] if len(found) else [] for n, v in columns.items()}


def _unpacked(table: pa.Table, **kinds) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(n).to_pylist()), dtype=kind) for n, kind in kinds.items()]


def _ask(buckets: int):
    """The different runs of a part's passages by bucket, each with the smallest and largest rank that has it."""
    def run(table: pa.Table) -> pa.Table:
        release_memory()
        _, a, b, ranks = _window_hashes(_bytes_of(table.column("passage")), table.column("rank").to_numpy())
        by, starts, _ = _alike(a, b, ranks)
        ends = np.append(starts[1:], len(by))[:len(starts)] - 1
        a, b, least, most = a[by[starts]], b[by[starts]], ranks[by[starts]], ranks[by[ends]]
        found, packed = _split((a % np.uint64(buckets)).astype(np.int64), a=a, b=b, least=least, most=most)
        part = table.column("part")[0].as_py()
        return pa.table({"bucket": pa.array(found, pa.int64()), "part": pa.array([part] * len(found), pa.int64()),
                         **{n: pa.array(v, pa.binary()) for n, v in packed.items()}})
    return run


def _answer(table: pa.Table) -> pa.Table:
    """For each part the runs of one bucket that a smaller document has, with the smallest."""
    release_memory()
    a, b, least, most = _unpacked(table, a=np.uint64, b=np.uint64, least=np.int64, most=np.int64)
    parts = np.repeat(table.column("part").to_numpy(), [len(v.as_buffer()) // 8 for v in table.column("a")])
    by, starts, group = _alike(a, b, least)
    first = least[by[starts]][group]
    later = most[by] > first
    found, packed = _split(parts[by][later], a=a[by][later], b=b[by][later], least=first[later])
    return pa.table({"part": pa.array(found, pa.int64()), **{n: pa.array(v, pa.binary()) for n, v in packed.items()}})


def _removals_of_part(table: pa.Table, answers: pa.Table) -> pa.Table:
    """What goes from a part's passages, given the smallest document of each of their runs."""
    release_memory()
    passages = _bytes_of(table.column("passage"))
    places, a, b, ranks = _window_hashes(passages, table.column("rank").to_numpy())
    known_a, known_b, least = _unpacked(answers, a=np.uint64, b=np.uint64, least=np.int64)
    ranks = np.concatenate([ranks, least])
    by, starts, group = _alike(np.concatenate([a, known_a]), np.concatenate([b, known_b]), ranks)
    later = by[ranks[by] > ranks[by[starts]][group]]
    matched, at = np.zeros(sum(map(len, passages)), dtype=bool), 0
    matched[places[later[later < len(places)]]] = True
    out: list[tuple[int, int, int]] = []
    for text_id, start, passage in zip(table.column("text_id").to_pylist(), table.column("start").to_pylist(), passages, strict=True):
        out += [(text_id, start + int(s), start + int(e)) for s, e in _covered(matched[at:at + len(passage)])]
        at += len(passage)
    return pa.table({n: pa.array([o[i] for o in out], pa.int64()) for i, n in enumerate(("text_id", "start", "end"))})


def _crowded_removals(passages: DataFrame) -> DataFrame:
    """What goes from ``passages``, however many share a run; see the module's description."""
    passages = stored(passages.drop("block"), "crowded-passages")
    parts = 1 + (passages.agg(F.sum(F.octet_length("passage"))).first()[0] or 0) // SORTED_BYTES
    passages = passages.withColumn("part", F.pmod(F.xxhash64("text_id", "start"), F.lit(parts)))
    answers = (passages.groupBy("part").applyInArrow(_ask(parts), "bucket long, part long, a binary, b binary, least binary, most binary")
               .groupBy("bucket").applyInArrow(_answer, "part long, a binary, b binary, least binary"))
    return passages.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(_removals_of_part, "text_id long, start long, end long")


def _cut_out(batches):
    release_memory()
    schema = pa.schema([("rank", pa.int64()), ("text_id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept", pa.binary())])
    for batch in batches:
        out = {n: [] for n in schema.names}
        for rank, text_id, text, spans in zip(batch.column("rank").to_pylist(), batch.column("text_id").to_pylist(), _bytes_of(batch.column("text")),
                                              batch.column("spans").to_pylist(), strict=True):
            parts, at, runs = [], 0, 0
            for s in spans:          # sorted by start
                if s["start"] > at or not runs:
                    parts.append(text[at:s["start"]])
                    runs += 1
                at = max(at, s["end"])
            kept = b"".join([*parts, text[at:]])
            for n, v in zip(schema.names, (rank, text_id, len(text) - len(kept), runs, sha256(kept).hexdigest(), kept), strict=True):
                out[n].append(v)
        yield record_batch(out, schema)


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """What is left of each row of ``docs`` (``doc_id``, ``text``) without passages of earlier documents.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, and ``kept``, the remaining bytes where
    something but not all was removed (else null). Texts are UTF-8 bytes, null ones empty. Documents with
    equal ids remove nothing from each other; null ids come after all others. Passages around more than
    ``crowd`` shared anchors are spread over tasks, with the same result.
    """
    docs = (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
            .withColumns({"text_id": F.xxhash64("text"), "rank": F.coalesce("doc_id", F.lit(LAST))}))
    texts = stored(docs.select("doc_id", "rank", "text_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), "texts")
    firsts = stored(texts.groupBy("text_id").agg(F.min("rank").alias("rank")), "first-texts")

    buckets = 1 + (texts.agg(F.sum("n_bytes")).first()[0] or 0) // 20_000_000
    shared = stored(docs.filter(F.octet_length("text") >= LENGTH).select("text_id", "text").mapInArrow(_pack_anchors(buckets), "bucket int, hashes binary, texts binary")
                    .groupBy("bucket").applyInArrow(_shared, "text_id long, block long, places long, hashes binary"), "shared")
    crowded = stored(shared.groupBy("block").agg(F.sum("places").alias("places")).filter(F.col("places") > crowd).select("block"), "crowded-blocks")

    def passages(shared):
        known = stored(shared.select("text_id").distinct().join(firsts, "text_id"), "sharing-texts")
        return (docs.select("text_id", "rank", "text").join(sized(known), ["text_id", "rank"], "left_semi")
                .join(shared.groupBy("text_id").agg(F.collect_list(F.struct("block", "hashes")).alias("shared")), "text_id")
                .mapInArrow(_passages, "block long, rank long, text_id long, start long, passage binary"))

    removed = (passages(shared.join(F.broadcast(crowded), "block", "left_anti")).repartition("block").sortWithinPartitions("block", "rank")
               .mapInArrow(_removals, "text_id long, start long, end long"))
    if not crowded.isEmpty():
        together = shared.join(F.broadcast(crowded), "block", "left_semi").withColumn("block", F.lit(0).cast("long"))
        removed = removed.union(_crowded_removals(passages(together)))
    spans = stored(removed.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "spans")
    changed = stored(spans.select("text_id").join(firsts, "text_id"), "changed-texts")
    cut = (docs.select("text_id", "rank", "text").join(sized(changed), ["text_id", "rank"], "left_semi").join(spans, "text_id")
           .mapInArrow(_cut_out, "rank long, text_id long, n_removed long, n_spans long, kept_sha256 string, kept binary")
           .dropDuplicates(["text_id", "rank"]))

    copy = (F.col("rank") > F.col("first")) & (F.col("n_bytes") >= LENGTH)
    return (texts.join(firsts.withColumnRenamed("rank", "first"), "text_id").join(cut, ["text_id", "rank"], "left")
            .select("doc_id", "n_bytes", F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(copy, F.lit(sha256(b"").hexdigest())).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"), "kept"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier one has."""
    return remove_repeats(read_table(spark, root, "documents")).drop("kept")
