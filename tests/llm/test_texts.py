"""Text operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

import gzip
import os
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from atelier.llm import language, licences, merkle, mixing, packing, personal_data, repeats, warc
from atelier.llm.nearest import nearest
from atelier.llm.spellings import rewritten
from atelier.session import scratch_root

SCHEMA = "doc_id long, text string"


def _without_repeats(texts):
    rank = lambda i: 2 ** 63 if i is None else i
    first = {}
    for i, text in texts:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first[data[at:at + 50]] = min(rank(i), first.get(data[at:at + 50], 2 ** 64))
    expected = []
    for i, text in texts:
        data = (text or "").encode()
        gone = {at + k for at in range(len(data) - 49) if first[data[at:at + 50]] < rank(i) for k in range(50)}
        kept = bytes(b for at, b in enumerate(data) if at not in gone)
        expected.append((i, len(data), len(gone), sum(at - 1 not in gone for at in gone), sha256(kept).hexdigest()))
    return sorted(expected, key=str)


def test_repeats_equal_brute_force(spark):
    shared = "a passage of more than fifty bytes that several documents share, with ünïcode."
    texts = [(3, f"start {shared} end"), (1, f"{shared}{shared}"), (7, shared[:49]), (None, shared), (2, None), (9, "x" * 200), (4, "x" * 120),
             (5, "another text without any copy"), (3, f"start {shared} end")]
    docs = spark.createDataFrame(texts, SCHEMA)
    for crowd in (repeats.CROWD, 0):
        found = [tuple(r) for r in repeats.remove_repeats(docs, crowd).drop("kept").collect()]
        assert sorted(found, key=str) == _without_repeats(texts)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_a_common_line_is_compared_in_parts(spark, monkeypatch):
    line = "This line stands at the end of every document of the collection, whatever it is about."
    own = lambda i: sha256(str(i).encode()).hexdigest() * 2
    texts = [(i, own(i) + line + own(-i)) for i in range(1, 401)]
    monkeypatch.setattr(repeats, "SORTED_BYTES", 10_000)
    found = [tuple(r) for r in repeats.remove_repeats(spark.createDataFrame(texts, SCHEMA), crowd=1000).drop("kept").collect()]
    assert sorted(found, key=str) == _without_repeats(texts)


def test_half_by_half_order_equals_a_stable_sort():
    random = np.random.default_rng(3)
    for n in (0, 1, 2, 5000):
        keys = np.concatenate([random.integers(0, 2 ** 64, n, dtype=np.uint64), random.integers(0, 9, n, dtype=np.uint64) << np.uint64(32)])
        assert repeats._order(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def test_earlier_matches_of_repetitive_passages_equal_brute_force():
    random = np.random.default_rng(7)
    for _ in range(40):
        passages = [bytes(random.choice([0, 97, 98], int(random.integers(0, 130))).astype(np.uint8)) + b"abcab" * int(random.integers(0, 25)) for _ in range(6)]
        ranks = random.integers(0, 4, len(passages))
        first = {}
        for rank, passage in zip(ranks, passages, strict=True):
            for at in range(len(passage) - 49):
                first[passage[at:at + 50]] = min(rank, first.get(passage[at:at + 50], rank))
        expected = [at + 50 <= len(p) and first[p[at:at + 50]] < rank for rank, p in zip(ranks, passages, strict=True) for at in range(len(p))]
        assert repeats.earlier_matches(passages, ranks).tolist() == expected


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    known = language.train(docs.filter(~language.held_out()))
    found = language.predict(docs.filter(language.held_out()), known)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language.predict(spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], SCHEMA), known)
    assert {tuple(r)[2:] for r in odd.collect()} == {("und", 0.0)}


def test_texts_are_read_once_when_languages_are_filtered(spark):
    found = language.predict(spark.createDataFrame([(1, "a short note")], SCHEMA), {"en": [1.0] * language.DIMENSIONS})
    plan = found.filter(F.col("lang_pred") != language.UNDETERMINED)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_short_texts_keep_their_language(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).filter("lang IS NOT NULL AND text RLIKE '[a-z]{3}'")
    short = docs.filter(language.held_out()).withColumn("text", F.substring("text", 1, 40))
    found = language.predict(short, language.train(docs.filter(~language.held_out())))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "ein Haus und ein Hund", "de", "x"), (1, "ein Haus und ein Hund", "de", "x"), (2, "a house and a dog", "en", "y")],
                                 "doc_id long, text string, lang string, score string")
    known = language.train(docs)
    long = spark.createDataFrame([(3, "und ein Hund " * 100_000)], SCHEMA)
    assert [r["lang_pred"] for r in language.predict(docs, known).orderBy("doc_id").collect()] == ["de", "de", "en"]
    assert language.predict(long, known).first()["lang_pred"] == "de"
    assert language.predict(docs.limit(0), known).count() == 0 and language.train(docs.limit(0)) == {}
    assert {r["lang_pred"] for r in language.predict(docs, {}).collect()} == {"und"}


def test_fingerprints_follow_the_next_document(spark):
    texts = {1: "One. Two.\nThree. Four. Five. Six.", 4: "", 6: None, 8: "One. Two.\nThree. Four. Five. Six.", 9: "Éa." * 40}
    rows = {r["doc_id"]: r for r in merkle.compare_with_edits(spark.createDataFrame(list(texts.items()), SCHEMA)).collect()}
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        own, next_ = texts[i] or "", texts[after] or ""
        edited = own[:len(own) - len(own) // 4] + next_[:len(own) // 4]
        assert rows[i]["edited_sha256"] == sha256(edited.encode()).hexdigest()
    assert rows[1]["fingerprint"] == rows[8]["fingerprint"] and rows[4]["near_next"] == 1.0
    assert merkle.differing_sections(merkle.fingerprint("a\n\nb\n\nc"), merkle.fingerprint("a\n\nx\n\nc")) == [1]


def test_parts_hold_equally_many_rows_whatever_the_ids(spark):
    ids = [*range(100), *range(1000, 100_000, 1000), 10 ** 15, None]
    parts = merkle.in_parts(spark.createDataFrame([(i, "") for i in ids], SCHEMA), 20).groupBy("part").count().collect()
    assert len(parts) >= 10 and max(r["count"] for r in parts) <= 25


def test_edits_are_found_in_texts_without_full_stops():
    words = [f"w{i * i % 9973}" for i in range(4000)]
    text = " ".join(words)
    for edited in (text[:len(text) * 3 // 4] + "x" * (len(text) // 4), "new start " + text, text[:9000] + text[9100:]):
        assert merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(edited)) > 0.5
    assert merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(" ".join(w[::-1] for w in words))) < 0.05
    for odd in (text, "a" * 5000, "字" * 300, "x" * 256):
        assert "".join(merkle.runs(odd)) == odd and max(map(len, merkle.runs(odd))) <= merkle.LONG


def test_packing_is_gapless_and_full(spark):
    text = "word " * 3000
    docs = spark.createDataFrame([(i, text[:i * 97 % 15000]) for i in range(150)] + [(7, None), (7, None)], SCHEMA)
    rows = packing.pack(packing.pieces(docs, os.environ["TOKENIZER_DIR"])).collect()
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and sum(own[-1]) <= 2048
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False))
    assert len(places) <= 1.05 * sum(r["length"] for r in rows) / 2048 + 1


def test_packing_keeps_every_capacity():
    placed = packing.plan({600: 10, 300: 20, 10: 500}, (2048, 8, 800_000))
    bins = defaultdict(lambda: [0, 0, 0])
    for length, first, last, sequence, _ in placed:
        for i in range(last - first + 1):
            bins[sequence + i] = [a + b for a, b in zip(bins[sequence + i], (length, 1, length ** 2), strict=True)]
    assert all(t <= 2048 and n <= 8 and cost <= 800_000 for t, n, cost in bins.values())
    assert sum(n for _, n, _ in bins.values()) == 530


def test_ids_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("Hello  world\n\n it's 12.5 €", "", "naïve <|endoftext|> end", " \t x"):
        assert packing.encoder(folder).encode(text, allowed_special="all") == slow.encode(text, add_special_tokens=False).ids


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 1000), (None, "w", 50)], "d string, s string, tokens long")
    weights = {("a",): 1, ("b",): 1, (None,): 0, ("a", "x"): 1, ("a", "y"): 1}
    found = {r["s"]: round(r["budget"], 6) for r in mixing.budgets(leaves, ["d", "s"], 1000 / 2150, 1, weights).collect()}
    assert found == {"x": 100, "y": 400, "z": 500, "w": 0}


def test_what_leaves_without_weight_leave_goes_to_relatives(spark):
    leaves = spark.createDataFrame([("a", "x", 1000), ("a", "y", 50), ("b", "z", 1000)], "d string, s string, tokens long")
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 0, ("a", "y"): 1}
    found = {r["s"]: round(r["budget"], 6) for r in mixing.budgets(leaves, ["d", "s"], 1050 / 2050, 1, weights).collect()}
    assert found == {"x": 0, "y": 50, "z": 1000}


def test_a_budget_ends_within_a_document(spark):
    sizes = [("a", 1, 40_000)] + [("a", i, 400) for i in range(2, 42)] + [("b", 50, 4000)]
    docs = spark.createDataFrame([(s, i, "x" * n) for s, i, n in sizes], "source string, doc_id long, text string")
    for seed in range(3):
        rows = mixing.mix(docs, {"source": F.col("source")}, share=0.5, temperature=1.0, seed=seed).collect()
        for source, budget in (("a", 7000), ("b", 500)):
            drawn = [len(r["text"]) // 4 for r in rows if r["source"] == source]
            assert sum(drawn) >= budget > sum(drawn) - max(drawn)


def test_equal_weights_leave_nothing_out(spark):
    docs = spark.createDataFrame([(s, i, "x" * (40 * i)) for s in "ab" for i in range(1, 30)], "source string, doc_id long, text string")
    rows = mixing.mix(docs, {"source": F.col("source")}).collect()
    assert sorted((r["source"], r["doc_id"], r["epoch"]) for r in rows) == [(s, i, 0) for s in "ab" for i in range(1, 30)]


# Made-up personal data for the test.
@pytest.mark.parametrize("text, kinds", [
    ("mail me at jo.doe@mail.example.com.", ["email"]), ("a@b", []), ("1.2.3.4.5.6.7.8 and 1.2.3", ["ip", "ip"]), ("999.1.1.1", []),
    ("4111 1111 1111 1111", ["card"]), ("4111 1111 1111 1112", []), ("call +1 (743) 555-3824 now", ["phone"]), ("9" * 50_000, []), ("a" * 50_000 + "@", [])])
def test_rules_for_personal_data(text, kinds):
    assert [personal_data.KINDS[k] for _, _, k in personal_data.rule_spans(text)] == kinds


def test_training_windows_come_from_all_documents(spark):
    # Made-up numbers and addresses.
    numbers = " ".join(f"item {i} of the long list costs {i * 7}" for i in range(3000))
    docs = spark.createDataFrame([(0, numbers)] + [(i, f"write to person{i}@mail.example.com") for i in range(1, 200)], SCHEMA).coalesce(1)
    x, y = personal_data.training_windows(docs, 200)
    assert len(x) == 200 and y.any(axis=1).sum() == 100


def test_tagger_finds_what_the_rules_miss(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).select("doc_id", "text")
    kept = docs.filter("doc_id % 5 = 0 AND text RLIKE '[0-9@]'")
    weights = personal_data.train(docs.filter("doc_id % 5 > 0"))
    alarms = personal_data.with_spans(kept, weights).select(F.explode("spans").alias("s")).filter("NOT s.by_rule").count()
    anew = [(r["doc_id"], *rewritten(r["text"], known)) for r in kept.collect() if (known := personal_data.rule_spans(r["text"]))]
    found = {r["doc_id"]: r["spans"] for r in personal_data.with_spans(spark.createDataFrame([a[:2] for a in anew], SCHEMA), weights).collect()}
    hits = [any(s["kind"] == personal_data.KINDS[k] and s["start"] < end and start < s["end"] for s in found[i])
            for i, text, spans in anew for start, end, k in spans
            if not any(a < end and start < b for a, b, _ in personal_data.rule_spans(text))]
    assert len(hits) > 50 and np.mean(hits) >= 0.9
    assert alarms <= 0.01 * kept.count()


def test_personal_data_of_odd_tables(spark):
    # Made-up address.
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "jo@mail.example.com", "z"), (3, "jo@mail.example.com", "z")], "doc_id long, text string, spans string")
    weights = personal_data.train(docs)
    assert [len(r["spans"]) for r in personal_data.with_spans(docs, weights).orderBy("doc_id").collect()] == [0, 0, 1, 1]
    assert [tuple(r) for r in personal_data.redact(docs, weights).orderBy("doc_id").collect()] == [(1, None, "x"), (2, "", "y"), (3, "<EMAIL>", "z"), (3, "<EMAIL>", "z")]
    assert personal_data.with_spans(docs.limit(0), personal_data.train(docs.limit(0))).count() == 0


def test_licence_places(spark):
    docs = spark.createDataFrame([(1, "CC-BY, cc by! All rights  reserved"), (2, None), (2, None), (3, "released under the new MIT license")], SCHEMA)
    found = sorted(licences.scan(docs).collect(), key=lambda r: r["doc_id"])
    assert [(s["label"], s["first"]) for s in found[0]["spans"]] == [("cc-by", 0), ("cc-by", 2), ("reserved", 4)]
    assert [r["n_words"] for r in found] == [7, 0, 0, 6]


def test_archives_give_back_every_page(spark):
    page = "<p>é</p>" * 40
    pages = spark.createDataFrame([(5, "http://a/ b", page), (2, None, page), (3, "c", None), (4, "d", "short"), (6, "d", "short")], "page_id long, url string, html string")
    path = scratch_root(spark, "warc-test")
    warc.write_warc(pages, path)
    found = {r["record_id"]: r for r in warc.read_warc(spark, path).collect()}
    assert bytes(found["<urn:page:2>"]["payload"]).decode() == page and found["<urn:page:5>"]["refers_to"] == "<urn:page:2>"
    assert [found[f"<urn:page:{i}>"]["payload_bytes"] for i in (5, 3, 4, 6)] == [len(page.encode()), 0, 5, 5]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").collect()
    assert sum(gzip.decompress(bytes(r[0])).count(b"WARC/1.1\r\n") for r in files) == 5
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.records(bytes(files[0][0])[:-9]))


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest(table, table.filter("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    valid = dict(vectors[:340])
    hits = [len(set(own) & set(sorted((i for i in valid if i != q), key=lambda i: (-np.dot(valid[i], valid[q]), i))[:10])) for q, own in found.items()]
    assert len(found) == 7 and sum(hits) >= 0.9 * 70


def _recall(table, vectors, k=20):
    matrix, found = np.array(vectors), defaultdict(set)
    for r in nearest(table, table.filter("vec_id % 50 = 0"), k).collect():
        found[r["query_id"]].add(r["vec_id"])
    best = {q: [int(i) for i in np.argsort(-(matrix @ matrix[q])) if i != q][:k] for q in range(0, len(vectors), 50)}
    return np.mean([len(found[q] & set(own)) / k for q, own in best.items()])


@pytest.mark.parametrize("longest", [1, 1e5])
def test_neighbours_of_random_vectors_of_uneven_length(spark, longest):
    vectors = np.random.default_rng(4).normal(size=(4000, 64))
    vectors[77] *= longest
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert _recall(table, vectors) >= 0.95


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1e-200, 0.0]), (1, [1e150, 1.0]), (2, [-3.0, 1.0]), (2, [-3.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest(table, table.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 2)]
    assert nearest(table.limit(0), table).count() == 0 and nearest(table, table.limit(0)).count() == 0


def test_every_archive_member_ends_where_the_next_begins(spark):
    pages = spark.createDataFrame([(1, "a", "x" * 2 ** 24), (2, "b", "after a long page"), (2, "b", "after a long page")], "page_id long, url string, html string")
    path = scratch_root(spark, "warc-long")
    warc.write_warc(pages.coalesce(1), path)
    (content,), = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").collect()
    rest, found = bytes(content), 0
    while rest:          # strict: no padding is skipped
        member = zlib.decompressobj(31)
        found += member.decompress(rest).startswith(b"WARC/")
        rest = member.unused_data
    assert found == 3 and warc.read_warc(spark, path).count() == 3
