"""Licence and copyright notices in texts, found by voting on diagonals.

Every run of k words of a text is looked up among the runs of the known notices. A match of word
``i`` of the text with word ``j`` of a notice votes for the diagonal ``i - j``, the place where the
notice would begin. Runs of one notice vote for one diagonal; inserted or missing words move later
votes to a neighbouring one, so neighbouring diagonals are merged before a span is accepted.

Everything is built from DataFrame functions. The notices are a short, given list and are broadcast;
a text is only shuffled as the few votes it casts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.batches import read_table

# Phrases reported at every place where their words stand next to each other: (label, phrase).
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

# Longer notices, accepted where at least NOTICE_COVER of their word runs are found: (label, wording).
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
NOTICE_COVER = 0.75
RUN_WORDS = 3
SLACK = 3             # words by which neighbouring diagonals of one notice may differ
MAX_NOTICE_WORDS = 100_000

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"      # of lower-cased text


def _runs_of(phrases, notices):
    """``(notice, place, size, run)`` of every word run of the known notices, and the notices' table."""
    runs, known = [], []
    for number, (label, wording) in enumerate([*phrases, *notices]):
        words = wording.split()
        size = min(RUN_WORDS, len(words))
        known.append((number, label, number < len(phrases), len(words), len(words) - size + 1))
        runs += [(number, i, size, " ".join(words[i:i + size])) for i in range(len(words) - size + 1)]
    if sum(k[3] for k in known) > MAX_NOTICE_WORDS:
        raise ValueError(f"the notices hold more than {MAX_NOTICE_WORDS} words, too many to broadcast")
    return runs, known


def _key(size, sizes, word):
    """Hash of a run of ``size`` words; ``word`` gives its i-th word."""
    key = F.lit(0).cast("long")
    for k in sizes:
        key = F.when(size == k, F.xxhash64(*(word(i) for i in range(k)))).otherwise(key)
    return key


def scan(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Notices found in each text, one row for each row of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``spans``, an array of (first, last, label, exact, score) in words from 0, where
    ``exact`` marks phrases and ``score`` is the share of the notice's runs that were found.
    A null text counts as empty; repeated rows are each returned; other columns are ignored.
    """
    spark = docs.sparkSession
    runs, known = _runs_of(phrases, notices)
    sizes = sorted({r[2] for r in runs})
    # A text's own row: place -1 finds this entry, so texts without any notice stay in the result.
    runs = spark.createDataFrame([*runs, (-1, 0, 0, "")], "notice int, place int, size int, run string")
    runs = runs.withColumn("key", _key(F.col("size"), sizes, lambda i: F.get(F.split("run", " "), F.lit(i))))
    known = spark.createDataFrame(known, "notice int, label string, exact boolean, n_own int, n_runs int")

    # Splitting leaves an empty string before a leading and after a trailing separator.
    words = F.split(F.lower("text"), BETWEEN_WORDS)
    # Never null: a null check on it would be pushed below and split the text once more.
    blank = lambda i: F.coalesce((F.element_at("words", i) == "").cast("int"), F.lit(0))
    texts = (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .select("doc_id", F.xxhash64("text").alias("text_key"), words.alias("words"))
             .withColumn("start", blank(1))
             .withColumn("n_words", F.size("words") - F.when(F.size("words") > 1, F.col("start") + blank(-1)).otherwise(F.col("start"))))
    word = lambda i: F.get("words", F.col("start") + F.col("at") + i)
    size = F.lit(sizes[-1])
    for i, k in enumerate(sizes[:-1]):
        size = F.when(F.col("step") % len(sizes) == i, F.lit(k)).otherwise(size)
    own_run = F.concat_ws(" ", *(F.when(F.col("size") > i, word(i)) for i in range(sizes[-1])))
    votes = (texts
             .select("doc_id", "text_key", "n_words", "words", "start",
                     F.explode(F.sequence(F.lit(-1), F.col("n_words") * len(sizes) - 1)).alias("step"))
             .withColumns({"at": F.when(F.col("step") < 0, -1).otherwise(F.expr(f"int(step div {len(sizes)})")),
                           "own_size": F.when(F.col("step") < 0, 0).otherwise(size)})
             .filter(F.col("at") + F.col("own_size") <= F.col("n_words"))
             .join(F.broadcast(runs), _key(F.col("own_size"), sizes, word) == F.col("key"))
             # Equal hashes are checked on the words themselves, for the few runs that have one.
             .filter((F.col("size") == 0) | (own_run == F.col("run")))
             .groupBy("doc_id", "text_key", "n_words", "notice", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.min("at").alias("first"),
                  F.max(F.col("at") + F.col("size") - 1).alias("last")))

    text = Window.partitionBy("doc_id", "text_key")
    line = Window.partitionBy("doc_id", "text_key", "notice").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(line) > SLACK)
    merged = (votes.withColumn("copies", F.max(F.when(F.col("notice") < 0, F.col("votes"))).over(text))
              .join(F.broadcast(known), "notice", "left")
              .withColumn("group", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(line))
              .groupBy("doc_id", "text_key", "n_words", "copies", "notice", "group", "label", "exact", "n_runs")
              .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("score", F.least(F.lit(1.0), F.col("votes") / F.col("copies") / F.col("n_runs"))))
    accepted = (F.col("notice") >= 0) & (F.col("score") >= F.when(F.col("exact"), F.lit(1.0)).otherwise(F.lit(NOTICE_COVER)))
    return (merged.groupBy("doc_id", "text_key", "n_words", "copies")
            .agg(F.sort_array(F.collect_list(F.when(accepted, F.struct("first", "last", "label", "exact", "score")))).alias("spans"))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "spans",
                    F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .drop("copy"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Notices of every document: counted places of the fixed phrases, and the labels of all notices."""
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["first"].cast("long"))
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return scan(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(exact).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))
