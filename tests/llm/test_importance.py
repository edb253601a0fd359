"""The importance draw against a plain computation, on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchgate.llm import importance
from batchgate.llm.tables import ranked

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_draw(docs, target, count):
    bucket = lambda run: zlib.crc32(run.encode()) % count
    own, wanted = Counter(), Counter()
    for tally, texts in ((own, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            tally.update(map(bucket, runs(text)[1]))
    big, small = own.total() + count, wanted.total() + count
    out, scores = {}, []
    for doc_id, text in docs:
        words, found = runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * big / ((own[b] + 1) * small))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[doc_id] = [len(found), weight, score, None]
        if len(words) >= 20:
            scores.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(scores)[: len(scores) * 25 // 100], 1):
        out[doc_id][3] = rank
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["river", "Stone", "über", "it's", "ÄRGER", "x1", "naïve", "日本", "go", "MOSS", "a\x00b", "{z}", "7"]
    made = [" ".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(300)]
    return list(enumerate([*made, None, "", " \t", "word " * 3000, "ß" * 5000]))


@pytest.mark.parametrize("piece", [1 << 20, 40])
def test_draw_equals_a_plain_computation(spark, texts, piece, monkeypatch):
    monkeypatch.setattr(importance.pieces, "__defaults__", (piece,))
    target = ["The river STONE over moss", None, "go go river", ""]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5).withColumn("rank", F.lit("own"))
    found = importance.importance(docs, spark.createDataFrame([(t,) for t in target], "text string"), count=500).collect()
    assert {r.doc_id: list(r[1:]) for r in found} == plain_draw(texts, target, 500) and len(found) == len(texts)


def test_runs_cross_the_pieces_of_a_long_text():
    text = "Über den Fluss, x1 und weiter " * 50
    whole, cut = importance.Buckets().of(text), importance.Buckets()
    carried = [cut._runs([b"a", b"b", b"c"], 0).tolist(), cut._runs([b"a", b"b"], 0).tolist() + cut._runs([b"b", b"c"], 1).tolist()]
    assert sorted(carried[0]) == sorted(carried[1]) and whole[0] == 300 and len(whole[1]) == 599
    assert "".join(importance.pieces(text, 7)) == text


def test_drawn_documents_keep_their_columns_and_look_like_the_target(spark):
    rng = random.Random(2)
    like, other = "stone moss river bank".split(), "price share market fund".split()
    made = [(i, " ".join(rng.choices(like if i % 4 == 0 else other, k=50)), i % 4) for i in range(800)]
    docs = spark.createDataFrame(made, "doc_id long, text string, weight int")
    drawn = importance.drawn_documents(docs, spark.createDataFrame([("stone river moss bank " * 5000,)], "text string")).toPandas()
    assert list(drawn.columns) == ["doc_id", "text", "weight"] and len(drawn) == 200 and (drawn.weight == 0).mean() > 0.7


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.importance(none, none).count() == 0
    repeated = spark.createDataFrame([(None, None), (3, "w " * 30), (3, "w " * 30), (3, "w " * 30), (3, "w " * 30)], "doc_id long, text string")
    found = importance.importance(repeated, none).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found) == [(0, 0), (3, 0), (3, 0), (3, 0), (3, 1)]


def test_ranked_numbers_equal_rows_one_by_one(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("a")).repartition(9)
    found = ranked(rows, [F.desc("a")], "rank").toPandas().sort_values("rank")
    assert found["rank"].tolist() == list(range(1, 5001)) and found.a.is_monotonic_decreasing
