"""The corpus jobs against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from batchgate.llm import exact_copies, licenses, mixing, near_copies, neighbours, packing, repeats, sharding, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, score string, kept int"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["river", "Stone", "über", "it's", "lamp", "x1", "naïve", "日本", "go", "MOSS"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=130))
    texts += [texts[0], texts[0].replace(" ", "\n\n"), "", None, " \t", passage, "a " + passage, passage + passage, "ab" * 9000]
    texts += [texts[5] + " more", "word " * 5000]
    return [(i, t, [None, "a", "b", "ü"][i % 4], "extra", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


JOBS = [
    exact_copies.exact_copies, exact_copies.drop_exact_copies, near_copies.near_copies, near_copies.drop_near_copies,
    mixing.mix_sources, mixing.mixed_documents, sharding.shuffled, repeats.remove_repeats, licenses.find_licenses,
    lambda d: packing.pack_documents(d, f"{TOKENIZERS}/word_bpe_49k.json"),
    lambda d: token_counts.count_tokens(d, f"{TOKENIZERS}/piece_bpe_32k.model"),
    lambda d: toxicity.drop_toxic(d, d.select("doc_id", F.lit(0).alias("toxic"))),
]


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_and_rows_of_nulls(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    job(spark.createDataFrame([(None,) * 5, (None,) * 5, (1, "a", "s", "x", 1)], SCHEMA)).collect()


def test_exact_copies(docs, rows):
    squeezed = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t, *_ in rows}
    for r in exact_copies.exact_copies(docs, every_digest=True).collect():
        group = [(-len(t or ""), i) for i, t, *_ in rows if squeezed[i] == squeezed[r.doc_id]]
        digest = hashlib.sha256(squeezed[r.doc_id].encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(group)[1], len(group), min(group)[1] == r.doc_id, digest)


@pytest.mark.parametrize("drop", [exact_copies.drop_exact_copies, near_copies.drop_near_copies])
def test_one_row_of_each_group_of_copies_stays(spark, drop):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(f"{rng.randrange(10**6)}" for _ in range(60)) for _ in range(5))
    made = [
        (1, a), (1, a), (1, a),  # delivered three times
        (2, b), (None, b),  # a copy without an id
        (3, c), (4, c), (4, d),  # one id with a copy and a text of its own
        (None, e), (None, e),
    ]
    kept = drop(spark.createDataFrame(made, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (4, d), (None, e)], key=str)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The quick brown fox jumps over THE lazy dog".lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_copies.fingerprint("The quick\tbrown fox jumps over THE lazy dog") == want
    assert near_copies.fingerprint(None) == near_copies.fingerprint(" \n") == 0


@pytest.mark.parametrize("tree", [4096, 7])
def test_near_copies_find_every_link(spark, tree, monkeypatch):
    monkeypatch.setattr(near_copies, "TREE", tree)
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    for _ in range(200):  # chains and dense groups
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 3, dtype=np.uint64))
        values = np.append(values, rng.choice(values) ^ flips)
    values = np.unique(values)
    root = np.arange(len(values))
    for i in range(len(values)):
        near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4)
        near_copies.unite(root, np.full(len(near), i), near)
    frame = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "node long, fp long")
    found = {r.node: r.root for r in near_copies.components(near_copies.shard_links(frame)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == root.tolist()


def test_packing_covers_every_id_once(docs, rows):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    packed = packing.pack_documents(docs, path).toPandas()
    whole, cached = Tokenizer.from_file(path), packing.WordIds(path)
    for i, text, *_ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(cached.of(text or ""), "<u4").tolist() == ids
        own = packed[packed.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) + 1
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= packing.CAPACITY


def test_words_have_the_ids_that_the_whole_tokenizer_gives():
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    whole, cached = Tokenizer.from_file(path), packing.WordIds(path)
    letters = [chr(c) for c in range(0x21, 0x250) if chr(c).isprintable()]
    for word in ["\u0130stanbul", *letters, *(f"ab{x}cd" for x in letters)]:
        assert np.frombuffer(cached.of(word), "<u4").tolist() == whole.encode(word, add_special_tokens=False).ids, word


def test_repeats_match_brute_force(docs, rows):
    length = 60
    data = {i: (t or "").encode() for i, t, *_ in rows}
    starts = {}
    for i, b in data.items():
        for a in range(len(b) - length + 1):
            starts.setdefault(b[a : a + length], []).append((i, a))
    gone = {i: np.zeros(len(b), bool) for i, b in data.items()}
    for places in starts.values():
        for i, a in places if len(places) > 1 else ():
            gone[i][a : a + length] = True
    for crowd in (5000, 1):
        for r in repeats.remove_repeats(docs, length, 30, crowd).collect():
            b, g = data[r.doc_id], gone[r.doc_id]
            spans = int((np.diff(np.r_[0, g.astype(int)]) == 1).sum())
            assert (r.n_removed, r.n_spans, bytes(r.kept)) == (g.sum(), spans, np.frombuffer(b, np.uint8)[~g].tobytes())


def test_shards_hold_all_rows_evenly_and_alike_each_time(docs, rows):
    first, again = (sharding.shuffled(docs, 7, 2000).toPandas() for _ in range(2))
    sizes = first.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s))) and len(s))
    assert sizes.all() and sizes.max() - sizes.min() <= 1 and len(first) == len(rows)
    key = ["doc_id", "shard", "slot"]
    assert first[key].sort_values("doc_id").values.tolist() == again[key].sort_values("doc_id").values.tolist()


def test_rows_that_repeat_thousands_of_times_fill_no_bucket_alone(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES", 100)
    made = [(7, "the same row", 1, "a")] * 4000 + [(i, f"text {i}", i, "b") for i in range(2000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, shard long, slot string").repartition(6)
    dealt, counts = sharding._dealt(docs.select("doc_id", "text"), 30, 1)
    sizes = {r._bucket: r["count"] for r in counts.collect()}
    assert max(sizes.values()) < 1000 and sizes == {r._bucket: r["count"] for r in dealt.repartition(3).groupBy("_bucket").count().collect()}
    found = sharding.shuffled(docs, 8, 5000).toPandas()
    assert list(found.columns) == ["doc_id", "text", "given_shard", "given_slot", "shard", "slot"]
    assert sorted(zip(found.shard, found.slot)) == [(s, n) for s in range(8) for n in range(750)]
    assert sorted(found.given_shard) == sorted(m[2] for m in made)


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    made = [(i, "w " * rng.randrange(1, 400), ["a", "b", "c", None][min(3, i % 9)]) for i in range(900)]
    mixed = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string")).toPandas()
    assert mixed.copies.between(0, 3).all()
    sums = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (abs(sums.taken - sums.target) <= 0.01 * sums.target + 5).all()
    assert abs(sums.target.sum() - mixed["size"].sum()) < 1e-3


def test_mix_takes_rows_without_an_id(spark):
    rng = random.Random(4)
    made = [(None if i % 3 else i, f"t{i} " + "w " * rng.randrange(1, 400), "ab"[i % 5 == 0]) for i in range(600)]
    frame = spark.createDataFrame(made, "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mixing.mix_sources(frame).select("source", "target").distinct().collect()}
    taken = mixing.mixed_documents(frame).toPandas()
    assert taken.doc_id.isna().any() and set(zip(taken.text, taken.source)) <= {(t, s) for _, t, s in made}
    for source, words in taken.text.str.split().str.len().groupby(taken.source).sum().items():
        assert abs(words - targets[source]) <= 0.01 * targets[source] + 5


def test_token_counts_equal_a_plain_search():
    scores = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -4.0, "a": -4.0, "▁ab": -5.0, "abab": -3.0}
    trie = token_counts.Trie(scores)

    def best(text):
        if not text:
            return 0.0, 0
        found = [(scores[text[i:]] + s, n + 1) for i in range(len(text)) if text[i:] in scores for s, n in [best(text[:i])]]
        size = len(text[-1].encode())
        s, n = best(text[:-1])
        return max([*found, (s + size * trie.unknown, n + size)], key=lambda x: x[0])

    for word in ("a", "ab", "abab", "aabba", "xé", "bab"):
        assert trie.best[trie.insert("▁" + word)] == pytest.approx(best("▁" + word)[0])
        assert trie.count(word) == best("▁" + word)[1]


def test_licenses_are_found_in_long_texts_only_where_they_are(spark):
    notice = licenses.TEMPLATES[2][1]
    texts = ["lorem ipsum dolor " * 300 + notice + " amet" * 500, "released under the mit license", "no licence to speak of here", ""]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "MIT")]


def test_related_licenses_get_their_own_names():
    known = licenses.Templates(licenses.TEMPLATES)
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    gpl, lgpl = gnu.format("General Public License", 3), gnu.format("Lesser General Public License", "2.1")
    cases = {
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "This work is licensed under the GNU General Public License, version 1.": ["GPL"],
        gpl: ["GPL-3.0-or-later"],
        lgpl: ["LGPL-2.1-or-later"],
        gnu.format("Affero General Public License", 3): ["AGPL-3.0-or-later"],
        f"{gpl} {lgpl}": ["GPL-3.0-or-later", "LGPL-2.1-or-later"],
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "made available under the terms of the Eclipse Public License 2.0 which is": [],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "To the extent possible under law, Kim has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    }
    for text, names in cases.items():
        assert [name for name, *_ in known.find("some words before it " + text + " and some more after it")] == names, text


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:150] = vectors[100]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [1.0])]
    frame = spark.createDataFrame(made, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).toPandas()
    unit = neighbours.unit(vectors.astype(float))
    hits = 0
    for query, own in found.groupby("query_id"):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        want = np.lexsort((np.arange(3000), -cosine))[:5]
        hits += len(set(want) & set(own.vec_id))
        assert own.sort_values("rank")["rank"].tolist() == [1, 2, 3, 4, 5]
    assert found.query_id.nunique() == 60 and hits / 300 >= 0.9


def test_toxicity_separates_insults(spark):
    rng = random.Random(3)
    plain = "the quiet garden grows well in spring and rivers run past every old mill".split()
    made = []
    for i in range(1200):
        words = rng.choices(plain, k=60)
        if i % 5 == 0:
            words[10:13] = ["you", "stupid", "moron"]
        made.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scored = toxicity.fit(frame, frame).score(frame).toPandas()
    assert ((scored.score >= toxicity.THRESHOLD) == (scored.toxic == 1)).mean() > 0.99
    kept = toxicity.drop_toxic(frame.withColumn("score", F.lit("own")), frame)
    assert kept.columns == ["doc_id", "text", "toxic", "score"] and 950 <= kept.count() <= 970


@pytest.mark.parametrize("count", [1, 2, 3, 4])
def test_toxicity_learns_from_very_few_labels(spark, count):
    made = [(i, "you stupid fool" if i % 2 else "a quiet garden", i % 2) for i in range(40)]
    frame = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scored = toxicity.fit(frame, frame.where(~toxicity.held_out(F.col("doc_id"))).orderBy("doc_id").limit(count)).score(frame).collect()
    assert len(scored) == 40 and all(0 <= r.score <= 1 for r in scored)
