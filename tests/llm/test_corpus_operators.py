"""Operators on archives, shards, sites, labels and weights."""

import base64
import collections
import hashlib
import io
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import queries, warc
from starforge.llm.line_spread import remove_shared_lines
from starforge.llm.mixing import mix_documents, sampling_rates
from starforge.llm.sharding import balanced_counts, balanced_shards
from starforge.llm.toxicity import SIZE, Network, fit_toxicity, packed, possibly_labelled, score_toxicity, train, training_texts, unpacked, word_buckets


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, pages, folder, segment_bytes=1000):
    files = warc.write_archives(pages, f"file://{folder}", segment_bytes)
    files = spark.createDataFrame(files.collect(), files.schema)
    return files, warc.read_archives(spark, files)


def test_archives_round_trip(spark, scratch):
    """Payloads are made up: long, empty, missing, repeated, and like a record's own framing."""
    html = ["é" * 5000, "", None, "same", "same", "WARC/1.1\r\n\r\n0\r\n\r\n", "x" * 1000, "é" * 5000, "\x00"]
    rows = [(10 - i, None if i == 3 else f"http://site/{i}", text, "clash") for i, text in enumerate(html)]
    pages = spark.createDataFrame([*rows, rows[5]], "page_id long, url string, html string, payload string").repartition(3)
    _, records = round_trip(spark, pages, f"{scratch}/archives")
    got = records.collect()
    smallest = {}
    for page_id, _, text, _ in rows:
        smallest[text or ""] = min(page_id, smallest.get(text or "", page_id))
    assert len(got) == len(rows) + 1
    texts = {page_id: text or "" for page_id, _, text, _ in rows}
    for r in got:
        text, first = texts[r.page_id], smallest[texts[r.page_id]]
        assert r.payload_digest == digest(text.encode())
        if r.page_id == first:
            assert (r.record_type, r.refers_to, bytes(r.payload).decode()) == ("response", None, text)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", first, None)


def test_missing_segment_is_noticed(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x" * 5000)], "page_id long, url string, html string").coalesce(1)
    files, _ = round_trip(spark, pages, f"{scratch}/cut")
    path = files.first().path.removeprefix("file://")
    with open(path, "rb") as file:
        whole = file.read()
    records = list(warc.parse_records(io.BytesIO(whole)))
    assert len(records) > 3 and records[-1][0]["WARC-Segment-Total-Length"]
    members, rest = [], whole
    while rest:
        unpacker = zlib.decompressobj(wbits=31)
        unpacker.decompress(rest)
        members.append(rest[: len(rest) - len(unpacker.unused_data)])
        rest = unpacker.unused_data
    with open(path, "wb") as file:
        file.write(b"".join(members[:1] + members[2:]))
    with pytest.raises(Exception, match="incomplete record"):
        warc.read_archives(spark, files).collect()


def test_page_query(spark, sf_mid):
    got = queries.archive_pages(spark, sf_mid)
    pages = spark.read.parquet(f"{sf_mid}/pages.parquet").select("page_id", F.octet_length(F.coalesce("html", F.lit(""))).alias("n"))
    assert got.join(pages, "page_id").where("n = payload_bytes").count() == pages.count() == got.count()


def test_chunk_framing():
    for payload in (b"", b"a", b"0\r\n\r\n" * 5000):
        assert warc.unchunked(warc.chunked(payload, 7)) == payload
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_longest_groups_first():
    assert balanced_counts([(8, 1), (5, 2), (3, 2)], 2) == [[1, 0], [0, 2], [1, 1]]
    dealt = balanced_counts([(1000, 3), (10, 10**9)], 4)
    loads = [1000 * a + 10 * b for a, b in zip(*dealt, strict=True)]
    assert sum(dealt[1]) == 10**9 and max(loads) - min(loads) < 0.02 * max(loads)


def test_shards(spark):
    pick = random.Random(2)
    texts = ["é" * pick.randint(0, 4000) + str(i // 3) for i in range(900)] + [None, "", "x" * 50_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id", None)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5), 8).collect()
    assert len(got) == len(rows)
    by_text, slots, sizes = collections.defaultdict(set), collections.defaultdict(list), collections.Counter()
    texts = {i: t or "" for i, t, _ in rows}
    for r in got:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        by_text[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * max(sizes.values())


def test_shared_lines(spark):
    """The lines are made up: one on many sites, one repeated on a single site, one short."""
    everywhere, own, short = "all rights are reserved by us", "a line of this site only", "read more"
    rows = [(i, f"{everywhere}\n unique words of text number {i}\n{short}\n{own if i % 7 == 0 else everywhere + ' '}", f"site{i % 7}") for i in range(70)]
    rows += [(100, None, "site1"), (101, "", None), (102, everywhere, None), rows[0], (None, everywhere, "site2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = remove_shared_lines(docs, min_sites=6).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    assert found[7].text == f" unique words of text number 7\n{short}\n{own}"
    assert (found[8].n_lines, found[8].n_removed) == (4, 2)
    assert found[100].text is None and found[100].n_lines == 0
    assert (found[101].text, found[102].text, found[None].text) == ("", "", "")
    assert all(r.n_removed == 0 for r in remove_shared_lines(docs, min_sites=8).collect())


def test_short_lines_need_more_sites(spark):
    rows = [(i, "all rights reserved\nthanks\n---", f"s{i}") for i in range(6)]
    got = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=2)
    assert {r.text for r in got.collect()} == {"thanks\n---"}


def test_long_passages_on_two_sites_stay_once(spark):
    passage, shorter, everywhere = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 50), ("b", 19), ("c", 50)))
    rows = [(i, f"{passage}\n{shorter}\n{everywhere}" if i < 2 else everywhere, f"s{i}") for i in range(5)]
    got = {r.doc_id: r.text for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {0: f"{passage}\n{shorter}", 1: shorter, 2: "", 3: "", 4: ""}


def test_site_counts_near_the_threshold_are_exact(spark):
    rows = [(i, f"line number {n} of many such lines", f"s{i}") for n in (99, 100, 101) for i in range(n)]
    got = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=100)
    assert got.where("n_removed = 1").count() == 201


def test_mixing_meets_its_targets(spark):
    pick = random.Random(4)
    cells = [(s, l, pick.randint(10**4, 10**6)) for s in ("a", "b", None) for l in ("x", "y")]
    frame = spark.createDataFrame(cells, "source string, lang string, tokens long")
    goals = {"source": [("a", 2.0), ("b", 1.0), (None, 1.0)], "lang": [("x", 1.0), ("y", 3.0)]}
    targets = {name: spark.createDataFrame(rows, "value string, weight double") for name, rows in goals.items()}
    rates = sampling_rates(frame, ["source", "lang"], targets, volume=0.05).collect()
    total = sum(r.tokens * r.probability for r in rates)
    assert total == pytest.approx(0.05 * sum(n for *_, n in cells), rel=1e-6)
    for name, rows in goals.items():
        for value, weight in rows:
            share = sum(r.tokens * r.probability for r in rates if r[name] == value) / total
            assert share == pytest.approx(weight / sum(w for _, w in rows), abs=1e-4)


def test_scarce_cells_are_taken_whole(spark):
    frame = spark.createDataFrame([("rare", 10), ("common", 990)], "source string, tokens long")
    targets = {"source": spark.createDataFrame([("rare", 1.0), ("common", 1.0)], "value string, weight double")}
    got = {r.source: r.probability for r in sampling_rates(frame, ["source"], targets, volume=0.5).collect()}
    assert got == {"rare": 1.0, "common": pytest.approx(490 / 990)}


def test_mixed_documents_keep_their_rows(spark):
    rows = [(i, "word " * (i % 50), "s" + str(i % 3) if i % 9 else None, "clash") for i in range(3000)]
    docs = spark.createDataFrame([*rows, rows[1], (None, None, None, None)], "doc_id long, text string, source string, probability string")
    got = mix_documents(docs, {"source": F.col("source"), "kind": F.length("text") > 100})
    assert got.count() == len(rows) + 2
    assert got.select("document.*").columns == docs.columns
    share = got.agg(F.sum(F.when(F.col("sampled"), F.col("n_tokens"))) / F.sum("n_tokens")).first()[0]
    assert share == pytest.approx(0.7, abs=0.05)


def labelled_texts(count):
    """Invented texts; those with a word of a small made-up list count as toxic."""
    pick = random.Random(6)
    words, bad = [f"w{i}" for i in range(3000)], ["vexed", "grubby", "dratted"]
    for i in range(count):
        text = pick.choices(words, k=pick.randint(5, 80))
        toxic = int(i % 4 == 0)
        if toxic:
            text[pick.randrange(len(text))] = pick.choice(bad) + ","
        yield i, " ".join(text), toxic


def test_toxicity_on_held_out_texts(spark):
    rows = list(labelled_texts(4000))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(9001, None, ""), (9002, "", ""), (None, "w1", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9001, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(got) == len(rows) + 3 and all(0 <= r.score <= 1 for r in got.values())
    assert got[9001].score == got[9002].score
    held_out = [(got[i].predicted, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([p == y for p, y in held_out]) > 0.95


def test_toxicity_is_learned_from_every_text(spark):
    """Made-up texts: each toxic word stands in one text only, and one text is very long."""
    docs = spark.createDataFrame([(i, f"vexed{i} " * (30_000 if i == 7 else 3) if i % 2 else f"calm{i} " * 3) for i in range(60)], "doc_id long, text string")
    texts = training_texts(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic"), 2)
    usable = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5]
    assert 7 in usable and sorted(r.n for r in texts.selectExpr("size(words) AS n").collect()) == sorted(30_000 if i == 7 else 3 for i in usable)
    changed = np.abs(train(texts).words - Network.initial().words).max(1) > 0
    own = {r.toxic: [] for r in texts.collect()}
    for r in texts.collect():
        own[r.toxic].append(changed[word_buckets(np.array(r.words[:1]).view(np.uint64))].any())
    assert all(own[0]) and all(own[1])


def test_toxicity_sets_no_text_aside(spark, monkeypatch):
    """All texts with usable labels train the network, and all set the thresholds."""
    seen = []
    monkeypatch.setattr("starforge.llm.toxicity.train", lambda texts: seen.append(texts.count()) or Network.initial())
    monkeypatch.setattr("starforge.llm.toxicity.best_threshold", lambda logits, counts, weight: seen.append(int(counts.sum())) or 0.0)
    docs = spark.createDataFrame(list(labelled_texts(300)), "doc_id long, text string, toxic int")
    fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    usable = sum(zlib.crc32(str(i).encode()) % 5 != 0 for i in range(300))
    assert seen[:2] == [usable, usable]


def test_held_out_labels_do_not_weight_thresholds(spark, monkeypatch):
    weights = []
    monkeypatch.setattr("starforge.llm.toxicity.best_threshold", lambda logits, labels, weight: weights.append(weight) or 0.0)
    rows = list(labelled_texts(200))
    labels = [(i, 0 if zlib.crc32(str(i).encode()) % 5 == 0 else y) for i, _, y in rows]
    fit_toxicity(spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert set(weights) == {1.0}


def test_toxicity_leaves_out_most_texts_without_labels(spark):
    docs = spark.range(-3000, 7000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    labels = docs.where("doc_id % 10 = 0").selectExpr("CAST(doc_id AS INT) AS doc_id")
    left = {r.doc_id for r in possibly_labelled(docs, labels).collect()}
    assert left >= set(range(-3000, 7000, 10))
    assert len(left) < 2000
    assert possibly_labelled(docs, labels.limit(0)).count() == 0


def test_toxicity_sends_changes_in_little_room():
    change = np.random.default_rng(0).normal(0, 0.1, (4096, SIZE + 1)).astype(np.float32)
    change[::2] = 0
    change[1, :2] = 1e9, -1e9
    sent = packed(change)
    assert len(sent) < change.nbytes / 4
    got = unpacked(sent)
    assert not got[::2].any()
    assert np.isfinite(got).all()
    assert np.allclose(got[3:], change[3:], rtol=1 / 60, atol=1e-5)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()} == {0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(pages, "file:///nowhere").collect() == []
    assert balanced_shards(docs).collect() == []
    assert remove_shared_lines(docs).collect() == []
    assert mix_documents(docs, {"source": F.col("source")}).collect() == []


def test_pipeline_stages_take_effect(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    distinct = corpus_pipeline.drop_near_duplicates(spark, docs, sf_mid).checkpoint()
    assert distinct.schema == docs.schema and distinct.count() < docs.count()
    assert corpus_pipeline.drop_near_duplicates(spark, distinct, sf_mid).count() == distinct.count()
    clean = corpus_pipeline.drop_contaminated(spark, distinct, sf_mid)
    assert clean.schema == docs.schema and 0 < clean.count() < distinct.count()
    mixed = corpus_pipeline.mix_sources(spark, clean, sf_mid)
    assert mixed.schema == docs.schema and 0 < mixed.count() < clean.count()


def test_pipeline_runs_whole(spark, sf_small):
    got = corpus_pipeline.run(spark, sf_small).orderBy("doc_id").collect()
    starts = np.cumsum([0, *(r.n_tokens for r in got)])[:-1]
    assert got and [r.start for r in got] == starts.tolist()
