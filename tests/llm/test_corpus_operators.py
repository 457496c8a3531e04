"""Mixing, packing, toxicity and archives over small made-up tables."""

from __future__ import annotations

import glob
import gzip
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from silverline.llm.packing import cutting_patterns, pack, pack_documents, sequences
from silverline.llm.source_mixing import mix_sources, mixed_documents, permuted, shard_counts, share_targets, words_taken
from silverline.llm.toxicity import fit_ordinal, fit_toxicity, score_toxicity
from silverline.llm.warc import gzipped, read_archives, record, salvage, write_archives
from silverline.sources.tables import save


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 1) for i, t, s in rows], "doc_id long, text string, source string, start int").repartition(3)


def test_targets_stop_at_the_cap_and_share_the_excess():
    assert share_targets([100, 100, 1000], [5, 2, 1], 1800, 2) == [200, 200, 1400]
    assert share_targets([0, 0], [5, 2], 0, 2) == [0, 0]
    assert sum(share_targets([10, 20, 30, 40], [5, 2, 1, 5], 150, 2)) == pytest.approx(150)


def test_draws_use_up_the_quotas_and_orders_are_permutations():
    quotas = np.array([1000, 37, 0, 5000])
    found = [shard_counts(quotas, 64, shard, 1) for shard in range(-(-quotas.sum() // 64))]
    drawn = [d for _, d in found]
    assert (sum(drawn) == quotas).all() and all(d.sum() == 64 for d in drawn[:-1]) and min(d.min() for d in drawn) >= 0
    assert all((before == sum(drawn[:i], np.zeros(4, int))).all() for i, (before, _) in enumerate(found))
    assert all(abs(d[3] - 53) < 30 for d in drawn[:-1])
    for n in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(n), n, 3)) == list(range(n))


def test_mix_meets_targets_without_overusing_documents(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(rng.randrange(400))), rng.choice(["a"] * 8 + ["b", "É", None])) for i in range(600)]
    rows += [(900, None, "a"), (901, "", "z"), (902, " \n", None)]
    docs = documents(spark, rows)
    mix = mix_sources(docs, shard_blocks=100)
    got = words_taken(mix).collect()
    assert len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in got:
        assert r.size == len((dict((i, t) for i, t, _ in rows)[r.doc_id] or "").split())
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(abs(taken[s] - t) <= 128 for s, t in target.items())
    assert sorted(words_taken(mix_sources(docs.repartition(7), shard_blocks=100)).collect()) == sorted(got)
    slots = mix.pieces.select("shard", "slot").distinct().count()
    assert slots == mix.pieces.selectExpr("no", "pass", "shard", "slot", "(start + first) div 64").distinct().count()
    texts = {r.doc_id: r.text for r in mixed_documents(docs, mix).collect()}
    for r in got:
        words = texts.get(r.doc_id, "").split()
        assert len(words) == r.taken and max(Counter(words).values(), default=0) <= 2


def test_rows_that_repeat_an_id_are_mixed_on_their_own(spark):
    rows = [(1, " ".join(f"a{k}" for k in range(200)), "a")] * 2 + [(1, "other words", "a"), (None, "no id " * 50, "b")]
    docs = save(documents(spark, rows).withColumn("row", F.monotonically_increasing_id()), "rows")
    texts = [r.text.split() for r in mixed_documents(docs, mix_sources(docs, row="row"), "row").collect()]
    assert all(len(t) <= 2 * max(len(r[1].split()) for r in rows if t[0] in r[1].split()) for t in texts)
    assert len(texts) == 4


def test_archives_are_read_in_linear_steps(monkeypatch):
    read = []
    unpack = zlib.decompressobj

    class Counting:
        def __init__(self, bits):
            self.inner = unpack(bits)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def decompress(self, data):
            read.append(len(data))
            return self.inner.decompress(data)

    body = os.urandom(20_000)
    one = gzipped(record(1, "u", body, hashlib.sha256(body).hexdigest(), None, False))
    monkeypatch.setattr(zlib, "decompressobj", Counting)
    for n in (10, 40):
        read.clear()
        assert sum(1 for f in salvage(one * n) if not f.problem) == n
        assert sum(read) < 3 * n * len(one)


def test_mix_of_nothing(spark):
    assert words_taken(mix_sources(documents(spark, []))).count() == 0
    assert [r.taken for r in words_taken(mix_sources(documents(spark, [(1, None, None)]))).collect()] == [0]


def test_patterns_cover_the_demand_closely():
    rng = np.random.default_rng(1)
    demand = np.bincount(np.minimum(rng.geometric(0.03, 20_000), 128), minlength=129)[1:]
    plan = cutting_patterns(demand)
    assert (sum(p * n for p, n in plan) == demand).all()
    lengths = np.arange(1, 129)
    assert all(p @ lengths <= 128 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * (demand @ lengths) / 128 + 3


def test_packed_documents_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    texts = ["", None, "a", "Don't STOP, it's 12:30! <|endoftext|> <|ENDOFTEXT|>", "É́a 　x y  Straße\x1cİİ ΣΑΣ", "word " * 9000]
    texts += [" ".join(rng.choice(["alpha", "Beta,", "gamma's", "été", "x1y22", "…", "naïve."]) for _ in range(rng.randrange(900))) for _ in range(150)]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    packed = pack_documents(documents(spark, rows), path).cache()
    got = packed.collect()
    ids, members = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
        members[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    for i, t, _ in rows:
        assert ids[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    for parts in members.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(members) <= 1.05 * sum(map(len, ids.values())) / 4096 + 2
    assert sum(len(r.ids) for r in sequences(packed).collect()) == sum(map(len, ids.values()))
    assert pack(packed.drop("sequence_id", "offset").limit(0)).count() == 0


def test_ordinal_fit_orders_grades():
    rng = np.random.default_rng(3)
    grades = rng.integers(0, 3, 3000)
    rows, features = [], []
    for i, g in enumerate(grades):
        own = {int(f) for f in rng.integers(0, 50, 6)} | {100 + int(k) for k in rng.integers(0, 5, 2 * g)}
        rows += [i] * len(own)
        features += sorted(own)
    model = fit_ordinal(np.array(rows), np.array(features), grades)
    assert (np.diff(model.thresholds) > 0).all()
    assert min(model.weights[model.features >= 100]) > 1 > abs(model.weights[model.features < 100]).max(initial=0)
    assert np.all(np.diff(model.severity(np.array([-9.0, 0, 3, 30]))) > 0)


def test_toxic_texts_are_found_on_held_out_documents(spark):
    """Insults here are invented for the test."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1500):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 400))]
        toxic = i % 9 == 0
        for _ in range(rng.randrange(2, 6) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["Grobble!", "snurk", "FLINTWIT,", "dorble"]))
        rows.append((i, " ".join(words), "s"))
        if i % 2:
            labels.append((i, int(toxic)))
    rows += [(5000, None, None), (5001, "", "s")]
    labels += [(None, 1), (7000, 1), (5, None)]
    docs = documents(spark, rows)
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = score_toxicity(docs.withColumnRenamed("start", "severity"), model).collect()
    held = [r for r in got if r.doc_id % 2 == 0 and r.doc_id < 5000]
    assert np.mean([r.rejected == (r.doc_id % 9 == 0) for r in held]) > 0.98
    assert not any(r.rejected for r in got if r.doc_id >= 5000) and len(got) == len(rows)


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, [(1, "a", "s")])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.rejected for r in score_toxicity(docs, model).collect()] == [False]


def page_rows():
    long = "<html>" + "é" * 80
    return [(1, "http://a", "short"), (2, "http://b", "short"), (9, "u\r\nX: y", long), (5, None, long), (7, "http://c", long), (8, "http://d", None), (None, "http://e", "x\r\n\r\nWARC/1.1\r\n" * 20), (11, "f", "\0")]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*r, 1) for r in page_rows()], "page_id long, url string, html string, digest int").repartition(3)
    write_archives(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == len(page_rows()) and not any(r.problem for r in got.values())
    for i, _, html in page_rows():
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert got[i].record_type == ("revisit" if i in (7, 9) else "response")
        assert got[i].refers_to == (5 if i in (7, 9) else None)
        assert got[i].payload is None if i in (7, 9) else bytes(got[i].payload) == body
    files = glob.glob(str(tmp_path / "warc" / "part-*"))
    assert sum(gzip.open(f).read().count(b"WARC-Record-ID") for f in files) == len(page_rows())
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("pack_", [gzipped, lambda b: b])
def test_later_records_survive_damage(pack_):
    """The damage is made for the test."""
    bodies = [os.urandom(50) + b"x" * 500 for _ in range(6)]
    parts = [pack_(record(i, "u", b, hashlib.sha256(b).hexdigest(), None, False)) for i, b in enumerate(bodies)]
    broken = bytearray(parts[1])
    broken[len(broken) // 2] ^= 0xFF
    data = parts[0] + bytes(broken) + parts[2] + b"junk" + parts[3] + parts[4][: len(parts[4]) // 2] + parts[5] + parts[0][:40]
    found = list(salvage(data))
    assert [f.page_id for f in found if not f.problem] == [0, 2, 3, 5]
    gaps = [f for f in found if f.problem]
    assert len(gaps) == 4 and sum(f.length for f in found) == len(data)
    assert gaps[1].length == 4 and data[gaps[1].offset :][:4] == b"junk"
