"""Vector operators against brute force over small random vectors."""

from __future__ import annotations

import math

import numpy as np

from silverline.llm import embedding_dedup, topk_search
from silverline.llm.embedding_dedup import ProductCode, link_similar, unit
from silverline.llm.queries import best_matches
from silverline.llm.topk_search import top_matches


def clustered(n: int = 400, width: int = 24, seed: int = 4) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n // 8, width))
    return (centres[rng.integers(0, len(centres), n)] + rng.standard_normal((n, width)) * 0.17).astype(np.float32)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "rep") for i, v in rows], "vec_id long, embedding array<float>, rep string").repartition(4)


def expected_links(rows, similarity=0.95):
    good = {i: np.array(v, float) for i, v in rows if v is not None and len(v) and None not in v and np.isfinite(np.array(v, float)).all() and np.any(np.array(v, float))}
    ids = sorted(good)
    x = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    linked = x @ x.T >= similarity
    low = np.array(ids)
    while True:
        new = np.where(linked, low[None, :], 1 << 60).min(axis=1)
        if (new == low).all():
            break
        low = new
    found = {i: (int(linked[k].sum()) - 1, int(low[k])) for k, i in enumerate(ids)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


def odd_rows():
    x = clustered()
    rows = [(1000 - i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000 + i, x[0].tolist()) for i in range(70)]
    nan, inf = [math.nan, *x[1][1:].tolist()], [math.inf, *x[1][1:].tolist()]
    return rows + [(1, None), (2, nan), (3, inf), (4, [0.0] * 24), (5, [None, *x[1][1:].tolist()]), (6, (x[2] * 3).tolist()), (7, [])]


def test_links_as_by_brute_force(spark, monkeypatch):
    for tile in (1024, 8):
        monkeypatch.setattr(embedding_dedup, "TILE", tile)
        rows = odd_rows()
        got = link_similar(vectors(spark, rows)).collect()
        expected = expected_links(rows)
        assert len(got) == len(rows)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
        assert sum(n > 0 for n, _ in expected.values()) > 200


def test_links_of_an_empty_table(spark):
    assert link_similar(vectors(spark, [])).count() == 0


def test_list_decoding_finds_every_filter():
    code = ProductCode(10, 16)
    x = unit(np.random.default_rng(1).standard_normal((200, 10)))
    directions = np.array([[*a, *b] for a in code.halves[0] for b in code.halves[1]])
    row, filters = np.nonzero((x @ code.turn) @ directions.T >= code.least)
    assert set(zip(row, filters)) == set(zip(*code.decode(x)))


def test_best_matches_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "VECTORS_PER_SHARD", 16)
    monkeypatch.setattr(topk_search, "QUERIES_PER_TILE", 7)
    monkeypatch.setattr(topk_search, "FAN", 3)
    x = np.random.default_rng(2).integers(-3, 4, (300, 6)).astype(float)
    x[50:90] = x[50]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, values array<double>").repartition(5)
    got = top_matches(rows.where("id % 10 = 0"), rows, 5).collect()
    expected = []
    for q in range(0, 300, 10):
        ranked = sorted((-(x[q] @ x[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, got)) == expected


def test_few_or_no_candidates(spark):
    rows = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id long, values array<double>")
    assert sorted(map(tuple, top_matches(rows, rows, 5).collect())) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    assert top_matches(rows.where("id > 5"), rows, 5).count() == 0
    assert top_matches(rows, rows.where("id > 5"), 5).count() == 0


def test_repeated_queries_and_empty_vectors(spark, tmp_path):
    rows = [(50, [0.5, 0.25])] * 2 + [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, []), (4, None), (100, []), (5, [0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = sorted(map(tuple, best_matches(spark, str(tmp_path)).collect()))
    assert found == sorted([(50, 1, 1, 32768), (50, 2, 2, 16384), (50, 3, 5, 0)] * 2)
