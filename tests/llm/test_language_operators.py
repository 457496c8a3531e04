"""Language, ranked search and spelling variants over small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from silverline.llm import lexical_search, spelling_variants
from silverline.llm.language_id import fit_languages, letter_words, predict_language, sequences
from silverline.llm.lexical_search import rank_documents
from silverline.llm.spelling_variants import group_variants, letters_of, near_pairs

SYLLABLES = {"xx": ["ka", "to", "mi", "ren", "sol"], "yy": ["blé", "zur", "wic", "ñop", "ges"]}


def words(rng: random.Random, kind: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randrange(1, 5))) for _ in range(n))


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, kind, 30), kind, 1) for i, kind in enumerate(rng.choices(["xx", "xx", "xx", "yy"], k=400))]
    rows += [(900, None, "xx", 1), (901, "kato", None, 1), (902, "", "yy", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(3)
    model = fit_languages(docs.where("doc_id % 2 = 0"))
    assert model.languages == ["xx", "yy"]
    asked = [(i, text, lang, 1) for i, text, lang, _ in rows if i % 2]
    odd = [(1000, None, None, 1), (1001, " 12 — ★", None, 1), (1002, "", None, 1), (1003, "SOLMIKATO" * 3000, "xx", 1), (1003, "ZURGESWIC!", "yy", 1), (None, "日本", None, 1)]
    found = predict_language(spark.createDataFrame(asked + odd, docs.schema), model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    for r in found.collect():
        assert 0 <= r.score <= 1
        if r.lang:
            assert r.lang_pred == r.lang
        elif r.doc_id in (1000, 1001, 1002):
            assert (r.lang_pred, r.score) == ("und", 0.0)
        else:
            assert r.lang_pred in ("xx", "yy")


def test_no_language_is_learned_from_nothing(spark):
    none = spark.createDataFrame([(1, "kato", None), (2, None, "xx")], "doc_id long, text string, lang string")
    model = fit_languages(none)
    assert [r.lang_pred for r in predict_language(none, model).collect()] == ["und", "und"]
    assert predict_language(none.limit(0), model).collect() == []


def test_sequences_have_ends_but_no_lone_spaces():
    import pyarrow as pa

    for length in (1, 2, 5):
        texts = ["abcd", "é", "xyz"]
        padded = [t if length == 1 else f" {t} " for t in texts]
        expected = [w for w, t in enumerate(padded) for _ in range(max(len(t) - length + 1, 0))]
        word, keys = sequences(texts, length)
        assert word.tolist() == expected
        again = sequences(texts[::-1], length)[1]
        assert sorted(keys) == sorted(again)
    runs, counts = letter_words(pa.array(["Ab1cÉ-d", None, "7"]))
    assert runs.to_pylist() == ["ab", "cé", "d"] and counts.tolist() == [3, 0, 0]


def best_documents(docs: list, items: list, k: int) -> list:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, Counter(term.findall(lowered(t)))) for i, t in docs]
    n, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(term.findall(lowered(text))) if c[w])
            if score:
                scores.append((-score, math.inf if i is None else i, i))
        rows += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def test_ranking_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUPS_PER_TASK", 1)
    rng = random.Random(5)
    docs = [(i, words(rng, rng.choice(["xx", "yy"]), rng.choice([3, 40, 400]))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(20)]  # copies, which tie
    docs += [(7, docs[7][1]), (400, None), (401, " .,;\n"), (402, "ka_KA-kA9 É"), (None, "ka é É " * 9)]
    items = [(i, words(rng, rng.choice(["xx", "yy"]), 12)) for i in range(30)] + [(50, docs[7][1]), (51, None), (52, "qqq"), (53, "KA, É"), (None, "ka9")]
    table = spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, score int").repartition(5)
    found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == best_documents(docs, items, 10)


def test_ranking_of_nothing(spark):
    docs = spark.createDataFrame([(1, "ka")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("tile", [4, 10_000])
def test_near_pairs_as_by_brute_force(monkeypatch, tile):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", tile)
    rng = random.Random(tile)
    texts = lambda n, size: sorted({"".join(rng.choices("aáábc", k=size)) for _ in range(n)})
    five, six = texts(300, 5), texts(300, 6)
    for asking, homes in ((five, five), (five, six)):
        a, b = near_pairs(letters_of(asking, 5), letters_of(homes, len(homes[0])))
        found = sorted(zip(a.tolist(), b.tolist()))
        assert found == [(i, j) for i, x in enumerate(asking) for j, y in enumerate(homes) if near(x, y)]


def test_variants_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 8)
    rng = random.Random(9)
    weights = {"".join(rng.choices("abcéÀ", k=rng.randrange(5, 9))): int(5 ** rng.uniform(0, 4.5)) for _ in range(500)}
    for word, n in (("abcabc", 3125), ("abcabcb", 625), ("abcabcbb", 125), ("abcabcbbb", 25), ("abcabcbbbb", 5), ("x" * 300, 6)):
        weights[word] = n
    texts = [f"{w.upper() if w.isascii() and k % 2 else w}" for w, n in weights.items() for k in range(n)]
    rng.shuffle(texts)
    rows = [(i, "1, ".join(texts[i::97])) for i in range(97)] + [(None, None), (1, ""), (1, "?")]
    n = Counter(w for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", lowered(t)))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    others = defaultdict(list)
    for a in n:
        others[a] = [b for b in n if near(a, b)]
    form = {w: min(others[w], key=lambda b: (-n[b], b), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int").repartition(4)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(docs).collect()}
    assert found == {w: (form[w], root(w), n[w], len(others[w]), form[w] and n[form[w]]) for w in n}
    assert found["abcabcbbbb"][1] == "abcabc"
    assert group_variants(docs.limit(0)).collect() == []


def test_words_of_equal_letters_cannot_be_split():
    same = np.tile(np.arange(spelling_variants.COUNTS), (50, 1))
    assert spelling_variants.grow_tree(same, 4).axis == []
