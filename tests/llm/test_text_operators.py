"""Text operators against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from silverline.llm import blocks, lm_scoring, simhash_dedup
from silverline.llm.line_dedup import line_chunks, remove_repeated_lines
from silverline.llm.lm_scoring import score_texts
from silverline.llm.simhash_dedup import allot, fingerprint, group_bits, near_duplicates
from silverline.llm.substring_dedup import remove_repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int = 3) -> list[tuple]:
    """Random words with shared passages, copies, odd white space and missing texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["é", "x y", "\x1cz"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [text(n) for n in (19, 20, 21, 45, 60)]
    rows = []
    for i in range(90):
        parts = [text(rng.randrange(0, 60)), rng.choice(passages), text(rng.randrange(0, 9)), rng.choice(passages), text(rng.randrange(30))]
        rng.shuffle(parts)
        rows.append((i * 3 % 90 + i // 30, rng.choice([" ", "\n", "\t \x0b"]).join(parts[: rng.randrange(6)])))
    copy = text(80)
    rows += [(200 + i, copy) for i in range(20)] + [(300, None), (301, ""), (302, " \n "), (303, "a " * 100), (304, "\n".join(["same line"] * 50)), (None, copy)]
    return rows


def frame(spark, rows):
    """With columns whose names other tables use too."""
    return spark.createDataFrame([(i, t, "block", 7) for i, t in rows], "doc_id long, text string, block string, range int").repartition(5)


def test_spans_are_removed_as_by_brute_force(spark):
    rows = made_up_texts()
    seen, expected = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[i] = (len(words), sum(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    got = remove_repeated_spans(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert sum(e[1] for e in expected.values()) > 1000


def test_spans_of_an_empty_table(spark):
    assert remove_repeated_spans(frame(spark, [])).count() == 0


def test_base_scores_and_model(spark):
    rows = [r for r in made_up_texts() if r[0] is not None]
    fold = lambda i: zlib.crc32(str(i).encode()) % 7
    tokens = {i: [*WORD.findall((t or "").encode().lower().decode()), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if fold(i) != 2 for w in ws)
    n, v = sum(counts.values()), len(counts)
    condition = "crc32(CAST(doc_id AS STRING)) % 7 = {}"
    got = score_texts(frame(spark, rows), condition.format(2), condition.format(3)).collect()
    assert {r.doc_id for r in got} == set(tokens)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id) == 2, len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert r.score <= 0
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_model_probabilities_add_up(spark, monkeypatch):
    """After any context, the known words, the end and one unknown word share the whole probability."""
    monkeypatch.setattr(lm_scoring, "fit_weights", lambda events: __import__("numpy").tile([0.5, 0.3, 0.2], (65, 1)))
    train = [(1, "a b a c"), (2, "b a")]
    words = ["a", "b", "c", "", "never"]
    tests = [(10 + k, f"b {w}".strip()) for k, w in enumerate(words)] + [(20, "b")]
    score = {r.doc_id: r.score for r in score_texts(frame(spark, train + tests), "doc_id >= 10", "doc_id = 1").collect()}
    assert score[13] == score[20]
    bigram, unigram = {"a": 2 / 2}, {"a": 3 / 8, "b": 2 / 8, "c": 1 / 8, None: 2 / 8}
    chance = lambda w: 0.5 * bigram.get(w, 0) + 0.3 * unigram.get(w, 0) + 0.2 / 5
    assert sum(map(chance, ["a", "b", "c", None, "never"])) == pytest.approx(1)
    first = 0.5 * 1 / 2 + 0.3 * 2 / 8 + 0.2 / 5
    assert score[20] == pytest.approx(math.log10(first) + math.log10(chance(None)))


def test_counts_beyond_32_bits():
    import numpy as np

    key, three_billion = np.array([7], np.uint64), blocks.shrink(np.array([[3_000_000_000, 0]], np.uint32))
    *replies, totals = lm_scoring._count([key, key], [three_billion, three_billion])
    assert [blocks.grow(r, np.int64).tolist() for r in replies] == [[6_000_000_000, 0]] * 2
    assert np.frombuffer(totals, np.int64)[0] == 6_000_000_000


def test_scores_without_training_documents(spark):
    got = score_texts(frame(spark, [(1, "a b"), (2, None)]), "true", "false").collect()
    assert [(r.score, r.base_score, r.n_known, r.train_tokens) for r in got] == [(0, 0, 0, 0)] * 2
    assert score_texts(frame(spark, []), "true", "false").count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").encode().lower().decode())
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes: dict, linked) -> dict:
    lowest = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if lowest[b] < lowest[a] and linked(nodes[a], nodes[b]):
                    lowest[a], changed = lowest[b], True
    return lowest


@pytest.mark.parametrize("group, max_bits", [(64, 2), (2, 2), (8, 1)])
def test_near_duplicates_as_by_brute_force(spark, monkeypatch, group, max_bits):
    """Also where groups are so large that they are split by further parts."""
    monkeypatch.setattr(simhash_dedup, "GROUP", group)
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(300)) for _ in range(6)]
    rows = [(i, t) for i, t in made_up_texts()[:40]]
    for k in range(80):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "Changed"
        rows.append((1000 - k, " ".join(words)))
    rows += [(2000, None), (2001, ""), (2002, "one"), (2003, "ONE")]
    marks = {i: plain_fingerprint(t) for i, t in rows}
    expected = reachable(marks, lambda a, b: (a ^ b).bit_count() <= max_bits)
    got = {r.doc_id: r for r in near_duplicates(frame(spark, rows), max_bits=max_bits).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == marks
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len({marks[i] for i in marks if expected[i] != i}) > 10


def test_fingerprint_shape(spark):
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert near_duplicates(frame(spark, [])).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(frame(spark, []), max_bits=-1)


def test_near_marks_share_a_further_part():
    rng = random.Random(8)
    rows, depths = simhash_dedup._further_parts([(list(range(20)), 0), (list(range(20, 64)), 0)], 2)
    for _ in range(200):
        part, a = rng.randrange(2), rng.getrandbits(64)
        free = range(20, 64) if part == 0 else range(20)
        b, node = a, 0
        for bit in rng.sample(list(free), rng.randrange(3)):
            b ^= 1 << bit
        for _ in range(depths):
            node = next(child for p, n, child, bits in rows if (p, n) == (part, node) and not (a ^ b) & bits % (1 << 64))


def test_thresholds_go_to_selective_parts():
    assert allot([[5.0, 50.0], [1.0, 2.0]], 1) == [0, 1]
    assert sum(allot([[1.0, 9.0, 90.0]] * 3, 0)) == 0
    import numpy as np

    together = np.full((64, 64), 25.0)
    np.fill_diagonal(together, 50)
    together[:20, :20] = 50
    assert set(range(20)) <= set(max(group_bits(together, 100, 2), key=lambda g: len(set(g) & set(range(20)))))


def chunks_of(spark, text: str) -> list[str]:
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(text,)], "text string").select(line_chunks(F.col("text")).alias("c")).first()
    return [c.body for c in row.c]


def test_chunks_hold_all_lines_and_resist_shifts(spark):
    lines = [f"line {i}" for i in range(60)]
    whole, shifted = chunks_of(spark, "\n".join(lines)), chunks_of(spark, "\n".join(["new", *lines]))
    assert "\n".join(whole) == "\n".join(lines) and len(whole) > 8
    assert whole[2:] == shifted[-len(whole) + 2 :]
    assert chunks_of(spark, "") == [""] and chunks_of(spark, "\n\n") and "\n".join(chunks_of(spark, "a\n\n")) == "a\n\n"


def test_repeated_lines_as_by_brute_force(spark):
    rng = random.Random(2)
    shared = [[f"passage {k} line {i}" for i in range(12)] for k in range(4)]
    rows = [(i, "\n".join([f"own {i}", *rng.choice(shared), f"end {i}", f"tail {i}", *rng.choice(shared)])) for i in range(40)]
    rows += [(90, None), (91, ""), (92, "\n\n\n\n"), (93, "\n".join(["again"] * 30)), (None, rows[0][1]), (94, rows[0][1]), (94, rows[0][1])]
    chunks = {t: chunks_of(spark, t) for t in {t for _, t in rows if t is not None}}
    seen: dict[str, tuple] = {}
    order = sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[0] is None, r[0] or 0))
    for i, t in order:
        for k, body in enumerate(chunks[t]):
            seen.setdefault(body, (i, t, k))
    expected = defaultdict(set)
    for i, t in rows:
        keep = None if t is None else "\n".join(b for k, b in enumerate(chunks[t]) if "\n" not in b or not b.strip() or seen[b] == (i, t, k))
        expected[i].add(keep)
    docs = frame(spark, rows)
    got = remove_repeated_lines(docs)
    assert got.columns == docs.columns
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.text in expected[r.doc_id] and r.block == "block"
    assert sum(len(r.text or "") for r in found) < 0.6 * sum(len(t or "") for _, t in rows)
    assert remove_repeated_lines(frame(spark, [])).count() == 0
    clashing = docs.selectExpr("doc_id", "text", "doc_id * 2 AS _id", "'k' AS _key", "1 AS doc")
    assert all((r._id, r._key, r.doc) == (r.doc_id and r.doc_id * 2, "k", 1) for r in remove_repeated_lines(clashing).collect())
