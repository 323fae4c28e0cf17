"""Whitening, vector codes and repeated passages against plain numpy and brute-force versions.

All vectors and texts are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import repeated_passages, vector_codes, whitening

VECTORS = "vec_id bigint, embedding array<double>, label string, code string, n int"  # the last two are clashing names
ODD = [(900, None, "a"), (901, [float("nan")] * 20, "a"), (902, [None] * 20, None), (903, [float("inf")] * 20, "b"), (904, [], "b")]


@pytest.fixture(scope="module")
def vectors(spark):
    pick = np.random.default_rng(2)
    points = pick.normal(size=(300, 20)) * np.linspace(3, 0.5, 20) + 5
    rows = [(i, p.tolist(), "abc"[i % 3] if i % 7 else None) for i, p in enumerate(points)]
    rows += [(5, rows[5][1], "a"), (None, rows[8][1], "b")]
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows + ODD], VECTORS).repartition(5)


def test_whitened_vectors_equal_an_eigendecomposition(vectors):
    rows, table = vectors
    got = {r.vec_id: r for r in whitening.whiten(table).collect()}
    points = np.floor(64 * np.array([v for _, v, _ in rows])).astype(np.int64)
    once = np.unique(points, axis=0)
    n, sums = len(once), once.sum(axis=0)
    centred = (n * once - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = (n * points - sums) / n @ axes[:, :16] / np.sqrt(values[:16])
    found = np.array([got[i].whitened for i, _, _ in rows])
    assert len(got) == len(rows) - 1 and {r.n for r in got.values()} == {n}
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-9
    assert np.allclose(got[3].explained, values[:16] / values.sum(), rtol=1e-9) and got[3].identity_error < 1e-9
    assert [got[i].deviation for i, _, _ in rows] == [int(d) for d in ((n * points - sums) ** 2).sum(axis=1)]


def test_equal_variances_and_few_directions_have_their_components(spark):
    axes = [(i, [float(i == j) for j in range(6)]) for i in range(6)]
    flat = [(i, [float(i % 3), float(i % 5), 2.0 * (i % 3)]) for i in range(60)]
    for rows, directions in ((axes, 5), (flat, 2), ([(1, [1.0, 2.0])] * 3, 0)):
        made = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
        white = np.array([r.whitened for r in made])
        assert white.shape == (len(rows), directions) and made[0].identity_error < 1e-9
        assert np.allclose(white.T @ white / len(rows), np.eye(directions))


def test_vector_codes_equal_brute_force(vectors):
    rows, table = vectors
    made = vector_codes.compress(table).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, r[0], r[1]))
    points = np.floor(4096 * np.array([v for _, v, _ in order])).astype(np.int64)
    cuts = vector_codes.edges(20, 8)
    parts = [points[:, a:b] for a, b in zip(cuts, cuts[1:])]
    books = [part[:16].copy() for part in parts]
    away = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(axis=2)
    for _ in range(6):
        for part, book in zip(parts, books):
            home = away(part, book).argmin(axis=1)
            for k in set(home.tolist()):
                book[k] = part[home == k].sum(axis=0) // (home == k).sum()
    code = np.stack([away(*x).argmin(axis=1) for x in zip(parts, books)], axis=1)
    error = sum(away(*x).min(axis=1) for x in zip(parts, books))
    want = Counter((i, label, tuple(c), e) for (i, _, label), c, e in zip(order, code.tolist(), error.tolist()))
    assert Counter((r.vec_id, r.label, tuple(r.code), r.error) for r in made if r.vec_id != 904) == want
    assert {r.codebooks for r in made if r.vec_id != 904} == {vector_codes.listed(books)}


def test_slices_give_every_entry_within_the_radius():
    pick = np.random.default_rng(3)
    book, points, radius = pick.integers(-9, 9, (64, 3)), pick.integers(-9, 9, (500, 3)), pick.integers(0, 6, 500)
    masks = vector_codes.Slices(book).candidates(points, radius)
    inside = (np.abs(points[:, None] - book[None]) <= radius[:, None, None]).all(axis=2)
    assert ((masks[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(bool) == inside).all()


def without_repeats(texts: list[bytes], least: int) -> list[bytes]:
    seen = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    left = []
    for text in texts:
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - least + 1):
            covered[i : i + least] |= seen[text[i : i + least]] > 1
        left.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
    return left


@pytest.mark.parametrize("crowded", [2_000, 3])
def test_removed_passages_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    pick = random.Random(1)
    made_up = lambda size: "".join(pick.choice("abcdefgh é") for _ in range(size))
    parts = [made_up(pick.randrange(30, 400)) for _ in range(30)]
    texts = ["".join(pick.choice(parts) if pick.random() < 0.5 else made_up(pick.randrange(100)) for _ in range(pick.randrange(8))) for _ in range(100)]
    texts += [None, "", "a" * 700, "ab" * 300, "ab" * 120, *["\0" * 250 + "x" + made_up(50)] * 2]
    docs = spark.createDataFrame([(i // 2 if i % 9 else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, kept string, row int")
    rows = repeated_passages.remove_repeats(docs).collect()
    want = without_repeats([(t or "").encode() for t in texts], 200)
    ids = [i // 2 if i % 9 else None for i in range(len(texts))]
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in rows) == Counter((i, len((t or "").encode()), w) for i, t, w in zip(ids, texts, want))
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in rows)


def test_long_texts_are_looked_at_in_slices(monkeypatch):
    text = bytes(random.Random(2).choices(b"abcd", k=9_000))
    whole = repeated_passages.anchors(text)
    monkeypatch.setattr(repeated_passages, "SLICE", 700)
    assert all((a == b).all() for a, b in zip(whole, repeated_passages.anchors(text)))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], VECTORS)
    assert whitening.whiten(none).count() == vector_codes.compress(none).count() == 0
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
