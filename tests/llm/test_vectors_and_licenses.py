"""Whitening, hard negatives and licence scan against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import re

import numpy as np
import pytest

from pitwall.llm import hard_negatives, license_index, whitening

VECTORS = "vec_id long, label int, vector array<long>, extra string"


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(4)
    rows = [(i, int(r.integers(4)), [int(v) for v in r.integers(-90, 90, 6)], "x") for i in range(400)]
    rows += [(400 + i, 1, rows[3][2], None) for i in range(60)]  # many equal vectors
    return rows + [(900, None, rows[0][2], "x"), (901, 2, [1, 2], "x"), (902, 2, None, "x"), (903, 9, [0] * 6, "x")]


def test_eigenvectors_of_near_equal_and_missing_directions():
    r = np.random.default_rng(1)
    basis, _ = np.linalg.qr(r.standard_normal((40, 40)))
    for values in (np.ones(40), np.repeat([5.0, 1.0, 0.0, -2.0], 10), 10.0 ** -np.arange(40.0), r.standard_normal(40)):
        a = basis * values @ basis.T
        found, vectors = whitening.eigenvectors((a + a.T) / 2)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(40), atol=1e-13)
        assert np.allclose(a @ vectors, vectors * found, atol=1e-13)


def test_whitening_equals_a_dense_decomposition(spark, vectors):
    rows = spark.createDataFrame(vectors, VECTORS)
    found = whitening.whiten(rows, most=4).toPandas().sort_values(["vec_id", "component"])
    kept = [(i, v) for i, _, v, _ in vectors if v is not None and len(v) == 6]
    x = np.array([v for _, v in kept])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-10)
    assert found.vec_id.tolist() == [i for i, _ in kept for _ in range(4)]
    assert found.deviation.tolist()[::4] == [int(d) for d in ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)]
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum()) and found.identity_error.max() < 1e-12


def test_whitening_without_rows_or_variation(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, 1, [3, 4], None), (2, 1, [3, 4], None)], VECTORS)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, 1, [3, 0], None), (2, 1, [3, 4], None)], VECTORS)).collect()
    assert [abs(round(r.whitened, 9)) for r in line] == [1, 1] and {r.explained for r in line} == {1.0}


@pytest.mark.parametrize("depth, size", [(5, 1000), (64, 100_000), (3000, 9000)])
def test_products_by_residues_are_exact(depth, size):
    r = np.random.default_rng(depth)
    a, b = r.integers(-size, size, (20, depth)), r.integers(-size, size, (30, depth))
    assert (hard_negatives.inner_products(a, b) == a @ b.T).all()


def test_too_large_scores_are_refused():
    with pytest.raises(OverflowError):
        hard_negatives.inner_products(np.full((1, 4), 1 << 30), np.full((1, 4), 1 << 30))


def test_hard_negatives_equal_a_full_sort(spark, vectors, scratch, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 50)  # several blocks of each kind
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rows = spark.createDataFrame(vectors, VECTORS).select("vec_id", "label", "vector")
    found = hard_negatives.hard_negatives(rows, rows.where("vec_id % 9 = 0"), f"{scratch}/h")
    usable = [(i, label, np.array(v)) for i, label, v, _ in vectors if label is not None and v is not None and len(v) == 6]
    want = []
    for anchor, label, vector in usable:
        if anchor % 9 == 0:
            ranked = sorted((-int(v @ vector), i, other) for i, other, v in usable if i != anchor)
            for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fits = [r for r in ranked if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:3]
                want += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fits)]
    assert sorted(map(tuple, found.collect())) == sorted(want) and want


def test_hard_negatives_without_anchors(spark, vectors, scratch):
    rows = spark.createDataFrame(vectors, VECTORS).select("vec_id", "label", "vector")
    assert hard_negatives.hard_negatives(rows, rows.where("vec_id < 0"), f"{scratch}/a").count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), rows.limit(0), f"{scratch}/b").count() == 0


def test_license_names_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(license_index, "PIECE", 40)  # texts are read in many pieces
    texts = [None, "", "-- \n", "MIT License", "the mit licenses", "MIT\n* License, mit_license MITé license", "É" * 90 + " mit",
             "GNU General Public License or Apache-License" * 9, "mit mit license license apache license", "Lorem ipsum " * 2000 + "MIT LICENSE"]
    docs = spark.createDataFrame([(i, t, "mit") for i, t in enumerate(texts)] + [(None, "MIT license", "x")], "doc_id long, text string, names string")
    found = {r.doc_id: r for r in license_index.find_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for at in range(len(words)) for phrase, label in license_index.PHRASES.items()
                  if words[at:at + len(phrase.split())] == phrase.split()]
        assert (found[i].n_words, [tuple(n) for n in found[i].names]) == (len(words), places), text
    assert len(found[None].names) == 1


def test_notices_need_their_mandatory_phrases(spark):
    notice = next(n for label, n, _ in license_index.NOTICES if label == "bsd")
    texts = [f"Copyright 2020 Someone. {notice.upper()}:", notice.replace("binary", "printed"), notice.replace("the following conditions", "these terms"),
             "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 3.0.", "redistribution conditions of the forms source"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {n.label: n.score for n in r.notices} for r in license_index.find_licenses(docs).collect()}
    assert found[0] == {"bsd": 1.0} and found[1] == {} and 0.5 < found[2]["bsd"] < 1
    assert (set(found[3]), set(found[4]), found[5]) == ({"cc-by-nc"}, {"cc-by"}, {})
    assert license_index.find_licenses(docs.limit(0)).count() == 0
