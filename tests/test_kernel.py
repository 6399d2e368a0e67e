"""The SGD block kernel against a plain one-pair-at-a-time loop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from factorlab.operators.sgd import StepParams, _rounds, apply_block, make_kernel


def serial(w, h, a, c, r, s, reg, freeze=None):
    w, h = w.copy(), h.copy()
    sse = 0.0
    for x, y, rr in zip(a, c, r):
        e = rr - np.einsum("i,i->", w[x], h[y])
        sse += e * e
        hn = h[y] - s * (-2 * e * w[x] + 2 * reg * h[y])
        if freeze is not None:
            hn[freeze:] = h[y][freeze:]
        w[x] = w[x] - s * (-2 * e * hn + 2 * reg * w[x])
        h[y] = hn
    return w, h, sse


@pytest.mark.parametrize("seed", [0, 1, 2])
@pytest.mark.parametrize("freeze", [None, 3])
def test_rounds_equal_serial_order(seed, freeze):
    rng = np.random.default_rng(seed)
    nw, nh, p, k = 30, 20, 400, 5
    # a skewed column: column 0 takes a third of the pairs
    c = np.where(rng.random(p) < 0.33, 0, rng.integers(0, nh, p))
    a = rng.integers(0, nw, p)
    r = rng.uniform(1, 5, p)
    w0, h0 = rng.random((nw, k)), rng.random((nh, k))
    w1, h1 = w0.copy(), h0.copy()
    sse, n = apply_block(w1, h1, a, c, r, StepParams(0.01, 0.02, freeze))
    w2, h2, sse2 = serial(w0, h0, a, c, r, 0.01, 0.02, freeze)
    assert n == p
    np.testing.assert_allclose(w1, w2, rtol=0, atol=1e-12)
    np.testing.assert_allclose(h1, h2, rtol=0, atol=1e-12)
    assert abs(sse - sse2) <= 1e-9 * max(1.0, sse2)
    if freeze is not None:
        np.testing.assert_array_equal(h1[:, freeze:], h0[:, freeze:])


def test_rounds_keep_order_of_pairs_sharing_a_vector():
    a = np.array([0, 0, 1, 1, 2])
    c = np.array([0, 1, 0, 2, 0])
    rnd = _rounds(a, c, 3, 3)
    for p in range(len(a)):
        for q in range(p + 1, len(a)):
            if a[p] == a[q] or c[p] == c[q]:
                assert rnd[p] < rnd[q]


def _table(rows, schema):
    return pa.Table.from_pylist(rows, schema=schema)


def test_kernel_skips_pairs_without_vectors_and_reports_metrics():
    pairs = _table(
        [
            {"b": 0, "i": 1, "j": 7, "rating": 5.0, "okey": 3},
            {"b": 0, "i": 2, "j": 7, "rating": 5.0, "okey": 1},  # no vector for i = 2
        ],
        pa.schema([("b", pa.int32()), ("i", pa.int64()), ("j", pa.int64()), ("rating", pa.float64()), ("okey", pa.int64())]),
    )
    vec_schema = pa.schema(
        [("b", pa.int32()), ("kind", pa.string()), ("id", pa.int64()), ("vec", pa.list_(pa.float64())),
         ("sse", pa.float64()), ("n", pa.int64()), ("it", pa.int32())]
    )
    vecs = _table(
        [
            {"b": 0, "kind": "W", "id": 1, "vec": [0.1, 0.2], "sse": None, "n": None, "it": None},
            {"b": 0, "kind": "W", "id": 9, "vec": [0.3, 0.4], "sse": None, "n": None, "it": None},
            {"b": 0, "kind": "H", "id": 7, "vec": [0.5, 0.6], "sse": None, "n": None, "it": None},
            {"b": 0, "kind": "M", "id": 0, "vec": [], "sse": 2.0, "n": 1, "it": 0},
        ],
        vec_schema,
    )
    out = make_kernel(StepParams(0.1, 0.0), iteration=1)((pa.scalar(0, pa.int32()),), pairs, vecs).to_pylist()
    by = {(r["kind"], r["id"], r["it"]): r for r in out}
    e = 5.0 - (0.1 * 0.5 + 0.2 * 0.6)
    assert by[("M", 0, 1)]["n"] == 1 and abs(by[("M", 0, 1)]["sse"] - e * e) < 1e-12
    assert by[("M", 0, 0)]["sse"] == 2.0  # carried from an earlier iteration
    assert by[("W", 9, None)]["vec"] == [0.3, 0.4]  # untouched vector unchanged
    h_new = [0.5 + 0.1 * 2 * e * 0.1, 0.6 + 0.1 * 2 * e * 0.2]
    assert by[("H", 7, None)]["vec"] == pytest.approx(h_new, abs=1e-15)
