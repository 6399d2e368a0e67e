"""The SGD block kernel: one block of a stratum, applied in one Python worker with NumPy.

Per pair, with ``e = r - w.h``::

    h <- h - s(-2e w + 2 reg h)
    w <- w - s(-2e h_new + 2 reg w)     (the new h)

Pairs are applied in the order of a seeded hash of ``(i, j)``. To use NumPy on many pairs at
once, the kernel first splits that order into rounds: a pair goes to the first round after the
last round of every earlier pair that shares its user or its repository. Pairs of one round
touch disjoint vectors, and every two pairs that share a vector keep their hash order, so the
rounds give exactly the result of applying the pairs one by one in hash order.

The rounds never change, so they are found once per block (:func:`make_numbering`) and kept with
the pairs; a block whose pairs carry no round yet is split when it is applied.

A user or repository with very many pairs needs as many rounds. So one with more than ``LONG_CHAIN`` pairs in a
block comes before the others. :func:`apply_chain` takes a repository's pairs in hash order, many at once, and
:func:`apply_user` those of a user.
With ``most_updates`` it gets copies instead that share its pairs (:class:`Copies`), so a block needs few
rounds, each of many pairs at once.

The kernel runs under ``cogroup(...).applyInArrow``: the left table holds the block's pairs
``(b, i, j, rating, okey[, round])``, the right table its vectors ``(b, kind, id, vec)``. It returns
every vector it received (updated or not) plus one metric row ``kind = 'M'`` (``id`` = block,
``it`` = iteration) with the summed squared error, taken for each pair just before its update,
the number of updates and, in place of a vector, the most pairs of one id and the most updates of one copy. Metric rows of earlier iterations that arrive with the vectors are
passed through, so several iterations can run as one Spark job and report at its end.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The kernel runs in Python workers. Shipping this module by value lets workers run it without
# the package being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONG_CHAIN = 2_000  # pairs of one user or repository in a block
AT_ONCE = 16_384  # pairs of a round whose vectors are copied at the same time
LINKS = 64  # pairs of a chain that are solved for at once


@dataclass(frozen=True)
class StepParams:
    step: float
    reg: float
    freeze_from: int | None = None  # H positions >= freeze_from are not updated
    half_precision: bool = False  # round all vectors to binary16 after the block
    most_updates: int | None = None  # of one vector in a block; beyond it, copies share the pairs


def _matrix(vecs: pa.ChunkedArray) -> np.ndarray:
    arr = vecs.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    offsets = np.asarray(arr.offsets)
    width = int(offsets[1] - offsets[0])
    if not np.all(np.diff(offsets) == width):
        raise ValueError("factor vectors of one kind must all have the same length")
    values = np.asarray(arr.flatten(), dtype=np.float64)
    return values.reshape(n, width).copy()


def _rounds(a: np.ndarray, c: np.ndarray, n_w: int, n_h: int) -> np.ndarray:
    """Greedy round of each pair (pairs given in application order)."""
    nxt_w = [0] * n_w
    nxt_h = [0] * n_h
    out = np.empty(len(a), dtype=np.int64)
    for lo in range(0, len(a), 1 << 16):  # few Python numbers at a time
        part = []
        for x, y in zip(a[lo : lo + (1 << 16)].tolist(), c[lo : lo + (1 << 16)].tolist()):
            r = nxt_w[x] if nxt_w[x] > nxt_h[y] else nxt_h[y]
            part.append(r)
            nxt_w[x] = nxt_h[y] = r + 1
        out[lo : lo + len(part)] = part
    return out


def apply_chain(w_mat: np.ndarray, h: np.ndarray, a: np.ndarray, r: np.ndarray, params: StepParams) -> float:
    """Apply the pairs of one repository with different users ``a`` one after another, updating ``w_mat`` and ``h``
    in place. Returns the summed squared error.

    Each update shrinks ``h`` and adds a multiple of its user's vector. So the error of a pair is linear in the
    errors before it, and those of ``LINKS`` pairs solve one triangular system.
    """
    k = len(h) if params.freeze_from is None else params.freeze_from
    twice, shrink = 2.0 * params.step, 1.0 - 2.0 * params.step * params.reg
    t = np.arange(LINKS)
    after = np.tril(shrink ** np.maximum(t[:, None] - t, 0))  # what is left of update u after pair t
    before = np.vstack([np.zeros(LINKS), after[:-1]])
    sse = 0.0
    for lo in range(0, len(a), LINKS):
        users = a[lo : lo + LINKS]
        n, w = len(users), w_mat[users]
        own = w[:, :k]
        open_error = r[lo : lo + n] - w[:, k:] @ h[k:] - shrink ** t[:n] * (own @ h[:k])
        try:
            e = np.linalg.solve(np.eye(n) + twice * before[:n, :n] * (own @ own.T), open_error)
        except np.linalg.LinAlgError:  # only after values have overflowed
            e = np.full(n, np.nan)
        sse += float(e @ e)
        h_new = np.tile(h, (n, 1))
        h_new[:, :k] = shrink ** (t[:n, None] + 1) * h[:k] + twice * after[:n, :n] @ (e[:, None] * own)
        w_mat[users] = shrink * w + twice * e[:, None] * h_new
        h[:] = h_new[-1]
    return sse


def apply_user(w: np.ndarray, h_mat: np.ndarray, c: np.ndarray, r: np.ndarray, params: StepParams) -> float:
    """Apply the pairs of one user with different repositories ``c`` one after another, updating ``w`` and ``h_mat``
    in place. Returns the summed squared error.

    A user's vector takes up the square of every error, so there is no linear system to solve as in
    :func:`apply_chain`.
    """
    k = len(w) if params.freeze_from is None else params.freeze_from
    twice, shrink = 2.0 * params.step, 1.0 - 2.0 * params.step * params.reg
    h, errors = h_mat[c], np.empty(len(c))
    for p, (own, rating) in enumerate(zip(h, r.tolist())):
        errors[p] = e = rating - own @ w
        own[:k] = shrink * own[:k] + twice * e * w[:k]
        w[:] = shrink * w + twice * e * own
    h_mat[c] = h
    return float(errors @ errors)


def apply_block(
    w_mat: np.ndarray,
    h_mat: np.ndarray,
    a: np.ndarray,
    c: np.ndarray,
    r: np.ndarray,
    params: StepParams,
    rnd: np.ndarray | None = None,
) -> tuple[float, int]:
    """Apply pairs ``(a[p], c[p], r[p])`` (row indices into ``w_mat`` / ``h_mat``), in the given
    order, updating both matrices in place. ``rnd`` holds their rounds where these are known, and a negative
    number for each repository or user whose pairs are a chain.
    Returns ``(sse, n_updates)``."""
    n = len(a)
    if n == 0:
        return 0.0, 0
    if rnd is None:
        rnd = _rounds(a, c, w_mat.shape[0], h_mat.shape[0])
    order = np.argsort(rnd, kind="stable")
    a, c, r, rnd = a[order], c[order], r[order], rnd[order]
    bounds = np.flatnonzero(np.diff(rnd)) + 1
    starts = np.concatenate(([0], bounds))
    ends = np.concatenate((bounds, [n]))
    s, lam2 = params.step, 2.0 * params.reg
    k = params.freeze_from
    sse = 0.0
    for lo, hi in zip(starts.tolist(), ends.tolist()):
        if rnd[lo] < 0:
            if c[lo] == c[hi - 1]:
                sse += apply_chain(w_mat, h_mat[c[lo]], a[lo:hi], r[lo:hi], params)
            else:
                sse += apply_user(w_mat[a[lo]], h_mat, c[lo:hi], r[lo:hi], params)
            continue
        for at in range(lo, hi, AT_ONCE):
            now = slice(at, min(at + AT_ONCE, hi))
            ai, ci = a[now], c[now]
            w = w_mat[ai]
            h = h_mat[ci]
            e = r[now] - np.einsum("ij,ij->i", w, h)
            sse += float(np.dot(e, e))
            e2 = (2.0 * e)[:, None]
            h_new = h - s * (-e2 * w + lam2 * h)
            if k is not None:
                h_new[:, k:] = h[:, k:]
            w_new = w - s * (-e2 * h_new + lam2 * w)
            h_mat[ci] = h_new
            w_mat[ai] = w_new
    return sse, n


class Copies:
    """Copies of the vectors that more than ``most`` of a block's pairs need.

    ``owner`` holds the vector of each pair, in application order. A vector gets the fewest copies that
    keep each at ``most`` updates, and its pairs go to them in turn. All copies start from the vector,
    and their mean replaces it. ``place`` says which copy a pair updates. With ``most`` None, every
    vector is its own only copy.
    """

    def __init__(self, owner: np.ndarray, n: int, most: int | None):
        self.pairs = np.bincount(owner, minlength=n)
        self.number = np.ones(n, dtype=np.int64) if most is None else np.maximum(1, -(-self.pairs // most))
        self.first = np.cumsum(self.number) - self.number
        self.place = self.first[owner]
        if self.number.max(initial=1) > 1:
            order = np.argsort(owner, kind="stable")
            turn = np.empty(len(owner), dtype=np.int64)
            turn[order] = np.arange(len(owner)) - np.repeat(np.cumsum(self.pairs) - self.pairs, self.pairs)
            self.place = self.place + turn % self.number[owner]

    def spread(self, vectors: np.ndarray) -> np.ndarray:
        return np.repeat(vectors, self.number, axis=0)

    def merge(self, copies: np.ndarray, vectors: np.ndarray) -> None:
        """Put the means of ``copies`` into ``vectors``."""
        single = self.number == 1
        vectors[single] = copies[self.first[single]]
        for k in np.flatnonzero(~single):
            vectors[k] = copies[self.first[k] : self.first[k] + self.number[k]].mean(axis=0)


def make_numbering(most_updates: int | None = None):
    """The function that splits a block's pairs into rounds, for ``applyInArrow``."""

    def number_rounds(pairs: pa.Table) -> pa.Table:
        """The pairs of one block in application order, with the ``round`` of each."""
        i, j, okey = (pairs.column(name).to_numpy() for name in ("i", "j", "okey"))
        order = np.lexsort((j, i, okey))
        rows, a = np.unique(i[order], return_inverse=True)
        cols, c = np.unique(j[order], return_inverse=True)
        own, other = Copies(a, len(rows), most_updates), Copies(c, len(cols), most_updates)
        rounds = np.zeros(len(a), dtype=np.int32)
        for own_id, other_id in ((c, a), (a, c)) if most_updates is None else ():
            open_pairs = np.flatnonzero(rounds == 0)
            for busy in np.flatnonzero(np.bincount(own_id[open_pairs]) > LONG_CHAIN):
                mine = open_pairs[own_id[open_pairs] == busy]
                if len(np.unique(other_id[mine])) == len(mine):
                    rounds[mine] = rounds.min() - 1
        rest = np.flatnonzero(rounds == 0)
        rounds[rest] = _rounds(own.place[rest], other.place[rest], int(own.number.sum()), int(other.number.sum()))
        return pairs.take(pa.array(order)).append_column("round", pa.array(rounds))

    return number_rounds


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands in ``ids``, or any place if it doesn't. Looked up in ascending order, which
    keeps to neighbouring memory and takes a fraction of the time."""
    order, turn = np.argsort(ids, kind="stable"), np.argsort(wanted)
    places = np.empty(len(wanted), dtype=np.int64)
    places[turn] = order[np.minimum(np.searchsorted(ids[order], wanted[turn]), len(ids) - 1)]
    return places


def update_vectors(
    pairs: pa.Table, w_ids: np.ndarray, w_mat: np.ndarray, h_ids: np.ndarray, h_mat: np.ndarray, params: StepParams
) -> tuple[float, int, int, int]:
    """Apply a block's pairs to its vectors in place. Pairs without both vectors are skipped.

    Returns the summed squared error, the number of updates, the most pairs that share an id, and the most
    updates that one vector or copy took.
    """
    if not (pairs.num_rows and len(w_ids) and len(h_ids)):
        return 0.0, 0, 0, 0
    i, j, okey = (pairs.column(name).to_numpy() for name in ("i", "j", "okey"))
    order = slice(None) if np.all(okey[1:] > okey[:-1]) else np.lexsort((j, i, okey))  # they mostly come in order
    i, j, rating = i[order], j[order], pairs.column("rating").to_numpy().astype(np.float64)[order]
    rnd = pairs.column("round").to_numpy()[order] if "round" in pairs.column_names else None
    a, c = _places(w_ids, i), _places(h_ids, j)
    ok = (w_ids[a] == i) & (h_ids[c] == j)
    a, c, rating, rnd = a[ok], c[ok], rating[ok], None if rnd is None else rnd[ok]
    if params.most_updates is None:
        counts = max(np.bincount(a).max(initial=0), np.bincount(c).max(initial=0)) if len(a) else 0
        return *apply_block(w_mat, h_mat, a, c, rating, params, rnd), int(counts), int(counts)
    users, repos = Copies(a, len(w_ids), params.most_updates), Copies(c, len(h_ids), params.most_updates)
    w_copies, h_copies = users.spread(w_mat), repos.spread(h_mat)
    sse, n = apply_block(w_copies, h_copies, users.place, repos.place, rating, params, None if not ok.all() else rnd)
    users.merge(w_copies, w_mat)
    repos.merge(h_copies, h_mat)
    taken = [np.bincount(side.place).max(initial=0) for side in (users, repos)]
    return sse, n, int(max(users.pairs.max(), repos.pairs.max())), int(max(taken))


def make_kernel(params: StepParams, iteration: int = 0):
    """The function handed to ``applyInArrow`` for one iteration."""

    def kernel(key, pairs: pa.Table, all_rows: pa.Table) -> pa.Table:
        block = int(key[0].as_py())
        carried, users, repos = (all_rows.filter(pc.equal(all_rows.column("kind"), kind)) for kind in "MWH")
        w_ids, h_ids = users.column("id").to_numpy(), repos.column("id").to_numpy()
        w_mat, h_mat = _matrix(users.column("vec")), _matrix(repos.column("vec"))
        sse, n, *load = update_vectors(pairs, w_ids, w_mat, h_ids, h_mat, params)
        if params.half_precision:
            w_mat = w_mat.astype(np.float16).astype(np.float64)
            h_mat = h_mat.astype(np.float16).astype(np.float64)
        n_w, n_h = len(w_ids), len(h_ids)
        kind = pa.concat_arrays([pa.repeat("W", n_w), pa.repeat("H", n_h), pa.repeat("M", 1)])
        out_ids = pa.array(np.concatenate([w_ids, h_ids, [block]]).astype(np.int64))
        width_w = w_mat.shape[1] if n_w else 0
        width_h = h_mat.shape[1] if n_h else 0
        offsets = np.concatenate(
            [
                np.arange(n_w + 1, dtype=np.int64) * width_w,
                n_w * width_w + np.arange(1, n_h + 1, dtype=np.int64) * width_h,
                [n_w * width_w + n_h * width_h + len(load)],
            ]
        )
        values = np.concatenate([w_mat.reshape(-1), h_mat.reshape(-1), load])
        vec = pa.ListArray.from_arrays(
            pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.float32 if params.half_precision else np.float64))
        )
        sse_col, n_col, it_col = (
            pa.concat_arrays([pa.nulls(n_w + n_h, kind_of), pa.array([value], kind_of)])
            for value, kind_of in ((float(sse), pa.float64()), (int(n), pa.int64()), (int(iteration), pa.int32()))
        )
        out = pa.Table.from_arrays(
            [kind, out_ids, vec, sse_col, n_col, it_col], names=["kind", "id", "vec", "sse", "n", "it"]
        )
        if carried.num_rows:
            out = pa.concat_tables([out, carried.select(out.column_names).cast(out.schema)])
        return out

    return kernel


# Packed parts: one row holds the ids and vectors of a part of one side, or what a block measured. Both are the bytes
# of NumPy arrays, which Spark moves as they are; it would convert lists value by value, several times a step.
PART_SCHEMA = "kind STRING, part INT, ids BINARY, vec BINARY, sse DOUBLE, n BIGINT, it INT, most_pairs BIGINT, most_updates BIGINT"
MEASURED = {"sse": pa.float64(), "n": pa.int64(), "it": pa.int32(), "most_pairs": pa.int64(), "most_updates": pa.int64()}


def _stored(half_precision: bool) -> type:
    return np.float16 if half_precision else np.float64


def _one_row(kind: str, part: int, ids: np.ndarray, values: np.ndarray, measured: tuple = (None,) * len(MEASURED)) -> pa.Table:
    # The bytes of the arrays themselves, not copies of them.
    whole = lambda array: pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(np.array([0, array.nbytes], dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(array))]
    )
    return pa.table({
        "kind": pa.array([kind]), "part": pa.array([part], pa.int32()), "ids": whole(ids), "vec": whole(values),
        **{name: pa.array([value], of) for (name, of), value in zip(MEASURED.items(), measured)},
    })


def make_packing(half_precision: bool = False):
    """The function that packs all ``(id, vec)`` of a part into one row, for ``applyInArrow``."""

    def pack_part(key: tuple, vectors: pa.Table) -> pa.Table:
        flat = vectors.column("vec").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ids = vectors.column("id").to_numpy()
        return _one_row(key[0].as_py(), key[1].as_py(), ids, flat.astype(_stored(half_precision), copy=False))

    return pack_part


def _numbers(cell: pa.Scalar, stored: type) -> np.ndarray:
    """The array in a packed cell, not copied. Checkpoints of earlier versions hold lists."""
    return cell.values.to_numpy() if isinstance(cell, pa.ListScalar) else np.frombuffer(cell.as_buffer(), dtype=stored)


def _rows_of(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    for at in range(table.num_rows):
        yield {name: table.column(name)[at] for name in table.schema.names}


def make_unpacking(half_precision: bool = False):
    """The function that turns packed rows into ``kind, id, vec``, for ``mapInArrow``."""
    value = np.float32 if half_precision else np.float64

    def unpack_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows_of(batch):
                ids, values = _numbers(row["ids"], np.int64), _numbers(row["vec"], _stored(half_precision))
                width = len(values) // max(len(ids), 1)
                for lo in range(0, len(ids), 10_000):
                    some = ids[lo : lo + 10_000]
                    offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * np.int32(width))
                    vec = pa.ListArray.from_arrays(offsets, pa.array(values[lo * width : (lo + len(some)) * width].astype(value)))
                    yield pa.record_batch({"kind": pa.repeat(row["kind"], len(some)), "id": pa.array(some), "vec": vec})

    return unpack_parts


def make_part_kernel(params: StepParams, iteration: int):
    """The kernel for vectors that come as packed parts, one of users and one of repositories to a block."""
    stored = _stored(params.half_precision)

    def packed_kernel(key: tuple, pairs: pa.Table, parts: pa.Table) -> pa.Table:
        measured = parts.filter(pc.equal(parts.column("kind"), "M"))
        held = {row["kind"].as_py(): row for row in _rows_of(parts) if row["kind"].as_py() != "M"}
        ids = {kind: _numbers(held[kind]["ids"], np.int64) if kind in held else np.zeros(0, np.int64) for kind in "WH"}
        # The only copy of the vectors: it is updated in place and handed back as it is.
        vectors = {
            kind: np.array(_numbers(held[kind]["vec"], stored), dtype=np.float64).reshape(len(ids[kind]), -1) if len(ids[kind]) else np.zeros((0, 0))
            for kind in "WH"
        }
        sse, n, *load = update_vectors(pairs, ids["W"], vectors["W"], ids["H"], vectors["H"], params)
        out = [
            _one_row(kind, held[kind]["part"].as_py(), ids[kind], vectors[kind].reshape(-1).astype(stored, copy=False))
            for kind in "WH" if kind in held
        ]
        none = np.zeros(0)
        out.append(_one_row("M", key[0].as_py(), none, none, (float(sse), int(n), int(iteration), *load)))
        return pa.concat_tables([*out, measured.select(out[0].column_names).cast(out[0].schema)] if measured.num_rows else out)

    return packed_kernel


def packed_schema(half_precision: bool = False) -> str:
    """Schema of packed blocks: per row block its ids and vectors, those of one column block, and what the
    last iteration measured."""
    vector = "ARRAY<FLOAT>" if half_precision else "ARRAY<DOUBLE>"
    return (
        f"key INT, cb INT, w_ids ARRAY<BIGINT>, w {vector}, h_ids ARRAY<BIGINT>, h {vector}, "
        "sse DOUBLE, n BIGINT, it INT, most_pairs BIGINT, most_updates BIGINT"
    )


def make_packed_kernel(params: StepParams, iteration: int):
    """The kernel for blocks that come as one row: ``(key, cb, w_ids, w, h_ids, h)``, all vectors of a side
    in one array."""

    def kernel(key, pairs: pa.Table, block: pa.Table) -> pa.Table:
        arrays = {name: block.column(name).combine_chunks().flatten() for name in ("w_ids", "w", "h_ids", "h")}
        w_ids, h_ids = arrays["w_ids"].to_numpy(), arrays["h_ids"].to_numpy()
        w_mat, h_mat = (
            np.array(arrays[side], dtype=np.float64).reshape(len(ids), -1 if len(ids) else 0) for side, ids in (("w", w_ids), ("h", h_ids))
        )
        sse, n, most_pairs, most_updates = update_vectors(pairs, w_ids, w_mat, h_ids, h_mat, params)
        stored = np.float16 if params.half_precision else np.float64
        value = np.float32 if params.half_precision else np.float64
        whole = lambda array: pa.ListArray.from_arrays(pa.array([0, len(array)], pa.int32()), pa.array(array))
        return pa.table({
            "key": block.column("key"), "cb": block.column("cb"),
            "w_ids": whole(w_ids), "w": whole(w_mat.reshape(-1).astype(stored).astype(value)),
            "h_ids": whole(h_ids), "h": whole(h_mat.reshape(-1).astype(stored).astype(value)),
            "sse": [float(sse)], "n": pa.array([n], pa.int64()), "it": pa.array([iteration], pa.int32()),
            "most_pairs": pa.array([most_pairs], pa.int64()), "most_updates": pa.array([most_updates], pa.int64()),
        })

    return kernel
