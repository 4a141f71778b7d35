"""A small causal self-attention model over subword ids, trained and applied in numpy.

Each position attends to the ids before it in its window. The next id is predicted in two steps:
its class from the attended state, then the id from its share of the class. Frequent ids are
classes of their own; the others are grouped by the ids they stand next to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

WINDOW, CONTEXT = 64, 16  # a window's positions, and how many of them repeat the window before
SINGLE = 128  # so many of the most frequent ids are classes of their own
NEIGHBOUR_CELLS = 2 * (SINGLE + 1)  # of each id
LN_2 = np.float32(np.log(2))


def windows(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over sequences that stand end to end.

    Returns the input ids, the ids to predict, which predictions count (each once over all windows)
    and the sequence of each window.
    """
    lengths = np.diff(bounds) - 1  # predictions
    step = WINDOW - CONTEXT
    count = np.where(lengths > WINDOW, 1 + -(-(lengths - WINDOW) // step), 1) * (lengths > 0)
    owner = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = (number * step)[:, None] + np.arange(WINDOW)
    inside = at < lengths[owner][:, None]
    place = np.minimum(bounds[owner][:, None] + at, len(ids) - 2)
    counted = inside & ((number == 0)[:, None] | (np.arange(WINDOW) >= CONTEXT))
    return ids[place], ids[place + 1], counted, owner


def frequent_columns(counts: np.ndarray, single: int = SINGLE) -> np.ndarray:
    """The rank of each of the ``single`` most frequent ids, and ``single`` for all others."""
    frequent = np.argsort(-counts, kind="stable")[:single]
    column = np.full(len(counts), single)
    column[frequent] = np.arange(len(frequent))
    return column


def neighbour_keys(ids: np.ndarray, bounds: np.ndarray, column: np.ndarray, single: int = SINGLE) -> np.ndarray:
    """For each id and each id next to it in its sequence: the cell of a table with a row per id.

    A row has the columns of the ids before it, then those of the ids after it.
    """
    width = single + 1
    inside = np.ones(max(len(ids) - 1, 0), dtype=bool)
    inside[bounds[1:-1] - 1] = False
    left, right = ids[:-1][inside], ids[1:][inside]
    return np.concatenate([right * 2 * width + column[left], left * 2 * width + width + column[right]])


def group_ids(counts: np.ndarray, near: np.ndarray, single: int = SINGLE, groups: int = 96) -> tuple[np.ndarray, np.ndarray]:
    """The class of each id, and the log share of each id within its class.

    ``counts`` says how often each id occurs, ``near`` how often in each cell of ``neighbour_keys``.
    """
    rng = np.random.default_rng(3)
    column = frequent_columns(counts, single)
    label = np.full(len(counts), single + groups)  # ids that hardly occur share one class
    known = np.flatnonzero((counts >= 3) & (column == single))
    if len(known) > groups:
        points = near.reshape(len(counts), -1)[known].astype(np.float32)
        points = np.sqrt(points / np.maximum(points.sum(axis=1, keepdims=True), 1))
        centres = points[rng.choice(len(points), groups, replace=False)]
        for _ in range(10):
            own = (points @ centres.T).argmax(axis=1)
            for g in np.unique(own):
                centres[g] = points[own == g].mean(axis=0)
            centres /= np.sqrt((centres**2).sum(axis=1, keepdims=True)) + 1e-9
        label[known] = single + own
    label[column < single] = column[column < single]
    smooth = counts + 0.05
    return label, np.log(smooth / np.bincount(label, smooth)[label]).astype(np.float32)


def classes_of(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """``group_ids`` for one sequence of ids in memory."""
    counts = np.bincount(ids, minlength=vocabulary)
    keys = neighbour_keys(ids, np.array([0, len(ids)]), frequent_columns(counts))
    return group_ids(counts, np.bincount(keys, minlength=vocabulary * NEIGHBOUR_CELLS))


@dataclass
class AttentionModel:
    embedding: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray  # added to the attention of an id so many places back
    output: np.ndarray
    offset: np.ndarray
    label: np.ndarray
    share: np.ndarray

    def weight_rows(self) -> np.ndarray:
        """All weights as rows as wide as an embedding; the row of an id's embedding has the id's number."""
        size = self.embedding.shape[1]
        ends = [np.pad(v, (0, -len(v) % size)).reshape(-1, size) for v in (self.offset, self.distance)]
        return np.concatenate([self.embedding, self.query, self.key, self.value, self.output.T, *ends])

    def with_weight_rows(self, rows: np.ndarray) -> AttentionModel:
        """A model with these weights and the classes of this one."""
        size = self.embedding.shape[1]
        lengths = [len(self.embedding), size, size, size, len(self.offset), -(-len(self.offset) // size)]
        e, q, k, v, output, offset, distance = np.split(rows.astype(np.float32), np.cumsum(lengths))
        last = distance.ravel()[: len(self.distance)].copy(), output.T.copy(), offset.ravel()[: len(self.offset)].copy()
        return AttentionModel(e.copy(), q.copy(), k.copy(), v.copy(), *last, self.label, self.share)

    def tables(self) -> tuple[np.ndarray, ...]:
        """What positions need to attend and to predict, each with a last column or row for constants.

        A row per id ends with 1: it adds up the attention weights, and takes the offsets of the
        output. One layer needs the product of query and key only, not the two of them. The output is
        in units of ln 2, since numpy raises 2 to a power in half the time that it needs for e.
        """
        rows = np.pad(self.embedding, ((0, 0), (0, 1)), constant_values=1)
        return rows, *self._weights()

    def _weights(self) -> tuple[np.ndarray, ...]:
        back = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        mask = np.where(back >= 0, self.distance[np.maximum(back, 0)], np.float32(-1e9)).astype(np.float32)
        asks = self.query @ self.key.T * np.float32(self.embedding.shape[1] ** -0.5)
        return np.pad(asks, (0, 1)), mask, np.pad(self.value, (0, 1)), np.concatenate([self.output, self.offset[None]]) / LN_2

    def score(self, ids: np.ndarray, bounds: np.ndarray, tables: tuple[np.ndarray, ...], batch: int = 256) -> np.ndarray:
        """Natural log probability of each sequence after its first id."""
        total = np.zeros(len(bounds) - 1)
        if len(ids) < 2:
            return total
        table, *weights = tables
        x, y, counted, owner = windows(ids, bounds)
        for at in range(0, len(x), batch):
            a, b, c = x[at : at + batch], y[at : at + batch], counted[at : at + batch]
            value = np.zeros(len(a))
            for some, first, last in _parts(c):
                goal = b[some, first:last].ravel()
                state, likely, sums = _predict(table.take(a[some, :last], axis=0), first, *weights)[-3:]
                hit = likely[self.label[goal], np.arange(len(goal))]
                found = np.log(np.maximum(hit, 1e-30) / sums)
                small = np.flatnonzero(hit < 1e-30)  # single precision may have rounded these to 0
                if len(small):
                    logits = state[small].astype(np.float64) @ weights[-1] * np.log(2)
                    found[small] = logits[np.arange(len(small)), self.label[goal[small]]] - np.logaddexp.reduce(logits, axis=1)
                found += self.share[goal]
                value[some] += np.where(c[some, first:last], found.reshape(-1, last - first), 0).sum(axis=1)
            total += np.bincount(owner[at : at + batch], value, minlength=len(total))
        return total


def _parts(counted: np.ndarray, size: int = 16) -> Iterator[tuple[np.ndarray | slice, int, int]]:
    """Windows and the range of their positions to predict from, few enough at a time for a processor's cache.

    The first positions count only where no window came before.
    """
    begins = np.flatnonzero(counted[:, 0])
    if len(begins):
        yield begins, 0, CONTEXT
    for at in range(0, len(counted), size):
        yield slice(at, at + size), CONTEXT, WINDOW


def _exponentials(scores: Callable[[], np.ndarray], axis: int, power: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Powers (of e or 2) of scores and their sums along an axis, both but for a factor that leaves their ratio.

    The factor is 1 unless a sum leaves the range of single precision; only then scores are made again.
    """
    x = scores()
    with np.errstate(over="ignore"):
        power(x, out=x)
    ones = np.ones(x.shape[axis], np.float32)
    total = ones @ x if axis == 0 else x @ ones
    if not (total.min() > 1e-30 and total.max() < 1e30):
        x = scores()
        x -= x.max(axis=axis, keepdims=True)
        power(x, out=x)
        total = x.sum(axis=axis)
    return x, total


def _predict(rows: np.ndarray, first: int, asks: np.ndarray, mask: np.ndarray, value: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, ...]:
    """All steps from rows of ``tables`` to the probabilities of classes, for the positions from ``first`` on.

    Returns these positions' rows, what they ask for, their attention weights and the sums of these,
    what they see, their states, a row per class with multiples of its probabilities, and the sums
    of these over all classes.
    """
    own = rows[:, first:].reshape(-1, rows.shape[2])
    q = (own @ asks).reshape(len(rows), -1, rows.shape[2])
    near = mask[first : rows.shape[1], : rows.shape[1]]
    keys = np.ascontiguousarray(rows.transpose(0, 2, 1))
    weight, sums = _exponentials(lambda: np.add(s := q @ keys, near, out=s), 2, np.exp)
    sums = sums.reshape(-1, 1)
    view = (weight @ rows).reshape(own.shape)
    view /= sums
    state = view @ value
    state += own
    return own, q, weight, sums, view, state, *_exponentials(lambda: output.T @ state.T, 0, np.exp2)


NAMES = ["embedding", "query", "key", "value", "distance", "output", "offset"]


def begin(vocabulary: int, classes: tuple[np.ndarray, np.ndarray], size: int = 24) -> tuple[AttentionModel, dict[str, np.ndarray]]:
    """A model with random weights for the classes and shares of ``group_ids``, and the record of its steps."""
    rng = np.random.default_rng(17)
    label, share = classes
    n = int(label.max()) + 1
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    m = AttentionModel(
        draw(vocabulary, size), draw(size, size), draw(size, size), draw(size, size), np.zeros(WINDOW, np.float32), draw(size, n), np.zeros(n, np.float32), label, share
    )
    return m, {name: np.full_like(getattr(m, name), 1e-6) for name in NAMES}


def train(ids: np.ndarray, bounds: np.ndarray, vocabulary: int, passes: int = 3) -> AttentionModel:
    """A model fitted to sequences of ids in memory, which also give the classes."""
    few = np.zeros(vocabulary, np.int64), np.full(vocabulary, -np.log(vocabulary), np.float32)
    m, seen = begin(vocabulary, classes_of(ids, vocabulary) if len(ids) > 1 else few)
    fit(m, seen, ids, bounds, range(passes))
    return m


def fit(m: AttentionModel, seen: dict[str, np.ndarray], ids: np.ndarray, bounds: np.ndarray, turns: range, batch: int = 64, rate: float = 0.05) -> None:
    """Moves all weights towards sequences of ids by stochastic gradient descent with per-weight steps.

    Each turn goes once over the sequences; later turns take smaller steps.
    """
    if len(ids) < 2:
        return
    rng = np.random.default_rng(17)
    size = m.embedding.shape[1]
    x, y, counted, _ = windows(ids, bounds)
    goal = m.label[y]
    back = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0).ravel()
    scale = np.float32(size**-0.5)
    table = m.tables()[0]
    for turn in turns:
        order = rng.permutation(len(x))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            a, c, b = x[chosen], counted[chosen], goal[chosen]
            rows, weights = table.take(a, axis=0), m._weights()
            asks, _, value, output = weights
            output = output * LN_2
            d_rows, d_asks, d_mask, d_value, d_output = (np.zeros_like(w) for w in (rows, *weights))
            share = c / np.float32(max(c.sum(), 1))  # of each prediction in the mean over the batch
            for some, first, last in _parts(c):
                near = rows[some, :last]
                own, q, weight, sums, view, state, p, total = _predict(near, first, *weights)
                p[b[some, first:last].ravel(), np.arange(len(total))] -= total
                part = (share[some, first:last].ravel() / total)[:, None]
                d_output += (p @ (state * part)).T
                d_state = p.T @ output.T
                d_state *= part
                d_state[:, -1] = 0
                d_value += view.T @ d_state
                d_view = d_state @ value.T
                d_view[:, -1] = -((d_view * view) @ np.ones(size + 1, np.float32))
                d_view /= sums
                d_view = d_view.reshape(q.shape)
                d_weight = d_view @ near.transpose(0, 2, 1)
                d_weight *= weight
                d_mask[first:last, :last] += d_weight.sum(axis=0)
                d_q = (d_weight @ near).reshape(own.shape)
                d_asks += own.T @ d_q
                d_near = weight.transpose(0, 2, 1) @ d_view
                d_near += d_weight.transpose(0, 2, 1) @ q
                d_state += d_q @ asks.T
                d_near[:, first:] += d_state.reshape(q.shape)
                d_rows[some, :last] += d_near
            place = np.argsort(a, axis=None)
            ordered = a.ravel()[place]
            begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            used = ordered[begins]
            d_used = np.add.reduceat(d_rows.reshape(-1, size + 1).take(place, axis=0), begins, axis=0)[:, :size]
            d_asks = d_asks[:size, :size] * scale
            grads = {
                "query": d_asks @ m.key,
                "key": d_asks.T @ m.query,
                "value": d_value[:size, :size],
                "distance": np.bincount(back, np.tril(d_mask).ravel(), minlength=WINDOW),
                "output": d_output[:size],
                "offset": d_output[size],
            }
            step = np.float32(rate / (1 + turn))
            for n, g in grads.items():
                seen[n] = 0.99 * seen[n] + 0.01 * g**2
                getattr(m, n)[...] -= step * 0.3 * g / np.sqrt(seen[n] + 1e-12)
            past = seen["embedding"][used] + d_used**2
            seen["embedding"][used] = past
            table[used, :size] -= step * 5 * d_used / np.sqrt(past)
    m.embedding[...] = table[:, :size]
