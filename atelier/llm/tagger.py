"""A small character tagger in numpy: a bidirectional LSTM whose outputs are scored by a linear-chain CRF."""

import numpy as np

SYMBOLS = 98       # printable ASCII, line break, anything else, padding
PADDING = 97


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 32, np.where(codes == 10, 95, 96))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsumexp(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def initial(labels: int, hidden: int = 16, seed: int = 0) -> dict[str, np.ndarray]:
    """Random starting weights; a plain dictionary of arrays, small enough to ship to every task."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.3 / np.sqrt(max(1, shape[0] / 16)), shape)
    weights = {"out": normal(2 * hidden, labels), "out_bias": np.zeros(labels), "moves": np.zeros((labels, labels))}
    for side in "fb":
        bias = np.zeros(4 * hidden)
        bias[hidden:2 * hidden] = 1.0          # remember by default
        weights |= {f"{side}_in": normal(SYMBOLS, 4 * hidden), f"{side}_state": normal(hidden, 4 * hidden), f"{side}_bias": bias}
    return weights


def _run(w, side, x, keep=False):
    """States of one direction for ``x`` (windows by places), and with ``keep`` what the backward pass needs."""
    n, places = x.shape
    hidden = w[f"{side}_state"].shape[0]
    h, c = np.zeros((n, hidden)), np.zeros((n, hidden))
    states, kept = np.empty((n, places, hidden)), []
    for t in range(places) if side == "f" else range(places - 1, -1, -1):
        z = w[f"{side}_in"][x[:, t]] + h @ w[f"{side}_state"] + w[f"{side}_bias"]
        gates = _sigmoid(z[:, :3 * hidden])
        new = np.tanh(z[:, 3 * hidden:])
        before = (h, c)
        c = gates[:, hidden:2 * hidden] * c + gates[:, :hidden] * new
        squashed = np.tanh(c)
        h = gates[:, 2 * hidden:] * squashed
        states[:, t] = h
        if keep:
            kept.append((t, gates, new, squashed, *before))
    return states, kept


def _run_back(w, side, x, kept, grad, out):
    hidden = w[f"{side}_state"].shape[0]
    dh, dc = np.zeros((len(x), hidden)), np.zeros((len(x), hidden))
    for name in ("in", "state", "bias"):
        out[f"{side}_{name}"] = np.zeros_like(w[f"{side}_{name}"])
    for t, gates, new, squashed, h, c in reversed(kept):
        dh = dh + grad[:, t]
        i, f, o = gates[:, :hidden], gates[:, hidden:2 * hidden], gates[:, 2 * hidden:]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.hstack([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)])
        np.add.at(out[f"{side}_in"], x[:, t], dz)
        out[f"{side}_state"] += h.T @ dz
        out[f"{side}_bias"] += dz.sum(axis=0)
        dh, dc = dz @ w[f"{side}_state"].T, dc * f


def scores(w, x):
    """Score of each label at each place of each window."""
    return np.concatenate([_run(w, "f", x)[0], _run(w, "b", x)[0]], axis=2) @ w["out"] + w["out_bias"]


def loss(w, x, y):
    """Mean negative log-likelihood of the label sequences ``y``, and its gradient."""
    (forward, kept_f), (backward, kept_b) = _run(w, "f", x, keep=True), _run(w, "b", x, keep=True)
    states = np.concatenate([forward, backward], axis=2)
    unary = states @ w["out"] + w["out_bias"]
    n, places, labels = unary.shape
    moves, rows = w["moves"], np.arange(n)
    alpha, beta = np.empty_like(unary), np.zeros_like(unary)
    alpha[:, 0] = unary[:, 0]
    for t in range(1, places):
        alpha[:, t] = unary[:, t] + _logsumexp(alpha[:, t - 1, :, None] + moves, 1)
    for t in range(places - 2, -1, -1):
        beta[:, t] = _logsumexp(moves + (unary[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
    total = _logsumexp(alpha[:, -1], 1)
    gold = unary[rows[:, None], np.arange(places), y].sum(axis=1) + moves[y[:, :-1], y[:, 1:]].sum(axis=1)

    d_unary = np.exp(alpha + beta - total[:, None, None])
    d_unary[rows[:, None], np.arange(places), y] -= 1
    pairs = np.exp(alpha[:, :-1, :, None] + moves + (unary[:, 1:] + beta[:, 1:])[:, :, None, :] - total[:, None, None, None])
    d_moves = pairs.sum(axis=(0, 1))
    np.add.at(d_moves, (y[:, :-1].ravel(), y[:, 1:].ravel()), -1)
    grad = {"moves": d_moves, "out": np.einsum("nth,ntk->hk", states, d_unary), "out_bias": d_unary.sum(axis=(0, 1))}
    d_states = d_unary @ w["out"].T
    hidden = forward.shape[2]
    _run_back(w, "f", x, kept_f, d_states[:, :, :hidden], grad)
    _run_back(w, "b", x, kept_b, d_states[:, :, hidden:], grad)
    return (total - gold).sum() / n, {k: v / n for k, v in grad.items()}


def fit(x, y, labels: int, steps: int = 200, batch: int = 64, rate: float = 0.02, hidden: int = 16, seed: int = 0):
    """Weights after ``steps`` steps of Adam on random batches; the same input gives the same weights."""
    rng, w = np.random.default_rng(seed), initial(labels, hidden, seed)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(x) else 1):
        rows = rng.integers(0, len(x), min(batch, len(x)))
        _, grad = loss(w, x[rows], y[rows])
        size = np.sqrt(sum((g ** 2).sum() for g in grad.values()))
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            g = g * min(1.0, 5 / (size + 1e-9))
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g ** 2
            w[k] = w[k] - pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return w


def decode(w, x) -> np.ndarray:
    """The most likely label sequence of each window (Viterbi)."""
    unary, moves = scores(w, x), w["moves"]
    n, places, _ = unary.shape
    best, came = unary[:, 0], np.empty(unary.shape, dtype=np.int8)
    for t in range(1, places):
        step = best[:, :, None] + moves
        came[:, t] = step.argmax(axis=1)
        best = step.max(axis=1) + unary[:, t]
    labels = np.empty((n, places), dtype=np.int64)
    labels[:, -1] = best.argmax(axis=1)
    for t in range(places - 1, 0, -1):
        labels[:, t - 1] = came[np.arange(n), t, labels[:, t]]
    return labels
