"""The small LSTM forecaster: one input step, 5 units, zero initial state, dense output.

With a single time step and a zero state the forget gate and the recurrent
weights have no effect, leaving 36 parameters, stored in this order:
``Wi, Wg, Wo`` (input weights of the input, cell and output gates, 5 each),
``bi, bg, bo`` (their biases, 5 each), ``w`` (output weights, 5) and ``b``::

    i = sigmoid(Wi x + bi),  g = tanh(Wg x + bg),  o = sigmoid(Wo x + bo)
    prediction = sum(w * o * tanh(i * g)) + b

:func:`net_column` is the same network as a Spark column expression, so
registered models are scored without leaving the JVM.  :func:`train` fits it
with NumPy inside a task: mean squared error, Adam, Glorot-uniform weights and
zero biases, seeded by a user seed and the series key.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = 5
N_WEIGHTS = 7 * UNITS + 1
EPOCHS = 20
BATCH = 10
LEARNING_RATE = 0.001
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-7


def _split(theta: np.ndarray):
    u = UNITS
    return (theta[0:u], theta[u:2 * u], theta[2 * u:3 * u], theta[3 * u:4 * u],
            theta[4 * u:5 * u], theta[5 * u:6 * u], theta[6 * u:7 * u], theta[7 * u])


def _sigmoid(a):
    return 1.0 / (1.0 + np.exp(-a))


def predict(theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Network output for scaled inputs ``x``."""
    wi, wg, wo, bi, bg, bo, w, b = _split(np.asarray(theta, float))
    x = np.asarray(x, float)[:, None]
    i = _sigmoid(x * wi + bi)
    g = np.tanh(x * wg + bg)
    o = _sigmoid(x * wo + bo)
    return (o * np.tanh(i * g)) @ w + b


def loss_and_grad(theta: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error over a batch and its gradient with respect to the 36 weights."""
    wi, wg, wo, bi, bg, bo, w, b = _split(theta)
    xc = x[:, None]
    i = _sigmoid(xc * wi + bi)
    g = np.tanh(xc * wg + bg)
    o = _sigmoid(xc * wo + bo)
    tc = np.tanh(i * g)
    h = o * tc
    p = h @ w + b
    r = p - y
    loss = float(np.mean(r * r))
    dp = 2.0 * r / len(y)
    dh = dp[:, None] * w
    dai = dh * o * (1.0 - tc * tc) * g * i * (1.0 - i)
    dag = dh * o * (1.0 - tc * tc) * i * (1.0 - g * g)
    dao = dh * tc * o * (1.0 - o)
    grad = np.concatenate([
        (dai * xc).sum(0), (dag * xc).sum(0), (dao * xc).sum(0),
        dai.sum(0), dag.sum(0), dao.sum(0),
        h.T @ dp, [dp.sum()],
    ])
    return loss, grad


def key_seed(seed: int, key: tuple) -> np.random.Generator:
    """A generator seeded by the user seed and a stable hash of the series key."""
    text = "\u001f".join("" if k is None else str(k) for k in key)
    return np.random.default_rng([int(seed) & 0xFFFFFFFF, zlib.crc32(text.encode("utf-8"))])


def init_weights(rng: np.random.Generator) -> np.ndarray:
    """Glorot-uniform input and output weights, zero biases."""
    kernel_limit = np.sqrt(6.0 / (1 + 4 * UNITS))   # gate kernel of shape (1, 4 * units)
    dense_limit = np.sqrt(6.0 / (UNITS + 1))         # output kernel of shape (units, 1)
    theta = np.zeros(N_WEIGHTS)
    theta[0:3 * UNITS] = rng.uniform(-kernel_limit, kernel_limit, 3 * UNITS)
    theta[6 * UNITS:7 * UNITS] = rng.uniform(-dense_limit, dense_limit, UNITS)
    return theta


def train(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, epochs: int = EPOCHS,
          batch: int = BATCH) -> tuple[np.ndarray, float]:
    """Fit the network on scaled pairs ``x -> y`` with Adam; return weights and final loss."""
    x = np.asarray(x, float)
    y = np.asarray(y, float)
    theta = init_weights(rng)
    m = np.zeros(N_WEIGHTS)
    v = np.zeros(N_WEIGHTS)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), batch):
            idx = order[start:start + batch]
            _, grad = loss_and_grad(theta, x[idx], y[idx])
            step += 1
            m = BETA1 * m + (1 - BETA1) * grad
            v = BETA2 * v + (1 - BETA2) * grad * grad
            m_hat = m / (1 - BETA1 ** step)
            v_hat = v / (1 - BETA2 ** step)
            theta = theta - LEARNING_RATE * m_hat / (np.sqrt(v_hat) + EPSILON)
    final = float(np.mean((predict(theta, x) - y) ** 2))
    return theta, final



def net_column(x: Column, weights: Column) -> Column:
    """The network as a Spark expression of a scaled input and a 36-value weight array."""
    def wt(k: int) -> Column:
        return F.get(weights, k)

    total = None
    for j in range(UNITS):
        i = 1 / (1 + F.exp(-(wt(j) * x + wt(3 * UNITS + j))))
        g = F.tanh(wt(UNITS + j) * x + wt(4 * UNITS + j))
        o = 1 / (1 + F.exp(-(wt(2 * UNITS + j) * x + wt(5 * UNITS + j))))
        term = wt(6 * UNITS + j) * o * F.tanh(i * g)
        total = term if total is None else total + term
    return total + wt(7 * UNITS)


# ---- many series at once ---------------------------------------------------------------------

def _split_many(theta: np.ndarray):
    u = UNITS
    cols = [theta[:, k * u:(k + 1) * u][:, None, :] for k in range(7)]
    return (*cols, theta[:, 7 * u][:, None])


def _grad_many(theta: np.ndarray, x: np.ndarray, y: np.ndarray, ok: np.ndarray) -> np.ndarray:
    """Mean-squared-error gradients of ``S`` networks, each on its own batch.

    ``x``, ``y`` and ``ok`` are ``(S, B)``; slots where ``ok`` is false are
    padding and contribute nothing.  Every reduction runs over an axis of fixed
    length (the batch width or the units), so each series' gradient does not
    depend on which other series share the call.
    """
    wi, wg, wo, bi, bg, bo, w, b = _split_many(theta)
    xc = x[:, :, None]
    i = _sigmoid(xc * wi + bi)
    g = np.tanh(xc * wg + bg)
    o = _sigmoid(xc * wo + bo)
    tc = np.tanh(i * g)
    h = o * tc
    p = (h * w).sum(axis=2) + b
    n = np.maximum(ok.sum(axis=1), 1)[:, None]
    dp = np.where(ok, 2.0 * (p - y) / n, 0.0)
    dh = dp[:, :, None] * w
    dc = dh * o * (1.0 - tc * tc)
    dai = dc * g * i * (1.0 - i)
    dag = dc * i * (1.0 - g * g)
    dao = dh * tc * o * (1.0 - o)
    return np.concatenate([
        (dai * xc).sum(axis=1), (dag * xc).sum(axis=1), (dao * xc).sum(axis=1),
        dai.sum(axis=1), dag.sum(axis=1), dao.sum(axis=1),
        (h * dp[:, :, None]).sum(axis=1), dp.sum(axis=1)[:, None],
    ], axis=1)


def predict_many(theta: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Outputs of ``S`` networks (rows of ``theta``) for inputs ``x`` of shape ``(S, B)``."""
    wi, wg, wo, bi, bg, bo, w, b = _split_many(theta)
    xc = x[:, :, None]
    i = _sigmoid(xc * wi + bi)
    g = np.tanh(xc * wg + bg)
    o = _sigmoid(xc * wo + bo)
    return (o * np.tanh(i * g) * w).sum(axis=2) + b


def train_many(xs: list[np.ndarray], ys: list[np.ndarray], rngs: list[np.random.Generator],
               epochs: int = EPOCHS, batch: int = BATCH) -> tuple[np.ndarray, np.ndarray]:
    """Train one network per series in lock step; returns weights ``(S, 36)`` and final losses.

    Each series keeps its own generator (initial weights, then one shuffle per
    epoch), its own mini-batches and its own Adam step count; a series with
    fewer batches simply stops updating earlier in each epoch.  The result for
    a series is the same whichever series are trained beside it.
    """
    s_count = len(xs)
    sizes = np.array([len(x) for x in xs])
    width = int(sizes.max()) if s_count else 0
    n_batches = -(-sizes // batch)
    slots = int(n_batches.max()) * batch if s_count else 0
    xm = np.zeros((s_count, width))
    ym = np.zeros((s_count, width))
    for k in range(s_count):
        xm[k, :sizes[k]] = xs[k]
        ym[k, :sizes[k]] = ys[k]
    theta = np.stack([init_weights(r) for r in rngs]) if s_count else np.zeros((0, N_WEIGHTS))
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    steps = np.zeros(s_count)
    rows = np.arange(s_count)[:, None]
    for _ in range(epochs):
        order = np.zeros((s_count, slots), dtype=np.int64)
        valid = np.zeros((s_count, slots), dtype=bool)
        for k in range(s_count):
            order[k, :sizes[k]] = rngs[k].permutation(sizes[k])
            valid[k, :sizes[k]] = True
        for start in range(0, slots, batch):
            idx = order[:, start:start + batch]
            ok = valid[:, start:start + batch]
            active = ok.any(axis=1)
            grad = _grad_many(theta, xm[rows, idx], ym[rows, idx], ok)
            steps = steps + active
            m = np.where(active[:, None], BETA1 * m + (1 - BETA1) * grad, m)
            v = np.where(active[:, None], BETA2 * v + (1 - BETA2) * grad * grad, v)
            t = np.maximum(steps, 1)[:, None]
            m_hat = m / (1 - BETA1 ** t)
            v_hat = v / (1 - BETA2 ** t)
            theta = np.where(active[:, None], theta - LEARNING_RATE * m_hat / (np.sqrt(v_hat) + EPSILON), theta)
    losses = np.array([float(np.mean((predict(theta[k], xs[k]) - ys[k]) ** 2)) for k in range(s_count)])
    return theta, losses


def recursive_forecast_many(theta: np.ndarray, x0: np.ndarray, h: int) -> np.ndarray:
    """``(S, h)`` scaled predictions, each fed back as the next input of its own network."""
    out = np.empty((len(x0), h))
    x = np.asarray(x0, float)[:, None]
    for k in range(h):
        x = predict_many(theta, x)
        out[:, k] = x[:, 0]
    return out
