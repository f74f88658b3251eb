"""The LSTM kernel: gradients, learning, repeatability and the Spark expression."""

import numpy as np
from pyspark.sql import functions as F

from headroom.functions import lstm_net


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    theta = rng.normal(size=lstm_net.N_WEIGHTS)
    x, y = rng.uniform(size=9), rng.uniform(size=9)
    _, g = lstm_net.loss_and_grad(theta, x, y)
    num = np.empty_like(g)
    for k in range(len(theta)):
        d = np.zeros_like(theta)
        d[k] = 1e-6
        num[k] = (lstm_net.loss_and_grad(theta + d, x, y)[0] - lstm_net.loss_and_grad(theta - d, x, y)[0]) / 2e-6
    assert np.abs(num - g).max() < 1e-7


def sine_pairs():
    t = np.arange(120)
    s = 100 + 50 * np.sin(2 * np.pi * t / 30)
    s = (s - s.min()) / (s.max() - s.min())
    return s[:78], s[1:79]


def test_loss_falls_and_is_repeatable():
    x, y = sine_pairs()
    w20, loss20 = lstm_net.train(x, y, lstm_net.key_seed(1, ("a", "b", "c")))
    w_again, _ = lstm_net.train(x, y, lstm_net.key_seed(1, ("a", "b", "c")))
    _, loss300 = lstm_net.train(x, y, lstm_net.key_seed(1, ("a", "b", "c")), epochs=300)
    initial = float(np.mean((lstm_net.predict(lstm_net.init_weights(lstm_net.key_seed(1, ("a", "b", "c"))), x) - y) ** 2))
    assert np.array_equal(w20, w_again)
    assert loss300 < loss20 < initial


def test_one_unit_example():
    w = np.zeros(lstm_net.N_WEIGHTS)
    w[lstm_net.UNITS] = 1.0        # Wg of the first unit
    w[6 * lstm_net.UNITS] = 1.0    # output weight of the first unit
    p = lstm_net.predict(w, np.array([0.0, 1.0]))
    assert np.allclose(p, [0.0, 0.5 * np.tanh(0.5 * np.tanh(1.0))])
    assert abs(p[1] - 0.181700) < 1e-6


def test_spark_expression_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(float(x), [float(v) for v in rng.normal(size=lstm_net.N_WEIGHTS)]) for x in rng.uniform(-1, 2, 20)]
    df = spark.createDataFrame(rows, "x double, w array<double>")
    got = df.select("x", "w", lstm_net.net_column(F.col("x"), F.col("w")).alias("p")).collect()
    for r in got:
        assert np.isclose(r.p, lstm_net.predict(np.array(r.w), np.array([r.x]))[0], rtol=1e-12, atol=1e-12)


def test_training_many_series_matches_training_each():
    rng = np.random.default_rng(4)
    xs, ys, keys = [], [], []
    for k in range(12):
        s = rng.uniform(size=int(rng.integers(2, 80)))
        xs.append(s[:-1])
        ys.append(s[1:])
        keys.append(("p", str(k), "m"))
    together, losses = lstm_net.train_many(xs, ys, [lstm_net.key_seed(2, k) for k in keys])
    for k in range(12):
        alone, loss = lstm_net.train(xs[k], ys[k], lstm_net.key_seed(2, keys[k]))
        assert np.allclose(together[k], alone, rtol=0, atol=1e-12) and np.isclose(losses[k], loss)
    subset, _ = lstm_net.train_many(xs[3:7], ys[3:7], [lstm_net.key_seed(2, k) for k in keys[3:7]])
    assert np.array_equal(subset, together[3:7])
