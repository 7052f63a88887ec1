"""Fit kernels on planted signals and brute-force versions."""

import math

import numpy as np

from tidecast.operators import kernels as K
from tidecast.operators import fitting

START = 9132  # 1995-01-07, a Saturday, as days since 1970-01-01


def weekly(n=220):
    days = START + 7 * np.arange(n)
    return days, (days - START) / 365.25


def test_ols_recovers_line_and_harmonics():
    days, t = weekly()
    y = 100 + 10 * t + 20 * np.sin(2 * math.pi * days / 365.25) + 5 * np.cos(4 * math.pi * days / 365.25)
    F_, names = K.fourier_block(days, 15)
    X = np.column_stack([np.ones(len(t)), t, F_])
    coef = K.ols(X, y)
    assert abs(coef[0] - 100) < 1e-6 and abs(coef[1] - 10) < 1e-6
    assert abs(coef[2 + names.index("sin1")] - 20) < 1e-6
    assert abs(coef[2 + names.index("cos2")] - 5) < 1e-6


def test_ridge_matches_brute_force_leave_one_out():
    rng = np.random.default_rng(3)
    n = 40
    X = np.column_stack([np.ones(n), rng.normal(size=(n, 3))])
    y = X @ np.array([2.0, 1.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=n)
    coef, alpha = K.ridge(X, y, alphas=np.array([0.1, 1.0, 10.0]))
    mean, sd = X[:, 1:].mean(0), X[:, 1:].std(0)
    Z = (X[:, 1:] - mean) / sd

    def fit(rows, a):
        Zr, yr = Z[rows], y[rows]
        zc = Zr - Zr.mean(0)
        b = np.linalg.solve(zc.T @ zc + a * np.eye(3), zc.T @ (yr - yr.mean()))
        return yr.mean() - Zr.mean(0) @ b, b

    scores = []
    for a in (0.1, 1.0, 10.0):
        errs = []
        for i in range(n):
            rows = np.arange(n) != i
            b0, b = fit(rows, a)
            errs.append((y[i] - b0 - Z[i] @ b) ** 2)
        scores.append(np.mean(errs))
    best = (0.1, 1.0, 10.0)[int(np.argmin(scores))]
    assert alpha == best
    b0, b = fit(np.ones(n, dtype=bool), best)
    assert np.allclose(coef[1:], b / sd)
    assert np.allclose(X @ coef, b0 + Z @ b)


def test_gamma_recovers_inverse_link_coefficients():
    days, t = weekly()
    y = 1.0 / (0.01 + 0.001 * t)
    X = np.column_stack([np.ones(len(t)), t])
    coef, dev, status = K.gamma_glm(X, y)
    assert status == "ok"
    assert np.allclose(coef, [0.01, 0.001], rtol=1e-6)
    assert dev < 1e-10


def test_gamma_constant_series_and_nonpositive():
    days, t = weekly(50)
    X = np.column_stack([np.ones(len(t)), t])
    coef, dev, status = K.gamma_glm(X, np.full(50, 4.0))
    assert status == "ok" and np.allclose(coef, [0.25, 0.0], atol=1e-12)
    assert K.gamma_glm(X, np.r_[np.full(49, 4.0), 0.0])[2] == "nonpositive_y"


def test_changepoint_found_near_planted_bend():
    days, t = weekly()
    rng = np.random.default_rng(7)
    y = (100 + 10 * t + 20 * np.sin(2 * math.pi * days / 365.25)
         + 40 * np.maximum(0, t - 2) + rng.normal(scale=1.0, size=len(t)))
    found = K.detect_changepoints(days.astype(float), y, START, int(days[-1]), 0.6, 14, 180)
    bend = START + 2 * 365.25
    assert len(found) >= 1
    assert min(abs(found - bend)) <= 56


def test_no_changepoint_in_plain_noise():
    days, t = weekly()
    rng = np.random.default_rng(11)
    y = 100 + 10 * t + rng.normal(scale=1.0, size=len(t))
    found = K.detect_changepoints(days.astype(float), y, START, int(days[-1]), 0.5, 14, 180)
    assert len(found) <= 1


def test_recursive_lag_path_matches_hand_computation():
    fit = dict(days=np.array([0, 7, 14, 21]), y=np.array([1.0, 2.0, 3.0, 4.0]),
               coef=np.array([20.0, 0.0, 0.8]))
    path = fitting._lag_path(fit, [1, 2, 3, 4], 3)[0]
    assert np.allclose(path, [22.0, 26.2, 31.04])


def test_ols_is_minimum_norm_on_collinear_columns():
    # two event columns that always fall in the same week: the design is rank deficient
    rng = np.random.default_rng(7)
    n = 120
    t = np.arange(n) / 52.0
    flag = (rng.random(n) < 0.1).astype(float)
    X = np.column_stack([np.ones(n), t, flag, flag, np.zeros(n)])
    y = 3.0 + 2.0 * t + 5.0 * flag + rng.normal(scale=0.1, size=n)
    want = np.linalg.lstsq(X, y, rcond=None)[0]
    got = K.ols(X, y)
    assert np.allclose(got, want, atol=1e-9)
    assert math.isclose(got[2], got[3], rel_tol=1e-9)


def test_ols_many_targets_match_column_by_column():
    rng = np.random.default_rng(8)
    X = np.column_stack([np.ones(80), rng.normal(size=(80, 4))])
    M = rng.normal(size=(80, 6))
    got = K.ols(X, M)
    for j in range(M.shape[1]):
        assert np.allclose(got[:, j], np.linalg.lstsq(X, M[:, j], rcond=None)[0], atol=1e-10)
