"""NumPy solvers run inside grouped pandas functions, one series (and model) per group.

Each function works on one small design matrix (a few hundred weekly rows); Spark
partitions and schedules the groups. Nothing here touches Spark.
"""

from __future__ import annotations

import math

import numpy as np

DAYS_PER_YEAR = 365.25
RIDGE_ALPHAS = np.logspace(-5, 5, 30)


# ---------------------------------------------------------------- design matrices

def fourier_block(days: np.ndarray, order: int, period: float = DAYS_PER_YEAR):
    """Columns sin1..sinK then cos1..cosK of 2πk·d/P, with their names."""
    if order <= 0:
        return np.zeros((len(days), 0)), []
    k = np.arange(1, order + 1)
    angle = 2.0 * math.pi * np.outer(days.astype(float), k) / period
    names = [f"sin{i}" for i in k] + [f"cos{i}" for i in k]
    return np.hstack([np.sin(angle), np.cos(angle)]), names


def event_block(events, names: list[str]):
    out = np.zeros((len(events), len(names)))
    index = {n: j for j, n in enumerate(names)}
    for i, evs in enumerate(events):
        if evs is None:
            continue
        for e in evs:
            j = index.get(e)
            if j is not None:
                out[i, j] = 1.0
    return out


def hinge_block(t: np.ndarray, tc: np.ndarray):
    if len(tc) == 0:
        return np.zeros((len(t), 0))
    return np.maximum(0.0, t[:, None] - tc[None, :])


def segment_block(days: np.ndarray, first_day: int, change_days: int, order: int,
                  n_segments: int):
    """Fourier columns split into yearly segments (zero outside the row's segment)."""
    base, names = fourier_block(days, order)
    seg = np.floor((days - first_day) / change_days).astype(int)
    cols, out_names = [], []
    for s in range(n_segments):
        cols.append(base * (seg == s)[:, None])
        out_names += [f"seg{s}_{n}" for n in names]
    if not cols:
        return np.zeros((len(days), 0)), []
    return np.hstack(cols), out_names


def keep_varying(X: np.ndarray, names: list[str], rows: np.ndarray, protect=("intercept",)):
    """Indices of columns not constant on ``rows`` (protected names always kept)."""
    sub = X[rows]
    varies = (sub.max(axis=0) - sub.min(axis=0) > 0) if len(sub) else np.zeros(len(names), bool)
    return [j for j, n in enumerate(names) if n in protect or varies[j]]


# ---------------------------------------------------------------- solvers

def ols(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimum-norm least-squares coefficients (``y`` a vector or a matrix of targets).

    Well-conditioned designs are solved through the eigendecomposition of the Gram matrix X'X,
    several times faster than an SVD of X at these sizes. Forming X'X squares the condition
    number, so short or collinear designs (its least eigenvalue below 1e-8 of the largest) go
    to the SVD, which alone can tell a weak direction from a missing one."""
    n, p = X.shape
    if p == 0 or n == 0:
        return np.zeros((p,) + y.shape[1:])
    G = X.T @ X
    lam, V = np.linalg.eigh(G)
    top = lam[-1]
    if not np.isfinite(top) or top <= 0:
        return np.linalg.lstsq(X, y, rcond=None)[0]
    if n < p or lam[0] < top * 1e-8:
        return np.linalg.lstsq(X, y, rcond=None)[0]
    inv = 1.0 / lam
    if y.ndim == 2:
        inv = inv[:, None]
    return V @ ((V.T @ (X.T @ y)) * inv)


def ridge(X: np.ndarray, y: np.ndarray, alphas: np.ndarray = RIDGE_ALPHAS):
    """Ridge with an unpenalised intercept in column 0, columns standardised on the rows
    given; alpha by exact leave-one-out error (ties to the smaller alpha).

    Returns (coef in original units, alpha)."""
    n = len(y)
    ybar = y.mean()
    Z = X[:, 1:]
    if Z.shape[1] == 0:
        return np.array([ybar]), float(alphas[0])
    mean = Z.mean(axis=0)
    sd = Z.std(axis=0)
    sd[sd == 0] = 1.0
    Zs = (Z - mean) / sd
    yc = y - ybar
    U, s, Vt = np.linalg.svd(Zs, full_matrices=False)
    uy = U.T @ yc
    # every alpha at once: one column per alpha
    s2 = (s * s)[:, None]
    B = Vt.T @ ((s[:, None] / (s2 + alphas[None, :])) * uy[:, None])
    H = 1.0 / n + (U * U) @ (s2 / (s2 + alphas[None, :]))
    loo = (yc[:, None] - Zs @ B) / np.maximum(1.0 - H, 1e-12)
    mse = np.mean(loo * loo, axis=0)
    best = int(np.argmin(mse))
    alpha, b = alphas[best], B[:, best]
    coef = b / sd
    return np.concatenate([[ybar - float(np.dot(coef, mean))], coef]), float(alpha)


def gamma_deviance(y: np.ndarray, mu: np.ndarray) -> float:
    return float(2.0 * np.sum(-np.log(y / mu) + (y - mu) / mu))


def gamma_glm(X: np.ndarray, y: np.ndarray, max_iter: int = 100, tol: float = 1e-8):
    """Gamma regression with inverse link by IRLS with step halving that keeps the linear
    predictor positive. Column 0 must be the intercept.

    Returns (coef, deviance, status)."""
    if np.any(y <= 0):
        return None, None, "nonpositive_y"

    def at_maximum(mu: np.ndarray) -> bool:
        """Whether the likelihood's gradient X'(mu - y) is near zero beside its terms."""
        return bool(np.all(np.abs(X.T @ (mu - y)) <= 1e-6 * (np.abs(X).T @ (mu + y))))

    beta = np.zeros(X.shape[1])
    beta[0] = 1.0 / y.mean()
    eta = X @ beta
    mu = 1.0 / eta
    dev = gamma_deviance(y, mu)
    for _ in range(max_iter):
        w = mu * mu
        z = eta - (y - mu) / (mu * mu)
        sw = np.sqrt(w)
        target = ols(X * sw[:, None], z * sw)
        step = 1.0
        while True:
            cand = beta + step * (target - beta)
            eta_c = X @ cand
            if np.all(eta_c > 0):
                dev_c = gamma_deviance(y, 1.0 / eta_c)
                if dev_c <= dev * (1 + 1e-12) + 1e-300:
                    break
            step *= 0.5
            if step < 1e-12:
                # no step lowers the deviance any more
                return beta, dev, "ok" if at_maximum(mu) else "no_convergence"
        change = abs(dev - dev_c)
        beta, eta, mu, dev = cand, eta_c, 1.0 / eta_c, dev_c
        if change <= tol * (abs(dev) + tol) and at_maximum(mu):
            return beta, dev, "ok"
    return beta, dev, "ok" if at_maximum(mu) else "no_convergence"


# ---------------------------------------------------------------- changepoints

def _residualize(B: np.ndarray, M: np.ndarray) -> np.ndarray:
    return M - B @ ols(B, M)


def _lasso(X: np.ndarray, y: np.ndarray, lam: float, max_iter: int = 800,
           tol: float = 1e-6) -> np.ndarray:
    """(1/2n)||y - Xb||² + lam·||b||₁ by accelerated proximal gradient (FISTA) on the
    Gram matrix: each iteration is one small matrix-vector product."""
    n, p = X.shape
    G = X.T @ X / n
    c = X.T @ y / n
    L = float(np.linalg.eigvalsh(G)[-1]) if p else 0.0
    if L <= 0:
        return np.zeros(p)
    b = np.zeros(p)
    z = b.copy()
    step = 1.0 / L
    q = 1.0
    shrink = step * lam
    sc = step * c
    A = np.eye(p) - step * G
    for i in range(max_iter):
        g = A @ z + sc
        nb = g - np.minimum(np.maximum(g, -shrink), shrink)  # soft threshold
        nq = (1.0 + math.sqrt(1.0 + 4.0 * q * q)) / 2.0
        z = nb + ((q - 1.0) / nq) * (nb - b)
        if i % 10 == 9 and np.abs(nb - b).max() <= tol * (1.0 + np.abs(nb).max()):
            b = nb
            break
        b, q = nb, nq
    return b


def detect_changepoints(days: np.ndarray, y: np.ndarray, first_day: int, last_day: int,
                        strength: float, every_days: int, end_gap_days: int,
                        yearly_order: int = 15, change_days: int | None = None,
                        merge_days: int = 30) -> np.ndarray:
    """Trend changepoint dates (days since epoch) of one training span.

    Candidate hinges every ``every_days`` from the first week, none in the last
    ``end_gap_days``; intercept, growth and Fourier terms are projected out; an adaptive
    lasso (weights from a ridge fit) at ``λ_max·10^(-3(1-strength))`` selects dates; of
    dates within ``merge_days`` the largest stays; then dates are dropped one at a time
    while that lowers n·ln(RSS) + 2k·ln(n) of the OLS refit."""
    obs = ~np.isnan(y)
    if obs.sum() < 8:
        return np.array([], dtype=int)
    cand = np.arange(first_day, last_day - end_gap_days + 1, every_days)
    if len(cand) == 0:
        return np.array([], dtype=int)
    d, yy = days[obs], y[obs]
    t = (d - first_day) / DAYS_PER_YEAR
    tc = (cand - first_day) / DAYS_PER_YEAR
    F_, _ = fourier_block(d, yearly_order)
    B = np.hstack([np.ones((len(d), 1)), t[:, None], F_])
    H = hinge_block(t, tc)
    extra = np.zeros((len(d), 0))
    if change_days:
        n_seg = int(np.floor((last_day - first_day) / change_days)) + 1
        extra, _ = segment_block(d, first_day, change_days, yearly_order, n_seg)
    yr = _residualize(B, yy)
    P = np.hstack([H, extra])
    Pr = _residualize(B, P)
    norms = np.sqrt((Pr * Pr).sum(axis=0))
    live = norms > 1e-9 * max(1.0, norms.max() if len(norms) else 1.0)
    if not live[: H.shape[1]].any():
        return np.array([], dtype=int)
    Pl = Pr[:, live] / norms[live]
    gram = Pl.T @ Pl
    alpha = 1e-3 * np.trace(gram) / max(gram.shape[0], 1)
    w = np.abs(np.linalg.solve(gram + alpha * np.eye(gram.shape[0]), Pl.T @ yr))
    Xs = Pl * w
    n = len(yr)
    lam_max = float(np.max(np.abs(Xs.T @ yr)) / n)
    if lam_max <= 0:
        return np.array([], dtype=int)
    lam = lam_max * 10.0 ** (-3.0 * (1.0 - strength))
    b = _lasso(Xs, yr, lam)
    full = np.zeros(P.shape[1])
    full[np.where(live)[0]] = b * w / norms[live]
    hinge_coef = full[: H.shape[1]]
    picked = [j for j in np.argsort(-np.abs(hinge_coef)) if hinge_coef[j] != 0]
    kept: list[int] = []
    for j in picked:
        if all(abs(cand[j] - cand[k]) > merge_days for k in kept):
            kept.append(j)

    def criterion(cols: list[int]) -> float:
        X = np.hstack([B, H[:, cols]]) if cols else B
        r = yy - X @ ols(X, yy)
        rss = max(float(r @ r), 1e-300)
        return n * math.log(rss) + 2 * len(cols) * math.log(n)

    current = sorted(kept)
    score = criterion(current)
    while current:
        trials = [(criterion([c for c in current if c != j]), j) for j in current]
        best_score, drop = min(trials)
        if best_score < score:
            score = best_score
            current = [c for c in current if c != drop]
        else:
            break
    return np.sort(cand[current]).astype(int)


# ---------------------------------------------------------------- lag forecasts

def lag_mean(history: list[float], orders) -> float:
    vals = [history[-k] for k in orders if k <= len(history) and not math.isnan(history[-k])]
    return float(np.mean(vals)) if vals else float("nan")


def lag_means(y: np.ndarray, orders) -> np.ndarray:
    out = np.full(len(y), np.nan)
    for i in range(len(y)):
        out[i] = lag_mean(list(y[:i]), orders)
    return out
