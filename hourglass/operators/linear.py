"""Least squares, ridge and lasso on one series' design, used inside grouped pandas tasks.

Spark groups the long-form design by series (a station's daily rows are
bounded by its calendar) and each task solves the small dense problem of its
group with NumPy: a minimum-norm least-squares solution through the SVD,
closed-form ridge on standardised inputs, and coordinate-descent lasso on the
Gram matrix.  Scoring and every metric over rows run back in Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from hourglass.functions import stats


def wide(group: pd.DataFrame, date: str = "dteday", extra: tuple[str, ...] = ()) -> tuple[pd.DataFrame, list[str]]:
    """Pivot one series' long design (date, feature, pos, value, extra...) to a date-ordered wide frame.

    Returns the frame (one row per date with the feature columns in ``pos``
    order and the extra columns) and the feature names in order.
    """
    names = group[["pos", "feature"]].drop_duplicates().sort_values("pos")["feature"].tolist()
    x = group.pivot(index=date, columns="feature", values="value").reindex(columns=names)
    if extra:
        x = x.join(group.groupby(date)[list(extra)].first())
    return x.sort_index().reset_index(), names


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


@dataclass
class LeastSquares:
    beta: np.ndarray
    rank: int
    xtx_pinv: np.ndarray


def min_norm_lstsq(x: np.ndarray, y: np.ndarray) -> LeastSquares:
    """Minimum-norm least-squares solution of ``x @ beta = y`` through the SVD, with the rank and pinv(X'X)."""
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    tol = (s.max() if s.size else 0.0) * max(x.shape) * np.finfo(float).eps
    keep = s > tol
    s_k, u_k, v_k = s[keep], u[:, keep], vt[keep].T
    beta = v_k @ ((u_k.T @ y) / s_k)
    xtx_pinv = (v_k / (s_k**2)) @ v_k.T
    return LeastSquares(beta=beta, rank=int(keep.sum()), xtx_pinv=xtx_pinv)


def nonconstant(x: np.ndarray) -> np.ndarray:
    """Mask of columns that vary over the rows."""
    if len(x) == 0:
        return np.zeros(x.shape[1], dtype=bool)
    return np.ptp(x, axis=0) > 0


def ols_fit(x: np.ndarray, y: np.ndarray, drop_constant: bool = True) -> tuple[np.ndarray, LeastSquares, np.ndarray]:
    """Least squares with an intercept; constant inputs get coefficient 0 when ``drop_constant``.

    Returns the full coefficient vector (intercept first), the solve of the
    reduced design, and the mask of inputs kept.
    """
    keep = nonconstant(x) if drop_constant else np.ones(x.shape[1], dtype=bool)
    xr = with_intercept(x[:, keep])
    fit = min_norm_lstsq(xr, y)
    beta = np.zeros(x.shape[1] + 1)
    beta[0] = fit.beta[0]
    beta[1:][keep] = fit.beta[1:]
    return beta, fit, keep


def predict(beta: np.ndarray, x: np.ndarray) -> np.ndarray:
    return beta[0] + x @ beta[1:]


def ols_inference(x: np.ndarray, y: np.ndarray) -> dict:
    """Coefficients and inference of least squares with an intercept (constant inputs: 0, no inference)."""
    n = len(y)
    beta, fit, keep = ols_fit(x, y)
    resid = y - predict(beta, x)
    sse = float(resid @ resid)
    r = fit.rank
    p = x.shape[1] + 1
    se = np.full(p, np.nan)
    tv = np.full(p, np.nan)
    pv = np.full(p, np.nan)
    lo = np.full(p, np.nan)
    hi = np.full(p, np.nan)
    if n > r:
        s2 = sse / (n - r)
        idx = np.concatenate([[0], 1 + np.flatnonzero(keep)])
        d = np.diag(fit.xtx_pinv)
        se_k = np.sqrt(np.maximum(s2 * d, 0.0))
        tcrit = stats.t_ppf(0.975, n - r)
        for j, k in enumerate(idx):
            se[k] = se_k[j]
            tv[k] = beta[k] / se_k[j] if se_k[j] > 0 else (math.copysign(math.inf, beta[k]) if beta[k] else math.nan)
            pv[k] = stats.t_sf_two_sided(tv[k], n - r)
            lo[k] = beta[k] - tcrit * se_k[j]
            hi[k] = beta[k] + tcrit * se_k[j]
    return {"beta": beta, "se": se, "t": tv, "p": pv, "lo": lo, "hi": hi, "rank": r, "n": n, "sse": sse,
            "resid": resid}


def fit_statistics(y: np.ndarray, sse: float, r: int) -> dict:
    """R², adjusted R², F and its p-value, log-likelihood, AIC and BIC; undefined values are None."""
    n = len(y)
    sst = float(((y - y.mean()) ** 2).sum()) if n else 0.0
    if n <= r or sse <= 1e-20 * float((y**2).sum()):
        sse = 0.0  # the fit is exact but for rounding
    out = {"n": n, "rank": r, "r2": None, "adj_r2": None, "f_stat": None, "f_pvalue": None,
           "log_likelihood": None, "aic": None, "bic": None, "df_model": r - 1, "df_resid": n - r}
    if sst > 0:
        r2 = 1.0 - sse / sst
        out["r2"] = r2
        if n - r > 0:
            out["adj_r2"] = 1.0 - (1.0 - r2) * (n - 1) / (n - r)
            if r > 1 and r2 < 1.0:
                f = (r2 / (r - 1)) / ((1.0 - r2) / (n - r))
                out["f_stat"] = f
                out["f_pvalue"] = stats.f_sf(f, r - 1, n - r)
    if n > 0 and sse > 0:
        ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(sse / n) + 1.0)
        out["log_likelihood"] = ll
        out["aic"] = 2 * r - 2 * ll
        out["bic"] = r * math.log(n) - 2 * ll
    return out


def scaler(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column means and population deviations (a deviation of 0 counts as 1)."""
    mu = x.mean(axis=0)
    sd = x.std(axis=0)
    sd = np.where(sd == 0, 1.0, sd)
    return mu, sd


def ridge_standardized(z: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Minimise ``SSE + alpha * |w|²`` over centred inputs; the unpenalised intercept is the label mean."""
    b = float(y.mean())
    zc = z - z.mean(axis=0)
    a = zc.T @ zc + alpha * np.eye(z.shape[1])
    w = np.linalg.solve(a, zc.T @ (y - b)) if z.shape[1] else np.zeros(0)
    return b - float(z.mean(axis=0) @ w), w


def _cd_sweeps(g: np.ndarray, c: np.ndarray, w: np.ndarray, alpha: float, sweeps: int, tol: float) -> bool:
    """Cyclic coordinate descent on ``w'Gw/2 - c'w + alpha*|w|_1``; True when the largest step fell below tol."""
    diag = np.diag(g)
    active = np.flatnonzero(diag > 0)
    gw = g @ w
    for _ in range(sweeps):
        biggest = 0.0
        for j in active:
            rho = c[j] - gw[j] + diag[j] * w[j]
            new = math.copysign(max(abs(rho) - alpha, 0.0), rho) / diag[j]
            d = new - w[j]
            if d != 0.0:
                gw += g[:, j] * d
                w[j] = new
                biggest = max(biggest, abs(d))
        if biggest <= tol * (1.0 + np.abs(w).max(initial=0.0)):
            return True
    return False


def _kkt_ok(g: np.ndarray, c: np.ndarray, w: np.ndarray, alpha: float, rtol: float = 1e-9) -> bool:
    grad = c - g @ w
    on = w != 0
    off = ~on & (np.diag(g) > 0)
    slack = rtol * max(alpha, 1e-300)
    return bool(np.all(np.abs(grad[on] - alpha * np.sign(w[on])) <= slack) and np.all(np.abs(grad[off]) <= alpha + slack))


def _active_set_solve(g: np.ndarray, c: np.ndarray, w: np.ndarray, alpha: float) -> np.ndarray | None:
    """Solve the optimality conditions exactly on the support and signs of ``w``; None if they are inconsistent."""
    on = np.flatnonzero(w != 0)
    if on.size == 0:
        return w if _kkt_ok(g, c, w, alpha) else None
    s = np.sign(w[on])
    sol = np.linalg.lstsq(g[np.ix_(on, on)], c[on] - alpha * s, rcond=None)[0]
    if np.any(np.sign(sol) != s):
        return None
    out = np.zeros_like(w)
    out[on] = sol
    return out if _kkt_ok(g, c, out, alpha) else None


def _descend_by_faces(z: np.ndarray, y: np.ndarray, w: np.ndarray, alpha: float, rtol: float = 1e-9) -> np.ndarray:
    """The minimum of ``|y - Zw|²/2n + alpha*|w|_1`` over centred rows from any start, in finitely many steps.

    With the signs of ``w`` held, the function is a parabola: go to its lowest
    point, or until a weight reaches 0 and leaves.  Then the input whose weight
    would lower it most joins.  Among inputs that determine each other the
    parabola is flat, and only the penalty gives the direction.  Its curvature
    comes from the triangular factor of the rows: in the Gram matrix, inputs
    that differ by a millionth would look the same.
    """
    q, r = np.linalg.qr(z / math.sqrt(len(z)))
    label = q.T @ y / math.sqrt(len(z))
    varies = (r**2).sum(axis=0) > 0
    w, signs = w.copy(), np.sign(w)
    least = rtol * alpha + 1e-13 * np.abs(r.T @ label).max(initial=0.0)
    for _ in range(100 * (len(w) + 1)):
        on = np.flatnonzero(signs)
        pull = r.T @ (label - r @ w)
        slack = least + 1e-15 * np.abs(w).sum()  # of the optimality conditions, for rounding
        if on.size:
            _, lengths, directions = np.linalg.svd(r[:, on])
            sizes = np.zeros(on.size)
            sizes[: len(lengths)] = lengths**2
            along = directions @ (pull[on] - alpha * signs[on])
            flat = sizes <= 1e-24 * sizes.max()
            endless = bool(np.any(np.abs(along[flat]) > slack))
            step = along[flat] @ directions[flat] if endless else (along[~flat] / sizes[~flat]) @ directions[~flat]
            shrinking = np.flatnonzero(step * signs[on] < 0)
            reach = -w[on][shrinking] / step[shrinking]
            if reach.size and (endless or reach.min() <= 1):
                first = on[shrinking[reach.argmin()]]
                w[on] += reach.min() * step
                w[first] = signs[first] = 0.0
                continue
            w[on] += step
            pull = r.T @ (label - r @ w)
        excess = np.where((signs == 0) & varies, np.abs(pull) - alpha, -np.inf)
        joins = int(excess.argmax())
        if excess[joins] <= slack:
            return w
        signs[joins] = np.sign(pull[joins])
    raise ArithmeticError("the lasso did not converge")


def lasso_standardized(
    z: np.ndarray, y: np.ndarray, alpha: float, w0: np.ndarray | None = None, tol: float = 1e-13,
    max_sweeps: int = 750,
) -> tuple[float, np.ndarray]:
    """Minimise ``SSE / (2n) + alpha * |w|_1`` (intercept unpenalised).

    Coordinate descent on the Gram matrix finds the support and signs; the
    optimality conditions are then solved exactly on that support, so the
    answer is exact once the support is right.  Where inputs nearly determine
    each other, descent takes ever more sweeps; after ``max_sweeps`` a method of
    finitely many steps goes on from there.
    """
    n, p = z.shape
    mu = z.mean(axis=0)
    zc = z - mu
    yc = y - y.mean()
    g = zc.T @ zc / n
    c = zc.T @ yc / n
    w = np.zeros(p) if w0 is None else w0.copy()
    w[np.diag(g) <= 0] = 0.0
    done = 0
    step = 50
    while done < max_sweeps:
        converged = _cd_sweeps(g, c, w, alpha, step, tol)
        done += step
        exact = _active_set_solve(g, c, w, alpha)
        if exact is not None:
            w = exact
            break
        if converged:
            break
        step = min(step * 2, max_sweeps - done) or 1
    else:
        w = _descend_by_faces(zc, yc, w, alpha)
        exact = _active_set_solve(g, c, w, alpha)
        w = w if exact is None else exact
    return float(y.mean() - mu @ w), w


@dataclass(frozen=True)
class Products:
    """Sums of products of (1, inputs, label) over some rows, enough to fit a model to them or to score one.

    Products of different rows add up, so fits on growing spans of time need
    each row once.  Inputs and label are taken relative to ``centre``, a point
    near their means, which keeps the sums accurate.
    """

    sums: np.ndarray
    centre: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray, centre: np.ndarray) -> Products:
        rows = np.column_stack([np.ones(len(y)), np.column_stack([x, y]) - centre])
        return cls(rows.T @ rows, centre)

    def __add__(self, other: Products) -> Products:
        return Products(self.sums + other.sums, self.centre)

    def ridge(self, alpha: float) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
        """Means and deviations of the inputs, intercept and weights of a ridge fit on standardised inputs."""
        n, means = self.sums[0, 0], self.sums[0, 1:] / self.sums[0, 0]
        squares = self.sums[1:, 1:] / n
        spread = squares - np.outer(means, means)
        variance = np.diag(spread)[:-1]
        constant = variance <= 1e-12 * np.diag(squares)[:-1]
        sd = np.where(constant, 1.0, np.sqrt(np.where(constant, 1.0, variance)))
        gram, moment = spread[:-1, :-1] / np.outer(sd, sd), spread[:-1, -1] / sd
        gram[constant], gram[:, constant], moment[constant] = 0.0, 0.0, 0.0
        w = np.linalg.solve(n * gram + alpha * np.eye(len(sd)), n * moment)
        return self.centre[:-1] + means[:-1], sd, float(self.centre[-1] + means[-1]), w

    def covariances(self) -> np.ndarray:
        """The population covariances of inputs and label; exactly 0 for an input that does not vary."""
        n, means = self.sums[0, 0], self.sums[0, 1:] / self.sums[0, 0]
        squares = self.sums[1:, 1:] / n
        found = squares - np.outer(means, means)
        constant = np.diag(found) <= 1e-12 * np.diag(squares)
        found[constant], found[:, constant] = 0.0, 0.0
        return found

    def least_squares(self) -> tuple[float, np.ndarray]:
        """Intercept and slopes of least squares; of equally good fits the one with the smallest coefficients.

        Inputs that do not vary get 0.
        """
        found = self.covariances()
        varies = np.flatnonzero(np.diag(found)[:-1] > 0)
        means = self.centre + self.sums[0, 1:] / self.sums[0, 0]
        sd = np.sqrt(np.diag(found)[varies])
        sizes, directions = np.linalg.eigh(found[np.ix_(varies, varies)] / np.outer(sd, sd))
        flat = sizes <= 1e-10 * sizes.max(initial=0.0)
        steep = directions[:, ~flat]
        slopes = steep @ ((steep.T @ (found[varies, -1] / sd)) / sizes[~flat]) / sd
        fit = np.concatenate([[means[-1] - means[varies] @ slopes], slopes])
        # Along these directions of intercept and slopes the fitted values stay the same.
        free = directions[:, flat] / sd[:, None]
        free, _ = np.linalg.qr(np.vstack([-means[varies] @ free, free]))
        fit -= free @ (free.T @ fit)
        out = np.zeros(len(means) - 1)
        out[varies] = fit[1:]
        return float(fit[0]), out

    def r2(self, model: tuple[np.ndarray, np.ndarray, float, np.ndarray]) -> float:
        """R² of a fitted model over these rows; for a constant label 1 when the fit is exact, else 0."""
        mu, sd, b, w = model
        slopes = w / sd
        intercept = b - self.centre[-1] - (mu - self.centre[:-1]) @ slopes
        error = np.concatenate([[-intercept], -slopes, [1.0]])
        n, total, squares = self.sums[0, 0], self.sums[0, -1], self.sums[-1, -1]
        sse, sst = float(error @ self.sums @ error), float(squares - total * total / n)
        if sst <= 1e-12 * squares:
            return 1.0 if sse <= 1e-18 * n else 0.0
        return 1.0 - sse / sst


def r2_score(y: np.ndarray, pred: np.ndarray) -> float:
    """1 - SSE/SST over the scored rows; for a constant label 1 when the fit is exact, else 0."""
    sse = float(((y - pred) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    if sst == 0:
        return 1.0 if np.allclose(y, pred, rtol=0.0, atol=1e-9) else 0.0
    return 1.0 - sse / sst


def inflation(covariances: np.ndarray, eps: float = 1e-10) -> np.ndarray:
    """Variance inflation factor of each feature from their covariances; +inf when ``1 - R² < eps`` (including constant ones).

    It is the diagonal of the inverse correlation matrix.  A direction without
    any variance makes the features that take part in it infinite.
    """
    if len(covariances) == 1:
        return np.ones(1)
    variances = np.diag(covariances)
    varies = np.flatnonzero(variances > 0)
    out = np.full(len(covariances), math.inf)
    sd = np.sqrt(variances[varies])
    sizes, directions = np.linalg.eigh(covariances[np.ix_(varies, varies)] / np.outer(sd, sd))
    found = (directions**2 / np.maximum(sizes, 1e-16)).sum(axis=1)
    out[varies] = np.where(found * eps > 1, math.inf, found)
    return out
