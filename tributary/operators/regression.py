"""Log-log least-squares fits as grouped work.

One-predictor fits use ``covar_pop``/``var_pop`` in a single
partial-then-final hash aggregate over all groups. Two-predictor fits use
centred sums of products and the closed form of the normal equations, for
all pairs of a group's predictors in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _f_stat(r2, n, k: int):
    return F.when(r2 >= 1.0, F.lit(float("inf"))).otherwise((r2 / k) / ((1 - r2) / (n - (k + 1))))


def fit_single(pairs: DataFrame, keys: Sequence[str], x: str, y: str, min_obs: int) -> DataFrame:
    """OLS of ln(y) on ln(x) with intercept per group of ``keys``.

    Rows need positive x and y. Groups with fewer than ``min_obs`` rows or
    with zero variance of ln(x) give no row. Output: keys, n, intercept,
    slope, r2, f.
    """
    lx, ly = F.log(F.col(x)), F.log(F.col(y))
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(lx).alias("_vx"),
        F.var_pop(ly).alias("_vy"),
        F.covar_pop(lx, ly).alias("_cxy"),
        F.avg(lx).alias("_mx"),
        F.avg(ly).alias("_my"),
    )
    agg = agg.where((F.col("n") >= min_obs) & (F.col("_vx") > 0))
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") == 0, F.lit(1.0)).otherwise(
        F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))
    )
    out = agg.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        r2.alias("r2"),
    )
    return out.withColumn("f", _f_stat(F.col("r2"), F.col("n"), 1))


_PAIR_FIT = "n long, intercept double, slope_1 double, slope_2 double, r2 double, f double"


def _centred(values: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each column's used values less their mean, 0 elsewhere, and the means. Equal values give exactly 0."""
    top = np.where(used, values, -np.inf).max(axis=0)
    off = np.where(used, values - top, 0.0)
    shift = off.sum(axis=0) / used.sum(axis=0)
    return np.where(used, off - shift, 0.0), top + shift


def _fits_with(first: int, x: np.ndarray, y: np.ndarray, min_obs: int, det_tol: float) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Fits on column ``first`` of ``x`` with each later one, over the rows that have both: (later columns, their fits)."""
    rows = ~np.isnan(x[:, first])
    later = first + 1 + np.flatnonzero((~np.isnan(x[rows, first + 1 :])).sum(axis=0) >= max(min_obs, 1))
    if not later.size:
        return later, {}
    second = x[np.ix_(rows, later)]
    used = ~np.isnan(second)
    (d1, m1), (d2, m2), (dy, my) = (_centred(v, used) for v in (x[rows, first, None], second, y[rows, first, None]))
    n = used.sum(axis=0)
    c11, c22, cyy, c12, c1y, c2y = ((a * b).sum(axis=0) / n for a, b in ((d1, d1), (d2, d2), (dy, dy), (d1, d2), (d1, dy), (d2, dy)))
    det = c11 * c22 - c12 * c12
    b1, b2 = (c22 * c1y - c12 * c2y) / det, (c11 * c2y - c12 * c1y) / det
    r2 = np.where(cyy == 0, 1.0, (b1 * c1y + b2 * c2y) / cyy)
    f = np.where(r2 < 1, (r2 / 2) / ((1 - r2) / (n - 3)), np.inf)
    fits = {"n": n, "intercept": my - b1 * m1 - b2 * m2, "slope_1": b1, "slope_2": b2, "r2": r2, "f": f}
    kept = (c11 > 0) & (c22 > 0) & (det > det_tol * c11 * c22)
    return later[kept], {name: column[kept] for name, column in fits.items()}


def fit_pairs(
    rows: DataFrame, key: str, at: str, name: str, x: str, y: str, min_obs: int, best: bool = False, det_tol: float = 1e-12
) -> DataFrame:
    """OLS of ln(y) on ln(x) of every two predictors of a ``key``, with intercept.

    ``rows`` has one row per ``key``, predictor ``name`` and time ``at``, with positive x and y; a fit takes the times that
    both predictors have. With centred sums of products C: det = C11*C22 - C12^2; a pair gives no row when C11 or C22 is 0
    or det <= det_tol*C11*C22, or when it has fewer than ``min_obs`` times. r2 = (b1*C1y + b2*C2y)/Cyy. Output: key,
    <name>_1, <name>_2, n, intercept, slope_1, slope_2, r2, f; with ``best`` only the pair with the greatest f of each key,
    on ties the first by name.

    One task fits all pairs of a key from a table of times by predictors, so only ``rows`` is shuffled, never a row per pair.
    """
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        names, column = np.unique(group[name].to_numpy(), return_inverse=True)
        line = group[at].factorize()[0]
        logs = np.full((2, line.max() + 1, len(names)), np.nan)
        logs[:, line, column] = np.log(group[[x, y]].to_numpy(float).T)
        found = []
        with np.errstate(all="ignore"):
            for first in range(len(names) - 1):
                later, fits = _fits_with(first, *logs, min_obs, det_tol)
                if later.size:
                    table = pd.DataFrame({f"{name}_1": names[first], f"{name}_2": names[later], **fits})
                    found.append(table.iloc[[fits["f"].argmax()]] if best else table)
        if not found:
            return pd.DataFrame(columns=columns)
        table = pd.concat(found, ignore_index=True)
        table = table.iloc[[table["f"].argmax()]] if best else table
        return table.assign(**{key: group[key].iloc[0]})[columns]

    columns = [key, f"{name}_1", f"{name}_2", *(part.split()[0] for part in _PAIR_FIT.split(", "))]
    schema = f"{key} {kinds[key]}, {name}_1 {kinds[name]}, {name}_2 {kinds[name]}, {_PAIR_FIT}"
    return rows.select(key, at, name, x, y).groupBy(key).applyInPandas(fit, schema)


def leave_one_out(rows: DataFrame, keys: Sequence[str], x1: str, x2: str, y: str, det_tol: float = 1e-12) -> DataFrame:
    """Error of each row under a fit on the other rows of its group: ``rows`` with ``error``, ln(predicted) - ln(y).

    ``x2`` is NULL in groups with one predictor. The fit without a row follows from the group's sums less the row's own
    part, so nothing is fitted again. ``error`` is NULL where the others allow no fit: a predictor has no variance, or two
    lie on one line as in :func:`fit_pairs`.
    """
    logs = rows.withColumns({"l1": F.log(x1), "l2": F.log(x2), "ly": F.log(y)})
    agg = logs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{c}") for c in ("l1", "l2", "ly")],
        *[F.covar_pop(a, b).alias(f"{a}{b}") for a, b in (("l1", "l1"), ("l2", "l2"), ("l1", "l2"), ("l1", "ly"), ("l2", "ly"))],
    )
    # Rounding can hide that all other rows share one value, so equal values are counted.
    for c in ("l1", "l2"):
        alike = logs.groupBy(*keys, c).agg(F.count(F.lit(1)).alias("same")).groupBy(*keys).agg(F.max("same").alias(f"same_{c}"), F.max_by(c, "same").alias(f"most_{c}"))
        agg = agg.join(alike, list(keys))
    j = logs.join(agg, list(keys))
    n = F.col("n")

    def varies(c: str):
        others = F.col(f"same_{c}") - F.when(F.col(c) == F.col(f"most_{c}"), 1).otherwise(0)
        return others < n - 1

    def without(a: str, b: str):
        return n * F.col(f"{a}{b}") - n / (n - 1) * (F.col(a) - F.col(f"m{a}")) * (F.col(b) - F.col(f"m{b}"))

    j = j.withColumns({f"c{a}{b}": without(a, b) for a, b in (("l1", "l1"), ("l2", "l2"), ("l1", "l2"), ("l1", "ly"), ("l2", "ly"))})
    c11, c22, c12, c1y, c2y = (F.col(c) for c in ("cl1l1", "cl2l2", "cl1l2", "cl1ly", "cl2ly"))
    det = c11 * c22 - c12 * c12
    # Distance from the mean of the other rows to this one.
    d1, d2, dy = ((F.col(c) - F.col(f"m{c}")) * n / (n - 1) for c in ("l1", "l2", "ly"))
    one = F.when(varies("l1"), c1y / c11 * d1 - dy)
    two = F.when(
        varies("l1") & varies("l2") & (det > det_tol * c11 * c22),
        ((c22 * c1y - c12 * c2y) * d1 + (c11 * c2y - c12 * c1y) * d2) / det - dy,
    )
    return j.select(*rows.columns, F.when(n > 1, F.when(F.col(x2).isNull(), one).otherwise(two)).alias("error"))
