"""Ordinary least squares from distributed moments.

Two aggregates over the table (means, then centred cross-products) give the normal
equations; only a (p+1) x (p+1) matrix reaches the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.clean import no_nulls


def ols(df: DataFrame, label: str, features: Sequence[str]) -> tuple[dict[str, float], int]:
    """Least-squares intercept and coefficients over the rows with no null term.

    Returns ({'intercept': b0, feature: b, ...}, n_rows). A singular design is an error.
    """
    feats = list(features)
    cols = [label, *feats]
    rows = df.where(no_nulls(cols)).select(*[F.col(c).cast("double").alias(c) for c in cols])
    first = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(first["n"])
    if n == 0:
        raise ValueError("no complete rows to fit")
    means = {c: first[c] for c in cols}
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    aggs = []
    for i, a in enumerate(feats):
        for b in feats[i:]:
            aggs.append(F.sum(centred[a] * centred[b]).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(centred[a] * centred[label]).alias(f"xy_{a}"))
    second = rows.agg(*aggs).first()
    p = len(feats)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i, a in enumerate(feats):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = second[f"xx_{a}_{feats[j]}"]
        xty[i] = second[f"xy_{a}"]
    if p and (np.linalg.matrix_rank(xtx) < p or n <= p):
        raise ValueError("the design matrix is singular; least squares has no unique solution")
    beta = np.linalg.solve(xtx, xty) if p else np.zeros(0)
    intercept = means[label] - float(np.dot(beta, [means[c] for c in feats]))
    coefs = {"intercept": float(intercept)}
    coefs.update({c: float(b) for c, b in zip(feats, beta)})
    return coefs, n
