"""Volatility forecast: one linear model of daily, weekly and monthly volatility for all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.session import materialize

INPUTS = ["v1", "v7", "v30"]
#: Least eigenvalue of the inputs' correlation matrix for a fit to count as unique. Rounding leaves about 1e-15.
LEAST_EIGENVALUE = 1e-11


def volatility_days(returns: DataFrame) -> DataFrame:
    """Per pair and day with 29 days before it: ``v1``, its volatility, ``v7`` and ``v30``, the means of the last 7 and
    30 days, and ``next``, the next day's volatility. Missing days are skipped."""
    squared = F.col("simple_return") * F.col("simple_return")
    days = (returns.filter((F.col("simple_return") > -1) & (F.col("simple_return") < F.lit(float("inf"))))
            .groupBy("id", F.to_date("timestamp").alias("day")).agg(F.sqrt(F.sum(squared)).alias("v1")))
    order = Window.partitionBy("id").orderBy("day")
    return (days.withColumn("_place", F.row_number().over(order))
            .withColumn("v7", F.avg("v1").over(order.rowsBetween(-6, 0))).withColumn("v30", F.avg("v1").over(order.rowsBetween(-29, 0)))
            .withColumn("next", F.lead("v1").over(order)).filter(F.col("_place") >= 30).drop("_place"))


def fit(rows: DataFrame) -> tuple[list[float], float] | None:
    """Least-squares coefficients of ``next`` on the inputs, and the intercept; None if they are not unique.

    Sums of products are taken around the means, found in a pass before, and
    merge across tasks; only these few numbers reach the driver.
    """
    columns = [*INPUTS, "next"]
    known = rows.filter(F.col("next").isNotNull())
    means = known.agg(*[F.avg(c).alias(c) for c in columns]).first()
    if means["next"] is None:
        return None
    centred = {c: F.col(c) - F.lit(means[c]) for c in columns}
    sums = known.agg(*[F.sum(centred[a] * centred[b]).alias(f"{a}_{b}") for i, a in enumerate(columns) for b in columns[i:]]).first()
    gram = np.array([[sums[f"{min(a, b, key=columns.index)}_{max(a, b, key=columns.index)}"] for b in columns] for a in columns])
    scale = np.sqrt(np.diag(gram))[:3]
    # An input that never changes leaves only the rounding of its mean.
    if not (scale > 1e-13 * np.abs([means[c] for c in INPUTS]) * np.sqrt(known.count())).all():
        return None
    correlation = gram[:3, :3] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < LEAST_EIGENVALUE:
        return None
    weights = np.linalg.solve(correlation, gram[:3, 3] / scale) / scale
    return weights.tolist(), means["next"] - float(weights @ [means[c] for c in INPUTS])


def forecast_volatility(returns: DataFrame) -> DataFrame:
    """Each pair's last day with its volatility and the ``forecast`` for the pair's next day.

    The forecast is 0 where the model gives less, and null everywhere if the
    history doesn't determine the model.
    """
    rows = materialize(volatility_days(returns), "volatility-days")
    model = fit(rows)
    value = F.lit(None).cast("double")
    if model:
        value = F.greatest(F.lit(0.0), sum((F.col(c) * F.lit(w) for c, w in zip(INPUTS, model[0], strict=True)), F.lit(model[1])))
    last = rows.groupBy("id").agg(F.max_by(F.struct("day", *INPUTS), "day").alias("_r")).select("id", "_r.*")
    return last.select("id", "day", F.col("v1").alias("volatility"), value.alias("forecast"))
