"""Weights derived from the data by the entropy method.

A measure that is spread unevenly over the videos tells them apart and gets a high
weight; one that is nearly the same everywhere gets a low one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SPREAD = 1e-9


def entropy_weights(rows: DataFrame, measures: dict[str, Column], default: dict[str, float]) -> dict[str, float]:
    """The weight of each measure (values from 0); ``default`` if there is nothing to tell apart.

    One aggregation gives all sums; only they reach the driver.
    """
    sums = [F.count("*").alias("rows")]
    for name, x in measures.items():
        sums += [F.sum(x).alias(f"{name}_sum"), F.sum(F.when(x > 0, x * F.ln(x)).otherwise(0.0)).alias(f"{name}_log")]
    found = rows.agg(*sums).first()
    if found.rows < 2:
        return default
    spread = {}
    for name in measures:
        total, logs = found[f"{name}_sum"], found[f"{name}_log"]
        spread[name] = 1 - (math.log(total) - logs / total) / math.log(found.rows) if total > 0 else 0.0
    whole = sum(spread.values())
    return {name: x / whole for name, x in spread.items()} if whole > LEAST_SPREAD else default
