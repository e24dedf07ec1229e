"""A sale price index that holds the kind of homes sold constant.

The logarithm of the price is fitted by least squares on the home's size and rooms and on one effect for each type, county and
month. Spark sums the cross products: counts for each pair of categories and a few sums for each category. Only these come to
the driver, whatever the number of sales; the table's texts set their number (some hundred counties, a few dozen months
and types). There the effects are solved for, and a month is left out of the index where the sales don't determine it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.functions.local import rows_frame
from abode.functions.text import year_month

SIZES = {"area": F.ln, "beds": lambda c: c, "baths": lambda c: c}
FIELDS = {"area": "LivingArea", "beds": "BedroomsTotal", "baths": "BathroomsTotalInteger"}
GROUPS = ("PropertySubType", "CountyOrParish", "year_month")
#: Share of the largest eigenvalue below which a direction counts as undetermined.
TOLERANCE = 1e-11


def cross_products(sales: DataFrame) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """The categories, the matrix of cross products of all regressors, and their products with the log price.

    The first regressors are the sizes, centred on their means and scaled; the others are the ``categories``.
    """
    numbers = {**{n: f(F.col(FIELDS[n])) for n, f in SIZES.items()}, "price": F.ln("ClosePrice")}
    used = [*FIELDS.values(), "ClosePrice", "PropertySubType", "CountyOrParish"]
    rows = sales.dropna(subset=used).select(year_month("CloseDate").alias("year_month"), *GROUPS[:2],
                                            *(c.cast("double").alias(n) for n, c in numbers.items())).dropna()
    scale = rows.agg(*(F.avg(n).alias(n) for n in numbers), *(F.stddev_pop(n).alias(f"{n}_scale") for n in SIZES)).first()
    if scale["price"] is None:
        return [], np.zeros((0, 0)), np.zeros(0)
    names = list(numbers)
    rows = rows.select(*GROUPS, *((F.col(n) - scale[n]) / F.lit((scale[f"{n}_scale"] or 1.0) if n in SIZES else 1.0) for n in names))
    rows = rows.toDF(*GROUPS, *names)
    products = [(a, b) for k, a in enumerate(SIZES) for b in names[k:]]
    sets = [[F.col(g) for g in held] for size in range(3) for held in combinations(GROUPS, size)]
    sums = rows.groupingSets(sets, *GROUPS).agg(
        F.count("*").alias("n"), *(F.sum(n).alias(n) for n in names), *(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in products)
    ).collect()  # texts are never null here, so a null group is one that the set leaves out
    category = {}
    for row in sums:
        for g in GROUPS:
            if row[g] is not None:
                category.setdefault((g, row[g]), len(SIZES) + len(category))
    size = len(SIZES) + len(category)
    matrix, target = np.zeros((size, size)), np.zeros(size)
    for row in sums:
        at = [category[g, row[g]] for g in GROUPS if row[g] is not None]
        if len(at) == 2:
            matrix[at[0], at[1]] = matrix[at[1], at[0]] = row["n"]
        elif at:
            matrix[at[0], at[0]], target[at[0]] = row["n"], row["price"]
            for k, n in enumerate(SIZES):
                matrix[at[0], k] = matrix[k, at[0]] = row[n]
        else:
            for j, a in enumerate(SIZES):
                target[j] = row[f"{a}*price"]
                for k, b in enumerate(list(SIZES)[j:], j):
                    matrix[j, k] = matrix[k, j] = row[f"{a}*{b}"]
    return list(category), matrix, target


def solve_differences(matrix: np.ndarray, target: np.ndarray, base: int, others: list[int]) -> list[float | None]:
    """The effect of each of ``others`` less that of ``base``, None where the cross products don't determine it."""
    scale = 1 / np.sqrt(np.maximum(np.diag(matrix), 1e-300))
    scale[np.diag(matrix) <= 0] = 0
    values, vectors = np.linalg.eigh(matrix * scale * scale[:, None])
    free = values <= TOLERANCE * values[-1]
    effects = scale * (vectors[:, ~free] @ ((vectors[:, ~free].T @ (scale * target)) / values[~free]))
    # A difference is determined if moving along an undetermined direction leaves it unchanged.
    moves = scale[:, None] * vectors[:, free]
    change = np.abs(moves[others] - moves[base]).max(1, initial=0) / (scale[others] + scale[base])
    return [float(effects[k] - effects[base]) if c < 1e-6 else None for k, c in zip(others, change)]


def price_index(sales: DataFrame) -> DataFrame:
    """``year_month``, ``sales_count`` and ``price_index`` (the earliest month has 100) for every month with fitted sales.

    Sales without a price, size, rooms, type or county are left out; repeated rows count each time.
    """
    categories, matrix, target = cross_products(sales)
    months = sorted((name, k + len(SIZES)) for k, (group, name) in enumerate(categories) if group == "year_month")
    places = [k for _, k in months]
    found = solve_differences(matrix, target, places[0], places) if months else []
    rows = [(name, int(matrix[k, k]), None if d is None else float(100 * np.exp(d))) for (name, k), d in zip(months, found)]
    return rows_frame(sales.sparkSession, rows, "year_month string, sales_count bigint, price_index double")
