"""Mahalanobis distances from minimum covariance determinant (MCD) estimates, in pure Spark SQL.

Implements the concentration step of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999): re-estimate the mean and covariance from the rows nearest
to the current estimate until the determinant stops decreasing. All groups are iterated together.

Each step aggregates moments into narrow distance bins, with map-side partial aggregation, and then
selects the nearest bins. This avoids sorting a group's rows or gathering them in a single task,
and the estimates stay in a DataFrame.
"""

from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log,
    row_number,
)

from trimestra.llm.tables import broadcast_if_small
from trimestra.storage import materialize, scratch_scope

# Bins per unit of log squared distance, and the convergence tolerance on the log determinant.
_NUM_DISTANCE_BINS = 32
_TOLERANCE = 0.02


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def consistency_factor(support: float, size: int) -> float:
    """Return the covariance correction for a normal sample trimmed to its central ``support``."""
    quantile = chi_square_quantile(support, size)
    return support / _wilson_hilferty_distribution(size + 2).cdf(
        (quantile / (size + 2)) ** (1 / 3)
    )


def _lower_triangle_indices(size: int) -> Iterator[tuple[int, int]]:
    return ((i, j) for i in range(size) for j in range(i + 1))


def _covariance_column_name(i: int, j: int) -> str:
    return f"c{max(i, j)}_{min(i, j)}"


def _invert_covariances(covariances: DataFrame, size: int) -> DataFrame:
    """Replace each covariance with its negated inverse via the sweep operator; add ``log_det``."""

    def sweep(matrices: DataFrame, k: int) -> DataFrame:
        pivot = _covariance_column_name(k, k)
        updates = {"log_det": f"log_det + ln({pivot})"}
        for i, j in _lower_triangle_indices(size):
            entry = _covariance_column_name(i, j)
            product = (
                f"{_covariance_column_name(i, k)} * {_covariance_column_name(k, j)}"
            )
            updates[entry] = (
                f"{entry} / {pivot}"
                if k in (i, j)
                else f"{entry} - {product} / {pivot}"
            )
        updates[pivot] = f"-1 / {pivot}"
        return matrices.selectExpr(
            *(f"{updates.get(c, c)} AS {c}" for c in matrices.columns)
        )

    return reduce(sweep, range(size), covariances.withColumn("log_det", lit(0.0)))


def squared_mahalanobis_distance(size: int) -> Column:
    """Return the squared Mahalanobis distance between a row's ``vector`` and its joined estimate."""
    terms = (
        f"{1 if i == j else 2} * {_covariance_column_name(i, j)} * (vector[{i}] - m{i}) * (vector[{j}] - m{j})"
        for i, j in _lower_triangle_indices(size)
    )
    return expr(f"abs({' + '.join(terms)})")


def _compute_initial_estimates(points: DataFrame, size: int, ridge: float) -> DataFrame:
    """Return two isotropic initial estimates per group, centred on its mean and on its median."""
    centres = [
        f"struct({start_id} AS start, "
        + ", ".join(
            f"{agg_template.format(f'vector[{i}]')} AS m{i}" for i in range(size)
        )
        + ")"
        for start_id, agg_template in enumerate(
            ["avg({})", "approx_percentile(round({}, 2), 0.5, 1000)"]
        )
    ]
    isotropic_exprs = (
        f"double({-1 / ridge if i == j else 0}) AS {_covariance_column_name(i, j)}"
        for i, j in _lower_triangle_indices(size)
    )
    return (
        points.groupBy("group")
        .agg(
            count("*").alias("members"), expr(f"array({', '.join(centres)}) AS centres")
        )
        .selectExpr(
            "group",
            "members",
            "inline(centres)",
            *isotropic_exprs,
            "double('inf') AS log_det",
        )
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, size: int, support: float, ridge: float
) -> DataFrame:
    """Refit each group on its nearest ``support`` fraction, giving the last bin partial weight."""
    keys = ["group", "members", "start", "previous"]
    distance_bin = floor(
        _NUM_DISTANCE_BINS * log(squared_mahalanobis_distance(size) + 0.1)
    ).alias("band")
    moments = {f"m{i}": f"vector[{i}]" for i in range(size)}
    moments |= {
        _covariance_column_name(i, j): f"vector[{i}] * vector[{j}]"
        for i, j in _lower_triangle_indices(size)
    }
    bin_moments = (
        points.join(broadcast_if_small(estimates), "group")
        .withColumnRenamed("log_det", "previous")
        .groupBy(*keys, distance_bin)
        .agg(
            count("*").alias("rows"),
            *(expr(f"avg({v}) AS {k}") for k, v in moments.items()),
        )
    )
    preceding_rows = F.sum("rows").over(Window.partitionBy(keys).orderBy("band")) - col(
        "rows"
    )
    weight = least("rows", ceil(support * col("members")) - preceding_rows)
    means = (
        bin_moments.withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy(keys)
        .agg(*(expr(f"sum(weight * {k}) / sum(weight) AS {k}") for k in moments))
    )
    correction = consistency_factor(support, size)
    covariance_columns = {
        _covariance_column_name(i, j): expr(
            f"{correction}d * ({_covariance_column_name(i, j)} - m{i} * m{j}) + {ridge * (i == j)}d"
        )
        for i, j in _lower_triangle_indices(size)
    }
    return _invert_covariances(means.withColumns(covariance_columns), size)


def fit_robust_covariance(
    points: DataFrame, size: int, support: float, ridge: float, min_members: int
) -> DataFrame:
    """Fit and materialize an estimate per integer ``group`` with at least ``min_members`` rows.

    Each row of ``points`` has a ``vector`` of length ``size``. An estimate describes the most
    concentrated ``support`` fraction of its group, with the mean in ``m0``, ``m1`` and so on.
    ``ridge`` is added to every variance so that the covariance stays invertible with constant
    features or many duplicate rows.
    """
    if not 0.5 <= support < 1 or ridge <= 0:
        raise ValueError(
            "the support must be from 0.5 to below 1, and the ridge positive"
        )
    is_converged = col("log_det") > col("previous") - _TOLERANCE
    rank = row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_det", 9), "start")
    )
    with scratch_scope(points.sparkSession) as persist_result:
        estimates = materialize(
            _compute_initial_estimates(points, size, ridge).filter(
                col("members") >= min_members
            )
        )
        converged = []
        while not converged or not estimates.isEmpty():
            updated = materialize(
                _run_concentration_step(points, estimates, size, support, ridge)
            )
            converged.append(updated.filter(is_converged).drop("previous"))
            estimates = updated.filter(~is_converged).drop("previous")
        ranked = reduce(DataFrame.unionByName, converged).withColumn("rank", rank)
        return persist_result(ranked.filter("rank = 1").drop("rank", "start"))
