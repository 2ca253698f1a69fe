"""Per-group minimum covariance determinant (MCD) estimates (Rousseeuw and Van Driessen, 1999), in pure Spark SQL.

A concentration step (C-step) refits on the fraction of a group closest to the current estimate. Here each step is one
aggregation that sums the values and their products per group and narrow distance bin. Bins are then accumulated by
ascending distance, with a fractional weight for the last. A group's rows are never sorted or collected, at any size.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from hexcast.llm.frames import checkpoint_to_scratch

_BINS_PER_LOG_UNIT = 16
_REWEIGHTING_LEVEL = 0.975
_NUM_SALTS = 64


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half = value / 2
    powers = (dof / 2 + term for term in range(400))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 300.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class RobustEstimates:
    """Robust location and scatter estimates for each group of `points` (`group`, `vector`) with `min_rows` or more rows.

    Fitting is initialised from both the mean and the coordinate-wise median. C-steps run on the `support` fraction until
    no log-determinant drops by more than `tolerance`, up to `max_steps`. The lower-determinant fit is reweighted once.
    `floors` are standard deviations that regularise the scatter, since a feature may be constant in most of a group.

    Up to `max_broadcast_groups` estimates are broadcast, at about 1 kB each; above that, a salted join is used.
    """

    def __init__(
        self,
        points: DataFrame,
        floors: Sequence[float],
        *,
        support: float = 0.75,
        min_rows: int = 50,
        max_steps: int = 12,
        tolerance: float = 0.02,
        max_broadcast_groups: int = 50_000,
    ):
        self._points = points
        self._floors = floors
        self._axes = range(len(floors))
        self._terms = {"n": "1"} | {f"s{i}": f"vector[{i}]" for i in self._axes}
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._terms |= {
            f"s{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._pairs
        }

        estimates = checkpoint_to_scratch(self._starting_estimates(min_rows))
        self._fits_broadcast = (
            estimates.filter("start = 'mean'").count() <= max_broadcast_groups
        )
        for _ in range(max_steps):
            estimates = checkpoint_to_scratch(self._concentrated(estimates, support))
            if not estimates.filter(
                col("log_det_before") - col("log_det") > tolerance
            ).count():
                break
        self.table = checkpoint_to_scratch(
            self._reweighted(estimates).select(
                "group", "centre", "precision", "log_det"
            )
        )

    def with_distance(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the squared Mahalanobis distance of each `vector` within its `group`; null for unfitted groups."""
        return self._measured(df, self.table.drop("log_det"), "left").withColumnRenamed(
            "distance", output_col
        )

    def _measured(
        self, df: DataFrame, estimates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self._fits_broadcast:
            joined = df.join(broadcast(estimates), "group", how)
        else:
            salted = df.withColumn("salt", pmod(F.hash(*df.columns), lit(_NUM_SALTS)))
            replicated = estimates.withColumn(
                "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
            )
            joined = salted.join(replicated.hint("merge"), ["group", "salt"], how).drop(
                "salt"
            )
        distance_sql = " + ".join(
            f"{1 + (i != j)} * precision[{i * len(self._axes) + j}]"
            f" * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
            for i, j in self._pairs
        )
        return joined.withColumn("distance", expr(distance_sql)).drop(
            "centre", "precision"
        )

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._terms.items()]

    def _starting_estimates(self, min_rows: int) -> DataFrame:
        # Round values to a fraction of their floor to bound the aggregation state of the exact percentile.
        quartiles = [
            expr(
                f"percentile(rint(vector[{i}] / {floor / 8}D) * {floor / 8}D, array(0.25, 0.5, 0.75)) AS q{i}"
            )
            for i, floor in enumerate(self._floors)
        ]
        stats = (
            self._points.groupBy("group")
            .agg(*self._sums(), *quartiles)
            .filter(col("n") >= min_rows)
        )
        medians = ", ".join(f"q{i}[1]" for i in self._axes)
        iqr_scatter = self._scatter(
            lambda i, j: f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j else "0D"
        )
        initial_estimates = array(
            struct(lit("mean").alias("start"), *self._moments(1.0)),
            struct(
                lit("median").alias("start"),
                expr(f"array({medians})").alias("centre"),
                iqr_scatter,
            ),
        )
        # Initial estimates are not fitted on a support subset, so their determinants cannot be used to test convergence.
        return self._inverted(
            stats.select("group", inline(initial_estimates))
        ).withColumn("log_det", lit(math.inf))

    def _concentrated(self, estimates: DataFrame, support: float) -> DataFrame:
        keys = ["group", "start", "log_det_before"]
        current = estimates.select(
            "group",
            "start",
            col("log_det").alias("log_det_before"),
            "centre",
            "precision",
        )
        distance_bin = F.floor(log1p("distance") * _BINS_PER_LOG_UNIT).alias("ring")
        bin_sums = (
            self._measured(self._points, current)
            .groupBy(*keys, distance_bin)
            .agg(*self._sums())
        )
        window = Window.partitionBy(*keys)
        n_needed = ceil(support * F.sum("n").over(window)) - (
            F.sum("n").over(window.orderBy("ring")) - col("n")
        )
        weighted = bin_sums.withColumn(
            "weight", least(n_needed / col("n"), lit(1.0))
        ).filter("weight > 0")
        sums = weighted.groupBy(*keys).agg(
            *(expr(f"sum(weight * {name}) AS {name}") for name in self._terms)
        )
        return self._inverted(sums.select(*keys, *self._moments(support)))

    def _reweighted(self, estimates: DataFrame) -> DataFrame:
        best = min_by(
            struct("centre", "precision"), struct(F.round("log_det", 9), "start")
        ).alias("best")
        distances = self._measured(
            self._points, estimates.groupBy("group").agg(best).select("group", "best.*")
        )
        inliers = distances.filter(
            col("distance") <= chi_square_quantile(_REWEIGHTING_LEVEL, len(self._axes))
        )
        sums = inliers.groupBy("group").agg(*self._sums())
        return self._inverted(sums.select("group", *self._moments(_REWEIGHTING_LEVEL)))

    def _moments(self, fraction: float) -> list[Column]:
        """Compute `centre` and `scatter` from sums over the closest `fraction`, with a Gaussian consistency factor."""
        dof = len(self._axes)
        factor = fraction / chi_square_cdf(chi_square_quantile(fraction, dof), dof + 2)
        centre = expr(f"array({', '.join(f's{i} / n' for i in self._axes)})").alias(
            "centre"
        )
        return [
            centre,
            self._scatter(
                lambda i, j: f"{factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
            ),
        ]

    def _scatter(self, entry_sql) -> Column:
        """Build a row-major matrix from the SQL expressions `entry_sql(i, j)`, adding squared floors to the diagonal."""
        cells = (
            f"{entry_sql(i, j)} + {self._floors[i] ** 2 * (i == j)}D"
            for i, j in product(self._axes, repeat=2)
        )
        return expr(f"array({', '.join(cells)})").alias("scatter")

    def _inverted(self, df: DataFrame) -> DataFrame:
        """Replace `scatter` with `precision` and `log_det`. The sweep operator on all pivots gives the negated inverse."""
        size = len(self._axes)

        def sweep(state: Column, k: Column) -> Column:
            matrix = state["matrix"]
            pivot = matrix[k * size + k]

            def sweep_entry(value: Column, index: Column) -> Column:
                i, j = (index / size).cast("int"), index % size
                off_pivot_value = (
                    value - matrix[i * size + k] * matrix[k * size + j] / pivot
                )
                pivot_row_col_value = when(i == j, -1 / pivot).otherwise(value / pivot)
                return when((i == k) | (j == k), pivot_row_col_value).otherwise(
                    off_pivot_value
                )

            log_det = state["log_det"] + log(pivot)
            return struct(
                transform(matrix, sweep_entry).alias("matrix"), log_det.alias("log_det")
            )

        initial_state = struct(
            col("scatter").alias("matrix"), lit(0.0).alias("log_det")
        )
        swept = df.withColumn(
            "swept", aggregate(sequence(lit(0), lit(size - 1)), initial_state, sweep)
        )
        precision = transform("swept.matrix", lambda value: -value)
        return swept.withColumns(
            {"precision": precision, "log_det": col("swept.log_det")}
        ).drop("scatter", "swept")
