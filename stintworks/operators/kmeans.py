"""K-means for many groups and cluster counts in the same passes over the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintworks.errors import StintworksError
from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.operators.joins import lookup_join
from stintworks.sources.workspace import written

RESTARTS = 24
MAX_ITERATIONS = 1000


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    *,
    by: Sequence[str],
    row_id: str,
    label_by: str,
    seed: int,
    tolerance: float = 1e-8,
    restarts: int = RESTARTS,
) -> DataFrame:
    """Cluster each `by` group once per cluster count.

    Adds `cluster_count`, `cluster` and `total_cost`, the model's sum of squared distances.
    Clusters are numbered from 0 by ascending mean of the feature `label_by`. A cluster count above
    the group's number of distinct points produces no rows.

    Every pass is a Spark aggregation over all rows. `restarts` k-means++ initialisations run in
    parallel, sampling by hashes of `row_id`. The one with the lowest cost is refined with Lloyd's
    algorithm until no row can be more than `tolerance` closer to another centroid than to its own.
    """
    point_expr = f"array({', '.join(f'DOUBLE({feature})' for feature in features)})"
    points = written(with_sql_columns(df, _point=point_expr))
    dimensions = len(features)
    label_axis = list(features).index(label_by)
    models = _seed(
        points, by, dimensions, f"{row_id}, {seed}", cluster_counts, restarts
    )
    trials = _lloyd_step(points, models, by, dimensions, label_axis)
    # Compare costs in single precision so that summation order does not affect tie-breaking.
    best_model_expr = "min_by(struct(*), struct(FLOAT(total_cost), _restart))"
    state = written(
        aggregate_by(trials, [*by, "cluster_count"], best=best_model_expr).select(
            "best.*"
        )
    )

    for _ in range(MAX_ITERATIONS):
        if state.where(f"NOT _filled OR _shift > {tolerance / 2}D").isEmpty():
            converged = state.select(*by, "cluster_count", "_centres", "total_cost")
            clustered = _assign_clusters(points, converged, by, dimensions)
            return clustered.select(
                *df.columns, "cluster_count", "cluster", "total_cost"
            )
        models = state.selectExpr(*by, "cluster_count", "_next_centres AS _centres")
        state = written(_lloyd_step(points, models, by, dimensions, label_axis))
    raise StintworksError(f"K-means did not settle within {MAX_ITERATIONS} iterations")


def _seed(
    points: DataFrame,
    by: Sequence[str],
    dimensions: int,
    hash_inputs: str,
    cluster_counts: Sequence[int],
    restarts: int,
) -> DataFrame:
    """Choose initial centroids per group, restart and cluster count using k-means++.

    Each pass samples one more centroid, weighted by squared distance to the nearest existing one,
    by taking the row with the smallest exponential variate at that rate. Smaller cluster counts
    use a prefix of the same centroids.
    """

    def exponential_variate_sql(centroid_index: int) -> str:
        random_bits = f"shiftrightunsigned(xxhash64({hash_inputs}, _restart, {centroid_index}), 11)"
        return f"-ln(({random_bits} + 1) / {2**53}D)"

    model_keys = [*by, "_restart"]
    candidates = with_sql_columns(points, _restart=f"explode(sequence(1, {restarts}))")
    models = aggregate_by(
        candidates,
        model_keys,
        _centres=f"array(min_by(_point, {exponential_variate_sql(0)}))",
    )
    for centroid_index in range(1, max(cluster_counts)):
        sampled = aggregate_by(
            _assign_clusters(points, models, by, dimensions),
            [*model_keys, "_centres"],
            _drawn=f"min_by(_point, try_divide({exponential_variate_sql(centroid_index)}, _cost))",
        )
        append_centroid_expr = (
            "array_compact(array_append(_centres, _drawn)) AS _centres"
        )
        models = sampled.selectExpr(*model_keys, append_centroid_expr)
    exploded = with_sql_columns(
        models, cluster_count=f"explode(array({', '.join(map(str, cluster_counts))}))"
    )
    valid_models = exploded.where("size(_centres) >= cluster_count")
    return with_sql_columns(valid_models, _centres="slice(_centres, 1, cluster_count)")


def _squared_distance(left: str, right: str, dimensions: int) -> str:
    diffs = (f"({left}[{axis}] - {right}[{axis}])" for axis in range(dimensions))
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def _assign_clusters(
    points: DataFrame, models: DataFrame, by: Sequence[str], dimensions: int
) -> DataFrame:
    cost = _squared_distance("_point", "centre", dimensions)
    centroid_costs = f"transform(_centres, (centre, label) -> struct({cost} AS cost, label AS label))"
    nearest = with_sql_columns(
        lookup_join(points, models, by), _nearest=f"array_min({centroid_costs})"
    )
    return with_sql_columns(nearest, cluster="_nearest.label", _cost="_nearest.cost")


def _lloyd_step(
    points: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    dimensions: int,
    label_axis: int,
) -> DataFrame:
    """Compute each model's cost and next centroids, reseeding empty clusters at distant points."""
    model_columns = models.columns
    clusters = aggregate_by(
        _assign_clusters(points, models, by, dimensions),
        [*model_columns, "cluster"],
        _mean=f"array({', '.join(f'avg(_point[{axis}])' for axis in range(dimensions))})",
        _size="count(*)",
        _cost="sum(_cost)",
        _farthest="max(struct(_cost, _point))",
    )
    squared_mean_offset = _squared_distance("_mean", "_centres[cluster]", dimensions)
    reseed_points = "sort_array(collect_list(_farthest), false)._point"
    updated = aggregate_by(
        clusters,
        model_columns,
        total_cost=f"greatest(sum(_cost - _size * {squared_mean_offset}), 0D)",
        _filled="count(*) = cluster_count",
        _means=f"slice(concat(collect_list(_mean), {reseed_points}), 1, cluster_count)",
    )
    ranked_means = (
        f"transform(_means, mean -> struct(mean[{label_axis}] AS rank, mean AS centre))"
    )
    updated = with_sql_columns(
        updated, _next_centres=f"sort_array({ranked_means}).centre"
    )
    squared_shift = _squared_distance("old", "new", dimensions)
    squared_shifts = f"zip_with(_centres, _next_centres, (old, new) -> {squared_shift})"
    return with_sql_columns(updated, _shift=f"sqrt(array_max({squared_shifts}))")
