"""Squared-error gradient boosting on calendar cells, vectorized over a small batch of series.

A *cell* is a (year, month, weekday) group. Days in a cell share the same features, so their count and
sum are sufficient statistics: 84 rows per year give the same fit as the daily data. Split gains
and leaf values use the regularized formulas of Chen and Guestrin (2016).

Arrays have shape (series, cell), so each step grows one tree for every series.
"""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

CELLS_PER_YEAR = 12 * 7


def fit_cells(series: pa.ListArray, params: SimpleNamespace) -> list[list[dict]]:
    """Fit each series and return its model at the best round, or at every round if ``params.keep_history`` is set.

    Each series is a list of cells with ``year``, ``slot`` (month * 7 + weekday, both zero-based), ``held_out``,
    ``n_days`` and ``total``. Held-out entries form the validation set, and all days in one such entry have the same
    value. The best round is the earliest with the lowest validation ``params.eval_metric``, and early stopping
    triggers ``params.patience`` rounds later. Without a validation set, the last round is the best.
    """
    year_cuts, (n_days, total), (val_row, val_cell, val_days, val_target) = (
        _build_training_arrays(series)
    )
    splits = _candidate_splits(n_days.shape[1] // CELLS_PER_YEAR, params)
    n_val_days = np.bincount(val_row, val_days, len(series))
    scores = np.empty_like(total)
    scores.T[:] = (
        total.sum(axis=1) / n_days.sum(axis=1)
        if params.base_score is None
        else params.base_score
    )
    gains = np.zeros((len(series), len(splits.names)))

    def validation_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(val_row, val_days * values, len(series)) / np.maximum(
            n_val_days, 1
        )

    active = np.arange(len(series))
    best_round = np.zeros(len(series), dtype=int)
    best_loss = np.full(len(series), np.inf)
    snapshots: list[dict] = [{} for _ in active]
    for round_no in range(1, params.num_round + 1):
        weight = n_days[active]
        current_scores = scores[active]
        leaf_values, tree_gains = _grow_trees(
            weight, total[active] - weight * current_scores, splits, params
        )
        scores[active] = current_scores = current_scores + params.eta * leaf_values
        gains[active] = current_gains = gains[active] + tree_gains
        errors = np.abs(scores[val_row, val_cell] - val_target)
        metric = (
            validation_mean(errors)
            if params.eval_metric == "mae"
            else np.sqrt(validation_mean(errors * errors))
        )
        loss = np.where(n_val_days > 0, metric, -round_no)[active]
        improved = loss < best_loss[active]
        best_round[active[improved]], best_loss[active[improved]] = (
            round_no,
            loss[improved],
        )
        for row in np.flatnonzero(improved | params.keep_history):
            snapshot_key = round_no if params.keep_history else "best"
            snapshots[active[row]][snapshot_key] = (
                round_no,
                current_scores[row],
                current_gains[row],
            )
        active = active[round_no - best_round[active] < params.patience]
        if not len(active):
            break
    return [
        [
            {
                "round_no": round_no,
                "is_best": round_no == best_round[row],
                "year_cuts": cuts,
                "scores": cell_scores[: (len(cuts) + 1) * CELLS_PER_YEAR],
                "gains": list(zip(splits.names, feature_gains)),
            }
            for round_no, cell_scores, feature_gains in snapshots[row].values()
        ]
        for row, cuts in enumerate(year_cuts)
    ]


def init_base_model(params: SimpleNamespace) -> dict:
    """Return the initial model, which predicts the base score (0 if unset) for every day."""
    scores = [params.base_score or 0.0] * CELLS_PER_YEAR
    gains = dict.fromkeys(_candidate_splits(1, params).names, 0.0)
    return {
        "round_no": 0,
        "is_best": True,
        "year_cuts": [],
        "scores": scores,
        "gains": list(gains.items()),
    }


def _build_training_arrays(
    series: pa.ListArray,
) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Return midpoints between training years, sums indexed by [days or total, series, cell], and validation data."""
    fields = ("year", "slot", "held_out", "n_days", "total")
    series_arrays = [
        [np.asarray(cells.values.field(name)) for name in fields] for cells in series
    ]
    train_years = [
        np.unique(year[~held_out]) for year, _, held_out, _, _ in series_arrays
    ]
    year_cuts = [(years[:-1] + years[1:]) / 2 for years in train_years]
    sums = np.zeros((2, len(series), max(map(len, train_years)) * CELLS_PER_YEAR))
    val_sets = []
    for row, (year, slot, held_out, n_days, total) in enumerate(series_arrays):
        cell = (
            np.searchsorted(year_cuts[row], year, side="right") * CELLS_PER_YEAR + slot
        )
        sums[:, row, cell[~held_out]] = n_days[~held_out], total[~held_out]
        val_sets.append(
            [
                values[held_out]
                for values in (np.full_like(cell, row), cell, n_days, total / n_days)
            ]
        )
    return year_cuts, sums, list(map(np.concatenate, zip(*val_sets)))


def _candidate_splits(n_years: int, params: SimpleNamespace) -> SimpleNamespace:
    """Enumerate every feature's splits as right-child cell masks. Candidate 0 selects no cells and means no split."""
    grid = np.meshgrid(
        np.arange(n_years), np.arange(1, 13), params.weekday_numbers, indexing="ij"
    )
    year, month, weekday = (axis.ravel() for axis in grid)
    features = {
        "weekday": weekday,
        "quarter": (month + 2) // 3,
        "month": month,
        "year": year,
    }
    if params.encoding == "cyclical":
        for name, period in (("weekday", 7), ("month", 12)):
            theta = 2 * np.pi * features.pop(name) / period
            # Round so that trees can't split equal sines on floating-point noise.
            features[f"{name}_sin"], features[f"{name}_cos"] = np.round(
                [np.sin(theta), np.cos(theta)], 12
            )
    candidates = [(0, year < 0)]
    for index, values in enumerate(features.values()):
        candidates += [
            (index, values > threshold) for threshold in np.unique(values)[:-1]
        ]
    feature, goes_right = map(np.array, zip(*candidates))
    return SimpleNamespace(
        names=list(features),
        feature=feature,
        goes_right=goes_right.astype(int),
        goes_left=np.ascontiguousarray(~goes_right.T, dtype=float),
        # Break ties in favor of the first candidate when gains differ only by rounding error.
        preference=1 - 1e-14 * np.arange(len(candidates)),
    )


def _grow_trees(
    weight: np.ndarray,
    residual: np.ndarray,
    splits: SimpleNamespace,
    params: SimpleNamespace,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree per series, level by level. Return the leaf value per cell and the split gain per feature."""
    n_series, n_cells = weight.shape
    gains = np.zeros((n_series, len(splits.names)))
    cell = np.arange(n_cells)
    series_idx = np.arange(n_series)
    node = series_idx.repeat(n_cells).reshape(weight.shape)
    for _ in range(params.max_depth):
        node_stats = np.zeros((2, len(series_idx) * n_cells))
        flat_idx = node * n_cells + cell
        node_stats[0][flat_idx], node_stats[1][flat_idx] = residual, weight
        left_stats = node_stats.reshape(2, -1, n_cells) @ splits.goes_left
        child_stats = np.array([left_stats, left_stats[:, :, :1] - left_stats])
        sums, weights = child_stats[:, 0], child_stats[:, 1]
        split_score = (
            np.square(sums) / np.maximum(weights + params.l2_penalty, 1)
        ).sum(axis=0)
        gain = split_score * splits.preference - split_score[:, :1]
        gain *= (gain > params.gamma) & (
            weights.min(axis=0) >= max(params.min_child_weight, 1)
        )
        best_split = gain.argmax(axis=1)
        if not best_split.any():
            break
        np.add.at(gains, (series_idx, splits.feature[best_split]), gain.max(axis=1))
        n_children = 1 + (best_split > 0)
        node = (n_children.cumsum() - n_children).take(node) + splits.goes_right[
            best_split
        ].take(flat_idx)
        series_idx = series_idx.repeat(n_children)

    leaf_residual, leaf_weight = (
        np.bincount(node.ravel(), sums.ravel()) for sums in (residual, weight)
    )
    return (leaf_residual / (leaf_weight + params.l2_penalty)).take(node), gains
