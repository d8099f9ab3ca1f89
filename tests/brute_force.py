"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd

from presswatch.plans.inputs_sql import LATEST_MODEL_VERSIONS
from tests.compare import query


def load_latest_models(
    data_dir, family: str = "model"
) -> dict[tuple[str, str], list[dict]]:
    """Load the layers of the latest model versions in `data_dir`, keyed by factory and model name."""
    layers_by_file_id = {
        row["file_id"]: row["layers"]
        for row in query(data_dir, f"FROM {family}_files").to_pylist()
    }
    versions = query(
        data_dir,
        f"FROM {LATEST_MODEL_VERSIONS}".replace("model_versions", f"{family}_versions"),
    ).to_pylist()
    return {
        (row["factory"], row["model_name"]): layers_by_file_id[row["file_id"]]
        for row in versions
    }


def forward(layers: list[dict], x: np.ndarray) -> np.ndarray:
    for layer in layers:
        weights = np.array(layer["weights"])
        bias = np.array(layer["bias"])
        if layer["kind"] == "scale":
            x = x * weights[0] + bias
        elif layer["kind"] == "rbf":
            x = np.exp(-bias[0] * pairwise_distances(x, weights) ** 2)
        else:
            x = x @ weights.T + bias
        if layer["kind"] == "relu":
            x = np.maximum(x, 0)
        elif layer["kind"] == "lstm":
            input_gate, _, cell, output_gate = np.split(x, 4, axis=1)
            x = np.maximum(cell, 0) * np.exp(
                -np.logaddexp(0, -input_gate) - np.logaddexp(0, -output_gate)
            )
    return x


def forward_sequence(layers: list[dict], steps: list[np.ndarray]) -> list[np.ndarray]:
    """Run a sequence model's forward pass. Each time step is a matrix with one column per window."""

    def run_lstm(weights, bias, inputs):
        hidden = cell = np.zeros((len(bias) // 4, inputs[0].shape[1]))
        for step in inputs:
            i, f, g, o = np.split(weights @ np.vstack([step, hidden]) + bias, 4)
            cell = cell / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            yield (hidden := np.tanh(cell) / (1 + np.exp(-o)))

    for layer in layers:
        weights, bias, half = (
            np.array(layer["weights"]),
            np.array(layer["bias"])[:, None],
            len(layer["bias"]) // 2,
        )
        if layer["kind"] == "bilstm":
            backward_states = reversed(
                list(run_lstm(weights[half:], bias[half:], steps[::-1]))
            )
            steps = [
                np.vstack(pair)
                for pair in zip(
                    run_lstm(weights[:half], bias[:half], steps), backward_states
                )
            ]
        elif layer["kind"] == "dense":
            steps = list((weights @ np.vstack(steps) + bias)[:, None])
        elif layer["kind"] == "repeat":
            steps = [step for step in steps for _ in range(2)]
        else:
            steps = [np.tanh(weights @ step + bias) for step in steps]
    return steps


def pairwise_distances(x: np.ndarray, y: np.ndarray, order: int = 2) -> np.ndarray:
    return np.array([np.linalg.norm(y - row, order, axis=1) for row in x])


def standardise(x: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(x, axis=0) > 0
    return np.where(
        has_variance, (x - x.mean(axis=0)) / np.where(has_variance, x.std(axis=0), 1), 0
    )


def minmax_scale(x: np.ndarray) -> np.ndarray:
    return (x - x.min(axis=0)) / np.where(np.ptp(x, axis=0) > 0, np.ptp(x, axis=0), 1)


def covariance_scores(errors: np.ndarray) -> np.ndarray:
    if len(errors) < 2:
        return np.zeros(len(errors))
    centred = errors - errors.mean(axis=0)
    weighted = centred @ np.atleast_2d(np.cov(errors.T))
    return np.array([np.abs(centred @ row).mean() for row in weighted])


def reconstruct(
    shots: pd.DataFrame, features, scaler: list[dict], autoencoder: list[dict]
) -> pd.DataFrame:
    """Return one factory's shots with the reconstruction metrics and scores that the autoencoder jobs compute."""
    scaled = forward(scaler, shots[list(features)].to_numpy())
    reconstructed = forward(autoencoder, scaled)
    scores = covariance_scores(np.abs(reconstructed - scaled))
    return shots.assign(
        test_mean=scaled.mean(axis=1),
        pred_mean=reconstructed.mean(axis=1),
        loss_mae=np.abs(reconstructed - scaled).mean(axis=1),
        covariance_score=scores,
        score_standard=np.abs(standardise(scores)),
        score_minmax=minmax_scale(scores),
    )


def grid_search_dbscan(points: np.ndarray) -> tuple[int | None, int | None, np.ndarray]:
    """Try all 81 parameter combinations and return the first with a single cluster and the most noise points."""
    distances = pairwise_distances(points, points)
    best = (None, None, np.zeros(len(points), dtype=bool))
    for eps in range(1, 10):
        is_neighbour = distances <= eps + 1e-9
        for min_samples in range(1, 10):
            is_core = is_neighbour.sum(axis=1) >= min_samples
            is_noise = ~is_neighbour[:, is_core].any(axis=1)
            if not is_core.any() or is_noise.sum() <= best[2].sum():
                continue
            adjacency = is_neighbour[is_core][:, is_core]
            reachable = adjacency[0]
            while (
                expanded := adjacency[reachable].any(axis=0)
            ).sum() > reachable.sum():
                reachable = expanded
            if reachable.all():
                best = (eps, min_samples, is_noise)
    return best


def stress(points: np.ndarray, embedding: np.ndarray) -> float:
    return (
        (pairwise_distances(points, points) - pairwise_distances(embedding, embedding))
        ** 2
    ).sum() / 2


def projection_stress(points: np.ndarray) -> float:
    """Return the stress of the projection onto the first two principal components."""
    centred = points - points.mean(axis=0)
    return stress(
        points, centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T
    )


def f1_score(labels: pd.Series, predicted: pd.Series) -> float:
    return 2 * (labels * predicted).sum() / max(labels.sum() + predicted.sum(), 1)
