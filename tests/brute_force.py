"""Brute-force reference implementations used to verify the library's results."""

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd

from riskloom.dictionary import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def build_design_matrix(rows: pd.DataFrame, training: pd.DataFrame) -> pd.DataFrame:
    """Impute, standardize and one-hot encode ``rows`` using training statistics, with one column per model term."""
    columns = {"intercept": pd.Series(1.0, rows.index)}
    for feature in NUMERIC_FEATURES:
        train_values = training[feature].astype(float)
        imputed = rows[feature].astype(float).fillna(train_values.median())
        columns[f"num__{feature}"] = (imputed - train_values.mean()) / (
            train_values.std(ddof=0) or 1
        )
    for feature in CATEGORICAL_FEATURES:
        for level in sorted(set(training[feature])):
            columns[f"cat__{feature}_{level}"] = (
                rows[feature].fillna(training[feature].mode().min()) == level
            )
    return pd.DataFrame(columns).astype(float)


def logistic_objective(
    inputs, labels, weights, l1: float = 0.0, l2: float = 0.0
) -> float:
    log_odds = np.asarray(inputs) @ np.asarray(weights)
    penalized = np.asarray(weights)[1:]
    penalty = l1 * np.abs(penalized).sum() + l2 * penalized @ penalized / 2
    return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty


def fit_logistic_weights(
    inputs, labels, l1: float = 0.0, l2: float = 0.0
) -> np.ndarray:
    """Minimize ``logistic_objective`` with accelerated proximal gradient descent."""
    inputs = np.asarray(inputs)
    labels = np.asarray(labels)
    step = 1 / (np.linalg.norm(inputs, 2) ** 2 / 4 + l2)
    penalized = np.arange(inputs.shape[1]) > 0
    weights = lookahead = np.zeros(inputs.shape[1])
    for iteration in range(4000):
        updated = lookahead - step * (
            inputs.T @ (sigmoid(inputs @ lookahead) - labels)
            + l2 * penalized * lookahead
        )
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step * l1 * penalized, 0
        )
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_greedy_boosting(
    goes_left: np.ndarray, labels, is_train: np.ndarray, n_trees: int, max_depth: int
) -> np.ndarray:
    """Fit standard gradient boosting on the training rows, one tree at a time, and return log-odds for all rows."""

    def grow_tree(rows: np.ndarray, depth: int) -> np.ndarray:
        sides = np.stack([goes_left, ~goes_left])
        residuals, weights = (
            np.einsum("scr,r", sides[..., rows], values[rows]).T
            for values in (residual, weight)
        )
        gains = (weights >= 3).all(axis=0) * (
            residuals**2 / np.maximum(weights, 3)
        ).sum(axis=0)
        if depth == 0 or not gains.any():
            return rows * (rows @ residual) / (rows @ weight)
        return sum(
            grow_tree(side & rows, depth - 1) for side in sides[:, gains.argmax()]
        )

    log_odds = np.full(
        len(labels),
        np.log((labels[is_train].sum() + 0.5) / ((1 - labels[is_train]).sum() + 0.5)),
    )
    for _ in range(n_trees):
        probability = sigmoid(log_odds)
        residual, weight = (labels - probability) * is_train, probability * (
            1 - probability
        ) * is_train
        log_odds += 0.1 * grow_tree(np.ones(len(labels), bool), max_depth)
    return log_odds


def brute_force_shapley(
    nodes: list[dict], patient: dict
) -> tuple[dict[str, float], float, float]:
    """Enumerate all coalitions and return a patient's per-feature Shapley values, base value and prediction."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    roots = [node for node in nodes if node["node_depth"] == 0]
    players = sorted(
        {
            (node["feature_name"], node["level_name"])
            for node in nodes
            if node["node_kind"] != "leaf"
        }
    )

    def expected_value(node: dict, coalition: frozenset) -> float:
        if node["node_kind"] == "leaf":
            return node["node_value"]
        left = nodes_by_id[node["left_id"]]
        right = nodes_by_id[node["right_id"]]
        value = patient[node["feature_name"]]
        if (node["feature_name"], node["level_name"]) not in coalition:
            return sum(
                expected_value(child, coalition) * child["cover"] / node["cover"]
                for child in (left, right)
            )
        goes_left = (
            float(value) <= node["threshold"]
            if node["node_kind"] == "numeric"
            else value != node["level_name"]
        )
        return expected_value(left if goes_left else right, coalition)

    subsets = [
        frozenset(subset)
        for size in range(len(players) + 1)
        for subset in combinations(players, size)
    ]
    payoffs = {
        subset: np.mean([expected_value(root, subset) for root in roots])
        for subset in subsets
    }
    shap_values = dict.fromkeys(FEATURES, 0.0)
    for subset in subsets:
        for player in set(players) - subset:
            normalizer = len(players) * comb(len(players) - 1, len(subset))
            shap_values[player[0]] += (
                payoffs[subset | {player}] - payoffs[subset]
            ) / normalizer
    return shap_values, payoffs[subsets[0]], payoffs[subsets[-1]]
