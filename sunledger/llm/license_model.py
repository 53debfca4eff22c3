"""Multinomial logistic regression on the binary n-gram features of paragraphs."""

import numpy as np

from sunledger.llm.training import minimize

_EXAMPLES_PER_FAMILY = 240
_DROPOUT = 0.1
_L2_PENALTY = 0.3
_LABEL_SMOOTHING = 1e-3


def fit_license_families(
    templates: np.ndarray, labels: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return calibrated weights (n-grams by families) and biases. Family 0 is the unknown class.

    `templates` and `negatives` (ordinary prose) are boolean matrices with one row per paragraph.
    Templates are augmented with n-gram dropout and by mixing in negatives. A quarter of the
    examples are held out to fit a temperature and an offset for the unknown class.
    """
    rng = np.random.default_rng(0)
    negatives = np.vstack([negatives, np.zeros((4, templates.shape[1]), bool)])
    family_indices = (np.flatnonzero(labels == label) for label in np.unique(labels))
    sample_indices = np.concatenate(
        [np.resize(rows, _EXAMPLES_PER_FAMILY) for rows in family_indices]
    )
    augmented = templates[sample_indices] & (
        rng.random((len(sample_indices), templates.shape[1])) > _DROPOUT
    )
    mix_mask = rng.random((len(sample_indices), 1)) < 0.5
    augmented |= (
        negatives[rng.integers(len(negatives), size=len(sample_indices))] & mix_mask
    )

    features = np.pad(
        np.vstack([augmented, negatives]), [(0, 0), (0, 1)], constant_values=True
    )
    targets = np.eye(labels.max() + 1)[
        np.pad(labels[sample_indices], (0, len(negatives)))
    ]
    is_holdout = rng.random(len(features)) < 0.25
    weights = _fit_weights(features[~is_holdout], targets[~is_holdout])
    inverse_temperature, offset = _calibrate(
        features[is_holdout] @ weights, targets[is_holdout]
    )
    weights *= inverse_temperature
    weights[-1, 0] += offset
    return weights[:-1], weights[-1]


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    log_probabilities = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    return -np.sum(targets * log_probabilities), np.exp(log_probabilities) - targets


def _fit_weights(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    shape = (features.shape[1], targets.shape[1])
    design_matrix = features.astype(np.float32)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ weights.reshape(shape).astype(np.float32)
        loss, errors = _cross_entropy(logits.astype(np.float64), targets)
        l2_grad = _L2_PENALTY * weights
        return (
            loss + l2_grad @ weights / 2,
            (design_matrix.T @ errors.astype(np.float32)).ravel() + l2_grad,
        )

    return minimize(objective, np.zeros(shape).ravel(), max_steps=50).reshape(shape)


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    smoothed_targets = (
        targets * (1 - _LABEL_SMOOTHING) + _LABEL_SMOOTHING / targets.shape[1]
    )
    is_unknown = np.arange(targets.shape[1]) == 0

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            parameters[0] * logits + parameters[1] * is_unknown, smoothed_targets
        )
        return loss, np.array([np.sum(errors * logits), errors[:, 0].sum()])

    return minimize(objective, np.array([1.0, 0.0]))
