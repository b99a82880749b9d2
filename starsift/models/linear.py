"""L2-regularised linear models, fitted by aggregating gradients across the cluster.

MLlib's solvers are a poor match for these models. Its logistic regression rescales features
internally, which leaves a penalty on unscaled TF-IDF weights so ill-conditioned that it does not
converge in 1,000 passes; the solver here takes about thirty. Its support vector classifier fits one
class at a time, whereas here every pass updates all classes and folds.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from starsift.functions.labels import CLASSES
from starsift.matrices import (
    BandedMatrix,
    Matrix,
    SparseMatrix,
    dense_columns,
    log_softmax,
    get_matrix_for_fit,
)
from starsift.models.training_set import Block, TrainingSet, balanced_weights

_CORRELATED_FEATURES = 768
# With fewer rows per feature, the penalty alone makes overlapping features converge quickly.
_ROWS_PER_FEATURE_FOR_OVERLAPS = 5
_LBFGS_HISTORY_SIZE = 10
# A longer history saves passes, which pays off once a pass costs far more than the L-BFGS update.
_ROWS_FOR_LONG_HISTORY = 400_000
_LBFGS_LONG_HISTORY_SIZE = 40
_RELATIVE_TOLERANCE = 1e-6
_MIN_STEP_SIZE = 1e-12
_UNREACHABLE_MARGIN = 1e4

# Typical second derivatives of a row's loss near the optimum, where most rows are fitted well.
_LOGISTIC_CURVATURE = 0.05
_HINGE_CURVATURE = 0.25

# Maps a block and its scores to the block's loss and its gradient with respect to the scores.
Loss = Callable[[Block, np.ndarray], tuple[float, np.ndarray]]


def scores(features: Matrix, weights: np.ndarray) -> np.ndarray:
    """Score each input row against each column of `weights`, whose first row is the intercepts."""
    return features @ weights[1:] + weights[0]


def _build_overlap_correction(
    data: TrainingSet, curvatures: np.ndarray, diagonal: np.ndarray
) -> Callable:
    """Build a correction to the diagonal preconditioner for each group of overlapping features.

    Curvature along a group's direction comes mostly from the penalty, whereas the diagonal grows
    with the row count. Without the correction, larger datasets need more passes to converge.
    """
    groups, steps = data.overlaps
    num_groups = groups.max() + 1
    first_fit_steps = steps[:, :1]

    def compute_group_curvature(block: Block) -> tuple[np.ndarray]:
        rows, columns, values, _ = get_matrix_for_fit(block.features, 0)
        deltas = (
            values
            * first_fit_steps[columns, 0]
            * np.sqrt(curvatures[block.codes])[rows]
        )
        cells = rows.astype(np.int64) * num_groups + groups[:, columns]
        cells, cell_indices = np.unique(cells.ravel(), return_inverse=True)
        net_deltas = np.bincount(cell_indices, np.tile(deltas, len(groups)))
        return (np.bincount(cells % num_groups, net_deltas**2, num_groups)[:, None],)

    feature_indices = np.tile(np.arange(len(steps)), len(groups))
    membership = BandedMatrix.of(
        SparseMatrix(
            groups.ravel(),
            feature_indices,
            np.ones(groups.size),
            (num_groups, len(steps)),
        )
    )
    penalty = membership @ first_fit_steps**2
    actual = penalty + data.total(compute_group_curvature)[0]
    estimated = penalty + membership @ (first_fit_steps**2 * diagonal)
    is_overestimated = estimated > actual
    inverse_gap = np.divide(
        estimated - actual,
        estimated * actual,
        out=np.zeros((num_groups, 1)),
        where=is_overestimated,
    )

    def compute_correction(gradient: np.ndarray) -> np.ndarray:
        output_steps = steps.repeat(gradient.shape[1] // steps.shape[1], axis=1)
        return output_steps * (
            membership.T @ (inverse_gap * (membership @ (output_steps * gradient)))
        )

    return compute_correction


def _build_preconditioner(
    data: TrainingSet, curvatures: np.ndarray
) -> tuple[int, Callable]:
    """Return the number of weights per output and a cheap approximation of the inverse Hessian.

    The approximation includes correlations among the intercept and the highest-curvature features,
    where co-occurring words would otherwise slow convergence most. The rest use only the diagonal.
    """

    def compute_diagonal(block: Block) -> tuple[np.ndarray]:
        row_weights = curvatures[block.codes, None]
        return (
            np.vstack(
                [
                    row_weights.sum(),
                    (get_matrix_for_fit(block.features, 0) ** 2).T @ row_weights,
                ]
            ),
        )

    (diagonal,) = data.total(compute_diagonal)
    top_features = np.sort(
        np.argsort(-diagonal[1:, 0], kind="stable")[:_CORRELATED_FEATURES]
    )

    def compute_moments(block: Block) -> tuple[np.ndarray]:
        sqrt_weights = np.sqrt(curvatures[block.codes, None])
        design = dense_columns(get_matrix_for_fit(block.features, 0), top_features)
        design *= sqrt_weights
        weighted_sums = sqrt_weights.T @ design
        return (
            np.block(
                [
                    [sqrt_weights.T @ sqrt_weights, weighted_sums],
                    [weighted_sums.T, design.T @ design],
                ]
            ),
        )

    # Avoid `np.linalg.inv`: some OpenBLAS builds hang in it once the process has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(*data.total(compute_moments))
    inverse = (eigenvectors / (np.abs(eigenvalues) + 1)) @ eigenvectors.T
    correlated = np.concatenate([[0], top_features + 1])
    has_many_rows = (
        0 < _ROWS_PER_FEATURE_FOR_OVERLAPS * len(diagonal[1:]) < data.class_sizes.sum()
    )
    correction = None
    if data.overlaps and has_many_rows:
        correction = _build_overlap_correction(data, curvatures, diagonal[1:])

    def precondition(gradient: np.ndarray) -> np.ndarray:
        scaled = gradient / (diagonal + 1)
        scaled[correlated] = np.einsum(
            "ij,kj->ik", inverse, gradient[correlated].T.copy()
        )
        if correction:
            scaled[1:] += correction(gradient[1:])
        return scaled

    return len(diagonal), precondition


def _dot(first: np.ndarray, second: np.ndarray) -> float:
    return np.einsum("ij,ij", first, second)


def _compute_lbfgs_direction(
    gradient: np.ndarray, steps: deque, precondition: Callable
) -> np.ndarray:
    """Compute the L-BFGS direction (Nocedal, 1980) from recent weight and gradient deltas."""
    residual, alphas = gradient.copy(), []
    for weight_delta, gradient_delta, curvature in reversed(steps):
        alphas.append(_dot(weight_delta, residual) / curvature)
        residual -= alphas[-1] * gradient_delta
    direction = precondition(residual)
    if steps:
        _, gradient_delta, curvature = steps[-1]
        direction *= curvature / _dot(gradient_delta, precondition(gradient_delta))
    for weight_delta, gradient_delta, curvature in steps:
        direction += weight_delta * (
            alphas.pop() - _dot(gradient_delta, direction) / curvature
        )
    return -direction


def minimise(
    data: TrainingSet,
    loss_fn: Loss,
    curvatures: np.ndarray,
    num_outputs: int,
    max_iterations: int,
) -> np.ndarray:
    """Return the weights that minimise the total loss plus half the squared non-intercept weights.

    `curvatures` approximates the second derivative of a row's loss, per class. It only affects
    convergence speed.
    """

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        # Single precision halves network traffic, and its error is far below the tolerance.
        weights_f32 = weights.astype(np.float32)

        def compute_loss_and_gradient(block: Block) -> tuple[float, np.ndarray]:
            loss, score_gradients = loss_fn(
                block, scores(block.features, weights_f32.astype(np.float64))
            )
            gradient = np.vstack(
                [score_gradients.sum(axis=0), block.features.T @ score_gradients]
            )
            return loss, gradient.astype(np.float32)

        loss, gradient = data.total(compute_loss_and_gradient)
        penalised_weights = np.vstack([np.zeros(num_outputs), weights[1:]])
        return loss + np.sum(penalised_weights**2) / 2, gradient + penalised_weights

    weights_per_output, precondition = _build_preconditioner(data, curvatures)
    weights = np.zeros((weights_per_output, num_outputs))
    objective, gradient = evaluate_objective(weights)
    use_long_history = data.class_sizes.sum() >= _ROWS_FOR_LONG_HISTORY
    steps = deque(
        maxlen=_LBFGS_LONG_HISTORY_SIZE if use_long_history else _LBFGS_HISTORY_SIZE
    )
    for _ in range(max_iterations):
        direction = _compute_lbfgs_direction(gradient, steps, precondition)
        expected_decrease = -_dot(gradient, direction)
        if expected_decrease <= _RELATIVE_TOLERANCE * max(
            objective / len(data.left_out), 1
        ):
            break
        step_size = 1.0
        while True:
            next_objective, next_gradient = evaluate_objective(
                weights + step_size * direction
            )
            if next_objective <= objective - 1e-4 * step_size * expected_decrease:
                break
            if step_size < _MIN_STEP_SIZE:
                raise ArithmeticError(
                    "The fit cannot proceed; are all features finite?"
                )
            overshoot = next_objective - objective + step_size * expected_decrease
            step_size *= max(0.01, step_size * expected_decrease / (2 * overshoot))
        weight_delta = step_size * direction
        gradient_delta = next_gradient - gradient
        steps.append((weight_delta, gradient_delta, _dot(weight_delta, gradient_delta)))
        weights, objective, gradient = (
            weights + weight_delta,
            next_objective,
            next_gradient,
        )
    return weights


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression: one column of weights per class, intercepts first."""

    weights: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        """Return the class probabilities for each row."""
        return np.exp(log_softmax(scores(features, self.weights)))


def fit_logistic(
    data: TrainingSet, balanced: bool = True, c: float = 1.0, max_iterations: int = 1000
) -> list[Logistic]:
    """Fit one logistic regression per entry of `data.left_out`, sharing the passes over the data.

    `c` is the inverse regularisation strength. A class without training rows gets an intercept of
    negative infinity and is never predicted.
    """
    sizes = data.sizes_per_fit()
    held_out_folds = np.array(data.left_out)
    class_weights = (
        c * (np.array(list(map(balanced_weights, sizes))) if balanced else sizes > 0).T
    )
    absent_class_offsets = np.where(sizes > 0, 0, _UNREACHABLE_MARGIN).ravel()

    def cross_entropy(
        block: Block, block_scores: np.ndarray
    ) -> tuple[float, np.ndarray]:
        logits = (block_scores - absent_class_offsets).T.reshape(*sizes.shape, -1)
        log_probs = log_softmax(logits)
        one_hot = block.codes == np.arange(len(CLASSES))[:, None]
        row_weights = (
            class_weights[block.codes] * (block.folds[:, None] != held_out_folds)
        ).T[:, None]
        score_gradients = row_weights * (np.exp(log_probs) - one_hot)
        return (
            -np.sum(row_weights * one_hot * log_probs),
            score_gradients.reshape(sizes.size, -1).T,
        )

    curvatures = class_weights[:, 0] * _LOGISTIC_CURVATURE
    fitted_weights = minimise(
        data, cross_entropy, curvatures, sizes.size, max_iterations
    )
    weights_per_fit = np.hsplit(fitted_weights, len(sizes))
    for weights, present in zip(weights_per_fit, sizes > 0, strict=True):
        if present.any():
            weights[0] = np.where(
                present, weights[0] - weights[0, present].mean(), -np.inf
            )
    return list(map(Logistic, weights_per_fit))


def fit_fold_svms(
    data: TrainingSet, folds: int, c: float = 1.0, max_iterations: int = 2000
) -> np.ndarray:
    """Fit a support vector classifier per fold and class, holding out that fold's rows.

    Each is a one-vs-rest classifier with squared hinge loss and balanced class weights. The
    weights for fold f and class code k are in column `f * len(CLASSES) + k`.
    """
    num_classes = len(CLASSES)
    output_folds, output_codes = np.divmod(np.arange(folds * num_classes), num_classes)
    train_sizes = replace(data, left_out=range(folds)).sizes_per_fit()
    class_weights = c * np.stack(
        [balanced_weights(train_sizes[fold]) for fold in output_folds], axis=1
    )

    def squared_hinge(
        block: Block, block_scores: np.ndarray
    ) -> tuple[float, np.ndarray]:
        targets = np.where(block.codes[:, None] == output_codes, 1.0, -1.0)
        slack = np.maximum(1 - targets * block_scores, 0)
        row_weights = class_weights[block.codes] * (
            block.folds[:, None] != output_folds
        )
        return np.sum(row_weights * slack**2), -2 * row_weights * targets * slack

    curvatures = class_weights.mean(axis=1) * _HINGE_CURVATURE
    return minimise(
        data, squared_hinge, curvatures, folds * num_classes, max_iterations
    )


@dataclass(frozen=True)
class CalibratedMargins:
    """Classifiers from `fit_fold_svms`, each with a sigmoid calibrated on its held-out scores."""

    weights: np.ndarray
    slopes: np.ndarray
    offsets: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        """Return calibrated probabilities, normalised over classes and then averaged over folds."""
        log_odds = scores(features, self.weights) * self.slopes + self.offsets
        log_sigmoids = -np.logaddexp(0, -log_odds).reshape(-1, len(CLASSES))
        fold_probabilities = np.exp(log_softmax(log_sigmoids))
        return fold_probabilities.reshape(len(log_odds), -1, len(CLASSES)).mean(axis=1)
