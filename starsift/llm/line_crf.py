"""A linear-chain conditional random field (CRF) that labels lines as good (1) or bad (0).

A label sequence scores `inputs @ weights` for each good line, plus a transition weight
(`stickiness`) for each pair of adjacent lines with the same label. A document's quality score is
the expected fraction of its characters in good lines.
"""

from dataclasses import dataclass

import numpy as np

from starsift.llm.batches import lengths_to_offsets
from starsift.llm.line_features import LineFeatures

_LABEL_NOISE = 0.005
_FINITE_DIFFERENCE_STEP = 1e-4
_MAX_TRANSITION_WEIGHT = 20.0
_RELATIVE_TOLERANCE = 1e-4


def forward_backward(
    logits: np.ndarray, line_counts: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probabilities of being good and of having the same label as the next line.

    `logits` are the unary log-odds of each line. Each step is vectorised across documents. Beliefs
    are stored as P(good) - P(bad) to avoid overflow and underflow in long documents.
    """
    unary = np.tanh(logits / 2)
    coupling = np.tanh(transition_weight / 2)
    offsets = lengths_to_offsets(line_counts)
    longest_first = np.argsort(-line_counts, kind="stable")
    active_counts = len(line_counts) - np.cumsum(np.bincount(line_counts))[1:-1]

    def combine_beliefs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left + right) / (1 + left * right)

    def pass_messages(positions: np.ndarray, step: int) -> np.ndarray:
        messages = np.zeros(len(unary))
        for n_active in active_counts:
            positions = positions[:n_active]
            message = coupling * combine_beliefs(unary[positions], messages[positions])
            positions = positions + step
            messages[positions] = message
        return messages

    forward = pass_messages(offsets[:-1][longest_first], 1)
    backward = pass_messages(offsets[1:][longest_first] - 1, -1)
    from_left = combine_beliefs(unary, forward)
    from_right = combine_beliefs(unary, backward)
    agreement = (1 + combine_beliefs(coupling, from_left * np.roll(from_right, -1))) / 2
    agreement[offsets[1:] - 1] = 0
    return np.clip((1 + combine_beliefs(from_left, backward)) / 2, 0, 1), agreement


@dataclass(frozen=True)
class LineModel:
    """The CRF's line feature weights and its transition weight for equal adjacent labels."""

    weights: tuple[float, ...]
    stickiness: float

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        logits = np.einsum("ij,j", lines.with_neighbours(), self.weights)
        return forward_backward(logits, lines.per_document, self.stickiness)[0]


def document_scores(lines: LineFeatures, marginals: np.ndarray) -> np.ndarray:
    """Return the length-weighted mean of each document's line marginals."""
    starts = lengths_to_offsets(lines.per_document)[:-1]
    return np.clip(np.add.reduceat(lines.weights() * marginals, starts), 0, 1)


def fit_line_model(
    lines: LineFeatures,
    is_good: np.ndarray,
    penalty: float = 0.1,
    max_iterations: int = 40,
) -> LineModel:
    """Fit the CRF with damped Fisher scoring so that document scores predict document labels.

    Line labels are latent, so a bad document may contain good lines and vice versa. A score's
    derivative with respect to a parameter equals the change in that parameter's expected feature
    count when the line logits are perturbed by their length weights (Domke, 2010), which takes one
    extra forward-backward pass.

    Training on separate documents would teach the model that labels never change. Two of every
    three documents are therefore concatenated into one chain, but still scored individually.
    Documents should be passed in random order.
    """
    chain_starts = np.flatnonzero(np.arange(len(is_good)) % 3 != 2)
    chains = lines._replace(
        per_document=np.add.reduceat(lines.per_document, chain_starts)
    )
    inputs = chains.with_neighbours()
    line_weights = lines.weights()
    starts = lengths_to_offsets(lines.per_document)[:-1]

    def infer(
        parameters: np.ndarray, perturbation: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = (
            np.einsum("ij,j", inputs, parameters[:-1]) + perturbation * line_weights
        )
        return forward_backward(logits, chains.per_document, parameters[-1])

    def evaluate(parameters: np.ndarray) -> tuple[float, np.ndarray, tuple]:
        marginals = infer(parameters)
        probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * document_scores(
            lines, marginals[0]
        )
        log_loss = -np.log(np.where(is_good, probs, 1 - probs)).sum()
        return log_loss + penalty * (parameters**2).sum() / 2, probs, marginals

    parameters = np.zeros(inputs.shape[1] + 1)
    loss, probs, marginals = evaluate(parameters)
    for _ in range(max_iterations):
        d_logits, d_transition = (
            np.subtract(infer(parameters, _FINITE_DIFFERENCE_STEP), marginals)
        ) / _FINITE_DIFFERENCE_STEP
        d_weights = np.add.reduceat(
            inputs * d_logits[:, None].astype(np.float32), starts
        )
        jacobian = np.column_stack([d_weights, np.add.reduceat(d_transition, starts)])
        scaled_jacobian = jacobian / (probs * (1 - probs))[:, None]
        gradient = (
            np.einsum("ij,i", scaled_jacobian, probs - is_good) + penalty * parameters
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.einsum("ij,ik", scaled_jacobian, jacobian)
        )
        step = (eigenvectors / (eigenvalues + penalty)) @ (eigenvectors.T @ gradient)
        for step_size in 0.5 ** np.arange(12):
            candidate = parameters - step_size * step
            candidate[-1] = np.clip(
                candidate[-1], -_MAX_TRANSITION_WEIGHT, _MAX_TRANSITION_WEIGHT
            )
            if (result := evaluate(candidate))[0] < loss:
                break
        if loss - result[0] <= _RELATIVE_TOLERANCE * loss:
            break
        parameters, (loss, probs, marginals) = candidate, result
    return LineModel(tuple(parameters[:-1].tolist()), float(parameters[-1]))
