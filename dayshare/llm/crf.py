"""A linear-chain conditional random field with the labels 0 and 1 (Lafferty, McCallum and Pereira, 2001)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from dayshare.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class ChainField:
    """A binary linear-chain CRF.

    The score of a label sequence sums ``features @ weights`` for each item labelled 1 and ``transitions[a, b]``
    for each pair of adjacent labels. Sequences are passed concatenated: one feature row per item, plus the
    length of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
    ) -> "ChainField":
        """Maximise the conditional log-likelihood minus an L2 term of ``penalty / 2`` times the squared parameters."""
        non_start_indices = np.delete(
            np.arange(len(labels)), sizes_to_offsets(lengths)[:-1]
        )
        transition_counts = np.bincount(
            2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        def build_model(parameters: np.ndarray) -> "ChainField":
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def compute_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = build_model(parameters)._expectations(
                features, lengths, non_start_indices
            )
            loss = (
                log_partition
                - parameters @ observed
                + penalty / 2 * parameters @ parameters
            )
            return loss, expected - observed + penalty * parameters

        return build_model(_minimise_lbfgs(compute_loss, np.zeros(len(observed))))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is labelled 1, given its whole sequence."""
        return _sigmoid(sum(self._forward_backward(features, lengths)))

    def _forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decompose each item's log odds into its forward message, unary score and backward message."""
        unary = features @ self.weights
        offsets = sizes_to_offsets(lengths)
        forward_messages = _pass_messages(
            unary, self.transitions, offsets[:-1], lengths, step=1
        )
        return (
            forward_messages,
            unary,
            _pass_messages(
                unary, self.transitions.T, offsets[1:] - 1, lengths, step=-1
            ),
        )

    def _expectations(
        self, features: np.ndarray, lengths: np.ndarray, non_start_indices: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the log partition function and its gradient. ``non_start_indices`` lists items with a predecessor."""
        forward_messages, unary, backward_messages = self._forward_backward(
            features, lengths
        )
        forward = forward_messages + unary
        backward = unary + backward_messages
        left = forward[non_start_indices - 1]
        right = backward[non_start_indices]
        pair_scores = np.stack(
            [np.zeros_like(left), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        transition_counts = np.exp(pair_scores - np.logaddexp.reduce(pair_scores)).sum(
            axis=1
        )
        log_normalisers = np.logaddexp(
            self.transitions[0, 0], left + self.transitions[1, 0]
        )
        log_partition = (
            log_normalisers.sum()
            + np.logaddexp(0, forward[np.cumsum(lengths) - 1]).sum()
        )
        return log_partition, np.concatenate(
            [_sigmoid(forward + backward_messages) @ features, transition_counts]
        )


def _pass_messages(
    unary: np.ndarray,
    transitions: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
    step: int,
) -> np.ndarray:
    """Pass log-odds messages along all sequences at once, covering ``remaining`` items from ``positions``."""
    messages = np.zeros(len(unary))
    while (active := remaining > 1).any():
        positions = positions[active] + step
        remaining = remaining[active] - 1
        belief = unary[positions - step] + messages[positions - step]
        to_zero, to_one = np.logaddexp(
            transitions[0, :, None], belief + transitions[1, :, None]
        )
        messages[positions] = to_one - to_zero
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimise_lbfgs(
    loss_fn: Callable,
    point: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a strictly convex loss by L-BFGS with backtracking. ``loss_fn`` returns the loss and its gradient."""
    (loss, gradient), history = loss_fn(point), deque(maxlen=20)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for point_delta, grad_delta in reversed(history):
            alphas.append(point_delta @ direction / (point_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            point_delta, grad_delta = history[-1]
            direction = (
                direction * (point_delta @ grad_delta) / (grad_delta @ grad_delta)
            )
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (point_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (point_delta @ grad_delta))
                * point_delta
            )

        while (trial := loss_fn(point + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if loss - trial[0] <= tolerance * max(loss, 1):
            break
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
    return point
