"""A linear-chain conditional random field (CRF) with boolean labels."""

from typing import NamedTuple

import numpy as np


class ChainCrf(NamedTuple):
    """Binary linear-chain CRF. A label sequence's score is the sum of `weights @ features` for
    each item labelled true and `transitions[a, b]` for each transition from label `a` to `b`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi-decode concatenated sequences of the given lengths, breaking ties towards true."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        emissions = iter((features * self.weights).sum(axis=1).tolist())
        labels = []
        for length in lengths[lengths > 0].tolist():
            false_score = 0.0
            true_score = next(emissions)
            backpointers = []
            for _ in range(length - 1):
                to_false = false_score + false_to_false, true_score + true_to_false
                to_true = false_score + false_to_true, true_score + true_to_true
                backpointers.append(
                    (to_false[1] >= to_false[0], to_true[1] >= to_true[0])
                )
                false_score = max(to_false)
                true_score = max(to_true) + next(emissions)
            reversed_path = [true_score >= false_score]
            for previous_labels in reversed(backpointers):
                reversed_path.append(previous_labels[reversed_path[-1]])
            labels += reversed(reversed_path)
        return np.array(labels, bool)

    def refit(
        self, features: np.ndarray, labels: np.ndarray, prior_precision: float = 1.0
    ) -> "ChainCrf":
        """Fit the MAP model to equal-length labelled sequences, using this model as the prior mean.

        `features` has shape (sequences, items, features). The prior is Gaussian with precision
        `prior_precision`, so weights unconstrained by the training data keep their values. The
        loss is convex and is minimised with BFGS until convergence.
        """
        if not labels.size:
            return self
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.concatenate([features[labels].sum(axis=0), transition_counts])

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = _unpack_parameters(params).expectations(features)
            loss = (
                log_partition
                - params @ observed
                + prior_precision / 2 * np.square(params - prior).sum()
            )
            return loss, expected - observed + prior_precision * (params - prior)

        return _unpack_parameters(_minimise(loss_and_grad, prior))

    def expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the summed log partition function and its gradient using forward-backward."""
        emissions = (features @ self.weights)[..., None] * [0.0, 1.0]
        log_potentials = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(log_potentials.shape[1]):
            path_scores = forward[:, t, :, None] + log_potentials[:, t]
            forward[:, t + 1] = np.logaddexp.reduce(path_scores, 1)
        for t in reversed(range(log_potentials.shape[1])):
            backward[:, t] = np.logaddexp.reduce(
                log_potentials[:, t] + backward[:, t + 1, None], 2
            )
        log_partitions = np.logaddexp.reduce(forward[:, -1], axis=1)
        forward -= log_partitions[:, None, None]
        true_marginals = np.exp(forward + backward)[..., 1]
        expected_transitions = np.exp(
            forward[:, :-1, :, None] + log_potentials + backward[:, 1:, None, :]
        ).sum(axis=(0, 1))
        return log_partitions.sum(), np.concatenate(
            [np.tensordot(true_marginals, features, 2), expected_transitions.ravel()]
        )


def _unpack_parameters(params: np.ndarray) -> ChainCrf:
    return ChainCrf(params[:-4], params[-4:].reshape(2, 2))


def _minimise(loss_and_grad, params: np.ndarray) -> np.ndarray:
    identity = inverse_hessian = np.eye(len(params))
    loss, grad = loss_and_grad(params)
    while True:
        step = -inverse_hessian @ grad
        while True:
            if -(step @ grad) < 1e-7 * (1 + loss):
                return params
            new_loss, new_grad = loss_and_grad(params + step)
            if new_loss <= loss + 1e-4 * step @ grad:
                break
            step /= 4
        curvature = step @ (new_grad - grad)
        update_matrix = identity - np.outer(step, new_grad - grad) / curvature
        inverse_hessian = (
            update_matrix @ inverse_hessian @ update_matrix.T
            + np.outer(step, step) / curvature
        )
        params = params + step
        loss = new_loss
        grad = new_grad
