"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in NumPy.

Sequences in a batch are sorted longest first and vectorised, so each time step is a few array ops.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from factorloom.llm.arrays import lengths_to_offsets, concat_ranges

# Score assigned to disallowed transitions.
FORBIDDEN_SCORE = -1e4

# Number of recent updates that L-BFGS keeps.
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class TokenSequences:
    """A batch of concatenated token sequences. Tokens with the same features share a *type*.

    Attributes:
        lengths: Number of tokens in each sequence. Must be positive.
        windows: Token types, indexed by context window position and token.
        features: Feature indices, with one row per type.
    """

    lengths: np.ndarray
    windows: np.ndarray
    features: np.ndarray

    def lockstep(self) -> tuple[np.ndarray, list[slice]]:
        """Return the token indices in time-major order, and a slice of them for each time step.

        Within a slice, the sequences that continue to the next step come first.
        """
        longest_first = np.argsort(-self.lengths, kind="stable")
        n_active = len(self.lengths) - np.bincount(self.lengths).cumsum()[:-1]
        seq_ids = longest_first[concat_ranges(np.zeros_like(n_active), n_active)]
        order = lengths_to_offsets(self.lengths)[seq_ids] + np.repeat(
            np.arange(len(n_active)), n_active
        )
        return order, [
            slice(*pair) for pair in pairwise(lengths_to_offsets(n_active).tolist())
        ]


@dataclass(frozen=True)
class LinearChainCrf:
    """A model that scores label sequences. Each sequence starts with a transition from label 0.

    Attributes:
        weights: Emission weights, indexed by window position, feature and label.
        transitions: Transition scores, indexed by previous and next label.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        labels: np.ndarray,
        allowed: np.ndarray,
        l2: float = 0.1,
        n_steps: int = 80,
    ) -> LinearChainCrf:
        """Maximise the L2-regularised likelihood of `labels`, using only `allowed` transitions."""
        shape = (
            len(sequences.windows),
            sequences.features.max(initial=0) + 1,
            len(allowed),
        )

        def build_model(params: np.ndarray) -> LinearChainCrf:
            transitions = np.full(allowed.shape, FORBIDDEN_SCORE)
            weights, transitions[allowed] = np.split(params, [np.prod(shape)])
            return cls(weights.reshape(shape), transitions)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, weight_grad, transition_grad = build_model(params).loss(
                sequences, labels
            )
            gradient = np.append(weight_grad, transition_grad[allowed])
            return loss + l2 / 2 * params @ params, gradient + l2 * params

        initial_params = np.zeros(np.prod(shape) + allowed.sum())
        return build_model(
            _minimise_lbfgs(objective, initial_params, n_steps)
            if len(labels)
            else initial_params
        )

    def decode(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's label on the Viterbi path. Ties go to the lower label."""
        order, steps = sequences.lockstep()
        path_scores = np.ascontiguousarray(
            self._emissions(sequences, order, np.float32).T
        )
        transitions = self.transitions.astype(np.float32)
        path_scores[:, : len(sequences.lengths)] += transitions[0][:, None]
        for prev_step, step in pairwise(steps):
            prev_scores = path_scores[:, None, _continuing_slice(prev_step, step)]
            path_scores[:, step] += (prev_scores + transitions[:, :, None]).max(axis=0)
            # Subtract the max: only differences matter, and long sequences would lose precision.
            path_scores[:, step] -= path_scores[:, step].max(axis=0)

        labels = np.empty(len(order), np.intp)
        next_labels = np.empty(0, np.intp)
        for step in reversed(steps):
            scores = path_scores[:, step]
            scores[:, : len(next_labels)] += transitions[:, next_labels]
            labels[order[step]] = next_labels = scores.argmax(axis=0)
        return labels

    def loss(
        self, sequences: TokenSequences, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood of `labels`, and its weight and transition gradients."""
        order, steps = sequences.lockstep()
        emissions = self._emissions(sequences, order, np.float64)
        gold_labels = labels[order]
        log_partition, emission_grad, transition_grad = self._marginals(
            emissions, steps
        )

        prev_labels = np.roll(labels, 1)
        prev_labels[lengths_to_offsets(sequences.lengths)[:-1]] = 0
        token_idx = np.arange(len(gold_labels))
        gold_score = (
            emissions[token_idx, gold_labels].sum()
            + self.transitions[prev_labels, labels].sum()
        )
        emission_grad[token_idx, gold_labels] -= 1
        np.subtract.at(transition_grad, (prev_labels, labels), 1)

        label_grads = np.ascontiguousarray(emission_grad.T)
        weight_grad = np.zeros_like(self.weights)
        for position, types in enumerate(sequences.windows[:, order]):
            type_grads = np.stack(
                [
                    np.bincount(types, grad, len(sequences.features))
                    for grad in label_grads
                ]
            )
            np.add.at(weight_grad[position], sequences.features, type_grads.T[:, None])
        return log_partition - gold_score, weight_grad, transition_grad

    def _emissions(
        self, sequences: TokenSequences, order: np.ndarray, dtype: type
    ) -> np.ndarray:
        tables = self.weights[:, sequences.features].sum(axis=2).astype(dtype)
        scores = np.zeros((len(order), len(self.transitions)), dtype)
        for table, types in zip(tables, sequences.windows, strict=True):
            scores += table.take(types[order], axis=0)
        return scores

    def _marginals(
        self, emissions: np.ndarray, steps: list[slice]
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return log Z, label marginals and expected transition counts, using forward-backward."""
        max_scores = emissions.max(axis=1, keepdims=True)
        exp_emissions = np.exp(emissions - max_scores)
        exp_transitions = np.exp(self.transitions)
        forward = exp_emissions.copy()
        scales = np.ones_like(max_scores)
        for prev_step, step in pairwise([None, *steps]):
            forward[step] *= (
                forward[_continuing_slice(prev_step, step)] @ exp_transitions
                if prev_step
                else exp_transitions[0]
            )
            scales[step] = forward[step].sum(axis=1, keepdims=True)
            forward[step] /= scales[step]

        backward = np.ones_like(forward)
        transition_counts = np.zeros_like(exp_transitions)
        for step, prev_step in pairwise(reversed(steps)):
            message = exp_emissions[step] * backward[step] / scales[step]
            backward[_continuing_slice(prev_step, step)] = message @ exp_transitions.T
            transition_counts += exp_transitions * (
                forward[_continuing_slice(prev_step, step)].T @ message
            )
        marginals = forward * backward
        transition_counts[0] += marginals[steps[0]].sum(axis=0)
        return (np.log(scales) + max_scores).sum(), marginals, transition_counts


def _continuing_slice(prev_step: slice, step: slice) -> slice:
    """Return the part of `prev_step` whose sequences continue into `step`."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Minimise a strictly convex objective by L-BFGS with backtracking (Liu and Nocedal, 1989)."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / (1 + np.linalg.norm(gradient))
    for _ in range(n_steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for param_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        if -gradient @ direction < 1e-8:
            break
        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        grad_delta = trial[1] - gradient
        history.append((direction, grad_delta))
        scale = direction @ grad_delta / (grad_delta @ grad_delta)
        params, (value, gradient) = params + direction, trial
    return params
