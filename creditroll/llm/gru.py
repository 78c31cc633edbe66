"""A word-level gated recurrent network in numpy: the part of language-model scoring that runs inside a task.

Words are numbered by falling frequency and cut into classes, small ones for common words and large ones for the
others. A word's probability is that of its class times that of the word within the class, so a token costs two short
softmaxes instead of one over the vocabulary. The last token stands for all rare words and is usually the commonest of
all. Whether it comes next is decided first, which spares it both softmaxes.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from creditroll.llm.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    sum_segments,
    restore_order,
)

# The token that ends a document. As an input it starts the next one, from a cleared state.
END_TOKEN_ID = 0

_SCORE_BATCH_SIZE = 1 << 13
# Keeps exp() finite and its sums positive in single precision.
_LOGIT_LIMIT = 40.0
_GRADIENT_NORM_LIMIT = 1.0
# Adam's decay rates and the term that keeps it from dividing by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-5


class Weights(NamedTuple):
    """Views of one flat vector. The gates are reset, update and candidate; each row of outputs ends in its bias."""

    embeddings: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_biases: np.ndarray
    rare_outputs: np.ndarray
    class_outputs: np.ndarray
    word_outputs: np.ndarray


@dataclass(frozen=True)
class Network:
    """The shape of a network: a class between each two ``class_bounds``, then the rare token. Weights are apart."""

    class_bounds: tuple[int, ...]
    hidden: int

    @classmethod
    def for_counts(cls, counts: np.ndarray, hidden: int) -> "Network":
        """A network whose classes keep both softmaxes short for tokens that occur as often as ``counts`` says.

        The expected work is least if the roots of the frequencies in every class add up to one. A token that is
        commoner than the one before it opens a class, so that it does not pay for many rarer ones.
        """
        named = counts[:-1] + 1
        roots = np.sqrt(named / named.sum())
        opens = changes(np.floor(np.cumsum(roots) - roots / 2))
        opens[1:] |= named[1:] > named[:-1]
        return cls(tuple(run_offsets(opens).tolist()), hidden)

    @cached_property
    def class_of(self) -> np.ndarray:
        """The class of each token but the rare one."""
        return offsets_to_segment_ids(np.array(self.class_bounds)).astype(
            np.min_scalar_type(len(self.class_bounds))
        )

    def unpack(self, vector: np.ndarray) -> Weights:
        """The parts of a vector of weights or gradients."""
        bounds = lengths_to_offsets([math.prod(shape) for shape in self._shapes])
        return Weights(
            *(
                vector[a:b].reshape(shape)
                for a, b, shape in zip(bounds, bounds[1:], self._shapes)
            )
        )

    def initial_weights(self, counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Small random weights, with output biases that give the add-one unigram model of ``counts``."""
        size = sum(map(math.prod, self._shapes))
        vector = (
            np.random.default_rng(seed)
            .normal(0, self.hidden**-0.5, size)
            .astype(np.float32)
        )
        weights = self.unpack(vector)
        weights.embeddings[:] *= 0.5
        weights.gate_biases[:] = np.reshape([0, 1, 0], (3, 1, 1))
        weights.rare_outputs[:] *= 0.1
        weights.class_outputs[:] *= 0.1
        weights.word_outputs[:] *= 0.1
        named, rare = counts[:-1] + 1.0, counts[-1] + 1.0
        class_counts = np.bincount(self.class_of, named)
        weights.rare_outputs[:, -1] = np.log(
            np.array([named.sum(), rare]) / (named.sum() + rare)
        )
        weights.class_outputs[:, -1] = np.log(class_counts / class_counts.sum())
        weights.word_outputs[:, -1] = np.log(named / class_counts[self.class_of])
        return vector

    def log_likelihoods(
        self, vector: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """The natural log-probability of each document. Each ends in ``END``, and its state is carried throughout.

        All documents advance one token per step, the longest first, so that those still running are a prefix.
        """
        weights = self.unpack(vector)
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths)]
        running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        word_gates = weights.embeddings @ weights.input_gates + weights.gate_biases
        state = np.zeros((len(starts), self.hidden), vector.dtype)
        previous = np.full(len(starts), END_TOKEN_ID)

        scores = np.empty(len(tokens), vector.dtype)
        positions = []
        states = []
        waiting = 0
        for step, count in enumerate(running.tolist()):
            state = _step_forward(
                weights, word_gates.take(previous[:count], axis=1), state[:count]
            ).state
            positions.append(starts[:count] + step)
            states.append(state)
            previous = tokens[positions[-1]]
            waiting = waiting + count
            if waiting >= _SCORE_BATCH_SIZE or step == len(running) - 1:
                window = np.concatenate(positions)
                scores[window] = _FactoredSoftmax(
                    self, weights, np.concatenate(states), tokens[window]
                ).log_probabilities()
                positions, states, waiting = [], [], 0
        return sum_segments(scores, offsets)

    def gradient(
        self,
        vector: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the mean loss over a window of steps by lanes, and the state to carry into the next.

        Backpropagation is truncated at the start of the window.
        """
        weights = self.unpack(vector)
        flat = np.zeros_like(vector)
        grads = self.unpack(flat)
        goes_on = np.ones((*inputs.shape, self.hidden), vector.dtype)
        goes_on[inputs == END_TOKEN_ID] = 0
        embedded = weights.embeddings.take(inputs.ravel(), axis=0)
        word_gates = (embedded @ weights.input_gates).reshape(3, *inputs.shape, -1)
        word_gates += np.tile(weights.gate_biases, (1, inputs.shape[1], 1))[:, None]
        steps = []
        for time in range(len(inputs)):
            steps.append(
                _step_forward(weights, word_gates[:, time], state * goes_on[time])
            )
            state = steps[-1].state

        output = _FactoredSoftmax(
            self,
            weights,
            np.concatenate([step.state for step in steps]),
            targets.ravel(),
        )
        from_output = output.backward(grads).reshape(*inputs.shape, -1)
        to_gates = word_gates
        from_later = 0
        backwards = _transposed(weights.state_gates)
        for time in reversed(range(len(inputs))):
            to_state = from_output[time] + from_later
            from_later = (
                _step_backward(
                    backwards, grads, steps[time], to_state, to_gates[:, time]
                )
                * goes_on[time]
            )

        to_gates = to_gates.reshape(3, inputs.size, -1)
        grads.input_gates[:] = embedded.T @ to_gates
        grads.gate_biases[:] = np.ones((1, inputs.size), vector.dtype) @ to_gates
        to_embedded = (to_gates @ _transposed(weights.input_gates)).sum(axis=0)
        cells = (
            np.arange(grads.embeddings.size)
            .reshape(grads.embeddings.shape)
            .take(inputs.ravel(), axis=0)
        )
        np.add.at(grads.embeddings.reshape(-1), cells.ravel(), to_embedded.ravel())
        flat *= 1 / inputs.size
        return flat, state

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        n_classes = len(self.class_bounds) - 1
        n_words = self.class_bounds[-1]
        hidden = self.hidden
        gates = (3, hidden, hidden)
        outputs = [(choices, hidden + 1) for choices in (2, n_classes, n_words)]
        return [(n_words + 1, hidden), gates, gates, (3, 1, hidden), *outputs]


class Trainer:
    """Adam on a copy of the weights, fed with one stream of documents after another."""

    def __init__(
        self, network: Network, vector: np.ndarray, learning_rate: float, window: int
    ) -> None:
        self.vector = vector.copy()
        self.n_tokens = 0
        self.window = window
        self._network = network
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(vector)
        self._square = np.zeros_like(vector)
        self._updates = 0

    def learn(self, tokens: np.ndarray, lanes: int) -> None:
        """One pass over documents laid end to end, cut into ``lanes`` equal stretches that are read side by side."""
        steps = math.ceil(len(tokens) / lanes)
        inputs, targets = (
            np.resize(stream, (lanes, steps)).T.copy()
            for stream in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((lanes, self._network.hidden), self.vector.dtype)
        for first in range(0, steps, self.window):
            window = slice(first, first + self.window)
            gradient, state = self._network.gradient(
                self.vector, inputs[window], targets[window], state
            )
            self._update(gradient)
        self.n_tokens += len(tokens)

    def _update(self, gradient: np.ndarray) -> None:
        if (norm := float(np.linalg.norm(gradient))) > _GRADIENT_NORM_LIMIT:
            gradient *= _GRADIENT_NORM_LIMIT / norm
        # Without this floor, the moments of unseen words would decay into subnormal numbers, which are very slow.
        gradient += 1e-15
        self._updates += 1
        # The moments are kept as decaying sums and the gradient serves as scratch space, which halves the passes.
        self._mean *= _MEAN_DECAY
        self._mean += gradient
        self._square *= _SQUARE_DECAY
        self._square += np.square(gradient, out=gradient)
        mean_weight, square_weight = (
            (1 - rate**self._updates) / (1 - rate)
            for rate in (_MEAN_DECAY, _SQUARE_DECAY)
        )
        step = np.sqrt(self._square, out=gradient)
        step += _EPSILON / math.sqrt(1 - _SQUARE_DECAY)
        np.divide(self._mean, step, out=step)
        step *= self._learning_rate * math.sqrt(square_weight) / mean_weight
        self.vector -= step


def _transposed(matrices: np.ndarray) -> np.ndarray:
    """A transposed copy. Small products are much faster with one than with a transposed view."""
    return np.ascontiguousarray(matrices.swapaxes(-1, -2))


class _StepActivations(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def _step_forward(
    weights: Weights, word_gates: np.ndarray, before: np.ndarray
) -> _StepActivations:
    state_gates = before @ weights.state_gates
    gates = state_gates[:2]
    gates += word_gates[:2]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    reset, update = gates
    candidate = reset * state_gates[2]
    candidate += word_gates[2]
    state = before - np.tanh(candidate, out=candidate)
    state *= update
    state += candidate
    return _StepActivations(before, reset, update, state_gates[2], candidate, state)


def _step_backward(
    backwards: np.ndarray,
    grads: Weights,
    step: _StepActivations,
    to_state: np.ndarray,
    to_word_gates: np.ndarray,
) -> np.ndarray:
    """Fill in ``to_word_gates``, add to the state gates' gradient, and return the gradient of the state before."""
    kept = to_state * step.update
    renewed = to_state - kept
    to_word_gates[2] = renewed * (1 - step.candidate * step.candidate)
    to_recalled = to_word_gates[2] * step.reset
    to_word_gates[1] = renewed * step.update * (step.before - step.candidate)
    to_word_gates[0] = to_recalled * step.recalled * (1 - step.reset)
    to_state_gates = np.concatenate([to_word_gates[:2], to_recalled[None]])
    grads.state_gates[:] += step.before.T @ to_state_gates
    return kept + (to_state_gates @ backwards).sum(axis=0)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


class _Softmax:
    """For each state, the choice of one among all the rows of ``outputs``."""

    def __init__(
        self, outputs: np.ndarray, states: np.ndarray, chosen: np.ndarray
    ) -> None:
        self._outputs, self._states = outputs, states
        self._chosen = chosen * len(states) + np.arange(len(states))
        self._odds = _exp_in_place(outputs @ states.T)
        self._totals = self._odds.sum(axis=0)

    def log_probabilities(self) -> np.ndarray:
        return np.log(self._odds.take(self._chosen) / self._totals)

    def backward(self, to_outputs: np.ndarray) -> np.ndarray:
        self._odds *= 1 / self._totals
        self._odds.ravel()[self._chosen] -= 1
        np.dot(self._odds, self._states, out=to_outputs)
        return self._odds.T @ self._outputs[:, :-1]


class _SoftmaxWithinClasses:
    """For states sorted by class, the choice of a word among those of its class. A class takes one matrix product."""

    def __init__(
        self,
        outputs: np.ndarray,
        states: np.ndarray,
        chosen: np.ndarray,
        classes: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        self._outputs, self._states = outputs, states
        offsets = lengths_to_offsets(np.diff(bounds).take(classes))
        runs = np.searchsorted(classes, np.arange(len(bounds)))
        flat = np.empty(offsets[-1], states.dtype)
        transposed = _transposed(outputs)
        self._blocks = []
        for rows, words, cells in zip(
            *(
                starmap(slice, pairwise(of.tolist()))
                for of in (runs, bounds, offsets[runs])
            )
        ):
            if rows.stop > rows.start:
                logits = flat[cells].reshape(rows.stop - rows.start, -1)
                self._blocks.append(
                    (
                        rows,
                        words,
                        np.matmul(states[rows], transposed[:, words], out=logits),
                    )
                )
        self._chosen = offsets[:-1] + chosen - bounds.take(classes)
        self._odds = _exp_in_place(flat)
        self._totals = np.add.reduceat(self._odds, offsets[:-1])

    def log_probabilities(self) -> np.ndarray:
        return np.log(self._odds.take(self._chosen) / self._totals)

    def backward(self, to_outputs: np.ndarray) -> np.ndarray:
        # Dividing by the totals is left to the states, which are far smaller than the odds.
        self._odds[self._chosen] -= self._totals
        factors = 1 / self._totals[:, None]
        scaled_states = self._states * factors
        without_biases = self._outputs[:, :-1].copy()
        to_states = np.empty((len(factors), without_biases.shape[1]), factors.dtype)
        for rows, words, to_logits in self._blocks:
            np.dot(to_logits.T, scaled_states[rows], out=to_outputs[words])
            np.dot(to_logits, without_biases[words], out=to_states[rows])
        return np.multiply(to_states, factors, out=to_states)


class _FactoredSoftmax:
    """The class-factored softmax: whether a token is the rare one, and if not, its class and its word."""

    def __init__(
        self,
        network: Network,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        bounds = np.array(network.class_bounds)
        with_bias = np.ones((len(states), states.shape[1] + 1), states.dtype)
        with_bias[:, :-1] = states
        self._of_rarity = _Softmax(
            weights.rare_outputs, with_bias, targets == bounds[-1]
        )

        named = np.flatnonzero(targets < bounds[-1])
        self._named = named.take(
            np.argsort(network.class_of.take(targets.take(named)), kind="stable")
        )
        with_bias = with_bias.take(self._named, axis=0)
        words = targets.take(self._named)
        classes = network.class_of.take(words).astype(np.intp)
        self._of_class = _Softmax(weights.class_outputs, with_bias, classes)
        self._of_word = _SoftmaxWithinClasses(
            weights.word_outputs, with_bias, words, classes, bounds
        )

    def log_probabilities(self) -> np.ndarray:
        logs = self._of_rarity.log_probabilities()
        logs[self._named] += (
            self._of_class.log_probabilities() + self._of_word.log_probabilities()
        )
        return logs

    def backward(self, grads: Weights) -> np.ndarray:
        """Fill in the output weights' gradients of the summed loss, and return the gradient of the states."""
        to_states = self._of_rarity.backward(grads.rare_outputs)
        to_named = self._of_class.backward(grads.class_outputs)
        to_named += self._of_word.backward(grads.word_outputs)
        to_named += to_states.take(self._named, axis=0)
        to_states[self._named] = to_named
        return to_states
