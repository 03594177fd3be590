"""A NumPy GRU language model with a class-factored softmax, run within a single task.

Token ids are assigned so that each class is a contiguous range. A token's probability is its class
probability times its probability within the class (Goodman, 2001), which needs a few dozen logits
rather than thousands. Token 0 (EOS) ends a document and resets the hidden state, so no context leaks
between documents.
"""

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

EOS_ID = 0

_SCORING_BATCH_SIZE = 8192
_ADAM_DECAYS = 0.9, 0.99


class StepCache(NamedTuple):
    """One time step's activations for backpropagation. Gates are stacked as reset, update, candidate."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


class Network:
    """A GRU whose parameters are views into a flat ``weights`` vector. Class c starts at id ``bounds[c]``."""

    def __init__(
        self, bounds: np.ndarray, hidden: int, weights: np.ndarray | None = None
    ):
        vocab_size = bounds[-1]
        num_classes = len(bounds) - 1
        shapes = [
            (3, vocab_size, hidden),
            (3, hidden, hidden),
            (num_classes, hidden + 1),
            (vocab_size, hidden + 1),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.bounds, self.hidden = bounds, hidden
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        # The last column of each output layer is its bias.
        self.inputs, self.recurrent, self.class_outputs, self.symbol_outputs = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, ends[:-1]), shapes)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, num_classes: int, hidden: int, seed: int
    ) -> "Network":
        """Initialize a network that predicts tokens in proportion to their counts, which must be positive.

        Classes get equal shares of the square roots of the counts, which minimizes the softmax cost.
        """
        cumulative = np.cumsum(np.sqrt(counts))
        class_starts = np.searchsorted(
            cumulative, cumulative[-1] * np.arange(num_classes) / num_classes
        )
        network = cls(np.unique([*class_starts, len(counts)]), hidden)
        rng = np.random.default_rng(seed)
        network.inputs[:] = rng.normal(0, 0.1, network.inputs.shape)
        network.inputs[1] += 1
        network.recurrent[:] = rng.normal(
            0, 0.5 / math.sqrt(hidden), network.recurrent.shape
        )
        network.class_outputs[:, -1] = np.log(
            np.add.reduceat(counts, network.bounds[:-1]) / counts.sum()
        )
        network.symbol_outputs[:, -1] = np.log(counts / counts.mean())
        return network

    def run(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[StepCache]]:
        """Run the forward pass on ``(time, batch)`` inputs and return each step's hidden state and cache."""
        states = np.empty((*inputs.shape, self.hidden), state.dtype)
        caches = []
        eos_mask = inputs == EOS_ID
        for token_ids, is_eos, any_eos, next_state in zip(
            inputs, eos_mask, eos_mask.any(axis=1), states
        ):
            if any_eos:
                state = state.copy()
                state[is_eos] = 0
            gates = self.inputs.take(token_ids, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            _sigmoid(sigmoid_gates)
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= gates[1]
            next_state += candidate
            caches.append(StepCache(state, gates, hidden_proj[2]))
            state = next_state
        return states, caches

    def predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's natural log probability and, optionally, the loss gradient w.r.t. ``states``.

        Gradients are computed only if ``gradient`` is given, which accumulates those of the output layers.
        """
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        features = np.ones((len(order), self.hidden + 1), states.dtype)
        features[:, :-1] = states.take(order, axis=0)
        starts = np.searchsorted(targets, self.bounds)
        class_ids = np.repeat(np.arange(len(starts) - 1), np.diff(starts))

        log_probs, d_features = _softmax(
            self.class_outputs, features, class_ids, gradient and gradient.class_outputs
        )
        for (start_id, stop_id), (start, stop) in zip(
            pairwise(self.bounds), pairwise(starts)
        ):
            if stop_id - start_id > 1 and stop > start:
                layer = self.symbol_outputs[start_id:stop_id]
                rows = slice(start, stop)
                layer_gradient = gradient and gradient.symbol_outputs[start_id:stop_id]
                cond_log_probs, d_rows = _softmax(
                    layer, features[rows], targets[rows] - start_id, layer_gradient
                )
                log_probs[rows] += cond_log_probs
                if gradient:
                    d_features[rows] += d_rows
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], gradient and d_features[:, :-1].take(
            inverse_order, axis=0
        )

    def backpropagate(
        self, window: np.ndarray, state: np.ndarray
    ) -> tuple["Network", np.ndarray]:
        """Return the gradient of the summed loss over a window of tokens, and the final hidden state."""
        inputs = window[:-1]
        gradient = Network(self.bounds, self.hidden, np.zeros_like(self.weights))
        states, caches = self.run(inputs, state)
        _, grads = self.predict(
            states.reshape(-1, self.hidden), window[1:].ravel(), gradient
        )

        d_gates = np.empty((3, *states.shape), states.dtype)
        recurrent_t = self.recurrent.transpose(0, 2, 1).copy()
        d_prev_state = 0
        for step, d_state in reversed(list(enumerate(grads.reshape(states.shape)))):
            prev_state, (reset, update, candidate), hidden_proj = caches[step]
            d_state += d_prev_state
            d_candidate = d_state * (1 - update)
            d_gates[2, step] = d_candidate * (1 - candidate * candidate)
            d_gates[1, step] = d_candidate * update * (prev_state - candidate)
            d_hidden_proj = d_gates[2, step] * reset
            d_gates[0, step] = d_hidden_proj * hidden_proj * (1 - reset)
            d_projections = np.stack(
                [d_gates[0, step], d_gates[1, step], d_hidden_proj]
            )
            gradient.recurrent += prev_state.T @ d_projections
            d_prev_state = d_state * update + (d_projections @ recurrent_t).sum(axis=0)
            d_prev_state[inputs[step] == EOS_ID] = 0

        flat_indices = (
            inputs.astype(np.intp).reshape(-1, 1) * self.hidden + np.arange(self.hidden)
        ).ravel()
        for d_embedding, grads in zip(gradient.inputs, d_gates):
            np.add.at(d_embedding.reshape(-1), flat_indices, grads.ravel())
        return gradient, states[-1]

    def train(
        self,
        streams: Iterable[np.ndarray],
        batch_size: int,
        bptt_steps: int,
        learning_rate: float,
    ) -> int:
        """Train with Adam for one epoch over streams of whole documents, and return the token count.

        Each stream is split into ``batch_size`` parallel sequences, the last of which wraps around.
        Backpropagation is truncated to windows of ``bptt_steps``, while the hidden state carries over.
        """
        exp_avg = np.zeros_like(self.weights)
        exp_avg_sq = np.zeros_like(self.weights)
        (beta1, beta2), num_updates, num_tokens = _ADAM_DECAYS, 0, 0
        for stream in streams:
            seq_len = math.ceil(len(stream) / batch_size)
            batched = stream.take(
                np.arange(-1, seq_len)[:, None] + seq_len * np.arange(batch_size),
                mode="wrap",
            )
            state = np.zeros((batch_size, self.hidden), self.weights.dtype)
            for start in range(0, seq_len, bptt_steps):
                gradient, state = self.backpropagate(
                    batched[start : start + bptt_steps + 1], state
                )
                num_updates += 1
                exp_avg += (1 - beta1) * (gradient.weights - exp_avg)
                exp_avg_sq += (1 - beta2) * (gradient.weights**2 - exp_avg_sq)
                scale = np.sqrt(exp_avg_sq / (1 - beta2**num_updates)) + 1e-2
                self.weights -= (
                    learning_rate / (1 - beta1**num_updates) * exp_avg / scale
                )
            num_tokens += len(stream)
        return num_tokens

    def log_likelihoods(self, stream: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each whole document in a stream.

        Documents are batched as one sequence each, longest first. They are processed window by window,
        carrying over the hidden state, and finished documents are dropped from the batch.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        totals = np.zeros(len(order))
        state = np.zeros((len(order), self.hidden), self.weights.dtype)
        offset = 0
        while num_active := np.count_nonzero(lengths > offset):
            num_steps = min(
                math.ceil(_SCORING_BATCH_SIZE / num_active),
                lengths[num_active // 2] - offset,
            )
            positions = offset + np.arange(-1, num_steps)[:, None]
            window = stream.take(starts[:num_active] + positions, mode="wrap")
            states, _ = self.run(window[:-1], state[:num_active])
            valid_mask = positions[1:] < lengths[:num_active]
            log_probs, _ = self.predict(states[valid_mask], window[1:][valid_mask])
            totals[order[:num_active]] += np.bincount(
                np.nonzero(valid_mask)[1], log_probs, num_active
            )
            state, offset = states[-1], offset + num_steps
        return totals


def _sigmoid(values: np.ndarray) -> None:
    np.exp(np.minimum(values, 60, out=values), out=values)
    values /= values + 1


def _softmax(
    layer: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    layer_gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    logits = layer @ states.T
    logits -= logits.max(axis=0)
    target_indices = targets * len(targets) + np.arange(len(targets))
    log_probs = logits.take(target_indices)
    probs = np.exp(logits, out=logits)
    normalizer = probs.sum(axis=0)
    log_probs -= np.log(normalizer)
    if layer_gradient is None:
        return log_probs, None
    probs /= normalizer
    probs.reshape(-1)[target_indices] -= 1
    layer_gradient += probs @ states
    return log_probs, probs.T @ layer
