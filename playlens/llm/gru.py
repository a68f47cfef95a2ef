"""A bidirectional GRU for byte-level sequence labelling (Cho et al., 2014; Kocmi and Bojar, 2017).

The input is a matrix of symbols with one row per position and one column per text window. The network is trained by
backpropagation through time with Adam.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. It saturates the update gate, leaving the hidden state unchanged.
PAD = 256

_GATE_SATURATION = 50.0
_ADAM_DECAYS = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


class BidirectionalGru(NamedTuple):
    """GRU parameters. Weights are indexed by direction, then by gate (update, reset, candidate) where applicable."""

    from_symbol: np.ndarray
    from_state: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> BidirectionalGru:
        """Randomly initialise ``hidden_size`` units per direction, with update gates biased to retain the state."""
        input_weights = rng.normal(0, 0.5, (2, 3, PAD + 1, hidden_size))
        input_weights[:, 0] += np.linspace(0, 1.5, hidden_size)
        input_weights[:, 0, PAD] = _GATE_SATURATION
        recurrent_weights = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        )
        params = (
            input_weights,
            recurrent_weights,
            rng.normal(0, 0.1, (2, n_classes, hidden_size)),
            np.zeros((n_classes, 1)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(
        self, symbols: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return class probabilities indexed by position, class and window.

        If ``cache`` is given, the activations needed by :meth:`gradient` are appended to it.
        """
        scores = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for direction, positions in enumerate(
            (range(len(symbols)), reversed(range(len(symbols))))
        ):
            state = np.zeros(
                (symbols.shape[1], self.from_state.shape[-1]), self.bias.dtype
            )
            for t in positions:
                prev_state, (state, gates, recurrent_term) = state, self._step(
                    direction, symbols[t], state
                )
                scores[t] += self.readout[direction] @ state.T
                if cache is not None:
                    cache.append(
                        (direction, t, prev_state, state, gates, recurrent_term)
                    )
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradient(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BidirectionalGru]:
        """Return the mean cross-entropy of non-padding positions against their window's label, and its gradient."""
        cache, windows = [], np.arange(len(labels))
        d_logits = self.probabilities(symbols, cache)
        loss_weights = (symbols != PAD) / (symbols != PAD).sum()
        loss = -(loss_weights * np.log(d_logits[:, labels, windows] + 1e-30)).sum()
        d_logits[:, labels, windows] -= 1
        d_logits *= loss_weights[:, None]

        grads = BidirectionalGru(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        hidden_size = self.from_state.shape[-1]
        d_inputs = np.empty((2, 3, *symbols.shape, hidden_size), d_logits.dtype)
        d_state_next = [0, 0]
        for (
            direction,
            t,
            prev_state,
            state,
            (update, reset, candidate),
            recurrent_term,
        ) in reversed(cache):
            grads.readout[direction] += d_logits[t] @ state
            d_state = d_logits[t].T @ self.readout[direction] + d_state_next[direction]
            d_candidate = d_state * (1 - update)
            d_gates = d_inputs[direction, :, t]
            d_gates[0] = d_candidate * (prev_state - candidate) * 2 * update
            d_gates[2] = d_candidate * (1 - candidate * candidate)
            d_gates[1] = d_gates[2] * recurrent_term * 2 * reset * (1 - reset)
            d_recurrent = d_gates.copy()
            d_recurrent[2] *= reset
            grads.from_state[direction] += prev_state.T @ d_recurrent
            d_state_next[direction] = d_state * update + (
                d_recurrent @ self.from_state[direction].mT
            ).sum(axis=0)
        unique_symbols = np.unique(symbols)
        one_hot = (unique_symbols[:, None] == symbols.ravel()).astype(d_logits.dtype)
        grads.from_symbol[:, :, unique_symbols] = one_hot @ d_inputs.reshape(
            2, 3, -1, hidden_size
        )
        return float(loss), grads

    def _step(
        self, direction: int, symbols: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, the three gate activations, and the candidate's recurrent term.

        The update and reset gates use the activation (1 + tanh x) / 2.
        """
        gates = self.from_symbol[direction].take(symbols, axis=1)
        recurrent_terms = state @ self.from_state[direction]
        (update, reset, candidate), sigmoid_gates = gates, gates[:2]
        sigmoid_gates += recurrent_terms[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * recurrent_terms[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= update
        state += candidate
        return state, gates, recurrent_terms[2]


def train(
    network: BidirectionalGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> BidirectionalGru:
    """Train a copy of ``network``, one Adam step per ``(symbols, labels)`` batch, until ``learning_rates`` runs out."""
    (beta1, beta2), network = _ADAM_DECAYS, BidirectionalGru(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        _, grads = network.gradient(*batch)
        clip_scale = _MAX_GRADIENT_NORM / max(
            np.sqrt(sum(np.square(grad).sum() for grad in grads)), _MAX_GRADIENT_NORM
        )
        for param, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - beta1) * (clip_scale * grad - m)
            v += (1 - beta2) * (np.square(clip_scale * grad) - v)
            param -= (
                lr * m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
            )
    return network
