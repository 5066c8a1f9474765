"""A bidirectional GRU for byte-level sequence labelling, trained by backpropagation through time.

Gates and candidates use the softsign x / (1 + |x|), which NumPy computes several times faster than the exponential.
Symbol arrays have shape (time, sequence). A sequence may be a segment of a longer text, in which case ``states``, of
shape (direction, sequence, hidden), holds each direction's initial hidden state for that segment.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np

from touchledger.llm.arrays import mark_run_starts, concat_ranges, find_runs

# Pads the end of short sequences. It zeroes the update gate, leaving the hidden state unchanged.
PADDING = 256
# Long texts get one parallel scan per this many segments; see ``Network.entry_states``.
SEGMENTS_PER_READER = 32
# Hidden states within this tolerance (a few float32 rounding errors) are treated as equal.
_STATE_TOLERANCE = 1e-6
_SEQUENCES_PER_BATCH = 2_048


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Network:
    """GRU weights. Axis 0 is the direction; axis 1 of ``inputs`` and ``recurrent`` is (update, reset, candidate).

    Attributes:
        inputs: Input weights per gate and symbol, including the bias: (2, 3, symbols, hidden).
        recurrent: Hidden-to-hidden weights per gate: (2, 3, hidden, hidden).
        outputs: Projection from the hidden state to the label logits: (2, labels, hidden).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        """Create a network with small random weights."""
        shapes = (
            (2, 3, PADDING + 1, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, num_labels, hidden_size),
        )
        network = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        network.inputs[:, 0] -= 1
        network.inputs[:, 0, PADDING] = -1e30
        return network

    def blank_states(self, num_sequences: int) -> np.ndarray:
        """Return all-zero initial hidden states for both directions."""
        return np.zeros(
            (2, num_sequences, self.recurrent.shape[-1]), self.recurrent.dtype
        )

    def probabilities(
        self, symbols: np.ndarray, states: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the probability of each label at each position, with shape (time, labels, sequence)."""
        states = self.blank_states(symbols.shape[1]) if states is None else states
        return self._read_out(
            symbols,
            [
                self._steps(direction, symbols, states[direction])
                for direction in (0, 1)
            ],
        )

    def entry_states(self, segments: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Compute each segment's initial hidden states, as if its whole text were scanned in each direction.

        A sequential NumPy scan would take seconds for one long text. Instead, several scans start from zero states
        at intervals along the text and advance in parallel. A scan that reaches already processed segments overwrites
        their states, and stops once its state matches the stored one. At convergence, each segment's initial state
        equals the previous segment's final state, which is the same guarantee that a sequential scan gives.

        Args:
            segments: The symbols of consecutive segments, one per row.
            text_ids: The index of the text that each segment belongs to.
        """
        states = np.full_like(self.blank_states(len(text_ids)), np.nan)
        for direction, order in enumerate((np.s_[:], np.s_[::-1])):
            self._settle(
                direction, segments[order], text_ids[order], states[direction, order]
            )
        return states

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray, states: np.ndarray | None = None
    ) -> tuple[float, list[np.ndarray], np.ndarray]:
        """Return the mean per-position cross-entropy against the sequence labels, its gradients, and final states."""
        states = self.blank_states(symbols.shape[1]) if states is None else states
        steps = [
            list(self._steps(direction, symbols, states[direction]))
            for direction in (0, 1)
        ]
        errors = self._read_out(symbols, steps)
        loss_weights = (
            (symbols != PADDING) / np.count_nonzero(symbols != PADDING)
        ).astype(errors.dtype)
        target_idx = np.s_[:, labels, np.arange(len(labels))]
        loss = -float((np.log(errors[target_idx] + 1e-30) * loss_weights).sum())
        errors[target_idx] -= 1
        errors = errors.transpose(0, 2, 1) * loss_weights[..., None]
        forward_grads = self._propagate_back(0, symbols, steps[0], errors)
        backward_grads = self._propagate_back(1, symbols[::-1], steps[1], errors[::-1])
        grads = [
            np.stack(pair) for pair in zip(forward_grads, backward_grads, strict=True)
        ]
        return (
            loss,
            grads,
            np.stack([direction_steps[-1].after for direction_steps in steps]),
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        lr_schedule: Iterable[float],
    ) -> None:
        """Run one Adam step per batch, using the corresponding learning rate.

        A batch holds symbols, labels, and a mask of the sequences that continue from the previous batch's final
        states. Gradients are truncated at batch boundaries, but the network still learns to use long-range context.
        """
        weights = (self.inputs, self.recurrent, self.outputs)
        states = self.blank_states(1)
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step, ((symbols, labels, carry_mask), lr) in enumerate(
            zip(batches, lr_schedule, strict=True), 1
        ):
            _, grads, states = self.gradients(
                symbols, labels, states * carry_mask[:, None]
            )
            for weight, m, v, grad in zip(
                weights, first_moments, second_moments, grads, strict=True
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weight -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )

    def _settle(
        self,
        direction: int,
        segments: np.ndarray,
        text_ids: np.ndarray,
        states: np.ndarray,
    ) -> None:
        """Update one direction's ``states`` in place until convergence. Segments are in that direction's scan order."""
        is_text_start = mark_run_starts(text_ids)
        is_pending = (
            concat_ranges(0, find_runs(is_text_start)[1]) % SEGMENTS_PER_READER == 0
        )
        states[is_pending], has_next = 0, np.append(~is_text_start[1:], False)
        for iteration in count():
            pending = np.flatnonzero(is_pending & has_next)
            if not len(pending):
                return
            if iteration > 8 * SEGMENTS_PER_READER:
                # If the initial state's influence never decays, no scan stops early. Advance only the first per text.
                pending = pending[mark_run_starts(text_ids[pending])]
            is_pending[pending] = False
            for batch in np.array_split(
                pending, ceil(len(pending) / _SEQUENCES_PER_BATCH)
            ):
                steps = self._steps(
                    direction, np.ascontiguousarray(segments[batch].T), states[batch]
                )
                final_states = deque(steps, maxlen=1)[0].after
                changed = ~(
                    np.abs(final_states - states[batch + 1]) <= _STATE_TOLERANCE
                ).all(axis=1)
                states[batch[changed] + 1], is_pending[batch[changed] + 1] = (
                    final_states[changed],
                    True,
                )

    def _steps(
        self, direction: int, symbols: np.ndarray, state: np.ndarray
    ) -> Iterator[_Step]:
        for x_t in symbols[::-1] if direction else symbols:
            input_proj = self.inputs[direction].take(x_t, axis=1)
            hidden_proj = state @ self.recurrent[direction]
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _softsign(gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[1] * hidden_proj[2]
            _softsign(candidate)
            next_state = candidate - state
            next_state *= gates[0]
            next_state += state
            yield _Step(
                state, gates[0], gates[1], hidden_proj[2], candidate, next_state
            )
            state = next_state

    def _read_out(
        self, symbols: np.ndarray, steps: list[Iterable[_Step]]
    ) -> np.ndarray:
        logits = np.zeros(
            (len(symbols), self.outputs.shape[1], symbols.shape[1]), self.outputs.dtype
        )
        for weights, direction_steps, logits_view in zip(
            self.outputs, steps, (logits, logits[::-1]), strict=True
        ):
            for step_logits, step in zip(logits_view, direction_steps, strict=True):
                step_logits += weights @ step.after.T
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def _propagate_back(
        self,
        direction: int,
        symbols: np.ndarray,
        steps: list[_Step],
        errors: np.ndarray,
    ) -> tuple:
        """Compute the gradients of one direction's weights. All arguments are in that direction's scan order."""
        h_prev, update, reset, h_proj, candidate, h_next = (
            np.stack(values) for values in zip(*steps, strict=True)
        )
        # Derivatives of the next hidden state with respect to the candidate, update and reset pre-activations.
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_gates = (candidate - h_prev) * _gate_derivative(
            update
        ), d_candidate * h_proj * _gate_derivative(reset)
        d_input = np.stack([*d_gates, d_candidate])
        d_h_proj = np.stack([*d_gates, d_candidate * reset])

        grad_h = errors @ self.outputs[direction]
        carry = 1 - update
        recurrent_t = self.recurrent[direction].mT
        for t in range(len(steps) - 1, 0, -1):
            grad_h[t - 1] += grad_h[t] * carry[t] + (
                (d_h_proj[:, t] * grad_h[t]) @ recurrent_t
            ).sum(axis=0)

        def flatten(values: np.ndarray) -> np.ndarray:
            return values.reshape(*values.shape[:-3], symbols.size, -1)

        one_hot = (
            np.arange(PADDING + 1, dtype=symbols.dtype)[:, None] == symbols.ravel()
        ).astype(grad_h.dtype)
        return (
            one_hot @ flatten(d_input * grad_h),
            flatten(h_prev).T @ flatten(d_h_proj * grad_h),
            flatten(errors).T @ flatten(h_next),
        )


def _softsign(values: np.ndarray) -> None:
    denominator = np.abs(values)
    denominator += 1
    values /= denominator


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2
