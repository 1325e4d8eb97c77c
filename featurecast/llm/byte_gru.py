"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a text.

Texts are split into fixed-length windows, so one long text batches as efficiently as many short
ones. Both directions run in one batch; the second reads backward and has its own weights. Hidden
states have shape (step, direction, window, unit), and the gate order is update, reset, candidate.
"""

import math
from dataclasses import dataclass

import numpy as np

from featurecast.llm.learning import Adam, sigmoid

BATCH_WINDOWS = 64
LEARNING_RATE = 0.06
MAX_GRADIENT_NORM = 1.0

# Pads a text's last window. It never occurs in valid UTF-8 and leaves the hidden state unchanged.
PAD_BYTE = 0xFF

LANES = 512
MIN_WINDOWS_PER_LANE = 16
STATE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ByteGru:
    """Weights of a byte-level bidirectional GRU.

    ``inputs`` has shape (gate, direction * byte, unit), ``recurrent`` (gate, direction, unit,
    unit), ``readout`` (direction, class, unit) and ``bias`` (class, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        units: int,
        classes: int,
        random: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGru":
        """Initialize small random weights. Input weights are 0, so unseen bytes add no signal."""
        inputs = np.zeros((3, 2 * 256, units))
        inputs[0, PAD_BYTE::256] = 50
        weights = (
            inputs,
            random.normal(0, units**-0.5, (3, 2, units, units)),
            random.normal(0, units**-0.5, (2, classes, units)),
            np.zeros((classes, 1)),
        )
        return cls(*(array.astype(dtype) for array in weights))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.readout, self.bias]

    def with_weights(self, flat_weights: np.ndarray) -> "ByteGru":
        """Return a network of the same shape with ``parameters`` loaded from a flat vector."""
        parts = np.split(
            flat_weights, np.cumsum([param.size for param in self.parameters])
        )
        pairs = zip(parts, self.parameters, strict=False)
        return ByteGru(
            *(part.reshape(param.shape).astype(param.dtype) for part, param in pairs)
        )

    def probabilities(
        self, windows: np.ndarray, init_states: np.ndarray | float = 0
    ) -> np.ndarray:
        """Map bytes shaped (window, position) to probabilities shaped (position, class, window)."""
        return self._read_out(
            self._run(_input_weight_indices(windows, windows), init_states)
        )

    def entering_states(self, windows: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Compute each window's initial hidden states, as in a full pass over its text each way.

        Windows are divided into lanes that run in parallel from a zero state. Each lane continues
        into the next and corrects its states until they match within tolerance. A network with
        short memory converges within a few windows; otherwise this runs to the end of the text.
        """
        init_states = np.zeros(
            (2, len(windows), self.inputs.shape[2]), self.inputs.dtype
        )
        same_text = np.diff([text_ids, text_ids[::-1]], prepend=-1)[..., None] == 0
        lane_size = max(math.ceil(len(windows) / LANES), MIN_WINDOWS_PER_LANE)
        active = np.arange(0, len(windows) - 1, lane_size)
        steps = 0
        while len(active):
            indices = _input_weight_indices(windows[active], windows[::-1][active])
            end_states = (
                self._run(indices, init_states[:, active])[-1]
                * same_text[:, active + 1]
            )
            active, steps = active + 1, steps + 1
            changed = (
                np.abs(end_states - init_states[:, active]).max(axis=(0, 2))
                > STATE_TOLERANCE
            )
            init_states[:, active] = end_states
            active = active[
                (changed | (steps < lane_size)) & (active < len(windows) - 1)
            ]
        return np.stack([init_states[0], init_states[1, ::-1]])

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        loss_mask: np.ndarray,
        min_steps: int,
        lr_scale: float,
        random: np.random.Generator,
    ) -> None:
        """Train in place to predict each window's label at the positions in ``loss_mask``.

        The learning rate is scaled by ``lr_scale``. Half of the windows start from the final state
        of a random window, so the network learns to discard state that contradicts its input and
        can track a change of language.
        """
        steps = max(min_steps, math.ceil(len(windows) / BATCH_WINDOWS))
        optimizer = Adam(self.parameters, lr_scale * LEARNING_RATE, steps)
        for batch in np.resize(
            random.permutation(len(windows)), (steps, BATCH_WINDOWS)
        ):
            context = windows[random.integers(len(windows), size=BATCH_WINDOWS)]
            init_states = self._run(_input_weight_indices(context, context), 0)[-1]
            init_states[:, ::2] = 0
            gradients = self.gradients(
                windows[batch], labels[batch], loss_mask[batch], init_states
            )
            norm = (
                sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
            )
            optimizer.step(
                [gradient / max(norm / MAX_GRADIENT_NORM, 1) for gradient in gradients]
            )

    def gradients(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        loss_mask: np.ndarray,
        init_states: np.ndarray | float = 0,
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        indices = _input_weight_indices(windows, windows)
        tape = []
        states = self._run(indices, init_states, tape)
        d_logits = self._read_out(states)
        d_logits[:, labels, np.arange(len(windows))] -= 1
        d_logits *= loss_mask.T[:, None] / max(loss_mask.sum(), 1)
        d_dir_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_outputs = d_dir_logits.swapaxes(2, 3) @ self.readout

        d_input = np.empty((len(indices), 3, *states.shape[1:]), states.dtype)
        d_hidden = np.empty_like(d_input)
        d_next = np.zeros_like(states[0])
        recurrent_t = self.recurrent.swapaxes(2, 3).copy()
        for step in reversed(range(len(indices))):
            update, reset, candidate, candidate_proj = tape[step]
            d_state = d_next + d_outputs[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_input[step, 0] = (
                d_state * (states[step] - candidate) * update * (1 - update)
            )
            d_input[step, 1] = d_candidate * candidate_proj * reset * (1 - reset)
            d_input[step, 2] = d_candidate
            d_hidden[step, :2], d_hidden[step, 2] = (
                d_input[step, :2],
                d_candidate * reset,
            )
            d_next = d_state * update + (d_hidden[step] @ recurrent_t).sum(axis=0)

        flat_indices = indices.ravel()
        table_rows = self.inputs.shape[1]
        unit_grads = d_input.transpose(1, 4, 0, 2, 3).reshape(-1, indices.size)
        input_grads = np.array(
            [np.bincount(flat_indices, grad, table_rows) for grad in unit_grads]
        )
        return [
            input_grads.reshape(3, -1, table_rows).swapaxes(1, 2),
            (states[:-1, None].swapaxes(3, 4) @ d_hidden).sum(axis=0),
            (d_dir_logits @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        ]

    def _run(
        self, ids: np.ndarray, init_states: np.ndarray | float, tape: list | None = None
    ) -> np.ndarray:
        """Return the initial and per-step hidden states, recording gate activations in ``tape``."""
        states = np.empty(
            (len(ids) + 1, *ids.shape[1:], self.inputs.shape[2]), self.inputs.dtype
        )
        states[0] = init_states
        for step, step_ids in enumerate(ids):
            x_proj = self.inputs.take(step_ids, axis=1)
            h_proj = states[step] @ self.recurrent
            update, reset = sigmoid(x_proj[:2] + h_proj[:2])
            candidate = np.tanh(x_proj[2] + reset * h_proj[2])
            np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
            if tape is not None:
                tape.append((update, reset, candidate, h_proj[2]))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        dir_logits = self.readout @ states[1:].swapaxes(2, 3)
        logits = dir_logits[:, 0] + dir_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _input_weight_indices(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Map each direction's windows to input weight indices of shape (step, direction, window)."""
    indices = np.empty((forward.shape[1], 2, len(forward)), np.intp)
    indices[:, 0], indices[:, 1] = forward.T, backward.T[::-1]
    indices[:, 1] += 256
    return indices
