"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

The network takes a batch of windows and outputs one logit per window. Arrays are laid out as
``[step, direction, unit, window]``, so one matrix product advances both directions of all windows.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def initialize_weights(
    input_size: int, units: int, rng: np.random.Generator
) -> Weights:
    """Return small random weights. Each direction stacks its update, reset and candidate gates."""

    def random_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": random_normal(2, 3 * units, input_size),
        "state": random_normal(2, 3 * units, units) / 2,
        "bias": np.zeros((2, 3 * units, 1), np.float32),
        "attention": np.zeros(2 * units, np.float32),
        "output": random_normal(2 * units) / 10,
        "intercept": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class BiGRUPass:
    """A forward pass over ``inputs[step, window, feature]``; ``mask`` marks non-padding steps.

    Every window needs at least one non-padding step. Set ``trace`` to cache the activations that
    ``gradients`` requires.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        trace: bool = False,
    ):
        (n_steps, n_windows, _), units = inputs.shape, weights["state"].shape[-1]
        self._weights, self._steps = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        step_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(np.float32)
        self._states = states = np.zeros(
            (n_steps + 1, 2, units, n_windows), inputs.dtype
        )
        for step, state in enumerate(states[:-1]):
            x_proj = (
                weights["input"] @ self._inputs[step].swapaxes(1, 2) + weights["bias"]
            )
            h_proj = weights["state"] @ state
            gates = sigmoid(x_proj[:, : 2 * units] + h_proj[:, : 2 * units])
            update = gates[:, :units] * step_mask[step]
            reset = gates[:, units:]
            candidate = np.tanh(x_proj[:, 2 * units :] + reset * h_proj[:, 2 * units :])
            np.add(state, update * (candidate - state), out=states[step + 1])
            if trace:
                self._steps.append((update, reset, candidate, h_proj[:, 2 * units :]))

        self._outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        scores = np.where(mask, weights["attention"] @ self._outputs, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        self.attention = attention / attention.sum(axis=0)
        self._values = weights["output"] @ self._outputs + weights["intercept"]
        self.logits = (self.attention * self._values).sum(axis=0)

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the loss gradients for the weights and inputs."""
        weights, (n_steps, _, n_windows, _) = self._weights, self._inputs.shape
        units = weights["state"].shape[-1]
        d_values = self.attention * d_logits
        d_scores = d_values * (self._values - self.logits)
        d_outputs = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)

        d_x_proj, d_h_proj = np.empty(
            (2, n_steps, 2, 3 * units, n_windows), d_states.dtype
        )
        d_state = np.zeros_like(d_states[0])
        for step in reversed(range(n_steps)):
            update, reset, candidate, candidate_h_proj = self._steps[step]
            d_state += d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = (
                d_state * (candidate - self._states[step]) * update * (1 - update)
            )
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            np.concatenate([d_update, d_reset, d_candidate], axis=1, out=d_x_proj[step])
            np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1, out=d_h_proj[step]
            )
            d_state = (
                d_state * (1 - update)
                + weights["state"].swapaxes(1, 2) @ d_h_proj[step]
            )

        d_inputs = d_x_proj.swapaxes(2, 3) @ weights["input"]
        d_weights = {
            "input": (d_x_proj @ self._inputs).sum(axis=0),
            "state": (d_h_proj @ self._states[:-1].swapaxes(2, 3)).sum(axis=0),
            "bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("suw,sw->u", self._outputs, d_scores),
            "output": np.einsum("suw,sw->u", self._outputs, d_values),
            "intercept": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]
