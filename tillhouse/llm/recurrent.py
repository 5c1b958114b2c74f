"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, feature, window), so each time step processes a batch of windows in a few matrix products.
"""

from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]

_IGNORED = -1e4


class _Step(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def initial_parameters(
    n_inputs: int, n_hidden: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights and zero biases. GRU parameters have one entry per direction, each with three gates."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_weights(2, 3 * n_hidden, n_inputs),
        "recurrent": init_weights(2, 3 * n_hidden, n_hidden),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": init_weights(2 * n_hidden),
        "output": init_weights(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Pass:
    """A forward pass over ``inputs``. Only steps where ``mask`` is true receive attention."""

    def __init__(self, parameters: Parameters, inputs: np.ndarray, mask: np.ndarray):
        self._parameters = parameters
        self._inputs = inputs
        n_steps, _, n_windows = inputs.shape
        n_hidden = parameters["recurrent"].shape[-1]
        self._steps: dict[tuple[int, int], _Step] = {}
        states = np.empty((n_steps, 2, n_hidden, n_windows), inputs.dtype)
        for direction in (0, 1):
            state = np.zeros((n_hidden, n_windows), inputs.dtype)
            for step in self._order(direction):
                input_proj = (
                    parameters["input"][direction] @ inputs[step]
                    + parameters["gate_bias"][direction]
                )
                state_proj = parameters["recurrent"][direction] @ state
                update, reset = sigmoid(
                    input_proj[:-n_hidden] + state_proj[:-n_hidden]
                ).reshape(2, n_hidden, n_windows)
                candidate = np.tanh(
                    input_proj[-n_hidden:] + reset * state_proj[-n_hidden:]
                )
                self._steps[direction, step] = _Step(
                    state, update, reset, state_proj[-n_hidden:], candidate
                )
                state = states[step, direction] = candidate + update * (
                    state - candidate
                )
        self._states = states.reshape(n_steps, 2 * n_hidden, n_windows)

        scores = np.where(mask, parameters["attention"] @ self._states, _IGNORED)
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        self._votes = parameters["output"] @ self._states + parameters["output_bias"]
        self.logits = (self._attention * self._votes).sum(axis=0)

    def gradients(self, grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate through time and return the loss gradients for the parameters and the inputs."""
        parameters = self._parameters
        grad_step_logits = self._attention * grad_logits
        grad_scores = grad_step_logits * (self._votes - self.logits)
        grads = {name: np.zeros_like(values) for name, values in parameters.items()}
        grads["output"] += np.einsum("sfw,sw->f", self._states, grad_step_logits)
        grads["attention"] += np.einsum("sfw,sw->f", self._states, grad_scores)
        grads["output_bias"] += grad_logits.sum()
        grad_states = grad_step_logits[:, None] * parameters["output"][:, None]
        grad_states += grad_scores[:, None] * parameters["attention"][:, None]

        grad_inputs = np.zeros_like(self._inputs)
        for direction, grad_direction_states in enumerate(
            np.split(grad_states, 2, axis=1)
        ):
            grad_state = np.zeros_like(grad_direction_states[0])
            for step in reversed(self._order(direction)):
                prev_state, update, reset, candidate_state_proj, candidate = (
                    self._steps[direction, step]
                )
                grad_state += grad_direction_states[step]
                grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
                grad_update = (
                    grad_state * (prev_state - candidate) * update * (1 - update)
                )
                grad_reset = grad_candidate * candidate_state_proj * reset * (1 - reset)
                grad_input_proj = np.concatenate(
                    [grad_update, grad_reset, grad_candidate]
                )
                grad_state_proj = np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset]
                )
                grads["input"][direction] += grad_input_proj @ self._inputs[step].T
                grads["gate_bias"][direction] += grad_input_proj.sum(
                    axis=1, keepdims=True
                )
                grads["recurrent"][direction] += grad_state_proj @ prev_state.T
                grad_inputs[step] += parameters["input"][direction].T @ grad_input_proj
                grad_state = (
                    grad_state * update
                    + parameters["recurrent"][direction].T @ grad_state_proj
                )
        return grads, grad_inputs

    def _order(self, direction: int) -> range:
        return range(len(self._inputs))[:: -1 if direction else 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place.

    Gradients are clipped to a global L2 norm of 1, since recurrent networks are prone to exploding gradients.
    """

    def __init__(self, parameters: Parameters):
        self._parameters, self._updates = parameters, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }

    def update(self, gradients: Parameters, learning_rate: float) -> None:
        self._updates += 1
        step_size = (
            learning_rate * (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        )
        grad_norm = (
            sum(float(np.sum(gradient**2)) for gradient in gradients.values()) ** 0.5
        )
        for name, (first_moment, second_moment) in self._moments.items():
            gradient = gradients[name] / max(grad_norm, 1)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
