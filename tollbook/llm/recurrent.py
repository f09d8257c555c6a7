"""A bidirectional GRU with attention pooling, backpropagation and the Adam optimiser, in NumPy.

The GRU follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays have shape
(time step, feature, batch), so that every gate is one contiguous block.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_MASK_VALUE = np.float32(-1e30)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for `hidden_size` units per direction. All logits start at 0."""

    def random_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": random_normal(2, 3 * hidden_size, input_size),
        "state": random_normal(2, 3 * hidden_size, hidden_size),
        "key": random_normal(hidden_size, 2 * hidden_size),
        "query": random_normal(hidden_size),
        "output": np.zeros(2 * hidden_size, np.float32),
        "bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass of the network over a batch of sequences.

    Attributes:
        logits: The output for each sequence.
        attention: The attention weight for each time step of each sequence.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> None:
        """Run the network. Inputs must be right-padded with zeros, with `mask` false on padding.

        The gates use a constant input instead of a bias, so padding leaves a zero hidden state
        unchanged and the result does not depend on the padding length.
        """
        self._weights = weights
        self._forward = _GRUPass(weights["input"][0], weights["state"][0], inputs)
        self._backward = _GRUPass(
            weights["input"][1], weights["state"][1], inputs[::-1]
        )
        self._states = np.concatenate(
            [self._forward.states[1:], self._backward.states[:0:-1]], 1
        )
        self._keys = np.tanh(weights["key"] @ self._states)
        scores = np.where(mask, weights["query"] @ self._keys, _MASK_VALUE)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self.attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        weights = self._weights
        d_step_logits = (self.attention * d_logits)[:, None]
        d_scores = d_step_logits * (self._votes - self._pooled)[:, None]
        d_keys = d_scores * weights["query"][:, None] * (1 - self._keys**2)
        d_states = (
            d_step_logits * weights["output"][:, None] + weights["key"].T @ d_keys
        )
        d_fwd, d_bwd = np.split(d_states, 2, axis=1)
        fwd_grads = self._forward.gradients(d_fwd)
        bwd_grads = self._backward.gradients(d_bwd[::-1])
        d_weights = {
            "input": np.stack([fwd_grads[0], bwd_grads[0]]),
            "state": np.stack([fwd_grads[1], bwd_grads[1]]),
            "key": _sum_outer_products(d_keys, self._states),
            "query": _sum_outer_products(d_scores, self._keys)[0],
            "output": _sum_outer_products(d_step_logits, self._states)[0],
            "bias": d_logits.sum(keepdims=True),
        }
        return d_weights, fwd_grads[2] + bwd_grads[2][::-1]


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay. Updates the weights in place."""

    def __init__(
        self, weights: Weights, learning_rates: dict[str, float], decay: float
    ) -> None:
        self._weights = weights
        self._rates = learning_rates
        self._decay = decay
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step to the weights."""
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            weight = self._weights[name]
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            direction = bias_correction * mean / (np.sqrt(mean_square) + 1e-5)
            weight -= self._rates[name] * (direction + self._decay * weight)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _GRUPass:
    """A unidirectional GRU pass over the inputs. `states[0]` is the initial, all-zero state."""

    def __init__(
        self, w_input: np.ndarray, w_state: np.ndarray, inputs: np.ndarray
    ) -> None:
        self._of_input = w_input
        self._of_state = w_state
        self._inputs = inputs
        units = w_state.shape[1]
        self.states = np.zeros((len(inputs) + 1, units, inputs.shape[2]), inputs.dtype)
        self._gates = []
        for step, state in enumerate(self.states[:-1]):
            x_proj = w_input @ inputs[step]
            h_proj = w_state @ state
            reset, update = sigmoid(x_proj[:-units] + h_proj[:-units]).reshape(
                2, *state.shape
            )
            candidate = np.tanh(x_proj[-units:] + reset * h_proj[-units:])
            self.states[step + 1] = candidate + update * (state - candidate)
            self._gates.append((reset, update, candidate, h_proj[-units:]))

    def gradients(
        self, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate through time to the input weights, recurrent weights and inputs."""
        d_x_proj, d_h_proj, d_carry = [], [], 0
        for step in reversed(range(len(self._gates))):
            reset, update, candidate, h_proj = self._gates[step]
            d_state = d_states[step] + d_carry
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (self.states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj.append(np.concatenate([d_reset, d_update, d_candidate]))
            d_h_proj.append(np.concatenate([d_reset, d_update, d_candidate * reset]))
            d_carry = d_state * update + self._of_state.T @ d_h_proj[-1]
        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])
        return (
            _sum_outer_products(d_x_proj, self._inputs),
            _sum_outer_products(d_h_proj, self.states[:-1]),
            self._of_input.T @ d_x_proj,
        )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two arrays' feature vectors over the time and batch axes."""
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
