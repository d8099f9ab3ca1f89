"""Forward pass, backpropagation and optimiser step for a stored model on one batch of rows.

A model is a list of layers, each with a `kind`, `weights` and `bias`:

- `scale` scales and shifts each input; `rbf` computes the Gaussian kernel with each weight row, with gamma as bias.
- `linear`, `relu`, `leaky` and `tanh` are dense layers with that activation.
- `lstm` is one ReLU LSTM step from a zero state. Its rows hold the input, forget, cell and output gates in order.
- `bilstm` is a bidirectional LSTM, `repeat` duplicates every timestep, and `dense` maps the flattened timesteps to a
  new sequence of scalars. These three support inference only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from presswatch.functions.arrow import to_arrow

LEAKY_RELU_SLOPE = 0.2
_FIRST_ACTIVATIONS = {"lstm": 1.0, "relu": 0.1}
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_WARM_UP_STEPS = 10

# Each layer's inputs and the derivative of its outputs with respect to its pre-activations.
Tape = list[tuple[np.ndarray, np.ndarray]]


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * z)


def _activate(kind: str, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense layer's activations and their derivatives with respect to `z`."""
    if kind == "linear":
        return z, np.ones_like(z)
    if kind == "relu":
        return np.maximum(z, 0), z > 0
    if kind == "leaky":
        slope = np.maximum(z > 0, z.dtype.type(LEAKY_RELU_SLOPE))
        return z * slope, slope
    if kind == "tanh":
        y = np.tanh(z)
        return y, 1 - y * y
    if kind == "lstm":
        width = z.shape[1] // 4
        in_gate = sigmoid(z[:, :width])
        cell = z[:, 2 * width : 3 * width]
        out_gate = sigmoid(z[:, 3 * width :])
        cell_grad = in_gate * out_gate * (cell > 0)
        y = cell_grad * cell
        return y, np.concatenate(
            [y * (1 - in_gate), np.zeros_like(y), cell_grad, y * (1 - out_gate)], axis=1
        )
    raise ValueError(f"Unknown layer kind {kind!r}.")


def gaussian_kernel(x: np.ndarray, centres: np.ndarray, gamma: float) -> np.ndarray:
    """Compute exp(-gamma * squared distance) between each row and each centre."""
    return np.exp(
        -gamma * sum((x[:, i, None] - centres[:, i]) ** 2 for i in range(x.shape[1]))
    )


def _lstm_forward(
    sequences: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return the hidden state after each timestep of each sequence."""
    hidden = cell = np.zeros((len(sequences), len(bias) // 4))
    outputs = []
    for x_t in sequences.swapaxes(0, 1):
        in_gate, forget_gate, candidate, out_gate = np.split(
            np.hstack([x_t, hidden]) @ weights.T + bias, 4, axis=1
        )
        cell = sigmoid(forget_gate) * cell + sigmoid(in_gate) * np.tanh(candidate)
        hidden = sigmoid(out_gate) * np.tanh(cell)
        outputs.append(hidden)
    return np.stack(outputs, axis=1)


def _bidirectional_lstm(
    x: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    inputs = np.atleast_3d(x)
    forward, backward = zip(np.split(weights, 2), np.split(bias, 2))
    return np.concatenate(
        [
            _lstm_forward(inputs, *forward),
            _lstm_forward(inputs[:, ::-1], *backward)[:, ::-1],
        ],
        axis=2,
    )


class Network:
    """A stack of layers whose parameters are views of one flat vector, making them cheap to serialise and update."""

    def __init__(self, shape: Sequence[tuple[str, int, int, int]], vector: np.ndarray):
        self.shape = list(shape)
        self.vector = vector
        self.layers = []
        offset = 0
        for kind, n_rows, n_columns, n_biases in shape:
            bias_start = offset + n_rows * n_columns
            self.layers.append(
                (
                    kind,
                    vector[offset:bias_start].reshape(n_rows, n_columns),
                    vector[bias_start : bias_start + n_biases],
                )
            )
            offset = bias_start + n_biases

    @classmethod
    def of(
        cls,
        layers: Sequence[tuple[str, np.ndarray, np.ndarray]],
        dtype: type = np.float64,
    ) -> Network:
        """Build a network from `(kind, weights, bias)` tuples, copying the parameters."""
        vector = np.concatenate(
            [param.ravel() for _, *params in layers for param in params], dtype=dtype
        )
        return cls(
            [(kind, *weights.shape, len(bias)) for kind, weights, bias in layers],
            vector,
        )

    @classmethod
    def random(
        cls,
        kinds: Sequence[str],
        widths: Sequence[int],
        rng: np.random.Generator,
        centre: float = 0.0,
    ) -> Network:
        """Build randomly initialised dense layers. `widths` starts with the input width.

        Biases are set so that a constant input of `centre` activates every unit and produces an output of `centre`.
        Otherwise the units of a narrow bottleneck often die in the first steps, and the network only learns medians.
        """
        layers = []
        baseline = np.full((1, widths[0]), centre)
        for depth, (kind, n_in, n_out) in enumerate(
            zip(kinds, widths, widths[1:]), start=1
        ):
            weights = rng.normal(
                0,
                np.sqrt(2 / (n_in + n_out)),
                (4 * n_out if kind == "lstm" else n_out, n_in),
            )
            z = np.full(
                (1, len(weights)),
                centre if depth == len(kinds) else _FIRST_ACTIVATIONS.get(kind, 0.0),
            )
            layers.append((kind, weights, (z - baseline @ weights.T)[0]))
            baseline = _activate(kind, z)[0]
        return cls.of(layers, np.float32)

    @classmethod
    def from_layers(
        cls, serialised: pa.ListScalar, dtype: type = np.float64
    ) -> Network:
        """Deserialise a network from the model store format."""
        layers = []
        for layer in serialised.values:
            rows = layer["weights"].values
            weights = (
                rows.flatten().to_numpy().reshape(len(rows), -1 if len(rows) else 0)
            )
            layers.append(
                (layer["kind"].as_py(), weights, layer["bias"].values.to_numpy())
            )
        return cls.of(layers, dtype)

    def to_layers(self) -> pa.Array:
        """Serialise the network as a single-row column in the model store format."""
        kinds, weights, biases = zip(*Network.of(self.layers).layers)
        columns = [
            pa.concat_arrays([to_arrow(param[None]) for param in params])
            for params in (weights, biases)
        ]
        layers = pa.StructArray.from_arrays(
            [pa.array(kinds), *columns], ["kind", "weights", "bias"]
        )
        return pa.ListArray.from_arrays([0, len(kinds)], layers)

    def part(self, start: int, stop: int) -> Network:
        """Return layers `start:stop` as a subnetwork that shares this network's parameters."""
        offsets = np.cumsum(
            [0, *(weights.size + bias.size for _, weights, bias in self.layers)]
        )
        return Network(
            self.shape[start:stop], self.vector[offsets[start] : offsets[stop]]
        )

    def __call__(self, x: np.ndarray, tape: Tape | None = None) -> np.ndarray:
        """Run the forward pass on a batch. Dense layers record the values that `backward` needs on `tape`."""
        for kind, weights, bias in self.layers:
            if kind == "scale":
                x = x * weights[0] + bias
            elif kind == "rbf":
                x = gaussian_kernel(x, weights, bias[0])
            elif kind == "bilstm":
                x = _bidirectional_lstm(x, weights, bias)
            elif kind == "repeat":
                x = x.repeat(2, axis=1)
            elif kind == "dense":
                x = (x.reshape(len(x), -1) @ weights.T + bias)[..., None]
            else:
                # Rounding in a matrix product can depend on a row's position in the batch. Single-output layers use
                # a row-wise sum instead, so equal inputs get identical decision scores.
                z = (
                    (x * weights).sum(axis=-1, keepdims=True)
                    if len(weights) == 1
                    else x @ weights.T
                )
                inputs, (x, activation_grad) = x, _activate(kind, z + bias)
                if tape is not None:
                    tape.append((inputs, activation_grad))
        return x

    def backward(
        self, tape: Tape, gradient: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the output gradient and return the gradients for the parameter vector and the inputs."""
        param_grads = []
        for (kind, weights, _), (inputs, activation_grad) in zip(
            reversed(self.layers), reversed(tape)
        ):
            delta = (
                np.concatenate([gradient] * 4, axis=1) if kind == "lstm" else gradient
            ) * activation_grad
            param_grads += [delta.sum(axis=0), (delta.T @ inputs).ravel()]
            gradient = delta @ weights
        return np.concatenate(param_grads[::-1]), gradient


def adam_step(
    vector: np.ndarray,
    moments: np.ndarray,
    gradient: np.ndarray,
    step: int,
    learning_rate: float,
) -> None:
    """Apply one Adam update (Kingma and Ba, 2015) in place, with linear learning rate warm-up. `step` is 1-based."""
    first_moment, second_moment = moments
    # Without this epsilon the moments of dead units decay into subnormal numbers, which are very slow.
    buffer = np.add(gradient, 1e-12, dtype=vector.dtype)
    first_moment *= _MEAN_DECAY
    first_moment += buffer
    second_moment *= _SQUARE_DECAY
    second_moment += np.square(buffer, out=buffer)

    bias_correction1, bias_correction2 = (
        (1 - decay**step) / (1 - decay) for decay in (_MEAN_DECAY, _SQUARE_DECAY)
    )
    np.sqrt(second_moment, out=buffer)
    buffer += 1e-7
    np.divide(first_moment, buffer, out=buffer)
    buffer *= (
        learning_rate
        * min(1, step / _WARM_UP_STEPS)
        * bias_correction2**0.5
        / bias_correction1
    )
    vector -= buffer
