"""Forward pass, backpropagation and optimizers for a dense network, run on one batch inside a Spark task.

A network's parameters are one flat vector: all kernels in layer order, then all biases. Operations
broadcast over leading axes, so one call can update a stack of networks of the same shape.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

Layers = Sequence[tuple[np.ndarray, np.ndarray]]

# Each activation function with its derivative, expressed in terms of the activation's output.
ACTIVATIONS = {
    "relu": (lambda z: z.clip(0, np.inf), lambda a: a > 0),
    "tanh": (np.tanh, lambda a: 1 - a * a),
    "sigmoid": (lambda z: 1 / (1 + np.exp(-z)), lambda a: a * (1 - a)),
}

_ADAM_DECAYS = (0.9, 0.999)
_ADAM_EPSILON = 1e-7


def unpack_layers(parameters: np.ndarray, widths: Sequence[int]) -> Layers:
    """Return each layer's `(kernel, bias)` as views of the parameter vector. `widths` runs from input to output."""
    shapes = [*pairwise(widths), *((1, width) for width in widths[1:])]
    chunks = np.split(
        parameters,
        np.cumsum([rows * columns for rows, columns in shapes])[:-1],
        axis=-1,
    )
    views = [
        chunk.reshape(*parameters.shape[:-1], *shape)
        for chunk, shape in zip(chunks, shapes, strict=True)
    ]
    return list(zip(views[: len(widths) - 1], views[len(widths) - 1 :], strict=True))


def regularized_slice(widths: Sequence[int]) -> slice:
    """Return the slice of the parameter vector that holds the hidden-layer kernels."""
    return slice(sum(fan_in * fan_out for fan_in, fan_out in pairwise(widths[:-1])))


def init_parameters(widths: Sequence[int], seed: int) -> np.ndarray:
    """Initialise Glorot uniform kernels (Glorot and Bengio, 2010) and zero biases."""
    rng = np.random.default_rng(seed)
    kernels = [
        rng.uniform(-1, 1, fan_in * fan_out) * np.sqrt(6 / (fan_in + fan_out))
        for fan_in, fan_out in pairwise(widths)
    ]
    return np.concatenate([*kernels, np.zeros(sum(widths[1:]))])


def forward(layers: Layers, activation: str, inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass and return the scalar output for each row."""
    activation_fn, _ = ACTIVATIONS[activation]
    for kernel, bias in layers[:-1]:
        inputs = activation_fn(inputs @ kernel + bias)
    kernel, bias = layers[-1]
    return (inputs @ kernel + bias)[..., 0]


def backward(
    layers: Layers,
    activation: str,
    inputs: np.ndarray,
    targets: np.ndarray,
    gradients: Layers,
    dropout_masks: Sequence[np.ndarray] = (),
    input_gradient: np.ndarray | None = None,
) -> np.ndarray:
    """Write the gradient of the mean squared error into `gradients`, and return each row's error.

    Dropout masks, if given, multiply the outputs of the second and later hidden layers. `input_gradient`,
    if given, receives the gradient with respect to the inputs.
    """
    activation_fn, derivative_fn = ACTIVATIONS[activation]
    layer_inputs, derivatives = [inputs], []
    for layer_idx, (kernel, bias) in enumerate(layers[:-1]):
        hidden = layer_inputs[-1] @ kernel
        hidden += bias
        hidden = activation_fn(hidden)
        derivative = derivative_fn(hidden).astype(hidden.dtype, copy=False)
        if layer_idx and len(dropout_masks):
            hidden *= dropout_masks[layer_idx - 1]
            derivative *= dropout_masks[layer_idx - 1]
        layer_inputs.append(hidden)
        derivatives.append(derivative)
    kernel, bias = layers[-1]
    errors = layer_inputs[-1] @ kernel + bias - targets[..., None]

    delta = errors * (2 / targets.shape[-1])
    for layer_idx in reversed(range(len(layers))):
        np.matmul(layer_inputs[layer_idx].mT, delta, out=gradients[layer_idx][0])
        delta.sum(axis=-2, keepdims=True, out=gradients[layer_idx][1])
        if layer_idx:
            kernel = layers[layer_idx][0].mT
            delta = delta * kernel if delta.shape[-1] == 1 else delta @ kernel
            delta *= derivatives[layer_idx - 1]
    if input_gradient is not None:
        np.matmul(delta, layers[0][0].mT, out=input_gradient)
    return errors[..., 0]


def adam_step(
    state: np.ndarray, gradient: np.ndarray, rate: np.ndarray, step: int | np.ndarray
) -> None:
    """Apply one Adam update (Kingma and Ba, 2015) in place.

    `state` holds the parameters and the first and second moments, stored as exponentially decayed sums.
    Each network in a stack may have its own `rate` and `step`.
    """
    parameters, first_moment, second_moment = state
    beta1, beta2 = _ADAM_DECAYS
    first_moment *= beta1
    first_moment += gradient
    second_moment *= beta2
    second_moment += np.square(gradient, out=gradient)
    mean_correction = (1 - beta1) / (1 - beta1**step)
    rms_correction = ((1 - beta2) / (1 - beta2**step)) ** 0.5
    np.sqrt(second_moment, out=gradient)
    gradient += np.asarray(_ADAM_EPSILON / rms_correction, gradient.dtype)
    np.divide(first_moment, gradient, out=gradient)
    gradient *= rate * np.asarray(mean_correction / rms_correction, gradient.dtype)
    parameters -= gradient


def sgd_step(
    state: np.ndarray, gradient: np.ndarray, rate: np.ndarray, step: int | np.ndarray
) -> None:
    """Apply one plain SGD update in place."""
    state[0] -= rate * gradient


OPTIMIZERS = {"adam": adam_step, "sgd": sgd_step}
