"""A character-level BiLSTM-CRF and its training loop, implemented in NumPy.

The batch is the last axis of every activation array, so each time step is a few vectorised operations on long rows. The
two directions are stacked on the first axis of the recurrent weights and computed together.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tariffmill.llm.pii.crf import nll_and_gradients

_MAX_GRADIENT_NORM = 1.0


class Weights(NamedTuple):
    """Model parameters.

    ``gates`` maps the previous hidden state, a character embedding and a bias input to each direction's four gates.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray


class _StepState(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    memory_before: np.ndarray
    squashed: np.ndarray
    output: np.ndarray


def init_weights(
    vocab_size: int,
    num_tags: int,
    hidden_size: int,
    embedding_dim: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise random weights for ``hidden_size`` units per direction and embeddings of size ``embedding_dim``."""
    gates = rng.normal(
        0,
        (hidden_size + embedding_dim) ** -0.5,
        (2, 4, hidden_size, hidden_size + embedding_dim + 1),
    )
    gates[:, 1, :, -1] = np.linspace(0.0, 1.5, hidden_size)
    weights = Weights(
        embedding=rng.normal(0, 0.5, (embedding_dim, vocab_size)),
        gates=gates.reshape(2, 4 * hidden_size, -1),
        readout=rng.normal(0, hidden_size**-0.5, (2, num_tags, hidden_size)),
        tag_bias=np.zeros((num_tags, 1)),
        transitions=2 * np.eye(num_tags),
    )
    return Weights(*(param.astype(np.float32) for param in weights))


def compute_tag_scores(weights: Weights, char_ids: np.ndarray) -> np.ndarray:
    """Return emission scores of shape (steps, tags, sequences) for ``char_ids`` of shape (steps, sequences)."""
    return _project_to_tag_scores(
        weights, _run_bilstm(weights, char_ids), *char_ids.shape
    )


def compute_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the negative log-likelihood of ``tags`` and its gradients by backpropagation through time."""
    states = [
        _StepState(*map(np.copy, state)) for state in _run_bilstm(weights, char_ids)
    ]
    emissions = _project_to_tag_scores(weights, states, *char_ids.shape)
    loss, grad_emissions, grad_transitions = nll_and_gradients(
        emissions, weights.transitions, tags
    )

    hidden_size = weights.readout.shape[2]
    inputs, gates, prev_cell, tanh_cell, outputs = map(np.stack, zip(*states))
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    gate_derivatives = 2 * gates * (1 - gates)
    gate_derivatives[:, :, 3] = 1 - candidate**2
    gate_derivatives *= np.stack([candidate, prev_cell, tanh_cell, input_gate], axis=2)
    cell_derivatives = output_gate * (1 - tanh_cell**2)

    grad_by_direction = np.stack([grad_emissions, grad_emissions[::-1]], axis=1)
    grad_outputs = weights.readout.swapaxes(1, 2) @ grad_by_direction
    grad_gates = np.empty_like(gates)
    grad_inputs = np.empty_like(inputs)
    grad_cell = grad_recurrent = 0
    for step in reversed(range(len(states))):
        grad_hidden = grad_outputs[step] + grad_recurrent
        grad_cell = grad_cell + grad_hidden * cell_derivatives[step]
        grad_gates[step] = gate_derivatives[step] * grad_cell[:, None]
        grad_gates[step, :, 2] = gate_derivatives[step, :, 2] * grad_hidden
        grad_inputs[step] = weights.gates.swapaxes(1, 2) @ grad_gates[step].reshape(
            2, 4 * hidden_size, -1
        )
        grad_cell = grad_cell * forget_gate[step]
        grad_recurrent = grad_inputs[step, :, :hidden_size]

    grad_chars = (grad_inputs[:, 0] + grad_inputs[::-1, 1])[:, hidden_size:-1].swapaxes(
        0, 1
    )
    grad_embedding = [
        np.bincount(char_ids.ravel(), row.ravel(), weights.embedding.shape[1])
        for row in grad_chars
    ]
    return loss, Weights(
        embedding=np.array(grad_embedding, weights.embedding.dtype),
        gates=(
            grad_gates.reshape(len(states), 2, 4 * hidden_size, -1)
            @ inputs.swapaxes(2, 3)
        ).sum(axis=0),
        readout=(grad_by_direction @ outputs.swapaxes(2, 3)).sum(axis=0),
        tag_bias=grad_emissions.sum(axis=(0, 2))[:, None],
        transitions=grad_transitions,
    )


def fit(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> Weights:
    """Run ``num_steps`` of Adam on ``batches`` of character ids and tags, decaying ``learning_rate`` to zero."""
    weights = Weights(*(param.copy() for param in weights))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (char_ids, tags) in zip(range(1, num_steps + 1), batches):
        _, grads = compute_gradients(weights, char_ids, tags)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        scale = 1 / max(char_ids.shape[1], grad_norm / _MAX_GRADIENT_NORM)
        step_size = (
            learning_rate
            * min(1.0, 3 * (1 - (step - 1) / num_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad * scale - first_moment)
            second_moment += 0.01 * ((grad * scale) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return weights


def _run_bilstm(weights: Weights, char_ids: np.ndarray) -> Iterator[_StepState]:
    """Run the forward and backward LSTMs together, yielding their state at each time step.

    Every step overwrites the same few buffers, which keeps them in the CPU cache.
    """
    hidden_size = weights.readout.shape[2]
    batch_size = char_ids.shape[1]
    dtype = weights.gates.dtype
    inputs = np.ones((2, weights.gates.shape[2], batch_size), dtype)
    gates = np.empty((2, 4, hidden_size, batch_size), dtype)
    output, cell, prev_cell, tanh_cell = np.zeros(
        (4, 2, hidden_size, batch_size), dtype
    )
    all_gates = gates.reshape(2, 4 * hidden_size, batch_size)
    sigmoid_gates = gates[:, :3]
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    for forward_ids, backward_ids in zip(char_ids, char_ids[::-1]):
        inputs[:, :hidden_size] = output
        weights.embedding.take(
            forward_ids, axis=1, out=inputs[0, hidden_size:-1], mode="clip"
        )
        weights.embedding.take(
            backward_ids, axis=1, out=inputs[1, hidden_size:-1], mode="clip"
        )
        np.tanh(np.matmul(weights.gates, inputs, out=all_gates), out=all_gates)
        # Rescale tanh to (0, 1): (tanh(x) + 1) / 2 equals sigmoid(2x).
        sigmoid_gates += 1
        sigmoid_gates *= 0.5

        cell, prev_cell = prev_cell, cell
        np.multiply(forget_gate, prev_cell, out=cell)
        cell += np.multiply(input_gate, candidate, out=tanh_cell)
        np.multiply(output_gate, np.tanh(cell, out=tanh_cell), out=output)
        yield _StepState(inputs, gates, prev_cell, tanh_cell, output)


def _project_to_tag_scores(
    weights: Weights, states: Iterable[_StepState], seq_len: int, batch_size: int
) -> np.ndarray:
    scores = np.full((seq_len, len(weights.tag_bias), batch_size), weights.tag_bias)
    for step, state in enumerate(states):
        forward_scores, backward_scores = weights.readout @ state.output
        scores[step] += forward_scores
        scores[~step] += backward_scores
    return scores
