"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

The input is a batch of windows, given as a symbol array of shape (position, window). Both
directions are stacked on an extra axis and computed in the same step. The gate order is update,
reset, candidate.
"""

import numpy as np

from framewise.llm.training import Weights

# Padding symbol for positions past the end of the text. It leaves the hidden state unchanged.
PAD = 256
_VOCAB_SIZE = 257


def initial_weights(
    hidden_size: int, n_labels: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for ``hidden_size`` units per direction."""
    weights = {
        "input": rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        ),
        "output": rng.normal(0, 0.5 / hidden_size**0.5, (2, n_labels, hidden_size)),
        "bias": np.zeros((n_labels, 1, 1)),
    }
    # Bias the update gate towards the previous state. Padding saturates it, so gets no gradient.
    weights["input"][0] += 0.5
    weights["input"][0, [PAD, _VOCAB_SIZE + PAD]] = 1e4
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _bidirectional_input_indices(symbols: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, with shape (step, direction, window)."""
    symbols = symbols.astype(np.intp)
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1)


def _compute_hidden_states(
    weights: Weights, input_indices: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden states, with shape (step, direction, window, unit).

    If ``tape`` is given, the activations needed for backpropagation are appended to it.
    """
    shape = (
        len(input_indices) + 1,
        *input_indices.shape[1:],
        weights["input"].shape[-1],
    )
    states = np.empty(shape, weights["input"].dtype)
    states[0] = 0
    for step, step_indices in enumerate(input_indices):
        prev_state = states[step]
        next_state = states[step + 1]
        gates = weights["input"].take(step_indices, axis=1)
        hidden_proj = prev_state @ weights["recurrent"]
        sigmoid_gates = gates[:2]
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        update, reset, candidate = gates
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(prev_state, candidate, out=next_state)
        next_state *= update
        next_state += candidate
        if tape is not None:
            tape.append((prev_state, gates, hidden_proj[2]))
    return states[1:]


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    direction_logits = weights["output"] @ states.swapaxes(2, 3)
    scores = np.add(
        direction_logits[:, 0].swapaxes(0, 1),
        direction_logits[::-1, 1].swapaxes(0, 1),
        order="C",
    )
    scores += weights["bias"]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def label_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (label, position, window), set to 0 at `PAD` positions."""
    return _softmax(
        weights, _compute_hidden_states(weights, _bidirectional_input_indices(symbols))
    ) * (symbols != PAD)


def gradients(weights: Weights, symbols: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy by backpropagation through time.

    Each byte's target is the label of its window.
    """
    input_indices = _bidirectional_input_indices(symbols)
    tape = []
    is_byte = symbols != PAD
    states = _compute_hidden_states(weights, input_indices, tape)
    d_logits = _softmax(weights, states)
    d_logits[labels, :, np.arange(len(labels))] -= 1
    d_logits *= is_byte
    d_logits /= is_byte.sum()
    d_direction_logits = (
        np.stack([d_logits, d_logits[:, ::-1]]).transpose(2, 0, 1, 3).copy()
    )
    d_states = d_direction_logits.swapaxes(2, 3) @ weights["output"]

    d_embeddings = np.empty((3, *states.shape), states.dtype)
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = 0
    recurrent_transposed = weights["recurrent"].swapaxes(2, 3).copy()
    for step in reversed(range(len(input_indices))):
        prev_state, (update, reset, candidate), candidate_proj = tape[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update)
        d_candidate_preact = d_candidate * (1 - candidate**2)
        d_hidden_proj = np.empty((3, *prev_state.shape), states.dtype)
        d_hidden_proj[0] = d_candidate * (prev_state - candidate) * (2 * update)
        d_hidden_proj[2] = d_candidate_preact * reset
        d_hidden_proj[1] = d_hidden_proj[2] * candidate_proj * (2 - 2 * reset)
        d_embeddings[:2, step], d_embeddings[2, step] = (
            d_hidden_proj[:2],
            d_candidate_preact,
        )
        d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(axis=0)

    d_input = np.zeros_like(weights["input"])
    flat_indices = (
        input_indices[..., None] * states.shape[-1] + np.arange(states.shape[-1])
    ).ravel()
    for table, values in zip(d_input, d_embeddings):
        np.add.at(table.ravel(), flat_indices, values.ravel())
    return {
        "input": d_input,
        "recurrent": d_recurrent,
        "output": (d_direction_logits @ states).sum(axis=0),
        "bias": d_logits.sum(axis=(1, 2), keepdims=True),
    }
