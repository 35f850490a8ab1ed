"""A character-level bidirectional LSTM with a CRF layer (Huang, Xu and Yu, 2015), in NumPy.

Arrays are time-major with the window (batch) axis last, so each time step operates on long
contiguous rows. The forward and backward directions are stacked and computed together.
"""

import string
from typing import NamedTuple

import numpy as np

# Characters are encoded as ASCII, with one code reserved for non-ASCII and one for padding.
OTHER, PADDING = 127, 0

_EMBEDDING, _HIDDEN = 8, 12
_OUTPUT_SLICE = slice(_EMBEDDING, _EMBEDDING + _HIDDEN)
_BATCH = 48
_LEARNING_RATE = 0.03
_MAX_GRADIENT = 5.0

# Characters in a class share part of their embedding, so the model generalises to rare ones.
_CHAR_CLASSES = (
    string.ascii_letters + chr(OTHER),
    string.digits,
    string.whitespace + chr(PADDING),
)
_CHAR_FEATURES = np.vstack(
    [
        [[chr(code) in chars for code in range(OTHER + 1)] for chars in _CHAR_CLASSES],
        np.eye(OTHER + 1),
    ]
).astype(np.float32)
_CHAR_FEATURES[len(_CHAR_CLASSES) :] *= np.where(
    _CHAR_FEATURES[: len(_CHAR_CLASSES)].any(axis=0), 0.15, 1
)


class Weights(NamedTuple):
    embedding: np.ndarray  # (embedding dimension, character feature)
    lstm: np.ndarray  # (direction, gate unit, embedding + previous hidden state + bias)
    output: np.ndarray  # (tag, both hidden states + bias)
    transitions: np.ndarray  # (from tag, to tag)


def tag_scores(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Compute per-character emission scores with shape (time, tag, window)."""
    return weights.output @ _bilstm_features(_run(weights, codes))


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring tag sequences, returned with shape (time, window)."""
    path_scores = scores.copy()
    for t in range(1, len(path_scores)):
        path_scores[t] += (path_scores[t - 1, :, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty(path_scores.shape[::2], np.int8)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for t in range(len(path_scores) - 2, -1, -1):
        tags[t] = (path_scores[t] + transitions.take(tags[t + 1], axis=1)).argmax(
            axis=0
        )
    return tags


def fit(
    codes: np.ndarray, tags: np.ndarray, n_tags: int, steps: int, seed: int
) -> Weights:
    """Maximise the likelihood of ``tags`` with Adam. Both arrays have shape (time, window)."""
    rng = np.random.default_rng(seed)
    weights = init_weights(n_tags, rng)
    moments = [np.zeros((2, *param.shape), np.float32) for param in weights]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(codes.shape[1], size=_BATCH)
        grads = compute_gradients(
            weights, codes[:, batch_indices], tags[:, batch_indices]
        )
        clip_scale = min(
            1, _MAX_GRADIENT / (1e-9 + np.sqrt(sum((g * g).sum() for g in grads)))
        )
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / steps)) * np.sqrt(1 - 0.99**step)
        for param, grad, (exp_avg, exp_avg_sq) in zip(weights, grads, moments):
            exp_avg += 0.1 * (clip_scale * grad - exp_avg)
            exp_avg_sq += 0.01 * ((clip_scale * grad) ** 2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
    return weights


def init_weights(n_tags: int, rng: np.random.Generator) -> Weights:
    lstm = rng.normal(0, 0.2, (2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1))
    lstm[:, _HIDDEN : 2 * _HIDDEN, -1] = (
        1  # Bias the forget gate towards retaining cell state.
    )
    params = (
        rng.normal(0, 0.7, (_EMBEDDING, len(_CHAR_FEATURES))),
        lstm,
        rng.normal(0, 0.2, (n_tags, 2 * _HIDDEN + 1)),
        np.zeros((n_tags, n_tags)),
    )
    return Weights(*[param.astype(np.float32) for param in params])


def compute_gradients(weights: Weights, codes: np.ndarray, tags: np.ndarray) -> Weights:
    """Compute gradients of the negative log-likelihood of ``tags``, averaged over windows."""
    cache = []
    inputs = _run(weights, codes, cache)
    features = _bilstm_features(inputs)
    d_scores, d_transitions = _crf_gradients(
        weights.output @ features, weights.transitions, tags
    )
    d_features = weights.output.T @ d_scores
    d_outputs = np.stack(
        [d_features[:, :_HIDDEN], d_features[::-1, _HIDDEN:-1]], axis=1
    )

    gates, prev_cells, cell_tanh = map(np.stack, zip(*cache))
    i_gate, f_gate, o_gate, candidate = np.split(gates, 4, axis=2)
    dh_dc = o_gate * (1 - cell_tanh**2)
    d_gates = np.stack(
        [
            2 * i_gate * (1 - i_gate) * candidate,
            2 * f_gate * (1 - f_gate) * prev_cells,
            2 * o_gate * (1 - o_gate) * cell_tanh,
            (1 - candidate**2) * i_gate,
        ],
        axis=2,
    ).reshape(gates.shape)
    recurrent_weights = weights.lstm[:, :, _OUTPUT_SLICE].transpose(0, 2, 1).copy()
    d_cell = d_hidden_next = 0
    for t in range(len(codes) - 1, -1, -1):
        d_hidden = d_outputs[t] + d_hidden_next
        d_cell = d_cell + d_hidden * dh_dc[t]
        d_gates[t] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_cell = d_cell * f_gate[t]
        d_hidden_next = recurrent_weights @ d_gates[t]

    d_inputs = weights.lstm[:, :, :_EMBEDDING].transpose(0, 2, 1) @ d_gates
    d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)
    d_embedding_table = [
        np.bincount(codes.ravel(), row.ravel(), OTHER + 1) for row in d_embedded
    ]
    grads = (
        d_embedding_table @ _CHAR_FEATURES.T,
        (d_gates @ inputs[:-1].transpose(0, 1, 3, 2)).sum(axis=0),
        (d_scores @ features.transpose(0, 2, 1)).sum(axis=0),
        d_transitions,
    )
    return Weights(*[grad / codes.shape[1] for grad in grads])


def _run(weights: Weights, codes: np.ndarray, cache: list | None = None) -> np.ndarray:
    """Run the forward pass and return each step's input, including the previous hidden state."""
    seq_len, n_windows = codes.shape
    embedded = (
        (weights.embedding @ _CHAR_FEATURES).take(codes, axis=1).transpose(1, 0, 2)
    )
    inputs = np.empty(
        (seq_len + 1, 2, weights.lstm.shape[2], n_windows), weights.lstm.dtype
    )
    inputs[:-1, 0, :_EMBEDDING], inputs[:-1, 1, :_EMBEDDING] = embedded, embedded[::-1]
    inputs[0, :, _OUTPUT_SLICE], inputs[:, :, -1] = 0, 1
    cell = np.zeros_like(inputs[0, :, _OUTPUT_SLICE])
    for t in range(seq_len):
        gates = weights.lstm @ inputs[t]
        np.tanh(gates, out=gates)
        # A sigmoid is a scaled and shifted tanh, so one tanh call covers all four gates.
        gates[:, : 3 * _HIDDEN] += 1
        gates[:, : 3 * _HIDDEN] *= 0.5
        i_gate, f_gate, o_gate, candidate = gates.reshape(
            2, 4, _HIDDEN, n_windows
        ).swapaxes(0, 1)
        prev_cell = cell
        cell = f_gate * cell + i_gate * candidate
        cell_tanh = np.tanh(cell)
        np.multiply(o_gate, cell_tanh, out=inputs[t + 1, :, _OUTPUT_SLICE])
        if cache is not None:
            cache.append((gates, prev_cell, cell_tanh))
    return inputs


def _bilstm_features(inputs: np.ndarray) -> np.ndarray:
    """Concatenate each character's forward and backward hidden states with a bias input of 1."""
    return np.concatenate(
        [inputs[1:, 0, _OUTPUT_SLICE], inputs[:0:-1, 1, _EMBEDDING:]], axis=1
    )


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts using forward-backward."""
    exp_transitions = np.exp(transitions.astype(float))
    n_tags = len(transitions)
    emissions = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(float))
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    prior = 1.0
    for t in range(len(scores)):
        emissions[t] /= (prior * emissions[t]).sum(axis=0)
        forward[t] = prior * emissions[t]
        prior = exp_transitions.T @ forward[t]
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (emissions[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(float)
    weighted_backward = (emissions * backward)[1:].transpose(0, 2, 1)
    expected_counts = exp_transitions * (forward[:-1] @ weighted_backward).sum(axis=0)
    observed_counts = (one_hot[:-1] @ one_hot[1:].transpose(0, 2, 1)).sum(axis=0)
    return (forward * backward - one_hot).astype(
        scores.dtype
    ), expected_counts - observed_counts
