"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), implemented in NumPy.

Input and forget gates are coupled (Greff et al., 2017), which keeps the cell state bounded for any window length.
Arrays have shape (position, feature, window), so each time step is one matrix multiplication over all windows.
Tags use BIO encoding: 0 is outside any span, and entity type ``k`` has B tag ``2k + 1`` and I tag ``2k + 2``.
"""

import string
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

HIDDEN_SIZE = 16
EMBEDDING_DIM = 7
# Symbols are ASCII codes. All non-ASCII characters map to this one.
UNKNOWN_SYMBOL = 128

_BATCH_SIZE = 48
_LEARNING_RATE = 0.04
_FORBIDDEN_TRANSITION_SCORE = -30.0


class Tagger(NamedTuple):
    """Model weights. ``lstm`` and ``emission`` hold one matrix per direction."""

    embedding: np.ndarray
    lstm: np.ndarray
    emission: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


class _ActivationCache(NamedTuple):
    """Activations shaped (step, feature, direction, window). ``joint`` stacks the previous hidden state and input."""

    joint: np.ndarray
    gates: np.ndarray
    cells: np.ndarray


def encode_symbols(text: str) -> np.ndarray:
    """Map each code point to its input symbol id."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), UNKNOWN_SYMBOL
    ).astype(np.uint8)


def init_tagger(n_entity_types: int, rng: np.random.Generator) -> Tagger:
    """Initialize random weights. Characters of the same class, such as digits, start with the same embedding."""
    embedding = rng.normal(0, 1, (EMBEDDING_DIM, UNKNOWN_SYMBOL + 1))
    for chars in (
        string.digits,
        string.ascii_lowercase + chr(UNKNOWN_SYMBOL),
        string.ascii_uppercase,
        string.whitespace,
    ):
        embedding[:, encode_symbols(chars)] = rng.normal(0, 1, (EMBEDDING_DIM, 1))
    n_tags = 2 * n_entity_types + 1
    weights = (
        embedding,
        rng.normal(0, 0.2, (2, 3 * HIDDEN_SIZE, HIDDEN_SIZE + EMBEDDING_DIM + 1)),
        rng.normal(0, 0.2, (2, n_tags, HIDDEN_SIZE)),
        3.0 * (np.arange(n_tags) == 0)[:, None],
        np.zeros((n_tags, n_tags)),
    )
    return Tagger(*(array.astype(np.float32) for array in weights))


def train(
    symbols: np.ndarray, tags: np.ndarray, n_entity_types: int, n_steps: int
) -> Tagger:
    """Maximize the likelihood of ``tags`` with Adam. Both arrays are (position, window). Training is deterministic."""
    rng = np.random.default_rng(0)
    tagger = init_tagger(n_entity_types, rng)
    first_moments, second_moments = (
        [np.zeros_like(array) for array in tagger] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.integers(symbols.shape[1], size=_BATCH_SIZE)
        _, gradients = loss_and_gradients(tagger, symbols[:, batch], tags[:, batch])
        grad_norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / n_steps) + 0.02)
        for weights, gradient, m, v in zip(
            tagger, gradients, first_moments, second_moments
        ):
            clipped = gradient / max(grad_norm / _BATCH_SIZE, 1)
            m += 0.1 * (clipped - m)
            v += 0.01 * (clipped**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-3)
            )
    return tagger


def compute_emissions(tagger: Tagger, symbols: np.ndarray) -> np.ndarray:
    """Compute each tag's emission score relative to tag 0 at every position."""
    relative = tagger._replace(
        emission=tagger.emission - tagger.emission[:, :1],
        bias=tagger.bias - tagger.bias[0],
    )
    return _forward(relative, symbols, remember=False)[0]


def constrain_transitions(tagger: Tagger) -> np.ndarray:
    """Return transition scores with BIO constraints: an I tag may only follow a B or I tag of the same type."""
    prev_tag, next_tag = np.indices(tagger.transitions.shape)
    is_allowed = (
        (next_tag == 0)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )
    return np.where(is_allowed, tagger.transitions, _FORBIDDEN_TRANSITION_SCORE)


def may_contain_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return whether any span could outscore the all-outside path in each window. If not, that path is optimal."""
    baseline = transitions[0, 0]
    max_gain = (
        transitions.max(axis=0) - baseline + np.maximum(transitions[:, 0] - baseline, 0)
    ).clip(min=0)
    return (scores.max(axis=0) + max_gain[:, None] > scores[:, 0].min(axis=0))[1:].any(
        axis=0
    )


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring tag sequence for each window."""
    path_scores = scores.copy()
    for t in range(1, len(scores)):
        path_scores[t] += (path_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(scores), scores.shape[2]), np.int64)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for t in range(len(scores) - 2, -1, -1):
        tags[t] = (path_scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
    return tags


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Compute the negative log-likelihood of ``tags`` and its gradients using backpropagation through time."""
    scores, activations = _forward(tagger, symbols, remember=True)
    loss, d_scores, d_transitions = _crf_loss(
        scores, constrain_transitions(tagger), tags
    )
    d_lstm, d_emission, d_inputs = [], [], 0
    caches = (
        _ActivationCache(*(array[:, :, direction].copy() for array in activations))
        for direction in range(2)
    )
    for lstm, emission, cache, stride in zip(
        tagger.lstm, tagger.emission, caches, (1, -1)
    ):
        d_emission.append(
            _sum_outer_products(d_scores[::stride], cache.joint[1:, :HIDDEN_SIZE])
        )
        d_gates = _backward(lstm, cache, emission.T @ d_scores[::stride])
        d_lstm.append(_sum_outer_products(d_gates, cache.joint[:-1]))
        d_inputs = d_inputs + (lstm[:, HIDDEN_SIZE:-1].T @ d_gates)[::stride]
    d_embedding = [
        np.bincount(symbols.ravel(), grad.ravel(), UNKNOWN_SYMBOL + 1)
        for grad in d_inputs.swapaxes(0, 1)
    ]
    d_bias = d_scores.sum(axis=(0, 2))[:, None]
    return loss, Tagger(
        np.stack(d_embedding),
        np.stack(d_lstm),
        np.stack(d_emission),
        d_bias,
        d_transitions,
    )


def _forward(
    tagger: Tagger, symbols: np.ndarray, remember: bool
) -> tuple[np.ndarray, _ActivationCache]:
    """Run both LSTM directions in one pass. Cache every step if ``remember`` is set; otherwise reuse one buffer."""
    (seq_len, n_windows), dtype = symbols.shape, tagger.lstm.dtype
    n_slots = seq_len + 1 if remember else 1
    cache = _ActivationCache(
        *(
            np.zeros((n_slots, dim, 2, n_windows), dtype)
            for dim in (*tagger.lstm.shape[:0:-1], HIDDEN_SIZE)
        )
    )
    cache.joint[:, -1] = 1
    scores = np.empty((seq_len, len(tagger.bias), n_windows), dtype)
    scores[:] = tagger.bias
    scratch = np.empty((HIDDEN_SIZE, 2, n_windows), dtype)
    step_scores = np.empty((2, *scores.shape[1:]), dtype)
    # Set up each step's views outside the loop, since creating a view costs about as much as using it.
    states = cache.joint[:, :HIDDEN_SIZE]
    matmul_views = (cache.joint.swapaxes(1, 2), cache.gates.swapaxes(1, 2))
    step_views = cycle(
        zip(
            cache.joint[:, HIDDEN_SIZE:-1],
            *matmul_views,
            cache.gates,
            *np.split(cache.gates, 3, axis=1),
            cache.cells
        )
    )
    next_step_views = islice(
        cycle(zip(cache.cells, states, states.swapaxes(1, 2))), 1, None
    )
    symbol_pairs = np.stack([symbols, symbols[::-1]], axis=1).astype(np.intp)
    half = dtype.type(0.5)
    for pair, forward_scores, backward_scores in zip(
        symbol_pairs, scores, scores[::-1]
    ):
        (
            inputs,
            joint,
            preactivations,
            gates,
            input_gate,
            output_gate,
            candidate,
            cell,
        ) = next(step_views)
        new_cell, state, state_by_direction = next(next_step_views)
        tagger.embedding.take(pair, axis=1, out=inputs, mode="wrap")
        np.matmul(tagger.lstm, joint, out=preactivations)
        np.tanh(gates, out=gates)
        # Compute the sigmoid via tanh, which is faster.
        sigmoid_gates = gates[: 2 * HIDDEN_SIZE]
        sigmoid_gates *= half
        sigmoid_gates += half
        np.subtract(candidate, cell, out=scratch)
        scratch *= input_gate
        np.tanh(np.add(cell, scratch, out=new_cell), out=scratch)
        np.multiply(scratch, output_gate, out=state)
        np.matmul(tagger.emission, state_by_direction, out=step_scores)
        forward_scores += step_scores[0]
        backward_scores += step_scores[1]
    return scores, cache


def _backward(
    lstm: np.ndarray, cache: _ActivationCache, d_states: np.ndarray
) -> np.ndarray:
    """Backpropagate hidden state gradients to the gate pre-activations."""
    input_gate, output_gate, candidate = np.split(cache.gates[:-1], 3, axis=1)
    tanh_cells = np.tanh(cache.cells[1:])
    d_state_d_cell = output_gate * (1 - tanh_cells**2)
    forget_gate = 1 - input_gate
    local_grads = [
        (candidate - cache.cells[:-1]) * 2 * input_gate * forget_gate,
        tanh_cells * 2 * output_gate * (1 - output_gate),
        input_gate * (1 - candidate**2),
    ]
    d_gates = np.concatenate(local_grads, axis=1)
    recurrent_weights = np.ascontiguousarray(lstm[:, :HIDDEN_SIZE].T)
    d_state = d_cell = 0
    for t in range(len(d_states) - 1, -1, -1):
        d_state = d_state + d_states[t]
        d_cell = d_cell + d_state * d_state_d_cell[t]
        d_gates[t] *= np.concatenate([d_cell, d_state, d_cell])
        d_state = recurrent_weights @ d_gates[t]
        d_cell = d_cell * forget_gate[t]
    return d_gates


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients with the scaled forward-backward algorithm."""
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for t in range(len(exp_scores)):
        if t:
            alpha[t] *= exp_transitions.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    exp_scores /= scales
    for t in range(len(exp_scores) - 1, 0, -1):
        beta[t - 1] = exp_transitions @ (exp_scores[t] * beta[t])
    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    transition_counts = _sum_outer_products(one_hot_tags[:-1], one_hot_tags[1:])
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * shifted).sum()
        - (transition_counts * transitions).sum()
    )
    d_transitions = (
        exp_transitions * _sum_outer_products(alpha[:-1], (exp_scores * beta)[1:])
        - transition_counts
    )
    # Round tiny gradients to zero to avoid slow subnormal arithmetic in later multiplications.
    return (
        loss,
        (alpha * beta - one_hot_tags).round(12).astype(scores.dtype),
        d_transitions,
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.swapaxes(1, 2)).sum(axis=0)
