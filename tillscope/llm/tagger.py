"""A character-level bidirectional LSTM with CRF transitions (Huang, Xu and Yu, 2015), in NumPy.

Arrays are laid out as (step, direction, unit, window), so every operation is vectorized across windows.
The gates use the softsign activation, x / (1 + |x|), which is much cheaper than tanh. Tag 0 is "outside".
"""

from collections.abc import Iterable, Iterator

import numpy as np

Parameters = dict[str, np.ndarray]


def init_parameters(
    n_symbols: int, n_tags: int, width: int, random: np.random.Generator
) -> Parameters:
    """Initialize the model parameters. `width` is both the embedding size and the hidden size per direction."""
    gate_weights = random.normal(0, 0.4, (2, 4 * width, 2 * width + 1))
    # Gate order is input, forget, output, candidate. Forget gates are initially biased open.
    gate_weights[:, width : 2 * width, -1] = np.linspace(0, 8, width)
    parameters = {
        "symbols": np.zeros((width, n_symbols)),
        "gates": gate_weights,
        "emission": random.normal(0, 0.3, (n_tags, 2 * width)),
        "tag_bias": np.zeros((n_tags, 1)),
        "transitions": np.zeros((n_tags, n_tags)),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _lstm_steps(
    parameters: Parameters, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (output, inputs, gates, previous cell, cell activation) per step. Direction 1 runs backwards."""
    width = len(parameters["symbols"])
    n_windows = symbols.shape[1]
    embeddings = parameters["symbols"].T.take(symbols, axis=0)
    output = cell = np.zeros((2, width, n_windows), embeddings.dtype)
    for step in range(len(symbols)):
        inputs = np.empty((2, 2 * width + 1, n_windows), embeddings.dtype)
        inputs[0, :width], inputs[1, :width] = (
            embeddings[step].T,
            embeddings[-1 - step].T,
        )
        inputs[:, width:-1], inputs[:, -1] = output, 1
        gates = (
            _softsign(parameters["gates"] @ inputs)
            .reshape(2, 4, width, n_windows)
            .swapaxes(0, 1)
        )
        gates[:3] *= 0.5
        gates[:3] += 0.5
        prev_cell = cell
        cell = gates[1] * cell + gates[0] * gates[3]
        cell_activation = _softsign(cell)
        output = gates[2] * cell_activation
        yield output, inputs, gates, prev_cell, cell_activation


def _compute_emissions(
    parameters: Parameters, symbols: np.ndarray, outputs: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute emission scores per position and tag, accumulating step by step to avoid storing hidden states."""
    weights_by_direction = np.stack(np.split(parameters["emission"], 2, axis=1))
    scores = np.tile(parameters["tag_bias"], (len(symbols), 1, symbols.shape[1]))
    for step, output in enumerate(outputs):
        forward_scores, backward_scores = weights_by_direction @ output
        scores[step] += forward_scores
        scores[-1 - step] += backward_scores
    return scores


def predict_tags(parameters: Parameters, symbols: np.ndarray) -> np.ndarray:
    """Return the most likely tag sequence for each window. Input and output have shape (position, window)."""
    scores = _compute_emissions(
        parameters, symbols, (step[0] for step in _lstm_steps(parameters, symbols))
    )
    needs_decoding = _may_contain_entity(scores, parameters["transitions"])
    tags = np.zeros(symbols.shape, np.int8)
    if needs_decoding.any():
        tags[:, needs_decoding] = viterbi(
            np.compress(needs_decoding, scores, axis=2), parameters["transitions"]
        )
    return tags


def _may_contain_entity(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is False for windows whose best path is provably all "outside" (the common case).

    `max_gain` is an upper bound on how much a run of entity tags ending at the current position outscores
    that path. It assumes each tag's best incoming transition, regardless of the previous tag.
    """
    gains = transitions - transitions[0, 0]
    entry_gain = gains[0, 1:, None]
    inside_gain = gains[1:, 1:, None].max(axis=0)
    exit_gain = gains[1:, 0].max()
    max_gain = scores[0, 1:].max(axis=0) - scores[0, 0]
    needs_decoding = np.zeros(len(max_gain), bool)
    for step_scores in scores[1:]:
        needs_decoding |= max_gain + exit_gain >= 0
        max_gain = (
            step_scores[1:] + np.maximum(max_gain + inside_gain, entry_gain)
        ).max(axis=0) - step_scores[0]
    return needs_decoding | (max_gain >= 0)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each window's highest-scoring tag path, given scores of shape (position, tag, window)."""
    best_scores = scores.copy()
    for step in range(1, len(best_scores)):
        best_scores[step] += (
            best_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    path = [best_scores[-1].argmax(axis=0)]
    for prev_scores in best_scores[-2::-1]:
        path.append((prev_scores + transitions[:, path[-1]]).argmax(axis=0))
    return np.stack(path[::-1])


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood of `tags` and its gradients with the forward-backward algorithm."""
    shifted_scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted_scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = _sum_outer_products(one_hot_tags[:-1], one_hot_tags[1:])
    expected_counts = exp_transitions * _sum_outer_products(
        forward[:-1], (exp_scores * backward)[1:]
    )
    loss = (
        np.log(normalizers).sum()
        - (one_hot_tags * shifted_scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot_tags).astype(scores.dtype),
        expected_counts - observed_counts,
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.swapaxes(-1, -2)).sum(axis=0)


def loss_and_gradients(
    parameters: Parameters, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Parameters]:
    """Compute the loss on labelled windows and its gradients using backpropagation through time."""
    outputs, inputs, gates, prev_cells, cell_activations = map(
        np.stack, zip(*_lstm_steps(parameters, symbols))
    )
    states = np.concatenate([outputs[:, 0], outputs[::-1, 1]], axis=1)
    scores = _compute_emissions(parameters, symbols, outputs)
    loss, d_scores, d_transitions = _crf_loss(scores, parameters["transitions"], tags)

    width, n_symbols = parameters["symbols"].shape
    d_states = parameters["emission"].T @ d_scores
    d_outputs = np.stack([d_states[:, :width], d_states[::-1, width:]], axis=1)
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    gate_derivs = 0.5 * (1 - np.abs(2 * gates[:, :3] - 1)) ** 2
    local_grads = [
        candidate * gate_derivs[:, 0],
        prev_cells * gate_derivs[:, 1],
        cell_activations * gate_derivs[:, 2],
    ]
    d_gates = np.stack(
        [*local_grads, input_gate * (1 - np.abs(candidate)) ** 2], axis=2
    )
    output_cell_derivs = output_gate * (1 - np.abs(cell_activations)) ** 2
    d_gates_flat = d_gates.reshape(len(symbols), 2, 4 * width, -1)
    gate_weights_t = parameters["gates"].swapaxes(1, 2)
    d_output = d_cell = 0
    for step in reversed(range(len(symbols))):
        d_output = d_output + d_outputs[step]
        d_cell = d_cell + d_output * output_cell_derivs[step]
        for gate, upstream_grad in enumerate((d_cell, d_cell, d_output, d_cell)):
            d_gates_flat[step, :, gate * width : (gate + 1) * width] *= upstream_grad
        d_output = gate_weights_t[:, width:-1] @ d_gates_flat[step]
        d_cell = d_cell * forget_gate[step]

    d_inputs = gate_weights_t[:, :width] @ d_gates_flat
    d_embeddings = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
    return loss, {
        "symbols": np.stack(
            [
                np.bincount(symbols.ravel(), d_unit.ravel(), n_symbols)
                for d_unit in d_embeddings
            ]
        ),
        "gates": _sum_outer_products(d_gates_flat, inputs),
        "emission": _sum_outer_products(d_scores, states),
        "tag_bias": d_scores.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }


def fit(
    parameters: Parameters,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> None:
    """Update the parameters in place with Adam, taking one step per (symbols, tags) batch and learning rate."""
    first_moments = dict.fromkeys(parameters, 0.0)
    second_moments = dict.fromkeys(parameters, 0.0)
    for step, (lr, batch) in enumerate(zip(lr_schedule, batches), 1):
        _, gradients = loss_and_gradients(parameters, *batch)
        norm = max(
            1.0, np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
        )
        for name, gradient in gradients.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient / norm
            second_moments[name] = (
                0.99 * second_moments[name] + 0.01 * (gradient / norm) ** 2
            )
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            parameters[name] -= lr * first_moments[name] / (1 - 0.9**step) / denominator
