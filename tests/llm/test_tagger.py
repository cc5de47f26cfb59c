from itertools import product

import numpy as np
import pytest

from tillscope.llm import tagger


def make_random_network(seed):
    rng = np.random.default_rng(seed)
    initial_params = tagger.init_parameters(n_symbols=5, n_tags=3, width=2, random=rng)
    return {
        name: rng.normal(0, 1, values.shape) for name, values in initial_params.items()
    }, rng


def test_gradients_match_finite_differences():
    network, rng = make_random_network(0)
    batch = rng.integers(5, size=(6, 3)), rng.integers(3, size=(6, 3))
    loss, gradients = tagger.loss_and_gradients(network, *batch)
    for name, values in network.items():
        for index in np.ndindex(values.shape):
            perturbed = values.copy()
            perturbed[index] += 1e-6
            numerical_gradient = (
                tagger.loss_and_gradients(network | {name: perturbed}, *batch)[0] - loss
            ) / 1e-6
            assert gradients[name][index] == pytest.approx(
                numerical_gradient, abs=1e-4
            ), name


@pytest.mark.parametrize("seed", range(12))
def test_predict_tags_returns_most_likely_path(seed):
    """The "outside" tag bias grows with the seed, to cover both full decoding and the shortcut that skips it."""
    network, rng = make_random_network(seed)
    network["tag_bias"][0] += seed / 3
    symbols = rng.integers(5, size=(4, 1))
    paths = np.array(list(product(range(3), repeat=4)))
    probabilities = np.exp(
        [
            -tagger.loss_and_gradients(network, symbols, path[:, None])[0]
            for path in paths
        ]
    )

    assert probabilities.sum() == pytest.approx(1)
    assert (
        tagger.predict_tags(network, symbols).ravel().tolist()
        == paths[probabilities.argmax()].tolist()
    )
