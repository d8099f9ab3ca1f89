"""Check the numerical routines used in training against finite differences and optimality conditions."""

import numpy as np
import pyarrow as pa
import pytest

from presswatch.learning import adversarial
from presswatch.learning.networks import Network
from tests.brute_force import forward


@pytest.fixture
def rng():
    return np.random.default_rng(0)


def assert_gradient(loss_fn, params, gradient, rng):
    for _ in range(5):
        step = 1e-7 * rng.standard_normal(len(params))
        params += step
        loss_plus = loss_fn()
        params -= 2 * step
        loss_minus = loss_fn()
        params += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(gradient @ step, rel=1e-4)


@pytest.mark.parametrize("kind", ["lstm", "relu", "leaky", "tanh", "linear"])
def test_backward_matches_finite_differences(kind, rng):
    network = Network.of(
        Network.random([kind, kind, "linear"], [3, 5, 4, 2], rng).layers
    )
    x, tape = rng.standard_normal((7, 3)), []
    gradient = network.backward(tape, 2 * network(x, tape))[0]
    assert_gradient(lambda: (network(x) ** 2).sum(), network.vector, gradient, rng)


def test_layer_serialization_round_trip(rng):
    network = Network.random(["lstm", "relu", "linear"], [3, 1, 4, 1], rng)
    serialized = network.to_layers()[0]
    x = rng.standard_normal((5, 3))
    np.testing.assert_array_equal(
        Network.from_layers(serialized).vector, network.vector
    )
    np.testing.assert_allclose(forward(serialized.as_py(), x), network(x))


def test_critic_gradient_includes_gradient_penalty(rng):
    critic = adversarial.split_networks(
        Network.of(adversarial.init_networks(10, rng).layers)
    )[2]
    batch = (
        rng.standard_normal((6, 10)),
        rng.standard_normal((6, 10)),
        rng.random((6, 1)),
    )
    gradient = adversarial.critic_gradient(critic, *batch)[1]
    assert_gradient(
        lambda: adversarial.critic_gradient(critic, *batch)[0],
        critic.vector,
        gradient,
        rng,
    )


def test_generator_gradient(rng):
    networks = Network.of(adversarial.init_networks(10, rng).layers)
    batch = rng.standard_normal((6, 10)), rng.standard_normal(
        (6, adversarial.LATENT_DIM)
    )
    gradient = adversarial.generator_gradient(networks, *batch)[2]
    trainable_params = networks.vector[: len(gradient)]
    assert_gradient(
        lambda: adversarial.generator_gradient(networks, *batch)[0],
        trainable_params,
        gradient,
        rng,
    )
