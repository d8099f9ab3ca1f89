"""Adversarial training on sensor windows: an encoder, a generator and two critics per factory.

The losses follow Geiger et al. (2020): one Wasserstein critic scores windows and the other scores latent codes, both
with a gradient penalty (Gulrajani et al., 2017), while the encoder and generator minimise the adversarial and
reconstruction losses. All four networks are dense and are stored as consecutive layers of one `Network`.

An epoch is one pass over a factory's windows, reshuffled into a fixed number of batches regardless of the data size.
The critics are updated on every batch, and the encoder and generator once on every five batches combined.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.arrow import column_to_numpy, values
from presswatch.functions.vectors import DEFAULT_SEED
from presswatch.learning.networks import Network, adam_step
from presswatch.learning.steps import (
    Learner,
    State,
    network_of,
    network_state,
    row_draws,
    stored_layers,
    trainer,
    training_shards,
)

logger = logging.getLogger(__name__)

# Hyperparameters of the adversarial model.
LATENT_DIM = 20
BATCHES_PER_EPOCH = 50
CRITIC_STEPS = 5
LEARNING_RATE = 0.002
GRADIENT_PENALTY_WEIGHT = 10.0
RECONSTRUCTION_WEIGHT = 10.0

# Stop early when PATIENCE epochs reduce the reconstruction error by less than MIN_GAIN times the first epoch's error.
PATIENCE, MIN_GAIN = 5, 0.02

NETWORK_NAMES = ("encoder", "generator", "window_critic", "code_critic")
LOSSES = (
    "window_critic_loss",
    "code_critic_loss",
    "generator_loss",
    "reconstruction_mse",
)

_KEYS = ["factory"]
_HIDDEN_SIZES = (100, 100)
_DEPTH = len(_HIDDEN_SIZES) + 1
_ROUNDING_TOLERANCE = 1e-6


def init_networks(window_size: int, rng: np.random.Generator) -> Network:
    """Initialise the four networks, in the order of `NETWORK_NAMES`."""
    specs = [(window_size, LATENT_DIM, "linear"), (LATENT_DIM, window_size, "tanh")]
    specs += [(window_size, 1, "linear"), (LATENT_DIM, 1, "linear")]
    hidden = ["leaky"] * len(_HIDDEN_SIZES)
    networks = (
        Network.random([*hidden, output], [n_in, *_HIDDEN_SIZES, n_out], rng)
        for n_in, n_out, output in specs
    )
    return Network.of(
        [layer for network in networks for layer in network.layers], np.float32
    )


def split_networks(networks: Network) -> list[Network]:
    """Return the four networks as views of the combined network."""
    return [
        networks.part(index * _DEPTH, (index + 1) * _DEPTH)
        for index in range(len(NETWORK_NAMES))
    ]


def critic_gradient(
    critic: Network, real: np.ndarray, fake: np.ndarray, alpha: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a critic's loss and gradient. The gradient penalty is evaluated at `alpha * real + (1 - alpha) * fake`."""
    batch_size, tape = len(real), []
    signs = (
        np.repeat(np.array([[-1], [1]], real.dtype), batch_size, axis=0) / batch_size
    )
    wasserstein_loss = (critic(np.concatenate([real, fake]), tape) * signs).sum()
    gradient = critic.backward(tape, signs)[0]

    tape = []
    ones = np.ones((batch_size, 1), real.dtype)
    critic(alpha * real + (1 - alpha) * fake, tape)
    input_grads = critic.backward(tape, ones)[1]
    norms = np.sqrt((input_grads**2).sum(axis=1, keepdims=True) + 1e-8)
    # The critic is locally linear at each interpolated point. The penalty's gradient is therefore that of the same
    # linear map, without biases, applied to the penalty's derivative with respect to the input gradients.
    tangent = (
        2 * GRADIENT_PENALTY_WEIGHT / batch_size * (norms - 1) / norms * input_grads
    )
    linear_tape = []
    for (_, weights, _), (_, activation_grad) in zip(critic.layers, tape):
        linear_tape.append((tangent, activation_grad))
        tangent = tangent @ weights.T * activation_grad
    penalty_grad = Network(critic.shape, critic.backward(linear_tape, ones)[0])
    for _, _, bias in penalty_grad.layers:
        bias[:] = 0
    return (
        wasserstein_loss + GRADIENT_PENALTY_WEIGHT * np.mean((norms - 1) ** 2),
        gradient + penalty_grad.vector,
    )


def generator_gradient(
    networks: Network, windows: np.ndarray, noise: np.ndarray
) -> tuple[float, float, np.ndarray]:
    """Return the joint encoder-generator loss, the reconstruction MSE, and the loss gradient for both networks."""
    encoder, generator, window_critic, code_critic = split_networks(networks)

    def compute_adversarial_loss(
        critic: Network, inputs: np.ndarray
    ) -> tuple[float, np.ndarray]:
        tape = []
        scores = critic(inputs, tape)
        return (
            -scores.mean(),
            critic.backward(tape, np.full_like(scores, -1 / len(inputs)))[1],
        )

    encoder_tape, recon_tape, fake_tape = [], [], []
    codes = encoder(windows, encoder_tape)
    errors = generator(codes, recon_tape) - windows
    window_loss, fake_grad = compute_adversarial_loss(
        window_critic, generator(noise, fake_tape)
    )
    code_loss, code_grad = compute_adversarial_loss(code_critic, codes)

    recon_grad, recon_code_grad = generator.backward(
        recon_tape, 2 * RECONSTRUCTION_WEIGHT / errors.size * errors
    )
    encoder_grad = encoder.backward(encoder_tape, code_grad + recon_code_grad)[0]
    generator_grad = recon_grad + generator.backward(fake_tape, fake_grad)[0]
    mse = np.mean(errors**2)
    return (
        window_loss + code_loss + RECONSTRUCTION_WEIGHT * mse,
        mse,
        np.concatenate([encoder_grad, generator_grad]),
    )


@dataclass(frozen=True)
class _AdversarialTrainer(Learner):
    """Adversarial learner that pauses every `pause_every` epochs.

    Each log row holds an epoch's summed `LOSSES`, its window count, and 1 if training has converged.
    """

    window_size: int
    max_epochs: int
    pause_every: int

    @property
    def steps_per_epoch(self) -> int:
        """Total number of critic and encoder-generator steps per epoch."""
        return BATCHES_PER_EPOCH + BATCHES_PER_EPOCH // CRITIC_STEPS

    def start(self, init_table: pa.Table) -> State:
        networks = init_networks(self.window_size, np.random.default_rng(DEFAULT_SEED))
        counters = {"taken": np.array(0), "updates": np.zeros(2, int)}
        return {
            **network_state(networks),
            **counters,
            "log": np.zeros((0, len(LOSSES) + 2)),
        }

    def summer(self, shard: pa.Table) -> Callable[[State], np.ndarray]:
        windows = column_to_numpy(shard, "x").astype(np.float32, copy=False)
        row_seeds = values(shard, "ticket")

        @lru_cache(1)
        def assign_batches(epoch: int) -> tuple[np.ndarray, np.ndarray]:
            return divmod(
                (BATCHES_PER_EPOCH * row_draws(row_seeds, 2 * epoch)[:, 0]).astype(
                    np.int32
                ),
                CRITIC_STEPS,
            )

        def compute_partial_sums(state: State) -> np.ndarray:
            networks, (epoch, step) = network_of(state), divmod(
                int(state["taken"]), self.steps_per_epoch
            )
            iteration, substep = divmod(step, CRITIC_STEPS + 1)
            row_iterations, row_substeps = assign_batches(epoch)
            batch_mask = (row_iterations == iteration) & (
                (row_substeps == substep) | (substep == CRITIC_STEPS)
            )
            sums = np.zeros(
                len(LOSSES) + 1 + len(state["vector"][self._trained_part(state)]),
                np.float32,
            )
            if batch_mask.any():
                uniforms = row_draws(
                    row_seeds[batch_mask], 2 * epoch + 1, 2 * LATENT_DIM + 1
                )
                sums[:] = self._batch_means(
                    networks, windows[batch_mask], uniforms, substep < CRITIC_STEPS
                )
                sums *= int(batch_mask.sum())
            return sums

        return compute_partial_sums

    def step(self, state: State, sums: np.ndarray) -> bool:
        trainable, (*losses, n_windows) = (
            self._trained_part(state),
            sums[: len(LOSSES) + 1],
        )
        is_critic_step = int(trainable.start > 0)
        if state["taken"] % self.steps_per_epoch == 0:
            state["log"] = np.pad(state["log"], [(0, 1), (0, 0)])
        state["log"][-1] += [*losses, is_critic_step * n_windows, 0]
        state["taken"] += 1
        if n_windows:
            state["updates"][is_critic_step] += 1
            gradient = sums[len(LOSSES) + 1 :] / n_windows
            n_updates = int(state["updates"][is_critic_step])
            # Real and fake gradients cancel for some critic biases. Adam would amplify the leftover rounding error.
            gradient[np.abs(gradient) < _ROUNDING_TOLERANCE] = 0
            adam_step(
                state["vector"][trainable],
                state["moments"][:, trainable],
                gradient,
                n_updates,
                LEARNING_RATE,
            )
        if state["taken"] % self.steps_per_epoch:
            return False
        errors = state["log"][:, len(LOSSES) - 1]
        state["log"][-1, -1] = converged = (
            errors[:-PATIENCE].min(initial=np.inf) - errors.min() < MIN_GAIN * errors[0]
        )
        return (
            converged
            or len(errors) % self.pause_every == 0
            or len(errors) == self.max_epochs
        )

    @staticmethod
    def _trained_part(state: State) -> slice:
        """Return the parameter slice that the next step updates: either the critics or the encoder and generator."""
        n_rows, n_columns, n_biases = state["sizes"][:, : 2 * _DEPTH]
        offset = int(n_rows @ n_columns + n_biases.sum())
        return (
            slice(0, offset)
            if state["taken"] % (CRITIC_STEPS + 1) == CRITIC_STEPS
            else slice(offset, None)
        )

    @staticmethod
    def _batch_means(
        networks: Network, batch: np.ndarray, uniforms: np.ndarray, is_critic_step: bool
    ) -> np.ndarray:
        """Return the mean `LOSSES`, a 1 for counting rows, and the gradient of the networks being updated."""
        encoder, generator, window_critic, code_critic = split_networks(networks)
        u1, u2, alpha = np.split(uniforms, [LATENT_DIM, 2 * LATENT_DIM], axis=1)
        noise = np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)
        if not is_critic_step:
            loss, mse, gradient = generator_gradient(networks, batch, noise)
            return np.concatenate([[0, 0, loss, mse, 1], gradient], dtype=np.float32)
        window_loss, window_grad = critic_gradient(
            window_critic, batch, generator(noise), alpha
        )
        code_loss, code_grad = critic_gradient(
            code_critic, noise, encoder(batch), alpha
        )
        return np.concatenate(
            [[window_loss, code_loss, 0, 0, 1], window_grad, code_grad],
            dtype=np.float32,
        )


def train_adversarial(
    windows: DataFrame,
    id_columns: Sequence[str],
    window_size: int,
    max_epochs: int,
    yield_every: int = 1,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Train each factory's model on the array column `x` until it converges (`settled`) or reaches `max_epochs`.

    Every `yield_every` epochs, yields the models (one column per network) and the mean losses per epoch for the
    factories trained in that interval.
    """
    float_df = windows.withColumn("x", F.col("x").cast("array<float>"))
    shards = training_shards(float_df, _KEYS, id_columns).packed()
    learner = _AdversarialTrainer(window_size, max_epochs, yield_every)
    networks = [
        F.slice("layers", index * _DEPTH + 1, _DEPTH).alias(name)
        for index, name in enumerate(NETWORK_NAMES)
    ]
    n_windows = f"bigint(sums[{len(LOSSES)}])"
    converged = f"boolean(sums[{len(LOSSES) + 1}])"
    losses = [
        f"sums[{index}] / {n_windows} AS {name}" for index, name in enumerate(LOSSES)
    ]
    summary = [
        "index + 1 AS epoch",
        f"{n_windows} AS n_windows",
        *losses,
        f"{converged} AS settled",
    ]

    active_factories = windows.select(*_KEYS).distinct()
    with shards.cached(), trainer(shards, learner) as train:
        for start_epoch in range(0, max_epochs, yield_every):
            trained = train(active_factories)
            log = trained.select(
                *_KEYS, F.posexplode("log").alias("index", "sums")
            ).filter(F.col("index") >= start_epoch)
            yield stored_layers(trained, _KEYS, "layers").select(
                *_KEYS, *networks
            ), log.selectExpr(*_KEYS, *summary)
            if (
                active_factories := trained.filter(
                    "element_at(element_at(log, -1), -1) = 0"
                )
            ).isEmpty():
                return
    logger.warning(
        "The reconstruction error of some factories has not settled after %d epochs.",
        max_epochs,
    )
