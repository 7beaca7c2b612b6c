"""Infer each watchlist's regimes from its own history, using a hidden Markov model instead of thresholds."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskvane.functions.scoring import risk_direction
from riskvane.models.arrays import map_series
from riskvane.operators.scoring import get_active_listings
from riskvane.operators.watchlists import DECISION_KEY, join_watchlist_members
from riskvane.rules import REGIMES

_NUM_STATES = len(REGIMES)
# Transition pseudocounts, which regularise short histories and favour self-transitions.
_TRANSITION_PRIOR = 0.1 + np.eye(_NUM_STATES)
_MIN_VARIANCE = 1e-4
_RANK_STEPS = 1_000_000
_TRANSITION_COLUMNS = [f"to_{regime.lower()}" for regime in REGIMES]


def compute_watchlist_stress(
    history: DataFrame, config: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute each watchlist's monthly `stress` as the mean signed rank of its members' YoY changes.

    Stress ranges from -1 to 1 (most adverse). Each change is ranked within its own series' history,
    so the result is independent of units and robust to outliers.
    """
    directions = (
        get_active_listings(config)
        .groupBy("indicator_id")
        .agg(
            F.signum(
                F.sum(risk_direction(F.col("interpretation")) * F.col("weight"))
            ).alias("direction")
        )
        .filter("direction != 0")
    )
    by_series = Window.partitionBy("indicator_id")
    by_change = by_series.orderBy("yoy_change_pct")
    mid_rank = (F.rank().over(by_change) - 1 + F.count("*").over(by_change)) / F.count(
        "*"
    ).over(by_series) - 1
    # Quantise ranks to integers, which sum exactly, so that the fit does not depend on row order.
    quantized_rank = (mid_rank * F.col("direction") * _RANK_STEPS).cast("long")
    ranks = (
        history.filter("yoy_change_pct IS NOT NULL")
        .join(directions, "indicator_id")
        .select("indicator_id", "month", quantized_rank.alias("steps"))
    )
    return (
        join_watchlist_members(members, ranks)
        .groupBy(DECISION_KEY)
        .agg((F.avg("steps") / _RANK_STEPS).alias("stress"))
    )


def _forward_backward(
    likelihood: np.ndarray, transitions: np.ndarray, mask: np.ndarray
):
    """Return the posterior state probabilities at each step and the expected transition counts.

    `likelihood` has shape (steps, states, watchlists) and is padded with 1 past the end of each history.
    """
    forward = likelihood.copy()
    backward = np.ones_like(likelihood)
    scale = np.empty(mask.shape)
    for step in range(len(likelihood)):
        if step:
            forward[step] *= (forward[step - 1][:, None] * transitions).sum(axis=0)
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    scaled_likelihood = likelihood / scale[:, None]
    for step in range(len(likelihood) - 1, 0, -1):
        backward[step - 1] = (
            transitions * (scaled_likelihood[step] * backward[step])
        ).sum(axis=1)
    next_state_weights = (scaled_likelihood * backward * mask[:, None])[1:]
    return forward * backward * mask[:, None], transitions * np.einsum(
        "til,tjl->ijl", forward[:-1], next_state_weights
    )


def _baum_welch_step(
    stress: np.ndarray,
    mask: np.ndarray,
    means: np.ndarray,
    variance: np.ndarray,
    transitions: np.ndarray,
):
    """Run one Baum-Welch iteration, returning the posteriors and updated means, variance and transition matrices."""
    neg_log_likelihood = (stress - means) ** 2 / (2 * variance)
    likelihood = np.exp(
        (neg_log_likelihood.min(axis=1, keepdims=True) - neg_log_likelihood)
        * mask[:, None]
    )
    posteriors, transition_counts = _forward_backward(likelihood, transitions, mask)
    # A state with no posterior weight keeps its previous mean.
    means = ((posteriors * stress).sum(axis=0) + 1e-3 * means) / (
        posteriors.sum(axis=0) + 1e-3
    )
    variance = np.maximum(
        (posteriors * (stress - means) ** 2).sum(axis=(0, 1)) / mask.sum(axis=0),
        _MIN_VARIANCE,
    )
    transition_counts += _TRANSITION_PRIOR[:, :, None]
    return (
        posteriors,
        means,
        variance,
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
    )


def _fit_regimes(
    values: np.ndarray, lengths: np.ndarray, tolerance: float, max_steps: int
):
    """Fit a tied-variance Gaussian HMM per watchlist, vectorised over the batch. Each fit stops once it converges."""
    stress = values.T[:, None]
    mask = np.arange(len(stress))[:, None] < lengths
    stddev = values.std(axis=1, where=mask.T)
    means = values.mean(axis=1, where=mask.T) + np.linspace(-1, 1, _NUM_STATES)[
        :, None
    ] * np.maximum(stddev, 0.1)
    variance = np.maximum(stddev**2 / _NUM_STATES, _MIN_VARIANCE)
    transitions = np.repeat(
        (_TRANSITION_PRIOR / _TRANSITION_PRIOR.sum(axis=1))[:, :, None],
        len(values),
        axis=2,
    )
    posteriors, unconverged = np.zeros(
        (len(stress), _NUM_STATES, len(values))
    ), np.arange(len(values))
    for _ in range(max_steps):
        updates = _baum_welch_step(
            *(
                array.take(unconverged, axis=-1)
                for array in (stress, mask, means, variance, transitions)
            )
        )
        delta = np.zeros(len(unconverged))
        for estimate, updated in zip(
            (posteriors, means, variance, transitions), updates
        ):
            delta = np.maximum(
                delta,
                np.abs(updated - estimate[..., unconverged])
                .reshape(-1, len(unconverged))
                .max(axis=0),
            )
            estimate[..., unconverged] = updated
        unconverged = unconverged[delta > tolerance]
        if not len(unconverged):
            break
    else:
        raise ArithmeticError(
            f"The regimes of {len(unconverged)} lists did not converge in {max_steps} steps."
        )

    state = posteriors.argmax(axis=1).T
    watchlist_indices = np.arange(len(values))[:, None]
    states_by_stress = means.argsort(axis=0)
    return (
        states_by_stress.argsort(axis=0)[state, watchlist_indices],
        posteriors.max(axis=1).T.clip(max=1),
        means[state, watchlist_indices],
        *(
            transitions[state, target[:, None], watchlist_indices]
            for target in states_by_stress
        ),
    )


def infer_latent_regimes(
    stress: DataFrame, *, tolerance: float = 1e-6, max_steps: int = 1_000_000
) -> DataFrame:
    """Return each watchlist's most likely hidden `regime` by month, with next-month transition probabilities.

    Three states are fitted per watchlist and mapped to the decision regimes in order of increasing mean
    stress. Every estimate uses the full history, so the result is retrospective, not point-in-time.
    A fit converges when no estimate changes by more than `tolerance`, and raises an error if that takes
    more than `max_steps` iterations.
    """
    output_columns = ["regime", "probability", "regime_stress", *_TRANSITION_COLUMNS]
    kernel = partial(_fit_regimes, tolerance=tolerance, max_steps=max_steps)
    fitted = map_series(
        stress, kernel, output_columns, key="watchlist_id", value="stress"
    )
    return fitted.withColumn(
        "regime", F.lit(list(REGIMES))[F.col("regime").cast("int")]
    )
