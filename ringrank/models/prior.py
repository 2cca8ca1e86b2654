"""Maximum likelihood estimation of a beta prior for per-pair answer rates."""

import math

import numpy as np
from pyspark.sql import DataFrame

from ringrank.models.fitting import minimize
from ringrank.sources.tables import create_small_df

# The log-likelihood is a signed sum over three per-pair counts: name -> (sign, alpha/beta mask).
_TERMS = {"answered": (1, (1, 0)), "unanswered": (1, (0, 1)), "attempts": (-1, (1, 1))}


def fit_beta_prior(pairs: DataFrame) -> DataFrame:
    """Return the beta-binomial fit as one row. Estimates are null unless both call outcomes occur.

    The likelihood depends only on the frequency of each count. N calls yield fewer than sqrt(2N)
    distinct counts, so Spark reduces even a trillion calls to three histograms that fit in memory.
    """
    frequencies = (
        pairs.selectExpr(
            "answered_phone AS answered",
            "attempts_phone - answered_phone AS unanswered",
            "attempts_phone AS attempts",
        )
        .unpivot([], list(_TERMS), "term", "value")
        .groupBy("term", "value")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("value")
    )
    histograms = {
        term: frequencies.loc[frequencies["term"] == term, ["value", "count"]]
        .to_numpy(float)
        .T
        for term in _TERMS
    }
    estimates = (None,) * 4
    if histograms["answered"][0].any() and histograms["unanswered"][0].any():
        estimates = _maximize_likelihood(histograms)
    return create_small_df(
        pairs.sparkSession,
        [(int(histograms["attempts"][1].sum()), *estimates)],
        "pairs bigint, alpha double, beta double, prior_mean double, log_likelihood double",
    )


def _maximize_likelihood(
    histograms: dict[str, np.ndarray],
) -> tuple[float, float, float, float]:
    def objective(log_params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss = 0.0
        gradient = np.zeros(2)
        hessian = np.zeros((2, 2))
        # Bound the parameters: without overdispersion, the estimates diverge to infinity.
        if np.abs(log_params).max() > 14:
            return math.inf, gradient, hessian
        for term, (sign, mask) in _TERMS.items():
            values, pair_counts = histograms[term]
            params = np.exp(log_params) * mask
            shape = np.array([params.sum()])
            term_loss, first_deriv, second_deriv = (
                -sign * (_log_gamma(values + shape) - _log_gamma(shape)) @ pair_counts
            )
            loss += term_loss
            gradient += first_deriv * params
            hessian += second_deriv * np.outer(params, params) + first_deriv * np.diag(
                params
            )
        return loss, gradient, hessian

    call_counts = np.array(
        [np.dot(*histograms[term]) for term in ("answered", "unanswered")]
    )
    initial_guesses = [
        np.log(strength * call_counts / call_counts.sum())
        for strength in np.logspace(-2, 4, 13)
    ]
    log_params = minimize(
        objective, min(initial_guesses, key=lambda guess: objective(guess)[0])
    )
    alpha, beta = np.exp(log_params).tolist()
    return alpha, beta, alpha / (alpha + beta), -float(objective(log_params)[0])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Return log-gamma and its first two derivatives (digamma and trigamma) as three rows.

    The derivatives use their asymptotic series at x + 20, shifted back to x by recurrence.
    """
    reciprocals = 1 / (x + np.arange(20)[:, None])
    r = 1 / (x + 20)
    digamma = (
        -np.log(r)
        - r / 2
        - r**2 / 12
        + r**4 / 120
        - r**6 / 252
        - reciprocals.sum(axis=0)
    )
    trigamma = (
        r + r**2 / 2 + r**3 / 6 - r**5 / 30 + r**7 / 42 + (reciprocals**2).sum(axis=0)
    )
    return np.array([np.vectorize(math.lgamma)(x), digamma, trigamma])
