"""Multiple-instance logistic regression: a bag is positive if any of its instances is.

An instance with logit z is positive with probability sigmoid(z), so a bag is negative with probability
exp(-sum(softplus(z))). That sum is the bag's hazard. Labels exist only at the bag level.
"""

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.25
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.95
# Under the prior, an instance with no features is almost certainly negative.
_PRIOR_BIAS, _PRIOR_PRECISION = -10.0, 0.05
# A tighter prior keeps a context that is nearly constant across bags from absorbing the bias.
_CONTEXT_PRECISION = 1.0


class Bags(NamedTuple):
    """Labelled bags in sparse form. Featureless instances are identical, so only their count is stored.

    Per bag: `labels`, `plain` (the featureless count) and `context` (a value shared by its instances).
    Per instance with features: `bag_of`. Per (instance, feature) pair: `instances` and `features`.
    """

    labels: np.ndarray
    plain: np.ndarray
    context: np.ndarray
    bag_of: np.ndarray
    instances: np.ndarray
    features: np.ndarray


def hazard(logits: np.ndarray) -> np.ndarray:
    """Return -log P(instance is negative), the softplus of the logit. Hazards are additive within a bag."""
    return np.logaddexp(0, logits)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards to positive-class probabilities."""
    return -np.expm1(-hazards)


def fit_noisy_or(bags: Bags, variances: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Return MAP estimates of the feature weights, context weight and bias. Weights are non-negative.

    Each feature weight has a zero-mean normal prior with the given variance. Uses projected Adam.
    """
    prior_means = np.append(np.zeros(len(variances) + 1), _PRIOR_BIAS)
    precisions = np.append(1 / variances, [_CONTEXT_PRECISION, _PRIOR_PRECISION])
    parameters = prior_means.copy()
    first_moment = np.zeros_like(prior_means)
    second_moment = np.zeros_like(prior_means)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = loss_gradient(bags, parameters) + precisions * (
            parameters - prior_means
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-9
        parameters -= (
            _LEARNING_RATE
            * min(1.0, 4 * (1 - step / _TRAINING_STEPS))
            * first_moment
            / gradient_rms
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-2], *parameters[-2:].tolist()


def loss_gradient(bags: Bags, parameters: np.ndarray) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the feature weights, context weight and bias."""
    base = parameters[-1] + parameters[-2] * bags.context
    feature_logits = np.bincount(
        bags.instances, parameters[bags.features], len(bags.bag_of)
    )
    hazards = hazard(base[bags.bag_of] + feature_logits)
    total = bags.plain * hazard(base) + np.bincount(bags.bag_of, hazards, len(base))
    d_total = np.where(bags.labels, 1 - 1 / hazard_to_probability(total + 1e-12), 1.0)
    d_logit = d_total[bags.bag_of] * hazard_to_probability(hazards)
    d_base = d_total * bags.plain * hazard_to_probability(hazard(base)) + np.bincount(
        bags.bag_of, d_logit, len(base)
    )
    d_weights = np.bincount(bags.features, d_logit[bags.instances], len(parameters) - 2)
    return np.append(d_weights, [(d_base * bags.context).sum(), d_base.sum()])
