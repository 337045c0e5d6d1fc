"""Tweedie loss with a log link.

At margin `m`, the log of its prediction, a row's loss has two *terms*: `w * y * exp((1 - p) * m)`
and `w * exp((2 - p) * m)`. Their sums over a group of rows give the group's loss, gradient and
Hessian (Yang, Qian and Zou 2018). Term arrays store the two terms along their first axis.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TweedieLoss:
    """Tweedie loss with variance `power` and an L2 `penalty` on each Newton step."""

    power: float
    penalty: float

    def scaling(self, margin: np.ndarray) -> np.ndarray:
        """Return the factors by which adding `margin` scales the two loss terms."""
        return np.exp(np.multiply.outer([1 - self.power, 2 - self.power], margin))

    def terms(
        self, label: np.ndarray, weight: np.ndarray, margin: np.ndarray
    ) -> np.ndarray:
        """Compute the two loss terms for each row."""
        terms = self.scaling(margin)
        terms[0] *= np.multiply(weight, label, dtype=float)
        terms[1] *= weight
        return terms

    def value(self, terms: np.ndarray) -> float:
        """Compute the total loss from the given terms."""
        return float(
            terms[0].sum() / (self.power - 1) + terms[1].sum() / (2 - self.power)
        )

    def least_value(self, label: np.ndarray, weight: np.ndarray) -> float:
        """Compute the saturated model's total loss. Deviance is twice the excess over this value."""
        return (
            weight @ label ** (2 - self.power) / ((self.power - 1) * (2 - self.power))
        )

    def newton_step(self, terms: np.ndarray) -> np.ndarray:
        """Compute the regularised Newton step for each group."""
        hessian = (self.power - 1) * terms[0] + (2 - self.power) * terms[1]
        return (terms[0] - terms[1]) / (hessian + self.penalty)

    def gain(self, terms: np.ndarray) -> np.ndarray:
        """Compute the loss reduction from the Newton step, up to a constant factor."""
        return (terms[0] - terms[1]) * self.newton_step(terms)
