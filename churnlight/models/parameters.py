"""Model hyperparameters and parameter grid expansion."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from itertools import product

from churnlight.errors import ConfigError
from churnlight.models.classifiers import LINEAR, TREES

MIN_VALUES = {
    "n_estimators": 1,
    "max_depth": 1,
    "reg_lambda": 0,
    "min_leaf_rows": 1,
    "min_split_gain": 0,
    "max_bins": 2,
}


@dataclass(frozen=True)
class Parameters:
    """Hyperparameters for ``n_estimators`` boosting rounds with step size ``learning_rate``.

    ``reg_lambda`` is the L2 penalty on linear weights; Spark's tree learner does not regularize
    leaves. The remaining parameters apply to trees. ``subsample`` is the fraction of rows sampled
    per tree, and ``column_share`` the fraction of columns sampled per split. A split needs a gain
    of at least ``min_split_gain`` and at least ``min_leaf_rows`` sampled rows in each child. A
    model discretizes each column into at most ``max_bins`` bins.
    """

    booster: str = TREES
    learning_rate: float = 0.1
    n_estimators: int = 60
    max_depth: int = 2
    subsample: float = 0.75
    reg_lambda: float = 3.0
    seed: int = 1337
    min_leaf_rows: int = 1
    min_split_gain: float = 0.0
    column_share: float = 1.0
    max_bins: int = 64

    def __post_init__(self):
        if self.booster not in (TREES, LINEAR):
            raise ConfigError(
                f"The booster must be {TREES!r} or {LINEAR!r}: {self.booster!r}"
            )
        for name in ("learning_rate", "subsample", "column_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ConfigError(f"{name} must be above 0 and at most 1")
        for name, minimum in MIN_VALUES.items():
            if getattr(self, name) < minimum:
                raise ConfigError(f"{name} must be at least {minimum}")

    @property
    def course(self) -> Parameters:
        """A grouping key for parameter sets whose models are checkpoints of one training run."""
        if self.booster == LINEAR:
            return Parameters(LINEAR, self.learning_rate, 1, reg_lambda=self.reg_lambda)
        return replace(self, n_estimators=1, reg_lambda=0.0)


def expand_grid(grid: Mapping[str, object]) -> list[Parameters]:
    """Return every combination of the list-valued settings, in ``Parameters`` field order."""
    names = [field.name for field in fields(Parameters) if field.name in grid]
    if unknown := set(grid) - set(names):
        raise ConfigError(f"Unknown model parameters: {', '.join(sorted(unknown))}")
    settings = [grid[name] for name in names]
    choices = [
        value if isinstance(value, list | tuple) else [value] for value in settings
    ]
    if not all(choices):
        raise ConfigError("A model parameter must not be an empty list")
    candidates = [
        Parameters(**dict(zip(names, values))) for values in product(*choices)
    ]
    if len({params.reg_lambda for params in candidates if params.booster == TREES}) > 1:
        warnings.warn(
            "Trees ignore reg_lambda, so its values give equal candidates", stacklevel=2
        )
    return candidates
