"""Configuration for an oversampling run."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

# Oversample only while the ratio of minority rows to other rows is below this threshold.
IMBALANCE_THRESHOLD = 0.3

CHOICES = {
    "sizing": ("exact", "ceil", "inclusive"),
    "interpolation": ("independent", "cumulative"),
    "neighbor_draw": ("per_row", "per_seed"),
}


@dataclass(frozen=True)
class Recipe:
    """Oversampling parameters for a dataset with P minority rows and N other rows.

    Attributes:
        k: number of nearest neighbours to sample from, or the column that holds it per group.
        fraction: probability of sampling a point as a seed, the base point for synthetic rows.
        threshold: rows are added only if P < threshold * N.
        sizing: ``exact`` distributes N - P rows across the seeds. ``ceil`` generates
            ceil((N - P) / P) rows per seed (the creation factor), and ``inclusive`` one more.
        interpolation: ``independent`` samples each row uniformly between seed and neighbour.
            ``cumulative`` interpolates from the seed's previous row, converging on the neighbour.
        neighbor_draw: whether a neighbour is sampled for every row or once per seed.
        stretch: approximation factor for the neighbour search. Above 1, neighbours may be up to
            that many times as far away as the exact ones.
        seed: random seed for all sampling.
    """

    k: int | str = 3
    fraction: float = 1.0
    threshold: float = IMBALANCE_THRESHOLD
    sizing: str = "exact"
    interpolation: str = "independent"
    neighbor_draw: str = "per_row"
    stretch: float = 1.0
    seed: int = 1

    def __post_init__(self) -> None:
        if not isinstance(self.k, str) and (self.k < 1 or self.k != int(self.k)):
            raise ValueError(
                f"the neighbour count must be a whole number from 1, not {self.k}"
            )
        if not 0 <= self.fraction <= 1:
            raise ValueError(
                f"the seed fraction must lie from 0 to 1, not {self.fraction}"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if not 1 <= self.stretch < math.inf:
            raise ValueError(f"the stretch must be at least 1, not {self.stretch}")
        for name, allowed in CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        if self.interpolation == "cumulative" and self.neighbor_draw != "per_seed":
            raise ValueError("cumulative interpolation needs one neighbour per seed")

    def but(self, **overrides: object) -> Recipe:
        """Return a copy of this recipe with the given fields overridden."""
        return replace(self, **overrides)


# Balances the two classes exactly, sampling a neighbour for each synthetic row.
BALANCED = Recipe()

# Generates ceil((N - P) / P) rows per seed, sampled uniformly between it and one neighbour.
EVEN = Recipe(sizing="ceil", neighbor_draw="per_seed")

# Generates ceil((N - P) / P) + 1 rows per seed, interpolated cumulatively towards one neighbour.
CONVERGING = Recipe(
    sizing="inclusive", interpolation="cumulative", neighbor_draw="per_seed"
)
