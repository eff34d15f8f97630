"""Fitted tree ensemble and linear classifiers, scored as SQL expressions without Python UDFs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlight.functions.expressions import double_sql, isolate_codegen
from churnlight.functions.target import probability
from churnlight.models.encoding import Encoding

TREES, LINEAR = "trees", "linear"
TERMS_PER_SUM = 64


def sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum, grouping terms in parentheses to limit the expression tree's depth."""
    while len(terms) > TERMS_PER_SUM:
        starts = range(0, len(terms), TERMS_PER_SUM)
        terms = [sum_sql(terms[start : start + TERMS_PER_SUM]) for start in starts]
    return f"({' + '.join(terms) or '0D'})"


@dataclass(frozen=True)
class Classifier(ABC):
    """Base class for a fitted model and the feature encoding it was trained with."""

    booster: ClassVar[str]
    encoding: Encoding

    @abstractmethod
    def terms(self) -> list[str]:
        """Return the margin's additive terms as SQL expressions over the slot columns."""

    @abstractmethod
    def used_columns(self) -> list[int]:
        """Return the indices of the encoded columns that can affect a prediction."""

    def margin(self) -> Column:
        """Return the predicted log odds. Requires the encoding's slot columns."""
        return isolate_codegen(F.expr(sum_sql(self.terms())))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` and ``probability`` to a batch or streaming DataFrame of raw features."""
        return (
            self.encoding.with_slots(df)
            .withColumn("margin", self.margin())
            .withColumn("probability", probability(F.col("margin")))
            .drop(*self.encoding.slots.values())
        )


class Leaf(NamedTuple):
    """Leaf node that adds ``value`` to the margin. ``cover`` is its total training weight."""

    value: float
    cover: float


class Split(NamedTuple):
    """Routes a row to ``yes`` if its encoded ``column`` is strictly less than ``threshold``."""

    column: int
    threshold: float
    yes: Leaf | Split
    no: Leaf | Split
    cover: float


def iter_splits(node: Leaf | Split) -> Iterator[Split]:
    """Yield all splits in the subtree rooted at ``node``."""
    if isinstance(node, Split):
        yield node
        yield from iter_splits(node.yes)
        yield from iter_splits(node.no)


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """Boosted tree ensemble. A row's margin is the sum of its leaf values across all trees."""

    booster: ClassVar[str] = TREES
    trees: tuple[Leaf | Split, ...]

    def splits(self) -> list[Split]:
        return [split for tree in self.trees for split in iter_splits(tree)]

    def used_columns(self) -> list[int]:
        return sorted({split.column for split in self.splits()})

    def smallest_leaf(self) -> float | None:
        """Return the minimum cover of any non-root leaf, or None if there are no splits."""
        children = [child for split in self.splits() for child in (split.yes, split.no)]
        return min(
            (child.cover for child in children if isinstance(child, Leaf)), default=None
        )

    def most_thresholds(self) -> int:
        """Return the maximum number of distinct split thresholds for any column."""
        split_points = {(split.column, split.threshold) for split in self.splits()}
        return max(Counter(column for column, _ in split_points).values(), default=0)

    def first(self, n_trees: int) -> TreeEnsemble:
        """Return the ensemble truncated to the first ``n_trees`` boosting rounds."""
        return TreeEnsemble(self.encoding, self.trees[:n_trees])

    def terms(self) -> list[str]:
        return [self._node_sql(tree) for tree in self.trees]

    def _node_sql(self, node: Leaf | Split) -> str:
        if isinstance(node, Leaf):
            return double_sql(node.value)
        condition = (
            f"{self.encoding.value_sql(node.column)} < {double_sql(node.threshold)}"
        )
        return f"if({condition}, {self._node_sql(node.yes)}, {self._node_sql(node.no)})"


@dataclass(frozen=True)
class LinearModel(Classifier):
    """Linear classifier whose margin is the intercept plus a weighted sum of encoded columns."""

    booster: ClassVar[str] = LINEAR
    weights: tuple[float, ...]
    intercept: float = 0.0

    def used_columns(self) -> list[int]:
        return list(range(len(self.weights)))

    def terms(self) -> list[str]:
        return [double_sql(self.intercept), *map(self.feature_sql, self.encoding.slots)]

    def feature_sql(self, name: str) -> str:
        """Build the SQL expression for a raw feature's margin term."""
        slot = self.encoding.slots[name]
        column_indices = self.encoding.columns_of[name]
        weights = ", ".join(
            map(double_sql, self.weights[column_indices[0] : column_indices[-1] + 1])
        )
        if name in self.encoding.features.numeric:
            return f"{weights} * {slot}"
        return f"coalesce(get(array({weights}), {slot} - {column_indices[0]}), 0D)"
