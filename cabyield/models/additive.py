"""Additive regression on categorical features: a global mean plus one effect per term.

Terms are fitted sequentially, each to the residuals of the previous ones. An effect is shrunk
towards zero when its category has few rows, and is zero for a null or unseen category.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.operators.joins import (
    broadcast_if_small_on_disk,
    broadcast_if_within_limit,
)
from cabyield.session import checkpoint
from cabyield.sources.schemas import BIGINT, DOUBLE, STRING, columns
from cabyield.sources.tables import Table, values
from cabyield.sources.warehouse import Warehouse

_OVERALL = "overall"


class ModelNotTrainedError(LookupError):
    """Raised when predicting with a model that has not been trained and saved to the warehouse."""


class Term(NamedTuple):
    """A model term: the integer columns that define a category, and the row count at which shrinkage is 50%."""

    keys: tuple[str, ...]
    prior_rows: float

    @property
    def name(self) -> str:
        """The label that identifies this term's rows in the model table."""
        return " x ".join(self.keys)


@dataclass(frozen=True)
class AdditiveModel:
    """An additive model specification. The fitted effects are stored in a regular warehouse table."""

    name: str
    terms: tuple[Term, ...]

    @property
    def keys(self) -> list[str]:
        """The distinct key columns across all terms."""
        return list(dict.fromkeys(key for term in self.terms for key in term.keys))

    def effects(self, warehouse: Warehouse) -> Table:
        """Return the model table: one row per term and category, plus one for the global mean."""
        schema = columns(term=STRING, **dict.fromkeys(self.keys, BIGINT), effect=DOUBLE)
        return warehouse.whole_table(f"models/{self.name}", schema)

    def train(self, warehouse: Warehouse, df: DataFrame, target: Column) -> None:
        """Fit the model to ``target`` and save it to the warehouse.

        The input is pre-aggregated by all key columns, so fitting runs on groups instead of individual trips.
        """
        grouped = checkpoint(
            df.groupBy(*self.keys).agg(
                F.count(target).alias("rows"), F.sum(target).alias("total")
            )
        )
        ((mean,),) = grouped.selectExpr(
            "coalesce(sum(total) / nullif(sum(rows), 0), 0D)"
        ).collect()
        table = self.effects(warehouse)
        model_df = values(
            warehouse.spark,
            [(_OVERALL, *(None for _ in self.keys), mean)],
            table.schema,
        )
        grouped = grouped.withColumn("prediction", F.lit(mean))
        for term in self.terms:
            effect = F.expr(
                f"sum(total - rows * prediction) / (sum(rows) + {term.prior_rows}) AS effect"
            )
            effects = checkpoint(
                grouped.dropna(subset=list(term.keys)).groupBy(*term.keys).agg(effect)
            )
            grouped = _add_effect(
                grouped, broadcast_if_within_limit(effects, effects.count()), term
            )
            model_df = model_df.unionByName(
                effects.withColumn("term", F.lit(term.name)), allowMissingColumns=True
            )
        table.overwrite(model_df.to(table.schema).hint("rebalance"))

    def predict(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Score ``df`` with the saved model, adding a ``prediction`` column."""
        effects = self.effects(warehouse).read()
        intercept_row = effects.filter(F.col("term") == _OVERALL).first()
        if intercept_row is None:
            raise ModelNotTrainedError(
                f"the warehouse holds no trained model named {self.name}"
            )
        scored = df.withColumn("prediction", F.lit(intercept_row.effect))
        for term in self.terms:
            scored = _add_effect(
                scored,
                broadcast_if_small_on_disk(effects.filter(F.col("term") == term.name)),
                term,
            )
        return scored


def _add_effect(df: DataFrame, effects: DataFrame, term: Term) -> DataFrame:
    joined = df.join(effects.select(*term.keys, "effect"), list(term.keys), "left")
    return joined.withColumn(
        "prediction", F.expr("prediction + coalesce(effect, 0)")
    ).drop("effect")
