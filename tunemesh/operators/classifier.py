"""k-nearest-neighbour classification of vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tunemesh.operators.joins import skew_aware_join
from tunemesh.operators.ranking import first_per_key
from tunemesh.operators.vector_search import VectorIndex
from tunemesh.sources.stored import load_model


@dataclass(frozen=True)
class NeighborClassifier:
    """A k-NN classifier that weights each neighbour's vote by its inverse squared distance.

    A label may cover several disjoint regions of the vector space, such as a genre with dissimilar subgenres.
    """

    index: VectorIndex
    k: int

    @classmethod
    def fit(cls, examples: DataFrame, k: int) -> "NeighborClassifier":
        """Fit the classifier on rows with a unique `id`, a `label` and a `vector`."""
        return cls(VectorIndex.build(examples, depth=k), k)

    def save(self, path: str) -> None:
        self.index.save(path, voters=self.k)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighborClassifier":
        return cls(
            VectorIndex.load(spark, path), load_model(spark, path).settings["voters"]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted` to rows with a unique `id` and a `vector`. It is null if the training set was empty."""
        neighbors = self.index.nearest(
            df.selectExpr("id AS query_id", "vector"), self.k
        )
        labeled = skew_aware_join(
            neighbors, self.index.points.select("id", "label"), ["id"]
        ).repartition("query_id")
        votes = labeled.groupBy("query_id", "label").agg(
            expr("sum(1 / (cost * cost + 1e-12)) AS votes")
        )
        predictions = first_per_key(votes, ["query_id"], [desc("votes"), "label"])
        return df.join(
            predictions.selectExpr("query_id AS id", "label AS predicted"), "id", "left"
        )
