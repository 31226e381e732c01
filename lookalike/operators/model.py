"""The look-alike model: a feature encoder and a forest fitted on its output."""

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators.encoding import EncoderModel
from lookalike.operators.forest import ForestModel
from lookalike.operators.selection import is_complete


class LookalikeModel(Model):
    """Scores raw attribute rows without a shuffle. Rows with a missing measure get a null score."""

    def __init__(self, encoder: EncoderModel, forest: ForestModel) -> None:
        super().__init__()
        if encoder.feature_names != forest.feature_names:
            raise ValueError(
                "the forest was fitted to other features than the encoder gives"
            )
        self.encoder = encoder
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = F.when(
            is_complete(dataset, self.encoder.measure_columns), F.col("features")
        )
        return self.forest.transform(
            self.encoder.transform(dataset).withColumn("features", features)
        )

    @property
    def attributes(self) -> list[str]:
        """The distinct source columns of the features, in feature order."""
        return list(dict.fromkeys(feature.column for feature in self.encoder.features))

    def attribute_effects(self) -> Column:
        """Return how much the splits on each of ``attributes`` contribute to an encoded row's mean path length."""
        return self.forest.path_effects(
            [self.attributes.index(feature.column) for feature in self.encoder.features]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoder.save(spark, f"{folder}/encoder.json")
        self.forest.save(spark, f"{folder}/forest")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LookalikeModel":
        """Load a saved model, raising an error if the encoder or forest is missing or their features differ."""
        return cls(
            EncoderModel.load(spark, f"{folder}/encoder.json"),
            ForestModel.load(spark, f"{folder}/forest"),
        )
