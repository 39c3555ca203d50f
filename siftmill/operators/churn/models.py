"""The three model families, and a fitted model that can score, explain itself, be saved and be loaded."""

import math
from dataclasses import asdict, dataclass, replace
from itertools import product

import numpy as np
from py4j.java_collections import JavaArray
from pyspark import SparkContext
from pyspark.ml import Estimator, Model
from pyspark.ml import classification as mllib
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftmill.functions.columns import typed_literal, evaluate_once
from siftmill.operators.churn import logistic
from siftmill.operators.churn.customers import NUMERIC_FEATURES
from siftmill.operators.churn.encoding import FeatureEncoder
from siftmill.operators.churn.tree_walk import boosted_probability, forest_probability
from siftmill.runtime import create_local_df
from siftmill.sources.checksums import verify_folder, write_manifest
from siftmill.sources.files import read_json, write_json

FOREST, BOOSTED, LOGISTIC = FAMILIES = (
    "random_forest",
    "boosted_trees",
    "logistic_regression",
)

DEFAULT_PARAMS = {
    FOREST: {"trees": 100, "max_depth": 10, "min_split": 2, "min_leaf": 1},
    BOOSTED: {
        "trees": 100,
        "max_depth": 6,
        "learning_rate": 0.1,
        "row_share": 1.0,
        "feature_share": 1.0,
    },
    LOGISTIC: {"c": 1.0, "penalty": "l2"},
}
# The values that a full search tries, the last changing fastest. A depth of None is unlimited.
FULL_PARAM_GRIDS = {
    FOREST: {
        "max_depth": (10, 20, None),
        "min_leaf": (1, 2, 4),
        "min_split": (2, 5, 10),
        "trees": (100, 200, 300),
    },
    BOOSTED: {
        "feature_share": (0.8, 1.0),
        "learning_rate": (0.01, 0.1, 0.3),
        "max_depth": (3, 6, 10),
        "trees": (100, 200),
        "row_share": (0.8, 1.0),
    },
    LOGISTIC: {"c": (0.01, 0.1, 1.0, 10.0, 100.0), "penalty": ("l1", "l2")},
}
MLLIB_MAX_DEPTH = 30
TREE_MODELS = {
    FOREST: mllib.RandomForestClassificationModel,
    BOOSTED: mllib.GBTClassificationModel,
}


def build_param_grid(
    family: str, choices: dict[str, tuple] | None = None
) -> list[dict]:
    """Every combination of ``choices``, with the family's defaults for whatever they leave open."""
    if family not in FAMILIES:
        raise ValueError(
            f"Unknown model type {family!r}; choose from {list(FAMILIES)}."
        )
    choices, defaults = choices or {}, DEFAULT_PARAMS[family]
    if unknown := choices.keys() - defaults.keys():
        raise ValueError(
            f"{family} has no settings {sorted(unknown)}; it has {list(defaults)}."
        )
    return [
        defaults | dict(zip(choices, values, strict=True))
        for values in product(*choices.values())
    ]


def to_mllib_params(family: str, settings: dict) -> dict:
    """What MLlib is given for a setting. Settings that agree in this give the same model.

    MLlib bounds a node's children and not the node, so min_split is kept by asking half of it of each child.
    """
    if settings.get("max_depth", 0) is None:
        settings = settings | {"max_depth": MLLIB_MAX_DEPTH}
    if family != FOREST:
        return settings
    return settings | {
        "min_split": 2,
        "min_leaf": max(settings["min_leaf"], math.ceil(settings["min_split"] / 2)),
    }


def build_estimator(family: str, settings: dict, seed: int, rows: int) -> Estimator:
    """The MLlib estimator for a setting ``as_fitted`` and a number of training rows."""
    if family == FOREST:
        return mllib.RandomForestClassifier(
            numTrees=settings["trees"],
            maxDepth=settings["max_depth"],
            minInstancesPerNode=settings["min_leaf"],
            cacheNodeIds=True,
            seed=seed,
        )
    if family == BOOSTED:
        return mllib.GBTClassifier(
            maxIter=settings["trees"],
            maxDepth=settings["max_depth"],
            stepSize=settings["learning_rate"],
            subsamplingRate=settings["row_share"],
            featureSubsetStrategy=str(float(settings["feature_share"])),
            seed=seed,
        )
    return mllib.LogisticRegression(
        regParam=1 / (settings["c"] * rows),
        elasticNetParam=float(settings["penalty"] == "l1"),
        standardization=False,
        maxIter=logistic.MAX_ITERATIONS,
        tol=1e-10,
    )


def with_vectors(encoded: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Add ``features``, the encoded row as the sparse vector that MLlib reads."""
    inputs = {
        f"_number{slot}": F.col("numbers")[slot].alias(f"_number{slot}")
        for slot in range(len(NUMERIC_FEATURES))
    }
    indexed = {}
    for index, (known, first) in enumerate(
        zip(encoder.vocabularies, encoder.first_slots, strict=True)
    ):
        if size := len(known["levels"]):
            # Unseen values take one more category, which the one-hot encoder drops.
            slot = F.col("slots")[index]
            nominal = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            level = F.when(slot >= 0, slot - first).otherwise(size)
            indexed[f"_level{index}"] = level.alias(f"_level{index}", metadata=nominal)
    one_hot = [f"{name}_vector" for name in indexed]
    rows = encoded.select("*", *inputs.values(), *indexed.values())
    if indexed:
        rows = (
            OneHotEncoder(inputCols=list(indexed), outputCols=one_hot)
            .fit(rows)
            .transform(rows)
        )
    assembler = VectorAssembler(inputCols=[*inputs, *one_hot], outputCol="features")
    return assembler.transform(rows).select(*encoded.columns, "features")


@dataclass(frozen=True)
class ChurnModel:
    """A fitted transform with its predictor: logistic weights or an MLlib tree ensemble.

    Fitting may leave ``probability``, a quicker way from an encoded row to the predictor's score.
    A model that was saved with one gets it back when it is loaded.
    """

    family: str
    settings: dict
    encoder: FeatureEncoder
    predictor: np.ndarray | Model
    probability: Column | None = None

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Add ``probability`` to rows that this model's encoder has encoded."""
        if self.probability is not None:
            return encoded.withColumn("probability", self.probability)
        if self.family == LOGISTIC:
            weights = typed_literal(self.predictor.tolist(), "array<double>")
            return encoded.withColumn(
                "probability", evaluate_once(logistic.probability(weights))
            )
        scored = self.predictor.transform(with_vectors(encoded, self.encoder))
        return scored.select(
            *encoded.columns,
            evaluate_once(vector_to_array("probability")[1]).alias("probability"),
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``probability``, the chance of churn, to prepared rows."""
        return self.score_encoded(self.encoder.encode(customers)).drop(
            "numbers", "slots"
        )

    def first_trees(self, count: int) -> "ChurnModel":
        """The smaller ensemble that is made of this one's first trees."""
        whole = self.predictor._java_obj
        java = SparkContext.getOrCreate()._jvm
        kind = TREE_MODELS[self.family]

        def first(items: JavaArray) -> JavaArray:
            head = java.java.lang.reflect.Array.newInstance(
                items.getClass().getComponentType(), count
            )
            java.java.lang.System.arraycopy(items, 0, head, 0, count)
            return head

        shape = (
            (whole.numFeatures(), 2)
            if self.family == FOREST
            else (first(whole.treeWeights()), whole.numFeatures())
        )
        build = getattr(java.org.apache.spark.ml.classification, kind.__name__)
        smaller = build(whole.uid(), first(whole.trees()), *shape)
        return replace(
            self,
            settings=self.settings | {"trees": count},
            predictor=kind(smaller),
            probability=None,
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Every slot ranked by its absolute weight or, for trees, its share of the decrease in impurity."""
        is_linear = self.family == LOGISTIC
        values = (
            np.abs(self.predictor[:-1])
            if is_linear
            else self.predictor.featureImportances.toArray()
        )
        named = zip(self.encoder.slot_names, values.tolist(), strict=True)
        ranked = sorted(named, key=lambda pair: (-pair[1], pair[0]))
        records = [
            {
                "model_type": self.family,
                "feature": feature,
                "importance": importance,
                "rank": rank,
            }
            for rank, (feature, importance) in enumerate(ranked, 1)
        ]
        return create_local_df(
            spark,
            records,
            "model_type string, feature string, importance double, rank int",
        )

    def save(self, spark: SparkSession, folder: str) -> str:
        """Write the model to a new folder, with a manifest beside it. Returns its checksum."""
        record = {
            "family": self.family,
            "settings": self.settings,
            "encoder": asdict(self.encoder),
        }
        if self.family == LOGISTIC:
            record["weights"] = self.predictor.tolist()
        else:
            record["scores_in_batches"] = self.probability is not None
            self.predictor.save(f"{folder}/trees")
        write_json(spark, f"{folder}/model.json", record)
        return write_manifest(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ChurnModel":
        """Read a saved model, after checking it against its manifest."""
        verify_folder(spark, folder)
        record = read_json(spark, f"{folder}/model.json")
        family = record["family"]
        encoder = FeatureEncoder(**record["encoder"])
        probability = None
        predictor = (
            np.array(record["weights"])
            if family == LOGISTIC
            else TREE_MODELS[family].load(f"{folder}/trees")
        )
        if record.get("scores_in_batches"):
            nodes = spark.read.parquet(f"{folder}/trees/data").toArrow()
            if family == BOOSTED:
                probability = boosted_probability(
                    spark, nodes, encoder, predictor.treeWeights
                )
            else:
                probability = forest_probability(spark, nodes, encoder)
        return cls(family, record["settings"], encoder, predictor, probability)
