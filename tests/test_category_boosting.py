"""Boosted trees on category codes against MLlib's on the one-hot vectors."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from epiflow.operators import category_boosting
from epiflow.operators import features as FE
from epiflow.plans.models import boosted_trees
from epiflow.session import run_dir


def test_same_probabilities_as_mllib_and_after_reloading(spark):
    # Made up: labels follow from type, place and hour; some types are null.
    rows = spark.range(3000, numPartitions=3).select(
        F.expr("CASE WHEN id % 11 > 0 THEN concat('t', pmod(hash(id, 1), 5)) END").alias("EventType"),
        F.expr("concat('place ', pmod(hash(id, 2), 40))").alias("Location"),
        F.expr("concat('s', pmod(hash(id, 3), 3))").alias("Severity"), F.lit("Mon").alias("Day_of_Week"),
        F.expr("concat('2023-0', 1 + pmod(hash(id, 4), 9))").alias("Year_Month"),
        F.expr("pmod(hash(id, 5), 24)").alias("Hour_of_Day"))
    rows = rows.withColumn("label", F.expr(
        "double(coalesce(EventType, 't1') = 't1' AND Hour_of_Day > 9 OR Location < 'place 13' AND Severity = 's2')")).cache()
    encoders = FE.feature_pipeline().fit(rows)
    coded = encoders.transform(rows)
    ours = boosted_trees().fit(coded)
    theirs = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32).fit(coded)
    assert ours.numFeatures == theirs.numFeatures
    p = vector_to_array("probability")[1].alias("p")
    pairs = list(zip(*(model.transform(coded).select(p, "prediction").collect() for model in (ours, theirs))))
    # Splits that are equally good may be chosen differently.
    assert sum(abs(a.p - b.p) for a, b in pairs) < 0.01 * len(pairs)
    assert sum(a.prediction != b.prediction for a, b in pairs) < 0.01 * len(pairs)

    path = run_dir(spark, "test_category_boosting")
    PipelineModel([*encoders.stages, ours]).save(path)
    again = PipelineModel.load(path).transform(rows).select("probability", "prediction").collect()
    assert again == ours.transform(coded).select("probability", "prediction").collect()


def test_fits_on_many_rows_start_few_tasks(spark):
    assert FE.spread_for_training(spark.range(2_000_000), "id").rdd.getNumPartitions() == 64


def test_one_task_and_many_grow_the_same_trees(spark, monkeypatch):
    rows = spark.range(4000, numPartitions=5).selectExpr(
        "pmod(hash(id, 1), 9) a", "pmod(hash(id, 2), 30) b", "pmod(hash(id, 3), 24) hour",
        "int(pmod(hash(id, 1), 9) = 2 AND pmod(hash(id, 3), 24) > 9 OR pmod(hash(id, 4), 20) = 0) label")

    def grown():
        trees = category_boosting.fitted_trees(rows, ["a", "b", "hour"], [None, None, list(range(23))], [10, 31, 24],
                                               "label", rounds=6, depth=4, rate=0.1)
        return [[part.tolist() for part in vars(tree).values()] for tree in trees]

    together = grown()
    monkeypatch.setattr(category_boosting, "TASK_ROWS", 100)
    monkeypatch.setattr(category_boosting, "BLOCK_ROWS", 70)
    assert grown() == together
