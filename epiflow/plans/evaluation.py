"""How the anomaly model would do: by alert threshold, and on months it has not seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.operators import features as FE
from epiflow.operators import metrics as MET
from epiflow.plans.messages import training_rows_from_events
from epiflow.plans.model_store import ModelStore
from epiflow.plans.models import boosted_trees, latest_model, model_rows, probability_of_one, split_rows
from epiflow.schema import MODEL_CATEGORICAL, MODEL_NUMERIC
from epiflow.session import run_dir, use_utc
from epiflow.sources import messages as M
from epiflow.sources.tables import read_table


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Alerts, hits and their metrics at each threshold of 0 to 100 per cent.

    ``scored`` has ``label`` and ``probability``. Each row counts once, at the
    highest threshold that it reaches; sums over the 101 counts give the rest.
    """
    near = F.floor(F.col("probability") * 100)  # may be one off, as hundredths are not exact
    reached = (F.when(F.col("probability") < near / 100, near - 1)
               .when(F.col("probability") >= (near + 1) / 100, near + 1).otherwise(near))
    counts = scored.groupBy(reached.cast("int").alias("threshold_pct")).agg(
        F.count("*").alias("_n"), F.count_if(F.col("label") == 1).alias("_hits"))
    steps = scored.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold_pct"))
    above = Window.orderBy(F.desc("threshold_pct"))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = (steps.join(counts, "threshold_pct", "left").na.fill(0)
              .withColumn("alerts", F.sum("_n").over(above)).withColumn("tp", F.sum("_hits").over(above))
              .withColumn("n", F.sum("_n").over(every)).withColumn("fn", F.sum("_hits").over(every) - F.col("tp"))
              .withColumn("fp", F.col("alerts") - F.col("tp"))
              .withColumn("tn", F.col("n") - F.col("alerts") - F.col("fn")))
    return MET.with_binary_metrics(summed).select(
        "threshold_pct", "alerts", F.col("tp").alias("hits"), "precision", "recall", "f1")


def alert_threshold_curve(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The deployed model's alerts and true outbreaks among the test rows, by probability threshold."""
    _, test = split_rows(model_rows(spark, data_dir))
    _, model = latest_model(spark, data_dir, store)
    return threshold_curve(probability_of_one(model.transform(test)))


def monthly_model_backtest(spark: SparkSession, data_dir: str, months: int = 12, parallelism: int = 4) -> DataFrame:
    """Train on all earlier months, predict the next one, over the latest ``months`` months.

    The fits are independent and share the cluster. Where all earlier rows
    have one label, that label is predicted.
    """
    rows = FE.spread_for_training(model_rows(spark, data_dir), "event_id").persist(StorageLevel.MEMORY_AND_DISK)

    def tried(month: str) -> tuple:
        earlier = [r for r in per_month if r["Year_Month"] < month]
        n, positive = sum(r["n"] for r in earlier), sum(r["positive"] for r in earlier)
        later = rows.where(F.col("Year_Month") == month)
        if positive in (0, n):
            scored = later.withColumn("prediction", F.lit(float(positive > 0)))
        else:
            train = rows.where(F.col("Year_Month") < month)
            scored = Pipeline(stages=FE.feature_stages() + [boosted_trees()]).fit(train).transform(later)
        return (month, n, *MET.confusion_counts(scored).first())

    try:
        per_month = (rows.groupBy("Year_Month").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("positive"))
                     .orderBy("Year_Month").collect())  # one row a month
        tested = [r["Year_Month"] for r in per_month[1:]][-months:]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            counted = list(pool.map(tried, tested))
    finally:
        rows.unpersist()
    counts = spark.createDataFrame(counted, "year_month string, n_train bigint, tp bigint, fp bigint, fn bigint, "
                                            "tn bigint, n bigint")
    return MET.with_binary_metrics(counts).select(
        "year_month", "n_train", F.col("n").alias("n_test"), (F.col("tp") + F.col("fn")).alias("n_positive"),
        (F.col("tp") + F.col("fp")).alias("predicted"), "precision", "recall", "f1")


def model_input_importance(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """The deployed model against models trained without one of its inputs, on the same rows.

    Inputs are encoded once; each model only reads other ones of them.
    """
    train, test = split_rows(model_rows(spark, data_dir))
    inputs = [f"{c}_index" for c in MODEL_CATEGORICAL] + [MODEL_NUMERIC]
    encoder = FE.feature_pipeline().fit(train)
    train, test = (encoder.transform(side).select("event_id", "label", *inputs) for side in (train, test))
    train = FE.spread_for_training(train, "event_id").persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)

    def tried(left_out: str) -> tuple:
        model = boosted_trees(left_out).fit(train)
        return (left_out, model.numFeatures, *MET.confusion_counts(model.transform(test)).first())

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            counted = list(pool.map(tried, ["none", *MODEL_CATEGORICAL, MODEL_NUMERIC]))
    finally:
        train.unpersist()
        test.unpersist()
    scores = MET.with_binary_metrics(spark.createDataFrame(
        counted, "left_out string, n_features int, tp bigint, fp bigint, fn bigint, tn bigint, n bigint"))
    full = scores.where("left_out = 'none'").select("f1").scalar()
    return scores.select("left_out", "n_features", "precision", "recall", "f1", (full - F.col("f1")).alias("f1_loss"))


def retrain_on_confirmed_labels(spark: SparkSession, data_dir: str, store: str | None = None,
                                parallelism: int = 4) -> DataFrame:
    """Retrain each month on the labels confirmed before it; compare with the model never retrained.

    Both predict the month's confirmed events. Months follow the broker's
    time. Each month's model is published to ``store`` as its next version, in
    order of months; scorers go on with the version that they have loaded.
    Where there is nothing to train on, no model is published and 0 predicted.
    """
    use_utc(spark)
    versions = ModelStore(spark, store or run_dir(spark, "retrain_on_confirmed_labels"))
    given = read_table(spark, data_dir, "train_rows").withColumn("arrived", F.lit(""))
    labels = read_table(spark, data_dir, "message_labels").withColumnRenamed("Is_Anomaly", "confirmed")
    events = M.decodable_events(M.distinct_envelopes(M.read_envelopes(spark, data_dir)), keep=[*M.MESSAGE_KEY, "timestamp"])
    known = events.where("timestamp IS NOT NULL").join(labels, M.MESSAGE_KEY)
    confirmed = training_rows_from_events(known, F.col("confirmed"),
                                          F.date_format("timestamp", "yyyy-MM").alias("arrived"))
    rows = given.unionByName(confirmed).withColumn("label", F.col("Is_Anomaly").cast("double"))
    rows = FE.spread_for_training(rows, *rows.columns).persist(StorageLevel.MEMORY_AND_DISK)

    def fitted(month: str):
        earlier = rows.where(F.col("arrived") < month)
        return None if earlier.isEmpty() else Pipeline(stages=FE.feature_stages() + [boosted_trees()]).fit(earlier)

    def counts(model, month: str) -> tuple:
        later = rows.where(F.col("arrived") == month)
        scored = later.withColumn("prediction", F.lit(0.0)) if model is None else model.transform(later)
        return tuple(MET.confusion_counts(scored).first())

    try:
        sizes = {r["arrived"]: r["count"] for r in rows.groupBy("arrived").count().collect()}  # one row a month
        months = sorted(m for m in sizes if m)
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            models = list(pool.map(fitted, months))
            for model in models:
                if model is not None:
                    versions.publish(model, note="confirmed labels")
            retrained = list(pool.map(counts, models, months))
            # Before the earliest month nothing is confirmed, so its model is the original.
            original = list(pool.map(lambda month: counts(models[0], month), months))
    finally:
        rows.unpersist()
    counted = [(month, which, sum(n for m, n in sizes.items() if m < month), *c)
               for which, all_counts in (("retrained", retrained), ("original", original))
               for month, c in zip(months, all_counts)]
    scores = MET.with_binary_metrics(spark.createDataFrame(
        counted, "year_month string, which string, n_train bigint, tp bigint, fp bigint, fn bigint, tn bigint, n bigint"))
    first = scores.where("which = 'original'").select("year_month", F.col("f1").alias("original_f1"))
    return scores.where("which = 'retrained'").join(first, "year_month").select(
        "year_month", "n_train", F.col("n").alias("n_test"), (F.col("tp") + F.col("fn")).alias("n_positive"),
        "precision", "recall", "f1", "original_f1")
