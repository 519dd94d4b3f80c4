"""Training, comparison, search and scoring of anomaly classifiers (MLlib).

Features are fitted on training rows only and saved with the classifier,
so scoring applies exactly the vocabularies seen in training; unseen or
null categories become all-zero blocks.  Feature tables that several fits
read are persisted once and released when the job ends.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.calendar import hour_of_day, short_weekday, year_month
from epiflow.operators import features as FE
from epiflow.operators import metrics as MET
from epiflow.operators.boosting import cross_validated_boosting
from epiflow.operators.category_boosting import CategoryBoosting
from epiflow.operators.deep_trees import DecisionTree, search_criterion
from epiflow.operators.ordering import number_small
from epiflow.plans.history import extended_calendar_columns, model_calendar
from epiflow.plans.model_store import ModelStore, default_store
from epiflow.schema import HISTORY_COLUMNS, MODEL_CATEGORICAL, MODEL_NUMERIC, PREDICTION_SCHEMA
from epiflow.session import run_dir, use_utc
from epiflow.sources.sinks import read_csv, read_csv_by_name, write_csv, write_parquet
from epiflow.sources.tables import history_events, read_history

# The predictions file: the event id, then type, location, severity and the predicted label.
SCORED_FILE_SCHEMA = T.StructType([T.StructField("event_id", T.LongType())] + list(PREDICTION_SCHEMA.fields))

SPLIT_FRACTION, SPLIT_SEED = 0.8, 843
EXACT_FRACTION, EXACT_SEED = 0.75, 42
MODEL_SEED = 7
ORDINAL_COLUMNS = ["hour_of_day", "day_name", "year_month", "date", "time_of_day",
                   "event_type", "location", "severity"]


def boosted_trees(left_out: str | None = None) -> CategoryBoosting:
    """The deployed classifier: 20 rounds, depth 5, step 0.1, logistic loss, 32 bins.

    It reads the codes behind the one-hot blocks, without those of the input ``left_out``.
    """
    return CategoryBoosting([f"{c}_index" for c in MODEL_CATEGORICAL if c != left_out],
                            [c for c in (MODEL_NUMERIC,) if c != left_out], rounds=20, depth=5, rate=0.1, bins=32)


def classifier_specs() -> dict:
    """The four classifiers compared on one split."""
    return {
        "logistic_regression": LogisticRegression(labelCol="label", featuresCol="features",
                                                  maxIter=100, regParam=0.0, threshold=0.5),
        "decision_tree": DecisionTreeClassifier(labelCol="label", featuresCol="features",
                                                impurity="gini", maxDepth=3, seed=MODEL_SEED),
        "random_forest": RandomForestClassifier(labelCol="label", featuresCol="features",
                                                numTrees=20, maxDepth=5, seed=MODEL_SEED),
        "boosted_trees": boosted_trees(),
    }


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable history rows (readable time) in model layout, with ``label``."""
    use_utc(spark)
    rows = model_calendar(read_history(spark, data_dir))
    return rows.withColumn("label", F.col("Is_Anomaly").cast("double"))


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    sided = FE.approximate_split(rows, SPLIT_FRACTION, SPLIT_SEED)
    return (sided.where(F.col("side") == "train").drop("side"),
            sided.where(F.col("side") == "test").drop("side"))


def probability_of_one(scored: DataFrame) -> DataFrame:
    """Scored rows with ``probability`` (label 1) and ``prediction`` = probability > 0.5."""
    p1 = vector_to_array("probability")[1]
    return (scored.withColumn("probability", p1)
                  .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))


TRAINING_SCHEMA = ("n_train bigint, n_test bigint, n_features int, accuracy double, precision double, "
                   "recall double, f1 double")


def fit_and_publish(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Fit the deployed pipeline on the training side of ``rows`` (model layout), evaluate and publish it."""
    train, test = split_rows(rows)
    train = FE.spread_for_training(train, "event_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=FE.feature_stages() + [boosted_trees()]).fit(train)
        ModelStore(spark, store).publish(model, note="boosted_trees")
        counts = MET.with_binary_metrics(MET.confusion_counts(model.transform(test))).first()
        n_train = train.count()
    finally:
        train.unpersist()
    return spark.createDataFrame([(n_train, counts.n, int(model.stages[-1].numFeatures), counts.accuracy,
                                   counts.precision, counts.recall, counts.f1)], TRAINING_SCHEMA)


def train_anomaly_model(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit the deployed boosted-tree pipeline, evaluate on the hold-out, publish it.

    Returns one row: n_train, n_test, n_features, accuracy, precision, recall, f1.
    """
    return fit_and_publish(spark, model_rows(spark, data_dir), store or default_store(spark, data_dir))


def train_from_csv(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Train, evaluate and publish the deployed model from a labelled CSV export with a header.

    ``path`` is a file or a folder of files, each with the history's columns in
    any order. Under ``output``: the model store ``models``, and
    ``unreadable.parquet``, the records without a readable time. Returns the
    row of :func:`train_anomaly_model` with the number of records read.
    """
    use_utc(spark)
    out = output or run_dir(spark, "train_from_csv")
    raw = read_csv_by_name(spark, path, list(HISTORY_COLUMNS)).withColumns(
        {"event_id": F.col("event_id").cast("long"), "Is_Anomaly": F.col("Is_Anomaly").cast("int")})
    events = history_events(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_records = events.count()
        write_parquet(events.where("ts IS NULL"), f"{out}/unreadable.parquet")
        rows = model_calendar(events).withColumn("label", F.col("Is_Anomaly").cast("double"))
        report = fit_and_publish(spark, rows, f"{out}/models")
    finally:
        events.unpersist()
    return report.select(F.lit(n_records).cast("long").alias("n_records"), "*")


def latest_model(spark: SparkSession, data_dir: str, store: str | None = None) -> tuple[int, PipelineModel]:
    """The newest published model for ``data_dir``; trains version 0 if none exists."""
    st = ModelStore(spark, store or default_store(spark, data_dir))
    found = st.load()
    if found is None:
        train_anomaly_model(spark, data_dir, store=st.root)
        found = st.load()
    return found


_MODEL_NAMES = {"event_type": "EventType", "location": "Location", "severity": "Severity"}


def score_events(model, events: DataFrame) -> DataFrame:
    """Model predictions for events with ``ts``; null prediction when ``ts`` is null.

    The event columns are renamed to the model's input names (column names
    are case-insensitive, so both spellings cannot coexist) and back.
    """
    present = {k: v for k, v in _MODEL_NAMES.items() if k in events.columns}
    rows = (events.withColumnsRenamed(present)
                  .withColumn("Year_Month", year_month("ts"))
                  .withColumn("Day_of_Week", short_weekday("ts"))
                  # The model takes no null hour; the prediction of such a row is dropped below.
                  .withColumn("Hour_of_Day", F.coalesce(hour_of_day("ts"), F.lit(0))))
    original = [F.col(present.get(c, c)).alias(c) for c in events.columns]
    return model.transform(rows).select(
        *original, F.when(F.col("ts").isNotNull(), F.col("prediction")).alias("prediction"))


def score_history_file(spark: SparkSession, data_dir: str, output: str | None = None,
                       store: str | None = None) -> DataFrame:
    """Score the history with the saved model and replace a CSV of predictions.

    Rows with an unreadable time are written to a rejects table instead.
    Returns the predictions as read back from the CSV.
    """
    use_utc(spark)
    out = output or run_dir(spark, "score_history_file")
    _, model = latest_model(spark, data_dir, store)
    ev = read_history(spark, data_dir)
    write_parquet(ev.where(F.col("ts").isNull()).select("event_id", "ts_text"), f"{out}/rejects.parquet")
    scored = model.transform(model_calendar(ev))
    predictions = scored.select("event_id", "EventType", "Location", "Severity",
                                F.col("prediction").cast("double").alias("Is_Anomaly"))
    write_csv(predictions, f"{out}/predictions.csv", header=True)
    return read_csv(spark, f"{out}/predictions.csv", SCORED_FILE_SCHEMA, header=True)


def single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit one named classifier on the 80/20 training part and score the test part.

    Returns event_id, label, probability (of label 1) and prediction.
    """
    rows = model_rows(spark, data_dir)
    train, test = split_rows(rows)
    train = FE.spread_for_training(train, "event_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=FE.feature_stages() + [classifier_specs()[name]]).fit(train)
    finally:
        train.unpersist()
    scored = probability_of_one(model.transform(test))
    return scored.select("event_id", F.col("Is_Anomaly").alias("label"), "probability", "prediction")


def logistic_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (100 iterations, no penalty, threshold 0.5), test rows scored."""
    return single_model(spark, data_dir, "logistic_regression")


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decision tree of depth 3, test rows scored."""
    return single_model(spark, data_dir, "decision_tree")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 20 trees of depth 5 (fixed seed), test rows scored."""
    return single_model(spark, data_dir, "random_forest")


def compare_spark_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four classifiers on one split with shared features; rank on label-1 F1."""
    rows = model_rows(spark, data_dir)
    train, test = split_rows(rows)
    features = FE.feature_pipeline().fit(train)
    inputs = ["features", *[f"{c}_index" for c in MODEL_CATEGORICAL], MODEL_NUMERIC, "label"]
    train_f = FE.spread_for_training(features.transform(train).select("event_id", *inputs), "event_id") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    test_f = features.transform(test).select(*inputs).persist(StorageLevel.MEMORY_AND_DISK)
    train_f.count()
    test_f.count()

    def fit_and_score(item):
        name, estimator = item
        scored = probability_of_one(estimator.fit(train_f).transform(test_f))
        m = MET.all_metrics(scored).first().asDict()
        return (name, m["accuracy"], m["weighted_precision"], m["weighted_recall"],
                m["weighted_f1"], m["precision"], m["recall"], m["f1"])

    try:
        # The four fits are independent jobs over the same cached features.
        with ThreadPoolExecutor(max_workers=4) as pool:
            results = list(pool.map(fit_and_score, classifier_specs().items()))
    finally:
        train_f.unpersist()
        test_f.unpersist()
    table = spark.createDataFrame(
        results, "model string, accuracy double, weighted_precision double, weighted_recall double, "
                 "weighted_f1 double, precision double, recall double, f1 double")
    # Four rows.
    return number_small(table, F.col("f1").desc(), F.col("model").asc(), name="rank")


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency codes of the five categorical inputs, fitted on all usable rows."""
    rows = model_rows(spark, data_dir)
    coded = FE.frequency_indexer().fit(rows).transform(rows)
    return coded.select("event_id", *[f"{c}_index" for c in
                                      ("EventType", "Location", "Severity", "Day_of_Week", "Year_Month")])


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature vector per usable row, as an array of doubles."""
    rows = model_rows(spark, data_dir)
    vec = FE.feature_pipeline().fit(rows).transform(rows)
    return vec.select("event_id", vector_to_array("features").alias("features"),
                      F.col("Is_Anomaly").alias("label"))


def ordinal_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable history rows with the eight columns replaced by their ordinal ranks, and the dictionaries."""
    use_utc(spark)
    ev = read_history(spark, data_dir).where(F.col("ts").isNotNull())
    wide = extended_calendar_columns(ev, keep=["event_type", "location", "severity", "is_anomaly"])
    # HH:mm:ss: a second of the day holds at most a million distinct microsecond times.
    codes = FE.ordinal_dictionary(wide, ORDINAL_COLUMNS, prefixes={"time_of_day": 8})
    return FE.apply_ordinals(wide, ORDINAL_COLUMNS, codes).select("event_id", *ORDINAL_COLUMNS, "is_anomaly"), codes


def ordinal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordinal_history(spark, data_dir)[0]


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight columns replaced by each value's rank among the sorted distinct values."""
    return ordinal_rows(spark, data_dir)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the ordinal codes and the label."""
    return FE.pearson_matrix(ordinal_rows(spark, data_dir), ORDINAL_COLUMNS + ["is_anomaly"])


def train_test_split(spark: SparkSession, data_dir: str, fraction: float = SPLIT_FRACTION,
                     seed: int = SPLIT_SEED, mode: str = "approximate") -> DataFrame:
    """Seeded split of every history row into train and test."""
    ev = read_history(spark, data_dir).select("event_id")
    if mode == "exact":
        return FE.exact_split(ev, fraction, seed)
    return FE.approximate_split(ev, fraction, seed)


def stratified_fold_assignment(spark: SparkSession, data_dir: str, folds: int = 5,
                               seed: int = EXACT_SEED) -> DataFrame:
    """Deal usable history rows into folds, balanced per label."""
    use_utc(spark)
    ev = read_history(spark, data_dir).where(F.col("ts").isNotNull()).select("event_id", "is_anomaly")
    return FE.stratified_folds(ev, folds, seed).select("event_id", "is_anomaly", "fold")


def _ordinal_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes split exactly 75/25.

    The coded rows are checkpointed once: the exact split and the folds
    count and rank them several times, and each pass would otherwise
    re-read and re-join the history.
    """
    return FE.exact_split(ordinal_history(spark, data_dir)[0].checkpoint(eager=True), EXACT_FRACTION, EXACT_SEED)


def search_tree(spark: SparkSession, data_dir: str, folds: int = 5) -> tuple[DecisionTree, DataFrame, DataFrame]:
    """The refitted best tree, the dictionaries of its inputs and the report on the search."""
    coded, codes = ordinal_history(spark, data_dir)
    sided = FE.exact_split(coded.checkpoint(eager=True), EXACT_FRACTION, EXACT_SEED).withColumn("label", F.col("is_anomaly"))
    train = FE.stratified_folds(sided.where(F.col("side") == "train"), folds, EXACT_SEED).persist(StorageLevel.MEMORY_AND_DISK)
    criteria = ["gini", "entropy"]
    try:
        means, best, tree = search_criterion(train, ORDINAL_COLUMNS, criteria, folds)
    finally:
        train.unpersist()
    m = MET.binary_from_counts(MET.confusion_counts(tree.score(sided.where(F.col("side") == "test")))).first()
    test_metrics = m["accuracy"], m["precision"], m["recall"], m["f1"]
    rows = [(criterion, means[i], i == best, *(test_metrics if i == best else [None] * 4))
            for i, criterion in enumerate(criteria)]
    report = spark.createDataFrame(rows, "criterion string, mean_cv_f1 double, is_best boolean, "
                                         "test_accuracy double, test_precision double, "
                                         "test_recall double, test_f1 double")
    return tree, codes, report


def tree_grid_search(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Pick gini or entropy by stratified 5-fold CV on label-1 F1, refit, evaluate."""
    return search_tree(spark, data_dir, folds)[2]


def weighted_boosting_search(spark: SparkSession, data_dir: str, rounds: int = 786,
                             depth: int = 7, rate: float = 0.125, folds: int = 5) -> DataFrame:
    """Class-weighted boosted trees on ordinal codes: 5-fold CV score, refit, hold-out metrics.

    Positives weigh negatives/positives of the training part; negatives weigh 1.
    """
    sided = _ordinal_sides(spark, data_dir)
    train = FE.stratified_folds(sided.where(F.col("side") == "train"), folds, EXACT_SEED)
    counts = train.agg(F.count_if(F.col("is_anomaly") == 1).alias("pos"),
                       F.count_if(F.col("is_anomaly") == 0).alias("neg"),
                       F.count(F.lit(1)).alias("n")).first()
    pos_weight = counts["neg"] / counts["pos"] if counts["pos"] else None
    result_schema = ("n_train bigint, pos_weight double, mean_cv_f1 double, accuracy double, precision double, "
                     "recall double, f1 double")
    if not counts["n"]:
        return spark.createDataFrame([(0, None, 0.0, 0.0, 0.0, 0.0, 0.0)], result_schema)
    weighted = (train.withColumn("label", F.col("is_anomaly").cast("double"))
                .withColumn("weight", F.when(F.col("label") == 1.0, F.lit(pos_weight or 1.0)).otherwise(F.lit(1.0))))
    model, f1 = cross_validated_boosting(weighted, ORDINAL_COLUMNS, folds, rounds, depth, rate)
    test = sided.where(F.col("side") == "test").select(*ORDINAL_COLUMNS, F.col("is_anomaly").alias("label"))
    m = MET.binary_from_counts(MET.confusion_counts(model.score(test))).first()
    return spark.createDataFrame([(counts["n"], pos_weight, sum(f1) / folds, m["accuracy"], m["precision"],
                                   m["recall"], m["f1"])], result_schema)
