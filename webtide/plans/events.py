"""Pointer-event model jobs over the ``pointer_events`` table of a folder.

Features: codes for button and state, the rank of the recorder time, client
time and position, each scaled to [0, 1] within its split (train or test
workbook).  Models: kernel PCA, epsilon-insensitive RBF regression (tuned by a
genetic search), k-nearest-neighbour voting and a weighted soft vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtide.ml import ensemble, features, kernels, knn, recordings, saved, svr, tuning
from webtide.session import fresh_dir
from webtide.sources.tables import is_folder, read_table, read_table_stream
from webtide.sources.workbooks import parse_workbooks
from webtide.streaming.core import read_changelog, run_available

K = 5
GRID_STEP = 0.01
# A search that takes minutes.  ``tuning.POPULATION`` and ``tuning.GENERATIONS`` are the full budget.
SEARCH_POPULATION, SEARCH_GENERATIONS = 20, 5


def _events(spark, tables) -> DataFrame:
    return read_table(spark, tables, "pointer_events")


def _rows(spark, tables) -> DataFrame:
    return features.model_rows(features.min_max_scale(features.raw_features(_events(spark, tables))))


def _split(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("split") == name)


def dictionary_encode(spark: SparkSession, tables: str):
    return features.dictionary_encode(_events(spark, tables))


def ordinal_encode(spark, tables):
    return features.ordinal_encode(_events(spark, tables))


def min_max_scale(spark, tables):
    return features.min_max_scale(features.raw_features(_events(spark, tables))).drop("label")


def standard_scale(spark, tables):
    return features.standard_scale(features.raw_features(_events(spark, tables))).drop("label")


def feature_label_split(spark, tables):
    return _rows(spark, tables)


def kernel_pca(spark, tables, k: int = 4):
    """Top four kernel principal components of the test rows."""
    return kernels.kernel_pca(_split(_rows(spark, tables), "test").persist(), k=k)


def kernel_svr(
    spark, tables, c: float = svr.DEFAULT_C, eps: float = svr.DEFAULT_EPS, gamma: float = kernels.DEFAULT_GAMMA
):
    """Fit on training rows, persist the fitted model (new run folder), score the test rows."""
    rows = _rows(spark, tables).persist()
    model = svr.fit(_split(rows, "train"), c, eps, gamma)
    saved.save_regression(spark, model, fresh_dir(spark, "svr-model"))
    return svr.predict(_split(rows, "test"), model)


def knn_classify(spark, tables, k: int = K):
    rows = _rows(spark, tables).persist()
    return knn.exact_knn(_split(rows, "test"), _split(rows, "train"), k)


def knn_classify_approx(spark, tables, k: int = K):
    rows = _rows(spark, tables).persist()
    return knn.approximate_knn(_split(rows, "test"), _split(rows, "train"), k)


def soft_vote(spark, tables):
    rows = _rows(spark, tables).persist()
    test, train = _split(rows, "test"), _split(rows, "train")
    return ensemble.soft_vote(svr.predict(test, svr.fit(train)), knn.exact_knn(test, train, K))


def mean_squared_error(spark, tables):
    rows = _rows(spark, tables).persist()
    test, train = _split(rows, "test"), _split(rows, "train")
    pred = svr.predict(test, svr.fit(train)).persist()
    near = knn.exact_knn(test, train, K).persist()
    voted = ensemble.soft_vote(pred, near)
    return ensemble.mean_squared_errors(
        test, {"svr": pred, "knn": near.select("event_id", "prob"), "vote": voted.select("event_id", "prob")}
    )


def decision_grid(spark, tables, step: float = GRID_STEP, c=svr.DEFAULT_C, eps=svr.DEFAULT_EPS, gamma=kernels.DEFAULT_GAMMA):
    """Predicted class of each model on a regular grid over features f1 and f2."""
    return _grid(_rows(spark, tables), step, c, eps, gamma)


def _grid(rows: DataFrame, step: float, c: float, eps: float, gamma: float) -> DataFrame:
    spark = rows.sparkSession
    rows = rows.select(
        "event_id", "split", F.slice("features", 1, 2).alias("features"), "label"
    ).persist()
    test, train = _split(rows, "test"), _split(rows, "train")
    b = test.agg(
        F.min(F.col("features")[0]), F.max(F.col("features")[0]),
        F.min(F.col("features")[1]), F.max(F.col("features")[1]),
    ).first()
    lo1, hi1, lo2, hi2 = (float(v) for v in b)
    nx, ny = knn.grid_size(lo1, hi1, step), knn.grid_size(lo2, hi2, step)
    ids = spark.range(nx * ny)
    grid = ids.select(
        F.col("id").alias("event_id"),
        F.array(
            F.lit(lo1 - 1.0) + F.lit(step) * F.floor(F.col("id") / ny),
            F.lit(lo2 - 1.0) + F.lit(step) * F.pmod(F.col("id"), F.lit(ny)),
        ).alias("features"),
    ).persist()
    model = svr.fit(train, c, eps, gamma)
    pred = svr.predict(grid, model).persist()
    near = knn.exact_knn(grid, train, K).persist()
    voted = ensemble.soft_vote(pred, near)
    svr_class = pred.select("event_id", (ensemble.clip01(F.col("prediction")) > 0.5).cast("int").alias("predicted"))
    scored = (
        near.select("event_id", F.lit("knn").alias("model"), "predicted")
        .unionByName(svr_class.withColumn("model", F.lit("svr")))
        .unionByName(voted.select("event_id", F.lit("vote").alias("model"), "predicted"))
    )
    return scored.join(grid, "event_id").select(
        "model", F.col("features")[0].alias("gx"), F.col("features")[1].alias("gy"), "predicted"
    )


def _search(spark, tables, trials: str, **kw) -> tuning.SearchResult:
    rows = _rows(spark, tables).persist()
    return tuning.genetic_search(_split(rows, "train"), _split(rows, "test"), trials, **kw)


def genetic_tuning(
    spark, tables, population: int = SEARCH_POPULATION, generations: int = SEARCH_GENERATIONS, seed: int = 2024, out: str | None = None
):
    """Best candidate so far per generation; every trial is written to a trials table."""
    out = out or fresh_dir(spark, "tuning")
    result = _search(spark, tables, f"{out}/trials", population=population, generations=generations, seed=seed)
    return spark.createDataFrame(
        result.history, "generation int, c double, epsilon double, gamma double, best_loss double"
    )


def tuning_history(spark, tables, trials: str | None = None):
    """Best trial of each generation, read from the table ``trials`` that a search wrote.

    Without one, a search with default settings writes it first.
    """
    if trials is None:
        trials = f"{fresh_dir(spark, 'tuning')}/trials"
        _search(spark, tables, trials, population=SEARCH_POPULATION, generations=SEARCH_GENERATIONS)
    return tuning.best_per_generation(spark.read.schema(tuning.TRIALS_SCHEMA).parquet(trials))


def event_classifier_job(
    spark, tables, out: str | None = None, population: int = SEARCH_POPULATION, generations: int = SEARCH_GENERATIONS
):
    """Whole model job: features, kernel PCA, tuned regression, neighbour vote, soft vote.

    Writes the kernel PCA projection, the trials, the fitted regression, the
    test predictions and the decision grid below ``out``; returns the predictions.
    """
    out = out or fresh_dir(spark, "event-classifier")
    rows = _rows(spark, tables).persist()
    test, train = _split(rows, "test"), _split(rows, "train")
    kernels.kernel_pca(test).write.parquet(f"{out}/kernel_pca")
    result = tuning.genetic_search(train, test, f"{out}/trials", population=population, generations=generations)
    c, eps, gamma = result.params
    model = svr.fit(train, c, eps, gamma)
    saved.save_regression(spark, model, f"{out}/svr_model")
    voted = ensemble.soft_vote(svr.predict(test, model), knn.exact_knn(test, train, K))
    preds = voted.join(test.select("event_id", "label"), "event_id").select("event_id", "prob", "predicted", "label")
    preds.write.parquet(f"{out}/predictions")
    _grid(rows, GRID_STEP, c, eps, gamma).write.parquet(f"{out}/decision_grid")
    return spark.read.parquet(f"{out}/predictions")


def session_classifier_job(spark, tables, out: str | None = None):
    """Judge the sessions of test workbooks by a model of those of training workbooks.

    Writes the sessions with their features, the fitted model and the predictions
    below ``out``; returns the predictions.
    """
    out = out or fresh_dir(spark, "session-classifier")
    recordings.pointer_sessions(features.with_split(_events(spark, tables))).write.parquet(f"{out}/sessions")
    sessions = spark.read.parquet(f"{out}/sessions")
    recordings.fit_sessions(_split(sessions, "train"), f"{out}/model")
    recordings.judge_sessions(_split(sessions, "test"), f"{out}/model").write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def stream_event_scoring(spark, tables, out: str | None = None, max_files_per_trigger: int | None = None):
    """Score the events of test workbooks, read as a stream, with a saved classifier.

    The classifier is fitted on the training workbooks and saved in ``out`` unless
    there is one.  Each micro-batch has a folder of its own, written anew if the
    batch is repeated, so no event is scored twice.
    """
    out = out or fresh_dir(spark, "event-scoring")
    events = _events(spark, tables)
    if not is_folder(spark, f"{out}/model/regression"):
        saved.fit_events(_split(features.with_split(events), "train"), f"{out}/model")
    model = saved.load_events(spark, f"{out}/model")

    def score(batch: DataFrame, batch_id: int) -> None:
        saved.score_events(batch, model, K).write.mode("overwrite").parquet(f"{out}/predictions/batch_id={batch_id}")

    stream = read_table_stream(spark, tables, "pointer_events", events.schema, max_files_per_trigger)
    run_available(_split(features.with_split(stream), "test").writeStream.foreachBatch(score), f"{out}/checkpoint")
    return read_changelog(spark, f"{out}/predictions", "event_id long, prob double, predicted int, batch_id int").drop("batch_id")


def workbook_scan(spark, tables, out: str | None = None):
    """The rows of all event workbooks, with file name and row number.

    A file that was stored twice is read once.  Those that can't be read are listed in
    ``unreadable`` below ``out``.
    """
    out = out or fresh_dir(spark, "workbooks")
    files = read_table(spark, tables, "workbooks")
    first = files.groupBy("file", F.md5("content").alias("key")).agg(F.min("workbook_id").alias("workbook_id"))
    once = files.join(first.select("workbook_id"), "workbook_id", "left_semi")
    parse_workbooks(once).write.mode("overwrite").partitionBy("error").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    rows.where("error is not null").select("file", "error").write.mode("overwrite").parquet(f"{out}/unreadable")
    return rows.where("error is null").drop("error")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SPLIT_SQL = """
WITH e AS (
  SELECT *, CASE WHEN starts_with(sheet, 'train') THEN 'train'
                 WHEN starts_with(sheet, 'test') THEN 'test' END AS split
  FROM pointer_events
)
"""

DICTIONARY_ENCODE_SQL = """
SELECT event_id,
  CASE button WHEN 'NoButton' THEN 1 WHEN 'Left' THEN 2 WHEN 'Scroll' THEN 3 WHEN 'Right' THEN 4 END AS button_code,
  CASE state WHEN 'Move' THEN 5 WHEN 'Pressed' THEN 6 WHEN 'Released' THEN 7 WHEN 'Down' THEN 8
             WHEN 'Drag' THEN 9 WHEN 'Up' THEN 10 END AS state_code
FROM pointer_events
"""

ORDINAL_ENCODE_SQL = _SPLIT_SQL + """
SELECT event_id, split, (dense_rank() OVER (PARTITION BY split ORDER BY record_ts) - 1)::BIGINT AS record_rank
FROM e WHERE split IS NOT NULL
"""

_RAW_SQL = _SPLIT_SQL + """,
raw AS (
  SELECT event_id, split, label,
    (dense_rank() OVER (PARTITION BY split ORDER BY record_ts) - 1)::DOUBLE AS f1,
    client_ts::DOUBLE AS f2,
    (CASE button WHEN 'NoButton' THEN 1 WHEN 'Left' THEN 2 WHEN 'Scroll' THEN 3 WHEN 'Right' THEN 4 END)::DOUBLE AS f3,
    (CASE state WHEN 'Move' THEN 5 WHEN 'Pressed' THEN 6 WHEN 'Released' THEN 7 WHEN 'Down' THEN 8
                WHEN 'Drag' THEN 9 WHEN 'Up' THEN 10 END)::DOUBLE AS f4,
    x::DOUBLE AS f5, y::DOUBLE AS f6
  FROM e WHERE split IS NOT NULL
)
"""

_MINMAX_COLS = ",\n".join(
    f"  CASE WHEN max({f}) OVER w = min({f}) OVER w THEN CASE WHEN {f} IS NOT NULL THEN 0.0 END "
    f"ELSE ({f} - min({f}) OVER w) / (max({f}) OVER w - min({f}) OVER w) END AS {f}"
    for f in features.FEATURES
)
_STD_COLS = ",\n".join(
    f"  CASE WHEN stddev_pop({f}) OVER w = 0 THEN CASE WHEN {f} IS NOT NULL THEN 0.0 END "
    f"ELSE ({f} - avg({f}) OVER w) / stddev_pop({f}) OVER w END AS {f}"
    for f in features.FEATURES
)

MIN_MAX_SCALE_SQL = _RAW_SQL + f"SELECT event_id, split,\n{_MINMAX_COLS}\nFROM raw WINDOW w AS (PARTITION BY split)"

STANDARD_SCALE_SQL = _RAW_SQL + f"SELECT event_id, split,\n{_STD_COLS}\nFROM raw WINDOW w AS (PARTITION BY split)"

FEATURE_LABEL_SPLIT_SQL = (
    "SELECT event_id, split, [f1, f2, f3, f4, f5, f6] AS features, label FROM ("
    + _RAW_SQL
    + f"SELECT event_id, split, label,\n{_MINMAX_COLS}\nFROM raw WINDOW w AS (PARTITION BY split)"
    + ") WHERE f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL AND f4 IS NOT NULL "
    "AND f5 IS NOT NULL AND f6 IS NOT NULL"
)
