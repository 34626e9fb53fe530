"""Regression metrics as one distributed aggregate per model.

MAE, RMSE and R2 need only running sums, so they are computed with partial
aggregation, whatever the number of rows. R2 follows the usual conventions
for degenerate cases: null with fewer than two rows; for a constant label, 1
for an exact fit and 0 otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def regression_metrics(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    group: str | list[str] | None = None,
) -> DataFrame:
    """n, MAE, RMSE, R2 over rows with both values present, per ``group`` (one column or several) if given.

    An infinite prediction gives infinite MAE and RMSE and an R2 of minus
    infinity (0 for a constant label).
    """
    y, p = F.col(label), F.col(prediction)
    err = y - p
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("MAE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    ]
    used = scored.filter(y.isNotNull() & p.isNotNull())
    groups = [group] if isinstance(group, str) else group or []
    stats = used.groupBy(*groups).agg(*aggs) if groups else used.agg(*aggs)
    sse, sst = F.col("_sse"), F.col("_sst")
    r2 = (
        F.when(F.col("n") < 2, F.lit(None))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(F.isnan(sse) | F.isnan(sst), F.lit(float("nan")))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    cols = [F.col(g) for g in groups] + [
        F.col("n").cast("long").alias("n"),
        "MAE",
        "RMSE",
        r2.cast("double").alias("R2"),
    ]
    return stats.select(*cols)


def stored_prediction_metrics(predictions: DataFrame, log_scale: bool = False) -> DataFrame:
    """Per model metrics of stored held-out predictions.

    Exact repeated rows count once; rows missing a label or prediction are
    skipped. On the log scale both sides become ln(1 + value) and rows whose
    transformed prediction is not finite are skipped and counted.
    """
    rows = predictions.dropDuplicates().filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    if not log_scale:
        return regression_metrics(rows, group="model").withColumnRenamed("model", "Model")
    logged = rows.select(
        "model",
        F.log1p("label").alias("label"),
        F.when(F.col("prediction") > -1, F.log1p("prediction")).alias("prediction"),
    )
    ok = _finite(F.col("prediction"))
    skipped = logged.groupBy("model").agg(F.count_if(~ok).alias("skipped"))
    metrics = regression_metrics(logged.filter(ok), group="model")
    return (
        skipped.join(metrics, "model", "left")
        .select(
            F.col("model").alias("Model"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.col("skipped").cast("long").alias("skipped"),
            "MAE",
            "RMSE",
            "R2",
        )
    )
