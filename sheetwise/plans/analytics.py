"""Statistical analyses of job durations and volumes.

Everything is an aggregate per group (document type, language, month):
moments for the regression line, Spark's exact ``percentile`` for medians
(its buffer is a value-count map, and minute values live in a bounded
domain of one day, so a group's buffer stays bounded however many rows it
has), ``percentile_approx`` and HyperLogLog++ for the approximate figures,
and Spark ML's k-means on the per-type feature table for clustering.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwise.plans.reports import count_by, reviewed, timed
from sheetwise.session import materialize


def _minutes(df: DataFrame) -> DataFrame:
    return df.withColumn("minutes", F.col("duration") / F.lit(60.0))


def minutes_per_page_model(worklog: DataFrame) -> DataFrame:
    """Least-squares line minutes = intercept + slope * pages, per document
    type, over timed jobs with pages and a positive duration."""
    rows = _minutes(timed(worklog)).where(F.col("laudas").isNotNull() & (F.col("duration") > 0))
    x = F.col("laudas").cast("double")
    y = F.col("minutes")
    grouped = rows.groupBy("tipo_documento").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        (F.min(x) == F.max(x)).alias("_flat_x"),
        (F.min(y) == F.max(y)).alias("_flat_y"),
    )
    fitted = (F.col("n") >= 2) & ~F.col("_flat_x")
    slope = F.col("_cxy") / F.col("_vx")
    return grouped.select(
        "tipo_documento",
        "n",
        F.when(fitted, slope).alias("slope"),
        F.when(fitted, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(fitted & ~F.col("_flat_y"), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias(
            "r2"
        ),
    )


def duration_outliers(worklog: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Timed jobs whose minutes lie more than ``threshold`` median absolute
    deviations from their document type's median.

    Work is done in whole seconds, where medians are multiples of 0.25 and
    therefore exact in floating point; minutes are derived at the end.
    """
    rows = timed(worklog).withColumn("_s", F.col("duration").cast("double"))
    same_type = F.col("tipo_documento").eqNullSafe(F.col("_type"))
    medians = rows.groupBy(F.col("tipo_documento").alias("_type")).agg(
        F.percentile("_s", 0.5).alias("_median")
    )
    deviations = (
        rows.join(F.broadcast(medians), same_type)
        .drop("_type")
        .withColumn("_dev", F.abs(F.col("_s") - F.col("_median")))
    )
    mads = deviations.groupBy(F.col("tipo_documento").alias("_type")).agg(
        F.percentile("_dev", 0.5).alias("_mad")
    )
    flagged = deviations.join(F.broadcast(mads), same_type).where(
        (F.col("_mad") > 0) & (F.col("_dev") > threshold * F.col("_mad"))
    )
    return flagged.select(
        "id",
        "tipo_documento",
        (F.col("_s") / 60.0).alias("minutes"),
        (F.col("_median") / 60.0).alias("median_minutes"),
        (F.col("_mad") / 60.0).alias("mad"),
    )


def approx_distinct_references_by_month(worklog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ estimate of distinct references per month."""
    return worklog.groupBy("ano_planilha", "mes_num").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("referencia", rsd).cast("double").alias("approx_references"),
    )


def approx_duration_quantiles_by_document(worklog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of job minutes per type."""
    rows = _minutes(timed(worklog))
    quantiles = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return rows.groupBy("tipo_documento").agg(
        F.count(F.lit(1)).alias("rows"), quantiles.alias("_q")
    ).select(
        "tipo_documento",
        "rows",
        F.col("_q")[0].alias("p50_minutes"),
        F.col("_q")[1].alias("p90_minutes"),
    )


def approx_top_senders(worklog: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders holding at least ``share`` of all rows.

    Counts per sender come from a partial aggregate.
    """
    counts = count_by(worklog, "enviado_por")
    total = worklog.count()
    return (
        counts.where(F.col("enviado_por").isNotNull() & (F.col("total") >= share * total))
        .select("enviado_por", F.col("total").alias("approx_rows"))
    )


def monthly_volume_forecast(worklog: DataFrame, horizon: int = 3) -> DataFrame:
    """Reviewed jobs per language for the ``horizon`` months after the log's last
    month, from a least-squares trend over the monthly counts.

    From a language's first month to the log's last, months without jobs count
    as zero; forecasts are floored at zero.
    """
    monthly = count_by(
        reviewed(worklog).where(F.col("mes_num").isNotNull() & F.col("ano_planilha").isNotNull()),
        "idioma",
        "ano_planilha",
        "mes_num",
    ).withColumn("_t", F.col("ano_planilha") * 12 + F.col("mes_num") - 1)
    series = monthly.groupBy("idioma").agg(
        F.min("_t").alias("_first"),
        F.count(F.lit(1)).alias("history_months"),
        F.sum("total").alias("_jobs"),
        F.sum(F.col("_t") * F.col("total")).alias("_tj"),
    )
    last = monthly.agg(F.max("_t")).first()[0]
    series = series.withColumn("_last", F.lit(last))
    # Least squares over every month from first to last (missing months = 0):
    # sums over the consecutive index range have closed forms.
    m = (F.col("_last") - F.col("_first") + 1).cast("double")
    t0 = F.col("_first").cast("double")
    sum_t = m * t0 + m * (m - 1) / 2
    sum_tt = m * t0 * t0 + t0 * m * (m - 1) + (m - 1) * m * (2 * m - 1) / 6
    denom = m * sum_tt - sum_t * sum_t
    slope = F.when(denom > 0, (m * F.col("_tj") - sum_t * F.col("_jobs")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("_jobs") - slope * sum_t) / m
    fitted = series.select(
        "idioma", "_last", "history_months", slope.alias("slope"), intercept.alias("intercept")
    )
    ahead = fitted.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    t = F.col("_last") + F.col("_step")
    return ahead.select(
        "idioma",
        F.floor(t / 12).cast("int").alias("ano_planilha"),
        (t % 12 + 1).cast("int").alias("mes_num"),
        F.greatest(F.col("intercept") + F.col("slope") * t, F.lit(0.0)).alias("forecast_jobs"),
        "history_months",
        F.col("slope").alias("trend_per_month"),
    )


def document_type_clusters(worklog: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Group document types by median minutes, mean pages and mean documents
    per job (standardised features, k-means).

    The feature table has one row per document type, so the model is fitted
    on a small, bounded vocabulary after the work log has been aggregated.
    """
    base = worklog.groupBy("tipo_documento").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg(F.col("laudas").cast("double")).alias("mean_laudas"),
        F.avg(F.col("num_docs").cast("double")).alias("mean_docs"),
    )
    durations = timed(worklog).groupBy(F.col("tipo_documento").alias("_type")).agg(
        F.percentile("duration", 0.5).alias("_median_seconds")
    )
    features = base.join(
        durations, F.col("tipo_documento").eqNullSafe(F.col("_type")), "left"
    ).select(
        "tipo_documento",
        "jobs",
        (F.col("_median_seconds") / 60.0).alias("median_minutes"),
        "mean_laudas",
        "mean_docs",
    )
    filled = features.select(
        "*",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"_{c}") for c in ("median_minutes", "mean_laudas", "mean_docs")],
    )
    # One row per type: scaling and fitting read this copy, not the work log again.
    filled = materialize(filled, "document_types")
    assembled = VectorAssembler(
        inputCols=["_median_minutes", "_mean_laudas", "_mean_docs"], outputCol="_raw"
    ).transform(filled)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(
        assembled
    ).transform(assembled)
    groups = scaled.select("_features").distinct().count()
    model = KMeans(k=max(1, min(k, groups)), seed=seed, featuresCol="_features", predictionCol="cluster").fit(
        scaled
    )
    return model.transform(scaled).select(
        "tipo_documento", "jobs", "median_minutes", "mean_laudas", "mean_docs", F.col("cluster").cast("int")
    )
