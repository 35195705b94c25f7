"""How well score bands fit: for each number of bands, and for models saved earlier."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.operators.banding import exact_sums, fit_band_counts
from rfmkit.operators.scoring import SCALE, metric_points
from rfmkit.session import table_path
from rfmkit.sources.tables import read_account_totals, read_cut_points


def band_count_analysis(spark: SparkSession, base_dir: str, max_bands: int = 10) -> DataFrame:
    """The least squared error of each metric for 1 to ``max_bands`` bands, and the share of spread explained.

    All numbers of bands are searched in the same Spark jobs. There are as many bands at most as
    distinct values, and a metric without values has no rows.
    """
    fits = fit_band_counts(metric_points(read_account_totals(spark, base_dir)), [*range(1, max_bands + 1)])
    rows = []
    for dim, found in fits.items():
        errors = {bands: fit.cost / 100 ** SCALE[dim] for bands, fit in found.items()}
        rows += [(dim, bands, error, 1 - error / errors[1] if errors[1] else None) for bands, error in sorted(errors.items())]
    return spark.createDataFrame(rows, "dimension string, bands int, squared_error double, explained double")


def model_errors(points: DataFrame, cut_points: DataFrame) -> list[dict]:
    """Per model and dimension: its number of bands, the values in them and the squared error, in one pass over the values.

    ``points`` is as in ``fit_bands``. Values above a model's last limit join its top band.
    """
    units = F.col("upper_limit") * F.when(F.col("dimension") == "monetary", 10 ** SCALE["monetary"]).otherwise(1)
    models = cut_points.groupBy("dimension", "model_id").agg(F.array_sort(F.collect_set(units)).alias("limits"))
    by_dimension = models.groupBy("dimension").agg(F.collect_list(F.struct("model_id", "limits")).alias("models"))
    ranges = points.groupBy("dimension").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("rows")).collect()
    widest = max((int(r["high"]) - int(r["low"]) + 1 for r in ranges), default=1)
    low = F.lit(None).cast(points.schema["value"].dataType)
    for r in ranges:
        low = F.when(F.col("dimension") == r["dimension"], F.lit(str(r["low"])).cast(points.schema["value"].dataType)).otherwise(low)
    # Saved models are few, so their limits travel with every task and no value is moved.
    placed = points.join(F.broadcast(by_dimension), "dimension").select("dimension", "value", F.inline("models")).withColumns({
        "below": F.size(F.filter("limits", lambda limit: limit < F.col("value"))), "offset": F.col("value") - low, "weight": F.lit(1).cast("long")})
    last = F.size("limits")
    sums, factors = exact_sums(widest, max((r["rows"] for r in ranges), default=0))
    bands = placed.groupBy("dimension", "model_id", F.least(F.col("below") + 1, last).alias("band")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("below") >= last).alias("above"), *sums).collect()
    found = {(m["model_id"], m["dimension"]): {"bands": m["bands"], "accounts": 0, "above_top": 0, "error": Fraction(0)}
             for m in models.select("model_id", "dimension", F.size("limits").alias("bands")).collect()}
    for band in bands:
        total, squares = (sum(f * int(v) for f, v in zip(own, band[name])) for own, name in zip(factors, ("totals", "squares")))
        model = found[band["model_id"], band["dimension"]]
        model["accounts"] += band["rows"]
        model["above_top"] += band["above"]
        model["error"] += squares - Fraction(total * total, band["rows"])
    return [{"model_id": model_id, "dimension": dim} | model for (model_id, dim), model in found.items()]


def saved_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The squared error of each saved model on today's accounts, beside the least that as many bands can reach."""
    points = metric_points(read_account_totals(spark, base_dir))
    models = model_errors(points, read_cut_points(spark, table_path(base_dir, "cut_points")))
    fits = fit_band_counts(points, sorted({m["bands"] for m in models})) if models else {}
    rows = []
    for m in models:
        found, scale = fits.get(m["dimension"], {}), 100 ** SCALE[m["dimension"]]
        best = found[min(m["bands"], max(found))].cost / scale if found else 0.0
        error = float(m["error"] / scale)
        rows.append((m["model_id"], m["dimension"], m["accounts"], m["above_top"], error, best, max(1.0, error / best) if best else None))
    return spark.createDataFrame(rows, "model_id long, dimension string, accounts long, above_top long, "
                                 "squared_error double, best_squared_error double, error_ratio double")
