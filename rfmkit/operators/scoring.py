"""RFM scoring: fit least-squares bands per metric, then score with one projection.

``fit_rfm`` runs a few aggregation jobs (see ``rfmkit.operators.banding``)
and returns an ``RfmModel`` holding at most five limits per metric. Scoring
with the model is a single ``select`` of literal comparisons: no join, no
shuffle and no Python UDF, so it pipelines with the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmkit.functions.bands import score_by_limits
from rfmkit.functions.dates import encode_date, yyyymmdd
from rfmkit.operators.banding import BandFit, fit_bands, to_decimal

DIMENSIONS = ("recency", "frequency", "monetary")
SCORE_OF = {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"}
# Decimal places kept when a metric is turned into integer units for the fit.
SCALE = {"recency": 0, "frequency": 0, "monetary": 2}


def metric_value(dimension: str, date_encoding: str = "yyyymmdd") -> Column:
    """The metric of a dimension as the number that is banded."""
    if dimension == "recency":
        return encode_date("last_date", date_encoding)
    if dimension == "frequency":
        return F.col("num_tickets")
    if dimension == "monetary":
        return F.col("amount")
    raise ValueError(f"unknown dimension '{dimension}'")


def _units_type(df: DataFrame, dimensions: Iterable[str]) -> str:
    """bigint, or a decimal if the largest amount is too large for it.

    Only amounts of a type that allows such numbers are looked at.
    """
    if "monetary" in dimensions:
        kind = df.schema["amount"].dataType
        if isinstance(kind, T.DecimalType) and kind.precision > 18:
            largest = df.agg(F.max(F.abs("amount"))).first()[0]
            if largest is not None and largest * 10 ** SCALE["monetary"] >= 1 << 62:
                return "decimal(38,0)"
    return "bigint"


def metric_points(df: DataFrame, dimensions: Iterable[str] = DIMENSIONS,
                  date_encoding: str = "yyyymmdd", keep: Iterable[str] = ()) -> DataFrame:
    """(dimension, value) rows, one per input row and non-NULL metric.

    All metrics go through one frame so that they share every fitting job. Columns named in
    ``keep`` stand before these two.
    """
    dims = list(dimensions)
    kind = _units_type(df, dims)

    def units(dimension: str) -> Column:
        value = metric_value(dimension, date_encoding)
        return (value * F.lit(10 ** SCALE[dimension]) if SCALE[dimension] else value).cast(kind)

    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), units(d).alias("value")) for d in dims])
    return (df.select(*keep, F.inline(pairs))
            .where(F.col("value").isNotNull()))


def check_no_nulls(df: DataFrame, dimensions: Iterable[str] = DIMENSIONS) -> None:
    """Raise before any write when a metric to be fitted has a NULL value."""
    source = {"recency": "last_date", "frequency": "num_tickets", "monetary": "amount"}
    cols = [source[d] for d in dimensions]
    if not cols:
        return
    row = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in cols]).first()
    bad = {c: int(row[c] or 0) for c in cols if (row[c] or 0) > 0}
    if bad:
        raise ValueError(f"NULL metric values would be left unscored: {bad}; "
                         "pass nulls='skip' to score them NULL")


@dataclass
class RfmModel:
    """Band limits per dimension; a value scores i when in (limit i-1, limit i]."""

    limits: dict[str, list]
    weights: dict[str, list[int]] = field(default_factory=dict)
    costs: dict[str, float] = field(default_factory=dict)
    date_encoding: str = "yyyymmdd"
    model_id: int | None = None
    fitted_at: _dt.datetime | None = None

    def score_column(self, dimension: str, clamp: bool = False) -> Column:
        """Score of one dimension as a Column over the summary columns."""
        if dimension not in self.limits:
            raise KeyError(f"model has no limits for '{dimension}'")
        return score_by_limits(metric_value(dimension, self.date_encoding),
                               self.limits[dimension], clamp=clamp)

    def transform(self, df: DataFrame, clamp: bool = False,
                  dimensions: Iterable[str] | None = None) -> DataFrame:
        """Add date_key and the score columns; one projection, no shuffle."""
        dims = [d for d in (dimensions or DIMENSIONS) if d in self.limits]
        cols = {SCORE_OF[d]: self.score_column(d, clamp) for d in dims}
        return df.withColumns(cols)

    def limits_frame(self, spark: SparkSession) -> DataFrame:
        """(dimension, score, lower_limit, upper_limit, accounts) per band."""
        rows = []
        for dim in DIMENSIONS:
            if dim not in self.limits:
                continue
            lims = self.limits[dim]
            counts = self.weights.get(dim, [None] * len(lims))
            for i, lim in enumerate(lims, start=1):
                lower = Decimal(lims[i - 2]) if i > 1 else None
                rows.append((dim, i, lower, Decimal(lim), counts[i - 1]))
        schema = T.StructType([
            T.StructField("dimension", T.StringType()),
            T.StructField("score", T.IntegerType()),
            T.StructField("lower_limit", T.DecimalType(28, 2)),
            T.StructField("upper_limit", T.DecimalType(28, 2)),
            T.StructField("accounts", T.LongType()),
        ])
        return spark.createDataFrame(rows, schema)

    def cut_points_frame(self, spark: SparkSession) -> DataFrame:
        """The limits in the saved-model layout of cut_points."""
        schema = T.StructType([
            T.StructField("model_id", T.LongType()),
            T.StructField("dimension", T.StringType()),
            T.StructField("score", T.IntegerType()),
            T.StructField("upper_limit", T.DecimalType(28, 2)),
            T.StructField("fitted_at", T.TimestampType()),
        ])
        rows = [(self.model_id, dim, i, Decimal(lim), self.fitted_at)
                for dim in DIMENSIONS if dim in self.limits
                for i, lim in enumerate(self.limits[dim], start=1)]
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the limits as a new model in the cut_points layout."""
        if self.model_id is None:
            self.model_id = int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1000)
        if self.fitted_at is None:
            self.fitted_at = _dt.datetime.now(_dt.timezone.utc)
        self.cut_points_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)
        return path

    @staticmethod
    def from_cut_points(cut_points: DataFrame, model_id: int | None = None,
                        date_encoding: str = "yyyymmdd") -> "RfmModel":
        """Load one saved model; by default the one fitted last.

        Only that model's rows reach the driver: a handful per dimension.
        """
        if model_id is None:
            latest = (cut_points.orderBy(F.col("fitted_at").desc(), F.col("model_id").desc())
                      .select("model_id").first())
            if latest is None:
                raise ValueError("no saved model to score with")
            model_id = int(latest["model_id"])
        rows = (cut_points.where(F.col("model_id") == F.lit(model_id))
                .select("dimension", "score", "upper_limit", "fitted_at").distinct().collect())
        if not rows:
            raise ValueError(f"model {model_id} does not exist")
        limits: dict[str, list] = {}
        fitted = None
        for r in sorted(rows, key=lambda r: (r["dimension"], r["score"])):
            lim = r["upper_limit"]
            limits.setdefault(r["dimension"], []).append(
                lim if r["dimension"] == "monetary" else int(lim))
            fitted = r["fitted_at"]
        return RfmModel(limits=limits, date_encoding=date_encoding, model_id=model_id,
                        fitted_at=fitted)


def _limits_from_fit(dim: str, fit: BandFit) -> list:
    if SCALE[dim]:
        return [to_decimal(v, SCALE[dim]) for v in fit.limits]
    return list(fit.limits)


def fit_rfm(df: DataFrame, k: int = 5, dimensions: Iterable[str] = DIMENSIONS,
            date_encoding: str = "yyyymmdd", nulls: str = "skip",
            tolerance: float | None = None, method: str = "exact",
            seed: int = 42) -> RfmModel:
    """Fit k least-squares bands on each metric of an account summary.

    ``df`` has the roles last_date, num_tickets and amount. Each metric is
    fitted alone on its non-NULL rows, every row counting once. With
    nulls='error' a NULL metric raises before anything is fitted.
    method='exact' finds the least-squares optimum (or, with ``tolerance``,
    a split provably within that fraction of it); method='mllib' uses a
    seeded random-start MLlib k-means instead.
    """
    dims = list(dimensions)
    if nulls == "error":
        check_no_nulls(df, dims)
    elif nulls != "skip":
        raise ValueError("nulls must be 'skip' or 'error'")
    if method == "mllib":
        from rfmkit.operators.random_start import fit_rfm_random_start
        model = fit_rfm_random_start(df, k=k, seed=seed, dimensions=dims,
                                     date_encoding=date_encoding)
        return model
    if method != "exact":
        raise ValueError("method must be 'exact' or 'mllib'")
    fits = fit_bands(metric_points(df, dims, date_encoding), k=k, tolerance=tolerance,
                     dimensions=dims)
    return RfmModel(
        limits={d: _limits_from_fit(d, fits[d]) for d in dims},
        weights={d: fits[d].weights for d in dims},
        costs={d: fits[d].cost for d in dims},
        date_encoding=date_encoding,
    )


def fit_known_metrics(summary: DataFrame) -> RfmModel:
    """A model of those metrics that at least one account has.

    ``summary`` is read more than once and should be a stored table.
    """
    source = {"recency": "last_date", "frequency": "num_tickets", "monetary": "amount"}
    seen = summary.agg(*(F.count(metric).alias(dim) for dim, metric in source.items())).first()
    return fit_rfm(summary, dimensions=[dim for dim in source if seen[dim]])


def with_scores(summary: DataFrame, model: RfmModel, clamp: bool = False) -> DataFrame:
    """An account summary with date_key and its scores; metrics that the model lacks score NULL."""
    unscored = {SCORE_OF[dim]: F.lit(None).cast("int") for dim in DIMENSIONS if dim not in model.limits}
    scored = (model.transform(summary.withColumn("date_key", yyyymmdd("last_date")), clamp=clamp)
              .withColumns(unscored))
    return scored.select("account_id", "last_date", "date_key", "num_tickets", "amount", *SCORE_OF.values())


def score_summary(summary: DataFrame) -> DataFrame:
    """An account summary with date_key and the scores of its own fit.

    A metric that no account has is scored NULL. ``summary`` is read more than once and should
    be a stored table.
    """
    return with_scores(summary, fit_known_metrics(summary))
