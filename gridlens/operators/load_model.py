"""Additive load model per building: piecewise-linear trend, yearly, weekly and
daily Fourier seasonality and a linear temperature term.

    y(t) = trend(t) + yearly(t) + weekly(t) + daily(t) + beta_T * temperature(t)

The model is linear in its parameters, so fitting a building is a penalised
least-squares problem whose only inputs are the sums ``XᵀX``, ``Xᵀy``, ``yᵀy``
and ``n`` over its rows. Those sums are computed where the rows are: each
task builds its rows' design matrix with NumPy and emits partial sums per
building; a Spark aggregation adds them up; each building's small
``p × p`` system is then solved in one bounded group. No step ever holds a
building's readings in one place, however large the building.

A building with little history can't tell its own yearly shape from its trend,
so seasonal shapes are pooled: from the same sums follows what each building
knows about its seasons once a straight trend and the temperature effect are taken out.
Added up, this gives the portfolio's shapes, relative to a building's mean
load. They enter every building's fit as if it had seen them for ``pooling``
periods of each season. Long histories outweigh them; a building with half a year of
readings follows the portfolio for the months it hasn't seen.

The other priors are in units of the scaled target (``y / max|y|``): slope
changes at the changepoints are Laplace with scale 0.05, the temperature
coefficient Normal with scale 10, base slope and level Normal with scale 5. The noise level is estimated from the residuals of a nearly
unpenalised first solve; the MAP estimate at that noise level is then found
by iteratively reweighted ridge steps (each Laplace term replaced by the
quadratic that touches it at the current estimate), which drives
unneeded slope changes to zero. The 80%
band is a normal predictive interval whose variance adds the residual
noise, the posterior variance of the fitted curve and the variance of
future slope changes (changes arriving at the historical rate with the
historical mean size, which grows with the cube of the time past the last
reading).

Changepoints are evenly spaced over the first 80% of each building's history.

The design matrix is defined once (``design``) and evaluated with NumPy on
batches of rows, for fitting as well as for prediction and components. As column
expressions its 62 terms make a method that the JVM never compiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from gridlens.session import workspace

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
# Name, period in days and Fourier terms.
SEASONS = (("yearly", 365.25, 10), ("weekly", 7.0, 3), ("daily", 1.0, 4))
PRIOR_SCALE = {"level": 5.0, "changepoint": 0.05, "season": 10.0, "temperature": 10.0}
#: Periods of each season that the portfolio's shape counts for in a building's fit.
POOLING = 0.05
INTERVAL_WIDTH = 0.8
Z_INTERVAL = 1.2815515655446004  # standard normal quantile at 0.9: a central 80% band
SECONDS_PER_DAY = 86400.0
COMPONENTS = ("trend", "yearly", "weekly", "daily", "temperature_effect")

STAT_COLUMNS = ("t_min", "t_max", "y_scale", "temp_mean", "temp_sd", "yearly_on", "weekly_on", "daily_on")


def _layout() -> list[tuple[str, str, float]]:
    """(component, feature name, prior scale) for every column of the design matrix, in order."""
    cols = [("trend", "level", PRIOR_SCALE["level"]), ("trend", "slope", PRIOR_SCALE["level"])]
    cols += [("trend", f"changepoint_{j}", PRIOR_SCALE["changepoint"]) for j in range(1, CHANGEPOINTS + 1)]
    for name, _, order in SEASONS:
        for k in range(1, order + 1):
            cols += [(name, f"{name}_sin_{k}", PRIOR_SCALE["season"]), (name, f"{name}_cos_{k}", PRIOR_SCALE["season"])]
    cols.append(("temperature_effect", "temperature", PRIOR_SCALE["temperature"]))
    return cols


LAYOUT = _layout()
P = len(LAYOUT)
CHANGEPOINT_MASK = np.array([name.startswith("changepoint_") for _, name, _ in LAYOUT])
#: Period in days of each column's season, 0 for the others.
PERIOD = np.array([{name: period for name, period, _ in SEASONS}.get(component, 0.0) for component, _, _ in LAYOUT])
LAPLACE_STEPS = 25
#: Buildings whose sums a task holds (about 32 kB each) before it sends them on.
BUILDINGS_HELD = 1000


def design(t_seconds: np.ndarray, temperature: np.ndarray, st: dict[str, np.ndarray]) -> list[np.ndarray]:
    """The ``P`` design columns for times ``t_seconds`` (epoch seconds) and temperatures.

    ``st`` maps each name in ``STAT_COLUMNS`` to the building's statistic in each row.
    """
    span = np.maximum(st["t_max"] - st["t_min"], 1.0)
    t = (t_seconds - st["t_min"]) / span
    days = t_seconds / SECONDS_PER_DAY
    cols = [t * 0.0 + 1.0, t]
    for j in range(1, CHANGEPOINTS + 1):
        cols.append(np.maximum(t - CHANGEPOINT_RANGE * j / CHANGEPOINTS, 0.0))
    for name, period, order in SEASONS:
        on = st[f"{name}_on"]
        for k in range(1, order + 1):
            angle = days * (2.0 * math.pi * k / period)
            cols += [np.sin(angle) * on, np.cos(angle) * on]
    cols.append((temperature - st["temp_mean"]) / st["temp_sd"])
    return cols


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp")).cast("double") / 1e6


def _complete(training: DataFrame) -> DataFrame:
    return training.where(
        F.col("building_id").isNotNull() & F.col("ds").isNotNull() & F.col("y").isNotNull() & F.col("temperature").isNotNull()
    ).select("building_id", _epoch_seconds(F.col("ds")).alias("t_seconds"), "y", "temperature")


def building_statistics(training: DataFrame, seasons: tuple[str, ...] = tuple(name for name, *_ in SEASONS)) -> DataFrame:
    """Per building with at least two complete rows: time span, target scale, temperature standardisation, and a switch per season."""
    rows = _complete(training)
    agg = rows.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t_seconds").alias("t_min"),
        F.max("t_seconds").alias("t_max"),
        F.max(F.abs("y")).alias("_ymax"),
        F.avg("temperature").alias("temp_mean"),
        F.stddev_pop("temperature").alias("_tsd"),
    ).where(F.col("n") >= 2)
    switches = [F.lit(1.0 if name in seasons else 0.0).alias(f"{name}_on") for name, *_ in SEASONS]
    return agg.select(
        "building_id", "n", "t_min", "t_max",
        F.when(F.col("_ymax") > 0, F.col("_ymax")).otherwise(F.lit(1.0)).alias("y_scale"),
        "temp_mean",
        F.when(F.col("_tsd") > 0, F.col("_tsd")).otherwise(F.lit(1.0)).alias("temp_sd"),
        *switches,
    )


_SUMS_SCHEMA = StructType([
    StructField("building_id", LongType()), StructField("i", IntegerType()),
    StructField("j", IntegerType()), StructField("v", DoubleType()),
])


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task and building: upper triangle of ``[X y]ᵀ[X y]`` (index ``P`` is y) and the row count."""
    acc: dict[int, np.ndarray] = {}
    counts: dict[int, int] = {}
    iu, ju = np.triu_indices(P + 1)

    def sent() -> Iterator[pd.DataFrame]:
        for key, m in acc.items():
            yield pd.DataFrame({
                "building_id": np.full(iu.size + 1, key, dtype=np.int64),
                "i": np.append(iu, P + 1).astype(np.int32),
                "j": np.append(ju, P + 1).astype(np.int32),
                "v": np.append(m[iu, ju], float(counts[key])),
            })
        acc.clear()
        counts.clear()

    for pdf in batches:
        for building, part in pdf.groupby("building_id", sort=False):
            st = {c: part[c].to_numpy(dtype=float) for c in STAT_COLUMNS}
            x = np.column_stack(design(part["t_seconds"].to_numpy(dtype=float),
                                       part["temperature"].to_numpy(dtype=float), st))
            y = part["y"].to_numpy(dtype=float) / st["y_scale"]
            xy = np.column_stack([x, y])
            key = int(building)
            acc[key] = acc.get(key, 0.0) + xy.T @ xy
            counts[key] = counts.get(key, 0) + len(part)
            if len(acc) >= BUILDINGS_HELD:
                yield from sent()
    yield from sent()


SOLUTION_SCHEMA = StructType([
    StructField("building_id", LongType()), StructField("sigma", DoubleType()),
    StructField("beta", ArrayType(DoubleType())), StructField("cov", ArrayType(DoubleType())),
])


class _NormalEquations:
    """One building's summed rows: ``a`` is XᵀX, ``b`` Xᵀy, ``yy`` yᵀy."""

    def __init__(self, sums: pd.DataFrame):
        m = np.zeros((P + 2, P + 2))
        m[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["v"].to_numpy()
        self.rows, self.rows_per_day = m[P + 1, P + 1], m[P, P + 1]
        g = np.triu(m[: P + 1, : P + 1])
        g += np.triu(g, 1).T
        self.a, self.b, self.yy = g[:P, :P], g[:P, P], g[P, P]
        self.mean_load = self.b[0] / self.rows

    def fit(self, penalty: np.ndarray, expected: np.ndarray | float = 0.0) -> np.ndarray:
        """Coefficients drawn towards the expected ones."""
        left, right = self.a + np.diag(penalty), self.b + penalty * expected
        try:
            return np.linalg.solve(left, right)
        except np.linalg.LinAlgError:
            return np.linalg.lstsq(left, right, rcond=None)[0]

    def noise(self, beta: np.ndarray) -> float:
        """Variance of what the coefficients leave unexplained."""
        rss = max(self.yy - 2.0 * beta @ self.b + beta @ self.a @ beta, 0.0)
        return max(rss / max(self.rows - int((np.diag(self.a) > 0).sum()), 1.0), 1e-12)

    def loose_noise(self) -> float:
        """The noise variance of a nearly unpenalised fit."""
        return self.noise(self.fit(1e-8 * max(float(np.trace(self.a)) / P, 1.0) + PRECISION * 1e-6))


PRECISION = np.array([1.0 / scale**2 for _, _, scale in LAYOUT])
_EVIDENCE_SCHEMA = "i int, j int, v double"


def season_evidence(sums: pd.DataFrame) -> pd.DataFrame:
    """What one building tells about seasonal shapes relative to its mean load, a day counting the same in every building.

    The normal equations of the seasonal columns after a straight trend and the
    temperature effect were taken out (a bent trend could pass for a season);
    the cell after the last is the weight of the building.
    """
    known, season = _NormalEquations(sums), PERIOD > 0
    other = ~season & ~CHANGEPOINT_MASK
    straight = known.a[other][:, other] + np.diag(known.loose_noise() * PRECISION[other])
    full = np.column_stack([known.a[:, season] * known.mean_load**2, known.b * known.mean_load])
    own = full[season] - known.a[season][:, other] @ np.linalg.lstsq(straight, full[other], rcond=None)[0]
    i, j = np.indices(own.shape)
    values = np.append(own.ravel() / known.rows_per_day, known.mean_load**2)
    return pd.DataFrame({"i": np.append(i.ravel(), len(own)).astype(np.int32), "j": np.append(j.ravel(), 0).astype(np.int32), "v": values})


def seasonal_shapes(sums: DataFrame, pooling: float) -> np.ndarray:
    """The portfolio's coefficient of each design column for a building of mean load 1; 0 for columns that aren't seasonal."""
    shapes, periods = np.zeros(P), PERIOD[PERIOD > 0]
    evidence = sums.groupBy("building_id").applyInPandas(season_evidence, _EVIDENCE_SCHEMA)
    found = evidence.groupBy("i", "j").agg(F.sum("v"), F.count("*")).collect()  # one row for each cell of one small matrix
    if found:
        total = np.zeros((len(periods) + 1, len(periods) + 1))
        total[[row[0] for row in found], [row[1] for row in found]] = [row[2] for row in found]
        ridge = pooling * periods / 2.0 * total[-1, 0] / found[0][3] + 1e-9
        shapes[PERIOD > 0] = np.linalg.solve(total[:-1, :-1] + np.diag(ridge), total[:-1, -1])
    return shapes


def _solver(shapes: np.ndarray, pooling: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def solve_building(sums: pd.DataFrame) -> pd.DataFrame:
        """MAP coefficients, noise level and posterior covariance of one building from its summed normal equations."""
        known, precision = _NormalEquations(sums), PRECISION.copy()
        pooled = pooling * PERIOD / 2.0 * known.rows_per_day
        sigma2, expected = known.loose_noise(), shapes * known.mean_load
        penalty = lambda: sigma2 * precision + pooled
        beta = known.fit(penalty(), expected)
        for _ in range(LAPLACE_STEPS):
            precision[CHANGEPOINT_MASK] = 1.0 / (PRIOR_SCALE["changepoint"] * np.maximum(np.abs(beta[CHANGEPOINT_MASK]), 1e-6))
            previous, beta = beta, known.fit(penalty(), expected)
            if np.max(np.abs(beta - previous)) < 1e-9:
                break
        penalised = known.a + np.diag(penalty())
        sigma2 = known.noise(beta)
        return pd.DataFrame({
            "building_id": [int(sums["building_id"].iloc[0])], "sigma": [math.sqrt(sigma2)],
            "beta": [beta.tolist()], "cov": [(sigma2 * np.linalg.pinv(penalised)).ravel().tolist()],
        })

    return solve_building


def fit_load_models(training: DataFrame, seasons: tuple[str, ...] = tuple(name for name, *_ in SEASONS), pooling: float = POOLING) -> DataFrame:
    """One model row per building with at least two complete training rows.

    ``seasons`` names the seasons to fit. ``pooling`` is how many periods of each
    season the portfolio's shape counts for in a building's fit; at 0 every
    building is fitted on its own. Columns: the building statistics, ``sigma``
    and ``beta`` (scaled units) and ``cov``, the flattened posterior covariance
    of ``beta``.
    """
    spark = training.sparkSession
    stats = building_statistics(training, seasons)
    rows = _complete(training).join(stats.drop("n"), "building_id")
    sums = (
        rows.select("building_id", "t_seconds", "y", "temperature", *STAT_COLUMNS)
        .mapInPandas(_partial_sums, _SUMS_SCHEMA)
        .groupBy("building_id", "i", "j")
        .agg(F.sum("v").alias("v"))
    )
    days = F.greatest((F.col("t_max") - F.col("t_min")) / SECONDS_PER_DAY, F.lit(1.0))
    per_day = stats.select("building_id", F.lit(P).alias("i"), F.lit(P + 1).alias("j"), (F.col("n") / days).alias("v"))
    path = workspace(spark, "load-model-sums")
    sums.unionByName(per_day).write.parquet(path)
    sums = spark.read.schema(_SUMS_SCHEMA).parquet(path)
    shapes = seasonal_shapes(sums, pooling) if pooling else np.zeros(P)
    return stats.join(sums.groupBy("building_id").applyInPandas(_solver(shapes, pooling), SOLUTION_SCHEMA), "building_id")


def temperature_effects(models: DataFrame) -> DataFrame:
    """Per building: the fitted change in kWh per reading for each degree."""
    effect = F.element_at("beta", -1) * F.col("y_scale") / F.col("temp_sd")
    return models.select("building_id", effect.alias("effect_kwh_per_degree"))


_PARTS = (*COMPONENTS, "yhat_raw")


def _split(t_seconds: pa.Array, temperature: pa.Array, beta: pa.Array, *statistics: pa.Array) -> pa.Array:
    """The components of each row and their sum; null where the time or a temperature that counts is missing."""
    t, warm, scale, *st = (x.to_numpy(zero_copy_only=False) for x in (t_seconds, temperature, *statistics))
    coefficients = beta.flatten().to_numpy(zero_copy_only=False).reshape(-1, P)
    found = {name: np.zeros(len(t)) for name in COMPONENTS}
    for (name, _, _), column, k in zip(LAYOUT, design(t, warm, dict(zip(STAT_COLUMNS, st))), range(P)):
        found[name] += column * coefficients[:, k]
    values = [found[name] * scale for name in COMPONENTS]
    no_time = t_seconds.is_null().to_numpy(zero_copy_only=False)
    no_effect = no_time | temperature.is_null().to_numpy(zero_copy_only=False)
    missing = [no_effect if name == "temperature_effect" else no_time for name in COMPONENTS]
    return pa.StructArray.from_arrays([pa.array(v, mask=m) for v, m in zip([*values, sum(values)], [*missing, no_effect])], list(_PARTS))


def components(frame: DataFrame, models: DataFrame) -> DataFrame:
    """Each ``building_id, ds, temperature`` row split into the model's components (kWh per interval).

    ``yhat_raw`` is the sum of the five components. Rows of buildings
    without a model drop out; a NULL temperature gives NULL for the
    temperature effect and ``yhat_raw``.
    """
    split = F.arrow_udf(_split, ", ".join(f"{name} double" for name in _PARTS))
    model = models.select("building_id", F.struct("beta", *STAT_COLUMNS).alias("_model"))
    statistics = [F.col(f"_model.{c}") for c in ("y_scale", *STAT_COLUMNS)]
    parts = split(_epoch_seconds(F.col("ds")), F.col("temperature").cast("double"), F.col("_model.beta"), *statistics)
    return frame.join(model, "building_id").select(*frame.columns, parts.alias("_parts")).select(*frame.columns, "_parts.*")


_BAND_SCHEMA = StructType([
    StructField("building_id", LongType()), StructField("_t_key", LongType()), StructField("half_width", DoubleType()),
])


def _band(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or model.empty:
        return pd.DataFrame({"building_id": [], "_t_key": [], "half_width": []})
    m = model.iloc[0]
    st = {c: np.full(len(rows), float(m[c])) for c in STAT_COLUMNS}
    x = np.column_stack(design(rows["t_seconds"].to_numpy(dtype=float), rows["temperature"].to_numpy(dtype=float), st))
    cov = np.asarray(m["cov"], dtype=float).reshape(P, P)
    changes = np.abs(np.asarray(m["beta"], dtype=float)[2 : 2 + CHANGEPOINTS])
    past_end = np.maximum(x[:, 1] - 1.0, 0.0)
    future_trend = CHANGEPOINTS * 2.0 * float(changes.mean()) ** 2 * past_end**3 / 3.0
    var = float(m["sigma"]) ** 2 + np.einsum("ij,jk,ik->i", x, cov, x) + future_trend
    return pd.DataFrame({
        "building_id": rows["building_id"].to_numpy(), "_t_key": rows["_t_key"].to_numpy(),
        "half_width": Z_INTERVAL * np.sqrt(np.maximum(var, 0.0)) * float(m["y_scale"]),
    })


def collapse_regressors(regressors: DataFrame) -> DataFrame:
    """One temperature per future hour: duplicate weather rows for a date are averaged."""
    return regressors.groupBy("building_id", "step", "ds").agg(F.avg("temperature").alias("temperature"))


def predict(frame: DataFrame, models: DataFrame) -> DataFrame:
    """``frame`` (``building_id, ds, temperature`` and any other columns, one row per building and ``ds``)
    with the unclipped prediction ``_yhat`` and the band half-width ``half_width``.

    The point prediction comes from the same column expressions as
    ``components``; only the band width (which needs the posterior
    covariance) is computed per building in a bounded cogrouped step over
    the frame's rows of that building.
    """
    key = F.unix_micros(F.col("ds").cast("timestamp"))
    point = components(frame, models).withColumn("_t_key", key).drop(*COMPONENTS).withColumnRenamed("yhat_raw", "_yhat")
    timed = frame.where(F.col("temperature").isNotNull()).select(
        (F.col("building_id") + 0).alias("building_id"), key.alias("_t_key"), _epoch_seconds(F.col("ds")).alias("t_seconds"),
        "temperature",
    )
    widths = (
        timed.groupBy("building_id")
        .cogroup(models.select((F.col("building_id") + 0).alias("building_id"), *STAT_COLUMNS, "sigma", "beta", "cov").groupBy("building_id"))
        .applyInPandas(_band, _BAND_SCHEMA)
    )
    return point.join(widths, ["building_id", "_t_key"], "left").drop("_t_key")


def _clip(c: Column) -> Column:
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def forecast(models: DataFrame, regressors: DataFrame) -> DataFrame:
    """``yhat`` and its 80% band for every future hour of every modelled building, each clipped at 0."""
    predicted = predict(collapse_regressors(regressors), models)
    return predicted.select(
        "building_id", "step", "ds",
        _clip(F.col("_yhat")).alias("yhat"),
        _clip(F.col("_yhat") - F.col("half_width")).alias("yhat_lower"),
        _clip(F.col("_yhat") + F.col("half_width")).alias("yhat_upper"),
    )


def backtest(training: DataFrame, holdout_days: int = 2, pooling: float = POOLING) -> DataFrame:
    """Held-out accuracy per building: fit on all but the last ``holdout_days`` of its training rows, score those.

    Returns per building the held-out rows compared, MAE, MAPE (over rows with
    non-zero actuals), RMSE, mean bias and the share of actuals inside the
    80% band. Buildings too short to fit on the earlier part drop out.
    """
    last = training.groupBy("building_id").agg(F.max("ds").alias("_last"))
    cut = F.col("_last") - F.make_dt_interval(days=F.lit(holdout_days))
    marked = training.where(F.col("building_id").isNotNull()).join(last, "building_id").withColumn("_held", F.col("ds") > cut)
    models = fit_load_models(marked.where(~F.col("_held")).drop("_held", "_last"), pooling=pooling)
    held = marked.where(F.col("_held") & F.col("y").isNotNull() & F.col("temperature").isNotNull())
    points = held.groupBy("building_id", "ds").agg(F.avg("temperature").alias("temperature"))
    predicted = predict(points, models).select("building_id", "ds", "_yhat", "half_width")
    pairs = held.select("building_id", "ds", "y").join(predicted, ["building_id", "ds"])
    yhat = _clip(F.col("_yhat"))
    err = F.col("y") - yhat
    inside = (F.col("y") >= _clip(F.col("_yhat") - F.col("half_width"))) & (F.col("y") <= _clip(F.col("_yhat") + F.col("half_width")))
    return pairs.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg(F.abs(err)).alias("mae"),
        (F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))) * 100).alias("mape"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("mbe"),
        F.avg(inside.cast("double")).alias("band_coverage"),
    ).orderBy("building_id")


def training_points(training: DataFrame) -> DataFrame:
    """One ``building_id, ds, temperature`` row per distinct training time (duplicate weather rows averaged)."""
    return training.where(F.col("building_id").isNotNull() & F.col("ds").isNotNull()).groupBy("building_id", "ds").agg(
        F.avg("temperature").alias("temperature")
    )


def forecast_components(training: DataFrame, regressors: DataFrame, models: DataFrame) -> DataFrame:
    """Components at every distinct training time and future hour of each modelled building."""
    future = collapse_regressors(regressors).select("building_id", "ds", "temperature")
    frame = training_points(training).unionByName(future)
    return components(frame, models).select("building_id", "ds", *COMPONENTS, "yhat_raw")
