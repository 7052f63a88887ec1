"""Candidate model specifications: validation and the series-by-model task grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALGORITHMS = ("ols", "ridge", "gamma_glm")
MAX_SPEC_ROWS = 10_000


def spec_checks(specs: DataFrame) -> DataFrame:
    """``reason`` is the first failing check (NULL when valid)."""
    cp = F.col("changepoints")
    lags = F.col("lag_orders")
    checks = [
        (~F.coalesce(F.col("algorithm").isin(list(ALGORITHMS)), F.lit(False)), "algorithm"),
        (~F.coalesce(F.col("growth") == "linear", F.lit(False)), "growth"),
        (F.coalesce((F.col("yearly_order") < 0) | (F.col("quarterly_order") < 0)
                    | (F.col("monthly_order") < 0), F.lit(False)), "negative_order"),
        (F.coalesce((F.col("yearly_order") > 26) | (F.col("quarterly_order") > 6)
                    | (F.col("monthly_order") > 2), F.lit(False)), "order_too_high"),
        (cp.isNotNull() & ~F.coalesce((cp.strength >= 0) & (cp.strength <= 1), F.lit(False)),
         "changepoint_strength"),
        (cp.isNotNull() & ~F.coalesce((cp.resample_days > 0) & (cp.every_days > 0)
                                      & (cp.end_gap_days > 0), F.lit(False)),
         "changepoint_days"),
        (lags.isNotNull() & ((F.size(lags) == 0)
                             | F.exists(lags, lambda v: v.isNull() | (v < 1))), "lag_orders"),
        (F.col("lower_bound").isNull(), "lower_bound"),
    ]
    reason = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return specs.select("config_name", reason.isNull().alias("valid"), reason.alias("reason"))


def chosen_specs(specs: DataFrame, config_names: Sequence[str] | None = None,
                 valid_only: bool = True) -> DataFrame:
    out = specs
    if config_names is not None:
        out = out.filter(F.col("config_name").isin(list(config_names)))
    if valid_only:
        ok = spec_checks(out).filter("valid").select("config_name")
        out = out.join(ok, "config_name", "left_semi")
    return out


def collect_specs(specs: DataFrame) -> list[dict]:
    """Model specifications as driver-side configuration (a bounded, validated table)."""
    n = specs.count()
    if n > MAX_SPEC_ROWS:
        raise ValueError(f"{n} model specifications exceed the limit of {MAX_SPEC_ROWS}")
    return [r.asDict(recursive=True) for r in specs.orderBy("config_name").collect()]


def refuse_invalid(specs: DataFrame, config_names: Sequence[str]) -> list[dict]:
    """The named specifications as configuration; unknown or invalid names raise."""
    chosen = specs.filter(F.col("config_name").isin(list(config_names)))
    checks = {r["config_name"]: r["reason"] for r in spec_checks(chosen).collect()}
    missing = sorted(set(config_names) - set(checks))
    bad = {k: v for k, v in checks.items() if v is not None}
    if missing or bad:
        raise ValueError(f"refused model specifications: missing {missing}, invalid {bad}")
    return collect_specs(chosen)


def series_model_grid(series_keys: DataFrame, spec_rows: Sequence[dict]) -> DataFrame:
    """Every series with every chosen model: each key row expands over the (bounded)
    model list, so no cross join is planned."""
    models = F.array(*[F.struct(F.lit(s["config_name"]).alias("config_name"),
                                F.lit(s["algorithm"]).alias("algorithm"))
                       for s in spec_rows])
    cols = series_keys.columns
    return series_keys.select(*cols, F.explode(models).alias("_m")).select(
        *cols, "_m.config_name", "_m.algorithm")
