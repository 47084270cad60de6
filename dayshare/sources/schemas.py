"""Input table schemas and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def _struct(**types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


_DAY = {"country": _TEXT, "brand": _TEXT, "date": _DATE}
_HORIZON = {
    **_DAY,
    "month": _INT,
    "dayweek": _INT,
    "wd": _INT,
    "wd_perc": _DOUBLE,
    "n_nwd_bef": _INT,
    "n_nwd_aft": _INT,
    **{f"n_weekday_{weekday}": _INT for weekday in range(5)},
    "main_channel": _TEXT,
    "ther_area": _TEXT,
    "hospital_rate": _DOUBLE,
}
_HISTORY = {**_HORIZON, "phase": _DOUBLE, "monthly": _DOUBLE}
_PARAMETER_KEY = {"brand": _TEXT, "country": _TEXT, "month": _INT}

HORIZON = _struct(**_HORIZON)
HISTORY = _struct(**_HISTORY)
FEED = _struct(feed_id=_LONG, received_at=_TIME, **_HISTORY | {"date": _TEXT})
PREDICTIONS = _struct(**_DAY, prediction=_DOUBLE)
FORECASTS = _struct(forecast_name=_TEXT, **_DAY, prediction=_DOUBLE)
GAMMA_PARAMS = _struct(**_PARAMETER_KEY, gamma_fit=_TEXT)
NORM_PARAMS = _struct(**_PARAMETER_KEY, norm_fit=_TEXT)
GAMMA_LOG_PARAMS = _struct(
    **_PARAMETER_KEY,
    alpha_gamma_log=_DOUBLE,
    beta_gamma_log=_DOUBLE,
    mu_gamma_log=_DOUBLE,
)
NORM_LOG_PARAMS = _struct(
    **_PARAMETER_KEY, alpha_norm_log=_DOUBLE, beta_norm_log=_DOUBLE
)
MODEL_PARAMS = _struct(
    n_estimators=_INT,
    num_leaves=_INT,
    learning_rate=_DOUBLE,
    subsample=_DOUBLE,
    min_child_samples=_INT,
    colsample_bytree=_DOUBLE,
    reg_alpha=_DOUBLE,
    reg_lambda=_DOUBLE,
)
RUN_LOG = _struct(
    run_id=_LONG,
    logged_at=_TIME,
    preprocessing_params=ArrayType(_TEXT),
    model_params=MODEL_PARAMS,
    errors=ArrayType(_DOUBLE),
    note=_TEXT,
)

TABLES = {
    "phase_history": HISTORY,
    "phase_horizon": HORIZON,
    "phase_feed": FEED,
    "raw_predictions": PREDICTIONS,
    "forecasts": FORECASTS,
    "gamma_params": GAMMA_PARAMS,
    "norm_params": NORM_PARAMS,
    "gamma_log_params": GAMMA_LOG_PARAMS,
    "norm_log_params": NORM_LOG_PARAMS,
    "run_log": RUN_LOG,
}


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing all missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column '{field.name}' is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column '{field.name}' is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise ``SchemaError`` listing any required columns missing from the DataFrame."""
    errors = [
        f"column '{name}' is missing" for name in columns if name not in df.columns
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
