"""Comfort metrics as native Spark expressions.

Inputs are 32-bit floats (temperature, wind speed) and an int (humidity).
Each formula widens its inputs to double, evaluates in the operation order
written below and narrows the result to float exactly once, so the values
equal a double-precision evaluation followed by one rounding.

The formulas are kept as the service has always computed them:

* heat index uses a Fahrenheit-scale linear approximation on Celsius input,
  so it can come out below the air temperature (30 degC at 70% gives 25.99);
* dew point pairs the Magnus constants 17.27 and 243.12;
* wind chill uses the km/h coefficients with the speed passed unconverted,
  so m/s input understates the chill.  A speed stored as the float 4.8
  widens to 4.80000019 and therefore passes the ``> 4.8`` test.

Where an unguarded evaluation would fail (a null input, humidity <= 0 in the
logarithm) the result is null instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Magnus-form dew point constants.
DEW_A = 17.27
DEW_B = 243.12

# Wind chill applies at or below this temperature (degC) and above this speed.
CHILL_MAX_TEMPERATURE = 10.0
CHILL_MIN_SPEED = 4.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wide(c: Column | str) -> Column:
    return _col(c).cast("double")


def heat_index(temperature: Column | str, humidity: Column | str) -> Column:
    """0.5 * (T + 61 + (T - 68) * 1.2 + H * 0.094); a null T or H counts as 0."""
    t = F.coalesce(_wide(temperature), F.lit(0.0))
    h = F.coalesce(_wide(humidity), F.lit(0.0))
    value = F.lit(0.5) * (t + F.lit(61.0) + (t - F.lit(68.0)) * F.lit(1.2) + h * F.lit(0.094))
    return value.cast("float")


def dew_point(temperature: Column | str, humidity: Column | str) -> Column:
    """b * g / (a - g) with g = a * T / (b + T) + ln(H / 100).

    Null when T or H is null or H <= 0, where the logarithm is undefined.
    """
    t = _wide(temperature)
    h = _wide(humidity)
    g = F.try_divide(F.lit(DEW_A) * t, F.lit(DEW_B) + t) + F.log(h / F.lit(100.0))
    value = F.try_divide(F.lit(DEW_B) * g, F.lit(DEW_A) - g)
    defined = t.isNotNull() & h.isNotNull() & (h > F.lit(0.0))
    return F.when(defined, value).cast("float")


def wind_chill(temperature: Column | str, wind_speed: Column | str) -> Column:
    """13.12 + 0.6215 T - 11.37 V^0.16 + 0.3965 T V^0.16 when cold and windy, else T.

    "Cold and windy" is T <= 10 and V > 4.8.  Null when T is null, or when it
    is cold and V is null.  A NaN speed never counts as windy (Spark orders
    NaN above every number, so it is excluded explicitly).
    """
    t = _wide(temperature)
    v = _wide(wind_speed)
    v16 = F.pow(v, F.lit(0.16))
    chill = F.lit(13.12) + F.lit(0.6215) * t - F.lit(11.37) * v16 + F.lit(0.3965) * t * v16
    cold = t <= F.lit(CHILL_MAX_TEMPERATURE)
    windy = (v > F.lit(CHILL_MIN_SPEED)) & ~F.isnan(v)
    value = (F.when(t.isNull(), F.lit(None).cast("double"))
             .when(cold & v.isNull(), F.lit(None).cast("double"))
             .when(cold & windy, chill)
             .otherwise(t))
    return value.cast("float")


def with_comfort_metrics(df: DataFrame, temperature: str = "temperature",
                         humidity: str = "humidity", wind_speed: str = "wind_speed") -> DataFrame:
    """Add heat_index, dew_point and wind_chill, keeping every row and column."""
    return df.withColumns({
        "heat_index": heat_index(temperature, humidity),
        "dew_point": dew_point(temperature, humidity),
        "wind_chill": wind_chill(temperature, wind_speed),
    })
