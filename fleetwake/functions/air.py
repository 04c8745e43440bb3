"""Air quality index (AQI) conversion, bands and colours, and the reference pollution field."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions.common import ColumnOrName, as_column, clamp
from fleetwake.functions.geo import BASE_LATITUDE, BASE_LONGITUDE

# Intercept and slope of the linear mapping from raw sensor values (0..1) to AQI.
INDEX_FLOOR, INDEX_SPAN = 70, 50

# Inclusive upper AQI bound of each band; higher values fall in the hazard band.
BAND_LIMITS = {"good": 50, "moderate": 100, "unhealthy": 150}
WORST_BAND = "hazard"
BANDS = (*BAND_LIMITS, WORST_BAND)

# Colour scale: green up to an AQI of 50, shifting to red (hue 0) over the next 90 points.
GREEN_HUE, GREEN_UP_TO, HUE_SPAN = 128.0, 50, 90

# Reference field parameters: mean, spatial and temporal scale factors, and wave components as
# (wave function, amplitude, northward frequency, eastward frequency, temporal frequency).
FIELD_MEAN = 0.52
FIELD_PER_DEGREE = 28.0
FIELD_PER_SECOND = 0.0008
FIELD_WAVES = (
    (F.sin, 0.24, 0.8, 0.35, 1.0),
    (F.sin, 0.16, -0.25, 0.9, -0.7),
    (F.cos, 0.08, 1.2, -0.55, 0.4),
)


def aqi_from_raw(raw: ColumnOrName = "air_quality_raw") -> Column:
    """Convert a raw sensor value to AQI, rounding half to even. Values outside 0..1 return null."""
    raw = as_column(raw)
    return F.when(raw.between(0, 1), F.rint(raw * INDEX_SPAN + INDEX_FLOOR).cast("int"))


def aqi_band(aqi: ColumnOrName = "air_quality_index") -> Column:
    """Return the AQI band. Upper bounds are inclusive, so 100 is moderate even though it triggers an alert."""
    aqi = as_column(aqi)
    band_exprs = [F.when(aqi <= limit, band) for band, limit in BAND_LIMITS.items()]
    return F.coalesce(*band_exprs, F.when(aqi.isNotNull(), WORST_BAND))


def aqi_hue(aqi: ColumnOrName = "air_quality_index") -> Column:
    """Return the hue used to display an AQI value on the map."""
    red_fraction = clamp(
        (as_column(aqi).cast("double") - GREEN_UP_TO) / HUE_SPAN, 0.0, 1.0
    )
    return GREEN_HUE - GREEN_HUE * red_fraction


def expected_raw() -> Column:
    """Return the reference field's raw value at the row's position and ``event_time``."""
    north = (F.col("latitude") - BASE_LATITUDE) * FIELD_PER_DEGREE
    east = (F.col("longitude") - BASE_LONGITUDE) * FIELD_PER_DEGREE
    phase = F.unix_seconds("event_time") * FIELD_PER_SECOND
    waves = (
        wave_fn(north * north_freq + east * east_freq + phase * time_freq) * amplitude
        for wave_fn, amplitude, north_freq, east_freq, time_freq in FIELD_WAVES
    )
    return clamp(sum(waves, F.lit(FIELD_MEAN)), 0.0, 1.0)
