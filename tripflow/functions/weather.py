"""Present-weather code to weather class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four weather classes, and the code fragments that select each one.
# Rules are tried in this order and the first match wins, so rain beats snow,
# which beats fog; matching is a case-sensitive substring search.
WEATHER_CLASSES = ("normal", "rain", "snow", "fog")
RAIN_CODES = ("RA", "DZ", "UP")
SNOW_CODES = ("SN", "SG", "IC", "PL", "GR", "GS")
FOG_CODES = ("BR", "FG", "FU", "SA")


def _any_of(code: Column, fragments: tuple[str, ...]) -> Column:
    cond = code.contains(fragments[0])
    for frag in fragments[1:]:
        cond = cond | code.contains(frag)
    return cond


def weather_class(code: Column | str) -> Column:
    """Class of a raw code such as ``'-RA:02 BR:1 |RA:61 |RA'``.

    NULL, empty and unlisted codes (``'HZ'``, lower-case ``'ra'``) are
    ``'normal'``.
    """
    code = F.col(code) if isinstance(code, str) else code
    return (
        F.when(code.isNull(), F.lit("normal"))
        .when(_any_of(code, RAIN_CODES), F.lit("rain"))
        .when(_any_of(code, SNOW_CODES), F.lit("snow"))
        .when(_any_of(code, FOG_CODES), F.lit("fog"))
        .otherwise(F.lit("normal"))
    )
