"""Whether the sun is above the horizon at a site, as a Column expression.

The sun's declination and the equation of time follow Spencer's Fourier series ("Fourier series
representation of the position of the sun", 1971).  Time parts are UTC and longitude is positive
east.  The horizon allows for refraction and the solar disc: zenith 90.833 degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarspark.functions.timefns import _col, seconds_of_day

# Spencer (1971) coefficients: equation of time (minutes, scaled by 229.18) and declination (radians).
EOT_SCALE = 229.18
EOT_COEFFS = (0.000075, 0.001868, -0.032077, -0.014615, -0.040849)
DECL_COEFFS = (0.006918, -0.399912, 0.070257, -0.006758, 0.000907, -0.002697, 0.00148)
HORIZON_ZENITH_DEG = 90.833


def daytime(utc_ts, lat, lon) -> Column:
    """True when the sun is above the horizon at ``lat``, ``lon`` (degrees) at UTC ``utc_ts``."""
    t = _col(utc_ts)
    g = F.lit(2 * math.pi / 365.0) * (F.dayofyear(t) - 1 + (F.hour(t) - 12) / F.lit(24.0))
    a0, a1, b1, a2, b2 = EOT_COEFFS
    eot = F.lit(EOT_SCALE) * (F.lit(a0) + a1 * F.cos(g) + b1 * F.sin(g) + a2 * F.cos(2 * g) + b2 * F.sin(2 * g))
    d0, d1, e1, d2, e2, d3, e3 = DECL_COEFFS
    decl = (F.lit(d0) + d1 * F.cos(g) + e1 * F.sin(g) + d2 * F.cos(2 * g) + e2 * F.sin(2 * g)
            + d3 * F.cos(3 * g) + e3 * F.sin(3 * g))
    minute_of_day = seconds_of_day(t) / F.lit(60.0)
    hour_angle = F.radians((minute_of_day + eot + 4 * _col(lon)) / F.lit(4.0) - 180)
    phi = F.radians(_col(lat))
    cos_zenith = F.sin(phi) * F.sin(decl) + F.cos(phi) * F.cos(decl) * F.cos(hour_angle)
    return cos_zenith > F.lit(math.cos(math.radians(HORIZON_ZENITH_DEG)))
