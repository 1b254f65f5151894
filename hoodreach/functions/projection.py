"""Transverse Mercator projection between WGS84 degrees and metres.

Uses Krüger's fourth-order series (Karney, "Transverse Mercator with an accuracy of a few
nanometers", 2011), which is accurate to a micrometre within a zone.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from hoodreach.functions.literals import double, point

WGS84_SRID = 4326

# The GRS80 ellipsoid.
_SEMI_MAJOR_M = 6378137.0
_FLATTENING = 1 / 298.257222101

_N = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_RECTIFYING_RADIUS_M = _SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Series coefficients: conformal sphere to plane, plane to sphere, conformal to geodetic latitude.
_FORWARD_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_INVERSE_COEFFS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_LATITUDE_COEFFS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)

# A conversion is a list of steps. Each defines the new x and y as SQL templates over ``{x}`` and ``{y}``,
# so an intermediate value that the next step uses repeatedly is computed only once.
Conversion = Sequence[tuple[str, str]]


def _series_expr(coefficients: Sequence[float], template: str) -> str:
    """Return the sum of each coefficient times ``template``, with ``#`` replaced by 2, 4, 6 and so on."""
    terms = (
        f"{double(c)} * {template.replace('#', f'{2 * j}D')}"
        for j, c in enumerate(coefficients, 1)
    )
    return f"({' + '.join(terms)})"


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator projection on GRS80 whose latitude of origin is the equator."""

    srid: int
    central_meridian: float
    scale: float
    false_easting: float
    false_northing: float = 0.0

    @property
    def from_degrees(self) -> Conversion:
        """Forward projection from longitude and latitude to easting and northing."""
        e = double(_ECCENTRICITY)
        radius = double(self.scale * _RECTIFYING_RADIUS_M)
        east_series = _series_expr(_FORWARD_COEFFS, "cos(# * {y}) * sinh(# * {x})")
        north_series = _series_expr(_FORWARD_COEFFS, "sin(# * {y}) * cosh(# * {x})")
        return [
            (f"radians({{x}} - {double(self.central_meridian)})", "sin(radians({y}))"),
            ("{x}", f"sinh(atanh({{y}}) - {e} * atanh({e} * {{y}}))"),
            ("atanh(sin({x}) / sqrt(1D + {y} * {y}))", "atan2({y}, cos({x}))"),
            (
                f"{double(self.false_easting)} + {radius} * ({{x}} + {east_series})",
                f"{double(self.false_northing)} + {radius} * ({{y}} + {north_series})",
            ),
        ]

    @property
    def to_degrees(self) -> Conversion:
        """Inverse projection from easting and northing to longitude and latitude."""
        radius = double(self.scale * _RECTIFYING_RADIUS_M)
        east_series = _series_expr(_INVERSE_COEFFS, "cos(# * {y}) * sinh(# * {x})")
        north_series = _series_expr(_INVERSE_COEFFS, "sin(# * {y}) * cosh(# * {x})")
        latitude_series = _series_expr(_LATITUDE_COEFFS, "sin(# * {y})")
        return [
            (
                f"({{x}} - {double(self.false_easting)}) / {radius}",
                f"({{y}} - {double(self.false_northing)}) / {radius}",
            ),
            (f"{{x}} - {east_series}", f"{{y}} - {north_series}"),
            ("atan2(sinh({x}), cos({y}))", "asin(sin({y}) / cosh({x}))"),
            (
                f"{double(self.central_meridian)} + degrees({{x}})",
                f"degrees({{y}} + {latitude_series})",
            ),
        ]

    def convergence(self, lon: str, lat: str) -> str:
        """Return the grid convergence: the counter-clockwise angle in radians from grid north to true north."""
        return f"atan(tan(radians({lon} - {double(self.central_meridian)})) * sin(radians({lat})))"


MTM_ZONE_9 = TransverseMercator(
    srid=32189, central_meridian=-76.5, scale=0.9999, false_easting=304800.0
)


def convert_ring(ring: str, conversion: Conversion) -> str:
    """Apply a coordinate conversion to every vertex of a ring."""
    for step in conversion:
        x, y = (template.format(x="_v.x", y="_v.y") for template in step)
        ring = f"transform({ring}, _v -> {point(x, y)})"
    return ring


def convert_shape(shape: str, conversion: Conversion) -> str:
    """Apply a coordinate conversion to every vertex of a shape, preserving its structure."""
    return f"transform({shape}, _polygon -> transform(_polygon, _ring -> {convert_ring('_ring', conversion)}))"


def great_circle_m(
    lat1: str, lon1: str, lat2: str, lon2: str, radius_m: float = 6371008.8
) -> str:
    """Return the haversine distance on a sphere, using the Earth's mean radius by default."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"{double(2 * radius_m)} * atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine}))))"
