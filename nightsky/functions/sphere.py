"""Geometry on the unit sphere. A vector `v` is stored as the three columns `v_x`, `v_y` and `v_z`.

Using vectors rather than angles avoids special cases at RA 0 and at the poles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

AXES = ("x", "y", "z")

# J2000 frame definitions in degrees (ESA 1997, The Hipparcos and Tycho Catalogues, vol. 1, 1.5.3).
OBLIQUITY = 23.4392911
GALACTIC_POLE_RA = 192.85948
GALACTIC_POLE_DEC = 27.12825
GALACTIC_LONGITUDE_OF_POLE = 122.93192


def vector_columns(name: str, *components: str) -> dict[str, Column]:
    """Build a `withColumns` mapping from the SQL expressions of a vector's three components."""
    return {
        f"{name}_{axis}": expr(sql) for axis, sql in zip(AXES, components, strict=True)
    }


def unit_vector(
    name: str, ra: str = "ra_deg", dec: str = "dec_deg"
) -> dict[str, Column]:
    ra, dec = f"radians({ra})", f"radians({dec})"
    return vector_columns(
        name, f"cos({dec}) * cos({ra})", f"cos({dec}) * sin({ra})", f"sin({dec})"
    )


def tangent_axes(
    east: str, north: str, ra: str = "ra_deg", dec: str = "dec_deg"
) -> dict[str, Column]:
    """Return the unit vectors that point east and north at a position."""
    ra, dec = f"radians({ra})", f"radians({dec})"
    return vector_columns(east, f"-sin({ra})", f"cos({ra})", "0D") | vector_columns(
        north, f"-sin({dec}) * cos({ra})", f"-sin({dec}) * sin({ra})", f"cos({dec})"
    )


def interpolate_vector(
    name: str, start: str, end: str, fraction: str
) -> dict[str, Column]:
    """Linearly interpolate between the vectors `start` and `end` by `fraction`."""
    return vector_columns(
        name,
        *(
            f"(1 - {fraction}) * {start}_{axis} + {fraction} * {end}_{axis}"
            for axis in AXES
        ),
    )


def normalize_vector(name: str) -> dict[str, Column]:
    """Scale the vector to unit length. The zero vector stays zero."""
    length = f"greatest(sqrt({_dot(name, name)}), 1e-300)"
    return vector_columns(name, *(f"{name}_{axis} / {length}" for axis in AXES))


def gnomonic_projection(p: str, c: str) -> dict[str, Column]:
    """Project direction `p` onto the tangent plane at `c` as `xi` (east) and `eta` (north), in degrees.

    Both are null on the far hemisphere. `c` must come from `unit_vector`, whose floating-point
    error preserves the right ascension even at a pole.
    """
    cos_dec = f"sqrt({c}_x * {c}_x + {c}_y * {c}_y)"
    offsets = {
        "xi": f"({p}_y * {c}_x - {p}_x * {c}_y) / {cos_dec}",
        "eta": f"({p}_z * {cos_dec} - {c}_z * ({p}_x * {c}_x + {p}_y * {c}_y) / {cos_dec})",
    }
    dot_product = f"({_dot(p, c)})"
    return {
        name: expr(f"if({dot_product} > 0, degrees({sql} / {dot_product}), NULL)")
        for name, sql in offsets.items()
    }


def chord_length(a: str, b: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return expr(
        "sqrt(" + " + ".join(f"pow({a}_{axis} - {b}_{axis}, 2)" for axis in AXES) + ")"
    )


def separation_arcsec(a: str, b: str) -> Column:
    """Return the angular separation of two vectors of any length. Numerically stable from 0 to 180 degrees."""
    cross_norm_sq = " + ".join(
        f"pow({a}_{i} * {b}_{j} - {a}_{j} * {b}_{i}, 2)" for i, j in ("xy", "yz", "zx")
    )
    return expr(f"3600 * degrees(atan2(sqrt({cross_norm_sq}), {_dot(a, b)}))")


def longitude(name: str) -> Column:
    """Return the vector's longitude in degrees, in [0, 360)."""
    return expr(f"pmod(degrees(atan2({name}_y, {name}_x)), 360)")


def latitude(name: str) -> Column:
    return expr(
        f"degrees(atan2({name}_z, sqrt({name}_x * {name}_x + {name}_y * {name}_y)))"
    )


def rotate_to_frame(frame: str, equatorial: str) -> dict[str, Column]:
    """Rotate an equatorial vector into the ecliptic or galactic frame. Output columns are prefixed with `frame`."""
    matrix = _ROTATIONS[frame].tolist()
    return vector_columns(
        frame,
        *(
            " + ".join(f"{k!r}D * {equatorial}_{axis}" for k, axis in zip(row, AXES))
            for row in matrix
        ),
    )


def _dot(a: str, b: str) -> str:
    return " + ".join(f"{a}_{axis} * {b}_{axis}" for axis in AXES)


def _rotation_matrix(axis: str, degrees: float) -> np.ndarray:
    """Return the matrix that rotates the coordinate frame about `axis`."""
    cos = np.cos(np.radians(degrees))
    sin = np.sin(np.radians(degrees))
    x_rotation = np.array([[1, 0, 0], [0, cos, sin], [0, -sin, cos]])
    return np.roll(x_rotation, AXES.index(axis), axis=(0, 1))


_ROTATIONS = {
    "ecliptic": _rotation_matrix("x", OBLIQUITY),
    "galactic": (
        _rotation_matrix("z", 180 - GALACTIC_LONGITUDE_OF_POLE)
        @ _rotation_matrix("y", 90 - GALACTIC_POLE_DEC)
        @ _rotation_matrix("z", GALACTIC_POLE_RA)
    ),
}
