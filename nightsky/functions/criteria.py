"""Selection criteria for objects, detections and images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from nightsky.sources.schemas import IS_COMPLETE_IMAGE_SQL

# Minor-planet numbers of bodies that are also comets.
NUMBERED_COMETS = (
    "2060",
    "4015",
    "7968",
    "60558",
    "118401",
    "300163",
    "323137",
    "457175",
)

MAX_UNCERTAINTY_ARCSEC = 150.0
OUTBURST_THRESHOLD = 3.0
MAX_MAG_ERR = 0.2


def match_comet_rule(numbered_comets: Sequence[str] = NUMBERED_COMETS) -> Column:
    """Return the first comet rule that `desg` matches, or null if none does. `desg` is not normalized."""
    desg = col("desg")
    return (
        when(desg.rlike("^[ACP]"), "prefix")
        .when(desg.rlike(r"[0-9]P\z"), "suffix")
        .when(desg.isin(list(numbered_comets)), "listed")
    )


def is_well_located(limit_arcsec: float = MAX_UNCERTAINTY_ARCSEC) -> Column:
    """Return whether the position uncertainty is strictly below the limit, or null if it is unknown."""
    return expr("ra3sig * ra3sig + dec3sig * dec3sig") < limit_arcsec**2


def position_uncertainty() -> Column:
    return expr("sqrt(ra3sig * ra3sig + dec3sig * dec3sig)")


def is_well_measured(max_err: float = MAX_MAG_ERR) -> Column:
    return expr(f"mag IS NOT NULL AND mag_err > 0 AND mag_err <= {max_err!r}D")


def has_prediction() -> Column:
    """Return whether `vmag` is a valid magnitude rather than a sentinel value such as 99 or -99."""
    return expr("vmag > 0 AND vmag < 30")


def has_distances() -> Column:
    return expr("rh > 0 AND delta > 0")


def reduced_magnitude() -> Column:
    """Return `mag` normalized to a distance of 1 au from both the Sun and the observer."""
    return expr("mag - 5 * log10(rh * delta)")


def filter_complete_images(images: DataFrame) -> DataFrame:
    """Keep successfully downloaded images, using the catalog's precomputed `is_whole` flag if present."""
    return images.filter(
        "is_whole" if "is_whole" in images.columns else IS_COMPLETE_IMAGE_SQL
    )
