"""Finding the exposures that cover moving objects, as an equi-join on time slot and sky cell.

Cells are cubes in the space of unit vectors. An exposure lies in the one cell of its centre. An
object's path during a night is copied to the cells of its bounding box, padded by the radius of
that night's footprints. So each true pair meets exactly once, and an exact test does the rest.

Cells come in *levels* a factor of four apart. Exposures get a level from their radius and paths
one from their error margin, and a pair meets at the coarser of the two. A few very wide exposures
or badly known orbits therefore neither coarsen the grid for all others nor explode into many
cells. Likewise a slot is a day, but shorter for an object that is sampled every few minutes.
A popular field is then a hot key on the exposure side only, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from nightsky.functions import sphere
from nightsky.functions.columns import with_columns_no_pushdown
from nightsky.functions.dates import UNIX_EPOCH_JD, Span, utc_day
from nightsky.operators.ephemeris import (
    interpolate_position,
    build_segments,
    interpolate_values,
)
from nightsky.operators.grid import with_covered_cells, with_home_cell
from nightsky.operators.lookups import prefilter_by_bitmap
from nightsky.sources.schemas import PREDICTED_COLUMNS
from nightsky.sources.scratch import materialize

# The side of the finest cells in radians, a little over a degree.
MIN_CELL_SIZE = 0.02

# Footprints include their edges; the 1e-12 absorbs the rounding of a position that lies exactly on one.
_IN_FOOTPRINT_SQL = "greatest(abs(xi), abs(eta)) <= half_deg + 1e-12"

# The greater half diagonal of a segment's two error boxes, in radians.
_ERROR_MARGIN_SQL = "radians(greatest({}, {}) / 3600)".format(
    *(
        f"hypot(greatest({end}ra3sig, 0), greatest({end}dec3sig, 0))"
        for end in ("last_", "")
    )
)

_CELL_AXES = {f"cell_{axis}": axis for axis in sphere.AXES}
_CELL_SIZE_SQL = (
    f"({MIN_CELL_SIZE}D * shiftleft(1, 2 * greatest(field_level, margin_level)))"
)
_SLOTS_PER_DAY_SQL = "shiftleft(1L, 4 * int(greatest(-log(16, jd - last_jd), 0)))"
_PATH_CLASS_COLUMNS = ["margin_level", "slots_per_day"]
# One number sorts several times faster than seven. A collision only adds a candidate to test.
_BUCKET_SQL = f"xxhash64({', '.join([*_PATH_CLASS_COLUMNS, 'field_level', 'slot', *_CELL_AXES])}) AS bucket"


def footprint_matches(
    ephemerides: DataFrame, exposures: DataFrame, span: Span | None = None
) -> DataFrame:
    """One row per object and exposure whose footprint holds it, with the columns of a detection.

    Pass the exposures' `time_span` if it is known already.
    """
    return _to_detections(
        _find_candidate_pairs(
            ephemerides, exposures, PREDICTED_COLUMNS, "0D", span
        ).filter(_IN_FOOTPRINT_SQL)
    )


def error_box_matches(
    ephemerides: DataFrame, exposures: DataFrame, span: Span | None = None
) -> DataFrame:
    """Like `footprint_matches`, but also the exposures that only the object's error box reaches.

    `on_image` tells the two apart, `miss_ra` and `miss_dec` say by how many arcsec the position lies
    outside, and `box_share` is the share of the box that the footprint covers.
    """
    pairs = _filter_by_error_box(
        _find_candidate_pairs(
            ephemerides, exposures, PREDICTED_COLUMNS, _ERROR_MARGIN_SQL, span
        )
    )
    shares = (
        f"if({reach} > 0, (least({reach}, 3600 * (half_deg - {at})) + least({reach}, 3600 * (half_deg + {at})))"
        f" / (2 * {reach}), 1)"
        for at, reach in (("xi", "reach_ra"), ("eta", "reach_dec"))
    )
    pairs = pairs.withColumn("box_share", expr(" * ".join(shares)))
    return _to_detections(pairs, "on_image", "miss_ra", "miss_dec", "box_share")


def near_misses(ephemerides: DataFrame, exposures: DataFrame) -> DataFrame:
    """The exposures that miss an object's predicted position, but by no more than its uncertainty."""
    pairs = _filter_by_error_box(
        _find_candidate_pairs(
            ephemerides, exposures, ("ra3sig", "dec3sig"), _ERROR_MARGIN_SQL
        )
    )
    return pairs.filter("NOT on_image").select(
        "objid", "expid", "nightid", "miss_ra", "miss_dec"
    )


def get_time_span(exposures: DataFrame) -> Span | None:
    """The first and the last time of the exposures; None if there are none."""
    first, last = exposures.selectExpr("min(obsjd)", "max(obsjd)").first()
    return None if first is None else (first, last)


def _to_detections(pairs: DataFrame, *others: str) -> DataFrame:
    values = {
        "ra_deg": sphere.longitude("p"),
        "dec_deg": sphere.latitude("p"),
        "x": expr("(side_px - 1) / 2 - try_divide(xi, 2 * half_deg / side_px)"),
        "y": expr("(side_px - 1) / 2 + try_divide(eta, 2 * half_deg / side_px)"),
        **interpolate_values("obsjd"),
    }
    exposure = ("expid", "nightid", "obsjd", "band", "zeropoint")
    return pairs.withColumns(values).selectExpr("objid", *exposure, *values, *others)


def _filter_by_error_box(pairs: DataFrame) -> DataFrame:
    predicted = interpolate_values("obsjd")
    reaches = {
        f"reach_{axis}": greatest(predicted[f"{axis}3sig"], lit(0))
        for axis in ("ra", "dec")
    }
    return (
        pairs.withColumns(reaches | {"on_image": expr(_IN_FOOTPRINT_SQL)})
        .selectExpr("*", "greatest(3600 * (abs(xi) - half_deg), 0) AS miss_ra")
        .selectExpr("*", "greatest(3600 * (abs(eta) - half_deg), 0) AS miss_dec")
        .filter("on_image OR (miss_ra <= reach_ra AND miss_dec <= reach_dec)")
    )


def _find_candidate_pairs(
    ephemerides: DataFrame,
    exposures: DataFrame,
    values: tuple[str, ...],
    margin: str,
    span: Span | None = None,
) -> DataFrame:
    """Pairs of a segment and an exposure that it may pass within `margin` radians of.

    They come with the object's direction `p` and its gnomonic coordinates `xi` and `eta`.
    """
    span = span or get_time_span(exposures) or (0.0, 0.0)
    tracks = build_segments(ephemerides, values, span).filter(
        (col("jd") > span[0]) & (col("last_jd") <= span[1])
    )
    tracks = _with_radius_and_level(tracks, "margin", margin).selectExpr(
        "*", f"{_SLOTS_PER_DAY_SQL} AS slots_per_day"
    )
    fields = _with_radius_and_level(
        exposures, "field", "sqrt(2) * radians(half_deg) + 1e-9"
    )
    # With their size known, the paths of a few targets are broadcast and the archive is not shuffled.
    paths = materialize(
        _with_bounding_box(_split_tracks_by_night(tracks, fields, span))
    )

    in_box = " AND ".join(
        f"c_{axis} BETWEEN low_{axis} AND high_{axis}" for axis in sphere.AXES
    )
    fields = _index_fields_by_cell(fields, paths).selectExpr("*", _BUCKET_SQL)
    pairs = (
        prefilter_by_bitmap(
            _explode_path_cells(paths).selectExpr("*", _BUCKET_SQL), fields, "bucket"
        )
        .join(fields, "bucket")
        .filter(f"{in_box} AND obsjd >= start AND obsjd < stop")
        .withColumns(interpolate_position("p", "obsjd"))
    )
    return with_columns_no_pushdown(pairs, sphere.gnomonic_projection("p", "c")).filter(
        "xi IS NOT NULL"
    )


def _with_radius_and_level(rows: DataFrame, name: str, radius: str) -> DataFrame:
    """Add `<name>_radius`, up to a hemisphere, and the finest level with cells at least twice as wide."""
    level = f"int(ceil(log(4, greatest(2 * {name}_radius / {MIN_CELL_SIZE}D, 1))))"
    return rows.selectExpr("*", f"least({radius}, 1.5D) AS {name}_radius").selectExpr(
        "*", f"{level} AS {name}_level"
    )


def _time_slot_sql(time: str) -> str:
    return f"({time} - {UNIX_EPOCH_JD}D) * slots_per_day"


def _index_fields_by_cell(fields: DataFrame, paths: DataFrame) -> DataFrame:
    """Each exposure with its join key, once for each class of path on its day. There is usually one class."""
    # A few rows per calendar day.
    classes = broadcast(paths.select("day", *_PATH_CLASS_COLUMNS).distinct())
    fields = fields.withColumns(
        sphere.unit_vector("c") | {"day": utc_day("obsjd")}
    ).join(classes, "day")
    fields = fields.selectExpr("*", f"floor({_time_slot_sql('obsjd')}) AS slot")
    return with_home_cell(
        fields, {cell: f"c_{axis}" for cell, axis in _CELL_AXES.items()}, _CELL_SIZE_SQL
    )


def _split_tracks_by_night(
    tracks: DataFrame, fields: DataFrame, span: Span
) -> DataFrame:
    """Cut segments into pieces from `start` to `stop`: one per observed night, more for fast objects."""
    # At most five rows per calendar day, so this stays small for any archive.
    sessions = fields.groupBy(utc_day("obsjd").alias("day"), "field_level").agg(
        F.min("obsjd").alias("opens"),
        expr("max(obsjd) + 1e-6 AS closes"),
        F.max("field_radius").alias("field_radius"),
    )
    days = sequence(
        utc_day(f"greatest(last_jd, {span[0]!r}D)"), utc_day(f"least(jd, {span[1]!r}D)")
    )
    cells_crossed = sphere.chord_length("last_u", "u") * expr(
        f"(closes - opens) / (jd - last_jd) / {_CELL_SIZE_SQL}"
    )
    return (
        tracks.withColumn("day", explode(days))
        .join(broadcast(sessions), "day")
        .withColumns(
            {"opens": greatest("opens", "last_jd"), "closes": least("closes", "jd")}
        )
        .filter("opens < closes")
        .withColumn("steps", floor(cells_crossed) + 1)
        .selectExpr("*", "explode(sequence(1, steps)) AS step")
        .selectExpr(
            *tracks.columns,
            "day",
            "field_level",
            "field_radius",
            "opens + (closes - opens) * (step - 1) / steps AS start",
            "if(step = steps, closes, opens + (closes - opens) * step / steps) AS stop",
        )
    )


def _with_bounding_box(paths: DataFrame) -> DataFrame:
    """Add the corners `low` and `high` of the box in which a covering exposure's centre must lie."""
    ends = paths.withColumns(
        interpolate_position("a", "start") | interpolate_position("b", "stop")
    )
    ends = ends.withColumns(sphere.normalize_vector("a") | sphere.normalize_vector("b"))
    # An arc leaves its chord by at most a quarter of the chord's square.
    padding = F.pow(sphere.chord_length("a", "b"), 2) / 4 + expr(
        "field_radius + margin_radius"
    )
    return ends.withColumn("padding", padding).selectExpr(
        *paths.columns,
        *(
            f"greatest(least(a_{axis}, b_{axis}) - padding, -1) AS low_{axis}"
            for axis in sphere.AXES
        ),
        *(
            f"least(greatest(a_{axis}, b_{axis}) + padding, 1) AS high_{axis}"
            for axis in sphere.AXES
        ),
    )


def _explode_path_cells(paths: DataFrame) -> DataFrame:
    """Each piece once for every slot and cell that it touches."""
    timed = with_covered_cells(
        paths, {"slot": (_time_slot_sql("start"), _time_slot_sql("stop"))}, "1"
    )
    return with_covered_cells(
        timed,
        {cell: (f"low_{ax}", f"high_{ax}") for cell, ax in _CELL_AXES.items()},
        _CELL_SIZE_SQL,
    )
