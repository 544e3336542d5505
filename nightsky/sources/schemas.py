"""Explicit schema, key and partitioning for every table. Schemas are never inferred from files."""

from __future__ import annotations

from dataclasses import dataclass, field

NIGHT_PARTITION = "nightid"
PERIOD_PARTITION = "period"

PREDICTED_COLUMNS = ("vmag", "ra3sig", "dec3sig", "tmtp", "rh", "delta", "sun_pa_deg")
SAMPLE_VALUE_COLUMNS = ("ra_deg", "dec_deg", *PREDICTED_COLUMNS)
POINTING_VALUE_COLUMNS = (
    "obsjd",
    "ra_deg",
    "dec_deg",
    "half_deg",
    "band",
    "zeropoint",
    "side_px",
)
STACK_KEY = ("objid", "nightid", "band")
FRAMES = ("equatorial", "ecliptic", "galactic")

IS_COMPLETE_IMAGE_SQL = "coalesce(array_size(pixels) = bigint(width) * height, false)"
# xxhash64 ignores nulls, so the null mask is hashed as well.
CUTOUT_HASH_SQL = "xxhash64(nightid, target_x, target_y, width, side, pixels, transform(pixels, value -> value IS NULL))"

_PREDICTED_DDL = ", ".join(f"{name} double" for name in PREDICTED_COLUMNS)
_STACK_KEY_DDL = "objid bigint, nightid bigint, band string"
_IMAGE_DDL = "width int, height int, pixels array<float>"
_REPORT_DDL = (
    "nightid bigint, night_date date, fallback string, title string, text string, covered string, "
    "brightest string, best_observed string, payload string"
)
_MEMBERS_HASH = {"members_hash bigint": "xxhash64(members)"}
_TRACK_DDL = "foundid bigint, objid bigint, nightid bigint, obsjd double, ra3sig double, dec3sig double"
_RUN_DDL = "objid bigint, start_date date, first_obsjd double, last_obsjd double, n_detections bigint, min_vmag double"


def _parse_column_types(*ddls: str) -> dict[str, str]:
    return dict(column.split() for ddl in ddls if ddl for column in ddl.split(", "))


@dataclass(frozen=True)
class Table:
    """A table's schema and its storage layout in a catalog.

    `bookkeeping` columns exist only inside a catalog and are null unless a job populates them.
    `derived` maps generated columns to the SQL expressions that compute them on every write.
    """

    ddl: str
    key: tuple[str, ...]
    partition: str | None = None
    bookkeeping: str = ""
    derived: dict[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        return _parse_column_types(self.ddl)

    @property
    def stored_types(self) -> dict[str, str]:
        return _parse_column_types(self.ddl, self.bookkeeping, *self.derived)

    @property
    def stored_ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.stored_types.items())


INPUT_TABLES = {
    "objects": Table("objid bigint, desg string", ("objid",)),
    "nights": Table(
        "nightid bigint, night_date date, exposures bigint",
        ("nightid",),
        bookkeeping="is_counted boolean",
    ),
    "exposures": Table(
        "expid bigint, nightid bigint, obsjd double, ra_deg double, dec_deg double, half_deg double, "
        "band string, zeropoint double, side_px int",
        ("expid",),
        NIGHT_PARTITION,
        bookkeeping="received_at timestamp_ntz, msgid bigint, is_corrected boolean, added_by string",
    ),
    # A sample is duplicated into every period partition that needs it. The period is null in input files.
    "ephemerides": Table(
        f"objid bigint, jd double, ra_deg double, dec_deg double, {_PREDICTED_DDL}",
        ("objid", "jd"),
        PERIOD_PARTITION,
        bookkeeping="period int",
    ),
    "detections": Table(
        "foundid bigint, objid bigint, nightid bigint, expid bigint, obsjd double, band string, "
        f"zeropoint double, x double, y double, ra_deg double, dec_deg double, {_PREDICTED_DDL}",
        ("foundid",),
        NIGHT_PARTITION,
        bookkeeping="found_by string, box_share double",
    ),
    "photometry": Table(
        "foundid bigint, flux double, flux_err double, mag double, mag_err double, ostat double",
        ("foundid",),
        NIGHT_PARTITION,
        bookkeeping="nightid bigint, is_own boolean, sky double, n_history bigint, baseline double, scored_by string",
    ),
    "cutouts": Table(
        f"foundid bigint, nightid bigint, target_x double, target_y double, {_IMAGE_DDL}",
        ("foundid",),
        NIGHT_PARTITION,
        # Null for an externally supplied cutout, which is aligned to the standard size and never re-extracted.
        bookkeeping="side int",
        # These let a job find pending work without scanning the pixels column.
        derived={
            "is_whole boolean": IS_COMPLETE_IMAGE_SQL,
            "has_gaps boolean": "side IS NOT NULL AND size(array_compact(pixels)) < size(pixels)",
            "content_hash bigint": CUTOUT_HASH_SQL,
        },
    ),
    "product_files": Table(
        "file_path string, kind string, foundid bigint, size_bytes bigint, written_at timestamp_ntz",
        ("file_path", "foundid"),
    ),
    "vettings": Table(
        "vetid bigint, foundid bigint, topic string, reviewer string, verdict string, vetted_at timestamp_ntz",
        ("vetid",),
    ),
    "pointing_feed": Table(
        "msgid bigint, received_at timestamp_ntz, expid bigint, csv_line string",
        ("msgid",),
    ),
    "ephemeris_feed": Table(
        "replyid bigint, received_at timestamp_ntz, desg string, payload string",
        ("replyid",),
    ),
    "image_tiles": Table(
        f"expid bigint, tile_x int, tile_y int, night_date date, {_IMAGE_DDL}",
        ("expid", "tile_x", "tile_y"),
    ),
    "cameras": Table(
        "cameraid bigint, axis_x double, axis_y double, k1 double, k2 double",
        ("cameraid",),
    ),
    "exposure_cameras": Table("expid bigint, cameraid bigint", ("expid",)),
    "raw_cutouts": Table(
        f"foundid bigint, origin_x int, origin_y int, {_IMAGE_DDL}", ("foundid",)
    ),
}

SEARCH_RESULT_TABLES = {
    "near_misses": Table(
        "objid bigint, expid bigint, nightid bigint, x double, y double, miss_ra double, miss_dec double, "
        "box_share double",
        ("objid", "expid"),
        NIGHT_PARTITION,
    ),
    # Tracks the night partitions holding an exposure's detections, and the tiles last used for their cutouts.
    "searched_exposures": Table(
        "expid bigint, nightid bigint, tiles_hash bigint, n_failed bigint",
        ("expid", "nightid"),
        NIGHT_PARTITION,
    ),
}

IMAGE_PRODUCT_TABLES = {
    "projections": Table(
        f"foundid bigint, {_STACK_KEY_DDL}, pixels array<double>",
        ("foundid",),
        NIGHT_PARTITION,
    ),
    # Each key has one row per distinct image size (`side`) among its members.
    "stacks": Table(
        f"{_STACK_KEY_DDL}, side int, members array<bigint>, pixels array<double>",
        STACK_KEY,
        NIGHT_PARTITION,
        derived=_MEMBERS_HASH,
    ),
    "previews": Table(
        f"{_STACK_KEY_DDL}, side int, members array<bigint>, levels array<int>",
        STACK_KEY,
        NIGHT_PARTITION,
        derived=_MEMBERS_HASH,
    ),
}

QUARANTINE_TABLES = {
    "pointing_quarantine": Table(
        "msgid bigint, expid bigint, csv_line string, reason string", ("msgid",)
    ),
    "ephemeris_quarantine": Table(
        "replyid bigint, position int, desg string, content string, reason string",
        ("replyid", "position"),
    ),
    "photometry_quarantine": Table(INPUT_TABLES["photometry"].ddl, ("foundid",)),
    "cutout_file_quarantine": Table(
        "file_path string, foundid bigint, target_x double, target_y double, width int, height int, reason string",
        ("file_path",),
    ),
    "files_to_delete": Table("kind string, file_path string", ("kind", "file_path")),
    "audit": Table("problem string, row_id bigint", ("problem", "row_id")),
}

_SKY_MAP_TABLE = Table(
    "nightid bigint, lon_cell int, lat_cell int, n_exposures bigint, n_detections bigint, n_targets bigint",
    ("nightid", "lon_cell", "lat_cell"),
    NIGHT_PARTITION,
)

SITE_TABLES = {
    "snapshot": Table(
        "foundid bigint, objid bigint, desg string, night_date date, obsjd double, band string, ra_deg double, "
        "dec_deg double, vmag double, mag double, mag_err double, ostat double",
        ("foundid",),
        NIGHT_PARTITION,
        bookkeeping="nightid bigint",
    ),
    **dict.fromkeys((f"sky_{frame}" for frame in FRAMES), _SKY_MAP_TABLE),
    "night_targets": Table(
        "objid bigint, band string, desg string, n_detections bigint, mean_vmag double, min_mag double, "
        "max_ostat double, n_stacked bigint, preview array<int>",
        STACK_KEY,
        NIGHT_PARTITION,
        bookkeeping="nightid bigint",
    ),
    "previews": Table(
        f"{_STACK_KEY_DDL}, side int, levels array<int>", STACK_KEY, NIGHT_PARTITION
    ),
}

REPORT_OUTPUT_TABLES = {
    "reports": Table(_REPORT_DDL, ("nightid",), NIGHT_PARTITION),
    "outbox": Table(
        f"recipient string, {_REPORT_DDL}", ("recipient", "nightid"), NIGHT_PARTITION
    ),
}

STREAMING_TABLES = {
    "exposure_counts": Table(
        "night_date date, band string, n_exposures bigint, n_uncalibrated bigint, n_corrected bigint, "
        "first_obsjd double, last_obsjd double",
        ("night_date", "band"),
        NIGHT_PARTITION,
        bookkeeping="nightid bigint",
    ),
    "comet_sightings": Table(
        "nightid bigint, objid bigint, bins int", ("nightid", "objid"), NIGHT_PARTITION
    ),
    "comet_counts": Table(
        "nightid bigint, n_22_23 bigint, n_20_22 bigint, n_18_20 bigint, n_le_18 bigint, n_total bigint",
        ("nightid",),
    ),
    "outburst_alerts": Table(
        "nightid bigint, objid bigint, desg string, max_ostat double, peak_foundid bigint, n_flagged bigint",
        ("nightid", "objid"),
        NIGHT_PARTITION,
    ),
    # Join state: detections awaiting photometry, and photometry rows (null nightid) awaiting their detection.
    "unmatched": Table(
        "foundid bigint, nightid bigint, objid bigint, ostat double",
        ("foundid",),
        NIGHT_PARTITION,
    ),
    "uncertainty_track": Table(_TRACK_DDL, ("foundid",)),
    "track_ends": Table(_TRACK_DDL, ("objid",), bookkeeping="version bigint"),
    "update_flags": Table(
        "foundid bigint, objid bigint, nightid bigint, last_foundid bigint, rate double",
        ("foundid",),
        NIGHT_PARTITION,
    ),
    "closed_runs": Table(
        _RUN_DDL, ("objid", "start_date"), PERIOD_PARTITION, bookkeeping="period int"
    ),
    "open_runs": Table(_RUN_DDL, ("objid",), bookkeeping="version bigint"),
    "target_status": Table(
        "objid bigint, desg string, foundid bigint, nightid bigint, obsjd double, ra_deg double, dec_deg double, "
        "vmag double, n_detections bigint, first_obsjd double",
        ("objid",),
        bookkeeping="version bigint",
    ),
}

TABLES = (
    INPUT_TABLES
    | SEARCH_RESULT_TABLES
    | IMAGE_PRODUCT_TABLES
    | QUARANTINE_TABLES
    | REPORT_OUTPUT_TABLES
    | STREAMING_TABLES
)
