"""Per-exposure sky level and noise, estimated with one sigma-clipping algorithm for all frame sizes.

The retained pixel values always form a single interval, and clipping only trims its ends. Each patch
of pixels is therefore reduced to its extreme values plus the moments of the interior values. An
exposure's patches are merged into one summary of bounded size, on which the clipping rounds run.
The pixels are rescanned, within the narrower interval, only if clipping goes past the stored extremes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from nightsky.functions.criteria import filter_complete_images
from nightsky.functions.pixels import to_record_batch
from nightsky.sources.scratch import materialize_in_pixel_batches

# Number of values a summary stores from each tail of the distribution (at most 1 MB in total).
MAX_EXTREMES = 1 << 16

# Side length of a square patch, in tiles (at most about a million pixels per patch).
_TILES_PER_PATCH = 64
_FITS_PER_BATCH = 4096

_SUMMARY_SCHEMA = "expid bigint, extremes array<float>, others array<double>"
_FIT_SCHEMA = "expid bigint, n_seen bigint, n_kept bigint, sky double, noise double, n_rounds int, low double, high double"


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics: count, mean, sum of squared deviations, minimum and maximum."""

    n: float = 0.0
    mean: float = 0.0
    squares: float = 0.0
    lowest: float = np.inf
    highest: float = -np.inf

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        if not len(values):
            return cls()
        # Shift by the first value so that the deviations of a constant image are exactly 0.
        shifted = values.astype(float) - float(values[0])
        sum_squares = np.square(shifted - shifted.mean()).sum()
        return cls(
            len(values),
            float(values[0]) + shifted.mean(),
            sum_squares,
            float(values.min()),
            float(values.max()),
        )

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        sum_squares = (
            self.squares + other.squares + delta * delta * self.n * other.n / n
        )
        bounds = min(self.lowest, other.lowest), max(self.highest, other.highest)
        return Moments(n, self.mean + delta * other.n / n, sum_squares, *bounds)


def estimate_exposure_background(
    tiles: DataFrame, sigmas: float = 3.0, n_extremes: int = MAX_EXTREMES
) -> DataFrame:
    """Estimate each exposure's `sky` and `noise` by clipping at `sigmas` standard deviations until convergence.

    Incomplete and duplicate tiles are ignored. `n_rounds` is the number of rounds that rejected a pixel.
    `n_extremes` trades memory against passes over the pixels and does not affect the result.
    """
    tiles = filter_complete_images(tiles)
    pending_tiles = tiles.selectExpr(
        "*", "double('-inf') AS low", "double('inf') AS high"
    )
    pass_results = []
    while True:
        pass_results.append(
            materialize_in_pixel_batches(
                _run_clipping_pass(pending_tiles, sigmas, n_extremes)
            )
        )
        intervals = (
            pass_results[-1].filter("n_kept IS NULL").select("expid", "low", "high")
        )
        if intervals.isEmpty():
            break
        pending_tiles = tiles.join(intervals, "expid")
    final_stats = (F.max(name).alias(name) for name in ("n_kept", "sky", "noise"))
    fits = reduce(DataFrame.union, pass_results).groupBy("expid")
    return fits.agg(
        F.max("n_seen").alias("n_pixels"),
        *final_stats,
        F.sum("n_rounds").cast("int").alias("n_rounds")
    )


def _run_clipping_pass(tiles: DataFrame, sigmas: float, n_extremes: int) -> DataFrame:
    """Sigma-clip the pixels in [`low`, `high`] until they converge or a rescan is needed."""

    def summarize_patches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = []
            intervals = zip(batch["low"].to_numpy(), batch["high"].to_numpy())
            for expid, pixels, (low, high) in zip(
                batch["expid"].to_pylist(), batch["pixels"], intervals
            ):
                values = pixels.values.drop_null().to_numpy()
                extremes, interior = _split_extremes(
                    values[(values >= low) & (values <= high)], n_extremes
                )
                summaries.append((expid, extremes, astuple(interior)))
            yield to_record_batch(summaries, _SUMMARY_SCHEMA)

    def clip_exposures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fits = []
        for expid, summaries in groupby(
            (row for batch in batches for row in zip(*batch.columns)), itemgetter(0)
        ):
            extremes, interior = _merge_summaries(summaries, n_extremes)
            if len(extremes):
                fits.append(
                    (expid.as_py(), *_sigma_clip_summary(extremes, interior, sigmas))
                )
            if len(fits) == _FITS_PER_BATCH:
                yield to_record_batch(fits, _FIT_SCHEMA)
                fits = []
        yield to_record_batch(fits, _FIT_SCHEMA)

    patch_key = [floor(col(axis) / _TILES_PER_PATCH) for axis in ("tile_x", "tile_y")]
    return (
        tiles.groupBy("expid", "low", "high", *patch_key)
        .agg(
            expr(
                "flatten(collect_set(struct(tile_x, tile_y, pixels)).pixels) AS pixels"
            )
        )
        .select("expid", "low", "high", "pixels")
        .mapInArrow(summarize_patches, _SUMMARY_SCHEMA)
        .repartition("expid")
        .sortWithinPartitions("expid", "others")
        .mapInArrow(clip_exposures, _FIT_SCHEMA)
    )


def _split_extremes(values: np.ndarray, n_extremes: int) -> tuple[np.ndarray, Moments]:
    """Return the `n_extremes` lowest and highest values, and the moments of the interior values."""
    if len(values) <= 2 * n_extremes:
        return values, Moments()
    lowest, interior, highest = np.split(
        np.partition(values, [n_extremes, -n_extremes]), [n_extremes, -n_extremes]
    )
    return np.append(lowest, highest), Moments.of(interior)


def _merge_summaries(
    summaries: Iterable[tuple], n_extremes: int
) -> tuple[np.ndarray, Moments]:
    extremes, interior = np.zeros(0), Moments()
    for _, patch_extremes, patch_moments in summaries:
        extremes, evicted = _split_extremes(
            np.append(extremes, patch_extremes.values), n_extremes
        )
        interior += evicted + Moments(*patch_moments.as_py())
    return extremes, interior


def _sigma_clip_summary(
    extremes: np.ndarray, interior: Moments, sigmas: float
) -> tuple:
    """Return the `_FIT_SCHEMA` fields after `expid`: either the converged result or the interval for the next pass."""
    n_seen = int(interior.n) + len(extremes)
    n_rounds = 0
    while True:
        stats = interior + Moments.of(extremes)
        noise = np.sqrt(stats.squares / stats.n)
        # Add a tolerance so that values exactly on the threshold are kept despite floating-point rounding.
        threshold = sigmas * noise * (1 + 1e-12) + 2 * np.spacing(abs(stats.mean))
        low = max(stats.mean - threshold, stats.lowest)
        high = min(stats.mean + threshold, stats.highest)
        if (low, high) == (stats.lowest, stats.highest):
            return n_seen, int(stats.n), stats.mean, noise, n_rounds, None, None
        n_rounds += 1
        if interior.lowest < low or interior.highest > high:
            return n_seen, None, None, None, n_rounds, low, high
        extremes = extremes[(extremes >= low) & (extremes <= high)]
