"""Arrow UDFs for pixel arithmetic that Spark's array functions cannot do efficiently.

Each is vectorised over a batch of images. Masked pixels are null in Spark and NaN in NumPy.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    StructField,
    StructType,
)

# Side length of a standard image, in pixels.
DEFAULT_SIDE = 15
CENTRE = DEFAULT_SIDE // 2
N_PIXELS = DEFAULT_SIDE * DEFAULT_SIDE

IMAGE_TYPE = ArrayType(DoubleType())
DISTANCES_FROM_CENTRE = np.hypot(
    *np.indices((DEFAULT_SIDE, DEFAULT_SIDE)).reshape(2, N_PIXELS) - CENTRE
)

_MAX_VALUES_PER_SLICE = 1 << 18
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def double_struct_type(*names: str) -> StructType:
    return StructType([StructField(name, DoubleType()) for name in names])


def to_float_array(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.float64)


def to_image_array(pixels: np.ndarray) -> pa.Array:
    offsets = np.arange(len(pixels) + 1, dtype=np.int32) * pixels.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(pixels.ravel(), from_pandas=True))


def to_struct_array(**fields: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values, from_pandas=True) for values in fields.values()], list(fields)
    )


def to_record_batch(rows: Sequence[tuple], schema_ddl: str) -> pa.RecordBatch:
    """Convert rows to an Arrow batch with the given Spark DDL schema, such as "expid bigint, sky double"."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema_ddl.split(", "))
    )
    return pa.record_batch(
        [[row[index] for row in rows] for index in range(len(schema))], schema=schema
    )


def iter_row_slices(n_values: np.ndarray) -> Iterator[slice]:
    """Yield contiguous row slices small enough to process in memory, given the number of values per row."""
    starts = np.flatnonzero(
        np.diff(
            np.cumsum(n_values, dtype=np.int64) // _MAX_VALUES_PER_SLICE, prepend=-1
        )
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(n_values)])
    )


def map_by_dimensions(
    func: Callable[[np.ndarray], np.ndarray], *dimensions: np.ndarray
) -> pa.Array:
    """Compute one image per row by calling `func` on chunks of row indices with equal `dimensions`."""
    shapes, chunks = np.column_stack(dimensions), []
    for shape in np.unique(shapes, axis=0):
        indices = np.flatnonzero((shapes == shape).all(axis=1))
        chunk_size = _MAX_VALUES_PER_SLICE // (shape.prod() + 1) + 1
        chunks += np.split(indices, range(chunk_size, len(indices), chunk_size))
    return pa.concat_arrays([to_image_array(func(rows)) for rows in chunks]).take(
        np.argsort(np.concatenate(chunks))
    )


def nan_median(values: np.ndarray) -> np.ndarray:
    """Return the median along axis 1, ignoring NaN. Several times faster than `np.nanmedian`, with no warnings."""
    sorted_values = np.sort(values, axis=1)
    count = np.sum(~np.isnan(values), axis=1, keepdims=True)
    low, high = (
        np.take_along_axis(sorted_values, np.maximum(rank, 0), axis=1)
        for rank in ((count - 1) // 2, count // 2)
    )
    return ((low + high) / 2).squeeze(axis=1)


class CutoutBatch:
    """A batch of complete, variable-size cutouts, read from the struct built by `cutout_struct`."""

    def __init__(self, cutouts: pa.StructArray):
        self.x, self.y = (
            to_float_array(cutouts.field(name))[:, None]
            for name in ("target_x", "target_y")
        )
        self.width, self.height = (
            cutouts.field(name).to_numpy().astype(np.int64)[:, None]
            for name in ("width", "height")
        )
        self._values = np.append(
            to_float_array(cutouts.field("pixels").flatten()), np.nan
        )
        self._start = (
            np.cumsum(self.width * self.height, axis=0) - self.width * self.height
        )

    def at(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pixel values at integer coordinates (NaN if out of bounds) and an in-bounds mask."""
        in_bounds = (x >= 0) & (x < self.width) & (y >= 0) & (y < self.height)
        return (
            self._values[
                np.where(in_bounds, self._start + y * self.width + x, -1).astype(
                    np.int64
                )
            ],
            in_bounds,
        )

    def by_shape(
        self, chunk_size: int = 1024
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of same-shape images as row indices and pixels of shape (n, height, width)."""
        shapes = np.hstack([self.height, self.width])
        for height, width in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == (height, width)).all(axis=1))
            for rows in np.split(indices, range(chunk_size, len(indices), chunk_size)):
                yield rows, self._values[
                    self._start[rows] + np.arange(height * width)
                ].reshape(-1, height, width)

    def around_target(
        self, half_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a square window around each target: values, in-bounds mask, and x and y offsets from the target."""
        dy, dx = np.indices((2 * half_width + 1,) * 2).reshape(2, -1) - half_width
        x, y = np.rint(self.x) + dx, np.rint(self.y) + dy
        return *self.at(x, y), x - self.x, y - self.y


def cutout_struct():
    return expr("struct(target_x, target_y, width, height, pixels)")


@arrow_udf(ArrayType(FloatType()))
def mosaic(pieces: pa.Array, sides: pa.Array) -> pa.Array:
    """Assemble a square image from pieces, each with a corner offset (`x`, `y`), a `width` and `pixels`.

    Later pieces overwrite earlier ones. Uncovered pixels are null.
    """
    sides = sides.to_numpy().astype(np.int64)
    offsets = np.append(0, np.cumsum(sides * sides))
    canvas = np.full(offsets[-1], np.nan, np.float32)
    *geometry, pixels = pieces.flatten().flatten()
    patches = np.split(
        pixels.flatten().to_numpy(zero_copy_only=False),
        np.cumsum(pixels.value_lengths().to_numpy()),
    )
    for row, x, y, width, patch in zip(
        *(a.to_pylist() for a in (pieces.value_parent_indices(), *geometry)), patches
    ):
        region = canvas[offsets[row] : offsets[row + 1]].reshape(-1, sides[row])[
            max(y, 0) :, max(x, 0) :
        ]
        patch = patch.reshape(-1, width)[max(-y, 0) :, max(-x, 0) :][
            : region.shape[0], : region.shape[1]
        ]
        region[: patch.shape[0], : patch.shape[1]] = patch
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array(canvas, from_pandas=True)
    )


def _align_to_sun(cutout: pa.Array, sun_pa_deg: pa.Array, sides: pa.Array) -> pa.Array:
    """Bilinearly resample each cutout to a square centred on the target, with the Sun towards +x."""
    angles, sides = np.radians(to_float_array(sun_pa_deg))[:, None], sides.to_numpy()

    def resample(rows: np.ndarray) -> np.ndarray:
        images = CutoutBatch(cutout.take(rows))
        angle = angles[rows]
        side = sides[rows[0]]
        v, u = np.indices((side, side)).reshape(2, -1) - side // 2
        x = images.x - u * np.sin(angle) - v * np.cos(angle)
        y = images.y + u * np.cos(angle) - v * np.sin(angle)
        total = np.zeros_like(x)
        for column in (np.floor(x), np.floor(x) + 1):
            for row in (np.floor(y), np.floor(y) + 1):
                weight = (1 - abs(x - column)) * (1 - abs(y - row))
                # Ignore weights that are only floating-point error, so such a neighbour cannot mask the pixel.
                total += np.where(weight >= 1e-9, weight * images.at(column, row)[0], 0)
        return total

    return map_by_dimensions(resample, sides, sides)


def _subtract_sky(pixels: pa.Array, scale: pa.Array) -> pa.Array:
    """Subtract each image's own median and multiply by `scale`."""
    scales = to_float_array(scale)[:, None]

    def subtract(rows: np.ndarray) -> np.ndarray:
        images = to_float_array(pixels.take(rows).flatten()).reshape(len(rows), -1)
        return (images - nan_median(images)[:, None]) * scales[rows]

    return map_by_dimensions(subtract, pixels.value_lengths())


def _median_image(piles: pa.Array) -> pa.Array:
    """Return the per-pixel median of each list of same-size images. An empty list gives an empty image."""
    depths = piles.value_lengths().to_numpy()
    n_values = np.bincount(
        piles.value_parent_indices(), piles.flatten().value_lengths(), len(piles)
    ).astype(np.int64)

    def combine(rows: np.ndarray) -> np.ndarray:
        values = to_float_array(piles.take(rows).flatten().flatten())
        depth = depths[rows[0]]
        return (
            nan_median(values.reshape(len(rows), depth, -1))
            if depth
            else np.zeros((len(rows), 0))
        )

    return map_by_dimensions(combine, depths, n_values // np.maximum(depths, 1))


align_to_sun_udf = arrow_udf(_align_to_sun, IMAGE_TYPE)
subtract_sky_udf = arrow_udf(_subtract_sky, IMAGE_TYPE)
median_image_udf = arrow_udf(_median_image, IMAGE_TYPE)


def make_median_stacker(key_cols: Sequence[str]):
    """Return a `mapInArrow` function that aligns, sky-subtracts and median-stacks consecutive rows with the same key.

    Input rows have `key_cols`, `foundid`, `cutout`, `sun_pa_deg`, `side` and `scale`. Output rows have `key_cols`,
    `members` and `pixels`. Only one slice of images and the current incomplete group are held in memory.
    """

    def calibrate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_values = batch["cutout"].field("pixels").value_lengths().to_numpy()
            for rows in iter_row_slices(
                np.maximum(n_values, batch["side"].to_numpy().astype(np.int64) ** 2)
            ):
                chunk = batch[rows]
                aligned = _align_to_sun(
                    chunk["cutout"], chunk["sun_pa_deg"], chunk["side"]
                )
                # A batch's columns share one buffer, so without a copy the IDs would keep all its cutouts in memory.
                ids = chunk.select([*key_cols, "foundid"]).take(np.arange(len(chunk)))
                yield ids.append_column(
                    "pixels", _subtract_sky(aligned, chunk["scale"])
                )

    def stack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_chunks, keys = [], [None]
        for images in calibrate_batches(batches):
            keys = [keys[-1], *zip(*(images[name].to_pylist() for name in key_cols))]
            if group_starts := [
                row
                for row, (prev_key, key) in enumerate(pairwise(keys))
                if key != prev_key
            ]:
                if pending_chunks:
                    yield _stack_chunked_group(
                        [*pending_chunks, images[: group_starts[0]]], key_cols
                    )
                if len(group_starts) > 1:
                    yield _stack_groups(images, group_starts, key_cols)
                pending_chunks, images = [], images[group_starts[-1] :]
            pending_chunks.append(images)
        if pending_chunks:
            yield _stack_chunked_group(pending_chunks, key_cols)

    return stack_batches


def _stack_groups(
    images: pa.RecordBatch, offsets: list[int], key_cols: Sequence[str]
) -> pa.RecordBatch:
    members, image_groups = (
        pa.ListArray.from_arrays(offsets, images[name])
        for name in ("foundid", "pixels")
    )
    return _build_stack_batch(
        images.select(key_cols).take(offsets[:-1]),
        pa.concat_arrays([members]),
        _median_image(image_groups),
    )


def _stack_chunked_group(
    chunks: list[pa.RecordBatch], key_cols: Sequence[str]
) -> pa.RecordBatch:
    """Median-stack one group in blocks of pixels, to avoid copying all its images into one array."""
    ids = pa.concat_arrays([chunk["foundid"] for chunk in chunks])
    n_pixels = len(chunks[0]["pixels"][0])
    block_size = _MAX_VALUES_PER_SLICE // len(ids) + 1
    medians = []
    for pixel_indices in np.split(
        np.arange(n_pixels), range(block_size, n_pixels, block_size)
    ):
        flat_indices = (
            (np.arange(len(chunk))[:, None] * n_pixels + pixel_indices).ravel()
            for chunk in chunks
        )
        values = np.concatenate(
            [
                to_float_array(chunk["pixels"].flatten().take(idx))
                for chunk, idx in zip(chunks, flat_indices)
            ]
        )
        medians.append(nan_median(values.reshape(1, len(ids), -1)))
    members = pa.ListArray.from_arrays([0, len(ids)], ids)
    return _build_stack_batch(
        chunks[0].select(key_cols)[:1], members, to_image_array(np.hstack(medians))
    )


def _build_stack_batch(
    keys: pa.RecordBatch, members: pa.Array, pixels: pa.Array
) -> pa.RecordBatch:
    return keys.append_column("members", members).append_column("pixels", pixels)


def make_preview_udf(block_size: int):
    """Return a UDF that downsamples a square image by block averaging and min-max scales it to 0-255."""

    @arrow_udf(ArrayType(IntegerType()))
    def render_preview(pixels: pa.Array) -> pa.Array:
        sides = np.sqrt(pixels.value_lengths().to_numpy()).astype(np.int64)

        def downsample_and_scale(rows: np.ndarray) -> np.ndarray:
            side = sides[rows[0]]
            images = to_float_array(pixels.take(rows).flatten()).reshape(-1, side, side)
            padding = (0, -side % block_size)
            images = np.pad(images, ((0, 0), padding, padding), constant_values=np.nan)
            blocks = images.reshape(
                len(rows), -1, block_size, images.shape[2] // block_size, block_size
            )
            means = (
                np.ma.masked_invalid(blocks).mean(axis=(2, 4)).reshape(len(rows), -1)
            )
            shifted = means - means.min(axis=1, keepdims=True)
            scaled = (
                255
                * shifted
                / np.ma.masked_less(shifted.max(axis=1, keepdims=True), 1e-6)
            )
            # Round half up, with an epsilon for values that floating-point error left just below .5.
            return np.floor(scaled + 0.5 + 1e-10).filled(0).astype(np.int32)

        return map_by_dimensions(downsample_and_scale, sides, sides)

    return render_preview


def make_aperture_sums_udf(radius: float, annulus: tuple[float, float]):
    """Return a UDF that computes a cutout's aperture sum and pixel count, and the sky annulus median and variance."""

    @arrow_udf(double_struct_type("total", "n", "sky", "variance"))
    def measure_aperture(cutout: pa.Array) -> pa.Array:
        values, in_bounds, dx, dy = CutoutBatch(cutout).around_target(
            int(max(radius, *annulus) + 0.5)
        )
        distance = np.round(np.hypot(dx, dy), 6)
        in_aperture = in_bounds & (distance <= radius)
        sky_pixels = np.where(
            (distance > annulus[0]) & (distance <= annulus[1]), values, np.nan
        )
        return to_struct_array(
            total=np.where(in_aperture, values, 0).sum(axis=1),
            n=in_aperture.sum(axis=1, dtype=np.float64),
            sky=nan_median(sky_pixels),
            variance=np.ma.masked_invalid(sky_pixels).var(axis=1).filled(np.nan),
        )

    return measure_aperture


def make_windowed_centroid_udf(sigma_px: float, n_iterations: int):
    """Return a UDF that iteratively computes a cutout's Gaussian-weighted centroid, starting at the target."""

    @arrow_udf(double_struct_type("x", "y"))
    def compute_centroid(cutout: pa.Array) -> pa.Array:
        cutouts = CutoutBatch(cutout)
        centres = np.hstack([cutouts.x, cutouts.y])
        for rows, images in cutouts.by_shape():
            signal = np.fmax(
                images - nan_median(images.reshape(len(rows), -1))[:, None, None], 0
            )
            centre, ys, xs = centres[rows], *map(np.arange, images.shape[1:])
            for _ in range(n_iterations):
                window_x = np.exp(-((xs - centre[:, :1]) ** 2) / (2 * sigma_px**2))
                window_y = np.exp(-((ys - centre[:, 1:]) ** 2) / (2 * sigma_px**2))
                marginal_x = np.einsum("nyx,ny->nx", signal, window_y) * window_x
                marginal_y = np.einsum("nyx,nx->ny", signal, window_x) * window_y
                weight = marginal_x.sum(axis=1, keepdims=True)
                moments = np.column_stack(
                    [(marginal_x * xs).sum(axis=1), (marginal_y * ys).sum(axis=1)]
                )
                centre = np.where(
                    weight >= 1e-9, moments / np.maximum(weight, 1e-9), centre
                )
            centres[rows] = centre
        return to_struct_array(x=centres[:, 0], y=centres[:, 1])

    return compute_centroid
