"""Read and write cutouts as FITS files, each containing one 2D float32 image."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, FloatType

from nightsky.sources.folder import Folder
from nightsky.sources.schemas import IS_COMPLETE_IMAGE_SQL
from nightsky.sources.small_files import read_small_files

_BLOCK_BYTES = 2880
_CARD_BYTES = 80
_PIXEL_DTYPE = np.dtype(">f4")

# The header cards that every file starts with, followed by those that map to cutout columns.
_FIXED_CARDS = {"SIMPLE": "T", "BITPIX": "-32", "NAXIS": "2"}
_COLUMN_CARDS = {
    "NAXIS1": ("width", "int"),
    "NAXIS2": ("height", "int"),
    "FOUNDID": ("foundid", "bigint"),
    "TARGET_X": ("target_x", "double"),
    "TARGET_Y": ("target_y", "double"),
}


def write_cutout_files(cutouts: DataFrame, path: str) -> None:
    """Write `<nightid>/<foundid>.fits` for each cutout. A failed download produces a header-only file.

    Executors write to deterministic paths, so task retries are idempotent. PyArrow must support the file system.
    """
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        Folder(cutouts.sparkSession, path).arrow_uri()
    )
    filesystem.create_dir(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nightid in batch["nightid"].unique():
                filesystem.create_dir(f"{root}/{nightid}")
            for nightid, foundid, header, pixels in zip(*batch.columns):
                with filesystem.open_output_stream(
                    f"{root}/{nightid}/{foundid}.fits"
                ) as file:
                    file.write(header.as_py().encode("ascii") + _encode(pixels))
            yield batch.select(["foundid"])

    card_values = {key: f"'{value}'" for key, value in _FIXED_CARDS.items()} | {
        key: f"string({column})" for key, (column, _) in _COLUMN_CARDS.items()
    }
    cards_expr = ", ".join(
        f"rpad(format_string('{key:<8}= %20s', {value}), {_CARD_BYTES})"
        for key, value in card_values.items()
    )
    header_expr = f"rpad(concat({cards_expr}, 'END'), {_BLOCK_BYTES}) AS header"
    pixels_expr = f"if({IS_COMPLETE_IMAGE_SQL}, pixels, NULL) AS pixels"
    files_df = cutouts.hint("rebalance", "nightid").selectExpr(
        "nightid", "foundid", header_expr, pixels_expr
    )
    files_df.mapInArrow(write_batches, "foundid bigint").write.format("noop").mode(
        "append"
    ).save()


def read_cutout_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per FITS file under `path`. Invalid or truncated files have a `reason` and null pixels."""
    files_df = read_small_files(spark, path, ".fits")
    skip_cards_pattern = f"(?s)^(?:.{{{_CARD_BYTES}}})*?"

    def extract_card_value(key: str) -> str:
        return f"trim(regexp_extract(header, '{skip_cards_pattern}{key:<8}= ([^/]{{0,{_CARD_BYTES - 10}}})'))"

    is_supported = " AND ".join(
        f"{extract_card_value(key)} = '{value}'" for key, value in _FIXED_CARDS.items()
    )
    has_valid_header = "(width > 0 AND height > 0 AND foundid + target_x + target_y IS NOT NULL) IS TRUE"
    reason_expr = f"""
        CASE WHEN NOT {has_valid_header} THEN 'bad_header'
             WHEN NOT ({is_supported}) THEN 'unsupported_format'
             WHEN length(content) < image_start + image_bytes THEN 'incomplete_image'
        END
    """
    header_expr = f"regexp_extract(decode(content, 'ISO-8859-1'), '{skip_cards_pattern}END {{5}}', 0)"
    image_expr = "if(reason IS NULL, substr(content, int(image_start) + 1, int(image_bytes)), NULL)"
    return (
        files_df.selectExpr("path AS file_path", "content", f"{header_expr} AS header")
        .selectExpr(
            "*",
            *(
                f"try_cast({extract_card_value(key)} AS {dtype}) AS {name}"
                for key, (name, dtype) in _COLUMN_CARDS.items()
            ),
        )
        .selectExpr(
            "*",
            f"ceil(length(header) / {_BLOCK_BYTES}) * {_BLOCK_BYTES} AS image_start",
            f"double(width) * height * {_PIXEL_DTYPE.itemsize} AS image_bytes",
        )
        .selectExpr("*", f"{reason_expr} AS reason")
        .withColumn("pixels", _decode_pixels(expr(image_expr)))
        .select(
            "file_path",
            "foundid",
            "target_x",
            "target_y",
            "width",
            "height",
            "pixels",
            "reason",
        )
    )


def _encode(pixels: pa.ListScalar) -> bytes:
    """Encode pixels as big-endian floats, mapping null to NaN and padding to a whole number of FITS blocks."""
    image = (
        pixels.values.to_numpy(zero_copy_only=False).astype(_PIXEL_DTYPE).tobytes()
        if pixels.is_valid
        else b""
    )
    return image + bytes(-len(image) % _BLOCK_BYTES)


@arrow_udf(ArrayType(FloatType()))
def _decode_pixels(images: pa.Array) -> pa.Array:
    """Decode big-endian floats into pixel arrays, mapping NaN to null."""
    buffers = [image or b"" for image in images.to_pylist()]
    offsets = np.cumsum([0, *map(len, buffers)]) // _PIXEL_DTYPE.itemsize
    pixels = pa.array(
        np.frombuffer(b"".join(buffers), _PIXEL_DTYPE).astype(np.float32),
        from_pandas=True,
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pixels, mask=images.is_null()
    )
