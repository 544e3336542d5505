"""Document quality scoring with two zstandard dictionaries, one trained on good text and one on bad text.

Text is compressed in windows, because in a long document the compressor's own history would soon
supersede the dictionary. Logistic calibration converts the bytes that the good dictionary saves over
the bad one, per byte of text, into a probability. Highly repetitive text compresses equally well with
either dictionary, so the calibration also uses the compression ratio as a feature.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, expr

from nightsky.llm.columns import CLEAN_TEXT_SQL
from nightsky.llm.learning import fit_platt_scaling, sample_per_label
from nightsky.sources.scratch import temporary_tables

WINDOW_BYTES = 512
_COMPRESSION_LEVEL = 3


class DictionaryPair(NamedTuple):
    good: bytes
    bad: bytes


@dataclass(frozen=True)
class CompressionModel:
    """Dictionary pairs whose metrics are averaged, plus the `saving` and `ratio` coefficients and the intercept."""

    pairs: tuple[DictionaryPair, ...]
    calibration: tuple[float, float, float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `saving`, `ratio` and `score` (0 to 1), computed from the full `text` only.

        Null or empty text has a saving and a ratio of 0, the same as text that compresses to zero bytes.
        Duplicate rows get the same score, and empty input produces empty output.
        """
        saving_coef, ratio_coef, intercept = self.calibration
        margin = saving_coef * col("saving") + ratio_coef * col("ratio") + intercept
        metrics = documents.select(
            "doc_id", _compressed_sizes_column(*self.pairs).alias("sizes")
        ).select("doc_id", "sizes.*")
        return metrics.withColumn("score", 1 / (1 + exp(-margin)))


@temporary_tables()
def fit_compression(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 6000,
    max_windows: int = 12_000,
    dictionary_bytes: int = 65_536,
) -> CompressionModel:
    """Fit a model on at most `max_per_class` documents per `label` (1 is good); see `sample_per_label`.

    The sample is split into two folds, each of which trains a dictionary pair on at most `max_windows`
    windows per label. A dictionary overfits its training texts, so for calibration each fold is
    evaluated with the other fold's pair. Without labels, every text scores 0.5.
    """
    sample, class_weights = sample_per_label(documents, labels, max_per_class)
    folds = [sample.filter(f"pmod(hash(doc_id), 2) = {fold_id}") for fold_id in (0, 1)]
    pairs = tuple(
        _train_dictionary_pair(fold, max_windows, dictionary_bytes) for fold in folds
    )
    first, second = (
        fold.select("doc_id", "label", _compressed_sizes_column(pair))
        for fold, pair in zip(folds, reversed(pairs))
    )
    out_of_fold = np.array(
        [
            (label, *metrics)
            for _, label, metrics in sorted(first.union(second).collect())
        ]
    ).reshape(-1, 3)
    y_true = out_of_fold[:, 0].astype(int)
    return CompressionModel(
        pairs,
        tuple(
            fit_platt_scaling(
                out_of_fold[:, 1:], y_true, class_weights[y_true]
            ).tolist()
        ),
    )


def _train_dictionary_pair(
    sample: DataFrame, max_windows: int, max_bytes: int
) -> DictionaryPair:
    good_windows, bad_windows = (
        _sample_windows(sample.filter(col("label") == label), max_windows)
        for label in (1, 0)
    )
    # Use equal sizes; otherwise the majority class's dictionary would compress every text better.
    size = min(
        max_bytes,
        *(sum(map(len, windows)) // 2 for windows in (good_windows, bad_windows)),
    )
    return DictionaryPair(
        _train_dictionary(good_windows, size), _train_dictionary(bad_windows, size)
    )


def _sample_windows(sample: DataFrame, limit: int) -> list[bytes]:
    windows = (
        sample.filter("text != ''")
        .selectExpr("doc_id", "binary(text) AS content")
        .selectExpr(
            "*", f"explode(sequence(1, length(content), {WINDOW_BYTES})) AS start"
        )
        .selectExpr(
            "xxhash64(doc_id, start) AS draw",
            f"substr(content, start, {WINDOW_BYTES}) AS content",
        )
    )
    # Force a shuffle so that the driver receives only the global top-k windows, not every task's local top-k.
    sampled_windows = windows.orderBy("draw").limit(limit).repartition(1)
    return [bytes(content) for _, content in sorted(sampled_windows.collect())]


def _train_dictionary(windows: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            size, windows, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[:size]


def _compressed_sizes_column(*pairs: DictionaryPair) -> Column:
    @arrow_udf("saving double, ratio double")
    def compression_metrics_udf(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        lengths = np.maximum([len(content) for content in contents], 1)
        sizes = [
            [_compressed_sizes(contents, dictionary) for dictionary in pair]
            for pair in pairs
        ]
        good_ratio, bad_ratio = np.mean(sizes, axis=0) / lengths
        return pa.StructArray.from_arrays(
            [bad_ratio - good_ratio, good_ratio], ["saving", "ratio"]
        )

    return compression_metrics_udf(expr(CLEAN_TEXT_SQL))


def _compressed_sizes(contents: list[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(
                len(compress(content[start : start + WINDOW_BYTES]))
                for start in range(0, len(content), WINDOW_BYTES)
            )
            for content in contents
        ]
    )
