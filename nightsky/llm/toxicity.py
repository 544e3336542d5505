"""Score toxicity with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a weight and a short vector of latent factors. A text's margin is the sum of its term
weights and all pairwise interactions, so an insult that co-occurs with the mention of a group can
score higher than the two do separately. Term frequencies saturate, so a long text neither dilutes
nor inflates a term's value. The log of the text length is an additional feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, ln, log1p, when

from nightsky.llm.batches import iter_text_slices
from nightsky.llm.columns import CLEAN_TEXT_SQL
from nightsky.llm.learning import Adam, sample_per_label, sigmoid
from nightsky.llm.terms import count_terms
from nightsky.sources.scratch import materialize_with_aggregate, temporary_tables

_TRAINING_STEPS = 600
_BATCH_SIZE = 512
_TYPICAL_BYTES = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine.

    `weights` and `factors` have one row per term hash in `terms`, plus a last row for the length feature.
    """

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `score` from 0 to 1, computed only from its full `text`.

        Null text is treated as empty, duplicate rows get the same score, and empty input gives empty output.
        """

        @arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_text_slices(batch)
            ):
                yield pa.array(
                    sigmoid(
                        self.bias
                        + _compute_margins(
                            _build_features(texts, self.terms),
                            self.weights,
                            self.factors,
                        )
                    )
                )

        return documents.select(
            "doc_id", predict_proba(expr(CLEAN_TEXT_SQL)).alias("score")
        )


@temporary_tables()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_terms: int = 1024,
    rank: int = 8,
) -> ToxicityModel:
    """Train on at most `max_per_class` documents per `label` (1 is toxic); see `sample_per_label`.

    Terms are counted in Spark. At most `max_terms` are selected, and only their feature values are
    collected to the driver. A `rank` of 0 gives a linear model. Without labels, every text scores 0.5.
    """
    sample_df, class_weights = sample_per_label(documents, labels, max_per_class)
    terms, confidence, log_ratio = _select_terms(sample_df, max_terms)

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            values = [
                row.tobytes()
                for row in _build_features(batch["text"], terms).astype(np.float16)
            ]
            yield batch.select(["doc_id", "label"]).append_column(
                "values", pa.array(values, pa.binary())
            )

    table = (
        sample_df.mapInArrow(pack_features, "doc_id bigint, label int, values binary")
        .toArrow()
        .sort_by("doc_id")
    )
    if not table.num_rows:
        return ToxicityModel(terms, np.zeros(1), np.zeros((1, rank)), 0.0)
    features = np.stack(
        [np.frombuffer(row.as_buffer(), np.float16) for row in table["values"]]
    )
    weights, factors, bias = _fit_factorization_machine(
        features, table["label"].to_numpy(), rank, confidence, log_ratio
    )
    # Correct the bias: sampling the classes at different rates shifts the log odds by a constant.
    return ToxicityModel(
        terms,
        weights,
        factors,
        bias + float(np.log(class_weights[1] / class_weights[0])),
    )


def _build_features(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    rows, columns, counts, _ = count_terms(texts, terms)
    features = np.zeros((len(texts), len(terms) + 1), np.float32)
    features[rows, columns] = _saturate_counts(counts)
    features[:, -1] = np.log(
        (pc.binary_length(texts).to_numpy() + 100) / _TYPICAL_BYTES
    )
    return features


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    return 4 * counts / (counts + 3)


def _compute_margins(
    features: np.ndarray, weights: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Return the linear term plus the pairwise interactions, computed as (squared sum - sum of squares) / 2."""
    return (
        features @ weights
        + (
            ((features @ factors) ** 2).sum(axis=1)
            - features**2 @ (factors**2).sum(axis=1)
        )
        / 2
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def _select_terms(
    sample_df: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the terms most associated with toxicity by a G-test, plus the most frequent terms.

    Frequent terms are included because they may matter only in interactions. Returns the term hashes,
    the confidence from 0 to 1 that each is not a false positive from multiple testing, and the log
    ratio of each term's frequency in toxic versus non-toxic texts.
    """

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rows, columns, counts, terms = count_terms(batch["text"])
            # Round to multiples of 1/16 so that floating-point sums are exact in any order.
            values = np.rint(16 * _saturate_counts(counts)) / 16
            sums = (
                np.bincount(columns, weights)
                for weights in (None, values, values * batch["label"].take(rows))
            )
            yield pa.record_batch(
                [terms, *(total.astype(float) for total in sums)],
                ["term", "texts", "uses", "toxic"],
            )

    term_stats_df, (n_terms, total_freq, toxic_freq) = materialize_with_aggregate(
        sample_df.mapInArrow(
            compute_term_stats, "term bigint, texts double, uses double, toxic double"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "uses", "toxic")))
        .filter("texts > 1"),
        "struct(count(*), coalesce(sum(uses), 0), coalesce(sum(toxic), 0))",
    )
    toxic_rate = (toxic_freq + 1) / (total_freq + 2)
    class_stats = (col("toxic"), toxic_rate), (
        col("uses") - col("toxic"),
        1 - toxic_rate,
    )
    evidence = sum(
        when(n > 0, n * ln(n / col("uses") / expected)).otherwise(0)
        for n, expected in class_stats
    )
    log_toxic, log_non_toxic = (log1p(n / expected) for n, expected in class_stats)
    scored_df = term_stats_df.select(
        "term",
        "texts",
        (log_toxic - log_non_toxic).alias("log_ratio"),
        evidence.alias("evidence"),
    )
    scored_df = scored_df.withColumn("evidence", expr("if(log_ratio > 0, evidence, 0)"))
    frequent_df = scored_df.orderBy(desc("texts"), "term").limit(max_terms // 4)
    predictive_df = scored_df.orderBy(desc("evidence"), "term").limit(
        max_terms * 3 // 4
    )
    selected = frequent_df.union(predictive_df).distinct().toArrow().sort_by("term")
    terms, _, log_ratio, evidence = (column.to_numpy() for column in selected.columns)
    return terms, sigmoid(evidence - np.log1p(n_terms)), log_ratio


def _fit_factorization_machine(
    features: np.ndarray,
    labels: np.ndarray,
    rank: int,
    confidence: np.ndarray,
    log_ratio: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Minimise the regularised logistic loss and return the weights, factors and bias.

    High-confidence terms are regularised towards their univariate weights, so they still contribute
    when correlated terms are absent. Other weights, and all factors, end at exactly zero unless the
    labels support them: a long text has so many term pairs that even slight noise would dominate its score.
    """
    rng = np.random.default_rng(0)
    n_texts = len(labels)
    mean_square = np.einsum("ij,ij->j", features, features, dtype=np.float32) / n_texts
    # Estimate the sampling noise in each feature's gradient.
    noise = np.sqrt(mean_square / n_texts)
    shrinkage = 0.1 * mean_square + 0.5 / n_texts
    prior = np.append(confidence * log_ratio / 2, 0).astype(np.float32)
    l1_scale = np.append(1 - confidence, 1)
    weights = prior.copy()
    factors = rng.normal(0, 0.01, (len(prior), rank)).astype(np.float32)
    bias = np.array(
        [np.log((labels.sum() + 1) / (n_texts - labels.sum() + 1))], np.float32
    )
    optimizer = Adam(weights, factors, bias)
    for step, learning_rate in enumerate(np.linspace(0.1, 0, _TRAINING_STEPS).tolist()):
        batch = rng.choice(n_texts, min(_BATCH_SIZE, n_texts), replace=False)
        x = features[batch].astype(np.float32)
        errors = (
            sigmoid(bias + _compute_margins(x, weights, factors)) - labels[batch]
        ).astype(np.float32) / len(batch)
        # Delay the group lasso penalty, because an interaction only emerges once both of its factors have grown.
        penalty = shrinkage + (step > _TRAINING_STEPS // 3) * noise / (
            np.linalg.norm(factors, axis=1) + 1e-6
        )
        weight_grad = (
            errors @ x
            + l1_scale * noise * np.sign(weights)
            + 0.1 * (weights - prior) / n_texts
        )
        factor_grad = (
            x.T @ (errors[:, None] * (x @ factors))
            + (penalty - errors @ x**2)[:, None] * factors
        )
        optimizer.step((weight_grad, factor_grad, errors.sum()), learning_rate)
    weights[abs(weights) < 0.01] = factors[np.linalg.norm(factors, axis=1) < 0.01] = 0
    return weights.astype(float), factors.astype(float), float(bias[0])
