"""Mix sources to target weights by upsampling or downsampling their documents, using only built-in Spark functions.

A null source is treated as a separate source, and null text has zero words. Sources with no words or zero
weight are excluded from the mix. Rows with the same `doc_id`, including null, share one random draw. Empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from nightsky.llm.columns import PassthroughColumns, array_literal_sql, word_count_sql
from nightsky.llm.ordering import with_global_position, with_running_totals
from nightsky.sources.scratch import materialize, materialize_result

Weights = Mapping[str | None, float] | Sequence[float]


def mix_documents(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample documents to the source `weights`, preserving all columns. See `compute_source_rates` for options."""
    rates = materialize_result(
        lambda: compute_source_rates(document_sizes(documents), weights, **options)
    )
    passthrough = PassthroughColumns(documents, "doc_id", "source")
    return passthrough.restore(
        allocate_copies(passthrough.rows, rates).selectExpr(
            "*", "explode(array_repeat(true, copies))"
        )
    )


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words, materialized so that the texts are scanned once."""
    return materialize(
        documents.selectExpr("doc_id", "source", f"{word_count_sql('text')} AS size")
    )


def compute_source_rates(
    sizes: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute the `source_size` and `target` in words, the sampling `rate` and the `seed` for each `source`.

    `weights` is either a mapping from source to weight (default 0) or a sequence assigned round-robin to the
    sources in code point order, nulls last. The total budget is `budget` times the corpus word count. Each
    target is capped at `max_repeats` times its source size, and the excess is redistributed by weight.

    Sampling variance can leave a small source far from its target, so each source uses the seed from `seeds`
    that comes closest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = materialize(
        _with_targets(_with_weights(totals, weights), budget, max_repeats).selectExpr(
            "source",
            "source_size",
            "target",
            "coalesce(try_divide(target, source_size), 0) AS rate",
        )
    )
    seed_errors = [
        struct(
            F.abs(
                F.sum(col("size") * _sample_copy_count(lit(seed).cast("bigint")))
                - col("target")
            ).alias("miss"),
            lit(seed).cast("bigint").alias("seed"),
        )
        for seed in seeds
    ]
    best_seed = array_min(array(*seed_errors))["seed"].alias("seed")
    return materialize(
        _join_source_rates(sizes, rates).groupBy(*rates.columns).agg(best_seed)
    )


def allocate_copies(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the source's `source_size` and `target` to each row, along with its number of `copies` in the mix."""
    passthrough = PassthroughColumns(df, "doc_id", "source")
    allocated = _join_source_rates(passthrough.rows, rates).withColumn(
        "copies", _sample_copy_count(col("seed"))
    )
    return passthrough.restore(allocated, "source_size", "target", "copies")


def _sample_copy_count(seed: Column) -> Column:
    """Stochastically round `rate`: take its floor and add one with probability equal to its fractional part."""
    uniform_draw = shiftrightunsigned(xxhash64(seed, "doc_id"), 11) / 2.0**53
    return (floor("rate") + (uniform_draw < col("rate") % 1).cast("int")).cast("int")


def _join_source_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join on `source`. As `rates` is materialized, Spark broadcasts it if small and otherwise splits skewed keys."""
    return df.join(
        rates.withColumnRenamed("source", "rated"), expr("source <=> rated")
    ).drop("rated")


def _with_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return totals.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked, _ = with_global_position(totals, [asc_nulls_last("source")])
    return ranked.withColumn(
        "weight",
        expr(f"{array_literal_sql(values, 'double')}[int(position % {len(values)})]"),
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add a `target` by water-filling: every source gets the same number of words per unit of weight, up to its cap.

    Sources reach their caps in order of size per unit of weight. Assuming that all sources before a given one
    are capped gives a lower bound on the water level, and the true level is the maximum of these bounds.
    """
    sources = sources.selectExpr(
        "*", f"if(weight > 0, source_size * {max_repeats}, 0) AS cap"
    )
    sort_keys = [expr("try_divide(cap, weight)"), "source"]
    sources, (total_words, total_weight, _) = with_running_totals(
        sources, sort_keys, "source_size", "weight", "cap"
    )
    lower_bound = try_divide(
        budget * total_words - col("cap_before"), total_weight - col("weight_before")
    )
    level = sources.agg(F.max(lower_bound)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(col("cap").cast("double"), level * col("weight"))
    )
