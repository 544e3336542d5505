"""PII detection and redaction with gradient boosting over candidate spans. Inference uses only built-in functions.

Strict patterns produce the base spans, which are always accepted. High-recall patterns generate further
candidates, which boosted trees score on format and context and a calibrated per-kind threshold filters.
Each document is processed within its own row, so there is no shuffle.

Span offsets are 0-based code points, and `stop` is exclusive. A null text has no spans and stays null.
Duplicate rows get the same result, and output columns overwrite existing columns of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightsky.functions.columns import with_columns_no_pushdown
from nightsky.llm.boosting import BoostedTrees, fit_trees
from nightsky.llm.columns import (
    CLEAN_TEXT_SQL,
    PassthroughColumns,
    let_sql,
    prefix_scan_sql,
)
from nightsky.llm.learning import fit_platt_scaling, sigmoid
from nightsky.llm.pii_candidates import (
    BASE_RULES,
    CANDIDATE_PATTERNS,
    PREFILTER_PATTERN,
    base_matches_sql,
    candidates_sql,
)

PII_KINDS = (*BASE_RULES, *CANDIDATE_PATTERNS)

_KIND_NAMES_SQL = f"array({', '.join(map(repr, PII_KINDS))})"


@dataclass(frozen=True)
class PiiModel:
    """A PII detector: boosted trees, their Platt scaling (slope, intercept) and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def find(self, documents: DataFrame) -> DataFrame:
        """Add a `spans` column of (kind, start, stop, probability), sorted in `PII_KINDS` order and then by start.

        Base spans have probability 1. Accepted candidates that are nested in another span are dropped.
        """
        passthrough = PassthroughColumns(documents, "text")
        return passthrough.restore(self._with_spans(passthrough.rows), "spans")

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with a placeholder such as [EMAIL]. Texts without PII are unchanged."""
        passthrough = PassthroughColumns(documents, "text")
        # UTF-32 is fixed-width, so a substring can be extracted without scanning the text before it.
        # Prepending a byte order mark stops the decoder from treating a substring's leading U+FEFF as one.
        substring_sql = "decode(concat(X'0000FEFF', substr(wide, 4 * {0} + 1, 4 * ({1} - {0}))), 'UTF-32')".format
        redacted_segment = f"concat({substring_sql('coalesce(get(outer, i - 1).stop, 0)', 'span.start')}, '[', upper(span.kind), ']')"
        trailing_text = substring_sql("element_at(outer, -1).stop", "length(content)")
        redacted = let_sql(
            f"concat(array_join(transform(outer, (span, i) -> {redacted_segment}), ''), {trailing_text})",
            wide="encode(content, 'UTF-32')",
            outer=_outermost_spans_sql("spans"),
        )
        text = F.expr(f"if(size(spans) = 0, text, {redacted})")
        return passthrough.restore(
            self._with_spans(passthrough.rows).withColumn("text", text)
        )

    def _with_spans(self, df: DataFrame) -> DataFrame:
        slope, intercept = self.calibration
        probability = f"1 / (1 + exp(-({slope}D * {self.trees.margin_sql('c.features')} + {intercept}D)))"
        thresholds = ", ".join(
            f"'{kind}', {threshold}D" for kind, threshold in self.thresholds.items()
        )
        to_span_sql = "c -> struct(c.kind, c.start, c.stop, {} AS probability)".format
        base_spans = f"transform({base_matches_sql('content')}, {to_span_sql('1D')})"
        scored_spans = (
            f"transform({candidates_sql('content')}, {to_span_sql(probability)})"
        )
        accepted_spans = (
            f"filter({scored_spans}, c -> c.probability >= map({thresholds})[c.kind])"
        )
        final_spans = _outermost_spans_sql(
            "proposed", also=f"span.kind IN {tuple(BASE_RULES)}"
        )
        for name, expr in {
            "content": CLEAN_TEXT_SQL,
            "proposed": f"if(content RLIKE r'{PREFILTER_PATTERN}', concat({base_spans}, {accepted_spans}), array())",
            "spans": _sort_spans_sql(
                final_spans,
                f"array_position({_KIND_NAMES_SQL}, span.kind)",
                "span.start",
            ),
        }.items():
            df = with_columns_no_pushdown(df, {name: expr})
        return df


def fit_pii(
    examples: DataFrame, max_candidates: int = 50_000, min_precision: float = 0.95
) -> PiiModel:
    """Train a model on at most `max_candidates` candidates from annotated rows of `text` and `spans` (start, stop).

    A candidate is positive if it exactly matches an annotated span. Two thirds of the texts train the trees. The
    rest are held out for calibration and to pick each kind's lowest threshold (>= 0.5) that meets `min_precision`.
    """
    sample = (
        with_columns_no_pushdown(
            examples.select("text", "spans"), {"content": CLEAN_TEXT_SQL}
        )
        .selectExpr(
            "spans", "xxhash64(content) AS draw", f"inline({candidates_sql('content')})"
        )
        .withColumn(
            "label",
            F.expr(
                "exists(spans, span -> span.start = start AND span.stop = stop) IS TRUE"
            ),
        )
        .select("draw", "kind", "start", "label", "features")
        .orderBy("draw", "kind", "start")
        .limit(max_candidates)
        .repartition(1)
        .collect()
    )
    if len({row.draw % 3 == 0 for row in sample}) < 2:
        raise ValueError("the examples hold too few candidates to learn from")
    text_hashes, kinds, _, labels, features = map(np.array, zip(*sorted(sample)))
    is_holdout = text_hashes % 3 == 0
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = fit_platt_scaling(margins[:, None], labels).tolist()
    scores = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            scores[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in CANDIDATE_PATTERNS
    }
    return PiiModel(trees, (slope, intercept), thresholds)


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for percent in range(50, 100):
        accepted_labels = labels[scores >= percent / 100]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return percent / 100
    return 1.0


def _sort_spans_sql(spans: str, *sort_keys: str) -> str:
    return f"sort_array(transform({spans}, span -> struct({', '.join(sort_keys)}, span AS item))).item"


def _outermost_spans_sql(spans: str, also: str = "false") -> str:
    """Return SQL for the spans that are not nested in another or that match `also`, sorted by start.

    Among spans with identical offsets, the kind listed first in `PII_KINDS` takes precedence.
    """
    return let_sql(
        f"filter(ordered, (span, i) -> {also} OR span.stop > coalesce(get(reached, i - 1), 0))",
        ordered=_sort_spans_sql(
            spans,
            "span.start",
            "-span.stop",
            f"array_position({_KIND_NAMES_SQL}, span.kind)",
        ),
        reached=prefix_scan_sql("ordered.stop", "greatest({}, {})"),
    )
