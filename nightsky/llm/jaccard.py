"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Prefix filtering (Chaudhuri et al., ICDE 2006): at threshold t, a match can lack at most n - ceil(t n) of a
document's n shingles. Any n - ceil(t n) + 1 of them (a prefix) therefore share a shingle with every match.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. A document with enough unique shingles to fill a prefix has no match and is pruned. A slice of the
   hash range is enough to prove this for most documents, so only that slice is shuffled.
3. The remaining documents use their rarest shingles as the prefix. A tile is a (prefix shingle, size band) bucket.
4. Within a tile, the Hamming distance between two hashed bitmaps gives an upper bound on the overlap (Sandes
   et al., 2020). Pairs that can still reach the threshold are verified by intersecting their sorted arrays.

For connected components, each document is first compared with the hub (the most representative document)
of each prefix shingle. This connects a large near-duplicate cluster in linear time, so the tiles only
compare documents that are not yet connected.
Shingles are compared by 64-bit hash. Bucket sizes are not capped and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    row_number,
    sort_array,
    struct,
)

from nightsky.functions.columns import with_columns_no_pushdown
from nightsky.llm.batches import iter_text_slices, small_batches
from nightsky.llm.columns import CLEAN_TEXT_SQL, PassthroughColumns
from nightsky.llm.components import find_component_roots
from nightsky.llm.shingles import (
    BITMAP_WORDS,
    bitmaps,
    fingerprints,
    filter_hash_prefix,
    overlaps,
    shingle_sets,
)
from nightsky.operators.hot_groups import join_summary
from nightsky.sources.scratch import materialize, materialize_result

_SET_FIELDS = ["n_shingles", "fingerprint", "bitmap", "shingles"]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `min_percent`.

    Only A-Z are lowercased. A text with fewer than `shingle_words` words is a single shingle. Rows with null
    text, no words or a null `doc_id` never match. Rows that share an id are treated as one document, using
    their largest shingle set. Empty input has no components, and other columns are ignored.

    The last two settings affect only the query plan, never the result: tiles are split into blocks of about
    `block_size` documents, and up to `max_broadcast_ids` ids are broadcast.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_size: int = 2000
    max_broadcast_ids: int = 2_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100 percent"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's `n_shingles`, `component_id`, `class_id` and `n_rows`.

        `component_id` is the smallest id in its connected component, `class_id` is the smallest id with an
        identical shingle set, and `n_rows` is the number of input rows with its id.
        """

        def build_components() -> DataFrame:
            classes, sets, prefixes = self._prepare(documents)
            links = self._verified(_pairs_with_hubs(prefixes), sets)
            hub_roots = find_component_roots(links.selectExpr("a_id AS a", "b_id AS b"))
            links = self._verified(
                self._tile_pairs(
                    _with_component_root(prefixes, hub_roots, "id", "part"), sets
                ),
                sets,
            )
            final_roots = find_component_roots(
                links.selectExpr("a_part AS a", "b_part AS b")
            )
            result = _with_component_root(
                _with_component_root(classes, hub_roots, "class_id", "part"),
                final_roots,
                "part",
                "component_id",
            )
            return result.select(
                "doc_id", "n_shingles", "component_id", "class_id", "n_rows"
            )

        with small_batches(documents.sparkSession):
            return materialize_result(build_components)

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the distinct links (`a_id`, `b_id`, `jaccard`) between classes and each `doc_id`'s `class_id`."""
        with small_batches(documents.sparkSession):
            classes, sets, prefixes = self._prepare(documents)
            links = self._verified(
                self._tile_pairs(prefixes.withColumn("part", col("id")), sets), sets
            )
            return materialize(links.select("a_id", "b_id", "jaccard")), classes.select(
                "doc_id", "class_id"
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row per connected component, plus all rows with a null id, preserving all columns.

        The smallest id is kept. If several rows share that id, the one with the longest text is kept.
        """
        components = self.components(documents)
        passthrough = PassthroughColumns(documents, "doc_id", "text")
        unique_rows = self._join_ids(
            passthrough.rows,
            components.filter("doc_id != component_id OR n_rows > 1"),
            "left_anti",
        )
        duplicate_id_rows = self._join_ids(
            passthrough.rows,
            components.filter("doc_id = component_id AND n_rows > 1"),
            "left_semi",
        )
        length_rank = row_number().over(
            Window.partitionBy("doc_id").orderBy(F.length("text").desc(), "text")
        )
        return passthrough.restore(unique_rows).union(
            passthrough.restore(
                duplicate_id_rows.withColumn("place", length_rank).filter("place = 1")
            )
        )

    def _join_ids(
        self, documents: DataFrame, filter_df: DataFrame, how: str
    ) -> DataFrame:
        """Join on `doc_id`, shuffling the texts only if there are too many ids to broadcast."""
        ids = filter_df.select("doc_id")
        return documents.join(
            broadcast(ids) if ids.count() <= self.max_broadcast_ids else ids,
            "doc_id",
            how,
        )

    def _prepare(self, documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each document's class, and the shingle sets and prefixes of the classes that may have a match."""
        texts = documents.select("doc_id", "text")
        classes = materialize_result(lambda: self._classes(texts))
        representatives = classes.filter("is_open AND doc_id = class_id")
        unique_id_sets = self._sets(
            self._join_ids(texts, representatives.filter("n_rows = 1"), "left_semi")
        )
        duplicate_id_sets = self._sets(
            self._join_ids(texts, representatives.filter("n_rows > 1"), "left_semi")
        )
        sets = unique_id_sets.unionByName(
            duplicate_id_sets.join(
                representatives, ["doc_id", "fingerprint"], "left_semi"
            ).distinct()
        )
        sets = materialize(
            sets.selectExpr("doc_id AS id", "n_shingles AS size", "shingles", "bitmap")
        )
        return classes, sets, materialize(self._prefixes(sets))

    def _sets(self, texts: DataFrame, percent: int = 100) -> DataFrame:
        """Compute `n_shingles`, `fingerprint` and `bitmap` per row, and `shingles` in `percent` of the hash range."""
        n_words = self.shingle_words

        @arrow_udf(
            "n_shingles bigint, fingerprint binary, bitmap array<bigint>, shingles array<bigint>"
        )
        def shingle_set_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_text_slices(batch, 1 << 20)
            ):
                sets = shingle_sets(chunk, n_words)
                fields = (
                    sets.value_lengths().cast(pa.int64()),
                    fingerprints(sets),
                    bitmaps(sets),
                )
                yield pa.StructArray.from_arrays(
                    [*fields, filter_hash_prefix(sets, percent)], _SET_FIELDS
                )

        return texts.select(
            "doc_id", shingle_set_udf(expr(CLEAN_TEXT_SQL)).alias("set")
        ).select("doc_id", "set.*")

    def _classes(self, texts: DataFrame) -> DataFrame:
        """Return each document's size, `fingerprint`, `n_rows` and `class_id`, with `is_open` set if it may match."""
        row_sets = materialize(
            self._sets(texts, min(110 - self.min_percent, 100)).drop("bitmap")
        )
        unique_shingle_counts = (
            row_sets.selectExpr("doc_id", "explode(shingles) AS shingle")
            .groupBy("shingle")
            .agg(expr("if(count(*) = 1, min(doc_id), NULL) AS doc_id"))
            .groupBy("doc_id")
            .agg(count("*").alias("n_own"))
        )
        is_prunable = (
            f"n_rows = 1 AND coalesce(n_own, 0) >= {self._prefix_length('n_shingles')}"
        )
        doc_stats = materialize(
            row_sets.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(
                F.max(struct("n_shingles", "fingerprint")).alias("largest"),
                count("*").alias("n_rows"),
            )
            .select("doc_id", "n_rows", "largest.*")
            .join(unique_shingle_counts, "doc_id", "left")
            .selectExpr(
                "* EXCEPT (n_own)", f"n_shingles > 0 AND NOT ({is_prunable}) AS is_open"
            )
        )
        candidates = doc_stats.filter("is_open")
        class_ids = candidates.groupBy("fingerprint").agg(
            F.min("doc_id").alias("class_id")
        )
        return (
            join_summary(candidates, class_ids, ["fingerprint"])
            .unionByName(
                doc_stats.filter("NOT is_open").withColumn("class_id", col("doc_id"))
            )
            .unionByName(
                row_sets.filter("doc_id IS NULL").drop("shingles"),
                allowMissingColumns=True,
            )
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return each prefix `shingle` shared with another set, with its zero-based `rank` by ascending frequency."""
        postings = sets.selectExpr("id", "size", "explode(shingles) AS shingle")
        shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
        length = f"int(greatest({self._prefix_length('size')} - n_own, 0))"
        return (
            join_summary(postings, shared_shingles, ["shingle"])
            .groupBy("id", "size")
            .agg(sort_array(collect_list(struct("count", "shingle"))).alias("ranked"))
            .selectExpr("*", "size - size(ranked) AS n_own")
            .selectExpr(
                "id",
                "size",
                "n_own",
                f"posexplode(slice(ranked.shingle, 1, {length})) AS (place, shingle)",
            )
            .selectExpr("id", "size", "shingle", "n_own + place AS rank")
        )

    def _tile_pairs(self, prefixes: DataFrame, sets: DataFrame) -> DataFrame:
        """Return candidate pairs from different partial components (`part`) that share a tile and pass all filters.

        At least one document of a pair is outside the shingle's largest part, so only those documents are on
        the probe side. In the smaller document, the shingle must also rank early enough to allow a match of
        equal size. Documents in which it ranks later, such as pages that share only a template, are therefore
        never compared with each other.
        """
        is_early = (
            f"{100 + self.min_percent} * (size - rank) >= {2 * self.min_percent} * size"
        )
        candidate_shingles = (
            prefixes.groupBy("shingle", "part")
            .agg(count("*").alias("count"), expr(f"any({is_early}) AS has_early"))
            .groupBy("shingle")
            .agg(
                expr("max_by(part, struct(count, part)) AS largest"),
                expr(f"ceil(sum(count) / {self.block_size}) AS n_blocks"),
                expr("count(*) > 1 AND any(has_early) AS has_pairs"),
            )
            .filter("has_pairs")
        )
        postings = materialize(
            join_summary(prefixes, candidate_shingles, ["shingle"]).join(
                sets.select("id", "bitmap"), "id"
            )
        )
        fields = ("id", "part", "size", "rank", "bitmap")
        join_keys = ["shingle", "band", "block", "is_early"]
        tiles = postings.selectExpr(
            "*",
            f"{_size_band_sql('size')} AS band",
            "pmod(xxhash64(id), n_blocks) AS block",
            f"{is_early} AS is_early",
        ).selectExpr(*join_keys, *_prefix_columns("a", *fields))
        bands = f"sequence({_size_band_sql(self._min_overlap('size'))}, {_size_band_sql(f'size * 100 div {self.min_percent}')})"
        probes = (
            postings.filter("part != largest")
            .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
            .selectExpr("*", f"explode({bands}) AS band")
            .selectExpr(
                "*",
                f"explode(if({is_early}, array(true, false), array(true))) AS is_early",
            )
            .selectExpr(*join_keys, "largest", *_prefix_columns("b", *fields))
        )
        is_canonical_pair = expr(
            "a_part != b_part AND (a_part = largest OR a_id < b_id)"
        )
        # Positional filter: in the tile of a pair's first common shingle, no lower-ranked shingle is shared.
        positional_filter = self._reaches_threshold(
            "least(a_size - a_rank, b_size - b_rank)"
        )
        pairs = probes.join(tiles, join_keys).filter(
            is_canonical_pair & positional_filter & self._bitmaps_allow()
        )
        swapped = (
            "struct(b_id AS a_id, b_part AS a_part, a_id AS b_id, a_part AS b_part)"
        )
        ordered_pairs = pairs.selectExpr(
            f"if(a_id < b_id, struct(a_id, a_part, b_id, b_part), {swapped}) AS pair"
        )
        return ordered_pairs.select("pair.*").distinct()

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep pairs that meet the threshold and add `jaccard`. Side a may be a skewed hub, so it is joined last."""
        columns = pairs.columns
        for side in "ba":
            pairs = pairs.join(
                sets.selectExpr(*_prefix_columns(side, *sets.columns)), f"{side}_id"
            )
        overlap = arrow_udf(overlaps, "bigint")("a_shingles", "b_shingles")
        links = with_columns_no_pushdown(
            pairs.filter(self._bitmaps_allow()), {"overlap": overlap}
        )
        jaccard = "overlap / (a_size + b_size - overlap) AS jaccard"
        return links.filter(self._reaches_threshold("overlap")).selectExpr(
            *columns, jaccard
        )

    def _bitmaps_allow(self) -> Column:
        """Return the bitmap filter predicate. Each differing bit implies a shingle present in only one set."""
        hamming_distance = " + ".join(
            f"bit_count(a_bitmap[{i}] ^ b_bitmap[{i}])" for i in range(BITMAP_WORDS)
        )
        return self._reaches_threshold(
            f"least(a_size, b_size, (a_size + b_size - ({hamming_distance})) div 2)"
        )

    def _reaches_threshold(self, overlap: str) -> Column:
        return expr(
            f"{100 + self.min_percent} * {overlap} >= {self.min_percent} * (a_size + b_size)"
        )

    def _min_overlap(self, size: str) -> str:
        return f"(({size} * {self.min_percent} + 99) div 100)"

    def _prefix_length(self, size: str) -> str:
        return f"({size} - {self._min_overlap(size)} + 1)"


def _size_band_sql(size: str) -> str:
    return f"floor(4 * log2({size}))"


def _prefix_columns(side: str, *columns: str) -> list[str]:
    return [f"{column} AS {side}_{column}" for column in columns]


def _pairs_with_hubs(prefixes: DataFrame) -> DataFrame:
    """Pair each document with the hub of each prefix shingle: the document in which that shingle ranks earliest."""
    hubs = prefixes.groupBy("shingle").agg(
        expr("min_by(id, struct(rank, -size, id)) AS a_id")
    )
    return (
        join_summary(prefixes, hubs, ["shingle"])
        .filter("id != a_id")
        .selectExpr("a_id", "id AS b_id")
        .distinct()
    )


def _with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")
