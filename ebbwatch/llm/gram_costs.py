"""Compute `ppm` code lengths with joins, for n-gram counts too large to fit on one node.

`counts` has `lang`, `gram` and `count` for n-grams of all lengths. `bits` is an array with one code
length per language.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import Ragged, search_sorted
from ebbwatch.llm.ppm import extract_byte_grams
from ebbwatch.llm.workers import map_text_batches
from ebbwatch.operators.skew import Lookup, join_lookup
from ebbwatch.sources.workspace import spill


def compute_gram_costs(
    grams: DataFrame, counts: DataFrame, languages: Sequence[str], order: int
) -> DataFrame:
    """Add `bits` to each row, using `order` bytes of context. Rows must be unique by `gram`."""
    length_markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = (
        grams.withColumn("lang", F.explode(F.lit(list(languages))))
        .withColumn(
            "suffix",
            F.explode(F.array(*(F.col("gram") % m + m for m in length_markers))),
        )
        .withColumn("context", F.shiftright("suffix", 8))
    )
    context_stats = Lookup.measure(
        spill(_compute_context_stats(counts, length_markers), "gram-contexts")
    )
    suffix_counts = Lookup.measure(
        counts.selectExpr("lang", "gram AS suffix", "count AS seen")
    )
    suffixes = join_lookup(
        suffixes, context_stats, ["lang", "context"], spread_by="gram"
    )
    suffixes = join_lookup(
        suffixes, suffix_counts, ["lang", "suffix"], "left", spread_by="gram"
    )

    backoff_window = Window.partitionBy("gram", "lang").orderBy(F.desc("suffix"))
    mass = F.col("mass") - F.lag("excluded", default=0).over(backoff_window)
    unseen_byte_cost = F.expr(
        "if(context = 1 AND seen IS NULL, log2(256 - escapes), 0)"
    )
    is_reached = F.lag("seen").over(backoff_window).isNull()
    cost = F.when(
        is_reached, F.log2(mass / F.coalesce("seen", "escapes")) + unseen_byte_cost
    )
    language_costs = (
        F.sum(F.when(F.col("lang") == lang, F.col("cost"))) for lang in languages
    )
    suffix_costs = suffixes.repartition("gram").withColumn("cost", cost)
    return suffix_costs.groupBy(*grams.columns).agg(
        F.array(*language_costs).alias("bits")
    )


def compute_text_costs(
    texts: DataFrame,
    costs: DataFrame,
    n_languages: int,
    order: int,
    max_broadcast_values: int,
) -> DataFrame:
    """Compute `bits` for each distinct `digest` in `texts` (`digest`, `text`).

    `costs` must have `bits` and `count` for every n-gram in the texts. The most frequent n-grams
    are broadcast, up to `max_broadcast_values` code lengths in total, and the rest are joined.
    """
    n_common = max(1, max_broadcast_values // n_languages)
    common_costs = (
        costs.orderBy(F.desc("count"), "gram").limit(n_common).toArrow().sort_by("gram")
    )
    cost_matrix = (
        Ragged.of_lists(common_costs["bits"]).values.reshape(-1, n_languages).T
    )
    broadcast_costs = texts.sparkSession.sparkContext.broadcast(
        (common_costs["gram"].to_numpy(), cost_matrix)
    )

    def sum_common_costs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        common_grams, common_bits = broadcast_costs.value
        grams = extract_byte_grams(batch["text"], order)
        encoded = pa.array(grams.values).dictionary_encode()
        dict_indices = encoded.indices.to_numpy().astype(np.intp)
        positions, is_common = search_sorted(
            common_grams, encoded.dictionary.to_numpy()
        )
        sums = [
            grams.sums((lang_bits[positions] * is_common)[dict_indices])
            for lang_bits in common_bits
        ]
        bits = Ragged.of_lengths(
            np.column_stack(sums).ravel(), np.full(len(grams), n_languages)
        )
        is_rare = ~is_common[dict_indices]
        rare_grams = Ragged.of_lengths(grams.values[is_rare], grams.sums(is_rare))
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "bits": bits.to_arrow(),
                "rare": rare_grams.to_arrow(),
            }
        )

    schema = "digest string, bits array<double>, rare array<long>"
    partial_costs = map_text_batches(texts, sum_common_costs, schema)
    partial_costs = spill(partial_costs.dropDuplicates(["digest"]), "common-bits")
    rare_grams = partial_costs.select("digest", F.explode("rare").alias("gram"))
    rare_costs = join_lookup(
        rare_grams, _build_cost_lookup(costs, n_languages), ["gram"], spread_by="digest"
    )
    all_costs = partial_costs.select("digest", "bits").union(
        rare_costs.select("digest", "bits")
    )
    totals = (F.sum(F.col("bits")[i]) for i in range(n_languages))
    return all_costs.groupBy("digest").agg(F.array(*totals).alias("bits"))


def _build_cost_lookup(costs: DataFrame, n_languages: int) -> Lookup:
    """Build the lookup, sizing each row at 8 bytes per language plus 40 for `gram` and headers."""
    return Lookup(costs.select("gram", "bits"), costs.count() * 8 * (n_languages + 5))


def _compute_context_stats(
    counts: DataFrame, length_markers: Sequence[int]
) -> DataFrame:
    """Compute `mass`, `escapes` and `excluded` for each `context`, as in `ContextTree`."""
    parent_counts = counts.selectExpr("lang", "gram AS shorter", "count AS in_parent")
    return (
        counts.withColumn(
            "shorter", _without_oldest_byte(F.col("gram"), length_markers)
        )
        .join(parent_counts, ["lang", "shorter"], "left")
        .groupBy("lang", F.shiftright("gram", 8).alias("context"))
        .agg(
            F.sum(F.col("count") + 1).alias("mass"),
            F.count("*").alias("escapes"),
            F.sum("in_parent").alias("excluded"),
        )
    )


def _without_oldest_byte(gram: Column, length_markers: Sequence[int]) -> Column:
    """Drop the first byte of an n-gram. Returns null for a unigram."""
    return F.coalesce(
        *(
            F.when(F.shiftright(gram, 8) >= m, gram % m + m)
            for m in length_markers[::-1]
        )
    )
