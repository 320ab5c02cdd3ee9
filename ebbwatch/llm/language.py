"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree, trained on all of its labelled documents. A text is
assigned to the language whose tree encodes it in the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.gram_costs import compute_gram_costs, compute_text_costs
from ebbwatch.llm.groups import with_group_totals
from ebbwatch.llm.ppm import MAX_ORDER, ContextTree, extract_byte_grams
from ebbwatch.llm.workers import make_arrow_udf, map_text_batches
from ebbwatch.sources.workspace import spill

UNDETERMINED = "und"
MAX_GRAMS = 1_000_000

_RARITY_STEPS_PER_BIT = 8


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name.

    If the trees were pruned, `all_counts` holds the full gram counts and is used to classify
    documents instead.
    """

    order: int
    trees: dict[str, ContextTree]
    all_counts: DataFrame | None = None
    max_grams: int = MAX_GRAMS

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, max_grams: int = MAX_GRAMS
    ) -> "LanguageModel":
        """Count contexts of up to `order` bytes in the full `text` of every row with a `lang`.

        The trees are held in memory, so they are limited to `max_grams` grams across all languages.
        Above that, the branches that are rarest within their language are pruned. Pruned counts are
        added to the escape count, so those bytes back off to shorter contexts and the others keep
        their probabilities. Pruning affects only `code_lengths`: `identify_language` returns the
        same result for any `max_grams`.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        examples = docs.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        ).dropna()
        all_counts = spill(_count_grams(examples, order), "gram-counts")
        fits_in_memory = all_counts.count() <= max_grams
        counts = (
            all_counts if fits_in_memory else _prune_gram_counts(all_counts, max_grams)
        ).toArrow()
        trees = {}
        for lang in sorted(counts["lang"].unique().to_pylist()):
            lang_counts = counts.filter(pc.field("lang") == lang)
            masses = None if fits_in_memory else lang_counts["mass"].to_numpy()
            trees[lang] = ContextTree.of(
                lang_counts["gram"].to_numpy(),
                lang_counts["count"].to_numpy(),
                order,
                masses,
            )
        return cls(order, trees, None if fits_in_memory else all_counts, max_grams)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        grams = extract_byte_grams(texts, self.order)
        encoded = pa.array(grams.values).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        trees = self.trees.values()
        return np.column_stack(
            [grams.sums(tree.code_lengths(distinct)[indices]) for tree in trees]
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, computed solely from the full `text`.

    `score` is the posterior probability over the model's languages under a uniform prior; ties are
    broken by language name. `bits_per_byte` is high for texts unlike any training language. Texts
    that are null or contain no letters are labelled `und`, with score 0 and null bits, as are all
    texts if the model has no languages.
    """
    prediction = F.lit(None).cast("struct<lang string, score double, bits double>")
    if model.all_counts is not None:
        predictions = spill(_predict_with_full_counts(docs, model), "language-guesses")
        docs = docs.join(predictions, _text_digest() == F.col("_digest"), "left").drop(
            "_digest"
        )
        prediction = F.col("_guess")
    elif model.trees:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        predict_udf = make_arrow_udf(
            docs.sparkSession,
            lambda texts: _predict_languages(broadcast_model.value, texts),
            "struct<lang string, score double, bits double>",
        )
        prediction = F.when(_has_letter(), predict_udf(F.col("text").cast("string")))
    return docs.withColumns(
        {
            "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
            "score": F.coalesce(prediction["score"], F.lit(0.0)),
            "bits_per_byte": F.try_divide(prediction["bits"], F.octet_length("text")),
        }
    ).drop("_guess")


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the documents confidently identified as one of the model's languages, unchanged.

    By default, a text is dropped if it has no letters, its language is ambiguous, or its shortest
    encoding exceeds its raw size. A model with no languages applies only the first check.
    """
    if not model.trees and model.all_counts is None:
        return docs.filter(_has_letter())
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("document")), model
    )
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return predictions.filter(is_confident).select("document.*")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _text_digest() -> Column:
    return F.sha2(F.col("text").cast("string"), 256)


def _predict_with_full_counts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `_digest` and the prediction `_guess` for each distinct text containing a letter."""
    languages = sorted(
        lang for (lang,) in model.all_counts.select("lang").distinct().collect()
    )
    texts = docs.filter(_has_letter()).select(
        _text_digest().alias("digest"), F.col("text").cast("string")
    )
    grams = _count_longest_grams(
        texts.selectExpr("'' AS lang", "text"), model.order
    ).drop("lang")
    gram_costs = compute_gram_costs(
        spill(grams, "text-grams"), model.all_counts, languages, model.order
    )
    text_costs = compute_text_costs(
        texts,
        spill(gram_costs, "gram-costs"),
        len(languages),
        model.order,
        model.max_grams,
    )
    min_bits = F.col("fewest")
    lang = F.get(F.lit(languages), F.array_position("bits", min_bits).cast("int") - 1)
    odds = F.aggregate(
        "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    prediction = F.struct(
        lang.alias("lang"), (1 / odds).alias("score"), min_bits.alias("bits")
    )
    return text_costs.withColumn("fewest", F.array_min("bits")).select(
        F.col("digest").alias("_digest"), prediction.alias("_guess")
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    bits = model.code_lengths(texts)
    min_bits = bits.min(axis=1)
    scores = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    languages = pa.array(list(model.trees)).take(bits.argmin(axis=1))
    return pa.StructArray.from_arrays(
        [languages, scores, min_bits], ["lang", "score", "bits"]
    )


def _count_grams(examples: DataFrame, order: int) -> DataFrame:
    """Return `lang`, `gram` and `count`, rolling up the longest grams to count shorter ones."""
    markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = F.array(*(F.col("gram") % marker + marker for marker in markers))
    return _sum_gram_counts(
        _count_longest_grams(examples, order).withColumn("gram", F.explode(suffixes))
    )


def _count_longest_grams(examples: DataFrame, order: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            grams, counts = pc.value_counts(
                extract_byte_grams(texts, order).values
            ).flatten()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(grams)), "gram": grams, "count": counts}
            )

    return _sum_gram_counts(
        map_text_batches(examples, count_batch, "lang string, gram long, count long")
    )


def _sum_gram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _prune_gram_counts(counts: DataFrame, max_grams: int) -> DataFrame:
    """Prune the rarest grams, leaving at most `max_grams` rows.

    A suffix is never rarer than its gram, so the trees remain connected. Each retained row gets a
    `mass` column with its context's mass before pruning.
    """
    with_rarity = with_group_totals(
        counts, ["lang"], ["gram"], total=F.sum("count")
    ).withColumn(
        "rarity",
        F.ceil(_RARITY_STEPS_PER_BIT * F.log2(F.col("total") / F.col("count"))),
    )
    rarities, sizes = zip(*sorted(with_rarity.groupBy("rarity").count().collect()))
    rarity_cutoff = rarities[np.searchsorted(np.cumsum(sizes), max_grams, side="right")]
    context_window = Window.partitionBy("lang", F.shiftright("gram", 8))
    with_mass = with_rarity.withColumn(
        "mass", F.sum(F.col("count") + 1).over(context_window)
    )
    return with_mass.filter(F.col("rarity") < rarity_cutoff).select(
        *counts.columns, "mass"
    )
