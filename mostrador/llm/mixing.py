"""Mix training data sources to target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling. For example, a source allocated 1.4 epochs contributes every document
once, plus a seeded sample of documents covering 40% of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.frames import (
    left_join_as_struct,
    materialize_and_cleanup,
    temp_column_name,
    stored,
    text_or_empty,
)
from mostrador.operators.joins import lookup_join
from mostrador.operators.ranking import with_running_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up weights by source name, using `default` for unlisted and null sources."""
    weight_map = F.create_map(
        *(
            F.lit(part)
            for name, weight in weights.items()
            for part in (name, float(weight))
        )
    )
    weight = F.coalesce(
        F.try_element_at(weight_map.cast("map<string, double>"), F.col("source")),
        F.lit(default),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns `weights` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [], [F.col("source").asc_nulls_last()], {"place": F.lit(1)}
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a `target` word count to `sources` (`source_size`, `weight`) using capped water-filling.

    The budget, `share` times the total word count, is allocated by weight. Each source is capped at `max_epochs` times
    its size, and the excess is redistributed until no source exceeds its cap. If every source is capped, the targets
    can sum to less than the budget.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    water_level, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * water_level
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * water_level))
        water_level = max(
            water_level, (share * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count


def _build_sampling_plan(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's number of full epochs (`whole`) and the sample for its fractional epoch (`cut`, `filler`).

    Documents are selected in hash (`draw`) order while their cumulative word count fits the fractional epoch's quota;
    `cut` is the last hash selected. `filler` is the one additional hash that best closes the remaining gap, or null
    if none brings the source closer to its target.
    """
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = targets.select("source", "source_size", "target", full_epochs.alias("whole"))
    plan = plan.withColumn(
        "quota", F.col("target") - F.col("whole") * F.col("source_size")
    )
    running_totals = with_running_totals(
        doc_hashes.filter("words > 0"), ["source"], ["draw"], {"reach": F.col("words")}
    )
    running_totals = lookup_join(
        running_totals, plan.select("source", "quota"), "source", nulls_match=True
    )
    within_quota = F.col("reach") <= F.col("quota")
    cutoffs = stored(
        running_totals.groupBy("source").agg(
            F.max(F.when(within_quota, F.col("draw"))).alias("cut"),
            (
                F.max("quota")
                - F.max(F.when(within_quota, F.col("reach")).otherwise(0))
            ).alias("gap"),
        )
    )
    abs_error = F.abs(F.col("words") - F.col("gap"))
    unsampled = lookup_join(doc_hashes, cutoffs, "source", nulls_match=True).filter(
        "cut IS NULL OR draw > cut"
    )
    fillers = unsampled.filter(abs_error < F.col("gap")).groupBy("source")
    fillers = fillers.agg(
        F.min(F.struct(abs_error.alias("miss"), "draw"))["draw"].alias("filler")
    )
    plan = lookup_join(plan, cutoffs.drop("gap"), "source", "left", nulls_match=True)
    return lookup_join(plan, fillers, "source", "left", nulls_match=True).drop("quota")


def _size() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def mix_sources(
    docs: DataFrame,
    weighting: WeightingStrategy,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add `repeats`, the number of times each document appears in the mix, to `docs` (`doc_id`, `text`, `source`).

    Also adds the word counts `size` (document), `source_size` (source) and `target` (source allocation). Each source
    ends up within half a document of its target, and no document appears more than `ceil(max_epochs)` times.

    A null source is treated as a separate source. Documents with no words, including null text, are never sampled.
    The sampling hash depends only on the seed, ID and text, so reruns are deterministic and duplicate rows get the
    same `repeats`. Long documents are counted in full and never split. Empty input returns no rows.
    Only IDs and sizes are sorted, using balanced range partitions, so even a large source is spread across many tasks.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")

    def build_plan() -> DataFrame:
        doc_hashes = stored(
            docs.groupBy("source", doc_hash.alias("draw")).agg(
                F.sum(_size()).alias("words")
            )
        )
        sources = stored(
            weighting(
                doc_hashes.groupBy("source").agg(F.sum("words").alias("source_size"))
            )
        )
        return _build_sampling_plan(doc_hashes, water_fill(sources, share, max_epochs))

    docs, plan_col = left_join_as_struct(
        docs, {"source": F.col("source")}, materialize_and_cleanup(build_plan)
    )
    source_plan = F.col(plan_col)
    in_partial_epoch = F.coalesce(
        doc_hash <= source_plan["cut"], F.lit(False)
    ) | doc_hash.eqNullSafe(source_plan["filler"])
    repeats = (
        F.when(
            F.col("text").rlike(WORD_PATTERN),
            source_plan["whole"] + in_partial_epoch.cast("int"),
        )
        .otherwise(0)
        .cast("int")
    )
    output_columns = {
        "size": _size(),
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "repeats": repeats,
    }
    return docs.withColumns(output_columns).drop(plan_col)


def repeat_rows(mixed_docs: DataFrame) -> DataFrame:
    """Explode each row into `repeats` copies, numbered by a zero-based `epoch` column."""
    epoch_col = temp_column_name()
    epochs = F.explode(F.sequence(F.lit(0), F.col("repeats") - 1))
    return (
        mixed_docs.filter("repeats > 0")
        .withColumn(epoch_col, epochs)
        .withColumn("epoch", F.col(epoch_col))
        .drop(epoch_col)
    )
