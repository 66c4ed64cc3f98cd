"""Weighted sampling of sources using built-in Spark functions.

Words are sampled in fixed-size blocks. Sainte-Laguë apportionment allocates blocks to sources by target, then
to each source's shards by size. Each shard orders its documents by a seeded hash and samples its quota of consecutive
blocks from a seeded offset, wrapping around at the end. As a result, no document is repeated until all others in its
shard have been sampled, and at most two documents per shard are partially sampled.

A source with ``n`` documents has about ``sqrt(n) / 16`` shards, which keeps both the shard size and the shard count
small. The only unpartitioned windows run over one row per source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.apportionment import sainte_lague
from txnscore.llm.documents import (
    SPACE,
    WORD,
    document_id,
    settle,
    unnest_row,
    text_or_empty,
    nest_row,
)
from txnscore.operators.joins import lookup_join
from txnscore.session import create_local_table

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_END = f"(?<!{SPACE})(?<!^)(?={SPACE})"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Add per-document ``size`` and ``taken`` (total and sampled words) and per-source ``source_size`` and ``target``.

    ``weights`` maps sources to weights; omitted sources get zero weight. A sequence is instead assigned round-robin to
    the sources, sorted by code point with nulls last. Targets sum to ``share`` of the total word count. Each is capped
    at ``max_epochs`` times its source's size, and the excess is redistributed by weight. A source's sampled word count
    can differ from its target by about one block, or by up to one block per shard if the source is exhausted.

    Words sampled beyond full copies of a document start at the zero-based index ``first_word`` and wrap around to the
    start of the document if needed.

    Null is treated as a regular source. Null or empty texts have no words to sample. Rows with the same source, id and
    text are sampled identically. The result depends on the seed, but not on row order or partitioning.
    """
    weight_values = [*weights.values()] if isinstance(weights, Mapping) else weights
    if (
        not weight_values
        or min(*weight_values, share, max_epochs) < 0
        or block_words < 1
    ):
        raise ValueError(
            "A mix needs weights, no negative weight, share or epochs, and blocks of at least one word"
        )
    source = F.struct(F.col("source").cast("string").alias("name"))
    key = F.struct(
        F.xxhash64(F.lit(seed), document_id(), "text").alias("draw"),
        document_id(),
        source.alias("source"),
    )
    sizes = docs.select(
        key.alias("key"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"),
    )
    unique_docs = settle(
        sizes.groupBy("key", "size").agg(
            F.count("*").alias("n_rows"), F.sum("size").alias("words")
        )
    )
    unique_docs = unique_docs.withColumn("source", F.col("key.source"))

    n_shards = F.ceil(F.sqrt(F.count("*")) / 16).alias("n_shards")
    sources = unique_docs.groupBy("source").agg(
        F.sum("words").alias("source_size"), n_shards
    )
    sources = _with_targets(_with_weights(sources, weights), share, max_epochs)
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / block_words
    ).cast("bigint")
    sources = settle(
        sainte_lague(
            sources, F.col("source"), F.col("target"), total_blocks, F.lit(True)
        )
    )

    shard = F.struct(
        "source", F.pmod(F.xxhash64("key.draw"), "n_shards").alias("number")
    )
    unique_docs = lookup_join(unique_docs, sources, "source").withColumn("shard", shard)
    shards = unique_docs.groupBy("shard", "seats").agg(F.sum("words").alias("ring"))
    shards = sainte_lague(
        shards,
        F.col("shard.number"),
        F.col("ring"),
        F.col("seats"),
        F.col("shard.source"),
    )
    unique_docs = unique_docs.drop("seats").join(settle(shards), "shard")

    # Duplicate rows are interleaved word by word within one range of the shard, so they all start at the same word.
    selected, skipped = _selected_words(block_words, max_epochs, seed)
    taken = F.call_function("div", selected, F.col("n_rows"))
    start = F.call_function(
        "div", skipped + F.col("n_rows") - 1, F.col("n_rows")
    ) % F.greatest("size", F.lit(1))
    plan = unique_docs.select(
        "key",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        start.alias("first_word"),
    )
    return unnest_row(
        nest_row(docs, key=key).join(plan, "key"),
        **{name: F.col(name) for name in plan.columns[1:]},
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the sample planned by ``plan_mix``, with the same columns as ``docs``.

    Each full copy of a document produces one row. A partial copy adds a row containing the sampled passage, with
    ``n_chars`` updated if that column exists. If a shard's sampled range starts in a document's suffix and wraps around
    to end in its prefix, each of the two passages gets its own row.
    """
    rows = nest_row(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    samples = (
        plan_mix(rows, weights, **options)
        .filter("taken > 0")
        .select("row", "size", F.inline(_passages()))
    )
    passage = F.array_join(
        F.slice(F.split("row.text", _WORD_END), F.col("first") + 1, F.col("n_words")),
        "",
    )
    passage = F.when(
        F.col("first") > 0, F.regexp_replace(passage, f"^{SPACE}+", "")
    ).otherwise(passage)
    row = F.col("row").withField("text", passage)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length(passage).cast(docs.schema["n_chars"].dataType)
        )
    return unnest_row(
        samples.select(
            F.when(F.col("n_words") < F.col("size"), row)
            .otherwise(F.col("row"))
            .alias("row")
        )
    )


def _passages() -> Column:
    """Return an array with the ``first`` word index and ``n_words`` of each output row for a planned document."""

    def make_passage(start: Column, n_words: Column) -> Column:
        return F.struct(
            start.cast("int").alias("first"), n_words.cast("int").alias("n_words")
        )

    size = F.greatest("size", F.lit(1))
    start = F.col("first_word")
    full_copies = F.array_repeat(
        make_passage(F.lit(0), size),
        F.call_function("div", F.col("taken"), size).cast("int"),
    )
    n_extra = F.col("taken") % size
    parts = F.array(
        make_passage(start, F.least(n_extra, size - start)),
        make_passage(F.lit(0), start + n_extra - size),
    )
    return F.concat(full_copies, F.filter(parts, lambda part: part["n_words"] > 0))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [({"name": name}, float(weight)) for name, weight in weights.items()]
        weights_df = create_local_table(
            sources.sparkSession, rows, "source struct<name: string>, weight double"
        )
        return sources.join(weights_df, "source", "left").fillna({"weight": 0.0})
    weight_idx = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source.name"))) - 1
    ) % len(weights)
    return sources.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_idx]
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add capped targets by water-filling: find the level (words per unit of weight) that exhausts the budget.

    Sources reach their caps in order of cap-to-weight ratio. Each source gives a candidate level by assuming that only
    the preceding sources are capped. No candidate overestimates the true level, so the maximum is the true level.
    """
    cap = F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0)
    cap_window = Window.orderBy(F.try_divide(cap, "weight"), "source")
    budget = share * F.sum("source_size").over(Window.partitionBy())
    capped_words = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    preceding_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("weight")
    remaining_weight = F.sum("weight").over(Window.partitionBy()) - preceding_weight
    candidates = sources.withColumn(
        "level", F.try_divide(budget - capped_words, remaining_weight)
    )
    level = F.max("level").over(Window.partitionBy())
    return candidates.withColumn(
        "target", F.least(cap.cast("double"), level * F.col("weight"))
    ).drop("level", "weight")


def _selected_words(
    block_words: int, max_epochs: int, seed: int
) -> tuple[Column, Column]:
    """Count how many of a deduplicated document's ``words`` fall in its shard's sampled blocks, across all epochs.

    The second column is the offset of the sample's start within the document, or 0 if the sample starts elsewhere.
    """
    shard_size = F.greatest("ring", F.lit(1))
    offset = F.sum("words").over(Window.partitionBy("shard").orderBy("key")) - F.col(
        "words"
    )

    def count_words_before(position: Column) -> Column:
        last_epoch_words = F.least(
            F.greatest(position % shard_size - offset, F.lit(0)), "words"
        )
        return (
            F.call_function("div", position, shard_size) * F.col("words")
            + last_epoch_words
        )

    start = (
        F.pmod(F.xxhash64(F.lit(seed), "shard"), F.ceil(shard_size / block_words))
        * block_words
    )
    quota = F.least(F.col("seats") * block_words, F.col("ring") * max_epochs)
    skipped = F.when(
        (start - offset).between(0, F.col("words") - 1), start - offset
    ).otherwise(0)
    return count_words_before(start + quota) - count_words_before(start), skipped
