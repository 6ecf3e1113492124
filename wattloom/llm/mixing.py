"""Mix the sources of a corpus to target weights, using full epochs and Efraimidis-Spirakis weighted sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wattloom.llm.frames import (
    WORD_PATTERN,
    StageFn,
    broadcast_if_small,
    deduplicate_by_id,
    staging,
    materialize,
    text_or_empty,
    with_prefix_sums,
)

MIN_QUALITY = 0.01

Weights = Mapping[str | None, float] | Sequence[float]


def text_quality_score(text: Column) -> Column:
    """Score text from 0 to 1: the fraction of distinct lines times the fraction of letters and whitespace."""
    lines = split(text, "\n")
    n_other_chars = regexp_count(text, lit(r"[^\p{L}\s]"))
    return (
        size(array_distinct(lines))
        / size(lines)
        * (1 - try_divide(n_other_chars, length(text)))
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document go into a mix of ``budget_share`` times the corpus word count.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned cyclically to the
    sources in code-point order, nulls last. Each source is capped at ``max_epochs`` times its size, and the excess
    budget is redistributed among the others by weight.

    Each source first contributes as many full epochs as fit its target. For the remainder, each document draws an
    exponential key divided by its ``quality`` (``text_quality_score`` by default), and documents are selected in key
    order up to the prefix sum nearest the target, so a source misses its target by at most half a document. Keys
    are hashes of the id and ``seed``, and ties go to the smaller id, so the result is deterministic.

    The result has ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``
    (words). Null is treated as a separate source, and null text has size 0. A null, NaN or tiny quality counts as
    ``MIN_QUALITY``. Rows with a null id are dropped, and ids are deduplicated by keeping the greatest text and source.
    Other columns are ignored, and empty input returns an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "give at least one weight and one epoch; weights and the budget cannot be negative"
        )
    text = text_or_empty("text")
    quality = (text_quality_score(text) if quality is None else quality).cast("double")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), col("doc_id").cast("long")), 12) + 0.5
    ) / 2.0**52
    keyed_docs = deduplicate_by_id(docs, "doc_id", "text", "source").select(
        "doc_id",
        "source",
        regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size"),
        (-log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))).alias(
            "key"
        ),
    )
    with staging(docs.sparkSession) as stage:
        keyed_docs = stage(keyed_docs, words="zeroifnull(sum(size))")
        targets = stage(
            _compute_source_targets(
                keyed_docs.rows,
                weights,
                budget_share * keyed_docs.figures["words"],
                max_epochs,
                stage,
            )
        )
        df = keyed_docs.rows.join(
            broadcast_if_small(targets), col("source").eqNullSafe(col("name"))
        )
        df = with_prefix_sums(
            df, stage, ["source_no"], ["key", "doc_id"], before=col("size")
        )

        full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
        remainder = col("target") - full_epochs * col("source_size")
        copies = (
            full_epochs + (col("before") + col("size") / 2 < remainder).cast("int")
        ).cast("int")
        plan = df.select(
            "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
        )
        return materialize(plan.withColumn("taken", col("copies") * col("size"))).rows


def mix_sources(docs: DataFrame, weights: Weights, **settings) -> DataFrame:
    """Build the mix by repeating each row of ``docs``, with all its columns, as many times as ``plan_mix`` specifies."""
    docs = deduplicate_by_id(docs, "doc_id", "text", "source")
    copy_counts = (
        plan_mix(docs, weights, **settings)
        .where("copies > 0")
        .select("doc_id", "copies")
    )
    selected_docs = docs.select("doc_id", struct("*").alias("row")).join(
        copy_counts.hint("shuffle_hash"), "doc_id"
    )
    return selected_docs.select(inline(array_repeat("row", col("copies"))))


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    stage: StageFn,
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, limited to its cap.

    Each candidate level assumes that the sources with the lowest cap-to-weight ratios are capped, and splits the
    remaining budget among the others. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    sources = stage(
        doc_sizes.groupBy(col("source").alias("name")).agg(
            F.sum("size").alias("source_size")
        )
    ).rows
    sources = with_prefix_sums(
        sources, stage, [], [col("name").asc_nulls_last()], source_no=lit(1)
    )
    sources = sources.withColumns(
        {"weight": _source_weight(weights), "cap": col("source_size") * max_epochs}
    )
    sources = stage(sources, weight="zeroifnull(sum(weight))")

    saturation_order = [try_divide("cap", "weight").asc_nulls_last(), "source_no"]
    candidates = with_prefix_sums(
        sources.rows, stage, [], saturation_order, full=col("cap"), spent=col("weight")
    )
    candidate_level = try_divide(
        budget - col("full"), sources.figures["weight"] - col("spent")
    )
    level = (
        candidates.where("weight > 0")
        .agg(zeroifnull(F.max(candidate_level)))
        .first()[0]
    )
    return sources.rows.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * level)
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            lit([float(weight) for weight in weights]),
            (col("source_no") % len(weights)).cast("int"),
        )
    weight_cases = [
        when(col("name").eqNullSafe(lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*weight_cases, lit(0.0))
