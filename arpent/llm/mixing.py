"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Everything here is a built-in expression, and only one short row for each document is shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
)

from arpent.llm.documents import DOC_KEY, key_columns, replicate_rows
from arpent.operators.partitioning import join_summary, with_running_total
from arpent.storage import materialize

# Takes one row for each ``source``, with its ``source_size``, and adds ``weight``.
WeightFunction = Callable[[DataFrame], DataFrame]

_MIN_QUALITY = 1e-9


def word_count(text: str = "text") -> Column:
    """The number of runs of anything but ASCII white space."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+"))


def prose_quality(text: str = "text") -> Column:
    """A weight from 0 to 1 that falls as ASCII digits and punctuation crowd a text, as in menus, tables and spam."""
    marks = regexp_count(text, lit(r"[!-@\[-`{-~]"))
    return 1 / (1 + 20 * marks / (octet_length(text) + 1))


def weights_by_name(weights: dict[str, float], others: float = 0.0) -> WeightFunction:
    """The given weight for each named source, and ``others`` for the rest, the null source included."""
    named = [when(col("source") == name, weight) for name, weight in weights.items()]
    return lambda sources: sources.withColumn("weight", coalesce(*named, lit(others)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """The ``weights``, repeating, for the sources in code point order with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("unnamed", isnull("source"))
        ranked = with_running_total(sources, [], ["unnamed", "source"], "1", "place")
        turn = (col("place") % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(map(float, weights)))[turn])

    return weigh


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Adds ``target``: each source's share by ``weight`` of ``budget`` times the sum of ``source_size``.

    A target stops at ``max_epochs`` times its source's size, and the excess is shared again until none is above.
    """
    ceiling = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, stopped = 0.0, None
    while True:
        full = ceiling <= weight * level
        state = sources.agg(
            count_if(full).alias("stopped"),
            (
                F.sum("source_size") * budget - F.sum(when(full, ceiling).otherwise(0))
            ).alias("left"),
            F.sum(when(~full, weight)).alias("weight"),
        ).first()
        if state.stopped == stopped or not state.weight:
            return sources.withColumn("target", least(ceiling, weight * level))
        level = max(level, state.left / state.weight)
        stopped = state.stopped


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """How many ``copies`` of each row the mix holds, with its ``size``, ``taken`` and its source's ``target``.

    A source first gives as many complete epochs as fit its target. For the rest, its documents are sorted by an
    exponential key divided by their ``quality``, and taken while the running size stays nearest the target. So a
    source misses its target by at most half a document. Keys are hashes, and reruns agree.

    ``size`` defaults to words and ``quality`` to equal weights. A null size is 0, and a document whose quality is
    null or not positive comes last. Null is a source like any other; one without size or weight gives nothing.
    Every input row has a row in the result, also if it is repeated or its id is null.
    """
    size = word_count() if size is None else size
    quality = lit(1.0) if quality is None else quality
    measured = docs.select(
        *key_columns(),
        "source",
        coalesce(size.cast("long"), lit(0)).alias("size"),
        greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)).alias(
            "quality"
        ),
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "digest"), 12) + 0.5) / 2.0**52
    measured = materialize(
        measured.select(
            *DOC_KEY, "source", "size", (-log(uniform) / col("quality")).alias("key")
        )
    )

    sources = weigh(
        materialize(measured.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    sources = materialize(
        sources.selectExpr(
            "source", "source_size", "greatest(double(weight), 0) AS weight"
        )
    )
    ordered = with_running_total(
        measured, ["source"], ["key", *DOC_KEY, "size"], "size", "before"
    )
    plan = join_summary(
        ordered, compute_source_targets(sources, budget, max_epochs), ["source"]
    )
    plan = plan.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    plan = plan.withColumn(
        "copies",
        expr("int(epochs) + int(before + size / 2 < target - epochs * source_size)"),
    )
    return plan.selectExpr(
        *DOC_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as the ``plan`` of ``mix_sources`` says."""
    return replicate_rows(docs, plan, also_by=["source"])
