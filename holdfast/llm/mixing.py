"""Mixing of sources by temperature.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as they are). Bisection finds the exponent
that gives a wanted entropy, or the least one that repeats no source more often
than allowed. The weights become budgets: a source is read in epochs, each a new
permutation of its blocks, until its budget is used up.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from holdfast.llm.steps import Steps

#: Blocks of each source. A budget is met to within half a block.
BLOCKS = 1024
MAX_EPOCHS = 2.0


def count_words(text: Column) -> Column:
    """Words of a text, which stand for its tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def bisect(fits: Callable[[float], bool], turns: int = 20) -> float:
    """The least exponent in [0, 1] that ``fits``, as all larger ones do."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(turns):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


class Temperature:
    """Weights of ``sources`` (source, tokens) under one exponent.

    ``target_entropy`` is in bits. ``max_epochs`` limits how often the smallest
    source is read and comes first. Without a ``budget`` in tokens, every source
    is read once at least.
    """

    def __init__(
        self,
        sources: DataFrame,
        target_entropy: float | None = None,
        max_epochs: float = MAX_EPOCHS,
        budget: float | None = None,
    ):
        self.sources = sources.where("tokens > 0")
        self.total, self.most, self.least = self.sources.agg(
            F.sum("tokens"), F.max("tokens"), F.min("tokens")
        ).first()
        self.given, self.exponent = budget, 1.0
        if self.total:
            self.exponent = bisect(lambda x: self.epochs(self.least, x) <= max_epochs)
            if target_entropy is not None:
                wanted = bisect(lambda x: self.sums(x)[1] <= target_entropy)
                self.exponent = max(self.exponent, wanted)
            self.norm, self.entropy = self.sums(self.exponent)

    def sums(self, exponent: float) -> tuple[float, float]:
        """Sum of the powered shares and entropy of the weights."""
        power = F.pow(F.col("tokens") / F.lit(float(self.total)), F.lit(exponent))
        norm, logs = self.sources.agg(F.sum(power), F.sum(power * F.log2(power))).first()
        return norm, log2(norm) - logs / norm

    def epochs(self, tokens, exponent: float):
        """How often a source of so many ``tokens`` (number or column) is read."""
        if self.given is None:
            return (self.most / tokens) ** (1 - exponent)
        norm = self.sums(exponent)[0]
        return self.given / self.total / norm * (self.total / tokens) ** (1 - exponent)


def draw_blocks(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """(source, block, epoch, place) of every block that the mixture reads.

    ``docs`` has source, block and text. ``place`` in [0, 1) is the block's place
    in the training order, in which all sources are spread evenly.
    """
    steps = Steps(docs.sparkSession, "mixing")
    blocks = docs.groupBy("source", "block").agg(F.sum(count_words(F.col("text"))).alias("tokens"))
    blocks = steps.keep("blocks", blocks)
    sources = steps.keep("sources", blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    temperature = Temperature(sources, **targets)
    # A source without a word is read once.
    epochs = F.when(F.col("tokens") > 0, temperature.epochs(F.greatest("tokens", F.lit(1)), temperature.exponent))
    plan = sources.select(
        F.col("source").alias("of"), F.col("tokens").alias("all"), F.coalesce(epochs, F.lit(1.0)).alias("epochs")
    )
    drawn = blocks.join(plan, F.col("source").eqNullSafe(F.col("of")))
    drawn = drawn.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.round("epochs", 6)).cast("int"))))
    # BLOCKS rows in each window at most.
    order = W.partitionBy("source", "epoch").orderBy(F.xxhash64("source", "epoch", "block", F.lit(seed)), "block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    read = (F.col("epoch") - 1) * F.col("all") + before
    drawn = drawn.withColumn("read", read)
    whole = F.col("epoch") <= F.col("epochs") + 1e-6
    partial = F.col("read") + F.col("tokens") / 2 < F.col("epochs") * F.col("all")
    place = F.col("read") / F.greatest(F.col("epochs") * F.col("all"), F.lit(1.0))
    return drawn.where(whole | partial).select("source", "block", "epoch", place.alias("place"))


def mix_sources(docs: DataFrame, seed: int = 1, blocks: int = BLOCKS, **targets) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) as the mixture reads them.

    The result has one column ``drawn`` (block, epoch, place) and one column
    ``doc`` with all columns of ``docs``, once per epoch that reads the document.
    See ``Temperature`` for the ``targets``. A null source is a source of its
    own; null and empty texts have no tokens and go with their block.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).cast("int")
    placed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").alias("source"), block.alias("block"))
    counted = docs.select("source", block.alias("block"), "text")
    drawn = draw_blocks(counted, seed, **targets).select(
        F.col("source").alias("of"), F.col("block").alias("at"), F.struct("block", "epoch", "place").alias("drawn")
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    return placed.join(drawn, same).select("doc", "drawn")
