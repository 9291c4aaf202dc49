"""Temperature-based source mixing, implemented with DataFrame operations only.

A source's weight is its share of the tokens raised to an exponent and normalised. An exponent of 1
keeps the natural distribution, and 0 makes it uniform. The exponent is found by bisection.

The token budget is allocated to sources by weight. Each source's documents are hashed into blocks,
the blocks are permuted for each epoch, and blocks are selected until the budget is exhausted. Only
the block table is sorted, so a skewed source is never sorted in a single task. A block's position
can be computed per row, so rows only need their source's cutoff and the texts are not shuffled.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.llm.corpus import pack_rows, unpack_rows
from trayline.llm.text import words
from trayline.operators.joins import MAX_BROADCAST_ROWS
from trayline.operators.salting import find_hot_keys, salted_join
from trayline.session import materialize

MIN_BLOCKS = 256

_BLOCK_KEYS = ["stratum", "block"]


@dataclass(frozen=True)
class MixTarget:
    """Target entropy and constraints for a mixture.

    ``entropy`` is the target entropy of the weights in bits. By default it is interpolated from the
    natural towards the uniform mixture's entropy by the fraction ``flattening``. No source is
    repeated more than ``max_epochs`` times, even if the target entropy is then not reached.
    ``token_budget`` is the output size in tokens and defaults to the corpus size.
    """

    entropy: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    token_budget: int | None = None


@dataclass(frozen=True)
class Mixture:
    """Source weights for a given ``exponent``. ``sizes`` maps token count to number of sources."""

    sizes: Mapping[int, int]
    exponent: float

    @property
    def normaliser(self) -> float:
        """The normalising constant of the weights: ``size ** exponent`` summed over all sources."""
        return math.fsum(
            count * size**self.exponent for size, count in self.sizes.items()
        )

    @property
    def entropy(self) -> float:
        """The entropy of the weights, in bits."""
        total = self.normaliser
        weights = (
            (size**self.exponent / total, count) for size, count in self.sizes.items()
        )
        return -math.fsum(
            count * weight * math.log2(weight) for weight, count in weights
        )

    def most_epochs(self, token_budget: int) -> float:
        """Return the number of epochs for the smallest source, which is repeated the most."""
        return token_budget * min(self.sizes) ** (self.exponent - 1) / self.normaliser


def solve_mixture(
    sizes: Mapping[int, int], token_budget: int, target: MixTarget
) -> Mixture:
    """Find the mixture closest to the natural one that meets the target, up to ``max_epochs``."""
    natural = Mixture(sizes, 1.0)
    uniform = Mixture(sizes, 0.0)
    if not sizes:
        return natural
    if token_budget > target.max_epochs * natural.normaliser:
        raise ValueError(
            f"{token_budget} tokens take more than {target.max_epochs} epochs"
        )
    target_entropy = target.entropy
    if target_entropy is None:
        target_entropy = natural.entropy + target.flattening * (
            uniform.entropy - natural.entropy
        )

    def exceeds_target(exponent: float) -> bool:
        mixture = Mixture(sizes, exponent)
        return (
            mixture.entropy > target_entropy
            or mixture.most_epochs(token_budget) > target.max_epochs
        )

    return Mixture(sizes, _bisect(exceeds_target))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    token_count: Column | None = None,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """Resample ``docs`` to the target mixture, returning zero or more rows per input row.

    Adds ``n_tokens``, the source's ``weight``, ``epoch`` (zero-based), ``block`` and ``progress``,
    the fraction of the source's blocks selected before this one. Sorting by ``progress`` gives a
    training stream with a consistent mixture throughout. No source exceeds its budget or falls
    short of it by more than the size of its next document.

    ``token_count`` defaults to the word count; null or negative values count as 0. A null
    ``source`` is treated as a separate source. Sources with no tokens have no weight and are
    dropped, while other empty documents are sampled with their block. Rows that share a ``doc_id``
    are kept or dropped together.
    Texts are read in full, other columns are preserved, and empty input produces empty output.
    """
    mixed = _build_mixture_rows(docs, target, seed, token_count, block_tokens)
    return unpack_rows(mixed, "n_tokens", "weight", "epoch", "block", "progress")


def resample_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Return the same rows as ``mix_sources``, with only the input columns."""
    return unpack_rows(_build_mixture_rows(docs, target, seed))


def _build_mixture_rows(
    docs: DataFrame,
    target: MixTarget,
    seed: int,
    token_count: Column | None = None,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    token_count = F.size(words("text")) if token_count is None else token_count
    packed = pack_rows(
        docs,
        stratum=F.struct("source"),
        draw=F.xxhash64(
            F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
        ),
        n_tokens=F.greatest(token_count.cast("bigint"), F.lit(0)),
    )
    doc_sizes = materialize(packed.select("stratum", "draw", "n_tokens"))

    # Safe to collect: T tokens give fewer than sqrt(2T) distinct sizes for any number of sources.
    source_sizes = doc_sizes.groupBy("stratum").agg(F.sum("n_tokens").alias("size"))
    sizes = dict(source_sizes.filter("size > 0").groupBy("size").count().collect())
    budget = target.token_budget
    if budget is None:
        budget = sum(size * count for size, count in sizes.items())
    mixture = solve_mixture(sizes, budget, target)

    full_blocks = max(sizes, default=0) // block_tokens
    permutation = _BlockPermutation(
        max(MIN_BLOCKS, 1 << full_blocks.bit_length()), seed
    )
    doc_sizes = doc_sizes.withColumn("block", permutation.block)
    cutoffs = materialize(
        _find_cutoff_documents(
            _find_cutoff_blocks(doc_sizes, mixture, budget, permutation), doc_sizes
        )
    )
    if sum(sizes.values()) <= MAX_BROADCAST_ROWS:
        with_cutoffs = packed.join(F.broadcast(cutoffs), "stratum")
    else:
        with_cutoffs = salted_join(
            packed, cutoffs, ["stratum"], find_hot_keys(doc_sizes, ["stratum"])
        )
    return (
        with_cutoffs.withColumn("block", permutation.block)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .withColumn("turn", permutation.turn(F.col("epoch")))
        .filter(F.struct("turn", "draw") < F.col("stop"))
        .withColumn("progress", F.col("turn") / (F.col("stop.turn") + 1))
    )


@dataclass(frozen=True)
class _BlockPermutation:
    """Per-epoch permutation of a source's blocks. ``block_count`` must be a power of two."""

    block_count: int
    seed: int

    @property
    def block(self) -> Column:
        return F.pmod("draw", F.lit(self.block_count))

    def turn(self, epoch: Column) -> Column:
        """Return the zero-based position of ``block`` across all epochs.

        The stride is forced to be odd so that every block gets a distinct position.
        """
        epoch, count = epoch.cast("bigint"), F.lit(self.block_count)
        stride, shift = (
            F.pmod(F.xxhash64(F.lit(self.seed), F.lit(salt), "stratum", epoch), count)
            for salt in ("stride", "shift")
        )
        return epoch * count + (stride.bitwiseOR(1) * F.col("block") + shift) % count


def _find_cutoff_blocks(
    doc_sizes: DataFrame,
    mixture: Mixture,
    token_budget: int,
    permutation: _BlockPermutation,
) -> DataFrame:
    """Find the block that exceeds each source's budget, and the budget left for it (``room``)."""
    blocks = doc_sizes.groupBy(_BLOCK_KEYS).agg(F.sum("n_tokens").alias("block_size"))
    size = F.col("size")
    budget = F.col("budget")
    source_window = Window.partitionBy("stratum")
    preceding_tokens = F.sum("block_size").over(source_window.orderBy("turn")) - F.col(
        "block_size"
    )
    return (
        blocks.filter("block_size > 0")
        .withColumn("size", F.sum("block_size").over(source_window))
        .withColumn(
            "weight", F.pow(size, mixture.exponent) / (mixture.normaliser or 1.0)
        )
        .withColumn("budget", F.round(F.col("weight") * token_budget).cast("bigint"))
        .filter(budget > 0)
        .withColumn("last_epoch", F.expr("int((budget - 1) div size)"))
        .withColumn("turn", permutation.turn(F.expr("budget div size")))
        .withColumn("room", budget % size - preceding_tokens)
        .filter("0 <= room and room < block_size")
    )


def _find_cutoff_documents(cutoff_blocks: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Return one row per source, with ``stop`` marking the first document over the budget."""
    running_total = F.sum("n_tokens").over(
        Window.partitionBy(_BLOCK_KEYS).orderBy("draw")
    )
    over_budget = (
        doc_sizes.join(cutoff_blocks, _BLOCK_KEYS)
        .withColumn("spent", running_total)
        .filter("spent > room")
    )
    cutoff = F.min(F.struct("turn", "draw")).alias("stop")
    return over_budget.groupBy("stratum", "weight", "last_epoch").agg(cutoff)


def _bisect(is_too_low: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] for which ``is_too_low`` is false, or 1 if none."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if is_too_low(mid) else (low, mid)
    return high
