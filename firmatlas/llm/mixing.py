"""Mix the sources of a corpus by temperature sampling, using only built-in Spark functions.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1 keeps
the natural distribution and 0 makes it uniform. The exponent is found by bisection. Each source then
fills its share of the token budget with full epochs over its documents and a final partial epoch,
with the block order reshuffled in every epoch.

A source with ``n`` documents is split into about ``sqrt(n)`` blocks of ``sqrt(n)`` documents, so window
partitions stay within about 100,000 rows even for ten billion documents. Any number of sources is supported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from firmatlas.operators.skew import join_lookup
from firmatlas.sources.storage import materialize

# A single aggregation evaluates every midpoint that eight bisection steps could visit.
_SEARCH_STEPS_PER_PASS = 8
_SEARCH_PASSES = 4
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a data mix.

    ``entropy`` is the target entropy of the weights, as a fraction of the entropy of uniform weights.
    ``max_epochs`` limits how often a document may be used, and takes precedence if the two conflict.
    ``budget`` is the mix size as a multiple of the corpus token count. With ``grow``, it is only a lower
    bound: the mix grows as large as its weights allow within ``max_epochs``.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0
    grow: bool = False

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise ValueError(f"The entropy is a share from 0 to 1, not {self.entropy}")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                f"A budget of {self.budget} corpora cannot be filled within {self.max_epochs} epochs"
            )


DEFAULT_TARGET = MixTarget()


def count_tokens(docs: DataFrame, token_count: Column | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with its ``source`` and ``n_tokens``, which is at least 1.

    ``token_count`` defaults to the number of whitespace-separated words plus an end token, so a null or
    empty text counts as 1. Rows are deduplicated by ``doc_id``, keeping the longest; all rows with a
    null ``doc_id`` count as one document. Other columns are ignored.
    """
    if token_count is None:
        token_count = regexp_count("text", lit(r"\S+")) + 1
    longest = F.max(
        struct(greatest(token_count.cast("bigint"), lit(1)).alias("n_tokens"), "source")
    )
    return (
        docs.groupBy("doc_id")
        .agg(longest.alias("longest"))
        .select("doc_id", "longest.source", "longest.n_tokens")
    )


def compute_source_weights(
    doc_sizes: DataFrame, target: MixTarget = DEFAULT_TARGET
) -> DataFrame:
    """Compute ``documents``, ``tokens``, ``exponent``, ``weight`` and ``budget`` for each ``source``.

    ``doc_sizes`` is the output of `count_tokens`. The weights sum to 1. A null source is treated like any other.
    """
    totals = doc_sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    totals = materialize(totals)
    exponent, corpus_tokens, normaliser = _bisect_exponent(totals, target)
    weight = F.pow("tokens", exponent) / normaliser
    scale = target.budget
    if target.grow and corpus_tokens:
        # The first source to reach max_epochs limits the size of the mix.
        scale = (
            target.max_epochs
            * totals.agg(F.min(col("tokens") / weight)).first()[0]
            / corpus_tokens
        )
    budget = least(
        F.round(weight * scale * corpus_tokens), col("tokens") * target.max_epochs
    )
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget.cast("bigint")}
    )


def plan_mix(
    docs: DataFrame,
    target: MixTarget = DEFAULT_TARGET,
    token_count: Column | None = None,
) -> DataFrame:
    """Build a sampling plan with one row per occurrence of a document in the mix.

    Returns ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based), ``block``, ``token_offset`` (the
    source's tokens before this occurrence), ``progress`` and the source's ``weight`` and ``exponent``. Each
    source is within half a document of its budget. ``progress`` runs from 0 to 1 within each source, so
    sorting by it interleaves the sources according to their weights. The seed breaks all ties.

    See `count_tokens` for null and duplicate handling. Empty input produces an empty plan.
    """
    doc_sizes = materialize(count_tokens(docs, token_count))
    # Wrap the source in a struct to get a null-safe join key: structs with null fields compare equal.
    source_key = struct("source")
    weights = materialize(
        compute_source_weights(doc_sizes, target)
        .withColumn("origin", source_key)
        .drop("source")
    )

    doc_hash = xxhash64(lit(target.seed), "doc_id")
    weighted = join_lookup(
        doc_sizes.withColumn("origin", source_key),
        weights,
        "origin",
        "inner",
        spread_by=["doc_id"],
    )
    with_blocks = weighted.withColumn("block", pmod(doc_hash, ceil(sqrt("documents"))))
    block_window = Window.partitionBy("origin", "block").orderBy(doc_hash, "doc_id")
    with_offsets = with_blocks.withColumn(
        "offset_in_block", F.sum("n_tokens").over(block_window) - col("n_tokens")
    )

    token_offset = col("block_offset") + col("offset_in_block")
    midpoint = token_offset + col("n_tokens") / 2
    return (
        with_offsets.join(
            _shuffle_blocks(with_blocks, target.seed), ["origin", "block"]
        )
        .filter(midpoint < col("budget"))
        .withColumns(
            {"token_offset": token_offset, "progress": try_divide(midpoint, "budget")}
        )
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "token_offset",
            "progress",
            "weight",
            "exponent",
        )
    )


def mix_documents(
    docs: DataFrame,
    target: MixTarget = DEFAULT_TARGET,
    token_count: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs``, with all columns, once per occurrence of its ``doc_id`` in `plan_mix`."""
    sampled_ids = materialize(
        plan_mix(docs, target, token_count).select(struct("doc_id").alias("id"))
    )
    keyed_docs = docs.select(struct("doc_id").alias("id"), struct("*").alias("row"))
    return keyed_docs.join(sampled_ids, "id").select("row.*")


def _bisect_exponent(totals: DataFrame, target: MixTarget) -> tuple[float, int, float]:
    """Return the exponent, the corpus token count and the normaliser (sum of ``tokens ** exponent``).

    Entropy and repetition both decrease as the exponent grows, so the result is the smallest exponent at
    which neither exceeds its target, or 1 if the natural distribution is already more uniform than requested.
    """
    raw_weight = F.pow("tokens", "exponent")
    entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
        raw_weight
    )
    peak_epochs = (
        F.max(raw_weight / col("tokens"))
        / F.sum(raw_weight)
        * F.sum("tokens")
        * target.budget
    )
    exceeds_entropy = entropy > target.entropy * log(count("*")) + _ROUNDING_TOLERANCE
    too_low = exceeds_entropy | (peak_epochs > target.max_epochs + _ROUNDING_TOLERANCE)

    low, high, n_steps = 0.0, 1.0, 2**_SEARCH_STEPS_PER_PASS
    for _ in range(_SEARCH_PASSES):
        exponents = transform(
            sequence(lit(1), lit(n_steps)),
            lambda step: low + (high - low) * step / n_steps,
        )
        candidates = (
            totals.withColumn("exponent", explode(exponents))
            .groupBy("exponent")
            .agg(
                too_low.alias("too_low"),
                F.sum("tokens").alias("corpus"),
                F.sum(raw_weight).alias("normaliser"),
            )
        )
        best = (
            candidates.filter(~col("too_low") | (col("exponent") == high))
            .orderBy("exponent")
            .first()
        )
        if best is None:
            return 1.0, 0, 1.0
        low, high = best["exponent"] - (high - low) / n_steps, best["exponent"]
    return high, best["corpus"], best["normaliser"]


def _shuffle_blocks(docs: DataFrame, seed: int) -> DataFrame:
    """Randomly order each source's blocks for every epoch within its budget and return their token offsets."""
    blocks = docs.groupBy("origin", "block", "tokens", "budget").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = sequence(lit(0), floor((col("budget") - 1) / col("tokens")).cast("int"))
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        xxhash64(lit(seed), "origin", "epoch", "block"), "block"
    )
    block_offset = (
        col("epoch") * col("tokens")
        + F.sum("block_tokens").over(epoch_window)
        - col("block_tokens")
    )
    epoch_blocks = blocks.filter("budget > 0").withColumn("epoch", explode(epochs))
    return epoch_blocks.select(
        "origin", "block", "epoch", block_offset.alias("block_offset")
    )
