"""Mix sources to target weights by upsampling and downsampling whole documents.

All documents in a source share a sampling rate, e.g. 1.4 copies. The integer part is always
emitted. Sampling each fractional part independently would miss the source's target by a random
amount, so the fractions are rounded *jointly* with the pivotal method (Deville and Tillé, 1998):
two documents exchange probability, preserving their expected word count, until one is selected or
rejected, and the other is paired with the next document. Sampling runs as a tree reduction in which
each node resolves its documents this way and passes one undecided document to its parent.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from duewatch.llm.arrays import Batches
from duewatch.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    unwrap_rows,
    deduplicate_wrapped_rows,
    wrap_rows,
)
from duewatch.operators.joins import salted_join
from duewatch.operators.ordering import add_running_totals
from duewatch.workspace import write_scratch_table

FAN_IN = 512

# A mapping from source to weight, or a tuple of weights assigned round-robin to the sorted sources.
Weights = Mapping[str | None, float] | tuple[float, ...]


class SamplingCandidate(NamedTuple):
    """A row's probability of getting an extra copy, at one node of its source's reduction tree."""

    source_no: int
    node: int
    ticket: int
    row_id: int
    size: int
    chance: float


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the number of copies of each row so that source word counts match the weights.

    The total word budget is ``share`` times the corpus word count. Each source is capped at
    ``max_copies`` times its own size, and any excess is redistributed to the others by weight. If
    ``weights`` is a mapping, unlisted sources get weight 0. A tuple is assigned round-robin to the
    sources in code point order, nulls last.

    Returns one row per input row: ``doc_id``, ``key``, ``source``, ``size`` (in words),
    ``source_size``, ``target`` (per source) and ``copies``. A row's expected number of copies is
    ``target / source_size``, and each source deviates from its target by less than its longest
    document. The result depends on the rows and the seed, but not on row order or the cluster. Null
    is treated as a regular source, texts with no words get no copies, and duplicate rows are
    counted separately.
    """
    if fan_in < 2:
        raise ValueError("a node must join at least two others")
    doc_sizes = documents.select(
        document_key("source"),
        struct("source").alias("group"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        monotonically_increasing_id().alias("row_id"),
    )
    doc_sizes = write_scratch_table(doc_sizes, "sizes")
    sources = compute_source_targets(doc_sizes, weights, share, max_copies)
    rows = write_scratch_table(
        salted_join(doc_sizes, sources, "group", "inner"), "rates"
    )

    rate = when(col("size") > 0, col("rate")).otherwise(0.0)
    seeded_hash = xxhash64("key", lit(seed))
    candidates = rows.select(
        "source_no",
        pmod(seeded_hash, ceil(col("n_rows") / fan_in)).alias("node"),
        seeded_hash.alias("ticket"),
        "row_id",
        "size",
        (rate - floor(rate)).alias("chance"),
    )
    n_leaves = -(-(sources.agg(F.max("n_rows")).first()[0] or 0) // fan_in)
    selected = _run_pivotal_sampling(
        candidates.filter("chance > 0"), n_leaves, fan_in, seed
    )
    copies = floor(rate) + coalesce("extra", lit(0))
    return rows.join(
        selected.select("row_id", lit(1).alias("extra")), "row_id", "left"
    ).select(
        "key.doc_id",
        "key",
        "group.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus, replicating each document with all columns per :func:`plan_mix`."""
    plan = plan_mix(documents, weights, **options).filter("copies > 0")
    copies = plan.groupBy("key").agg(F.sum("copies").alias("copies"))
    rows = deduplicate_wrapped_rows(
        wrap_rows(documents, document_key("source")).join(copies, "key")
    )
    return unwrap_rows(rows.select("row", explode(sequence(lit(1), "copies"))), {})


def compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` word count and ``rate`` (expected copies per document)."""
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weights or min(*weight_values, share, max_copies) < 0:
        raise ValueError(
            "give at least one weight, and no negative weight, share or limit"
        )
    totals = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    ranked = add_running_totals(
        totals, [], [asc_nulls_last("group.source")], {"source_no": lit(1)}
    )
    sources = write_scratch_table(
        ranked.withColumn("weight", _source_weight(weights)), "sources"
    )

    # Water-filling: increase the words per unit of weight until no more sources reach their cap.
    weight = col("weight")
    cap = col("source_size") * max_copies
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        state = sources.agg(
            count_if(is_capped).alias("n_full"),
            (F.sum("source_size") * share - F.sum(cap * is_capped.cast("int"))).alias(
                "words"
            ),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")).alias("weight"),
        ).first()
        if state.n_full == n_capped or not state.weight:
            break
        words_per_weight = max(words_per_weight, state.words / float(state.weight))
        n_capped = state.n_full

    target = least(weight * words_per_weight, cap)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        "group",
        "source_no",
        "n_rows",
        "source_size",
        target.alias("target"),
        rate.alias("rate"),
    )


def pivotal_sampling_step(
    a: SamplingCandidate, b: SamplingCandidate, draw: float
) -> tuple[SamplingCandidate, SamplingCandidate]:
    """Transfer expected words between two candidates until one has probability 0 or 1.

    Returns the decided candidate, then the other. The direction of the transfer is randomised so
    that both inclusion probabilities are unchanged in expectation.
    """

    def max_transfer(donor: SamplingCandidate, recipient: SamplingCandidate) -> float:
        return min(donor.chance * donor.size, (1 - recipient.chance) * recipient.size)

    donor, recipient = (
        (a, b)
        if draw * (max_transfer(a, b) + max_transfer(b, a)) < max_transfer(b, a)
        else (b, a)
    )
    transferred = max_transfer(donor, recipient)
    if transferred == donor.chance * donor.size:
        recipient_prob = min(recipient.chance + transferred / recipient.size, 1.0)
        return donor._replace(chance=0.0), recipient._replace(chance=recipient_prob)
    donor_prob = max(donor.chance - transferred / donor.size, 0.0)
    return recipient._replace(chance=1.0), donor._replace(chance=donor_prob)


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_index = ((col("source_no") - 1) % len(weights)).cast("int")
        return lit([float(weight) for weight in weights])[weight_index]
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    source = col("group.source")
    default_weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(weight_map[source], default_weight)


def _run_pivotal_sampling(
    candidates: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the selected candidates, reducing all sources' trees one level at a time."""
    selected_dfs = []
    for level in count():
        sample_partition = partial(
            _sample_within_nodes, seed=f"{seed}/{level}", is_root=n_nodes <= 1
        )
        sampled = (
            candidates.repartition("source_no", "node")
            .sortWithinPartitions("source_no", "node", "ticket", "row_id")
            .mapInArrow(sample_partition, candidates.schema)
        )
        sampled = write_scratch_table(sampled, "stakes")
        selected_dfs.append(sampled.filter("chance = 1"))
        if n_nodes <= 1:
            return reduce(DataFrame.unionByName, selected_dfs)
        candidates = sampled.filter("chance < 1").withColumn(
            "node", floor(col("node") / fan_in)
        )
        n_nodes = -(-n_nodes // fan_in)


def _sample_within_nodes(batches: Batches, seed: str, is_root: bool) -> Batches:
    """Sample each node in one pass with one pending candidate. Rejected candidates are dropped."""

    def finalize(candidate: SamplingCandidate) -> SamplingCandidate:
        return (
            candidate._replace(chance=float(rng.random() < candidate.chance))
            if is_root
            else candidate
        )

    def to_nonzero_batch(candidates: list[SamplingCandidate]) -> pa.RecordBatch:
        rows = pa.array(
            [tuple(candidate) for candidate in candidates if candidate.chance],
            pa.struct(batch.schema),
        )
        return pa.RecordBatch.from_struct_array(rows)

    pending, rng = None, random.Random()
    for batch in batches:
        results = []
        for candidate in map(
            SamplingCandidate, *(column.to_numpy().tolist() for column in batch.columns)
        ):
            if pending and (pending.source_no, pending.node) == (
                candidate.source_no,
                candidate.node,
            ):
                decided, pending = pivotal_sampling_step(
                    pending, candidate, rng.random()
                )
                results.append(decided)
            else:
                results.extend([finalize(pending)] if pending else [])
                pending = candidate
                rng.seed(f"{seed}/{candidate.source_no}/{candidate.node}")
        yield to_nonzero_batch(results)
    if pending:
        yield to_nonzero_batch([finalize(pending)])
