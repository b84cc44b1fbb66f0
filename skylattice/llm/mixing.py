"""Interleave sources at target weights by proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. If ``share`` is its fraction of the total weight, its
zero-based block ``j`` has release slot ``floor(j / share)`` and deadline ``ceil((j + 1) / share)``.
Each slot is assigned the released block with the earliest deadline. This keeps every source less
than one block from its target after any number of slots.

The schedule repeats every ``sum(weights)`` slots, so one period is computed from the weights alone
and each row looks up its slot by its rank within its source. The period is written to a table in
chunks, so it can be as long as the corpus and weights never need rounding.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_json,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from skylattice.llm.columns import column, columns_except
from skylattice.plans.folders import new_intermediate_path
from skylattice.plans.lineage import MaterializedFrame, materialize

MAX_PERIOD = 100_000
_SCHEDULE_COLUMNS = ("block", "release", "deadline", "slot", "position", "selected")
_MIN_RANGE_BITS = 8
_SLOTS_PER_CHUNK = 100_000
_PART_FILE_PATTERN = r"^part-(\d+)-.*-c(\d+)\."


@dataclass(frozen=True)
class Weights:
    """Integer weights by source. Unlisted and null sources share the weight ``rest``."""

    sources: Mapping[str, int]
    rest: int = 0

    def __post_init__(self) -> None:
        if not all(
            isinstance(x, int) and x >= 0 for x in (*self.sources.values(), self.rest)
        ):
            raise ValueError("weights must be whole numbers, 0 or more")
        if sum(self.reduced) > MAX_PERIOD:
            raise ValueError(
                f"weights in lowest terms must add up to at most {MAX_PERIOD}"
            )

    @property
    def names(self) -> list[str]:
        return sorted(self.sources)

    @property
    def reduced(self) -> list[int]:
        """The weights of ``names`` followed by ``rest``, divided by their GCD."""
        values = [*(self.sources[name] for name in self.names), self.rest]
        divisor = math.gcd(*values) or 1
        return [value // divisor for value in values]


def compute_balanced_weights(docs: DataFrame) -> DataFrame:
    """Return ``source, weight``: each source's row count, capped at the mean across sources.

    Null is treated as a separate source.
    """
    counts = docs.groupBy(col("source").cast("string").alias("source")).count()
    sizes = materialize(counts, as_parquet=True, total="sum(count)")
    average = -(-sizes.metrics["total"] // sizes.rows) if sizes.rows else 0
    return sizes.frame.select("source", least("count", lit(average)).alias("weight"))


def schedule_sources(
    docs: DataFrame, weights: Weights | DataFrame, block_rows: int = 1, seed: int = 0
) -> DataFrame:
    """Add ``block, release, deadline, slot, position, selected`` to every row.

    ``weights`` may be a DataFrame of any size with one ``source, weight`` row per source and
    integer weights. Missing sources have weight 0.

    The mix ends at the first slot whose source cannot fill it, so no row is used twice. Rows in the
    mix are marked ``selected`` and have contiguous positions starting at 0. Unselected rows show
    where they would have been scheduled, or nulls if their source has weight 0. Input columns with
    the same names are replaced.

    The order within a source depends on ``seed`` and ``doc_id``. A hash of the whole row breaks
    ties for null or duplicate ids, so the result is independent of partitioning. Duplicate rows get
    consecutive ranks within their source. Each row counts once, even if its text is null or empty.
    """
    input_columns = columns_except(docs, *_SCHEDULE_COLUMNS)
    scheduled = _build_schedule(
        docs.select(*map(column, input_columns)), weights, block_rows, seed
    )
    return scheduled.select("row.*", *_SCHEDULE_COLUMNS)


def mix_sources(
    docs: DataFrame, weights: Weights | DataFrame, block_rows: int = 1, seed: int = 0
) -> DataFrame:
    """Return the rows selected by ``schedule_sources`` in mix order, with the input schema."""
    mixed = _build_schedule(docs, weights, block_rows, seed).filter("selected")
    return mixed.orderBy("position").select("row.*")


def stored_order_key(mixed: DataFrame) -> Column:
    """Return a ``part, file, row`` sort key that restores the order of a mix written as Parquet.

    Spark does not guarantee file read order, but its file names contain sequence numbers, so the
    key needs no shuffle. Rows not read directly from files keep their current order.
    """
    try:
        metadata = mixed.metadataColumn("_metadata")
    except AnalysisException:
        key_fields = (spark_partition_id(), lit(0), monotonically_increasing_id())
    else:
        part, file = (
            regexp_extract(metadata["file_name"], _PART_FILE_PATTERN, i) for i in (1, 2)
        )
        key_fields = (
            part.try_cast("long"),
            file.try_cast("long"),
            metadata["row_index"],
        )
    return struct(*key_fields).cast("struct<part: long, file: long, row: long>")


def earliest_deadline_first(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each weight in one period. Ties go to the lower index."""
    turn_to_lane = [lane for lane, weight in enumerate(weights) for _ in range(weight)]
    slots: list[list[int]] = [[] for _ in weights]
    for slot, turn in enumerate(_iter_turns([(weight, 1) for weight in weights])):
        slots[turn_to_lane[turn]].append(slot)
    return slots


def _compute_turn_offsets(weight_groups: Sequence[tuple[int, int]]) -> list[int]:
    """Return each weight group's first turn index, followed by the period length."""
    return list(
        accumulate(
            (weight * num_lanes for weight, num_lanes in weight_groups), initial=0
        )
    )


def _iter_turns(weight_groups: Sequence[tuple[int, int]]) -> Iterator[int]:
    """Yield the turn assigned to each slot of one period.

    Each ``(weight, num_lanes)`` group describes equally weighted lanes (scheduling queues), whose
    blocks share release slots and deadlines. A turn is the index of a block within the period,
    ordered by group, then block, then lane.
    """
    *offsets, period = _compute_turn_offsets(weight_groups)
    slot_counts = [0] * len(weight_groups)
    pending = [(0, group) for group, (weight, _) in enumerate(weight_groups) if weight]
    ready: list[tuple[int, int]] = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, group = heapq.heappop(pending)
            weight, num_lanes = weight_groups[group]
            heapq.heappush(
                ready,
                (-(-(slot_counts[group] // num_lanes + 1) * period // weight), group),
            )
        _, group = heapq.heappop(ready)
        yield offsets[group] + slot_counts[group]
        slot_counts[group] += 1
        weight, num_lanes = weight_groups[group]
        heapq.heappush(
            pending, (slot_counts[group] // num_lanes * period // weight, group)
        )


def _build_slot_table(
    spark: SparkSession, weight_groups: Sequence[tuple[int, int]]
) -> DataFrame:
    """Build a join-ready ``turn, in_period`` lookup table with one row per slot in the period."""
    turns = _iter_turns(weight_groups)
    period = _compute_turn_offsets(weight_groups)[-1]

    def build_chunk(start: int) -> DataFrame:
        indexed_turns = posexplode(
            _array_literal(list(islice(turns, _SLOTS_PER_CHUNK)), "long")
        )
        slots = spark.range(0, 1, numPartitions=1).select(indexed_turns)
        return slots.selectExpr("col AS turn", f"pos + {start}L AS in_period")

    if period <= _SLOTS_PER_CHUNK:
        return broadcast(build_chunk(0))
    path = new_intermediate_path(spark)
    for start in range(0, period, _SLOTS_PER_CHUNK):
        build_chunk(start).write.mode("append").parquet(path)
    return MaterializedFrame(
        spark.read.parquet(path), period, 16 * period, {}
    ).for_join()


def _lanes_from_weights(
    spark: SparkSession, weights: Weights
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return the ``lane, weight, members, first_turn`` table and the weight groups.

    There is one group per named source and one for all remaining sources.
    """
    weight_groups = [(weight, 1) for weight in weights.reduced]
    lanes = [
        {"lane": {"name": name}, "weight": weight, "members": 1, "first_turn": offset}
        for name, weight, offset in zip(
            [*weights.names, None],
            weights.reduced,
            _compute_turn_offsets(weight_groups),
        )
    ]
    schema = "lane: struct<name: string>, weight: long, members: long, first_turn: long"
    return _create_literal_df(spark, lanes, schema).filter("weight > 0"), weight_groups


def _lanes_from_table(weights: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return the lane table for a weights DataFrame, and one weight group per distinct weight.

    Only the groups are collected to the driver. Weights that sum to ``n`` produce fewer than
    ``sqrt(2 * n)`` groups.
    """
    sources = materialize(
        weights.groupBy(col("source").cast("string").alias("name")).agg(
            F.max("weight").alias("weight"), count("*").alias("uses")
        ),
        as_parquet=True,
        invalid="count_if(uses > 1 OR weight IS NULL OR weight < 0 OR weight != floor(weight))",
    )
    if sources.metrics["invalid"]:
        raise ValueError(
            "weights must be whole numbers, 0 or more, and one for each source"
        )
    # Use the weight as the lane key to rank sources within each weight group.
    weighted = sources.frame.filter("weight > 0").selectExpr(
        "name", "bigint(weight) AS lane", "xxhash64(name) AS ticket", "name AS content"
    )
    ranked, sizes = _rank_in_lanes(weighted)
    weight_counts = sorted(sizes.collect())
    divisor = math.gcd(*(weight for weight, _ in weight_counts))
    weight_groups = [
        (weight // divisor, num_lanes) for weight, num_lanes in weight_counts
    ]
    group_rows = [
        {
            "lane": weight * divisor,
            "weight": weight,
            "members": num_lanes,
            "first_turn": offset,
        }
        for (weight, num_lanes), offset in zip(
            weight_groups, _compute_turn_offsets(weight_groups)
        )
    ]
    schema = "lane: long, weight: long, members: long, first_turn: long"
    lanes = ranked.join(
        broadcast(_create_literal_df(weights.sparkSession, group_rows, schema)), "lane"
    )
    first_turn = "first_turn + rank AS first_turn"
    return (
        lanes.selectExpr("struct(name) AS lane", "weight", "members", first_turn),
        weight_groups,
    )


def _build_schedule(
    docs: DataFrame, weights: Weights | DataFrame, block_rows: int, seed: int
) -> DataFrame:
    """Compute the schedule columns, nesting each input row in the struct ``row``."""
    if block_rows < 1:
        raise ValueError(f"block_rows must be at least 1, not {block_rows}")
    spark = docs.sparkSession
    source = col("row.source").cast("string")
    rows = docs.select(struct("*").alias("row"))
    if isinstance(weights, Weights):
        lane_table, weight_groups = _lanes_from_weights(spark, weights)
        names = _create_literal_df(
            spark, [{"name": name} for name in weights.names], "name: string"
        )
        rows = rows.join(broadcast(names), source == col("name"), "left")
    else:
        lane_table, weight_groups = _lanes_from_table(weights)
        rows = rows.withColumn("name", source)
    lanes = materialize(lane_table, as_parquet=True)
    slot_table = _build_slot_table(spark, weight_groups)
    period = _compute_turn_offsets(weight_groups)[-1]

    def with_slots(ranked_df: DataFrame) -> DataFrame:
        return (
            ranked_df.withColumn("block", expr(f"rank div {block_rows}"))
            .withColumn("turn", expr("first_turn + block % weight * members"))
            .join(slot_table, "turn", "left")
            .withColumn("slot", expr(f"block div weight * {period} + in_period"))
        )

    doc_id = col("row.doc_id")
    row_hash = xxhash64(col("row").cast("string"))
    rows = rows.select(
        "row",
        # Wrap the name in a struct to make the join key null-safe.
        struct("name").alias("lane"),
        xxhash64(lit(seed), doc_id, when(doc_id.isNull(), row_hash)).alias("ticket"),
        row_hash.alias("content"),
    )
    ranked, sizes = _rank_in_lanes(rows, lanes)
    next_ranks = lanes.frame.join(sizes, "lane", "left").selectExpr(
        "*", "coalesce(size, 0) AS rank"
    )
    end_slot = with_slots(next_ranks).agg(F.min("slot")).first()[0] or 0
    # Multiply as decimals to avoid overflow: both factors can be as large as the corpus.
    return (
        with_slots(ranked)
        .withColumn("release", expr(f"block * {period}BD div weight"))
        .withColumn(
            "deadline", expr(f"((block + 1) * {period}BD + weight - 1) div weight")
        )
        .withColumn("position", expr(f"slot * {block_rows} + rank % {block_rows}"))
        .withColumn("selected", expr(f"coalesce(slot < {end_slot}, false)"))
    )


def _rank_in_lanes(
    df: DataFrame, lanes: MaterializedFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return rows with a zero-based ``rank`` per lane, and a ``lane, size`` table of row counts.

    Rows are ordered by the hash ``ticket``. Each lane is split into hash ranges, several per
    shuffle partition. Rows are numbered within their range and offset by the sizes of preceding
    ranges, so no task sorts an entire source. The columns of ``lanes`` are also joined per range.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(_MIN_RANGE_BITS, num_partitions.bit_length() + 2)
    bucketed = df.withColumn("range", shiftright("ticket", 64 - range_bits))
    offset = F.sum("count").over(Window.partitionBy("lane").orderBy("range")) - col(
        "count"
    )
    counts = bucketed.groupBy("lane", "range").count().withColumn("before", offset)
    ranges = materialize(
        counts.join(lanes.for_join(), "lane", "left") if lanes else counts
    )
    row_number = F.row_number().over(
        Window.partitionBy("lane", "range").orderBy("ticket", "content")
    )
    ranked = (
        bucketed.withColumn("place", row_number)
        .join(ranges.for_join(), ["lane", "range"])
        .withColumn("rank", col("before") + col("place") - 1)
    )
    return ranked, ranges.frame.groupBy("lane").agg(F.sum("count").alias("size"))


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(0, 1, numPartitions=1).select(
        inline(_array_literal(rows, f"struct<{schema}>"))
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array column from a single JSON literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
