"""Remove exact and near-duplicate lines across a corpus.

Each line is normalised to lowercase words without punctuation. Two lines match if their word-level
edit similarity meets a threshold. Only the first occurrence in each cluster (connected component of
matching lines) is kept.

Candidate generation has no false negatives. An edit changes only the few shingles (word n-grams)
that overlap it, so a line with too many unique shingles cannot match any other, and two matching
lines share one of their rarest shingles (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). The
same holds for single words, which separate lines that are candidates only because they quote the
same passage. A shingle counts as unique unless it also occurs in another line of similar length,
which rules out most chance overlaps.

The text is normalised once, and each distinct line's words are stored as short hashes. Shuffling
one row per shingle takes several times the space of the text, so shingles are shuffled in passes,
and each pass's files are deleted before the next one starts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    decode,
    desc,
    explode,
    first,
    flatten,
    floor,
    get,
    isnull,
    lag,
    levenshtein,
    lit,
    log2,
    lower,
    lpad,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from skylattice.llm.columns import let
from skylattice.llm.documents import document_key
from skylattice.llm.hot_keys import GroupTable
from skylattice.operators.graph.components import find_component_leaders
from skylattice.plans.folders import new_intermediate_path
from skylattice.plans.lineage import (
    MaterializedFrame,
    materialize_as_parquet,
    materialize,
)
from skylattice.plans.partitions import repartition_by_row_count
from skylattice.plans.workspace import (
    PassFilter,
    run_in_passes,
    materialize_with_cleanup,
)

DEFAULT_SLICE_LINES = 64

# Shingle occurrences are sorted by a short hash within cells of about this size.
# Hash collisions only add work.
_CELL_USES, _SHORT_HASH_BITS = 10_000, 22
_MIN_CELLS_PER_PARTITION = 16
# Line lengths are binned on a log scale: bits for the bin index, and bins per doubling.
_GRADE_BITS, _GRADES_PER_DOUBLING = 8, 12
# monotonically_increasing_id() stores the row number in this many bits, below the partition ID.
_ROW_BITS = 33
# Hashes of two different words collide about once in a million comparisons.
_WORD_MASK = 0xFFFFF
_WORDS_PER_CHUNK = 1000
# Fraction of the corpus's shingles shuffled per pass, subject to a minimum pass size.
_PASS_FRACTION = 0.25
_MIN_PASS_SHINGLES = 8_000_000
# Words consist of letters, digits and combining marks.
_WORD_CLASSES = r"\p{LD}\p{M}"
# 128-bit deduplication key for a normalised line.
_LINE_KEY = ["digest", "tag", "n_words"]
# Line sampling fraction, and the sampled count at which a shingle is hot and could overload a task.
_PROBED_SHARE, _HOT_USES = 0.001, 50
# Shingles beyond this rank have too small a share of all occurrences to need skew handling.
_HOT_RANKS = 4096
# A line's sketch is a 256-bit bitmap plus 16 one-byte counters. Each word maps to one of each.
_BITS = [f"bits{part}" for part in range(4)]
_TALLIES = ["tally0", "tally1"]
_BINS = [(name, shift) for name in _TALLIES for shift in range(0, 64, 8)]
_SKETCH_COLUMNS = ["n_words", "unit", *_BITS, *_TALLIES]
_ENDPOINT_COLUMNS = ("src", "dst")


def dedup_lines(
    docs: DataFrame,
    *,
    min_similarity: float = 0.8,
    slice_lines: int = DEFAULT_SLICE_LINES,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``removed_lines`` for every row.

    Lines are split on ``\\n`` and numbered from 0. Two lines match if
    ``1 - edit distance / longer word count`` is at least ``min_similarity``. The first occurrence
    is kept, ordered by ``doc_id`` (nulls first) and then by line number.

    Lines without a letter or digit are always kept. Null text stays null and has no lines. Rows
    with the same ID and text are treated as one document and get the same result. ``slice_lines``
    only tunes how the work is partitioned.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    rows = docs.select("doc_id", "text", document_key(docs).alias("document"))
    removals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_lines_to_remove(rows, min_similarity, slice_lines),
    )
    all_lines = split("text", "\n")
    deduplicated_text = let(
        all_lines, lambda lines: _join_except(lines, col("removed"))
    )
    return rows.join(removals.for_join(), "document", "left").select(
        "doc_id",
        when(isnull("removed"), col("text")).otherwise(deduplicated_text).alias("text"),
        coalesce(array_size(all_lines), lit(0)).alias("n_lines"),
        coalesce("removed", array()).alias("removed_lines"),
    )


def _find_lines_to_remove(
    rows: DataFrame, min_similarity: float, slice_lines: int
) -> DataFrame:
    """Return ``document, removed`` for each document with lines to remove.

    A line is removed unless it is the first of its exact duplicates and, if it is in a cluster, the
    earliest in that cluster. These flags are combined as bitmasks, in one row per 64 lines of a
    document.
    """
    lines = _save_without_dictionary_encoding(_distinct_lines(rows))
    eligible_lines = lines.filter(
        f"{_max_edits_sql('n_words + 1', min_similarity)} > 0"
    )
    total_words = eligible_lines.agg(F.sum("n_words")).first()[0] or 0
    pass_rows = max(_MIN_PASS_SHINGLES, 1 + int(total_words * _PASS_FRACTION))
    clusters = _cluster_similar_lines(
        eligible_lines, total_words, min_similarity, slice_lines, pass_rows
    )
    clustered_lines = lines.select("id", "place").join(clusters.for_join(), "id")
    lines_by_flag = {
        "worded": _explode_lines(rows).filter(_has_word(col("line"))),
        "first": lines,
        "grouped": clustered_lines,
        "least": clustered_lines.groupBy("leader").agg(F.min("place").alias("place")),
    }
    flagged_dfs = (
        df.select("place.*", lit(flag).alias("mark"))
        for flag, df in lines_by_flag.items()
    )
    bitmask_exprs = (
        f"bit_or(if(mark = '{flag}', shiftleft(1L, line_no), 0)) AS {flag}"
        for flag in lines_by_flag
    )
    line_numbers_sql = "filter(sequence(start, start + 63), number -> getbit(gone, number - start) = 1)"
    return (
        reduce(DataFrame.union, flagged_dfs)
        .groupBy("document", F.expr("line_no - line_no % 64 AS start"))
        .agg(*map(F.expr, bitmask_exprs))
        .withColumn("gone", F.expr("(worded & ~first) | (grouped & ~least)"))
        .filter("gone != 0")
        .groupBy("document")
        .agg(
            sort_array(flatten(collect_list(F.expr(line_numbers_sql)))).alias("removed")
        )
    )


def _tokenize_line(line: Column) -> Column:
    return array_remove(split(lower(line), f"[^{_WORD_CLASSES}]"), "")


def _has_word(line: Column) -> Column:
    """Check whether a line has a word, testing a prefix first to avoid normalising most lines."""
    return substring(line, 1, 8).rlike("[0-9A-Za-z]") | lower(line).rlike(
        f"[{_WORD_CLASSES}]"
    )


def _join_except(lines: Column, removed_indices: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(
        transform(retained_indices, lambda index: get(lines, index)), "\n"
    )


def _explode_lines(rows: DataFrame) -> DataFrame:
    """Return one row per ``line``, with a ``place`` struct of its ``document`` and ``line_no``."""
    lines = rows.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.select(struct("document", "line_no").alias("place"), "line")


def _distinct_lines(rows: DataFrame) -> DataFrame:
    """Return ``id, n_words``, hashed ``words`` and first ``place`` per distinct line with words."""
    return (
        _explode_lines(rows)
        # The generator blocks pushdown of the filter below, which would tokenize the line twice.
        .select("place", explode(array(_tokenize_line(col("line")))).alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "xxhash64(words) AS digest",
            "hash(words) AS tag",
            "size(words) AS n_words",
            "place",
            f"transform(words, word -> int(xxhash64(word) & {_WORD_MASK})) AS hashes",
        )
        .groupBy(*_LINE_KEY)
        .agg(F.min("place").alias("place"), first("hashes").alias("words"))
        .select(monotonically_increasing_id().alias("id"), "n_words", "words", "place")
    )


def _save_without_dictionary_encoding(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet without dictionary encoding, as word cardinality is too high."""
    path = new_intermediate_path(df.sparkSession)
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _max_edits_sql(n_words: str, min_similarity: float) -> str:
    return f"int(floor(({n_words}) * (1 - {min_similarity:.9f})))"


def _choose_shingle_width(min_similarity: float) -> int:
    """Choose the widest (so rarest) shingles for which a fifth survive the allowed edits."""
    return next(
        (width for width in (4, 3, 2) if width * (1 - min_similarity) <= 0.8), 1
    )


def _max_missing_shingles_sql(width: int, min_similarity: float) -> str:
    """Return SQL for how many shingles of a line of ``n_words`` a matching line can lack.

    A longer match allows more edits, but its extra words are insertions, which each change one
    fewer shingle. The effects offset as long as ``width * (1 - min_similarity)`` is at most 1.
    """
    return _max_edits_sql(f"{width}L * n_words", min_similarity)


def _explode_shingles(lines: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, including partial shingles at either end.

    ``shingle`` is the shingle's hash, and ``ends`` is a cheaper hash of its first and last words.
    The line's other columns are preserved.
    """
    word_exprs = [f"get(words, start + {offset})" for offset in range(width)]
    starts_sql = f"explode(sequence({1 - width}, size(words) - 1)) AS start"
    ends_hash_sql = f"coalesce({word_exprs[0]}, 0) ^ shiftleft(coalesce({word_exprs[-1]}, 0), 1) AS ends"
    return (
        lines.selectExpr("*", starts_sql)
        .selectExpr("*", f"xxhash64({', '.join(word_exprs)}) AS shingle", ends_hash_sql)
        .drop("words", "start")
    )


def _snapshot_with_word_count(lines: DataFrame) -> MaterializedFrame:
    return materialize(lines, as_parquet=True, words="coalesce(sum(n_words), 0)")


def _cluster_similar_lines(
    lines: DataFrame,
    words: int,
    min_similarity: float,
    slice_lines: int,
    pass_rows: int,
) -> MaterializedFrame:
    """Return ``id, leader`` for the lines that share a bucket, with one leader per cluster.

    Each line is first compared with just two anchors in each of its buckets, which connects most
    of a large set of near duplicates. After that, only pairs in a bucket that are still in
    different clusters are compared, so no match is missed and a large cluster's pairs are never
    enumerated. A bucket with more such pairs than words is first split by its rarest words.
    """
    spark = lines.sparkSession
    width = _choose_shingle_width(min_similarity)
    members = materialize_with_cleanup(
        spark,
        lambda: _with_bucket_anchors(
            _assign_buckets(lines, words, width, min_similarity, pass_rows)
        ),
    ).frame
    candidate_ids = materialize(members.select("id").distinct(), as_parquet=True)
    candidate_lines = materialize(
        lines.select("id", "n_words", "words").join(candidate_ids.for_join(), "id"),
        as_parquet=True,
    )
    sketches = _build_sketches(candidate_lines)

    def verify_and_merge(
        pairs: DataFrame, clusters: MaterializedFrame
    ) -> MaterializedFrame:
        return materialize_with_cleanup(
            spark,
            lambda: _merge_groups(
                clusters, _verified(pairs, candidate_lines, min_similarity, pass_rows)
            ),
        )

    def filter_by_sketch(pairs: DataFrame) -> DataFrame:
        distinct_pairs = pairs.filter("src != dst").distinct()
        return _join_endpoint_columns(distinct_pairs, sketches).filter(
            _may_link(min_similarity)
        )

    clusters = materialize(
        candidate_ids.frame.selectExpr("id", "id AS leader"), as_parquet=True
    )
    clusters = verify_and_merge(
        filter_by_sketch(_pair_with_anchors(members, min_similarity)), clusters
    )
    unresolved = _find_unresolved_members(members, clusters, slice_lines)
    remaining, oversized = unresolved.filter("NOT crowded"), unresolved.filter(
        "crowded"
    )
    if not oversized.isEmpty():
        refined = materialize_with_cleanup(
            spark,
            lambda: _refine_buckets_by_words(
                oversized, candidate_lines, min_similarity, pass_rows
            ),
        )
        unresolved = _find_unresolved_members(refined.frame, clusters, slice_lines)
        if not (oversized := unresolved.filter("crowded")).isEmpty():
            clusters = verify_and_merge(
                filter_by_sketch(_pair_adjacent_lines(oversized)), clusters
            )
            unresolved = _find_unresolved_members(
                unresolved.drop("leader"), clusters, slice_lines
            )
        remaining = remaining.unionByName(unresolved)
    return verify_and_merge(
        _pair_across_groups(remaining, sketches, min_similarity), clusters
    )


def _bucket_key(count: Column, *key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a key ordered by ``count``. Collisions merge buckets and only add work."""
    frequency_prefix = shiftleft(floor(log2(count) * 256), 48)
    return (frequency_prefix + shiftrightunsigned(xxhash64(*key_cols), 16)).alias(
        "bucket"
    )


def _low_bits_sql(expr: str, num_bits: int) -> str:
    return f"({expr} & {(1 << num_bits) - 1}L)"


def _plan_id_packing(lines: DataFrame) -> tuple[int, str, str]:
    """Return the packed bit width of ``id``, SQL to pack it, and SQL to unpack it from ``use``."""
    id_mask = lines.agg(bit_or("id")).first()[0] or 0
    partition_bits, row_bits = (
        part.bit_length() for part in divmod(id_mask, 1 << _ROW_BITS)
    )
    id_bits = partition_bits + row_bits

    def repack(expr: str, old_bits: int, new_bits: int) -> str:
        return f"shiftleft(shiftright({expr}, {old_bits}), {new_bits}) | {_low_bits_sql(expr, old_bits)}"

    unpack_sql = repack(_low_bits_sql("use", id_bits), row_bits, _ROW_BITS)
    return id_bits, repack("id", _ROW_BITS, row_bits), unpack_sql


def _hot_shingle_rank_sql(lines: DataFrame, width: int) -> str:
    """Return SQL for a hot ``shingle``'s rank (1 is the most frequent), or 0 if it is not hot."""
    sampled_counts = (
        _explode_shingles(lines.sample(_PROBED_SHARE, seed=0), width)
        .groupBy("shingle")
        .count()
    )
    hot_shingles = sampled_counts.filter(f"count >= {_HOT_USES}").orderBy(
        desc("count"), "shingle"
    )
    literals = ", ".join(f"{row.shingle}L" for row in hot_shingles.take(_HOT_RANKS))
    if not literals:
        return "0"
    return f"if(shingle IN ({literals}), array_position(array({literals}), shingle), 0)"


def _shared_shingles(
    lines: DataFrame, words: int, width: int, min_similarity: float, pass_rows: int
) -> DataFrame:
    """Return ``id, bucket`` for each shingle occurrence that a line of similar length may share.

    An occurrence (``use``) packs a short hash, the line's length bin and its ID into one long. In a
    sorted cell, an occurrence far from both neighbours is unique to its line, so only the few
    remaining ones are counted.

    Shingles found in exactly the same lines share a bucket, so near duplicates fall into a few
    buckets rather than one per word. Each hot shingle gets its own bucket, and its occurrences are
    salted across negative cell IDs.
    """
    spark = lines.sparkSession
    rows_per_pass = min(words, pass_rows)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_cells = max(
        rows_per_pass // _CELL_USES, _MIN_CELLS_PER_PARTITION * num_partitions
    )
    id_bits, packed_id, unpacked_id = _plan_id_packing(lines)
    line_bits = _GRADE_BITS + id_bits
    hash_bits = min(_SHORT_HASH_BITS, 63 - line_bits)
    length_bin_sql = f"least(floor(log2(n_words) * {_GRADES_PER_DOUBLING}), {(1 << _GRADE_BITS) - 1})"
    # Maximum difference between the length bins of matching lines, with a margin for rounding.
    max_bin_diff = math.ceil(0.01 - math.log2(min_similarity) * _GRADES_PER_DOUBLING)
    neighbour_conditions = (
        f"abs(shiftright(get(uses, {index}), {id_bits}) - shiftright(use, {id_bits})) <= {max_bin_diff}"
        for index in ("at - 1", "at + 1")
    )
    may_be_shared = " OR ".join(["cell < 0", *neighbour_conditions])
    binned_lines = lines.selectExpr(
        f"shiftleft({length_bin_sql}, {id_bits}) | {packed_id} AS line", "words"
    )
    shingles = _explode_shingles(binned_lines, width)
    hot_rank = F.expr(_hot_shingle_rank_sql(lines, width))
    cell_sql = f"if(hot > 0, ~pmod(hash(line), {num_cells // 4}), (shingle >>> {hash_bits}) % {num_cells})"
    occurrence_sql = f"shiftleft({_low_bits_sql('if(hot > 0, hot, shingle)', hash_bits)}, {line_bits}) | line"
    shingle_window = Window.partitionBy("shingle", "cell")
    shingle_stats = {
        "count": F.count("*").over(shingle_window),
        "lowest": F.min("id").over(shingle_window),
        "highest": F.max("id").over(shingle_window),
        "checksum": F.sum(F.hash("id")).over(shingle_window),
    }
    regular_bucket = _bucket_key(
        col("count"), lit(width), "lowest", "highest", "checksum"
    )
    bucket = when(col("cell") < 0, (1 << 62) - col("shingle")).otherwise(regular_bucket)

    def find_shared(in_pass: PassFilter) -> DataFrame:
        occurrences = shingles.filter(in_pass("ends")).withColumn("hot", hot_rank)
        return (
            repartition_by_row_count(
                occurrences.selectExpr(
                    f"{occurrence_sql} AS use", f"{cell_sql} AS cell"
                ),
                rows_per_pass,
                "cell",
            )
            .groupBy("cell")
            .agg(sort_array(collect_list("use")).alias("uses"))
            .selectExpr("cell", "uses", "posexplode(uses) AS (at, use)")
            .filter(may_be_shared)
            .selectExpr(
                "cell",
                f"shiftright(use, {line_bits}) AS shingle",
                f"{unpacked_id} AS id",
            )
            .withColumns(shingle_stats)
            .filter("cell < 0 OR lowest < highest")
            .select("id", bucket.alias("bucket"))
        )

    return run_in_passes(spark, find_shared, words / pass_rows)


def _assign_buckets(
    lines: DataFrame, words: int, width: int, min_similarity: float, pass_rows: int
) -> DataFrame:
    """Return ``bucket, id, n_words, previous`` for the lines that share a rare shingle.

    A line's prefix consists of its rarest shingles, one more than the allowed edits can change, so
    the prefixes of two matching lines both contain their rarest common shingle. Unique shingles
    sort first and need no bucket, and most lines have enough of them to fill the prefix.
    ``previous`` is the preceding bucket in the line's prefix.
    """
    shared = _shared_shingles(lines, words, width, min_similarity, pass_rows)
    occurrences = shared.unionByName(
        lines.select("id", "n_words"), allowMissingColumns=True
    )
    num_rows = occurrences.count()
    unique_count_sql = f"n_words + {width - 1} - size(buckets)"

    def select_rarest(in_pass: PassFilter) -> DataFrame:
        return (
            repartition_by_row_count(
                occurrences.filter(in_pass("id")), min(num_rows, pass_rows), "id"
            )
            .groupBy("id")
            .agg(
                F.max("n_words").alias("n_words"),
                collect_list("bucket").alias("buckets"),
            )
            .withColumn(
                "missing",
                F.expr(
                    f"{_max_missing_shingles_sql(width, min_similarity)} + 1 - ({unique_count_sql})"
                ),
            )
            .filter("missing > 0")
            .withColumn(
                "taken",
                F.expr("array_distinct(slice(sort_array(buckets), 1, missing))"),
            )
            .selectExpr("id", "n_words", "taken", "posexplode(taken) AS (at, bucket)")
            .selectExpr(
                "bucket",
                "id",
                "n_words",
                "coalesce(get(taken, at - 1), ~id) AS previous",
            )
        )

    return run_in_passes(lines.sparkSession, select_rarest, num_rows / pass_rows)


def _with_bucket_anchors(members: DataFrame) -> DataFrame:
    """Add each bucket's ``shortest`` and ``arbitrary`` anchor lines, dropping singleton buckets.

    The shortest line has the least content beyond what the bucket shares; the arbitrary one is
    likely to be representative.
    """
    anchors = members.groupBy("bucket").agg(
        F.expr("min_by(id, shiftleft(bigint(n_words), 32) + hash(id)) AS shortest"),
        F.expr("min(n_words) AS shortest_words"),
        F.expr("min_by(id, xxhash64(id)) AS arbitrary"),
        F.expr("min_by(n_words, xxhash64(id)) AS arbitrary_words"),
        F.count("*").alias("size"),
    )
    return GroupTable(anchors.filter("size > 1"), ["bucket"], "size").join(
        members, col("id")
    )


def _pair_with_anchors(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each line (``src``) with its bucket anchors (``dst``) if their lengths allow a match."""
    anchors_sql = "stack(2, shortest, shortest_words, arbitrary, arbitrary_words) AS (dst, hub_words)"
    max_edits = _max_edits_sql("greatest(n_words, hub_words)", min_similarity)
    return (
        members.selectExpr("id AS src", "n_words", anchors_sql)
        .filter(f"abs(n_words - hub_words) <= {max_edits}")
        .select("src", "dst")
    )


def _refine_buckets_by_words(
    members: DataFrame, lines: MaterializedFrame, min_similarity: float, pass_rows: int
) -> DataFrame:
    """Split each bucket by prefix filtering on single words, and return the new bucket members.

    Words common to a bucket's lines are frequent within it, so lines are regrouped by their other
    words. Buckets with the same ``min_hash`` tend to overlap heavily and are processed as one.
    """
    entries = _snapshot_with_word_count(
        members.select("min_hash", "id")
        .distinct()
        .join(lines.for_join(), "id")
        .selectExpr(
            "monotonically_increasing_id() AS id",
            "id AS line",
            "n_words",
            "transform(words, word -> xxhash64(min_hash, word)) AS words",
        )
    )
    refined = _assign_buckets(
        entries.frame, entries.metrics["words"], 1, min_similarity, pass_rows
    )
    return refined.join(entries.frame.select("id", "line"), "id").withColumn(
        "id", col("line")
    )


def _find_unresolved_members(
    members: DataFrame, clusters: MaterializedFrame, slice_lines: int
) -> DataFrame:
    """Return the members of buckets with pairs left to compare, with their ``leader`` and slice.

    A subgroup (``clan``) is the lines in a bucket that share a leader or a previous bucket, so its
    internal pairs need no comparison. A bucket is oversized (``crowded``) if it has more pairs
    involving a line outside its ``largest`` subgroup than it has words.
    """
    clustered_members = materialize_as_parquet(
        members.join(clusters.for_join(), "id").selectExpr(
            "bucket", "id", "n_words", "previous", "xxhash64(leader) AS leader"
        )
    )
    bucket_stats = (
        clustered_members.selectExpr(
            "bucket", "id", "n_words", "explode(array(leader, previous)) AS clan"
        )
        .groupBy("bucket", "clan")
        .agg(
            F.count("*").alias("count"),
            F.sum("n_words").alias("words"),
            F.min(xxhash64("id")).alias("min_hash"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("max_by(clan, count) AS largest"),
            F.expr("sum(count) div 2 AS size"),
            F.expr("sum(count) div 2 - max(count) AS outside"),
            F.expr("sum(words) div 2 AS words"),
            F.min("min_hash").alias("min_hash"),
        )
        .filter("outside > 0")
        .selectExpr(
            "bucket", "largest", "size", "min_hash", "outside > words / size AS crowded"
        )
    )
    return materialize_as_parquet(
        GroupTable(bucket_stats, ["bucket"], "size")
        .join(clustered_members, col("id"))
        .withColumn("slices", ceil(col("size") / slice_lines))
        .withColumn("slice", F.expr("pmod(xxhash64(bucket, id), slices)"))
    )


def _pair_adjacent_lines(members: DataFrame) -> DataFrame:
    """Pair each line (``src``) with the next shorter one (``dst``) in two slicings of its bucket.

    This connects chains of transitive matches, where most lines are dissimilar to any one anchor.
    """
    length_window = Window.partitionBy("bucket", "slicing", "slice").orderBy(
        "n_words", "id"
    )
    return (
        members.withColumn("slicing", F.expr("explode(array(0, 1))"))
        .withColumn("slice", F.expr("pmod(xxhash64(bucket, id, slicing), slices)"))
        .withColumn("shorter", lag(struct("id", "leader")).over(length_window))
        .filter("leader != shorter.leader")
        .selectExpr("id AS src", "shorter.id AS dst")
    )


def _pair_across_groups(
    members: DataFrame, sketches: MaterializedFrame, min_similarity: float
) -> DataFrame:
    """Return candidate ``src, dst`` pairs that share a bucket but no subgroup.

    At least one line of each pair is outside the largest subgroup, so only those lines are
    replicated to all of the bucket's slices.
    """
    with_sketches = members.drop("n_words").join(sketches.for_join(), "id")
    comparison_cols = ["leader", "previous", *_SKETCH_COLUMNS]
    src_lines = (
        with_sketches.filter("largest NOT IN (leader, previous)")
        .withColumn("slice", F.expr("explode(sequence(0L, slices - 1))"))
        .selectExpr(
            "bucket",
            "slice",
            "largest",
            *_alias_endpoint_columns("src", comparison_cols),
        )
    )
    dst_lines = with_sketches.selectExpr(
        "bucket", "slice", *_alias_endpoint_columns("dst", comparison_cols)
    )
    return (
        src_lines.join(dst_lines, ["bucket", "slice"])
        .filter("src_leader != dst_leader AND src_previous != dst_previous")
        .filter("largest IN (dst_leader, dst_previous) OR src < dst")
        .filter(_may_link(min_similarity))
    )


def _alias_endpoint_columns(side: str, columns: list[str]) -> list[str]:
    return [
        f"id AS {side}",
        *(f"{name} AS {side}_{name}" for name in columns if name != "id"),
    ]


def _join_endpoint_columns(pairs: DataFrame, lines: MaterializedFrame) -> DataFrame:
    """Join ``lines`` to both sides of ``pairs``, prefixing its columns ``src_`` and ``dst_``."""
    for side in _ENDPOINT_COLUMNS:
        pairs = pairs.join(
            lines.for_join().selectExpr(
                *_alias_endpoint_columns(side, lines.frame.columns)
            ),
            side,
        )
    return pairs


def _build_sketches(lines: MaterializedFrame) -> MaterializedFrame:
    """Return each line's ``id`` and sketch. Counters hold word counts over ``unit``, rounded up."""
    bitmap_exprs = (
        f"bit_or(if(word div 64 % {len(_BITS)} = {index}, shiftleft(1L, word % 64), 0)) AS {name}"
        for index, name in enumerate(_BITS)
    )
    packed_counts = {name: [] for name in _TALLIES}
    for bin_index, (name, shift) in enumerate(_BINS):
        count = f"count_if(word div 256 % {len(_BINS)} = {bin_index})"
        packed_counts[name].append(f"shiftleft(ceil({count} / unit), {shift})")
    counter_exprs = (
        f"{' | '.join(counts)} AS {name}" for name, counts in packed_counts.items()
    )
    return materialize(
        lines.frame.selectExpr("id", "n_words", "explode(words) AS word")
        .withColumn("unit", F.expr("1 + n_words div 255"))
        .groupBy("id", "n_words", "unit")
        .agg(*map(F.expr, [*bitmap_exprs, *counter_exprs])),
        as_parquet=True,
    )


def _may_link(min_similarity: float) -> str:
    """Return a SQL predicate on a pair's sketches that never rejects a true match.

    Each unmatched word in the longer line costs one edit. A bit set in only one sketch implies a
    word that the other line lacks (after Sandes, Teodoro and Melo, 2020). Lines that repeat a few
    words set few bits, so the overlap is also bounded by the smaller word count in each bin.
    """

    def bitmap_bound_sql(side: str, other_side: str) -> str:
        missing_counts = (
            f"bit_count({side}_{name} & ~{other_side}_{name})" for name in _BITS
        )
        return " - ".join([f"{side}_n_words", *missing_counts])

    def bin_bound_sql(name: str, shift: int) -> str:
        counts = (
            f"(shiftright({side}_{name}, {shift}) & 255) * {side}_unit"
            for side in _ENDPOINT_COLUMNS
        )
        return f"least({', '.join(counts)})"

    count_bound = " + ".join(bin_bound_sql(name, shift) for name, shift in _BINS)
    max_overlap = f"least({bitmap_bound_sql('src', 'dst')}, {bitmap_bound_sql('dst', 'src')}, {count_bound})"
    max_length = "greatest(src_n_words, dst_n_words)"
    return (
        f"{max_length} - {max_overlap} <= {_max_edits_sql(max_length, min_similarity)}"
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Encode an array of word hashes as a string with one character per word.

    Spark's edit distance works on characters, so each hash maps to one of the 2**20 code points
    above U+FFFF.
    """
    code_points = transform(words, lambda word: lpad(F.hex(word + 0x10000), 8, "0"))
    return decode(unhex(concat_ws("", code_points)), "UTF-32")


def _verified(
    pairs: DataFrame, lines: MaterializedFrame, min_similarity: float, pass_rows: int
) -> DataFrame:
    """Return the ``src, dst`` pairs whose edit similarity is at least ``min_similarity``.

    Edit distance takes quadratic time, so lines are first compared word by word, and long lines
    then chunk by chunk. Both give an upper bound, which usually avoids the full computation.
    """
    pairs = pairs.selectExpr(
        "least(src, dst) AS src",
        "greatest(src, dst) AS dst",
        "greatest(src_n_words, dst_n_words) AS n_words",
    )
    candidates = _snapshot_with_word_count(pairs.distinct())
    if not lines.is_small and candidates.is_small and 4 * candidates.rows < lines.rows:
        # Most lines are not in any pair, so filter them out to avoid shuffling their words.
        paired_ids = candidates.frame.selectExpr("explode(array(src, dst)) AS id")
        lines = materialize(
            lines.frame.join(broadcast(paired_ids), "id", "semi"), as_parquet=True
        )
    max_length = col("n_words")
    max_edits = F.expr(_max_edits_sql("n_words", min_similarity))
    hamming_distance = F.expr(
        "size(array_remove(zip_with(src_words, dst_words, (a, b) -> a <=> b), true))"
    )
    encoded_pair = struct(
        *(
            _encode_words_as_chars(col(f"{side}_words")).alias(side)
            for side in _ENDPOINT_COLUMNS
        )
    )

    def is_within_max_edits(pair: Column) -> Column:
        texts = (pair["src"], pair["dst"])
        chunk_size = lit(_WORDS_PER_CHUNK)
        upper_bound = aggregate(
            sequence(lit(1), max_length, chunk_size),
            lit(0),
            lambda acc, start: acc
            + levenshtein(*(substr(text, start, chunk_size) for text in texts)),
        )
        distance = call_function("levenshtein", *texts, max_edits)
        return (max_length > chunk_size) & (upper_bound <= max_edits) | (distance >= 0)

    def verify_pairs(in_pass: PassFilter) -> DataFrame:
        return (
            _join_endpoint_columns(
                candidates.for_heavy_work().filter(in_pass("src")), lines
            )
            .filter(
                (hamming_distance <= max_edits) | let(encoded_pair, is_within_max_edits)
            )
            .select("src", "dst")
        )

    # A shuffled shingle takes about as much space as four words, or a quarter of a pair.
    equivalent_shingles = 4 * candidates.rows + candidates.metrics["words"] / 4
    return run_in_passes(
        pairs.sparkSession, verify_pairs, equivalent_shingles / pass_rows
    )


def _merge_groups(clusters: MaterializedFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges`` and return the updated ``id, leader``."""
    cluster_edges = _join_endpoint_columns(edges, clusters).selectExpr(
        "src_leader AS src", "dst_leader AS dst"
    )
    leader_mapping = materialize(
        find_component_leaders(cluster_edges).selectExpr(
            "id AS leader", "leader AS merged"
        )
    )
    return clusters.frame.join(leader_mapping.for_join(), "leader", "left").selectExpr(
        "id", "coalesce(merged, leader) AS leader"
    )
