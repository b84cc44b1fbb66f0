import random
from collections import Counter
from fractions import Fraction

import pytest
import regex

from skylattice.llm import line_dedup
from skylattice.llm.line_dedup import dedup_lines
from skylattice.llm.queries import deduplicated_lines
from skylattice.plans.folders import get_shared_dir
from skylattice.sources.files import list_directory
from tests.compare import assert_rows
from tests.llm.brute_force import connected_component_labels
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    uses_python_udf,
    with_conflicting_columns,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def expected_rows(rows, min_similarity=Fraction(4, 5)):
    def is_similar(a, b):
        max_length = max(len(a[1]), len(b[1]))
        min_overlap = max_length * min_similarity
        if (
            min(len(a[1]), len(b[1])) < min_overlap
            or (a[0] & b[0]).total() < min_overlap
        ):
            return False
        return max_length - edit_distance(a[1], b[1]) >= min_overlap

    keys, lines = [], []
    for doc_id, text in rows:
        for line_no, line in enumerate((text or "").split("\n")):
            if words := regex.findall(r"[\p{L}\p{M}\p{Nd}]+", line.lower()):
                keys.append((doc_id, line_no))
                lines.append((Counter(words), words))
    duplicates = {
        keys[i]
        for i, label in enumerate(connected_component_labels(lines, is_similar))
        if i != label
    }
    for doc_id, text in rows:
        doc_lines = [] if text is None else text.split("\n")
        removed = [
            line_no
            for line_no in range(len(doc_lines))
            if (doc_id, line_no) in duplicates
        ]
        deduplicated = "\n".join(
            line for line_no, line in enumerate(doc_lines) if line_no not in removed
        )
        yield doc_id, text and deduplicated, len(doc_lines), removed


def test_keeps_first_occurrence(spark):
    rows = [
        (2, "ALL rights reserved!\n\n---\nown line\n---\nOwn, line.\r"),
        (1, "intro\nAll rights reserved."),
        (3, "reserved rights all\nintro"),
        (3, "reserved rights all\nintro"),
        (3, "own line"),
        (None, "Intro"),
    ]
    assert_rows(
        dedup_lines(with_conflicting_columns(make_documents_df(spark, rows))),
        [
            (None, "Intro", 1, []),
            (1, "All rights reserved.", 2, [0]),
            (2, "\n---\nown line\n---", 6, [0, 5]),
            (3, "reserved rights all", 2, [1]),
            (3, "reserved rights all", 2, [1]),
            (3, "", 1, [0]),
        ],
    )


@pytest.mark.usefixtures("large_data_plans")
def test_finds_all_near_duplicates_in_large_cluster(spark):
    rng = random.Random(1)

    def mutate(words):
        words = list(words)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
        return " ".join(words)

    # The reversed line has the same words, so only edit similarity distinguishes the two.
    base = prose(1, 90).split()
    texts = [f"{mutate(base)}\n{mutate(base)}\n{mutate(base[::-1])}" for _ in range(50)]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *texts, prose(2, 100_000, line_words=100_000)])
    )
    expected = list(expected_rows(rows))
    assert sum(len(row[3]) for row in expected) > 20
    assert_rows(dedup_lines(make_documents_df(spark, rows), slice_lines=2), expected)


@pytest.mark.parametrize("min_similarity", ["0.8", "0.7", "0.5"])
def test_matching_depends_only_on_edit_similarity_at_any_length(spark, min_similarity):
    rng = random.Random(2)
    threshold = Fraction(min_similarity)
    texts = []
    # Synthetic lines at the edit limit and one past it. Even spacing changes the most shingles.
    for length in [*range(1, 22), 35, 57]:
        for ops in ("replace", "insert", "delete", "replace insert delete"):
            for extra_edits in (0, 1):
                words = prose(len(texts), length).split()
                texts.append(" ".join(words))
                num_edits = int(length * (1 - threshold)) + extra_edits
                for edit in reversed(range(num_edits)):
                    pos = (2 * edit + 1) * length // (2 * num_edits)
                    op = rng.choice(ops.split())
                    words[pos : pos + (op != "insert")] = [f"edit{edit}"] * (
                        op != "delete"
                    )
                texts.append(" ".join(words))
    expected = list(expected_rows(list(enumerate(texts)), threshold))
    assert sum(len(row[3]) for row in expected) >= len(texts) // 4
    result = dedup_lines(
        make_documents_df(spark, enumerate(texts)), min_similarity=float(threshold)
    )
    assert_rows(result, expected)


def test_compares_very_long_lines_without_truncation(spark):
    huge = prose(3, 200_000).split()
    long = prose(4, 4000).split()
    # Each variant has the same words in a different order.
    swapped = [huge[1], huge[0], *huge[2:]]
    small_shift = long[350:] + long[:350]
    large_shift = long[-450:] + long[:-450]
    texts = map(" ".join, [huge, swapped, long, small_shift, large_shift])
    result = dedup_lines(make_documents_df(spark, enumerate(texts))).filter("text = ''")
    assert_rows(result.select("doc_id"), [(1,), (3,)])


def test_multiple_passes_find_all_duplicates_and_clean_up_intermediate_tables(
    spark, monkeypatch
):
    def list_tables():
        names = list_directory(spark, get_shared_dir(spark))
        return {name for name in names if name.startswith(("table", "scratch"))}

    monkeypatch.setattr(line_dedup, "_MIN_PASS_SHINGLES", 1, raising=False)
    texts = [prose(seed, 200) for seed in range(20)]
    for length in (4, 5, 9, 10, 21, 40):
        for stride in (4, 5):
            words = prose(100 + len(texts), length).split()
            edited = [
                "edit" if i % stride == 3 else word for i, word in enumerate(words)
            ]
            texts += [" ".join(words), " ".join(edited), " ".join([*words, "more"])]
    rows = list(enumerate(texts))
    tables_before = list_tables()
    expected = list(expected_rows(rows))
    assert sum(len(row[3]) for row in expected) > 12
    assert_rows(dedup_lines(make_documents_df(spark, rows)), expected)
    assert len(list_tables() - tables_before) == 1


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_verify = line_dedup._verified
    pair_counts = []

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verify)
    # Disable the sketch filter so that bucketing alone must prune the candidate pairs.
    monkeypatch.setattr(line_dedup, "_may_link", lambda _: "true", raising=False)
    passage = prose(5, 24).split()
    texts = [" ".join(passage + prose(seed, 10).split()) for seed in range(10, 310)]
    texts.append(f"{texts[7]} more")
    result = dedup_lines(make_documents_df(spark, enumerate(texts))).filter("text = ''")
    assert_rows(result.select("doc_id"), [(300,)])
    assert sum(pair_counts) < 5 * len(texts)


def test_finds_all_duplicates_with_hot_shingles_and_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PROBED_SHARE", 1.0)
    rng = random.Random(3)
    passage = prose(6, 12).split()
    vocabulary = prose(7, 25).split()
    # Synthetic lines around a shared passage. The vocabulary is small, so some match by chance.
    texts = ["ho hum " * repeats + rng.choice(vocabulary) for repeats in range(1, 40)]
    for _ in range(200):
        filler = rng.choices(vocabulary + passage[:3], k=rng.randint(3, 8))
        pos = rng.randint(0, 8)
        texts.append(
            " ".join(filler[:pos] + passage[rng.randint(0, 1) :] + filler[pos:])
        )
    rows = list(enumerate(texts))
    expected = list(expected_rows(rows))
    assert 50 < sum(len(row[3]) for row in expected) < 200
    assert_rows(dedup_lines(make_documents_df(spark, rows), slice_lines=8), expected)


def test_shingles_count_as_shared_only_between_similar_lengths(spark, monkeypatch):
    original_shared_shingles = line_dedup._shared_shingles
    line_counts = []

    def spy_shared_shingles(*args):
        shared = original_shared_shingles(*args)
        line_counts.append(shared.groupBy("id").count().filter("count > 10").count())
        return shared

    monkeypatch.setattr(line_dedup, "_shared_shingles", spy_shared_shingles)
    # Each line is a prefix of the next, but only the last two are close enough in length.
    words = prose(8, 400).split()
    texts = [
        " ".join(words[:length]) for length in (20, 30, 45, 70, 110, 180, 320, 400)
    ]
    result = dedup_lines(make_documents_df(spark, enumerate(texts))).filter("text = ''")
    assert_rows(result.select("doc_id"), [(7,)])
    assert line_counts == [2]


def test_finds_all_duplicates_when_frequent_shingles_exceed_hot_rank_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_PROBED_SHARE", 1.0)
    monkeypatch.setattr(line_dedup, "_HOT_RANKS", 3)
    texts = [f"{prose(seed, 12)} end{i}" for seed in (9, 10) for i in range(60)]
    result = dedup_lines(make_documents_df(spark, enumerate(texts))).filter(
        "text != ''"
    )
    assert_rows(result.select("doc_id"), [(0,), (60,)])


@pytest.mark.usefixtures("large_data_plans")
def test_document_with_many_lines_and_few_near_duplicates(spark):
    # Synthetic lines: non-matching pairs that share a passage, duplicates, and lines with no words.
    lines = [f"{prose(i // 2, 10)} {prose(100 + i, 10)}" for i in range(60)]
    lines += ["---", "--------- late start", "ΟΔΟΣ"] * 50 + [f"{lines[5]} more"]
    rows = [(1, "\n".join(lines)), (2, "\n".join(reversed(lines)))]
    assert_rows(dedup_lines(make_documents_df(spark, rows)), expected_rows(rows))


def test_query_on_sample_data(spark, small_sample_dir):
    rows = sorted((doc["doc_id"], doc["text"]) for doc in read_rows(small_sample_dir))
    result = deduplicated_lines(spark, small_sample_dir)
    assert_rows(result, expected_rows(rows))
    assert not uses_python_udf(result)


def test_empty_table(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
