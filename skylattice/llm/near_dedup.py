"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from skylattice.llm.columns import ascii_lower, let, text_or_empty, words
from skylattice.llm.documents import document_key, exclude_documents
from skylattice.llm.hot_keys import GroupTable
from skylattice.llm.pivot_search import find_near_duplicate_edges
from skylattice.llm.simhash import min_value_per_group, simhash
from skylattice.operators.graph.components import find_component_leaders
from skylattice.plans.lineage import materialize_as_parquet, materialize


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept`` and the ``document`` key per document.

    The fingerprint covers all shingles of ``shingle_words`` words, including repeats, after ASCII
    lowercasing. A shorter text forms a single shingle. Null or blank text has fingerprint 0, which
    is matched like any other. Documents are grouped into connected components, with an edge between
    fingerprints that differ in at most ``max_distance`` bits.

    The document with the smallest id (nulls last) is kept and provides the component id. Rows with
    the same id and text count as one document; different texts with the same id count separately.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")
    keyed_docs = docs.select(document_key(docs).alias("document"), "text")
    hashes = _shingle_hashes(words(ascii_lower(text_or_empty())), shingle_words)
    fingerprints = materialize_as_parquet(simhash(keyed_docs, ["document"], hashes))
    sort_key = struct(isnull("document.doc_id").alias("no_id"), "document")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        ),
        as_parquet=True,
    )
    components = find_component_leaders(
        find_near_duplicate_edges(distinct.frame, distinct.rows, max_distance)
    )
    candidates = distinct.frame.selectExpr("fingerprint AS id", "first AS value")
    component_min_keys = min_value_per_group(candidates, components)
    canonical_docs = distinct.frame.join(
        component_min_keys, expr("fingerprint = id"), "left"
    ).selectExpr("fingerprint", "copies", "coalesce(least, first).document AS keeper")
    assignments = GroupTable(canonical_docs, ["fingerprint"], "copies").join(
        fingerprints, col("document")
    )
    return assignments.selectExpr(
        "document.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "document = keeper AS kept",
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows of the document that ``find_near_duplicates`` keeps in each component."""
    return exclude_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("NOT kept")
    )


def _shingle_hashes(word_array: Column, shingle_words: int) -> Column:
    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(" ", *(get(tokens, start + i) for i in range(shingle_words)))
            )

        starts = sequence(lit(0), greatest(size(tokens) - shingle_words, lit(0)))
        hashes = transform(starts, hash_shingle_at)
        return when(size(tokens) > 0, hashes).otherwise(array())

    return let(word_array, hash_shingles)
