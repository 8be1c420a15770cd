"""Test joining sparse findings back to their documents without shuffling the unmatched documents."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from keyloom.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_findings,
    anti_join_findings,
)
from tests.comparing import as_multiset
from tests.llm.texts import edge_case_rows


def test_anti_join_drops_only_rows_matching_both_id_and_text(documents, as_if_large):
    matched = [(1, "leak"), (None, "other leak"), (2, None)]
    unmatched = [
        (3, "leak"),
        (3, "leak"),
        (None, "leak"),
        (1, "clean"),
        (4, None),
        *edge_case_rows(),
    ]
    findings = select_keyed_texts(documents(matched)).select(*DOCUMENT_KEY)
    assert as_multiset(
        anti_join_findings(documents([*unmatched, *matched, *matched]), findings)
    ) == as_multiset(documents(unmatched))
    assert as_multiset(
        anti_join_findings(documents(unmatched), findings.filter("false"))
    ) == as_multiset(documents(unmatched))
    assert anti_join_findings(documents([]), findings).isEmpty()


def test_anti_join_preserves_partitioning_of_unmatched_documents(spark, as_if_large):
    docs = spark.range(0, 4000, 1, 5).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text", "id DIV 800 AS origin"
    )
    findings = select_keyed_texts(docs).filter("doc_id % 100 = 0").select(*DOCUMENT_KEY)
    unmatched = anti_join_findings(docs, findings).select(
        "origin", spark_partition_id()
    )
    assert as_multiset(unmatched) == {(origin, origin): 792 for origin in range(5)}


def test_left_join_shuffles_only_matched_documents(spark, as_if_large):
    docs = spark.range(0, 4000, 1, 5).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text", "id DIV 800 AS origin"
    )
    findings = (
        select_keyed_texts(docs)
        .filter("doc_id % 100 = 0")
        .selectExpr(*DOCUMENT_KEY, "-doc_id AS finding")
    )
    rows = (
        join_findings(docs, findings)
        .withColumn("partition", spark_partition_id())
        .collect()
    )
    assert len(rows) == 4000
    assert {row.doc_id: row.finding for row in rows} == {
        key: None if key % 100 else -key for key in range(4000)
    }
    partition_counts = Counter(
        (row.doc.origin, row.partition) for row in rows if row.finding is None
    )
    assert list(partition_counts.values()) == [792] * 5
