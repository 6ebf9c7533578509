from pyspark.sql.functions import xxhash64

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents
from tests.support import physical_plan, rows
from tradeflow.llm.corpus import bounded_sample, fetch_documents, row_key
from tradeflow.session import settings
from tradeflow.sources.workspace import materialize


def test_fetch_documents_shuffles_each_join_side_once(spark):
    docs = materialize(documents(spark, EDGE_CASE_DOCUMENTS))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fetched = fetch_documents(
            docs, materialize(docs.select(row_key())), row_key()
        ).select("document.*")
        assert physical_plan(fetched).count("Exchange") == 2
        assert rows(fetched) == rows(docs)


def test_bounded_sample_returns_rows_with_smallest_hashes(spark):
    numbers = spark.range(50_000)
    assert rows(bounded_sample(numbers, "id", 40)) == rows(
        numbers.orderBy(xxhash64("id")).limit(40)
    )
    assert bounded_sample(spark.range(30), "id", 40).count() == 30
