"""Results that must not depend on size, layout or the order of deliveries. All rows are made up."""

import datetime as dt
import os
from collections import Counter

from fiscalis.operators import  selection
from fiscalis.plans import ingest, streams

from conftest import data_root


def test_union_keeps_rows_without_a_whole_key(spark):
    shape = "fiscal_year int, entity_code string, budget_id string, measure string, amount double"
    one = spark.createDataFrame([(None, "e", "b", "m", 1.0), (2020, "e", "b", "m", 2.0)], shape)
    two = spark.createDataFrame([(2020, "e", "b", "m", 3.0)], shape)
    assert Counter(r.amount for r in selection.union_ledgers([one, two], replace=True).collect()) == Counter([1.0, 3.0])


def test_a_stream_resumes_from_its_output(spark, sf0001, scratch):
    first = streams.stream_ledger_ingest(spark, sf0001, out_path=f"{scratch}/out").count()
    assert streams.stream_ledger_ingest(spark, sf0001, out_path=f"{scratch}/out").count() == first > 0


def test_ingested_extracts_serve_the_analyses(spark, sf001):
    # Extracts hold few entities with both savings and revenue; the largest tables have some.
    assert ingest.extract_benchmarks(spark, os.path.join(data_root(), "sf0.1")).count() > 0
    combined = ingest.combined_ledger(spark, sf001)
    assert dict(combined.dtypes)["row_id"] == "bigint"
