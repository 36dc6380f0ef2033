"""Pages reduced in the scan give what the assembled records give."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tablero.functions import month_key, order_key
from tablero.operators.resample import last_non_null
from tablero.sources.pages import assemble_pages, monthly_page_values, typed_records


@pytest.mark.parametrize("seed", range(3))
def test_equals_the_assembled_records_by_month(spark, seed):
    rng = random.Random(seed)

    def record():
        day = rng.choice([f"2020-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}", "2020-02-30", ""])
        return {"fecha": day, "valor": rng.choice([None, "x", str(rng.random()), rng.randint(0, 9)])}

    rows = []
    for series in range(60):
        for offset in range(0, 60, 10):
            for attempt in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                size = rng.choice([10, 10, 10, 10, 10, 13, 17, 4, 0])  # full, too long, short and empty pages
                body = json.dumps({"results": [{"detalle": [record() for _ in range(size)]}]})
                rows += [("kx-1", series, offset, rng.choice([200, 200, 200, 200, 503, None]), attempt, rng.choice([body] * 9 + ["{", None]))]
    pages = spark.createDataFrame(rows, "panel_id string, series_id int, offset long, status int, fetched_at int, body string")
    pages = pages.withColumn("fetched_at", F.timestamp_seconds("fetched_at"))
    pages = pages.union(pages.limit(50))
    records = typed_records(assemble_pages(pages, page_size=10, max_records=50)).where("fecha is not null")
    expected = records.groupBy("panel_id", "series_id", month_key("fecha").alias("month")).agg(
        last_non_null("value", order_key("fecha", "ord")).alias("value")
    )
    got = monthly_page_values(pages, page_size=10, max_records=50)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
