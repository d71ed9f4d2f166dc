"""Results on a heavily skewed delivery equal a brute-force computation.

The delivery is generated for the test: one company holds a third of all rows and one
complaint ID repeats on a fifth of them.
"""

import pandas as pd
from pyspark.sql import functions as F

from complaintlens.operators import analysis, marts, quality, warehouse
from complaintlens.sources.tables import PREPARED_COLUMNS

ROWS = 30000


def skewed_delivery(spark):
    i = F.col("id")
    day = F.date_add(F.lit("2023-01-01").cast("date"), (i % 1095).cast("int"))
    values = {c: F.lit("x") for c in PREPARED_COLUMNS}
    values.update(
        date_received=F.date_format(day, "yyyy-MM-dd"),
        product=F.when(i % 2 == 0, F.lit("Card")).otherwise(F.concat(F.lit("P"), (i % 7).cast("string"))),
        issue=F.concat(F.lit("I"), (i % 11).cast("string")),
        company=F.when(i % 3 == 0, F.lit("Hot Co")).otherwise(F.concat(F.lit("Co "), (i % 400).cast("string"))),
        state=F.concat(F.lit("S"), (i % 9).cast("string")),
        complaint_id=F.when(i % 5 == 0, F.lit("42")).otherwise(i.cast("string")),
        timely_response=F.when(i % 13 == 0, F.lit("No")).otherwise(F.lit("Yes")),
        company_response_to_consumer=F.lit("Closed"),
    )
    return spark.range(ROWS).select(*[values[c].alias(c) for c in PREPARED_COLUMNS]).repartition(8)


def test_company_concentration_and_ids_under_skew(spark):
    delivered = skewed_delivery(spark)
    fact = warehouse.build_star(warehouse.minimize_privacy(delivered))["fct_complaints"]
    pdf = fact.select("received_year", "company_name", "product", "complaint_id", "is_timely_response",
                      "has_timely_response_status").toPandas()
    assert len(pdf) == ROWS

    got = {(r.received_year, r.company_name, r.product): (r.complaint_volume, r.complaint_share_of_year)
           for r in marts.mart_company_concentration(fact).collect()}
    counts = pdf.groupby(["received_year", "company_name", "product"]).size()
    year_totals = pdf.groupby("received_year").size()
    want = {k: (int(v), v / year_totals[k[0]]) for k, v in counts.items()}
    assert set(got) == set(want)
    for key, (volume, share) in want.items():
        assert got[key][0] == volume and abs(got[key][1] - share) < 1e-12

    ids = {r.received_year: (r.complaint_volume, r.distinct_complaint_ids)
           for r in analysis.annual_id_reconciliation(fact).collect()}
    by_year = pdf.groupby("received_year").agg(n=("complaint_id", "size"), d=("complaint_id", "nunique"))
    assert ids == {int(y): (int(r.n), int(r.d)) for y, r in by_year.iterrows()}

    dupes = {r.complaint_id: r.row_count for r in quality.check_duplicate_complaint_ids(fact).collect()}
    per_id = pdf.groupby("complaint_id").size()
    assert dupes == {int(k): int(v) for k, v in per_id[per_id > 1].items()}
    assert dupes[42] == ROWS // 5 + 1


def test_company_ranks_under_skew(spark):
    delivered = skewed_delivery(spark)
    fact = warehouse.build_star(warehouse.minimize_privacy(delivered))["fct_complaints"]
    rows = analysis.company_concentration(fact, min_volume=100).collect()
    pdf = pd.DataFrame([r.asDict() for r in rows])
    top = pdf[pdf.company_volume_rank_in_year == 1]
    assert set(top.company_name) == {"Hot Co"}
    sums = pdf.groupby("received_year").complaint_share_of_year.sum()
    assert all(abs(s - 1.0) < 1e-9 for s in sums)
