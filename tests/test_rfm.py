import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tillroll.operators import rfm
from tillroll.operators.quantiles import box_stats, exact_quantiles

SCHEMA = "customer_id long, recency long, frequency long, monetary decimal(18,2)"


def test_values_one_to_seven(spark):
    rows = [(i, 10 - i, i, Decimal(i * 10)) for i in range(1, 8)]
    got = rfm.rfm_scores(spark.createDataFrame(rows, SCHEMA)).orderBy("customer_id").collect()
    assert [r["F"] for r in got] == [1, 1, 2, 3, 4, 5, 5]
    assert [r["M"] for r in got] == [1, 1, 2, 3, 4, 5, 5]


def test_recency_ties_go_to_the_more_frequent(spark):
    rows = [(1, 3, 5, Decimal("1")), (2, 3, 9, Decimal("2")), (3, 1, 1, Decimal("3")),
            (4, 8, 2, Decimal("4")), (5, 9, 3, Decimal("5")), (6, 10, 4, Decimal("6"))]
    got = {r["customer_id"]: r["R"] for r in rfm.rfm_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Sorted: 3 (rec 1), 2 (rec 3, freq 9), 1 (rec 3, freq 5), 4, 5, 6.
    assert got[3] == 5 and got[2] == 5 and got[1] == 4 and got[6] == 1


def test_repeated_edge_fails(spark):
    rows = [(i, i, 4, Decimal(i)) for i in range(1, 20)]
    with pytest.raises(Exception, match="repeated quantile edge"):
        rfm.rfm_scores(spark.createDataFrame(rows, SCHEMA)).collect()


def test_single_customer_fails_and_empty_is_empty(spark):
    with pytest.raises(Exception):
        rfm.rfm_scores(spark.createDataFrame([(1, 1, 1, Decimal(1))], SCHEMA)).collect()
    assert rfm.rfm_scores(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_match_pandas_qcut(spark):
    rng = random.Random(11)
    for n in (7, 23, 150):
        rows = [(i, rng.randint(0, 30), rng.randint(1, 40), Decimal(rng.randint(100, 99999)) / 100)
                for i in range(n)]
        pdf = pd.DataFrame(rows, columns=["customer_id", "recency", "frequency", "monetary"])
        pdf = pdf.sort_values(["recency", "frequency", "customer_id"], ascending=[True, False, True])
        try:
            expected_r = pd.qcut(pdf["recency"].rank(method="first"), 5, labels=[5, 4, 3, 2, 1]).astype(int)
            expected_f = pd.qcut(pdf["frequency"], 5, labels=[1, 2, 3, 4, 5]).astype(int)
            expected_m = pd.qcut(pdf["monetary"].astype(float), 5, labels=[1, 2, 3, 4, 5]).astype(int)
        except ValueError:
            with pytest.raises(Exception):
                rfm.rfm_scores(spark.createDataFrame(rows, SCHEMA)).collect()
            continue
        want = {c: (r, f, m) for c, r, f, m in zip(pdf["customer_id"], expected_r, expected_f, expected_m)}
        got = {x["customer_id"]: (x["R"], x["F"], x["M"])
               for x in rfm.rfm_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == want


def test_segment_grid_covers_all_pairs(spark):
    rows = [(i, r, f, 0, 0, 0, 0) for i, (r, f) in enumerate((r, f) for r in range(1, 6) for f in range(1, 6))]
    df = spark.createDataFrame(rows, "customer_id long, R int, F int, recency long, frequency long, monetary long, M int")
    got = {(x["R"], x["F"]): x["segment"] for x in rfm.rfm_segments(df).collect()}
    assert got[(5, 1)] == "new_customers" and got[(5, 5)] == "champions"
    assert got[(2, 5)] == "cant_loose" and got[(1, 3)] == "at_Risk" and got[(3, 3)] == "need_attention"
    assert got[(4, 1)] == "promising" and got[(3, 2)] == "about_to_sleep" and got[(4, 4)] == "loyal_customers"
    assert got[(4, 2)] == "potential_loyalists" and got[(2, 2)] == "hibernating"
    assert len(got) == 25 and all("1" not in v and "2" not in v for v in got.values())


def test_rfm_metrics_line_and_order_grain(spark):
    import datetime as dt

    rows = [(1, 5, True, Decimal("2.0000"), 1, 1, 1, 1, dt.datetime(2022, 4, 29, 10)),
            (1, 5, True, Decimal("3.0000"), 2, 1, 1, 1, dt.datetime(2022, 4, 29, 10)),
            (1, 5, True, Decimal("5.0000"), 3, 1, 1, 1, dt.datetime(2022, 4, 29, 10))]
    lines = spark.createDataFrame(rows, "id long, customer_id long, is_promo boolean, price decimal(18,4), product_id long, quantity long, staff_id long, store_id long, time timestamp_ntz")
    line_grain = rfm.rfm_metrics(lines, "2022-05-01").first()
    assert (line_grain["recency"], line_grain["frequency"], str(line_grain["monetary"])) == (1, 3, "30.00")
    order_grain = rfm.rfm_metrics(lines, "2022-05-01", grain="order").first()
    assert (order_grain["frequency"], str(order_grain["monetary"])) == (1, "10.00")


def test_exact_quantiles_and_box_stats_match_numpy(spark):
    rng = random.Random(5)
    values = [rng.choice([1, 2, 2, 3, 50]) * 1.0 for _ in range(301)] + [None, None]
    df = spark.createDataFrame([("g", v) for v in values] + [("h", 4.0)], "g string, v double")
    q = {r["g"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["a", "b", "c"], ["g"]).collect()}
    arr = np.array([v for v in values if v is not None])
    assert q["g"]["n"] == len(arr)
    assert q["g"]["a"] == pytest.approx(np.quantile(arr, 0.25))
    assert q["g"]["c"] == pytest.approx(np.quantile(arr, 0.75))
    assert q["h"]["b"] == 4.0
    b = {r["g"]: r for r in box_stats(df, "v", ["g"]).collect()}["g"]
    q1, q3 = np.quantile(arr, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert b["lower_whisker"] == arr[arr >= lo].min() and b["upper_whisker"] == arr[arr <= hi].max()
    assert b["outliers"] == int(((arr < b["lower_whisker"]) | (arr > b["upper_whisker"])).sum())


def test_quantile_bins_match_pandas(spark):
    from tillroll.operators.quantiles import quantile_bins

    rng = random.Random(21)
    for n, q in ((40, 4), (300, 5), (1000, 10)):
        values = [rng.choice([rng.randint(1, 60), 7]) for _ in range(n)]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long")
        try:
            want = pd.qcut(pd.Series(values, dtype=float), q, labels=list(range(1, q + 1))).astype(int).tolist()
        except ValueError:
            with pytest.raises(Exception):
                quantile_bins(df, "v", q).collect()
            continue
        got = {r["k"]: r["bin"] for r in quantile_bins(df, "v", q).collect()}
        assert [got[i] for i in range(n)] == want
