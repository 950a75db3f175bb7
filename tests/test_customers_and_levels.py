"""Double registrations, frequent baskets, sales levels, expected orders, buyer summaries and month closing."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tests.rows import customer, customers_df, line, lines_df, product, products_df, rows
from tests.test_baskets_and_forecast import SALES, sold
from tillroll.operators import baskets, buyers, cleaning, journeys, levels, loyalty, registrations
from tillroll.plans import books
from tillroll.sources.raw import split_by_export


def test_double_registrations_are_found_in_spite_of_one_difference(spark):
    # People made up for the test; every tenth registers again with other contact data and one difference.
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
    people, twins = [], set()
    for i in range(400):
        born = [rng.randint(1, 12), rng.randint(1, 28), rng.randint(1950, 2003)]
        person = dict(store=rng.randint(1, 30), name=name(), gender=rng.choice("FM"))
        contact = lambda j: dict(email=f"{j}@example.com", card=f"L-{j}", since=f"1/{j % 28 + 1}/2019")
        date = lambda parts: "/".join(map(str, parts))
        people.append(customer(i, birth=date(born), **person, **contact(i)))
        if i % 10 == 0:
            kind = i // 10 % 4
            if kind == 1:
                person["name"] = person["name"][0] + person["name"][2:]
            if kind == 2:
                born[2] += 1
            if kind == 3:
                person["store"] = 99
            people.append(customer(1000 + i, birth=date(born), **person, **contact(1000 + i)))
            twins.add((i, 1000 + i))
    # Rows without values match nobody, and a repeated row is one registration.
    people += [customer(c, None, None, None, None, None, None, None) for c in (2001, 2002)] + people[:3]
    found = registrations.linked_customers(customers_df(spark, people)).collect()
    assert {tuple(r)[:2] for r in found} == twins and len(found) == len(twins)
    assert all(0.5 <= r["probability"] <= 1 for r in found)
    assert registrations.linked_customers(customers_df(spark, [])).count() == 0
    assert registrations.linked_customers(customers_df(spark, people[1:2])).count() == 0


def test_frequent_baskets_equal_counting_every_set(spark):
    rng = random.Random(3)
    orders = [sorted(rng.sample(range(1, 9), rng.randint(1, 6))) for _ in range(60)]
    lines = [sold(i, p) for i, products in enumerate(orders) for p in products + products[:1]]
    counted = Counter(s for products in orders for k in range(3, 7) for s in combinations(products, k))
    for least, bound in ((0.0001, 2), (0.1, 6)):
        found = baskets.frequent_baskets(spark.createDataFrame(lines, SALES), least).collect()
        assert {tuple(r["products"]): r["orders"] for r in found} == {s: n for s, n in counted.items() if n >= bound}
        assert all(r["support"] == r["orders"] / 60 for r in found)


def test_small_orders_count_but_grow_no_sets(spark, monkeypatch):
    grown = []

    class Watched(baskets.FPGrowth):
        def fit(self, orders):
            grown.extend(len(r["products"]) for r in orders.collect())
            return super().fit(orders)

    monkeypatch.setattr(baskets, "FPGrowth", Watched)
    orders = [[1, 2, 3]] * 3 + [[4, 5, 6]] * 2 + [[7]] * 20 + [[1, 2]] * 5
    lines = spark.createDataFrame([sold(i, p) for i, products in enumerate(orders) for p in products], SALES)
    found = baskets.frequent_baskets(lines, 0.1).collect()
    assert [(r["products"], r["orders"], r["support"]) for r in found] == [([1, 2, 3], 3, 0.1)]
    assert grown == [3] * 5


def test_purchase_sequences_count_first_purchases(spark):
    catalogue = cleaning.clean_product(products_df(spark, [product(p, category=c) for p, c in ((1, "Tea"), (2, "Tea"), (3, "Cake"), (4, "Mugs"))]))
    day = lambda d: dt.datetime(2022, 1, d)
    bought = {
        1: [(1, 1), (3, 2), (2, 3), (4, 4)],  # tea, cake, mugs; more tea does not count
        2: [(2, 1), (3, 5), (3, 6)],  # tea, cake
        3: [(3, 1), (1, 1), (4, 2)],  # cake and tea at once, then mugs
        4: [(3, 1), (99, 2)],  # cake, and something not in the catalogue
        5: [(99, 1)],
    }
    lines = [sold(i, p, day=day(d), customer=c) for c, items in bought.items() for i, (p, d) in enumerate(items)]
    found = sorted(rows(journeys.purchase_sequences(spark.createDataFrame(lines, SALES), catalogue)))
    assert found == [
        ("Cake", 1, 4, 1.0, 1.0), ("Cake > Mugs", 2, 2, 0.5, 0.5), ("Mugs", 1, 2, 0.5, 0.5), ("Tea", 1, 3, 0.75, 0.75),
        ("Tea > Cake", 2, 2, 0.5, 2 / 3), ("Tea > Mugs", 2, 2, 0.5, 2 / 3),
    ]


def test_exports_are_read_one_by_one(spark, capsys):
    raw = lines_df(spark, [line(tid=i, file=f"sales/{2020 + i % 3}.csv") for i in range(9)])
    names, lines_of = split_by_export(raw)
    assert names == ["sales/2020.csv", "sales/2021.csv", "sales/2022.csv"]
    assert rows(lines_of(names[1])) == rows(raw.where("export_file = 'sales/2021.csv'"))
    lines_of(names[1]).explain("formatted")
    assert "PartitionFilters: [(export_file" in capsys.readouterr().out


def _cheapest(revenue, shortest):
    """The cheapest of all cuts, by trying each."""
    n = len(revenue)
    price = np.mean(np.diff(revenue) ** 2) * np.log(n)
    best = None
    for count in range(n // shortest):
        for inner in combinations(range(shortest, n - shortest + 1), count):
            edges = [0, *inner, n]
            runs = list(zip(edges, edges[1:]))
            if all(b - a >= shortest for a, b in runs):
                cost = sum(((revenue[a:b] - revenue[a:b].mean()) ** 2).sum() for a, b in runs) + price * count
                best = min(best or (cost + 1, []), (cost, edges[:-1]))
    return best[1]


@pytest.mark.parametrize("seed", range(6))
def test_levels_are_the_cheapest_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    revenue = np.concatenate([rng.normal(mean, 1, rng.integers(3, 10)) for mean in (5, 12, 6, 6)])
    assert levels.cut_levels(revenue, 3) == _cheapest(revenue, 3)


def test_levels_cover_every_day_of_a_store(spark):
    first = dt.datetime(2022, 1, 1, 9)
    day = lambda i: first + dt.timedelta(i)
    lines = [sold(i, 1, price="10.00" if i < 20 else "90.00", day=day(i)) for i in range(40) if i != 5]
    lines += [sold(99, 1, 2, "7.00", store=2, day=day(30)), sold(98, 1, store=3, day=day(39))]
    found = rows(levels.sales_level_shifts(spark.createDataFrame(lines, SALES)))
    date = lambda i: day(i).date()
    assert found == [(1, date(0), date(19), 9.5), (1, date(20), date(39), 90.0), (2, date(30), date(39), 1.4), (3, date(39), date(39), 1.0)]


def test_expected_orders_follow_past_orders(spark):
    last = dt.datetime(2022, 4, 30, 12)
    ago = lambda days: last - dt.timedelta(days)
    # Customer 1 comes every 5 days, 2 every 45, and 3 came once, yesterday. An order of two lines counts once.
    lines = [sold(i, p, day=ago(i * 5), customer=1) for i in range(80) for p in (1, 2)]
    lines += [sold(100 + i, 1, day=ago(i * 45), customer=2) for i in range(9)] + [sold(200, 1, day=ago(1), customer=3)]
    found = {r["customer_id"]: r for r in loyalty.expected_purchases(spark.createDataFrame(lines, SALES)).collect()}
    assert {c: r["actual"] for c, r in found.items()} == {1: 18, 2: 2, 3: 1}
    assert found[1]["expected"] == pytest.approx(18, rel=0.1) and found[2]["expected"] == pytest.approx(2, abs=1)
    assert found[2]["expected"] < found[3]["expected"] < found[1]["expected"]
    assert found[3]["backtest"] is None and found[1]["backtest"] == pytest.approx(18, rel=0.1)


def test_buyer_summaries_stay_close_beyond_their_size(spark):
    # Customers 0 to 59,999 buy at store 1, half of them in two months; 40,000 to 79,999 at store 2.
    ids = spark.range(80_000).withColumnRenamed("id", "customer_id")
    at = lambda df, store, month: df.selectExpr("customer_id", f"{store}L AS store_id", f"TIMESTAMP_NTZ'2022-0{month}-05' AS time")
    sales = at(ids.where("customer_id < 60000"), 1, 1).union(at(ids.where("customer_id < 30000"), 1, 2)).union(at(ids.where("customer_id >= 40000"), 2, 3))
    (found,) = buyers.shared_buyers(buyers.monthly_buyers(sales)).collect()
    assert tuple(found)[:3] == (dt.date(2022, 1, 1), 1, 2)
    assert abs(found["buyers_either"] - 80_000) < 4_000 and abs(found["buyers_both"] - 20_000) < 4_000


def test_closed_months_keep_their_figures(spark, tmp_path):
    utc = lambda *parts: dt.datetime(*parts, tzinfo=dt.timezone.utc)
    schema = "store_id long, quantity long, price decimal(18,4), time timestamp_ntz, exported_at timestamp"
    line = lambda sale, export, price="1.005": (1, 1, Decimal(price), dt.datetime(2022, *sale), utc(2022, *export))
    intime = [line((1, 31, 20), (2, 1, 23, 59)), line((1, 5), (1, 6))]
    late = [line((1, 31, 20), (2, 2)), line((1, 9), (4, 1, 12), "2.00"), line((2, 3), (2, 4))]
    january, february, march = (dt.date(2022, m, 1) for m in (1, 2, 3))
    table = str(tmp_path / "books")
    books.close_month(spark, table, books.booked_lines(spark.createDataFrame(intime, schema)), january)
    kept = [(january, january, 1, 2, 2, Decimal("2.01"))]
    assert rows(books.read_books(spark, table)) == kept
    everything = books.booked_lines(spark.createDataFrame(intime + late, schema))
    for month in (january, february, march):
        books.close_month(spark, table, everything, month)
    assert rows(books.read_books(spark, table)) == kept + [
        (february, january, 1, 1, 1, Decimal("1.01")), (february, february, 1, 1, 1, Decimal("1.01")),
        (march, january, 1, 1, 1, Decimal("2.00")),
    ]
