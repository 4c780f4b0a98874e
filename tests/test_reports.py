"""Reports without plain reference SQL, checked against brute-force Python over the odd tables."""

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from cellarflow.plans import census_reports, entities, source_reports
from cellarflow.sources.tables import CENSUS_RAW, SALES_SOURCE, read_table


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), SALES_SOURCE)


@pytest.fixture(scope="module")
def sales_pd(sales):
    return sales.toPandas()


def test_store_entity_resolution(sales, sales_pd):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = sales_pd[sales_pd.store_number.notna()]
    groups = defaultdict(set)
    for r in rows.itertuples():
        find(r.store_number)
        if r.store_name is not None:
            groups[("n", r.store_name)].add(r.store_number)
        if r.address is not None and r.city is not None:
            groups[("a", r.address, r.city)].add(r.store_number)
    for members in groups.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for s in parent:
        comps[find(s)].append(s)
    expected = {s: (min(c), len(c)) for c in comps.values() for s in c}
    got = {r["store_number"]: (r["entity_id"], r["entity_size"]) for r in entities.store_entity_resolution(sales).collect()}
    assert got == expected


def test_price_outliers_use_exact_median(sales, sales_pd):
    df = sales_pd[
        sales_pd.date.notna() & sales_pd.category.notna() & (sales_pd.sale_dollars > 0) & (sales_pd.volume_sold_liters > 0)
    ].copy()
    df["year"] = pd.to_datetime(df.date).dt.year
    df["price"] = df.sale_dollars / df.volume_sold_liters
    df["median"] = df.groupby(["category", "year"]).price.transform("median")
    far = df[(df.price > 3 * df["median"]) | (df.price < df["median"] / 3)]
    expected = sorted(zip(far.invoice_and_item_number, far.year, far.price.round(9)))
    got = source_reports.price_outlier_lines(sales).collect()
    assert sorted((r[0], r[1], round(r[3], 9)) for r in got) == expected
    medians = {(r["category"], r["year"]): r["median_price"] for r in got}
    for (cat, year), m in medians.items():
        assert m == pytest.approx(df[(df.category == cat) & (df.year == year)].price.median())


def test_approx_distinct_items_within_bounds(sales, sales_pd):
    df = sales_pd[sales_pd.date.notna() & sales_pd.item_number.notna()].copy()
    df["year"] = pd.to_datetime(df.date).dt.year
    exact = df.groupby(["year", "county"], dropna=False).item_number.nunique()
    got = {(r["year"], r["county"]): r["approx_items"] for r in source_reports.approx_distinct_items_by_county(sales).collect()}
    assert len(got) == len(exact)
    for (year, county), n in exact.items():
        key = (year, None if isinstance(county, float) and math.isnan(county) else county)
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(sales, sales_pd):
    df = sales_pd[
        sales_pd.date.notna() & sales_pd.category.notna() & (sales_pd.sale_dollars > 0) & (sales_pd.volume_sold_liters > 0)
    ].copy()
    df["year"] = pd.to_datetime(df.date).dt.year
    df["price"] = df.sale_dollars / df.volume_sold_liters
    groups = {k: g.price.to_numpy() for k, g in df.groupby(["category", "year"])}
    for r in source_reports.approx_price_quantiles(sales).collect():
        prices = groups[(r["category"], r["year"])]
        assert r["rows"] == len(prices)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert (prices < v).mean() <= q + 0.01
            assert (prices <= v).mean() >= q - 0.01


def test_category_backfill(sales, sales_pd):
    named = sales_pd[sales_pd.category.notna() & sales_pd.category_name.notna()]
    counts = named.groupby(["category", "category_name"]).size().reset_index(name="n")
    best = {}
    for r in counts.sort_values(["category", "n", "category_name"], ascending=[True, False, True]).itertuples():
        best.setdefault(r.category, r.category_name)
    missing = sales_pd[sales_pd.category_name.isna() & sales_pd.category.notna()]
    expected = sorted((r.invoice_and_item_number, r.category, best.get(r.category)) for r in missing.itertuples())
    got = sorted(tuple(r) for r in source_reports.category_name_backfill(sales).collect())
    assert got == expected


def test_census_gap_interpolation(spark, data_root):
    from cellarflow.jobs.silver import checked_clean_census

    census = checked_clean_census(read_table(spark, os.path.join(data_root, "sf0.001"), CENSUS_RAW))
    pdf = census.toPandas()
    known = {}
    for (county, year), g in pdf[pdf.county.notna()].groupby(["county", "year"]):
        values = set(g.population.dropna())
        if len(values) == 1:
            known.setdefault(county, {})[year] = int(values.pop())
    expected = {}
    for county, by_year in known.items():
        years = sorted(by_year)
        for y in range(years[0], years[-1] + 1):
            if y in by_year:
                expected[(county, y)] = (by_year[y], False)
            else:
                y0 = max(k for k in years if k < y)
                y1 = min(k for k in years if k > y)
                v = by_year[y0] + (by_year[y1] - by_year[y0]) * (y - y0) / (y1 - y0)
                expected[(county, y)] = (int(math.floor(abs(v) + 0.5)) * (1 if v >= 0 else -1), True)
    got = {(r["county"], r["year"]): (r["population"], r["interpolated"]) for r in census_reports.census_gap_interpolation(census).collect()}
    assert got == expected


@pytest.mark.parametrize("buckets", [1, 3, 200])
def test_exact_group_median_any_bucket_count(spark, buckets):
    import random

    rng = random.Random(5)
    rows = [("a", float(rng.randint(0, 50))) for _ in range(1001)] + [("b", float(rng.random())) for _ in range(500)]
    rows += [("c", 7.0)] * 4 + [("d", 1.0), ("d", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in source_reports.exact_group_median(df, ["k"], "v", buckets).collect()}
    expected = pd.DataFrame(rows, columns=["k", "v"]).groupby("k").v.median().to_dict()
    assert got == pytest.approx(expected)
