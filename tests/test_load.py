"""CSV extract reading, the full-refresh load and the stored warehouse.

All CSV files here are written by the tests; their rows are made up.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from salesmart.plans import workflows as P
from salesmart.sources.csv_extracts import ExtractError, read_orders_csv, read_products_csv
from salesmart.sources.warehouse import EmptyWarehouse, Warehouse

ORDERS = """OrderID,ProductID,CustomerID,OrderDate,Quantity,Price
2201,P10,B1,2023-02-01,4,3.25
2202,P20,B2,2023-02-01,1,80.00
2203,P30,B3,2023-02-03,2,12.10
2204,P10,B1,2023-02-10,10,3.00
2205,P40,B4,2023-03-02,1,7.77
2206,P20,B5,2023-03-02,1,75.00
2207,P30,B2,2023-03-09,3,12.10
"""
ORDERS_REORDERED = """Price,Quantity,OrderDate,CustomerID,ProductID,OrderID,Note
15.50,1,2024-02-01T23:30:00-05:00,C106,007,1008,extra column
NA,2.0,2024-02-02,C107,P20,1009,
"""
PRODUCTS = '''ProductID,ProductName,Category,Cost
P10,Candle,Home,1.10
P20,"Drill, ""cordless""",Tools,51.00
P30,Notebook,Paper,6.00
P40,Ruler,Paper,2.50
007,Tape,Paper,1.00
'''


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_reader_binds_columns_by_header_name(spark, tmp_dir):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/orders", "b.csv", ORDERS_REORDERED)
    rows = {r["OrderID"]: r.asDict() for r in read_orders_csv(spark, f"{tmp_dir}/orders").collect()}
    assert len(rows) == 9
    assert rows["1008"] == {
        "OrderID": "1008",
        "ProductID": "007",
        "CustomerID": "C106",
        "OrderDate": "2024-02-01T23:30:00-05:00",
        "Quantity": "1",
        "Price": "15.50",
    }
    assert rows["1009"]["Price"] == "NA" and rows["1009"]["Quantity"] == "2.0"


def test_reader_keeps_quotes_commas_and_leading_zeros(spark, tmp_dir):
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    rows = {r["ProductID"]: r["ProductName"] for r in read_products_csv(spark, f"{tmp_dir}/products").collect()}
    assert rows["P20"] == 'Drill, "cordless"' and rows["007"] == "Tape"


def test_missing_file_and_missing_column_fail(spark, tmp_dir):
    with pytest.raises(AnalysisException):
        read_orders_csv(spark, f"{tmp_dir}/nowhere/orders.csv")
    _write(f"{tmp_dir}/bad", "o.csv", "OrderID,ProductID\n1,P1\n")
    with pytest.raises(ExtractError):
        read_orders_csv(spark, f"{tmp_dir}/bad")


def _load(spark, root, orders_dir, products_dir):
    return P.etl_full_refresh(spark, orders_dir, products_dir, Warehouse(spark, f"{root}/wh"), f"{root}/staging")


def _snapshot(spark, root):
    wh = Warehouse(spark, f"{root}/wh")
    return {t: sorted(map(repr, wh.read(t).collect())) for t in ("fact_sales", "dim_product", "dim_date", "dim_customer")}


def test_full_refresh_loads_and_reruns_identically(spark, tmp_dir):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/orders", "b.csv", ORDERS_REORDERED)
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    counts = dict(tuple(r) for r in _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products").collect())
    assert counts == {"dim_product": 5, "dim_customer": 7, "dim_date": 7, "fact_sales": 9}
    first = _snapshot(spark, tmp_dir)
    _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products")
    assert _snapshot(spark, tmp_dir) == first
    fact = {r["order_id"]: r for r in Warehouse(spark, f"{tmp_dir}/wh").read("fact_sales").collect()}
    assert sorted(r["id"] for r in fact.values()) == list(range(1, 10))
    assert fact[1008]["date_key"] == "2024-02-01" and fact[1008]["product_id"] == "007"
    assert fact[1009]["quantity"] == 2 and fact[1009]["price"] is None and fact[1009]["revenue"] is None


@pytest.mark.parametrize(
    "bad_line",
    [
        "1010,P10,C1,junk,1,1.00",
        "1010,P10,C1,2023-02-30,1,1.00",
        "1010,P10,C1,,1,1.00",
        "1010,P10,C1,2024-01-01,2.5,1.00",
        "1010,P10,C1,2024-01-01,1,abc",
        "1010,P10,C1,2024-01-01",
    ],
)
def test_rejected_load_writes_nothing(spark, tmp_dir, bad_line):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products")
    before = _snapshot(spark, tmp_dir)
    _write(f"{tmp_dir}/orders2", "a.csv", ORDERS + bad_line + "\n")
    with pytest.raises(Exception) as failure:
        _load(spark, tmp_dir, f"{tmp_dir}/orders2", f"{tmp_dir}/products")
    assert "1010" in str(failure.value) or "Malformed" in str(failure.value) or "malformed" in str(failure.value)
    assert _snapshot(spark, tmp_dir) == before


def test_repeated_product_key_rejects_the_load(spark, tmp_dir):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS + "P30,Notebook 2,Paper,6.10\n")
    with pytest.raises(P.LoadRejected, match="P30"):
        _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products")
    assert not Warehouse(spark, f"{tmp_dir}/wh").tables()


def test_header_only_orders(spark, tmp_dir):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS.splitlines()[0] + "\n")
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products")
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    suite = {r["Report"]: (r["Status"], r["RowCount"]) for r in P.report_suite(spark, wh, f"{tmp_dir}/out").collect()}
    assert suite["referential_integrity"] == ("ok", 3)
    assert suite["revenue_by_period"] == ("ok", 1)
    assert suite["category_monthly_revenue"] == ("ok", 0)


def test_report_suite_refuses_an_empty_warehouse(spark, tmp_dir):
    with pytest.raises(EmptyWarehouse):
        P.report_suite(spark, Warehouse(spark, f"{tmp_dir}/empty"), f"{tmp_dir}/out")


def test_adhoc_sql_under_both_spellings(spark, tmp_dir):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products")
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    snake = wh.sql("SELECT count(*) AS n, sum(revenue) AS r FROM fact_sales").first()
    pascal = wh.sql("SELECT count(*) AS n, sum(Revenue) AS r FROM FactSales").first()
    assert tuple(snake) == tuple(pascal) and snake["n"] == 7
    buyers = sorted(tuple(r) for r in P.adhoc_sql(wh, P.BUYERS_BY_QUARTER).collect())
    assert buyers == [(2023, 1, "Home", 1, 14), (2023, 1, "Paper", 3, 6), (2023, 1, "Tools", 2, 2)]


def test_report_suite_keeps_going_after_a_failure(spark, tmp_dir, monkeypatch):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products")

    def broken(star):
        raise RuntimeError("report failed")

    monkeypatch.setitem(P.R.REPORTS, "monthly_summary", broken)
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    suite = {r["Report"]: (r["Status"], r["RowCount"]) for r in P.report_suite(spark, wh, f"{tmp_dir}/out").collect()}
    assert suite["monthly_summary"] == ("failed", None)
    assert suite["revenue_by_period"] == ("ok", 2) and suite["daily_trend"] == ("ok", 5)
    assert spark.read.parquet(f"{tmp_dir}/out/daily_trend").count() == 5


def test_command_line_refresh_reports_and_sql(spark, tmp_dir, capsys):
    from salesmart.cli import run

    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    wh = f"{tmp_dir}/wh"
    run(spark, ["refresh", "--orders", f"{tmp_dir}/orders", "--products", f"{tmp_dir}/products", "--warehouse", wh,
                "--staging", f"{tmp_dir}/staging"])
    run(spark, ["reports", "--warehouse", wh, "--out", f"{tmp_dir}/reports"])
    run(spark, ["sql", "--warehouse", wh, "--query", "SELECT CustomerID FROM DimCustomer", "--out", f"{tmp_dir}/q"])
    out = capsys.readouterr().out
    assert "fact_sales" in out and "category_monthly_revenue" in out and "wrote 5 rows" in out
    assert spark.read.parquet(f"{tmp_dir}/reports/revenue_by_period").count() == 2


def test_reports_over_shared_measures_never_scan_the_fact(spark, tmp_dir):
    from salesmart.plans import reports as R

    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products")
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    assert any(wh.path("fact_sales") in file for file in R.daily_trend(wh.star()).inputFiles())
    star = R.with_shared_measures(wh.star(), f"{tmp_dir}/measures")
    for name, report in R.REPORTS.items():
        files = report(star).inputFiles()
        assert not any(wh.path("fact_sales") in file for file in files), name
        assert any("/measures" in file for file in files), name


def test_reports_after_an_emptying_refresh_are_not_stale(spark, tmp_dir):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/none", "a.csv", ORDERS.splitlines()[0] + "\n")
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    for orders, total in (("orders", 258.47 + 7.80), ("none", None)):
        _load(spark, tmp_dir, f"{tmp_dir}/{orders}", f"{tmp_dir}/products")
        P.report_suite(spark, wh, f"{tmp_dir}/out")
        rows = {r[0]: r[1] for r in spark.read.parquet(f"{tmp_dir}/out/revenue_by_period").collect()}
        assert rows["Total"] == (None if total is None else pytest.approx(total))


def test_failed_write_keeps_all_old_tables(spark, tmp_dir):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products")
    before = _snapshot(spark, tmp_dir)
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    failing = wh.read("fact_sales").withColumn("id", F.raise_error(F.lit("disk full")).cast("long"))
    with pytest.raises(Exception, match="disk full"):
        wh.write_tables({"dim_product": wh.read("dim_product").limit(1), "fact_sales": failing})
    assert _snapshot(spark, tmp_dir) == before


def test_missing_table_fails_only_the_reports_that_need_it(spark, tmp_dir):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/products", "p.csv", PRODUCTS)
    _load(spark, tmp_dir, f"{tmp_dir}/orders", f"{tmp_dir}/products")
    whole, part = Warehouse(spark, f"{tmp_dir}/wh"), Warehouse(spark, f"{tmp_dir}/part")
    part.write_tables({t: whole.read(t) for t in ("fact_sales", "dim_product", "dim_date")})
    status = {r["Report"]: r["Status"] for r in P.report_suite(spark, part, f"{tmp_dir}/out").collect()}
    assert [name for name, s in status.items() if s == "failed"] == ["referential_integrity"]


def test_empty_file_is_an_error(spark, tmp_dir):
    _write(f"{tmp_dir}/orders", "a.csv", ORDERS)
    _write(f"{tmp_dir}/orders", "b.csv", "")
    with pytest.raises(ExtractError, match="b.csv"):
        read_orders_csv(spark, f"{tmp_dir}/orders")
