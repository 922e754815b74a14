"""CSV line tables read by the Spark expressions, against Python's csv module on the same lines."""

import csv
import datetime
import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from levelshift.plans import orders as O
from levelshift.sources.csv_lines import csv_scan_customers, csv_scan_orders
from levelshift.sources.tables import csv_lines


def _lines(tables, name):
    pdf = pd.read_parquet(os.path.join(tables, f"{name}.parquet"))
    pdf = pdf[pdf.line_no != 1].copy()
    pdf["line"] = pdf.line.str.replace(r"\r$", "", regex=True)
    return pdf[pdf.line != ""]


def _fields(line):
    return next(csv.reader([line]))


def _int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


def _float(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    return float(np.float32(float(text)))


def _get(fs, i):
    v = fs[i] if i < len(fs) else None
    return v if v != "" else None


def expected_customers(tables):
    out = []
    for r in _lines(tables, "customer_csv_lines").itertuples():
        fs = _fields(r.line)
        out.append((_int(_get(fs, 0)), _get(fs, 1), _get(fs, 2), _get(fs, 3), len(fs), r.file_name, r.line_no, r.line_id))
    return out


def expected_orders(tables):
    out = []
    for r in _lines(tables, "order_csv_lines").itertuples():
        fs = _fields(r.line)
        out.append((_int(_get(fs, 0)), _int(_get(fs, 1)), _date(_get(fs, 2)), _float(_get(fs, 3)), len(fs),
                    r.file_name, r.line_no, r.line_id))
    return out


def _norm(rows):
    def key(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return (0, "")
        return (1, str(v))
    return sorted(rows, key=lambda r: tuple(key(v) for v in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_scan(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = [tuple(r) for r in csv_scan_customers(csv_lines(spark, tables, "customer_csv_lines")).collect()]
    want = [r[:4] for r in expected_customers(tables)]
    assert _norm(got) == _norm(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_scan(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = [tuple(r) for r in csv_scan_orders(csv_lines(spark, tables, "order_csv_lines")).collect()]
    want = [r[:4] for r in expected_orders(tables)]
    assert _norm(got) == _norm(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_and_latest(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lines = csv_lines(spark, tables, "customer_csv_lines")
    rows = expected_customers(tables)
    bad = [(r[5], r[6], "field_count" if r[4] != 4 else "customer_id") for r in rows
           if r[4] != 4 or r[0] is None]
    got_bad = [(r.file_name, r.line_no, r.reason) for r in O.customer_csv_quarantine(lines).collect()]
    assert sorted(got_bad) == sorted(bad)
    good = [r for r in rows if r[4] == 4 and r[0] is not None]
    latest = {}
    for r in sorted(good, key=lambda r: r[7]):
        latest[r[0]] = r[:4]
    got_latest = [tuple(r) for r in O.customers_latest(lines).collect()]
    assert _norm(got_latest) == _norm(list(latest.values()))


@pytest.mark.parametrize("kind", ["customers", "orders"])
def test_ingest_stores_every_line_once(spark, data_root, scratch, kind):
    tables = os.path.join(data_root, "odd")
    report, expected = {"customers": (O.csv_customers_to_parquet_report, expected_customers),
                        "orders": (O.csv_orders_to_parquet_report, expected_orders)}[kind]
    rows = expected(tables)
    needed = 1 if kind == "customers" else 4
    good = [(*r[:4], r[5], r[6]) for r in rows if r[4] == 4 and None not in r[:needed]]
    stored = report(spark, tables, f"{scratch}/good", f"{scratch}/bad")
    assert _norm([tuple(r) for r in stored.collect()]) == _norm(good)
    assert spark.read.parquet(f"{scratch}/bad").count() == len(rows) - len(good)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_reports(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    orows = [r for r in expected_orders(tables) if r[4] == 4 and None not in r[:4]]
    crows = [r for r in expected_customers(tables) if r[4] == 4 and r[0] is not None]
    olatest, clatest = {}, {}
    for r in sorted(orows, key=lambda r: r[7]):
        olatest[r[0]] = r[:4]
    for r in sorted(crows, key=lambda r: r[7]):
        clatest[r[0]] = r[:4]
    ol = O.orders_latest(csv_lines(spark, tables, "order_csv_lines"))
    cl = O.customers_latest(csv_lines(spark, tables, "customer_csv_lines"))
    assert _norm([tuple(r) for r in ol.collect()]) == _norm(list(olatest.values()))
    orphans = sorted(o for o in olatest.values() if o[1] not in clatest)
    assert sorted(tuple(r) for r in O.orphan_orders(ol, cl).collect()) == orphans
    by_country = {}
    for o in olatest.values():
        c = clatest.get(o[1])
        if c is not None:
            n, tot = by_country.get(c[3], (0, 0.0))
            by_country[c[3]] = (n + 1, tot + o[3])
    got = {r.country: (r.orders, r.total_amount) for r in O.order_amount_by_country(ol, cl).collect()}
    assert set(got) == set(by_country)
    for k, (n, tot) in by_country.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(tot, rel=1e-9)


def test_made_up_lines(spark):
    # made-up CSV lines for the test, covering quoting, padding and malformed fields
    rows = [
        (1, "a.csv", 1, "order_id,customer_id,order_date,amount"),
        (2, "a.csv", 2, '7,"12",2025-1-7,"1e3"\r'),
        (3, "a.csv", 3, ""),
        (4, "a.csv", 4, "8, 9,2025-02-30,1.5"),
        (5, "a.csv", 5, '9,10,2025-03-01,"12,50"'),
        (6, "a.csv", 6, "10,11,2025-03-01,$40.00,extra"),
        (7, "a.csv", 7, "11,12,2025-03-01"),
        (8, "a.csv", 8, "+12,-13,2025-03-10,99.99"),
        (9, "a.csv", 9, "99999999999,1,2025-03-10,1"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    got = [tuple(r) for r in csv_scan_orders(lines).orderBy("order_id").collect()]
    assert got[0] == (None, 1, datetime.date(2025, 3, 10), 1.0)
    assert got[1:] == [
        (7, 12, datetime.date(2025, 1, 7), 1000.0),
        (8, None, None, 1.5),
        (9, 10, datetime.date(2025, 3, 1), None),
        (10, 11, datetime.date(2025, 3, 1), None),
        (11, 12, datetime.date(2025, 3, 1), None),
        (12, -13, datetime.date(2025, 3, 10), pytest.approx(99.98999786376953)),
    ]
    reasons = {r.line_no: r.reason for r in O.order_csv_quarantine(lines).collect()}
    assert reasons == {4: "customer_id", 5: "amount", 6: "field_count", 7: "field_count", 9: "order_id"}


def _write_files(tables, name, folder):
    pdf = pd.read_parquet(os.path.join(tables, f"{name}.parquet")).sort_values(["file_name", "line_no"])
    os.makedirs(folder, exist_ok=True)
    for f, g in pdf.groupby("file_name"):
        with open(os.path.join(folder, f), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(g.line.tolist()) + "\n")


@pytest.mark.parametrize("name", ["customer_csv_lines", "order_csv_lines"])
def test_files_read_like_their_lines(spark, sf001, tmp_path, name):
    from levelshift.sources.csv_lines import read_customer_files, read_order_files

    folder = str(tmp_path / name)
    _write_files(sf001, name, folder)
    if name == "customer_csv_lines":
        files, lines = read_customer_files(spark, folder), csv_scan_customers(csv_lines(spark, sf001, name))
    else:
        files, lines = read_order_files(spark, folder), csv_scan_orders(csv_lines(spark, sf001, name))
    assert files.count() == lines.count()
    assert files.exceptAll(lines).count() == 0 and lines.exceptAll(files).count() == 0
