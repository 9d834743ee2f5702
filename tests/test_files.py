"""Readers of delimited files and the command line: round trips and their rules."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators.slicing import Selection
from shoplens.plans import cli
from shoplens.plans.jobs import route_columns
from shoplens.plans.folder import run_folder
from shoplens.sources import files, sinks
from shoplens.sources.tables import MissingColumnsError

DETAIL_HEADER = "订单号,日期,渠道,商品ID,商品名称,单价,数量,金额,用户ID,收货省份,订单状态"


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return path


def test_detail_csv_with_bom_and_line_numbers(spark, scratch):
    body = "﻿" + DETAIL_HEADER + "\nO1,2024-01-01,天猫,P1,甲,10,1,10,U1,浙江,已完成\n" \
        "O2,2024-01-02,天猫,P1,甲,10,2,20,U1,浙江,已完成\n"
    df = files.read_orders_file(spark, _write(os.path.join(scratch, "orders.csv"), body))
    rows = sorted((r.line_no, r.order_id) for r in df.collect())
    assert rows == [(0, "O1"), (1, "O2")]
    assert "order_id" in df.columns and "line_no" in df.columns


def test_header_only_file_is_valid(spark, scratch):
    df = files.read_orders_file(spark, _write(os.path.join(scratch, "empty.csv"), DETAIL_HEADER + "\n"))
    assert df.count() == 0


def test_missing_columns_are_all_named(spark, scratch):
    with pytest.raises(MissingColumnsError) as err:
        files.read_orders_file(spark, _write(os.path.join(scratch, "bad.csv"), "订单号,日期\nO1,2024-01-01\n"))
    assert "unit_price" in str(err.value) and "status" in str(err.value)


def test_unknown_suffix_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        files.read_orders_file(spark, _write(os.path.join(scratch, "orders.txt"), DETAIL_HEADER))


def test_gb18030_export_with_spaced_headers(spark, scratch):
    text = ("订单编号,订单金额 ,实付金额,收货地址,订单创建时间 ,订单付款时间,退款金额\n"
            "A1,100.00,90,浙江,2020/02/01 10:00,2020/02/01 10:05,0\n"
            "A2,80,0,浙江,2020/02/01 11:00,2020/02/01 11:02,0\n")
    path = _write(os.path.join(scratch, "export.csv"), text, "gb18030")
    df = files.read_export_file(spark, path)
    assert {"order_no", "order_amount", "paid_amount", "province", "created_at", "paid_at"} <= set(df.columns)
    assert sorted(r.order_no for r in df.collect()) == ["A1", "A2"]


def test_export_header_collision(spark, scratch):
    path = _write(os.path.join(scratch, "dup.csv"), "订单号,订单编号,订单金额,实付金额,下单时间\n1,2,3,4,5\n")
    with pytest.raises(files.HeaderCollisionError):
        files.read_export_file(spark, path)


@pytest.mark.parametrize("sep", [",", "\t", ";"])
def test_upload_delimiters_and_loose_headers(spark, scratch, sep):
    header = sep.join(["Order ID", "下单时间", "渠道", "SKU", "Product Name", "单价", "数量", "实付金额（元）"])
    line = sep.join(["X1", "2024-01-01", "c", "S1", "n", "10", "2", ""])
    df = files.read_upload_file(spark, _write(os.path.join(scratch, f"up{ord(sep)}.csv"), header + "\n" + line + "\n"))
    row = df.first()
    assert (row.order_id, row.sku, row.unit_price, row.quantity) == ("X1", "S1", "10", "2")
    assert "refund_reason" in df.columns


def test_upload_needs_an_amount_source(spark, scratch):
    path = _write(os.path.join(scratch, "noamt.csv"), "订单号,渠道\nX1,c\n")
    with pytest.raises(MissingColumnsError):
        files.read_upload_file(spark, path)


def test_pick_delimiter_ties_go_to_comma():
    assert files.pick_delimiter("a,b;c") == ","
    assert files.pick_delimiter("a\tb\tc;d") == "\t"


def test_router_profiles():
    assert route_columns(["line_no", "order_id", "order_date", "channel", "product_id", "product_name",
                          "unit_price", "quantity", "amount", "user_id", "province", "status"]) == ("detail", [])
    profile, missing = route_columns(["order_no", "order_amount", "paid_amount", "created_at"])
    assert profile == "export" and missing == sorted(missing)
    assert route_columns(["x"])[0] == "error"


def test_command_line_routes_and_reports_failures(spark, scratch):
    good = "﻿" + DETAIL_HEADER + "\nO1,2024-01-01,天猫,P1,甲,10,1,10,U1,浙江,已完成\n"
    path = _write(os.path.join(scratch, "run.csv"), good)
    assert cli.route(spark, path) == "detail"
    assert cli.main(["run", path, "--output", os.path.join(scratch, "out")]) == 0
    # A made-up row without an order id makes the deduplication check false.
    bad = _write(os.path.join(scratch, "bad.csv"), good + ",2024-01-02,天猫,P1,甲,10,1,10,U1,浙江,已完成\n")
    assert cli.main(["run", bad, "--output", os.path.join(scratch, "out2")]) == 1
    export = _write(os.path.join(scratch, "exp.csv"), "订单号,订单金额,实付金额,下单时间\nA1,10,10,2024-01-01\n")
    assert cli.route(spark, export) == "export"
    junk = _write(os.path.join(scratch, "junk.csv"), "a,b\n1,2\n")
    assert cli.main(["run", junk, "--output", os.path.join(scratch, "out3")]) == 2


def test_quoted_line_breaks(spark, scratch):
    text = DETAIL_HEADER + '\nO1,2024-01-01,天猫,P1,"甲\n乙",10,1,10,U1,浙江,已完成\nO2,2024-01-02,天猫,P1,甲,10,1,10,U1,浙江,已完成\n'
    path = _write(os.path.join(scratch, "breaks.csv"), text)
    for known in (None, True):  # found in the text, or known to the caller
        df = files.read_orders_file(spark, path, multi_line=known)
        assert sorted((r.line_no, r.product_name) for r in df.collect()) == [(0, "甲\n乙"), (1, "甲")]


def test_only_files_with_quoted_breaks_are_read_whole(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.csv"), '订单号,渠道,金额\nA,"x\ny",1\n')
    _write(os.path.join(folder, "b.csv"), '订单号,渠道,金额\nB,"say ""hi""",2\n')
    assert sorted(form.breaks for form in files.file_forms(spark, folder).values()) == [False, True]
    got = {(r.order_id, r.channel) for r in files.read_upload_file(spark, folder).collect()}
    assert got == {("A", "x\ny"), ("B", 'say "hi"')}


def test_written_csv_reads_back_unchanged(spark, scratch):
    # Made-up texts that CSV writers and readers are known to change.
    texts = ["a,b", 'q"q', '"', '""', "back\\slash", "\\", '\\"', "l\nb", "l\r\nb", "\r", " lead", "trail ", "  ", "\t", "007",
             "NA", "null", "#c", "\u3000x\u3000", "\ufeffx", "é\u0085x", '"\n"', "x\\", None, ""]
    when = dt.datetime(2024, 2, 29, 1, 2, 3)
    df = spark.createDataFrame([(t, i, Decimal("1.5000"), when, when.date(), True) for i, t in enumerate(texts)],
                               "t string, i long, d decimal(18,4), at timestamp_ntz, day date, ok boolean")
    path = sinks.write_csv(df, os.path.join(scratch, "csv"), rows_per_file=4)
    got = {r.i: tuple(r) for r in sinks.read_csv(spark, path, df.schema).collect()}
    assert got == {i: (t or None, i, Decimal("1.5000"), when, when.date(), True) for i, t in enumerate(texts)}
    parts = [open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) > 4 and all(p.startswith(b"\xef\xbb\xbft,i,d,at,day,ok\n") for p in parts)


def test_folder_of_files(spark, scratch):
    drop, output = os.path.join(scratch, "drop"), os.path.join(scratch, "tables")
    os.makedirs(drop)
    _write(os.path.join(drop, "may.csv"), DETAIL_HEADER + ',extra\nO1,2024-01-01,天猫,P1,"甲\n乙",10,1,10,U1,浙江,已完成,\n,,,,,,,,,,,\n')
    _write(os.path.join(drop, "t.csv"), "渠道,日期,曝光数\nA,2024-01-01,9\n")
    _write(os.path.join(drop, "goods.csv"), "商品ID,商品名称,品类,品牌,单价,在售状态\n")
    got = {r.file: tuple(r)[1:] for r in run_folder(spark, drop, output).collect()}
    assert got == {"may.csv": (True, [], 2, 10.0), "goods.csv": (True, [], 0, 0.0),
                   "t.csv": (False, ["下单数", "加购数", "访客数"], None, None)}
    assert spark.read.parquet(f"{output}/may").count() == 2 and not os.path.exists(f"{output}/t")


def test_each_upload_file_has_its_own_delimiter(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.csv"), "订单号,金额\nA,1\n")
    _write(os.path.join(folder, "b.csv"), "订单号;金额\nB;2\n")
    assert {(r.order_id, r.amount) for r in files.read_upload_file(spark, folder).collect()} == {("A", "1"), ("B", "2")}


def test_command_line_reads_companions_and_skips_malformed_ones(spark, scratch, capsys):
    orders = _write(os.path.join(scratch, "o.csv"), DETAIL_HEADER + "\nO1,2024-01-01,天猫,P1,甲,10,1,10,U1,浙江,已完成\n")
    catalog = _write(os.path.join(scratch, "c.csv"), "﻿商品ID,商品名称,品类,品牌,单价,在售状态\nP1,甲,茶,山,10,在售\n")
    traffic = _write(os.path.join(scratch, "t.csv"), "日期,渠道,曝光数\n2024-01-01,天猫,9\n")
    output = os.path.join(scratch, "companions")
    assert cli.main(["run", orders, "--output", output, "--catalog", catalog, "--traffic", traffic]) == 0
    brands = spark.read.parquet(f"{output}/results/brand_top").collect()
    assert [(r.brand, r.gmv) for r in brands] == [("山", 10.0)]
    assert not os.path.exists(f"{output}/results/traffic_funnel")
    assert "t.csv" in capsys.readouterr().err


def test_command_line_passes_days_and_channels_on(spark, scratch, monkeypatch):
    got = []
    monkeypatch.setattr(cli.files, "read_orders_file", lambda *_: None)
    monkeypatch.setattr(cli.jobs, "run_detail", lambda *_, selection: got.append(selection))
    assert cli.main(["run", "orders.csv", "--profile", "detail", "--output", scratch,
                     "--end", "2024-06-30", "--channel", "天猫", "--channel", "抖音"]) == 0
    assert got == [Selection(end=dt.date(2024, 6, 30), channels=("天猫", "抖音"))]


def test_line_numbers_take_one_read(spark, scratch):
    spark.range(100, numPartitions=4).select(F.col("id").cast("string").alias("a")).write.parquet(f"{scratch}/rows.parquet")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(cell):
        read.add(1)
        return cell

    rows = files._placed(spark.read.parquet(f"{scratch}/rows.parquet")).withColumn("a", counted("a"))
    numbered = files._with_line_no(rows).collect()
    assert sorted((r.line_no, int(r.a)) for r in numbered) == [(i, i) for i in range(100)]
    assert read.value == 100
