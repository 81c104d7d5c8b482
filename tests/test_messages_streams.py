"""Message rules, streaming restarts, approximate answers and plan shape.

Chat texts, addresses and mail bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from pedalytics.operators import analytics as A
from pedalytics.operators import messages as N
from pedalytics.plans import analytics as pa
from pedalytics.plans import orders as po
from pedalytics.plans import segments as ps
from pedalytics.sources.schemas import CHAT_MESSAGE, ORDER_LINE, RETAIL_ORDER
from pedalytics.sources.tables import load_tables
from pedalytics.streaming import daily_sales, messages as SM

from .helpers import bag
from .tables import product

NOW = dt.datetime(2025, 3, 1, 10, 0)


def chat(spark, texts):
    rows = [(f"M{i}", "C", NOW, "user", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CHAT_MESSAGE)


def test_intent_labels(spark):
    texts = ["Necesito el INFORME de órdenes del cliente cid-000069 entre 2026-01-01 y 2026-01-31, "
             "con el detalle del producto",
             "Dame el detalle del producto Casco Nube",
             "Envía la respuesta anterior por correo a mi jefe",
             "Mándame por e-mail las órdenes de CID-000069",
             "¿Cuál es mi última orden?",
             "Genera un informe de mis compras",
             "hola 👋", None,
             "Fechas 2025-02-30 y 2025-03-01 y 2025-03-02"]
    got = {r.MessageId: r for r in N.label_intents(chat(spark, texts)).collect()}
    assert [got[f"M{i}"].label for i in range(len(texts))] == [
        "report", "product", "email", "email", "orders", "report", "out_of_scope", "out_of_scope",
        "out_of_scope"]
    assert got["M0"].customer_id == "CID-000069" and got["M0"].start_date == dt.date(2026, 1, 1)
    assert got["M0"].end_date == dt.date(2026, 1, 31) and not got["M0"].missing_id
    assert got["M5"].missing_id and got["M3"].customer_id == "CID-000069"
    assert (got["M8"].start_date, got["M8"].end_date) == (dt.date(2025, 3, 1), dt.date(2025, 3, 2))


def test_match_products_whole_words(spark):
    prods = spark.createDataFrame([tuple(product(i, name=n).get(f.name) for f in
                                         __import__("pedalytics.sources.schemas",
                                                    fromlist=["PRODUCT"]).PRODUCT.fields)
                                   for i, n in [(1, "Pro Wheels Blue, 55"), (2, "Pro Wheels"),
                                                (3, "  Casco Ñandú "), (4, "Pro Wheels Blue, 5")]],
                                  __import__("pedalytics.sources.schemas", fromlist=["PRODUCT"]).PRODUCT)
    msgs = chat(spark, ["¿Qué precio tiene el pro wheels blue, 55?", "precio del casco nandu por favor",
                        "precio de algo raro", "hola"])
    got = {}
    for r in N.match_products(msgs, prods).collect():
        got.setdefault(r.MessageId, set()).add(r.ProductID)
    assert got == {"M0": {1, 2}, "M1": {3}, "M2": {None}}


def test_outbox_rules(spark):
    rows = [("R1", NOW, None, None, "cuerpo", "C", None),
            ("R2", NOW, "a@x.invalid; b@x.invalid", "S", "cuerpo", "C", "HTML"),
            ("R3", NOW, " VENTAS-TODOS@shop.example.invalid ", "S", "cuerpo", "C", "html"),
            ("R4", NOW, "a@x.invalid", "  ", "   ", "C", " h t m l "),
            ("R5", NOW, "  A@X.invalid ", "", "abcdef", "C", "Text")]
    req = spark.createDataFrame(rows, "RequestId string, RequestedAt timestamp_ntz, EmailTo string, "
                                      "EmailSubject string, EmailBodyContent string, "
                                      "ConversationId string, ContentType string")
    got = {r.RequestId: r for r in N.prepare_outbox(req, "yo@x.invalid", max_length=3).collect()}
    assert (got["R1"].status, got["R1"].to, got["R1"].subject, got["R1"].body) == \
        ("ready", "yo@x.invalid", "Latest chat update", "cue")
    assert got["R2"].reason == "several_recipients" and got["R2"].to is None
    assert got["R3"].reason == "group_address"
    assert got["R4"].reason == "no_body" and got["R4"].content_type == "HTML"
    assert (got["R5"].to, got["R5"].content_type) == ("A@X.invalid", "Text")


def split_table(src: str, dest: str, name: str, parts: int, sort_col: str) -> list[str]:
    """Write a table as ``parts`` files in ``sort_col`` order (arrival order)."""
    t = pq.read_table(src).sort_by(sort_col)
    os.makedirs(dest, exist_ok=True)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = f"{dest}/{name}-{i:03d}.parquet"
        pq.write_table(chunk, p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def _move_in(paths, dest):
    for i, p in enumerate(paths):
        target = f"{dest}/{os.path.basename(p)}"
        os.rename(p, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_intent_stream_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    src = f"{data_dir}/odd/chat_message.parquet"
    staged = split_table(src, f"{scratch}/staged", "chat", 4, "SentAt")
    live = f"{scratch}/live"
    os.makedirs(live)
    _move_in(staged[:2], live)
    SM.start_intent_labels(spark, live, f"{scratch}/labels", f"{scratch}/ck", max_files=1) \
        .awaitTermination()
    _move_in(staged[2:], live)
    SM.start_intent_labels(spark, live, f"{scratch}/labels", f"{scratch}/ck", max_files=1) \
        .awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/labels")
    batch = N.label_intents(spark.read.schema(CHAT_MESSAGE).parquet(src))
    assert bag(streamed.collect()) == bag(batch.collect())


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_daily_sales_stream_counts_late_and_repeated_rows_once(spark, data_dir, scratch, scheme):
    o_src, l_src = f"{data_dir}/odd/retail_order.parquet", f"{data_dir}/odd/order_line.parquet"
    o_parts = split_table(o_src, f"{scratch}/so", "orders", 3, "GoldLoadTimestamp")
    l_parts = split_table(l_src, f"{scratch}/sl", "lines", 3, "GoldLoadTimestamp")
    lo, ll = f"{scratch}/lo", f"{scratch}/ll"
    os.makedirs(lo)
    os.makedirs(ll)
    # Lines arrive a step ahead of their orders.
    _move_in(l_parts[:2], ll)
    _move_in(o_parts[:1], lo)
    daily_sales.start_daily_sales(spark, lo, ll, f"{scheme}{scratch}/out", f"{scratch}/ck", max_files=1).awaitTermination()
    _move_in(l_parts[2:], ll)
    _move_in(o_parts[1:], lo)
    daily_sales.start_daily_sales(spark, lo, ll, f"{scheme}{scratch}/out", f"{scratch}/ck", max_files=1).awaitTermination()
    got = daily_sales.read_daily_sales(spark, f"{scheme}{scratch}/out")
    want = daily_sales.daily_sales_at_rest(spark.read.schema(RETAIL_ORDER).parquet(o_src),
                                           spark.read.schema(ORDER_LINE).parquet(l_src))
    assert bag(got.collect()) == bag(want.select(*got.columns).collect())


def test_approximate_buyers_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {(r.month, r.CategoryName): r.buyers
              for r in pa.approx_buyers_per_category_month_job(spark, root).collect()}
    t = load_tables(spark, root)
    from pyspark.sql import functions as F
    o = t.orders_of("CustomerId", "OrderDate", customer=True).where("OrderDate IS NOT NULL")
    exact = (o.join(t.lines.select("OrderId", "ProductId"), "OrderId")
             .join(t.product.select(F.col("ProductID").cast("string").alias("ProductId"), "CategoryName"),
                   "ProductId")
             .groupBy(F.trunc("OrderDate", "month").alias("month"), "CategoryName")
             .agg(F.count_distinct("CustomerId").alias("n")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.month, r.CategoryName)] - r.n) <= 0.05 * r.n


def test_percentiles_within_one_percent_of_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.month: r for r in pa.order_total_percentiles_job(spark, root).collect()}
    t = load_tables(spark, root)
    from pyspark.sql import functions as F
    o = (t.orders_of("OrderDate", "OrderTotal").where("OrderDate IS NOT NULL AND OrderTotal IS NOT NULL")
         .groupBy(F.trunc("OrderDate", "month").alias("month"))
         .agg(F.sort_array(F.collect_list(F.col("OrderTotal").cast("double"))).alias("v")).collect())
    for r in o:
        g, v, n = got[r.month], r.v, len(r.v)
        assert g.orders == n
        for q, val in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("job", [ps.customer_segment_job, po.order_ledger_job,
                                 pa.category_spend_net_job, pa.audit_line_totals_job,
                                 po.latest_order_job, pa.customer_order_profile_job])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = pa.customer_order_counts_job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<OrderId:string,CustomerId:string>" in plan
    assert "IsNotNull(CustomerId)" in plan
