"""Answers to chat messages and campaigns for described audiences, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pedalytics.operators.chat_answers import answer_chat_messages
from pedalytics.operators.requested_campaigns import run_campaigns
from pedalytics.sources.sinks import new_location
from tests.tables import CATEGORIES, D, bundle, customer, line, order, product


def test_every_chat_message_is_answered(spark):
    def said(key, hour, text, conversation="c"):
        """A made-up chat message."""
        return {"MessageId": key, "ConversationId": conversation, "SentAt": dt.datetime(2025, 2, 1) + dt.timedelta(hours=hour), "Role": "user", "Text": text}

    t = bundle(spark, product=[product(7, "Casco Azul"), product(8, "Luz")], retail_customer=[customer("CID-1")],
               retail_order=[order("a", date="2025-01-10"), order("a", date="2025-01-10"), order("b", date=None), order("c", date="2025-02-10")],
               order_line=[line("a", 1), line("c", 1), line("c", 2)],
               chat_message=[said("m0", 0, "mandalo por correo"), said("m1", 1, "ordenes de cid-1"), said("m2", 2, "Última orden de CID-1"),
                             said("m3", 3, "ordenes de CID-1 del mes pasado"), said("m4", 3, "por email"), said("m5", 4, "orden"),
                             said("m6", 5, "ordenes CID-1 desde 2025-02-01"), said("m7", 6, "ordenes CID-9"), said("m8", 50, "correo"),
                             said("m9", 51, "precio de la luz y del casco azul"), said("n1", 52, "producto raro"), said("n2", 53, "email"),
                             said("n3", 54, None), said("n4", 55, "informe CID-1"), said("n5", 56, "informe"), said("n6", 57, "correo"),
                             said("o1", 58, "correo", "other")])
    outbox, follow_up = new_location(spark, "outbox"), new_location(spark, "follow-up")
    rows = {r.MessageId: r for r in answer_chat_messages(t, D("2026-02-01"), "a@x", new_location(spark, "s"), outbox, follow_up).collect()}
    assert {k: (r.label, r.status, r.items, r.SourceMessageId) for k, r in rows.items()} == {
        "m0": ("email", "not_found", None, None), "m1": ("orders", "answered", 3, None), "m2": ("orders", "answered", 1, None),
        "m3": ("orders", "answered", 1, None), "m4": ("email", "answered", 1, "m3"), "m5": ("orders", "missing_id", None, None),
        "m6": ("orders", "answered", 1, None), "m7": ("orders", "not_found", None, None), "m8": ("email", "answered", 1, "m6"),
        "m9": ("product", "answered", 2, None), "n1": ("product", "not_found", None, None), "n2": ("email", "answered", 2, "m9"),
        "n3": ("out_of_scope", "out_of_scope", None, None), "n4": ("report", "answered", 3, None), "n5": ("report", "missing_id", None, None),
        "n6": ("email", "answered", 3, "n4"), "o1": ("email", "not_found", None, None)}
    assert "N-c" in rows["m2"].answer and "N-a" in rows["m3"].answer and "N-c" in rows["m6"].answer
    assert all(r.answer == rows[r.SourceMessageId].answer for r in rows.values() if r.SourceMessageId)
    assert {(r.MessageId, r.to, r.subject, r.body) for r in spark.read.parquet(outbox).collect()} == {
        (k, "a@x", "Latest chat update", rows[k].answer) for k in ("m4", "m8", "n2", "n6")}
    assert {r.MessageId for r in spark.read.parquet(follow_up).collect()} == {"m5", "n5"}


def test_described_audiences_become_campaigns(spark):
    t = bundle(spark, product_category=CATEGORIES, product=[product(7), product(8, cat="Road Bikes", cat_id="5")],
               retail_customer=[customer("CID-1", "Eva"), customer("CID-2", "Leo"), customer("CID-3", "Pau", active=False)],
               retail_order=[order("a"), order("b", "CID-2"), order("c", "CID-3")], order_line=[line("a", 1), line("b", 1, "8"), line("c", 1)])
    asked = spark.createDataFrame([(1, "clientes que compraron Helmets"), (2, "clientes que compraron Helmets"), (3, "clientes con al menos 1 pedidos"),
                                   (4, "hola"), (5, "clientes que compraron Road Bikes")], "QuestionKey long, Text string")
    texts = spark.createDataFrame([(9, "Helmets", "Hola", "Para {{customerName}}")], "TextKey long, CategoryName string, Subject string, Text string")
    folder = new_location(spark, "campaigns")
    rows = run_campaigns(t, asked, texts, D("2025-01-01"), "now", folder).collect()
    assert sorted(map(tuple, rows)) == [(k, "CID-1", 9, "ana@example.invalid", "Hola", "Para Eva Pérez") for k in (1, 2, 3)]
    written = {path.parts[-3]: json.loads(path.read_text("utf-8")) for path in Path(folder.removeprefix("file:")).glob("*/*/*.json")}
    assert {k: (d["generatedAt"], d["totalEmails"], len(d["emails"])) for k, d in written.items()} == {
        "QuestionKey=1": ("now", 1, 1), "QuestionKey=2": ("now", 1, 1), "QuestionKey=3": ("now", 1, 1), "QuestionKey=5": ("now", 0, 0)}
    assert written["QuestionKey=1"]["campaign"] == "Clientes de Helmets"
    assert written["QuestionKey=1"]["emails"] == [{"to": "ana@example.invalid", "customerName": "Eva Pérez", "favoriteCategory": "Helmets",
                                                   "subject": "Hola", "body": "Para Eva Pérez"}]
