"""Prose, catalog questions and described audiences, on texts written for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from pedalytics.operators.catalog import answer_product_questions
from pedalytics.operators.prose import order_lines_from_prose, stated_sums
from pedalytics.operators.questions import Audience, read_audience, segments_from_questions

from .tables import D, M, bundle, customer, frame, line, order, product

CATALOG = [product(1, "Rueda Alta, 56", "Wheels"), product(2, " RUEDA ALTA ", "Helmets"), product(3, "Casco (rojo), 7", "Helmets"),
           product(4, "Luz, 2", "Lights"), product(5, "luz, 2", "Pumps"), product(6, None)]


def read(spark, *texts):
    """Lines of each text (all made up), without customer and brand."""
    given = spark.createDataFrame(list(enumerate(texts)), "ProseKey long, Text string")
    lines, unread = order_lines_from_prose(given, frame(spark, "product", CATALOG))
    return ([tuple(r) for r in lines.orderBy("ProseKey", "OrderNumber", "OrderLineNumber").collect()],
            [tuple(r) for r in unread.orderBy("ProseKey").collect()])


def test_every_way_to_tell_of_a_line(spark):
    text = ("Eva Gil realizó varias compras, todas de la marca Zeta, por un valor acumulado de 1,290.00. "
            "Orden A-1 (3 de marzo de 2025): Línea 7, Rueda Alta, 56 (Wheels), una unidad a 1,250.00, total 1,250.00; "
            "2 unidades de Casco (rojo), 7 a 5.00 la unidad; por 10.00 se llevó 4 unidades de Luz, 2 (Pumps). "
            "También preguntó por Luz, 2, pero no lo compró. "
            "El 04/03/2025, con la orden A-2, compró: Luz, 2, de la categoría Lights: 4 unidades a 5.00 cada una, que suman 20.00.")
    lines, unread = read(spark, text)
    who = (0, "Eva Gil")
    assert unread == []
    assert lines == [
        (*who, "A-1", D("2025-03-03"), 2, 3, "Casco (rojo), 7", "Zeta", "Helmets", M(2), M(5), M(10)),
        (*who, "A-1", D("2025-03-03"), 3, 5, "luz, 2", "Zeta", "Pumps", M(4), M("2.5"), M(10)),
        (*who, "A-1", D("2025-03-03"), 7, 1, "Rueda Alta, 56", "Zeta", "Wheels", M(1), M(1250), M(1250)),
        (*who, "A-2", D("2025-03-04"), 1, 4, "Luz, 2", "Zeta", "Lights", M(4), M(5), M(20))]
    total = stated_sums(spark.createDataFrame([(0, text)], "ProseKey long, Text string")).first().StatedTotal
    assert total == sum(row[-1] for row in lines)


def test_amounts_decide_between_thousands_and_decimals(spark):
    lines, _ = read(spark, "Estas son las compras de Eva Gil. Orden B-1 (2025-01-02): 2 unidades de Luz, 2 a 1.250 cada una, en total 2.500,00.",
                    "Estas son las compras de Eva Gil. Orden B-2 (2025-01-02): 4 unidades de Cosa rara, 3 a 1.25 cada una, en total 5.00.")
    assert [(row[5], row[6], row[-2], row[-1]) for row in lines] == [(4, "Luz, 2", M(1250), M(2500)), (None, "Cosa rara, 3", M("1.25"), M(5))]


def test_texts_without_purchases_and_unreadable_pieces(spark):
    lines, unread = read(spark, None, "  ", "¿A qué hora abren?", "Eva Gil hizo compras. Orden C-1 (2025-01-02): algo de Luz, 2; una unidad de Luz, 2 a 3.00 la unidad.")
    assert [(row[0], row[4], row[5]) for row in lines] == [(3, 2, 4)]
    assert unread == [(3, "C-1", "algo de Luz, 2")]


PAGES = [(1, D("2024-01-01"), "Marca Uno 12: pesa 30 g; está hecho de acero. Feria de invierno.\nMarca Uno: su color es azul. Nuevo."),
         (2, D("2024-05-01"), "Marca Uno 12: su material es titanio; la garantía cubre 6 meses."), (3, D("2024-05-01"), "Sin productos"),
         (4, D("2023-05-01"), "Árbol-Sol 3: se vende en color gris; tiene una garantía de 12 meses; su peso es de 9 g.")]


@pytest.mark.parametrize("text, status, answer", [
    ("¿De qué material es el MARCA UNO 12?", "answered", "material: titanio"),
    ("¿Cuánto pesa el Marca Uno 12?", "not_stated", None),
    ("Dime todo del Marca Uno 12, por favor", "answered", "material: titanio; garantía: 6 meses"),
    ("¿Qué color y garantía tiene el arbol sol 3?", "answered", "garantía: 12 meses; color: gris"),
    ("¿De qué color es el Marca Uno 123?", "answered", "color: azul"),
    ("¿Cuánto pesa el Marca Dos 12?", "not_found", None), (None, "not_found", None), ("", "not_found", None)])
def test_answers_come_from_the_latest_page(spark, text, status, answer):
    pages = spark.createDataFrame(PAGES, "PageKey long, EditionDate date, Text string")
    rows = answer_product_questions(spark.createDataFrame([(5, text)], "QuestionKey long, Text string"), pages).collect()
    assert [(r.QuestionKey, r.status, r.Answer) for r in rows] == [(5, status, answer)]


def test_an_empty_catalog_answers_nothing(spark):
    pages = spark.createDataFrame([], "PageKey long, EditionDate date, Text string")
    asked = spark.createDataFrame([(5, "¿Cuánto pesa?")], "QuestionKey long, Text string")
    assert [r.status for r in answer_product_questions(asked, pages).collect()] == ["not_found"]


SHOP = ["Road Bikes", "Bikes", "Tires and Tubes", "Caps"]


@pytest.mark.parametrize("text, meant", [
    ("Clientes que compraron ROAD BIKES o caps", Audience(("Road Bikes", "Caps"))),
    ("Quienes compraron Bikes pero nunca Road Bikes", Audience(("Bikes",), ("Road Bikes",))),
    ("Gastaron más de 1.250,50 en Caps entre el 2024-01-01 y el 2024-02-01",
     Audience(("Caps",), spent_over=1250.5, start=dt.date(2024, 1, 1), end=dt.date(2024, 2, 1))),
    ("Gastaron más de 1,300", Audience(spent_over=1300.0)),
    ("con más de 3 pedidos desde el 2024-05-06", Audience(least_orders=4, start=dt.date(2024, 5, 6))),
    ("Compraron Caps y no han pedido nada desde el 2024-05-06", Audience(("Caps",), quiet_since=dt.date(2024, 5, 6))),
    ("Clientes que compraron teléfonos", "unknown_category"), ("¿Qué tal?", "not_understood"), (" ", "empty"), (None, "empty"),
    ("al menos 2 pedidos entre el 2024-02-30 y el 2024-03-01", "bad_period"),
    ("al menos 2 pedidos entre el 2024-03-02 y el 2024-03-01", "bad_period")])
def test_descriptions_of_audiences(text, meant):
    assert read_audience(text, SHOP) == meant


def test_customers_of_described_audiences(spark):
    t = bundle(spark, product=[product(1, cat="Caps"), product(2, cat="Bikes")],
               retail_customer=[customer(f"CID-{k}") for k in range(1, 5)] + [customer("CID-9", active=False)],
               retail_order=[order("a", "CID-1", "2024-01-10"), order("a", "CID-1", "2024-01-10"), order("b", "CID-1", "2024-03-10"),
                             order("c", "CID-2", "2024-01-20"), order("d", "CID-3", None), order("e", "CID-9", "2024-01-01"),
                             order("f", "CID-4", "2024-02-02")],
               order_line=[line("a", 1, "1", 1, 60), line("b", 1, "2", 1, 100), line("c", 1, "1", 1, 40), line("d", 1, "2", 1, 500),
                           line("e", 1, "1", 1, 900)])
    asked = {1: ("compraron Caps", {"CID-1", "CID-2"}), 2: ("compraron Caps pero nunca Bikes", {"CID-2"}),
             3: ("gastaron más de 50 en Caps", {"CID-1"}), 4: ("al menos 2 órdenes", {"CID-1"}),
             5: ("gastaron más de 90", {"CID-1", "CID-3"}), 6: ("no han pedido nada desde el 2024-02-01", {"CID-2"}),
             7: ("al menos 1 órdenes entre el 2024-03-01 y el 2024-03-31", {"CID-1"}), 8: ("gastaron más de 5000", {None}), 9: ("hola", {None})}
    rows = segments_from_questions(t, spark.createDataFrame([(k, text) for k, (text, _) in asked.items()], "QuestionKey long, Text string")).collect()
    got = {}
    for row in rows:
        got.setdefault(row.QuestionKey, set()).add(row.CustomerId)
    assert got == {k: ids for k, (_, ids) in asked.items()}
    assert {row.status for row in rows if row.QuestionKey == 9} == {"not_understood"}
