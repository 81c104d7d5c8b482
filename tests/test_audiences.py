"""Segments from callers' SQL: statuses, repeated rows and isolation."""

from __future__ import annotations

from collections import Counter

import pytest

from pedalytics.operators import audiences as A

FIELDS = "FirstName, LastName, PrimaryEmail, 'Helmets' AS FavoriteCategory"


@pytest.mark.parametrize("sql, reads", [
    ("select 1", True), ("-- who\n WITH x AS (SELECT 1) SELECT * FROM x;", True), ("SELECT 'drop; delete from t'", True),
    ("SELECT `into` FROM t", True), ("DROP TABLE t", False), ("SELECT 1; DROP TABLE t", False),
    ("SELECT * INTO copy FROM t", False), ("WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x", False),
    ("WITH x AS (SELECT 1) DELETE FROM t", False), ("WITH x AS (SELECT 1) UPDATE t SET a = 1", False), ("--", False)])
def test_only_reading_statements_pass(sql, reads):
    assert A.only_reads(sql) is reads


def test_each_statement_gets_its_segment_or_the_reason(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    statements = [
        (1, f"SELECT {FIELDS} FROM retail_customer"), (2, None), (3, "  "), (4, "DELETE FROM retail_customer"),
        (5, "SELECT nothing FROM retail_customer"), (6, "SELECT FirstName FROM retail_customer"),
        (7, f"SELECT {FIELDS} FROM retail_customer WHERE 1 = 0"),
        (8, "SELECT 'x' AS favoritecategory, NULL AS LASTNAME, 7 AS FirstName, '' AS PrimaryEmail UNION ALL SELECT 'x', NULL, 7, ''"),
        (9, f"SELECT {FIELDS} FROM parquet.`{root}/retail_customer.parquet`"),
        (10, "SELECT reflect('java.lang.Math', 'abs', 1) AS FirstName, '' LastName, '' PrimaryEmail, '' FavoriteCategory"),
        (11, "SELECT raise_error('x') AS FirstName, '' LastName, '' PrimaryEmail, '' FavoriteCategory")]
    got = A.segments_from_sql(spark, root, spark.createDataFrame(statements, "QueryKey long, sql string"), f"{scratch}/s").collect()
    people = spark.read.parquet(f"{root}/retail_customer.parquet").collect()
    assert Counter(tuple(r)[2:] for r in got if r.QueryKey == 1) == Counter(
        (p.FirstName or "", p.LastName or "", p.PrimaryEmail or "", "Helmets") for p in people)
    none = (None,) * 4
    assert Counter(tuple(r) for r in got if r.QueryKey != 1) == Counter([
        (2, "empty", *none), (3, "empty", *none), (4, "not_read_only", *none), (5, "failed", *none),
        (6, "wrong_columns", *none), (7, "ok", *none), *[(8, "ok", "7", "", "", "x")] * 2, (9, "failed", *none),
        (10, "failed", *none), (11, "failed", *none)])
