"""Parent chains: the category tree and account hierarchies.

Both tables store a parent pointer per row. Chains are resolved with
iterative joins on Spark, never by collecting the table:

* :func:`ancestor_pairs` expands every node to all of its ancestors, one
  level per round, keeping only pairs not seen before, so a cycle stops
  producing pairs once it has been walked round once.
* :func:`resolve_roots` finds each node's root by pointer jumping: every
  round each unresolved node jumps to its pointer's pointer, so a chain of
  length ``d`` resolves in ``log2(d)`` rounds; only unresolved nodes are
  joined again.

Every few rounds the state is checkpointed to the shared checkpoint folder,
which cuts the lineage, so a lost executor recomputes a few rounds, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.functions.keys import whole_number
from pedalytics.sources.sinks import ensure_checkpoint_dir
from pedalytics.sources.tables import RetailTables


#: Rounds between lineage cuts. Each round adds a join to the plan; cutting
#: every few rounds keeps plans short without writing every small round out.
CUT_EVERY = 4


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ancestor_pairs(edges: DataFrame, cut_every: int = CUT_EVERY) -> DataFrame:
    """All (node, anc, dist) pairs for an edge table (node, parent).

    ``parent`` must already name an existing node or be absent. A node on a
    cycle gets itself as an ancestor; dist is the shortest distance.
    """
    e = edges.select("node", "parent").where(F.col("parent").isNotNull())
    pairs = e.select("node", F.col("parent").alias("anc"), F.lit(1).alias("dist"))
    frontier = pairs
    rounds = 0
    while True:
        step = (frontier.alias("f").join(e.alias("e"), F.col("f.anc") == F.col("e.node"))
                .select(F.col("f.node"), F.col("e.parent").alias("anc"),
                        (F.col("f.dist") + 1).alias("dist"))
                .dropDuplicates(["node", "anc"]))
        new = step.join(pairs, ["node", "anc"], "left_anti")
        rounds += 1
        if rounds % cut_every == 0:
            new = _cut(new)
        if new.isEmpty():
            return pairs
        pairs = pairs.unionByName(new)
        if rounds % cut_every == 0:
            pairs = _cut(pairs)
        frontier = new


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Root and step count of each node of (node, parent); null in or into a cycle.

    ``parent`` must name an existing node or be null. A node without parent
    is its own root at 0 steps.
    """
    n_nodes = nodes.count()
    state = (nodes.select(
        "node",
        F.coalesce("parent", "node").alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("steps"),
        F.col("parent").isNull().alias("done")))
    state = _cut(state)
    while True:
        active = state.where(~F.col("done"))
        # A chain longer than the node count has looped; stop jumping then.
        if active.where(F.col("steps") <= n_nodes).isEmpty():
            break
        look = state.select(F.col("node").alias("p"), F.col("ptr").alias("p_ptr"),
                            F.col("steps").alias("p_steps"), F.col("done").alias("p_done"))
        jumped = (active.join(look, active.ptr == look.p)
                  .select("node", F.col("p_ptr").alias("ptr"),
                          (F.col("steps") + F.col("p_steps")).alias("steps"),
                          F.col("p_done").alias("done")))
        # Every round uses the state several times, so it is stored each time.
        state = _cut(state.where("done").unionByName(jumped))
    return state.select(
        "node",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("steps")).alias("steps"))


def account_root(t: RetailTables) -> DataFrame:
    """Each customer account's top account and the number of parent steps to it."""
    acc = t.customer_account.select("CustomerAccountId", "ParentAccountId")
    ids = acc.select(F.col("CustomerAccountId").alias("ParentAccountId"), F.lit(True).alias("ok"))
    nodes = (acc.join(ids, "ParentAccountId", "left")
             .select(F.col("CustomerAccountId").alias("node"),
                     F.when(F.col("ok"), F.col("ParentAccountId")).alias("parent")))
    roots = resolve_roots(nodes)
    return roots.select(F.col("node").alias("CustomerAccountId"),
                        F.col("root").alias("root_account_id"),
                        F.col("steps").cast("int").alias("levels"))


def category_edges(t: RetailTables) -> DataFrame:
    """(node, parent, name) of the category tree; unmatched parents dropped."""
    pc = t.product_category.select("CategoryID", "CategoryName",
                                   whole_number("ParentCategoryId").alias("pid"))
    ids = pc.select(F.col("CategoryID").alias("pid"), F.lit(True).alias("ok"))
    return (pc.join(ids, "pid", "left")
            .select(F.col("CategoryID").alias("node"),
                    F.when(F.col("ok"), F.col("pid")).alias("parent"),
                    F.col("CategoryName").alias("name")))


def category_top_groups(t: RetailTables) -> DataFrame:
    """(CategoryID, CategoryName, TopName): the root group of each category.

    Categories in or below a cycle have no top group and are absent.
    """
    edges = category_edges(t)
    pairs = ancestor_pairs(edges)
    roots = edges.where(F.col("parent").isNull()).select(
        F.col("node").alias("anc"), F.col("name").alias("TopName"))
    via = pairs.join(roots, "anc").select("node", "TopName")
    self_roots = roots.select(F.col("anc").alias("node"), "TopName")
    tops = via.unionByName(self_roots)
    return (edges.join(tops, "node")
            .select(F.col("node").alias("CategoryID"), F.col("name").alias("CategoryName"),
                    "TopName"))


def category_tree_spend(t: RetailTables) -> DataFrame:
    """Line revenue per category, including all descendant categories.

    Direct revenue comes from distinct lines whose product (numeric reading)
    sits in the category. ``depth`` counts parent steps to a root; a category
    in a parent cycle gets null depth and only its own revenue.
    """
    edges = category_edges(t)
    pairs = ancestor_pairs(edges)
    on_cycle = pairs.where(F.col("node") == F.col("anc")).select("node").distinct()
    root_nodes = edges.where(F.col("parent").isNull()).select(F.col("node").alias("anc"))
    reaches = (pairs.join(root_nodes, "anc", "left_semi").select("node")
               .unionByName(root_nodes.select(F.col("anc").alias("node"))).distinct())
    n_anc = pairs.groupBy("node").agg(F.count("*").alias("n_anc"))

    prod = t.product.select(F.col("ProductID").alias("pnum"),
                            whole_number("ProductCategoryID").alias("cat"))
    line_rev = (t.lines.select(whole_number("ProductId").alias("pnum"), "LineTotal")
                .join(prod, "pnum")
                .groupBy("cat").agg(F.sum("LineTotal").alias("direct")))
    direct = (edges.select("node", "name")
              .join(line_rev.withColumnRenamed("cat", "node"), "node", "left"))

    contrib = (pairs.join(on_cycle.withColumnRenamed("node", "anc"), "anc", "left_anti")
               .select(F.col("node").alias("desc"), "anc")
               .join(direct.select(F.col("node").alias("desc"), "direct"), "desc")
               .groupBy("anc").agg(F.sum("direct").alias("below")))
    out = (direct
           .join(contrib.withColumnRenamed("anc", "node"), "node", "left")
           .join(n_anc, "node", "left")
           .join(reaches.withColumn("reach", F.lit(True)), "node", "left"))
    # Sums of no rows are null; a category with no sold line has revenue 0.
    total = F.coalesce(F.col("direct"), F.lit(0)) + F.coalesce(F.col("below"), F.lit(0))
    return out.select(
        F.col("node").alias("CategoryID"),
        F.col("name").alias("CategoryName"),
        F.when(F.col("reach"), F.coalesce("n_anc", F.lit(0))).cast("int").alias("depth"),
        F.coalesce("direct", F.lit(0)).cast("decimal(28,2)").alias("direct_revenue"),
        total.cast("decimal(28,2)").alias("total_revenue"),
    )


# Reference SQL (DuckDB) over the raw tables, registered as views by name.

ACCOUNT_ROOT_SQL = """
WITH RECURSIVE a AS (SELECT CustomerAccountId AS id, ParentAccountId AS p FROM customer_account),
e AS (SELECT a.id, CASE WHEN b.id IS NOT NULL THEN a.p END AS parent FROM a LEFT JOIN a b ON b.id = a.p),
n AS (SELECT COUNT(*) AS n FROM e),
walk(start, cur, steps) AS (
  SELECT id, id, 0 FROM e
  UNION ALL
  SELECT w.start, e.parent, w.steps + 1 FROM walk w JOIN e ON e.id = w.cur
  WHERE e.parent IS NOT NULL AND w.steps <= (SELECT n FROM n)),
ends AS (SELECT w.start, w.cur AS root, w.steps FROM walk w JOIN e ON e.id = w.cur WHERE e.parent IS NULL)
SELECT e.id AS CustomerAccountId, ends.root AS root_account_id, CAST(ends.steps AS INTEGER) AS levels
FROM e LEFT JOIN ends ON ends.start = e.id
"""

CATEGORY_TREE_SPEND_SQL = """
WITH RECURSIVE pc AS (
  SELECT CategoryID AS id, CategoryName AS name,
         CASE WHEN regexp_full_match(trim(ParentCategoryId), '[0-9]+')
              THEN TRY_CAST(trim(ParentCategoryId) AS BIGINT) END AS pid
  FROM product_category),
e AS (SELECT pc.id, pc.name, CASE WHEN b.id IS NOT NULL THEN pc.pid END AS parent
      FROM pc LEFT JOIN pc b ON b.id = pc.pid),
n AS (SELECT COUNT(*) AS n FROM e),
anc(node, a, d) AS (
  SELECT id, parent, 1 FROM e WHERE parent IS NOT NULL
  UNION ALL
  SELECT anc.node, e.parent, anc.d + 1 FROM anc JOIN e ON e.id = anc.a
  WHERE e.parent IS NOT NULL AND anc.d <= (SELECT n FROM n)),
pairs AS (SELECT DISTINCT node, a FROM anc),
cyc AS (SELECT DISTINCT node FROM pairs WHERE node = a),
roots AS (SELECT id FROM e WHERE parent IS NULL),
reach AS (SELECT node FROM pairs WHERE a IN (SELECT id FROM roots) UNION SELECT id FROM roots),
lines AS (SELECT DISTINCT * FROM order_line),
rev AS (SELECT CASE WHEN regexp_full_match(trim(p.ProductCategoryID), '[0-9]+')
                    THEN TRY_CAST(trim(p.ProductCategoryID) AS BIGINT) END AS cat, SUM(l.LineTotal) AS r
        FROM lines l JOIN product p
          ON CASE WHEN regexp_full_match(trim(l.ProductId), '[0-9]+')
                  THEN TRY_CAST(trim(l.ProductId) AS BIGINT) END = p.ProductID
        GROUP BY 1),
direct AS (SELECT e.id, e.name, COALESCE(rev.r, 0) AS r FROM e LEFT JOIN rev ON rev.cat = e.id),
below AS (SELECT pairs.a AS id, SUM(direct.r) AS r FROM pairs JOIN direct ON direct.id = pairs.node
          WHERE pairs.a NOT IN (SELECT node FROM cyc) GROUP BY pairs.a),
nanc AS (SELECT node, COUNT(*) AS k FROM pairs GROUP BY node)
SELECT d.id AS CategoryID, d.name AS CategoryName,
  CAST(CASE WHEN d.id IN (SELECT node FROM reach) THEN COALESCE(nanc.k, 0) END AS INTEGER) AS depth,
  CAST(d.r AS DECIMAL(28,2)) AS direct_revenue,
  CAST(d.r + COALESCE(below.r, 0) AS DECIMAL(28,2)) AS total_revenue
FROM direct d LEFT JOIN below ON below.id = d.id LEFT JOIN nanc ON nanc.node = d.id
"""
