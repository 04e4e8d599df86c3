"""Studio network: developers and publishers linked through the apps they made or published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.graph import connected_components
from sluice.plans.common import catalog_of_run
from sluice.plans.sqlparts import current_catalog_cte


def _named(c):
    return c.isNotNull() & (c != "")


def studio_network_components(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Each studio name with its component (smallest connected name) and the component's size."""
    apps = catalog_of_run(spark, folder, run_date, ["developer", "publisher"])
    dev, pub = F.col("developer"), F.col("publisher")
    edges = apps.where(_named(dev) & _named(pub)).select(dev.alias("src"), pub.alias("dst")).distinct()
    nodes = apps.select(F.explode(F.array(dev, pub)).alias("node")).where(_named(F.col("node"))).distinct()
    comps = connected_components(edges, nodes)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("studio"), "component", "component_size")


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

STUDIO_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {current_catalog_cte(["developer", "publisher"])},
links AS (SELECT developer AS a, publisher AS b FROM cur
          WHERE developer IS NOT NULL AND developer <> '' AND publisher IS NOT NULL AND publisher <> ''),
edges AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
nodes AS (SELECT developer AS node FROM cur WHERE developer IS NOT NULL AND developer <> ''
          UNION SELECT publisher FROM cur WHERE publisher IS NOT NULL AND publisher <> ''),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS studio, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
