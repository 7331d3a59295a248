"""Stored tables and rankings by name, for analysts who write SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans import model
from pitwall.plans.pipeline import PRESENTATION, PROCESSED, Lakehouse
from pitwall.storage import create_layer, publish_folder, publish_query, write_overwrite

# Entities with enough scored finishes, ranked by their exact mean score.  Equal
# means are counted first, so the running total covers distinct means only.
RANKING = """
WITH figures AS (
  SELECT {key}, COUNT(*) AS total_races, SUM(calculated_points) AS total_points,
         COUNT(calculated_points) AS scored, AVG(calculated_points) AS mean
  FROM {layer}.calculated_race_results GROUP BY {key} HAVING COUNT(*) >= {min_races}
), means AS (
  SELECT mean, 1 + COALESCE(SUM(COUNT(*)) OVER (ORDER BY mean DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS place
  FROM figures GROUP BY mean
)
SELECT {key}, total_races, total_points, ((200 * total_points + scored) DIV (2 * scored)) / 100 AS avg_points,
       CAST(place AS INT) AS {rank}
FROM figures JOIN means ON figures.mean <=> means.mean
"""
VIEWS = {
    "v_dominant_drivers": {"key": "driver_name", "rank": "driver_rank", "min_races": 50},
    "v_dominant_teams": {"key": "team_name", "rank": "team_rank", "min_races": 100},
}


def publish_catalog(lake: Lakehouse, processed: str = PROCESSED, presentation: str = PRESENTATION) -> DataFrame:
    """Names the twelve stored tables, as ``layer.table``, and the two rankings; rows read through each name.

    A name follows its table: what later loads add, change or remove shows
    without publishing again.
    """
    spark, names = lake.spark, []
    for database in (processed, presentation):
        create_layer(spark, database)
    for table in model.ALL_TABLES:
        spec, layer = lake.specs[table], lake.layer_of(table)
        if not layer.exists(spec):
            write_overwrite(spark.createDataFrame([], spec.schema), layer, spec)
        database = presentation if table in model.PRESENTATION_TABLES else processed
        publish_folder(spark, f"{database}.{table}", layer.path(spec), spec.schema)
        names.append((table, database))
    for view, figures in VIEWS.items():
        publish_query(spark, view, RANKING.format(layer=presentation, **figures))
        names.append((view, None))
    counts = [spark.table(f"{database}.{name}" if database else name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("relation_name"), F.lit(database).cast("string").alias("layer"), "row_count")
              for name, database in names]
    return reduce(DataFrame.unionByName, counts)
