"""Clean names: one spelling for each driver and team, whatever the deliveries wrote."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import full_name, struct_field
from pitwall.operators import latest_by_key
from pitwall.sources import DropSource

# All characters with the Unicode property White_Space.
SPACES = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SPACE = re.compile(f"[{''.join(map(chr, SPACES))}]+")


def tidy(name: str) -> str:
    """Composed characters, single spaces and none at the ends; case stays."""
    return SPACE.sub(" ", unicodedata.normalize("NFC", name)).strip(" ")


@F.pandas_udf(T.StringType())
def tidy_names(names: pd.Series) -> pd.Series:
    return names.map(tidy)


def delivered_names(source: DropSource) -> DataFrame:
    """Every name of every driver and team with the drops that gave it; missing names are left out."""
    name = full_name(struct_field("name", "forename"), struct_field("name", "surname"))

    def named(table: str, entity: str, column: Column) -> DataFrame:
        return source.read(table).select(F.lit(table).alias("table_name"), F.col(entity).alias("entity_id"),
                                         column.alias("name"), "file_date")

    rows = named("drivers", "driverId", name).unionByName(named("constructors", "constructorId", F.col("name")))
    return rows.where("name IS NOT NULL").groupBy("table_name", "entity_id", "name").agg(F.max("file_date").alias("file_date"))


def clean_names(source: DropSource) -> DataFrame:
    """Per entity and delivered spelling, the clean name: the tidy form of the latest one.

    ``change`` tells a mere respelling from a new name, ``shared_by`` how many
    entities have that clean name, whatever its case.  Only distinct names are
    tidied.
    """
    names = delivered_names(source)
    forms = names.select("name").distinct().select("name", tidy_names("name").alias("tidy"))
    names = names.join(forms, "name")
    entity = ["table_name", "entity_id"]
    clean = latest_by_key(names.select(*entity, "file_date", F.col("tidy").alias("clean_name")), entity).drop("file_date")
    clean = clean.withColumn("folded", F.lower("clean_name"))
    shared = clean.groupBy("table_name", "folded").agg(F.count(F.lit(1)).alias("shared_by"))
    change = (F.when(F.col("name") == F.col("clean_name"), "same")
              .when(F.lower("tidy") == F.col("folded"), "respelled").otherwise("renamed"))
    return names.join(clean, entity).join(shared, ["table_name", "folded"]).select(
        *entity, "name", "clean_name", change.alias("change"), "shared_by")
