"""Repairs of misspelt location codes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlanes.functions.orders import order_weight, total


def compared_form(code: Column) -> Column:
    """``code`` without spaces at its ends and with A-Z in lower case."""
    return F.translate(F.trim(code), string.ascii_uppercase, string.ascii_lowercase)


def _near_forms(form: Column) -> Column:
    """``form`` and every text that one deletion makes of it.  Two texts at most one edit apart share one of these."""
    shorter = F.transform(
        F.filter(F.sequence(F.lit(0), F.length(form)), lambda i: i > 0),
        lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))),
    )
    return F.array_distinct(F.concat(F.array(form), shorter))


def location_code_repairs(shipments: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each code without a region that orders use: the known codes nearest to it, at most one edit away, with
    the orders and the weight that a repair would recover.  All ties stay.

    Codes meet on a shared near form, so only similar codes are ever compared."""
    named = shipments.select(order_weight().alias("weight"), F.array("origin", "destination").alias("ends")).select(
        "weight", F.explode(F.array_distinct("ends")).alias("unknown_code")
    )
    used = named.groupBy("unknown_code").agg(
        F.count(F.lit(1)).alias("n_orders"), total("weight").alias("weight")
    )
    unknown = used.join(lookup.select(F.col("location").alias("unknown_code")), "unknown_code", "left_anti")
    unknown = unknown.withColumn("form", compared_form(F.col("unknown_code")))
    known = lookup.select(
        F.col("location").alias("known_code"), "region", compared_form(F.col("location")).alias("known_form")
    )
    pairs = (
        unknown.withColumn("near", F.explode(_near_forms(F.col("form"))))
        .join(known.withColumn("near", F.explode(_near_forms(F.col("known_form")))), "near")
        .withColumn("distance", F.levenshtein("form", "known_form"))
        .where(F.col("distance") <= 1)
        .select("unknown_code", "known_code", "distance", "region", "n_orders", "weight")
        .distinct()
    )
    nearest = pairs.groupBy("unknown_code").agg(F.min("distance").alias("distance"))
    return pairs.join(nearest, ["unknown_code", "distance"], "left_semi").select(*pairs.columns)
