"""Does churn really differ between the values of a customer attribute?

Pearson's chi-square test of independence for each attribute, with Cramer's V
as the strength of the link: with many customers even a trifling difference is
significant, so both are needed to tell a driver from noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.numeric import chi_square_p_value

ATTRIBUTES = ["plan_name", "billing_cycle", "industry", "company_size", "acquisition_channel"]


def churn_driver_tests(customers: DataFrame, attributes=ATTRIBUTES) -> DataFrame:
    """Chi-square test of churn by each attribute, over the customers where it is
    known and the churn flag is 0 or 1; values count as stored.

    ``chi_square``, ``degrees_of_freedom``, ``p_value`` and ``cramers_v`` are NULL
    where an attribute has fewer than two values or only one class of customers.
    The table is scanned once and reduced to one row per combination of values
    before the attributes are taken apart.
    """
    counts = customers.where(F.col("is_churned").isin(0, 1)).groupBy(*attributes).agg(
        F.count("*").alias("n"), F.sum("is_churned").alias("churned")
    )
    each = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]))
    levels = counts.select(each.alias("level"), "n", "churned").groupBy("level.attribute", "level.value").agg(
        F.sum("n").alias("n"), F.sum("churned").alias("churned")
    )
    whole = Window.partitionBy("attribute")
    # An attribute without any known value keeps its row: only the sums leave NULL out.
    known = F.col("value").isNotNull()
    share = F.sum(F.when(known, F.col("churned"))).over(whole) / F.sum(F.when(known, F.col("n"))).over(whole)
    expected = F.col("n") * F.col("share")
    cells = levels.withColumn("share", share).withColumn(
        "part", F.when(known, F.try_divide((F.col("churned") - expected) ** 2, expected * (1 - F.col("share"))))
    )
    tests = cells.groupBy("attribute").agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("customers"),
        F.count("value").alias("levels"),
        F.sum("part").alias("part"),
    )
    every = customers.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    tests = every.join(tests, "attribute", "left").fillna(0, ["customers", "levels"])
    tests = tests.withColumn("chi_square", F.when(F.col("levels") > 1, F.col("part")))
    degrees = F.when(F.col("chi_square").isNotNull(), F.col("levels") - 1)
    return tests.select(
        "attribute",
        "customers",
        "levels",
        "chi_square",
        degrees.alias("degrees_of_freedom"),
        F.when(F.col("chi_square").isNotNull(), chi_square_p_value(F.col("chi_square"), degrees)).alias("p_value"),
        F.sqrt(F.col("chi_square") / F.col("customers")).alias("cramers_v"),
    )
