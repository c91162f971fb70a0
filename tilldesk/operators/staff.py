"""Staff whose sales differ from those of the other sellers in their shop.

Four habits can hide theft at the till: voiding one's own sales, giving discounts, editing sales afterwards and dating
them back. What share of sales is usual differs from shop to shop, so each seller is held against the rest of the same shop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A seller is reported from this many standard errors above the colleagues on, about one in 4,000 by chance,
STANDARD_ERRORS = 3.5
#: and from this many times their rate on, so that small differences over very many sales do not count.
TIMES_USUAL = 1.5

#: Sales that count as cases of each habit.
HABITS = {
    "own_voids": "deleted_at is not null and updated_by = created_by",
    "discounts": "discount > 0",
    "edits": "is_edited",
    "backdating": "is_backdated",
}


def _angle(cases: Column, sales: Column) -> Column:
    """A share of sales as an angle, whose spread does not depend on how common the cases are (after Anscombe)."""
    return 2 * F.asin(F.sqrt((cases + 0.375) / (sales + 0.75)))


def unusual_sellers(users: DataFrame, tx: DataFrame, standard_errors: float = STANDARD_ERRORS, times_usual: float = TIMES_USUAL) -> DataFrame:
    """One row per staff account (owners aside) and habit, with its share of sales, that of all other sellers, and a verdict.

    ``tx`` are all sales, voided ones included. ``distance`` counts standard errors above the others' share; it is null
    for accounts without sales and in shops where nobody else sells, and these are never unusual. Sales are counted per
    task before they move, so a shop may hold most of all sales.
    """
    sold = tx.where("created_by is not null").groupBy("tenant_id", F.col("created_by").alias("user_id")).agg(
        F.count("*").alias("sales"), *(F.count_if(F.expr(case)).alias(habit) for habit, case in HABITS.items()))
    counted = sold.select("tenant_id", "user_id", "sales", F.explode(F.create_map(
        *(x for habit in HABITS for x in (F.lit(habit), F.col(habit))))).alias("habit", "cases"))
    shops = counted.groupBy("tenant_id", "habit").agg(F.sum("sales").alias("_sales"), F.sum("cases").alias("_cases"))
    staff = users.where("role <> 'owner'").select("tenant_id", F.col("id").alias("user_id"), "name", "role", F.explode(
        F.array(*map(F.lit, HABITS))).alias("habit"))
    known = staff.join(counted, ["tenant_id", "user_id", "habit"], "left").join(shops, ["tenant_id", "habit"], "left").na.fill(
        0, ["sales", "cases", "_sales", "_cases"])
    others = known.withColumn("other_sales", F.col("_sales") - F.col("sales")).withColumn("other_cases", F.col("_cases") - F.col("cases"))
    sales, cases, other_sales, other_cases = (F.col(c) for c in ("sales", "cases", "other_sales", "other_cases"))
    error = F.sqrt(1 / (sales + 0.5) + 1 / (other_sales + 0.5))
    distance = F.when((sales > 0) & (other_sales > 0), (_angle(cases, sales) - _angle(other_cases, other_sales)) / error)
    clear = (F.col("distance") >= standard_errors) & (cases * other_sales >= times_usual * other_cases * sales)
    return others.withColumn("distance", distance).select(
        "tenant_id", "user_id", "name", "role", "habit", "sales", "cases", F.try_divide(cases, sales).alias("rate"),
        "other_sales", F.try_divide(other_cases, other_sales).alias("other_rate"), "distance", F.coalesce(clear, F.lit(False)).alias("unusual"))
