"""Retail queries over stores, employees, sales and employee name lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.functions.expressions import ci_ai, decimal_round
from stationmaster.operators.relational import group_spellings, keep_latest
from stationmaster.plans.duck import ci


def high_performers(employees: DataFrame, threshold: int = 3, inclusive: bool = False) -> DataFrame:
    """Employee rows with a review above `threshold` (or at it when inclusive), best first."""
    r = F.col("performance_review")
    cond = r >= threshold if inclusive else r > threshold
    return employees.where(cond).select("employee_id", "performance_review").orderBy(r.desc())


HIGH_PERFORMERS_SQL = """
SELECT employee_id, performance_review FROM employee_data WHERE performance_review > 3 ORDER BY 2 DESC
"""


def top_stores(stores: DataFrame, k: int = 3) -> DataFrame:
    """The k stores with the most monthly transactions; ties by store_id."""
    return (
        stores.orderBy(
            F.col("total_monthly_transaction").desc_nulls_last(), F.col("store_id").asc_nulls_last()
        )
        .limit(k)
        .select("store_id", F.col("store_name").alias("top_three_stores"), "total_monthly_transaction")
    )


TOP_STORES_SQL = """
SELECT store_id, store_name AS top_three_stores, total_monthly_transaction FROM stores_data
ORDER BY total_monthly_transaction DESC NULLS LAST, store_id NULLS LAST LIMIT 3
"""


def average_sales_by_product(sales: DataFrame) -> DataFrame:
    """Mean sale amount per product, rounded to a whole number; products grouped ignoring case and accents."""
    exact = sales.groupBy("product").agg(
        F.sum("total_amount").alias("_s"), F.count("total_amount").alias("_n")
    )
    g = group_spellings(exact, "product", F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    return g.select(
        "product",
        decimal_round(F.try_divide(F.col("_s"), F.col("_n").cast(T.DecimalType(20, 0))), 0, 14).alias("average"),
    ).orderBy(F.col("average").desc_nulls_last())


AVERAGE_SALES_BY_PRODUCT_SQL = f"""
SELECT min(product) AS product,
       (CASE WHEN count(total_amount) = 0 THEN NULL ELSE
        sign(sum((total_amount*100)::BIGINT)) * ((2 * abs(sum((total_amount*100)::BIGINT)) + 100 * count(total_amount))
        // (200 * count(total_amount))) END)::DECIMAL(14,0) AS average
FROM sales_data GROUP BY {ci('product')} ORDER BY average DESC NULLS LAST
"""


def common_employees(left: DataFrame, right: DataFrame, on: str = "fname") -> DataFrame:
    """Distinct (fname, lname) of `left` rows whose `on` value occurs in `right`.

    Matching and distinctness ignore case and accents; each distinct pair is
    spelled by its smallest spelling.
    """
    keys = right.select(ci_ai(on).alias("_m")).where(F.col("_m").isNotNull()).distinct()
    matched = left.join(keys, ci_ai(left[on]) == keys["_m"], "left_semi")
    pairs = matched.groupBy(ci_ai("fname").alias("_f"), ci_ai("lname").alias("_l")).agg(
        F.min(F.struct("fname", "lname")).alias("_p")
    )
    return pairs.select(F.col("_p.fname").alias("fname"), F.col("_p.lname").alias("lname"))


COMMON_EMPLOYEES_SQL = f"""
SELECT fname, lname FROM (
  SELECT fname, lname, row_number() OVER (PARTITION BY {ci('fname')}, {ci('lname')} ORDER BY fname, lname NULLS FIRST) AS rn
  FROM new_employees e
  WHERE {ci('fname')} IN (SELECT {ci('fname')} FROM new_employees1 WHERE fname IS NOT NULL))
WHERE rn = 1
"""


def dedup_employees(employees: DataFrame) -> DataFrame:
    """Keep only the largest indx among rows with equal first and last name."""
    return keep_latest(employees, ["fname", "lname"], "indx")


DEDUP_EMPLOYEES_SQL = f"""
SELECT indx, fname, lname FROM new_employees e
WHERE fname IS NULL OR lname IS NULL OR indx IS NULL OR NOT EXISTS (
  SELECT 1 FROM new_employees o WHERE {ci('o.fname')} = {ci('e.fname')} AND {ci('o.lname')} = {ci('e.lname')}
    AND o.indx > e.indx)
"""
