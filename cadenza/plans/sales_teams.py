"""Sales by team: what the customers of an employee and of everyone below brought in."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.hierarchy import totals_below
from cadenza.session import new_run_dir
from cadenza.sources.sinks import stage
from cadenza.sources.tables import read_table

MONEY = "decimal(20,2)"


def customer_revenue_by_employee(shopper: DataFrame, invoice: DataFrame) -> DataFrame:
    """Invoice totals summed per supporting employee; invoices are added up per customer first."""
    spent = invoice.groupBy("customer_id").agg(F.sum("total").alias("spent"))
    return (shopper.where(F.col("support_rep_id").isNotNull()).select("customer_id", "support_rep_id")
            .join(spent, "customer_id").groupBy(F.col("support_rep_id").alias("employee_id"))
            .agg(F.sum("spent").cast(MONEY).alias("own_revenue")))


def team_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each employee's own sales and those of the team: the employee and all who report there.

    People report directly or through any number of others. Each counts once, also where the chain
    runs in a circle or someone reports to themselves.
    """
    run, step = new_run_dir(spark, "team_sales", out_dir), count()
    staff, shopper, invoice = (read_table(spark, base_dir, n) for n in ("staff", "shopper", "invoice"))
    own = (staff.select("employee_id", "reports_to")
           .join(customer_revenue_by_employee(shopper, invoice), "employee_id", "left")
           .select(F.col("employee_id").alias("id"), F.col("reports_to").alias("parent"),
                   F.coalesce("own_revenue", F.lit(0)).cast(MONEY).alias("own_revenue")))
    own = stage(own, f"{run}/own_revenue")
    teams = totals_below(
        own.select("id", "parent", F.lit(1).cast("long").alias("team_size"), F.col("own_revenue").alias("team_revenue")),
        ["team_size", "team_revenue"], lambda df, name: stage(df, f"{run}/{next(step)}_{name}"))
    return own.join(teams, "id").select(F.col("id").alias("employee_id"), "own_revenue", "team_size", "team_revenue")


TEAM_SALES_SQL = """
WITH RECURSIVE own AS (
  SELECT e.employee_id, CAST(coalesce(sum(i.total), 0) AS DECIMAL(20,2)) AS own_revenue FROM staff e
  LEFT JOIN shopper c ON c.support_rep_id = e.employee_id LEFT JOIN invoice i ON i.customer_id = c.customer_id
  GROUP BY e.employee_id),
team(member, boss) AS (
  SELECT employee_id, employee_id FROM staff
  UNION SELECT t.member, b.employee_id FROM team t JOIN staff s ON s.employee_id = t.boss
        JOIN staff b ON b.employee_id = s.reports_to)
SELECT o.employee_id, o.own_revenue, count(*) AS team_size, CAST(sum(m.own_revenue) AS DECIMAL(20,2)) AS team_revenue
FROM own o JOIN team t ON t.boss = o.employee_id JOIN own m ON m.employee_id = t.member
GROUP BY o.employee_id, o.own_revenue
"""
