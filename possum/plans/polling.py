"""What a location's polled document refers to: employees, tenders, tax rates and menu items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.operators.versioning import latest
from possum.plans.checks import CheckDocument
from possum.plans.feeds import tax_rate_names
from possum.plans.flat import current_dimension, shifts_current
from possum.plans.reports import closed_checks

SHIFT_DAYS = 30  # a document covers the shifts of so many days before its own


def configuration_rows(doc: CheckDocument, start=None, end=None, locations=None) -> DataFrame:
    """location_id, fiscal_date, kind, id, name of everything that the documents in scope refer to."""
    day = ["location_id", "fiscal_date"]
    checks = closed_checks(doc, start, end, locations).where("unpaid = 0").select("check_id", *day, "employee_id")
    on_checks = lambda df, column: df.select("check_id", F.col(column).alias("id")).join(checks, "check_id").select(*day, "id")
    taxes = doc.item_taxes.select("check_id", "tax_rate_id").union(doc.fee_taxes.select("check_id", "tax_rate_id"))
    shifts = shifts_current(doc.log).select("location_id", "employee_id", "fiscal_date").distinct()
    worked = shifts.withColumn("fiscal_date", F.explode(F.sequence("fiscal_date", F.date_add("fiscal_date", SHIFT_DAYS)))).join(checks.select(day).distinct(), day)
    used = {"menu_item": on_checks(doc.items, "menu_item_id"), "tender": on_checks(doc.payments, "payment_method_id"), "tax": on_checks(taxes, "tax_rate_id"),
            "employee": checks.select(*day, F.col("employee_id").alias("id")).union(worked.select(*day, "employee_id"))}
    person = F.concat_ws(" ", F.nullif(F.trim("first_name"), F.lit("")), F.nullif(F.trim("last_name"), F.lit("")))
    names = {"menu_item": current_dimension(doc.log, "menu_item").select("id", "name"), "tender": latest(doc.log.read("payment_method_changes"), ["id"]).select("id", "name"),
             "tax": tax_rate_names(CheckDocument(doc.spark, doc.log.root)), "employee": current_dimension(doc.log, "employee").select("id", person.alias("name"))}
    with_kind = lambda frames: reduce(DataFrame.union, [df.select(F.lit(kind).alias("kind"), *df.columns) for kind, df in frames.items()])
    found = with_kind(used).where("id <> -1").distinct().join(with_kind(names), ["kind", "id"], "left")
    name = F.trim(F.translate("name", ",", ""))
    return found.select(*day, "kind", "id", F.coalesce(F.nullif(name, F.lit("")), F.lit("None")).alias("name"))


def poll_configuration(spark: SparkSession, root: str, start=None, end=None, locations=None) -> DataFrame:
    """Employees, tenders, tax rates and menu items behind each location's polled document of a day."""
    return configuration_rows(CheckDocument(spark, root, start=start, end=end, locations=locations), start, end, locations)
