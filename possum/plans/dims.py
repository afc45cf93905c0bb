"""Current reference dimensions as reports join them: fact FKs hold the
natural key and reports use today's version, so old sales show current names."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.functions.values import clean_text, full_name
from possum.plans.flat import current_dimension
from possum.sources.changelog import ChangeLog


class Dimensions:
    def __init__(self, spark: SparkSession, root: str):
        self.log = ChangeLog(spark, root)

    @classmethod
    def of(cls, log: ChangeLog) -> "Dimensions":
        """Dimensions over an existing change-log reader."""
        return cls(log.spark, log.root)

    @cached_property
    def menu_items(self) -> DataFrame:
        return current_dimension(self.log, "menu_item").select(
            F.col("id").alias("menu_item_id"), F.col("name").alias("menu_name_raw"),
            F.trim("name").alias("menu_name"), "menu_item_name_id", "report_category_id",
            "report_category_name", "cogs_category_name", "price", "is_active")

    @cached_property
    def locations(self) -> DataFrame:
        return current_dimension(self.log, "location").select(
            F.col("id").alias("location_id"), F.col("name").alias("location_name"),
            "organization_id", "tz_name", "fiscal_day_start")

    @cached_property
    def organizations(self) -> DataFrame:
        return current_dimension(self.log, "organization").select(
            F.col("id").alias("organization_id"), F.trim("name").alias("organization_name"),
            "start_of_payroll_week", "start_of_biz_week")

    @cached_property
    def employees(self) -> DataFrame:
        return current_dimension(self.log, "employee").select(
            F.col("id").alias("employee_id"), "first_name", "last_name",
            full_name("first_name", "last_name").alias("employee_name"),
            F.col("location_id").alias("employee_location_id"),
            F.col("job_position_id").alias("employee_job_position_id"),
            F.col("organization_id").alias("employee_organization_id"), "is_active")

    @cached_property
    def job_positions(self) -> DataFrame:
        return current_dimension(self.log, "job_position").select(
            F.col("id").alias("job_position_id"), F.col("name").alias("job_name"),
            "category_name", "default_rate", "pay_rate_basis", "is_training")

    @cached_property
    def overtime_rules(self) -> DataFrame:
        return current_dimension(self.log, "overtime_rule")

    def employee_name(self, id_col: str, alias: str) -> DataFrame:
        """(employee id, 'First Last') pairs for joining one employee role."""
        return self.employees.select(F.col("employee_id").alias(id_col),
                                     F.col("employee_name").alias(alias))


def name_or_none(col: str):
    return clean_text(col)
