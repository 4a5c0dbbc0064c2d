"""Reports that analysts and BI tools query by name.

Reports are computed from the stored lake, written as tables of their own and published as views
that outlast the session. A reader of ``vw_<report>`` never starts the report's computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from workforce_lake import jobs
from workforce_lake.plans.serving import publish_view
from workforce_lake.plans.workforce import Workforce
from workforce_lake.sources.storage import table_path, write_parquet

REPORTS = {report.__name__: report for report in (
    jobs.attrition_by_department, jobs.attrition_by_survey_scores, jobs.headcount_cube, jobs.workforce_kpis,
    jobs.satisfaction_by_department, jobs.daily_attendance, jobs.department_monthly_hours, jobs.overtime_by_employee,
    jobs.company_closure_days, jobs.absence_days_per_employee, jobs.sheet_cell_quality, jobs.silver_null_profile)}


def publish_reports(spark: SparkSession, bronze_root: str, silver_root: str, report_root: str,
                    names: Sequence[str] = tuple(REPORTS)) -> DataFrame:
    """Compute the named reports from stored bronze and silver, replace ``<report_root>/<name>`` and
    publish ``vw_<name>``.

    Returns ``report_name`` and ``cnt_rows``, counted through the view in another session. A name that
    isn't in ``REPORTS`` raises ``ValueError`` before anything is written.
    """
    unknown = sorted(set(names) - set(REPORTS))
    if unknown:
        raise ValueError(f"no such reports: {', '.join(unknown)}")
    lake = Workforce.from_lake(spark, bronze_root, silver_root)
    for name in names:
        path = table_path(report_root, name)
        write_parquet(REPORTS[name](spark, lake), path)
        publish_view(spark, f"vw_{name}", path)
    reader = spark.newSession()
    return spark.createDataFrame([(n, reader.table(f"vw_{n}").count()) for n in names], "report_name string, cnt_rows bigint")
