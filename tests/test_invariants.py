"""Plan and partitioning invariants of the core jobs."""

import pytest
from pyspark.sql import functions as F

import compare
from starforge.jobs import common as C
from starforge.jobs import registry
from starforge.plans import star
from starforge.plans.current import current_registrations, with_export_time
from starforge.plans.registrations import bound_rows, clean_registrations

def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def core_plans(spark, data_dir):
    from starforge.plans import current as cur
    from starforge.plans import sales as sal

    clean = C.clean(spark, data_dir)
    timed = C.clean_timed(spark, data_dir)
    lines = C.sales_csv_lines(spark, data_dir)
    return {
        "clean": clean,
        "fact": star.fact_registration(C.clean(spark, data_dir, keep=["updated_at"])),
        "dim_car": star.dim_car(clean),
        "current": cur.current_registrations(timed),
        "history": cur.registration_history(timed),
        "export_row_audit": registry.export_row_audit(
            C.registration_rows(spark, data_dir), C.registration_exports(spark, data_dir), C.export_columns(spark, data_dir)
        ),
        "latest_sales": sal.latest_restated_sales(sal.read_sales_csv(lines)),
        "unpivot": sal.unpivot_monthly_sales(C.sales_wide(spark, data_dir)),
    }


@pytest.mark.parametrize("name", ["clean", "fact", "dim_car", "current", "history", "export_row_audit",
                                  "latest_sales", "unpivot"])
def test_core_plans_run_without_python(spark, sf_small, name):
    df = core_plans(spark, sf_small)[name]
    assert "EvalPython" not in plan_text(df)


def test_fact_plan_has_no_join_and_pushes_width_filter(spark, sf_small):
    fact = star.fact_registration(C.clean(spark, sf_small, keep=["updated_at"]))
    text = plan_text(fact)
    assert "Join" not in text and "EvalPython" not in text
    assert "size(cells" in text


def test_results_survive_repartitioning(spark, sf_small):
    rows = C.registration_rows(spark, sf_small)
    exports = C.registration_exports(spark, sf_small)

    def current(r):
        return current_registrations(with_export_time(clean_registrations(bound_rows(r), keep=["updated_at"]), exports))

    a = compare.spark_rows(current(rows))
    b = compare.spark_rows(current(rows.repartition(5, F.rand(7))))
    assert a == b
    d1 = compare.spark_rows(star.dim_location(clean_registrations(bound_rows(rows))))
    d2 = compare.spark_rows(star.dim_location(clean_registrations(bound_rows(rows.repartition(3)))))
    assert d1 == d2
