import pytest
from pyspark.sql import functions as F

from starforge.jobs import common as C
from starforge.jobs import registry, sales
from starforge.jobs.warehouse import refresh_warehouse
from starforge.sources.tables import read_table, write_table


def test_refresh_twice_gives_the_same_tables(spark, sf_small):
    first = {(r.layer, r.table_name): r.row_count for r in refresh_warehouse(spark, sf_small).collect()}
    second = {(r.layer, r.table_name): r.row_count for r in refresh_warehouse(spark, sf_small).collect()}
    assert first == second
    assert first[("bronze", "day")] == 3654 and first[("silver", "day")] == 3654
    assert first[("bronze", "week")] == 525 and first[("silver", "month")] == 121
    rows = C.registration_rows(spark, sf_small)
    bound = rows.where(F.size("cells") == 28).count()
    assert first[("bronze", "ev_registration")] == bound == first[("silver", "ev_registration")]
    assert first[("gold", "fact_registration")] == bound
    assert first[("gold", "dim_location")] == registry.run_dim_location(spark, sf_small).count()
    assert first[("gold", "dim_make_model")] == registry.run_dim_make_model(spark, sf_small).count()
    assert first[("bronze", "sales_csv")] == sales.run_read_sales_csv(spark, sf_small).count()
    assert first[("silver", "sales")] == 96 * C.sales_wide(spark, sf_small).count()
    assert read_table(spark, "gold", "fact_registration").count() == bound


def test_refresh_fails_on_a_wrong_calendar(spark, sf_small):
    with pytest.raises(AssertionError):
        refresh_warehouse(spark, sf_small, start="2020-01-01", end="2020-12-31")


def test_results_outlive_a_later_write(spark, sf_small, sf_mid):
    first = registry.run_dim_location(spark, sf_small)
    before = first.count()
    second = registry.run_dim_location(spark, sf_mid)
    assert first.count() == before < second.count() == read_table(spark, "gold", "dim_location").count()


def test_reports_follow_their_inputs(spark, sf_mid, scratch):
    folder = f"{scratch}/partial"
    rows = C.registration_rows(spark, sf_mid)
    C.registration_exports(spark, sf_mid).write.parquet(f"{folder}/registration_exports.parquet")
    rows.where("row_index % 2 = 0").write.parquet(f"{folder}/registration_rows.parquet")
    counted = lambda where: registry.run_vehicles_by_make_model_year(spark, where).agg(F.sum("vehicles")).first()[0]
    half = counted(folder)
    rows.where("row_index % 2 = 1").write.mode("append").parquet(f"{folder}/registration_rows.parquet")
    assert half < counted(folder) == counted(sf_mid)
