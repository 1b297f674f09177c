"""Orders without lines at departure, as files of orders and lines arrive."""

from datetime import datetime, timedelta

from fleetplan.schemas import TABLE_SCHEMAS
from fleetplan.streaming.intake import intake_counts, run_intake
from fleetplan.streaming.missing_lines import missing_lines, run_line_watch

LEAVES = datetime(2026, 1, 5, 8)


def test_each_order_is_reported_once_also_after_a_restart(spark, tmp_path):
    def land(table, folder, rows):
        names = TABLE_SCHEMAS[table].fieldNames()
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLE_SCHEMAS[table]).coalesce(1).write.parquet(f"{tmp_path}/{table}/{folder}")

    def order(i, hours, plan=1):
        return {"order_id": i, "plan_id": plan, "ingested_at": LEAVES + timedelta(hours=hours)}

    def line(i, order_id, hours):
        return {"line_id": i, "order_id": order_id, "product_id": 1, "ingested_at": LEAVES + timedelta(hours=hours)}

    plans = spark.createDataFrame([(1, LEAVES + timedelta(hours=5)), (2, LEAVES + timedelta(days=1))], "plan_id long, departure timestamp_ntz")

    def watch():
        run_line_watch(spark, f"{tmp_path}/delivery_orders/*/*.parquet", f"{tmp_path}/order_lines/*/*.parquet", f"{tmp_path}/state", f"{tmp_path}/checkpoint")
        return [sorted(r["order_id"] for r in missing_lines(spark, f"{tmp_path}/state", plans, now).collect()) for now in (LEAVES, None)]

    # 1 has a line in time, twice; 2 none; 3 a late one; 4 came late; 5 has no known plan; 6 leaves a day later.
    land("delivery_orders", "a", [order(1, -9), order(2, -9), order(3, 0), order(5, -9, plan=7), order(6, -9, plan=2)])
    land("order_lines", "a", [line(1, 1, 0), line(1, 1, 0), line(2, 8, -9)])
    assert watch() == [[2, 3], [2, 3, 6]]
    # 8 comes after its line, which counts.
    land("delivery_orders", "b", [order(4, 1), order(8, -1)])
    land("order_lines", "b", [line(3, 3, 1), line(4, 6, 20)])
    assert watch() == [[2, 3], [2, 3]]
    assert watch() == [[2, 3], [2, 3]]
