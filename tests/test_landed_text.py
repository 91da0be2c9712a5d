"""Text exports are parsed once, however often cleaning passes over their rows; all rows are made up for the test."""

from __future__ import annotations

from basketry.plans import intake
from basketry.sources.raw import SOURCE_SCHEMAS, TEXT
from basketry.sources.store import TableStore

ROWS = {
    "departments": ["1,dairy"],
    "aisles": ["1,milk"],
    "products": ["1,Whole Milk,1,1"],
    "shop_orders": ["1,1,prior,1.0,2,9,,a.csv,2024-01-01 00:00:00", "2,1,prior,2.0,3,n/a,4.0,a.csv,2024-01-01 00:00:00"],
    "order_lines_prior": ["1,1,1,0,b.csv,2024-01-01 00:00:00"] * 2 + ["2,1,1,1,b.csv,2024-01-01 00:00:00"],
    "order_lines_train": ["1,x,1,0,c.csv,2024-01-01 00:00:00"],
}


def test_cleaning_starts_from_parsed_rows(spark, tmp_path, monkeypatch):
    for name, rows in ROWS.items():
        (tmp_path / f"{name}.csv").write_text("\n".join([",".join(SOURCE_SCHEMAS[name].fieldNames()), *rows]) + "\n")
    store = TableStore(spark, str(tmp_path / "store"))
    intake.land_csv_exports(spark, str(tmp_path), store)
    plans = []
    clean = intake.clean_layer

    def watched(read, keep):
        def seen(name):
            rows = read(name)
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
            return rows

        return clean(seen, keep)

    monkeypatch.setattr(intake, "clean_layer", watched)
    layer = intake.clean_landed_text(store)
    assert len(plans) == 6 and not any("cast" in plan for plan in plans)
    assert {tuple(r) for r in intake.outcomes(layer).collect()} == {
        ("departments", "kept", 1), ("aisles", "kept", 1), ("products", "kept", 1),
        ("orders", "kept", 1), ("orders", "invalid_type:order_hour_of_day", 1),
        ("order_lines", "kept", 1), ("order_lines", "duplicate:order_line", 1),
        ("order_lines", "orphan:order_id", 1), ("order_lines", "invalid_type:product_id", 1),
    }
    assert layer.orders.rejected().first()[TEXT].count("n/a") == 1
