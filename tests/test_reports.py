"""Jobs without a reference query: round trips and consistency checks."""

import datetime as dt

from pyspark.sql import functions as F

from compare import normalize, spark_rows
from panelkit.operators import models as M
from panelkit.operators.reshape import melt_wide, named_block, pivot_metrics
from panelkit.plans import jobs as J
from panelkit.plans.panel import WIDE_METRICS, export_wide_blocks, export_wide_panel

D0, D1 = dt.date(2024, 1, 5), dt.date(2024, 1, 12)


def test_wide_export_round_trips(spark, sf001):
    panel = J.weekly_panel_table(spark, sf001)
    wide = export_wide_panel(panel)
    back = pivot_metrics(melt_wide(wide, date_col="date"))
    kept = panel.where(F.col("price").isNotNull() | F.col("flow").isNotNull() | F.col("r_1w").isNotNull())
    cols = ["date", "series", "price", "flow", "r_1w"]
    assert normalize(spark_rows(back.select(*cols)), 9) == normalize(spark_rows(kept.select(*cols)), 9)


def test_wide_blocks_hold_what_the_wide_export_holds(spark, sf001):
    panel = J.weekly_panel_table(spark, sf001)
    blocks, index = export_wide_blocks(panel, width=3)
    whole = {r.date: r.asDict() for r in export_wide_panel(panel).collect()}
    last = index.agg(F.max("block")).first()[0]
    assert last == (index.count() - 1) // 3
    seen = set()
    for block in range(last + 1):
        for row in named_block(blocks, index, block, WIDE_METRICS).collect():
            for name, value in row.asDict().items():
                seen.add(name)
                assert value == whole[row.date][name] or abs(value - whole[row.date][name]) < 1e-9
    assert seen == set(export_wide_panel(panel).columns)


def test_wide_export_looks_at_each_cell_once(spark):
    """Not once for every column, which would cost the square of the number of series."""
    # Made-up cells: a repeated pair, a row without a series, and names with signs that need quoting.
    rows = [(D0, "a.b", 1.0, 2.0, 0.1), (D0, "a.b", 3.0, None, 0.3), (D0, "c`d", 5.0, 6.0, None), (D1, None, 7.0, 8.0, 0.2)]
    panel = spark.createDataFrame(rows, "date date, series string, price double, flow double, r_1w double")
    wide = export_wide_panel(panel)
    assert wide.columns == ["date", *[f"{m}_{s}" for m in WIDE_METRICS for s in ("a.b", "c`d")]]
    assert [tuple(r) for r in wide.collect()] == [(D0, 2.0, 6.0, 2.0, 5.0, 0.2, None), (D1, *[None] * 6)]
    assert "CASE WHEN" not in wide._jdf.queryExecution().optimizedPlan().toString()


def test_early_stopping_curve_marks_the_best_round(spark, sf001):
    curve = J.early_stopping_curve(spark, sf001).orderBy("round").collect()
    assert [r.round for r in curve] == list(range(1, len(curve) + 1))
    chosen = [r for r in curve if r.chosen]
    assert len(chosen) == 1
    best = min(r.validation_rmse for r in curve)
    assert chosen[0].validation_rmse == best
    assert chosen[0].round == min(r.round for r in curve if r.validation_rmse == best)
    best_round, _ = M.stopping_round([r.validation_rmse for r in curve], 20)
    assert best_round == chosen[0].round


def test_dashboard_sections(spark, sf001):
    report = J.dashboard_report(spark, sf001)
    sections = {r.section: r.n for r in report.groupBy("section").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sections["preview"] == 5 and sections["recent"] == 10 and sections["correlation"] == 1
    assert sections["model"] == 6 and sections["portfolio"] > 0
    recent = report.where(F.col("section") == "recent").orderBy("series", "date").collect()
    expected = J.latest_predictions(spark, sf001).orderBy("series", "date").collect()
    assert [(r.series, r.date) for r in recent] == [(r.series, r.date) for r in expected]
