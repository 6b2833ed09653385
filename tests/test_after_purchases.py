"""Returns against a plain loop, the kept report history, and valuations checked against later spend."""

import datetime
import os
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from custvalue import jobs
from custvalue.operators.backtest import clv_backtest
from custvalue.operators.returns import returned_units, value_after_returns
from custvalue.operators.segments import preset_model
from custvalue.operators.value import value_customers
from custvalue.plans.history import record_report, report_history, run_and_record
from custvalue.sources.purchases import PURCHASE_LINE_SCHEMA, read_purchase_lines, table_path

DAY = datetime.datetime(2011, 3, 1, 12)


def made_up(spark, rows):
    """Lines made up from (stock code, days from the first, quantity, price, customer)."""
    return spark.createDataFrame(
        [("1", code, None, n, None if day is None else DAY + datetime.timedelta(days=day), price, who,
          None, DAY) for code, day, n, price, who in rows], PURCHASE_LINE_SCHEMA,
    )


def test_returns_take_back_no_more_than_was_bought(spark):
    lines = made_up(spark, [
        ("A", 0, 10, 2.0, 1), ("A", 1, -4, 2.0, 1), ("A", 2, -8, 3.0, 1), ("A", 3, 5, 2.0, 1),
        ("B", 0, -7, 1.0, 1), ("B", 0, 2, 1.0, 1), ("B", 0, 2, 1.0, 1), ("B", 0, -1, 9.0, 1),
        ("a", 0, -3, 1.0, 1), ("C", None, -3, 1.0, 1), ("A", 4, -3, 1.0, None), ("A", 4, -3, 0.0, 1),
        ("A", 0, 4, 1.0, 2),
    ])
    taken = {(r.StockCode, r.InvoiceDate, r.UnitPrice): r.units for r in returned_units(lines).collect()}
    after = lambda days: DAY + datetime.timedelta(days=days)
    assert taken == {
        ("A", after(1), 2.0): 4, ("A", after(2), 3.0): 6, ("B", DAY, 9.0): 1, ("B", DAY, 1.0): 3,
        ("a", DAY, 1.0): 0,
    }
    rows = {r.customer_id: r for r in value_after_returns(value_customers(lines), lines).collect()}
    assert (rows[1].monetary_value, rows[1].returned_units, rows[1].returned_value) == (34.0, 14, 38.0)
    assert rows[1].net_value == -4.0 and rows[1].net_clv < 0
    assert (rows[2].returned_units, rows[2].net_value, rows[2].net_clv) == (0, 4.0, rows[2].CLV_SQL)


def test_returns_equal_a_loop_over_all_lines(spark, data_root):
    lines = read_purchase_lines(spark, table_path(os.path.join(data_root, "sf0.01"), "purchase_lines"))
    moves = [
        (r.CustomerID, r.StockCode, r.InvoiceDate, r.Quantity < 0, -r.UnitPrice, r.Quantity)
        for r in lines.collect()
        if None not in (r.CustomerID, r.InvoiceDate, r.Quantity, r.UnitPrice) and r.UnitPrice > 0
    ]
    left, units, value = defaultdict(int), defaultdict(int), defaultdict(Decimal)
    for who, code, _, _, price, n in sorted(moves):
        taken = min(left[who, code], -n) if n < 0 else -n
        left[who, code] -= taken
        if n < 0:
            units[who] += taken
            value[who] += taken * Decimal(str(-price))
    found = returned_units(lines).groupBy("customer_id").agg(
        F.sum("units"), F.sum(F.col("units") * F.col("UnitPrice").cast("decimal(20,6)"))
    ).collect()
    assert len(found) > 20 and sum(units.values()) > 20
    assert {r[0]: (r[1], r[2]) for r in found} == {c: (units[c], value[c]) for c in units}


def files_of(folder):
    return {
        os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns
        for at, _, names in os.walk(folder) for n in names
    }


def test_a_repeated_run_replaces_only_its_own_report(spark, data_root, scratch):
    lines = read_purchase_lines(spark, table_path(os.path.join(data_root, "sf0.001"), "purchase_lines"))
    history = f"{scratch}/history"
    dates = [datetime.date(2011, 2, 1), datetime.date(2011, 3, 1)]
    for date in dates:
        run_and_record(lines, f"{scratch}/out", f"{scratch}/report", history, date)
    first, before = files_of(f"{history}/run_date=2011-02-01"), report_history(spark, history).collect()
    run_and_record(lines, f"{scratch}/out", f"{scratch}/report", history, dates[1])
    assert files_of(f"{history}/run_date=2011-02-01") == first
    assert sorted(report_history(spark, history).collect()) == sorted(before)
    nothing = report_history(spark, history).drop("run_date").limit(0)
    record_report(nothing, history, dates[1])
    kept = report_history(spark, history)
    assert {r.run_date for r in kept.collect()} == {dates[0]}
    assert kept.columns[0] == "run_date" and dict(kept.dtypes)["run_date"] == "date"


def test_a_run_without_date_counts_all_lines_landed_by_today(spark, data_root, scratch):
    lines = read_purchase_lines(spark, table_path(os.path.join(data_root, "sf0.001"), "purchase_lines"))
    outputs = run_and_record(lines, f"{scratch}/out", f"{scratch}/report", f"{scratch}/history")
    kept = report_history(spark, f"{scratch}/history").drop("run_date")
    assert sorted(kept.collect()) == sorted(outputs.report(spark).collect())


def test_later_lines_never_change_the_backtested_value(spark, data_root):
    lines = read_purchase_lines(spark, table_path(os.path.join(data_root, "sf0.01"), "purchase_lines"))
    cut = datetime.datetime(2011, 7, 1)
    told = lambda df: sorted((r.cluster_number, r.customers, r.avg_clv) for r in df.collect())
    full = clv_backtest(lines, preset_model(), cut)
    early = clv_backtest(lines.where(F.col("InvoiceDate") < F.lit(cut)), preset_model(), cut)
    assert told(full) == told(early)
    assert all(
        (r.returning_customers, r.avg_later_spend, r.percent_of_later_spend) == (0, 0.0, None)
        for r in early.collect()
    )
    shares = [r.percent_of_later_spend for r in full.collect()]
    assert abs(sum(shares) - 100) < 0.1


def test_market_estimates_count_every_valued_customer(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = jobs.estimate_clv_inputs(spark, folder).collect()
    assert sum(r.customers for r in rows) == jobs.customer_clv(spark, folder).count()
    estimates = ("revenue_per_purchase", "lifetime_years", "acquisition_cost", "retention_rate")
    assert all((r.market_clv is None) == any(r[e] is None for e in estimates) for r in rows)
