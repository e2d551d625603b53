"""Tests that compare job output on small synthetic datasets with hand-calculated results."""

import datetime
import math

import pytest

from tests import made_up
from tests.made_up import NAN, day, make_sale
from tillcast.plans import monitoring, retail, rollups, uploads, validation

MONDAY = day(7)
TUESDAY = day(8)
SATURDAY = day(12)
STORE = {"store_id": "S1", "location": "Town", "size": "medium", "base_traffic": 1000}
PRODUCT = {
    "product_id": "P1",
    "category": "Games",
    "price": 100,
    "margin": 0.25,
    "seasonality": "fitness",
}


def make_promotion(promotion_id, date, discount):
    return {
        "promotion_id": promotion_id,
        "date": date,
        "product_id": "P1",
        "discount_percent": discount,
    }


def make_traffic(date, visitors, **overrides):
    return {"date": date, "store_id": "S1", "customer_traffic": visitors, **overrides}


def make_event(event_id, date, event_type, impact):
    return {
        "event_id": event_id,
        "store_id": "S1",
        "date": date,
        "event_type": event_type,
        "impact": impact,
    }


def make_inventory(date, level, product_id="P1"):
    return {
        "date": date,
        "store_id": "S1",
        "product_id": product_id,
        "inventory_level": level,
    }


def make_forecast(date, predicted_sales):
    return {
        "forecast_id": 1,
        "model_name": "tool",
        "store_id": "S1",
        "date": date,
        "predicted_sales": predicted_sales,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables and collects the selected columns as sorted tuples."""

    def run_job(job, columns, **tables):
        result_df = job(spark, made_up.write_tables(tmp_path / job.__name__, **tables))
        rows = result_df.select(*columns.split()).orderBy(*columns.split()).collect()
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_job


def test_discount_reduces_revenue_but_not_cost(run):
    sales = [
        make_sale(1, MONDAY, quantity_sold=3, discount_percent=0.4),
        make_sale(2, MONDAY, discount_percent=None),
        make_sale(3, MONDAY, product_id="local"),
        make_sale(4, MONDAY, quantity_sold=0),
    ]
    actual = run(
        retail.sales_economics,
        "sale_id list_revenue list_cost list_profit",
        store_sales=sales,
        products=[PRODUCT],
    )
    assert actual == [(1, 180, 225, -45), (2, 100, 75, 25), (3, None, None, None)]


def test_days_of_supply_divides_by_daily_net_units_floored_at_one(run):
    sales = [
        make_sale(1, MONDAY, quantity_sold=5),
        make_sale(2, MONDAY, quantity_sold=-1),
        make_sale(3, TUESDAY, quantity_sold=-2),
    ]
    inventory = [
        make_inventory(MONDAY, 10),
        make_inventory(TUESDAY, 7),
        make_inventory(SATURDAY, None),
    ]
    actual = run(
        retail.days_of_supply,
        "date quantity_sold days_of_supply",
        store_sales=sales,
        inventory=inventory,
    )
    assert actual == [(MONDAY, 4, 2.5), (TUESDAY, -2, 7), (SATURDAY, 0, None)]


def test_uplift_uses_first_promotion_and_summary_uses_max_discount(run):
    tables = {
        "store_sales": [make_sale(1, MONDAY), make_sale(2, TUESDAY)],
        "promotions": [make_promotion(9, MONDAY, 0.5), make_promotion(4, MONDAY, 0.1)],
    }
    assert run(
        retail.promotion_uplift, "sale_id promotion_id promotion_factor", **tables
    ) == [
        (1, 4, 1.3),
        (2, None, 1),
    ]
    assert run(
        rollups.promotion_summary, "date discount_percent has_promotion", **tables
    ) == [(MONDAY, 0.5, 1)]


def test_closure_takes_precedence_over_earlier_renovation(run):
    events = [
        make_event(1, MONDAY, "renovation", -0.3),
        make_event(2, MONDAY, "closure", -1.0),
        make_event(3, TUESDAY, None, 0.2),
    ]
    traffic = [
        make_traffic(MONDAY, 1),
        make_traffic(MONDAY, 2),
        make_traffic(TUESDAY, 3),
        make_traffic(SATURDAY, 4),
    ]
    actual = run(
        retail.store_event_impact,
        "date event_id event_factor",
        store_events=events,
        store_traffic=traffic,
    )
    assert actual == [(MONDAY, 2, 0), (TUESDAY, 3, 1.2), (SATURDAY, None, 1)]


def test_dense_panel_covers_all_dates_for_sold_and_stocked_products(run):
    sales = [
        make_sale(1, day(0)),
        make_sale(1, day(0)),
        make_sale(2, day(2), revenue=NAN),
    ]
    columns = "product_id date quantity_sold sales observed"
    assert run(
        rollups.dense_panel,
        columns,
        store_sales=sales,
        inventory=[make_inventory(SATURDAY, 1, "P2")],
    ) == [
        ("P1", day(0), 2, 20, True),
        ("P1", day(1), 0, 0, False),
        ("P1", day(2), 1, 0, True),
        *[("P2", day(offset), 0, 0, False) for offset in range(3)],
    ]


def test_dimension_join_uses_catalog_category_and_exact_key_match(run):
    sales = [
        make_sale(1, MONDAY),
        make_sale(2, MONDAY, store_id="s1", product_id="P1 "),
    ]
    actual = run(
        retail.join_dimensions,
        "sale_id category price size",
        store_sales=sales,
        stores=[STORE],
        products=[PRODUCT],
    )
    assert actual == [(1, "Games", 100, "medium"), (2, None, None, None)]


def test_product_daily_sales_sums_amounts_and_uses_unweighted_mean_price(run):
    sales = [
        make_sale(1, MONDAY),
        make_sale(2, MONDAY, quantity_sold=9, unit_price=20, revenue=NAN),
        make_sale(3, MONDAY, category=None),
    ]
    actual = run(
        rollups.product_daily_sales,
        "quantity_sold sales cost profit unit_price",
        store_sales=sales,
    )
    assert actual == [(10, 10, 12, 8, 15)]


def test_traffic_summary_sums_counts_and_flags_holiday_if_any_row_does(run):
    traffic = [
        make_traffic(MONDAY, 70, is_holiday=False),
        make_traffic(MONDAY, 30, is_holiday=True),
        make_traffic(TUESDAY, None),
    ]
    actual = run(
        rollups.traffic_summary,
        "date customer_traffic is_holiday",
        store_traffic=traffic,
    )
    assert actual == [(MONDAY, 100, True), (TUESDAY, 0, None)]


def test_promotion_calendar_anchors_to_thanksgiving_and_skips_invalid_dates(run):
    rules = [
        {
            "rule_id": 1,
            "anchor": "fourth_thursday",
            "start_month": 11,
            "offset_days": 1,
            "duration_days": 2,
        },
        {
            "rule_id": 2,
            "anchor": "fixed",
            "start_month": 2,
            "start_day": 29,
            "duration_days": 1,
        },
    ]
    rules = [rule | {"product_ids": ["P1", None, "P1"]} for rule in rules]
    expected = [
        (1, "2024-11-29"),
        (1, "2024-11-30"),
        (1, "2025-11-28"),
        (1, "2025-11-29"),
        (2, "2024-02-29"),
    ]
    actual = run(retail.promotion_calendar, "rule_id date", promotion_rules=rules)
    assert actual == [
        (rule_id, datetime.date.fromisoformat(date)) for rule_id, date in expected
    ]


def test_closures_last_one_day_and_events_are_truncated_at_year_end(run):
    planned_events = [
        {
            "plan_id": 1,
            "start_date": MONDAY,
            "duration_days": 5,
            "event_type": "closure",
        },
        {
            "plan_id": 2,
            "start_date": day(364),
            "duration_days": 5,
            "event_type": "renovation",
        },
        {
            "plan_id": 3,
            "start_date": MONDAY,
            "duration_days": 0,
            "event_type": "renovation",
        },
    ]
    assert run(
        retail.expand_store_events, "plan_id date", planned_events=planned_events
    ) == [
        (1, MONDAY),
        (2, day(364)),
        (2, day(365)),
    ]


def test_expected_traffic_multiplies_weekday_holiday_clipped_weather_and_event_factors(
    run,
):
    traffic = [
        make_traffic(MONDAY, 0, weather_impact=0.1),
        make_traffic(SATURDAY, 0, weather_impact=1.01, is_holiday=True),
    ]
    tables = {
        "store_traffic": traffic,
        "stores": [STORE],
        "store_events": [make_event(1, SATURDAY, "renovation", -0.5)],
    }
    # 1000 * 0.9 * 0.5, and 1000 * 1.3 * 1.3 * 1.01 * 0.5 = 853.45
    assert run(retail.baseline_traffic, "date expected_traffic", **tables) == [
        (MONDAY, 450),
        (SATURDAY, 853),
    ]


def test_expected_demand_multiplies_traffic_size_season_promotion_and_price_factors(
    run,
):
    tables = {
        "store_traffic": [make_traffic(MONDAY, 6000), make_traffic(MONDAY, 4000)],
        "inventory": [make_inventory(SATURDAY, 1)],
    }
    tables |= {
        "stores": [STORE],
        "products": [PRODUCT],
        "promotions": [make_promotion(1, MONDAY, 0.2)],
    }
    # 10,000 * 0.001 * 0.7 * 1.5 * (1 + 3 * 0.2) / (1 + 100 / 100)
    assert run(retail.baseline_demand, "demand expected_quantity", **tables) == [
        (8.4, 8)
    ]


def test_detects_date_gaps_longer_than_one_day_per_series(run):
    sales = [make_sale(n, day(n)) for n in (0, 1, 1, 3, 9)] + [
        make_sale(n, day(n), product_id="P2") for n in (5, 6)
    ]
    assert run(
        validation.gaps_by_group, "product_id gap_count max_gap_days", store_sales=sales
    ) == [("P1", 2, 6)]


def test_computes_regression_metrics_and_threshold_alerts(run):
    sales = [
        make_sale(n, day(n), revenue=revenue)
        for n, revenue in enumerate([100.0, 200.0, 0.0])
    ]
    tables = {
        "store_sales": sales,
        "issued_forecasts": [
            make_forecast(day(n), p) for n, p in enumerate([150.0, 180.0, 10.0, 5.0])
        ],
    }
    # The residuals are -50, 20 and -10, and the total sum of squares is 20,000.
    actual = run(
        monitoring.regression_metrics, "pair_count mse rmse mae mape r2", **tables
    )
    assert actual == [(3, 1000, math.sqrt(1000), 80 / 3, 0.3, 0.85)]
    assert run(monitoring.performance_alerts, "metric value threshold", **tables) == [
        ("mape", 0.3, 0.2)
    ]


def test_prediction_intervals_interpolate_historical_residuals(run):
    sales = [
        make_sale(n, day(n), revenue=revenue)
        for n, revenue in ((0, 90.0), (1, 100.0), (2, 140.0), (40, 9999.0))
    ]
    forecasts = [make_forecast(day(n), 100.0) for n in range(3)] + [
        make_forecast(day(40), 500.0)
    ]
    # The sorted residuals -10, 0 and 40 are interpolated at positions 0.05, 0.2, 1.8 and 1.95.
    actual = run(
        monitoring.prediction_intervals,
        "lower_95 lower_80 upper_80 upper_95",
        store_sales=sales,
        issued_forecasts=forecasts,
    )
    assert actual == [(490.5, 492, 532, 538)]


def test_sales_file_audit_skips_inapplicable_checks(run):
    headers = {
        1: made_up.HEADER,
        2: None,
        3: ["store_id", "product_id", "quantity_sold", "Revenue"],
    }
    files = [
        {"file_id": file_id, "column_names": header}
        for file_id, header in headers.items()
    ]
    sales = [
        make_sale(1, MONDAY, revenue=-1.0),
        make_sale(2, MONDAY, file_id=3, quantity_sold=-1, revenue=-1.0),
    ]
    columns = "file_id is_empty missing_columns negative_quantity negative_revenue issue_count"
    assert run(
        validation.audit_sales_files, columns, sales_files=files, store_sales=sales
    ) == [
        (1, False, "", False, True, 1),
        (2, True, "", False, False, 1),
        (3, False, "date,revenue", True, False, 2),
    ]


def test_rejected_upload_lists_all_reasons_with_metrics(run):
    sales = [
        make_sale(n, MONDAY, revenue=revenue)
        for n, revenue in enumerate([90.0, 100.0, 110.0])
    ]
    valid_row = {
        "upload_id": 1,
        "date": "2024-01-08",
        "store_id": "1",
        "product_id": "2",
        "sales": "130",
    }
    invalid_rows = [
        {"upload_id": 2, "date": "8.1.2024", "store_id": "1", "sales": amount}
        for amount in ("100", "200")
    ]
    columns = (
        "upload_id column_name reason invalid_values train_mean train_std upload_mean"
    )
    assert run(
        uploads.upload_refusal_reasons,
        columns,
        store_sales=sales,
        sales_uploads=[valid_row, *invalid_rows],
    ) == [
        (2, "date", "unconvertible", 2, None, None, None),
        (2, "product_id", "missing", None, None, None, None),
        (2, "sales", "shifted", None, 100, 10, 150),
    ]


def test_date_parsing_uses_first_format_that_yields_valid_date(run):
    parseable = {
        " 2024-1-2 ": (day(1), "YYYY-MM-DD"),
        "01/02/2024": (day(1), "MM/DD/YYYY"),
        "01.02.2024": (day(31), "DD.MM.YYYY"),
        "10.10.1582": (datetime.date(1582, 10, 10), "DD.MM.YYYY"),
        None: (None, None),
    }
    unparseable = ["02/29/2023", "31/01/2024", "1x2x2024", "0000-01-01", "24-01-02"]
    unparseable += ["2024-01-02\n", "٢024-01-02", "45000", ""]
    expected = parseable | dict.fromkeys(unparseable, (None, "unparsed"))
    rows = [{"row_id": row_id, "date": text} for row_id, text in enumerate(expected)]
    actual = run(
        uploads.parse_text_dates, "row_id date date_format", sales_uploads=rows
    )
    assert actual == [
        (row_id, *parsed) for row_id, parsed in enumerate(expected.values())
    ]
