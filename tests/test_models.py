"""Tests for model accuracy on held-out data and for data leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskledger.crosscheck import build_statement
from caskledger.models import demand, freight, loss_risk, queries, stores
from caskledger.plans.inputs import read_purchases, read_sales
from caskledger.sources.tables import read_table
from tests.support import assert_same_rows, connect_duckdb, table, values, write_tables

SALES = f"({build_statement('valid_sales')})"
ALL_TABLES = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])


@ALL_TABLES
def test_forecast_covers_known_brands_and_beats_naive_baselines(spark, folders, tables):
    rows = queries.demand_forecast(spark, folders[tables]).collect()
    expected = connect_duckdb(folders[tables]).sql(f"""
        SELECT brand, DATE '2016-10-31' + days AS monday,
            sum(if(sales_date - (DATE '2016-10-31' + days) BETWEEN 0 AND 6, sales_quantity, 0)),
            sum(if(sales_date BETWEEN '2016-10-24' AND '2016-10-30', sales_quantity, 0))
        FROM (SELECT *, unnest([0, 7, 14, 21]) AS days FROM {SALES})
        WHERE brand IS NOT NULL
        GROUP BY brand, monday
        HAVING min(sales_date) < '2016-10-31'
    """)
    assert_same_rows([row[:4] for row in rows], expected.fetchall())
    assert all(0 <= row.forecast_units < math.inf for row in rows)
    if tables == "sample":
        abs_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
        assert abs_error < 0.9 * sum(
            abs(row.baseline_units - row.actual_units) for row in rows
        )
        assert abs_error < 0.9 * sum(row.actual_units for row in rows)


def test_forecast_does_not_leak_future_sales(spark, folders):
    sales = read_sales(spark, folders["sample"])
    origin = queries.FORECAST_ORIGIN

    def run_forecast(df) -> list[tuple]:
        forecast_df = demand.demand_forecast(df, origin)
        return values(forecast_df, "brand", "week_start", "forecast_units")

    assert run_forecast(sales) == run_forecast(
        sales.filter(F.col("sales_date") < origin)
    )


def test_forecast_is_robust_to_many_duplicate_rows(spark, folders):
    sales = read_sales(spark, folders["sample"])
    sale = table(spark, "retail_sales", {"brand": 407, "sales_date": "2016-10-19"})
    duplicates = sale.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    ).drop("copy")
    baseline, with_duplicates = (
        demand.demand_forecast(df, queries.FORECAST_ORIGIN)
        .agg(F.sum("forecast_units"))
        .first()
        for df in (sales, sales.unionByName(duplicates))
    )
    assert with_duplicates[0] == pytest.approx(baseline[0], rel=0.05)


def test_elasticity_recovers_known_curve_and_accepts_exactly_one_percent_price_range(
    spark,
):
    def build_monthly_sales(brand: int, *points: tuple[int, str]) -> list[dict]:
        return [
            {
                "brand": brand,
                "sales_date": f"2016-0{n}-15",
                "sales_quantity": q,
                "sales_dollars": d,
            }
            for n, (q, d) in enumerate(points, 1)
        ]

    curve = build_monthly_sales(
        1, *[(3600 // price**2, str(3600 // price)) for price in range(1, 7)]
    )
    at_threshold = build_monthly_sales(2, *[(3, "3")] * 5, (3, "3.03"))
    below_threshold = build_monthly_sales(3, *[(3, "3")] * 5, (3, "3.02"))
    fits = demand.price_elasticity(
        table(spark, "retail_sales", *curve, *at_threshold, *below_threshold)
    )
    assert_same_rows(
        values(fits, "brand", "elasticity", "intercept"),
        [(1, -2.0, math.log(3600)), (2, 0.0, math.log(3))],
    )


@ALL_TABLES
def test_loss_warnings_cover_products_sold_before_cutoff_and_rank_losses_higher(
    spark, folders, tables
):
    rows = queries.loss_early_warning(spark, folders[tables]).collect()
    expected = connect_duckdb(folders[tables]).sql(f"""
        SELECT DISTINCT brand, description, size, gross_profit < 0
        FROM ({build_statement("product_pnl")}) JOIN {SALES} USING (brand, description, size)
        WHERE gross_profit IS NOT NULL AND sales_date < '2016-07-01'
    """)
    assert_same_rows([row[:4] for row in rows], expected.fetchall())
    assert all(0 <= row.loss_probability <= 1 for row in rows)
    if tables == "sample":
        loss_scores = np.array([row.loss_probability for row in rows if row.made_loss])
        non_loss_scores = np.array(
            [row.loss_probability for row in rows if not row.made_loss]
        )
        assert (loss_scores[:, None] > non_loss_scores).mean() >= 0.75


def test_loss_warning_does_not_leak_labels_from_same_brand(spark, folders):
    sales = read_sales(spark, folders["sample"])
    purchases = read_purchases(spark, folders["sample"])

    def predict_loss_risk(df):
        return loss_risk.loss_early_warning(df, purchases, queries.MID_YEAR)

    before = predict_loss_risk(sales)
    is_test_brand = (
        F.col("brand") == before.filter("NOT made_loss").agg(F.min("brand")).first()[0]
    )
    is_perturbed = is_test_brand & (F.col("sales_date") >= queries.MID_YEAR)
    dollars = F.when(is_perturbed, -100 * F.col("sales_dollars")).otherwise(
        F.col("sales_dollars")
    )
    after = predict_loss_risk(sales.withColumn("sales_dollars", dollars))

    before = before.filter(is_test_brand)
    after = after.filter(is_test_brand)
    assert values(before, "made_loss") != values(after, "made_loss")
    assert_same_rows(values(before.drop("made_loss")), values(after.drop("made_loss")))


@ALL_TABLES
def test_expected_freight_covers_new_invoices_and_beats_flat_rate(
    spark, folders, tables
):
    rows = queries.expected_freight(spark, folders[tables]).collect()
    valid_invoices_sql = "FROM invoice_purchases WHERE dollars > 0 AND quantity > 0"
    invoices = connect_duckdb(folders[tables]).sql(valid_invoices_sql)
    columns = "vendor_number, po_number, invoice_date, quantity, dollars, freight"
    holdout_set = invoices.filter("invoice_date >= '2016-10-01'").select(columns)
    assert_same_rows([row[:6] for row in rows], holdout_set.fetchall())
    assert all(0 <= row.expected_freight < math.inf for row in rows)
    if tables == "sample":
        training_set = invoices.filter(
            "invoice_date < '2016-10-01' AND freight IS NOT NULL"
        )
        [(rate,)] = training_set.aggregate("sum(freight) / sum(dollars)").fetchall()
        labeled_rows = [row[4:] for row in rows if row.freight is not None]
        dollars, actual, predicted = np.array(labeled_rows, float).T
        assert (
            np.abs(predicted - actual).mean()
            <= 0.8 * np.abs(rate * dollars - actual).mean()
        )


def test_expected_freight_has_no_target_leakage(spark, folders):
    invoices = read_table(spark, folders["sample"], "invoice_purchases")
    is_training = F.col("invoice_date") < queries.FOURTH_QUARTER_START
    masked_invoices = invoices.withColumn(
        "freight", F.when(is_training, F.col("freight"))
    )
    predictions, masked_predictions = (
        freight.expected_freight(df, queries.FOURTH_QUARTER_START).drop("freight")
        for df in (invoices, masked_invoices)
    )
    assert values(predictions) == values(masked_predictions)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_store_clusters_are_compact_converged_and_numbered_by_first_store(
    spark, folders, tables
):
    rows = values(queries.store_segments(spark, folders[tables]))
    expected_shares = connect_duckdb(folders[tables]).sql(f"""
        SELECT store,
            sum(if(classification = 1, sales_quantity, 0)) / sum(sales_quantity),
            sum(if(sales_price >= 20, sales_quantity, 0)) / sum(sales_quantity),
            sum(if(volume >= 1000, sales_quantity, 0)) / sum(sales_quantity)
        FROM {SALES} WHERE store IS NOT NULL GROUP BY store
    """)
    assert_same_rows([row[:4] for row in rows], expected_shares.fetchall())

    points = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4]
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments - 1]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.001
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark):
    rows = [
        {"store": 1, "classification": 2},
        {"store": 2},
        {"store": 3, "classification": None},
    ]
    segments = stores.cluster_stores(table(spark, "retail_sales", *rows))
    assert values(segments, "store", "segment") == [(1, 1), (2, 2), (3, 1)]
    assert stores.cluster_stores(table(spark, "retail_sales")).isEmpty()


def test_suggestions_recover_held_out_brands(spark, tmp_path):
    rng = random.Random(6)
    sales = []
    purchases = []
    held_out = {}
    for store in range(24):
        segment = store % 4
        profile = {
            "store": store,
            "classification": 1 + segment % 2,
            "volume": 750 * (1 + segment // 2),
        }
        brands = range(10 * segment, 10 * segment + 10)
        held_out[store] = sorted(rng.sample(brands, 2))
        for brand in set(brands) - set(held_out[store]):
            sales.append(profile | {"brand": brand})
            purchases.append({"store": store, "brand": brand})
        sales.append(profile | {"brand": 99, "sales_quantity": 10})
        purchases.append({"store": store, "brand": 99, "dollars": "25"})
    in_stock = [{"store": 0, "brand": held_out[0].pop(), "on_hand": 1}]
    folder = write_tables(
        tmp_path, retail_sales=sales, purchases=purchases, end_inventory=in_stock
    )

    rows = queries.assortment_suggestions(spark, folder).collect()

    assert {
        store: sorted(r.brand for r in rows if r.store == store) for store in held_out
    } == held_out
    assert {(r.position, r.replaces_brand, r.replaced_profit) for r in rows} == {
        (1, 99, -15),
        (2, None, None),
    }
    for row in rows:
        assert float(row.expected_profit) == pytest.approx(
            4 * row.selling_stores / 6, abs=0.005
        )


@ALL_TABLES
def test_suggestions_match_brute_force_ranking_of_store_brand_pairs(
    spark, folders, tables
):
    conn = connect_duckdb(folders[tables])
    conn.register("segments", queries.store_segments(spark, folders[tables]).toArrow())
    expected = conn.sql(f"""
        WITH charts AS (
            SELECT segment, brand, sum(sales_dollars) * any_value(gross_margin_pct) AS score
            FROM {SALES} JOIN segments USING (store) JOIN ({build_statement("brand_pnl")}) USING (brand)
            WHERE gross_margin_pct > 0 AND total_cogs > 0
            GROUP BY ALL
        )
        SELECT store, row_number() OVER (PARTITION BY store ORDER BY score DESC, brand) AS n, brand
        FROM segments JOIN charts USING (segment)
        ANTI JOIN {SALES} USING (store, brand)
        ANTI JOIN (FROM end_inventory WHERE on_hand > 0) USING (store, brand)
        WHERE score > 0
        QUALIFY n <= 5
    """)
    actual_df = queries.assortment_suggestions(spark, folders[tables])
    assert_same_rows(
        values(actual_df, "store", "position", "brand"), expected.fetchall()
    )
