"""Runnable jobs: each takes a session and the folder holding the raw sources.

Layer-table jobs compute their table as one fused plan from the sources, store it
in its layer namespace under the session's shared folder, and return the stored
table. Refresh jobs and the layer gate work on the stored layers; the quality
report reads stored tables that are current and evaluates the others as fused plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import (
    activity, approx, baskets, events, graph, inventory, models, orders, quality, recommend, sales, segments, spend, touches,
)
from shoplake.plans import quarantine, refresh
from shoplake.plans.layers import SPECS, LayerFrames
from shoplake.session import configure, cut_lineage, shared_dir
from shoplake.sources import readers
from shoplake.sources.readers import read_source
from shoplake.sources.tables import Warehouse, resolve_namespace, write_table

DEFAULT_TARGET = "prod"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of stored layer tables, inside the session's shared folder."""
    return f"{shared_dir(spark)}/warehouse"


def build_and_store(spark: SparkSession, source_dir: str, name: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Compute one layer table from the sources, replace it in its namespace, return it.

    The table's declared assertions run on the written rows and their results are
    kept in the table's commit record (``Warehouse.current(...)["checks"]``); a
    failing assertion does not fail this job, it stops a gated refresh.
    """
    configure(spark)
    frames = LayerFrames(spark, source_dir, target=target)
    wh = Warehouse(spark, warehouse_root(spark), target)
    ns = resolve_namespace(SPECS[name].layer, target)
    # bronze is stored as received and is not checked
    checks = quality.table_checks(name) if SPECS[name].layer != "bronze" else None
    wh.write(frames.table(name), name, ns, checks=checks)
    return wh.read(name, ns)


def layer_table(spark: SparkSession, source_dir: str, name: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """One layer table as a lazy plan fused from the sources (nothing stored)."""
    configure(spark)
    return LayerFrames(spark, source_dir, target=target).table(name)


# -- layer tables -------------------------------------------------------------

def bronze_orders(spark, source_dir):
    """Store the raw order headers, declared columns only, as bronze_orders."""
    return build_and_store(spark, source_dir, "bronze_orders")


def bronze_users(spark, source_dir):
    """Store the raw accounts (id renamed user_id) as bronze_users."""
    return build_and_store(spark, source_dir, "bronze_users")


def bronze_order_items(spark, source_dir):
    """Store the raw order items (id renamed order_item_id) as bronze_order_items."""
    return build_and_store(spark, source_dir, "bronze_order_items")


def bronze_products(spark, source_dir):
    """Store the raw catalogue (id and name renamed) as bronze_products."""
    return build_and_store(spark, source_dir, "bronze_products")


def stg_orders(spark, source_dir):
    """Store cleaned order headers with calendar columns and the completion flag."""
    return build_and_store(spark, source_dir, "stg_orders")


def stg_users(spark, source_dir):
    """Store cleaned user profiles with registration day, month and year."""
    return build_and_store(spark, source_dir, "stg_users")


def stg_order_items(spark, source_dir):
    """Store order items joined to the catalogue with rounded prices and margin."""
    return build_and_store(spark, source_dir, "stg_order_items")


def daily_revenue(spark, source_dir):
    """Store orders, customers, revenue and margin per UTC day."""
    return build_and_store(spark, source_dir, "daily_revenue")


def product_performance(spark, source_dir):
    """Store units, orders, buyers, revenue and margin per product."""
    return build_and_store(spark, source_dir, "product_performance")


def customer_summary(spark, source_dir):
    """Store lifetime spend, order history and value segment per user."""
    return build_and_store(spark, source_dir, "customer_summary")


def user_cohorts(spark, source_dir):
    """Store activity by first-purchase month and activity month."""
    return build_and_store(spark, source_dir, "user_cohorts")


def rpt_executive_summary(spark, source_dir):
    """Store the monthly roll-up with month-over-month growth."""
    return build_and_store(spark, source_dir, "rpt_executive_summary")


def rpt_top_products(spark, source_dir):
    """Store the top 50 products by revenue with revenue and margin ranks."""
    return build_and_store(spark, source_dir, "rpt_top_products")


# -- sources -----------------------------------------------------------------

def read_events_source(spark, source_dir):
    """The raw click-stream as stored."""
    configure(spark)
    return read_source(spark, "web_events", source_dir)


def read_inventory_items_source(spark, source_dir):
    """The raw inventory as stored."""
    configure(spark)
    return read_source(spark, "inventory_items", source_dir)


def read_sources_validated(spark, source_dir):
    """Declared columns of the shop sources: present, missing or extra, with row counts."""
    configure(spark)
    return readers.read_sources_validated(spark, source_dir)


def write_table_replace(spark, source_dir, layer: str = "bronze", target: str = DEFAULT_TARGET,
                        namespace: str | None = None):
    """Store the raw products rows as ``bronze_products`` and return the stored table."""
    configure(spark)
    products = read_source(spark, "products", source_dir)
    return write_table(spark, products, "bronze_products", f"{warehouse_root(spark)}/replace",
                       layer=layer, target=target, namespace=namespace)


# -- refresh and quality -------------------------------------------------------

def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def refresh_all_layers(spark, source_dir, target: str = DEFAULT_TARGET):
    """Rebuild and check all four layers, stopping at the first failing layer."""
    configure(spark)
    rows = refresh.refresh_layers(spark, source_dir, warehouse_root(spark), target=target)
    return _rows(spark, rows, refresh.RESULT_SCHEMA)


def refresh_with_quarantine(spark, source_dir, target: str = DEFAULT_TARGET):
    """Set bad source rows aside, then rebuild and check all four layers from the others."""
    configure(spark)
    sources = {name: read_source(spark, name, source_dir) for name in refresh.SOURCES}
    rows = quarantine.refresh_with_quarantine(spark, sources, warehouse_root(spark), target)
    return _rows(spark, rows, refresh.RESULT_SCHEMA)


def refresh_one_layer(spark, source_dir, layer: str = "bronze", target: str = DEFAULT_TARGET):
    """Rebuild and check one layer from the stored layer before it."""
    configure(spark)
    rows = refresh.refresh_one_layer(spark, source_dir, warehouse_root(spark), layer, target)
    return _rows(spark, rows, refresh.RESULT_SCHEMA)


def refresh_resume_after_stop(spark, source_dir, target: str = DEFAULT_TARGET):
    """Finish an interrupted refresh, rebuilding only missing or stale tables."""
    configure(spark)
    root = warehouse_root(spark)
    refresh.refresh_layers(spark, source_dir, root, target=target, only_stale=True)
    return _rows(spark, refresh.stored_tables(spark, root, target), "layer string, table_name string, row_count bigint")


def _tables_to_check(spark, source_dir, target):
    """Sources and layer tables, as stored if current, else evaluated from the sources; writes none."""
    wh = Warehouse(spark, warehouse_root(spark), target)
    fused = LayerFrames(spark, source_dir, target=target)
    stored = LayerFrames(spark, source_dir, wh, target)
    current = refresh.fresh_tables(wh, stored)
    tables = {s: fused.source(s) for s in refresh.SOURCES}
    if len(current & set(SPECS)) < len(SPECS):
        fused.keep("stg_order_items", cut_lineage(fused.table("stg_order_items")))  # most tables below build on it
    for name in SPECS:
        tables[name] = stored.stored(name) if name in current else fused.table(name)
    return tables


def quality_report(spark, source_dir, target: str = DEFAULT_TARGET):
    """All 39 assertions over the sources and every layer table.

    A layer table is read from storage when its stored version was built from the
    current inputs (the usual case after a refresh: the checks then read small
    stored tables); otherwise it is evaluated as a fused plan from the sources.
    Nothing is written.
    """
    configure(spark)
    tables = _tables_to_check(spark, source_dir, target)
    rows = quality.quality_report(tables).collect()
    return _rows(spark, rows, quality.REPORT_SCHEMA)


def layer_quality_gate(spark, source_dir, layer: str = "reporting", target: str = DEFAULT_TARGET):
    """One layer's assertion rows; fails when any assertion fails. Layer tables are only read.

    The rows are stored as ``gate_<layer>`` in namespace ``quality_<target>`` first,
    then QualityGateError is raised if any row did not pass.
    """
    configure(spark)
    if layer not in quality.QUALITY_LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    tables = _tables_to_check(spark, source_dir, target)
    rows = quality.quality_report(tables, layer=layer).collect()
    report = _rows(spark, rows, quality.REPORT_SCHEMA)
    wh = Warehouse(spark, warehouse_root(spark), target)
    ns = resolve_namespace("quality", target)
    wh.write(report, f"gate_{layer}", ns, description=f"Assertion results of layer {layer}.")
    quality.enforce(rows, layer)
    return wh.read(f"gate_{layer}", ns)



# -- analytics over the sources --------------------------------------------------

def _src(spark, source_dir, name):
    configure(spark)
    return read_source(spark, name, source_dir)


def _items(spark, source_dir):
    return _src(spark, source_dir, "order_items")


def _products(spark, source_dir):
    return _src(spark, source_dir, "products")


def _users(spark, source_dir):
    return _src(spark, source_dir, "shop_users")


def _events(spark, source_dir):
    return _src(spark, source_dir, "web_events")


def _inventory(spark, source_dir):
    return _src(spark, source_dir, "inventory_items")


def monthly_category_revenue(spark, source_dir):
    """Revenue, margin and units per month, department and category."""
    return sales.monthly_category_revenue(_items(spark, source_dir), _products(spark, source_dir))


def top_products_per_category(spark, source_dir):
    """The five best products by revenue within each category, ties kept."""
    return sales.top_products_per_category(layer_table(spark, source_dir, "product_performance"))


def brand_revenue_ranking(spark, source_dir):
    """Units, buyers and revenue per brand with its revenue rank."""
    return sales.brand_revenue_ranking(_items(spark, source_dir), _products(spark, source_dir))


def return_rate_by_category(spark, source_dir):
    """Share of sold units returned per department and category."""
    return sales.return_rate_by_category(_items(spark, source_dir), _products(spark, source_dir))


def revenue_by_traffic_source(spark, source_dir):
    """Buyers, orders and revenue by the buyer's acquisition channel."""
    return sales.revenue_by_traffic_source(_items(spark, source_dir), _users(spark, source_dir))


def revenue_by_country(spark, source_dir):
    """Buyers, orders and revenue per year and buyer country."""
    return sales.revenue_by_country(_items(spark, source_dir), _users(spark, source_dir))


def new_vs_returning_daily(spark, source_dir):
    """Each day's first-time and returning buyers with their revenue."""
    return sales.new_vs_returning_daily(_items(spark, source_dir))


def basket_size_distribution(spark, source_dir):
    """Orders and revenue by number of valid units per order."""
    return sales.basket_size_distribution(_items(spark, source_dir))


def repeat_purchase_rate_by_cohort(spark, source_dir):
    """Share of each first-purchase cohort with two or more orders."""
    return sales.repeat_purchase_rate_by_cohort(_items(spark, source_dir))


def customer_rfm_scores(spark, source_dir):
    """Recency, frequency and monetary scores (1-5) for every buyer."""
    return sales.customer_rfm_scores(_items(spark, source_dir))


def registration_to_first_purchase(spark, source_dir):
    """Users, buyers and mean days to first purchase per registration month."""
    return sales.registration_to_first_purchase(_users(spark, source_dir), _items(spark, source_dir))


def revenue_reconciliation(spark, source_dir):
    """Daily, monthly and product revenue totals against the item total."""
    frames = LayerFrames(spark, source_dir)
    configure(spark)
    return sales.revenue_reconciliation(
        frames.table("daily_revenue"), frames.table("rpt_executive_summary"),
        frames.table("product_performance"), frames.table("stg_order_items"),
    )


def customer_segment_counts(spark, source_dir):
    """Customers, spend and share per value segment."""
    return sales.customer_segment_counts(layer_table(spark, source_dir, "customer_summary"))


def cohort_retention_rates(spark, source_dir):
    """Share of each cohort still buying in each later month."""
    return sales.cohort_retention_rates(layer_table(spark, source_dir, "user_cohorts"))


def rolling_active_customers(spark, source_dir):
    """Distinct buyers per day and over the trailing 7 and 30 days."""
    return activity.rolling_active_customers(_items(spark, source_dir))


def revenue_by_last_touch(spark, source_dir):
    """Sales by the traffic source that last brought the buyer before buying."""
    return touches.revenue_by_last_touch(_items(spark, source_dir), _events(spark, source_dir))


def customer_segment_moves(spark, source_dir):
    """Customers who move from one value segment to another each month, or stay."""
    return segments.customer_segment_moves(_items(spark, source_dir))


def customer_spend_forecast(spark, source_dir, as_of=dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)):
    """Expected spend of each buyer in the 90 days from ``as_of``; by default so that the forecast can be judged."""
    return spend.customer_spend_forecast(_items(spark, source_dir), as_of)


def product_recommendations(spark, source_dir):
    """Products for each buyer that similar buyers bought."""
    return recommend.product_recommendations(_items(spark, source_dir), _products(spark, source_dir))


def inventory_aging(spark, source_dir):
    """Units on hand by weeks since stocking, category and distribution centre."""
    return inventory.inventory_aging(_inventory(spark, source_dir))


def product_stockout_periods(spark, source_dir):
    """When each product was sold out, and when it came back."""
    return inventory.product_stockout_periods(_inventory(spark, source_dir))


def order_status_counts(spark, source_dir):
    """Orders, users and completed orders per month and status."""
    return orders.order_status_counts(layer_table(spark, source_dir, "stg_orders"))


def fulfillment_lead_times(spark, source_dir):
    """Mean hours to ship and to deliver per order month."""
    return orders.fulfillment_lead_times(layer_table(spark, source_dir, "stg_orders"))


def order_item_count_mismatch(spark, source_dir):
    """Orders whose declared item count differs from the item rows."""
    return orders.order_item_count_mismatch(_src(spark, source_dir, "shop_orders"), _items(spark, source_dir))


def inventory_on_hand_by_product(spark, source_dir):
    """Units stocked, sold and on hand per product, with days to sell."""
    return inventory.inventory_on_hand_by_product(_inventory(spark, source_dir))


def inventory_sell_through_by_category(spark, source_dir):
    """Stock and sell-through per stocking month, category and centre."""
    return inventory.inventory_sell_through_by_category(_inventory(spark, source_dir))


def inventory_sale_mismatch(spark, source_dir):
    """Sold items whose stock unit is missing, of another product or unsold."""
    return inventory.inventory_sale_mismatch(_items(spark, source_dir), _inventory(spark, source_dir))


# -- assertions ----------------------------------------------------------------

def check_not_null_order_item_ids(spark, source_dir):
    """Order items without an id."""
    return quality.check_not_null(_items(spark, source_dir), "id")


def check_unique_order_item_ids(spark, source_dir):
    """Order item ids held by more than one row."""
    return quality.check_unique(_items(spark, source_dir), "id")


def check_unique_order_ids(spark, source_dir):
    """Order ids held by more than one header row."""
    return quality.check_unique(_src(spark, source_dir, "shop_orders"), "order_id")


def check_unique_user_ids(spark, source_dir):
    """User ids held by more than one account row."""
    return quality.check_unique(_users(spark, source_dir), "id")


def check_unique_product_ids(spark, source_dir):
    """Product ids listed more than once."""
    return quality.check_unique(_products(spark, source_dir), "id")


def check_order_status_values(spark, source_dir):
    """Raw order statuses outside the five accepted values."""
    return quality.check_accepted_values(_src(spark, source_dir, "shop_orders"), "status", quality.SOURCE_STATUSES)


def check_silver_order_status_values(spark, source_dir):
    """Normalised order statuses outside the five accepted values."""
    return quality.check_accepted_values(layer_table(spark, source_dir, "stg_orders"), "status",
                                         quality.SILVER_STATUSES)


def check_unique_event_session_sequence(spark, source_dir):
    """(session, sequence number) pairs naming more than one event."""
    return quality.check_unique_combination(_events(spark, source_dir), ["session_id", "sequence_number"])


def check_unique_user_emails(spark, source_dir):
    """Normalised e-mail addresses shared by more than one account row."""
    return quality.check_unique_user_emails(_users(spark, source_dir))


def quarantine_invalid_order_items(spark, source_dir, target: str = DEFAULT_TARGET):
    """Store clean and quarantined raw items as tables; return the quarantine."""
    items = _items(spark, source_dir)
    wh = Warehouse(spark, warehouse_root(spark), target)
    ns = resolve_namespace("quarantine", target)
    wh.write(quality.clean_order_items(items), "order_items_clean", ns,
             description="Raw order items that pass every declared item assertion.")
    wh.write(quality.quarantine_invalid_order_items(items), "order_items_quarantine", ns,
             description="Raw order items that would fail an item assertion, one row per reason.")
    return wh.read("order_items_quarantine", ns)


# -- click-stream --------------------------------------------------------------

def normalize_event_times(spark, source_dir):
    """Click-stream times parsed from their mixed formats, lenient."""
    return events.normalize_event_times(_events(spark, source_dir))


def normalize_event_times_strict(spark, source_dir):
    """Click-stream times parsed strictly: an impossible date fails the job."""
    return events.normalize_event_times_strict(_events(spark, source_dir))


def event_surrogate_keys(spark, source_dir):
    """MD5 key of session id and sequence number for every event."""
    return events.event_surrogate_keys(_events(spark, source_dir))


def event_surrogate_keys_binary(spark, source_dir):
    """The event key as 16 raw bytes."""
    return events.event_surrogate_keys(_events(spark, source_dir), binary=True)


def stg_events(spark, source_dir, target: str = DEFAULT_TARGET):
    """Store the silver click-stream table and return it."""
    df = events.stg_events(_events(spark, source_dir))
    wh = Warehouse(spark, warehouse_root(spark), target)
    ns = resolve_namespace("silver", target)
    wh.write(df, "stg_events", ns, description="Click-stream events, one per id, with parsed time and key.")
    return wh.read("stg_events", ns)


def deduplicate_events(spark, source_dir):
    """One row per event id, re-delivered copies removed."""
    return events.deduplicate_events(_events(spark, source_dir))


def daily_event_counts(spark, source_dir):
    """Events, sessions and signed-in users per day and event type."""
    return events.daily_event_counts(_events(spark, source_dir))


def session_summary(spark, source_dir):
    """One row per browsing session: user, events, span and purchase."""
    return events.session_summary(_events(spark, source_dir))


def conversion_funnel_by_traffic_source(spark, source_dir):
    """Sessions reaching product, cart and purchase per traffic source."""
    return events.conversion_funnel_by_traffic_source(_events(spark, source_dir))


def product_views_and_sales(spark, source_dir):
    """Product page views and viewers beside units sold, per product."""
    return events.product_views_and_sales(_events(spark, source_dir), sales.valid_sales(_items(spark, source_dir)))


def late_event_counts(spark, source_dir):
    """Events per day and how many arrive more than an hour or a day late."""
    return events.late_event_counts(_events(spark, source_dir))


def shared_address_user_groups(spark, source_dir):
    """Groups of accounts linked through shared network addresses."""
    return graph.shared_address_user_groups(_events(spark, source_dir))


# -- baskets, sketches and models -------------------------------------------------

def products_bought_together(spark, source_dir):
    """Product pairs bought together in at least three orders."""
    return baskets.products_bought_together(sales.valid_sales(_items(spark, source_dir)))


def frequent_product_sets(spark, source_dir):
    """Sets of one to three products in at least five baskets."""
    return baskets.frequent_product_sets(sales.valid_sales(_items(spark, source_dir)))


def approx_daily_unique_customers(spark, source_dir):
    """Sketched distinct customers and orders per day."""
    return approx.approx_daily_unique_customers(sales.valid_sales(_items(spark, source_dir)))


def approx_product_unique_buyers(spark, source_dir):
    """Sketched distinct buyers per product."""
    return approx.approx_product_unique_buyers(sales.valid_sales(_items(spark, source_dir)))


def approx_sale_price_quantiles(spark, source_dir):
    """Approximate median, 90th and 99th percentile price per month."""
    return approx.approx_sale_price_quantiles(sales.valid_sales(_items(spark, source_dir)))


def approx_heavy_hitter_products(spark, source_dir):
    """Products holding at least 1% of units, with their counts."""
    return approx.approx_heavy_hitter_products(sales.valid_sales(_items(spark, source_dir)))


def customer_value_clusters(spark, source_dir):
    """Buyers clustered by recency, frequency and spend."""
    return models.customer_value_clusters(_items(spark, source_dir))


def return_risk_scores(spark, source_dir):
    """Estimated return probability of every open item."""
    return models.return_risk_scores(_items(spark, source_dir), _products(spark, source_dir),
                                     _users(spark, source_dir))


def monthly_revenue_forecast(spark, source_dir):
    """Next months' revenue per department from trend and season."""
    return models.monthly_revenue_forecast(_items(spark, source_dir), _products(spark, source_dir))
