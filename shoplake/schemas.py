"""Declared source columns, their types and the descriptions stored with each table."""

from __future__ import annotations

# Declared columns of the four shop sources, in bronze order, with Spark SQL types.
SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "shop_orders": [
        ("order_id", "bigint"), ("user_id", "bigint"), ("status", "string"), ("gender", "string"),
        ("created_at", "timestamp"), ("returned_at", "timestamp"), ("shipped_at", "timestamp"),
        ("delivered_at", "timestamp"), ("num_of_item", "bigint"),
    ],
    "shop_users": [
        ("id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
        ("age", "bigint"), ("gender", "string"), ("state", "string"), ("street_address", "string"),
        ("postal_code", "string"), ("city", "string"), ("country", "string"), ("latitude", "double"),
        ("longitude", "double"), ("traffic_source", "string"), ("created_at", "timestamp"),
    ],
    "order_items": [
        ("id", "bigint"), ("order_id", "bigint"), ("user_id", "bigint"), ("product_id", "bigint"),
        ("inventory_item_id", "bigint"), ("status", "string"), ("created_at", "timestamp"),
        ("shipped_at", "timestamp"), ("delivered_at", "timestamp"), ("returned_at", "timestamp"),
        ("sale_price", "double"),
    ],
    "products": [
        ("id", "bigint"), ("cost", "double"), ("category", "string"), ("name", "string"),
        ("brand", "string"), ("retail_price", "double"), ("department", "string"), ("sku", "string"),
        ("distribution_center_id", "bigint"),
    ],
}

# Sources that are declared without columns and pass through as stored.
UNDECLARED_SOURCES = ("web_events", "inventory_items")

TABLE_DESCRIPTIONS: dict[str, str] = {
    "bronze_orders": "Copy of shop_orders with its declared columns; repeated and keyless rows are still in it.",
    "bronze_users": "Copy of shop_users with its declared columns; repeated and keyless rows are still in it.",
    "bronze_order_items": "Copy of order_items with its declared columns; id is named order_item_id.",
    "bronze_products": "Copy of products with its declared columns; re-listed ids appear twice.",
    "stg_orders": "One row per order header that has an id: trimmed lower-case status, UTC day and month.",
    "stg_users": "One row per account that has an id: trimmed lower-case e-mail and channel, UTC sign-up day.",
    "stg_order_items": "One row per item that has an id and catalogue row of its product: status, prices rounded to cents, margin.",
    "daily_revenue": "One row per UTC day with a unit neither cancelled nor returned; sums are exact cents.",
    "product_performance": "One row per product id, name, category, brand and department with such a unit; re-listed ids count units twice.",
    "customer_summary": "One row per account; those that never bought have NULL measures and the segment No Purchase.",
    "user_cohorts": "One row per pair of first buying month and later buying month, counted over buyers.",
    "rpt_executive_summary": "One row per month of daily_revenue, compared with the row before it.",
    "rpt_top_products": "Products whose revenue rank is 50 or better, ties included, beside their margin rank.",
}

COLUMN_DESCRIPTIONS: dict[str, str] = {
    # keys
    "order_id": "Order identifier",
    "user_id": "Registered account identifier",
    "order_item_id": "Order item identifier; one row is one unit sold",
    "product_id": "Catalogue product identifier",
    "inventory_item_id": "Stocked unit that fulfilled the item",
    # order and item attributes
    "status": "Order or item status",
    "gender": "Gender as recorded",
    "num_of_item": "Number of items the order declares",
    "sale_price": "Price paid for the unit",
    "created_at": "Creation time (UTC)",
    "returned_at": "Return time (UTC), NULL until returned",
    "shipped_at": "Shipment time (UTC), NULL until shipped",
    "delivered_at": "Delivery time (UTC), NULL until delivered",
    "is_completed": "Order status is complete or shipped",
    "order_date": "UTC calendar day of the item or order",
    "order_month": "First day of the UTC month",
    "order_year": "UTC calendar year",
    # users
    "first_name": "First name", "last_name": "Last name", "email": "E-mail address", "age": "Age in years",
    "state": "State or region", "street_address": "Street address", "postal_code": "Postal code",
    "city": "City", "country": "Country", "latitude": "Latitude of the address",
    "longitude": "Longitude of the address", "traffic_source": "Channel through which the user first arrived",
    "registration_date": "UTC day of registration", "registration_month": "First day of the registration month",
    "registration_year": "Year of registration",
    # products
    "cost": "Unit cost", "category": "Product category", "product_name": "Product name",
    "name": "Product name", "brand": "Brand", "retail_price": "List price",
    "department": "Department (Men or Women)", "sku": "Stock keeping unit code",
    "distribution_center_id": "Distribution centre that ships the product",
    "product_cost": "Unit cost rounded to cents", "product_category": "Product category",
    "product_brand": "Brand",
    # measures
    "gross_margin": "Sale price minus product cost (missing cost as 0), rounded to cents",
    "total_orders": "Distinct orders", "unique_customers": "Distinct buying users",
    "unique_buyers": "Distinct buying users", "total_items_sold": "Units sold",
    "total_revenue": "Sum of sale prices, exact to the cent",
    "total_gross_margin": "Sum of gross margins, exact to the cent",
    "avg_sale_price": "Mean sale price, rounded to cents",
    "avg_retail_price": "Mean list price, rounded to cents",
    "gross_margin_pct": "Gross margin as a percentage of revenue",
    "total_spent": "Lifetime spend on valid items", "avg_order_value": "Revenue per order",
    "first_order_date": "Day of the first valid purchase", "last_order_date": "Day of the latest valid purchase",
    "customer_lifespan_days": "Days between first and latest purchase",
    "customer_segment": "Value segment from lifetime spend",
    "cohort_month": "Month of the user's first valid purchase", "activity_month": "Month of activity",
    "months_since_first_order": "Whole months from cohort month to activity month",
    "active_users": "Distinct users active in the month", "cohort_revenue": "Revenue of the cohort in the month",
    "cohort_orders": "Orders of the cohort in the month",
    "monthly_orders": "Sum of daily distinct orders", "monthly_active_customers": "Sum of daily distinct customers",
    "monthly_revenue": "Revenue of the month", "monthly_gross_margin": "Gross margin of the month",
    "mom_revenue_growth_pct": "Revenue growth over the previous month row, in percent",
    "revenue_rank": "Rank by revenue over all products, ties share a rank",
    "margin_rank": "Rank by gross margin over all products, ties share a rank",
}
