"""Data-quality assertions.

Each check returns its violations as a DataFrame: empty means pass. The report
evaluates many checks as one Spark job and returns one row per assertion.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import norm
from shoplake.functions import sqltext as sq
from shoplake.operators.silver import STG_ORDERS_SQL
from shoplake.session import cut_lineage


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by two or more rows, with ``n_records``. NULLs never fail."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each non-NULL value outside ``values`` (case-sensitive), with ``n_records``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_unique_combination(df: DataFrame, columns, quote_columns: bool = False) -> DataFrame:
    """Each key tuple held by two or more rows, key columns only. NULL keys group together.

    Unquoted entries may be SQL expressions (``"lower(email)"``); an entry of the
    form ``"expr AS name"`` names its column. Quoted entries are column names.
    """
    keys: list[Column] = []
    for c in columns:
        if quote_columns:
            keys.append(F.col(f"`{c}`"))
        else:
            keys.append(F.expr(c))
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return grouped.drop("_n")


def check_unique_user_emails(users: DataFrame) -> DataFrame:
    """Normalised e-mail addresses held by more than one user row (NULL e-mails group)."""
    keyed = users.select(norm("email").alias("email_key"))
    return check_unique_combination(keyed, ["email_key"], quote_columns=True)


# ---------------------------------------------------------------------------
# Declared assertions and the report


@dataclass(frozen=True)
class Rule:
    layer: str
    table: str
    column: str
    check: str  # unique | not_null | accepted_values | unique_combination_of_columns
    values: tuple = ()  # the accepted values, or the columns of the combination

    @property
    def key(self) -> tuple[str, ...]:
        """The columns whose values must not repeat, if the rule says so."""
        return {"unique": (self.column,), "unique_combination_of_columns": self.values}.get(self.check, ())


def unique_combination(layer: str, table: str, *columns: str) -> Rule:
    """No two rows may agree in all ``columns``; NULLs agree with each other."""
    return Rule(layer, table, ", ".join(columns), "unique_combination_of_columns", columns)


SOURCE_STATUSES = ("Shipped", "Complete", "Processing", "Cancelled", "Returned")
SILVER_STATUSES = ("shipped", "complete", "processing", "cancelled", "returned")


def _unique_not_null(layer, table, column):
    return [Rule(layer, table, column, "unique"), Rule(layer, table, column, "not_null")]


# The 39 declared assertions, grouped by layer.
RULES: tuple[Rule, ...] = tuple(
    _unique_not_null("source", "shop_orders", "order_id")
    + [Rule("source", "shop_orders", "user_id", "not_null"),
       Rule("source", "shop_orders", "status", "accepted_values", SOURCE_STATUSES)]
    + _unique_not_null("source", "shop_users", "id")
    + _unique_not_null("source", "order_items", "id")
    + _unique_not_null("source", "products", "id")
    + _unique_not_null("bronze", "bronze_orders", "order_id")
    + [Rule("bronze", "bronze_orders", "user_id", "not_null")]
    + _unique_not_null("bronze", "bronze_users", "user_id")
    + _unique_not_null("bronze", "bronze_order_items", "order_item_id")
    + _unique_not_null("bronze", "bronze_products", "product_id")
    + _unique_not_null("silver", "stg_orders", "order_id")
    + [Rule("silver", "stg_orders", "status", "accepted_values", SILVER_STATUSES)]
    + _unique_not_null("silver", "stg_users", "user_id")
    + _unique_not_null("silver", "stg_order_items", "order_item_id")
    + [Rule("silver", "stg_order_items", "sale_price", "not_null")]
    + _unique_not_null("gold", "daily_revenue", "order_date")
    + [Rule("gold", "user_cohorts", "cohort_month", "not_null"),
       Rule("gold", "user_cohorts", "activity_month", "not_null")]
    + _unique_not_null("gold", "product_performance", "product_id")
    + _unique_not_null("gold", "customer_summary", "user_id")
    + _unique_not_null("reporting", "rpt_executive_summary", "order_month")
    + _unique_not_null("reporting", "rpt_top_products", "product_id")
)

#: Keys of several columns that stored tables should have; they don't stop a refresh by themselves.
COMPOSITE_KEYS: tuple[Rule, ...] = (
    unique_combination("silver", "stg_order_items", "order_id", "order_item_id"),
    unique_combination("gold", "user_cohorts", "cohort_month", "activity_month"),
)

QUALITY_LAYERS = ("source", "bronze", "silver", "gold", "reporting")

REPORT_SCHEMA = "layer string, table_name string, column_name string, check_name string, failures bigint, passed boolean"


def _failures(df: DataFrame, key: tuple[str, ...], rules: list[Rule]) -> DataFrame:
    """Failure counts of ``rules`` as rows, from one pass over the table.

    With a ``key``, whose values must not repeat, the table is grouped by it once
    (partial aggregation, one shuffle) and the NULLs of other columns are counted on
    the way. Without one, only values outside an accepted list are shuffled.
    """
    nulls = {r: F.count(F.when(F.col(r.column).isNull(), F.lit(1))) for r in rules if r.check == "not_null"}
    if key:
        df = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), *(n.alias(f"_{r.column}_nulls") for r, n in nulls.items()))
        nulls = {r: F.coalesce(F.sum(f"_{r.column}_nulls"), F.lit(0)) for r in nulls}

    def measure(r: Rule) -> Column:
        if r.check == "not_null":
            return nulls[r]
        if r.check == "accepted_values":
            return F.count_distinct(F.when(~F.col(r.column).isin(*r.values), F.col(r.column)))
        repeated = F.col("_n") > 1
        return F.count(F.when(repeated & F.col(r.column).isNotNull() if r.check == "unique" else repeated, F.lit(1)))

    row = df.agg(*(measure(r).cast("bigint").alias(f"f{i}") for i, r in enumerate(rules)))
    return row.select(F.inline(F.array(*(
        F.struct(F.lit(r.column).alias("column_name"), F.lit(r.check).alias("check_name"), F.col(f"f{i}").alias("failures"))
        for i, r in enumerate(rules)
    ))))


def _table_failures(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Failure counts of all rules on one table, as rows: one pass for each key, at most one for the rest."""
    passes: dict[tuple[str, ...], list[Rule]] = {r.key: [] for r in rules if r.key}
    first = next(iter(passes), ())
    for r in rules:
        passes.setdefault(first if r.check == "not_null" else r.key, []).append(r)
    return reduce(DataFrame.unionByName, [_failures(df, key, rs) for key, rs in passes.items()])


def quality_report(tables: dict[str, DataFrame], rules=RULES, layer: str | None = None) -> DataFrame:
    """One row per assertion: (layer, table_name, column_name, check_name, failures, passed).

    ``tables`` maps table names to their current contents. With ``layer`` only that
    layer's assertions run. ``failures`` counts NULL rows (not_null), distinct
    repeated values (unique, unique_combination_of_columns) or distinct values outside the list
    (accepted_values).
    """
    if layer is not None and layer not in QUALITY_LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {QUALITY_LAYERS}")
    chosen = [r for r in rules if layer is None or r.layer == layer]
    by_table: dict[tuple[str, str], list[Rule]] = {}
    for r in chosen:
        by_table.setdefault((r.layer, r.table), []).append(r)
    parts = []
    for (lyr, table), rs in by_table.items():
        counts = _table_failures(tables[table], rs)
        parts.append(counts.select(
            F.lit(lyr).alias("layer"), F.lit(table).alias("table_name"), "column_name", "check_name",
            "failures", (F.col("failures") == 0).alias("passed"),
        ))
    return reduce(DataFrame.unionByName, parts)


def table_checks(table: str, rules=RULES):
    """A function running ``table``'s declared assertions on its rows, or None if it has none."""
    chosen = [r for r in rules if r.table == table]
    if not chosen:
        return None

    def run(df: DataFrame) -> list[dict]:
        return [{"column_name": r["column_name"], "check_name": r["check_name"], "failures": int(r["failures"]),
                 "passed": bool(r["passed"])} for r in quality_report({table: df}, chosen).collect()]

    return run


class QualityGateError(RuntimeError):
    """Raised when a layer's assertions fail after its tables were written."""

    def __init__(self, layer: str, failed: list):
        self.layer = layer
        self.failed = failed
        super().__init__(f"{len(failed)} assertion(s) failed in layer {layer}: {failed}")


def enforce(report_rows: list, layer: str) -> None:
    """Raise QualityGateError if any collected report row did not pass."""
    failed = [(r["table_name"], r["column_name"], r["check_name"], r["failures"]) for r in report_rows if not r["passed"]]
    if failed:
        raise QualityGateError(layer, failed)


def quarantine_invalid_order_items(order_items: DataFrame) -> DataFrame:
    """Raw order items that would fail the declared item assertions, one row per reason.

    Reasons: null_id, repeated_id (every copy of a non-NULL id held by two or more
    rows), null_sale_price, null_created_at and unknown_status (normalised status
    NULL or outside the five known values). Repeated ids are stored before they are
    joined back, so that Spark can split an id with very many copies over several
    tasks; rows without an id take no part in the join.
    """
    repeated = cut_lineage(check_unique(order_items, "id").select(F.col("id").alias("_rid")))
    with_id = order_items.where(F.col("id").isNotNull())
    tagged = with_id.join(repeated, F.col("id") == F.col("_rid"), "left").unionByName(
        order_items.where(F.col("id").isNull()), allowMissingColumns=True)
    status = norm("status")
    reasons = F.array_compact(F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.col("_rid").isNotNull(), F.lit("repeated_id")),
        F.when(F.col("sale_price").isNull(), F.lit("null_sale_price")),
        F.when(F.col("created_at").isNull(), F.lit("null_created_at")),
        F.when(status.isNull() | ~status.isin(*SILVER_STATUSES), F.lit("unknown_status")),
    ))
    cols = [c for c in order_items.columns]
    return tagged.select(*cols, F.explode(reasons).alias("reason"))


def clean_order_items(order_items: DataFrame) -> DataFrame:
    """Raw order items with no quarantine reason."""
    repeated = cut_lineage(check_unique(order_items, "id").select(F.col("id").alias("_rid")))
    status = norm("status")
    sound = order_items.where(F.col("id").isNotNull() & F.col("sale_price").isNotNull() & F.col("created_at").isNotNull()
                              & status.isNotNull() & status.isin(*SILVER_STATUSES))
    return sound.join(repeated, F.col("id") == F.col("_rid"), "left_anti")


# Oracle SQL (DuckDB) over the raw sources.
_ITEM_COLS = ("id, order_id, user_id, product_id, inventory_item_id, status, created_at, shipped_at, "
              "delivered_at, returned_at, sale_price")
CHECK_NOT_NULL_ORDER_ITEM_IDS_SQL = "SELECT * FROM order_items WHERE id IS NULL"
CHECK_UNIQUE_ORDER_ITEM_IDS_SQL = (
    "SELECT id, count(*) AS n_records FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1")
CHECK_UNIQUE_ORDER_IDS_SQL = (
    "SELECT order_id, count(*) AS n_records FROM shop_orders WHERE order_id IS NOT NULL "
    "GROUP BY order_id HAVING count(*) > 1")
CHECK_UNIQUE_USER_IDS_SQL = (
    "SELECT id, count(*) AS n_records FROM shop_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1")
CHECK_UNIQUE_PRODUCT_IDS_SQL = (
    "SELECT id, count(*) AS n_records FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1")
CHECK_ORDER_STATUS_VALUES_SQL = (
    "SELECT status, count(*) AS n_records FROM shop_orders WHERE status IS NOT NULL AND status NOT IN "
    "('Shipped', 'Complete', 'Processing', 'Cancelled', 'Returned') GROUP BY status")
CHECK_SILVER_ORDER_STATUS_VALUES_SQL = (
    f"SELECT status, count(*) AS n_records FROM ({STG_ORDERS_SQL}) WHERE status IS NOT NULL AND status NOT IN "
    "('shipped', 'complete', 'processing', 'cancelled', 'returned') GROUP BY status")
CHECK_UNIQUE_EVENT_SESSION_SEQUENCE_SQL = (
    "SELECT session_id, sequence_number FROM web_events GROUP BY session_id, sequence_number HAVING count(*) > 1")
CHECK_UNIQUE_USER_EMAILS_SQL = (
    f"SELECT {sq.norm('email')} AS email_key FROM shop_users GROUP BY 1 HAVING count(*) > 1")
QUARANTINE_INVALID_ORDER_ITEMS_SQL = f"""
WITH rep AS (SELECT id FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT {_ITEM_COLS}, 'null_id' AS reason FROM order_items WHERE id IS NULL
UNION ALL SELECT {_ITEM_COLS}, 'repeated_id' FROM order_items WHERE id IN (SELECT id FROM rep)
UNION ALL SELECT {_ITEM_COLS}, 'null_sale_price' FROM order_items WHERE sale_price IS NULL
UNION ALL SELECT {_ITEM_COLS}, 'null_created_at' FROM order_items WHERE created_at IS NULL
UNION ALL SELECT {_ITEM_COLS}, 'unknown_status' FROM order_items
  WHERE {sq.norm('status')} IS NULL
     OR {sq.norm('status')} NOT IN ('shipped', 'complete', 'processing', 'cancelled', 'returned')
"""
