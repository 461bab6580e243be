"""Source scans: declared columns in declared order, short names, undeclared sources as stored."""

from shoplake.schemas import SOURCE_COLUMNS
from shoplake.sources.readers import read_source
from tests.conftest import data_dir


def test_declared_sources_keep_declared_columns_in_order(spark):
    for name, declared in SOURCE_COLUMNS.items():
        df = read_source(spark, name, data_dir("sf0.001"))
        assert df.dtypes == [(c, t) for c, t in declared], name


def test_short_names_and_undeclared_sources(spark):
    folder = data_dir("sf0.001")
    assert read_source(spark, "orders", folder).columns == read_source(spark, "shop_orders", folder).columns
    assert read_source(spark, "users", folder).count() == read_source(spark, "shop_users", folder).count()
    events = read_source(spark, "events", folder)
    assert dict(events.dtypes)["created_at"] == "string"
    assert read_source(spark, "inventory_items", folder).columns[0] == "id"
