"""Jobs that generate synthetic tables. Row counts default to those of the real tables in the raw folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import DEFAULT_SEED
from tallyhouse.plans.sales import sales_reports
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.scratch import resolve_output_folder
from tallyhouse.sources.sinks import publish
from tallyhouse.synthesis import demand
from tallyhouse.synthesis.dimensions import make_customers, make_products
from tallyhouse.synthesis.fidelity import compare_stores
from tallyhouse.synthesis.rhythm import compute_weekly_seasonality
from tallyhouse.synthesis.settings import Settings, Sizes, fit_parameters
from tallyhouse.synthesis.star import land_star, audit_star_schema

_STAR_TABLES = ("customers", "products", "orders")


def synth_customers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    count: int | None = None,
    **settings
) -> DataFrame:
    """Write and return synthetic customers."""
    raw = RawFolder(spark, folder)
    count = raw.customers.count() if count is None else count
    customers = make_customers(raw.word_lists, count, Settings(**settings))
    return publish(customers, _resolve_target_folder(spark, output).path("customers"))


def synth_products(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    count: int | None = None,
    **settings
) -> DataFrame:
    """Write and return a synthetic product catalogue."""
    raw = RawFolder(spark, folder)
    count = raw.products.count() if count is None else count
    products = make_products(raw.word_lists, count, Settings(**settings))
    return publish(products, _resolve_target_folder(spark, output).path("products"))


def synth_orders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    count: int | None = None,
    **settings
) -> DataFrame:
    """Write and return synthetic orders that reference the real customers and products."""
    raw = RawFolder(spark, folder)
    count = raw.orders.count() if count is None else count
    orders = demand.make_orders(
        raw.customers, raw.products, count, Settings(**settings)
    )
    return publish(orders, _resolve_target_folder(spark, output).path("orders"))


def synth_orders_with_rhythm(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    count: int | None = None,
    **settings
) -> DataFrame:
    """Write and return synthetic orders with the same hour-of-week seasonality as the real orders."""
    raw = RawFolder(spark, folder)
    synth_settings = Settings(**settings)
    count = raw.orders.count() if count is None else count
    orders = demand.make_orders(
        raw.customers,
        raw.products,
        count,
        synth_settings,
        compute_weekly_seasonality(raw.orders, synth_settings),
    )
    return publish(orders, _resolve_target_folder(spark, output).path("orders"))


def synth_star_run(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Write a consistent star schema of customers, products and orders, and return its audit metrics.

    ``options`` accepts row counts for ``customers``, ``products`` and ``orders``, plus synthesis settings.
    """
    sizes, settings = _split_sizes_and_settings(options)
    return audit_star_schema(
        _synthesize_tables(RawFolder(spark, folder), output, sizes, settings), settings
    )


def synth_star_to_reports(
    spark: SparkSession, folder: str, output: str | None = None, **options
) -> DataFrame:
    """Run a load test: synthesize the three tables, read them back, and union the three sales reports."""
    synthetic = _synthesize_tables(
        RawFolder(spark, folder), output, *_split_sizes_and_settings(options)
    )
    return sales_reports(synthetic.orders, synthetic.products).stacked()


def customer_pareto_weights(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Return the heavy-tailed customer sampling weights used to generate synthetic orders."""
    return demand.customer_pareto_weights(
        RawFolder(spark, folder).customers, Settings(**settings)
    )


def weighted_product_sample(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Sample products weighted by stock, using the order count as the sample size."""
    raw = RawFolder(spark, folder)
    return demand.weighted_product_sample(raw.products, raw.orders.count(), **options)


def fit_synth_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the synthesis settings to the real tables."""
    raw = RawFolder(spark, folder)
    return fit_parameters(raw.customers, raw.products, raw.orders)


def synth_fidelity(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Synthesize tables with settings fitted to the real data, and measure how closely they match it."""
    raw = RawFolder(spark, folder)
    fitted_settings = Settings(seed).fitted(
        fit_parameters(raw.customers, raw.products, raw.orders)
    )
    return compare_stores(raw, _synthesize_tables(raw, output, {}, fitted_settings))


def _resolve_target_folder(spark: SparkSession, output: str | None) -> RawFolder:
    return RawFolder(spark, resolve_output_folder(spark, output))


def _split_sizes_and_settings(options: dict) -> tuple[dict[str, int], Settings]:
    sizes = {name: value for name, value in options.items() if name in _STAR_TABLES}
    return sizes, Settings(
        **{name: value for name, value in options.items() if name not in sizes}
    )


def _synthesize_tables(
    raw: RawFolder, output: str | None, sizes: dict[str, int], settings: Settings
) -> RawFolder:
    target = _resolve_target_folder(raw.spark, output)
    row_counts = {
        name: sizes[name] if name in sizes else getattr(raw, name).count()
        for name in _STAR_TABLES
    }
    land_star(raw.word_lists, target, Sizes(**row_counts), settings)
    return target
