"""Financial close: a ledger of sales and refunds, and a monthly net sales report reconciled against it."""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, lit, when

from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.numbers import from_cents, to_cents
from tallyhouse.ingest.chunks import get_rejected_rows
from tallyhouse.ingest.upsert import get_latest_orders
from tallyhouse.operators.ordering import OrderedRows
from tallyhouse.plans.lines import build_priced_lines
from tallyhouse.plans.returns import join_returns_to_orders
from tallyhouse.sources import folders
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.schemas import ORDERS
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.sinks import write_parquet

_RETURN_COLUMNS = (
    "return_id",
    "order_id",
    "returned_quantity",
    "return_date",
    "reason",
)


class LedgerStore:
    """Versioned store of ``ledger``, ``report`` and ``quarantine`` datasets under ``folder``.

    Each close is committed as a ``version=N`` folder with a single rename, so an interrupted or failed run
    leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def close(self, raw: RawFolder) -> None:
        """Record all sales and refunds, and publish them if the staged report reconciles with the staged ledger."""
        with scratch_scope(self._spark), folders.staging(
            self._spark, self._folder
        ) as staging_path:
            orders = materialize(_validate_orders(raw))
            sales = orders.filter("reason IS NULL").drop("reason")
            returns = materialize(_validate_returns(raw.returns, sales))
            refunds = returns.filter("reason IS NULL")
            datasets = {
                "quarantine/chunks": get_rejected_rows(raw.order_chunks),
                "quarantine/orders": orders.filter("reason IS NOT NULL").select(
                    *ORDERS.names, "reason"
                ),
                "quarantine/returns": returns.filter("reason IS NOT NULL").select(
                    *_RETURN_COLUMNS
                ),
                "ledger": _build_ledger(sales, refunds),
                "report": _build_report(sales, refunds),
            }
            for name, df in datasets.items():
                write_parquet(df, join(staging_path, name))
            _reconcile(
                *(
                    self._spark.read.parquet(join(staging_path, name))
                    for name in ("report", "ledger")
                )
            )
            folders.rename(
                self._spark,
                staging_path,
                join(self._folder, f"version={self._last_version() + 1}"),
            )

    def read(self, dataset: str = "report") -> DataFrame:
        """Read a dataset from the latest version, such as ``"ledger"`` or ``"quarantine/returns"``."""
        return self._spark.read.parquet(
            join(self._folder, f"version={self._last_version()}", dataset)
        )

    def _last_version(self) -> int:
        return max(
            map(
                int, folders.list_partition_values(self._spark, self._folder, "version")
            ),
            default=0,
        )


def _validate_orders(raw: RawFolder) -> DataFrame:
    """Return the latest version of each order, with a rejection ``reason`` if it is not a valid sale."""
    reason = (
        when(isnull("order_date"), "undated")
        .when(coalesce("quantity", lit(0)) <= 0, "nothing_bought")
        .when(isnull("known_product"), "unknown_product")
        .when(isnull("price"), "no_price")
    )
    priced_lines = build_priced_lines(
        get_latest_orders(raw.orders, raw.order_chunks),
        raw.products,
        "left",
        stored_orders=raw.orders,
    )
    return priced_lines.select(
        *ORDERS.names, "category", "price", reason.alias("reason")
    )


def _validate_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Annotate each distinct return with its ``refunded`` units or a rejection ``reason``.

    A sale can have any number of returns. They are applied in timestamp and ID order, up to the quantity sold.
    """
    reason = (
        when(isnull("known_order"), "no_sale")
        .when(coalesce("returned_quantity", lit(0)) <= 0, "nothing_returned")
        .when(isnull("return_date"), "undated")
        .when(col("return_date") < col("order_date"), "before_order")
    )
    validated = materialize(
        join_returns_to_orders(returns, sales).withColumn("reason", reason)
    )
    fifo_returns = OrderedRows(
        validated.filter("reason IS NULL"),
        ["return_date", "return_id"],
        per=["order_id"],
    )
    refunded = least(
        "returned_quantity", col("quantity") - col("claimed") + col("returned_quantity")
    )
    allocated = fifo_returns.scan(sums={"claimed": "returned_quantity"}).withColumns(
        {"refunded": refunded, "reason": when(refunded <= 0, "already_refunded")}
    )
    return allocated.unionByName(
        validated.filter("reason IS NOT NULL"), allowMissingColumns=True
    )


def _build_ledger(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Build one ledger entry per sale and per refund. Refunds have negative units and cents."""

    def build_entries(
        df: DataFrame, entry_type: str, return_id: Column, time_col: str, units: Column
    ) -> DataFrame:
        columns = (
            lit(entry_type),
            "order_id",
            return_id,
            "product_id",
            "category",
            time_col,
            units,
            units * to_cents("price"),
        )
        aliases = (
            "entry",
            "order_id",
            "return_id",
            "product_id",
            "category",
            "booked_at",
            "units",
            "cents",
        )
        return df.select(*columns).toDF(*aliases)

    sale_entries = build_entries(
        sales,
        "sale",
        lit(None).cast("bigint"),
        "order_date",
        col("quantity").cast("bigint"),
    )
    return sale_entries.union(
        build_entries(
            refunds, "refund", col("return_id"), "return_date", -col("refunded")
        )
    )


def _build_report(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    def aggregate_monthly(
        df: DataFrame, time_col: str, units_col: str, *aliases: str
    ) -> DataFrame:
        totals = df.groupBy(format_year_month(time_col), "category").agg(
            F.sum(units_col), F.sum(col(units_col) * to_cents("price"))
        )
        return totals.toDF("year_month", "category", *aliases)

    monthly_sales = aggregate_monthly(
        sales, "order_date", "quantity", "units_sold", "gross"
    )
    monthly_refunds = aggregate_monthly(
        refunds, "return_date", "refunded", "units_refunded", "repaid"
    )
    return (
        monthly_sales.unionByName(monthly_refunds, allowMissingColumns=True)
        .fillna(0)
        .groupBy("year_month", "category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            from_cents(F.sum("gross")).alias("gross_revenue"),
            F.sum("units_refunded").alias("units_refunded"),
            from_cents(F.sum("repaid")).alias("refunds"),
            from_cents(F.sum("gross") - F.sum("repaid")).alias("net_revenue"),
        )
    )


def _reconcile(report: DataFrame, ledger: DataFrame) -> None:
    """Raise ``ValueError`` unless every report total matches the sum of its ledger entries to the cent."""

    def sum_entries(entry_type: str, amount_col: str) -> Column:
        return F.sum(when(col("entry") == entry_type, col(amount_col)).otherwise(0))

    ledger_totals = ledger.groupBy(format_year_month("booked_at"), "category").agg(
        sum_entries("sale", "units"),
        sum_entries("sale", "cents"),
        -sum_entries("refund", "units"),
        -sum_entries("refund", "cents"),
        F.sum("cents"),
    )
    report_totals = report.withColumns(
        {name: to_cents(name) for name in ("gross_revenue", "refunds", "net_revenue")}
    )
    ledger_totals = materialize(ledger_totals.toDF(*report.columns))
    if (
        mismatches := ledger_totals.exceptAll(report_totals)
        .union(report_totals.exceptAll(ledger_totals))
        .take(3)
    ):
        raise ValueError(
            f"the report does not agree with the ledger, as in {[row[:2] for row in mismatches]}"
        )
