"""Order-level reports: sequence numbers, customer history and audit samples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.functions.dates import seconds_between
from tallyhouse.functions.numbers import from_cents
from tallyhouse.operators.ordering import OrderedRows, number_rows
from tallyhouse.operators.sampling import WeightedSampler
from tallyhouse.plans.lines import build_priced_lines, join_registration


def order_registration_lookup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every order row with the customer's registration date and whole seconds since registration."""
    return join_registration(orders, customers, "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "registration_date",
        seconds_between("registration_date", "order_date").alias(
            "seconds_since_registration"
        ),
    )


def dense_order_numbers(orders: DataFrame) -> DataFrame:
    """Number distinct orders from 1 to n by order date and ID, with null dates last."""
    order_keys = orders.select(
        "order_id", "order_date", isnull("order_date").alias("undated")
    )
    return number_rows(
        order_keys, ["undated", "order_date", "order_id"], "order_no"
    ).drop("undated")


def customer_order_history(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each distinct order's per-customer sequence number, time since the previous order and running spend."""

    def build_history_lines(df: DataFrame) -> DataFrame:
        valid_orders = df.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        return build_priced_lines(valid_orders, products, "left").select(
            "customer_id", "order_date", "order_id", "cents"
        )

    histories = OrderedRows(
        orders,
        ["order_date", "order_id"],
        per=["customer_id"],
        derive=build_history_lines,
    ).scan(
        sums={"order_no": lit(1), "spent": "cents"},
        previous={"previous_date": "order_date"},
    )
    return histories.select(
        "order_id",
        "customer_id",
        "order_no",
        seconds_between("previous_date", "order_date").alias("seconds_since_previous"),
        from_cents("spent").alias("running_spend"),
    )


def revenue_weighted_order_sample(
    orders: DataFrame, products: DataFrame, draws: int = 1000
) -> DataFrame:
    """Sample orders at evenly spaced points of cumulative revenue (monetary unit sampling).

    Selection probability is proportional to order value, and a large order can be selected more than once.
    """

    def compute_order_values(df: DataFrame) -> DataFrame:
        return build_priced_lines(df, products).select(
            "order_id", col("cents").alias("order_cents")
        )

    return (
        WeightedSampler(orders, "order_id", "order_cents", derive=compute_order_values)
        .evenly_spaced(draws)
        .select(
            col("draw_no").cast("int"),
            "point",
            "order_id",
            "order_cents",
            col("weight_before").alias("cents_before"),
        )
    )
