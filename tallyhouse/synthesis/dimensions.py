"""Synthetic customer and product dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, floor

from tallyhouse import domain
from tallyhouse.functions.draws import KeyedRandom
from tallyhouse.functions.numbers import clip
from tallyhouse.functions.text import build_email_address, build_product_label
from tallyhouse.operators.spans import generate_sequential_ids
from tallyhouse.sources.schemas import CUSTOMERS, PRODUCTS, conform_to_schema
from tallyhouse.synthesis.settings import Settings
from tallyhouse.synthesis.vocabulary import Vocabulary


def make_customers(
    word_lists: DataFrame, count: int, settings: Settings = Settings()
) -> DataFrame:
    """Generate customers with IDs 1 to ``count``, normally distributed ages and uniform registration dates."""
    rng = KeyedRandom(settings.seed, "customer_id")
    ids = generate_sequential_ids(word_lists.sparkSession, count, "customer_id")
    customers = Vocabulary(word_lists).pick(
        ids, rng, "first_name", "last_name", "mail_domain", "city", "country"
    )
    age = rng.normal("age", settings.age_mean, settings.age_deviation)
    attributes = {
        "name": concat_ws(" ", "first_name", "last_name"),
        "email": build_email_address("first_name", "last_name", "mail_domain"),
        "age": floor(clip(age, *domain.AGE_RANGE)),
        "registration_date": rng.midnight(
            "registration_date", settings.period_start, settings.period_end
        ),
    }
    return conform_to_schema(customers.withColumns(attributes), CUSTOMERS)


def make_products(
    word_lists: DataFrame, count: int, settings: Settings = Settings()
) -> DataFrame:
    """Generate products with IDs 1 to ``count`` and uniformly distributed categories, prices, stock and ratings."""
    rng = KeyedRandom(settings.seed, "product_id")
    ids = generate_sequential_ids(word_lists.sparkSession, count, "product_id")
    products = ids.withColumn("category", rng.choice("category", domain.CATEGORIES))
    attributes = {
        "product_name": build_product_label("word", "category"),
        "price": rng.real("price", settings.price_min, settings.price_max, decimals=2),
        "stock": rng.integer("stock", *domain.STOCK_RANGE),
        "rating": rng.real("rating", *domain.RATING_RANGE, decimals=1),
    }
    return conform_to_schema(
        Vocabulary(word_lists).pick(products, rng, "word").withColumns(attributes),
        PRODUCTS,
    )
