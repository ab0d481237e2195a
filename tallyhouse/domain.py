"""Domain constants shared by reports, data quality checks and synthetic data generation."""

from datetime import date

# Product catalogue categories.
CATEGORIES = (
    "Electronics",
    "Apparel",
    "Home & Garden",
    "Sports",
    "Health & Beauty",
    "Toys",
    "Automotive",
    "Grocery",
)

# Trading period, with both boundaries at the start of the day.
PERIOD_START = date(2021, 1, 1)
PERIOD_END = date(2026, 1, 1)

# Valid ranges for numeric columns (inclusive).
AGE_RANGE = (18, 90)
PRICE_RANGE = (5.0, 1200.0)
STOCK_RANGE = (0, 2000)
RATING_RANGE = (1.0, 5.0)
QUANTITY_RANGE = (1, 5)

# Customer ages are normally distributed; this Pareto shape gives demand an 80/20 split.
AGE_MEAN = 35.0
AGE_STDDEV = 10.0
PARETO_SHAPE = 1.16

DEFAULT_SEED = 42
