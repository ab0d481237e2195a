"""Product catalogue models: category classification and demand regression."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    floor,
    get,
    lit,
    log,
    log1p,
    log2,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.domain import CATEGORIES, RATING_RANGE
from tallyhouse.functions.text import ascii_lower, words

_NUM_HASH_FEATURES = 2**15
_SMOOTHING = 0.1

# Price and rating are treated as collinear if 1 - r^2 between them does not exceed this value.
_COLLINEARITY_TOLERANCE = 1e-12


def product_category_model(products: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict each product's category from its name tokens and price band.

    Trains Naive Bayes on products with a valid category. Those whose id is a multiple of
    ``hold_out_every`` are flagged ``held_out``, so accuracy can be evaluated from the output.
    """
    labels = lit(list(CATEGORIES))
    price_band = concat(lit("price band "), floor(log2("price") * 2).cast("string"))
    terms = array_compact(
        array_append(words(ascii_lower(coalesce("product_name", lit("")))), price_band)
    )
    tokenized = products.select(
        "product_id",
        terms.alias("terms"),
        (array_position(labels, col("category")) - 1).alias("label"),
    )
    has_label = coalesce(col("label") >= 0, lit(False))
    examples = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    ).transform(
        tokenized.withColumn(
            "held_out", has_label & (col("product_id") % hold_out_every == 0)
        )
    )
    training = examples.filter(has_label & ~col("held_out"))

    # The classifier indexes the training labels consecutively from 0, skipping absent categories.
    seen_labels = sorted(
        label for (label,) in training.select("label").distinct().collect()
    )
    if not seen_labels:
        return examples.select(
            "product_id", "held_out", lit(CATEGORIES[0]).alias("predicted_category")
        )
    model = NaiveBayes(
        smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""
    ).fit(training)
    predicted = get(
        lit([CATEGORIES[label] for label in seen_labels]), col("prediction").cast("int")
    )
    return model.transform(examples).select(
        "product_id", "held_out", predicted.alias("predicted_category")
    )


def product_demand_drivers(
    orders: DataFrame, products: DataFrame, min_products: int = 5
) -> DataFrame:
    """Fit a least-squares regression of ``ln(1 + orders)`` on ``ln(price)`` and rating per category.

    With two predictors there is a closed-form solution in means and covariances, so one aggregation
    fits all categories. The coefficients are null where price and rating are collinear.
    """
    valid_products = products.filter(
        (col("price") > 0) & col("rating").between(*RATING_RANGE)
    )
    observations = valid_products.join(
        orders.groupBy("product_id").count(), "product_id", "left"
    )
    price = log("price")
    rating = col("rating")
    demand = log1p(coalesce("count", lit(0)))
    variance_product = var_pop(price) * var_pop(rating)
    determinant = variance_product - covar_pop(price, rating) ** 2

    def compute_slope(predictor: Column, covariate: Column) -> Column:
        cross_term = covar_pop(covariate, demand) * covar_pop(price, rating)
        numerator = covar_pop(predictor, demand) * var_pop(covariate) - cross_term
        return when(
            determinant > _COLLINEARITY_TOLERANCE * variance_product,
            try_divide(numerator, determinant),
        )

    elasticity = compute_slope(price, rating)
    rating_effect = compute_slope(rating, price)
    fits = observations.groupBy("category").agg(
        count("*").alias("products"),
        (avg(demand) - elasticity * avg(price) - rating_effect * avg(rating)).alias(
            "intercept"
        ),
        elasticity.alias("price_elasticity"),
        rating_effect.alias("rating_effect"),
    )
    return fits.filter(col("products") >= min_products)
