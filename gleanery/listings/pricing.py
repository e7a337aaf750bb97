"""Estimate asking prices for listings published without one.

Log price is modelled as the sum of currency, area, developer and neighbourhood effects. Each
effect is the mean residual after the preceding effects, shrunk towards zero for groups with few
listings. Effects are stored as DataFrames and joined to the listings, so the model scales with
the data and never has to fit on a single machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    trim,
    when,
    xxhash64,
)

from gleanery.operators.joins import measured_lookup
from gleanery.operators.runs import get_latest_run
from gleanery.sources.tables import load
from gleanery.workspace import checkpointed

# Listings whose id is divisible by this value are held out to measure model error.
_HOLDOUT_MODULUS = 5
# Decimal sums are independent of row order, which keeps the estimates deterministic.
_EXACT_DECIMAL_TYPE = "decimal(18, 9)"
# Clamp log prices to this magnitude so that exp() stays within the range of a double.
_LOG_LIMIT = 700.0


def _factors() -> list[tuple[list[Column | str], float]]:
    """Return each effect's grouping columns and shrinkage strength (a pseudo-count of listings)."""

    def normalize_text(name: str) -> Column:
        return lower(trim(name))

    def build_grid_key(degrees: float) -> list[Column | str]:
        return [
            "country",
            *[floor(col(axis) / degrees) for axis in ("longitude", "latitude")],
        ]

    return [
        ([normalize_text("currency")], 0.1),
        # Area names are not unique within a country, so include the grid cell.
        ([*build_grid_key(1.0), normalize_text("area_name")], 1.0),
        ([normalize_text("developer_name")], 2.0),
        (build_grid_key(0.1), 5.0),
    ]


def _with_effect(df: DataFrame, level_column: str, shrinkage: float) -> DataFrame:
    training_rows = df.filter(col("_known").isNotNull())
    residual = (col("_known") - col("_estimate")).cast(_EXACT_DECIMAL_TYPE)
    effect = F.sum(residual).cast("double") / (count("*") + shrinkage)
    effects = checkpointed(
        training_rows.groupBy(level_column).agg(effect.alias("_effect"))
    )
    estimate = col("_estimate") + coalesce("_effect", lit(0.0))
    predictions = measured_lookup(df, effects, [level_column]).withColumn(
        "_estimate", estimate
    )
    return predictions.drop(level_column, "_effect")


def estimate_prices(
    listings: DataFrame, training_filter: Column, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return `passthrough_columns` and an `estimated_price` for every listing.

    Args:
        training_filter: selects the training rows, which must have a positive `min_price`.
    """
    factors = {f"_level_{index}": factor for index, factor in enumerate(_factors())}
    level_hashes = [
        xxhash64(*columns).alias(level_column)
        for level_column, (columns, _) in factors.items()
    ]
    log_price = when(training_filter, log("min_price")).alias("_known")
    features = checkpointed(
        listings.select(*passthrough_columns, *level_hashes, log_price)
    )
    (global_mean,) = features.agg(
        avg(col("_known").cast(_EXACT_DECIMAL_TYPE)).cast("double")
    ).first()
    predictions = features.withColumn("_estimate", lit(global_mean or 0.0))
    for level_column, (_, shrinkage) in factors.items():
        predictions = _with_effect(predictions, level_column, shrinkage)
    clamped_log_price = greatest(least("_estimate", lit(_LOG_LIMIT)), lit(-_LOG_LIMIT))
    return predictions.select(
        *passthrough_columns, exp(clamped_log_price).alias("estimated_price")
    )


def listing_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current listing's price. `role` marks it as train, test or unpriced."""
    feature_columns = [
        "country",
        "area_name",
        "longitude",
        "latitude",
        "developer_name",
        "currency",
    ]
    current = get_latest_run(load(spark, data_dir, "listing_history")).filter(
        col("id").isNotNull()
    )
    split_label = when(col("id") % _HOLDOUT_MODULUS == 0, "test").otherwise("train")
    role = when(col("min_price") > 0, split_label).otherwise("unpriced")
    listings = current.select(
        "id", role.alias("role"), "min_price", *feature_columns
    ).distinct()
    return estimate_prices(
        listings, col("role") == "train", ["id", "role", "min_price"]
    )
