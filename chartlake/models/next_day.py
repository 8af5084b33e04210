"""Next-day predictions for trending videos. Features use only data up to each row's trending date."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    ln,
    log1p,
    row_number,
    stddev_pop,
    when,
    zeroifnull,
)

from chartlake.analytics.videos import chart_day_window
from chartlake.functions.parsing import read_instant
from chartlake.functions.times import utc_day
from chartlake.plans.silver import current_rows
from chartlake.schemas import KEY
from chartlake.sources.scratch import materialize

# Daily log growth outside this range indicates a bad view count rather than real traffic.
PLAUSIBLE_GROWTH_RANGE = (-0.5, 3.0)
# Imputed age in days at first chart appearance, used when the publish time is unknown.
_TYPICAL_DEBUT_AGE = 2


def _with_history(
    df: DataFrame, plausible: tuple[float, float] = PLAUSIBLE_GROWTH_RANGE
) -> DataFrame:
    """Derive each video's history features, plus `next_views` if it charts the next day."""
    trending_date = col("trending_date")
    window = chart_day_window()
    days_since_debut = datediff(trending_date, first(trending_date).over(window))
    age = datediff(trending_date, utc_day(read_instant(col("publish_time"))))
    log_views = ln("views")
    growth = (log_views - lag(log_views).over(window)) / datediff(
        trending_date, lag(trending_date).over(window)
    )
    charts_next_day = datediff(lead(trending_date).over(window), trending_date) == 1
    return df.select(
        *KEY,
        "views",
        when(charts_next_day, lead("views").over(window)).alias("next_views"),
        row_number().over(window).alias("chart_day"),
        greatest(coalesce(age, days_since_debut + _TYPICAL_DEBUT_AGE), lit(0)).alias(
            "age"
        ),
        when(growth.between(*plausible), growth).alias("growth"),
    )


def _outcome_known(cutoff: date) -> Column:
    return col("trending_date") < cutoff - timedelta(days=1)


def _fit_linear(
    estimator, train_df: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression, avoiding a UDF."""
    feature_vector = array_to_vector(array(*features))
    model = estimator.fit(
        train_df.select(feature_vector.alias("features"), label.alias("label"))
    )
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum((weight * feature for weight, feature in terms), lit(model.intercept))


def forecast_views(
    stored: DataFrame,
    cutoff: date,
    plausible: tuple[float, float] = PLAUSIBLE_GROWTH_RANGE,
) -> DataFrame:
    """Forecast next-day views for each row with a positive view count on or after `cutoff`.

    Growth decays with video age and is positively autocorrelated, so daily log growth is regressed
    on age and lagged growth. Log growth outside the `plausible` range is treated as a data error
    and excluded from training. Affected rows are still scored, and predicted growth is clipped to
    the same range.
    """
    history_df = materialize(
        _with_history(current_rows(stored).filter(col("views") > 0), plausible)
    )
    age_decay = log1p(1 / (col("age") + 1))
    growth = zeroifnull("growth")
    growth_missing = isnull("growth").cast("double")
    features = [
        age_decay,
        age_decay**2,
        growth,
        growth * age_decay,
        growth_missing,
        growth_missing * age_decay,
    ]
    label = ln("next_views") - ln("views")
    train_df = history_df.filter(_outcome_known(cutoff) & label.between(*plausible))
    label_mean, label_stddev = train_df.agg(avg(label), stddev_pop(label)).first()
    prediction = lit(label_mean or 0.0)
    if label_stddev:
        prediction = _fit_linear(
            LinearRegression(regParam=1e-4), train_df, features, label
        )
    growth_factor = exp(
        least(greatest(prediction, lit(plausible[0])), lit(plausible[1]))
    )
    return history_df.filter(col("trending_date") >= cutoff).select(
        *KEY,
        "views",
        "next_views",
        (col("views") * growth_factor).alias("predicted_views"),
    )


def predict_staying(stored: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of charting again the next day for each row on or after `cutoff`."""
    history_df = materialize(_with_history(current_rows(stored)))
    label = isnotnull("next_views")
    features = [
        ln("chart_day"),
        1 / col("chart_day"),
        log1p(greatest("views", lit(0))),
        (col("views") <= 0).cast("double"),
        zeroifnull("growth"),
    ]
    train_df = history_df.filter(_outcome_known(cutoff))
    positive_count, total_count = train_df.agg(count_if(label), count("*")).first()
    probability = lit((positive_count + 1) / (total_count + 2))
    if 0 < positive_count < total_count:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        probability = 1 / (
            1 + exp(-_fit_linear(estimator, train_df, features, label.cast("int")))
        )
    has_next_day = (
        col("trending_date") < history_df.agg(F.max("trending_date")).scalar()
    )
    return history_df.filter(col("trending_date") >= cutoff).select(
        *KEY,
        when(has_next_day, label).alias("stayed"),
        probability.alias("probability"),
    )
