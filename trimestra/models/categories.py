"""Predict a company's category from the size, seasonality and volatility of its expenses.

The model is Gaussian naive Bayes, which Spark fits with a single aggregation.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit

from trimestra.functions.periods import QUARTERS
from trimestra.models.features import (
    MODEL_OUTPUT_DECIMALS,
    build_log_history,
    seasonal_log_change_columns,
)
from trimestra.operators.history import lag_by_quarters
from trimestra.operators.ordering import add_row_numbers
from trimestra.storage import materialize

# Labelled companies whose id is divisible by this are held out to measure accuracy.
HOLDOUT_MODULUS = 5
# Prior volatility, for companies with too little history to estimate their own.
TYPICAL_VOLATILITY = 0.15

_FEATURE_COLUMNS = [
    "size",
    "unsteadiness",
    *(f"step_into_{quarter}" for quarter in QUARTERS),
]


def _build_company_features(expenses: DataFrame) -> DataFrame:
    seasonal_residual = F.abs(col("step") - lag_by_quarters(4, "step"))
    log_volatility = expr(
        f"ln((coalesce(sum(surprise), 0) + {TYPICAL_VOLATILITY}) / (count(surprise) + 1))"
    )
    features = [avg("level"), log_volatility, *map(avg, seasonal_log_change_columns())]
    features_df = (
        build_log_history(expenses)
        .withColumn("surprise", seasonal_residual)
        .groupBy("registro_ans")
        .agg(
            *(
                F.round(f, MODEL_OUTPUT_DECIMALS).alias(name)
                for name, f in zip(_FEATURE_COLUMNS, features)
            )
        )
    )
    company_ids = expenses.select("registro_ans").distinct()
    return company_ids.join(features_df, "registro_ans", "left").fillna(
        0.0, _FEATURE_COLUMNS
    )


def predict_categories(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Fit on the training split and return each company's category, split and prediction."""
    split_expr = f"""CASE
        WHEN modalidade IS NULL THEN 'unlabelled'
        WHEN registro_ans % {HOLDOUT_MODULUS} = 0 THEN 'test'
        ELSE 'train'
    END"""
    features_df = materialize(
        _build_company_features(expenses)
        .join(companies.select("registro_ans", "modalidade"), "registro_ans", "left")
        .withColumn("split_name", expr(split_expr))
    )
    is_training = col("split_name") == "train"
    class_counts = features_df.filter(is_training).groupBy("modalidade").count()
    ranked_categories, category_count = add_row_numbers(
        class_counts, [desc("count"), "modalidade"]
    )
    labels = ranked_categories.selectExpr("modalidade", "double(row_no - 1) AS label")
    if category_count > 1:
        assembled = VectorAssembler(
            inputCols=_FEATURE_COLUMNS, outputCol="features"
        ).transform(features_df)
        train_df = assembled.filter(is_training).join(labels, "modalidade")
        predictions = (
            NaiveBayes(modelType="gaussian").fit(train_df).transform(assembled)
        )
    else:
        predictions = features_df.withColumn("prediction", lit(0.0))
    label_lookup = labels.toDF("predicted_modalidade", "prediction")
    return predictions.join(label_lookup, "prediction", "left").select(
        "registro_ans", "modalidade", "split_name", "predicted_modalidade"
    )
