"""Machine learning queries over the stored expense history."""

from pyspark.sql import DataFrame, SparkSession

from trimestra.models.categories import predict_categories
from trimestra.models.forecast import backtest_latest_quarter
from trimestra.models.peer_groups import cluster_peer_groups
from trimestra.sources.tables import read_expenses, read_warehouse


def forecast_quarter_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest stored quarter from earlier ones and return forecasts with actuals.

    That quarter is held out from training, so comparing the two measures the model's accuracy.
    """
    return backtest_latest_quarter(*read_warehouse(spark, data_dir))


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every filer using a model trained on the labelled companies.

    20% of the labelled companies, marked ``test``, are held out to measure accuracy.
    """
    return predict_categories(*read_warehouse(spark, data_dir))


def cluster_spending_profiles(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Cluster companies into peer groups by the size and variability of quarterly expenses."""
    return cluster_peer_groups(read_expenses(spark, data_dir), k)
