"""Machine learning plans. Predictive models hold out messages after a cutoff for evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions.times import utc_datetime
from cellmeter.models.anomalies import compute_anomaly_scores
from cellmeter.models.forecast import forecast_load
from cellmeter.models.recommendations import recommend_apps
from cellmeter.models.risk import breach_risk, predict_churn_risk
from cellmeter.models.segments import segment_devices_by_usage
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.scratch import create_scratch_dir
from cellmeter.sources.tables import overwrite_table


def antenna_load_forecast(
    spark: SparkSession, data_dir: str, day: datetime = utc_datetime(2025, 1, 5)
) -> DataFrame:
    """Forecast each antenna's hourly traffic for a day and return it with the actual traffic."""
    return forecast_load(Dataset(spark, data_dir).messages(), day)


def quota_breach_prediction(
    spark: SparkSession, data_dir: str, day: datetime = utc_datetime(2025, 1, 5)
) -> DataFrame:
    """Return each customer's risk of an hourly quota breach on a day, with the actual outcome."""
    dataset = Dataset(spark, data_dir)
    return breach_risk(dataset.messages(), dataset.users(), day)


def device_churn_prediction(
    spark: SparkSession, data_dir: str, cut_off: datetime = utc_datetime(2025, 1, 2)
) -> DataFrame:
    """Return each recently active device's churn risk, with the actual outcome."""
    return predict_churn_risk(Dataset(spark, data_dir).messages(), cut_off)


def device_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five segments by app usage mix and store the centroids."""
    segmentation = segment_devices_by_usage(Dataset(spark, data_dir).messages())
    overwrite_table(
        f"{create_scratch_dir(spark, 'segments')}/centres", segmentation.centres
    )
    return segmentation.devices


def app_recommendations(
    spark: SparkSession, data_dir: str, cut_off: datetime = utc_datetime(2024, 12, 30)
) -> DataFrame:
    """Recommend three unused apps per device and flag those it used after the cutoff."""
    return recommend_apps(Dataset(spark, data_dir).messages(), cut_off)


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores per device from volume, timing, app usage and mobility."""
    return compute_anomaly_scores(Dataset(spark, data_dir).messages())
