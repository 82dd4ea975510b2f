"""Business settings and shared inputs for the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiercast.functions.dates import Period
from tiercast.operators.lifetime_value import ltv_training_set
from tiercast.operators.rfm import SegmentationResult
from tiercast.sources.tables import read_order_lines

CUSTOMER, ORDER = "customer_id", "order_id"

# The three largest markets, spelt as in the order system, including the trailing space in the last name.
MAIN_MARKETS = ("Karnovel", "Imbrath", "Sulvane-West ")
HOME_MARKET = MAIN_MARKETS[0]

# Three months of behaviour are used to predict revenue over the following six months.
FEATURE_PERIOD = Period(date(2018, 3, 1), date(2018, 6, 1))
LABEL_PERIOD = Period(date(2018, 6, 1), date(2018, 12, 1))
OBSERVATION_END = LABEL_PERIOD.end
BACKTEST_CUTOFFS = (date(2018, 4, 1), date(2018, 5, 1), date(2018, 6, 1))


def table_path(data_dir: str, table_name: str = "order_lines") -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def stream_path(data_dir: str, table_name: str = "order_lines") -> str:
    """Return the table's path as a glob, because a streaming file source does not accept a single file path."""
    return f"{data_dir}/{{{table_name}.parquet}}"


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines."""
    return read_order_lines(spark, table_path(data_dir))


def build_customer_training_set(
    spark: SparkSession, data_dir: str
) -> SegmentationResult:
    """Build the customer training set shared by the reports and models."""
    return ltv_training_set(
        order_lines(spark, data_dir), CUSTOMER, FEATURE_PERIOD, LABEL_PERIOD
    )
