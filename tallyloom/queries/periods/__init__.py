"""Period-based ledger jobs for recurring reports."""

from pyspark.sql import DataFrame, SparkSession
from tallyloom.operators import periods
from tallyloom.plans.periodic import publish_periods
from tallyloom.queries.common import LEDGER_START, MEASURES, ledger
from tallyloom.session import fresh_folder
