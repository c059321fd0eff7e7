"""Streaming jobs run over the labelled log of a data folder until it is consumed.

Each call starts from a fresh output folder below the shared checkpoint
folder (or ``out_dir``); calling again with the same ``out_dir`` resumes from
the stream checkpoint and changes nothing once the input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.session import scratch_path
from clickscope.sources.logs import table_path
from clickscope.streaming import incremental


def _log(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """Where the labelled log arrives: its own folder of part files, or one file among other tables."""
    path = table_path(data_dir, "impressions")
    if incremental.is_folder(spark, path):
        return {"source": path, "name_filter": None}
    return {"source": data_dir, "name_filter": "impressions.parquet"}


def stream_dedupe_impressions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled log written from a stream with every impression once."""
    out_dir = out_dir or scratch_path(spark, "stream_dedupe")
    return incremental.dedupe_stream(spark, out_dir=out_dir, **_log(spark, data_dir))


def stream_ctr_by_ad(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily impressions, clicks and click rate per ad maintained from a stream."""
    out_dir = out_dir or scratch_path(spark, "stream_ctr")
    return incremental.ctr_by_ad_stream(spark, out_dir=out_dir, **_log(spark, data_dir))


def stream_historical_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Historical click rate per advertiser and period maintained from a stream."""
    out_dir = out_dir or scratch_path(spark, "stream_rates")
    return incremental.historical_rate_stream(spark, out_dir=out_dir, **_log(spark, data_dir))
