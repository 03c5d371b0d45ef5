"""Numbered deliveries: full reloads of hourly partitions and batches of late-arriving events."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, sort_array

from assentry.schemas import RAW_EVENT_SCHEMA


class Delivery(NamedTuple):
    """A delivery's sequence number, affected hourly partitions and raw events."""

    number: int
    hours: list[str]
    rows: DataFrame


def deliveries(raw: DataFrame, number_col: str) -> list[Delivery]:
    """Split raw events into deliveries by ``number_col``, in ascending order.

    Only the delivery numbers and hourly partition names are collected to the driver.
    """
    hours_by_delivery = raw.groupBy(number_col).agg(sort_array(collect_set("datehour")))
    return [
        Delivery(
            number,
            hours,
            raw.filter(col(number_col) == number).select(*RAW_EVENT_SCHEMA.names),
        )
        for number, hours in sorted(hours_by_delivery.collect())
    ]


def get_latest_reloads(reloads: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the reloaded hours and the raw events from the latest load of each hour."""
    latest_loads = dict(reloads.groupBy("datehour").agg(F.max("load_no")).collect())
    latest_keys = [f"{load_no} {hour}" for hour, load_no in latest_loads.items()]
    rows = reloads.filter(concat_ws(" ", "load_no", "datehour").isin(latest_keys))
    return sorted(latest_loads), rows.select(*RAW_EVENT_SCHEMA.names)
