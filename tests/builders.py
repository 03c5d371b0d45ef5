"""Helpers for building synthetic test events, DataFrames and files."""

import io
import itertools
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assentry.schemas import CONSENT_ASKED, CONSENT_GIVEN, PAGEVIEW, RAW_EVENT_SCHEMA

HOUR = "2024-03-01-10"
RAW_ARROW_SCHEMA = to_arrow_schema(RAW_EVENT_SCHEMA)

_ids = itertools.count()


def token(purposes=(), vendors=(), refused_purposes=(), refused_vendors=()) -> str:
    payload = {
        "vendors": {"enabled": list(vendors), "disabled": list(refused_vendors)},
        "purposes": {"enabled": list(purposes), "disabled": list(refused_purposes)},
    }
    return json.dumps(payload, separators=(",", ":"))


CONSENT_TOKEN = token(["storage"], ["v1"])
NO_CONSENT_TOKEN = token()


def event(user_id="u", country="FR", token=NO_CONSENT_TOKEN, **overrides) -> dict:
    """Build a complete pageview with a unique id. ``overrides`` replace top-level columns."""
    return {
        "id": f"e{next(_ids):06}",
        "datetime": "2024-03-01 10:00:00",
        "type": PAGEVIEW,
        "domain": "a.example",
        "user": {"id": user_id, "country": country, "token": token},
        "datehour": HOUR,
        **overrides,
    }


def at(datetime: str, **details) -> dict:
    """Build an event whose ``datehour`` is derived from ``datetime`` unless overridden."""
    return event(
        datetime=datetime, **{"datehour": datetime[:13].replace(" ", "-"), **details}
    )


def asked(datetime: str, **details) -> dict:
    return at(datetime, type=CONSENT_ASKED, **details)


def make_consent_given(datetime: str, token: str, **details) -> dict:
    return at(datetime, type=CONSENT_GIVEN, token=token, **details)


def make_raw_arrow_table(
    events: list[dict], batch_column: str | None = None
) -> pa.Table:
    schema = (
        RAW_ARROW_SCHEMA.insert(0, pa.field(batch_column, pa.int32()))
        if batch_column
        else RAW_ARROW_SCHEMA
    )
    return pa.Table.from_pylist(events, schema)


def raw_table(
    spark: SparkSession, events: list[dict], batch_column: str | None = None
) -> DataFrame:
    """Build a raw events DataFrame, with a leading batch number if ``batch_column`` is given."""
    return spark.createDataFrame(make_raw_arrow_table(events, batch_column))


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_raw_events(
    path: Path, events: list[dict], batch_column: str | None = None
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_raw_arrow_table(events, batch_column), path)
    return str(path)


def make_json_line(**details) -> str:
    """Build an event as a JSON line for a landing file, without ``datehour``."""
    return json.dumps(
        {key: value for key, value in event(**details).items() if key != "datehour"}
    )


def write_landed_files(root: Path, files: dict[str, list[str]]) -> str:
    """Write text files under ``root``."""
    root.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(root)


def make_zip(
    files: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def list_data_files(path: Path | str, partition: str = "*") -> set[Path]:
    """Return the Parquet files of a partitioned table. Every write produces new file names."""
    return set(Path(path).glob(f"*={partition}/*.parquet"))
