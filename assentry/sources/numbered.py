"""A Parquet table partitioned by delivery number, with each partition written in full."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assentry.sources.location import Location
from assentry.sources.partitioned import create_empty_df


@dataclass(frozen=True)
class DeliveryTable:
    """A table at ``path``, partitioned by its first column, the delivery number."""

    spark: SparkSession
    path: str
    schema: StructType

    def has(self, delivery_no: int) -> bool:
        """Return whether the delivery's partition was written successfully."""
        return Location(self.spark, self._folder(delivery_no)).holds("_SUCCESS")

    def write(self, df: DataFrame, delivery_no: int) -> None:
        """Write or overwrite one delivery. ``df`` may omit the delivery number column."""
        df.select(*self.schema.names[1:]).write.mode("overwrite").parquet(
            self._folder(delivery_no)
        )

    def read(self, delivery_no: int | None = None) -> DataFrame:
        """Read one delivery, or all deliveries if ``delivery_no`` is None."""
        read_path = self.path if delivery_no is None else self._folder(delivery_no)
        if not Location(self.spark, read_path).exists():
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(read_path)
        )
        return df.select(*self.schema.names)

    def _folder(self, delivery_no: int) -> str:
        return f"{self.path}/{self.schema.names[0]}={delivery_no}"
