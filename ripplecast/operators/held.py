"""Pass values between Spark jobs without collecting them to the driver."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ripplecast.functions.vectors import numbered_names
from ripplecast.session import checkpoint


@dataclass(frozen=True)
class Held[Value]:
    """A value of bounded size, such as model state, stored on the executors as a single-row DataFrame.

    Each cell is pickled, and ``read`` builds the value from the deserialised cells in the task that needs it. Executors
    may not have this package installed, so stored or fetched values must be plain tuples, dictionaries and arrays.
    """

    row: DataFrame
    read: Callable[..., Value] = lambda value: value

    @classmethod
    def of(cls, spark: SparkSession, value: "Value | Held[Value]") -> "Held[Value]":
        if isinstance(value, Held):
            return value
        return cls(
            checkpoint(spark.createDataFrame(_to_pickled_table(value)).coalesce(1))
        )

    def map[Result](self, func: Callable[[Value], Result]) -> "Held[Result]":
        read = self.read
        return Held(self.row, lambda *cells: func(read(*cells)))

    def combine[Result](
        self, other: "Held", func: Callable[..., Result]
    ) -> "Held[Result]":
        """Lazily combine two values as ``func(value, other_value)``."""
        n_cols = len(self.row.columns)
        read = self.read
        read_other = other.read
        return Held(
            other.beside(self.row),
            lambda *cells: func(read(*cells[:n_cols]), read_other(*cells[n_cols:])),
        )

    def beside(self, df: DataFrame) -> DataFrame:
        """Cross join the pickled cells onto ``df``. Avoids a broadcast, which would route them through the driver."""
        names = numbered_names(f"held_{len(df.columns)}", len(self.row.columns))
        return df.crossJoin(self.row.toDF(*names).hint("shuffle_replicate_nl"))

    def rows(self, schema: str) -> DataFrame:
        """Convert the value, which must be an Arrow table, to a single-partition DataFrame."""
        read = self.read

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from read(
                    *(unpickled(column[0]) for column in batch.columns)
                ).to_batches()

        return self.row.mapInArrow(deserialize_batches, schema)

    def stored(self) -> "Held[Value]":
        """Compute the value once and checkpoint it.

        The limit drops nothing; it tells the optimiser that there is one row. Checkpoints inherit their size estimate
        and every join multiplies it, so after about 20 steps it would reach millions of digits and stall planning.
        """
        return Held(checkpoint(self._computed()).coalesce(1).limit(1))

    def fetch(self) -> Value:
        """Compute the value on the executors and collect only the result to the driver."""
        return unpickled(self._computed().toArrow()["value"][0])

    def _computed(self) -> DataFrame:
        return self.map(_to_pickled_table).rows("value binary")


def unpickled(cell: pa.BinaryScalar):
    return pickle.loads(cell.as_buffer())


def _to_pickled_table(value: object) -> pa.Table:
    return pa.table({"value": [pickle.dumps(value)]})
