"""Tables kept as a log of batches: each batch adds one folder and changes none.

A batch has a folder named by its number, and each write of it a folder below that.
Spark marks a folder when its write is complete, and readers take the newest complete
write of each batch.  A write that stops halfway therefore leaves the table as it was,
and nothing is deleted when the same batch is written again.  What a table holds is
worked out when it is read, for example the newest version of each key.

A log can be dealt by a key: each write is then split into parts by the key's hash, and
a reader that wants certain keys only opens the parts that can hold them.

Over many batches reading slows down.  ``compact`` writes what a reader would see
as a new base; batches up to it are no longer read.  Their folders stay, since a
reader may still use them, and can be removed by whoever owns the storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.sources.outputs import folder_names, new_output, newest_output

BATCH = "_batch"
PART = "_part"
#: Parts of a log that is dealt by a key.
PARTS = 64


class BatchLog:
    """A table at ``path`` with the columns of ``schema`` (a type or its DDL text).

    ``key`` names the column that it is dealt by, if any, in ``parts`` parts; a log must
    always be opened with the same two.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType | str,
        key: str | None = None,
        parts: int = PARTS,
    ):
        self.key, self.parts = key, parts
        self.spark, self.path = spark, path.rstrip("/")
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        self.columns = schema.fieldNames()
        self._fields = [*schema.fields, T.StructField(BATCH, T.LongType())]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(list(self._fields))

    def _complete(self, kind: str) -> dict[int, str]:
        """Number and folder of each complete batch or base, in order."""
        names = [n for n in folder_names(self.spark, self.path) if n.startswith(f"{kind}=")]
        found = {
            int(n.partition("=")[2]): newest_output(self.spark, f"{self.path}/{n}") for n in names
        }
        return {n: found[n] for n in sorted(found) if found[n]}

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        folder = new_output(self.spark, f"{self.path}/{kind}={number}")
        if self.key:
            # Few files for each part, however many tasks the rows come from.
            rows.withColumn(PART, self._part()).hint("rebalance", PART).write.partitionBy(
                PART
            ).parquet(folder)
        else:
            rows.write.parquet(folder)

    def numbers(self) -> list[int]:
        """Numbers of the complete batches, those inside a base included."""
        return list(self._complete("batch"))

    def write(self, rows: DataFrame, number: int) -> None:
        """Add batch ``number``, or write it again."""
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema[:-1]]
        self._write(
            rows.select(*columns, F.lit(number).cast("long").alias(BATCH)), "batch", number
        )

    def read(
        self, after: int = -1, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Rows of the batches between two numbers, with their number in ``_batch``.

        With ``keys``, which has the key's column, only the rows with one of them.
        """

        def wanted(number: int) -> bool:
            return after < number and (before is None or number < before)

        complete = self._complete("base") if after < 0 else {}
        bases = [n for n in complete if wanted(n)]
        paths = [complete[n] for n in bases[-1:]]
        start = bases[-1] if bases else after
        paths += [p for n, p in self._complete("batch").items() if wanted(n) and n > start]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        if not self.key:
            found = self.spark.read.schema(self.schema).parquet(*paths)
        else:
            # Each write has parts of its own, so Spark reads each as a table.
            dealt = self.schema.add(PART, T.IntegerType())
            found = reduce(DataFrame.unionAll, map(self.spark.read.schema(dealt).parquet, paths))
            if keys is not None:
                # As many numbers as there are parts at most.
                parts = [r[0] for r in keys.select(self._part()).distinct().collect()]
                found = found.where(F.col(PART).isin(parts))
            found = found.drop(PART)
        return found if keys is None else found.join(keys.select(self.key), self.key, "left_semi")

    def compact(self, rows: DataFrame, number: int) -> None:
        """Make ``rows`` stand for all batches up to ``number``."""
        self._write(rows.select(*self.schema.fieldNames()), "base", number)
