"""Tables that a stream writes batch by batch, and that are merged now and then.

Each batch has a folder of its own.  Merging writes what several batches hold
into a new folder and then publishes a manifest: a small file that names the
merged folders and the last batch in them.  Readers take the newest manifest and
the batches after it.  Until a manifest is there, whatever was written for it does not
count, so a merge that is interrupted at any point changes nothing, and the
stream may go on meanwhile.  Merged batches are left in place; they may be removed
once no reader uses an older manifest.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll.session import unsorted_writes

FILE, ROW = "_file", "_row"


@dataclass(frozen=True)
class Manifest:
    """Merged folders below ``merged``, and the last batch that they hold."""

    number: int = 0
    last_batch: int = -1
    folders: list[str] = field(default_factory=list)


class StreamTable:
    """A table below ``path`` with the columns of ``empty``, partitioned by ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, empty: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        self.spark, self.path, self.schema, self.partition_by = spark, path.rstrip("/"), empty.schema, partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store a batch; whatever an interrupted attempt at the same batch left is replaced.

        Rows are written where they are: if they are laid out by partition, there are few files a partition.
        """
        with unsorted_writes(self.spark):
            df.select(self.schema.names).write.mode("overwrite").partitionBy(*self.partition_by).parquet(
                f"{self.path}/batches/batch_id={int(batch_id)}")

    def holds(self, batch_id: int) -> bool:
        """Whether a batch is stored completely."""
        return batch_id <= self.manifest().last_batch or self._exists(f"batches/batch_id={int(batch_id)}/_SUCCESS")

    def read(self, last: int | None = None) -> DataFrame:
        """All rows stored so far (or up to batch ``last``), each once; ``_file`` and ``_row`` tell where a row is stored."""
        manifest = self.manifest()
        return self.merged(manifest.folders).unionByName(self.batches(manifest.last_batch, last))

    def last_batch(self) -> int:
        """The last batch that is stored completely, or -1."""
        return max([self.manifest().last_batch, *(b for b in self._batch_ids() if self.holds(b))])

    def merge(self, df: DataFrame) -> list[str]:
        """Write ``df`` as merged rows; returns its folders, which count once they are published."""
        run = f"run={uuid.uuid4().hex}"
        df.select(self.schema.names).write.partitionBy(*self.partition_by).parquet(f"{self.path}/merged/{run}")
        return self._leaves(run)

    def publish(self, folders: list[str], last_batch: int) -> None:
        """Make ``folders`` and the batches after ``last_batch`` the contents of the table."""
        manifest = self.manifest()
        text = json.dumps({"last_batch": last_batch, "folders": folders})
        draft = self._hadoop(f"manifests/_{uuid.uuid4().hex}")
        out = self._fs().create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        if not self._fs().rename(draft, self._hadoop(f"manifests/{manifest.number + 1:09}")):
            raise RuntimeError(f"{self.path} was merged by another job at the same time")

    def manifest(self) -> Manifest:
        """The newest manifest."""
        names = [n for n in self._names("manifests") if not n.startswith(("_", "."))]
        if not names:
            return Manifest()
        name = max(names)
        source = self.spark.sparkContext._jvm.java.util.Scanner(self._fs().open(self._hadoop(f"manifests/{name}")), "UTF-8")
        try:
            found = json.loads(source.useDelimiter("\\A").next())
        finally:
            source.close()
        return Manifest(int(name), found["last_batch"], found["folders"])

    def merged(self, folders: list[str]) -> DataFrame:
        """The rows of merged folders."""
        if not folders:
            return self._none()
        read = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/merged")
        return self._with_file(read.parquet(*[f"{self.path}/merged/{f}" for f in folders]))

    def batches(self, after: int, last: int | None = None) -> DataFrame:
        """The rows of the batches after ``after``, up to ``last``."""
        if not self._exists("batches"):
            return self._none()
        rows = self.spark.read.schema(StructType([*self.schema.fields, StructField("batch_id", IntegerType())])).parquet(
            f"{self.path}/batches").where(F.col("batch_id") > after)
        return self._with_file(rows if last is None else rows.where(F.col("batch_id") <= last))

    def _with_file(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))

    def _none(self) -> DataFrame:
        none = self.spark.createDataFrame([], self.schema).where("false")  # plans without any task
        return none.withColumns({FILE: F.lit(""), ROW: F.lit(0).cast("bigint")})

    def _batch_ids(self) -> list[int]:
        return [int(n.removeprefix("batch_id=")) for n in self._names("batches") if n.startswith("batch_id=")]

    def _leaves(self, folder: str) -> list[str]:
        """The folder, or its partitions if the table has any."""
        found = [folder]
        for column in self.partition_by:
            found = [f"{f}/{n}" for f in found for n in self._names(f"merged/{f}") if n.startswith(f"{column}=")]
        return found

    def _hadoop(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _fs(self):
        return self._hadoop("x").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, name: str) -> bool:
        return self._fs().exists(self._hadoop(name))

    def _names(self, folder: str) -> list[str]:
        return [s.getPath().getName() for s in self._fs().listStatus(self._hadoop(folder))] if self._exists(folder) else []
