"""Intermediate tables of the corpus jobs, kept in the session's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.session import work_dir

#: The folder that this process made for each stored table, and may therefore remove.
_MADE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and the
    lineage before them is cut.
    """
    folder = work_dir(df.sparkSession, label)
    path = f"{folder}/table"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _MADE[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned, once nothing will read them again."""
    for table in tables:
        folder = _MADE.pop(table, None)
        if folder is not None:
            spark = table.sparkSession
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def bits_for(values: int) -> int:
    """The size of a bitmap in which so many values leave most places free, within fixed bounds."""
    return 1 << min(max((8 * values).bit_length(), 22), 27)


def keep_likely(df: DataFrame, column: str, wanted: DataFrame, bits: int = 1 << 22) -> DataFrame:
    """The rows of ``df`` whose ``column`` may occur in the one column of ``wanted``.

    A bitmap over hashed values, of fixed size (at most ``bits / 64`` rows of one
    long each), is broadcast; no wanted row is lost, and a few others remain. They
    stay few if ``bits`` is what ``bits_for`` gives for the number of wanted values.
    Used before a shuffle join, so that rows which cannot match stay where they are.
    """
    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bits))

    spot = place(F.col(wanted.columns[0]))
    words = (wanted.select(F.shiftright(spot, 6).alias("_word"),
                           F.expr("1L").alias("_one"), (spot % 64).cast("int").alias("_bit"))
             .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_set")))
    spot = place(F.col(column))
    return (df.withColumn("_word", F.shiftright(spot, 6)).withColumn("_bit", (spot % 64).cast("int"))
            .join(F.broadcast(words), "_word")
            .where(F.getbit("_set", F.col("_bit")) == 1)
            .select(*df.columns))
