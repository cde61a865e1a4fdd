"""Read pages that a crawl stored as one file each."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.functions.html import decode_page
from hiresight.session import ship_package

COLUMNS = "page_id long, url string, fetched_at timestamp, html string"


def read_page_files(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """The pages in ``folder`` and below it as a table of page_id, url, html and fetched_at.

    ``index`` tells what the files are: file (its name without folders), page_id, url and
    fetched_at. Files are decoded by their byte-order mark, meta tag or as UTF-8. An empty
    or missing one is a failed fetch (null html). Files that the index lacks are left out.
    """
    ship_package(spark)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([decode_page(body) if body else None for body in batch["content"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], ["page_id", "url", "fetched_at", "html"])

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))
    return (index.join(files, "file", "left").select("page_id", "url", "fetched_at", "content").mapInArrow(decode, COLUMNS)
            .select("page_id", "url", "html", "fetched_at"))
