"""Repost clusters: connected components of postings linked by a shared URL or
an identical advert (title, location, company and description).

Every posting is linked to the smallest id that shares its URL and to the smallest
that shares its advert. That keeps the links as few as the postings, however often a
key repeats, and connects the same rows as linking all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.operators.components import connected_components
from hiresight.operators.selection import key_digest

ADVERT_KEYS = ["job_title", "job_location", "company", "job_description"]


def _links(postings: DataFrame) -> DataFrame:
    """(id, key) pairs: every row's URL key and advert key; null keys link nothing."""
    url = postings.where(F.col("job_url").isNotNull()).select(
        "id", F.concat(F.lit("u"), F.sha2(F.col("job_url"), 256)).alias("key"))
    complete = F.lit(True)
    for c in ADVERT_KEYS:
        complete = complete & F.col(c).isNotNull()
    advert = postings.where(complete).select(
        "id", F.concat(F.lit("a"), key_digest(*ADVERT_KEYS)).alias("key"))
    return url.unionByName(advert)


def posting_clusters(postings: DataFrame) -> DataFrame:
    """(id, cluster_id, size) for every posting; the cluster id is its smallest id."""
    keys = _links(postings)
    smallest = keys.groupBy("key").agg(F.min("id").alias("first"))
    found = connected_components(keys.join(smallest, "key").select("id", "first"))
    labels = (postings.select("id").join(found.withColumnRenamed("node", "id"), "id", "left")
              .select("id", F.coalesce("component", "id").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "size")


def cluster_summary(postings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per position and country: rows, clusters among them and the largest
    (whole-table) size of those clusters."""
    return (postings.select("id", "position", "country").join(clusters, "id")
            .groupBy("position", "country")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("cluster_id").alias("clusters"),
                 F.max("size").alias("largest")))
