"""Move legacy text-form postings into the typed posting table.

A decoded legacy row is added unless the table, or a legacy row with a smaller
id, already holds a row equal on position, country, title, location, company,
date (null equals null), description and URL. Both sides are reduced to
distinct keys by partial aggregation before the anti join, so a posting
repeated many times never lands in one task. Existing rows are never
rewritten, and a rerun finds every key present and adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from hiresight.operators.legacy import legacy_import
from hiresight.operators.selection import dedup_first, key_digest
from hiresight.plans.store import PostingStore
from hiresight.schemas import POSTING_COLUMNS

MIGRATION_KEYS = ["position", "country", "job_title", "job_location", "company",
                  "date_posted", "job_description", "job_url"]


def migrate_legacy(legacy: DataFrame, store: PostingStore, min_length: int = 0,
                   load_id: str = "legacy-migration") -> DataFrame:
    """Append the legacy rows the table lacks; return the rows added by this run."""
    decoded = legacy_import(legacy, min_length)
    first = dedup_first(decoded, [], MIGRATION_KEYS)
    key = "__migration_key"
    present = store.read().select(key_digest(*MIGRATION_KEYS).alias(key)).distinct()
    added = (first.withColumn(key, key_digest(*MIGRATION_KEYS))
             .join(present, key, "left_anti").select(*POSTING_COLUMNS))
    run_id = f"{load_id}-{uuid.uuid4().hex[:12]}"
    store.append(added, run_id)
    return store.read_load(run_id)
