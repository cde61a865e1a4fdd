"""hiresight: job-market analytics on Spark.

Stored job-board pages become postings (extraction, dating, skill tagging,
deduplicated and audited loads) and postings become labour-market reports
(top skills, companies and locations, daily series, description terms and
latest openings) for any selection or for all of them at once.
"""

__version__ = "0.1.0"
