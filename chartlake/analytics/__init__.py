"""Reports on videos, charts, channels, categories, regions and tags.

Most reports start from Silver's current rows. After deduplication a video has at most one row per
region and day, so per-video window partitions are bounded by the date range, regardless of how
many duplicates were stored.
"""
