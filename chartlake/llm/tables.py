"""Schemas and readers for the tables of a training corpus."""

from pyspark.sql import DataFrame

from chartlake.schemas import INT, LONG, STRING, record
from chartlake.sources.dataset import Dataset, open_table

PAGES_SCHEMA = record(page_id=LONG, url=STRING, html=STRING)
BENCHMARK_SCHEMA = record(item_id=LONG, text=STRING)
LABELS_SCHEMA = record(doc_id=LONG, quality=INT, toxic=INT)


class Corpus(Dataset):
    """A corpus directory that stores each table as `<name>.parquet`."""

    @property
    def documents(self) -> DataFrame:
        """Documents with `doc_id`, `text` and any other columns in the source table."""
        return open_table(self.spark, self.location("documents"))

    @property
    def pages(self) -> DataFrame:
        """Raw crawled web pages."""
        return self.open("pages", PAGES_SCHEMA)

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data."""
        return self.open("benchmark", BENCHMARK_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) quality and toxicity labels for a subset of the documents."""
        return self.open("labels", LABELS_SCHEMA)
