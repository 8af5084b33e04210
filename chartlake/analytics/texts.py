"""Text analysis of video titles and description links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    ln,
)

from chartlake.functions.text import link_hosts, words
from chartlake.operators.dedup import top_per_key
from chartlake.plans.silver import current_rows, get_latest_row_per_video
from chartlake.sources.scratch import materialize


def get_top_title_terms(silver_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top title terms per category by TF-IDF, treating each category as a document."""
    latest_titles = get_latest_row_per_video(
        current_rows(silver_df).dropna(subset=["title", "category_id"])
    )
    term_counts = materialize(
        latest_titles.select(
            "category_id", explode(array_distinct(words("title"))).alias("term")
        )
        .groupBy("category_id", "term")
        .agg(count("*").alias("videos"))
    )
    category_count = term_counts.agg(count_distinct("category_id")).scalar()
    with_doc_freq = term_counts.withColumn(
        "categories", count("*").over(Window.partitionBy("term"))
    )
    scored = with_doc_freq.filter(col("categories") < category_count).withColumn(
        "score", col("videos") * ln(category_count / col("categories"))
    )
    order_by = [F.round("score", 6).desc(), "term"]
    top_terms = top_per_key(scored, ["category_id"], order_by, top_n, "term_rank")
    return top_terms.select("category_id", "term_rank", "term", "videos", "score")


def aggregate_linked_hosts(silver_df: DataFrame) -> DataFrame:
    """Count distinct videos, channels and regions for each host linked from a description.

    Hosts are extracted during the scan, so the long descriptions are never shuffled.
    """
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    return (
        current_rows(silver_df.withColumn("hosts", link_hosts("description")))
        .withColumns(dict.fromkeys(("first_day", "last_day"), col("trending_date")))
        .groupBy("video_id", "region", "channel_title", "hosts")
        .agg(*date_range_aggs)
        .withColumn("host", explode("hosts"))
        .groupBy("host")
        .agg(
            count_distinct("video_id").alias("videos"),
            count_distinct("channel_title").alias("channels"),
            count_distinct("region").alias("regions"),
            *date_range_aggs,
        )
    )
