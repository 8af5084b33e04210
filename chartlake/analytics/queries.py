"""Entry points that run each report against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import (
    categories,
    channels,
    charts,
    engagement,
    regions,
    sketches,
    tags,
    texts,
    videos,
)
from chartlake.plans.categories import build_category_lookup
from chartlake.sources.dataset import Dataset
from chartlake.sources.lake import Lake


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stored_statistics


def _read_category_names(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return build_category_lookup(Dataset(spark, data_dir).category_lookup)


def video_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's chart entry, exit, trending days and peak per region."""
    return videos.compute_lifecycles(_read_silver(spark, data_dir))


def video_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views and likes gained between each video's trending dates."""
    return videos.compute_daily_growth(_read_silver(spark, data_dir))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's streaks of consecutive trending days and its chart re-entries."""
    return videos.find_streaks(_read_silver(spark, data_dir))


def video_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change history of each video's title, channel title and category."""
    table = Lake.fresh(spark).table(videos.METADATA_HISTORY)
    table.overwrite_partitions(
        videos.build_metadata_history(_read_silver(spark, data_dir))
    )
    return table.read()


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from publication to chart entry by region and category."""
    return videos.compute_time_to_trend(_read_silver(spark, data_dir))


def trending_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve: the probability that a video trends for more than N days."""
    return videos.compute_survival_curve(_read_silver(spark, data_dir))


def engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose engagement rate is an outlier for their region and category."""
    return engagement.find_outliers(_read_silver(spark, data_dir))


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trending video performance by publish weekday and hour."""
    return engagement.aggregate_by_publish_time(_read_silver(spark, data_dir))


def like_view_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elasticity of likes with respect to views for each category."""
    return engagement.compute_like_elasticity(_read_silver(spark, data_dir))


def daily_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed videos of each region and day."""
    return charts.get_top_videos(
        _read_silver(spark, data_dir), _read_category_names(spark, data_dir)
    )


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of new, retained, returning and dropped videos per region and day."""
    return charts.compute_turnover(_read_silver(spark, data_dir))


def chart_position_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart position changes and views gained per hour between polls."""
    return charts.compute_position_changes(Dataset(spark, data_dir).raw_responses)


def cross_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions each video trended in, ordered by first trending date."""
    return regions.compute_spread(_read_silver(spark, data_dir))


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video overlap and lead/lag statistics for each pair of regions."""
    return regions.compute_overlap(_read_silver(spark, data_dir))


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 channels per region."""
    return channels.get_top_channels(_read_silver(spark, data_dir))


def channel_net_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global channel ranking, counting each video's views once."""
    return channels.rank_by_net_views(_read_silver(spark, data_dir))


def channel_weekly_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly channel ranks with week-over-week changes and new entries."""
    return channels.compute_weekly_rank_changes(_read_silver(spark, data_dir))


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concentration of views among channels per region and month."""
    return channels.compute_view_concentration(_read_silver(spark, data_dir))


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly channel retention, with cohorts defined by first trending week."""
    return channels.compute_cohort_retention(_read_silver(spark, data_dir))


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of channel titles that identify the same channel across renames."""
    return channels.resolve_channel_identities(_read_silver(spark, data_dir))


def category_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's view share for the current and previous 7 days."""
    return categories.compute_share_trend(
        _read_silver(spark, data_dir), _read_category_names(spark, data_dir)
    )


def category_region_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct video counts by category name and region."""
    return categories.build_region_matrix(
        _read_silver(spark, data_dir), _read_category_names(spark, data_dir)
    )


def trending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals for every combination of region, category and month."""
    return categories.cube(_read_silver(spark, data_dir))


def category_names_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled video's regional category name as of the poll time."""
    dataset = Dataset(spark, data_dir)
    return categories.join_category_names_as_of(
        dataset.raw_responses, dataset.category_files
    )


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video, channel and view counts per region and tag."""
    return tags.compute_popularity(_read_silver(spark, data_dir))


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags with high week-over-week growth in video count."""
    return tags.find_rising_tags(_read_silver(spark, data_dir))


def tag_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with support, confidence and lift."""
    return tags.compute_associations(_read_silver(spark, data_dir))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's centrality in the co-occurrence graph."""
    return tags.compute_centrality(_read_silver(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities in the tag co-occurrence graph."""
    return tags.detect_communities(_read_silver(spark, data_dir))


def similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel pairs whose tag sets have high Jaccard similarity."""
    return tags.find_similar_channels(_read_silver(spark, data_dir))


def category_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 title terms per category by TF-IDF score."""
    return texts.get_top_title_terms(_read_silver(spark, data_dir))


def description_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts linked from trending video descriptions."""
    return texts.aggregate_linked_hosts(_read_silver(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and merge them to estimate distinct videos and channels.

    Estimates are by region and month and use only the persisted sketches.
    """
    table = Lake.fresh(spark).table(sketches.REACH_SUMMARIES)
    table.overwrite_partitions(
        sketches.build_daily_reach_sketches(_read_silver(spark, data_dir))
    )
    return sketches.estimate_monthly_reach(table.read())


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate view quantiles by region and category."""
    return sketches.estimate_view_quantiles(_read_silver(spark, data_dir))


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's most frequent tags without exact counts of the long tail."""
    return sketches.find_frequent_tags(_read_silver(spark, data_dir))
