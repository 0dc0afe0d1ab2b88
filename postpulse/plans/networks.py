"""Graph queries on the post archive: hashtag co-occurrence, account mentions, replies and reposts."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import audience, cooccurrence, sketches
from postpulse.plans import DEFAULT_ANCHOR
from postpulse.sources.tables import TableReader


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their Jaccard index and lift.

    A pair must occur in at least two posts. Order, case and duplicates within a post are ignored.

    Columns: hashtag_a, hashtag_b, n_both, n_a, n_b, jaccard, lift
    """
    return cooccurrence.hashtag_pairs(TableReader(spark, data_dir).texts("posts"))


def hashtag_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four hashtags, excluding reposts.

    Frequent itemsets suggest a campaign. The distinct author count separates widespread use from a single
    high-volume account.

    Columns: bundle, n_hashtags, n_posts, n_authors
    """
    return cooccurrence.hashtag_bundles(
        TableReader(spark, data_dir).texts("posts").filter("repost_of_id IS NULL")
    )


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags into communities, the connected components of the co-occurrence graph.

    An edge is a pair with a Jaccard index of at least 1/20. A community is named after its first hashtag in sort order.

    Columns: hashtag, community, n_members, n_links
    """
    return cooccurrence.hashtag_communities(TableReader(spark, data_dir).texts("posts"))


def topic_expansion(
    spark: SparkSession, data_dir: str, anchor: str = DEFAULT_ANCHOR
) -> DataFrame:
    """Find the hashtags reachable from the topic's phrases, with their hop counts.

    The search starts at the phrases that are used as hashtags, and follows pairs with a lift of at least 2.

    Columns: hashtag, hops, start_hashtag
    """
    tables = TableReader(spark, data_dir)
    return cooccurrence.topic_expansion(
        tables.texts("posts"), tables.topics().topic(anchor)
    )


def hashtag_negativity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a negativity score per hashtag, smoothed over the co-occurrence graph.

    A rate based on two or three posts is unreliable, so the score is the mean of the hashtag's own negative rate and
    the weighted average of its neighbours' scores.

    Columns: hashtag, own, score
    """
    tables = TableReader(spark, data_dir)
    return cooccurrence.propagate_negativity(tables.texts("posts"), tables.lexicon())


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per hashtag.

    Counting occurrences would overweight a few high-volume accounts.

    Columns: hashtag, reach
    """
    return sketches.hashtag_reach(TableReader(spark, data_dir).texts("posts"))


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of English posts by mentioned account.

    A post counts once for each account that it mentions.

    Columns: handle, n_posts, n_authors, n_negative, n_positive
    """
    tables = TableReader(spark, data_dir)
    return audience.mention_sentiment(tables.english_posts(), tables.lexicon())


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by their influence in the mention graph.

    The score is weighted PageRank after 20 iterations, and the scores sum to one.

    Columns: handle, score, n_mentioners
    """
    return audience.mention_rank(TableReader(spark, data_dir).texts("posts"))


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of English posts by author and count polarity changes.

    ``n_swings`` counts transitions between Negative and Positive in post ID order, ignoring Neutral posts.

    Columns: author_id, n_posts, n_negative, n_positive, n_swings, last_opinion
    """
    tables = TableReader(spark, data_dir)
    return audience.author_sentiment(tables.english_posts(), tables.lexicon())


def viral_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most reposted posts, with their reach, peak hourly repost count and sentiment.

    A few such posts dominate every count. Sentiment is null if the original post is not in the archive.

    Columns: place, source_id, n_reposts, n_authors, peak_hour_ms, n_peak, sentiment
    """
    tables = TableReader(spark, data_dir)
    return audience.viral_posts(tables.read("posts"), tables.lexicon())


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth and sentiment counts of each reply thread.

    A thread is a root post and all its direct and indirect replies, at any depth.

    Columns: root_id, n_posts, depth, n_authors, n_negative, n_positive
    """
    tables = TableReader(spark, data_dir)
    return audience.reply_threads(tables.texts("posts"), tables.lexicon())
