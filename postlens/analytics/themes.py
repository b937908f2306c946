"""What posts are about, learned from their words."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.analytics.hashtags import term_associations
from postlens.analytics.models import MAX_ITERATIONS
from postlens.analytics.tracking import MENTION_COLUMNS, match_keywords
from postlens.functions.counts import COUNTS, engagement
from postlens.functions.text import extract_words
from postlens.operators.latest import current_posts
from postlens.plans.parallel import run_concurrently
from postlens.scratch import materialize
from postlens.sources.versions import publish_table

NO_TOPIC = -1
TOPIC_COUNTS = (4, 6, 8, 10, 12, 16)

_NUM_TEXT_FEATURES = 2**15
_SEED = 7


def post_topics(
    records: DataFrame,
    output: str,
    topic_counts: Sequence[int] = TOPIC_COUNTS,
    typical_words: int = 10,
) -> DataFrame:
    """One row per theme: its posts, their engagement, its best post and the words most typical of it.

    Themes are clusters of the posts' words under cosine distance, a word weighing less the more posts
    use it. Of the ``topic_counts``, the one whose clusters have the best silhouette is chosen. Posts
    without a telling word form the theme ``NO_TOPIC``, so every current post is counted.

    The new folder ``output`` gets the table ``assignments`` of each post's theme and, if any theme was
    learned, the ``model`` and the table ``trials`` with the silhouette and iterations of each count.
    """
    used = extract_words(F.coalesce("content", "title", F.lit("")))
    current = current_posts(records, "content", "title", *COUNTS)
    posts = materialize(
        current.select("url", engagement().alias("engagement"), used.alias("words"))
    )
    assigned = materialize(assign_topics(posts, topic_counts, output))
    publish_table(assigned.select("url", "topic_id"), f"{output}/assignments")

    summary = assigned.groupBy("topic_id").agg(
        F.count("*").alias("posts"),
        F.try_sum("engagement").alias("engagement"),
        F.avg("engagement").alias("avg_engagement"),
        F.percentile_approx("engagement", 0.5).alias("median_engagement"),
        F.max_by("url", F.struct("engagement", "url")).alias("best_url"),
    )
    uses = (
        assigned.select("topic_id", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("topic_id", "word")
        .count()
    )
    # A word is typical if the theme uses it often and the other themes hardly do.
    exclusiveness = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = uses.withColumn("score", F.col("count") * F.pow(exclusiveness, 3))
    place = F.row_number().over(
        Window.partitionBy("topic_id").orderBy(F.desc("score"), "word")
    )
    in_order = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    described = (
        scored.withColumn("place", place)
        .where(F.col("place") <= typical_words)
        .groupBy("topic_id")
        .agg(F.array_join(in_order, ", ").alias("typical_words"))
    )
    return summary.join(described, "topic_id", "left")


def assign_topics(
    posts: DataFrame, topic_counts: Sequence[int], output: str
) -> DataFrame:
    """Add a ``topic_id`` to posts that have an array of ``words``, and save how it was found."""
    unassigned = posts.withColumn("topic_id", F.lit(NO_TOPIC))
    if posts.isEmpty():
        return unassigned
    counter = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_NUM_TEXT_FEATURES
    )
    weighing = Pipeline(
        stages=[counter, IDF(inputCol="counts", outputCol="features")]
    ).fit(posts)
    weighed = weighing.transform(unassigned)
    is_telling = F.exists(F.unwrap_udt("features")["values"], lambda weight: weight > 0)
    vectors = weighed.where(is_telling).drop("topic_id")
    if vectors.isEmpty():
        return unassigned

    trials = run_concurrently(
        posts.sparkSession,
        *(partial(_fit_kmeans, vectors, count) for count in topic_counts),
    )
    figures = [
        (model.getK(), silhouette, model.summary.numIter)
        for silhouette, model in trials
    ]
    schema = "topics int, silhouette double, iterations int"
    publish_table(
        posts.sparkSession.createDataFrame(figures, schema), f"{output}/trials"
    )
    _, best = max(trials, key=lambda trial: trial[0])
    PipelineModel([*weighing.stages, best]).save(f"{output}/model")
    return (
        weighed.where(~is_telling)
        .unionByName(best.transform(vectors))
        .select(*unassigned.columns)
    )


def _fit_kmeans(vectors: DataFrame, topics: int) -> tuple[float, KMeansModel]:
    """The silhouette and the model of a fit that runs until its centres stop moving."""
    shared = {"distanceMeasure": "cosine", "predictionCol": "topic_id"}
    model = KMeans(k=topics, seed=_SEED, maxIter=MAX_ITERATIONS, **shared).fit(vectors)
    if sum(map(bool, model.summary.clusterSizes)) < 2:
        return -1.0, model
    return ClusteringEvaluator(**shared).evaluate(model.transform(vectors)), model


def implicit_event_posts(
    records: DataFrame,
    keywords: DataFrame,
    least_confidence: float = 0.25,
    least_lift: float = 3.0,
) -> DataFrame:
    """Posts that seem to be about a tracked event without naming it, with a ``score`` and the ``cues``.

    A word is a cue for an event if, with 95% confidence, at least ``least_confidence`` of the posts
    that use it name the event, and that is ``least_lift`` times the usual rate. A post's score is the
    chance that at least one of its cues is right. The keyword's own words are no cues, since they go
    with it by definition.
    """
    text = F.concat_ws(" ", *MENTION_COLUMNS)
    posts = materialize(
        current_posts(records, *MENTION_COLUMNS).withColumn(
            "words", F.array_distinct(extract_words(text))
        )
    )
    mentions = materialize(
        match_keywords(posts, keywords).select("keyword_id", "url", "words")
    )
    rated = term_associations(posts, mentions, F.col("words")).withColumn(
        "confidence", _wilson_lower_bound(F.col("joint_posts"), F.col("term_posts"))
    )
    own_words = keywords.select(
        "keyword_id", F.explode(extract_words(F.col("keyword"))).alias("term")
    )
    telling = rated.where(
        (F.col("confidence") >= least_confidence) & (F.col("lift") >= least_lift)
    )
    cues = materialize(telling.join(own_words, ["keyword_id", "term"], "left_anti"))
    return (
        posts.select("url", F.explode("words").alias("term"))
        .join(cues, "term")
        .groupBy("keyword_id", "url")
        .agg(
            F.round(-F.expm1(F.sum(F.log1p(-F.col("confidence")))), 6).alias("score"),
            F.array_join(F.sort_array(F.collect_list("term")), ", ").alias("cues"),
        )
        .join(mentions, ["keyword_id", "url"], "left_anti")
    )


def _wilson_lower_bound(hits: Column, trials: Column, z: float = 1.96) -> Column:
    """The lower end of Wilson's score interval for a proportion."""
    margin = z * F.sqrt(hits / trials * (trials - hits) + z * z / 4)
    return (hits + z * z / 2 - margin) / (trials + z * z)
