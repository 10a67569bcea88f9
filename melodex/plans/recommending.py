"""Named jobs of the recommendation flow: hold out listeners' plays, build a popularity
baseline and an implicit factor model, and score both rankings on held-out plays.

The input is the pruned play table. The holdout draws eligible users and test rows with
keyed hashes, retrying up to ten attempts until the test share of plays lies in a band;
only the ten attempt scores are brought to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.operators import activity, ranking, recommendation, sampling
from melodex.plans.listening import PRUNED_PLAYS_SQL_CTE, cleaned_plays
from melodex.plans.storage import fresh_dir, write_table

log = logging.getLogger(__name__)

HOLDOUT_SEED = 10
MODEL_SEED = 42
K = 10


def holdout_input(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct pruned plays, one row per listener."""
    return activity.pruned_users(cleaned_plays(spark, folder))


def holdout_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows, test plays, share and pass/keep flags of each holdout attempt."""
    return sampling.user_holdout_attempts(holdout_input(spark, folder), seed=HOLDOUT_SEED)


def _split(spark: SparkSession, folder: str) -> DataFrame:
    rows, attempt, passed = sampling.user_holdout(holdout_input(spark, folder), seed=HOLDOUT_SEED)
    if not passed:
        log.warning("no holdout attempt put the test share in band; kept attempt %d", attempt)
    return rows


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rows with part, attempt and passed, stored once under the checkpoint
    folder so that every later stage (baseline, index, model) reads the stored split."""
    return write_table(_split(spark, folder), fresh_dir(spark, "holdout_split"))


def user_holdout_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split pruned plays into train and test, write both parts and return all rows.

    The parts are written as one table partitioned by ``part``, so each part is its own
    folder; a failed band is reported in the log and in the ``passed`` column.
    """
    rows = _split(spark, folder)
    path = out or fresh_dir(spark, "user_holdout_split")
    rows.write.partitionBy("part").parquet(path)
    # Without rows there are no files to take the columns from.
    stored = spark.read.schema(rows.schema).parquet(path)
    return stored.select("user_id", "song_id", "play_count", "part", "attempt", "passed")


def _u(key: str) -> str:
    return f"(('0x' || substr(md5({key}), 1, 8))::UBIGINT / 4294967296.0)"


HOLDOUT_SQL_CTE = f"""{PRUNED_PLAYS_SQL_CTE},
d AS (SELECT DISTINCT user_id, song_id, play_count FROM pruned),
att AS (SELECT unnest(range(10)) AS a),
flags AS (
  SELECT a, d.*, ({_u("'10:' || a || ':elig:' || user_id")} < 0.3 AND
    {_u("'10:' || a || ':test:' || user_id || ':' || song_id || ':' || coalesce(play_count::VARCHAR, '')")} < 0.25) AS t
  FROM d, att
),
scores AS (
  SELECT a, count(*) FILTER (WHERE t) AS test_rows,
    coalesce(sum(play_count) FILTER (WHERE t), 0)::BIGINT AS test_plays
  FROM flags GROUP BY a
),
tot AS (SELECT coalesce(sum(play_count), 0) AS total FROM d),
s2 AS (
  SELECT a::INTEGER AS attempt, test_rows, test_plays,
    CASE WHEN total = 0 THEN NULL ELSE test_plays / total END AS share
  FROM scores, tot
),
s3 AS (SELECT *, coalesce(share > 0.2 AND share < 0.3, false) AS passed FROM s2),
kept AS (SELECT coalesce(min(attempt) FILTER (WHERE passed), 9) AS k FROM s3),
attempts AS (SELECT *, attempt = (SELECT k FROM kept) AS kept FROM s3),
split AS (
  SELECT f.user_id, f.song_id, f.play_count, CASE WHEN f.t THEN 'test' ELSE 'train' END AS part,
    f.a::INTEGER AS attempt, (SELECT passed FROM attempts WHERE kept) AS passed
  FROM flags f WHERE f.a = (SELECT k FROM kept)
),
train AS (SELECT * FROM split WHERE part = 'train'),
test_users AS (SELECT DISTINCT user_id FROM split WHERE part = 'test'),
pop AS (SELECT song_id, coalesce(sum(play_count), 0)::BIGINT AS popularity FROM train GROUP BY song_id),
cand AS (
  SELECT tu.user_id, pop.song_id, pop.popularity FROM test_users tu, pop
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = tu.user_id AND t.song_id = pop.song_id)
),
recs AS (
  SELECT * FROM (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, song_id))::INTEGER
      AS rank, song_id, popularity FROM cand)
  WHERE rank <= 10
),
truth AS (SELECT DISTINCT user_id, song_id FROM split WHERE part = 'test'),
tsize AS (SELECT user_id, count(*) AS m FROM truth GROUP BY user_id),
hits AS (
  SELECT r.user_id, r.rank, r.song_id, (t.song_id IS NOT NULL) AS hit
  FROM recs r LEFT JOIN truth t ON r.user_id = t.user_id AND r.song_id = t.song_id
)"""

HOLDOUT_ATTEMPTS_SQL = f"WITH {HOLDOUT_SQL_CTE} SELECT * FROM attempts"
USER_HOLDOUT_SPLIT_SQL = f"WITH {HOLDOUT_SQL_CTE} SELECT * FROM split"


def warm_listener_holdout(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split pruned plays so that every listener keeps a training row; writes both parts.

    A recommender can then score every test listener. A split whose test share of plays is
    out of band is reported in the log and in ``passed``.
    """
    rows = sampling.warm_holdout(holdout_input(spark, folder), seed=HOLDOUT_SEED)
    path = out or fresh_dir(spark, "warm_listener_holdout")
    rows.write.partitionBy("part").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    if not stored.where("NOT passed").isEmpty():
        log.warning("no warm holdout attempt put the test share in band; kept the last one")
    return stored


WARM_LISTENER_HOLDOUT_SQL = f"""WITH {PRUNED_PLAYS_SQL_CTE},
d AS (SELECT DISTINCT user_id, song_id, play_count FROM pruned),
keyed AS (
  SELECT a, d.*, user_id || ':' || song_id || ':' || coalesce(play_count::VARCHAR, '') AS k
  FROM d, (SELECT unnest(range(10)) AS a)
),
drawn AS (SELECT *, {_u("'10:' || a || ':elig:' || k")} AS e, {_u("'10:' || a || ':test:' || k")} AS t FROM keyed),
placed AS (
  SELECT *, min(e) OVER w < 0.3 AS eligible,
    row_number() OVER (PARTITION BY a, user_id ORDER BY t DESC, song_id, play_count) AS place
  FROM drawn WINDOW w AS (PARTITION BY a, user_id)
),
flags AS (SELECT *, eligible AND t < 0.25 AND place > 1 AS test FROM placed),
shares AS (
  SELECT a, coalesce(sum(play_count) FILTER (WHERE test), 0) / (SELECT sum(play_count) FROM d) AS share
  FROM flags GROUP BY a
),
kept AS (SELECT min(a) FILTER (WHERE share > 0.2 AND share < 0.3) AS a FROM shares)
SELECT user_id, song_id, play_count, CASE WHEN test THEN 'test' ELSE 'train' END AS part,
  flags.a::INTEGER AS attempt, kept.a IS NOT NULL AS passed
FROM flags, kept WHERE flags.a = coalesce(kept.a, 9)"""


def _parts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = split_rows(spark, folder)
    return rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test")


def popularity_baseline_recommendations(
    spark: SparkSession, folder: str, k: int = K
) -> DataFrame:
    """Each test user's k most played training songs that they have not played."""
    train, test = _parts(spark, folder)
    return recommendation.popularity_recommendations(train, test.select("user_id"), k)


POPULARITY_BASELINE_RECOMMENDATIONS_SQL = f"WITH {HOLDOUT_SQL_CTE} SELECT * FROM recs"


def _baseline_and_truth(spark: SparkSession, folder: str):
    train, test = _parts(spark, folder)
    recs = recommendation.popularity_recommendations(train, test.select("user_id"), K)
    return recs, test.select("user_id", "song_id")


def align_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's recommended songs in rank order next to their held-out songs."""
    recs, truth = _baseline_and_truth(spark, folder)
    return ranking.align_rankings(recs, truth)


ALIGN_RANKINGS_SQL = f"""WITH {HOLDOUT_SQL_CTE}
SELECT p.user_id, p.predicted, coalesce(t.truth, []::VARCHAR[]) AS truth
FROM (SELECT user_id, list(song_id ORDER BY rank) AS predicted FROM recs GROUP BY user_id) p
LEFT JOIN (SELECT user_id, list(song_id ORDER BY song_id) AS truth FROM truth GROUP BY user_id) t
USING (user_id)"""


def precision_at_5(spark: SparkSession, folder: str) -> DataFrame:
    """Mean precision at 5 of the popularity baseline against held-out songs."""
    recs, truth = _baseline_and_truth(spark, folder)
    return ranking.precision_at_k(recs, truth, 5)


PRECISION_AT_5_SQL = f"""WITH {HOLDOUT_SQL_CTE}
SELECT avg(s) AS precision_at_5, count(*) AS n_users FROM (
  SELECT user_id, count(*) FILTER (WHERE hit AND rank <= 5) / 5.0 AS s FROM hits GROUP BY user_id)"""


def ndcg_at_10(spark: SparkSession, folder: str) -> DataFrame:
    """Mean binary NDCG at 10 of the popularity baseline against held-out songs."""
    recs, truth = _baseline_and_truth(spark, folder)
    return ranking.ndcg_at_k(recs, truth, 10)


NDCG_AT_10_SQL = f"""WITH {HOLDOUT_SQL_CTE},
per AS (
  SELECT h.user_id, coalesce(sum(CASE WHEN hit AND rank <= 10 THEN 1 / log2(rank + 1) END), 0) AS dcg,
    coalesce(max(ts.m), 0) AS m
  FROM hits h LEFT JOIN tsize ts USING (user_id) GROUP BY h.user_id
)
SELECT avg(CASE WHEN m > 0 THEN dcg / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(m, 10) + 1) r(i))
  ELSE 0 END) AS ndcg_at_10, count(*) AS n_users FROM per"""


def mean_average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Mean average precision of whole baseline lists against held-out songs."""
    recs, truth = _baseline_and_truth(spark, folder)
    return ranking.mean_average_precision(recs, truth)


MEAN_AVERAGE_PRECISION_SQL = f"""WITH {HOLDOUT_SQL_CTE},
c AS (SELECT *, sum(hit::INTEGER) OVER (PARTITION BY user_id ORDER BY rank) AS cum FROM hits),
per AS (
  SELECT c.user_id, coalesce(sum(CASE WHEN hit THEN cum / rank END), 0) AS ap, coalesce(max(ts.m), 0) AS m
  FROM c LEFT JOIN tsize ts USING (user_id) GROUP BY c.user_id
)
SELECT avg(CASE WHEN m > 0 THEN ap / m ELSE 0 END) AS mean_average_precision, count(*) AS n_users
FROM per"""


def index_listener_and_song_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense integer ids of listeners and songs by descending row frequency."""
    pruned = activity.prune_sparse(cleaned_plays(spark, folder)).pruned
    return recommendation.index_ids(pruned)


INDEX_LISTENER_AND_SONG_IDS_SQL = f"""WITH {PRUNED_PLAYS_SQL_CTE},
c AS (SELECT 'user' AS kind, user_id AS id, count(*) AS n_rows FROM pruned GROUP BY user_id
      UNION ALL SELECT 'song', song_id, count(*) FROM pruned GROUP BY song_id)
SELECT kind, id, (row_number() OVER (PARTITION BY kind ORDER BY n_rows DESC, id) - 1)::INTEGER AS idx,
  n_rows FROM c"""


def _model(spark: SparkSession, folder: str, seed: int = MODEL_SEED):
    """Train and test parts, the id index (fitted before the split) and the ALS model."""
    rows = split_rows(spark, folder)
    index = recommendation.IdIndex.from_table(recommendation.index_ids(rows))
    train = rows.where(F.col("part") == "train")
    test = rows.where(F.col("part") == "test")
    model = recommendation.train_implicit(train, index, seed=seed)
    return train, test, index, model


def train_implicit_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Learned user and song factors (rank 10) of implicit ALS on the training plays."""
    _, _, index, model = _model(spark, folder)
    return recommendation.factor_table(model, index)


def recommend_top_songs(spark: SparkSession, folder: str, n_users: int = 5, k: int = K) -> DataFrame:
    """Top k unseen songs with scores for the n smallest training user ids."""
    train, _, index, model = _model(spark, folder)
    users = train.select("user_id").distinct().orderBy("user_id").limit(n_users)
    return recommendation.recommend_unseen(model, index, users, train, k)


def recommend_for_every_listener(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Top k songs of every training listener, with what they played of them and what was held out."""
    train, test, index, model = _model(spark, folder)
    top = recommendation.recommend_to_all(model, index, k)
    plays = F.coalesce("play_count", F.lit(0)).cast("long")
    history = train.unionByName(test).groupBy("user_id", "song_id").agg(
        F.sum(F.when(F.col("part") == "train", plays)).alias("training_plays"),
        F.max(F.col("part") == "test").alias("held_out"),
    )
    return top.join(history, ["user_id", "song_id"], "left").select(
        "user_id", "rank", "song_id", "score", "training_plays", F.coalesce("held_out", F.lit(False)).alias("held_out")
    )


def score_listening_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted preference of every warm held-out pair; cold pairs are counted apart."""
    _, test, index, model = _model(spark, folder)
    pairs = test.select("user_id", "song_id", "play_count")
    scored = recommendation.score_pairs(model, index, pairs).select(
        "user_id", "song_id", "play_count", "score"
    )
    scored = write_table(scored, fresh_dir(spark, "score_listening_pairs"))
    cold = pairs.count() - scored.count()
    log.info("score_listening_pairs: %d cold pairs left out", cold)
    return scored


def implicit_recommender_evaluation(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Precision@5, NDCG@10 and MAP of ALS and of the popularity baseline on test users.

    Both recommend only songs the user has not played in training, and both are scored
    against the held-out songs of the same users: those with a training row, since the
    factor model knows no others.
    """
    train, test, index, model = _model(spark, folder)
    test_users = test.select("user_id").distinct().join(train.select("user_id"), "user_id", "left_semi")
    truth = test.select("user_id", "song_id")
    systems = {
        "implicit_als": recommendation.recommend_unseen(model, index, test_users, train, k)
        .select("user_id", "rank", "song_id"),
        "popularity": recommendation.popularity_recommendations(train, test_users, k)
        .select("user_id", "rank", "song_id"),
    }
    out = None
    for name, recs in systems.items():
        recs = write_table(recs, fresh_dir(spark, f"recommendations_{name}"))
        parts = [
            ranking.precision_at_k(recs, truth, 5).select(
                F.lit("precision_at_5").alias("metric"), F.col("precision_at_5").alias("value"), "n_users"
            ),
            ranking.ndcg_at_k(recs, truth, 10).select(
                F.lit("ndcg_at_10").alias("metric"), F.col("ndcg_at_10").alias("value"), "n_users"
            ),
            ranking.mean_average_precision(recs, truth).select(
                F.lit("mean_average_precision").alias("metric"),
                F.col("mean_average_precision").alias("value"),
                "n_users",
            ),
        ]
        for p in parts:
            p = p.select(F.lit(name).alias("model"), "metric", "value", "n_users")
            out = p if out is None else out.unionByName(p)
    return out
