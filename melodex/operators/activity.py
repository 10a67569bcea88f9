"""Listening activity and song popularity statistics over interaction tables.

Totals are sums of play counts (plays, not songs); a null count adds nothing but its row
is counted. All aggregations are grouped aggregates with map-side partial aggregation, so
a song holding a tenth of all rows is collapsed to one partial row per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodex.plans.joins import join_small
from melodex.plans.storage import cut_lineage

USER = "user_id"
ITEM = "song_id"
COUNT = "play_count"

QUARTILES = (0.25, 0.5, 0.75)


def plays_sum(col: str = COUNT) -> Column:
    """Sum of play counts as a long; 0 for a group with only null counts."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def totals_by(interactions: DataFrame, key: str, count: str = COUNT) -> DataFrame:
    """(key, total_plays, n_rows) per distinct key."""
    return interactions.groupBy(key).agg(
        plays_sum(count).alias("total_plays"), F.count(F.lit(1)).alias("n_rows")
    )


def user_activity(interactions: DataFrame) -> DataFrame:
    """Total plays and rows per listener."""
    return totals_by(interactions, USER)


def item_popularity(interactions: DataFrame) -> DataFrame:
    """Total plays and rows per song."""
    return totals_by(interactions, ITEM)


def play_totals(stages: Sequence[tuple[str, DataFrame]], count: str = COUNT) -> DataFrame:
    """Per named stage: total plays, rows and rows with a null count."""
    out = None
    for name, df in stages:
        part = df.agg(
            plays_sum(count).alias("total_plays"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(count).isNull()).alias("n_null_counts"),
        ).select(F.lit(name).alias("stage"), "total_plays", "n_rows", "n_null_counts")
        out = part if out is None else out.unionByName(part)
    return out


def distinct_counts(interactions: DataFrame, blocked: DataFrame) -> DataFrame:
    """Exact distinct users, songs and (user, song) pairs of all rows (stage 'raw') and of those
    whose song is not in ``blocked`` ('cleaned').

    Each user's songs are gathered as they are read, so both stages need one shuffle of the pairs.
    """
    marks = blocked.select(ITEM, F.lit(True).alias("_blocked")).distinct()
    marked = join_small(interactions.select(USER, ITEM), marks, ITEM, "left")
    kept = F.col("_blocked").isNull()
    users = (
        marked.groupBy(USER)
        .agg(
            F.max(kept).alias("_kept"),
            F.size(F.collect_set(F.when(kept, F.col(ITEM)))).alias("_cleaned"),
            F.size(F.collect_set(F.when(~kept, F.col(ITEM)))).alias("_removed"),
        )
        .agg(
            F.count(USER).alias("raw_users"),
            F.count(F.when(F.col("_kept"), F.col(USER))).alias("cleaned_users"),
            F.sum(F.when(F.col(USER).isNotNull(), F.col("_cleaned") + F.col("_removed"))).alias("raw_pairs"),
            F.sum(F.when(F.col(USER).isNotNull(), F.col("_cleaned"))).alias("cleaned_pairs"),
        )
        .na.fill(0)
    )
    songs = (
        marked.groupBy(ITEM)
        .agg(F.max(kept).alias("_kept"))
        .agg(F.count(ITEM).alias("raw_songs"), F.count(F.when(F.col("_kept"), F.col(ITEM))).alias("cleaned_songs"))
    )
    stages = [
        F.struct(F.lit(name).alias("stage"), *[F.col(f"{name}_{n}").alias(f"n_{n}") for n in ("users", "songs", "pairs")])
        for name in ("raw", "cleaned")
    ]
    return users.crossJoin(songs).select(F.inline(F.array(*stages)))


def kind_totals(interactions: DataFrame) -> DataFrame:
    """(kind, id, total_plays) for every user (kind 'user') and song (kind 'song').

    Both groupings come from one scan: grouping sets aggregate by user and by song in
    the same pass, with partial aggregation before the single shuffle.
    """
    grouped = interactions.groupingSets([[USER], [ITEM]], USER, ITEM).agg(
        plays_sum().alias("total_plays"), F.grouping_id().alias("_g")
    )
    by_user = F.col("_g") == 1  # the song column is aggregated away
    return grouped.select(
        F.when(by_user, F.lit("user")).otherwise(F.lit("song")).alias("kind"),
        F.when(by_user, F.col(USER)).otherwise(F.col(ITEM)).alias("id"),
        "total_plays",
    )


def exact_quantiles(
    values: DataFrame, value: str, group: str, qs: Sequence[float] = QUARTILES
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per ``group``.

    The q-quantile interpolates between order statistics at 0-based position q*(n-1).
    Spark's ``percentile`` keeps one counter per distinct value and merges partial
    buffers, so its memory follows the number of distinct totals, not of rows.
    """
    arr = F.array(*[F.lit(float(q)) for q in qs])
    agg = values.groupBy(group).agg(
        F.percentile(F.col(value).cast("double"), arr).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        group,
        F.posexplode(F.arrays_zip(arr.alias("q"), F.col("_v").alias("value"))).alias(
            "_i", "_qv"
        ),
        "n",
    ).select(group, F.col("_qv.q").alias("q"), F.col("_qv.value").alias("value"), "n")


def activity_quantiles(interactions: DataFrame, qs: Sequence[float] = QUARTILES) -> DataFrame:
    """(kind, q, value, n): quantiles of per-user and per-song total plays."""
    return exact_quantiles(kind_totals(interactions), "total_plays", "kind", qs)


def cutoffs(interactions: DataFrame, q: float = 0.25) -> dict[str, float]:
    """The q-quantile of user and of song totals, brought to the driver as two numbers."""
    rows = activity_quantiles(interactions, [q]).collect()
    return {r.kind: r.value for r in rows}


def histogram(values: DataFrame, value: str, group: str, bins: int = 300) -> DataFrame:
    """Equal-width histogram of ``value`` per ``group`` over [min, max].

    Bin b covers lower <= v < upper with lower = lo + (b-1)w, upper = lo + bw and
    w = (hi - lo)/bins; the last bin also holds hi. Empty bins appear with n 0. Only the
    per-group minimum and maximum (one row per group) are joined back, by broadcast.
    """
    v = F.col(value).cast("double")
    bounds = values.groupBy(group).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)

    def lower(b: Column) -> Column:
        return F.col("_lo") + (b - F.lit(1)) * w

    def upper(b: Column) -> Column:
        return F.col("_lo") + b * w

    guess = F.least(
        F.greatest(F.floor((v - F.col("_lo")) / w).cast("int") + F.lit(1), F.lit(1)),
        F.lit(bins),
    )
    # Move a value that floating-point rounding put next to its true bin, so that each
    # value lands in the bin whose reported bounds contain it.
    fixed = (
        F.when(w == 0, F.lit(1))
        .when((guess > 1) & (v < lower(guess)), guess - 1)
        .when((guess < bins) & (v >= upper(guess)), guess + 1)
        .otherwise(guess)
    )
    counted = (
        values.join(F.broadcast(bounds), group)
        .select(group, fixed.alias("bin"))
        .groupBy(group, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = bounds.select(
        group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    b = F.col("bin")
    return (
        grid.join(counted, [group, "bin"], "left")
        .select(
            group,
            b.cast("int").alias("bin"),
            lower(b).alias("lower"),
            upper(b).alias("upper"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )


def activity_histograms(interactions: DataFrame, bins: int = 300) -> DataFrame:
    """(kind, bin, lower, upper, n) for user activity and song popularity."""
    return histogram(kind_totals(interactions), "total_plays", "kind", bins)


def top_n(df: DataFrame, by: str, key: str, n: int, rank: str = "rank") -> DataFrame:
    """The n rows with the largest ``by``, ranked 1..n, ties by ascending ``key``.

    Sort-with-limit runs as a per-partition top-n followed by one small merge.
    """
    order = [F.col(by).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs(interactions: DataFrame, n: int = 10) -> DataFrame:
    """The n most played songs: (rank, song_id, total_plays)."""
    return top_n(item_popularity(interactions), "total_plays", ITEM, n).select(
        "rank", ITEM, "total_plays"
    )


def top_listeners(interactions: DataFrame, n: int = 10) -> DataFrame:
    """The n listeners with most plays and how many distinct songs each played.

    Distinct songs are counted only for the n chosen listeners (a semi join with the
    n-row top list), not for every listener.
    """
    top = top_n(user_activity(interactions), "total_plays", USER, n)
    breadth = (
        interactions.join(F.broadcast(top.select(USER)), USER, "left_semi")
        .groupBy(USER)
        .agg(F.count_distinct(ITEM).alias("n_songs"))
    )
    return top.join(breadth, USER, "left").select(
        "rank", USER, "total_plays", F.coalesce("n_songs", F.lit(0)).alias("n_songs")
    )


def below_threshold(totals: DataFrame, cutoff: float, by: str = "total_plays") -> DataFrame:
    """Rows whose ``by`` is strictly below ``cutoff``; a value equal to it is kept out."""
    return totals.where(F.col(by) < F.lit(cutoff))


def sparse_ids(interactions: DataFrame, q: float = 0.25) -> DataFrame:
    """(kind, id, total_plays, cutoff) of users and songs strictly below their q-cutoff.

    The totals are computed once (one scan, grouping sets) and stored; the cutoffs and
    the listing both read the stored copy.
    """
    totals = cut_lineage(kind_totals(interactions))
    cut = {r.kind: r.value for r in exact_quantiles(totals, "total_plays", "kind", [q]).collect()}
    cut_col = F.when(F.col("kind") == "user", F.lit(cut.get("user"))).otherwise(
        F.lit(cut.get("song"))
    )
    return totals.withColumn("cutoff", cut_col.cast("double")).where(
        F.col("total_plays") < F.col("cutoff")
    )


@dataclass
class PruneResult:
    """Pruned interactions with the cutoffs used; without interactions there are no cutoffs."""

    pruned: DataFrame
    user_cutoff: float | None
    song_cutoff: float | None


def prune_sparse(interactions: DataFrame, q: float = 0.25) -> PruneResult:
    """Drop rows of users and songs whose total plays are strictly below the q-quantile.

    Both totals come from the unpruned input, computed together in one scan and stored
    once in the checkpoint folder (they are far smaller than the interactions and are
    read three times: for the cutoffs, for the sparse lists and for their sizes). The
    sparse lists are removed by anti joins, each broadcast only when its checked size
    allows, otherwise a shuffle join that adaptive execution can split.
    """
    totals = cut_lineage(kind_totals(interactions))
    cut = {
        r.kind: r.value for r in exact_quantiles(totals, "total_plays", "kind", [q]).collect()
    }
    sparse = totals.where(
        F.col("total_plays") < F.when(F.col("kind") == "user", F.lit(cut.get("user"))).otherwise(
            F.lit(cut.get("song"))
        )
    )
    sparse_users = sparse.where(F.col("kind") == "user").select(F.col("id").alias(USER))
    sparse_songs = sparse.where(F.col("kind") == "song").select(F.col("id").alias(ITEM))
    pruned = join_small(
        join_small(interactions, sparse_users, USER, "left_anti"),
        sparse_songs,
        ITEM,
        "left_anti",
    )
    return PruneResult(pruned, cut.get("user"), cut.get("song"))


def pruned_users(interactions: DataFrame, q: float = 0.25) -> DataFrame:
    """What ``prune_sparse`` keeps, as one row per user with the distinct (song, count) in ``_rows``.

    The rows are shuffled once, to their users, however many users are sparse: songs are few and
    are judged first, and a user's total is taken where the rows meet.
    """

    def cutoff(totals: DataFrame) -> Column:
        return F.lit(totals.agg(F.percentile(F.col("total_plays").cast("double"), F.lit(float(q)))).first()[0])

    songs = cut_lineage(interactions.groupBy(ITEM).agg(plays_sum().alias("total_plays")))
    sparse = songs.where(F.col("total_plays") < cutoff(songs)).select(ITEM, F.lit(True).alias("_sparse"))
    kept = F.when(F.col("_sparse").isNull(), F.struct(ITEM, COUNT))
    users = cut_lineage(
        join_small(interactions, sparse, ITEM, "left")
        .groupBy(USER)
        .agg(plays_sum().alias("total_plays"), F.collect_set(kept).alias("_rows"))
    )
    # As in an anti join with the sparse ids, rows without a user stay.
    active = F.col(USER).isNull() | (F.col("total_plays") >= cutoff(users))
    return users.where(active & (F.size("_rows") > 0)).select(USER, "_rows")


def activity_summary(interactions: DataFrame, q: float = 0.25) -> DataFrame:
    """One row: users, songs, total plays, the most active user and the q-cutoffs.

    Per-user and per-song totals are computed once (one scan, grouping sets) and stored;
    the counts, total plays, most active user and cutoffs all come from that small
    table. Only the most active user's distinct songs need the interactions again, read
    through a filter on that one user.
    """
    totals = cut_lineage(kind_totals(interactions))
    cut = {r.kind: r.value for r in exact_quantiles(totals, "total_plays", "kind", [q]).collect()}
    users = totals.where(F.col("kind") == "user")
    top = users.orderBy(F.col("total_plays").desc(), F.col("id").asc()).first()
    top_user = top["id"] if top else None
    top_songs = (
        interactions.where(F.col(USER) == F.lit(top_user)).select(ITEM).distinct().count()
        if top
        else 0
    )
    is_user = F.col("kind") == "user"
    return totals.agg(
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_songs"),
        F.coalesce(F.sum(F.when(is_user, F.col("total_plays"))), F.lit(0)).cast("long").alias("total_plays"),
    ).select(
        "n_users",
        "n_songs",
        "total_plays",
        F.lit(top_user).cast("string").alias("top_user"),
        F.lit(top["total_plays"] if top else None).cast("long").alias("top_user_plays"),
        F.lit(top_songs).cast("long").alias("top_user_songs"),
        F.lit(cut.get("user")).cast("double").alias("user_q1"),
        F.lit(cut.get("song")).cast("double").alias("song_q1"),
    )


def first_users(interactions: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest distinct user ids (string order)."""
    return interactions.select(USER).distinct().orderBy(USER).limit(n)


def user_history(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Every row of the given users, through a semi join (no IN list on the driver)."""
    return join_small(interactions, users.select(USER), USER, "left_semi")


def ranked_history(interactions: DataFrame) -> DataFrame:
    """Each user's songs ranked by descending summed play count, ties by song id.

    Rows with a null count are ignored and repeats of a pair are summed first. The window
    is partitioned by user, so each task ranks whole users.
    """
    pairs = (
        interactions.where(F.col(COUNT).isNotNull())
        .groupBy(USER, ITEM)
        .agg(F.sum(COUNT).cast("long").alias(COUNT))
    )
    w = Window.partitionBy(USER).orderBy(F.col(COUNT).desc(), F.col(ITEM).asc())
    return pairs.select(USER, F.row_number().over(w).cast("int").alias("rank"), ITEM, COUNT)
