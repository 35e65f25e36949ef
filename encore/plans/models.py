"""Model jobs: training, recommendation reports and recommender evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import activity, lookup
from encore.operators.als import item_factors, recommend_all_users as all_users_top_k
from encore.operators.als import released, train_als as fit, user_factors
from encore.operators.evaluation import compare_auc, evaluate_auc, popularity_hits_at_k, precision_recall_at_k, user_auc
from encore.operators.recommend import coverage, name_recommendations, recommend_top_k, similar_items
from encore.operators.sampling import sample_negatives
from encore.operators.scoring import score_by_factors, score_by_popularity, training_popularity
from encore.operators.split import TRAIN, VALIDATION, side, split_plays, stored_split
from encore.operators.top_k import top_k_all_users
from encore.operators.tuning import GRID, grid_search_als
from encore.plans import inputs
from encore.plans.inputs import GUEST_USER
from encore.sources.store import save_table, save_tables, table_exists


def train_als(
    spark: SparkSession,
    data_dir: str,
    rank: int = 10,
    reg_param: float = 1.0,
    alpha: float = 40.0,
    seed: int = 42,
    blocks: int | None = None,
    tables: str | None = None,
) -> DataFrame:
    """Fit ALS on all canonical plays and publish the user and artist factor
    tables; returns ``(kind, id, features)`` for both."""
    root = inputs.output_root(spark, data_dir, tables)
    model = fit(inputs.canonical_plays(spark, data_dir), rank=rank, reg_param=reg_param, alpha=alpha, seed=seed, blocks=blocks)
    with released(model) as fitted:
        users, items = save_tables({f"{root}/user_factors": user_factors(fitted), f"{root}/artist_factors": item_factors(fitted)})
    return users.select(F.lit("user").alias("kind"), "id", "features").unionByName(
        items.select(F.lit("artist").alias("kind"), "id", "features")
    )


def recommend_all_users(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, blocks: int | None = None, tables: str | None = None
) -> DataFrame:
    """Fit ALS (rank 10, regularization 1.0, alpha 40) on all canonical plays
    and publish the top k for every training user."""
    model = fit(inputs.canonical_plays(spark, data_dir), rank=10, reg_param=1.0, alpha=40.0, seed=seed, blocks=blocks)
    with released(model) as fitted:
        recs = save_table(
            all_users_top_k(fitted, k), f"{inputs.output_root(spark, data_dir, tables)}/recommendations"
        )
    return recs


def user_report(
    spark: SparkSession, data_dir: str, user_id: int = GUEST_USER, seed: int = 42, blocks: int | None = None
) -> DataFrame:
    """One user's named history, top-5 scored artists and their names, from
    an ALS model (rank 10, regularization 0.01, alpha 1.0) trained on all
    canonical plays.  Sections: ``'played'``, ``'top'``, ``'top_named'``.
    The report is materialized before the model is released."""
    canonical = inputs.canonical_plays(spark, data_dir)
    artists = inputs.artists(spark, data_dir)
    model = fit(canonical, rank=10, reg_param=0.01, alpha=1.0, seed=seed, blocks=blocks)
    with released(model) as fitted:
        played = lookup.user_played_artist_names(canonical, artists, user_id).select(
            F.lit("played").alias("section"), "artist_id", "name", F.lit(None).cast("double").alias("score")
        )
        top = recommend_top_k(user_factors(fitted), item_factors(fitted), user_id, 5).checkpoint()
        top_rows = top.select(
            F.lit("top").alias("section"), "artist_id", F.lit(None).cast("string").alias("name"), "score"
        )
        top_named = artists.join(top.select("artist_id"), "artist_id", "left_semi").select(
            F.lit("top_named").alias("section"), "artist_id", "name", F.lit(None).cast("double").alias("score")
        )
        report = played.unionByName(top_rows).unionByName(top_named).checkpoint()
    return report


def recommend_for_user(
    spark: SparkSession, data_dir: str, user_id: int = GUEST_USER, seed: int = 42, blocks: int | None = None
) -> DataFrame:
    """Names of one user's five best-scored artists under ALS (rank 10,
    regularization 1.0, alpha 40) trained on all canonical plays:
    ``(position, artist_id, score, name)``, one row per name line."""
    canonical = inputs.canonical_plays(spark, data_dir)
    model = fit(canonical, rank=10, reg_param=1.0, alpha=40.0, seed=seed, blocks=blocks)
    with released(model) as fitted:
        top = recommend_top_k(user_factors(fitted), item_factors(fitted), user_id, 5).checkpoint()
    return name_recommendations(top, inputs.artists(spark, data_dir)).select("position", "artist_id", "score", "name")


def evaluate_recommenders(
    spark: SparkSession,
    data_dir: str,
    validation_fraction: float = 0.1,
    seed: int = 42,
    grid=GRID,
    blocks: int | None = None,
    parallel_fits: int = 2,
) -> DataFrame:
    """Random split, popularity-baseline AUC, then the AUC of one ALS model
    per grid point, ranked.  The split is computed once and checkpointed, so
    both sides are reused by every fit and evaluation.  Each evaluation has
    its own fresh negative sample from the catalogue of all canonical plays;
    the nine samples are drawn in one batched job.  The artist lines are loaded
    as well, so that an unreadable table fails the job before a model is
    trained; lines that can't be loaded don't."""
    inputs.artists(spark, data_dir).agg(F.max("name")).first()
    canonical = inputs.canonical_plays(spark, data_dir, keep_position=True)
    tagged = stored_split(split_plays(canonical, validation_fraction, seed))
    catalog = activity.artist_catalog(tagged).checkpoint()
    train = side(tagged, TRAIN)
    held_out = side(tagged, VALIDATION).select("user_id", "artist_id")
    popularity = training_popularity(train)
    negatives = sample_negatives(held_out, catalog, seed=seed, samples=1 + len(grid)).checkpoint()
    baseline_negatives = negatives.filter(F.col("sample") == 0).select("user_id", "artist_id")
    baseline = evaluate_auc(held_out, baseline_negatives, lambda pairs: score_by_popularity(pairs, popularity))
    baseline_auc = float(baseline.first()["auc"])
    grid_negatives = negatives.filter(F.col("sample") > 0).select(
        (F.col("sample") - 1).alias("sample"), "user_id", "artist_id"
    )
    ranked = grid_search_als(
        train, held_out, catalog, grid=grid, seed=seed, blocks=blocks, negatives=grid_negatives, parallel_fits=parallel_fits
    )
    als_rows = ranked.select(F.lit("als").alias("model"), "rank", "reg_param", "alpha", "auc", "position")
    base_row = spark.createDataFrame(
        [("popularity", None, None, None, baseline_auc, None)],
        "model STRING, rank INT, reg_param DOUBLE, alpha DOUBLE, auc DOUBLE, position INT",
    )
    return base_row.unionByName(als_rows)


def publish_best_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    grid=GRID,
    blocks: int | None = None,
    tables: str | None = None,
    split: Callable[[DataFrame], DataFrame] = split_plays,
) -> DataFrame:
    """Search the grid on a split, by default a random one, fit the best point again on all
    canonical plays and publish its factor tables in the folder ``best_model``;
    ``recommend_from_stored_model`` reads them when given that folder.  Returns
    ``(rank, reg_param, alpha, auc, users, artists)``.  The old tables
    stay until the new model is complete."""
    canonical = inputs.canonical_plays(spark, data_dir, keep_position=True)
    tagged = stored_split(split(canonical))
    held_out = side(tagged, VALIDATION).select("user_id", "artist_id")
    ranked = grid_search_als(side(tagged, TRAIN), held_out, activity.artist_catalog(tagged).checkpoint(), grid=grid, seed=seed, blocks=blocks)
    best = ranked.filter("position = 1").select("rank", "reg_param", "alpha", "auc").first()
    root = f"{inputs.output_root(spark, data_dir, tables)}/best_model"
    model = fit(tagged, rank=best["rank"], reg_param=best["reg_param"], alpha=best["alpha"], seed=seed, blocks=blocks)
    with released(model) as fitted:
        users, artists = save_tables({f"{root}/user_factors": user_factors(fitted), f"{root}/artist_factors": item_factors(fitted)})
    return spark.createDataFrame(
        [(*best, users.count(), artists.count())],
        "rank INT, reg_param DOUBLE, alpha DOUBLE, auc DOUBLE, users BIGINT, artists BIGINT",
    )


def recommend_from_stored_model(spark: SparkSession, data_dir: str, k: int = 5, tables: str | None = None) -> DataFrame:
    """Every user's k best artists, named, from the factor tables that
    ``train_als`` published: ``(user_id, position, artist_id, score, name)``.
    A model is fitted only if none is stored.  An artist without a name keeps
    its row."""
    root = inputs.output_root(spark, data_dir, tables)
    if not all(table_exists(spark, f"{root}/{name}") for name in ("user_factors", "artist_factors")):
        train_als(spark, data_dir, tables=tables)
    top = top_k_all_users(spark.read.parquet(f"{root}/user_factors"), spark.read.parquet(f"{root}/artist_factors"), k)
    names = inputs.artist_names(spark, data_dir).select("artist_id", "name")
    return top.join(names, "artist_id", "left").select("user_id", "position", "artist_id", "score", "name")


def compare_with_baseline(train: DataFrame, held_out: DataFrame, catalog: DataFrame, seed: int = 42, blocks: int | None = None) -> DataFrame:
    """Whether ALS (rank 10, regularization 1.0, alpha 40) beats popularity.

    Both are trained on ``train`` (``user_id, artist_id, play_count``) and score the same
    ``held_out`` pairs and the same negatives.  Returns ``(user_id, auc_als, auc_popularity,
    difference, low, high)`` per user, and with a null ``user_id`` the means over all
    users and the 95% interval of the mean difference; no rows without users."""
    train, held_out = train.checkpoint(), held_out.select("user_id", "artist_id").checkpoint()
    negatives = sample_negatives(held_out, catalog, seed=seed)
    popularity = training_popularity(train)
    by_popularity = user_auc(*(score_by_popularity(pairs, popularity) for pairs in (held_out, negatives)))
    model = fit(train, rank=10, reg_param=1.0, alpha=40.0, seed=seed, blocks=blocks)
    with released(model) as fitted:
        factors = user_factors(fitted), item_factors(fitted)
        by_model = user_auc(*(score_by_factors(pairs, *factors) for pairs in (held_out, negatives))).checkpoint()
    return compare_auc(by_model, by_popularity, seed)


def similar_artists(
    spark: SparkSession,
    data_dir: str,
    artist_id: int | None = None,
    k: int = 10,
    seed: int = 42,
    blocks: int | None = None,
) -> DataFrame:
    """Artists most like one artist by cosine similarity of ALS factors
    (rank 10, regularization 1.0, alpha 40, all canonical plays), named:
    ``(position, artist_id, similarity, name)``.  Without ``artist_id`` the
    artist with the most play rows is used (ties by lowest id)."""
    canonical = inputs.canonical_plays(spark, data_dir)
    if artist_id is None:
        busiest = activity.artist_totals(canonical).orderBy(F.desc("play_rows"), F.asc("artist_id")).first()
        artist_id = busiest["artist_id"] if busiest is not None else 0
    model = fit(canonical, rank=10, reg_param=1.0, alpha=40.0, seed=seed, blocks=blocks)
    with released(model) as fitted:
        top = similar_items(item_factors(fitted), artist_id, k).checkpoint()
    names = inputs.artist_names(spark, data_dir).select("artist_id", "name")
    return top.join(names, "artist_id", "left").select("position", "artist_id", "similarity", "name")


def recommendation_coverage(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, blocks: int | None = None
) -> DataFrame:
    """Catalogue coverage of every training user's ALS top-k (rank 10,
    regularization 1.0, alpha 40): one row with users, distinct recommended
    artists, catalogue size, coverage and the share of slots taken by the
    top one and top ten artists.  Low coverage and high shares mean the
    model collapses onto popular artists."""
    canonical = inputs.canonical_plays(spark, data_dir)
    model = fit(canonical, rank=10, reg_param=1.0, alpha=40.0, seed=seed, blocks=blocks)
    with released(model) as fitted:
        recs = all_users_top_k(fitted, k).checkpoint()
    return coverage(recs, activity.artist_catalog(canonical)).checkpoint()


def precision_at_k(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    validation_fraction: float = 0.1,
    seed: int = 42,
    blocks: int | None = None,
) -> DataFrame:
    """Precision and recall at k of ALS (rank 10, regularization 1.0,
    alpha 40) and of the popularity baseline on the seeded random split:
    rows ``(model, k, users, precision, recall)``.  A user's ALS list is its
    k best artists (played ones included) from MLlib's blocked top-k over
    the held-out users; the baseline list is the k most popular training
    artists for everyone."""
    canonical = inputs.canonical_plays(spark, data_dir, keep_position=True)
    tagged = stored_split(split_plays(canonical, validation_fraction, seed))
    train = side(tagged, TRAIN)
    held_out = side(tagged, VALIDATION).select("user_id", "artist_id")
    popular = training_popularity(train).orderBy(F.desc("popularity"), F.asc("artist_id")).limit(k)
    baseline = popularity_hits_at_k(popular, held_out, k).select(F.lit("popularity").alias("model"), "*")
    model = fit(train, rank=10, reg_param=1.0, alpha=40.0, seed=seed, blocks=blocks)
    with released(model) as fitted:
        users = held_out.select("user_id").distinct()
        recs = fitted.recommendForUserSubset(users, k).select(
            "user_id", F.explode("recommendations.artist_id").alias("artist_id")
        )
        als = precision_recall_at_k(recs, held_out, k).select(F.lit("als").alias("model"), "*").checkpoint()
    return baseline.unionByName(als).select("model", F.lit(int(k)).alias("k"), "users", "precision", "recall")
