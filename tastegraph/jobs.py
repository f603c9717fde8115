"""Ready-to-run jobs over one data folder of landed tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``ratings.parquet``, ``movies.parquet``, ``links.parquet``,
``tags.parquet``, ``export_lines.parquet`` and ``histories.parquet``, and
returns a DataFrame.
Defaults follow the documented workload: splits keep users with at least
500 rows, similarity keeps users with at least 2500, lists are 100 long.
Jobs that write (splits, reports) put their output in a new folder under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators import catalog, metrics, popularity, ratings as rops, splits
from tastegraph.session import work_dir
from tastegraph.sources import splits_io
from tastegraph.sources.tables import read_ratings, read_table

SPLIT_MIN_RATINGS = 500
SIMILARITY_MIN_RATINGS = 2500
TOP_N = 100


# ---- ratings table -------------------------------------------------------

def ratings_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ratings in the working schema."""
    return rops.normalize_ratings(read_ratings(spark, data_dir))


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the ratings table."""
    return rops.ratings_profile(read_ratings(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least 500 rows."""
    return rops.active_users(read_ratings(spark, data_dir), SPLIT_MIN_RATINGS)


def active_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of users with at least 500 rows."""
    return rops.active_ratings(read_ratings(spark, data_dir), SPLIT_MIN_RATINGS)


def activity_threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and rows kept at each candidate activity threshold."""
    return rops.activity_threshold_coverage(read_ratings(spark, data_dir))


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's sorted set of rated movies."""
    return rops.user_item_sets(read_ratings(spark, data_dir), 1)


def ratings_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, movie), written as a key-sorted table and read back."""
    from tastegraph.sources.keyed import write_keyed
    path = work_dir(spark, "ratings-current")
    return write_keyed(rops.latest_per_key(read_ratings(spark, data_dir)), path, ["user_id", "movie_id"], mode="overwrite")


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its validation reason; clean and quarantined rows written apart."""
    from tastegraph.sources.quality import write_quarantine
    labelled = rops.quarantine_reason(read_ratings(spark, data_dir))
    return write_quarantine(spark, labelled, work_dir(spark, "ratings-quarantine"), mode="overwrite")


def ratings_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that occur more than once, with copy counts."""
    return rops.duplicate_rows(read_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and users per rating value."""
    return rops.rating_histogram(read_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie rating statistics."""
    return rops.movie_rating_stats(read_ratings(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity profile."""
    return rops.user_rating_stats(read_ratings(spark, data_dir))


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC month of rating time."""
    return rops.ratings_by_month(read_ratings(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per band of arrival delay."""
    return rops.arrival_lag_profile(read_ratings(spark, data_dir))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken references between ratings, tags, movies and links."""
    return catalog.referential_integrity(
        read_ratings(spark, data_dir), read_table(spark, data_dir, "tags"),
        read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "links"),
    )


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings volume and mean rating per genre."""
    return catalog.genre_popularity(read_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings volume and mean rating per genre per year of rating time."""
    return catalog.genre_trends(read_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


def movie_year_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean titles and release years of the catalogue."""
    return catalog.movie_year_parse(read_table(spark, data_dir, "movies"))


def tag_normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag use counted after text folding."""
    return catalog.tag_normalized_counts(read_table(spark, data_dir, "tags"))


def top_items_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-rated movies with titles."""
    return catalog.top_items_with_titles(read_ratings(spark, data_dir), read_table(spark, data_dir, "movies"), TOP_N)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per movie over all ratings."""
    return popularity.item_popularity(read_ratings(spark, data_dir))


def approx_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 movies with estimated counts."""
    from tastegraph.operators.sketches import approx_top_items
    return approx_top_items(read_ratings(spark, data_dir), TOP_N)


# ---- splits --------------------------------------------------------------

def _split(spark: SparkSession, data_dir: str, order: str, keep_inactive: bool = False,
           min_ratings: int = SPLIT_MIN_RATINGS) -> DataFrame:
    return splits.split_ratings(read_ratings(spark, data_dir), order=order, seed=42,
                                min_ratings=min_ratings, keep_inactive=keep_inactive)


def written_split(spark: SparkSession, data_dir: str, order: str = "random", keep_inactive: bool = False,
                  *, show: bool = True, files: int | None = None, min_ratings: int = SPLIT_MIN_RATINGS) -> str:
    """Compute a split, write the three datasets, print their summary; return their folder."""
    labelled = _split(spark, data_dir, order, keep_inactive, min_ratings)
    path = splits_io.write_splits(labelled, work_dir(spark, f"split-{order}"), files=files, mode="overwrite")
    if show:
        splits.split_summary(splits_io.read_splits(spark, path)).orderBy("split").show()
    return path


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random per-user split, written and read back."""
    return splits_io.read_splits(spark, written_split(spark, data_dir, "random"))


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest-first per-user split, written and read back."""
    return splits_io.read_splits(spark, written_split(spark, data_dir, "temporal"))


def split_keep_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random split that sends every row of low-activity users to test."""
    return splits_io.read_splits(spark, written_split(spark, data_dir, "random", keep_inactive=True, show=False))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and users per split of the random split."""
    return splits.split_summary(_split(spark, data_dir, "random"))


def approx_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate users per split of the random split."""
    return splits.approx_split_summary(_split(spark, data_dir, "random"))


def split_write_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal split written as three datasets (train as 200 files) and read back, labelled by dataset."""
    return splits_io.read_splits(spark, written_split(spark, data_dir, "temporal", show=False, files=200))


def split_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the written temporal split against the ratings it came from."""
    path = written_split(spark, data_dir, "temporal", show=False)
    return splits.split_integrity(read_ratings(spark, data_dir), splits_io.read_splits(spark, path),
                                  min_ratings=SPLIT_MIN_RATINGS)


# ---- popularity ----------------------------------------------------------

def _temporal_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    path = written_split(spark, data_dir, "temporal", show=False)
    return tuple(splits_io.read_split(spark, path, label) for label in splits.LABELS)


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-rated train movies of the temporal split."""
    train, _, _ = _temporal_parts(spark, data_dir)
    return popularity.top_items(train, TOP_N)


def popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared top-100 list for every test user of the temporal split."""
    train, _, test = _temporal_parts(spark, data_dir)
    return popularity.popularity_recommendations(train, test, TOP_N)


def popularity_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 lists without movies each user rated in train."""
    train, _, test = _temporal_parts(spark, data_dir)
    return popularity.popularity_unseen(train, test, TOP_N)


def ranking_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user metrics of the popularity list on the temporal test split."""
    train, _, test = _temporal_parts(spark, data_dir)
    top = popularity.top_items(train, TOP_N)
    return metrics.shared_list_metrics(top, test)


def rmse_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the train mean on the temporal split."""
    train, _, test = _temporal_parts(spark, data_dir)
    return metrics.mean_rating_rmse(train, test)


def popularity_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity baseline on the random split, scored on val and test."""
    from tastegraph.plans.evaluation import evaluate_popularity
    return evaluate_popularity(spark, written_split(spark, data_dir, "random"), TOP_N)


def popularity_eval_temporal(spark: SparkSession, data_dir: str, min_ratings: int = SPLIT_MIN_RATINGS) -> DataFrame:
    """Popularity baseline on the temporal split, scored on val and test."""
    from tastegraph.plans.evaluation import evaluate_popularity
    return evaluate_popularity(spark, written_split(spark, data_dir, "temporal", min_ratings=min_ratings), TOP_N)


# ---- similar users -------------------------------------------------------

def _similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    from tastegraph.operators.similarity import user_movies
    return user_movies(read_ratings(spark, data_dir), SIMILARITY_MIN_RATINGS)


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary movie vectors of users with at least 2500 rows."""
    from tastegraph.operators.similarity import user_vectors as vectors
    return vectors(read_ratings(spark, data_dir), SIMILARITY_MIN_RATINGS)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-table MinHash signatures of active users."""
    from tastegraph.operators.similarity import minhash_signatures as signatures
    return signatures(_similar_movies(spark, data_dir), 5, 42)


def lsh_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash candidate pairs of active users, scored exactly."""
    from tastegraph.operators.similarity import lsh_similar_pairs as pairs
    return pairs(read_ratings(spark, data_dir), SIMILARITY_MIN_RATINGS, 5, 42)


def similar_pairs_report(spark: SparkSession, data_dir: str, path: str | None = None) -> tuple[str, DataFrame]:
    """Top 100 MinHash pairs written as a CSV report; returns its folder and the pairs read back."""
    from tastegraph.operators.similarity import lsh_top_pairs
    from tastegraph.sources.reports import read_pairs_report, write_pairs_report
    top = lsh_top_pairs(_similar_movies(spark, data_dir), TOP_N, 5, 42)
    path = write_pairs_report(top, path or work_dir(spark, "similar-pairs"), mode="overwrite")
    return path, read_pairs_report(spark, path)


def top_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most similar MinHash pairs, written as a CSV report and read back."""
    return similar_pairs_report(spark, data_dir)[1]


def top_similar_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 100 most similar pairs of active users."""
    from tastegraph.operators.similarity import exact_top_pairs
    return exact_top_pairs(_similar_movies(spark, data_dir), TOP_N)


def user_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other users for each active user."""
    from tastegraph.operators.similarity import nearest_neighbors
    return nearest_neighbors(_similar_movies(spark, data_dir), 10)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the ten that the same people rate most alike."""
    from tastegraph.operators.movie_similarity import similar_movies as similar
    return similar(read_ratings(spark, data_dir), read_table(spark, data_dir, "movies"), 10, 20)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of members who reach each other over links of similarity 0.5 or more."""
    from tastegraph.operators.segments import user_segments as segments
    from tastegraph.operators.similarity import user_movies
    return segments(user_movies(read_table(spark, data_dir, "histories"), SIMILARITY_MIN_RATINGS), 0.5)


def twin_recommender_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists of what the ten most similar members rated, written as a table and scored on held-out ratings."""
    from tastegraph.operators.twins import twin_recommendations
    from tastegraph.plans.recommendations import list_scores
    from tastegraph.sources.keyed import write_keyed
    labelled = splits.split_ratings(read_table(spark, data_dir, "histories"), order="temporal", min_ratings=SPLIT_MIN_RATINGS)
    path = work_dir(spark, "history-split")
    splits_io.write_splits(labelled, path)
    labelled = splits_io.read_splits(spark, path)
    lists = write_keyed(twin_recommendations(labelled.filter("split = 'train'"), TOP_N), work_dir(spark, "twin-recommendations"), ["user_id", "rank"])
    return list_scores(lists, labelled, TOP_N)


def recommendation_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fresh lists for every user, published at ``path`` in place of the earlier ones."""
    from tastegraph.plans.recommendations import fresh_recommendations
    from tastegraph.sources.published import publish
    columns = ["user_id", "movie_id", "rating"]
    rows = read_ratings(spark, data_dir).select(*columns).unionByName(read_table(spark, data_dir, "histories").select(*columns))
    return publish(fresh_recommendations(rows, TOP_N, SPLIT_MIN_RATINGS), path or work_dir(spark, "recommendations"))


def newcomer_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors and lists for users too quiet for the rating model, next to the model's movie vectors."""
    from tastegraph.operators import als
    from tastegraph.operators.ratings import active_ratings, active_users
    columns = ["user_id", "movie_id", "rating"]
    rows = read_ratings(spark, data_dir).select(*columns).unionByName(read_table(spark, data_dir, "histories").select(*columns))
    fitted = als.fit_als(active_ratings(rows, SPLIT_MIN_RATINGS), rank=100, reg_param=0.05, max_iter=20, seed=42)
    quiet = rows.join(active_users(rows, SPLIT_MIN_RATINGS).select("user_id"), on="user_id", how="left_anti")
    movies = als.factors(fitted).filter("side = 'movie'").withColumn("recommended", F.lit(None).cast("array<bigint>"))
    return movies.unionByName(als.recommend_newcomers(fitted, quiet, TOP_N).select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "features", "recommended"))


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with one id per film, written as a table beside that of the moved ids."""
    from tastegraph.operators.films import duplicate_films, merge_films
    from tastegraph.sources.keyed import write_keyed
    ratings, path = read_ratings(spark, data_dir), work_dir(spark, "merged-films")
    moved = write_keyed(duplicate_films(ratings, read_table(spark, data_dir, "movies")), f"{path}/moved", ["former_id"])
    return write_keyed(merge_films(ratings, moved), f"{path}/ratings", ["user_id", "movie_id"])


def lsh_band_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and candidates of the MinHash search for each layout of bands, at a target similarity of 0.5."""
    from tastegraph.operators.similarity import band_recall, user_movies
    from tastegraph.session import stored
    return band_recall(stored(user_movies(read_table(spark, data_dir, "histories"), SIMILARITY_MIN_RATINGS)), 0.5)


def lsh_recall_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the MinHash search per Jaccard band."""
    from tastegraph.operators.similarity import lsh_recall
    return lsh_recall(_similar_movies(spark, data_dir), 5, 42)


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both users' ratings of shared movies for the exact top pairs."""
    from tastegraph.operators.correlation import co_ratings as co
    return co(top_similar_users_exact(spark, data_dir), read_ratings(spark, data_dir))


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each exact top pair."""
    from tastegraph.operators.correlation import correlate_pairs
    return correlate_pairs(top_similar_users_exact(spark, data_dir), read_ratings(spark, data_dir))


def random_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 seeded random pairs of users."""
    from tastegraph.operators.correlation import random_user_pairs as draw
    return draw(read_ratings(spark, data_dir).select("user_id"), TOP_N, 42)


def cohort_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Pearson of the top MinHash pairs against 100 random pairs, written as a CSV report."""
    from tastegraph.operators.correlation import cohort_correlation as cohorts, random_user_pairs as draw
    from tastegraph.sources.reports import read_pairs_report, write_cohort_report
    ratings = read_ratings(spark, data_dir)
    report_path, _ = similar_pairs_report(spark, data_dir)
    top = read_pairs_report(spark, report_path).select(F.lit("top_100_pairs").alias("pair_type"), "user_1", "user_2")
    rand = draw(ratings.select("user_id"), TOP_N, 42).select(
        F.lit("random_100_pairs").alias("pair_type"), "user_1", "user_2")
    summary = cohorts(top.unionByName(rand), ratings, ["top_100_pairs", "random_100_pairs"])
    return write_cohort_report(spark, summary, work_dir(spark, "cohort-correlation"), mode="overwrite")


def csv_result_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top pairs written as a CSV report and read back with inferred types."""
    from tastegraph.sources.reports import read_pairs_report_inferred, write_pairs_report
    path = write_pairs_report(top_similar_users_exact(spark, data_dir), work_dir(spark, "pairs-roundtrip"),
                              mode="overwrite")
    return read_pairs_report_inferred(spark, path)


# ---- ALS -----------------------------------------------------------------

def _random_parts(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame, DataFrame, DataFrame]:
    path = written_split(spark, data_dir, "random", show=False)
    return (path, *(splits_io.read_split(spark, path, label) for label in splits.LABELS))


def _published_model(spark: SparkSession, data_dir: str):
    """The rank-100 model on the random split."""
    from tastegraph.operators import als
    path, train, _, test = _random_parts(spark, data_dir)
    return als.fit_als(train, rank=100, reg_param=0.05, max_iter=20, seed=42), train, test


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of every grid point on the random split, the winner flagged."""
    from tastegraph.operators import als
    from tastegraph.plans.evaluation import ALS_ITERS, ALS_RANKS, ALS_REGS
    _, train, val, _ = _random_parts(spark, data_dir)
    results, _ = als.grid_search(train, val, ALS_RANKS, ALS_REGS, ALS_ITERS, 42)
    return als.grid_table(spark, results)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie factors at rank 100, regularisation 0.05."""
    from tastegraph.operators import als
    fitted, _, _ = _published_model(spark, data_dir)
    return als.factors(fitted)


def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the rank-100 model; unseen users and movies dropped."""
    from tastegraph.operators import als
    fitted, _, test = _published_model(spark, data_dir)
    return fitted.predict(als.model_rows(test)).select("user_id", "movie_id", "rating", "prediction")


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 movies per train user by predicted score, written as a table and read back."""
    from tastegraph.operators import als
    from tastegraph.sources.keyed import write_keyed
    fitted, _, _ = _published_model(spark, data_dir)
    return write_keyed(als.recommend(fitted, TOP_N), work_dir(spark, "als-recommendations"), ["user_id", "rank"],
                       mode="overwrite")


def als_unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 unseen movies per train user by predicted score."""
    from tastegraph.operators import als
    fitted, train, _ = _published_model(spark, data_dir)
    return als.recommend_unseen(fitted, train, TOP_N)


def als_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal test rows a model trained on the temporal train split can score."""
    from tastegraph.operators import als
    train, _, test = _temporal_parts(spark, data_dir)
    return als.scoreable_rows(train, test)


def als_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned ALS on the random split: chosen point, test RMSE and ranking metrics at 100."""
    from tastegraph.plans.evaluation import als_scores
    return als_scores(spark, written_split(spark, data_dir, "random", show=False), top_n=TOP_N)


def als_eval_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned ALS on the temporal split."""
    from tastegraph.plans.evaluation import als_scores
    return als_scores(spark, written_split(spark, data_dir, "temporal", show=False), top_n=TOP_N)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity against tuned ALS on the random split's test rows."""
    from tastegraph.plans.evaluation import compare_models
    return compare_models(spark, written_split(spark, data_dir, "random", show=False), top_n=TOP_N)


# ---- export lines, catalogue and incremental merge ------------------------

def export_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating export line validated; good lines typed, bad lines quarantined with their text."""
    from tastegraph.sources.export_lines import files_named, parse_rating_lines
    from tastegraph.sources.quality import write_quarantine
    lines = files_named(read_table(spark, data_dir, "export_lines"), "ratings_")
    checked = parse_rating_lines(lines)
    written = write_quarantine(spark, checked, work_dir(spark, "export-quarantine"), mode="overwrite")
    return written.select("source_file", "line_no", "reason", "user_id", "movie_id", "rating", "rated_epoch")


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue export updates merged into the stored movie table by movie id."""
    from tastegraph.sources.catalog import upsert_catalog
    from tastegraph.sources.export_lines import files_named, parse_catalog_lines
    updates = parse_catalog_lines(files_named(read_table(spark, data_dir, "export_lines"), "movies_"))
    return upsert_catalog(spark, read_table(spark, data_dir, "movies"), updates, work_dir(spark, "catalog"),
                          mode="overwrite")


def ratings_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrival batches upserted into the current-ratings table, stopped once and resumed."""
    from tastegraph.streaming.merge import merge_daily
    ratings = read_ratings(spark, data_dir)
    state = work_dir(spark, "ratings-merge")
    merge_daily(spark, ratings, state, days_per_commit=2048, max_commits=2, compact_every=3)
    return merge_daily(spark, ratings, state, days_per_commit=2048, compact_every=3)


# ---- history replayed, and data for others ---------------------------------

def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well top-100 lists would have served each past month, from all, 365 or 90 days of ratings."""
    from tastegraph.operators.backtest import popularity_backtest as backtest
    return backtest(read_ratings(spark, data_dir), TOP_N)


def rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the newest tenth of the ratings; prints their root mean squared error."""
    from tastegraph.operators.forecast import rating_forecast as forecast
    predicted = forecast(read_ratings(spark, data_dir))
    metrics.rmse(predicted).show()
    return predicted


def public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymised CSV files of everyone with at least 20 rated movies; returns all their records."""
    from tastegraph.sources.release import publish_release
    return publish_release(read_ratings(spark, data_dir), *(read_table(spark, data_dir, t) for t in ("tags", "movies", "links")),
                           work_dir(spark, "release"))


def content_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every catalogue movie, the ten most alike in genres and tags, so that new titles have a list too."""
    from tastegraph.operators.content_similarity import content_similar_movies as alike
    return alike(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "tags"))
