"""The public release read back, and forecasts against plain Python."""

import csv
import datetime as dt
import glob
import io
import random
from tastegraph.sources.release import publish_release
from tests.conftest import ratings_frame

# Made-up tags and titles that a careless CSV writer would change.
TEXTS = ["", " ", '"', '""', "a,b", ' "quoted" ', "two\nlines", "carriage\rreturn", "both\r\nends", "back\\slash", '\\"', "null", "é é 😀", "#x", "'"]


def test_release_keeps_text_and_hides_users(spark, scratch):
    ratings = [(u, m, 4.0) for u in (9_000_000_001, 9_000_000_002, 9_000_000_003) for m in range(20)]
    ratings += [(9_000_000_001, 0, 1.0, 1_500_000_000), (5, 1, 3.0), (9_000_000_004, 99, 3.0)]  # replaced, too few, not in the catalogue
    ratings += [(9_000_000_005, m, 3.7 if m == 3 else 3.0) for m in range(20)]  # one rating is off the scale
    tags = [(9_000_000_002, 30 + i, t, 7) for i, t in enumerate(TEXTS)] * 2 + [(9_000_000_001, 50, None, 7), (9_000_000_001, 51, "x", None), (5, 52, "x", 7)]
    movies = [(m, TEXTS[m % len(TEXTS)], None if m % 4 == 0 else TEXTS[-m % len(TEXTS)]) for m in range(60)]
    links = [(m, f"{m:07}", None if m % 2 else m) for m in range(60)]
    path = f"{scratch}/release"
    got = publish_release(
        ratings_frame(spark, ratings), spark.createDataFrame(tags, "user_id long, movie_id long, tag string, tag_epoch long"),
        spark.createDataFrame(movies, "movie_id long, title string, genres string"),
        spark.createDataFrame(links, "movie_id long, imdb_id string, tmdb_id long"), path).collect()
    rows = {f: [r for r in got if r.file == f] for f in ("ratings", "tags", "movies", "links")}
    assert sorted((r.user_id, r.movie_id, r.rating, r.timestamp) for r in rows["ratings"]) == [
        (u, m, 4.0, 1_600_000_000) for u in (1, 2, 3) for m in range(20)]
    assert sorted((r.movie_id, r.tag, r.timestamp) for r in rows["tags"]) == [(30 + i, t, 7) for i, t in enumerate(TEXTS)]
    assert len({r.user_id for r in rows["tags"]}) == 1
    kept = [*range(20), *range(30, 30 + len(TEXTS))]
    assert sorted((r.movie_id, r.title, r.genres or "", r.genres is None) for r in rows["movies"]) == [
        (m, t, g or "", g is None) for m, t, g in movies if m in kept]
    assert sorted((r.movie_id, r.imdb_id, r.tmdb_id or 0) for r in rows["links"]) == [(m, i, t or 0) for m, i, t in links if m in kept]
    # Joined in order of name, the parts are one file with one header, in order.
    whole = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{path}/tags.csv/part-*")))
    header, *lines = csv.reader(io.StringIO(whole, newline=""))
    assert header == ["userId", "movieId", "tag", "timestamp"] and [x[2] for x in lines] == TEXTS
    whole = "".join(open(p).read() for p in sorted(glob.glob(f"{path}/ratings.csv/part-*")))
    assert "9000000" not in whole and whole.startswith("userId,movieId,rating,timestamp\n")
    keys = [tuple(map(int, x.split(",")[:2])) for x in whole.splitlines()[1:]]
    assert keys == sorted(keys) and len(keys) == 60


def _history(seed=3, n=400):
    """Ratings of a few users and movies, some received long after they were made, in any order."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rated = 1_500_000_000 + rnd.randrange(60) * 500_000
        received = rated + rnd.choice([0, 1, 500_000, 5_000_000])
        rows.append((rnd.choice([1, 1, 1, 2, 3, 4]), rnd.randrange(8), rnd.randint(1, 10) / 2, rated, dt.datetime.fromtimestamp(received, dt.timezone.utc)))
    return rows + rows[:5]
