"""Column names and table schemas of the landed rating data."""

RATINGS_COLUMNS = ["user_id", "movie_id", "rating", "rated_epoch", "received_at"]
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating float, rated_epoch bigint, received_at timestamp"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
LINKS_SCHEMA = "movie_id bigint, imdb_id string, tmdb_id bigint"
TAGS_SCHEMA = "user_id bigint, movie_id bigint, tag string, tag_epoch bigint"
EXPORT_LINES_SCHEMA = "source_file string, line_no bigint, line string"

# The ten valid star values: 0.5 to 5.0 in half steps.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
