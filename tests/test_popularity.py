def test_bucketed_ranks_equal_a_sort(spark):
    from tastegraph.operators.ranking import ranks_by_count
    rows = [(m, (m * 7) % 5) for m in range(1, 200)]
    df = spark.createDataFrame(rows, "movie_id bigint, n_ratings bigint")
    got = {r.movie_id: r.rank for r in ranks_by_count(df, "n_ratings", "movie_id", shift=3).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {m: i + 1 for i, (m, _) in enumerate(order)}
