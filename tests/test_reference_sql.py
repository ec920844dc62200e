"""Each job against its reference SQL in DuckDB, on generated and odd tables."""

import pytest

from tests.conftest import assert_rows_equal, duck
from tidewater import streaming
from tidewater.plans import catalog, clustering, downloads, flights, routing, text

CASES = [
    (catalog.catalogue_counts, catalog.CATALOGUE_COUNTS_SQL),
    (catalog.loudest_songs, catalog.LOUDEST_SONGS_SQL),
    (catalog.longest_songs, catalog.LONGEST_SONGS_SQL),
    (catalog.fastest_songs, catalog.FASTEST_SONGS_SQL),
    (catalog.hottest_songs, catalog.HOTTEST_SONGS_SQL),
    (catalog.artist_profiles, catalog.ARTIST_PROFILES_SQL),
    (catalog.most_familiar_artists, catalog.MOST_FAMILIAR_ARTISTS_SQL),
    (catalog.hottest_artists, catalog.HOTTEST_ARTISTS_SQL),
    (catalog.popular_keys, catalog.POPULAR_KEYS_SQL),
    (catalog.prolific_artists_with_ties, catalog.PROLIFIC_ARTISTS_WITH_TIES_SQL),
    (catalog.prolific_artists, catalog.PROLIFIC_ARTISTS_SQL),
    (catalog.artist_directory, catalog.ARTIST_DIRECTORY_SQL),
    (catalog.common_title_words, catalog.COMMON_TITLE_WORDS_SQL),
    (catalog.genre_hotness_by_song, catalog.GENRE_HOTNESS_BY_SONG_SQL),
    (catalog.hottest_genres, catalog.HOTTEST_GENRES_SQL),
    (flights.clean_flights, flights.CLEAN_FLIGHTS_SQL),
    (flights.flight_quality_report, flights.FLIGHT_QUALITY_REPORT_SQL),
    (flights.latest_flight_versions, flights.LATEST_FLIGHT_VERSIONS_SQL),
    (flights.flight_activity, flights.FLIGHT_ACTIVITY_SQL),
    (flights.busiest_carriers, flights.BUSIEST_CARRIERS_SQL),
    (flights.busiest_airports, flights.BUSIEST_AIRPORTS_SQL),
    (flights.airline_monthly_delay, flights.AIRLINE_MONTHLY_DELAY_SQL),
    (flights.airport_monthly_delay, flights.AIRPORT_MONTHLY_DELAY_SQL),
    (flights.monthly_delay_report, flights.MONTHLY_DELAY_REPORT_SQL),
    (flights.delay_distribution, flights.DELAY_DISTRIBUTION_SQL),
    (flights.frequent_partners, flights.FREQUENT_PARTNERS_SQL),
    (text.corpus_line_count, text.CORPUS_LINE_COUNT_SQL),
    (text.tokenize_corpus, text.TOKENIZE_CORPUS_SQL),
    (text.letter_counts, text.LETTER_COUNTS_SQL),
    (text.letter_scores, text.LETTER_SCORES_SQL),
    (text.word_neighborhood_mean, text.WORD_NEIGHBORHOOD_MEAN_SQL),
    (text.word_neighborhood_median, text.WORD_NEIGHBORHOOD_MEDIAN_SQL),
    (text.corpus_neighborhood_mean, text.CORPUS_NEIGHBORHOOD_MEAN_SQL),
    (clustering.clean_songs, clustering.CLEAN_SONGS_SQL),
    (clustering.similar_artist_counts, clustering.SIMILAR_ARTIST_COUNTS_SQL),
    (clustering.artist_familiarity_totals, clustering.ARTIST_FAMILIARITY_TOTALS_SQL),
    (clustering.artist_popularity, clustering.ARTIST_POPULARITY_SQL),
    (clustering.trendsetters, clustering.TRENDSETTERS_SQL),
    (clustering.artist_commonality, clustering.ARTIST_COMMONALITY_SQL),
    (clustering.adjacent_gaps, clustering.ADJACENT_GAPS_SQL),
    (clustering.agglomerative_loudness, clustering.AGGLOMERATIVE_LOUDNESS_SQL),
    (clustering.agglomerative_tempo, clustering.AGGLOMERATIVE_TEMPO_SQL),
    (downloads.clean_downloads, downloads.CLEAN_DOWNLOADS_SQL),
    (downloads.artist_feature_means, downloads.ARTIST_FEATURE_MEANS_SQL),
    (downloads.impute_song_features, downloads.IMPUTE_SONG_FEATURES_SQL),
    (downloads.jam_counts, downloads.JAM_COUNTS_SQL),
    (downloads.play_counts, downloads.PLAY_COUNTS_SQL),
    (routing.leg_delay_profile, routing.LEG_DELAY_PROFILE_SQL),
    (routing.two_hop_connections, routing.TWO_HOP_CONNECTIONS_SQL),
    (routing.recommend_itineraries, routing.RECOMMEND_ITINERARIES_SQL),
    (routing.backtest_itineraries, routing.BACKTEST_ITINERARIES_SQL),
    (routing.backtest_summary, routing.BACKTEST_SUMMARY_SQL),
    (flights.carrier_delay_trend, flights.CARRIER_DELAY_TREND_SQL),
    (flights.carrier_on_time_share, flights.CARRIER_ON_TIME_SHARE_SQL),
    (flights.airport_delay_trend, flights.AIRPORT_DELAY_TREND_SQL),
    (clustering.genre_neighbours, clustering.GENRE_NEIGHBOURS_SQL),
    (flights.delay_factors, flights.DELAY_FACTORS_SQL),
    (catalog.tracks_by_distinct_song, catalog.TRACKS_BY_DISTINCT_SONG_SQL),
    (routing.safest_connections, routing.SAFEST_CONNECTIONS_SQL),
    (downloads.suggest_sales_matches, downloads.SUGGEST_SALES_MATCHES_SQL),
    (streaming.late_jam_report, streaming.LATE_JAM_REPORT_SQL),
    (clustering.trendsetter_communities, clustering.TRENDSETTER_COMMUNITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    got = job(spark, tables_dir).collect()
    want = duck(tables_dir).execute(sql).fetchall()
    assert_rows_equal(got, want)


def test_genre_hotness_matches_sql_closely(spark, sf001):
    got = {r["term"]: (r["mean_hotness"], r["pairs"]) for r in catalog.genre_hotness(spark, sf001).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(sf001).execute(catalog.GENRE_HOTNESS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for term, (mean, pairs) in want.items():
        assert got[term][1] == pairs
        assert abs(got[term][0] - mean) < 1e-9
