"""Readers and writers: corpus files, delimited exports and stage tables."""

from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal
from tidewater.sources.files import FLIGHT_EXPORT, SONG_EXPORT, read_corpus, read_delimited_table, write_delimited
from tidewater.sources.tables import read_table


def test_corpus_files_line_numbers(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "a.txt").write_text("first line\n\nthird, with comma\n")
    long_lines = [f"line {i} " + "word " * (i % 7) for i in range(5000)]
    (folder / "b.txt").write_text("\n".join(long_lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_corpus(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [("a.txt", 1, "first line"), ("a.txt", 2, ""), ("a.txt", 3, "third, with comma")]
    want += [("b.txt", i + 1, t) for i, t in enumerate(long_lines)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_delimited_round_trip(spark, sf001, tmp_path):
    for name, sep in [("songs", ";"), ("downloads", ";"), ("plays", "\t"), ("route_requests", ",")]:
        table = read_table(spark, sf001, name)
        path = str(tmp_path / name)
        write_delimited(table, path, sep=sep)
        back = read_delimited_table(spark, path, name, sep=sep)
        if name == "songs":
            from tidewater.functions.columns import finite_or_null
            doubles = [f.name for f in table.schema.fields if f.dataType.simpleString() == "double"]
            table = table.select(*[finite_or_null(c).alias(c) if c in doubles else F.col(c) for c in table.columns])
        assert_rows_equal(back.collect(), table.collect())


def test_malformed_values_become_null(spark, tmp_path):
    path = tmp_path / "plays.tsv"
    # made-up rows: a header repeated inside the file and a bad count
    path.write_text("user_id\tsong_id\tplays\nU1\tS1\t5.00\nuser_id\tsong_id\tplays\nU2\tS2\tmany\n")
    got = sorted(map(tuple, read_delimited_table(spark, str(path), "plays", sep="\t").collect()), key=repr)
    assert got == [("U1", "S1", 5), ("U2", "S2", None)]


def test_raw_exports_are_read_by_position(spark, tmp_path):
    # made-up lines in the layout of the raw exports
    def line(width, values, sep):
        return sep.join(values.get(place, f"x{place}") for place in range(width))

    flight = {0: "2015", 2: "3", 3: "9", 8: '"AA"', 14: '"JFK"', 15: '"New York, NY"', 23: '"LAX"', 29: '"0905"', 42: "-4.00", 47: "0.00", 51: ""}
    (tmp_path / "flights.csv").write_text("\n".join([line(56, {}, ","), line(56, flight, ",")]) + "\n")
    got = read_delimited_table(spark, str(tmp_path / "flights.csv"), "flights", ",", places=FLIGHT_EXPORT, line_breaks=False).collect()
    assert [(r.year, r.month, r.day, r.carrier, r.origin, r.origin_city, r.dest, r.crs_dep, r.arr_delay, r.cancelled, r.actual_elapsed, r.tail_num)
            for r in got] == [(2015, 3, 9, "AA", "JFK", "New York, NY", "LAX", 905, -4.0, 0, None, None)]

    titles = ['"Heroes', "plain", 'say "hi"', 'end"']
    songs = [line(28, {0: f"T{i}", 5: "200.5", 8: "7", 24: title, 25: "NA"}, ";") for i, title in enumerate(titles)]
    (tmp_path / "songs.csv").write_text("\n".join([line(28, {}, ";"), *songs]) + "\n")
    got = read_delimited_table(spark, str(tmp_path / "songs.csv"), "songs", places=SONG_EXPORT, quoted=False).orderBy("track_id").collect()
    assert [(r.track_id, r.duration, r.key, r.title, r.song_hotness) for r in got] == [(f"T{i}", 200.5, 7, t, None) for i, t in enumerate(titles)]
