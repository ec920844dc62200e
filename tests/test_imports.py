"""Imports of raw exports, on made-up files with short lines, bad numbers and stray quotes."""

from tidewater.plans.imports import MUSIC_EXPORTS, import_flights, import_music
from tidewater.sources.files import FLIGHT_EXPORT, SONG_EXPORT


def _line(width, values, sep):
    return sep.join(str(values.get(place, f"x{place}")) for place in range(width))


def test_flight_lines_keep_their_rows(spark, tmp_path):
    flight = {**{place: "" for place in FLIGHT_EXPORT.values()}, 0: 2015, 2: 3, 3: 9, 8: '"AA"', 15: '"New ""York"", NY\\"', 42: "-4.5", 47: "0.00"}
    lines = [_line(52, {}, ","), _line(52, flight, ","), _line(52, flight, ","), _line(52, {**flight, 3: '"ninth"', 42: "late"}, ","), '2016,1,2,3']
    (tmp_path / "flights.csv").write_text("\n".join(lines) + "\n")
    got = import_flights(spark, str(tmp_path / "flights.csv"))
    assert got.columns == list(FLIGHT_EXPORT)
    rows = sorted(((r.year, r.month, r.day, r.carrier, r.origin_city, r.dest, r.arr_delay, r.cancelled) for r in got.collect()), key=repr)
    whole = (2015, 3, 9, "AA", 'New "York", NY\\', None, -4.5, 0)
    assert rows == sorted([whole, whole, (2015, 3, None, "AA", 'New "York", NY\\', None, None, 0), (2016, 2, 3, None, None, None, None, None)], key=repr)


def test_music_exports_lose_no_row_to_quotes(spark, tmp_path):
    titles = ['"Heroes', 'say "hi"', 'end"', "back\\slash", " edge ", '"', ""]
    songs = [_line(26, {0: f"T{i}", 1: '"', 5: 200.5, 8: 7, 24: title, 25: "NA"}, ";") for i, title in enumerate(titles)]
    files = {"songs": [_line(26, {}, ";"), *songs, "T9;short"], "downloads": ["artist;title;price;downloads;confidence", 'A "B";"C;1.5;7;good', "D;E;;x;"],
             "jams": ["jam_id\ttrack_id", 'J1\t"T1', "J2\t"], "plays": ["user_id\tsong_id\tplays", '"u\ts"\t3', "v\ts\tmany"]}
    assert files.keys() == MUSIC_EXPORTS.keys()
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    got = import_music(spark, str(tmp_path))
    assert got["songs"].columns == list(SONG_EXPORT)
    assert sorted((r.track_id, r.duration, r.title, r.song_hotness) for r in got["songs"].collect()) == [
        *[(f"T{i}", 200.5, title or None, None) for i, title in enumerate(titles)], ("T9", None, None, None)]
    assert sorted(map(tuple, got["downloads"].collect())) == [('A "B"', '"C', 1.5, 7, "good"), ("D", "E", None, None, None)]
    assert sorted(map(tuple, got["jams"].collect())) == [("J1", '"T1'), ("J2", None)]
    assert sorted(map(tuple, got["plays"].collect())) == [('"u', 's"', 3), ("v", "s", None)]
