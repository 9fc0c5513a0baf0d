"""Delimited loads with a declared schema, detected-type loads and the
weather table's publish round trip."""

from __future__ import annotations

import pytest

from placerank.plans import climate
from placerank.sources.cities import load_cities
from placerank.sources.delimited import LoadRejected, read_inferred_csv, write_csv
from placerank.sources.tables import SCHEMAS, read_table
from tests.oracle import as_multiset

HEADER = "city_id,city,lat,lon,station,formatted_name\n"
# City rows made up for the test; the quoted name holds a comma, an escaped
# quote and an accent.
GOOD = HEADER + '1,lyon,45.76,4.84,S1,Lyon\n2,sainte,45.43,4.39,S2,"Saint-Étienne, ""Loire"""\n'


def write_text(path, text: str) -> str:
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_declared_load_reads_quoted_text(spark, tmp_path):
    csv = write_text(tmp_path / "cities.csv", GOOD)
    table = load_cities(spark, csv, str(tmp_path / "table"))
    assert table.schema == spark.createDataFrame([], SCHEMAS["cities"]).schema
    rows = sorted(tuple(r) for r in table.collect())
    assert rows == [(1, "lyon", 45.76, 4.84, "S1", "Lyon"), (2, "sainte", 45.43, 4.39, "S2", 'Saint-Étienne, "Loire"')]


@pytest.mark.parametrize("bad_row,problem", [
    ("3,short,1.0,2.0,S3\n", "field count"),
    ("3,long,1.0,2.0,S3,Long,extra\n", "field count"),
    ("3,,1.0,2.0,S3,Nameless\n", "city empty"),
    ("3,north,north,2.0,S3,North\n", "lat does not convert"),
    ("x3,west,1.0,2.0,S3,West\n", "city_id does not convert"),
])
def test_declared_load_refuses_broken_rows(spark, tmp_path, bad_row, problem):
    table = str(tmp_path / "table")
    load_cities(spark, write_text(tmp_path / "good.csv", GOOD), table)
    with pytest.raises(LoadRejected, match=problem):
        load_cities(spark, write_text(tmp_path / "bad.csv", GOOD + bad_row), table)
    # A refused load leaves the table as it was.
    assert spark.read.parquet(table).count() == 2


def test_cities_round_trip(spark, sf001, tmp_path):
    cities = read_table(spark, sf001, "cities")
    write_csv(cities, str(tmp_path / "csv"))
    loaded = load_cities(spark, str(tmp_path / "csv"), str(tmp_path / "table"))
    assert loaded.schema == cities.schema
    assert as_multiset(loaded.collect()) == as_multiset(cities.collect())


def test_detected_types(spark, tmp_path):
    csv = write_text(tmp_path / "w.csv", "city,season,tavg\na,Winter,1.5\nb,Summer,20\n")
    df = read_inferred_csv(spark, csv)
    assert dict(df.dtypes) == {"city": "string", "season": "string", "tavg": "double"}


def test_publish_weather_table_round_trip(spark, sf001, tmp_path):
    published = climate.publish_weather_table(spark, sf001, out_dir=str(tmp_path))
    computed = climate.climatology(spark, sf001)
    assert published.dtypes == computed.dtypes
    assert as_multiset(published.collect()) == as_multiset(computed.collect())
    # Publishing again replaces the table rather than adding to it.
    again = climate.publish_weather_table(spark, sf001, out_dir=str(tmp_path))
    assert again.count() == computed.count()
