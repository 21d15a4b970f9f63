"""Queries about one county pick the reports of that county and its peers only."""

from __future__ import annotations

from regiograph.plans import network
from regiograph.schemas import struct_of

COUNTIES = [("01001", 40.0, -80.0, 1000), ("01003", 40.0, -90.0, 1000), ("01005", 40.0, -100.0, 1000), ("01007", 40.0, -110.0, 1000)]
ROUTES = [("AAA", "BBB", 5.0, "r.csv", 2), ("AAA", "CCC", 7.0, "r.csv", 3), ("CCC", "DDD", 9.0, "r.csv", 4)]


def write(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, struct_of(schema)).write.parquet(f"{folder}/{name}.parquet")


def test_scores_of_one_county_read_no_other_reports(spark, scratch_dir):
    write(spark, scratch_dir, "counties", "county_fips STRING, lat FLOAT, lng FLOAT, population INT", COUNTIES)
    airports = [(f"K{code}", code, "US", lat, lng) for code, (_, lat, lng, _) in zip(("AAA", "BBB", "CCC", "DDD"), COUNTIES, strict=True)]
    write(spark, scratch_dir, "airports", "ident STRING, iata_code STRING, iso_country STRING, lat FLOAT, lng FLOAT", airports)
    write(spark, scratch_dir, "air_routes", "airport_1 STRING, airport_2 STRING, passengers FLOAT, batch_file STRING, line_no INT", ROUTES)
    reports = [(f"2024-01-0{day}", fips, day * (i + 1), f"{day}.csv", i) for day in (1, 2) for i, (fips, *_) in enumerate(COUNTIES)]
    reports.append(("2024-01-02", "01003", 5, "3.csv", 0))  # corrects an earlier one
    write(spark, scratch_dir, "daily_reports", "date STRING, fips STRING, cases INT, batch_file STRING, line_no INT", reports)

    net = network.Network(spark, scratch_dir, "one-county")
    found = {(r.fips, r.date.day): r.cases for r in net.national_of("01001").collect()}
    assert found == {("01001", 1): 1, ("01001", 2): 2, ("01003", 1): 2, ("01003", 2): 5, ("01005", 1): 3, ("01005", 2): 6}

    one = sorted(tuple(r) for r in net.scored_of("01001").collect())
    assert "national" not in vars(net)  # the table of all counties was not made
    assert [r[:3] for r in one] == [("01001", "01003", 5.0), ("01001", "01005", 7.0)]
    assert one == sorted(tuple(r) for r in net.scored.where("fips_a = '01001'").collect())
