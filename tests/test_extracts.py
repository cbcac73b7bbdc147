"""Pull, export, check and version jobs compared with plain SQL run by DuckDB."""

from __future__ import annotations

import pytest

from rowferry.plans import extracts, extracts_sql
from tests.conftest import duck, duck_rows, rows_of

CASES = {
    "scan_table_film": extracts_sql.SCAN_FILM,
    "select_columns_film": extracts_sql.SELECT_COLUMNS_FILM,
    "filter_values_inventory": extracts_sql.INVENTORY_OF_STORE_1_FILM_11,
    "filter_where_rental": extracts_sql.RENTALS_OUT_BEFORE_JUNE_2026,
    "limit_rows_payment": extracts_sql.FIRST_1000_PAYMENTS,
    "pull_film_slice": extracts_sql.FILM_PG13_LONG_OR_CHEAP,
    "pull_rentals_by_keys": extracts_sql.RENTALS_OF_STORE_1_RENTERS,
    "pull_related_children": extracts_sql.PAYMENTS_OF_OPEN_RENTALS,
    "pull_related_parents": extracts_sql.RENTERS_WITH_OPEN_RENTALS,
    "coerce_vendor_types_film": extracts_sql.SCAN_FILM,
    "list_table_descriptors": extracts_sql.TABLE_DESCRIPTORS,
    "check_store_keys": extracts_sql.STORE_KEY_CHECKS,
    "check_store_relations": extracts_sql.STORE_RELATION_CHECKS,
    "rental_duplicate_keys": extracts_sql.RENTAL_DUPLICATE_KEYS,
    "rental_latest_versions": extracts_sql.RENTAL_LATEST_VERSIONS,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = rows_of(getattr(extracts, name)(spark, folder))
    assert got == duck_rows(duck(folder), CASES[name])


def test_rental_export_format(spark, small):
    line = extracts.export_rental_ndjson(spark, small).first()["line"]
    assert line.startswith('{"rental_id":') and " " not in line.replace('" "', "")
    assert '"last_update":"' in line and line.count(".") >= 2


def test_incremental_pull_keeps_rows_and_lines(spark, medium):
    got = extracts.incremental_pull_rental(spark, medium)
    con = duck(medium)
    expected = duck_rows(con, "SELECT * FROM rental WHERE last_update > TIMESTAMP '2026-01-01 00:00:00'")
    assert rows_of(got.drop("line")) == expected


def test_describe_counts_match_sql(spark, odd):
    got = {(r["table_name"], r["column_name"]): r for r in extracts.describe_store_tables(spark, odd).collect()}
    con = duck(odd)
    rows, nulls, longest = con.sql(
        "SELECT count(*), count(*) - count(email), max(length(email)) FROM renter").fetchall()[0]
    r = got[("renter", "email")]
    assert (r["row_count"], r["null_count"], r["max_length"]) == (rows, nulls, longest)
    assert got[("renter", "renter_id")]["key_position"] == 1
    assert got[("push_lines", "line_no")]["key_position"] == 2
    feats = con.sql("SELECT max(len(special_features)) FROM film").fetchall()[0][0]
    assert got[("film", "special_features")]["max_length"] == feats
