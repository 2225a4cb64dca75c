"""Tests for loading, refreshing and versioning the zone dimension."""

from __future__ import annotations

from datetime import date

import pytest

from cabyield.operators.quality import QualityError
from cabyield.plans import zones
from tests.builders import ZONES, zone_rows
from tests.comparing import rows

# Synthetic lookup file; lines 6 to 11 are intentionally malformed.
LOOKUP_CSV_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"North, Upper","The ""Old"" Pier",N/A',
    '"02",,"", back\\slash ',
    "",
    "1,Север,Again,Outer",
    "3,too,few",
    "4,too,many,fields,here",
    '5,stray"quote,b,c',
    '6,"unclosed,b,c',
    "-7,negative,b,c",
    "1234567890123456789,too long,b,c",
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_lookup_overwrites_dimension_and_quarantines_malformed_lines(
    spark, warehouse, tmp_path, line_end
):
    (tmp_path / "zone lookup.csv").write_bytes(line_end.join(LOOKUP_CSV_LINES).encode())
    warehouse.zones.overwrite(zone_rows(spark))

    assert zones.load_lookup_file(warehouse, str(tmp_path / "zone lookup.csv")) == 3

    assert rows(warehouse.zones.read()) == [
        (1, "North, Upper", 'The "Old" Pier', "N/A"),
        (1, "Север", "Again", "Outer"),
        (2, None, None, " back\\slash "),
    ]
    assert (
        rows(zones.malformed_lines_table(warehouse).read())
        == list(enumerate(LOOKUP_CSV_LINES, 1))[5:]
    )


def test_refresh_dimension_rejects_duplicate_ids(spark, warehouse):
    warehouse.zones.overwrite(zone_rows(spark))
    with pytest.raises(QualityError, match="unique"):
        zones.refresh_dimension(
            warehouse, zone_rows(spark, [(1, "A", "B", None), (1, "A", "C", None)])
        )
    assert rows(warehouse.zones.read()) == ZONES


def test_apply_edition_records_scd2_history_and_is_idempotent(spark, warehouse):
    market = (1, "Centre", "Market", None)
    bazaar = (1, "Centre", "Bazaar", None)
    pier = (2, "Harbour", "Pier", None)
    editions = [
        (1, [market, pier]),
        (2, [bazaar]),
        (3, [market, pier]),
        (3, [market, pier]),
    ]

    changes = [
        rows(
            zones.apply_edition(
                warehouse, zone_rows(spark, records), date(2023, month, 1)
            ),
            "locationid",
            "change",
        )
        for month, records in editions
    ]

    assert changes[1:] == [
        [(1, "changed"), (2, "removed")],
        [(1, "changed"), (2, "added")],
        [],
    ]
    history = spark.read.parquet(warehouse.path("zone_history"))
    assert rows(
        history,
        "locationid",
        "version_no",
        "zone",
        "month(valid_from)",
        "month(valid_to)",
    ) == [
        (1, 1, "Market", 1, 2),
        (1, 2, "Bazaar", 2, 3),
        (1, 3, "Market", 3, None),
        (2, 1, "Pier", 1, 2),
        (2, 2, "Pier", 3, None),
    ]
