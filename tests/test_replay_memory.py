"""Test that a replay writes its landing files without buffering all of a task's rows."""

from __future__ import annotations

from cabyield import session
from cabyield.streaming import queries
from tests.comparing import rows
from tests.test_landing_memory import COPIES, make_trips_requiring_early_write


def test_replay_writes_landing_files_incrementally(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(
        queries,
        "read_table",
        lambda *_: make_trips_requiring_early_write(spark, tmp_path),
    )
    assert rows(queries.stream_clean_trips(spark, "extract"), "clean_rows") == [
        (COPIES,),
        (COPIES,),
    ]
