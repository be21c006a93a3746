"""Registry validation and change-feed merge on hand-made points and changes."""

from datetime import datetime as dt

from roadpulse.operators import registry

POINTS = "location_id long, name string, lat double, lon double, district string, frc string, segment_m int, installed_ts timestamp"
CHANGES = "change_id long, location_id long, changed_ts timestamp, op string, name string, lat double, lon double, district string"


def test_registry_issues(spark):
    pts = spark.createDataFrame([
        (1, "Main Street ", 41.9, 12.5, "a", "FRC1", 100, dt(2025, 1, 1)),
        (2, "main  STREET", 41.8, 12.4, "a", "FRC1", 100, dt(2025, 1, 1)),
        (3, "Straße Nord", None, 12.4, "a", "FRC1", 100, dt(2025, 1, 1)),
        (4, "STRASSE NORD", 0.0005, 0.0, "a", "FRC1", 100, dt(2025, 1, 1)),
        (5, "Tidy Road", 41.0, 12.0, "a", "FRC1", 100, dt(2025, 1, 1)),
    ], POINTS)
    got = sorted((r.location_id, r.issue) for r in registry.registry_issues(pts).collect())
    assert got == [(1, "duplicate_name"), (1, "untidy_name"), (2, "duplicate_name"), (2, "untidy_name"),
                   (3, "duplicate_name"), (3, "null_coords"), (4, "duplicate_name"), (4, "near_zero")]


def test_change_feed_order_and_ops(spark):
    pts = spark.createDataFrame([(1, "A", 1.0, 1.0, "d", "FRC1", 10, dt(2025, 1, 1)),
                                 (2, "B", 2.0, 2.0, "d", "FRC2", 20, dt(2025, 1, 1))], POINTS)
    t = dt(2026, 3, 2, 8)
    ch = spark.createDataFrame([
        (10, 1, t, " Update", "A2", 1.5, 1.5, "e"),
        (11, 1, t, "DELETE", None, None, None, None),       # same time, larger id: later
        (12, 2, dt(2026, 3, 2, 9), "delete", None, None, None, None),
        (13, 2, dt(2026, 3, 2, 10), "update", "B2", 2.5, 2.5, "f"),  # update after delete recreates
        (13, 2, dt(2026, 3, 2, 10), "update", "B2", 2.5, 2.5, "f"),  # redelivered copy
        (14, 3, dt(2026, 3, 2, 11), "insert", "C", 3.0, 3.0, "g"),
        (15, 4, dt(2026, 3, 2, 12), "delete", None, None, None, None),  # absent point
        (16, 3, dt(2026, 3, 2, 13), "rename", "X", 0.0, 0.0, "x"),   # unknown op is not applied
    ], CHANGES)
    cur = {r.location_id: (r.name, r.frc, r.updated_ts) for r in registry.current_registry(pts, ch).collect()}
    assert cur == {2: ("B2", "FRC2", dt(2026, 3, 2, 10)), 3: ("C", None, dt(2026, 3, 2, 11))}
    hist = sorted((r.location_id, r.version, r.name, r.valid_to, r.is_current)
                  for r in registry.registry_history(pts, ch).collect())
    assert hist == [(1, 1, "A", t, False), (1, 2, "A2", t, False),
                    (2, 1, "B", dt(2026, 3, 2, 9), False), (2, 2, "B2", None, True),
                    (3, 1, "C", None, True)]
