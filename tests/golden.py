"""Eight hand-made upload events (made up for the tests) covering a retry, a redelivery,
a month boundary, a NULL country and clock skew. Times are seconds after
2024-01-31 23:59:00 UTC."""

from __future__ import annotations

import datetime as dt

from uploadpulse import schemas

BASE = 1706745540
NS = 1_000_000_000

# t, item, seller, category, origin, country, created, up (seconds or None), media
ROWS = [
    (0, 1, 10, 7, "upload/ui", "RU", False, None, {"jpg": 1}),
    (20, 1, 10, 7, "upload/ui", "RU", True, 32.7, {"jpg": 2, "png": 1}),
    (30, 2, 10, 8, "upload/api", "RU", False, None, {}),
    (30, 2, 10, 8, "upload/api", "RU", False, None, {}),
    (40, 3, 10, 7, "upload/ui", "RU", True, 45, {"jpg": 1}),
    (50, 4, 20, 9, "update/manual", "CN", False, None, {}),
    (70, 4, 20, 9, "update/manual", "CN", True, 80, {"png": 3}),
    (75, 5, 30, 9, "upload/api", None, True, 72.5, {}),
]


def upload_rows() -> list[tuple]:
    out = []
    seen = set()
    for i, (t, item, seller, cat, origin, country, created, up, media) in enumerate(ROWS):
        ts = (BASE + t) * NS
        up_ts = int(round((BASE + up) * NS)) if up is not None else 0
        delay = 1 if (item, t) not in seen else 120
        seen.add((item, t))
        arrived = dt.datetime.fromtimestamp(BASE + t + delay, dt.timezone.utc)
        out.append((ts, item, seller, cat, origin, media, country, {}, "SAVE" if created else "UPDATE",
                    f"1000|{i:06d}", f"{i:012x}", up_ts, created, str(i + 1), "{}", arrived))
    return out


def upload_events(spark):
    return spark.createDataFrame(upload_rows(), schemas.UPLOAD_EVENTS)
