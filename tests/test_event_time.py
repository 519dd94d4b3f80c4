"""The event-time reader against an independent Python reading of the same rule."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from epiflow.functions.timestamps import parse_event_time

ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
                 r"(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?")
US = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})")


def python_reading(text):
    """UTC instant (naive) or None, following the rule step by step."""
    if text is None:
        return None
    m = ISO.fullmatch(text)
    try:
        if m:
            y, mo, d, h, mi, s, frac, zone = m.groups()
            micro = int((frac or "").ljust(6, "0"))
            value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro)
            if zone and zone != "Z":
                sign = 1 if zone[0] == "+" else -1
                value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
            return value
        m = US.fullmatch(text)
        if m:
            mo, d, y, h, mi = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi))
    except ValueError:
        return None
    return None


def generated_texts(n=3000, seed=11):
    # Invented timestamp strings, many deliberately malformed.
    rnd = random.Random(seed)
    out = [None, "", "unknown", "2023-02-29 10:00:00", "2024-02-29T23:59:59.999999Z",
           "2023-06-01T12:00:00+02:00", "2023-06-01 12:00:00.1234567", "2023-06-01  12:00:00",
           "2023-6-01 12:00:00", "12/31/2023 23:59", "13/01/2023 10:00", "02/30/2023 10:00",
           "2023-06-01T24:00:00", "2023-06-01T12:00:00z", " 2023-06-01 12:00:00", "2023-06-01 12:00:00 "]
    for _ in range(n):
        y, mo, d = rnd.randint(1999, 2025), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        if rnd.random() < 0.25:
            out.append(f"{mo:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}")
            continue
        sep = rnd.choice(["T", " ", "T", " ", "t", "_"])
        frac = "" if rnd.random() < 0.4 else "." + "".join(rnd.choice("0123456789")
                                                            for _ in range(rnd.randint(0, 7)))
        zone = rnd.choice(["", "", "Z", f"+{rnd.randint(0, 14):02d}:{rnd.choice([0, 30, 45]):02d}",
                           f"-{rnd.randint(0, 12):02d}:00", "+5:00", "UTC"])
        out.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}")
    return out


def test_reader_matches_rule(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    texts = generated_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_event_time("t").alias("ts")).collect()}
    mismatches = []
    for i, t in enumerate(texts):
        want = python_reading(t)
        value = got[i]
        if value is not None and value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if value != want:
            mismatches.append((t, value, want))
    assert not mismatches, mismatches[:10]
    assert sum(v is not None for v in got.values()) > 300
